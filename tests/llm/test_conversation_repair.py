"""Repairs compared with a search over all edits. All conversations here are made up for the tests."""

import hashlib
import itertools
import random
import re

from ratelens.llm.conversation_repair import Planner, repair_conversations, report_repairs

SCHEMA = "text string, conv_id long, role string, turn long, edit int"  # edit clashes with a column of the result on purpose


def cheapest(turns):
    """All edits of up to four turns, with at most two insertions between them: the least cost, then the first audit."""
    found = []
    choices = [[("D", 4, "")] if fault in ("blank", "duplicate") else
               [("D", 4, ""), ("K", 3 * (fault == "truncated"), role[:1])] + [("R", 3 + 3 * (fault == "truncated"), r) for r in "ua"] for role, fault in turns]
    inserts = [x for n in range(3) for x in itertools.product("ua", repeat=n)]
    slots = [s for part in choices for s in (inserts, part)] + [inserts]
    for path in itertools.product(*slots):
        audit, cost, roles = "", 0, ""
        for k, x in enumerate(path):
            edit, price, role = x if k % 2 else ("I" * len(x), 3 * len(x), "".join(x))
            audit, cost, roles = audit + edit, cost + price, roles + role
        if re.fullmatch("(s?(ua)+)?", roles):
            found.append((cost, audit))
    return min(found)


def test_edits_are_the_cheapest_and_first_in_the_alphabet():
    rng, planner = random.Random(5), Planner()
    kinds = [(r, f) for r in ("system", "user", "assistant", "tool") for f in (None, "blank", "truncated")]
    for turns in [[], *([k] for k in kinds), *itertools.product(kinds, repeat=2), *(rng.choices(kinds, k=3) for _ in range(150))]:
        number, steps = planner.start, []
        for role, fault in turns:
            number, step = planner.advance(number, (role[0] if role[0] in "sua" else "", fault))
            steps.append(step)
        end, trailing = planner.finish(number)
        audit = "I" * len(trailing)
        for step in reversed(steps):
            end, inserted, edit, _ = planner.steps[step][end]
            audit = "I" * len(inserted) + edit + audit
        assert audit == cheapest(turns)[1]
    for _ in range(30_000):  # any course of a conversation meets the same few situations
        number = planner.advance(number, rng.choice([(r[0] if r != "tool" else "", f) for r, f in kinds]))[0]
    assert len(planner.steps) < 1 << 16


def run(spark, rows, **options):
    repaired = repair_conversations(spark.createDataFrame([(t, c, r, n, 0) for c, n, r, t in rows], SCHEMA).repartition(3), **options)
    return {r["conv_id"]: r for r in report_repairs(repaired).collect()}, repaired


def test_faults_gaps_and_repaired_text(spark):
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 4, "assistant", "Hello"), (1, 5, "user", " \n"), (1, 6, "user", "Hi!"),
            (2, None, "assistant", "So."), (2, None, None, None), (3, 7, "user", "Alone?")]
    got, repaired = run(spark, rows)
    assert tuple(got[1])[1:8] == (2, 1, 1, 1, 1, 11, "KKKDD")
    assert got[1]["repaired_sha256"] == hashlib.sha256(b"system:Be brief.\nuser:Hi!\nassistant:Hello").hexdigest()
    assert tuple(got[2])[1:8] == (0, 1, 0, 0, 1, 7, "DIK") and tuple(got[3])[1:8] == (0, 0, 0, 0, 0, 3, "KI")
    kept = repaired.where("edit != 'D' AND conv_id = 3").orderBy("place").collect()
    assert [(r["turn"], r["role"], r["text"]) for r in kept] == [(7, "user", "Alone?"), (None, "assistant", "")]


def test_long_conversations_go_through_files(spark):
    rng = random.Random(1)
    rows = [(c, n, rng.choice(["system", "user", "assistant", None]), rng.choice(["One.", "Two", "", f"No. {n}.", f"é {n}"]))
            for c, size in ((1, 25_000), (2, 3), (None, 400)) for n in range(size)]
    (plain, _), (filed, _) = run(spark, rows), run(spark, rows, held=5_000)
    assert plain == filed and len(plain[1]["audit"]) >= 25_000
    assert run(spark, [])[0] == {}
