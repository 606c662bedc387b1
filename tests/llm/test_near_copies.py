import random
import re

import numpy as np

from ratelens.llm import near_copies as module
from ratelens.llm.near_copies import CLUSTER_GRAMS, near_copies

SCHEMA = "doc_id long, text string, component int, n_shingles string"


def brute(rows):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}
    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and 100 * len(a & b) >= 75 * len(a | b):
                old, new = sorted((group[i], group[j]), reverse=True)
                group = {k: new if g == old else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def corpus():
    draw = random.Random(5)
    word = lambda: f"w{draw.randrange(400)}"
    rows, shared = [], " ".join(word() for _ in range(30))
    for _ in range(25):
        base = [word() for _ in range(draw.choice([3, 8, 25, 60, 150]))]
        for _ in range(draw.choice([1, 1, 2, 6])):
            copy = list(base)
            for _ in range(draw.choice([0, 0, 1, 2, 4])):
                copy[draw.randrange(len(copy))] = word()
            rows.append(" ".join(copy) + (" " + shared if draw.random() < 0.3 else ""))
    rows += [None, "", " \n", "one", "One", "one two", "one two", "a a a a a a a a", "a a a a a a", "x " * 30000]
    draw.shuffle(rows)
    return [(k * 3 + 1, text) for k, text in enumerate(rows)]


def test_groups_match_all_pairs_whole_and_in_blocks(spark):
    rows = corpus()
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in rows], SCHEMA)
    for grams in (CLUSTER_GRAMS, 150):
        got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_copies(docs, grams).collect()}
        assert got == brute(rows)


def test_rows_without_id_and_empty_tables(spark):
    rows = [(None, "a b c d e f", 0, ""), (4, "a b c d e f", 0, ""), (4, "a b c d e f", 0, ""), (None, None, 0, "")]
    got = near_copies(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(str(r["component_id"]) for r in got) == ["4", "4", "4", "None"]
    assert near_copies(spark.createDataFrame([], SCHEMA)).count() == 0


def test_copies_of_one_text_in_many_blocks_are_not_compared_pair_by_pair(spark, monkeypatch):
    draw = random.Random(8)
    base = [f"w{k}" for k in range(80)]
    rows = [(k, " ".join(base[:k % 75] + [f"new{k}"] + base[k % 75 + 1:])) for k in range(300)]
    # These share only half of the text, but some of them are copies of each other.
    rows += [(1000 + k, " ".join(base[:45] + [f"own{k // 3}x{j}" for j in range(34)] + [f"end{k}"])) for k in range(12)]
    draw.shuffle(rows)
    sent, compare = [], module._compare

    def counted(docs, dealt, *task):
        sent.append(dealt.count())
        return compare(docs, dealt, *task)

    monkeypatch.setattr(module, "_compare", counted)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_copies(spark.createDataFrame(rows, "doc_id long, text string"), 1500).collect()}
    assert got == brute(rows)
    assert len(sent) == 3 and sum(sent) < 3 * len(rows)


def test_texts_that_share_lines_in_a_chain_are_compared_with_their_neighbours_only(spark, monkeypatch):
    lines = [" ".join(f"line{k}word{j}" for j in range(30)) for k in range(61)]
    rows = [(k, f"{lines[k]} {lines[k + 1]}") for k in range(60)] + [(100, f"{lines[7]} {lines[8]} end")]
    most, compare = [], module._compare

    def measured(docs, dealt, *task):
        most.extend(r["count"] for r in dealt.groupBy(*task).count().collect())
        return compare(docs, dealt, *task)

    monkeypatch.setattr(module, "_compare", measured)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == brute(rows)
    assert max(most) <= 4


def test_sets_with_one_common_line_are_divided_before_they_are_compared(monkeypatch):
    draw = np.random.default_rng(3)
    line, sets = draw.integers(0, 1 << 63, 20, dtype=np.uint64), []
    for k in range(200):
        own = draw.integers(0, 1 << 63, 40, dtype=np.uint64)
        sets += [np.sort(np.concatenate([line, own])), np.sort(np.concatenate([line, own[1:]]))]
    trees, tree = [], module.PrefixTree
    monkeypatch.setattr(module, "PrefixTree", lambda ranked, *rest: trees.append(len(ranked)) or tree(ranked, *rest))
    got = module.group_alike(np.concatenate(sets), np.cumsum([0, *map(len, sets)]))
    assert got.tolist() == [k - k % 2 for k in range(400)]
    assert trees == [2] * 200
