import re
from collections import Counter

from ratelens.llm.rules import ablation, rule_ledger

SCHEMA = "text string, doc_id long, n_words int"  # n_words clashes with a measurement on purpose


def brute(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def test_measurements_match_brute_force(spark):
    line = "one two three four five six seven eight nine"
    texts = [None, "", " \n\t", "word", line, f"{line}\n{line}", f"{line} ten {line} {line}\n\n x|y <b> é", "a " * 5000,
             "a\x0bb\x0cc\rd\x85e", "\n\n# *", " ".join(str(i % 97) for i in range(3000)), f"{line}\n{line}"]
    ledger = rule_ledger(spark.createDataFrame([(t, i, 7) for i, t in enumerate(texts)], SCHEMA))
    got = {r["doc_id"]: tuple(r)[1:4] + (r["n_dup_lines"], r["n_repeat_words"]) for r in ledger.collect()}
    assert got == {i: brute(t) for i, t in enumerate(texts)}


def test_ablation_counts_what_each_rule_rejects(spark):
    good = " ".join(f"w{i}" for i in range(40))
    rows = [(good, 1, 0), ("short", 2, 0), (good.replace(" ", " # "), 3, 0), ("# # #", 4, 0), (None, None, None)]
    result = {r["rule"]: (r["n_failed"], r["n_failed_only"])
              for r in ablation(rule_ledger(spark.createDataFrame(rows, SCHEMA)), "v1").collect()}
    assert result["few_words"] == (3, 2)
    assert result["many_symbols"] == (2, 1)
    assert ablation(rule_ledger(spark.createDataFrame([], SCHEMA)), "v1").count() == 0
