import os
import random
import re
import uuid

import numpy as np
import pyarrow as pa

from ratelens.llm.fm_index import FmIndex
from ratelens.llm import repeated_spans
from ratelens.llm.repeated_spans import remove_repeated_spans

SCHEMA = "spans string, doc_id int, text string, n_words int"


def brute(rows):
    split = lambda text: re.findall(r"[^\x20\x09-\x0D]+", text or "")
    first = {}
    for doc_id, text in rows:
        words = split(text)
        for i in range(len(words) - 12):
            window = tuple(words[i:i + 13])
            first[window] = min(first.get(window, doc_id), doc_id)
    found = {}
    for doc_id, text in rows:
        words = split(text)
        gone = {i + k for i in range(len(words) - 12) if first[tuple(words[i:i + 13])] < doc_id for k in range(13)}
        found[doc_id] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return found


def test_removed_words_match_brute_force(spark):
    draw = random.Random(9)
    word = lambda: draw.choice(["the", "of", "É", *(f"w{k}" for k in range(200))])
    passages = [[word() for _ in range(n)] for n in (12, 13, 14, 40, 90)]
    rows = []
    for k in range(120):
        words = [word() for _ in range(draw.choice([0, 5, 30, 80]))]
        for _ in range(draw.randrange(3)):
            passage, at = draw.choice(passages), draw.randrange(len(words) + 1)
            words[at:at] = passage[draw.randrange(3):]
        rows.append((k * 2, draw.choice([" ", "\n", " \t "]).join(words)))
    rows += [(300 + k, "same " * n) for k, n in enumerate((5, 13, 14, 3000))] + [(310, None), (311, ""), (312, rows[5][1]), (313, rows[5][1])]
    draw.shuffle(rows)
    docs = spark.createDataFrame([("x", i, t, 0) for i, t in rows], SCHEMA)
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_text"]) for r in remove_repeated_spans(docs).collect()}
    assert got == brute(rows)


def test_documents_around_one_passage_are_not_indexed_together(spark, scratch, monkeypatch):
    draw, search = random.Random(4), repeated_spans._search_shard
    own = lambda: [f"w{draw.randrange(10 ** 6)}" for _ in range(12)]
    passage = [f"p{k}" for k in range(13)]
    rows = [(k, " ".join([*own(), *passage, *own()])) for k in range(8000)]
    rows += [(8000 + k, " ".join([*rows[k][1].split()[5:], *own()])) for k in range(50)]

    def search_and_note(table):
        largest = max(table.group_by("part").aggregate([("piece", "count_distinct")])["piece_count_distinct"].to_pylist())
        with open(f"{scratch}/{uuid.uuid4()}", "w") as f:
            f.write(str(largest))
        return search(table)

    monkeypatch.setattr(repeated_spans, "_search_shard", search_and_note)
    docs = spark.createDataFrame([("x", i, t, 0) for i, t in rows], SCHEMA)
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_text"]) for r in remove_repeated_spans(docs).collect()}
    assert got == brute(rows)
    assert max(int(open(f"{scratch}/{name}").read()) for name in os.listdir(scratch)) < len(rows) / 2


def test_a_shard_with_much_text_finds_the_same_in_parts(monkeypatch):
    draw = random.Random(6)
    pieces = [(k % 7, " ".join(draw.choice("ab") for _ in range(draw.randrange(13, 16))), k, k % 50 == 0) for k in range(600)]
    table = pa.table(dict(zip(["part", "piece", "earliest", "several"], map(list, zip(*pieces)))))
    spans = lambda *found: sorted((r["piece"], r["firsts"]) for part in found for r in part.to_pylist())
    by_part = spans(*(repeated_spans._search_shard(table.filter(pa.array([p[0] == k for p in pieces]))) for k in range(7)))
    monkeypatch.setattr(repeated_spans, "SHARD_BYTES", table["piece"].nbytes // 6)
    assert spans(repeated_spans._search_shard(table)) == by_part != []


def test_rows_without_id_repeated_rows_and_empty_tables(spark):
    text = " ".join(map(str, range(20)))
    docs = spark.createDataFrame([("x", None, text, 0), ("x", 3, text, 0), ("x", 3, text, 0), ("x", 4, text, 0)], SCHEMA)
    assert sorted((str(r["doc_id"]), r["n_removed"]) for r in remove_repeated_spans(docs).collect()) == [("3", 0), ("3", 0), ("4", 20), ("None", 0)]
    assert remove_repeated_spans(docs.limit(0)).count() == 0


def test_index_finds_the_smallest_value_of_equal_spans():
    draw = np.random.default_rng(2)
    lengths = draw.integers(3, 30, 40)
    first = np.cumsum(lengths + 1) - lengths - 1
    text = draw.integers(1, 4, int((lengths + 1).sum()))
    text[first + lengths] = 0
    values = draw.integers(0, 1000, len(text))
    places = [f + i for f, n in zip(first, lengths) for i in range(n - 2)]
    smallest = {}
    for p in places:
        smallest[tuple(text[p:p + 3])] = min(values[p], smallest.get(tuple(text[p:p + 3]), 1000))
    assert FmIndex(text, values, 3).least(first, lengths).tolist() == [smallest[tuple(text[p:p + 3])] for p in places]
