import re
import time
from types import SimpleNamespace

import pyarrow as pa

from ratelens.llm import decontaminate
from ratelens.llm.decontaminate import mark_passages

DOCS, ITEMS = "doc_id long, text string, items int", "item_id long, text string, doc_id int"


def brute(docs, items):
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = {}
    for doc_id, text, _ in docs:
        words, hit, named = split(text), set(), set()
        for item_id, item, _ in items:
            other = split(item)
            span = min(10, len(other))
            for k in range(len(other) - span + 1 if other else 0):
                for i in range(len(words) - span + 1):
                    if words[i:i + span] == other[k:k + span]:
                        hit.update(range(i, i + span))
                        named |= {str(item_id)} - {"None"}
        found[doc_id] = (len(words), sorted(hit), sorted(named))
    return found


def test_passages_match_brute_force_in_one_block_and_in_many(spark):
    a = " ".join(f"a{i % 17}" for i in range(40))
    b = "Which river runs through the old town of Été and then north?"
    items = [(10, a, 0), (9, b, 0), (8, "Yes, no", 0), (7, "one two three four five six", 0), (6, None, 0), (5, "", 0), (None, "lost id here", 0), (9, b, 0)]
    docs = [(1, f"x {a} y", 0), (2, b.upper(), 0), (3, "say yes no", 0), (4, "zero one two three four five six seven", 0), (5, None, 0),
            (6, "", 0), (7, " ".join(a.split()[3:12]), 0), (8, " ".join(a.split()[3:13]) + " " + b[5:], 0), (None, "my lost-id, here", 0),
            (11, "which river runs through the old town of été and", 0), (12, "w " * 40000 + a, 0), (13, "yes yes no no yes no", 0)]
    frame, benchmark = spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)
    expected = brute([d for d in docs if d[0] != 12], items)
    for block_bytes in (1 << 20, 60):
        got = {r["doc_id"]: (r["n_words"], r["hit_words"], r["items"]) for r in mark_passages(frame, benchmark, block_bytes).collect()}
        assert got.pop(12) == (40040, [*range(40000, 40040)], ["10"])
        assert got == expected
    assert all(r["hit_words"] == [] for r in mark_passages(frame, benchmark.limit(0)).collect())
    assert mark_passages(frame.limit(0), benchmark).count() == 0


def test_repetitive_texts_and_items_take_little_time():
    texts = ["0 " * 8000, "1 " + "0 " * 9 + "1", "0 " * 10 + "1 2 " * 40]
    began = time.process_time()
    block = decontaminate.index_items(["a", "b"], ["0 " * 800, "2 1 " * 30 + "0"])
    first, inside, text, item = decontaminate.find_passages(pa.array(texts), block)
    assert time.process_time() - began < 5
    assert [inside[a:b].sum() for a, b in zip(first[:-1], first[1:])] == [8000, 0, 90]
    assert sorted(zip(text.tolist(), item.tolist())) == [(0, 0), (2, 0), (2, 1)]


def test_a_phrase_of_many_items_that_a_text_repeats_is_matched_in_slices(monkeypatch):
    extend, sizes = decontaminate._extend, []
    monkeypatch.setattr(decontaminate, "_extend", lambda *args: sizes.append(len(args[2])) or extend(*args))
    phrase = " ".join(f"p{k}" for k in range(10))
    ids = [str(k) for k in range(2000)]
    block = decontaminate.index_items(ids, [f"{phrase} item{k}" for k in ids])
    batch = pa.record_batch({"text": ["none here", f"{phrase} own " * 400], "hit_words": pa.array([[], []], pa.list_(pa.int32())),
                             "items": pa.array([[], []], pa.list_(pa.string())), "n_words": [0, 0]})
    [marked] = decontaminate._marker(SimpleNamespace(value=block))(iter([batch]))
    assert marked["hit_words"].to_pylist() == [[], [k for k in range(4400) if k % 11 < 10]]
    assert marked["items"].to_pylist() == [[], sorted(ids)]
    assert max(sizes) < 500_000
