"""Every column of the reports on documents, compared with plain Python over a table with nulls and repeated texts."""

import hashlib
import os
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ratelens.llm.bpe import TOKENIZER, document_tokens
from ratelens.llm.decontaminate import document_contamination
from ratelens.llm.repeated_spans import document_spans
from ratelens.llm.rules import judge_documents
from ratelens.llm.token_counts import document_token_counts
from ratelens.llm.toxicity import document_toxicity

TABLES = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
spaced = lambda text: re.findall(r"[^\x20\x09-\x0D]+", text or "")
sha = lambda text: hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(spark):
    return {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{TABLES}/documents.parquet").select("doc_id", "text").collect()}


def found(frame, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in frame.collect()}


def test_rules(spark, texts):
    expected = {}
    for doc_id, text in texts.items():
        words = spaced(text)
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        repeated = len({i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)})
        expected[doc_id] = len(words), repeated, len(words) < 20 or 100 * repeated > 30 * len(words)
    rows = found(judge_documents(spark, TABLES), "n_words", "n_repeat_words", "base_failed", "kept")
    assert {doc_id: row[:3] for doc_id, row in rows.items()} == expected
    assert any(row[3] for row in rows.values()) and not any(row[2] and row[3] for row in rows.values())


def test_repeated_spans(spark, texts):
    first, expected = {}, {}
    split = {doc_id: spaced(text) for doc_id, text in sorted(texts.items())}
    for doc_id, words in split.items():
        for i in range(len(words) - 12):
            first.setdefault(tuple(words[i:i + 13]), doc_id)
    for doc_id, words in split.items():
        gone = {i + k for i in range(len(words) - 12) if first[tuple(words[i:i + 13])] < doc_id for k in range(13)}
        expected[doc_id] = len(words), len(gone), sha(" ".join(w for i, w in enumerate(words) if i not in gone))
    assert found(document_spans(spark, TABLES), "n_words", "n_removed", "kept_sha256") == expected


def test_tokens(spark, texts, tokenizer_dir):
    library = Tokenizer.from_file(os.path.join(tokenizer_dir, TOKENIZER))
    ids = {doc_id: library.encode(text or "", add_special_tokens=False).ids for doc_id, text in texts.items()}
    assert found(document_tokens(spark, TABLES), "n_tokens", "ids_sha256", "decoded_sha256") == {
        doc_id: (len(own), sha(",".join(map(str, own))), sha(library.decode(own, skip_special_tokens=False))) for doc_id, own in ids.items()}
    assert found(document_token_counts(spark, TABLES), "n_bytes", "n_tokens", "over_limit") == {
        doc_id: (len((texts[doc_id] or "").encode()), len(own), len(own) > 512) for doc_id, own in ids.items()}


def test_benchmark_passages(spark, texts):
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    windows = defaultdict(set)
    for item_id, text in spark.read.parquet(f"{TABLES}/benchmark.parquet").select("item_id", "text").collect():
        words = split(text)
        for i in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[i:i + 10])].add(str(item_id))
    expected, sizes = {}, sorted({len(w) for w in windows})
    for doc_id, text in texts.items():
        words, hit, items = split(text), set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if own := windows.get(tuple(words[i:i + size])):
                    hit.update(range(i, i + size))
                    items |= own
        expected[doc_id] = len(words), len(hit), len(items), sha(",".join(sorted(items))), bool(hit)
    assert found(document_contamination(spark, TABLES), "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == expected
    assert any(row[-1] for row in expected.values())


def test_reports_on_no_documents_are_empty(spark, scratch):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{TABLES}/{name}.parquet").where(F.lit(False)).write.parquet(f"{scratch}/{name}.parquet")
    for report in (judge_documents, document_spans, document_tokens, document_token_counts, document_contamination, document_toxicity):
        assert report(spark, scratch).count() == 0
