import os

import corpus_pipeline
from ratelens.llm.bpe import TOKENIZER, decode_documents, load_vocabulary

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, folder, rows, labels, items):
    spark.createDataFrame([(i, t, "en", None, len(t or "")) for i, t in rows], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_takes_effect_and_clean_documents_stay(spark, scratch, tokenizer_dir):
    # The texts are made up for the test.
    clean = {k: " ".join(f"word{(k * 37 + j * (k + 3)) % 5000}" for j in range(60)) for k in range(40)}
    junk = {100 + k: " ".join(f"BUY{(k + j) % 7}!!!" for j in range(60)) for k in range(40)}
    question = "which of these towns lies north of the river and east of the lake"
    passage = " ".join(f"licence{k}" for k in range(55))
    rows = {**clean, **junk, 200: clean[1] + " end", 201: clean[2] + " " + question, 202: clean[3][:200] + " " + passage, 203: passage + " kept " + clean[4][:30],
            204: None, 205: ""}
    labels = [(k, 1, 0) for k in clean] + [(k, 0, 0) for k in junk]
    write_tables(spark, f"{scratch}/in", rows.items(), labels, [(1, question)])
    vocabulary = load_vocabulary(os.path.join(tokenizer_dir, TOKENIZER))
    texts = {r["doc_id"]: r["decoded"] for r in decode_documents(corpus_pipeline.run(spark, f"{scratch}/in"), vocabulary).collect()}
    assert {k: texts.get(k) for k in clean} == clean
    assert not texts.keys() & {*junk, 200, 201}
    assert passage in texts[202] and texts[203].startswith("kept")


def test_stages_hand_on_columns_of_any_name(spark, scratch):
    names = ["anchors", "spans", "n_words", "kept_text", "items", "quality_score", "hit_words", "component_id", "n_removed", "n_shingles"]
    texts = ["one text of many words that nobody else has", "and another " * 20, None]
    write_tables(spark, f"{scratch}/names", list(enumerate(texts)), [(0, 1, 0), (1, 1, 0)], [(1, "no such question " * 5)])
    docs = spark.read.parquet(f"{scratch}/names/documents.parquet").selectExpr("*", *(f"'{name}' AS {name}" for name in names))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        got = stage(spark, docs, f"{scratch}/names")
        assert got.columns == docs.columns
        assert [tuple(r) for r in got.select(*names).collect()] == [tuple(names)] * 3


def test_layout_stays_around_repeated_spans(spark, scratch):
    # The texts are made up for the test.
    passage = " ".join(f"licence{k}" for k in range(20))
    rows = {1: passage, 2: f"def é():\n    return 1\n{passage}\n\ta |  b\n", 3: f"one {passage} two\n\n{passage}", 4: f"{passage}\n    x  y", 5: f" {passage}\n",
            6: "", 7: None, 8: f"end {passage}\nnext"}
    docs = spark.createDataFrame([(i, t, "en", None, 0) for i, t in rows.items()], SCHEMA).coalesce(1)
    got = {r["doc_id"]: r["text"] for r in corpus_pipeline.cut_repeats(spark, docs, scratch).collect()}
    assert got == {1: passage, 2: "def é():\n    return 1\n\ta |  b\n", 3: "one two\n\n", 4: "    x  y", 6: "", 7: None, 8: "end \nnext"}


def test_short_benchmark_items_drop_no_documents(spark, scratch):
    # The texts are made up for the test.
    question = "which of these towns lies north of the river and east of the lake"
    rows = [(1, "we came to paris by train"), (2, f"he asked {question} again")]
    write_tables(spark, f"{scratch}/short", rows, [], [(1, question), (2, "Paris"), (3, "by train")])
    docs = spark.read.parquet(f"{scratch}/short/documents.parquet")
    assert [r["doc_id"] for r in corpus_pipeline.keep_uncontaminated(spark, docs, f"{scratch}/short").collect()] == [1]


def test_odd_and_empty_tables_pass_every_stage(spark, scratch):
    rows = [(None, "a b c"), (1, None), (1, None), (2, "x " * 30), (3, ""), (2, "x " * 30)]
    write_tables(spark, f"{scratch}/odd", rows, [(2, None, None), (None, 1, 1)], [(None, None), (4, "")])
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, f"{scratch}/odd").collect()} == {None, 1, 2, 3}
    write_tables(spark, f"{scratch}/none", [], [], [])
    assert corpus_pipeline.run(spark, f"{scratch}/none").count() == 0
