import os

from pyspark.sql import functions as F

from ratelens.llm.language import document_languages, identify_languages, learn_languages

SCHEMA = "doc_id long, text string, lang string, score int"


def test_held_out_languages_are_found(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    truth = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang", F.length("text").alias("n"))
    got = document_languages(spark, tables).join(truth, "doc_id").where("held_out and n > 60")
    row = got.agg(F.count("*").alias("n"), F.avg((F.col("lang") == F.col("lang_pred")).cast("int")).alias("right")).first()
    assert row["n"] > 150 and row["right"] > 0.97


def test_odd_texts_have_a_defined_language(spark):
    rows = [(1, "the cat sat on the mat", "en", 0), (2, "le chat est sur la table", "fr", 0), (3, None, "en", 0),
            (4, "12 34 !!", None, 0), (5, "", "fr", 0), (None, "a", None, 0), (7, "the cat " * 30000, None, 0), (8, "東京", None, 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    names, prototypes = learn_languages(docs)
    found = {r["doc_id"]: r for r in identify_languages(docs, names, prototypes).collect()}
    assert len(found) == 8 and names == ["en", "fr"]
    assert [found[i]["lang_pred"] for i in (1, 2, 3, 4, 5, 7)] == ["en", "fr", "und", "und", "und", "en"]
    assert found[8]["lang_pred"] in names and 0 <= found[8]["score"] <= 1
    none = learn_languages(docs.where("lang is null"))
    assert {r["lang_pred"] for r in identify_languages(docs, *none).collect()} == {"und"}
    assert identify_languages(docs.limit(0), names, prototypes).count() == 0
