import os

import pyarrow as pa
from pyspark.sql import functions as F

from ratelens.llm import quality
from ratelens.llm.quality import document_quality, learn_quality, score_documents

DOCS, LABELS = "text string, doc_id long, quality_score int", "doc_id long, quality int, text string"


def test_held_out_labels_are_predicted(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "quality")
    right = (document_quality(spark, tables).where("held_out").join(labels, "doc_id").groupBy("quality")
             .agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).collect())
    assert len(right) == 2 and all(share > 0.97 for _, share in right)


def test_texts_of_one_shape_differ_by_their_words():
    one, same, other = quality.describe(pa.array(["the mill by the old lake", "by the old lake the mill", "her cat on her new sofa"]))
    assert one @ same > 0.99 and one @ other < 0.95


def test_odd_texts_have_a_score(spark):
    good, bad = "the mill by the lake was old and dry", "BUY!!! NOW!!! $$$ BUY!!! NOW!!! $$$ BUY!!!"
    docs = spark.createDataFrame([(f"{(good, bad)[i % 2]} {i}", i, 0) for i in range(60)], DOCS)
    labels = spark.createDataFrame([(i, 1 - i % 2, "x") for i in range(60)] + [(None, 1, "x"), (3, None, "x")], LABELS)
    odd = spark.createDataFrame([(None, 1, 0), ("", None, 0), ("!", 3, 0), (good * 9000, 4, 0), (bad, 5, 0)], DOCS)
    scores = {r["doc_id"]: r["quality_score"] for r in score_documents(odd, learn_quality(docs, labels)).collect()}
    assert len(scores) == 5 and all(0 <= s <= 1 for s in scores.values())
    assert scores[4] > 0.5 > scores[5]
    assert {r["quality_score"] for r in score_documents(odd, learn_quality(docs, labels.limit(0))).collect()} == {0.5}
