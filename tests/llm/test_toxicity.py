import os

import pyarrow as pa
from pyspark.sql import functions as F

from ratelens.llm.toxicity import PASSAGE, cut_passages, document_toxicity, excerpt, learn_toxicity, score_documents, score_texts

DOCS, LABELS = "doc_id long, text string, score int", "doc_id long, toxic int, text string"


def test_held_out_labels_are_predicted(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "toxic")
    counts = {(r["toxic"], r["predicted"]): r["count"] for r in
              document_toxicity(spark, tables).where("held_out").join(labels, "doc_id").groupBy("toxic", "predicted").count().collect()}
    # About 2,400 labelled texts teach the model here; with 5,000 it finds over 95% of the toxic ones.
    assert counts[1, 1] > 0.5 * (counts[1, 1] + counts.get((1, 0), 0))
    assert counts[0, 0] > 0.95 * (counts[0, 0] + counts.get((0, 1), 0))


def test_misspelt_insults_share_n_grams_and_odd_texts_have_a_score(spark):
    # The sentences and labels are made up for the test.
    calm = ["the road to the mill was dry", "we had bread and soup at noon", "a boat came over the lake", "rain fell on the old roof"]
    docs = spark.createDataFrame([(i, calm[i % 4] + (" you nitwit" if i % 8 < 4 else " you see") + f" {i}", 0) for i in range(400)], DOCS)
    labels = spark.createDataFrame([(i, int(i % 8 < 4), "x") for i in range(400)] + [(1, None, "x"), (None, 1, "x")], LABELS)
    model = learn_toxicity(docs, labels)
    fine, insult = score_texts(pa.array(["we had bread you see", "we had bread you nittwit"]), model)
    assert fine < 0.3 < insult
    odd = spark.createDataFrame([(1, None, 0), (2, "", 0), (None, "...", 0), (4, "so dry " * 50000, 0)], DOCS)
    assert all(0 <= r["score"] <= 1 for r in score_documents(odd, model).collect())
    assert score_documents(odd, model).count() == 4
    untaught = learn_toxicity(docs, labels.limit(0))
    assert score_documents(docs, untaught).agg(F.countDistinct("score")).first()[0] == 1


def test_excerpts_of_long_texts_are_whole_passages_from_all_over():
    words = [f"Wé{k}" for k in range(20_050)]
    text = "; ".join(words[:10_000] + ["x" * 50_000] + words[10_000:])
    short = excerpt(text)
    assert len(short.encode()) <= 32 << 10
    # Letters beyond ASCII keep their case.
    numbers = [int(word[2:]) for word in short.replace("w", "W").split()]
    assert numbers == sorted(numbers) and numbers[0] < 3000 and numbers[-1] > 17_000
    whole, part = (cut_passages(pa.array([t])) for t in (text, short))
    sets = lambda p: {tuple(sorted(p.data[p.starts[w]:p.starts[w + 1]].tobytes() for w in p.words[a:b])) for a, b in zip(p.first, p.first[1:])}
    assert sets(part) <= sets(whole) and len(part.text) > 2000 // PASSAGE
    assert excerpt("You see.") == "You see." and excerpt("- " * 50_000) == "" and excerpt("x" * 50_000) == ""
