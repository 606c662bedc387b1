import glob
import os

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ratelens.llm import training_order
from ratelens.llm.bpe import TOKENIZER, load_vocabulary
from ratelens.llm.training_order import permute, read_sequences, write_training_order

SCHEMA = "text string, doc_id long, slot int"


def test_permutation_fills_every_slot_once():
    for size in (1, 2, 3, 5, 64, 1000, 4097):
        slots = permute(np.arange(size), size, key=3)
        assert sorted(slots.tolist()) == list(range(size))
        assert size < 64 or (slots != permute(np.arange(size), size, key=4)).any()


def test_shards_hold_every_text_in_slot_order(spark, tokenizer_dir, scratch):
    path = os.path.join(tokenizer_dir, TOKENIZER)
    vocabulary, library = load_vocabulary(path), Tokenizer.from_file(path)
    texts = [None, "", "one", "many words " * 400, "Été 東京", "x y z " * 30, "one", *(f"text number {k} <|endoftext|> and on" for k in range(60))]
    docs = spark.createDataFrame([(t, i if i != 4 else None, 0) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    docs.write.parquet(f"{scratch}/docs")
    docs = spark.read.parquet(f"{scratch}/docs")
    rows = write_training_order(docs, vocabulary, f"{scratch}/out", length=16, per_shard=10).collect()
    assert sorted(r["slot"] for r in rows) == list(range(len(rows)))
    files = sorted(glob.glob(f"{scratch}/out/shards/part-*"))
    found = {}
    for row in rows:
        with open(files[row["shard"]], "rb") as file:
            file.seek(row["byte_offset"])
            found[row["slot"]] = read_sequences(file.read(33), vocabulary, 16)[0]
    everything = np.concatenate([read_sequences(open(f, "rb").read(), vocabulary, 16) for f in files])
    assert (everything == np.stack([found[k] for k in range(len(rows))])).all()
    end = vocabulary.special["<|endoftext|>"]
    kept = sum(r["n_tokens"] for r in rows)
    expected = [library.encode(t, add_special_tokens=False).ids + [end] for t in texts if t]
    assert kept == sum(map(len, expected))
    assert np.bincount(everything.ravel())[:end].tolist() == np.bincount(np.concatenate(expected), minlength=end + 1)[:end].tolist()
    # Read in the order of the table, the sequences give back every text.
    manifest = {(r["task"], r["place"]): r for r in spark.read.parquet(f"{scratch}/out/sequences").collect()}
    tasks = sorted({t for t, _ in manifest})
    before = dict(zip(tasks, np.cumsum([0, *(sum(t == u for u, _ in manifest) for t in tasks)])))
    joined = [found[int(permute(np.array([before[t] + k]), len(rows), 1)[0])][:manifest[t, k]["n_tokens"]] for t, k in sorted(manifest)]
    kept_texts = [r["text"] for r in docs.select("text", F.spark_partition_id().alias("task")).collect() if r["text"]]
    assert np.concatenate(joined).tolist() == [k for t in kept_texts for k in library.encode(t, add_special_tokens=False).ids + [end]]
    assert {i for r in rows for i in r["doc_ids"]} == {i if i != 4 else None for i, t in enumerate(texts) if t}
    assert write_training_order(docs.limit(0), vocabulary, f"{scratch}/none").count() == 0


def test_a_text_of_millions_of_spaces_is_written(spark, tokenizer_dir, scratch):
    path = os.path.join(tokenizer_dir, TOKENIZER)
    text = "a" + " " * 3_000_000 + "b"
    spark.createDataFrame([(text, 1, 0)], SCHEMA).coalesce(1).write.parquet(f"{scratch}/docs")
    rows = write_training_order(spark.read.parquet(f"{scratch}/docs"), load_vocabulary(path), f"{scratch}/out").collect()
    assert sum(r["n_tokens"] for r in rows) == len(Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids) + 1


def test_files_are_split_alike_when_cores_change(spark, monkeypatch):
    docs = spark.range(10)
    name = "spark.sql.leafNodeDefaultParallelism"
    monkeypatch.setattr(training_order, "_write_training_order", lambda *args: spark.conf.get(name))
    assert write_training_order(docs, None, "") == str(spark.sparkContext.defaultParallelism) and spark.conf.get(name, None) is None
