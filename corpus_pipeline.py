"""Turns raw documents into token ids for training, stage by stage.

Each stage takes what the one before kept. All but the last give documents with the columns that came in.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.llm.bpe import TOKENIZER, encode_documents, load_vocabulary
from ratelens.llm.columns import set_aside
from ratelens.llm.decontaminate import SPAN, mark_passages
from ratelens.llm.near_copies import near_copies
from ratelens.llm.quality import THRESHOLD, learn_quality, score_documents
from ratelens.llm.repeated_spans import remove_repeated_spans
from ratelens.sources.store import job_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, taught by the labelled ones, doesn't reject."""
    model = learn_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_documents(docs, model).where(F.col("quality_score") >= THRESHOLD).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the least id of each group of near copies. Rows without an id can't be told apart and stay."""
    kept = near_copies(docs).where("component_id = doc_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).union(docs.where("doc_id IS NULL").select(docs.columns))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the spans that an earlier one has. Those that keep no word go; the rest of a text stays as it is."""
    aside, own_names = set_aside(docs)
    cut = remove_repeated_spans(aside, layout=True).where("n_removed = 0 OR n_removed < n_words")
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    rest = cut.withColumn("text", text).select(aside.columns).withColumnsRenamed(own_names)
    return rest.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark. Items too short for one, such as a one-word answer, are in many clean texts and drop none."""
    marked = mark_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), shortest=SPAN)
    return marked.where(F.size("hit_words") == 0).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document by the tokenizer file in ``TOKENIZER_DIR``. The texts can be decoded from them."""
    vocabulary = load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return encode_documents(docs, vocabulary).drop("text").withColumn("n_tokens", F.size("token_ids"))


def whole(stage: Callable[[SparkSession, DataFrame, str], DataFrame]) -> Callable[[SparkSession, DataFrame, str], DataFrame]:
    """The stage with all columns of the documents handed on, whatever their names."""
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        aside, own_names = set_aside(docs)
        return stage(spark, aside, sf_dir).withColumnsRenamed(own_names)
    return run_stage


STAGES = [
    ("quality", whole(keep_good)),
    ("near_copies", whole(keep_one_of_each)),
    ("repeated_spans", cut_repeats),
    ("decontamination", whole(keep_uncontaminated)),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents. Each result is written to a new folder under the job root and read again by the next stage."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), uuid.uuid4().hex
    for name, stage in STAGES:
        path = job_path(spark, "corpus_pipeline", folder, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
