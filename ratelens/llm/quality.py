"""Quality classification by nearest neighbours among labelled texts.

A text is described by its words, by how often short patterns of character classes occur in it, and by how much it
repeats itself. A singular value decomposition of labelled texts turns that into a short latent vector, in which texts
on the same matter are close. Every text is compared with all labelled vectors, block by block, and its nearest ones vote
with their labels, weighted by cosine; of equally near ones, any may vote.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from ratelens.llm.labelled import held_out, labelled_sample
from ratelens.llm.words import chunks, split_words, text_bytes, word_hashes

#: Most labelled documents to learn from. Their latent vectors are sent to every task: 64 numbers each.
SAMPLE = 6000
LATENT = 64
NEIGHBOURS = 15
THRESHOLD = 0.3

#: Character classes: lower case, upper case, digit, beyond ASCII, control character; every other character is its own.
_CLASSES = np.arange(256)
_CLASSES[ord("a"):ord("z") + 1] = 1
_CLASSES[ord("A"):ord("Z") + 1] = 2
_CLASSES[ord("0"):ord("9") + 1] = 3
_CLASSES[128:] = 1
_CLASSES[:32] = np.where(np.arange(32) == 10, 10, 0)
_KINDS, _CLASSES = np.unique(_CLASSES, return_inverse=True)
_N = len(_KINDS)
#: Words are counted in this many classes by hash, with this weight beside each kind of pattern.
_WORDS, _WEIGHT = 1024, 0.4
#: Shares of repeated words and lines count in this many steps each.
_STEPS = 10


def describe(texts: pa.Array) -> np.ndarray:
    """A row of length 1 for each text: damped counts of class pairs, of pairs one apart and of words, and repetition. Zeros without words."""
    data, offsets = text_bytes(texts)
    classes = _CLASSES[data]
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
    length = np.maximum(np.diff(offsets), 1)[:, None]
    parts = []
    for gap in (1, 2):
        same = owner[gap:] == owner[:-gap]
        pair = (owner[gap:] * _N + classes[gap:]) * _N + classes[:-gap]
        counts = np.bincount(pair[same], minlength=len(texts) * _N * _N).reshape(len(texts), -1)
        parts.append(np.sqrt(counts / length))
    words = split_words(texts)
    hashes, owners = word_hashes(words), words.owners()
    n = np.maximum(words.counts, 1)
    counts = np.bincount(owners * _WORDS + (hashes % np.uint64(_WORDS)).astype(np.int64), minlength=len(texts) * _WORDS)
    parts.append(_WEIGHT * np.sqrt(counts.reshape(len(texts), -1) / n[:, None]))
    beside = np.bincount(owners[1:][(hashes[1:] == hashes[:-1]) & (owners[1:] == owners[:-1])], minlength=len(texts)) / n
    order = np.lexsort((hashes, owners))
    again = (hashes[order][1:] == hashes[order][:-1]) & (owners[order][1:] == owners[order][:-1])
    repeated = np.bincount(owners[order][1:][again], minlength=len(texts)) / n / np.log(n + 2)
    steps = np.arange(_STEPS) / _STEPS
    parts += [0.3 * (share[:, None] > steps) for share in (beside, repeated)]
    rows = np.concatenate(parts, axis=1).astype(np.float32) * (words.counts > 0)[:, None]
    return _unit(rows)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


@dataclass
class QualityModel:
    """Labelled texts in latent space, the way there, and the score of texts that have no words or no neighbour."""

    centre: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    share: float

    def place(self, rows: np.ndarray) -> np.ndarray:
        return _unit((rows - self.centre) @ self.axes)


def fit(rows: np.ndarray, labels: np.ndarray) -> QualityModel:
    """Latent axes and vectors of described texts labelled 0 or 1; with no texts every score is a half."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    kept = rows.any(axis=1)
    rows, n = rows[kept], int(kept.sum())
    centre = rows.mean(axis=0) if n else rows.sum(axis=0)
    rows -= centre
    # Subspace iteration finds the largest singular vectors without a matrix of all pairs of features.
    axes = np.random.default_rng(5).normal(size=(rows.shape[1], LATENT + 16)).astype(np.float32)
    for _ in range(8):
        axes = np.linalg.qr(rows.T @ (rows @ axes))[0] if n else axes
    turned = np.linalg.eigh((rows @ axes).T @ (rows @ axes))[1][:, :-LATENT - 1:-1]
    latent = rows @ (axes @ turned)
    return QualityModel(centre, axes @ turned, _unit(latent), labels[kept].astype(np.float32), float(share))


def score_texts(texts: pa.Array, model: QualityModel) -> np.ndarray:
    """The neighbours' weighted vote, 0 to 1; the share of good labels for a text without words."""
    rows = describe(texts)
    if len(model.vectors) == 0:
        return np.full(len(texts), model.share)
    cosines = model.place(rows) @ model.vectors.T
    k = min(NEIGHBOURS, cosines.shape[1])
    near = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
    weight = np.maximum(np.take_along_axis(cosines, near, axis=1), 1e-6).astype(np.float64) ** 4
    vote = (weight * model.labels[near]).sum(axis=1) / weight.sum(axis=1)
    return np.where(rows.any(axis=1), vote, model.share)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches, chunk_bytes=1 << 20):
        rows = describe(batch.column("text")).astype(np.float16)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([row.tobytes() for row in rows], pa.binary()), batch.column("label")],
                                         ["doc_id", "features", "label"])


def learn_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, folds: int = 5, fold: int = 0) -> QualityModel:
    """Learn ``labels.quality`` from at most ``sample`` documents outside the held-out fold.

    Texts are described where they are. Of each only some 8 KB of features come to the driver, however long it is.
    """
    chosen = labelled_sample(docs, labels, "quality", sample, folds, fold).select(F.col("doc_id").cast("long"), "text", "label")
    rows = chosen.mapInArrow(_describe, "doc_id long, features binary, label int").toArrow().sort_by("doc_id")
    features = np.frombuffer(b"".join(rows["features"].to_pylist()), dtype=np.float16)
    return fit(features.reshape(rows.num_rows, describe(pa.array([""])).shape[1]).astype(np.float32), rows["label"].to_numpy())


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """All columns of ``docs`` and ``quality_score``, from the text alone. Null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, chunk_bytes=1 << 20):
            blocks = [score_texts(batch.column("text")[k:k + 512], shared.value) for k in range(0, batch.num_rows, 512)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(blocks), pa.float64())],
                                             [*batch.schema.names, "quality_score"])

    kept = docs.drop("quality_score")
    return kept.mapInArrow(score, StructType([*kept.schema.fields, StructField("quality_score", DoubleType())]))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, learned from four fifths of the labelled ones."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = learn_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return score_documents(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id"), 5, 0).alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= THRESHOLD).cast("int").alias("predicted"))
