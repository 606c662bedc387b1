"""Language identification with hyperdimensional profiles.

Every byte of a letter has a random vector of -1 and 1. A run of three is bound into one vector by
multiplying the letters' vectors, each permuted by its place; a text bundles (adds up) the vectors of
all its runs. A language's prototype bundles its texts, and a text gets the language whose prototype
has the greatest cosine with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.llm.labelled import held_out
from ratelens.llm.words import chunks, text_bytes

DIMENSIONS = 512
UNKNOWN = "und"

#: Letters by byte: 0 is anything but a letter, a to z follow, then the bytes of characters beyond ASCII.
_LETTERS = np.zeros(256, dtype=np.int64)
_LETTERS[ord("a"):ord("z") + 1] = _LETTERS[ord("A"):ord("Z") + 1] = np.arange(1, 27)
_LETTERS[128:] = np.arange(27, 27 + 128)
_SYMBOLS = 27 + 128


def letter_vectors(dimensions: int = DIMENSIONS) -> list[np.ndarray]:
    """The letters' vectors for the first, second and third place: rolled by two, by one and as they are."""
    base = np.random.default_rng(7).choice(np.array([-1, 1], dtype=np.float32), (_SYMBOLS, dimensions))
    return [np.roll(base, places, axis=1) for places in (2, 1, 0)]


def text_vectors(texts: pa.Array, vectors: list[np.ndarray]) -> np.ndarray:
    """The bundled vector of each text, of length 1; zeros if it has no run of three around a letter."""
    data, offsets = text_bytes(texts)
    out = np.zeros((len(texts), vectors[0].shape[1]), dtype=np.float32)
    # A gap on either side of each text lets its first and last letters count.
    letters = np.zeros(len(data) + len(texts) + 1, dtype=np.int64)
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
    letters[np.arange(len(data)) + owner + 1] = _LETTERS[data]
    place = np.flatnonzero(letters[1:-1]) + 1 if len(letters) > 2 else np.zeros(0, dtype=np.int64)
    if len(place) == 0:
        return out
    run = (letters[place - 1] * _SYMBOLS + letters[place]) * _SYMBOLS + letters[place + 1]
    seen = np.zeros(_SYMBOLS ** 3, dtype=np.int32)
    seen[run] = 1
    runs = np.flatnonzero(seen)
    seen[runs] = np.arange(len(runs))
    text = np.searchsorted(offsets + np.arange(len(offsets)), place - 1, side="right") - 1
    counts = np.bincount(text * len(runs) + seen[run], minlength=len(texts) * len(runs)).reshape(len(texts), -1)
    bound = vectors[0][runs // _SYMBOLS ** 2] * vectors[1][runs // _SYMBOLS % _SYMBOLS] * vectors[2][runs % _SYMBOLS]
    out = counts.astype(np.float32) @ bound
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def learn_languages(docs: DataFrame, dimensions: int = DIMENSIONS) -> tuple[list[str], np.ndarray]:
    """Language names and their prototypes from all rows of ``text`` and ``lang``.

    Rows without a text or language teach nothing. Each task adds up its texts, and Spark adds up the tasks,
    so the driver gets one vector for each language.
    """
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, sums = letter_vectors(dimensions), {}
        for batch in chunks(batches, chunk_bytes=1 << 20):
            found = text_vectors(batch.column("text"), vectors)
            names = batch.column("lang").dictionary_encode()
            index = np.asarray(names.indices)
            for k, name in enumerate(names.dictionary.to_pylist()):
                sums[name] = sums.get(name, 0) + found[index == k].sum(axis=0, dtype=np.float64)
        if sums:
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(sums)), pa.array([x.tolist() for x in sums.values()], pa.list_(pa.float64()))], ["lang", "total"])

    usable = docs.select("text", "lang").where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    sums = (usable.mapInArrow(add_up, "lang string, total array<double>")
            .select("lang", F.posexplode("total").alias("place", "part"))
            .groupBy("lang", "place").agg(F.sum("part").alias("part")).collect())
    names = sorted({row["lang"] for row in sums})
    index = {name: k for k, name in enumerate(names)}
    prototypes = np.zeros((len(names), dimensions))
    for row in sums:
        prototypes[index[row["lang"]], row["place"]] = row["part"]
    return names, (prototypes / np.maximum(np.linalg.norm(prototypes, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def identify_languages(docs: DataFrame, names: list[str], prototypes: np.ndarray) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (the cosine, 0 at least) of every row.

    A null text, a text without a letter, and any text when no language was learned get ``und`` and 0.
    Equal cosines go to the first name in order. Only the texts' columns are read.
    """
    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors = letter_vectors(prototypes.shape[1])
        for batch in chunks(batches, chunk_bytes=1 << 20):
            texts = batch.column("text")
            cosines = text_vectors(texts, vectors) @ prototypes.T if names else np.zeros((len(texts), 1))
            best, score = cosines.argmax(axis=1), np.clip(cosines.max(axis=1), 0, 1).astype(np.float64)
            lettered = np.array([_has_letter(x) for x in texts]) & bool(names)
            found = [names[k] if known else UNKNOWN for k, known in zip(best, lettered)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found, pa.string()), pa.array(np.where(lettered, score, 0.0))],
                ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(identify, f"doc_id {kind}, lang_pred string, score double")


def _has_letter(text: pa.StringScalar) -> bool:
    return text.is_valid and any(map(str.isalpha, text.as_py()))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the documents."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    kept_out = held_out(F.col("doc_id"), 4, 2)
    found = identify_languages(docs, *learn_languages(docs.where(~kept_out)))
    return found.select("doc_id", kept_out.alias("held_out"), "lang_pred", "score")
