"""Writes token sequences in the order in which a model is to be trained on them.

Texts are encoded, joined with an end token between them and cut into sequences of one length. A keyed permutation
gives each sequence a slot among all of them, and each range of slots becomes one file. Every sequence takes the same
number of bytes, so a reader finds any slot by multiplication, reads in order, and resumes wherever it stopped.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.llm.bpe import TOKENIZER, Vocabulary, load_vocabulary, shared_encoder
from ratelens.llm.words import chunks
from ratelens.sources.store import job_path

#: Tokens in a sequence.
LENGTH = 1024
#: Sequences in a shard: 16 MB of tokens.
PER_SHARD = 8192
END = "<|endoftext|>"
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_ROUNDS = 6


def permute(places: np.ndarray, size: int, key: int) -> np.ndarray:
    """Where a permutation of ``size`` places, chosen by ``key``, puts each place.

    A Feistel network permutes the next power of four; places that land outside walk on until they are inside.
    """
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)
    keys = np.random.SeedSequence(key).generate_state(_ROUNDS, np.uint64)

    def network(x: np.ndarray) -> np.ndarray:
        left, right = x >> np.uint64(half), x & mask
        for k in keys:
            mixed = (right + k) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ (mixed >> np.uint64(40) & mask)
        return left << np.uint64(half) | right

    moved = network(places.astype(np.uint64))
    while len(outside := np.flatnonzero(moved >= np.uint64(size))):
        moved[outside] = network(moved[outside])
    return moved.astype(np.int64)


def token_type(vocabulary: Vocabulary) -> np.dtype:
    return np.dtype("<u2" if len(vocabulary.tokens) <= 1 << 16 else "<u4")


def _encode(text: str, library: tiktoken.Encoding, shared) -> np.ndarray:
    """The tokens of a text. The library gives up on very long runs of white space; the slower encoder gives the same ids for them."""
    try:
        return library.encode_to_numpy(text, allowed_special="all")
    except ValueError:
        return shared_encoder(shared).encode(text)


def _packer(shared, length: int):
    """Cuts a task's texts into sequences. Gives the task, the place in it, the tokens, how many aren't padding, and the texts' ids."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        library = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=vocabulary.ids, special_tokens=vocabulary.special)
        kind = token_type(vocabulary)
        end, task, place = np.array([vocabulary.special[END]], dtype=kind), TaskContext.get().partitionId(), 0
        tokens, ids, edges = [], [], [0]

        def cut(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal tokens, ids, edges, place
            joined, count = np.concatenate([*tokens, end[:0]]), edges[-1] // length
            used = [min(length, edges[-1] - k * length) for k in range(count + (last and edges[-1] % length > 0))]
            if len(used) > count:
                joined = np.concatenate([joined, np.repeat(end, length - used[-1])])
            begin = np.arange(len(used)) * length
            low, high = np.searchsorted(edges, begin, side="right") - 1, np.searchsorted(edges, begin + used, side="left")
            raw, size = joined.tobytes(), length * kind.itemsize
            if used:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([task] * len(used), pa.int64()), pa.array(range(place, place + len(used)), pa.int64()),
                     pa.array([raw[k * size:(k + 1) * size] for k in range(len(used))], pa.binary()), pa.array(used, pa.int64()),
                     pa.array([ids[a:b] for a, b in zip(low, high)], pa.list_(pa.int64()))], ["task", "place", "tokens", "n_tokens", "doc_ids"])
            place += len(used)
            if not last:
                tokens, rest = [joined[count * length:]], edges[-1] - count * length
                ids, edges = (ids[-1:], [0, rest]) if rest else ([], [0])

        for batch in chunks(batches):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                if text:
                    tokens += [_encode(text, library, shared).astype(kind), end]
                    ids.append(doc_id)
                    edges.append(edges[-1] + len(tokens[-2]) + 1)
            yield from cut(last=False)
        yield from cut(last=True)
    return pack


def _placer(counts: dict[int, int], key: int, per_shard: int):
    """Gives sequences their slots. Fails if a task doesn't hold what was counted, which would leave gaps."""
    tasks = sorted(counts)
    before = dict(zip(tasks, np.concatenate([[0], np.cumsum([counts[t] for t in tasks])]).tolist()))
    total = sum(counts.values())

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, int] = {}
        for batch in batches:
            task, at = batch.column("task").to_numpy(), batch.column("place").to_numpy()
            for t, n in zip(*np.unique(task, return_counts=True)):
                seen[t] = seen.get(t, 0) + int(n)
            if any(n > counts.get(t, 0) for t, n in seen.items()):
                raise RuntimeError("the table was split in another way than when its sequences were counted; run the job again")
            slot = permute(np.array([before[t] for t in task.tolist()], dtype=np.int64) + at, total, key)
            yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array((slot // per_shard).astype(np.int32)), *batch.columns[2:]],
                                             ["slot", "shard", *batch.schema.names[2:]])
    return place


@contextmanager
def _same_splits(spark: SparkSession) -> Iterator[None]:
    """Files are split in the same way throughout, whatever executors come and go. Spark would go by the cores it has just then."""
    name = "spark.sql.leafNodeDefaultParallelism"
    before = spark.conf.get(name, None)
    spark.conf.set(name, before or spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.set(name, before) if before else spark.conf.unset(name)


def write_training_order(docs: DataFrame, vocabulary: Vocabulary, path: str, key: int = 1, length: int = LENGTH,
                         per_shard: int = PER_SHARD) -> DataFrame:
    """Write all sequences below ``path`` and return where each went: ``slot``, ``shard``, ``byte_offset``, ``n_tokens``, ``doc_ids``.

    File number s of ``path/shards`` holds slots from ``s * per_shard`` on. A sequence is ``length`` tokens and a line
    break; tokens are little-endian and of ``token_type``. ``n_tokens`` leaves out the end tokens that fill up a task's last
    sequence. Null and empty texts aren't written. The same table, key and settings give the same files. Sequences are
    counted first and then made again, which takes less room than to keep them twice. So ``docs`` should come straight
    from files: after a join or another shuffle its rows may come in another order the second time.
    """
    with _same_splits(docs.sparkSession):
        return _write_training_order(docs, vocabulary, path, key, length, per_shard)


def _write_training_order(docs: DataFrame, vocabulary: Vocabulary, path: str, key: int, length: int, per_shard: int) -> DataFrame:
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(vocabulary)
    packed = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _packer(shared, length), "task long, place long, tokens binary, n_tokens long, doc_ids array<long>")
    packed.drop("tokens").write.parquet(f"{path}/sequences")
    manifest = spark.read.parquet(f"{path}/sequences")
    counts = {row["task"]: row["n"] for row in manifest.groupBy("task").agg(F.count("*").alias("n")).collect()}
    place, total = _placer(counts, key, per_shard), sum(counts.values())
    placed = packed.select("task", "place", "tokens").mapInArrow(place, "slot long, shard int, tokens binary")
    (placed.repartitionById(max(1, -(-total // per_shard)), "shard").sortWithinPartitions("slot")
     .select(F.col("tokens").cast("string")).write.option("lineSep", "\n").text(f"{path}/shards"))
    stride = length * token_type(vocabulary).itemsize + 1
    return (manifest.select("task", "place", "n_tokens", "doc_ids")
            .mapInArrow(place, "slot long, shard int, n_tokens long, doc_ids array<long>")
            .select("slot", "shard", (F.col("slot") % per_shard * stride).alias("byte_offset"), "n_tokens", "doc_ids"))


def read_sequences(raw: bytes, vocabulary: Vocabulary, length: int = LENGTH) -> np.ndarray:
    """The sequences in bytes of a shard that begin and end at a multiple of the stride, one in a row."""
    kind = token_type(vocabulary)
    rows = np.frombuffer(raw, dtype=np.uint8).reshape(-1, length * kind.itemsize + 1)
    return np.ascontiguousarray(rows[:, :-1]).view(kind)


def document_training_order(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the sequences of all documents to a new folder under the job root and return where each went."""
    vocabulary = load_vocabulary(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER))
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return write_training_order(docs, vocabulary, job_path(spark, "training_order", uuid.uuid4().hex))
