"""Removes spans of words that an earlier document has already.

A span of 13 words counts as repeated when the same words stand in a document with a smaller id. Spans are sent to
shards by the smallest hash of the 5-grams in them, so equal spans always meet. Where very many different spans share
that hash, each is sent by a hash of all its words instead. Each shard keeps its text in an FM-index, through which all
of it is streamed: backward search finds, for every span, the earliest document that has it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from ratelens.llm.columns import set_aside
from ratelens.llm.fm_index import FmIndex
from ratelens.llm.words import SPACED, Words, chunks, gram_hashes, gram_places, hash_slices, split_words, text_bytes, word_hashes

SPAN = 13
#: Words of the grams that choose a span's shard.
GRAM = 5
#: Bits kept of a gram's hash. If two grams share them, that can only send a span too many.
BITS = 48
#: Text per shard of the index if every span were repeated.
SHARD_BYTES = 4 << 20
#: One in so many different spans leaves a mark, one of 64, with its anchor. An anchor with over half of the marks is
#: crowded: it has some 44 times as many different spans, 11,000, and their number may grow with the input.
MARKED = 256
#: Most spans in a row that are sent as one piece.
PIECE = 64
_NEVER = np.iinfo(np.int64).max


def _anchors(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Places where spans begin, and the hash by which each is sent to a shard."""
    hashes = word_hashes(words)
    starts, grams = gram_places(words.first, SPAN), gram_hashes(hashes, GRAM)
    least = grams[starts]
    for k in range(1, SPAN - GRAM + 1):
        least = np.minimum(least, grams[starts + k])
    return starts, (least >> np.uint64(64 - BITS)).astype(np.int64)


def _span_hashes(words: Words, starts: np.ndarray) -> np.ndarray:
    """Hash of all the words of each span."""
    return gram_hashes(word_hashes(words), SPAN)[starts]


def _replace_text(batch: pa.RecordBatch, work, kind: pa.DataType) -> pa.RecordBatch:
    texts = pa.array([work(text.as_buffer()) if text.is_valid else None for text in batch.column("text")], kind)
    return pa.RecordBatch.from_arrays([texts if name == "text" else batch.column(name) for name in batch.schema.names], batch.schema.names)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compresses texts one by one: shuffles then write a third less than with their own compression of whole blocks."""
    packer = zstandard.ZstdCompressor(level=1)
    for batch in batches:
        yield _replace_text(batch, packer.compress, pa.binary())


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts again, a few at a time."""
    unpacker = zstandard.ZstdDecompressor()
    for batch in batches:
        for k in range(0, batch.num_rows, 500):
            yield from chunks(iter([_replace_text(batch.slice(k, 500), lambda raw: unpacker.decompress(raw).decode(), pa.string())]))


def _emit_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's anchors, once each, with the marks of their spans."""
    for batch in chunks(batches):
        words = split_words(batch.column("text"))
        starts, anchor = _anchors(words)
        owner = np.searchsorted(words.first, starts, side="right") - 1
        spans = _span_hashes(words, starts)
        marks = np.where(spans % np.uint64(MARKED) == 0, np.uint64(1) << (spans // np.uint64(MARKED) % np.uint64(64)), np.uint64(0)).view(np.int64)
        order = np.lexsort((anchor, owner))
        owner, anchor = owner[order], anchor[order]
        new = np.ones(len(anchor), dtype=bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])
        marks = np.bitwise_or.reduceat(marks[order], np.flatnonzero(new)) if len(new) else marks
        yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(owner[new])), pa.array(anchor[new]), pa.array(marks)], ["doc_id", "anchor", "marks"])


def _emit_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stretches of neighbouring spans with the same anchor, if another document has the anchor too.

    Crowded anchors come inverted, as negative numbers. Their spans get a hash of all their words as anchor, so most are a piece each.
    """
    for batch in _unpacked(batches):
        words = split_words(batch.column("text"))
        starts, anchor = _anchors(words)
        owner = np.searchsorted(words.first, starts, side="right") - 1
        shared = batch.column("anchors")
        pairs = np.stack([np.repeat(np.arange(batch.num_rows), np.asarray(shared.value_lengths().fill_null(0))), np.asarray(shared.flatten())])
        crowded = pairs[1] < 0
        own, asked = anchor ^ (owner << BITS), np.where(crowded, ~pairs[1], pairs[1]) ^ (pairs[0] << BITS)
        if crowded.any():
            anchor = np.where(np.isin(own, asked[crowded]), (_span_hashes(words, starts) >> np.uint64(64 - BITS)).astype(np.int64), anchor)
        kept = np.isin(own, asked)
        starts, anchor, owner = starts[kept], anchor[kept], owner[kept]
        new = np.ones(len(starts), dtype=bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (starts[1:] != starts[:-1] + 1) | (owner[1:] != owner[:-1])
        begin = np.flatnonzero(new)
        new |= (np.arange(len(starts)) - np.repeat(begin, np.diff(np.append(begin, len(starts))))) % PIECE == 0
        begin = np.flatnonzero(new)
        last = starts[np.append(begin[1:], len(starts)) - 1] + SPAN if len(begin) else begin
        # Words with one space between, so that pieces are equal when their words are.
        spaced = np.full(len(words.data) + len(words.starts), ord(" "), dtype=np.uint8)
        spaced[np.arange(len(words.data)) + np.repeat(np.arange(len(words.starts) - 1), np.diff(words.starts))] = words.data
        at = words.starts + np.arange(len(words.starts))
        raw, a, b = spaced.tobytes(), at[starts[begin]], at[last] - 1
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(owner[begin])), pa.array(starts[begin] - words.first[owner[begin]]), pa.array(anchor[begin]),
             pa.array([raw[x:y] for x, y in zip(a.tolist(), b.tolist())], pa.binary()).cast(pa.string())],
            ["doc_id", "start", "anchor", "piece"])


def _emit_different_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each different piece of a batch once, so many copies of a text weigh little more than one.

    With it come the earliest document that has it, and whether ``several`` have it.
    """
    for batch in _emit_pieces(batches):
        found = pa.Table.from_batches([batch]).group_by(["anchor", "piece"]).aggregate([("doc_id", "min"), ("doc_id", "max")])
        several = pc.greater(found["doc_id_max"], found["doc_id_min"])
        yield from pa.table({"anchor": found["anchor"], "piece": found["piece"], "earliest": found["doc_id_min"], "several": several}).to_batches()


def _search_shard(table: pa.Table) -> pa.Table:
    """For each different piece of a shard, the earliest document of each of its spans; pieces that repeat nothing are left out.

    Spans of crowded anchors repeat each other's words, so a shard can have more text than planned. It is then indexed in parts.
    """
    found = table.group_by(["part", "piece"]).aggregate([("earliest", "min"), ("earliest", "max"), ("several", "any")]).combine_chunks()
    several = pc.or_kleene(found["several_any"], pc.greater(found["earliest_max"], found["earliest_min"])).fill_null(False)
    table = pa.table({"piece": found["piece"], "earliest": found["earliest_min"], "several": several})
    part = found["part"].to_numpy() % (table["piece"].nbytes // SHARD_BYTES + 1)
    return pa.concat_tables([_search_part(table.filter(pa.array(part == k))) for k in np.unique(part)])


def _search_part(table: pa.Table) -> pa.Table:
    words = split_words(table["piece"])
    number = np.unique(word_hashes(words), return_inverse=True)[1] + 1
    lengths = words.counts
    # Each piece is followed by a 0, and each of its places has the earliest document with the piece.
    text = np.zeros(len(number) + len(lengths), dtype=np.int64)
    first = words.first[:-1] + np.arange(len(lengths))
    text[np.arange(len(number)) + words.owners()] = number
    earliest = table["earliest"].fill_null(_NEVER).to_numpy()
    least = FmIndex(text, np.repeat(earliest, lengths + 1), SPAN).least(first, lengths)
    spans = lengths - SPAN + 1
    edges = np.concatenate([[0], np.cumsum(spans)])
    repeated = np.add.reduceat(least < np.repeat(earliest, spans), edges[:-1]) > 0
    kept = pa.array(np.flatnonzero(repeated | table["several"].to_numpy()))
    firsts = pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.array(least))
    return pa.table({"piece": table["piece"].take(kept), "firsts": firsts.take(kept)})


def _with_anchors(docs: DataFrame, packed: DataFrame) -> DataFrame:
    """``packed`` with ``anchors``, those that another document has too; crowded ones are inverted."""
    anchors = docs.select("doc_id", "text").mapInArrow(_emit_anchors, "doc_id long, anchor long, marks long")
    shared = (anchors.groupBy("anchor").agg(F.count("*").alias("n"), F.bit_or("marks").alias("marks")).where("n > 1")
              .select("anchor", F.when(F.bit_count("marks") > 32, F.bitwise_not("anchor")).otherwise(F.col("anchor")).alias("sent")))
    wanted = anchors.select("doc_id", "anchor").join(shared, "anchor").groupBy("doc_id").agg(F.collect_list("sent").alias("anchors"))
    # A left join, like that with the result: then Spark shuffles the texts once for all three.
    return packed.join(wanted, "doc_id", "left")


def _repeats(docs: DataFrame, packed: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans``: the places (in words) of all spans that an earlier document has. ``packed`` has the same rows with packed texts."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    asked = _with_anchors(docs, packed)
    # A piece's words determine its anchor, so two hashes of them identify it.
    digests = [F.xxhash64("piece").alias("digest"), F.hash("piece").alias("digest2")]
    pieces = asked.mapInArrow(_emit_pieces, "doc_id long, start long, anchor long, piece string").select("doc_id", "start", *digests)
    # Equal spans have equal anchors, so they meet in one shard, and in one of its parts.
    shard = F.pmod(F.xxhash64("anchor"), F.lit(size // SHARD_BYTES + 1)).alias("shard")
    part = F.shiftrightunsigned(F.xxhash64("anchor"), 48).cast("int").alias("part")
    different = asked.mapInArrow(_emit_different_pieces, "anchor long, piece string, earliest long, several boolean").select(shard, part, "piece", "earliest", "several")
    found = different.groupBy("shard").applyInArrow(_search_shard, "piece string, firsts array<long>").select(*digests, "firsts")
    places = F.filter(F.transform("firsts", lambda f, i: F.when(f < F.col("doc_id"), F.col("start") + i)), lambda x: x.isNotNull())
    return (pieces.join(found, ["digest", "digest2"]).select("doc_id", places.alias("spans")).where(F.size("spans") > 0)
            .groupBy("doc_id").agg(F.flatten(F.collect_list("spans")).alias("spans")))


def _cut_out(texts: pa.Array, words: Words, gone: np.ndarray) -> list[str]:
    """The texts without the stretches of words that are ``gone``; all else stays as it is.

    The separator after a stretch goes too if the same one stands before it, or nothing does.
    """
    data, offsets = text_bytes(texts)
    at, edge = np.flatnonzero(SPACED[data]), np.zeros(len(gone) + 1, dtype=bool)
    edge[words.first] = True
    edge[1:-1] |= gone[1:] != gone[:-1]
    begin, last = np.flatnonzero(gone & edge[:-1]), np.flatnonzero(gone & edge[1:])
    a, b = at[words.starts[begin]], at[words.starts[last + 1] - 1] + 1
    text = np.searchsorted(offsets, a, side="right") - 1
    b += (b < offsets[text + 1]) & ((a == offsets[text]) | (data[a - 1] == data[np.minimum(b, len(data) - 1)]))
    change = np.zeros(len(data) + 1, dtype=np.int8)
    change[a] += 1
    change[b] -= 1
    kept = np.cumsum(change[:-1], dtype=np.int8) == 0
    raw, bounds = data[kept].tobytes(), np.concatenate([[0], np.cumsum(kept)])[offsets].tolist()
    return [raw[x:y].decode() for x, y in zip(bounds[:-1], bounds[1:])]


def _join_words(words: Words, gone: np.ndarray) -> list[str]:
    """The words of each text that aren't ``gone``, one space apart."""
    kept = np.flatnonzero(~gone)
    raw, edge = words.data.tobytes(), words.starts.tolist()
    bounds = np.searchsorted(kept, words.first).tolist()
    kept = kept.tolist()
    return [b" ".join([raw[edge[w]:edge[w + 1]] for w in kept[a:b]]).decode() for a, b in zip(bounds[:-1], bounds[1:])]


def _cut(batches: Iterator[pa.RecordBatch], layout: bool) -> Iterator[pa.RecordBatch]:
    """Takes the words of repeated spans out of the texts."""
    for batch in _unpacked(batches):
        words = split_words(batch.column("text"))
        spans = batch.column("spans")
        owner = np.repeat(np.arange(batch.num_rows), np.asarray(spans.value_lengths().fill_null(0)))
        begin = np.asarray(spans.flatten()) + words.first[owner]
        change = np.zeros(len(words.starts) + SPAN, dtype=np.int64)
        np.add.at(change, begin, 1)
        np.add.at(change, begin + SPAN, -1)
        gone = np.cumsum(change)[:len(words.starts) - 1] > 0
        removed = np.concatenate([[0], np.cumsum(gone)])[words.first]
        texts = _cut_out(batch.column("text"), words, gone) if layout else _join_words(words, gone)
        others = [k for k, name in enumerate(batch.schema.names) if name != "spans"]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(k) for k in others), pa.array(words.counts, pa.int64()), pa.array(np.diff(removed), pa.int64()), pa.array(texts, pa.string())],
            [*(batch.schema.names[k] for k in others), "n_words", "n_removed", "kept_text"])


def remove_repeated_spans(docs: DataFrame, layout: bool = False) -> DataFrame:
    """All columns of ``docs`` with ``n_words``, ``n_removed`` and ``kept_text``, the words that stay, one space apart.

    With ``layout``, ``kept_text`` has the line breaks, indentation and other white space of the text instead.

    Spans are judged on the texts as given, not on what is left of them. A null text has no words, and texts of under
    13 words lose none. Rows without an id lose nothing, and nothing is removed because of them. Ids should be unique:
    rows that share one are cut at the spans of either. Columns of ``docs`` with the new names are replaced.
    """
    docs = docs.drop("n_words", "n_removed", "kept_text")
    columns, (docs, own_names) = docs.columns, set_aside(docs)
    # The join below puts the id first.
    docs = docs.select("doc_id", *(name for name in docs.columns if name != "doc_id")).withColumn("doc_id", F.col("doc_id").cast("long"))
    schema = StructType([*docs.schema.fields, StructField("n_words", LongType()), StructField("n_removed", LongType()), StructField("kept_text", StringType())])
    packed = docs.mapInArrow(_pack, StructType([StructField("text", BinaryType()) if f.name == "text" else f for f in docs.schema.fields]))
    return packed.join(_repeats(docs, packed), "doc_id", "left").mapInArrow(lambda batches: _cut(batches, layout), schema).withColumnsRenamed(own_names).select(
        *columns, "n_words", "n_removed", "kept_text")


def document_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document an earlier one has already, and a digest of the words that stay."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_spans(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
