"""Finds passages of a benchmark in documents by winnowing.

In every window of neighbouring k-grams the one with the smallest hash is kept as a fingerprint. Two texts
that share a long enough span share a window, and so a fingerprint. Where a document's fingerprint is also one
of the benchmark's, the match is extended word by word in both directions, which settles what is really shared. As
every shared span has a fingerprint of its own, no match has to be extended further than one span reaches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.llm.checkpoints import checkpoint
from ratelens.llm.words import ALPHANUMERIC, chunks, gram_hashes, gram_places, mix, split_words, word_hashes

#: Words in a row that count as a benchmark passage; a shorter item counts as a whole.
SPAN = 10
#: Benchmark text that is sent to every task at once. A larger benchmark takes one pass over the documents for each such block.
BLOCK_BYTES = 32 << 20
#: Matches of a document's place with a benchmark place that are extended at once.
MATCHES = 1 << 18


def winnow(hashes: np.ndarray, first: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the fingerprints that texts sharing ``span`` words are sure to share.

    Text t has the word hashes ``hashes[first[t]:first[t + 1]]``. All k-grams that tie for the smallest hash are kept.
    """
    size = (span + 1) // 2
    window = span - size + 1
    grams, starts = gram_hashes(hashes, size), gram_places(first, span)
    if len(starts) == 0:
        return starts, np.zeros(0, dtype=np.uint64)
    least = grams[starts]
    for k in range(1, window):
        least = np.minimum(least, grams[starts + k])
    kept = np.zeros(len(grams), dtype=bool)
    for k in range(window):
        kept[starts[grams[starts + k] == least] + k] = True
    places = np.flatnonzero(kept)
    return places, grams[places]


@dataclass
class Block:
    """Benchmark items: their ids, word hashes, and by span the sorted fingerprints with their places."""

    ids: list[str | None]
    hashes: np.ndarray
    first: np.ndarray
    prints: dict[int, tuple[np.ndarray, np.ndarray]]


def _surroundings(hashes: np.ndarray, first: np.ndarray, places: np.ndarray, span: int) -> np.ndarray:
    """A hash of the item that each place lies in and of all words there that a span around the place can reach."""
    item = np.searchsorted(first, places, side="right") - 1
    found = mix(item.astype(np.uint64))
    for step in range(1 - span, span):
        at = places + step
        inside = (at >= first[item]) & (at < first[item + 1])
        found = mix(found ^ np.where(inside, hashes[np.where(inside, at, 0)], np.uint64(0)))
    return found


def index_items(ids: list[str | None], texts: list[str | None], shortest: int = 1) -> Block:
    """Items of ``SPAN`` words or more are indexed together, shorter ones by their length if they have ``shortest`` words."""
    words = split_words(pa.array(texts, pa.string()), ALPHANUMERIC, lower=True)
    hashes, spans, prints = word_hashes(words), np.minimum(words.counts, SPAN), {}
    for span in np.unique(spans[spans >= shortest]).tolist():
        places, found = winnow(hashes, words.first, span)
        own = spans[np.searchsorted(words.first, places, side="right") - 1] == span
        places, found = places[own], found[own]
        # Places of an item with the same words around them lead to the same matches, so one of them is enough.
        one = np.unique(_surroundings(hashes, words.first, places, span), return_index=True)[1]
        one = one[np.lexsort((places[one], found[one]))]
        prints[span] = found[one], places[one]
    return Block(ids, hashes, words.first, prints)


def _extend(hashes: np.ndarray, first: np.ndarray, place: np.ndarray, block: Block, at: np.ndarray, span: int) -> tuple[np.ndarray, ...]:
    """How far each match of a document's place with a benchmark place reaches, up to a span: text, start and end in the document, item."""
    text = np.searchsorted(first, place, side="right") - 1
    item = np.searchsorted(block.first, at, side="right") - 1
    reach = []
    for step, room in ((-1, np.minimum(place - first[text], at - block.first[item])),
                       (1, np.minimum(first[text + 1] - place, block.first[item + 1] - at) - 1)):
        room, far, active = np.minimum(room, span - 1), np.zeros(len(place), dtype=np.int64), np.arange(len(place))
        while len(active := active[far[active] < room[active]]):
            move = step * (far[active] + 1)
            active = active[hashes[place[active] + move] == block.hashes[at[active] + move]]
            far[active] += 1
        reach.append(far)
    return text, place - reach[0], place + reach[1] + 1, item


def find_passages(texts: pa.Array, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where each text's words start, whether each word lies in a passage, and the different pairs of text and item that share one.

    A phrase that many items have and a text repeats gives a match for every pair of places, so only a slice of them is held at a time.
    """
    words = split_words(texts, ALPHANUMERIC, lower=True)
    hashes, pairs = word_hashes(words), np.zeros(0, dtype=np.int64)
    change = np.zeros(len(hashes) + 1, dtype=np.int64)
    for span, (known, places) in block.prints.items():
        own, prints = winnow(hashes, words.first, span)
        begin = np.searchsorted(known, prints, side="left")
        edges = np.concatenate([[0], np.cumsum(np.searchsorted(known, prints, side="right") - begin)])
        for low in range(0, int(edges[-1]), MATCHES):
            match = np.arange(low, min(low + MATCHES, int(edges[-1])))
            print_of = np.searchsorted(edges, match, side="right") - 1
            place, at = own[print_of], places[begin[print_of] + match - edges[print_of]]
            # A match can be chance, one word apart or a hash of two grams, so the first word is compared too.
            same = hashes[place] == block.hashes[at]
            hits = np.stack(_extend(hashes, words.first, place[same], block, at[same], span))
            text, start, end, item = hits[:, hits[2] - hits[1] >= span]
            np.add.at(change, start, 1)
            np.add.at(change, end, -1)
            pairs = np.union1d(pairs, text * len(block.ids) + item)
    return words.first, np.cumsum(change[:-1]) > 0, *np.divmod(pairs, max(1, len(block.ids)))


def _blocks(benchmark: DataFrame, block_bytes: int, shortest: int) -> Iterator[Block]:
    ids, texts, size = [], [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").where("text is not null").toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1])
        if size >= block_bytes:
            yield index_items(ids, texts, shortest)
            ids, texts, size = [], [], 0
    yield index_items(ids, texts, shortest)


def mark_passages(docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES, shortest: int = 1) -> DataFrame:
    """All columns of ``docs`` with ``n_words``, ``hit_words`` and ``items``.

    ``hit_words`` are the numbers of the words that lie in a benchmark passage, ``items`` the ids of the items
    with such a passage, sorted as strings. Null texts have no words. Items of under ``shortest`` words match nothing; the
    passages of items without an id count, but aren't named. Columns of ``docs`` with these names are replaced.
    """
    marked = docs.drop("n_words", "hit_words", "items").withColumns({
        "n_words": F.lit(0).cast("long"), "hit_words": F.array().cast("array<int>"), "items": F.array().cast("array<string>")})
    schema, context = marked.schema, docs.sparkSession.sparkContext
    for number, block in enumerate(_blocks(benchmark, block_bytes, shortest)):
        marked = checkpoint(marked) if number else marked
        marked = marked.mapInArrow(_marker(context.broadcast(block)), schema)
    return marked


def _marker(shared):
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            first, inside, text, item = find_passages(batch.column("text"), shared.value)
            hits, items = batch.column("hit_words").to_pylist(), batch.column("items").to_pylist()
            for t in np.unique(text).tolist():
                own = inside[first[t]:first[t + 1]]
                own[hits[t]] = True
                hits[t] = np.flatnonzero(own)
                items[t] = sorted({*items[t], *(shared.value.ids[k] for k in item[text == t])} - {None})
            columns = {"n_words": pa.array(np.diff(first), pa.int64()), "hit_words": pa.array(hits, pa.list_(pa.int32())),
                       "items": pa.array(items, pa.list_(pa.string()))}
            yield pa.RecordBatch.from_arrays([columns.get(name, batch.column(name)) for name in batch.schema.names], batch.schema.names)
    return mark


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document lie in passages of the benchmark, and of which items."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    marked = mark_passages(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return marked.select(
        "doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.size("hit_words") > 0).alias("contaminated"))
