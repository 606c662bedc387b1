"""Finds hard negatives: vectors of another label that are nearly as close to an anchor as its positives.

Vectors are cut into two halves, and a small codebook for each half puts every vector into one of the cells that pairs of
codewords form. An anchor's product with a half can't exceed that with the codeword plus its length times the radius around
the codeword. A heap visits cells by the sum of these bounds, and the search stops when no further cell can change what was
found. Results are exact. Each task indexes the rows it reads, so vectors aren't shuffled and no cell gathers in one task.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratelens.llm.checkpoints import checkpoint

#: Codewords for each half.
CODEWORDS = 8
#: Vectors, chosen by a hash of their id, that codebooks are made from.
SAMPLE = 5_000
#: Vectors that a task indexes at once.
INDEXED = 50_000
#: Anchors that are sent to every task at once. More of them take further passes over the vectors.
ANCHORS = 16_384


def usable(batch: pa.RecordBatch | pa.Table, dimension: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and vectors of the rows that have all three and only finite components. Short vectors end in zeros."""
    valid = np.ones(batch.num_rows, dtype=bool)
    for name in ("vec_id", "label", "embedding"):
        valid &= batch.column(name).is_valid().to_numpy(zero_copy_only=False)
    batch = batch.filter(pa.array(valid))
    lists = batch.column("embedding")
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    lengths = np.asarray(lists.value_lengths(), dtype=np.int64)
    vectors = np.zeros((len(lengths), dimension))
    vectors[np.arange(dimension) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    finite = np.isfinite(vectors).all(axis=1)
    return tuple(np.asarray(x)[finite] for x in (batch.column("vec_id"), batch.column("label"), vectors))


def _nearest(vectors: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    return np.argmin((codebook ** 2).sum(axis=1) - 2 * vectors @ codebook.T, axis=1)


def learn_codebooks(vectors: np.ndarray, codewords: int = CODEWORDS, rounds: int = 10) -> list[np.ndarray]:
    """A codebook for each half of the vectors, by k-means. Any codebook gives right results; a good one saves visits."""
    books, middle = [], vectors.shape[1] // 2
    for half in (vectors[:, :middle], vectors[:, middle:]):
        book = np.unique(half, axis=0)
        book = book[np.random.default_rng(7).permutation(len(book))[:codewords]] if len(book) else np.zeros((1, half.shape[1]))
        for _ in range(rounds if len(half) else 0):
            code = _nearest(half, book)
            book = np.stack([half[code == k].mean(axis=0) if (code == k).any() else book[k] for k in range(len(book))])
        books.append(book)
    return books


class MultiIndex:
    """Vectors sorted by cell, and by label within it."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, books: list[np.ndarray]):
        ids, first = np.unique(ids, return_index=True)
        labels, vectors = labels[first], vectors[first]
        self.books, self.halves = books, (slice(0, books[0].shape[1]), slice(books[0].shape[1], None))
        codes = [_nearest(vectors[:, half], book) for half, book in zip(self.halves, books)]
        self.radii = [np.full(len(book), -np.inf) for book in books]
        for radii, code, half, book in zip(self.radii, codes, self.halves, books):
            np.maximum.at(radii, code, np.sqrt(((vectors[:, half] - book[code]) ** 2).sum(axis=1)))
        cell = codes[0] * len(books[1]) + codes[1]
        order = np.lexsort((labels, cell))
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.starts = np.searchsorted(cell[order], np.arange(len(books[0]) * len(books[1]) + 1)).tolist()

    def visit(self, anchor: np.ndarray) -> Iterator[tuple[float, int, int]]:
        """The filled cells as places from start to end, each with a bound that no later product exceeds."""
        orders, bounds = [], []
        for book, radii, half in zip(self.books, self.radii, self.halves):
            length = np.sqrt((anchor[half] ** 2).sum())
            used = np.flatnonzero(radii >= 0)
            # The margin is for rounding.
            bound = book[used] @ anchor[half] + length * radii[used] * (1 + 1e-9) + 1e-9 * length * np.sqrt((book[used] ** 2).sum(axis=1))
            order = np.argsort(-bound)
            orders.append(used[order].tolist())
            bounds.append(bound[order].tolist())
        (rows, columns), (high, wide), across = orders, bounds, len(self.books[1])
        heap = [(-high[0] - wide[0], 0, 0)] if rows else []
        while heap:
            bound, i, j = heapq.heappop(heap)
            if j + 1 < len(columns):
                heapq.heappush(heap, (-high[i] - wide[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(rows):
                heapq.heappush(heap, (-high[i + 1] - wide[0], i + 1, 0))
            cell = rows[i] * across + columns[j]
            if self.starts[cell] < self.starts[cell + 1]:
                yield -bound, self.starts[cell], self.starts[cell + 1]


class Best:
    """The ``count`` greatest products whose hundredfold lies between ``low`` and ``high``, equal ones by id."""

    def __init__(self, count: int, low: float = -np.inf, high: float = np.inf):
        self.count, self.low, self.high, self.floor = count, low, high, low / 100
        self.scores, self.ids = np.zeros(0), np.zeros(0, dtype=np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        fits = (100 * scores >= self.low) & (100 * scores <= self.high) & (scores >= self.floor)
        if fits.any():
            fits[fits] = ~np.isin(ids[fits], self.ids)
            scores, ids = np.concatenate([self.scores, scores[fits]]), np.concatenate([self.ids, ids[fits]])
            order = np.lexsort((ids, -scores))[:self.count]
            self.scores, self.ids = scores[order], ids[order]
            if len(order) == self.count:
                self.floor = self.scores[-1]


def search(index: MultiIndex, anchor: np.ndarray, own_id: int, label: int, same: bool, wanted: list[Best]) -> None:
    """Add to each of ``wanted`` the rows of the index with the anchor's label, or with another one."""
    for bound, start, end in index.visit(anchor):
        floor = min(best.floor for best in wanted)
        if bound < floor:
            return
        low, high = (start + np.searchsorted(index.labels[start:end], (label, label + 1))).tolist()
        for a, b in ((low, high),) if same else ((start, low), (high, end)):
            if a < b:
                scores = index.vectors[a:b] @ anchor
                near = np.flatnonzero(scores >= floor)
                near = near[index.ids[a + near] != own_id] if same and len(near) else near
                if len(near):
                    for best in wanted:
                        best.add(scores[near], index.ids[a + near])


def _searcher(shared, dimension: int, same: bool, count: int, indexed: int):
    """Searches all rows of a task for each anchor. ``shared`` has codebooks, anchors and the ranges of products wanted for each."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books, (ids, labels, vectors), ranges = shared.value
        wanted = [[Best(count, low, high) for low, high in own] for own in ranges]

        def run() -> None:
            index = MultiIndex(*(np.concatenate(part) for part in zip(*held)), books)
            for k, own in enumerate(wanted):
                if own:
                    search(index, vectors[k], ids[k], labels[k], same, own)

        held, size = [], 0
        for batch in batches:
            held.append(usable(batch, dimension))
            size += len(held[-1][0])
            if size >= indexed:
                run()
                held, size = [], 0
        if size:
            run()
        found = [(ids[k], number, best) for k, own in enumerate(wanted) for number, best in enumerate(own) if len(best.ids)]
        for k in range(0, len(found), 10_000):
            part = found[k:k + 10_000]
            counts = [len(best.ids) for _, _, best in part]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat([i for i, _, _ in part], counts), pa.int64()), pa.array(np.repeat([n for _, n, _ in part], counts), pa.int32()),
                 pa.array(np.concatenate([best.ids for _, _, best in part]), pa.int64()), pa.array(np.concatenate([best.scores for _, _, best in part]))],
                ["anchor_id", "number", "vec_id", "score"])
    return find


def mine_hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
                        indexed: int = INDEXED, at_once: int = ANCHORS) -> DataFrame:
    """For each anchor and each of its positives the best ``negatives``: anchor_id, positive_id, rank, negative_id and both scores.

    Both tables have ``vec_id``, ``label`` and ``embedding``; other columns are ignored. A score is the inner product with the
    anchor, higher ones come first, and equal ones by id. Positives are the anchor's nearest other vectors of its label,
    negatives those of another label whose score lies between ``low`` and ``high`` percent of the positive's. Fewer are given
    where there are fewer.

    Rows with a null, or a component that is null or not finite, take no part. Vectors shorter than the longest end in
    zeros. Of repeated rows one counts. Scores of whole numbers are exact up to 2^53.
    """
    spark = vectors.sparkSession
    vectors, anchors = (rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>"))
                        for rows in (vectors, anchors))
    total, dimension = vectors.agg(F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(0))).first()
    part = lambda rows, parts: F.pmod(F.xxhash64(rows["vec_id"]), F.lit(parts))
    sample = vectors.where(part(vectors, max(1, total)) < SAMPLE)
    books = learn_codebooks(usable(sample.toArrow(), max(0, dimension))[2])
    blocks, found = max(1, -(-anchors.count() // at_once)), []
    for number in range(blocks):
        ids, labels, points = usable(anchors.where(part(anchors, blocks) == number).toArrow(), max(0, dimension))
        ids, first = np.unique(ids, return_index=True)
        block = ids, labels[first], points[first]

        def best(ranges: list[list[tuple[float, float]]], same: bool, count: int) -> DataFrame:
            shared = spark.sparkContext.broadcast((books, block, ranges))
            own = vectors.mapInArrow(_searcher(shared, dimension, same, count, indexed), "anchor_id long, number int, vec_id long, score double")
            order = Window.partitionBy("anchor_id", "number").orderBy(F.desc("score"), "vec_id")
            return own.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

        near = best([[(-np.inf, np.inf)]] * len(ids), True, positives).select("anchor_id", "rank", "vec_id", "score").toArrow().sort_by(
            [("anchor_id", "ascending"), ("rank", "ascending")]).to_pydict()
        ranges, at = [[] for _ in ids], np.searchsorted(ids, near["anchor_id"]).tolist()
        for k, score in zip(at, near["score"]):
            ranges[k].append((low * score, high * score))
        pairs = spark.createDataFrame(list(zip(near["anchor_id"], [r - 1 for r in near["rank"]], near["vec_id"], near["score"])),
                                      "anchor_id long, number int, positive_id long, positive_score double")
        mined = best(ranges, False, negatives).join(pairs, ["anchor_id", "number"]).select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
        found.append(checkpoint(mined) if blocks > 1 else mined)
    return reduce(DataFrame.union, found)
