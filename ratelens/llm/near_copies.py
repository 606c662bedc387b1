"""Finds all pairs of documents whose sets of word n-grams are alike, and the groups that they form.

Two alike sets must share one of their rarest n-grams, so documents that share none there are never compared. Those
that share one form a cluster. A document can be in several, which stay apart, so that texts put together from the same
few lines don't chain up into one cluster that outgrows the table. In a cluster of many sets n-grams are counted anew,
and it is divided in the same way where that saves work. In what remains, the n-gram sets are stored in a prefix tree,
common n-grams first, and every set walks the tree once: overlaps with a stretch that many sets share are counted once,
and a branch is left as soon as the n-grams that remain can't make up the overlap that is needed. N-grams of one set
alone come last and never count, so pages that share a template but not enough else are told apart where the template ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.llm.checkpoints import checkpoint
from ratelens.llm.components import connected_components
from ratelens.llm.words import SPACED, chunks, gram_hashes, split_words, word_hashes

WORDS = 5
#: Two sets are alike when their intersection is at least this many hundredths of their union.
SIMILAR = 75
#: Hundredths of all n-grams whose documents are counted; a document's rarest ones are sought among them.
COUNTED = 40
#: n-grams in a cluster that one task compares; a larger cluster is cut into blocks of this size.
CLUSTER_GRAMS = 4_000_000
#: Blocks of a cluster whose largest groups are compared in one task.
HEADS = 10_000
#: Bits of a hash by which n-grams are counted. If two n-grams share them, that can only add to what is compared.
BITS = 48
#: Sets that are compared without an attempt to divide them further.
FEW = 50


def gram_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-gram hashes of all texts, in order of text and hash, and where each text's start.

    A text with fewer words has one n-gram of them all, a text without words none. A-Z count as a-z.
    """
    words = split_words(texts, SPACED, lower=True)
    hashes, counts = word_hashes(words), words.counts
    grams, owner = gram_hashes(hashes, WORDS), words.owners()
    inside = owner[:len(grams)] == owner[len(owner) - len(grams):]
    owners, found = [owner[:len(grams)][inside]], [grams[inside]]
    for size in range(1, WORDS):
        short = np.flatnonzero(counts == size)
        owners.append(short)
        found.append(gram_hashes(hashes, size)[words.first[short]] if len(short) else np.zeros(0, dtype=np.uint64))
    owner, grams = np.concatenate(owners), np.concatenate(found)
    order = np.lexsort((grams, owner))
    owner, grams = owner[order], grams[order]
    new = np.ones(len(grams), dtype=bool)
    new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    return grams[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def prefix_length(size):
    """How many of its n-grams, in an order common to all sets, a set of this size has to look at to find each alike one."""
    return size - (size * SIMILAR + 99) // 100 + 1


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's set size, how many of its n-grams are counted, and a 128-bit digest of the set."""
    for batch in chunks(batches):
        grams, first = gram_sets(batch.column("text"))
        sums = [np.concatenate([[np.uint64(0)], np.cumsum(x)])[first] for x in (grams, (grams ^ (grams >> np.uint64(29))) * grams)]
        digest = [(b - a).astype(np.int64) for s in sums for a, b in [(s[:-1], s[1:])]]
        counted = np.concatenate([[0], np.cumsum(_is_counted(grams))])[first]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.diff(first)), pa.array(np.diff(counted)), *map(pa.array, digest)],
            ["doc_id", "n_shingles", "n_counted", "digest_a", "digest_b"])


def _is_counted(grams: np.ndarray) -> np.ndarray:
    return grams < np.uint64((1 << 64) // 100 * COUNTED)


def _emit_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The counted n-grams of each document, and the next ones by hash if those are too few for its prefix."""
    for batch in chunks(batches):
        grams, first = gram_sets(batch.column("text"))
        sizes = np.diff(first)
        place = np.arange(len(grams)) - np.repeat(first[:-1], sizes)
        kept = _is_counted(grams) | (place < np.repeat(prefix_length(sizes), sizes))
        owner = np.repeat(np.arange(len(sizes)), sizes)[kept]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(owner)), pa.array((grams[kept] >> np.uint64(64 - BITS)).astype(np.int64))], ["doc_id", "gram"])


def _clusters(docs: DataFrame, sets: DataFrame, firsts: DataFrame) -> DataFrame:
    """``doc_id`` and ``cluster`` of first copies. Any two that share one of their rarest n-grams have a cluster in common.

    A cluster is named after a document: the least one that has the n-gram among its rarest.

    The common order is: counted n-grams by number of documents, then by hash, then all others by hash.
    """
    grams = docs.mapInArrow(_emit_grams, "doc_id long, gram long")
    shared = grams.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1")
    edge = (1 << 64) // 100 * COUNTED >> (64 - BITS)
    found = (grams.join(shared, "gram").groupBy("doc_id")
             .agg(F.sort_array(F.collect_list(F.struct((F.col("gram") > edge).alias("late"), "n", "gram"))).alias("grams")))
    # N-grams of one document alone come first and lead nowhere, so only what they leave of the prefix counts.
    counted = F.filter("grams", lambda g: ~g["late"])
    room = F.least(F.col("prefix"), F.col("n_counted")) - (F.col("n_counted") - F.size(counted))
    rare = F.concat(F.slice(counted, 1, F.greatest(room, F.lit(0)).cast("int")), F.filter("grams", lambda g: g["late"]))
    prefixes = (found.join(sets.withColumn("prefix", F.expr(f"n_shingles - (n_shingles * {SIMILAR} + 99) div 100 + 1")), "doc_id")
                .join(firsts.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
                .select("doc_id", F.explode(rare).alias("g")).select("doc_id", "g.gram"))
    least = prefixes.groupBy("gram").agg(F.min("doc_id").alias("cluster"), F.max("doc_id").alias("last")).where("cluster < last")
    return prefixes.join(least, "gram").select("doc_id", "cluster").distinct()


def find_root(group: list[int], k: int) -> int:
    """Where ``group`` leads from k in the end. Steps on the way are shortened."""
    while group[k] != k:
        group[k] = k = group[group[k]]
    return k


class Node:
    """A stretch of n-grams that all sets below share. ``owner`` is one of those sets; the others are in its group unless ``mixed``."""

    __slots__ = ("grams", "children", "end", "least", "most", "owner", "mixed")

    def __init__(self, grams: np.ndarray, owner: int, size: int):
        self.grams, self.children, self.end = grams, {}, None
        self.least = self.most = size
        self.owner, self.mixed = owner, False


class PrefixTree:
    """Sets of n-gram ranks in a prefix tree, and the groups of alike sets among them. Only ranks below ``shared`` are in several sets."""

    def __init__(self, sets: list[np.ndarray], n_ranks: int, shared: int):
        self.sets, self.group = sets, list(range(len(sets)))
        self.root = Node(np.zeros(0, dtype=np.int64), 0, len(sets[0]) if sets else 0)
        self.root.mixed = True
        self.held, self.shared = np.zeros(n_ranks, dtype=bool), shared

    def find(self, k: int) -> int:
        return find_root(self.group, k)

    def _settled(self, node: Node, own: int) -> bool:
        """Whether all sets below are in the group of set ``own`` already."""
        if node.mixed:
            below = {self.find(child.owner) for child in node.children.values()} | ({self.find(node.end)} if node.end is not None else set())
            node.mixed = len(below) != 1 or any(child.mixed for child in node.children.values())
        return not node.mixed and self.find(node.owner) == self.find(own)

    def join(self, k: int) -> None:
        """Link set k with every alike set in the tree that isn't in its group yet."""
        own = self.sets[k]
        shared = int(np.searchsorted(own, self.shared))
        self.held[own] = True
        stack = [(self.root, 0, 0)]
        while stack:
            node, overlap, depth = stack.pop()
            if self._settled(node, k):
                continue
            left = shared
            if len(node.grams):
                overlap += int(np.count_nonzero(self.held[node.grams]))
                depth += len(node.grams)
                left -= int(np.searchsorted(own[:shared], node.grams[-1], side="right"))
            if not self._alike(overlap + min(left, node.most - depth), len(own), node.least):
                continue
            if node.end is not None and self._alike(overlap, len(own), len(self.sets[node.end])):
                self.group[self.find(node.end)] = self.find(k)
            # Branches that begin with an n-gram of the set are popped first: they are likelier to be alike.
            stack += [(child, overlap, depth) for first, child in sorted(node.children.items(), key=lambda x: self.held[x[0]])]
        self.held[own] = False

    @staticmethod
    def _alike(overlap: int, size: int, other: int) -> bool:
        return 100 * overlap >= SIMILAR * (size + other - overlap)

    def insert(self, k: int) -> None:
        own, node, at = self.sets[k], self.root, 0
        while True:
            node.least, node.most = min(node.least, len(own)), max(node.most, len(own))
            node.mixed = node.mixed or self.find(node.owner) != self.find(k)
            if at == len(own):
                node.end = k
                return
            child = node.children.get(int(own[at]))
            if child is None:
                child = node.children[int(own[at])] = Node(own[at:], k, len(own))
                child.end = k
                return
            n = min(len(child.grams), len(own) - at)
            apart = np.flatnonzero(child.grams[:n] != own[at:at + n])
            n = int(apart[0]) if len(apart) else n
            if n < len(child.grams):
                upper = Node(child.grams[:n], child.owner, child.least)
                upper.most, upper.mixed = child.most, child.mixed
                child.grams = child.grams[n:]
                upper.children[int(child.grams[0])] = child
                node.children[int(own[at])] = child = upper
            node, at = child, at + n


def _rank(sets: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """The sets with each n-gram replaced by its rank, the commonest first, in order; and how many sets have each."""
    first = np.cumsum([0, *map(len, sets)])
    _, rank, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.argsort(-count, kind="stable")
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    rank = place[rank]
    return [np.sort(rank[a:b]) for a, b in zip(first[:-1], first[1:])], count[order]


def _divide(ranked: list[np.ndarray], shared: int) -> list[np.ndarray]:
    """Numbers of sets, such that any two that share one of their rarest n-grams are together somewhere."""
    rare = [own[len(own) - prefix_length(len(own)):] for own in ranked]
    owner, grams = np.repeat(np.arange(len(rare)), [len(own) for own in rare]), np.concatenate(rare)
    owner, grams = owner[grams < shared], grams[grams < shared]
    order = np.argsort(grams, kind="stable")
    owner, grams = owner[order], grams[order]
    least = owner[np.searchsorted(grams, grams)]
    pairs = np.unique(least * len(ranked) + owner)
    parts = np.split(pairs % len(ranked), np.flatnonzero(np.diff(pairs // len(ranked))) + 1)
    return [part for part in parts if len(part) > 1]


def group_alike(grams: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each set ``grams[first[k]:first[k + 1]]`` the number of one set of its group of linked sets."""
    distinct, sets, same = {}, [], []
    for a, b in zip(first[:-1], first[1:]):
        same.append(distinct.setdefault(grams[a:b].tobytes(), len(sets)))
        if same[-1] == len(sets):
            sets.append(grams[a:b])
    group = list(range(len(sets)))
    todo = [np.array([k for k, own in enumerate(sets) if len(own)], dtype=np.int64)]
    while todo:
        members = todo.pop()
        if len(members) < 2:
            continue
        ranked, count = _rank([sets[k] for k in members])
        shared = int((count > 1).sum())
        if len(members) > FEW:
            parts = _divide(ranked, shared)
            # Worth it only if it leaves at most half of the pairs; copies of one text stay together.
            if 2 * sum(len(part) ** 2 for part in parts) <= len(members) ** 2:
                todo += [members[part] for part in parts]
                continue
        tree = PrefixTree(ranked, len(count), shared)
        for k in range(len(ranked)):
            if k:
                tree.join(k)
            tree.insert(k)
        for k, member in enumerate(members.tolist()):
            group[find_root(group, member)] = find_root(group, int(members[tree.find(k)]))
    roots = np.array([find_root(group, k) for k in same], dtype=np.int64)
    return np.unique(roots, return_index=True)[1][np.searchsorted(np.unique(roots), roots)]


def _link_cluster(table: pa.Table) -> pa.Table:
    """Links from each document of a cluster to one of its group."""
    grams, first = gram_sets(table["text"])
    ids = table["doc_id"].combine_chunks()
    return pa.table({"a": ids, "b": ids.take(pa.array(group_alike(grams, first)))})


def _compare(docs: DataFrame, dealt: DataFrame, *task: str) -> DataFrame:
    """Links ``a``, ``b`` within each task that documents are dealt to."""
    return docs.join(dealt.select("doc_id", *task), "doc_id").groupBy(*task).applyInArrow(_link_cluster, "a long, b long")


def _group_clusters(docs: DataFrame, clusters: DataFrame, cluster_grams: int) -> DataFrame:
    """``node`` and ``component`` of the documents that have a link. ``clusters`` has doc_id, cluster and the number ``n`` of n-grams.

    A cluster that is too large for a task is cut into blocks. Copies of one text then form a group in every block, and one
    document of each such group joins them. Only documents that remain outside the cluster's largest group are compared
    with all other blocks, so many copies of one text aren't compared pair by pair.
    """
    count = lambda grams: F.ceil(F.sum(grams) / cluster_grams).cast("int")
    deal = lambda parts: F.pmod(F.xxhash64("doc_id"), parts).cast("int")
    sizes = clusters.groupBy("cluster").agg(count("n").alias("blocks"))
    dealt = clusters.join(sizes, "cluster").withColumn("block", deal(F.col("blocks")))
    links = checkpoint(_compare(docs, dealt, "cluster", "block"))
    large = checkpoint(dealt.where("blocks > 1").drop("blocks"))
    if large.isEmpty():
        return connected_components(links)

    groups = large.join(links.withColumnRenamed("a", "doc_id"), "doc_id").groupBy("cluster", "block", "b").agg(F.count("*").alias("size"))
    heads = (groups.groupBy("cluster", "block").agg(F.max(F.struct("size", "b"))["b"].alias("doc_id"))
             .withColumn("part", F.floor(F.col("block") / HEADS)))
    links = checkpoint(links.union(_compare(docs, heads, "cluster", "part")))
    joined = connected_components(links).withColumnRenamed("node", "doc_id")
    placed = large.join(joined, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    largest = (placed.groupBy("cluster", "component").agg(F.count("*").alias("size"))
               .groupBy("cluster").agg(F.max(F.struct("size", "component"))["component"].alias("largest")))
    placed = checkpoint(placed.join(largest, "cluster").select("doc_id", "cluster", "n", (F.col("component") != F.col("largest")).alias("outside")))

    # Blocks of documents outside come first. Each is compared with itself and every other block, the others only with those.
    parts = placed.groupBy("cluster").agg(count(F.when(F.col("outside"), F.col("n"))).alias("outer"),
                                          count(F.when(~F.col("outside"), F.col("n"))).alias("inner")).where("outer > 0")
    own = F.when(F.col("outside"), deal(F.col("outer"))).otherwise(F.col("outer") + deal(F.col("inner")))
    last = F.col("outer") - 1 + F.when(F.col("outside"), F.col("inner")).otherwise(0)
    pairs = placed.join(parts, "cluster").select("doc_id", "cluster", own.alias("own"), F.explode(F.sequence(F.lit(0), last)).alias("other"))
    pairs = pairs.select("doc_id", "cluster", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"))
    return connected_components(links.union(_compare(docs, pairs, "cluster", "x", "y")))


def near_copies(docs: DataFrame, cluster_grams: int = CLUSTER_GRAMS) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    ``component_id`` is the least id that links of alike sets lead to, the document's own included. A text without
    words has an empty set and no link. Documents with equal sets are handled as one. Ids should be unique; rows that
    share one count as linked. A row without an id can't lead others to itself, but gets their component. One task
    compares texts of about ``cluster_grams`` n-grams, or twice as many where a cluster has more.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    # A few numbers for each document, needed several times; the texts are too long to go through each time.
    sets = checkpoint(docs.mapInArrow(_describe, "doc_id long, n_shingles long, n_counted long, digest_a long, digest_b long"))
    digest = ["n_shingles", "digest_a", "digest_b"]
    firsts = sets.where("n_shingles > 0").groupBy(*digest).agg(F.min("doc_id").alias("first_id"))
    clusters = checkpoint(_clusters(docs, sets, firsts))
    sizes = sets.groupBy("doc_id").agg(F.max("n_shingles").alias("n"))
    groups = _group_clusters(docs, clusters.join(sizes, "doc_id"), cluster_grams).withColumnRenamed("node", "first_id")
    # Texts without words have no first copy; equal sets share their first copy's component.
    found = firsts.join(groups, "first_id", "left").select(*digest, F.coalesce("component", "first_id").alias("component_id"))
    return sets.join(found, digest, "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return near_copies(spark.read.parquet(f"{tables_dir}/documents.parquet"))
