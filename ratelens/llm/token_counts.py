"""Counts tokens without encoding, by a finite-state transducer made from the merge rules.

The transducer reads a word byte by byte. Each transition carries how many tokens the word read so far has
gained, which is less than 0 where bytes join into a longer token. States are compiled when a text first needs them.
Every word starts in the same state, so the state map of a chunk of words is a plain number of tokens, and maps
compose by addition: a prefix sum over the words of many texts gives the count of each text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.llm.bpe import TOKENIZER, WORDS, Memory, Vocabulary, load_vocabulary
from ratelens.llm.words import chunks

#: Transitions that a task keeps before it compiles afresh.
TRANSITIONS = 1_500_000
LIMIT = 512


class Transducer:
    """A state lists the places where a token that isn't complete yet may have begun.

    For each such place it has the bytes read since, as a node of the tree of all tokens, the last token before
    the place, and how many tokens the text up to there has, less those of all that was read. That is all the past
    that later bytes can depend on, so equal states behave alike.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.children: list[dict[int, int]] = [{}]
        self.token: list[int | None] = [None]
        for token, k in vocabulary.ids.items():
            node = 0
            for byte in token:
                if byte not in self.children[node]:
                    self.children[node][byte] = len(self.children)
                    self.children.append({})
                    self.token.append(None)
                node = self.children[node][byte]
            self.token[node] = k
        self.pairs: dict[tuple[int, int], bool] = {}
        self.words = Memory(self.count_word)
        self.cut = regex.compile(WORDS)
        special = "|".join(map(regex.escape, sorted(vocabulary.special, key=len, reverse=True)))
        self.special = regex.compile(special) if special else None
        self._restart()

    def _restart(self) -> None:
        self.states: dict[tuple, int] = {((0, -1, 0),): 0}
        self.members: list[tuple] = [((0, -1, 0),)]
        self.moves: dict[int, tuple[int, int]] = {}

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        """Add the transition from a state by a byte: the next state and the change in the number of tokens."""
        open_places, last, gained = [], None, 0
        for node, before, count in self.members[state]:
            node = self.children[node].get(byte)
            if node is None:
                continue
            token = self.token[node]
            # Only one token can end here: the one that merging would leave beside the token before it.
            if last is None and token is not None and (before < 0 or self._fits(before, token)):
                last, gained = token, count + 1
            if self.children[node]:
                open_places.append((node, before, count))
        members = (*((node, before, count - gained) for node, before, count in open_places), (0, last, 0))
        target = self.states.setdefault(members, len(self.members))
        if target == len(self.members):
            self.members.append(members)
        self.moves[state << 8 | byte] = found = target, gained
        return found

    def _fits(self, a: int, b: int) -> bool:
        found = self.pairs.get((a, b))
        if found is None:
            if len(self.pairs) >= TRANSITIONS:
                self.pairs.clear()
            found = self.pairs[a, b] = self.vocabulary.fits(a, b)
        return found

    def count_word(self, word: str) -> int:
        if len(self.moves) > TRANSITIONS:
            self._restart()
        state = total = 0
        for byte in word.encode():
            state, gained = self.moves.get(state << 8 | byte) or self._compile(state, byte)
            total += gained
        return total


def count_batch(transducer: Transducer, texts: pa.Array) -> np.ndarray:
    """The number of tokens of each text; special tokens in a text count as one each. Null texts have none."""
    counts, ends = [], [0]
    for text in texts:
        for k, part in enumerate(transducer.special.split(text.as_py() or "") if transducer.special else [text.as_py() or ""]):
            counts += [1] * (k > 0)
            counts.extend(map(transducer.words.__getitem__, transducer.cut.findall(part)))
        ends.append(len(counts))
    total = np.concatenate([[0], np.cumsum(np.array(counts, dtype=np.int64))])
    return np.diff(total[ends])


_transducers: dict[int, Transducer] = {}


def _shared_transducer(shared) -> Transducer:
    """This process's transducer, so that tasks after the first find its states compiled."""
    if shared.value is not getattr(_transducers.get(0), "vocabulary", None):
        _transducers[0] = Transducer(shared.value)
    return _transducers[0]


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id``, ``n_bytes`` (of the text in UTF-8) and ``n_tokens`` of every row; zeros for a null text."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = _shared_transducer(shared)
        for batch in chunks(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"),
                                              pa.array(count_batch(transducer, batch.column("text")))], ["doc_id", "n_bytes", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
            .mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long"))


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it is longer than ``LIMIT`` tokens."""
    vocabulary = load_vocabulary(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER))
    counts = count_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"), vocabulary)
    return counts.withColumn("over_limit", F.col("n_tokens") > LIMIT)
