"""Byte-pair encoding of whole texts, and decoding.

A word is encoded by taking the longest token at each place. Two neighbours are only right if merging their
bytes from scratch would give the same two tokens; otherwise the encoder tries the next shorter token, or steps
back. That yields exactly the tokens of the merge rules. Each task encodes a word once and then looks it up.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from ratelens.llm.words import chunks

#: How byte-level tokenizers cut a text into words before merging.
WORDS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: Words whose tokens a task remembers before it starts afresh.
REMEMBERED = 400_000
TOKENIZER = "byte_bpe_50k.json"


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in tokenizer files: itself if it can be seen, else the next from 256 on."""
    seen = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in seen]
    return {chr(b): b for b in seen} | {chr(256 + k): b for k, b in enumerate(hidden)}


@dataclass
class Vocabulary:
    """Tokens as bytes by id, merges as pairs of ids with the merged id in order of rank, and special tokens by their text."""

    tokens: list[bytes]
    merges: list[tuple[int, int, int]]
    special: dict[str, int]

    @cached_property
    def ids(self) -> dict[bytes, int]:
        special = set(self.special.values())
        return {token: k for k, token in enumerate(self.tokens) if k not in special}

    @cached_property
    def ranks(self) -> dict[tuple[int, int], int]:
        return {(a, b): rank for rank, (a, b, _) in enumerate(self.merges)}

    @cached_property
    def edges(self) -> tuple[dict[int, list[tuple[int, int]]], dict[int, list[tuple[int, int]]]]:
        """The tokens at the right and at the left edge of each token while it is merged, each with the rank that uses it up."""
        right, left, never = {}, {}, len(self.merges)
        for k in range(len(self.tokens)):
            right[k], left[k] = [(k, never)], [(k, never)]
        for rank, (a, b, merged) in enumerate(self.merges):
            right[merged] = [(merged, never), (b, rank), *right[b][1:]]
            left[merged] = [(merged, never), (a, rank), *left[a][1:]]
        return right, left

    def fits(self, a: int, b: int) -> bool:
        """Whether the bytes of two tokens merge into these two tokens again.

        They don't if some merge across the border comes before the merges that use up its two sides.
        Of equal ranks the left one goes first.
        """
        right, left = self.edges
        for x, x_used in right[a]:
            for y, y_used in left[b]:
                rank = self.ranks.get((x, y))
                if rank is not None and rank < x_used and rank <= y_used:
                    return False
        return True


def load_vocabulary(path: str) -> Vocabulary:
    """Read a byte-level BPE file of the tokenizers library."""
    with open(path, encoding="utf-8") as file:
        model = json.load(file)
    letters, vocabulary = _byte_letters(), model["model"]["vocab"]
    special = {token["content"]: token["id"] for token in model["added_tokens"]}
    tokens = [b""] * (max([*vocabulary.values(), *special.values()]) + 1)
    for text, k in vocabulary.items():
        tokens[k] = bytes(letters[c] for c in text)
    for text, k in special.items():
        tokens[k] = text.encode()
    merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in model["model"]["merges"]]
    return Vocabulary(tokens, merges, special)


class Memory(dict):
    """Remembers what ``work`` gave for a word, for a bounded number of words."""

    def __init__(self, work: Callable[[str], object]):
        super().__init__()
        self.work = work

    def __missing__(self, word: str):
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = found = self.work(word)
        return found


class TextEncoder:
    """Cuts texts into words and special tokens, and puts together what ``encode_word`` gives for each word."""

    def __init__(self, vocabulary: Vocabulary, encode_word: Callable[[str], list[int]]):
        self.vocabulary = vocabulary
        self.words = Memory(lambda word: np.array(encode_word(word), dtype=np.int32).tobytes())
        split = "|".join(map(regex.escape, sorted(vocabulary.special, key=len, reverse=True)))
        self.special = regex.compile(f"({split})") if split else None
        self.cut = regex.compile(WORDS)

    def encode(self, text: str) -> np.ndarray:
        """The token ids of a text. Special tokens in it are taken as such."""
        parts = self.special.split(text) if self.special else [text]
        found = [np.int32(self.vocabulary.special[part]).tobytes() if k % 2 else b"".join(map(self.words.__getitem__, self.cut.findall(part)))
                 for k, part in enumerate(parts)]
        return np.frombuffer(b"".join(found), dtype=np.int32)


class Encoder(TextEncoder):
    """Encodes words by longest matches and backtracking."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__(vocabulary, lambda word: self.encode_word(word.encode()))
        self.matcher = ahocorasick.Automaton()
        for token, k in vocabulary.ids.items():
            self.matcher.add_word(token.decode("latin-1"), k)
        self.matcher.make_automaton()
        self.reach = max(map(len, vocabulary.ids))
        # The longest other token that a token starts with; every byte is a token, so only bytes have none.
        self.shorter = {k: next((vocabulary.ids[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in vocabulary.ids), None)
                        for token, k in vocabulary.ids.items()}
        self.pairs: dict[tuple[int, int], bool] = {}

    def _fits(self, a: int, b: int) -> bool:
        found = self.pairs.get((a, b))
        if found is None:
            if len(self.pairs) >= 4 * REMEMBERED:
                self.pairs.clear()
            found = self.pairs[a, b] = self.vocabulary.fits(a, b)
        return found

    def encode_word(self, word: bytes) -> list[int]:
        whole = self.vocabulary.ids.get(word)
        if whole is not None:
            return [whole]
        letters, tokens = word.decode("latin-1"), self.vocabulary.tokens
        # No token reaches further, and a search takes in all the text that it is given.
        longest = lambda place: next(self.matcher.iter_long(letters[place:place + self.reach]))[1]
        taken, place, dead = [], 0, set()
        token = longest(0) if word else None
        while place < len(word):
            while token is not None:
                end = place + len(tokens[token])
                if end not in dead and (not taken or self._fits(taken[-1], token)):
                    break
                token = self.shorter[token]
            if token is None:  # nothing fits from here, so the token before must be shorter
                dead.add(place)
                token = taken.pop()
                place -= len(tokens[token])
                token = self.shorter[token]
            else:
                taken.append(token)
                place = end
                token = longest(place) if place < len(word) else None
        return taken


_encoders: dict[int, Encoder] = {}


def shared_encoder(shared) -> Encoder:
    """This process's encoder for a broadcast vocabulary, so that tasks after the first find it ready."""
    if shared.value is not getattr(_encoders.get(0), "vocabulary", None):
        _encoders[0] = Encoder(shared.value)
    return _encoders[0]


def encode_batch(encoder: Encoder, texts: pa.Array) -> pa.ListArray:
    """Token ids of each text; a null text has none."""
    found = [encoder.encode(text.as_py()) if text.is_valid else np.zeros(0, dtype=np.int32) for text in texts]
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(found)))


def _with(frame: DataFrame, name: str, kind) -> StructType:
    return StructType([*(f for f in frame.schema.fields if f.name != name), StructField(name, kind)])


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """All columns of ``docs`` and ``token_ids``, which replaces a column of that name. Null and empty texts have no tokens."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(shared)
        for batch in chunks(batches):
            yield pa.RecordBatch.from_arrays([*batch.columns, encode_batch(encoder, batch.column("text"))], [*batch.schema.names, "token_ids"])

    return docs.drop("token_ids").mapInArrow(encode, _with(docs, "token_ids", ArrayType(IntegerType(), False)))


def decode_batch(token_ids: pa.ListArray, data: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Texts of token ids: token k is ``data[starts[k]:starts[k + 1]]``. Bytes that aren't UTF-8 become U+FFFD."""
    ids = np.asarray(token_ids.flatten())
    lengths = starts[ids + 1] - starts[ids]
    ends = np.cumsum(lengths)
    at = np.arange(lengths.sum()) + np.repeat(starts[ids] - ends + lengths, lengths)
    raw, total = data[at].tobytes(), np.concatenate([[0], ends])
    sizes = np.asarray(token_ids.value_lengths().fill_null(0))
    edges = total[np.concatenate([[0], np.cumsum(sizes)])].tolist()
    return pa.array([raw[a:b].decode("utf-8", errors="replace") for a, b in zip(edges[:-1], edges[1:])], pa.string())


def decode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """All columns of ``docs`` and ``decoded``, the text of ``token_ids``, which replaces a column of that name. Null ids give an empty text."""
    data = np.frombuffer(b"".join(vocabulary.tokens), dtype=np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast((data, np.concatenate([[0], np.cumsum([len(t) for t in vocabulary.tokens])])))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 256):
                part = batch.slice(k, 256)
                yield pa.RecordBatch.from_arrays([*part.columns, decode_batch(part.column("token_ids"), *shared.value)], [*part.schema.names, "decoded"])

    return docs.drop("decoded").mapInArrow(decode, _with(docs, "decoded", StringType()))


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document and decode it again: token count and digests of the ids and of the decoded text."""
    vocabulary = load_vocabulary(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER))
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    encoded = encode_documents(docs, vocabulary).drop("text")
    return decode_documents(encoded, vocabulary).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
