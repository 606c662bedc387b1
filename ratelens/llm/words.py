"""Words, n-grams and their 64-bit hashes, computed with numpy over Arrow text batches.

A batch of texts is handled as one byte array, so the cost per word stays far below that
of a Python loop. Null texts count as empty. Hashes depend on the bytes alone, so they
agree between tasks, executors and runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Text bytes handled at once; a single longer text is still taken whole.
CHUNK_BYTES = 2 << 20

_MASK = (1 << 64) - 1


def _mix_int(x: int) -> int:
    x = (x + 0x9E3779B97F4A7C15) & _MASK
    x = ((x ^ (x >> 30)) * 0xBF58476D1CE4E5B9) & _MASK
    x = ((x ^ (x >> 27)) * 0x94D049BB133111EB) & _MASK
    return x ^ (x >> 31)


_BYTE_CODES = np.array([_mix_int(b) for b in range(256)], dtype=np.uint64)
_POSITION_FACTOR = _mix_int(1001) | 1
_powers = np.ones(1, dtype=np.uint64)

_byte = np.arange(256)
_is_space = (_byte == 0x20) | ((_byte >= 0x09) & (_byte <= 0x0D))
#: Bytes of words that white space separates.
SPACED = ~_is_space
#: Bytes of words made of ASCII letters, digits and every character beyond ASCII.
ALPHANUMERIC = (_byte >= 0x80) | np.isin(_byte, [*range(48, 58), *range(65, 91), *range(97, 123)])
_LOWER = np.where((_byte >= 65) & (_byte <= 90), _byte + 32, _byte).astype(np.uint8)


@dataclass
class Words:
    """The words of a batch of texts: word w is ``data[starts[w]:starts[w + 1]]`` and text d has words ``first[d]`` up to ``first[d + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owners(self) -> np.ndarray:
        """The number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text",
           chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``chunk_bytes`` of text, so memory doesn't follow the length of texts."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        _, offsets = text_bytes(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + chunk_bytes, side="right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


def split_words(texts: pa.Array, kept: np.ndarray = SPACED, lower: bool = False) -> Words:
    """Split texts into runs of the bytes that ``kept`` marks, with A-Z lower-cased on request."""
    data, offsets = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    inside = kept[data]
    before = np.zeros(len(data) + 1, dtype=bool)
    before[1:] = inside
    before[offsets] = False
    begins = np.flatnonzero(inside & ~before[:-1])
    after = np.zeros(len(data) + 1, dtype=bool)
    after[:-1] = inside
    after[offsets] = False
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    starts = np.zeros(len(begins) + 1, dtype=np.int64)
    np.cumsum(ends - begins, out=starts[1:])
    return Words(data[inside], starts, np.searchsorted(begins, offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64-bit values, one to one."""
    x = x + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _position_powers(length: int) -> np.ndarray:
    global _powers
    if len(_powers) < length:
        factors = np.full(max(length, 1024), _POSITION_FACTOR, dtype=np.uint64)
        factors[0] = 1
        _powers = np.cumprod(factors, dtype=np.uint64)
    return _powers


def hash_slices(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each non-empty slice ``data[starts[i]:starts[i + 1]]``."""
    if len(starts) < 2:
        return np.zeros(0, dtype=np.uint64)
    lengths = np.diff(starts)
    position = np.arange(len(data)) - np.repeat(starts[:-1], lengths)
    terms = _BYTE_CODES[data] * _position_powers(int(lengths.max()))[position]
    return mix(np.add.reduceat(terms, starts[:-1]) + lengths.astype(np.uint64))


def word_hashes(words: Words) -> np.ndarray:
    return hash_slices(words.data, words.starts)


def gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` hashes from each place on; grams may run across texts, see ``gram_places``."""
    count = max(0, len(hashes) - size + 1)
    total = np.zeros(count, dtype=np.uint64)
    for k in range(size):
        total += hashes[k:k + count] * np.uint64(_mix_int(2000 + k) | 1)
    return mix(total)


def gram_places(first: np.ndarray, size: int) -> np.ndarray:
    """Places at which ``size`` words follow within one text."""
    total = int(first[-1])
    inside = np.ones(max(0, total - size + 1), dtype=bool)
    for k in range(1, size):
        crossing = first[1:-1] - k
        inside[crossing[(crossing >= 0) & (crossing < len(inside))]] = False
    return np.flatnonzero(inside)
