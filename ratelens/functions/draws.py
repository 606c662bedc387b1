"""Repeatable per-key random draws and label assignment.

``rand(seed)`` depends on partitioning and row order, so draws are derived
from a hash of (seed, key) instead: the same key always gets the same draw, on
any cluster layout and in any run.
"""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratelens.functions.columns import col_of

_MANTISSA = 1 << 53


def unit_draw(key: str | Column, seed: int = 42, stream: str = "") -> Column:
    """Uniform draw in [0, 1) from the 64-bit xxHash of (seed, stream, key).

    The low 53 bits of the hash are scaled to a double, so every value has the
    same spacing. ``stream`` separates independent draws for the same key.
    """
    h = F.xxhash64(F.lit(int(seed)), F.lit(stream), col_of(key))
    bits = h.bitwiseAND(F.lit(_MANTISSA - 1))
    return bits.cast("double") / F.lit(float(_MANTISSA))


def first_exceeding(draw: Column, probabilities: list[tuple[str, Column | float]], default: str) -> Column:
    """First label whose cumulative probability exceeds the draw, else ``default``."""
    out = None
    cum = None
    for label, p in probabilities:
        p = p if isinstance(p, Column) else F.lit(float(p))
        cum = p if cum is None else cum + p
        cond = draw < cum
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(default)) if out is not None else F.lit(default)


def assign_weighted(key: str | Column, weights: Mapping[str, float], seed: int = 42) -> Column:
    """Label drawn by weight for each key; the weights must sum to 1."""
    items = list(weights.items())
    total = sum(w for _, w in items)
    if abs(total - 1.0) > 1e-9:
        raise ValueError("weights must sum to 1")
    return first_exceeding(unit_draw(key, seed, "split"), items[:-1], items[-1][0])
