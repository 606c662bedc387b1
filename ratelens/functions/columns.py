"""Scalar column expressions: outcome flags, percent rates, NaN handling, UTC dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratelens.schema import CANCELLED


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null, so means, bins and comparisons treat it as missing."""
    c = col_of(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def outcome_flag(c: str | Column = "outcome_status", value: str = CANCELLED) -> Column:
    """True exactly when the value equals ``value`` (case and spaces matter).

    A null status is not a match, so the flag is never null and every row stays
    in the denominator of a rate.
    """
    return col_of(c).eqNullSafe(F.lit(value))


def is_cancelled(c: str | Column = "outcome_status") -> Column:
    return outcome_flag(c, CANCELLED)


def normalized_text(c: str | Column) -> Column:
    """Trimmed, lower-cased text for comparisons that ignore case and padding."""
    return F.lower(F.trim(col_of(c)))


def is_cancelled_loose(c: str | Column = "outcome_status") -> Column:
    """Cancelled in any case or padding, including the 'Canceled' spelling; null is not."""
    return F.coalesce(normalized_text(c).isin("cancelled", "canceled"), F.lit(False))


def share(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as a double, null when the denominator is 0."""
    return F.try_divide(col_of(numerator).cast("double"), col_of(denominator).cast("double"))


def percent(numerator: str | Column, denominator: str | Column) -> Column:
    """100 times the share, unrounded (divide first, then multiply)."""
    return share(numerator, denominator) * F.lit(100.0)


def round_half_even(c: str | Column, scale: int = 1) -> Column:
    return F.bround(col_of(c), scale)


def round_half_up(c: str | Column, scale: int = 1) -> Column:
    """Half away from zero, as SQL's ROUND does."""
    return F.round(col_of(c), scale)


def rate_pct(numerator: str | Column, denominator: str | Column, scale: int | None = 1,
             half_even: bool = True) -> Column:
    """Percent rate rounded to ``scale`` decimals (None keeps it unrounded)."""
    p = percent(numerator, denominator)
    if scale is None:
        return p
    return round_half_even(p, scale) if half_even else round_half_up(p, scale)


def utc_date(c: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session time zone."""
    days = F.floor(F.unix_micros(col_of(c)) / F.lit(86_400_000_000)).cast("int")
    return F.date_from_unix_date(days)


def clamp(c: str | Column, lo: float = 0.0, hi: float = 100.0) -> Column:
    """Caps a measure to [lo, hi]; null and NaN stay null."""
    v = nan_to_null(c)
    return F.when(v < lo, F.lit(float(lo))).when(v > hi, F.lit(float(hi))).otherwise(v)
