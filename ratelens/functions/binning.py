"""Binning of a numeric measure into labelled buckets and equal-width bands.

Two bucketings of utilization exist and disagree on the edges, so both are kept:

* ``bucket_right_closed``: (lo, hi] bins; values at most the first edge, above
  the last edge, null or NaN get no bucket.
* ``bucket_left_closed``: a first-match ``value < cut`` ladder with a catch-all
  last bin, so edges go to the upper bin and null, NaN and large values land in
  the last one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratelens.functions.columns import col_of, nan_to_null
from ratelens.schema import BAND_HIGH, BAND_LOW, BAND_WIDTH, BUCKET_EDGES, BUCKET_LABELS


def _check(edges, labels):
    if len(edges) != len(labels) + 1:
        raise ValueError("need one more edge than labels")
    if list(edges) != sorted(edges):
        raise ValueError("edges must be increasing")


def bucket_right_closed(c: str | Column, edges=BUCKET_EDGES, labels=BUCKET_LABELS) -> Column:
    """Label of the (lo, hi] bin holding the value, else null."""
    _check(edges, labels)
    v = nan_to_null(c)
    out = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (v > F.lit(lo)) & (v <= F.lit(hi))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def bucket_order_right_closed(c: str | Column, edges=BUCKET_EDGES) -> Column:
    """1-based ordinal of the (lo, hi] bin, else null."""
    v = nan_to_null(c)
    out = None
    for i, (lo, hi) in enumerate(zip(edges[:-1], edges[1:]), start=1):
        cond = (v > F.lit(lo)) & (v <= F.lit(hi))
        out = F.when(cond, F.lit(i)) if out is None else out.when(cond, F.lit(i))
    return out


def label_order(label: str | Column, labels=BUCKET_LABELS) -> Column:
    """Ordinal of a bucket label within ``labels``, 1-based."""
    lab = col_of(label)
    out = None
    for i, name in enumerate(labels, start=1):
        cond = lab == F.lit(name)
        out = F.when(cond, F.lit(i)) if out is None else out.when(cond, F.lit(i))
    return out


def bucket_left_closed(c: str | Column, cuts=BUCKET_EDGES[1:-1], labels=BUCKET_LABELS) -> Column:
    """First label whose cut exceeds the value; the last label catches the rest.

    Written with raw comparisons: a null or NaN value fails every ``<`` test and
    therefore falls through to the last label.
    """
    if len(cuts) + 1 != len(labels):
        raise ValueError("need one more label than cuts")
    v = col_of(c)
    out = None
    for cut, label in zip(cuts, labels):
        cond = F.coalesce(v < F.lit(cut), F.lit(False))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(labels[-1]))


def band_equal_width(c: str | Column, lo: float = BAND_LOW, hi: float = BAND_HIGH,
                     width: float = BAND_WIDTH) -> Column:
    """Band k holds (lo + width (k-1), lo + width k]; band 1 also holds lo.

    Null for null, NaN and values outside [lo, hi].
    """
    v = nan_to_null(c)
    k = F.greatest(F.ceil((v - F.lit(lo)) / F.lit(width)), F.lit(1)).cast("int")
    return F.when((v >= F.lit(lo)) & (v <= F.lit(hi)), k)


def band_low(band: str | Column, lo: float = BAND_LOW, width: float = BAND_WIDTH) -> Column:
    return (F.lit(float(lo)) + (col_of(band) - 1) * F.lit(float(width))).cast("double")


def band_high(band: str | Column, lo: float = BAND_LOW, width: float = BAND_WIDTH) -> Column:
    return (F.lit(float(lo)) + col_of(band) * F.lit(float(width))).cast("double")


def band_label(band: str | Column, lo: float = BAND_LOW, width: float = BAND_WIDTH) -> Column:
    """Display label such as '30-40%'; null for a null band."""
    text = F.format_string("%d-%d%%", band_low(band, lo, width).cast("long"), band_high(band, lo, width).cast("long"))
    return F.when(col_of(band).isNotNull(), text)
