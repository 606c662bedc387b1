"""Segment filters, support guards and severity labels."""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelens.functions.columns import col_of
from ratelens.schema import MIN_CELL_N, SEVERITY_HIGH, SEVERITY_LABELS, SEVERITY_LOW


def filter_segments(df: DataFrame, selection: Mapping[str, Sequence[str] | None]) -> DataFrame:
    """Keeps rows whose value of every selected column is in its list.

    ``None`` stands for every value but null. Comparison is exact; a null value
    never matches and an empty list keeps nothing. The IN-lists are plain
    predicates, so Parquet scans receive them as pushed filters.
    """
    cond = F.lit(True)
    for col, values in selection.items():
        if values is None:
            cond = cond & F.col(col).isNotNull()
            continue
        values = list(values)
        c = F.col(col).isin(values) if values else F.lit(False)
        cond = cond & F.coalesce(c, F.lit(False))
    return df.where(cond)


def has_rows(df: DataFrame) -> bool:
    """Whether the selection holds any row (reads at most one row)."""
    return not df.isEmpty()


def min_support(agg: DataFrame, min_n: int = MIN_CELL_N, n_col: str = "n") -> DataFrame:
    """Drops groups with fewer than ``min_n`` rows (a HAVING clause)."""
    return agg.where(F.col(n_col) >= min_n)


def mask_low_support(agg: DataFrame, value_col: str, min_n: int = MIN_CELL_N,
                     n_col: str = "n") -> DataFrame:
    """Keeps every group but nulls ``value_col`` where fewer than ``min_n`` rows support it."""
    return agg.withColumn(value_col, F.when(F.col(n_col) >= min_n, F.col(value_col)))


def severity(rate: str | Column, low: float = SEVERITY_LOW, high: float = SEVERITY_HIGH,
             labels=SEVERITY_LABELS) -> Column:
    """'Low risk' below ``low``, 'Watch' from ``low`` to ``high`` inclusive, else 'High risk'.

    Apply it to the unrounded rate: 25.04 shows as 25.0 yet is high risk.
    """
    r = col_of(rate)
    return (F.when(r < low, F.lit(labels[0]))
            .when(r <= high, F.lit(labels[1]))
            .when(r.isNotNull(), F.lit(labels[2])))
