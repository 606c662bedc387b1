"""Shared fragments of the reference SQL (DuckDB dialect) that the tests run beside each query.

They restate the column rules of ``ratelens.functions`` in SQL: NaN read as
null, the exact-'Cancelled' flag, right-closed buckets, 10-point bands and
half-to-even percent rounding.
"""

# Utilization with NaN read as null.
U = "(CASE WHEN isnan(technician_utilization_pct) THEN NULL ELSE technician_utilization_pct END)"

# 1 for a status of exactly 'Cancelled', else 0 (null included).
CANCEL01 = "(CASE WHEN outcome_status = 'Cancelled' THEN 1 ELSE 0 END)"

# Right-closed utilization bucket label and ordinal.
BUCKET = (f"(CASE WHEN {U} > 0 AND {U} <= 40 THEN '0-40' WHEN {U} > 40 AND {U} <= 60 THEN '40-60' "
          f"WHEN {U} > 60 AND {U} <= 80 THEN '60-80' WHEN {U} > 80 AND {U} <= 100 THEN '80-100' END)")
BUCKET_ORDER = (f"(CASE WHEN {U} > 0 AND {U} <= 40 THEN 1 WHEN {U} > 40 AND {U} <= 60 THEN 2 "
                f"WHEN {U} > 60 AND {U} <= 80 THEN 3 WHEN {U} > 80 AND {U} <= 100 THEN 4 END)")

# 10-point band: k for u in (10(k-1), 10k], band 1 also holds 0; null outside [0, 100].
BAND = f"(CASE WHEN {U} >= 0 AND {U} <= 100 THEN CAST(greatest(ceil({U} / 10), 1) AS INTEGER) END)"


def pct_even(num: str, den: str) -> str:
    """100 * num / den rounded to one decimal, ties to even."""
    return f"(round_even(CAST({num} AS DOUBLE) / {den} * 100 * 10, 0) / 10)"


def pct(num: str, den: str) -> str:
    """100 * num / den, unrounded."""
    return f"(CAST({num} AS DOUBLE) / {den} * 100)"
