"""The fixed workload model of outcome probabilities.

With x = capped utilization / 100: cancellation 0.03 + 0.32 x, rescheduling
0.05 + 0.15 x, completion the remainder.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratelens.functions.columns import clamp
from ratelens.schema import CANCEL_BASE, CANCEL_SLOPE, RESCHEDULE_BASE, RESCHEDULE_SLOPE


def model_probabilities(util: str | Column = "technician_utilization_pct") -> dict[str, Column]:
    """p_cancel, p_reschedule and p_complete; all null when utilization is null or NaN."""
    x = clamp(util, 0.0, 100.0) / F.lit(100.0)
    p_cancel = F.lit(CANCEL_BASE) + F.lit(CANCEL_SLOPE) * x
    p_reschedule = F.lit(RESCHEDULE_BASE) + F.lit(RESCHEDULE_SLOPE) * x
    return {"p_cancel": p_cancel, "p_reschedule": p_reschedule,
            "p_complete": F.lit(1.0) - p_cancel - p_reschedule}


def expected_cancel(util: str | Column) -> Column:
    """Model cancellation probability of a raw utilization percent (not capped)."""
    from ratelens.functions.columns import nan_to_null
    return F.lit(CANCEL_BASE) + F.lit(CANCEL_SLOPE) * nan_to_null(util) / F.lit(100.0)
