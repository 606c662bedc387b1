"""Workload-model scoring, calibration, repeatable splits and simulated outcomes."""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from ratelens.functions.sql_text import BAND, CANCEL01, U, pct

from ratelens.functions.binning import band_equal_width
from ratelens.functions.columns import is_cancelled, percent
from ratelens.functions.draws import assign_weighted, first_exceeding, unit_draw
from ratelens.functions.workload_model import expected_cancel, model_probabilities
from ratelens.schema import CHANNEL_WEIGHTS


# Reference SQL (DuckDB) for the deterministic parts of this module.

SCORE_OUTCOME_RISK_SQL = f"""
SELECT appointment_id, exported_at, 0.03 + 0.32 * x AS p_cancel, 0.05 + 0.15 * x AS p_reschedule,
       1 - (0.03 + 0.32 * x) - (0.05 + 0.15 * x) AS p_complete
FROM (SELECT *, CASE WHEN {U} < 0 THEN 0.0 WHEN {U} > 100 THEN 100.0 ELSE {U} END / 100 AS x FROM appointments)
"""

CALIBRATION_SQL = f"""
SELECT band, n, e AS expected_cancel_pct, ob AS observed_cancel_pct, ob - e AS gap_pct
FROM (SELECT {BAND} AS band, COUNT(*) AS n, AVG(0.03 + 0.32 * {U} / 100) * 100 AS e,
             {pct(f'SUM({CANCEL01})', 'COUNT(*)')} AS ob
      FROM appointments WHERE {BAND} IS NOT NULL GROUP BY 1)
"""


def score_outcome_risk(df: DataFrame) -> DataFrame:
    """Model probabilities of cancel, reschedule and completion per row."""
    p = model_probabilities()
    return df.select("appointment_id", "exported_at", p["p_cancel"].alias("p_cancel"),
                     p["p_reschedule"].alias("p_reschedule"), p["p_complete"].alias("p_complete"))


def outcome_risk_calibration(df: DataFrame) -> DataFrame:
    """Per 10-point band: model-expected against observed cancellation percent."""
    band = band_equal_width("technician_utilization_pct")
    g = (df.select(band.alias("band"), expected_cancel("technician_utilization_pct").alias("__p"),
                   is_cancelled().alias("__c"))
         .where(F.col("band").isNotNull()).groupBy("band")
         .agg(F.count(F.lit(1)).alias("n"), F.avg("__p").alias("__e"), F.count_if("__c").alias("__k")))
    expected = F.col("__e") * 100.0
    observed = percent("__k", "n")
    return g.select("band", "n", expected.alias("expected_cancel_pct"), observed.alias("observed_cancel_pct"),
                    (observed - expected).alias("gap_pct")).orderBy("band")


def weighted_split(df: DataFrame, weights: Mapping[str, float] = CHANNEL_WEIGHTS, seed: int = 42,
                   key: str = "appointment_id") -> DataFrame:
    """One label per distinct key, drawn by weight from a hash of (seed, key)."""
    return df.select(key).distinct().select(key, assign_weighted(key, weights, seed).alias("assigned_label"))


def label_by_draw(df: DataFrame, seed: int = 42) -> DataFrame:
    """Simulated outcome per row from the model probabilities and a per-appointment draw."""
    p = model_probabilities()
    d = unit_draw("appointment_id", seed, "outcome")
    status = first_exceeding(d, [("Cancelled", p["p_cancel"]), ("Rescheduled", p["p_reschedule"])], "Completed")
    return df.select("appointment_id", "exported_at", p["p_cancel"].alias("p_cancel"),
                     p["p_reschedule"].alias("p_reschedule"),
                     F.when(p["p_cancel"].isNotNull(), status).alias("simulated_status"))
