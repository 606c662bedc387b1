"""Hand-built tables for bucket edges, rounding, support guards, null keys and empty input."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ratelens.functions.binning import band_equal_width, band_label, bucket_left_closed, bucket_right_closed
from ratelens.operators import rates
from ratelens.operators.filters import filter_segments, severity
from ratelens.plans import reports
from ratelens.plans.cube import segment_cube
from ratelens.plans.sql_reports import sql_rate_by_center
from ratelens.schema import APPOINTMENTS

NAN = float("nan")


def appointments(spark, rows):
    """rows of (center, type, channel, utilization, status); other columns get fixed values."""
    ts = dt.datetime(2026, 3, 3, 9, 0)
    full = [(i, 1, c, t, ch, dt.date(2026, 3, 2), u, s, 7, ts, ts, None)
            for i, (c, t, ch, u, s) in enumerate(rows)]
    return spark.createDataFrame(full, APPOINTMENTS)


def test_bucket_and_band_boundaries(spark):
    values = [None, NAN, -5.0, 0.0, 10.0, 40.0, 40.1, 60.0, 80.0, 100.0, 100.1]
    df = spark.createDataFrame([(v,) for v in values], "u double")
    got = df.select("u", bucket_right_closed("u").alias("r"), bucket_left_closed("u").alias("l"),
                    band_label(band_equal_width("u")).alias("b"), band_equal_width("u").alias("k")).collect()
    expected = {
        None: (None, "80-100", None), -5.0: (None, "0-40", None), 0.0: (None, "0-40", "0-10%"),
        10.0: ("0-40", "0-40", "0-10%"), 40.0: ("0-40", "40-60", "30-40%"), 40.1: ("40-60", "40-60", "40-50%"),
        60.0: ("40-60", "60-80", "50-60%"), 80.0: ("60-80", "80-100", "70-80%"),
        100.0: ("80-100", "80-100", "90-100%"), 100.1: (None, "80-100", None),
    }
    for row in got:
        if row.u is not None and row.u != row.u:
            assert (row.r, row.l, row.b) == (None, "80-100", None)
            continue
        assert (row.r, row.l, row.b if row.k is not None else None) == expected[row.u], row


# Guard fixture: (type, utilization, rows, cancelled rows).
GUARD = [("Alignment", 30.0, 4, 4), ("Alignment", 50.0, 60, 9), ("Alignment", 90.0, 80, 32),
         ("Tire Rotation", 50.0, 40, 6), ("Tire Rotation", 70.0, 16, 1), ("Tire Rotation", 90.0, 30, 12)]


def guard_rows(select=lambda t, u: True):
    rows = []
    for t, u, n, c in GUARD:
        if select(t, u):
            rows += [("Austin, TX", t, "Shop Visit", u, "Cancelled")] * c
            rows += [("Austin, TX", t, "Shop Visit", u, "Completed")] * (n - c)
    return rows


def test_guard_fixture_all_rows(spark):
    cube = segment_cube(appointments(spark, guard_rows()))
    k = reports.kpi_report(cube).collect()[0]
    assert k.total_appointments == 230 and round(k.cancellation_rate_pct, 1) == 27.8 and k.severity == "High risk"
    assert (k.top_type, k.top_bucket, k.top_rate_pct) == ("Alignment", "80-100", 40.0)
    w = reports.workload_effect(cube).collect()[0]
    assert (w.low_bucket, w.high_bucket, w.rises, w.used_fallback) == ("40-60", "80-100", True, False)
    assert reports.rate_trend(cube).count() == 2
    cells = {(r.appointment_type, r.utilization_bucket): r.cancellation_rate_pct
             for r in rates.rate_cells(appointments(spark, guard_rows())).collect()}
    assert cells[("Tire Rotation", "60-80")] == 6.2
    pivot = rates.rate_pivot(rates.rate_cells(appointments(spark, guard_rows()))).collect()
    by_type = {r.appointment_type: r for r in pivot}
    assert by_type["Tire Rotation"]["0-40"] is None and by_type["Alignment"]["60-80"] is None


def test_guard_fixture_one_type_falls_back(spark):
    cube = segment_cube(appointments(spark, guard_rows(lambda t, u: t == "Tire Rotation")))
    k = reports.kpi_report(cube).collect()[0]
    assert k.total_appointments == 86 and round(k.cancellation_rate_pct, 1) == 22.1 and k.severity == "Watch"
    assert (k.top_type, k.top_bucket, k.top_rate_pct) == ("Tire Rotation", "80-100", 40.0)
    w = reports.workload_effect(cube).collect()[0]
    assert (w.low_bucket, w.high_bucket, w.rises, w.used_fallback) == ("40-60", "80-100", True, True)


def test_guard_fixture_thin_cells_fall_back(spark):
    cube = segment_cube(appointments(spark, guard_rows(lambda t, u: u in (30.0, 70.0))))
    k = reports.kpi_report(cube).collect()[0]
    assert k.total_appointments == 20 and k.cancellation_rate_pct == 25.0 and k.severity == "Watch"
    top = reports.highest_risk_cell(cube).collect()[0]
    assert (top.appointment_type, top.utilization_bucket, top.cancellation_rate_pct, top.reliable) == \
        ("Alignment", "0-40", 100.0, False)
    w = reports.workload_effect(cube).collect()[0]
    assert (w.low_bucket, w.high_bucket, w.rises, w.used_fallback) == ("0-40", "60-80", False, True)
    assert reports.rate_trend(cube).count() == 0
    f = reports.key_finding(cube).collect()[0]
    assert f.rises is False and "Alignment" in f.headline


def test_empty_selection_gives_no_rows(spark):
    df = filter_segments(appointments(spark, guard_rows()), {"appointment_type": []})
    cube = segment_cube(df)
    for frame in (rates.kpi_summary(df), reports.kpi_report(cube), reports.highest_risk_cell(cube),
                  reports.workload_effect(cube), reports.key_finding(cube), reports.key_insights(cube),
                  reports.best_and_worst_channel(cube), reports.dashboard_report(df)):
        assert frame.count() == 0


def test_status_match_is_exact_and_null_counts(spark):
    rows = [("A", "T", "Shop Visit", 50.0, s) for s in ("Cancelled", "cancelled", "Rescheduled", None)]
    r = rates.rate_by_center(appointments(spark, rows)).collect()[0]
    assert (r.n, r.cancellation_rate_pct, r.is_worst) == (4, 25.0, True)


def test_null_center_dropped_by_report_kept_by_sql(spark):
    rows = [("A", "T", "Shop Visit", 50.0, "Cancelled"), (None, "T", "Shop Visit", 50.0, "Completed")]
    df = appointments(spark, rows)
    assert [r.service_center for r in rates.rate_by_center(df).collect()] == ["A"]
    df.createOrReplaceTempView("edge_appointments")
    got = {r.service_center: r.cancellation_rate_pct for r in sql_rate_by_center(spark, "edge_appointments").collect()}
    assert got == {"A": 100.0, None: 0.0}


def test_rounding_modes_differ_on_ties(spark):
    rows = [("A", "T", "Shop Visit", 50.0, "Cancelled")] + [("A", "T", "Shop Visit", 50.0, "Completed")] * 15
    df = appointments(spark, rows)
    assert rates.rate_by_center(df).collect()[0].cancellation_rate_pct == 6.2
    df.createOrReplaceTempView("tie_appointments")
    assert sql_rate_by_center(spark, "tie_appointments").collect()[0].cancellation_rate_pct == 6.3


@pytest.mark.parametrize("rate,label", [(19.99, "Low risk"), (20.0, "Watch"), (25.0, "Watch"),
                                        (25.04, "High risk"), (None, None)])
def test_severity_uses_unrounded_rate(spark, rate, label):
    df = spark.createDataFrame([(rate,)], "r double")
    assert df.select(severity("r").alias("s")).collect()[0].s == label


def test_worst_flag_ties_break_by_key(spark):
    rows = [("B", "T", "Shop Visit", 50.0, "Cancelled"), ("A", "T", "Shop Visit", 50.0, "Cancelled")]
    out = rates.rate_by_center(appointments(spark, rows)).collect()
    assert [(r.service_center, r.is_worst) for r in out] == [("A", True), ("B", False)]


def test_key_insights_rows(spark):
    rows = guard_rows() + [("Austin, TX", "Alignment", "Mobile Van", 50.0, "Cancelled")]
    ins = reports.key_insights(segment_cube(appointments(spark, rows))).collect()
    assert [r.topic for r in ins] == ["workload", "riskiest_type", "channel", "overall"]
    assert ins[2].subject == "Mobile Van" and ins[2].detail == "Shop Visit"
    assert ins[1].subject == "Alignment" and ins[1].detail == "80-100"
