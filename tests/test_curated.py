"""The curated table, status periods and what is built on them, compared with plain Python and with the single reports."""

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from frames import _close, data_dir
from ratelens.jobs import curated as jobs
from ratelens.jobs import exports, reports as report_jobs
from ratelens.operators import centers, history, planning
from ratelens.operators.curated import curate
from ratelens.plans import reports
from ratelens.plans.cube import segment_cube
from ratelens.schema import APPOINTMENT_TYPES, APPOINTMENTS, SERVICE_CENTERS, STATUS_CHANGES
from ratelens.sources.tables import read_table

DAY = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def at(days):
    return DAY + dt.timedelta(days=days)


def export(i, day, status, center=1, name=None, kind="Brake Check", channel="Shop Visit", util=50.0, visit=10, vehicle=7):
    return i, center, name, kind, channel, at(visit).date(), util, status, vehicle, DAY, at(day), None


def change(k, i, day, status):
    return k, i, status, at(day), at(day + 1), "crm", None


@pytest.fixture
def catalogues(spark):
    return (spark.createDataFrame([(1, "SC-1", "Austin, TX", "South", "US", "UTC", 4, DAY.date(), None)], SERVICE_CENTERS),
            spark.createDataFrame([("BRK", "Brake Check", "Repair", 45, True), ("BR2", " brake check ", "Repair", 60, True)], APPOINTMENT_TYPES))


def test_curated_rows_take_the_latest_of_everything(spark, catalogues):
    rows = [export(1, 2, "Pending", util=170.0), export(1, 5, "Completed", center=9, name=" AUSTIN, tx ", util=float("nan"), channel="mobile van "),
            export(1, 5, "Completed", center=9, name=" AUSTIN, tx ", util=float("nan"), channel="mobile van "),
            export(2, 1, "Completed"), export(3, 1, None, kind="misc")]
    feed = [change(1, 1, 5, " canceled"), change(2, 1, 4, "Completed"), change(3, 2, 1, "No Show"), change(2, 1, 4, "Completed"), change(4, 99, 1, "Cancelled")]
    table = curate(spark.createDataFrame(rows, APPOINTMENTS), spark.createDataFrame(feed, STATUS_CHANGES), *catalogues)
    got = {r["appointment_id"]: (r["service_center"], r["appointment_type"], r["channel"], r["utilization_pct"], r["status"], r["is_complete"]) for r in table.collect()}
    assert got == {1: ("Austin, TX", " brake check ", "Mobile Van", None, "Cancelled", False),
                   2: ("Austin, TX", " brake check ", "Shop Visit", 50.0, "No Show", True), 3: ("Austin, TX", None, "Shop Visit", 50.0, None, False)}


def periods(exports_, feed):
    """Status periods of each appointment by walking through its events."""
    events = defaultdict(dict)
    for r in exports_:
        events[r[0]].setdefault(r[10], []).append((0, 0, r[7]))
    for k, i, status, time, *_ in feed:
        if i in events:
            events[i].setdefault(time, []).append((1, k, status))
    found = set()
    for i, times in events.items():
        last, open_ = None, []
        for time in sorted(times):
            status = (max(times[time], key=lambda e: e[:2])[2] or "unknown").strip(" ").lower()
            status = "cancelled" if status == "canceled" else status
            if status != last:
                open_.append((time, status))
                last = status
        ends = [time for time, _ in open_[1:]] + [None]
        found |= {(i, time, end, status, end is None) for (time, status), end in zip(open_, ends)}
    return found


def test_periods_of_a_busy_appointment_join_across_spans(spark):
    rng = np.random.default_rng(4)
    kinds = ["Pending", "Completed", " completed", "Canceled", "CANCELLED", None]
    rows = [export(i, int(rng.integers(0, 200)), kinds[rng.integers(0, 6)]) for i in (1, 2, 3) for _ in range(4)]
    feed = [change(k, int(rng.choice([1, 1, 1, 2, 3, 77])), float(rng.integers(0, 400)) / 2, kinds[rng.integers(0, 6)]) for k in range(500)]
    rows = list({(r[0], r[10]): r for r in rows}.values())
    tables = spark.createDataFrame(rows + rows[:3], APPOINTMENTS), spark.createDataFrame(feed + feed[:50], STATUS_CHANGES)
    expected = periods(rows, feed)
    utc = lambda t: t and t.astimezone(dt.timezone.utc)
    for days in (1, 30):
        got = [(r[0], utc(r[1]), utc(r[2]), r[3], r[4]) for r in history.status_history(*tables, span_days=days).collect()]
        assert len(got) == len(set(got)) and set(got) == expected
    now = {r[0]: r[1] for r in history.status_at(history.status_history(*tables), at(100)).collect()}
    assert now == {i: status for i, begin, end, status, _ in expected if begin <= at(100) and (end is None or end > at(100))}


def test_history_ends_with_the_current_status(spark):
    folder = data_dir("odd")
    current = history.status_at(jobs.appointment_status_history(spark, folder), F.lit(at(10_000)))
    from ratelens.jobs.feeds import upsert_status_changes
    other = upsert_status_changes(spark, folder).select("appointment_id", history.normalized_status("current_status").alias("status"))
    assert sorted(current.collect()) == sorted(other.collect())


def test_a_return_is_a_later_completed_visit_of_the_vehicle(spark, catalogues):
    rows = [export(1, 1, "Cancelled", visit=3), export(2, 1, "Completed", visit=3), export(3, 1, "Cancelled", visit=5), export(4, 1, "Completed", visit=9),
            export(5, 1, "Completed", visit=30), export(6, 1, "Cancelled", visit=40), export(7, 1, "Cancelled", visit=1, vehicle=8, center=None)]
    table = curate(spark.createDataFrame(rows, APPOINTMENTS), spark.createDataFrame([], STATUS_CHANGES), *catalogues)
    got = {tuple(r) for r in centers.return_after_cancellation(table).collect()}
    assert got == {("Austin, TX", 3, 2, 2 / 3, 5.0), (None, 1, 0, 0.0, None)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_scorecards_equal_the_single_reports(spark, scale):
    cards = {r["service_center"]: r.asDict() for r in jobs.center_scorecards(spark, data_dir(scale)).collect()}
    rows = jobs.curated_appointments(spark, data_dir(scale)).where("is_complete").withColumnsRenamed(
        {"status": "outcome_status", "utilization_pct": "technician_utilization_pct"})
    sizes = {r[0]: r[1] for r in rows.groupBy("service_center").count().collect()}
    assert set(cards) == {None, *sizes} and all(cards[c]["total_appointments"] == n for c, n in sizes.items())
    for center in [None, max(sizes, key=sizes.get), min(sizes, key=sizes.get)]:
        cube = segment_cube(rows if center is None else rows.where(F.col("service_center") == center))
        expected = {}
        for part in (reports.kpi_report(cube), reports.workload_effect(cube), reports.best_and_worst_channel(cube)):
            expected |= part.first().asDict() if part.count() else {}
        assert all(_close(value, expected.get(name)) for name, value in cards[center].items() if name != "service_center")


def check_plan(rows, appointments):
    """A plan keeps each appointment in its week, no day above its limit, and moves nothing that fits where it is."""
    assert sorted(r[0] for r in rows) == sorted(appointments)
    weeks, load, planned = defaultdict(list), defaultdict(int), defaultdict(int)
    for _, center, day, minutes, plan in rows:
        monday = day - dt.timedelta(days=day.weekday())
        assert monday <= plan < monday + dt.timedelta(days=7)
        weeks[center, monday].append(minutes)
        load[center, day] += minutes
        planned[center, plan] += minutes
    limit = lambda center, day: sum(weeks[center, day - dt.timedelta(days=day.weekday())]) + 7 * max(weeks[center, day - dt.timedelta(days=day.weekday())])
    assert all(7 * minutes <= limit(*key) for key, minutes in planned.items())
    moved = [r for r in rows if r[2] != r[4]]
    assert all(7 * load[r[1], r[2]] > limit(r[1], r[2]) and 7 * (planned[r[1], r[2]] + r[3]) > limit(r[1], r[2]) for r in moved)
    return len(moved)


def test_weeks_are_levelled_with_no_needless_moves(spark, catalogues):
    folder = data_dir("sf0.01")
    used = jobs.curated_appointments(spark, folder).where("service_center IS NOT NULL AND appointment_type IS NOT NULL AND NOT status <=> 'Cancelled'")
    check_plan([tuple(r) for r in jobs.level_center_weeks(spark, folder).collect()], [r[0] for r in used.select("appointment_id").collect()])
    types = spark.createDataFrame([(f"T{k}", f"T{k}", "Repair", k, True) for k in (0, 15, 45, 50, 240)], APPOINTMENT_TYPES)
    rng = np.random.default_rng(8)
    rows = [(i, f"C{i % 3}", f"T{rng.choice([15, 45, 50, 240])}", at(min(int(rng.geometric(0.4)), 20)).date(), "Completed") for i in range(3000)]
    rows += [(9000, "C1", "T0", DAY.date(), None), (9001, "C1", "T15", DAY.date(), "Cancelled"), (9002, None, "T15", DAY.date(), None)]
    table = spark.createDataFrame(rows, "appointment_id long, service_center string, appointment_type string, scheduled_date date, status string")
    for parts in (1, 8):
        assert check_plan([tuple(r) for r in planning.level_weeks(table, types, parts).collect()], range(3000)) > 300
    assert planning.level_weeks(table.limit(0), types).count() == 0


def test_file_reports_cover_the_loaded_rows(spark):
    folder = data_dir("odd")
    first, second = exports.report_export_files(spark, folder), exports.report_export_files(spark, folder)
    assert sorted(first.collect(), key=str) == sorted(second.collect(), key=str)
    loaded = exports.ingest_export_csv(spark, folder).count()
    assert {r[0]: r[1] for r in first.groupBy("report").agg(F.sum("num_appointments")).collect()} == {"center": loaded, "bucket": loaded}
    assert exports.sql_rate_by_bucket(spark, folder).agg(F.sum("num_appointments")).first()[0] == read_table(spark, folder, "appointments").count()


def test_thin_cells_have_no_rate_and_an_empty_selection_no_report(spark):
    folder = data_dir("odd")
    rates, counts, reliable = ({r["appointment_type"]: r.asDict() for r in job(spark, folder).collect()}
                               for job in (report_jobs.rate_pivot, report_jobs.count_pivot, report_jobs.reliable_rate_pivot))
    thin = 0
    for kind, row in reliable.items():
        for bucket in row.keys() - {"appointment_type"}:
            enough = (counts[kind][bucket] or 0) >= 30
            assert row[bucket] == (rates[kind][bucket] if enough else None)
            thin += not enough
    assert thin > 0 and set(reliable) == set(rates)
    assert report_jobs.dashboard_report(spark, folder, {"channel": []}).count() == 0
