"""Report sections computed from the segment cube.

Each section is a few aggregates over the cube rather than a Python branch:
support guards ("take the best reliable cell, else the best cell") become
ordering keys of ``min_by``/``max_by``, so every report stays one lazy plan and
the choice happens on executors. Sections that need several grouping levels
get them from a single GROUPING SETS aggregate over the cube.
"""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratelens.functions.binning import band_label, band_high, band_low, label_order
from ratelens.functions.columns import percent, rate_pct, round_half_even
from ratelens.operators.filters import filter_segments, severity
from ratelens.plans.cube import cells_from_cube, segment_cube
from ratelens.functions.sql_text import BAND, BUCKET, BUCKET_ORDER, CANCEL01, U, pct, pct_even
from ratelens.schema import MIN_BUCKET_N, MIN_CELL_N

RATE = "cancellation_rate_pct"

# Reference SQL (DuckDB) for the sections with a fixed result, over a view named appointments.

_CELLS_SQL = f"""
SELECT appointment_type, {BUCKET} AS utilization_bucket, {BUCKET_ORDER} AS o, COUNT(*) AS n,
       {pct_even(f'SUM({CANCEL01})', 'COUNT(*)')} AS r
FROM appointments WHERE appointment_type IS NOT NULL AND {BUCKET} IS NOT NULL GROUP BY 1, 2, 3
"""

HIGHEST_RISK_CELL_SQL = f"""
WITH c AS ({_CELLS_SQL})
SELECT appointment_type, utilization_bucket, n, r AS cancellation_rate_pct, n >= 30 AS reliable
FROM c ORDER BY (n >= 30) DESC, r DESC, appointment_type, o LIMIT 1
"""

_WORKLOAD_SQL = f"""
WITH b AS (SELECT {BUCKET} AS bucket, {BUCKET_ORDER} AS o, COUNT(*) AS n, {pct(f'SUM({CANCEL01})', 'COUNT(*)')} AS r
           FROM appointments WHERE {BUCKET} IS NOT NULL GROUP BY 1, 2),
a AS (SELECT count(*) FILTER (WHERE n >= 100) AS nrel, count(*) AS nb,
             arg_min(bucket, o) FILTER (WHERE n >= 100) AS lb_rel, arg_min(r, o) FILTER (WHERE n >= 100) AS lr_rel,
             arg_max(bucket, o) FILTER (WHERE n >= 100) AS hb_rel, arg_max(r, o) FILTER (WHERE n >= 100) AS hr_rel,
             arg_min(bucket, o) AS lb, arg_min(r, o) AS lr, arg_max(bucket, o) AS hb, arg_max(r, o) AS hr FROM b),
w AS (SELECT CASE WHEN nrel >= 2 THEN lb_rel ELSE lb END AS low_bucket,
             CASE WHEN nrel >= 2 THEN hb_rel ELSE hb END AS high_bucket,
             CASE WHEN nrel >= 2 THEN lr_rel ELSE lr END AS low_rate_pct,
             CASE WHEN nrel >= 2 THEN hr_rel ELSE hr END AS high_rate_pct,
             nrel < 2 AS used_fallback FROM a WHERE nb > 0)
"""

WORKLOAD_EFFECT_SQL = _WORKLOAD_SQL + """
SELECT low_bucket, high_bucket, low_rate_pct, high_rate_pct, high_rate_pct > low_rate_pct AS rises, used_fallback
FROM w
"""

RATE_TREND_SQL = f"""
WITH b AS (SELECT {BAND} AS band, COUNT(*) AS n, SUM({CANCEL01}) AS c FROM appointments
           WHERE {BAND} IS NOT NULL GROUP BY 1),
m AS (SELECT *, COUNT(*) OVER () AS pts, MAX(band) OVER () AS last FROM b WHERE n >= 30)
SELECT CAST((band - 1) * 10 AS BIGINT) || '-' || CAST(band * 10 AS BIGINT) || '%' AS band_label,
       (band - 1) * 10.0 AS low, band * 10.0 AS high, ((band - 1) * 10.0 + band * 10.0) / 2 AS midpoint, n,
       {pct_even('c', 'n')} AS cancellation_rate_pct, band = last AS is_endpoint
FROM m WHERE pts >= 2 ORDER BY midpoint
"""

KPI_REPORT_SQL = f"""
WITH t AS (SELECT COUNT(*) AS total, {pct(f'SUM({CANCEL01})', 'COUNT(*)')} AS rate, AVG({U}) AS au FROM appointments),
c AS ({_CELLS_SQL}),
top AS (SELECT appointment_type, utilization_bucket, r FROM c ORDER BY (n >= 30) DESC, r DESC, appointment_type, o LIMIT 1)
SELECT total AS total_appointments, rate AS cancellation_rate_pct,
       CASE WHEN rate < 20 THEN 'Low risk' WHEN rate <= 25 THEN 'Watch' ELSE 'High risk' END AS severity,
       au AS avg_utilization_pct, top.appointment_type AS top_type, top.utilization_bucket AS top_bucket,
       top.r AS top_rate_pct
FROM t LEFT JOIN top ON true WHERE total > 0
"""

ANNOTATED_CELLS_SQL = f"""
WITH c AS ({_CELLS_SQL}),
k AS (SELECT *, row_number() OVER (ORDER BY (n >= 30) DESC, r DESC, appointment_type, o) = 1 AS is_peak,
             greatest(1.0, MAX(r) OVER ()) AS sc FROM c)
SELECT appointment_type, utilization_bucket, n, r AS cancellation_rate_pct, is_peak, r / sc AS intensity,
       format('{{:.1f}}', r) || '% cancelled (' || CAST(n AS VARCHAR) || ' appointments)'
       || CASE WHEN is_peak THEN ' (highest in the dataset)' ELSE '' END AS note
FROM k
"""

BEST_AND_WORST_CHANNEL_SQL = f"""
WITH g AS (SELECT channel, {pct_even(f'SUM({CANCEL01})', 'COUNT(*)')} AS r FROM appointments
           WHERE channel IS NOT NULL GROUP BY 1),
w AS (SELECT channel, r FROM g ORDER BY r DESC, channel LIMIT 1),
b AS (SELECT channel, r FROM g ORDER BY r ASC, channel DESC LIMIT 1)
SELECT w.channel AS worst_channel, w.r AS worst_rate_pct, b.channel AS best_channel, b.r AS best_rate_pct
FROM w JOIN b ON true
"""

SEVERITY_BY_CENTER_SQL = f"""
SELECT service_center, COUNT(*) AS n, {pct_even(f'SUM({CANCEL01})', 'COUNT(*)')} AS cancellation_rate_pct,
       CASE WHEN {pct(f'SUM({CANCEL01})', 'COUNT(*)')} < 20 THEN 'Low risk'
            WHEN {pct(f'SUM({CANCEL01})', 'COUNT(*)')} <= 25 THEN 'Watch' ELSE 'High risk' END AS severity
FROM appointments WHERE service_center IS NOT NULL GROUP BY 1
"""

_LEVEL_DIMS = ["appointment_type", "utilization_bucket", "channel", "band"]
_LEVEL_SETS = {
    "cell": ["appointment_type", "utilization_bucket"],
    "bucket": ["utilization_bucket"],
    "channel": ["channel"],
    "band": ["band"],
    "all": [],
}


def levels(cube: DataFrame, scope: str | None = None) -> DataFrame:
    """Cube rows re-aggregated at the cell, bucket, channel, band and overall levels.

    Adds ``level``, the rounded rate ``rate_r``, the unrounded ``rate_u`` and the
    bucket ordinal. The input is the cube, so the Expand runs on aggregated rows.
    With a ``scope``, all levels are given for each of its values, and for all rows with a null.
    """
    scopes = [[], [scope]] if scope else [[]]
    dims = scopes[-1] + _LEVEL_DIMS
    sets = [[F.col(c) for c in own + cols] for own in scopes for cols in _LEVEL_SETS.values()]
    g = cube.groupingSets(sets, *dims).agg(
        F.sum("n").alias("n"), F.sum("n_cancelled").alias("n_cancelled"),
        F.sum("util_sum").alias("util_sum"), F.sum("util_count").alias("util_count"),
        F.grouping_id(*dims).bitwiseAND((1 << len(_LEVEL_DIMS)) - 1).alias("__gid"))
    level = None
    for name, cols in _LEVEL_SETS.items():
        gid = sum(1 << (len(_LEVEL_DIMS) - 1 - i) for i, d in enumerate(_LEVEL_DIMS) if d not in cols)
        cond = F.col("__gid") == gid
        level = F.when(cond, F.lit(name)) if level is None else level.when(cond, F.lit(name))
    return g.withColumns({
        "level": level,
        "rate_r": rate_pct("n_cancelled", "n"),
        "rate_u": percent("n_cancelled", "n"),
        "bucket_order": label_order("utilization_bucket"),
    }).drop("__gid")


def _is(level: str) -> Column:
    return F.col("level") == F.lit(level)


def _top_cell(min_n: int) -> Column:
    """Best cell: reliable cells first, then highest rounded rate, smaller type, lower bucket."""
    cell = _is("cell") & F.col("appointment_type").isNotNull() & F.col("utilization_bucket").isNotNull()
    reliable = F.col("n") >= min_n
    key = F.when(cell, F.struct((~reliable).alias("a"), (-F.col("rate_r")).alias("b"),
                                F.col("appointment_type").alias("c"), F.col("bucket_order").alias("d")))
    value = F.struct(F.col("appointment_type").alias("type"), F.col("utilization_bucket").alias("bucket"),
                     F.col("n").alias("n"), F.col("rate_r").alias("rate"), reliable.alias("reliable"))
    return F.min_by(value, key)


def _workload(min_n: int) -> list[Column]:
    """Endpoint buckets: lowest and highest with n >= min_n, else lowest and highest observed."""
    b = _is("bucket") & F.col("utilization_bucket").isNotNull()
    rel = b & (F.col("n") >= min_n)
    value = F.struct(F.col("utilization_bucket").alias("bucket"), F.col("rate_u").alias("rate"))
    order = F.col("bucket_order")
    return [
        F.count_if(rel).alias("__n_rel"),
        F.min_by(value, F.when(rel, order)).alias("__low_rel"),
        F.max_by(value, F.when(rel, order)).alias("__high_rel"),
        F.min_by(value, F.when(b, order)).alias("__low_any"),
        F.max_by(value, F.when(b, order)).alias("__high_any"),
    ]


def _workload_columns() -> dict[str, Column]:
    fallback = F.col("__n_rel") < 2
    low = F.when(fallback, F.col("__low_any")).otherwise(F.col("__low_rel"))
    high = F.when(fallback, F.col("__high_any")).otherwise(F.col("__high_rel"))
    return {
        "low_bucket": low["bucket"], "high_bucket": high["bucket"],
        "low_rate_pct": low["rate"], "high_rate_pct": high["rate"],
        "rises": F.coalesce(high["rate"] > low["rate"], F.lit(False)),
        "used_fallback": fallback,
    }


def _channels() -> list[Column]:
    ch = _is("channel") & F.col("channel").isNotNull()
    key = F.when(ch, F.struct((-F.col("rate_r")).alias("a"), F.col("channel").alias("b")))
    value = F.struct(F.col("channel").alias("channel"), F.col("rate_r").alias("rate"))
    return [F.min_by(value, key).alias("__worst_ch"), F.max_by(value, key).alias("__best_ch")]


def _overall() -> list[Column]:
    a = _is("all")
    return [
        F.sum(F.when(a, F.col("n"))).alias("__total"),
        F.sum(F.when(a, F.col("n_cancelled"))).alias("__cancelled"),
        F.sum(F.when(a, F.col("util_sum"))).alias("__util_sum"),
        F.sum(F.when(a, F.col("util_count"))).alias("__util_count"),
    ]


def summarize(cube: DataFrame, min_cell_n: int = MIN_CELL_N,
              min_bucket_n: int = MIN_BUCKET_N) -> DataFrame:
    """One row holding every headline value: totals, top cell, workload endpoints, channels."""
    return levels(cube).agg(*_overall(), _top_cell(min_cell_n).alias("__top"),
                            *_workload(min_bucket_n), *_channels())


def highest_risk_cell(cube: DataFrame, min_n: int = MIN_CELL_N) -> DataFrame:
    """The riskiest (type, bucket) cell among cells with n >= min_n, else among all cells."""
    cells = cells_from_cube(cube).withColumns({"level": F.lit("cell"), "rate_r": F.col(RATE)})
    top = cells.agg(_top_cell(min_n).alias("t")).where(F.col("t").isNotNull())
    return top.select(F.col("t.type").alias("appointment_type"), F.col("t.bucket").alias("utilization_bucket"),
                      F.col("t.n").alias("n"), F.col("t.rate").alias(RATE), F.col("t.reliable").alias("reliable"))


def workload_effect(cube: DataFrame, min_n: int = MIN_BUCKET_N) -> DataFrame:
    """Rates of the lowest and highest reliable buckets and whether the high one is higher."""
    buckets = (cube.where(F.col("utilization_bucket").isNotNull())
               .groupBy("utilization_bucket").agg(F.sum("n").alias("n"), F.sum("n_cancelled").alias("c"))
               .withColumns({"level": F.lit("bucket"), "rate_u": percent("c", "n"),
                             "bucket_order": label_order("utilization_bucket")}))
    one = buckets.agg(*_workload(min_n)).where(F.col("__low_any").isNotNull())
    cols = _workload_columns()
    return one.select(*[v.alias(k) for k, v in cols.items()])


def rate_trend(cube: DataFrame, min_n: int = MIN_CELL_N, min_points: int = 2) -> DataFrame:
    """Rounded rate per 10-point band with bounds; thin bands dropped; the last point marked.

    With fewer than ``min_points`` bands left there is no trend and no row. The
    windows run over at most one row per band.
    """
    bands = (cube.where(F.col("band").isNotNull()).groupBy("band")
             .agg(F.sum("n").alias("n"), F.sum("n_cancelled").alias("c"))
             .where(F.col("n") >= min_n))
    every = Window.partitionBy()
    out = bands.withColumns({
        "__points": F.count(F.lit(1)).over(every),
        "__last": F.max("band").over(every),
    }).where(F.col("__points") >= min_points)
    return out.select(
        band_label("band").alias("band_label"),
        band_low("band").alias("low"), band_high("band").alias("high"),
        ((band_low("band") + band_high("band")) / 2.0).alias("midpoint"),
        "n", rate_pct("c", "n").alias(RATE),
        (F.col("band") == F.col("__last")).alias("is_endpoint"),
    ).orderBy("midpoint")


def kpi_report(cube: DataFrame, min_n: int = MIN_CELL_N) -> DataFrame:
    """Total, unrounded rate with severity, mean utilization and the highest-risk cell."""
    s = summarize(cube, min_cell_n=min_n).where(F.col("__total") > 0)
    rate = percent("__cancelled", "__total")
    return s.select(
        F.col("__total").alias("total_appointments"),
        rate.alias(RATE),
        severity(rate).alias("severity"),
        (F.col("__util_sum") / F.col("__util_count")).alias("avg_utilization_pct"),
        F.col("__top.type").alias("top_type"),
        F.col("__top.bucket").alias("top_bucket"),
        F.col("__top.rate").alias("top_rate_pct"),
    )


def scorecards(cube: DataFrame, scope: str = "service_center") -> DataFrame:
    """Every headline number for each value of ``scope`` and, with a null there, for all rows.

    All levels of all scopes come from one grouping-sets aggregate over the cube, and each scope
    is then one group, so nothing is computed once per center.
    """
    s = levels(cube, scope).groupBy(scope).agg(*_overall(), _top_cell(MIN_CELL_N).alias("__top"), *_workload(MIN_BUCKET_N),
                                               *_channels()).where(F.col("__total") > 0)
    rate, w = percent("__cancelled", "__total"), _workload_columns()
    return s.select(
        scope, F.col("__total").alias("total_appointments"), rate.alias(RATE), severity(rate).alias("severity"),
        (F.col("__util_sum") / F.col("__util_count")).alias("avg_utilization_pct"),
        F.col("__top.type").alias("top_type"), F.col("__top.bucket").alias("top_bucket"), F.col("__top.rate").alias("top_rate_pct"),
        F.when(F.col("__low_any").isNotNull(), w["rises"]).alias("rises"),
        w["low_rate_pct"].alias("low_rate_pct"), w["high_rate_pct"].alias("high_rate_pct"),
        F.col("__worst_ch.channel").alias("worst_channel"), F.col("__worst_ch.rate").alias("worst_rate_pct"),
        F.col("__best_ch.channel").alias("best_channel"), F.col("__best_ch.rate").alias("best_rate_pct"))


def _pct1(c: Column) -> Column:
    """One-decimal text of a rate, rounded half to even before formatting."""
    return F.format_string("%.1f", round_half_even(c, 1))


def key_finding(cube: DataFrame) -> DataFrame:
    """Whether cancellations rise with workload, the endpoint rates and the peak cell, with a headline."""
    s = summarize(cube).where(F.col("__low_any").isNotNull())
    w = _workload_columns()
    top_type = F.col("__top.type")
    rises_text = F.format_string(
        "Cancellations rise with technician workload, from %s%% in the %s bucket to %s%% in the %s bucket; "
        "%s is the most exposed appointment type.",
        _pct1(w["low_rate_pct"]), w["low_bucket"], _pct1(w["high_rate_pct"]), w["high_bucket"],
        F.coalesce(top_type, F.lit("no type")))
    flat_text = F.format_string(
        "%s at %s utilization has the highest cancellation rate, %s%%; cancellations do not rise "
        "from the %s to the %s bucket.",
        F.coalesce(top_type, F.lit("No type")), F.coalesce(F.col("__top.bucket"), F.lit("any")),
        F.coalesce(_pct1(F.col("__top.rate")), F.lit("n/a")), w["low_bucket"], w["high_bucket"])
    return s.select(
        w["rises"].alias("rises"), w["low_bucket"].alias("low_bucket"), w["high_bucket"].alias("high_bucket"),
        w["low_rate_pct"].alias("low_rate_pct"), w["high_rate_pct"].alias("high_rate_pct"),
        top_type.alias("top_type"), F.col("__top.bucket").alias("top_bucket"),
        F.col("__top.rate").alias("top_rate_pct"),
        F.when(w["rises"], rises_text).otherwise(flat_text).alias("headline"),
    )


def annotated_cells(cube: DataFrame, min_n: int = MIN_CELL_N) -> DataFrame:
    """Risk-matrix cells with rate, n, tooltip note, peak flag and colour intensity.

    Windows without a partition key run over the cells only (types x 4 rows).
    """
    cells = cells_from_cube(cube)
    every = Window.partitionBy()
    peak_order = Window.orderBy(F.asc(F.col("n") < min_n), F.desc(RATE),
                                F.asc("appointment_type"), F.asc("bucket_order"))
    out = cells.withColumns({
        "is_peak": F.row_number().over(peak_order) == 1,
        "__scale": F.greatest(F.lit(1.0), F.max(RATE).over(every)),
    })
    note = F.concat(_pct1(F.col(RATE)), F.lit("% cancelled ("), F.col("n").cast("string"),
                    F.lit(" appointments)"),
                    F.when(F.col("is_peak"), F.lit(" (highest in the dataset)")).otherwise(F.lit("")))
    return out.select("appointment_type", "utilization_bucket", "n", RATE, "is_peak",
                      (F.col(RATE) / F.col("__scale")).alias("intensity"),
                      note.alias("note")).orderBy("appointment_type", label_order("utilization_bucket"))


def best_and_worst_channel(cube: DataFrame) -> DataFrame:
    """Channels with the highest and lowest rounded rate (ties to the smaller name first)."""
    ch = (cube.where(F.col("channel").isNotNull()).groupBy("channel")
          .agg(F.sum("n").alias("n"), F.sum("n_cancelled").alias("c"))
          .withColumns({"level": F.lit("channel"), "rate_r": rate_pct("c", "n")}))
    one = ch.agg(*_channels()).where(F.col("__worst_ch").isNotNull())
    return one.select(F.col("__worst_ch.channel").alias("worst_channel"),
                      F.col("__worst_ch.rate").alias("worst_rate_pct"),
                      F.col("__best_ch.channel").alias("best_channel"),
                      F.col("__best_ch.rate").alias("best_rate_pct"))


_INSIGHT = "struct<insight_order:int,topic:string,flag:boolean,subject:string,detail:string," \
           "rate_a:double,rate_b:double,sentence:string>"


def key_insights(cube: DataFrame) -> DataFrame:
    """Four findings as rows: workload effect, riskiest type, channel spread and overall rate."""
    s = summarize(cube).where(F.col("__total") > 0)
    w = _workload_columns()
    rises = F.when(F.col("__low_any").isNotNull(), w["rises"])
    overall = percent("__cancelled", "__total")
    worst, best = F.col("__worst_ch"), F.col("__best_ch")

    def row(order, topic, flag, subject, detail, a, b, sentence):
        return F.struct(F.lit(order).alias("insight_order"), F.lit(topic).alias("topic"),
                        flag.cast("boolean").alias("flag"), subject.cast("string").alias("subject"),
                        detail.cast("string").alias("detail"), a.cast("double").alias("rate_a"),
                        b.cast("double").alias("rate_b"), sentence.alias("sentence"))

    none = F.lit(None)
    workload_sentence = (
        F.when(rises, F.format_string("Higher workload goes with more cancellations: %s%% at low against %s%% at high utilization.",
                                      _pct1(w["low_rate_pct"]), _pct1(w["high_rate_pct"])))
        .otherwise(F.lit("Cancellations do not rise from low to high utilization.")))
    type_sentence = F.when(F.col("__top").isNotNull(), F.format_string(
        "%s in the %s bucket is the riskiest type, at %s%% cancelled.",
        F.col("__top.type"), F.col("__top.bucket"), _pct1(F.col("__top.rate")))).otherwise(
        F.lit("No appointment type has a utilization bucket."))
    channel_sentence = F.when(worst.isNotNull(), F.format_string(
        "%s has the highest cancellation rate at %s%%, against %s%% for %s.",
        worst["channel"], _pct1(worst["rate"]), _pct1(best["rate"]), best["channel"])).otherwise(
        F.lit("No booking channel is recorded."))
    overall_sentence = F.format_string("Overall, %s%% of appointments are cancelled.", _pct1(overall))
    rows = F.array(
        row(1, "workload", rises, none, none, F.when(rises, w["low_rate_pct"]),
            F.when(rises, w["high_rate_pct"]), workload_sentence),
        row(2, "riskiest_type", none, F.col("__top.type"), F.col("__top.bucket"), F.col("__top.rate"), none,
            type_sentence),
        row(3, "channel", none, worst["channel"], best["channel"], worst["rate"], best["rate"], channel_sentence),
        row(4, "overall", none, none, none, overall, none, overall_sentence),
    ).cast(f"array<{_INSIGHT}>")
    return s.select(F.inline(rows)).orderBy("insight_order")


def severity_by_center(df: DataFrame) -> DataFrame:
    """Rounded rate per non-null center with the severity of its unrounded rate."""
    agg = (df.where(F.col("service_center").isNotNull()).groupBy("service_center")
           .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("outcome_status").eqNullSafe("Cancelled")).alias("c")))
    rate = percent("c", "n")
    return agg.select("service_center", "n", round_half_even(rate, 1).alias(RATE),
                      severity(rate).alias("severity")).orderBy(F.desc(RATE), "service_center")


DASHBOARD_SCHEMA = "section string, position int, label string, detail string, n long, value double, flag boolean, text string"


def _section(df: DataFrame, section: str, order: Sequence[Column], label: Column, detail: Column,
             n: Column, value: Column, flag: Column, text: Column) -> DataFrame:
    pos = F.row_number().over(Window.orderBy(*order))
    return df.select(F.lit(section).alias("section"), pos.cast("int").alias("position"),
                     label.cast("string").alias("label"), detail.cast("string").alias("detail"),
                     n.cast("long").alias("n"), value.cast("double").alias("value"),
                     flag.cast("boolean").alias("flag"), text.cast("string").alias("text"))


def _figures(df: DataFrame, figures: Mapping[str, Column]) -> DataFrame:
    """A row per named column of a one-row report, with its value and what it is about."""
    rows = F.array(*[F.struct(F.lit(name).alias("name"), about.cast("string").alias("about"), F.col(name).cast("double").alias("value"))
                     for name, about in figures.items()])
    return _section(df.select(F.inline(rows)), "figure", [F.asc("name")], F.col("name"), F.col("about"), F.lit(None), F.col("value"),
                    F.lit(None), F.lit(None))


def _ranked_from_cube(cube: DataFrame, key: str) -> DataFrame:
    """Rounded rate per non-null ``key`` from the cube, highest first, worst flagged."""
    agg = (cube.where(F.col(key).isNotNull()).groupBy(key)
           .agg(F.sum("n").alias("n"), F.sum("n_cancelled").alias("c"))
           .withColumn(RATE, rate_pct("c", "n")))
    return agg.withColumn("is_worst", F.row_number().over(Window.orderBy(F.desc(RATE), F.asc(key))) == 1)


def dashboard_report(df: DataFrame, selection: Mapping[str, Sequence[str] | None] | None = None,
                     cube: DataFrame | None = None) -> DataFrame:
    """The whole selection-driven report as one long frame of sections.

    The selection filters the fact rows, which are aggregated once into the
    segment cube; every section rolls up from that cube. Sections prune the cube
    differently, so Spark would not share one plan among them: pass ``cube``
    already written (as the dashboard job does), or the cube of the selection is
    persisted here. An empty selection gives no rows. Sections: kpi, finding,
    figure (each number of those and of the channels' comparison as a value), center, channel, channel_mix, bucket, trend, cell, insight.
    """
    if cube is None:
        from pyspark import StorageLevel
        cube = segment_cube(filter_segments(df, selection or {})).persist(StorageLevel.MEMORY_AND_DISK)
    none = F.lit(None)
    parts = []
    k = kpi_report(cube)
    parts.append(_section(k, "kpi", [F.lit(1)], F.col("severity"), F.col("top_type"),
                          F.col("total_appointments"), F.col(RATE), none,
                          F.format_string("avg utilization %s%%; top cell %s %s at %s%%",
                                          _pct1(F.col("avg_utilization_pct")), F.col("top_type"),
                                          F.col("top_bucket"), _pct1(F.col("top_rate_pct")))))
    f = key_finding(cube)
    parts.append(_section(f, "finding", [F.lit(1)], F.col("low_bucket"), F.col("high_bucket"), none,
                          F.col("high_rate_pct") - F.col("low_rate_pct"), F.col("rises"), F.col("headline")))
    parts += [_figures(k, {"avg_utilization_pct": none, "top_rate_pct": F.concat_ws(", ", "top_type", "top_bucket")}),
              _figures(f, {"low_rate_pct": F.col("low_bucket"), "high_rate_pct": F.col("high_bucket")}),
              _figures(best_and_worst_channel(cube), {"worst_rate_pct": F.col("worst_channel"), "best_rate_pct": F.col("best_channel")})]
    for name, key in (("center", "service_center"), ("channel", "channel")):
        frame = _ranked_from_cube(cube, key)
        parts.append(_section(frame, name, [F.desc(RATE), F.asc(key)], F.col(key), none, F.col("n"),
                              F.col(RATE), F.col("is_worst"), none))
    mix = _ranked_from_cube(cube, "channel")
    share = round_half_even(percent(F.col("n"), F.sum("n").over(Window.partitionBy())), 1)
    mix = mix.withColumn("pct", share)
    parts.append(_section(mix, "channel_mix", [F.desc("n"), F.asc("channel")], F.col("channel"), none,
                          F.col("n"), F.col("pct"), none,
                          F.format_string("%s (%s%%)", F.format_number("n", 0), F.format_number("pct", 1))))
    b = _ranked_from_cube(cube, "utilization_bucket").withColumn("bucket_order", label_order("utilization_bucket"))
    parts.append(_section(b, "bucket", [F.asc("bucket_order")], F.col("utilization_bucket"), none, F.col("n"),
                          F.col(RATE), F.col("bucket_order") == F.min_by("bucket_order", F.struct(
                              -F.col(RATE), F.col("bucket_order"))).over(Window.partitionBy()), none))
    t = rate_trend(cube)
    parts.append(_section(t, "trend", [F.asc("midpoint")], F.col("band_label"), F.col("midpoint"), F.col("n"),
                          F.col(RATE), F.col("is_endpoint"), none))
    c = annotated_cells(cube)
    parts.append(_section(c, "cell", [F.asc("appointment_type"), label_order("utilization_bucket")],
                          F.col("appointment_type"), F.col("utilization_bucket"), F.col("n"), F.col(RATE),
                          F.col("is_peak"), F.col("note")))
    i = key_insights(cube)
    parts.append(_section(i, "insight", [F.asc("insight_order")], F.col("topic"), F.col("subject"), none,
                          F.col("rate_a"), F.col("flag"), F.col("sentence")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
