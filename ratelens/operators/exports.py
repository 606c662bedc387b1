"""Raw CSV export files: per-line parsing, per-file quality and the snapshot merge."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelens.functions.columns import nan_to_null, normalized_text
from ratelens.functions.csv_line import (BOM, INTEGER, ISO_DATE, LINE_PATTERN, NUMBER, is_header, parse_lines,
                                        strip_cr)
from ratelens.operators.quality import latest_versions
from ratelens.schema import EXPORT_COLUMNS, EXPORT_HEADER

PARSED_COLUMNS = ["file_name", "line_no"] + EXPORT_COLUMNS


def _unquote_sql(expr: str) -> str:
    return f"""(CASE WHEN starts_with({expr}, '"') THEN replace(substr({expr}, 2, length({expr}) - 2), '""', '"')
             ELSE {expr} END)"""


# The same pattern for regexes without possessive repetition.
PLAIN_PATTERN = LINE_PATTERN.replace("*+", "*")

# Reference SQL (DuckDB, RE2 regexes) for the line classification, over a view named export_lines.
CLASSIFIED_LINES_SQL = f"""
WITH l AS (SELECT file_name, line_no, line, regexp_replace(line, '\\r\\z', '') AS t FROM export_lines),
p AS (SELECT *, regexp_matches(t, '{PLAIN_PATTERN}') AS wf FROM l),
f AS (SELECT *, {", ".join(f"CASE WHEN wf THEN {_unquote_sql(f"regexp_extract(t, '{PLAIN_PATTERN}', {i})")} END AS f{i}"
                            for i in range(1, 8))} FROM p),
x AS (SELECT file_name, line_no, line, t, wf,
             CASE WHEN regexp_matches(f1, '{INTEGER}') THEN TRY_CAST(f1 AS BIGINT) END AS appointment_id,
             nullif(f2, '') AS service_center, nullif(f3, '') AS appointment_type, nullif(f4, '') AS channel,
             CASE WHEN regexp_matches(f5, '{ISO_DATE}') THEN TRY_CAST(f5 AS DATE) END AS scheduled_date,
             CASE WHEN f6 <> '' THEN TRY_CAST(f6 AS DOUBLE) END AS technician_utilization_pct,
             nullif(f7, '') AS outcome_status,
             (f6 = '' OR (regexp_matches(f6, '{NUMBER}') AND TRY_CAST(f6 AS DOUBLE) IS NOT NULL)) AS util_ok
      FROM f)
SELECT *, CASE WHEN line_no = 1 THEN 'header' WHEN t = '' THEN 'empty'
               WHEN wf AND appointment_id IS NOT NULL AND scheduled_date IS NOT NULL AND coalesce(util_ok, false)
               THEN 'valid' ELSE 'invalid' END AS kind
FROM x
"""

INGEST_SQL = f"""
SELECT file_name, line_no, appointment_id, service_center, appointment_type, channel, scheduled_date,
       technician_utilization_pct, outcome_status
FROM ({CLASSIFIED_LINES_SQL}) WHERE kind = 'valid'
"""

EXPORT_FILE_QUALITY_SQL = f"""
SELECT file_name, COUNT(*) AS lines,
       coalesce(bool_or(line_no = 1 AND starts_with(t, chr(65279))), false) AS has_bom,
       coalesce(bool_or(line_no = 1 AND regexp_replace(t, '^' || chr(65279), '') = '{EXPORT_HEADER}'), false)
         AS header_ok,
       CAST(count_if(kind = 'empty') AS BIGINT) AS empty_lines,
       CAST(count_if(kind IN ('valid', 'invalid')) AS BIGINT) AS data_lines,
       CAST(count_if(kind = 'valid') AS BIGINT) AS valid_lines,
       CAST(count_if(kind = 'invalid') AS BIGINT) AS invalid_lines
FROM ({CLASSIFIED_LINES_SQL}) GROUP BY 1
"""

MERGE_EXPORT_SQL = f"""
WITH base AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY appointment_id ORDER BY exported_at DESC) AS rn
                             FROM appointments) WHERE rn = 1),
ex AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY appointment_id ORDER BY file_name DESC, line_no DESC)
                                AS rn FROM ({INGEST_SQL})) WHERE rn = 1)
SELECT coalesce(b.appointment_id, e.appointment_id) AS appointment_id, b.center_id,
       CASE WHEN e.appointment_id IS NOT NULL THEN e.service_center ELSE b.service_center END AS service_center,
       CASE WHEN e.appointment_id IS NOT NULL THEN e.appointment_type ELSE b.appointment_type END AS appointment_type,
       CASE WHEN e.appointment_id IS NOT NULL THEN e.channel ELSE b.channel END AS channel,
       CASE WHEN e.appointment_id IS NOT NULL THEN e.scheduled_date ELSE b.scheduled_date END AS scheduled_date,
       CASE WHEN e.appointment_id IS NOT NULL THEN e.technician_utilization_pct
            ELSE b.technician_utilization_pct END AS technician_utilization_pct,
       CASE WHEN e.appointment_id IS NOT NULL THEN e.outcome_status ELSE b.outcome_status END AS outcome_status,
       b.vehicle_id, e.appointment_id IS NOT NULL AS from_export
FROM base b FULL OUTER JOIN ex e ON b.appointment_id = e.appointment_id
"""


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line with its kind: 'header' (line 1), 'empty', 'valid' or 'invalid', and typed fields.

    The trailing carriage return is removed before anything else is looked at.
    """
    staged = lines.select("file_name", "line_no", "line", strip_cr("line").alias("__text"))
    parsed = parse_lines(staged, "__text")
    kind = (F.when(F.col("line_no") == 1, F.lit("header"))
            .when(F.col("__text") == "", F.lit("empty"))
            .when(F.col("is_valid"), F.lit("valid"))
            .otherwise(F.lit("invalid")))
    return parsed.select("file_name", "line_no", "line", kind.alias("kind"), *EXPORT_COLUMNS)


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines that should hold an appointment: neither the first line of a file nor empty.

    Filter before ``classify_lines``: a filter on its result would be pushed below the parsing and repeat it.
    """
    return lines.where((F.col("line_no") != 1) & (strip_cr("line") != ""))


def parsed_rows(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("kind") == "valid").select(*PARSED_COLUMNS)


def invalid_lines(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("kind") == "invalid").select("file_name", "line_no", "line")


def ingest_export_lines(lines: DataFrame) -> DataFrame:
    """Valid data lines as typed appointment rows keyed by (file_name, line_no)."""
    return parsed_rows(classify_lines(data_lines(lines)))


def export_file_quality(lines: DataFrame) -> DataFrame:
    """Per file: line counts, byte-order mark and header check, valid and invalid data lines."""
    c = classify_lines(lines)
    first = F.col("line_no") == 1
    text = strip_cr("line")
    g = c.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.bool_or(first & text.startswith(BOM)).alias("has_bom"),
        F.bool_or(first & is_header(text)).alias("header_ok"),
        F.count_if(F.col("kind") == "empty").alias("empty_lines"),
        F.count_if(F.col("kind").isin("valid", "invalid")).alias("data_lines"),
        F.count_if(F.col("kind") == "valid").alias("valid_lines"))
    return g.select("file_name", "lines", F.coalesce("has_bom", F.lit(False)).alias("has_bom"),
                    F.coalesce("header_ok", F.lit(False)).alias("header_ok"), "empty_lines", "data_lines",
                    "valid_lines", (F.col("data_lines") - F.col("valid_lines")).alias("invalid_lines")
                    ).orderBy("file_name")


MERGED_COLUMNS = ["appointment_id", "center_id"] + EXPORT_COLUMNS[1:] + ["vehicle_id", "from_export"]


def merge_export_rows(appointments: DataFrame, parsed: DataFrame) -> DataFrame:
    """Latest snapshot upserted with the newest valid export row of each appointment.

    Both sides are reduced to one row per appointment_id by ``max_by``
    aggregates before a full outer join on the id, so the join sees unique keys
    on each side. Export values replace base values, nulls included; center and
    vehicle stay from the base.
    """
    base = latest_versions(appointments.select("appointment_id", "exported_at", "center_id", "vehicle_id",
                                               *EXPORT_COLUMNS[1:]), versions_col=None)
    newest = (parsed.groupBy("appointment_id")
              .agg(F.max_by(F.struct(*[F.col(c) for c in EXPORT_COLUMNS[1:]]),
                            F.struct("file_name", "line_no")).alias("e")))
    j = base.alias("b").join(newest.alias("x"), on="appointment_id", how="full_outer")
    has_export = F.col("x.e").isNotNull()
    cols = [F.col("appointment_id"), F.col("b.center_id").alias("center_id")]
    for c in EXPORT_COLUMNS[1:]:
        cols.append(F.when(has_export, F.col(f"x.e.{c}")).otherwise(F.col(f"b.{c}")).alias(c))
    cols += [F.col("b.vehicle_id").alias("vehicle_id"), has_export.alias("from_export")]
    return j.select(*cols)


# Reference SQL (DuckDB) for the comparison of export files with the central appointments.
RECONCILE_SQL = f"""
WITH f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY appointment_id ORDER BY file_name DESC, line_no DESC) AS rn FROM ({INGEST_SQL})) WHERE rn = 1),
a AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY appointment_id ORDER BY exported_at DESC) AS rn FROM appointments) WHERE rn = 1),
d AS (SELECT f.service_center, a.appointment_id IS NULL AS missing,
             nullif(lower(trim(f.service_center)), '') IS DISTINCT FROM nullif(lower(trim(a.service_center)), '') AS center,
             nullif(lower(trim(f.appointment_type)), '') IS DISTINCT FROM nullif(lower(trim(a.appointment_type)), '') AS type,
             nullif(lower(trim(f.channel)), '') IS DISTINCT FROM nullif(lower(trim(a.channel)), '') AS channel,
             f.scheduled_date IS DISTINCT FROM a.scheduled_date AS date,
             f.technician_utilization_pct IS DISTINCT FROM CASE WHEN isnan(a.technician_utilization_pct) THEN NULL ELSE a.technician_utilization_pct END AS util,
             CASE WHEN lower(trim(f.outcome_status)) = 'canceled' THEN 'cancelled' ELSE nullif(lower(trim(f.outcome_status)), '') END IS DISTINCT FROM
             CASE WHEN lower(trim(a.outcome_status)) = 'canceled' THEN 'cancelled' ELSE nullif(lower(trim(a.outcome_status)), '') END AS status
      FROM f LEFT JOIN a ON a.appointment_id = f.appointment_id)
SELECT service_center, count(*) AS in_files, count_if(missing)::BIGINT AS missing,
       count_if(NOT missing AND (center OR type OR channel OR date OR util OR status))::BIGINT AS differing,
       count_if(NOT missing AND center)::BIGINT AS center_differs, count_if(NOT missing AND type)::BIGINT AS type_differs,
       count_if(NOT missing AND channel)::BIGINT AS channel_differs, count_if(NOT missing AND date)::BIGINT AS date_differs,
       count_if(NOT missing AND util)::BIGINT AS utilization_differs, count_if(NOT missing AND status)::BIGINT AS status_differs
FROM d GROUP BY ALL
"""

#: What is compared, by the name of its count.
_COMPARED = {"center": "service_center", "type": "appointment_type", "channel": "channel", "date": "scheduled_date",
             "utilization": "technician_utilization_pct", "status": "outcome_status"}


def _comparable(c: Column, name: str) -> Column:
    """A value as it is compared: texts without case and outer spaces, and one null for all that is missing."""
    if name == "scheduled_date":
        return c
    if name == "technician_utilization_pct":
        return nan_to_null(c)
    text = F.nullif(normalized_text(c), F.lit(""))
    return F.when(text == "canceled", "cancelled").otherwise(text) if name == "outcome_status" else text


def compare_with_central(parsed: DataFrame, appointments: DataFrame) -> DataFrame:
    """The last file row of each appointment beside its latest central row: ``file``, ``central`` (null if missing) and what differs."""
    newest = parsed.groupBy("appointment_id").agg(F.max_by(F.struct(*EXPORT_COLUMNS[1:]), F.struct("file_name", "line_no")).alias("file"))
    latest = latest_versions(appointments.select("exported_at", *EXPORT_COLUMNS), versions_col=None)
    central = latest.select("appointment_id", F.struct(*EXPORT_COLUMNS[1:]).alias("central"))
    differs = [F.when(F.col("central").isNotNull() & ~_comparable(F.col(f"file.{c}"), c).eqNullSafe(_comparable(F.col(f"central.{c}"), c)), name)
               for name, c in _COMPARED.items()]
    return newest.join(central, "appointment_id", "left").withColumn("differs", F.array_compact(F.array(*differs)))


def reconcile_by_center(compared: DataFrame) -> DataFrame:
    """Per center as the files name it: appointments in the files, those missing centrally, and those that differ, by column."""
    counts = {"in_files": F.count("*"), "missing": F.count_if(F.col("central").isNull()), "differing": F.count_if(F.size("differs") > 0)}
    counts |= {f"{name}_differs": F.count_if(F.array_contains("differs", name)) for name in _COMPARED}
    return compared.groupBy(F.col("file.service_center").alias("service_center")).agg(*(c.alias(name) for name, c in counts.items()))
