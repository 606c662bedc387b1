"""Parsing one CSV line of the seven-column export layout with JVM regexes.

A field is either enclosed in double quotes, with a doubled quote standing for
one quote, or unquoted text without commas or quotes. A line is well formed when
it is exactly seven such fields separated by commas; anything else (too few or
too many fields, an unbalanced or stray quote) does not match. Parsing stays in
Spark's generated code, with no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelens.functions.columns import col_of
from ratelens.schema import EXPORT_COLUMNS, EXPORT_HEADER

BOM = "\ufeff"

# One CSV field: quoted with doubled inner quotes, or unquoted without , and ". The
# possessive *+ never steps back, so a field may be of any length.
FIELD = '("(?:[^"]|"")*+"|[^,"]*)'
LINE_PATTERN = "^" + ",".join([FIELD] * len(EXPORT_COLUMNS)) + r"\z"

# Patterns end in \z, the very end of the text: '$' would also match before a
# final line break.
INTEGER = r"^[+-]?[0-9]+\z"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def strip_cr(line: str | Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(col_of(line), "\r\\z", "")


def strip_bom(line: str | Column) -> Column:
    return F.regexp_replace(col_of(line), "^" + BOM, "")


def is_header(line: str | Column) -> Column:
    return strip_bom(line) == F.lit(EXPORT_HEADER)


def _unquote(raw: Column) -> Column:
    """Text of a well-formed field: outer quotes removed and doubled quotes halved (no regex)."""
    quoted = raw.startswith('"')
    inner = F.replace(F.substring(raw, F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).otherwise(raw)


def parse_lines(df: DataFrame, text_col: str) -> DataFrame:
    """Adds the typed export columns and ``is_valid`` parsed from ``text_col``.

    Valid: seven well-formed fields, an integer appointment_id that fits in 64
    bits, a real YYYY-MM-DD date, and utilization empty or a number. Empty text
    is null. The steps are separate projections, each field is extracted once
    and later steps refer to it by name, so generated code stays small.
    """
    text = F.col(text_col)
    well_formed = F.coalesce(text.rlike(LINE_PATTERN), F.lit(False))
    raw_cols = {f"__raw_{c}": F.when(F.col("__wf"), F.regexp_extract(text, LINE_PATTERN, i))
                for i, c in enumerate(EXPORT_COLUMNS, start=1)}
    staged = df.withColumn("__wf", well_formed).withColumns(raw_cols)
    staged = staged.withColumns({f"__f_{c}": _unquote(F.col(f"__raw_{c}")) for c in EXPORT_COLUMNS})
    ident = F.col("__f_appointment_id")
    day = F.col("__f_scheduled_date")
    util = F.col("__f_technician_utilization_pct")
    typed = {
        "appointment_id": F.when(ident.rlike(INTEGER), ident.try_cast("bigint")),
        "scheduled_date": F.when(day.rlike(ISO_DATE), F.try_to_date(day, "yyyy-MM-dd")),
        "technician_utilization_pct": F.when(util != "", util.try_cast("double")),
        "__util_ok": (util == "") | (util.rlike(NUMBER) & util.try_cast("double").isNotNull()),
    }
    for c in ("service_center", "appointment_type", "channel", "outcome_status"):
        typed[c] = F.when(F.col(f"__f_{c}") != "", F.col(f"__f_{c}"))
    staged = staged.withColumns(typed)
    valid = (F.col("__wf") & F.col("appointment_id").isNotNull() & F.col("scheduled_date").isNotNull()
             & F.coalesce(F.col("__util_ok"), F.lit(False)))
    staged = staged.withColumn("is_valid", F.coalesce(valid, F.lit(False)))
    drop = ["__wf", "__util_ok"] + list(raw_cols) + [f"__f_{c}" for c in EXPORT_COLUMNS]
    return staged.drop(*drop)
