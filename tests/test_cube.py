"""The segment cube: additivity, merging of cubes and the support guards used on its roll-ups."""

from pyspark.sql import functions as F

from frames import _norm, data_dir
from ratelens.operators.filters import mask_low_support, min_support
from ratelens.plans.cube import CUBE_COLUMNS, add_cubes, segment_cube, segment_rollup
from ratelens.sources.tables import read_table


def rows(df):
    out = []
    for r in df.select(*CUBE_COLUMNS).collect():
        t = tuple(_norm(r[c]) for c in CUBE_COLUMNS)
        out.append(t[:7] + (None if t[7] is None else round(t[7], 6),) + t[8:])
    return sorted(out, key=repr)


def test_cube_counts_every_row(spark):
    a = read_table(spark, data_dir("odd"), "appointments")
    assert segment_cube(a).agg(F.sum("n")).collect()[0][0] == a.count()


def test_adding_cubes_equals_cube_of_union(spark):
    a = read_table(spark, data_dir("odd"), "appointments")
    left, right = a.where(F.col("appointment_id") % 3 == 0), a.where(F.col("appointment_id") % 3 != 0)
    assert rows(add_cubes(segment_cube(left), segment_cube(right))) == rows(segment_cube(a))


def test_rollup_levels_sum_to_row_count(spark):
    a = read_table(spark, data_dir("odd"), "appointments")
    total = a.count()
    for r in segment_rollup(segment_cube(a)).groupBy("level").agg(F.sum("n").alias("n")).collect():
        assert r.n == total


def test_support_guards(spark):
    df = spark.createDataFrame([("a", 10, 5.0), ("b", 30, 7.0)], "k string, n long, rate double")
    assert [r.k for r in min_support(df, 30).collect()] == ["b"]
    masked = {r.k: r.rate for r in mask_low_support(df, "rate", 30).collect()}
    assert masked == {"a": None, "b": 7.0}
