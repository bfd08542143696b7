"""Column expressions: hire-time parsing, key text, schema helpers and the profile."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hirelake.functions import dates, keys, schema
from hirelake.operators import cleaning
from hirelake.plans import reports
from hirelake.session import configure

PARSED = [
    ("2021-07-01T08:30:00Z", dt.datetime(2021, 7, 1, 8, 30, 0)),
    ("2021-7-3T8:5:0Z", dt.datetime(2021, 7, 3, 8, 5, 0)),
    ("2020-02-29T23:59:59Z", dt.datetime(2020, 2, 29, 23, 59, 59)),
    ("2021-02-29T00:00:00Z", None),  # not a leap year
    ("2021-02-30T00:00:00Z", None),
    ("2021-13-01T00:00:00Z", None),
    ("2021-01-01T24:00:00Z", None),
    ("2021-01-01T00:60:00Z", None),
    ("2021-01-01T00:00:60Z", None),
    ("2021-07-01T08:30:00.000Z", None),
    ("2021-07-01T08:30:00+02:00", None),
    ("2021-07-01 08:30:00", None),
    ("2021-07-01", None),
    (" 2021-07-01T08:30:00Z", None),
    ("2021-07-01T08:30:00Z ", None),
    ("2021-07-01T08:30:00Z\n", None),
    ("21-07-01T08:30:00Z", None),
    ("2021-007-01T08:30:00Z", None),
    ("junk", None),
    ("", None),
    (None, None),
]


@pytest.mark.parametrize("text,want", PARSED)
def test_hire_time(spark, text, want):
    configure(spark)
    df = spark.createDataFrame([(text,)], "t string")
    row = df.select(dates.hire_time(F.col("t")).alias("v"), dates.hire_instant(F.col("t")).alias("i")).first()
    assert row.v == want
    assert (row.i is None) == (want is None)


def test_year_prefilter_keeps_every_row_of_the_year(spark):
    df = spark.createDataFrame([("2021-01-01T00:00:00Z",), ("2020-12-31T23:59:59Z",), (None,)], "t string")
    kept = df.where(dates.year_prefilter(F.col("t"), 2021)).count()
    assert kept == 1
    assert df.where(dates.year_prefilter(F.col("t"), 1920)).count() == 1  # NULL reads as 1920


KEYS = [
    ("", 0.0),
    (None, None),
    ("7", 7.0),
    ("7.0", 7.0),
    ("2.7", 2.7),
    ("-0.5", -0.5),
    ("1e3", 1000.0),
]


@pytest.mark.parametrize("text,want", KEYS)
def test_number_from_key_text(spark, text, want):
    df = spark.createDataFrame([(text,)], "k string")
    assert df.select(keys.number_from_key_text(F.col("k")).alias("v")).first().v == want


@pytest.mark.parametrize(
    "text,numeric",
    [("", True), ("12", True), (" 12 ", True), ("1e3", True), ("+5", True), (".5", True), ("7.", True),
     (" ", False), ("abc", False), ("N/A", False), ("1,5", False), ("7a", False), ("--1", False)],
)
def test_csv_key_is_numeric(spark, text, numeric):
    df = spark.createDataFrame([(text,)], "k string")
    assert df.select(keys.is_numeric_key_text(F.col("k")).alias("v")).first().v is numeric


def test_department_and_job_keys(spark):
    nan = float("nan")
    df = spark.createDataFrame([(2.7, 1.5), (-0.5, None), (nan, nan), (61.0, 3.0)], "d double, j double")
    rows = df.select(keys.department_key(F.col("d")).alias("d"), keys.job_key(F.col("j")).alias("j")).collect()
    assert [(r.d, r.j) for r in rows] == [(2, 1.5), (0, 0.0), (0, 0.0), (61, 3.0)]


def test_warehouse_types(spark):
    df = spark.createDataFrame(
        [(1, 2, 1.5, "x", True, dt.datetime(2021, 1, 1), dt.date(2021, 1, 1))],
        "a int, b bigint, c double, d string, e boolean, f timestamp, g date",
    )
    mapping = schema.schema_mapping(spark, {"t": df}).collect()
    assert [(r.POSITION, r.COLUMN_NAME, r.WAREHOUSE_TYPE) for r in mapping] == [
        (1, "A", "INT"), (2, "B", "INT"), (3, "C", "FLOAT"), (4, "D", "STRING"),
        (5, "E", "BOOLEAN"), (6, "F", "TIMESTAMP"), (7, "G", "STRING"),
    ]


def test_normalize_for_text_sink(spark):
    configure(spark)
    df = spark.createDataFrame(
        [(True, dt.datetime(2021, 1, 2, 3, 4, 5, 999999), 7, "x"), (None, None, None, None)],
        "b boolean, t timestamp, n bigint, s string",
    )
    rows = schema.normalize_for_text_sink(df).collect()
    assert tuple(rows[0]) == ("True", "2021-01-02 03:04:05", 7, "x")
    assert tuple(rows[1]) == (None, None, None, None)


def test_conform_to_schema(spark):
    target = spark.createDataFrame([], "ID string, Amount double, extra bigint").schema
    df = spark.createDataFrame([(2, "1")], "amount int, id string")
    out = schema.conform_to_schema(df, target)
    assert out.columns == ["ID", "Amount"] and out.first().Amount == 2.0
    with pytest.raises(ValueError):
        schema.conform_to_schema(df.withColumn("other", F.lit(1)), target)


def test_missing_value_profile_counts_each_form_once(spark):
    nan = float("nan")
    df = spark.createDataFrame(
        [("", 1.0), ("  ", nan), (None, None), ("x", 2.0)], "s string, d double"
    )
    rows = {r.COLUMN_NAME: r for r in cleaning.missing_value_profile({"t": df}).collect()}
    s, d = rows["s"], rows["d"]
    assert (s.ROWS, s.NULLS, s.BLANKS, s.SPACES, s.NANS) == (4, 1, 1, 1, 0)
    assert (d.ROWS, d.NULLS, d.BLANKS, d.SPACES, d.NANS) == (4, 1, 0, 0, 1)


def test_approx_distinct_names_within_five_percent(spark, sf001):
    fact = spark.read.parquet(f"{sf001}/wh_hires.parquet")
    deps = spark.read.parquet(f"{sf001}/wh_departments.parquet")
    jbs = spark.read.parquet(f"{sf001}/wh_jobs.parquet")
    approx = {r.DEPARTMENT: r.APPROX_NAMES for r in reports.approx_distinct_names_per_department(fact, deps, jbs).collect()}
    exact = {
        r.DEPARTMENT: r.n
        for r in reports.joined_hires(fact, deps, jbs, "name")
        .where("DEPARTMENT IS NOT NULL AND name IS NOT NULL")
        .groupBy("DEPARTMENT")
        .agg(F.countDistinct("name").alias("n"))
        .collect()
    }
    assert approx.keys() == exact.keys()
    for name, n in exact.items():
        assert abs(approx[name] - n) <= 0.05 * n, name
