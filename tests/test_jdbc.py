"""Source tables over JDBC, against an in-memory Derby database."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from hirelake.sources import jdbc

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_partitioned_read_returns_every_row_once(spark):
    url = f"jdbc:derby:memory:t{uuid.uuid4().hex[:8]};create=true"
    rows = spark.range(1, 1001).selectExpr("id AS ID", "CAST(id * 2 AS STRING) AS VALUE")
    jdbc.create_or_append(rows, url, "NUMBERS", {"ID": "BIGINT"}, properties=DERBY)
    back = jdbc.read_table(spark, url, "NUMBERS", properties=DERBY, split_column="id", slices=4)
    assert back.rdd.getNumPartitions() == 4
    got = sorted((r.ID, r.VALUE) for r in back.collect())
    assert got == [(i, str(2 * i)) for i in range(1, 1001)]


def test_hyphenated_columns_become_underscores(spark):
    url = f"jdbc:derby:memory:t{uuid.uuid4().hex[:8]};create=true"
    df = spark.createDataFrame([("a", None)], "`first-name` string, note string")
    jdbc.create_or_append(df, url, "PEOPLE", properties=DERBY)
    jdbc.create_or_append(df, url, "PEOPLE", properties=DERBY)
    back = jdbc.read_table(spark, url, "PEOPLE", properties=DERBY)
    assert back.columns == ["first_name", "note"]
    assert [tuple(r) for r in back.collect()] == [("a", None), ("a", None)]


def _text_keys(spark, keys):
    """A table with an indexed text key. Spark cannot write NULL to such a column in this database."""
    url = f"jdbc:derby:memory:t{uuid.uuid4().hex[:8]};create=true"
    jdbc.create_or_append(spark.createDataFrame([(k,) for k in keys], "ID string"), url, "ARRIVED", properties=DERBY)
    for statement in (
        "CREATE TABLE KEYS (ID VARCHAR(40))",
        "CREATE INDEX BY_ID ON KEYS (ID)",
        "INSERT INTO KEYS SELECT CAST(ID AS VARCHAR(40)) FROM ARRIVED",
    ):
        jdbc.execute(spark, url, statement, DERBY)
    return url


def _slice_sizes(df):
    sizes = df.groupBy(F.spark_partition_id().alias("slice")).count()
    return sorted(r["count"] for r in sizes.collect())


def test_text_keys_are_read_in_even_ranges(spark):
    keys = [str(i) for i in range(1000)]
    back = jdbc.read_table(spark, _text_keys(spark, keys), "KEYS", DERBY, split_column="id", slices=8)
    sizes = _slice_sizes(back)
    assert len(sizes) == 8 and sizes[-1] <= 126
    assert sorted(r.ID for r in back.collect()) == sorted(keys)


@pytest.mark.parametrize(
    "keys",
    [
        [None, "", "x", "7.", "O'Hara", "'", "a\\b", "a\\", "\\' OR 1=1", "é", *map(str, range(50)), "7"],
        ["same"] * 60 + ["other", None, None],
        [None, None],
        ["", ""],
        [],
    ],
    ids=["odd", "one hot key", "no keys", "blank keys", "no rows"],
)
@pytest.mark.parametrize("slices", [1, 5, 100])
def test_split_by_text_returns_every_row_once(spark, keys, slices):
    back = jdbc.read_table(spark, _text_keys(spark, keys), "KEYS", DERBY, split_column="ID", slices=slices)
    assert sorted((r.ID for r in back.collect()), key=repr) == sorted(keys, key=repr)


def test_undeclared_columns_are_text(spark):
    url = f"jdbc:derby:memory:t{uuid.uuid4().hex[:8]};create=true"
    df = spark.createDataFrame([(1, 2, True)], "a int, b int, c boolean")
    jdbc.create_or_append(df, url, "MIXED", {"a": "INTEGER"}, properties=DERBY)
    back = jdbc.read_table(spark, url, "MIXED", properties=DERBY)
    assert [t for _, t in back.dtypes] == ["int", "string", "string"]
    assert [tuple(r) for r in back.collect()] == [(1, "2", "True")]


def test_a_failed_write_leaves_no_rows(spark):
    url = f"jdbc:derby:memory:t{uuid.uuid4().hex[:8]};create=true"
    good = spark.range(100).select(F.col("id").cast("string").alias("ID"))
    jdbc.create_or_append(good, url, "ROWS_KEPT", properties=DERBY)
    broken = good.repartition(4).select(F.when(F.col("ID") == "77", F.raise_error(F.lit("stop"))).otherwise(F.col("ID")).alias("ID"))
    with pytest.raises(Exception, match="stop"):
        jdbc.create_or_append(broken, url, "ROWS_KEPT", properties=DERBY)
    assert jdbc.read_table(spark, url, "ROWS_KEPT", properties=DERBY).count() == 100
