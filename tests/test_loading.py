"""Cleaning at load time, gap-free batch numbering, upserts and warehouse tables."""

from __future__ import annotations

import os
import uuid

import pytest
from compare import assert_same_rows
from pyspark.sql import functions as F

from hirelake import jobs
from hirelake.operators import batching, cleaning
from hirelake.plans import audits_sql, loads
from hirelake.sources.warehouse import TableNotFound, Warehouse

SOURCE_SCHEMA = "id string, name string, datetime string, department_id string, job_id string"


@pytest.fixture()
def warehouse(spark, scratch_dir):
    namespace = f"t_{uuid.uuid4().hex[:10]}"
    return Warehouse.create(spark, namespace, location=os.path.join(scratch_dir, namespace))


@pytest.fixture()
def source(spark):
    """Source hire rows, all text, one rule per row (names are made up)."""
    return spark.createDataFrame(
        [
            ("1", "Ana", "2021-01-01T00:00:00Z", "1", "1"),
            ("2", "Bo", "2021-03-31T23:59:59Z", "1.0", "3.0"),
            ("3", "", "2021-04-01T00:00:00Z", "1", "2"),
            ("4", "Di", "2021-9-30T1:2:3Z", "2", "2"),
            ("5", "Ed", "2021-12-31T23:59:59Z", "2.7", "2"),
            ("6", "Fay", "2022-01-01T00:00:00Z", "2", "2"),
            ("7", "Gil", "", "1", "1"),
            ("8", "Hal", None, "1", "1"),
            ("9", "Ivy", "2021-05-05T00:00:00Z", "", "1"),
            ("10", "Jo", "2021-05-05T00:00:00Z", "3", None),
            ("11", "Kit", "junk", "99", "1"),
            ("12", "Lu", "2021-05-05T00:00:00Z", "1", "1.5"),
        ],
        SOURCE_SCHEMA,
    )


def test_clean_for_load_rules(source):
    rows = {r.id: r for r in cleaning.clean_for_load(source).collect()}
    assert rows["7"].datetime == "1910-01-01T00:00:00Z"
    assert rows["8"].datetime == "1910-01-01T00:00:00Z"
    assert rows["11"].datetime == "junk"
    assert rows["9"].department_id == 0.0
    assert rows["10"].job_id is None
    assert rows["5"].department_id == 2.7
    assert rows["2"].job_id == 3.0


def test_clean_for_load_is_idempotent(source):
    once = cleaning.clean_for_load(source)
    twice = cleaning.clean_for_load(once)
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)


def test_key_text_that_is_no_number_fails(spark):
    # A blank-only key is not a number.
    bad = spark.createDataFrame([("1", "A", "", " ", "1")], SOURCE_SCHEMA)
    with pytest.raises(ValueError):
        cleaning.assert_keys_are_numbers(bad)
    with pytest.raises(Exception):
        cleaning.clean_for_load(bad).collect()


def test_prepared_hires_are_parsed_once(source):
    rows, count = loads.prepare_hires(source)
    assert count == 12
    assert sorted(map(tuple, rows.collect()), key=repr) == sorted(map(tuple, cleaning.clean_for_load(source).collect()), key=repr)
    # Later passes find the numbers, not the texts and the pattern that they must match.
    assert "RLIKE" not in rows._jdf.queryExecution().toString().upper()


def test_preparing_names_the_column_of_a_bad_key(spark):
    # Made-up rows; only the first key of the second is no number.
    bad = spark.createDataFrame([("1", "A", "", "", None), ("2", "B", "", "1d", "1")], SOURCE_SCHEMA)
    assert [r._bad_key for r in cleaning.clean_for_load_flagged(bad).orderBy("id").collect()] == [False, True]
    with pytest.raises(ValueError, match="'department_id': 1}"):
        loads.prepare_hires(bad)


def brute_force_chunks(rows, chunk_size, start=0):
    def key(r):
        try:
            as_int = int(r[0]) if r[0] is not None and r[0].strip() == r[0] else None
        except ValueError:
            as_int = None
        rest = tuple((v is not None, v if v is not None else "") for v in r[1:])
        return (as_int is None, as_int or 0) + rest

    ordered = sorted(rows, key=key)
    return sorted(
        (tuple(r) + (start + 1 + i // chunk_size,) for i, r in enumerate(ordered)), key=repr
    )


def test_chunk_numbering_matches_a_global_order(spark, source):
    cleaned = cleaning.clean_for_load(source)
    got = sorted(map(tuple, batching.number_in_chunks(cleaned, 5, start=3).collect()), key=repr)
    assert got == brute_force_chunks([tuple(r) for r in cleaned.collect()], 5, start=3)
    sizes = {}
    for r in got:
        sizes[r[-1]] = sizes.get(r[-1], 0) + 1
    assert sizes == {4: 5, 5: 5, 6: 2}


def test_chunk_numbering_splits_a_hot_repeated_row(spark):
    # One row repeated 2,000 times next to a few distinct rows.
    hot = spark.range(2000).select(
        F.lit("7").alias("id"), F.lit("Same").alias("name"), F.lit("x").alias("datetime"),
        F.lit(1.0).alias("department_id"), F.lit(1.0).alias("job_id"),
    )
    others = spark.createDataFrame(
        [("1", "A", "x", 1.0, 1.0), ("9", "B", "x", 1.0, 1.0), (None, "C", "x", 1.0, 1.0)],
        "id string, name string, datetime string, department_id double, job_id double",
    )
    rows = hot.unionByName(others).repartition(7)
    got = batching.number_in_chunks(rows, 500, slices=4).groupBy("CHUNK").count().collect()
    assert sorted((r.CHUNK, r["count"]) for r in got) == [(1, 500), (2, 500), (3, 500), (4, 500), (5, 3)]
    first = batching.number_in_chunks(rows, 500, slices=4).where("id = '1'").first()
    last = batching.number_in_chunks(rows, 500, slices=4).where("id IS NULL").first()
    assert (first.CHUNK, last.CHUNK) == (1, 5)


def test_chunk_numbering_matches_duckdb(spark, sf001):
    assert_same_rows(jobs.chunk_numbering(spark, sf001), audits_sql.CHUNK_NUMBERING, sf001)


def test_chunk_size_must_be_positive(source):
    for bad in (0, -1, "500", 2.5):
        with pytest.raises(ValueError):
            batching.number_in_chunks(cleaning.clean_for_load(source), bad)


def test_batch_numbers_for_missing_empty_and_existing_fact(spark, warehouse, source):
    loaded = loads.chunked_load(warehouse, source, chunk_size=5)
    assert sorted({r.batch_id for r in loaded.collect()}) == [1, 2, 3]
    other = Warehouse.create(spark, warehouse.namespace + "_e", location=None)
    other.create_empty("wh_hires", spark.createDataFrame([], loads.FACT_SCHEMA))
    assert sorted({r.batch_id for r in loads.chunked_load(other, source, 5).collect()}) == [2, 3, 4]
    again = loads.chunked_load(warehouse, source, chunk_size=5)
    assert sorted({r.batch_id for r in again.collect()}) == [4, 5, 6]
    assert warehouse.read("wh_hires").count() == 24


def test_load_fails_before_writing_on_bad_keys(spark, warehouse):
    bad = spark.createDataFrame([("1", "A", "", "abc", "1")], SOURCE_SCHEMA)
    with pytest.raises(ValueError):
        loads.chunked_load(warehouse, bad)
    assert not warehouse.exists("wh_hires")


def test_empty_source_still_creates_the_fact(spark, warehouse):
    empty = spark.createDataFrame([], SOURCE_SCHEMA)
    assert loads.chunked_load(warehouse, empty).count() == 0
    assert warehouse.exists("wh_hires")


def test_resumable_load_ends_as_one_uninterrupted_load(spark, warehouse, source):
    with pytest.raises(loads.LoadStopped):
        loads.resumable_load(warehouse, source, "l1", chunk_size=2, batches_per_unit=2, max_units=1)
    assert sorted({r.batch_id for r in warehouse.read("wh_hires").collect()}) == [1, 2]
    out = loads.resumable_load(warehouse, source, "l1", chunk_size=2, batches_per_unit=2)
    got = sorted(map(tuple, out.collect()), key=repr)
    cleaned = [tuple(r) for r in cleaning.clean_for_load(source).collect()]
    assert got == brute_force_chunks(cleaned, 2)


UPSERT_CASES = [
    ([(1, "a"), (2, "b")], [(2, "B"), (3, "c")], [(1, "a"), (2, "B"), (3, "c")]),
    ([(1, "a")], [(1, None)], [(1, None)]),
    ([(None, "a")], [(None, "b")], [(None, "a"), (None, "b")]),
    ([(1, "a"), (1, "b")], [(1, "c")], [(1, "c"), (1, "c")]),
    ([], [(1, "a"), (1, "b")], [(1, "a"), (1, "b")]),
]


@pytest.mark.parametrize("target,src,want", UPSERT_CASES)
def test_upsert_cases(spark, warehouse, target, src, want):
    schema = "id bigint, department string"
    warehouse.create_empty("wh_departments", spark.createDataFrame([], schema))
    if target:
        warehouse.append(spark.createDataFrame(target, schema), "wh_departments")
    out = loads.upsert_dimension(warehouse, spark.createDataFrame(src, schema), "wh_departments")
    assert sorted(map(tuple, out.collect()), key=repr) == sorted(want, key=repr)


def test_repeated_matching_source_key_fails_and_keeps_target(spark, warehouse):
    schema = "id bigint, department string"
    warehouse.append(spark.createDataFrame([(1, "a")], schema), "wh_departments")
    with pytest.raises(Exception):
        loads.upsert_dimension(
            warehouse, spark.createDataFrame([(1, "b"), (1, "c")], schema), "wh_departments"
        )
    assert [tuple(r) for r in warehouse.read("wh_departments").collect()] == [(1, "a")]


def test_upsert_twice_changes_nothing(spark, warehouse):
    schema = "id bigint, department string"
    warehouse.append(spark.createDataFrame([(1, "a"), (None, "x"), (5, "old")], schema), "wh_departments")
    src = spark.createDataFrame([(1, "A"), (2, "b")], schema)
    once = sorted(map(tuple, loads.upsert_dimension(warehouse, src, "wh_departments").collect()), key=repr)
    twice = sorted(map(tuple, loads.upsert_dimension(warehouse, src, "wh_departments").collect()), key=repr)
    assert once == twice == sorted([(1, "A"), (None, "x"), (5, "old"), (2, "b")], key=repr)


def test_table_operations(spark, warehouse):
    df = spark.createDataFrame([(1, "a")], "id bigint, department string")
    assert not warehouse.exists("wh_hires")
    warehouse.append(df, "wh_hires")
    assert warehouse.exists("wh_hires") and not warehouse.exists("wh%hires")
    with pytest.raises(ValueError):
        warehouse.append(df.withColumn("extra", F.lit(1)), "wh_hires")
    warehouse.replace(df.withColumn("SOURCE", F.lit("seed")), "wh_hires")
    assert warehouse.read("wh_hires").columns == ["id", "department", "SOURCE"]
    assert warehouse.drop("wh_hires") and not warehouse.drop("wh_hires")
    with pytest.raises(TableNotFound):
        warehouse.read("wh_hires")


def test_append_auto_create_uses_warehouse_names_and_types(spark, warehouse):
    df = spark.createDataFrame([(1, 2.5, True)], "n int, x float, flag boolean")
    loads.append_auto_create(warehouse, df, "t")
    loads.append_auto_create(warehouse, df, "t")
    out = warehouse.read("t")
    assert [(f.name, f.dataType.simpleString()) for f in out.schema.fields] == [
        ("N", "bigint"), ("X", "double"), ("FLAG", "boolean")
    ]
    assert out.count() == 2


@pytest.fixture()
def database_warehouse(spark, scratch_dir):
    """A warehouse in an in-memory Derby database reached through Spark's JDBC catalog."""
    name = f"db{uuid.uuid4().hex[:8]}"
    spark.conf.set(
        f"spark.sql.catalog.{name}", "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog"
    )
    spark.conf.set(f"spark.sql.catalog.{name}.url", f"jdbc:derby:memory:{name};create=true")
    spark.conf.set(f"spark.sql.catalog.{name}.driver", "org.apache.derby.jdbc.EmbeddedDriver")
    return Warehouse(spark, "APP", catalog=name, control_dir=os.path.join(scratch_dir, "control"))


def test_load_and_upsert_in_a_database(spark, database_warehouse, source):
    wh = database_warehouse
    loaded = loads.chunked_load(wh, source, chunk_size=5)
    assert sorted({r.batch_id for r in loaded.collect()}) == [1, 2, 3]
    schema = "id bigint, department string"
    # Databases such as Derby fold unquoted names to upper case on rename, so the
    # upserted table is named in upper case, as warehouse tables are.
    wh.append(spark.createDataFrame([(1, "a"), (2, "b")], schema), "DEPARTMENTS")
    out = loads.upsert_dimension(wh, spark.createDataFrame([(2, "B"), (3, "c")], schema), "DEPARTMENTS")
    assert sorted(map(tuple, out.collect())) == [(1, "a"), (2, "B"), (3, "c")]


def test_publish_can_stop_on_unparsed_dates(spark, warehouse):
    fact = spark.createDataFrame(
        [("1", "A", "2021-02-30T00:00:00Z", 1.0, 1.0, 1), ("2", "B", "2021-01-01T00:00:00Z", 1.0, 1.0, 1)],
        loads.FACT_SCHEMA,
    )
    warehouse.append(fact, "wh_hires")
    warehouse.append(spark.createDataFrame([(1, "Sales")], "id bigint, department string"), "wh_departments")
    warehouse.append(spark.createDataFrame([("1", "Clerk")], "id string, job string"), "wh_jobs")
    with pytest.raises(ValueError):
        loads.publish_reports(warehouse, 2021, fail_on_unparsed=True)
    assert not warehouse.exists("SECTION2A")
    rows = [tuple(r) for r in loads.publish_reports(warehouse, 2021).collect()]
    assert rows == [("Sales", "Clerk", 1, 0, 0, 0)]


def test_batch_gaps(spark):
    fact = spark.createDataFrame(
        [(str(b), b) for b in (1, 2, 2, 3, 7, 8, 10, 20)] + [("x", None)], "id string, batch_id bigint"
    )
    from hirelake.plans import audits

    rows = sorted(tuple(r) for r in audits.batch_gaps(fact).collect())
    assert rows == [(4, 6, 3), (9, 9, 1), (11, 19, 9)]
    none = spark.createDataFrame([("1", 5)], "id string, batch_id bigint")
    assert audits.batch_gaps(none).collect() == []


def test_full_run_in_a_database(spark, database_warehouse, source):
    upper = loads.TableNames("WH_HIRES", "WH_DEPARTMENTS", "WH_JOBS", "SECTION2A", "SECTION2B")
    deps = spark.createDataFrame([(1, "Sales"), (2, "Legal"), (3, "Support")], "id bigint, department string")
    jbs = spark.createDataFrame([(1, "Analyst"), (2, "Engineer"), (3, "Analyst")], "id bigint, job string")
    out = loads.full_run(database_warehouse, source, deps, jbs, 2021, 5, tables=upper)
    assert [tuple(r) for r in out.collect()] == [(1, "Sales", 3)]
    quarters = sorted(tuple(r) for r in database_warehouse.read("SECTION2A").collect())
    assert quarters == [
        ("Legal", "Engineer", 0, 0, 1, 1),
        ("Sales", "Analyst", 2, 0, 0, 0),
        ("Sales", "Engineer", 0, 1, 0, 0),
    ]


def test_catalog_claims_never_overlap(spark, warehouse):
    import threading

    from hirelake.operators.claims import CatalogClaims

    claims = CatalogClaims(warehouse, "wh_hires")
    granted = []

    def claim(i):
        start = claims.claim(3 + i, 10, f"load{i}")
        granted.append((start + 1, start + 3 + i))

    threads = [threading.Thread(target=claim, args=(i,)) for i in range(4)]
    for t in threads:
        t.start()
    for t in threads:
        t.join()
    ranges = sorted(granted)
    assert len(ranges) == 4 and ranges[0][0] == 11
    for (a_first, a_last), (b_first, _) in zip(ranges, ranges[1:]):
        assert b_first == a_last + 1
    assert claims.highest_claimed() == ranges[-1][1]
