"""What readers see while tables change, and what changes at the same time leave behind."""

from __future__ import annotations

import threading
import uuid

import pytest
from pyspark.sql import functions as F

from hirelake.operators.batching import max_batch_id
from hirelake.plans import loads
from hirelake.sources.versions import TableChanged, Versions
from hirelake.sources.warehouse import Warehouse

HIRES = "id string, name string, datetime string, department_id string, job_id string"


@pytest.fixture()
def warehouse(spark, scratch_dir):
    return Warehouse.create(spark, f"v_{uuid.uuid4().hex[:10]}", location=scratch_dir)


def _values(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _together(*jobs):
    errors = []

    def run(job):
        try:
            job()
        except Exception as error:
            errors.append(error)

    threads = [threading.Thread(target=run, args=(j,)) for j in jobs]
    for t in threads:
        t.start()
    for t in threads:
        t.join()
    assert not errors


def test_readers_always_find_a_whole_table(spark, warehouse):
    numbers = spark.range(1000).repartition(4)
    warehouse.append(numbers, "t")
    seen, done = set(), threading.Event()

    def change():
        try:
            for columns in (["id"], ["id", "extra"], ["id"]):
                warehouse.replace(numbers.withColumn("extra", F.lit(1)).select(*columns), "t")
                warehouse.append(numbers.withColumn("extra", F.lit(1)).select(*columns), "t")
        finally:
            done.set()

    def poll():
        reader = Warehouse(spark.newSession(), warehouse.namespace)
        while not done.is_set():
            seen.add(reader.read("t").count())

    _together(change, poll)
    assert seen <= {1000, 2000}
    assert warehouse.tables() == ["t"]
    assert warehouse.read("t").columns == ["id"]


def test_upserts_at_the_same_time_all_take_effect(spark, warehouse):
    rows = lambda *ids: spark.createDataFrame([(i, f"name {i}") for i in ids], "id long, department string")
    warehouse.append(spark.createDataFrame([(1, None), (7, "stays")], "id long, department string"), "deps")
    _together(*[lambda i=i: loads.upsert_dimension(warehouse, rows(1, 10 + i), "deps") for i in range(4)])
    assert _values(warehouse.read("deps")) == [(1, "name 1"), *[(10 + i, f"name {10 + i}") for i in range(4)], (7, "stays")]


def test_a_write_based_on_an_old_version_fails(spark, warehouse):
    warehouse.append(spark.range(3), "t")
    base = warehouse.version("t")
    warehouse.append(spark.range(3, 5), "t")
    with pytest.raises(TableChanged):
        warehouse.exchange("t", base, spark.range(1).withColumnRenamed("id", "_id"), F.col("id") == F.col("_id"))
    assert warehouse.read("t").count() == 5
    assert warehouse.read_version(base).count() == 3


def _files(warehouse, table):
    return {r[0] for r in warehouse.version_rows(warehouse.version(table)).select("_file").distinct().collect()}


def test_one_changed_hire_rewrites_one_file(spark, warehouse):
    rows = [(str(i), "n", "2021-01-01T00:00:00Z", "1", "2") for i in range(400)]
    source = spark.createDataFrame(rows, HIRES)
    warehouse.append(loads.chunked_load(warehouse, source, 100, "other").repartitionByRange(8, "id"), loads.FACT)
    before = _files(warehouse, loads.FACT)
    changed = source.withColumn("name", F.when(F.col("id") == "7", "changed").otherwise(F.col("name")))
    fact = loads.sync_fact(warehouse, changed, 100)
    assert len(before - _files(warehouse, loads.FACT)) == 1
    assert fact.count() == 400 and [(r.id, r.batch_id) for r in fact.where("name = 'changed'").collect()] == [("7", 5)]
    version = warehouse.version(loads.FACT)
    loads.sync_fact(warehouse, changed, 100)
    assert warehouse.version(loads.FACT) == version


def test_replaced_rows_of_many_files_and_of_whole_parts(spark, warehouse, monkeypatch):
    for most in (1000, 2):
        monkeypatch.setattr("hirelake.sources.versions.MOST_REPLACED", most)
        table = f"t{most}"
        warehouse.append(spark.range(0, 100, 1, 4), table)
        warehouse.append(spark.range(100, 200, 1, 4), table)
        gone = spark.range(90, 200, 1, 2).withColumnRenamed("id", "_id")
        warehouse.exchange(table, warehouse.version(table), gone, F.col("id") == F.col("_id"), spark.range(500, 503))
        assert [r.id for r in warehouse.read(table).orderBy("id").collect()] == [*range(90), 500, 501, 502]
        assert len(warehouse.version(table).parts) == (2 if most > 2 else 1)


def test_the_highest_batch_comes_from_file_statistics(spark, warehouse, monkeypatch):
    rows = lambda *batches: spark.createDataFrame([(f"n{b}", b) for b in batches], "name string, batch_id long")
    plans, footers = [], Versions._footers

    def watched(self, files, storage):
        found = footers(self, files, storage)
        plans.append(found.agg(F.max("batch_id"))._jdf.queryExecution().executedPlan().toString())
        return found

    monkeypatch.setattr(Versions, "_footers", watched)
    assert max_batch_id(warehouse, "t") == 0
    warehouse.create_empty("t", rows(1))
    assert max_batch_id(warehouse, "t") == 1
    warehouse.append(rows(3, 4), "t")
    warehouse.append(rows(9), "t")
    assert max_batch_id(warehouse, "t") == 9
    assert plans and all("PushedAggregation: [MAX(batch_id)]" in plan for plan in plans)
    # The file that held batch 9 is still there, but no reader sees it.
    warehouse.exchange("t", warehouse.version("t"), rows(9).select(F.col("batch_id").alias("gone")), F.col("batch_id") == F.col("gone"))
    assert max_batch_id(warehouse, "t") == 4
    warehouse.append(rows(None), "t")
    assert max_batch_id(warehouse, "t") == 4
    warehouse.replace(rows(None), "t")
    assert max_batch_id(warehouse, "t") == 1


def test_parts_are_searched_for_the_highest_batch_once(spark, warehouse, monkeypatch):
    opened, footers = [], Versions._footers
    monkeypatch.setattr(Versions, "_footers", lambda self, files, storage: opened.append(len(files)) or footers(self, files, storage))
    for batch in (7, 3, 8):
        warehouse.append(spark.createDataFrame([(batch,)], "batch_id long").coalesce(1), "t")
        assert max_batch_id(warehouse, "t") == max_batch_id(warehouse, "t") == max(7, batch)
    assert opened == [1, 1, 1]


def test_the_highest_batch_of_a_table_that_was_taken_over(spark, warehouse):
    name = warehouse.name("t")
    spark.sql(f"CREATE TABLE {name} (other BIGINT, batch_id BIGINT) USING parquet")
    # The file has its columns in another order than the table.
    spark.sql("SELECT 5L AS batch_id, 70L AS other").write.mode("append").parquet(warehouse.table_location("t"))
    assert max_batch_id(warehouse, "t") == 5
    more = spark.sql("SELECT 2L AS batch_id, 80L AS other")
    warehouse.append(more, "t")
    assert max_batch_id(warehouse, "t") == 5
    warehouse.append(more.withColumn("batch_id", F.lit(6).cast("long")), "t")
    assert max_batch_id(warehouse, "t") == 6


def test_unused_rows_can_be_dropped(spark, warehouse):
    warehouse.append(spark.range(3), "t")
    warehouse.replace(spark.range(4), "t")
    warehouse.replace(spark.range(5).withColumn("b", F.lit("x")), "t")
    warehouse.replace(spark.range(6).withColumn("b", F.lit("x")), "t")
    statements = warehouse.unused("t")
    assert len(statements) == 2
    for statement in statements:
        spark.sql(statement)
    assert warehouse.unused("t") == [] and warehouse.read("t").count() == 6
    assert warehouse.drop("t") and warehouse.tables() == []


def test_reports_read_only_new_rows_and_follow_renames(spark, warehouse, monkeypatch):
    hires = lambda *dates: spark.createDataFrame([(d, "n", d, "1", "2") for d in dates], HIRES)
    deps = spark.createDataFrame([(1, "Sales")], "id long, department string")
    jobs = spark.createDataFrame([(2, "Clerk")], "id long, job string")
    loads.full_run(warehouse, hires("2021-01-01T00:00:00Z", "junk", "2020-01-01T00:00:00Z"), deps, jobs)
    assert _values(warehouse.read(loads.REPORT_BY_QUARTER)) == [("Sales", "Clerk", 1, 0, 0, 0)]
    read = []
    count = loads.reports.key_counts
    monkeypatch.setattr(loads.reports, "key_counts", lambda rows, *by: read.append(rows.count()) or count(rows, *by))
    loads.full_run(warehouse, hires("2021-04-01T00:00:00Z"), deps.withColumn("department", F.lit("Shop")), jobs)
    assert _values(warehouse.read(loads.REPORT_BY_QUARTER)) == [("Shop", "Clerk", 1, 1, 0, 0)]
    loads.sync_fact(warehouse, hires("2021-12-01T00:00:00Z").withColumn("id", F.lit("2021-04-01T00:00:00Z")))
    loads.publish_reports(warehouse)
    loads.publish_reports(warehouse)
    assert _values(warehouse.read(loads.REPORT_BY_QUARTER)) == [("Shop", "Clerk", 1, 0, 0, 1)]
    assert read == [1, 1]
    with pytest.raises(ValueError, match="1 joined hire rows"):
        loads.publish_reports(warehouse, fail_on_unparsed=True)


def test_counts_of_many_small_loads_are_summed_up(spark, warehouse, monkeypatch):
    monkeypatch.setattr(loads, "MOST_SMALL_COUNTS", 1)
    hires = lambda key, *ids: spark.createDataFrame([(i, "n", "2021-01-01T00:00:00Z", key, 2.0, 1) for i in ids], loads.FACT_SCHEMA)
    total = lambda counts: _values(counts.groupBy("_dep_key", "_job_key", "YEAR", "QUARTER").agg(F.sum("HIRES"), F.sum("UNPARSED")))
    # The second load has no hire that a report could count, as its key is too large.
    for n, key in enumerate((1.0, 1e30, 1.0, 3.0)):
        loads.append_fact(warehouse, hires(key, f"a{n}", f"b{n}"))
        counts = loads.stored_counts(warehouse)
    assert total(counts) == [(1, 2.0, 2021, 1, 4, 0), (3, 2.0, 2021, 1, 2, 0)]
    assert warehouse.read(f"_counts_{loads.FACT}").select("_slice").distinct().count() == 2
    # A hire that is taken out makes the sum that it is part of invalid.
    gone = spark.createDataFrame([("a0",)], "gone string")
    warehouse.exchange(loads.FACT, warehouse.version(loads.FACT), gone, F.col("id") == F.col("gone"))
    assert total(loads.stored_counts(warehouse)) == [(1, 2.0, 2021, 1, 3, 0), (3, 2.0, 2021, 1, 2, 0)]


def test_a_withdrawn_load_leaves_what_came_later(spark, warehouse):
    deps = lambda *r: spark.createDataFrame(list(r), "id long, department string")
    jobs = lambda *r: spark.createDataFrame(list(r), "id long, job string")
    hires = lambda *ids: spark.createDataFrame([(i, "n", "2021-01-01T00:00:00Z", "1", "2") for i in ids], HIRES)
    warehouse.append(deps((1, None), (1, "twice"), (2, "old"), (None, "no id")), loads.DEPARTMENTS)
    warehouse.append(jobs((2, "Clerk")), loads.JOBS)
    loads.chunked_load(warehouse, hires("a", "b"))
    loads.withdrawable_ingest(warehouse, hires("b", "c"), deps((1, "wrong"), (2, "wrong"), (3, "wrong"), (None, "wrong")), jobs((2, "Clerk")), "x")
    loads.upsert_dimension(warehouse, deps((2, "corrected"), (4, "new")), loads.DEPARTMENTS)
    loads.chunked_load(warehouse, hires("d"))
    for _ in range(2):
        loads.withdraw(warehouse, "x")
        assert sorted((r.id, r.batch_id) for r in warehouse.read(loads.FACT).collect()) == [("a", 1), ("b", 1), ("d", 3)]
        want = [(1, None), (1, "twice"), (2, "corrected"), (4, "new"), (None, "no id")]
        assert _values(warehouse.read(loads.DEPARTMENTS)) == sorted(want, key=repr)
        assert _values(warehouse.read(loads.JOBS)) == [(2, "Clerk")]
