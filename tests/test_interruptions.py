"""Expected rows, worked out by hand, for odd keys and fields and for jobs that stopped partway."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from hirelake.functions.keys import department_key
from hirelake.operators import claims
from hirelake.plans import loads
from hirelake.sources.landed_files import split_fields
from hirelake.sources.versions import Versions
from hirelake.sources.warehouse import Warehouse

HIRES = "id string, name string, datetime string, department_id string, job_id string"


@pytest.fixture()
def warehouse(spark, scratch_dir):
    return Warehouse.create(spark, "w" + os.path.basename(scratch_dir).replace("-", "_"), location=scratch_dir)


def _hires(spark, n):
    return spark.createDataFrame([(str(i), "n", "2021-01-01T00:00:00Z", "1", "2") for i in range(n)], HIRES)


@pytest.mark.parametrize("text", ["NaN", "Infinity", "1d", "2f", "0x1p3"])
def test_text_that_is_no_number_fails_a_load(spark, warehouse, text):
    with pytest.raises(ValueError):
        loads.chunked_load(warehouse, spark.createDataFrame([("1", "n", "", text, "2")], HIRES))


def test_huge_department_key_matches_nothing(spark):
    row = spark.createDataFrame([(1e30, 2.7)], "a double, b double").select(department_key(F.col("a")), department_key(F.col("b"))).first()
    assert tuple(row) == (None, 2)


@pytest.mark.parametrize(
    ("line", "fields"),
    [
        ('a,"' + "x" * 200_000 + '",c', ["a", "x" * 200_000, "c"]),
        ('a,"' + '""' * 50_000 + '",c', ["a", '"' * 50_000, "c"]),
        ('a,"never closed, b', ["a", "never closed, b"]),
        ('"Doe"X Jane,b', ["DoeX Jane", "b"]),
        ('"a""b",""', ['a"b', ""]),
    ],
)
def test_quoted_fields(spark, line, fields):
    assert spark.createDataFrame([(line,)], "line string").select(split_fields(F.col("line"))).first()[0] == fields


def test_batches_follow_the_fact_after_a_drop_and_a_failure(spark, warehouse):
    batches = lambda df: sorted({r.batch_id for r in df.collect()})
    assert batches(loads.chunked_load(warehouse, _hires(spark, 5), 2)) == [1, 2, 3]
    warehouse.drop(loads.FACT)
    assert batches(loads.chunked_load(warehouse, _hires(spark, 5), 2)) == [1, 2, 3]
    broken = _hires(spark, 3).withColumn("extra", F.lit(1))
    with pytest.raises(ValueError):
        loads._append_numbered(warehouse, loads.FACT, 3, 2, lambda start: broken)
    assert batches(loads.chunked_load(warehouse, _hires(spark, 1), 2)) == [4]
    assert warehouse.tables() == [loads.FACT]


@pytest.fixture()
def stopping(monkeypatch):
    """A set of table names; each one's next change stops, before it shows and then once more after."""
    publish, stops = Versions._publish, set()

    def publish_or_stop(self, table, version):
        if table in stops:
            stops.remove(table)
            stops.add(f"{table} shown")
            raise RuntimeError("stopped")
        publish(self, table, version)
        if f"{table} shown" in stops:
            stops.remove(f"{table} shown")
            raise RuntimeError("stopped")

    monkeypatch.setattr(Versions, "_publish", publish_or_stop)
    return stops


def test_each_unit_of_a_stopped_load_is_there_once_and_whole(spark, warehouse, stopping):
    warehouse.create_empty(loads.FACT, spark.createDataFrame([], loads.FACT_SCHEMA))
    stopping.add(loads.FACT)
    for rows in (0, 6):
        with pytest.raises(RuntimeError):
            loads.resumable_load(warehouse, _hires(spark, 12), "a", 2, batches_per_unit=3)
        assert warehouse.read(loads.FACT).count() == rows
    loaded = loads.resumable_load(warehouse, _hires(spark, 12), "a", 2, batches_per_unit=3)
    assert sorted(int(r.id) for r in loaded.collect()) == list(range(12))
    assert loads.resumable_load(warehouse, _hires(spark, 12), "a", 2, batches_per_unit=3).count() == 12
    assert warehouse.read(loads.FACT).count() == 12


def test_ordinary_tables_are_taken_over_even_after_a_stop(spark, warehouse, monkeypatch):
    rows = lambda *r: spark.createDataFrame(list(r), "id long, department string")
    rows((1, "old"), (9, "only here")).write.saveAsTable(warehouse.name("deps"))
    rows((1, "old"), (9, "only here")).write.partitionBy("id").saveAsTable(warehouse.name("by_id"))
    monkeypatch.setattr(Versions, "_query", lambda *version: 1 / 0)
    for table in ("deps", "by_id"):
        with pytest.raises(ZeroDivisionError):
            loads.upsert_dimension(warehouse, rows((1, "new"), (2, "two")), table)
        assert not warehouse.exists(table)
    monkeypatch.undo()
    for table in ("deps", "by_id"):
        merged = loads.upsert_dimension(warehouse, rows((1, "new"), (2, "two")), table)
        assert sorted((r.id, r.department) for r in merged.collect()) == [(1, "new"), (2, "two"), (9, "only here")]


def test_sync_replaces_only_what_differs(spark, warehouse):
    date = "2021-01-01T00:00:00Z"
    fact = [
        ("1", "same", date, 1.0, 2.0, 4),
        ("2", "old", date, 1.0, 2.0, 4),
        ("3", "loaded twice", date, 1.0, 2.0, 4),
        ("3", "loaded twice", date, 1.0, 2.0, 5),
        ("4", "only here", date, None, 2.0, 5),
        (None, "no id", date, 1.0, 2.0, 5),
    ]
    warehouse.append(spark.createDataFrame(fact, loads.FACT_SCHEMA), loads.FACT)
    source = [
        ("5", "new", "", "", None),
        ("3", "loaded twice", date, "1.0", "2"),
        ("2", "corrected", date, "1", "2"),
        ("1", "same", date, "1", "2"),
        (None, "no id", date, "1", "2"),
        (None, "no id", date, "1", "2"),
    ]
    source = spark.createDataFrame(source, HIRES)
    want = [
        ("1", "same", date, 1.0, 2.0, 4),
        ("4", "only here", date, None, 2.0, 5),
        ("2", "corrected", date, 1.0, 2.0, 6),
        ("3", "loaded twice", date, 1.0, 2.0, 6),
        ("5", "new", "1910-01-01T00:00:00Z", 0.0, None, 7),
        (None, "no id", date, 1.0, 2.0, 7),
        (None, "no id", date, 1.0, 2.0, 8),
    ]
    for _ in range(2):
        got = loads.sync_fact(warehouse, source, chunk_size=2)
        assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)


def test_sync_creates_a_missing_fact_and_rejects_bad_keys(spark, warehouse):
    with pytest.raises(ValueError):
        loads.sync_fact(warehouse, spark.createDataFrame([("1", "n", "", "abc", "2")], HIRES))
    assert not warehouse.exists(loads.FACT)
    assert loads.sync_fact(warehouse, _hires(spark, 0)).count() == 0
    assert {r.batch_id for r in loads.sync_fact(warehouse, _hires(spark, 3), 2).collect()} == {2, 3}


def test_a_restarted_run_ends_as_one_run(spark, warehouse, stopping):
    deps = spark.createDataFrame([(1, "Sales"), (None, "no id")], "id bigint, department string")
    jobs = spark.createDataFrame([(2, "Clerk"), (2, "Clerk again")], "id bigint, job string")
    stopping |= {loads.FACT, loads.DEPARTMENTS, loads.JOBS, loads.REPORT_BY_QUARTER}
    warehouse.create_empty(loads.FACT, spark.createDataFrame([], loads.FACT_SCHEMA))
    warehouse.create_empty(loads.REPORT_BY_QUARTER, spark.range(0))
    while stopping:
        with pytest.raises(RuntimeError):
            loads.restartable_run(warehouse, _hires(spark, 3), deps, jobs, "run1")
    elsewhere = spark.createDataFrame([(5, "Changed by another load")], "id bigint, department string")
    loads.upsert_dimension(warehouse, elsewhere, loads.DEPARTMENTS)
    for _ in range(2):
        report = loads.restartable_run(warehouse, _hires(spark, 3), deps, jobs, "run1")
        assert sorted(map(tuple, report.collect())) == [("Sales", "Clerk", 3, 0, 0, 0), ("Sales", "Clerk again", 3, 0, 0, 0)]
    assert warehouse.read(loads.FACT).count() == 3
    assert sorted(map(tuple, warehouse.read(loads.DEPARTMENTS).collect()), key=repr) == [
        (1, "Sales"), (5, "Changed by another load"), (None, "no id")
    ]
    assert loads.restartable_run(warehouse, _hires(spark, 3), deps, jobs.limit(0), "run2").first().Q1 == 6


@pytest.mark.parametrize("kind", ["files", "catalog"])
def test_the_lock_of_a_dead_load_expires(spark, warehouse, scratch_dir, kind):
    locks = claims.FileLocks(scratch_dir) if kind == "files" else claims.CatalogLocks(warehouse)
    assert locks.create("append", "dead")
    with pytest.raises(TimeoutError), claims.exclusive(locks, "append", wait_seconds=0):
        pass
    time.sleep(2)
    with claims.exclusive(locks, "append", wait_seconds=0, expiry_seconds=1.5):
        time.sleep(2)
        holder, renewed = locks.state("append")
        assert holder != "dead" and time.time() - renewed < 1.5
    assert locks.state("append") is None


def test_a_lock_outlives_failed_renewals(scratch_dir, monkeypatch):
    locks, tries = claims.FileLocks(scratch_dir), []

    def renew(name):
        tries.append(name)
        if len(tries) < 3:
            raise OSError("the shared folder does not answer")
        claims.FileLocks.renew(locks, name)

    monkeypatch.setattr(locks, "renew", renew)
    with claims.exclusive(locks, "append", expiry_seconds=1.0) as confirm:
        time.sleep(1.5)
        confirm()
        assert len(tries) > 3


def test_a_load_that_lost_its_lock_shows_nothing(spark, warehouse, monkeypatch):
    warehouse.append(spark.range(3), "numbers")
    create = claims.CatalogLocks.create

    def taken_over(locks, name, holder):
        return create(locks, name, "someone else")

    with monkeypatch.context() as patched:
        patched.setattr(claims.CatalogLocks, "create", taken_over)
        with pytest.raises(claims.LockLost):
            warehouse.append(spark.range(5), "numbers")
    assert warehouse.read("numbers").count() == 3
