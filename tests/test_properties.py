"""Properties of the numbering, the upsert and the quarterly report."""

from __future__ import annotations

import os
import uuid

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hirelake.operators import batching
from hirelake.plans import loads, reports
from hirelake.sources.warehouse import Warehouse

ROW_SCHEMA = "id string, name string, datetime string, department_id double, job_id double"

ids = st.one_of(st.none(), st.integers(min_value=-5, max_value=40).map(str), st.sampled_from(["x", "07", " 3"]))
texts = st.one_of(st.none(), st.sampled_from(["", "a", "B", "a ", "é"]))
numbers = st.one_of(st.none(), st.sampled_from([0.0, 1.0, 2.5, -1.0]))
rows = st.lists(st.tuples(ids, texts, texts, numbers, numbers), min_size=0, max_size=60)


def brute_force(rows, chunk_size):
    def key(r):
        try:
            as_int = int(r[0]) if r[0] is not None else None
        except ValueError:
            as_int = None
        rest = tuple((v is not None, v if v is not None else 0) if not isinstance(v, str) and v is not None
                     else (v is not None, v if v is not None else "") for v in r[1:])
        return (as_int is None, as_int or 0) + rest

    ordered = sorted(rows, key=key)
    return sorted((tuple(r) + (1 + i // chunk_size,) for i, r in enumerate(ordered)), key=repr)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows, chunk_size=st.integers(min_value=1, max_value=7), parts=st.integers(min_value=1, max_value=5))
def test_numbering_matches_brute_force_whatever_the_partitioning(spark, data, chunk_size, parts):
    df = spark.createDataFrame(data, ROW_SCHEMA).repartition(parts)
    got = sorted(map(tuple, batching.number_in_chunks(df, chunk_size, slices=3).collect()), key=repr)
    assert got == brute_force(data, chunk_size)
    sizes = {}
    for r in got:
        sizes[r[-1]] = sizes.get(r[-1], 0) + 1
    chunks = sorted(sizes)
    assert chunks == list(range(1, len(chunks) + 1))
    assert all(sizes[c] == chunk_size for c in chunks[:-1])


keys = st.one_of(st.none(), st.integers(min_value=1, max_value=6))
names = st.one_of(st.none(), st.sampled_from(["a", "b", "c"]))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    target=st.lists(st.tuples(keys, names), max_size=8),
    source=st.lists(st.tuples(st.integers(min_value=1, max_value=8), names), max_size=8, unique_by=lambda r: r[0]),
)
def test_upserting_twice_equals_once(spark, scratch_dir, target, source):
    namespace = f"p_{uuid.uuid4().hex[:10]}"
    wh = Warehouse.create(spark, namespace, location=os.path.join(scratch_dir, namespace))
    schema = "id bigint, department string"
    wh.create_empty("d", spark.createDataFrame([], schema))
    if target:
        wh.append(spark.createDataFrame(target, schema), "d")
    src = spark.createDataFrame(source, schema)
    once = sorted(map(tuple, loads.upsert_dimension(wh, src, "d").collect()), key=repr)
    twice = sorted(map(tuple, loads.upsert_dimension(wh, src, "d").collect()), key=repr)
    assert once == twice
    assert len(once) == len(target) + len({k for k, _ in source} - {k for k, _ in target if k is not None})


def test_quarter_cells_sum_to_the_joined_rows(spark, sf001):
    fact = spark.read.parquet(f"{sf001}/wh_hires.parquet")
    deps = spark.read.parquet(f"{sf001}/wh_departments.parquet")
    jbs = spark.read.parquet(f"{sf001}/wh_jobs.parquet")
    report = reports.hires_by_quarter(fact, deps, jbs, 2021)
    cells = report.agg(F.sum(F.col("Q1") + F.col("Q2") + F.col("Q3") + F.col("Q4"))).first()[0]
    pairs = reports.dated_pairs(fact, deps, jbs, 2021).where("DEPARTMENT IS NOT NULL AND JOB IS NOT NULL").count()
    assert cells == pairs
