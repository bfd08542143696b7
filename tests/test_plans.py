"""Physical plans: pushdown, pruning, broadcast joins, no Python in the hot path."""

from __future__ import annotations

import contextlib
import io

from hirelake import jobs
from hirelake.operators import batching, cleaning


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_report_pushes_the_year_into_the_scan(spark, sf001):
    plan = plan_text(jobs.hires_by_quarter(spark, sf001))
    assert "StringStartsWith(datetime,2021-)" in plan
    assert "ReadSchema: struct<datetime:string,department_id:double,job_id:double>" in plan
    assert plan.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in plan


def test_no_python_in_report_and_audit_plans(spark, sf001):
    for name in (
        "hires_by_quarter",
        "departments_above_mean",
        "orphan_hires",
        "csv_row_validation",
        "hire_file_inventory",
        "repeated_loads",
    ):
        df = getattr(jobs, name)(spark, sf001)
        df.collect()
        plan = plan_text(df)
        assert "EvalPython" not in plan, name
        assert "[codegen id :" in plan, name


def test_numbering_has_no_global_window(spark, sf001):
    hires = cleaning.clean_for_load(spark.read.parquet(f"{sf001}/hire_rows.parquet"))
    plan = plan_text(batching.number_in_chunks(hires, 500))
    assert "Window" not in plan
    assert "- Exchange" not in plan, "the staged rows are shuffled again"
