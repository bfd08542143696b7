"""Hiring reports over the warehouse fact and its two dimensions.

A *pair* is one fact row joined to one matching department row and one
matching job row: the department key is ``department_id`` truncated toward
zero, the job key is ``job_id`` unchanged (so a fraction matches no job), both
with NULL or NaN read as 0, and NULL dimension ids never match. Repeated
dimension ids repeat pairs. Reports group pairs by exact department and job
*names*, so ids that share a name form one group.

Plans: the fact is pruned to the columns a report needs, the year test is
pushed into the Parquet scan as a text-prefix predicate, Spark broadcasts a
dimension whose size in bytes allows it (else adaptive execution splits a hot
department), and grouping uses partial aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions.dates import hire_time, report_date_text, year_prefilter
from hirelake.functions.keys import department_key, job_key
from hirelake.operators.dimensions import dimension

DEFAULT_YEAR = 2021


def joined_hires(fact: DataFrame, departments: DataFrame, jobs: DataFrame, *columns: str) -> DataFrame:
    """Fact rows paired with every matching department and job row.

    Adds ``DEPARTMENT`` and ``JOB`` (dimension names, NULL kept) and
    ``DATETIME`` (the hire-time text with NULL read as the 1920 sentinel) to
    the requested fact ``columns``.
    """
    keyed = fact.select(
        *columns,
        report_date_text(F.col("datetime")).alias("DATETIME"),
        department_key(F.col("department_id")).alias("_dep_key"),
        job_key(F.col("job_id")).alias("_job_key"),
    )
    deps = dimension(departments, "department", "_dep_id", "DEPARTMENT")
    jbs = dimension(jobs, "job", "_job_id", "JOB")
    with_dep = keyed.join(deps, F.col("_dep_key") == F.col("_dep_id"))
    both = with_dep.join(jbs, F.col("_job_key") == F.col("_job_id"))
    return both.drop("_dep_key", "_job_key", "_dep_id", "_job_id")


def dated_pairs(
    fact: DataFrame,
    departments: DataFrame,
    jobs: DataFrame,
    year: int | None = None,
    *columns: str,
) -> DataFrame:
    """Pairs whose hire time parses, with ``HIRED_AT``, ``YEAR`` and ``QUARTER``.

    With ``year`` set, only pairs of that calendar year are kept.
    """
    if year is not None:
        fact = fact.where(year_prefilter(F.col("datetime"), year))
    pairs = joined_hires(fact, departments, jobs, *columns)
    timed = pairs.withColumn("HIRED_AT", hire_time(F.col("DATETIME"))).where(
        F.col("HIRED_AT").isNotNull()
    )
    timed = timed.withColumn("YEAR", F.year("HIRED_AT")).withColumn(
        "QUARTER", F.quarter("HIRED_AT")
    )
    if year is not None:
        timed = timed.where(F.col("YEAR") == F.lit(year))
    return timed


def _quarter_counts() -> list:
    return [F.count_if(F.col("QUARTER") == q).alias(f"Q{q}") for q in (1, 2, 3, 4)]


def name_pair_counts(
    fact: DataFrame, departments: DataFrame, jobs: DataFrame, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Hires of ``year`` per (DEPARTMENT, JOB) name pair and calendar quarter.

    Pairs need a non-NULL department name; a NULL job name forms its own
    group. Both reports derive from this table, which holds at most one row
    per name pair, so a job publishing both scans the fact once.
    """
    pairs = dated_pairs(fact, departments, jobs, year).where(F.col("DEPARTMENT").isNotNull())
    return pairs.groupBy("DEPARTMENT", "JOB").agg(*_quarter_counts())


def key_counts(fact: DataFrame, *columns: str) -> DataFrame:
    """Hires per department key, job key, year and quarter, and by ``columns`` of the fact.

    ``HIRES`` counts all rows of a group and ``UNPARSED`` those whose date text is
    neither blank nor a hire time. Names don't enter, so the counts stay right when a
    dimension changes. Rows without a key match nothing and are left out.
    """
    text = report_date_text(F.col("datetime"))
    keyed = fact.select(
        *columns,
        department_key(F.col("department_id")).alias("_dep_key"),
        job_key(F.col("job_id")).alias("_job_key"),
        hire_time(text).alias("_t"),
        (text != F.lit("")).alias("_dated"),
    ).where(F.col("_dep_key").isNotNull() & F.col("_job_key").isNotNull())
    groups = [*columns, "_dep_key", "_job_key", F.year("_t").alias("YEAR"), F.quarter("_t").alias("QUARTER")]
    return keyed.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("HIRES"), F.count_if(F.col("_dated") & F.col("_t").isNull()).alias("UNPARSED")
    )


def name_pairs_of_keys(counts: DataFrame, departments: DataFrame, jobs: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """``name_pair_counts`` from ``key_counts``."""
    deps = dimension(departments, "department", "_dep_id", "DEPARTMENT")
    jbs = dimension(jobs, "job", "_job_id", "JOB")
    pairs = (
        counts.where(F.col("YEAR") == F.lit(year))
        .join(deps, F.col("_dep_key") == F.col("_dep_id"))
        .join(jbs, F.col("_job_key") == F.col("_job_id"))
        .where(F.col("DEPARTMENT").isNotNull())
    )
    quarters = [F.sum(F.when(F.col("QUARTER") == q, F.col("HIRES")).otherwise(0)).alias(f"Q{q}") for q in (1, 2, 3, 4)]
    return pairs.groupBy("DEPARTMENT", "JOB").agg(*quarters)


def unparsed_of_keys(counts: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """How many rows ``unparsed_hire_dates`` lists, from ``key_counts``: one row, ``UNPARSED``."""
    deps = dimension(departments, "department", "_dep_id", "DEPARTMENT")
    jbs = dimension(jobs, "job", "_job_id", "JOB")
    matched = counts.where("UNPARSED > 0").join(deps, F.col("_dep_key") == F.col("_dep_id"), "left_semi")
    matched = matched.join(jbs, F.col("_job_key") == F.col("_job_id"), "left_semi")
    return matched.agg(F.coalesce(F.sum("UNPARSED"), F.lit(0)).alias("UNPARSED"))


def quarterly_report(counts: DataFrame) -> DataFrame:
    """The quarterly report from ``name_pair_counts``: named jobs only, sorted."""
    return counts.where(F.col("JOB").isNotNull()).orderBy("DEPARTMENT", "JOB")


def hires_by_quarter(
    fact: DataFrame, departments: DataFrame, jobs: DataFrame, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Hires of ``year`` per (DEPARTMENT, JOB) name pair, split by calendar quarter.

    Pairs need non-NULL department and job names. Sorted by DEPARTMENT, JOB.
    """
    return quarterly_report(name_pair_counts(fact, departments, jobs, year))


def hires_by_quarter_every_year(
    fact: DataFrame, departments: DataFrame, jobs: DataFrame
) -> DataFrame:
    """``hires_by_quarter`` for every year at once, keyed by (YEAR, DEPARTMENT, JOB)."""
    pairs = dated_pairs(fact, departments, jobs).where(
        F.col("DEPARTMENT").isNotNull() & F.col("JOB").isNotNull()
    )
    return pairs.groupBy("YEAR", "DEPARTMENT", "JOB").agg(*_quarter_counts())


def _named_departments(departments: DataFrame) -> DataFrame:
    return departments.where(F.col("department").isNotNull()).select(
        F.col("id").alias("ID"), F.col("department").alias("_dep_name")
    )


def _totals_with_ids(totals: DataFrame, departments: DataFrame) -> DataFrame:
    """Join totals back by exact name to every department row carrying it."""
    named = _named_departments(departments)
    return totals.join(named, totals["DEPARTMENT"] == named["_dep_name"]).drop("_dep_name")


def totals_from_counts(counts: DataFrame, departments: DataFrame) -> DataFrame:
    """Department totals from ``name_pair_counts``, one row per department row of each name."""
    hires = F.col("Q1") + F.col("Q2") + F.col("Q3") + F.col("Q4")
    totals = counts.groupBy("DEPARTMENT").agg(F.sum(hires).cast("long").alias("TOTAL_HIRED"))
    return _totals_with_ids(totals, departments).select("ID", "DEPARTMENT", "TOTAL_HIRED")


def department_totals(
    fact: DataFrame, departments: DataFrame, jobs: DataFrame, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Hires of ``year`` per department name, one row per department row with that name.

    Counts pairs with a non-NULL department name; the job name may be NULL.
    A name shared by several department rows (a NULL id included) repeats its
    full total on each.
    """
    pairs = dated_pairs(fact, departments, jobs, year).where(F.col("DEPARTMENT").isNotNull())
    totals = pairs.groupBy("DEPARTMENT").agg(F.count(F.lit(1)).alias("TOTAL_HIRED"))
    return _totals_with_ids(totals, departments).select("ID", "DEPARTMENT", "TOTAL_HIRED")


def rounded_mean(c) -> F.Column:
    """The mean rounded to an integer with halves to even (2.5 -> 2, 3.5 -> 4)."""
    return F.bround(F.avg(c), 0).cast("long")


def mean_department_hires(
    fact: DataFrame, departments: DataFrame, jobs: DataFrame, year: int = DEFAULT_YEAR
) -> DataFrame:
    """One row: the number of department rows, their mean total and its rounding."""
    totals = department_totals(fact, departments, jobs, year)
    return totals.agg(
        F.count(F.lit(1)).alias("DEPARTMENT_ROWS"),
        F.avg("TOTAL_HIRED").cast("double").alias("MEAN_HIRED"),
        rounded_mean("TOTAL_HIRED").alias("ROUNDED_MEAN"),
    )


def above_mean(totals: DataFrame) -> DataFrame:
    """The rows of ``totals`` strictly above the rounded mean of their ``TOTAL_HIRED``.

    The threshold is an uncorrelated scalar subquery: Spark computes it once
    and hands the single value to the filter.
    """
    threshold = totals.select(rounded_mean("TOTAL_HIRED")).scalar()
    return totals.where(F.col("TOTAL_HIRED") > threshold)


def departments_above_mean(
    fact: DataFrame, departments: DataFrame, jobs: DataFrame, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Department rows whose total is strictly above the rounded mean of all totals."""
    return above_mean(department_totals(fact, departments, jobs, year))


def departments_above_mean_every_year(
    fact: DataFrame, departments: DataFrame, jobs: DataFrame
) -> DataFrame:
    """``departments_above_mean`` for every year, each against its own rounded mean.

    The mean is a window per year; a year's window holds at most one row per
    department row, so no group grows with the fact.
    """
    pairs = dated_pairs(fact, departments, jobs).where(F.col("DEPARTMENT").isNotNull())
    totals = pairs.groupBy("YEAR", "DEPARTMENT").agg(F.count(F.lit(1)).alias("TOTAL_HIRED"))
    rows = _totals_with_ids(totals, departments)
    per_year = Window.partitionBy("YEAR")
    threshold = F.bround(F.avg("TOTAL_HIRED").over(per_year), 0).cast("long")
    return (
        rows.withColumn("_threshold", threshold)
        .where(F.col("TOTAL_HIRED") > F.col("_threshold"))
        .select("YEAR", "ID", "DEPARTMENT", "TOTAL_HIRED")
    )


def enriched_hires(fact: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Every pair, all years, as (JOB, DEPARTMENT, NAME, DATETIME) with the text unparsed."""
    return joined_hires(fact, departments, jobs, "name").select(
        "JOB", "DEPARTMENT", F.col("name").alias("NAME"), "DATETIME"
    )


def approx_distinct_names_per_department(
    fact: DataFrame, departments: DataFrame, jobs: DataFrame, relative_error: float = 0.01
) -> DataFrame:
    """Estimated distinct employee names per department name over all pairs.

    HyperLogLog++ sketches merge map-side, so a department holding most hires
    still shuffles one small sketch per task.
    """
    pairs = joined_hires(fact, departments, jobs, "name").where(
        F.col("DEPARTMENT").isNotNull() & F.col("name").isNotNull()
    )
    return pairs.groupBy("DEPARTMENT").agg(
        F.approx_count_distinct("name", rsd=relative_error).cast("double").alias("APPROX_NAMES")
    )


def _key_presence(fact: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Fact rows with their cleaned keys and whether each key matches a dimension id."""
    keyed = fact.select(
        "*",
        department_key(F.col("department_id")).alias("DEPARTMENT_KEY"),
        job_key(F.col("job_id")).alias("JOB_KEY"),
    )
    dep_ids = dimension(departments, "id", "_dep_id", "_unused").select(
        "_dep_id", F.lit(True).alias("_dep_hit")
    ).distinct()
    job_ids = dimension(jobs, "id", "_job_id", "_unused").select(
        "_job_id", F.lit(True).alias("_job_hit")
    ).distinct()
    with_dep = keyed.join(dep_ids, F.col("DEPARTMENT_KEY") == F.col("_dep_id"), "left")
    both = with_dep.join(job_ids, F.col("JOB_KEY") == F.col("_job_id"), "left")
    return both.withColumn("_dep_hit", F.coalesce("_dep_hit", F.lit(False))).withColumn(
        "_job_hit", F.coalesce("_job_hit", F.lit(False))
    )


def orphan_hires(fact: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Fact rows the report joins drop, with the cleaned keys and which key failed."""
    flagged = _key_presence(fact, departments, jobs)
    reason = (
        F.when(~F.col("_dep_hit") & ~F.col("_job_hit"), "both")
        .when(~F.col("_dep_hit"), "department")
        .otherwise("job")
    )
    return flagged.where(~F.col("_dep_hit") | ~F.col("_job_hit")).select(
        "id", "datetime", "batch_id", "DEPARTMENT_KEY", "JOB_KEY", reason.alias("REASON")
    )


def unparsed_hire_dates(fact: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Fact rows that pass both report joins but whose non-blank date text does not parse.

    These are the rows that would stop a report that parses dates strictly;
    each fact row is listed once, however many dimension rows it matches.
    """
    flagged = _key_presence(fact, departments, jobs)
    text = report_date_text(F.col("datetime"))
    return flagged.where(
        F.col("_dep_hit") & F.col("_job_hit") & (text != F.lit("")) & hire_time(text).isNull()
    ).select("id", "datetime", "batch_id")


def quarter_flags(fact: DataFrame) -> DataFrame:
    """Each fact row whose hire time parses, with its YEAR, QUARTER and 0/1 flags Q1-Q4."""
    timed = fact.select(
        "id", "batch_id", hire_time(report_date_text(F.col("datetime"))).alias("_t")
    ).where(F.col("_t").isNotNull())
    quarter = F.quarter("_t")
    return timed.select(
        "id",
        "batch_id",
        F.year("_t").alias("YEAR"),
        quarter.alias("QUARTER"),
        *[(quarter == q).cast("long").alias(f"Q{q}") for q in (1, 2, 3, 4)],
    )


def filter_hire_year(fact: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """The fact rows whose parsed hire time falls in ``year``, columns unchanged."""
    t = hire_time(report_date_text(F.col("datetime")))
    return fact.where(year_prefilter(F.col("datetime"), year)).where(F.year(t) == F.lit(year))


def report_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Cells of two quarterly reports that differ, one row per (DEPARTMENT, JOB, QUARTER).

    A pair missing from one report counts 0 there. Both reports hold one row
    per name pair, so the full outer join is one-to-one.
    """
    b = before.select(
        F.col("DEPARTMENT").alias("_bd"), F.col("JOB").alias("_bj"), *[F.col(f"Q{q}").alias(f"_b{q}") for q in (1, 2, 3, 4)]
    )
    a = after.select(
        F.col("DEPARTMENT").alias("_ad"), F.col("JOB").alias("_aj"), *[F.col(f"Q{q}").alias(f"_a{q}") for q in (1, 2, 3, 4)]
    )
    both = b.join(a, (F.col("_bd") == F.col("_ad")) & (F.col("_bj") == F.col("_aj")), "full_outer")
    cells = both.select(
        F.coalesce("_bd", "_ad").alias("DEPARTMENT"),
        F.coalesce("_bj", "_aj").alias("JOB"),
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(q).alias("QUARTER"),
                        F.coalesce(F.col(f"_b{q}"), F.lit(0)).cast("long").alias("OLD_HIRES"),
                        F.coalesce(F.col(f"_a{q}"), F.lit(0)).cast("long").alias("NEW_HIRES"),
                    )
                    for q in (1, 2, 3, 4)
                ]
            )
        ).alias("_cell"),
    )
    return cells.select("DEPARTMENT", "JOB", "_cell.*").where(F.col("OLD_HIRES") != F.col("NEW_HIRES"))


def department_hires_trend(fact: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Hires per department name and year, with the previous calendar year's hires.

    Counts the pairs of ``department_totals`` (non-NULL department name, any
    job name) for every year with hires. ``PREVIOUS_HIRES`` is the department's
    count in the year before (0 when it hired nobody then) and ``CHANGE`` the
    difference. The window runs per department over at most one row per year.
    """
    pairs = dated_pairs(fact, departments, jobs).where(F.col("DEPARTMENT").isNotNull())
    per_year = pairs.groupBy("DEPARTMENT", "YEAR").agg(F.count(F.lit(1)).alias("HIRES"))
    by_department = Window.partitionBy("DEPARTMENT").orderBy("YEAR")
    prev_year = F.lag("YEAR").over(by_department)
    prev_hires = F.lag("HIRES").over(by_department)
    previous = F.when(prev_year == F.col("YEAR") - 1, prev_hires).otherwise(F.lit(0)).cast("long")
    return per_year.select(
        "DEPARTMENT", "YEAR", "HIRES", previous.alias("PREVIOUS_HIRES")
    ).withColumn("CHANGE", F.col("HIRES") - F.col("PREVIOUS_HIRES"))
