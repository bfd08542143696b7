"""Data-quality audits of the source extract and the warehouse fact.

Every audit is a grouping job. Where a count of distinct values is needed per
group, the rows are first aggregated on (group, value) so the shuffle is keyed
by both and a hot group (one batch or one id holding a large share of the rows)
reaches its final task already reduced to one row per distinct value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.operators.batching import ChunkPlan

CONTENT_COLUMNS = ("name", "datetime", "department_id", "job_id")


def integer_id(c: F.Column) -> F.Column:
    """An id text read as an integer; NULL when it is NULL or not an integer."""
    return c.try_cast("long")


def duplicate_source_rows(hires: DataFrame) -> DataFrame:
    """Ids occurring in more than one source row, and how many distinct rows they hold.

    Rows are first grouped on all five columns (NULLs equal), so exact repeats
    collapse map-side before the per-id shuffle.
    """
    variants = hires.where(F.col("id").isNotNull()).groupBy("id", *CONTENT_COLUMNS).agg(
        F.count(F.lit(1)).alias("_n")
    )
    per_id = variants.groupBy("id").agg(
        F.sum("_n").cast("long").alias("ROWS"), F.count(F.lit(1)).alias("VARIANTS")
    )
    return per_id.where(F.col("ROWS") >= 2).select(
        "id", "ROWS", "VARIANTS", (F.col("VARIANTS") == 1).alias("EXACT_REPEAT")
    )


def name_collisions(dimension: DataFrame, name_col: str, out_name: str) -> DataFrame:
    """Names (compared exactly) carried by two or more rows of a dimension."""
    return (
        dimension.where(F.col(name_col).isNotNull())
        .groupBy(F.col(name_col).alias(out_name))
        .agg(
            F.count(F.lit(1)).alias("IDS"),
            F.min("id").alias("MIN_ID"),
            F.max("id").alias("MAX_ID"),
        )
        .where(F.col("IDS") >= 2)
    )


def load_reconciliation(hires: DataFrame, fact: DataFrame) -> DataFrame:
    """Ids whose row count in the source differs from their row count in the fact.

    Both tables' ids are stacked with a marker of their side and counted in one
    grouping, so the job is a single shuffle with map-side partial counts;
    NULL ids form one group of their own, as grouping keys do.
    """
    sides = hires.select("id", F.lit(1).alias("_s"), F.lit(0).alias("_t")).unionByName(
        fact.select("id", F.lit(0).alias("_s"), F.lit(1).alias("_t"))
    )
    counts = sides.groupBy("id").agg(
        F.sum("_s").cast("long").alias("SOURCE_ROWS"), F.sum("_t").cast("long").alias("TARGET_ROWS")
    )
    return counts.where(F.col("SOURCE_ROWS") != F.col("TARGET_ROWS"))


def repeated_loads(fact: DataFrame) -> DataFrame:
    """Ids the fact holds from two or more load batches, and whether their content agrees.

    Rows are first counted per (id, batch, content); the per-id distinct
    counts of batches and of contents then run as Spark's distinct
    aggregation, whose first shuffle is keyed by the id together with the
    distinct value, so an id with a large share of the rows is spread out.
    Content is compared with NULL equal to NULL and NaN equal to NaN, which is
    how grouping keys compare in Spark.
    """
    per_content = fact.where(F.col("id").isNotNull()).groupBy(
        "id", "batch_id", *CONTENT_COLUMNS
    ).agg(F.count(F.lit(1)).alias("_n"))
    per_id = per_content.groupBy("id").agg(
        F.count_distinct("batch_id").alias("LOADS"),
        F.sum("_n").cast("long").alias("ROWS"),
        F.min("batch_id").alias("FIRST_BATCH"),
        F.max("batch_id").alias("LAST_BATCH"),
        F.count_distinct(F.struct(*CONTENT_COLUMNS)).alias("_variants"),
    )
    return per_id.where(F.col("LOADS") >= 2).select(
        "id",
        "LOADS",
        "ROWS",
        "FIRST_BATCH",
        "LAST_BATCH",
        (F.col("_variants") == 1).alias("SAME_CONTENT"),
    )


def batch_summary(fact: DataFrame) -> DataFrame:
    """Rows, integer id range and distinct ids of every load batch."""
    per_id = fact.where(F.col("batch_id").isNotNull()).groupBy("batch_id", "id").agg(
        F.count(F.lit(1)).alias("_n")
    )
    return per_id.groupBy("batch_id").agg(
        F.sum("_n").cast("long").alias("ROWS"),
        F.min(integer_id(F.col("id"))).alias("MIN_ID"),
        F.max(integer_id(F.col("id"))).alias("MAX_ID"),
        F.count("id").alias("DISTINCT_IDS"),
    )


def batch_gaps(fact: DataFrame) -> DataFrame:
    """Maximal runs of batch numbers missing between the lowest and highest batch.

    The distinct batch numbers are ranked in one total order with the
    distributed numbering of ``operators.batching`` (range slices, no global
    window), and each is paired with the next one by an equi-join on rank; a
    pair more than one apart bounds a gap.
    """
    batches = fact.where(F.col("batch_id").isNotNull()).select("batch_id").distinct()
    ranked = ChunkPlan(batches, 1, order_by=["batch_id"]).numbered(0, "_rank")
    following = ranked.select(F.col("batch_id").alias("_next"), (F.col("_rank") - 1).alias("_rank"))
    pairs = ranked.join(following, "_rank").where(F.col("_next") - F.col("batch_id") > 1)
    return pairs.select(
        (F.col("batch_id") + 1).alias("GAP_START"),
        (F.col("_next") - 1).alias("GAP_END"),
        (F.col("_next") - F.col("batch_id") - 1).alias("MISSING"),
    )
