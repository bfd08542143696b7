"""Mixing the sources of a corpus to target weights, without sorting documents.

Every document has a fixed random number. A source's budget is a threshold below
which its documents are taken. To find it, words are summed by source and by the
number's first digits; only the range in which the budget runs out is looked at
more closely. A larger budget always takes all that a smaller one takes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.llm.storage import stored

WHITE = r"[\x20\x09-\x0D]+"
DRAW_BITS = 60
LEVEL_BITS = 10


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.0, most_repeats: int = 3) -> DataFrame:
    """``sizes`` (``source``, ``source_size``) with the words that each source gives to the mix as ``target``.

    The sources, by code point and null last, have the ``weights`` in turn. They
    divide ``share`` of all words by weight, but none gives more than ``most_repeats``
    times its size. What is above that goes to the others, by weight again.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # One row per source, so these windows over all of them stay small.
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))
    weighed = weighed.withColumns({"most": F.lit(float(most_repeats)) * F.col("source_size"), "all": share * F.sum("source_size").over(everything)})
    # Sources reach their limit in the order of limit by weight; the rest shares what those leave.
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("most").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    levels = weighed.withColumn("level", (F.col("all") - full) / left)
    fits = F.when(F.col("most") >= F.col("level") * F.col("weight"), F.col("level"))
    level = F.first(fits, ignorenulls=True).over(by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    target = F.least(F.col("most"), F.coalesce(level * F.col("weight"), F.col("most")))
    return levels.select("source", "source_size", target.alias("target"))


def _thresholds(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source, how often all its documents are taken, and below which number once more."""
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    budgets = targets.withColumn("repeats", whole).withColumn("rest", F.col("target") - F.col("repeats") * F.col("source_size"))
    edge = stored(budgets.where("source_size > 0").select("source", "rest", F.lit(0).cast("long").alias("edge")), "mix-edges")
    sized = rows.where("size > 0").withColumnRenamed("source", "of")
    for bits in range(DRAW_BITS - LEVEL_BITS, -1, -LEVEL_BITS):
        inside = sized.join(edge, F.col("of").eqNullSafe(F.col("source")) & (F.shiftright("draw", bits + LEVEL_BITS) == F.col("edge")))
        sums = inside.groupBy("source", "rest", F.shiftright("draw", bits).alias("bucket")).agg(
            F.sum("size").alias("n"), F.min("draw").alias("first"), F.max("draw").alias("last")
        )
        in_order = Window.partitionBy("source").orderBy("bucket")
        sums = sums.withColumn("below", F.sum("n").over(in_order) - F.col("n"))
        # The last bucket that starts within the budget is the one in which it runs out.
        held = sums.where("below <= rest").groupBy("source").agg(F.max_by(F.struct("bucket", "rest", "below", "n", "first", "last"), "bucket").alias("b"))
        edge = stored(held.select("source", F.col("b.bucket").alias("edge"), (F.col("b.rest") - F.col("b.below")).alias("rest"), "b.n", "b.first", "b.last"), "mix-edges")
        if edge.where("first < last").isEmpty():
            break
    # One document is left at the edge; it is taken if that comes nearer to the budget.
    edge = edge.select(F.col("source").alias("of"), F.when(2 * F.col("rest") >= F.col("n"), F.col("last") + 1).otherwise(F.col("first")).alias("threshold"))
    return budgets.join(edge, F.col("source").eqNullSafe(F.col("of")), "left").select("source", "source_size", "target", "repeats", F.coalesce("threshold", F.lit(0)).alias("threshold"))


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = (5, 2, 1),
    share: float = 1.0,
    most_repeats: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    seed: int = 0,
) -> DataFrame:
    """One row per document with the words that the mix takes from it.

    Returns the id, ``size`` (words), ``source_size``, ``target`` (of its source, see
    ``source_targets``) and ``taken``, a multiple of the size. The words taken from a
    source differ from its target by half a document at most. The choice depends on id,
    text and ``seed`` only, so reruns agree, and rows equal in both are taken alike.
    A null text has no words, and a null source is a source of its own. Other
    columns are ignored, and an empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.col(source_col).alias("source"),
        F.size(F.array_remove(F.split(text, WHITE), "")).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_col), text).bitwiseAND(2**DRAW_BITS - 1).alias("draw"),
    )
    rows = stored(rows, "sized-documents")
    sizes = stored(rows.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    plan = stored(_thresholds(rows, stored(source_targets(sizes, weights, share, most_repeats), "source-targets")), "mix-plan")
    times = F.col("repeats") + (F.col("draw") < F.col("threshold")).cast("long")
    return rows.withColumnRenamed("source", "of").join(plan, F.col("of").eqNullSafe(F.col("source"))).select(
        F.col("id").alias(id_col), "size", "source_size", "target", (F.col("size") * times).alias("taken")
    )
