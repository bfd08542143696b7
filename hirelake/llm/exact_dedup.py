"""Exact deduplication of texts that are equal but for white space."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.llm.storage import stored


def normalised(text: Column) -> Column:
    """``text`` with each run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", support: float = 0.002) -> DataFrame:
    """One row per document with the copy that stays of its text.

    Returns the id, ``keep_id`` (the smallest id with an equal text),
    ``group_size``, ``kept`` and ``text_sha256``. Texts are equal when they are
    identical after ``normalised``. Rows that repeat an id with an equal text are
    all marked alike. Rows without an id stay only where no copy has one. Other
    columns are ignored, and an empty table gives no rows.

    A Misra-Gries pass names every digest that more than ``support`` of the rows
    share, at most ``1 / support`` of them and some rarer ones. Their groups are
    counted exactly and broadcast, so these rows are never shuffled. The other
    digests are grouped by an ordinary shuffle, in which none is frequent.
    """
    digests = stored(
        docs.select(F.col(id_col).alias("id"), F.sha2(normalised(F.col(text_col)), 256).alias("digest")), "digests"
    )
    groups = [F.min("id").alias("keep_id"), F.count("*").alias("group_size")]
    frequent = digests.freqItems(["digest"], support).select(F.explode("digest_freqItems").alias("digest"))
    winners = stored(digests.join(F.broadcast(frequent), "digest").groupBy("digest").agg(*groups), "frequent-digests")
    hot = digests.join(F.broadcast(winners), "digest")
    rest = digests.join(F.broadcast(winners.select("digest")), "digest", "left_anti")
    rest = rest.join(rest.groupBy("digest").agg(*groups), "digest")
    return hot.unionByName(rest).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )
