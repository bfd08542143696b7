"""From raw documents to token ids: toxicity, copies, near copies, benchmark items, encoding.

Each stage takes ``(spark, docs, folder)``, works on all documents that the stage
before it kept, and returns those that it keeps. The last returns token ids and
the texts decoded from them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm import byte_bpe, decontamination, exact_dedup, near_dedup, queries, toxicity
from hirelake.llm.storage import stored
from hirelake.sources.extracts import read_extract


ROW = "_row"


def _packed(docs: DataFrame) -> DataFrame:
    """``docs`` as ``text`` and one column with the whole row, so that what decides on a text returns the row too."""
    return docs.select(F.struct(*[docs[c].alias(f"c{i}") for i, c in enumerate(docs.columns)]).alias(ROW), "text")


def _unpacked(rows: DataFrame, columns: list[str]) -> DataFrame:
    return rows.select(*[F.col(f"{ROW}.c{i}").alias(c) for i, c in enumerate(columns)])


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number of its own for each row, as ids can be missing or repeated.

    The rows are written with their numbers, since a second scan could number them anew.
    """
    return stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered-documents")


def _place() -> Column:
    """The order in which rows of one text stay: smallest id first, rows without an id last."""
    return F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", ROW)


def _without(rows: DataFrame, rejected: DataFrame) -> DataFrame:
    """The numbered ``rows`` that are not in ``rejected``, without their numbers.

    Spark can broadcast the rejected numbers, a table of known size, if they are few.
    """
    return rows.join(stored(rejected.select(ROW), "rejected"), ROW, "left_anti").drop(ROW)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a tagger fitted to ``labels`` does not reject."""
    scored = toxicity.score(_packed(docs), queries.train_on_labels(spark, folder), id_col=ROW)
    return _unpacked(scored.where("predicted = 0"), docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each text, that with the smallest id."""
    rows = _numbered(docs)
    found = exact_dedup.find_copies(rows.select(_place().alias("place"), "text"), id_col="place")
    return _without(rows, found.where("NOT kept").select(f"place.{ROW}"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of near copies, that with the smallest id: at least 0.8 alike in runs of five words."""
    rows = _numbered(docs)
    found = near_dedup.find_near_copies(rows, id_col=ROW, percent=80).select(ROW, "component_id")
    groups = stored(rows.select("doc_id", ROW).join(found, ROW), "near-copies")
    first = groups.groupBy("component_id").agg(F.min(_place()).alias("first")).select(f"first.{ROW}")
    return _without(rows, groups.join(first, ROW, "left_anti"))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which benchmark items make up less than a twentieth, without these items."""
    found = decontamination.find_benchmark_text(_packed(docs), read_extract(spark, folder, "benchmark"), id_col=ROW, with_text=True)
    text = f"c{docs.columns.index('text')}"
    cleaned = F.when(F.col("n_hit") > 0, F.col("cleaned")).otherwise(F.col(f"{ROW}.{text}"))
    return _unpacked(found.where("NOT contaminated").withColumn(ROW, F.col(ROW).withField(text, cleaned)), docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The id and token ids of each document, and the text that these stand for as ``decoded``."""
    ranks = queries.tokenizer_file("byte_bpe_50k.tiktoken")
    # Written in between, so that no task needs the memory of both steps.
    return byte_bpe.decode(stored(byte_bpe.encode(docs, ranks), "token-ids"), ranks)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_benchmark_text),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``, each over the written result of the one before."""
    docs = read_extract(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
