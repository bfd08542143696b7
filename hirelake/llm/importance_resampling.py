"""Drawing documents that read like a target text: weights from word features, ranks from a radix sort.

Each document's features fall into hashed buckets. A bucket's gain says how much
commoner it is in the target than in the corpus, and a document's weight is the
mean gain of its features. Noise that depends on the id alone makes the highest
scores a random draw in which a document's chance grows with its weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.llm.storage import for_python, stored

PIECE_BYTES = 1 << 20
DIGIT_BITS = 11
MOST_BLOCK_BITS = 20

# Letters, digits and all bytes beyond ASCII belong to words; A-Z count as a-z.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def _pieces(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, some at a time, so that a very long one needs little memory."""
    start = 0
    while start < len(text):
        cut = start + PIECE_BYTES
        while cut < len(text) and _WORD_BYTES[text[cut]] != 32:
            cut += 1
        yield text[start:cut].translate(_WORD_BYTES).split()
        start = cut


def feature_buckets(text: bytes | None, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """How many words each piece of a text has, and the buckets of its words and word pairs."""
    last = None
    for words in _pieces(text or b""):
        if not words:
            continue
        single = list(map(crc32, words))
        # The checksum of a pair continues that of its first word.
        firsts, seconds = (single[:-1], words[1:]) if last is None else ([last, *single[:-1]], words)
        pairs = map(crc32, [b" " + w for w in seconds], firsts)
        last = single[-1]
        yield len(words), np.array([*single, *pairs], np.int64) % buckets


def _bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column("text").to_pylist():
                for _, features in feature_buckets(text, buckets):
                    found += np.bincount(features, minlength=buckets)
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(found[used])], ["bucket", "n"])

    totals = np.zeros(buckets, np.int64)
    for row in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[row.bucket] = row.n
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target and in the corpus, rounded down."""
    n = len(corpus)
    all_corpus, all_target = float(corpus.sum() + n), float(target.sum() + n)
    return np.array(
        [floor(1000 * log((t + 1) * all_corpus / ((s + 1) * all_target))) for s, t in zip(corpus.tolist(), target.tolist(), strict=True)],
        np.int64,
    )


def _weigh(gains: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                words = features = gain = 0
                for n, found in feature_buckets(text, len(gains)):
                    words, features, gain = words + n, features + len(found), gain + int(gains[found].sum())
                rows.append((words, features, gain // features if features else 0))
            columns = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array(c, pa.int64()) for c in columns)], ["id", "n_words", "n_features", "weight"]
            )

    return run


def _noise(name: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, the same on each run."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(name.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def radix_ranked(rows: DataFrame, keys: list[Column], rank: str = "rank") -> DataFrame:
    """``rows`` with their place (from 1) in the ascending order of ``keys``, integers of at least 0.

    Least significant digit first, each pass is a stable counting sort. Rows lie
    in blocks of their current order. The counts of each digit in each block give,
    summed over smaller digits and earlier blocks, where the block's rows with that
    digit go. No task holds more than a block, whatever the keys, and only digits
    in which the keys differ are passed over. Rows with equal keys get
    consecutive ranks in any order.
    """
    names = [f"_key{i}" for i in range(len(keys))]
    given = rows.columns
    rows = stored(rows.select("*", *[k.cast("long").alias(n) for k, n in zip(keys, names, strict=True)], F.monotonically_increasing_id().alias("_place")), "radix-rows")
    size = rows.agg(F.count("*").alias("n"), *[F.max(n).alias(n) for n in names]).first()
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block_bits = min(MOST_BLOCK_BITS, (size.n // (4 * tasks)).bit_length())
    passes = [(n, s) for n in reversed(names) for s in range(0, (size[n] or 0).bit_length(), DIGIT_BITS)]
    for name, shift in passes or [(names[0], 0)]:
        dealt = rows.withColumns(
            {"_digit": F.shiftright(name, shift).bitwiseAND(2**DIGIT_BITS - 1), "_block": F.shiftright("_place", block_bits)}
        )
        counts = stored(dealt.groupBy("_digit", "_block").agg(F.count("*").alias("_n")), "radix-counts")
        smaller = counts.groupBy("_digit").agg(F.sum("_n").alias("_all"))
        before = Window.rowsBetween(Window.unboundedPreceding, -1)
        # One row per value of a digit, so the window over all of them stays small.
        smaller = smaller.select("_digit", F.coalesce(F.sum("_all").over(before.orderBy("_digit")), F.lit(0)).alias("_smaller"))
        earlier = F.coalesce(F.sum("_n").over(before.partitionBy("_digit").orderBy("_block")), F.lit(0))
        starts = counts.withColumn("_earlier", earlier).join(smaller, "_digit").select("_digit", "_block", (F.col("_earlier") + F.col("_smaller")).alias("_start"))
        within = F.row_number().over(Window.partitionBy("_digit", "_block").orderBy("_place")) - 1
        moved = dealt.withColumn("_within", within).join(starts, ["_digit", "_block"])
        rows = stored(moved.select(*given, *names, (F.col("_start") + F.col("_within")).alias("_place")), "radix-rows")
    return rows.select(*given, (F.col("_place") + 1).alias(rank))


def draw_like(
    docs: DataFrame,
    target: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    percent: int = 25,
    least_words: int = 20,
    buckets: int = 10_000,
    seed: int = 7,
) -> DataFrame:
    """One row per document with its weight, score and place in the draw.

    Returns the id, ``n_features``, ``weight``, ``score`` and ``rank``, all long.
    Features are words and pairs of neighbouring words, counted with repeats. Of
    the documents with ``least_words`` words, ``percent`` hundredths are drawn, by
    score and then by id; ``rank`` is null for all others. Both tables hold their
    text in ``text_col``. A null text has no words, and a document without words
    weighs 0. Rows that repeat an id have the same noise. Rows without an id share
    theirs too and come last among equal scores. Ids must be integers; other
    columns are ignored, and an empty table gives no rows.
    """
    texts = for_python(docs).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    wanted = target.select(F.col(text_col).cast("binary").alias("text"))
    gains = bucket_gains(_bucket_counts(texts.select("text"), buckets), _bucket_counts(wanted, buckets))
    weighed = texts.mapInArrow(_weigh(gains), "id long, n_words long, n_features long, weight long")
    scored = stored(weighed.withColumn("score", F.col("weight") + _noise(F.col("id"), seed)), "scored-documents")
    able = scored.where(F.col("n_words") >= least_words)
    ends = able.agg(F.count("*").alias("n"), F.max("score").alias("high"), F.min("id").alias("least")).first()
    # Differences, so that few digits remain: higher scores first, then smaller ids.
    keys = [F.lit(ends.high) - F.col("score"), F.isnull("id").cast("int"), F.coalesce(F.col("id") - F.lit(ends.least), F.lit(0))]
    ranked = radix_ranked(able, keys) if ends.n else able.withColumn("rank", F.lit(None).cast("long"))
    drawn = F.when(F.col("rank") <= percent * ends.n // 100, F.col("rank"))
    rest = scored.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long"))
    return ranked.withColumn("rank", drawn).unionByName(rest).select(F.col("id").alias(id_col), "n_features", "weight", "score", "rank")
