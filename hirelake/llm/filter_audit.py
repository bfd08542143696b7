"""What each filter of a cleaning chain removes, in every order of the filters.

A chain passes through sets of filters already applied: from the empty set, each
step adds one filter. What a step removes depends on that set alone, so the steps
of all orders are the few edges between such sets. Documents are first counted by
the set of filters that they fail; the edges are then counted from these few rows.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WHITE = r"[\x20\x09-\x0D]+"
MOST_FILTERS = 8


def text_conditions(text: Column) -> dict[str, Column]:
    """Four conditions on which a text fails: few words, few different ones, many capitals, symbols."""
    words = F.array_remove(F.split(text, WHITE), "")
    n_words = F.size(words)
    return {
        "A": n_words < 200,
        "B": 100 * F.size(F.array_distinct(words)).cast("long") < 50 * n_words.cast("long"),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")).cast("long") > 3 * F.char_length(text).cast("long"),
        "D": text.rlike(r"[#$%&*|]"),
    }


def count_failures(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """How many documents of each part fail each set of filters.

    Filters A to D are ``text_conditions``; E fails a text that a smaller id has too.
    Returns ``part`` (null as ''), ``fails`` (bit i for filter i), ``n``, ``good`` and
    ``toxic`` (how many of them ``labels`` marks by quality = 1 and toxic = 1). A null
    text is empty. Rows that repeat an id with one text count each, and none of
    them fails E because of the others. Rows without an id fail E if a row with an
    id has their text. Labels that repeat an id count once.

    Copies of a text are counted together before they are compared, so one common
    text is no task's burden.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    flags = sum((F.when(c, 1 << i).otherwise(0) for i, c in enumerate(text_conditions(text).values())), F.lit(0))
    rows = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(part_col), F.lit("")).alias("part"), F.col(text_col).alias("text")
    ).select("id", "part", F.sha2(text, 256).alias("digest"), flags.alias("fails"))
    rows = rows.groupBy("id", "part", "digest", "fails").agg(F.count("*").alias("n"))
    marks = labels.groupBy(F.col(id_col).alias("id")).agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"), F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic")
    )
    marked = rows.join(marks, "id", "left").fillna(False, ["good", "toxic"])
    first = F.min(F.struct(F.isnull("id").alias("unnamed"), "id", "n"))
    copies = marked.groupBy("digest", "fails", "part", "good", "toxic").agg(F.sum("n").alias("n"), first.alias("first"))
    least = F.min(F.struct("first.unnamed", "first.id")).over(Window.partitionBy("digest"))
    copies = copies.withColumn("stay", F.when(F.struct("first.unnamed", "first.id") == least, F.col("first.n")).otherwise(0))
    repeated = 1 << len(text_conditions(text))
    split = copies.select(
        "part",
        "good",
        "toxic",
        F.explode(F.array(F.struct("fails", F.col("stay").alias("n")), F.struct((F.col("fails") + repeated).alias("fails"), (F.col("n") - F.col("stay")).alias("n")))).alias("c"),
    )
    return split.groupBy("part", "c.fails").agg(
        F.sum("c.n").alias("n"), F.sum(F.when(F.col("good"), F.col("c.n")).otherwise(0)).alias("good"), F.sum(F.when(F.col("toxic"), F.col("c.n")).otherwise(0)).alias("toxic")
    )


def path_counts(n: int) -> tuple[list[int], list[int]]:
    """For each set of ``n`` filters, the orders that reach it from the empty set, and those that lead on to the full one."""
    reach, leave = [1] + [0] * (2**n - 1), [0] * (2**n - 1) + [1]
    for s in range(1, 2**n):
        reach[s] = sum(reach[s ^ 1 << i] for i in range(n) if s >> i & 1)
    for s in reversed(range(2**n - 1)):
        leave[s] = sum(leave[s | 1 << i] for i in range(n) if not s >> i & 1)
    return reach, leave


def _constant(rows: list[tuple], columns: str) -> Column:
    """``rows`` as one constant array of structs."""
    structs = ", ".join(f"struct({', '.join(map(repr, r))})" for r in rows)
    return F.expr(f"array({structs})").cast(f"array<struct<{columns}>>")


def audit_orders(failures: DataFrame, names: str = "ABCDE") -> DataFrame:
    """One row per part, order of the filters and step, with what the step removes.

    ``failures`` has the columns of ``count_failures``; filter i is ``names[i]``.
    Returns ``part``, ``filter_order``, ``step`` (from 1) and, in documents of the
    part: ``kept`` after the step, ``removed`` by it, ``redundant`` (failing its
    filter but removed before), ``unique_fails`` (failing its filter only),
    ``good_lost`` and ``toxic_lost`` among the removed, and ``shapley``, which sums
    what its filter removes over all orders. No rows give no rows.
    """
    n = len(names)
    if n > MOST_FILTERS:
        raise ValueError(f"{n} filters have too many orders; at most {MOST_FILTERS} are allowed")
    reach, leave = path_counts(n)
    edges = [(s, 1 << i, reach[s] * leave[s | 1 << i]) for s in range(2**n) for i in range(n) if not s >> i & 1]
    steps = []
    for order in permutations(range(n)):
        done = 0
        for step, i in enumerate(order, 1):
            steps.append(("".join(names[k] for k in order), step, done, 1 << i))
            done |= 1 << i
    # Every edge is counted for every part, so steps that remove nothing are there too.
    walked = failures.select("*", F.explode(_constant(edges, "done:int,filter:int,orders:long")).alias("e")).select("*", "e.*")

    def total(condition: Column, column: str = "n") -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    fails, before = F.col("fails").bitwiseAND(F.col("filter")) != 0, F.col("fails").bitwiseAND(F.col("done")) != 0
    counted = walked.groupBy("part", "done", "filter", "orders").agg(
        total(~fails & ~before).alias("kept"),
        total(fails & ~before).alias("removed"),
        total(fails & before).alias("redundant"),
        total(F.col("fails") == F.col("filter")).alias("unique_fails"),
        total(fails & ~before, "good").alias("good_lost"),
        total(fails & ~before, "toxic").alias("toxic_lost"),
    )
    shapley = F.sum(F.col("removed") * F.col("orders")).over(Window.partitionBy("part", "filter"))
    places = failures.sparkSession.range(1).select(F.explode(_constant(steps, "filter_order:string,step:int,done:int,filter:int")).alias("s")).select("s.*")
    return counted.withColumn("shapley", shapley).join(F.broadcast(places), ["done", "filter"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )
