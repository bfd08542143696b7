"""Moving documents between shards so that sizes even out and the fewest bytes move."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from hirelake.llm.storage import stored

BLOCKS = 8192
FILE_BYTES = 128 << 20


def cheapest_transfers(sizes: list[int], capacities: list[int]) -> dict[tuple[int, int], int]:
    """Bytes to move between shards so that none exceeds its capacity, at least cost.

    A minimum-cost flow from shards above their capacity to those below it: each
    byte costs 1 however far it goes, and paths of one edge are the shortest.
    Successive shortest paths are therefore direct, largest surplus first.
    """
    surplus = {i: s - c for i, (s, c) in enumerate(zip(sizes, capacities, strict=True)) if s > c}
    room = {i: c - s for i, (s, c) in enumerate(zip(sizes, capacities, strict=True)) if c > s}
    moved: dict[tuple[int, int], int] = defaultdict(int)
    for giver in sorted(surplus, key=lambda i: -surplus[i]):
        for taker in sorted(room, key=lambda i: -room[i]):
            flow = min(surplus[giver], room[taker])
            if flow:
                moved[giver, taker] += flow
                surplus[giver] -= flow
                room[taker] -= flow
    return dict(moved)


def plan_moves(blocks: list[tuple[int, int, int]], shards: int) -> dict[int, int]:
    """The new shard of each block, from rows of (block, old shard, bytes).

    Old shards with a number of ``shards`` or more are emptied. The transfers are filled with whole blocks, largest first, then single blocks
    move or swap places as long as that brings the largest and smallest shard
    closer together.
    """
    home = {b: s for b, s, _ in blocks}
    weight = {b: n for b, _, n in blocks}
    held: list[set[int]] = [set() for _ in range(max([shards, *(s + 1 for s in home.values())]))]
    for b, s in home.items():
        held[s].add(b)
    sizes = [sum(weight[b] for b in h) for h in held]
    total = sum(sizes)
    # Where the total can't be divided evenly, the largest shards keep the bytes that are left over.
    capacities = [0] * len(held)
    for place, i in enumerate(sorted(range(shards), key=lambda i: -sizes[i])):
        capacities[i] = total // shards + (place < total % shards)

    def move(b: int, source: int, target: int) -> None:
        held[source].remove(b)
        held[target].add(b)
        sizes[source] -= weight[b]
        sizes[target] += weight[b]

    for (giver, taker), flow in cheapest_transfers(sizes, capacities).items():
        for b in sorted(held[giver], key=lambda b: (-weight[b], b)):
            if weight[b] <= flow:
                flow -= weight[b]
                move(b, giver, taker)
    for retired in range(shards, len(held)):
        for b in sorted(held[retired], key=lambda b: (-weight[b], b)):
            move(b, retired, min(range(shards), key=sizes.__getitem__))
    for _ in range(64 * shards):
        high, low = max(range(shards), key=sizes.__getitem__), min(range(shards), key=sizes.__getitem__)
        gap = sizes[high] - sizes[low]
        # The best exchange moves about half of the gap; a block of weight 0 stands for none.
        back = sorted([(0, -1), *((weight[b], b) for b in held[low])])
        best, at = (gap, None, None), len(back) - 1
        for w, b in sorted(((weight[b], b) for b in held[high]), reverse=True):
            while at > 0 and back[at][0] > w - gap / 2:
                at -= 1
            for other in back[max(0, at) : at + 2]:
                best = min(best, (abs(gap - 2 * (w - other[0])), b, other[1]), key=lambda x: x[0])
        if best[1] is None:
            break
        move(best[1], high, low)
        if best[2] >= 0:
            move(best[2], low, high)
    return {b: s for s, h in enumerate(held) for b in h}


def text_block(text: Column, blocks: int = BLOCKS) -> Column:
    """A number below ``blocks`` that equal texts share."""
    return F.pmod(F.xxhash64(F.coalesce(text.cast("binary"), F.lit(b""))), F.lit(blocks)).cast("int")


def write_shards(docs: DataFrame, folder: str, shard: Column) -> None:
    """Write ``docs`` as Parquet, one folder ``shard=N`` for each number that ``shard`` gives."""
    docs.withColumn("shard", shard.cast("int")).write.option("compression", "zstd").partitionBy("shard").parquet(folder)


def _stored_rows(spark: SparkSession, folder: str, columns: StructType) -> DataFrame:
    """The rows of all shards in ``folder``, with their ``shard``, file and place in it."""
    rows = spark.read.schema(StructType([*columns, StructField("shard", IntegerType())])).parquet(folder)
    return rows.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))


def _with_slots(rows: DataFrame) -> DataFrame:
    """``rows`` with their place in their shard as ``slot``: file after file, row after row."""
    files = rows.groupBy("shard", "_file").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("shard").orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("_file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before"))
    slot = (F.col("_before") + F.col("_row")).alias("slot")
    return rows.join(stored(files, "shard-files"), "_file").select(*[c for c in rows.columns if c not in ("_file", "_row")], slot)


def reshard(
    spark: SparkSession,
    old_folder: str,
    columns: StructType,
    new_folder: str,
    text_col: str = "text",
    shards: int = 8,
    blocks: int = BLOCKS,
    parts: int = 8,
) -> DataFrame:
    """Spread the documents of stored shards over ``shards`` shards of equal size; return what these hold.

    ``old_folder`` has rows of ``columns`` in a folder ``shard=N`` for each old shard
    (``write_shards``). Shards that gain or lose documents are written to ``new_folder``;
    the others stay where they are. Sizes are UTF-8 bytes of the text plus 1, and
    a null text has none. Returns the rows as read back from both folders, with
    ``shard`` and ``slot``, the row's place in its shard from 0.

    Equal texts form blocks (``text_block``), which move as a whole. Only a block of
    over a hundredth of a shard is cut, by the places of its rows, so that one text with
    many copies cannot unbalance the shards. Ids play no part, so missing or repeated
    ones do no harm. Only sums for ``blocks`` blocks and the parts of those that are
    cut reach the driver. A table without rows gives none.
    """
    size = F.length(F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))) + 1
    rows = _stored_rows(spark, old_folder, columns).withColumns(
        {"_block": text_block(F.col(text_col), blocks), "_part": F.pmod("_row", F.lit(parts)).cast("int")}
    )
    cells = stored(rows.groupBy("_block", "_part", "shard").agg(F.sum(size).alias("size")), "shard-cells")
    total = cells.agg(F.sum("size")).first()[0]
    if total is None:
        return _with_slots(rows.drop("_block", "_part"))
    whole = cells.groupBy("_block").agg((F.sum("size") * 100 * shards > total).alias("cut"))
    units = cells.join(whole, "_block").groupBy("_block", F.when(F.col("cut"), F.col("_part")).otherwise(-1).alias("_part"), "shard")
    held: dict[tuple[int, int], dict[int, int]] = defaultdict(dict)
    for r in units.agg(F.sum("size").alias("size")).collect():
        held[r["_block"], r["_part"]][r["shard"]] = r["size"]
    # A block of several old shards counts as the one's that holds most of it.
    names = sorted(held)
    homes = [(i, max(sorted(held[u]), key=held[u].__getitem__), sum(held[u].values())) for i, u in enumerate(names)]
    new = plan_moves(homes, shards)
    plan = [(*u, new[i]) for i, u in enumerate(names)]
    changed = sorted({s for b, p, target in plan for old in held[b, p] if old != target for s in (old, target)})
    if not changed:
        return _with_slots(rows.drop("_block", "_part"))
    target = spark.createDataFrame(plan, "_block int, _cut int, _new int")
    # One row per block, or per part of a block that is cut: of a size that the parameters bound.
    moved = rows.where(F.col("shard").isin(changed)).join(
        F.broadcast(target), (rows["_block"] == target["_block"]) & ((F.col("_cut") == -1) | (F.col("_cut") == F.col("_part")))
    )
    files = max(1, total // shards // FILE_BYTES + 1)
    spread = F.pmod(F.xxhash64("_file", "_row"), F.lit(files))
    written = moved.select(*columns.names, F.col("_new").alias("shard"), spread.alias("_to")).repartition(shards * files, "shard", "_to").drop("_to")
    write_shards(written, new_folder, F.col("shard"))
    kept = _stored_rows(spark, old_folder, columns).where(~F.col("shard").isin(changed))
    return _with_slots(_stored_rows(spark, new_folder, columns).unionByName(kept))
