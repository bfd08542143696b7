"""Gap-free numbering of rows in fixed-size load batches, at any scale.

Row ``i`` (0-based) of a total order gets chunk ``1 + i // chunk_size``. A
global ``row_number()`` would pull every row into one task, and
``monotonically_increasing_id()`` leaves gaps, so the numbering is built from
distributed steps:

1. The rows are range-partitioned on the order key, which splits the order into
   balanced, contiguous slices, and sorted within them. A random last key spreads
   copies of one row over several slices. This is the only shuffle of the rows.
2. The slices are written to the checkpoint folder with each row's place in its
   slice, so they stay fixed for the steps below and survive a lost executor.
3. Each slice's row count gives, over a table of one row per slice, the
   position where the slice starts. Slices keep the order, so each task of an
   append writes a narrow range of chunks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.session import checkpoint_dir
from hirelake.sources.warehouse import Warehouse


TIE_BREAKERS = ("name", "datetime", "department_id", "job_id")

# Rows of a slice: at most about the first number, and no fewer than the second
# only to keep all tasks busy.
MOST_SLICE_ROWS = 2_000_000
LEAST_SLICE_ROWS = 20_000


def _sort_columns(df: DataFrame, order_by: list[str] | None = None) -> list[Column]:
    """The numbering order.

    By default the hire order: ``id`` read as an integer (NULL, or not an
    integer, last), then name, datetime, department_id, job_id ascending with
    NULL first (text by code point); any other columns only break the
    remaining ties. ``order_by`` names other columns to order by instead,
    ascending with NULL first.
    """
    first = order_by if order_by is not None else [c for c in TIE_BREAKERS if c in df.columns]
    rest = [c for c in df.columns if c not in first]
    order = [F.col(c).asc_nulls_first() for c in [*first, *rest]]
    return order if order_by is not None else [F.col("id").try_cast("long").asc_nulls_last(), *order]


def slice_count(rows: int, tasks: int) -> int:
    """How many slices ``rows`` rows need, where the session shuffles into ``tasks`` partitions."""
    return max(1, -(-rows // MOST_SLICE_ROWS), min(tasks, -(-rows // LEAST_SLICE_ROWS)))


def _check_chunk_size(chunk_size) -> None:
    if not isinstance(chunk_size, int) or isinstance(chunk_size, bool) or chunk_size <= 0:
        raise ValueError(f"chunk_size must be a positive integer, got {chunk_size!r}")


class ChunkPlan:
    """Rows staged for gap-free numbering: steps 1 and 2 above, done once.

    Rows follow the hire order of ``_sort_columns`` unless ``order_by`` names
    the columns to order by. The staged rows serve as the snapshot of the source:
    ``rows`` (their total) and ``flagged`` (those whose ``flag`` column is true, such
    as rows that failed validation) come from one small aggregate per slice,
    before anything is written; ``numbered(start)`` then yields the numbered rows.

    A first count of ``rows`` and a sample of them only set the slices. If reading
    them again can give another row order, as in a database, pass a checkpoint.
    """

    def __init__(
        self,
        rows: DataFrame,
        chunk_size: int,
        slices: int | None = None,
        flag: str | None = None,
        order_by: list[str] | None = None,
    ):
        _check_chunk_size(chunk_size)
        spark = rows.sparkSession
        checkpoint_dir(spark)
        self.chunk_size = chunk_size
        self.columns = [c for c in rows.columns if c != flag]
        order = _sort_columns(rows, order_by)
        slices = slices or slice_count(rows.count(), int(spark.conf.get("spark.sql.shuffle.partitions")))
        # The upper bits of the increasing id are the slice, the lower 33 the place in it.
        self.ranged = (
            rows.withColumn("_tie", F.rand(seed=0))
            .repartitionByRange(slices, *order, "_tie")
            .sortWithinPartitions(*order)
            .select(*rows.columns, F.monotonically_increasing_id().alias("_place"))
            .withColumn("_slice", F.shiftright("_place", 33))
            .checkpoint(eager=True)
        )
        # One row per slice: a table bounded by the number of slices.
        sizes = (
            self.ranged.groupBy("_slice")
            .agg(F.count("*").alias("rows"), (F.count_if(flag) if flag else F.lit(0)).alias("flagged"))
            .orderBy("_slice")
            .collect()
        )
        self.rows = sum(r.rows for r in sizes)
        self.flagged = sum(r.flagged for r in sizes)
        offset, self._offsets = 0, []
        for r in sizes:
            self._offsets.append((r._slice, offset - (r._slice << 33)))
            offset += r.rows

    @property
    def chunks(self) -> int:
        """How many chunks the rows fill."""
        return -(-self.rows // self.chunk_size)

    def numbered(self, start: int = 0, column: str = "CHUNK") -> DataFrame:
        """The staged rows with ``column`` = ``start + 1 + i // chunk_size`` (step 3)."""
        offsets = self.ranged.sparkSession.createDataFrame(self._offsets, "_slice long, _offset long")
        chunk = F.expr(f"(_place + _offset) DIV {self.chunk_size}")
        return self.ranged.join(F.broadcast(offsets), "_slice").select(
            *self.columns, (chunk + F.lit(start + 1).cast("long")).alias(column)
        )


def number_in_chunks(
    rows: DataFrame,
    chunk_size: int,
    start: int = 0,
    column: str = "CHUNK",
    slices: int | None = None,
) -> DataFrame:
    """``rows`` with ``column`` = ``start + 1 + i // chunk_size`` for the row at position i.

    Rows are ordered as in ``_sort_columns``; rows equal in every column are
    interchangeable, so their relative order does not matter. The result does
    not depend on how ``rows`` is partitioned. ``slices`` sets the number of
    range slices (default: the session's shuffle partitions).
    """
    return ChunkPlan(rows, chunk_size, slices).numbered(start, column)


def max_batch_id(warehouse: Warehouse, table: str, column: str = "batch_id") -> int:
    """The highest batch number in ``table``: 0 when the table does not exist, 1 when
    it has no rows or only NULL batch numbers, else the largest one.

    Any failure other than a missing table propagates; it is never read as 0.
    """
    if not warehouse.exists(table):
        return 0
    highest = warehouse.highest(table, column)
    return 1 if highest is None else int(highest)
