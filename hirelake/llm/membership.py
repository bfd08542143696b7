"""A bounded filter for rows that a large join would drop anyway."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_FILTER_BITS = 1 << 27


def probable_members(rows: DataFrame, members: DataFrame) -> DataFrame:
    """``rows`` without most of those whose ``id`` is not in ``members``, before anything is shuffled.

    A bitmap has a bit for the hash of each member. It is broadcast, at 16 MiB at most,
    however many members there are; then more of the other rows pass.
    """
    bits = min(MOST_FILTER_BITS, max(1 << 15, 1 << (16 * members.count()).bit_length()))
    place = F.pmod(F.xxhash64("id"), F.lit(bits)) + 1
    number, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    maps = members.groupBy(number.alias("number")).agg(F.bitmap_construct_agg(bit).alias("bitmap"))
    byte = F.conv(F.hex(F.substring("bitmap", (bit / 8).cast("int") + 1, 1)), 16, 10).cast("int")
    found = rows.join(F.broadcast(maps), number == F.col("number"))
    return found.where(byte.bitwiseAND(F.pow(F.lit(2), bit % 8).cast("int")) != 0).select(*rows.columns)
