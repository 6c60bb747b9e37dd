"""Dense 1-based positions over a total order without a single-task window.

``row_number()`` over an unpartitioned window funnels every row through one
task. Instead the rows are range-partitioned and sorted within partitions;
``monotonically_increasing_id`` then encodes (partition, local index), and a
per-partition count gives each partition's offset. The offsets table has one
row per partition, so broadcasting it is bounded by the partition count, not
by the data. The sorted rows are written to the shared checkpoint folder so that ids and counts come
from the same materialisation even when an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from chartlake.session import materialize

_LOW_BITS = (1 << 33) - 1


def with_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Adds ``name``: the 1-based rank of each row under ``order`` (must be a total order)."""
    ranged = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    ranged = materialize(ranged, "positions")
    part = F.shiftright(F.col("_mid"), 33)
    counts = ranged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, subset=["_off"])
    return (
        ranged.join(F.broadcast(offsets), part == F.col("_part"))
        .withColumn(name, (F.col("_off") + F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)) + 1).cast("long"))
        .drop("_mid", "_part", "_off")
    )
