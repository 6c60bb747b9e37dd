"""Spreading Python-heavy stages over the cluster.

A vectorised UDF runs once per partition, and the partitions of a scan or a
shuffle are sized for JVM work. The setting ``spark.chartlake.parsePartitions``
gives the number of partitions to parse in; small inputs in few files need it.
Without it, a scan keeps its partitions and rows after a shuffle are rebalanced
to ``spark.sql.adaptive.advisoryPartitionSizeInBytes``.

Joins whose result is far larger than what they read are spread by rows too, because
partitions are sized by what is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SETTING = "spark.chartlake.parsePartitions"


def spread(df: DataFrame, after_shuffle: bool = False) -> DataFrame:
    partitions = df.sparkSession.conf.get(SETTING, None)
    if partitions:
        return df.repartition(int(partitions))
    return df.hint("rebalance") if after_shuffle else df


def join_in_slices(left: DataFrame, right: DataFrame, on: list[str], by: list[str], rows: int = 500) -> DataFrame:
    """Inner join for keys that have many rows on both sides.

    The rows of ``left`` with one key are dealt by their columns ``by`` to slices of about
    ``rows``, and each slice meets all rows of ``right`` with that key, in whatever task it
    is. ``left`` is read twice."""
    slices = left.groupBy(*on).agg(F.ceil(F.count("*") / rows).alias("_slices"))
    dealt = left.join(slices, on).withColumn("_slice", F.pmod(F.xxhash64(*by), "_slices")).drop("_slices")
    met = right.join(slices, on).withColumn("_slice", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_slices") - 1))).drop("_slices")
    # A fixed number, because small partitions of few bytes would be put together again.
    partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return dealt.repartition(partitions, *on, "_slice").join(met, [*on, "_slice"]).drop("_slice")
