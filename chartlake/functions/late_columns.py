"""Choosing rows by narrow columns before their wide ones are moved.

Manifests and values are thousands of times wider than the keys that decide which
of them a job needs. The keys are chosen first, from a scan that reads nothing else.
A bit map of the chosen keys then goes to every task that scans the wide columns, so
that rows of other keys end there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the map. It is sent as at most 2^20 rows of two numbers, whatever was chosen.
MAP_BITS = 26


def _bit(keys: list[str]) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*keys), 64 - MAP_BITS)


def rows_near(rows: DataFrame, chosen: DataFrame, keys: list[str], others: bool = False) -> DataFrame:
    """All rows whose ``keys`` are in ``chosen``, and few others, without moving any row.
    With ``others``, the remaining rows instead.

    A row of another key stays with a chance of chosen keys / 2^26, so callers still
    join or compare the keys. Keys that are null match like values."""
    bit = _bit(keys)
    words = (
        chosen.select(bit.alias("_bit"))
        .select(F.shiftright("_bit", 6).alias("_word"), F.expr("shiftleft(1L, cast(_bit & 63 as int))").alias("_one"))
        .groupBy("_word").agg(F.bit_or("_one").alias("_bits"))
    )
    marked = rows.withColumn("_bit", bit)
    held = (F.shiftright("_bit", 6) == F.col("_word")) & (F.expr("getbit(_bits, cast(_bit & 63 as int))") == 1)
    return marked.join(F.broadcast(words), held, "left_anti" if others else "left_semi").drop("_bit")
