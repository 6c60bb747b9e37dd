"""How long objects were observed and ready, from the history of their events.

An event sets a state that lasts until the object's next event. One busy object can
have a large part of all events, so its history is cut into blocks of ``seq``: tasks
sum up the states within each block, and only the blocks' ends are put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlake.operators.resources import OBJECT_KEY, WORKLOADS, workload_ready


def workload_states(events: DataFrame) -> DataFrame:
    """Key, ``seq``, ``received_at`` and ``state`` (ready, down or gone) of every workload event."""
    state = F.when(F.col("event_type") == "DELETED", "gone").when(F.coalesce(workload_ready(F.col("kind")), F.lit(False)), "ready").otherwise("down")
    keyed = events.where(F.col("kind").isin(WORKLOADS)).withColumn("namespace", F.coalesce("namespace", F.lit("")))
    return keyed.select(*OBJECT_KEY, "seq", "received_at", state.alias("state"))


def _seconds(begin: Column, end: Column) -> Column:
    """Length of a stretch; one that ends before it begins lasts 0."""
    return F.greatest(F.unix_micros(end) - F.unix_micros(begin), F.lit(0)) / 1e6


def availability(states: DataFrame, end: Column, keys: list[str] = OBJECT_KEY, block: int = 100_000) -> DataFrame:
    """``observed_seconds``, ``ready_seconds`` and ``outages`` of each key.

    The last state lasts until ``end``. An outage is an unbroken run of states that
    aren't ready; it counts even if it lasts no time. Rows that share a key and ``seq``
    are copies and count once."""
    blocks = [*keys, "block"]
    dealt = states.withColumn("block", F.floor(F.col("seq") / block)).repartition(*blocks).dropDuplicates([*blocks, "seq"])
    inside = Window.partitionBy(*blocks).orderBy("seq")
    lasts = _seconds(F.col("received_at"), F.lead("received_at").over(inside))
    began = (F.col("state") == "down") & ~F.lag("state").over(inside).eqNullSafe("down")
    event = F.struct("seq", "received_at", "state")
    summed = dealt.withColumn("lasts", lasts).withColumn("began", began).groupBy(*blocks).agg(
        F.coalesce(F.sum(F.when(F.col("state") != "gone", F.col("lasts"))), F.lit(0.0)).alias("observed"),
        F.coalesce(F.sum(F.when(F.col("state") == "ready", F.col("lasts"))), F.lit(0.0)).alias("ready"),
        F.count_if("began").alias("outages"), F.min(event).alias("first"), F.max(event).alias("last"),
    )
    order = Window.partitionBy(*keys).orderBy("block")
    until = F.coalesce(F.lead("first.received_at").over(order), end)
    goes_on = (F.col("first.state") == "down") & F.lag("last.state").over(order).eqNullSafe("down")
    joined = summed.withColumn("tail", _seconds(F.col("last.received_at"), until)).withColumn("goes_on", goes_on)
    return joined.groupBy(*keys).agg(
        F.sum(F.col("observed") + F.when(F.col("last.state") != "gone", F.col("tail")).otherwise(0.0)).alias("observed_seconds"),
        F.sum(F.col("ready") + F.when(F.col("last.state") == "ready", F.col("tail")).otherwise(0.0)).alias("ready_seconds"),
        F.sum(F.col("outages") - F.col("goes_on").cast("long")).alias("outages"),
    )


def _stretches(states: DataFrame, end: Column, keys: list[str], block: int) -> DataFrame:
    """Keys, ``state``, ``begin`` and ``until`` (microseconds) of each state that lasts some time."""
    blocks = [*keys, "block"]
    dealt = states.withColumn("block", F.floor(F.col("seq") / block)).repartition(*blocks).dropDuplicates([*blocks, "seq"])
    firsts = dealt.groupBy(*blocks).agg(F.min_by("received_at", "seq").alias("first"))
    following = firsts.select(*blocks, F.lead("first").over(Window.partitionBy(*keys).orderBy("block")).alias("next_first"))
    lasts = F.coalesce(F.lead("received_at").over(Window.partitionBy(*blocks).orderBy("seq")), "next_first", end)
    told = dealt.join(following, blocks).select(*keys, "state", F.unix_micros("received_at").alias("begin"), F.unix_micros(lasts).alias("until"))
    return told.where("until > begin")


def availability_within(
    periods: DataFrame, ids: list[str], states: DataFrame, end: Column, keys: list[str] = OBJECT_KEY, block: int = 100_000, hours: int = 24
) -> DataFrame:
    """``observed_seconds`` and ``ready_seconds`` of all objects of a period, for each of its ``ids``.

    ``periods`` holds a row for each object: ``ids``, ``keys``, ``begin`` and ``until``.
    No period meets the states within it. The time observed before a moment is that
    moment times the states open then, less the sum of their signed borders; a period's
    share is the difference between its ends. These sums run within ``hours`` of an
    object, and their totals are carried to later ones, so a busy object is shared by tasks."""
    number = lambda c: c.cast("decimal(38,0)")
    observed = F.when(F.col("state") != "gone", 1).otherwise(0)
    ready = F.when(F.col("state") == "ready", 1).otherwise(0)
    border = lambda at, sign: F.struct(F.col(at).alias("at"), F.lit(sign).alias("sign"))
    nobody = [F.lit(None).cast(periods.schema[c].dataType).alias(c) for c in ids]
    borders = _stretches(states, end, keys, block).where("state <> 'gone'").select(
        *keys, F.explode(F.array(border("begin", 1), border("until", -1))).alias("b"), observed.alias("observed"), ready.alias("ready"),
    ).select(*keys, *nobody, "b.at", F.lit(0).alias("side"), (F.col("b.sign") * F.col("observed")).alias("observed"), (F.col("b.sign") * F.col("ready")).alias("ready"))
    asked = periods.where("until > begin").withColumn("begin", F.unix_micros("begin")).withColumn("until", F.unix_micros("until"))
    moments = asked.select(*keys, *ids, F.explode(F.array(border("begin", -1), border("until", 1))).alias("b")).select(
        *keys, *ids, "b.at", F.col("b.sign").alias("side"), F.lit(0).alias("observed"), F.lit(0).alias("ready")
    )
    part = [*keys, "part"]
    points = borders.union(moments).withColumn("part", F.floor(F.col("at") / (hours * 3_600_000_000))).repartition(*part)
    sums = {c: F.sum(c) for c in ("observed", "ready")} | {f"{c}_at": F.sum(number(F.col(c) * F.col("at"))) for c in ("observed", "ready")}
    earlier = Window.partitionBy(*keys).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = points.groupBy(*part).agg(*[total.alias(c) for c, total in sums.items()])
    before = totals.select(*part, *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in sums])
    # Rows of one moment add nothing to the time before it, so their order doesn't matter.
    upto = Window.partitionBy(*part).orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = points.select(*part, *ids, "at", "side", *[total.over(upto).alias(c) for c, total in sums.items()]).where("side <> 0")
    full = running.join(before, part)
    seconds = lambda c: F.sum(F.col("side") * (
        number(F.col("at")) * (F.col(c) + F.col(f"{c}_before")) - F.col(f"{c}_at") - F.col(f"{c}_at_before")
    )).cast("double") / 1e6
    return full.groupBy(*ids).agg(seconds("observed").alias("observed_seconds"), seconds("ready").alias("ready_seconds"))
