"""Live state of cluster objects maintained from the watch feed as a stream.

A streaming aggregation keeps, per object key, the event with the highest
``seq`` in the state store (``max_by``; redeliveries and stale replays with a
lower ``seq`` never win). Each micro-batch appends the keys it changed to a
folder of its own; the current state is the highest-``seq`` row per key, with
deletes as tombstones. Appends are safe to repeat: a replayed batch writes
identical rows, and the per-key maximum ignores duplicates.

After every so many batches the state is merged into a new base, which a marker
publishes when it is whole. Readers take the newest base and the batches after it.
Until the marker is written they take the base before, so a failed merge loses
nothing. Bases and batches that no reader needs any more are left to the owner of
the folder to remove.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.sources import catalog_store
from chartlake.sources.tables import SCHEMAS
from chartlake.streaming.feeds import path_exists, read_feed

OBJECT_KEY = ["cluster", "api_version", "kind", "namespace", "name"]
STATE_FIELDS = ["seq", "event_type", "resource_version", "object"]
KEY_SCHEMA = "cluster string, api_version string, kind string, namespace string, name string"
CHANGE_SCHEMA = f"{KEY_SCHEMA}, seq bigint, event_type string, resource_version string, object string"


def latest_per_object(events: DataFrame) -> DataFrame:
    keyed = events.withColumn("namespace", F.coalesce(F.col("namespace"), F.lit("")))
    return keyed.groupBy(*OBJECT_KEY).agg(F.max_by(F.struct(*STATE_FIELDS), F.col("seq")).alias("s")).select(*OBJECT_KEY, "s.*")


def start_live_resources(
    spark: SparkSession,
    feed_path: str,
    state_path: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
    merge_every: int = 50,
):
    """Starts the stream; returns the ``StreamingQuery``. The state is merged into a
    new base after every ``merge_every`` batches."""
    events = read_feed(spark, feed_path, SCHEMAS["watch_events"], max_files_per_trigger)
    changes = latest_per_object(events)

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{state_path}/changes/batch={batch_id}")
        if (batch_id + 1) % merge_every == 0:
            merge_changes(spark, state_path, batch_id)

    writer = changes.writeStream.outputMode("update").foreachBatch(append).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "10 seconds")
    return writer.start()


def stored_state(spark: SparkSession, state_path: str) -> DataFrame | None:
    """Rows of the newest base and of the batches after it, or None before the first batch."""
    if not path_exists(spark, f"{state_path}/changes"):
        return None
    changes = spark.read.schema(f"{CHANGE_SCHEMA}, batch long").parquet(f"{state_path}/changes")
    base = catalog_store.newest_published(spark, f"{state_path}/bases")
    if base is None:
        return changes.drop("batch")
    merged = spark.read.schema(CHANGE_SCHEMA).parquet(f"{base[1]}/state")
    return merged.unionByName(changes.where(F.col("batch") > int(base[0])).drop("batch"))


def merge_changes(spark: SparkSession, state_path: str, batch_id: int) -> None:
    """Publishes a base that holds everything up to a batch. Deleted objects stay, without their text."""
    name = f"{batch_id:012d}"
    if not catalog_store.is_published(spark, f"{state_path}/bases", name):
        state = latest_per_object(stored_state(spark, state_path))
        state = state.withColumn("object", F.when(F.col("event_type") != "DELETED", F.col("object")))
        catalog_store.write_snapshot(spark, f"{state_path}/bases", {"state": state}, name=name)


def current_state(spark: SparkSession, state_path: str) -> DataFrame:
    """Non-deleted current state per object."""
    state = stored_state(spark, state_path)
    rows = spark.createDataFrame([], CHANGE_SCHEMA) if state is None else latest_per_object(state)
    return rows.where(F.col("event_type") != "DELETED").drop("event_type")


def run_live_resources(spark: SparkSession, feed_path: str, state_path: str, checkpoint: str) -> DataFrame:
    """Processes everything available, then returns the current state."""
    q = start_live_resources(spark, feed_path, state_path, checkpoint)
    q.awaitTermination()
    return current_state(spark, state_path)
