"""Repository change rule over the feed of repository objects.

An added repository is synced; a modified one only when its URL or its
resync counter changed since the previous event of that repository; a
deleted one is cleaned up.

The stream keeps every repository's events in its state, by ``seq``. An event that
is newer than all of them needs only the last one. A late event takes its place among
the others: it gets the action that it should have had, and the event after it is
judged again, because its previous event is another one now. Such corrections go into
the table of actions like any other row, a null action taking one back.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from chartlake.sources.tables import SCHEMAS
from chartlake.streaming.feeds import path_exists, read_feed

KIND = "AppRepository"
REPO_KEY = ["cluster", "namespace", "name"]
ACTIONS_SCHEMA = "seq long, cluster string, namespace string, name string, action string, url string"
EVENT_SCHEMA = "event_type string, url string, resync long"
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def repository_events(events: DataFrame) -> DataFrame:
    """Repository events with the two watched spec fields."""
    spec = F.from_json("object", "struct<spec:struct<url:string,resyncRequests:long>>")["spec"]
    return events.where(F.col("kind") == KIND).select(
        "seq",
        "event_type",
        "cluster",
        F.coalesce(F.col("namespace"), F.lit("")).alias("namespace"),
        "name",
        spec["url"].alias("url"),
        spec["resyncRequests"].alias("resync"),
    )


def action_of(event: tuple, before: tuple | None) -> str | None:
    """The action of an event (type, url, resync) after the one before it."""
    if event[0] == "MODIFIED":
        return "sync" if before is None or event[1:] != before[1:] else None
    return {"ADDED": "sync", "DELETED": "cleanup"}.get(event[0])


class RepositoryActions(StatefulProcessor):
    """Actions of one repository's new events, and corrections of earlier ones."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.last = handle.getValueState("last", f"seq long, {EVENT_SCHEMA}")
        self.events = handle.getMapState("events", "seq long", EVENT_SCHEMA)

    def handleInputRows(self, key: tuple, rows: Iterable[Row], timerValues: object) -> Iterator[Row]:
        new = {r.seq: (r.event_type, r.url, r.resync) for r in rows}
        last = self.last.get() if self.last.exists() else None
        judged = self._in_order(new, last) if last is None or min(new) > last[0] else self._late(new)
        newest = max(new)
        for seq, event in new.items():
            self.events.updateValue((seq,), event)
        if last is None or newest > last[0]:
            self.last.update((newest, *new[newest]))
        for seq, action, url in judged:
            yield Row(seq=seq, cluster=key[0], namespace=key[1], name=key[2], action=action, url=url)

    @staticmethod
    def _in_order(new: dict[int, tuple], last: tuple | None) -> list[tuple]:
        found, before = [], last and tuple(last[1:])
        for seq in sorted(new):
            if action := action_of(new[seq], before):
                found.append((seq, action, new[seq][1]))
            before = new[seq]
        return found

    def _late(self, new: dict[int, tuple]) -> list[tuple]:
        """Judges new events among the known ones. Only the known neighbours of new events are looked up."""
        for seq in [s for s in new if self.events.containsKey((s,))]:
            if len(new) == 1:
                return []  # delivered again
            new.pop(seq)
        order = sorted(new)
        below, above = {}, {}  # the known events next to each gap between new ones
        for (seq,) in self.events.keys():
            gap = bisect_left(order, seq)
            below[gap], above[gap] = max(seq, below.get(gap, seq)), min(seq, above.get(gap, seq))
        known = lambda seq: tuple(self.events.getValue((seq,)))
        found = []
        for i, seq in enumerate(order):
            before = known(below[i]) if i in below else new[order[i - 1]] if i else None
            found.append((seq, action_of(new[seq], before), new[seq][1]))
            if i + 1 in above:
                after = known(above[i + 1])
                found.append((above[i + 1], action_of(after, new[seq]), after[1]))
        return found

    def close(self) -> None:
        pass


def repo_actions_stream(events: DataFrame) -> DataFrame:
    """Streaming actions from a streaming event DataFrame. A row replaces an earlier
    one of the same ``seq``; a null action means none. Needs the settings STATE_STORE."""
    return repository_events(events).groupBy(*REPO_KEY).transformWithState(RepositoryActions(), ACTIONS_SCHEMA, "Append", "None")


def repo_changes_batch(events: DataFrame) -> DataFrame:
    """The same rule over a whole table of events; repeated events count once."""
    e = repository_events(events).dropDuplicates(["seq"])
    w = Window.partitionBy(*REPO_KEY).orderBy("seq")
    prev_url, prev_resync = F.lag("url").over(w), F.lag("resync").over(w)
    first = F.lag("seq").over(w).isNull()
    changed = first | ~prev_url.eqNullSafe(F.col("url")) | ~prev_resync.eqNullSafe(F.col("resync"))
    action = (
        F.when(F.col("event_type") == "ADDED", F.lit("sync"))
        .when((F.col("event_type") == "MODIFIED") & changed, F.lit("sync"))
        .when(F.col("event_type") == "DELETED", F.lit("cleanup"))
    )
    return e.select("seq", *REPO_KEY, action.alias("action"), "url").where(F.col("action").isNotNull())


def start_with_state(spark: SparkSession, writer):
    """Starts a stream whose state needs ordered maps; the session keeps its own settings."""
    before = {name: spark.conf.get(name, None) for name in STATE_STORE}
    for name, value in STATE_STORE.items():
        spark.conf.set(name, value)
    try:
        return writer.start()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def start_repo_changes(spark: SparkSession, feed_path: str, out_path: str, checkpoint: str, max_files_per_trigger: int | None = None):
    """Writes the actions of each micro-batch into a folder of its own under ``out_path``."""
    actions = repo_actions_stream(read_feed(spark, feed_path, SCHEMAS["watch_events"], max_files_per_trigger))

    def put(batch: DataFrame, batch_id: int) -> None:
        # A batch repeated after a failure adds equal rows, which the reader takes as one.
        batch.write.mode("append").parquet(f"{out_path}/batch={batch_id}")

    return start_with_state(
        spark, actions.writeStream.outputMode("append").foreachBatch(put).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    )


def read_actions(spark: SparkSession, out_path: str) -> DataFrame:
    """The action of each event as the latest batch that judged it says."""
    if not path_exists(spark, out_path):
        return spark.createDataFrame([], ACTIONS_SCHEMA)
    told = spark.read.schema(f"{ACTIONS_SCHEMA}, batch long").parquet(out_path)
    columns = ["cluster", "namespace", "name", "action", "url"]
    latest = told.groupBy("seq").agg(F.max_by(F.struct(*columns), "batch").alias("a")).select("seq", "a.*")
    return latest.where(F.col("action").isNotNull())


def run_repo_changes(spark: SparkSession, feed_path: str, out_path: str, checkpoint: str) -> DataFrame:
    start_repo_changes(spark, feed_path, out_path, checkpoint).awaitTermination()
    return read_actions(spark, out_path)
