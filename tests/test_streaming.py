import os
import tempfile

import pytest
from pyspark.sql import functions as F

from chartlake.operators.resources import live_resources
from chartlake.plans import sync
from chartlake.sources import catalog_store
from chartlake.sources.tables import load
from chartlake.streaming.continuous_sync import due_actions
from chartlake.streaming.live import current_state, start_live_resources, stored_state
from chartlake.streaming.repo_changes import read_actions, repo_changes_batch, start_repo_changes
from conftest import rows


def split_feed(spark, tiny, folder):
    """Writes the watch feed of the smallest tables as two files. Half of the second
    one's events are older than what the first one holds."""
    ev = load(spark, tiny, "watch_events")
    ev.where("seq % 2 = 0").coalesce(1).write.parquet(f"{folder}/part1")
    ev.where("seq % 2 = 1").coalesce(1).write.parquet(f"{folder}/part2")
    return ev


def move_in(spark, src, feed):
    for f in os.listdir(src):
        if f.endswith(".parquet"):
            os.link(os.path.join(src, f), os.path.join(feed, os.path.basename(src) + "-" + f))


def test_live_state_stream_with_restart_equals_batch(spark, tiny):
    run = tempfile.mkdtemp(prefix="live-")
    ev = split_feed(spark, tiny, run)
    feed = os.path.join(run, "feed")
    os.makedirs(feed)
    move_in(spark, f"{run}/part1", feed)
    start_live_resources(spark, feed, f"{run}/state", f"{run}/ckpt").awaitTermination()
    first = current_state(spark, f"{run}/state").count()
    move_in(spark, f"{run}/part2", feed)
    start_live_resources(spark, feed, f"{run}/state", f"{run}/ckpt").awaitTermination()
    start_live_resources(spark, feed, f"{run}/state", f"{run}/ckpt").awaitTermination()
    cols = ("cluster", "api_version", "kind", "namespace", "name", "seq", "resource_version")
    assert first > 0
    assert rows(current_state(spark, f"{run}/state"), *cols) == rows(live_resources(ev), *cols)


def test_merged_live_state_equals_batch_and_reads_little(spark, tiny, monkeypatch):
    run = tempfile.mkdtemp(prefix="merge-")
    ev = load(spark, tiny, "watch_events")
    ev.repartition(7, "seq").write.parquet(f"{run}/feed")
    start = lambda: start_live_resources(spark, f"{run}/feed", f"{run}/state", f"{run}/ckpt", max_files_per_trigger=1, merge_every=3).awaitTermination()
    publish = catalog_store.write_snapshot

    def fail(spark, root, tables, name=None):  # the merge ends before its marker is written
        tables["state"].write.parquet(f"{root}/{name}-unfinished/state")
        raise RuntimeError("stopped")

    monkeypatch.setattr(catalog_store, "write_snapshot", fail)
    with pytest.raises(Exception, match="stopped"):
        start()
    before = rows(current_state(spark, f"{run}/state").select("name", "seq"))
    assert before and catalog_store.newest_published(spark, f"{run}/state/bases") is None
    monkeypatch.setattr(catalog_store, "write_snapshot", publish)
    start()
    state = current_state(spark, f"{run}/state")
    assert rows(state) == rows(live_resources(ev).select(*state.columns))
    files = stored_state(spark, f"{run}/state").select(F.input_file_name().alias("f")).distinct().collect()
    read = {r.f.split("/state/")[1].split("/part")[0].split("-")[0].removesuffix("/state") for r in files}
    assert read == {"bases/000000000005", "changes/batch=6"}


def test_late_actions_do_not_undo_newer_ones(spark):
    schema = "seq long, cluster string, namespace string, name string, action string, url string"
    batch = spark.createDataFrame(
        [(5, "c", "n", "gone", "sync", "u"), (7, "c", "n", "new", "sync", "u"), (8, "c", "n", "new", None, "u"), (9, "c", "n", "back", "sync", "u"), (4, "c", "n", "back", "cleanup", "u")], schema
    )
    applied = spark.createDataFrame([("n", "gone", "cleanup", 6), ("n", "back", "cleanup", 3)], catalog_store.SYNC_SCHEMAS["actions"])
    assert rows(due_actions(batch, applied), "repo_name", "action", "seq") == [("back", "sync", 9), ("new", "sync", 7)]


def test_continuous_sync_keeps_icons_and_replays_nothing(spark, tiny):
    run = tempfile.mkdtemp(prefix="sync-")
    got = sync.continuous_sync(spark, tiny, run)
    catalog = f"{run}/catalog"
    first = catalog_store.newest_published(spark, catalog)
    icons, charts = (catalog_store.read_table(spark, catalog, x) for x in ("icons", "charts"))
    assert icons.count() > 0 and icons.join(charts, "chart_id", "left_anti").count() == 0
    assert rows(sync.continuous_sync(spark, tiny, run)) == rows(got)
    assert catalog_store.newest_published(spark, catalog) == first
    actions = catalog_store.read_table(spark, catalog, "actions")
    batch = repo_changes_batch(load(spark, tiny, "watch_events"))
    assert rows(actions, "repo_name", "seq") == rows(batch.groupBy("namespace", "name").agg(F.max("seq").alias("seq")), "name", "seq")
    gone = actions.where("action = 'cleanup'")
    assert charts.join(gone, ["repo_namespace", "repo_name"], "left_semi").count() == 0


def test_repo_changes_stream_equals_batch(spark, tiny):
    run = tempfile.mkdtemp(prefix="repo-")
    ev = split_feed(spark, tiny, run)
    feed = os.path.join(run, "feed")
    os.makedirs(feed)
    move_in(spark, f"{run}/part1", feed)
    start_repo_changes(spark, feed, f"{run}/out", f"{run}/ckpt").awaitTermination()
    move_in(spark, f"{run}/part2", feed)
    start_repo_changes(spark, feed, f"{run}/out", f"{run}/ckpt").awaitTermination()
    streamed = rows(read_actions(spark, f"{run}/out"))
    assert streamed == rows(repo_changes_batch(ev))
    assert any(r[4] == "sync" for r in streamed)


def test_repo_change_rule(spark):
    def obj(url, n):
        return '{"spec":{"url":"%s","resyncRequests":%d}}' % (url, n)

    ev = spark.createDataFrame(
        [(1, "ADDED", "c", "AppRepository", "ns", "r", obj("u1", 0)), (2, "MODIFIED", "c", "AppRepository", "ns", "r", obj("u1", 0)),
         (2, "MODIFIED", "c", "AppRepository", "ns", "r", obj("u1", 0)), (3, "MODIFIED", "c", "AppRepository", "ns", "r", obj("u1", 1)),
         (4, "MODIFIED", "c", "AppRepository", "ns", "r", obj("u2", 1)), (5, "DELETED", "c", "AppRepository", "ns", "r", obj("u2", 1)),
         (6, "ADDED", "c", "Secret", "ns", "r", "{}")],
        "seq long, event_type string, cluster string, kind string, namespace string, name string, object string",
    )
    assert rows(repo_changes_batch(ev), "seq", "action") == [(1, "sync"), (3, "sync"), (4, "sync"), (5, "cleanup")]
