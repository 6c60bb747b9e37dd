"""Keeps the catalog current from the repository change stream.

Every micro-batch of repository actions is reduced to the newest action per
repository. Repositories whose newest action is ``sync`` go through the full
incremental sync; ``cleanup`` deletes them with their charts, files and icons. The
newest action of each repository is part of the catalog, so a late one can't undo
what a newer one did. The result is published as a new catalog snapshot named after
the batch, so a replayed batch finds its snapshot already published and does nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.operators import sync as S
from chartlake.session import materialize
from chartlake.sources import catalog_store
from chartlake.sources.tables import SCHEMAS
from chartlake.streaming.feeds import read_feed
from chartlake.streaming.repo_changes import repo_actions_stream, start_with_state

REPO = ["repo_namespace", "repo_name"]


def due_actions(actions: DataFrame, applied: DataFrame) -> DataFrame:
    """The newest action of each repository, unless ``applied`` holds a newer one."""
    newest = actions.where(F.col("action").isNotNull()).groupBy(
        F.col("namespace").alias("repo_namespace"), F.col("name").alias("repo_name")
    ).agg(F.max_by("action", "seq").alias("action"), F.max("seq").alias("seq"))
    before = applied.select(*REPO, F.col("seq").alias("applied_seq"))
    return newest.join(before, REPO, "left").where("applied_seq is null or seq > applied_seq").drop("applied_seq")


def apply_batch(
    spark: SparkSession,
    actions: DataFrame,
    batch_id: int,
    catalog_root: str,
    repo_specs: DataFrame,
    index_fetches: DataFrame,
    asset_fetches: DataFrame,
    initial_charts: DataFrame,
    initial_repos: DataFrame,
) -> None:
    """Applies one batch of actions to the latest published catalog."""
    name = f"batch-{batch_id:012d}"
    if catalog_store.is_published(spark, catalog_root, name):
        return
    latest = catalog_store.latest_snapshot(spark, catalog_root)
    stored = lambda table: catalog_store.read_table(spark, catalog_root, table, latest)
    charts, repos = (initial_charts, initial_repos) if latest is None else (stored("charts"), stored("repos"))
    applied = stored("actions")
    # Stored once: every step below reads it, and the batch would be computed each time.
    due = materialize(due_actions(actions, applied), "due-actions")
    to_sync = repo_specs.join(due.where("action = 'sync'").select(*REPO), REPO, "left_semi")
    to_delete = due.where("action = 'cleanup'").select(*REPO)
    out = S.sync_catalog(to_sync, index_fetches, asset_fetches, charts, repos, stored("files"), None, stored("icons"), stored("failures"))
    charts, repos, files = S.delete_repos(out["charts"], out["repos"], out["files"], to_delete)
    catalog_store.write_snapshot(
        spark,
        catalog_root,
        {
            "charts": charts, "repos": repos, "files": files, "icons": out["icons"].join(to_delete, REPO, "left_anti"),
            "failures": out["failures"].join(to_delete, REPO, "left_anti"),
            "report": out["report"], "actions": applied.join(due, REPO, "left_anti").unionByName(due),
        },
        name=name,
    )


def start_continuous_sync(
    spark: SparkSession,
    feed_path: str,
    catalog_root: str,
    checkpoint: str,
    repo_specs: DataFrame,
    index_fetches: DataFrame,
    asset_fetches: DataFrame,
    initial_charts: DataFrame,
    initial_repos: DataFrame,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    actions = repo_actions_stream(read_feed(spark, feed_path, SCHEMAS["watch_events"], max_files_per_trigger))

    def each(batch: DataFrame, batch_id: int) -> None:
        apply_batch(spark, batch, batch_id, catalog_root, repo_specs, index_fetches, asset_fetches, initial_charts, initial_repos)

    w = actions.writeStream.outputMode("append").foreachBatch(each).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 minutes")
    return start_with_state(spark, w)


def catalog_summary(spark: SparkSession, catalog_root: str) -> DataFrame:
    """Charts per repository in the latest published catalog."""
    charts = catalog_store.read_table(spark, catalog_root, "charts")
    return charts.groupBy(*REPO).agg(F.count(F.lit(1)).alias("charts"))
