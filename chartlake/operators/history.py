"""What changed from one state of a chart, an index or a release to the next."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlake.operators.catalog import REPO
from chartlake.operators.releases import RELEASE, REVISION


def upgrade_outcomes(revisions: DataFrame) -> DataFrame:
    """For each step between two versions of a chart: how many ``steps`` and ``releases``
    took it, how many ``failed``, and how many were ``reverted`` by the next revision.

    ``revisions`` holds each revision once. Downgrades are steps too."""
    order = Window.partitionBy(*RELEASE).orderBy("revision")
    chart = F.struct("chart_name", "chart_version")
    near = revisions.select(*REVISION, "status", "chart_name", "chart_version").withColumn("before", F.lag(chart).over(order)).withColumn(
        "after", F.lead(chart).over(order)
    )
    steps = near.where((F.col("before.chart_name") == F.col("chart_name")) & ~F.col("before.chart_version").eqNullSafe(F.col("chart_version")))
    step = ["chart_name", "from_version", "to_version"]
    # Counted per release first, so that no list of releases is kept for a step.
    per_release = steps.groupBy(
        *RELEASE, "chart_name", F.col("before.chart_version").alias("from_version"), F.col("chart_version").alias("to_version")
    ).agg(
        F.count("*").alias("steps"), F.count_if(F.col("status") == "FAILED").alias("failed"),
        F.count_if(F.col("after").eqNullSafe(F.col("before"))).alias("reverted"),
    )
    return per_release.groupBy(*step).agg(
        F.sum("steps").alias("steps"), F.count("*").alias("releases"), F.sum("failed").alias("failed"), F.sum("reverted").alias("reverted")
    )


def index_changes(fetches: DataFrame, entries: DataFrame) -> DataFrame:
    """Versions ``published``, ``withdrawn`` or ``altered`` between a repository's good fetches.

    ``fetches``: ``fetch_id``, repository, ``fetched_at`` and ``checksum`` of each download;
    ``entries``: those of one download for each repository and checksum, without bad
    documents. An index that didn't change isn't compared."""
    index = [*REPO, "checksum"]
    good = fetches.distinct().join(entries.select(*index).distinct(), index, "left_semi")
    order = Window.partitionBy(*REPO).orderBy("fetched_at", "fetch_id")
    later = good.withColumn("old", F.lag("checksum").over(order)).where("old <> checksum")
    sides = F.explode(F.array(
        F.struct(F.lit(True).alias("is_new"), F.col("checksum")), F.struct(F.lit(False).alias("is_new"), F.col("old").alias("checksum"))
    ))
    listed = entries.where(F.coalesce("version", F.lit("")) != "").groupBy(*index, "name", "version").agg(
        F.min_by(F.coalesce("digest", F.lit("")), "pos").alias("digest")
    )
    fetch = ["fetch_id", *REPO, "fetched_at"]
    compared = later.select(*fetch, sides.alias("s")).select(*fetch, "s.*").join(listed, index)
    met = compared.groupBy(*fetch, "name", "version").agg(
        F.max(F.when(F.col("is_new"), F.col("digest"))).alias("digest"), F.max(F.when(~F.col("is_new"), F.col("digest"))).alias("old_digest")
    )
    change = F.when(F.col("old_digest").isNull(), "published").when(F.col("digest").isNull(), "withdrawn").otherwise("altered")
    return met.where("not (digest <=> old_digest)").select(*fetch, "name", "version", change.alias("change"), "digest", "old_digest")


STEPS = "cluster string, namespace string, release_name string, revision int, status string, chart_name string, chart_version string, applied long, failed long"


def _run_changes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Runs sorted records and requests, one release after the other.

    Only revision numbers with their chart are kept, and of one release at a time."""
    release, records, deleted, top, counts = None, {}, False, None, [0, 0]

    def outcome() -> tuple:
        head = (top, *records[top]) if records else (None,) * 4
        return (*release, *head, *counts)

    for batch in batches:
        done = []
        for row in batch.astype(object).where(batch.notna(), None).itertuples(index=False):
            if (key := (row.cluster, row.namespace, row.release_name)) != release:
                if release is not None:
                    done.append(outcome())
                release, records, deleted, top, counts = key, {}, False, None, [0, 0]
            chart = (row.chart_name, row.chart_version)
            if row.action == "record":
                top = int(row.revision)
                records[top], deleted = (row.status, *chart), bool(row.allowed)
                continue
            if row.action == "delete":
                ok = bool(records)
                if deleted:
                    records, deleted = {}, False
                elif ok:
                    records[top], deleted = ("DELETED", *records[top][1:]), True
            else:
                if row.action == "rollback":
                    source = records.get(row.revision)
                    ok, chart = source is not None and not deleted, source and source[1:]
                else:
                    ok = bool(row.allowed) and (not records if row.action == "install" else bool(records) and not deleted)
                if ok:
                    top = top + 1 if records else 1
                    records[top] = ("DEPLOYED", *chart)
            counts[not ok] += 1
        yield pd.DataFrame(done, columns=[c.split()[0] for c in STEPS.split(", ")], dtype=object)
    if release is not None:
        yield pd.DataFrame([outcome()], columns=[c.split()[0] for c in STEPS.split(", ")], dtype=object)


def planned_fleet(revisions: DataFrame, requests: DataFrame, packages: DataFrame, namespaces: DataFrame) -> DataFrame:
    """Every release after all ``requests`` ran in order, and how many were ``applied`` or ``failed``.

    ``packages`` has the ``status`` and ``version`` found for a ``request_id``. Installs
    need a release without records, an existing namespace and a package; upgrades and
    rollbacks a release that isn't deleted. Deleting a deleted release removes its records.

    A request depends on what earlier ones left, so a task reads a release's rows in
    order. Of the history it gets only the highest revision and those that a rollback asks for."""
    action = F.lower("action")
    asked = requests.where(action.isin("install", "upgrade", "rollback", "delete")).withColumn("action", action)
    heads = revisions.groupBy(*RELEASE).agg(F.max("revision").alias("revision"))
    wanted = heads.union(asked.where("action = 'rollback' and revision is not null").select(*REVISION)).distinct()
    records = revisions.join(wanted, REVISION, "left_semi").select(
        *RELEASE, F.lit("record").alias("action"), "revision", "status", "chart_name", "chart_version", F.col("deleted_at").isNotNull().alias("allowed"),
        F.lit(None).cast("timestamp").alias("requested_at"), F.col("revision").cast("long").alias("place"),
    )
    exist = namespaces.select("cluster", "namespace").distinct().withColumn("exists", F.lit(True))
    found = packages.where("status = 'ok'").select("request_id", F.col("version").alias("found"))
    told = asked.join(found, "request_id", "left").join(exist, ["cluster", "namespace"], "left").select(
        *RELEASE, "action", "revision", F.lit(None).cast("string").alias("status"), "chart_name", F.col("found").alias("chart_version"),
        (F.col("found").isNotNull() & ((F.col("action") != "install") | F.col("exists").isNotNull())).alias("allowed"),
        "requested_at", F.col("request_id").alias("place"),
    )
    rows = records.union(told).repartition(*RELEASE)
    ordered = rows.sortWithinPartitions(*RELEASE, F.col("action") != "record", "requested_at", "place")
    return ordered.mapInPandas(_run_changes, STEPS)
