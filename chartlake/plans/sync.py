"""Catalog sync jobs over a folder of platform tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.operators import catalog as C
from chartlake.operators import sync as S
from chartlake.plans.catalog import catalog_charts
from chartlake.session import materialize, scratch_path
from chartlake.sources import archives, catalog_store
from chartlake.sources.indexes import current_fetches, parse_index_entries
from chartlake.sources.tables import Tables

REPO = ["repo_namespace", "repo_name"]


# Reference SQL (DuckDB) for change detection, over the tables as views.
CHANGED_REPOS_SQL = """
WITH cur AS (
  SELECT repo_namespace, repo_name, content FROM index_fetches
  QUALIFY row_number() OVER (PARTITION BY repo_namespace, repo_name ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT c.repo_namespace, c.repo_name, sha256(c.content) AS checksum, r.repo_name IS NULL AS is_new
FROM cur c LEFT JOIN catalog_repos r USING (repo_namespace, repo_name)
WHERE c.content IS NOT NULL AND (r.repo_name IS NULL OR r.checksum IS DISTINCT FROM sha256(c.content))
"""


PENDING_FILES_SQL = """
WITH v AS (
  SELECT c.repo_namespace, c.repo_name, c.name, c.repo_url, u.v, CAST(u.pos - 1 AS INTEGER) AS pos
  FROM catalog_charts c, unnest(c.versions) WITH ORDINALITY AS u(v, pos)
),
r AS (
  SELECT repo_namespace, repo_name, name, v.version AS version, pos, v.digest AS digest,
         CASE WHEN v.urls[1] IS NULL THEN NULL
              WHEN regexp_matches(v.urls[1], '^[A-Za-z][A-Za-z0-9+.-]*:') THEN v.urls[1]
              ELSE regexp_replace(coalesce(repo_url, ''), '/+$', '') || '/' || v.urls[1] END AS url
  FROM v
),
fetched AS (
  SELECT DISTINCT url, sha256(content) AS digest FROM asset_fetches
  WHERE asset = 'archive' AND http_status = 200 AND content IS NOT NULL
)
SELECT r.repo_namespace, r.repo_name, r.name, r.version, r.pos, r.digest, r.url, r.pos = 0 AS is_latest
FROM r WHERE NOT EXISTS (SELECT 1 FROM fetched f WHERE f.url = r.url AND f.digest = r.digest)
"""


ATTACH_ICONS_SQL = """
WITH icons AS (
  SELECT repo_namespace, repo_name, url, http_status, content_type, content FROM asset_fetches
  WHERE asset = 'icon'
  QUALIFY row_number() OVER (PARTITION BY repo_namespace, repo_name, url ORDER BY fetched_at DESC, fetch_id DESC) = 1
),
j AS (
  SELECT c.chart_id, coalesce(c.icon, '') <> '' AND coalesce(i.http_status = 200, false)
         AND (coalesce(contains(i.content_type, 'image/svg'), false)
              OR coalesce(starts_with(hex(i.content), '89504E470D0A1A0A') OR starts_with(hex(i.content), 'FFD8FF')
                          OR starts_with(hex(i.content), '4749463837') OR starts_with(hex(i.content), '4749463839'), false)) AS has_icon,
         i.content_type, i.content
  FROM catalog_charts c LEFT JOIN icons i ON i.repo_namespace = c.repo_namespace AND i.repo_name = c.repo_name AND i.url = c.icon
)
SELECT chart_id, has_icon, CASE WHEN has_icon THEN content_type END AS icon_content_type,
       CASE WHEN has_icon THEN CAST(octet_length(content) AS INTEGER) END AS icon_bytes
FROM j
"""


DELETE_REPOS_SQL = """
SELECT c.repo_namespace, c.repo_name, c.chart_id FROM catalog_charts c
WHERE NOT EXISTS (
  SELECT 1 FROM catalog_repos r
  WHERE r.repo_namespace = c.repo_namespace AND r.repo_name = c.repo_name
    AND NOT EXISTS (SELECT 1 FROM repo_specs s WHERE s.repo_namespace = r.repo_namespace AND s.repo_name = r.repo_name)
)
"""

CATALOG_STALENESS_REPORT_SQL = f"""
WITH changed AS ({CHANGED_REPOS_SQL}), pending AS ({PENDING_FILES_SQL})
SELECT s.repo_namespace, s.repo_name,
       EXISTS (SELECT 1 FROM changed c WHERE c.repo_namespace = s.repo_namespace AND c.repo_name = s.repo_name) AS changed,
       (SELECT count(*) FROM pending p WHERE p.repo_namespace = s.repo_namespace AND p.repo_name = s.repo_name) AS pending,
       (SELECT count(*) FROM pending p WHERE p.repo_namespace = s.repo_namespace AND p.repo_name = s.repo_name AND p.is_latest) AS pending_latest,
       r.last_update
FROM (SELECT DISTINCT repo_namespace, repo_name FROM repo_specs) s
LEFT JOIN catalog_repos r USING (repo_namespace, repo_name)
"""


def stored_repos(t: Tables) -> DataFrame:
    """Stored sync state: one row per repository (the table holds no repeated rows)."""
    return t.catalog_repos


def changed_repos(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return S.changed_repos(t.index_fetches, stored_repos(t)).select(*REPO, "checksum", "is_new")


def merge_charts(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    changed = S.changed_repos(t.index_fetches, stored_repos(t))
    incoming = materialize(S.incoming_charts(t.index_fetches, changed), "incoming-charts")
    synced = incoming.select(*REPO).distinct()
    return S.merge_charts(catalog_charts(t), incoming, synced)


def pending_files(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return S.pending_files(catalog_charts(t), t.asset_fetches)


def extract_package_files(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return archives.extract_package_files(t.asset_fetches).select("fetch_id", "url", "readme", "values", "schema", "error")


def package_files(t: Tables) -> DataFrame:
    return S.merge_files(None, archives.extract_package_files(t.asset_fetches), catalog_charts(t))


def merge_files(spark: SparkSession, base: str) -> DataFrame:
    return package_files(Tables(spark, base))


def attach_icons(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    a = S.attach_icons(catalog_charts(t), t.asset_fetches)
    return a.select("chart_id", "has_icon", "icon_content_type", F.length("raw_icon").cast("int").alias("icon_bytes"))


def record_sync(spark: SparkSession, base: str, now: str | None = None) -> DataFrame:
    t = Tables(spark, base)
    synced = S.changed_repos(t.index_fetches, stored_repos(t))
    ts = F.to_timestamp(F.lit(now)) if now else None
    return S.record_sync(stored_repos(t), synced, ts)


def delete_repos(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    keys = S.undeclared_repos(stored_repos(t), t.repo_specs)
    charts, _, _ = S.delete_repos(catalog_charts(t), stored_repos(t), None, keys)
    return charts.select(*REPO, "chart_id")


def lookup_assets(spark: SparkSession, base: str, asset: str = "readme") -> DataFrame:
    """Readme, values, schema or icon of every catalog chart version, or not found.

    The icon belongs to the chart, so every version of a chart reports it; its
    content is the image as base64 text, and a chart without an image icon is
    not found."""
    t = Tables(spark, base)
    if asset == "icon":
        icons = S.attach_icons(catalog_charts(t), t.asset_fetches).select(
            "chart_id", "has_icon", F.regexp_replace(F.base64("raw_icon"), r"\s", "").alias("content")
        )
        versions = C.list_versions(catalog_charts(t)).select("chart_id", "version").distinct()
        return versions.join(icons, "chart_id", "left").select(
            "chart_id", "version", F.coalesce("has_icon", F.lit(False)).alias("found"), "content"
        )
    column = {"readme": "readme", "values": "values", "schema": "schema"}[asset]
    files = package_files(t).select(
        F.concat_ws("/", "repo_name", "name").alias("chart_id"), "version", F.col(column).alias("content"), F.lit(True).alias("_f")
    ).dropDuplicates(["chart_id", "version"])
    requests = C.list_versions(catalog_charts(t)).select("chart_id", "version").distinct()
    j = requests.join(files, ["chart_id", "version"], "left")
    found = F.coalesce(F.col("_f"), F.lit(False))
    if asset == "readme":
        found = found & (F.coalesce(F.col("content"), F.lit("")) != "")
    return j.select("chart_id", "version", found.alias("found"), "content")


def catalog_staleness_report(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    specs = t.repo_specs.select(*REPO).distinct()
    changed = S.changed_repos(t.index_fetches, stored_repos(t)).select(*REPO, F.lit(True).alias("changed"))
    pend = S.pending_files(catalog_charts(t), t.asset_fetches).groupBy(*REPO).agg(
        F.count(F.lit(1)).alias("pending"), F.count(F.when(F.col("is_latest"), 1)).alias("pending_latest")
    )
    return (
        specs.join(changed, REPO, "left")
        .join(pend, REPO, "left")
        .join(stored_repos(t).select(*REPO, "last_update"), REPO, "left")
        .select(
            *REPO,
            F.coalesce("changed", F.lit(False)).alias("changed"),
            F.coalesce("pending", F.lit(0)).cast("long").alias("pending"),
            F.coalesce("pending_latest", F.lit(0)).cast("long").alias("pending_latest"),
            "last_update",
        )
    )


def sync_catalog(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Runs the sync, publishes the next catalog as a snapshot under ``target``
    (a fresh folder in the shared checkpoint folder by default) and returns
    the per-repository report read back from that snapshot."""
    t = Tables(spark, base)
    out = S.sync_catalog(t.repo_specs, t.index_fetches, t.asset_fetches, catalog_charts(t), stored_repos(t))
    root = target or scratch_path(spark, "catalog")
    tables = {k: v for k, v in out.items()}
    catalog_store.write_snapshot(spark, root, tables)
    return spark.read.parquet(f"{catalog_store.latest_snapshot(spark, root)}/report")


def write_catalog(spark: SparkSession, base: str, mode: str = "append-snapshot", target: str | None = None) -> DataFrame:
    t = Tables(spark, base)
    root = target or scratch_path(spark, "catalog")
    return catalog_store.write_catalog(spark, root, t.catalog_charts, t.catalog_repos, None, mode)


def current_index_entries(t: Tables) -> DataFrame:
    return parse_index_entries(current_fetches(t.index_fetches)).where(F.col("error").isNull())


def continuous_sync(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Runs the change-stream sync over the watch feed until caught up and
    returns charts per repository of the resulting catalog."""
    from chartlake.sources.tables import table_path
    from chartlake.streaming.continuous_sync import catalog_summary, start_continuous_sync

    t = Tables(spark, base)
    run = target or scratch_path(spark, "continuous-sync")
    q = start_continuous_sync(
        spark, table_path(base, "watch_events"), f"{run}/catalog", f"{run}/checkpoint", t.repo_specs,
        t.index_fetches, t.asset_fetches, catalog_charts(t), stored_repos(t),
    )
    q.awaitTermination()
    return catalog_summary(spark, f"{run}/catalog")


def asset_failures(spark: SparkSession, base: str) -> DataFrame:
    """Icons and package archives of the catalog whose last download failed or can't be used."""
    t = Tables(spark, base)
    return S.asset_failures(catalog_charts(t), t.asset_fetches)
