"""Catalog jobs over a folder of platform tables: indexes, listing, search, lookups.

Each job takes a session and the folder holding the tables and returns a lazy
DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.functions.late_columns import rows_near
from chartlake.operators import catalog as C
from chartlake.operators import history as H
from chartlake.session import materialize, scratch_path
from chartlake.sources import api_export, indexes
from chartlake.sources.tables import Tables


# Reference SQL (DuckDB) for the catalog jobs, over the tables as views.
LOOKUP_CHARTS_SQL = """
WITH keys AS (SELECT DISTINCT chart_name FROM release_revisions WHERE chart_name IS NOT NULL),
per_name AS (SELECT name AS chart_name, count(*) AS matches
             FROM (SELECT DISTINCT repo_namespace, repo_name, name FROM catalog_charts) GROUP BY name)
SELECT k.chart_name, p.matches IS NOT NULL AS found, coalesce(p.matches, 0) AS matches
FROM keys k LEFT JOIN per_name p USING (chart_name)
"""

LIST_VERSIONS_SQL = """
SELECT chart_id, CAST(pos - 1 AS INTEGER) AS pos, v.version, v.app_version, v.created, v.digest
FROM (SELECT DISTINCT ON (repo_namespace, repo_name, name) * FROM catalog_charts) c,
     unnest(c.versions) WITH ORDINALITY AS u(v, pos)
"""

DEDUPE_BY_DIGEST_SQL = """
WITH c AS (SELECT DISTINCT ON (repo_namespace, repo_name, name) * FROM catalog_charts)
SELECT coalesce(versions[1].digest, '') AS digest,
       arg_min(chart_id, (name, repo_namespace, repo_name)) AS chart_id, count(*) AS group_size
FROM c GROUP BY ALL
"""


CHART_SUMMARIES_SQL = """
WITH c AS (SELECT chart_id, icon, versions[1] AS l, coalesce(description, '') AS d FROM catalog_charts)
SELECT chart_id, l.version AS latest_version,
       CASE WHEN coalesce(l.app_version, '') = '' THEN '-' ELSE l.app_version END AS app_version,
       CASE WHEN length(d) <= 90 THEN d
            WHEN strpos(substr(d, 1, 91), ' ') > 0 THEN regexp_extract(substr(d, 1, 91), '^([\\s\\S]*) ', 1) || '...'
            ELSE '...' END AS short_description,
       CASE WHEN coalesce(icon, '') <> '' THEN '/v1/assets/' || chart_id || '/logo' ELSE '' END AS icon_path,
       '/v1/assets/' || chart_id || '/versions/' || l.version || '/README.md' AS readme_path,
       '/v1/assets/' || chart_id || '/versions/' || l.version || '/values.yaml' AS values_path
FROM c
"""


LOOKUP_VERSIONS_SQL = """
WITH req AS (
  SELECT request_id, repo_name || '/' || chart_name AS chart_id, coalesce(chart_version, '') AS want
  FROM change_requests WHERE chart_name IS NOT NULL
),
j AS (
  SELECT r.request_id, r.chart_id, r.want, c.versions, c.chart_id IS NOT NULL AS has_chart
  FROM req r LEFT JOIN catalog_charts c ON c.chart_id = r.chart_id
),
h AS (
  SELECT request_id, chart_id, has_chart,
         CASE WHEN want = '' THEN versions[1].version
              ELSE list_filter(versions, lambda x: x.version = want)[1].version END AS version
  FROM j
)
SELECT request_id, chart_id, has_chart AND version IS NOT NULL AS found, version FROM h
"""


FILTER_BY_TEXT_SQL = "SELECT chart_id FROM catalog_charts WHERE contains(lower(chart_id), lower('DB'))"

LIST_CHARTS_SQL = """
WITH survivors AS (
  SELECT arg_min(chart_id, (name, repo_namespace, repo_name)) AS chart_id
  FROM catalog_charts GROUP BY coalesce(versions[1].digest, '')
)
SELECT c.chart_id, c.repo_namespace, c.repo_name, c.name,
       row_number() OVER (ORDER BY c.name, c.repo_namespace, c.repo_name, c.chart_id) AS position
FROM catalog_charts c JOIN survivors s USING (chart_id)
"""


SEARCH_CHARTS_SQL = """
WITH found AS (
  SELECT * FROM catalog_charts
  WHERE regexp_matches(coalesce(name, ''), 'gateway') OR regexp_matches(coalesce(description, ''), 'gateway')
     OR regexp_matches(coalesce(repo_name, ''), 'gateway')
     OR len(list_filter(keywords, lambda k: regexp_matches(coalesce(k, ''), 'gateway'))) > 0
     OR len(list_filter(sources, lambda k: regexp_matches(coalesce(k, ''), 'gateway'))) > 0
     OR len(list_filter(maintainers, lambda m: regexp_matches(coalesce(m.name, ''), 'gateway'))) > 0
),
survivors AS (
  SELECT arg_min(chart_id, (name, repo_namespace, repo_name)) AS chart_id FROM found GROUP BY coalesce(versions[1].digest, '')
)
SELECT f.chart_id, f.name, f.repo_name FROM found f JOIN survivors USING (chart_id)
"""


PAGINATE_CHARTS_SQL = f"""
SELECT chart_id, position, 1 AS page, 1 AS total_pages FROM ({LIST_CHARTS_SQL}) l
"""

CATALOG_LISTING_PAGE_SQL = f"""
WITH l AS ({LIST_CHARTS_SQL}), s AS ({CHART_SUMMARIES_SQL}),
n AS (SELECT greatest(CAST(ceil(count(*) / 24) AS INTEGER), 1) AS total_pages FROM l)
SELECT l.chart_id, l.position, n.total_pages, s.latest_version, s.app_version, s.short_description, s.icon_path
FROM l, n, s WHERE s.chart_id = l.chart_id AND l.position BETWEEN 1 AND 24
"""

CATALOG_API_EXPORT_SQL = """
WITH v AS (
  SELECT chart_id, u.v AS v, row_number() OVER (PARTITION BY chart_id, u.v.version ORDER BY u.pos) AS copy
  FROM catalog_charts, unnest(versions) WITH ORDINALITY AS u(v, pos)
)
SELECT '/v1/charts/' || chart_id AS path, chart_id AS id, 'chart' AS type, 'latestChartVersion' AS relationship,
       '/v1/charts/' || chart_id || '/versions/' || versions[1].version AS related_path, versions[1].app_version AS app_version,
       versions[1].digest AS digest, '/v1/assets/' || chart_id || '/versions/' || versions[1].version || '/README.md' AS readme_path
FROM catalog_charts
UNION ALL
SELECT '/v1/charts/' || chart_id || '/versions/' || v.version, chart_id || '-' || v.version, 'chartVersion', 'chart', '/v1/charts/' || chart_id,
       v.app_version, v.digest, '/v1/assets/' || chart_id || '/versions/' || v.version || '/README.md'
FROM v WHERE copy = 1
"""


def catalog_charts(t: Tables) -> DataFrame:
    """The stored catalog: one row per chart key (the table holds no repeated rows)."""
    return t.catalog_charts


def scan_repo_indexes(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return indexes.scan_repo_indexes(t.repo_specs, t.index_fetches)


def parse_index_entries(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return indexes.parse_index_entries(t.index_fetches).select(
        "fetch_id", "repo_namespace", "repo_name", "name", "pos", "version", "app_version", "created",
        "digest", "description", "home", "icon", "keywords", "urls", "deprecated", "error",
    )


def rank_versions(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return C.rank_versions(indexes.current_entries(t.index_fetches)).select(
        "repo_namespace", "repo_name", "name", "pos", "version", "rank"
    )


def drop_deprecated(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    ranked = C.rank_versions(indexes.current_entries(t.index_fetches))
    return C.drop_deprecated(ranked).select("repo_namespace", "repo_name", "name", "pos", "version", "deprecated")


def build_charts(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return C.chart_overview(C.build_charts(indexes.current_entries(t.index_fetches)))


def list_charts(
    spark: SparkSession, base: str, repo: tuple[str, str] | None = None, show_duplicates: bool = False
) -> DataFrame:
    """All charts by name, of one (namespace, name) repository if given; mirrors once unless asked for."""
    listed = C.list_charts(catalog_charts(Tables(spark, base)), repo, show_duplicates)
    return listed.select("chart_id", "repo_namespace", "repo_name", "name", "position")


def dedupe_by_digest(spark: SparkSession, base: str) -> DataFrame:
    return C.dedupe_by_digest(catalog_charts(Tables(spark, base)))


def paginate_charts(spark: SparkSession, base: str, page: int = 1, size: int = 0) -> DataFrame:
    listed = C.list_charts(catalog_charts(Tables(spark, base)))
    return C.paginate(listed, page, size).select("chart_id", "position", F.col("page").cast("int"), F.col("total_pages").cast("int"))


def search_charts(
    spark: SparkSession, base: str, pattern: str = "gateway", repo: tuple[str, str] | None = None, show_duplicates: bool = False
) -> DataFrame:
    return C.search_charts(catalog_charts(Tables(spark, base)), pattern, repo, show_duplicates).select("chart_id", "name", "repo_name")


def filter_by_text(spark: SparkSession, base: str, text: str = "DB") -> DataFrame:
    return C.filter_by_text(catalog_charts(Tables(spark, base)), "chart_id", text).select("chart_id")


def lookup_charts(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return C.lookup_charts(catalog_charts(t), t.release_revisions)


def list_versions(spark: SparkSession, base: str, top: int | None = None) -> DataFrame:
    return C.list_versions(catalog_charts(Tables(spark, base)), top)


def lookup_versions(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    req = t.change_requests.where(F.col("chart_name").isNotNull()).select(
        "request_id",
        F.concat(F.col("repo_name"), F.lit("/"), F.col("chart_name")).alias("chart_id"),
        F.col("chart_version").alias("version"),
    )
    return C.lookup_versions(catalog_charts(t), req)


def charts_with_version(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return C.charts_with_version(catalog_charts(t), t.release_revisions).select(
        "chart_name", "chart_version", "app_version", "chart_id", "latest_version", "latest_app_version"
    )


def chart_summaries(spark: SparkSession, base: str) -> DataFrame:
    return C.chart_summaries(catalog_charts(Tables(spark, base)))


def resolve_packages(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    cur = indexes.current_fetches(t.index_fetches)
    entries = indexes.parse_index_entries(cur, carry=["url"]).where(F.col("error").isNull())
    req = t.change_requests.where(F.col("chart_name").isNotNull()).select(
        "request_id", "repo_namespace", "repo_name", F.col("chart_name").alias("name"), F.col("chart_version").alias("version")
    )
    return C.resolve_packages(entries, req)


def catalog_listing_page(
    spark: SparkSession, base: str, repo: tuple[str, str] | None = None, page: int = 1, size: int = 24
) -> DataFrame:
    charts = catalog_charts(Tables(spark, base))
    paged = C.paginate(C.list_charts(charts, repo), page, size)
    return C.page_of(charts, paged).select(
        "chart_id", "position", F.col("total_pages").cast("int"), "latest_version", "app_version",
        "short_description", "icon_path",
    )


def catalog_search_page(
    spark: SparkSession, base: str, pattern: str = "gateway", page: int = 1, size: int = 24
) -> DataFrame:
    charts = catalog_charts(Tables(spark, base))
    paged = C.paginate(C.positioned(C.search_charts(charts, pattern)), page, size)
    return C.page_of(charts, paged).select(
        "chart_id", "position", F.col("total_pages").cast("int"), "latest_version", "short_description"
    )


def export_documents(spark: SparkSession, base: str, kind: str = "chart") -> DataFrame:
    from chartlake.sources.documents import export_documents as export

    return export(catalog_charts(Tables(spark, base)), kind)


def repo_mirror_groups(spark: SparkSession, base: str) -> DataFrame:
    """Charts published identically by several repositories (exact mirrors)."""
    return C.mirror_groups(catalog_charts(Tables(spark, base)))


def catalog_api_export(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Writes the catalog as API documents under ``target`` (a new folder, by default in
    the shared checkpoint folder), where :func:`api_export.find_document` finds them by path."""
    docs = api_export.catalog_documents(catalog_charts(Tables(spark, base)))
    return api_export.write_documents(docs, target or scratch_path(spark, "catalog-api"))


def catalog_changelog(spark: SparkSession, base: str) -> DataFrame:
    """Chart versions published, withdrawn or altered from each good download of an index to the next."""
    downloads = Tables(spark, base).index_fetches.where("http_status = 200 and content is not null")
    told = materialize(downloads.select("fetch_id", *C.REPO, "fetched_at", F.sha2("content", 256).alias("checksum")), "index-downloads")
    # An index is parsed once, however often it was fetched without a change.
    once = told.groupBy(*C.REPO, "checksum").agg(F.min("fetch_id").alias("fetch_id"))
    entries = indexes.parse_index_entries(rows_near(downloads, once, ["fetch_id"])).where(F.col("error").isNull())
    listed = entries.select("fetch_id", "name", "version", "pos", "digest").join(once, "fetch_id")
    return H.index_changes(told, materialize(listed, "index-entries"))
