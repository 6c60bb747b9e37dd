"""Release jobs over a folder of platform tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.operators import history as H
from chartlake.operators import publishers as P
from chartlake.operators import releases as R
from chartlake.plans.catalog import catalog_charts
from chartlake.session import materialize, write_table
from chartlake.sources.indexes import current_entries
from chartlake.sources.tables import Tables


# Reference SQL (DuckDB) for the release jobs, over the tables as views.
NORMALISED_STATUS_SQL = """
CASE WHEN upper(replace(replace(lower(status), 'uninstall', 'delet'), '-', '_')) IN
     ('DEPLOYED', 'DELETED', 'SUPERSEDED', 'FAILED', 'DELETING', 'PENDING_INSTALL', 'PENDING_UPGRADE', 'PENDING_ROLLBACK')
     THEN upper(replace(replace(lower(status), 'uninstall', 'delet'), '-', '_')) ELSE 'UNKNOWN' END
"""

RELEASE_HISTORY_SQL = f"""
SELECT DISTINCT cluster, namespace, release_name, revision, {NORMALISED_STATUS_SQL} AS status,
       chart_name, chart_version, app_version, updated_at,
       CASE WHEN deleted_at <= TIMESTAMPTZ '0001-01-01 00:00:00+00' THEN NULL ELSE deleted_at END AS deleted_at
FROM release_revisions
"""

LATEST_REVISIONS_SQL = f"""
SELECT cluster, namespace, release_name, revision, status, chart_name, chart_version
FROM ({RELEASE_HISTORY_SQL}) h
QUALIFY row_number() OVER (PARTITION BY cluster, namespace, release_name ORDER BY revision DESC) = 1
"""

DEFAULT_STATUS_FILTER_SQL = f"""
SELECT cluster, namespace, release_name, revision, status
FROM ({RELEASE_HISTORY_SQL}) h WHERE status IN ('DEPLOYED', 'FAILED')
"""

ROLLBACK_TARGETS_SQL = f"""
WITH h AS ({RELEASE_HISTORY_SQL}),
heads AS (SELECT cluster, namespace, release_name, max(revision) AS head FROM h GROUP BY ALL HAVING max(revision) > 1),
t AS (SELECT cluster, namespace, release_name, head, unnest(range(1, head)) AS target FROM heads)
SELECT t.cluster, t.namespace, t.release_name, CAST(t.target AS INTEGER) AS target, t.target = t.head - 1 AS is_default,
       h.status IS NOT NULL AS "exists", h.status
FROM t LEFT JOIN h ON h.cluster = t.cluster AND h.namespace = t.namespace AND h.release_name = t.release_name
                  AND h.revision = t.target
"""

SUMMARIZE_TESTS_SQL = """
SELECT cluster, namespace, release_name, status,
       string_agg(coalesce(message, ''), chr(10) ORDER BY logged_at, log_id) AS messages, count(*) AS n
FROM op_log WHERE source = 'test' AND status IS NOT NULL
GROUP BY cluster, namespace, release_name, status
"""

CLASSIFY_ERRORS_SQL = """
SELECT log_id, CAST(CASE
  WHEN contains(coalesce(message, ''), 'is still in use') OR contains(coalesce(message, ''), 'already exists') THEN 409
  WHEN contains(coalesce(message, ''), 'Unauthorized') OR contains(coalesce(message, ''), 'forbidden') THEN 403
  WHEN contains(coalesce(message, ''), 'not found') OR contains(coalesce(message, ''), 'no revision for release') THEN 404
  WHEN regexp_matches(coalesce(message, ''), '[rR]elease.*failed') THEN 422
  ELSE 500 END AS INTEGER) AS status_code
FROM op_log WHERE source = 'api'
"""


CHECK_CHANGE_REQUESTS_SQL = """
WITH rel AS (SELECT DISTINCT cluster, namespace, release_name FROM release_revisions),
live AS (
  SELECT cluster, name, arg_max(event_type, seq) AS ev FROM watch_events WHERE kind = 'Namespace'
  GROUP BY cluster, api_version, kind, coalesce(namespace, ''), name
),
ns AS (SELECT DISTINCT cluster, name AS namespace FROM live WHERE ev <> 'DELETED'),
r AS (
  SELECT q.request_id, lower(trim(q.action)) AS action, q.revision,
         EXISTS (SELECT 1 FROM rel WHERE rel.cluster = q.cluster AND rel.namespace = q.namespace AND rel.release_name = q.release_name) AS has_release,
         EXISTS (SELECT 1 FROM ns WHERE ns.cluster = q.cluster AND ns.namespace = q.namespace) AS has_ns
  FROM change_requests q
),
s AS (
  SELECT request_id, action, CASE
    WHEN action = 'install' THEN CASE WHEN has_release THEN 'exists' WHEN NOT has_ns THEN 'no_namespace' END
    WHEN action = 'rollback' THEN CASE WHEN revision IS NULL THEN 'no_revision' WHEN NOT has_release THEN 'not_found' END
    WHEN action IN ('upgrade', 'delete', 'test') THEN CASE WHEN NOT has_release THEN 'not_found' END
    ELSE 'unknown_action' END AS reason
  FROM r
)
SELECT request_id, action, reason IS NULL AS ok, reason FROM s
"""


LOOKUP_RELEASES_SQL = """
WITH h AS (SELECT DISTINCT ON (cluster, namespace, release_name, revision) * FROM release_revisions),
heads AS (SELECT cluster, namespace, release_name, max(revision) AS head FROM h GROUP BY ALL),
chosen AS (
  SELECT q.request_id, q.revision AS want_rev, hd.cluster, hd.namespace, hd.release_name, hd.head
  FROM change_requests q JOIN heads hd
    ON hd.cluster = q.cluster AND hd.release_name = q.release_name
   AND (coalesce(q.namespace, '') = '' OR q.namespace = hd.namespace)
  QUALIFY row_number() OVER (PARTITION BY q.request_id ORDER BY hd.namespace) = 1
)
SELECT q.request_id, h.revision IS NOT NULL AS found, h.revision, h."values", h.manifest
FROM change_requests q LEFT JOIN chosen c USING (request_id)
LEFT JOIN h ON h.cluster = c.cluster AND h.namespace = c.namespace AND h.release_name = c.release_name
            AND h.revision = coalesce(c.want_rev, c.head)
"""

ROLLBACK_HISTORY_SQL = """
WITH known AS (SELECT DISTINCT cluster, namespace, release_name, revision FROM release_revisions),
asked AS (
  SELECT q.*, k.revision IS NOT NULL AS done FROM change_requests q
  LEFT JOIN known k USING (cluster, namespace, release_name, revision) WHERE lower(action) = 'rollback'
)
SELECT r.cluster, r.namespace, r.release_name, count(*) FILTER (done) AS rollbacks,
       coalesce(list(a.revision ORDER BY requested_at, request_id) FILTER (done), []) AS revisions, count(*) FILTER (NOT done) AS rejected
FROM (SELECT DISTINCT cluster, namespace, release_name FROM known) r LEFT JOIN asked a USING (cluster, namespace, release_name)
GROUP BY r.cluster, r.namespace, r.release_name
"""

LISTED_SQL = f"""
SELECT cluster, namespace, release_name, chart_name, chart_version, app_version FROM ({RELEASE_HISTORY_SQL}) h
WHERE status IN ('DEPLOYED', 'FAILED')
QUALIFY row_number() OVER (PARTITION BY cluster, namespace, release_name ORDER BY revision DESC) = 1
"""

REPO_REMOVAL_IMPACT_SQL = f"""
WITH offered AS (SELECT repo_namespace, repo_name, name, unnest(versions) AS v FROM catalog_charts),
pairs AS (
  SELECT DISTINCT l.cluster, l.namespace, l.release_name, o.repo_namespace, o.repo_name
  FROM ({LISTED_SQL}) l JOIN offered o ON o.name = l.chart_name AND o.v.version = l.chart_version AND o.v.app_version = l.app_version
),
counted AS (SELECT *, count(*) OVER (PARTITION BY cluster, namespace, release_name) AS publishers FROM pairs)
SELECT r.repo_namespace, r.repo_name, count(c.publishers) AS releases, count(*) FILTER (c.publishers = 1) AS sole_source
FROM (SELECT repo_namespace, repo_name FROM catalog_charts UNION SELECT repo_namespace, repo_name FROM catalog_repos) r
LEFT JOIN counted c ON c.repo_namespace = r.repo_namespace AND c.repo_name = r.repo_name
GROUP BY r.repo_namespace, r.repo_name
"""

UPGRADE_OUTCOMES_SQL = f"""
WITH n AS (
  SELECT *, lag(chart_name) OVER w AS name_before, lag(chart_version) OVER w AS from_version,
         lead(chart_name) OVER w AS name_after, lead(chart_version) OVER w AS version_after
  FROM ({RELEASE_HISTORY_SQL}) h WINDOW w AS (PARTITION BY cluster, namespace, release_name ORDER BY revision)
)
SELECT chart_name, from_version, chart_version AS to_version, count(*) AS steps, count(DISTINCT (cluster, namespace, release_name)) AS releases,
       count(*) FILTER (status = 'FAILED') AS failed, count(*) FILTER (name_after = chart_name AND version_after = from_version) AS reverted
FROM n WHERE name_before = chart_name AND from_version <> chart_version GROUP BY chart_name, from_version, chart_version
"""


def release_history(t: Tables) -> DataFrame:
    """Typed, de-duplicated release history with normalised status."""
    return R.normalize_releases(t.release_revisions)


def release_catalog_load(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Writes the normalised history table and returns it."""
    history = release_history(Tables(spark, base))
    stored = write_table(spark, history, "release-history", path)
    return stored.select(
        "cluster", "namespace", "release_name", "revision", "status", "chart_name", "chart_version",
        "app_version", "updated_at", "deleted_at",
    )


def filter_status(spark: SparkSession, base: str, statuses: str = "") -> DataFrame:
    return R.filter_status(release_history(Tables(spark, base)), statuses).select(
        "cluster", "namespace", "release_name", "revision", "status"
    )


def latest_revisions(spark: SparkSession, base: str) -> DataFrame:
    # Copies of a revision can't change the highest one, and only the wanted columns go through the shuffle.
    history = R.normalize_releases(Tables(spark, base).release_revisions, dedupe=False)
    return R.latest_revisions(history.select(*R.REVISION, "status", "chart_name", "chart_version"))


def list_releases(
    spark: SparkSession, base: str, namespace: str = "", statuses: str = "", limit: int | None = None
) -> DataFrame:
    return R.list_releases(release_history(Tables(spark, base)), namespace, statuses, limit)


def lookup_releases(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return R.lookup_releases(t.release_revisions, t.change_requests)


def listed_releases(t: Tables) -> DataFrame:
    """Default release list (deployed and failed heads), checkpointed: the
    update report reads it twice, once for its keys and once for the join."""
    return materialize(R.list_releases(R.normalize_releases(t.release_revisions, dedupe=False), ordered=False), "listed-releases")


def update_report(spark: SparkSession, base: str, pick: str = "lowest") -> DataFrame:
    t = Tables(spark, base)
    return R.update_report(None, catalog_charts(t), pick, listed=listed_releases(t))


def upgrade_check(spark: SparkSession, base: str) -> DataFrame:
    """Writes the per-release update report, then the per-namespace rollup of it."""
    report = write_table(spark, update_report(spark, base), "update-report")
    return write_table(spark, R.upgrade_rollup(report), "upgrade-rollup")


def check_change_requests(spark: SparkSession, base: str) -> DataFrame:
    from chartlake.plans.access import namespaces

    t = Tables(spark, base)
    return R.check_change_requests(t.change_requests, release_history(t), namespaces(t))


def rollback_targets(spark: SparkSession, base: str) -> DataFrame:
    return R.rollback_targets(release_history(Tables(spark, base)))


def summarize_tests(spark: SparkSession, base: str) -> DataFrame:
    return R.summarize_tests(Tables(spark, base).op_log)


def classify_errors(spark: SparkSession, base: str, default: int = 500) -> DataFrame:
    return R.classify_errors(Tables(spark, base).op_log, default)


def chart_adoption(spark: SparkSession, base: str) -> DataFrame:
    """Per installed chart name: releases, outdated releases and publishing repositories."""
    t = Tables(spark, base)
    report = R.update_report(None, catalog_charts(t), listed=listed_releases(t))
    per_name = report.groupBy("chart_name").agg(
        F.count(F.lit(1)).alias("releases"),
        F.count(F.when(~F.col("up_to_date") & F.col("error").isNull(), 1)).alias("outdated"),
    )
    repos = (
        catalog_charts(t)
        .select(F.col("name").alias("chart_name"), "repo_namespace", "repo_name")
        .distinct()
        .groupBy("chart_name")
        .agg(F.count(F.lit(1)).alias("repos"))
    )
    return per_name.join(repos, "chart_name", "left").select(
        "chart_name", "releases", "outdated", F.coalesce("repos", F.lit(0)).cast("long").alias("repos")
    )


def stale_installs_by_age(spark: SparkSession, base: str) -> DataFrame:
    """Outdated releases with how long their newer chart version has been out.

    ``days_available`` counts from the newer version's ``created`` time to the
    release head's ``updated_at``; one row per outdated release."""
    t = Tables(spark, base)
    listed = listed_releases(t)
    report = R.update_report(None, catalog_charts(t), listed=listed).where(~F.col("up_to_date") & F.col("error").isNull())
    created = catalog_charts(t).select(
        "repo_name", F.col("name").alias("chart_name"), F.get(F.col("versions"), 0).alias("v")
    ).select("repo_name", "chart_name", F.col("v.version").alias("latest_version"), F.col("v.created").alias("latest_created"))
    created = created.groupBy("repo_name", "chart_name", "latest_version").agg(F.min("latest_created").alias("latest_created"))
    updated = R.latest_revisions(R.normalize_releases(t.release_revisions, dedupe=False).select(
        "cluster", "namespace", "release_name", "revision", "updated_at"
    )).select("cluster", "namespace", "release_name", "updated_at")
    j = report.join(created, ["repo_name", "chart_name", "latest_version"], "left").join(
        updated, ["cluster", "namespace", "release_name"], "left"
    )
    return j.select(
        "cluster", "namespace", "release_name", "chart_name", "chart_version", "latest_version", "repo_name",
        "update_kind", "latest_created", "updated_at",
        F.floor((F.unix_micros("updated_at") - F.unix_micros("latest_created")) / F.lit(86_400_000_000)).cast("long").alias("days_available"),
    )


def release_rollback_history(spark: SparkSession, base: str) -> DataFrame:
    """How often each release was rolled back, and to which revisions."""
    t = Tables(spark, base)
    return R.rollback_history(t.release_revisions, t.change_requests)


def repo_removal_impact(spark: SparkSession, base: str) -> DataFrame:
    """How many installed releases each repository publishes, and how many would lose their only source."""
    t = Tables(spark, base)
    return P.removal_impact(listed_releases(t), catalog_charts(t), t.catalog_repos)


def deprecated_installs(spark: SparkSession, base: str) -> DataFrame:
    """Installed releases and whether all repositories that publish their version have deprecated the chart."""
    t = Tables(spark, base)
    found = P.deprecated_installs(listed_releases(t), materialize(current_entries(t.index_fetches), "index-entries"))
    return found.select(*R.RELEASE, "chart_name", "chart_version", "publishers", "deprecated_in", "deprecated")


def upgrade_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """How often each step between two versions of a chart was taken, failed or was reverted."""
    return H.upgrade_outcomes(release_history(Tables(spark, base)))


def planned_fleet(spark: SparkSession, base: str) -> DataFrame:
    """The fleet as all planned changes leave it, run one after the other."""
    from chartlake.plans.access import namespaces
    from chartlake.plans.catalog import resolve_packages

    t = Tables(spark, base)
    return H.planned_fleet(release_history(t), t.change_requests, resolve_packages(spark, base), namespaces(t))
