"""Release history analytics: normalisation, listing, lookups, update checks,
change screening, rollback targets, test summaries and error classes.

A release is ``(cluster, namespace, release_name)``; each row of the history is
one revision.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlake.functions.late_columns import rows_near
from chartlake.functions.semver import semver_key
from chartlake.operators.catalog import charts_with_version

RELEASE = ["cluster", "namespace", "release_name"]
REVISION = RELEASE + ["revision"]

STATUSES = [
    "DEPLOYED",
    "DELETED",
    "SUPERSEDED",
    "FAILED",
    "DELETING",
    "PENDING_INSTALL",
    "PENDING_UPGRADE",
    "PENDING_ROLLBACK",
]
PENDING = ["PENDING_INSTALL", "PENDING_UPGRADE", "PENDING_ROLLBACK"]


def normalized_status(status: Column) -> Column:
    """Helm 3 words to the Helm 2 vocabulary in upper snake case, else UNKNOWN."""
    s = F.upper(F.replace(F.replace(F.lower(status), F.lit("uninstall"), F.lit("delet")), F.lit("-"), F.lit("_")))
    return F.when(s.isin(STATUSES), s).otherwise(F.lit("UNKNOWN"))


def normalize_releases(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row per revision with normalised status; a zero deletion time is null.

    Exact repeated records collapse; rows sharing a revision key are copies, so
    keeping any one of them is exact. Jobs that only take the latest revision
    per release pass ``dedupe=False``: copies cannot change a maximum, and the
    extra aggregation is saved.
    """
    zero = F.to_timestamp(F.lit("0001-01-01 00:00:00"))
    rows = records.dropDuplicates(REVISION) if dedupe else records
    return rows.select(
        *RELEASE,
        "revision",
        normalized_status(F.col("status")).alias("status"),
        "chart_name",
        "chart_version",
        "app_version",
        "updated_at",
        F.when(F.col("deleted_at") <= zero, F.lit(None)).otherwise(F.col("deleted_at")).alias("deleted_at"),
        "values",
        "manifest",
        "notes",
    )


def status_set(statuses: str | None) -> list[str]:
    """Statuses selected by a request parameter ('' = deployed and failed)."""
    text = (statuses or "").strip()
    if not text:
        return ["DEPLOYED", "FAILED"]
    words = [w.strip().lower() for w in text.split(",")]
    if "all" in words:
        return [s for s in STATUSES if s != "SUPERSEDED"] + ["UNKNOWN"]
    out: list[str] = []
    for w in words:
        if w == "pending":
            out.extend(PENDING)
        elif w.upper() in STATUSES:
            out.append(w.upper())
    return sorted(set(out))


def filter_status(releases: DataFrame, statuses: str | None = "") -> DataFrame:
    return releases.where(F.col("status").isin(status_set(statuses)))


def latest_revisions(releases: DataFrame) -> DataFrame:
    """Highest revision per release, as a partially aggregated ``max_by``."""
    cols = [c for c in releases.columns if c not in RELEASE]
    return (
        releases.groupBy(*RELEASE)
        .agg(F.max_by(F.struct(*cols), F.col("revision")).alias("r"))
        .select(*RELEASE, "r.*")
    )


OVERVIEW = RELEASE + ["revision", "status", "chart_name", "chart_version", "app_version"]


def list_releases(
    releases: DataFrame,
    namespace: str = "",
    statuses: str | None = "",
    limit: int | None = None,
    ordered: bool = True,
) -> DataFrame:
    """Status filter, then each release's highest remaining revision, then the
    namespace filter; ordered by name with the limit applied last. Callers
    that join the list further pass ``ordered=False`` to skip the global sort."""
    picked = latest_revisions(filter_status(releases.select(*OVERVIEW + ["deleted_at"]), statuses))
    if namespace:
        picked = picked.where(F.col("namespace") == namespace)
    out = picked.select(*OVERVIEW)
    if ordered or limit is not None:
        out = out.orderBy("release_name", "cluster", "namespace")
    return out.limit(int(limit)) if limit is not None else out


def lookup_releases(releases: DataFrame, requests: DataFrame) -> DataFrame:
    """The named or current revision of each requested release.

    ``requests``: ``request_id, cluster, namespace, release_name, revision``. An
    empty namespace matches any namespace (the smallest wins); a null revision
    means the highest one. Values and manifests of revisions that nobody asked for
    stay where they are read; copies of a revision count once.
    """
    heads = releases.groupBy(*RELEASE).agg(F.max("revision").alias("head"))
    # One row per name, so a name that every namespace uses doesn't fan out.
    anywhere = heads.groupBy("cluster", "release_name").agg(
        F.min_by(F.struct("namespace", "head"), "namespace").alias("c")
    ).select("cluster", "release_name", "c.*")
    req = requests.select("request_id", *RELEASE, F.col("revision").alias("want_rev"))
    named = F.coalesce("namespace", F.lit("")) != ""
    wanted = req.where(named).join(heads, RELEASE, "left").unionByName(
        req.where(~named).drop("namespace").join(anywhere, ["cluster", "release_name"], "left")
    ).withColumn("revision", F.coalesce("want_rev", "head"))
    texts = rows_near(releases.select(*REVISION, "values", "manifest"), wanted, REVISION)
    rows = texts.dropDuplicates(REVISION).withColumn("_hit", F.lit(True))
    hit = wanted.join(rows, REVISION, "left")
    found = F.coalesce(F.col("_hit"), F.lit(False))
    return hit.select(
        "request_id",
        found.alias("found"),
        F.when(found, F.col("revision")).alias("revision"),
        "values",
        "manifest",
    )


def update_report(
    releases: DataFrame, charts: DataFrame, pick: str = "lowest", listed: DataFrame | None = None
) -> DataFrame:
    """For every listed release, whether a newer chart version exists and where.

    Candidates are computed once per distinct (chart, version, app version),
    reduced to one pick per key, and only then joined to the releases: a
    popular chart costs one candidate row per key, not one per release.
    ``listed`` may pass a materialised release list, which is read twice.
    """
    rel = list_releases(releases, ordered=False) if listed is None else listed
    keys = rel.select("chart_name", "chart_version", "app_version").distinct()
    cands = charts_with_version(charts, keys).withColumn("lkey", semver_key("latest_version"))
    # Parsable versions are preferred; an unparsable one is picked only when
    # nothing else qualifies, and then reported as an error.
    order = F.col("lkey").asc_nulls_last() if pick == "lowest" else F.col("lkey").desc_nulls_last()
    w = Window.partitionBy("chart_name", "chart_version", "app_version").orderBy(
        order, F.col("repo_namespace"), F.col("repo_name")
    )
    per_key = (
        cands.withColumn("_rn", F.row_number().over(w))
        .where("_rn = 1")
        .select(
            "chart_name",
            "chart_version",
            "app_version",
            "latest_version",
            "latest_app_version",
            "lkey",
            F.col("repo_name").alias("cand_repo"),
        )
    )
    j = rel.join(per_key, ["chart_name", "chart_version", "app_version"], "left")
    ckey = semver_key("chart_version")
    has_cand = F.col("latest_version").isNotNull()
    error = has_cand & (F.col("lkey").isNull() | ckey.isNull())
    up = F.when(~has_cand, F.lit(True)).when(error, F.lit(False)).otherwise(ckey >= F.col("lkey"))
    kind = F.when(
        has_cand & ~error & ~(ckey >= F.col("lkey")),
        F.when(F.col("latest_app_version").eqNullSafe(F.col("app_version")), F.lit("chart")).otherwise(F.lit("app")),
    )
    return j.select(
        *RELEASE,
        "chart_name",
        "chart_version",
        F.coalesce(F.col("latest_version"), F.lit("")).alias("latest_version"),
        F.coalesce(F.col("cand_repo"), F.lit("")).alias("repo_name"),
        up.alias("up_to_date"),
        kind.alias("update_kind"),
        F.when(error, F.lit("invalid version")).alias("error"),
    )


def upgrade_rollup(report: DataFrame) -> DataFrame:
    """Per cluster and namespace: releases, outdated, errors and no-candidate counts."""
    return report.groupBy("cluster", "namespace").agg(
        F.count(F.lit(1)).alias("releases"),
        F.count(F.when(~F.col("up_to_date") & F.col("error").isNull(), 1)).alias("outdated"),
        F.count(F.when(F.col("error").isNotNull(), 1)).alias("errors"),
        F.count(F.when(F.col("latest_version") == "", 1)).alias("no_candidate"),
    )


def check_change_requests(requests: DataFrame, releases: DataFrame, namespaces: DataFrame) -> DataFrame:
    """Screens planned changes against one release snapshot.

    ``namespaces``: ``cluster, namespace`` that exist. Install needs an unused
    release key and an existing namespace; upgrade, rollback, delete and test
    need an existing release; rollback also a revision.
    """
    existing = releases.select(*RELEASE).distinct().withColumn("_exists", F.lit(True))
    ns = namespaces.select("cluster", "namespace").distinct().withColumn("_ns", F.lit(True))
    j = (
        requests.select("request_id", *RELEASE, "revision", F.lower(F.trim("action")).alias("action"))
        .join(existing, RELEASE, "left")
        .join(ns, ["cluster", "namespace"], "left")
    )
    exists = F.coalesce(F.col("_exists"), F.lit(False))
    ns_ok = F.coalesce(F.col("_ns"), F.lit(False))
    a = F.col("action")
    reason = (
        F.when(a == "install", F.when(exists, F.lit("exists")).when(~ns_ok, F.lit("no_namespace")))
        .when(a == "rollback", F.when(F.col("revision").isNull(), F.lit("no_revision")).when(~exists, F.lit("not_found")))
        .when(a.isin("upgrade", "delete", "test"), F.when(~exists, F.lit("not_found")))
        .otherwise(F.lit("unknown_action"))
    )
    return j.select("request_id", "action", reason.isNull().alias("ok"), reason.alias("reason"))


def rollback_targets(releases: DataFrame) -> DataFrame:
    """Revisions each release can roll back to, newest first, and whether each still exists."""
    heads = releases.groupBy(*RELEASE).agg(F.max("revision").alias("head")).where(F.col("head") > 1)
    targets = heads.select(*RELEASE, "head", F.explode(F.sequence(F.col("head") - 1, F.lit(1), F.lit(-1))).alias("target"))
    hist = releases.select(*RELEASE, F.col("revision").alias("target"), "status")
    return targets.join(hist, RELEASE + ["target"], "left").select(
        *RELEASE,
        F.col("target").cast("int").alias("target"),
        (F.col("target") == F.col("head") - 1).alias("is_default"),
        F.col("status").isNotNull().alias("exists"),
        "status",
    )


def rollback_history(releases: DataFrame, requests: DataFrame) -> DataFrame:
    """For each release, the ``revisions`` it was rolled back to in order of the
    requests, their number, and how many requests were ``rejected`` because they name
    no revision or one that isn't in its history."""
    asked = requests.where(F.lower("action") == "rollback").select(*REVISION, "requested_at", "request_id")
    known = releases.select(*REVISION).distinct().withColumn("known", F.lit(True))
    told = asked.join(known, REVISION, "left").groupBy(*RELEASE).agg(
        F.sort_array(F.collect_list(F.when(F.col("known"), F.struct("requested_at", "request_id", "revision")))).alias("done"),
        F.count_if(F.col("known").isNull()).alias("rejected"),
    )
    revisions = F.coalesce(F.transform("done", lambda r: r["revision"]), F.array().cast("array<int>"))
    return known.select(*RELEASE).distinct().join(told, RELEASE, "left").select(
        *RELEASE, F.size(revisions).cast("long").alias("rollbacks"), revisions.alias("revisions"), F.coalesce("rejected", F.lit(0)).cast("long").alias("rejected")
    )


def summarize_tests(log: DataFrame) -> DataFrame:
    """Release-test messages per release and status, joined in arrival order."""
    tests = log.where((F.col("source") == "test") & F.col("status").isNotNull())
    g = tests.groupBy(*RELEASE, "status").agg(
        F.sort_array(F.collect_list(F.struct("logged_at", "log_id", "message"))).alias("m")
    )
    return g.select(
        *RELEASE,
        "status",
        F.array_join(F.transform("m", lambda x: F.coalesce(x["message"], F.lit(""))), "\n").alias("messages"),
        F.size("m").cast("long").alias("n"),
    )


def classify_errors(log: DataFrame, default: int = 500) -> DataFrame:
    """HTTP status of each API error message; the first matching rule wins."""
    m = F.coalesce(F.col("message"), F.lit(""))
    code = (
        F.when(m.contains("is still in use") | m.contains("already exists"), 409)
        .when(m.contains("Unauthorized") | m.contains("forbidden"), 403)
        .when(m.contains("not found") | m.contains("no revision for release"), 404)
        .when(m.rlike("[rR]elease.*failed"), 422)
        .otherwise(int(default))
    )
    return log.where(F.col("source") == "api").select("log_id", code.cast("int").alias("status_code"))
