"""Pre-flight screening of planned changes and upgrade plans for outdated releases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.operators import access as A
from chartlake.operators import catalog as C
from chartlake.operators import releases as R
from chartlake.operators import values as V
from chartlake.plans.access import namespaces
from chartlake.plans.catalog import catalog_charts
from chartlake.plans.releases import listed_releases, release_history
from chartlake.plans.values import chart_files
from chartlake.session import materialize, scratch_path, write_table
from chartlake.sources import indexes
from chartlake.sources.tables import Tables

RELEASE = ["cluster", "namespace", "release_name"]


def index_entries_with_url(t: Tables) -> DataFrame:
    cur = indexes.current_fetches(t.index_fetches)
    return indexes.parse_index_entries(cur, carry=["url"]).where(F.col("error").isNull())


def screening(t: Tables) -> DataFrame:
    req = t.change_requests
    state = R.check_change_requests(req, release_history(t), namespaces(t)).select(
        "request_id", F.col("ok").alias("state_ok"), F.col("reason").alias("state_reason")
    )
    pkg_req = req.where(F.col("chart_name").isNotNull()).select(
        "request_id", "repo_namespace", "repo_name", F.col("chart_name").alias("name"), F.col("chart_version").alias("version")
    )
    pkg = C.resolve_packages(index_entries_with_url(t), pkg_req).select("request_id", F.col("status").alias("package_status"))
    from chartlake.plans.access import parsed_requests

    objects = parsed_requests(t)
    forbidden = materialize(A.forbidden_actions(req, t.api_resources, t.rbac_grants, objects), "forbidden")
    perm = A.permission_audit(req, t.api_resources, t.rbac_grants, objects, forbidden)["verdicts"].select(
        "request_id", F.col("allowed").alias("permitted")
    )
    j = req.select("request_id").join(state, "request_id", "left").join(pkg, "request_id", "left").join(perm, "request_id", "left")
    go = (
        F.coalesce(F.col("state_ok"), F.lit(False))
        & (F.col("package_status").isNull() | (F.col("package_status") == "ok"))
        & ~F.coalesce(~F.col("permitted"), F.lit(False))
    )
    return j.select("request_id", "state_ok", "state_reason", "package_status", "permitted", go.alias("go"))


def install_screening(spark: SparkSession, base: str, rejected_path: str | None = None) -> DataFrame:
    """One verdict per planned change; rejected requests and their reasons are
    also written to their own table."""
    s = write_table(spark, screening(Tables(spark, base)), "screening")
    target = rejected_path or scratch_path(spark, "rejected-requests")
    reason = F.concat_ws(
        ";",
        F.when(~F.col("state_ok"), F.concat(F.lit("state:"), F.col("state_reason"))),
        F.when(F.col("package_status").isNotNull() & (F.col("package_status") != "ok"), F.concat(F.lit("package:"), F.col("package_status"))),
        F.when(F.col("permitted") == F.lit(False), F.lit("permissions:denied")),
    )
    s.where(~F.col("go")).select("request_id", reason.alias("reasons")).write.mode("errorifexists").parquet(target)
    return s.select("request_id", "state_ok", "package_status", "permitted", "go")


def upgrade_plan(spark: SparkSession, base: str) -> DataFrame:
    """For each outdated release: values rebased on the new defaults, their
    schema violations, the resolved package URL and denied permissions of the
    principals that asked to upgrade it."""
    t = Tables(spark, base)
    hist = release_history(t)
    charts = catalog_charts(t)
    report = R.update_report(None, charts, listed=listed_releases(t)).where(~F.col("up_to_date") & F.col("error").isNull())
    report = materialize(report, "outdated").join(
        charts.select("repo_name", F.col("name").alias("chart_name"), "repo_namespace").dropDuplicates(["repo_name", "chart_name"]),
        ["repo_name", "chart_name"],
        "left",
    )
    files = chart_files(t).select("repo_name", F.col("name").alias("chart_name"), "version", "values", "schema").dropDuplicates(
        ["repo_name", "chart_name", "version"]
    )
    old = files.select("repo_name", "chart_name", F.col("version").alias("chart_version"), F.col("values").alias("old_defaults"))
    new = files.select(
        "repo_name", "chart_name", F.col("version").alias("latest_version"), F.col("values").alias("new_defaults"), F.col("schema").alias("new_schema")
    )
    deployed = R.latest_revisions(hist.select(*RELEASE, "revision", "values")).select(*RELEASE, F.col("values").alias("deployed"))
    base_rows = report.join(deployed, RELEASE, "left")
    with_files = base_rows.join(old, ["repo_name", "chart_name", "chart_version"], "left").join(
        new, ["repo_name", "chart_name", "latest_version"], "left"
    )
    rebased = V.rebase_values(with_files.where(F.col("old_defaults").isNotNull() & F.col("new_defaults").isNotNull()), RELEASE)
    checked = rebased.join(with_files.select(*RELEASE, "new_schema"), RELEASE).where(F.coalesce(F.col("new_schema"), F.lit("")) != "")
    violations = V.validate_values(
        checked.select(*RELEASE, F.col("new_schema").alias("schema"), F.col("document").alias("values")), RELEASE
    ).groupBy(*RELEASE).agg(F.count(F.lit(1)).alias("violations"))
    pkg_req = report.select(
        F.concat_ws("/", *RELEASE).alias("request_id"), "repo_namespace", "repo_name", F.col("chart_name").alias("name"),
        F.col("latest_version").alias("version"),
    )
    pkg = C.resolve_packages(index_entries_with_url(t), pkg_req).select(
        F.col("request_id").alias("_rk"), F.col("status").alias("package_status"), F.col("url").alias("package_url")
    )
    upgrades = t.change_requests.where(F.lower(F.trim("action")) == "upgrade")
    denied = A.permission_audit(upgrades, t.api_resources, t.rbac_grants)["verdicts"].join(
        upgrades.select("request_id", *RELEASE), "request_id"
    ).groupBy(*RELEASE).agg(F.sum("denied").alias("denied_resources"), F.bool_and("allowed").alias("permitted"))
    return (
        report.select(*RELEASE, "chart_name", "chart_version", "latest_version", "repo_name", F.concat_ws("/", *RELEASE).alias("_rk"))
        .join(rebased.select(*RELEASE, F.col("document").alias("rebased_values")), RELEASE, "left")
        .join(violations, RELEASE, "left")
        .join(pkg, "_rk", "left")
        .join(denied, RELEASE, "left")
        .select(
            *RELEASE, "chart_name", "chart_version", "latest_version", "repo_name", "rebased_values",
            F.when(F.col("rebased_values").isNotNull(), F.coalesce("violations", F.lit(0))).cast("long").alias("violations"),
            "package_status", "package_url", "denied_resources", "permitted",
        )
    )
