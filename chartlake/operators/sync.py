"""Incremental catalog sync: change detection, chart merge, package-file and
icon work lists, sync-state bookkeeping and repository deletion.

The stored catalog is ``charts`` (shaped like ``catalog_charts``), ``repos``
(``repo_namespace, repo_name, checksum, last_update``) and ``files``. Every
step is a join on the repository or chart key, so the whole fleet syncs in
one job and untouched repositories are never re-parsed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.functions.late_columns import rows_near
from chartlake.functions.urls import join_to_repo, trimmed
from chartlake.operators.catalog import CHART, REPO, build_charts
from chartlake.sources.archives import extract_package_files
from chartlake.sources.indexes import VALID_URL, current_fetches, parse_index_entries
from chartlake.session import materialize

PNG = "89504E470D0A1A0A"
JPEG = "FFD8FF"
GIF = "474946383"  # "GIF8" followed by 7 or 9


def changed_repos(index_fetches: DataFrame, repos: DataFrame) -> DataFrame:
    """Repositories whose current index content is new or differs from the stored checksum."""
    cur = current_fetches(index_fetches).where(F.col("content").isNotNull())
    cur = cur.select(*REPO, "fetch_id", F.sha2("content", 256).alias("checksum"))
    stored = repos.select(*REPO, F.col("checksum").alias("_stored"), F.lit(True).alias("_known")).dropDuplicates(REPO)
    j = cur.join(stored, REPO, "left")
    return j.where(F.col("_known").isNull() | ~F.col("checksum").eqNullSafe(F.col("_stored"))).select(
        *REPO, "fetch_id", "checksum", F.col("_known").isNull().alias("is_new")
    )


def incoming_charts(index_fetches: DataFrame, changed: DataFrame) -> DataFrame:
    """Charts built from the current index of each changed repository."""
    docs = index_fetches.join(changed.select("fetch_id"), "fetch_id", "left_semi")
    entries = parse_index_entries(docs).where(F.col("error").isNull())
    return build_charts(entries)


def merge_charts(stored: DataFrame, incoming: DataFrame, synced: DataFrame) -> DataFrame:
    """Labels every chart key ``insert``, ``update``, ``delete`` or ``keep``.

    ``synced`` lists the repositories whose fresh index yielded charts: their
    charts are replaced or pruned; every other repository is kept as stored.
    """
    s = stored.select(*CHART).distinct().withColumn("_s", F.lit(True))
    i = incoming.select(*CHART).distinct().withColumn("_i", F.lit(True))
    rs = synced.select(*REPO).distinct().withColumn("_synced", F.lit(True))
    j = s.join(i, CHART, "full_outer").join(rs, REPO, "left")
    in_s = F.coalesce(F.col("_s"), F.lit(False))
    in_i = F.coalesce(F.col("_i"), F.lit(False))
    synced_repo = F.coalesce(F.col("_synced"), F.lit(False))
    action = (
        F.when(~synced_repo, F.lit("keep"))
        .when(in_s & in_i, F.lit("update"))
        .when(in_i, F.lit("insert"))
        .otherwise(F.lit("delete"))
    )
    return j.select(*CHART, action.alias("action"))


def version_urls(charts: DataFrame) -> DataFrame:
    """Every catalog version with its position and resolved download URL."""
    return charts.select(*CHART, "chart_id", "repo_url", F.posexplode("versions").alias("pos", "v")).select(
        *CHART,
        "chart_id",
        F.col("v.version").alias("version"),
        F.col("pos").cast("int").alias("pos"),
        F.col("v.digest").alias("digest"),
        join_to_repo(F.get(F.col("v.urls"), 0), F.col("repo_url")).alias("url"),
    )


def fetched_archives(asset_fetches: DataFrame) -> DataFrame:
    """(url, digest) of every successfully downloaded archive."""
    ok = asset_fetches.where((F.col("asset") == "archive") & (F.col("http_status") == 200) & F.col("content").isNotNull())
    return ok.select("url", F.sha2("content", 256).alias("digest")).distinct()


def pending_files(charts: DataFrame, asset_fetches: DataFrame) -> DataFrame:
    """Versions whose package has not been fetched with a matching digest; latest first."""
    versions = version_urls(charts)
    pending = versions.join(fetched_archives(asset_fetches), ["url", "digest"], "left_anti")
    return pending.select(*CHART, "version", "pos", "digest", "url", (F.col("pos") == 0).alias("is_latest"))


def merge_files(stored: DataFrame | None, extracted: DataFrame, charts: DataFrame) -> DataFrame:
    """Upserts extracted package files by (repo, chart, version).

    ``extracted`` comes from :func:`chartlake.sources.archives.extract_package_files`;
    each URL's latest good extraction is matched to the catalog versions that
    download from it. Rows without a repository are rejected.
    """
    good = extracted.where(F.col("error").isNull())
    latest = good.groupBy("url").agg(
        F.max_by(F.struct("readme", "values", "schema"), F.struct("fetched_at", "fetch_id")).alias("f")
    ).select("url", "f.*")
    incoming = version_urls(charts).join(latest, "url").select(
        *CHART,
        "version",
        F.concat(F.col("repo_name"), F.lit("/"), F.col("name"), F.lit("-"), F.col("version")).alias("files_id"),
        "digest",
        "readme",
        "values",
        "schema",
    )
    incoming = incoming.where(F.coalesce(F.col("repo_name"), F.lit("")) != "").dropDuplicates(CHART + ["version"])
    if stored is None:
        return incoming
    kept = stored.join(incoming.select(*CHART, "version"), CHART + ["version"], "left_anti")
    return kept.unionByName(incoming)


def icon_test(content: Column, content_type: Column) -> Column:
    head = F.hex(F.substring(content, 1, 8))
    return F.coalesce(content_type.contains("image/svg"), F.lit(False)) | F.coalesce(
        head.startswith(PNG) | head.startswith(JPEG) | head.startswith(GIF + "7") | head.startswith(GIF + "9"),
        F.lit(False),
    )


def attach_icons(charts: DataFrame, asset_fetches: DataFrame) -> DataFrame:
    """Adds ``has_icon``, ``icon_content_type`` and ``raw_icon`` from each chart's
    latest icon download; failed or non-image downloads leave none."""
    icons = asset_fetches.where(F.col("asset") == "icon")
    latest = icons.groupBy(*REPO, F.col("url").alias("icon")).agg(
        F.max_by(F.struct("http_status", "content_type", "content"), F.struct("fetched_at", "fetch_id")).alias("f")
    ).select(*REPO, "icon", "f.*")
    j = charts.join(latest, REPO + ["icon"], "left")
    has = (
        (F.coalesce(F.col("icon"), F.lit("")) != "")
        & F.coalesce(F.col("http_status") == 200, F.lit(False))
        & icon_test(F.col("content"), F.col("content_type"))
    )
    return j.withColumn("has_icon", has).select(
        *charts.columns,
        "has_icon",
        F.when(F.col("has_icon"), F.col("content_type")).alias("icon_content_type"),
        F.when(F.col("has_icon"), F.col("content")).alias("raw_icon"),
    )


def asset_failures(charts: DataFrame, asset_fetches: DataFrame, extracted: DataFrame | None = None) -> DataFrame:
    """Icons and package archives of ``charts`` whose last download failed or can't be used.

    An icon's downloads are those of its own repository, an archive's those of its URL.
    A later failure counts even after a good download. Downloads are chosen by their
    narrow columns; only the last archives are opened, unless ``extracted`` holds the
    results of :func:`chartlake.sources.archives.extract_package_files` already."""
    newest = F.struct("fetched_at", "fetch_id")
    image = icon_test(F.col("content"), F.col("content_type")).alias("usable")
    icons = asset_fetches.where("asset = 'icon'").select(*REPO, F.col("url").alias("icon"), "fetched_at", "fetch_id", "http_status", image)
    icons = icons.groupBy(*REPO, "icon").agg(F.max_by(F.struct("http_status", "usable"), newest).alias("f"))
    of_icons = charts.where("icon != ''").join(icons, [*REPO, "icon"]).select(
        *REPO, "chart_id", F.lit("icon").alias("asset"), F.lit(None).cast("int").alias("pos"), F.lit(None).cast("string").alias("version"),
        F.col("icon").alias("url"), "f.http_status", "f.usable",
    )
    versions = version_urls(charts).where("url is not null")
    archives = asset_fetches.where("asset = 'archive'")
    last = archives.select("url", "fetched_at", "fetch_id", "http_status").join(versions.select("url").distinct(), "url", "left_semi").groupBy("url").agg(
        F.max_by(F.struct("fetch_id", "http_status"), newest).alias("f")
    ).select("url", "f.*")
    if extracted is None:
        extracted = extract_package_files(rows_near(archives, last.where("http_status = 200"), ["fetch_id"]))
    opened = extracted.select("fetch_id", F.col("error").isNull().alias("usable"))
    of_archives = versions.join(last.join(opened, "fetch_id", "left"), "url").select(
        *REPO, "chart_id", F.lit("archive").alias("asset"), "pos", "version", "url", "http_status", "usable"
    )
    reason = F.when(~F.col("http_status").eqNullSafe(200), "http_error").when(~F.coalesce("usable", F.lit(False)), "bad_content")
    return of_icons.unionByName(of_archives).withColumn("reason", reason).where("reason is not null").drop("usable")


def record_sync(repos: DataFrame, synced: DataFrame, now: Column | None = None) -> DataFrame:
    """Inserts missing repositories; synced ones get the new checksum and ``now``."""
    now = F.current_timestamp() if now is None else now
    s = synced.select(*REPO, F.col("checksum").alias("_new")).dropDuplicates(REPO)
    r = repos.select(*REPO, "checksum", "last_update").dropDuplicates(REPO)
    j = r.join(s, REPO, "full_outer")
    is_synced = F.col("_new").isNotNull()
    return j.select(
        *REPO,
        F.when(is_synced, F.col("_new")).otherwise(F.col("checksum")).alias("checksum"),
        F.when(is_synced, now.cast("timestamp")).otherwise(F.col("last_update")).alias("last_update"),
    )


def delete_repos(charts: DataFrame, repos: DataFrame, files: DataFrame | None, keys: DataFrame):
    """Removes the repositories in ``keys`` with their charts and files."""
    k = keys.select(*REPO).distinct()
    out = (charts.join(k, REPO, "left_anti"), repos.join(k, REPO, "left_anti"))
    return out + ((files.join(k, REPO, "left_anti"),) if files is not None else (None,))


def undeclared_repos(repos: DataFrame, repo_specs: DataFrame) -> DataFrame:
    """Stored repositories that no spec declares any more."""
    return repos.select(*REPO).join(repo_specs.select(*REPO), REPO, "left_anti").distinct()


def valid_url(url: Column) -> Column:
    return F.coalesce(trimmed(url).rlike(VALID_URL), F.lit(False))


def sync_catalog(
    repo_specs: DataFrame,
    index_fetches: DataFrame,
    asset_fetches: DataFrame,
    charts: DataFrame,
    repos: DataFrame,
    files: DataFrame | None = None,
    now: Column | None = None,
    icons: DataFrame | None = None,
    failures: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """The whole idempotent sync of every declared repository.

    Returns the next ``charts``, ``repos``, ``files`` and ``icons`` tables, the
    ``failures`` of their downloads and a per-repository ``report``. A repository is re-parsed only when its current
    index is reachable and its checksum changed; a bad or empty index leaves
    it untouched (and reported); undeclared repositories keep their charts.
    The checksum is recorded only for repositories whose charts were replaced.
    Only archives and icons of replaced charts are read.

    The per-repository state and report, the parsed entries, the charts built from them
    and the opened packages are stored once, because every output table reads them.
    """
    if now is None:
        now = F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp")
    specs = repo_specs.select(*REPO, trimmed(F.col("url")).alias("spec_url")).dropDuplicates(REPO)
    cur = current_fetches(index_fetches).select(
        *REPO, "fetch_id", "http_status", F.col("content").isNull().alias("no_content"), F.sha2("content", 256).alias("checksum")
    )
    stored_repos = repos.dropDuplicates(REPO)
    state = (
        specs.join(cur, REPO, "left")
        .join(stored_repos.select(*REPO, F.col("checksum").alias("stored_checksum")), REPO, "left")
        .withColumn("valid", valid_url(F.col("spec_url")))
        .withColumn("fetched_ok", F.coalesce(F.col("http_status") == 200, F.lit(False)))
        .withColumn("unchanged", F.coalesce(F.col("checksum") == F.col("stored_checksum"), F.lit(False)))
    )
    state = materialize(state, "sync-state")
    todo = state.where(F.col("valid") & F.col("fetched_ok") & ~F.col("unchanged")).select("fetch_id")
    docs = index_fetches.join(todo, "fetch_id", "left_semi")
    parsed = materialize(parse_index_entries(docs), "sync-entries")
    bad = parsed.where(F.col("error").isNotNull()).select(*REPO).distinct().withColumn("bad", F.lit(True))
    built = materialize(build_charts(parsed.where(F.col("error").isNull())), "sync-charts")
    built_counts = built.groupBy(*REPO).agg(F.count(F.lit(1)).alias("built"))
    stored_counts = charts.select(*CHART).distinct().groupBy(*REPO).agg(F.count(F.lit(1)).alias("stored"))
    report = (
        state.join(bad, REPO, "left")
        .join(built_counts, REPO, "left")
        .join(stored_counts, REPO, "left")
    )
    outcome = (
        F.when(~F.col("valid"), F.lit("invalid_url"))
        .when(~F.col("fetched_ok"), F.lit("fetch_failed"))
        .when(F.col("unchanged"), F.lit("unchanged"))
        .when(F.col("no_content") | F.coalesce(F.col("bad"), F.lit(False)), F.lit("bad_index"))
        .when(F.coalesce(F.col("built"), F.lit(0)) == 0, F.lit("empty"))
        .otherwise(F.lit("synced"))
    )
    report = report.withColumn("outcome", outcome).select(
        *REPO,
        "outcome",
        "checksum",
        F.when(F.col("outcome") == "synced", F.col("built"))
        .otherwise(F.coalesce(F.col("stored"), F.lit(0)))
        .cast("long")
        .alias("charts"),
        "spec_url",
    )
    report = materialize(report, "sync-report")
    synced = report.where(F.col("outcome") == "synced").select(*REPO, "checksum", "spec_url")
    fresh = built.join(synced.select(*REPO, F.col("spec_url").alias("repo_url")), REPO).select(
        *REPO, "chart_id", "name", "repo_url", "description", "home", "icon", "keywords", "sources",
        "maintainers", "versions", now.alias("synced_at"),
    )
    kept = charts.join(synced.select(*REPO), REPO, "left_anti")
    next_charts = kept.select(*fresh.columns).unionByName(fresh)
    next_repos = record_sync(stored_repos, synced, now)
    wanted = version_urls(fresh).select("url").where(F.col("url").isNotNull()).distinct()
    archives = asset_fetches.join(wanted, "url", "left_semi")
    extracted = materialize(extract_package_files(archives), "sync-packages")
    fresh_files = merge_files(None, extracted, fresh)
    if files is None:
        next_files = fresh_files
    else:
        next_files = files.join(fresh_files.select(*CHART, "version"), CHART + ["version"], "left_anti").unionByName(
            fresh_files
        )
    fresh_icons = attach_icons(fresh, asset_fetches).where("has_icon").select(
        *CHART, "chart_id", "icon_content_type", "raw_icon"
    )
    next_icons = fresh_icons if icons is None else icons.join(synced.select(*REPO), REPO, "left_anti").unionByName(fresh_icons)
    fresh_failures = asset_failures(fresh, asset_fetches, extracted)
    return {
        "failures": fresh_failures if failures is None else failures.join(synced.select(*REPO), REPO, "left_anti").unionByName(fresh_failures),
        "charts": next_charts,
        "repos": next_repos,
        "files": next_files,
        "icons": next_icons,
        "report": report.drop("spec_url"),
    }
