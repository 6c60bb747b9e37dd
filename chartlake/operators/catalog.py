"""Catalog construction from index entries and the catalog's query surface.

Entries are rows of :func:`chartlake.sources.indexes.parse_index_entries`.
Charts are rows shaped like the stored catalog: one per (repo, name) with a
``versions`` array ordered newest first, so ``versions[0]`` is the latest.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlake.functions.late_columns import rows_near
from chartlake.functions.ordering import with_positions
from chartlake.functions.semver import next_number, semver_key
from chartlake.functions.urls import resolve_against_directory

REPO = ["repo_namespace", "repo_name"]
CHART = REPO + ["name"]


# ---------------------------------------------------------------- build


def rank_versions(entries: DataFrame) -> DataFrame:
    """Adds ``rank`` (1 = newest) per chart: parsable versions by descending
    semantic version (missing minor or patch as 0), unparsable ones last,
    ties by ``pos``."""
    key = semver_key("version", loose=True)
    w = Window.partitionBy(*CHART).orderBy(key.desc_nulls_last(), F.col("pos").asc())
    return entries.withColumn("rank", F.row_number().over(w).cast("int"))


def drop_deprecated(ranked: DataFrame) -> DataFrame:
    """Drops every chart whose newest (rank 1) entry is deprecated; keeps all
    entries of the other charts, older deprecated ones included."""
    newest_deprecated = F.max(F.when(F.col("rank") == 1, F.col("deprecated"))).over(Window.partitionBy(*CHART))
    return ranked.withColumn("_nd", newest_deprecated).where(~F.col("_nd")).drop("_nd")


def build_charts(entries: DataFrame) -> DataFrame:
    """One row per chart from ranked, non-deprecated entries.

    Metadata comes from the newest entry; ``versions`` holds every entry in
    rank order. One aggregation on the chart key, which the preceding window
    has already partitioned by, so no extra shuffle.
    """
    ranked = drop_deprecated(rank_versions(entries))
    version = F.struct(
        F.col("rank"),
        F.struct("version", "app_version", "created", "digest", "urls").alias("v"),
    )
    meta = F.struct("description", "home", "icon", "keywords", "sources", "maintainers")
    charts = ranked.groupBy(*CHART).agg(
        F.min_by(meta, F.col("rank")).alias("m"),
        F.sort_array(F.collect_list(version)).alias("vs"),
    )
    return charts.select(
        *REPO,
        F.concat_ws("/", "repo_name", "name").alias("chart_id"),
        "name",
        "m.description",
        "m.home",
        "m.icon",
        "m.keywords",
        "m.sources",
        "m.maintainers",
        F.transform("vs", lambda x: x["v"]).alias("versions"),
    )


def chart_overview(charts: DataFrame) -> DataFrame:
    """Projection of built charts: latest version and number of versions."""
    return charts.select(
        *REPO,
        "chart_id",
        "name",
        "description",
        "home",
        "icon",
        F.col("versions")[0]["version"].alias("latest_version"),
        F.size("versions").cast("int").alias("version_count"),
    )


# ---------------------------------------------------------------- listing


def latest(col: str = "versions") -> Column:
    return F.get(F.col(col), 0)


def digest_group(charts_col: str = "versions") -> Column:
    """De-duplication group: the latest version's digest, empty and null together."""
    return F.coalesce(latest(charts_col)["digest"], F.lit(""))


def dedupe_by_digest(charts: DataFrame) -> DataFrame:
    """One row per latest-version digest with the surviving chart (smallest
    name, repo_namespace, repo_name) and the group size. Partial aggregation
    runs before the shuffle, so a huge mirror group costs one row per task."""
    return charts.groupBy(digest_group().alias("digest")).agg(
        F.min(F.struct("name", "repo_namespace", "repo_name", "chart_id")).alias("w"),
        F.count(F.lit(1)).alias("group_size"),
    ).select("digest", F.col("w.chart_id").alias("chart_id"), "group_size")


def dedupe(charts: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Keeps the surviving chart of each digest group (optionally within ``by``).

    Survivors are found by a partially aggregated ``min`` per group, so one
    huge group (say, every chart without a digest) never lands in one task;
    the charts are then semi-joined back on their own key.
    """
    by = by or []
    survivors = charts.groupBy(*by, digest_group().alias("_dg")).agg(
        F.min(F.struct("name", "repo_namespace", "repo_name")).alias("_w")
    ).select(*by, "_w.name", "_w.repo_namespace", "_w.repo_name")
    return charts.join(survivors, by + CHART, "left_semi")


def _repo_filter(charts: DataFrame, repo: tuple[str, str] | None) -> DataFrame:
    if repo is None:
        return charts
    return charts.where((F.col("repo_namespace") == repo[0]) & (F.col("repo_name") == repo[1]))


def list_charts(charts: DataFrame, repo: tuple[str, str] | None = None, show_duplicates: bool = False) -> DataFrame:
    """Repository filter, then de-duplication, then 1-based ``position`` by name.
    Returns the keys of the charts and their positions."""
    picked = _repo_filter(charts, repo)
    return positioned(picked if show_duplicates else dedupe(picked))


def positioned(charts: DataFrame) -> DataFrame:
    """Keys of the charts and their 1-based ``position`` by name. Only keys are sorted
    and stored; the charts themselves are read for the wanted page (:func:`page_of`)."""
    order = ["name", "repo_namespace", "repo_name", "chart_id"]
    return with_positions(charts.select(*order), [F.col(c) for c in order])


def page_of(charts: DataFrame, paged: DataFrame) -> DataFrame:
    """The listing projection of the charts on a page of a positioned list."""
    keys = paged.select("chart_id", "position", "total_pages")
    return chart_summaries(rows_near(charts, keys, ["chart_id"])).join(keys, "chart_id")


def paginate(listed: DataFrame, page: int = 1, size: int = 0) -> DataFrame:
    """Rows of one page of a positioned list, with ``page`` and ``total_pages``.

    ``size = 0`` puts everything on one page; a page past the end gives the
    last page. The row count is the only value brought to the driver.
    """
    page = max(int(page), 1)
    if size <= 0:
        return listed.withColumn("page", F.lit(1)).withColumn("total_pages", F.lit(1))
    count = listed.count()
    total = max((count + size - 1) // size, 1)
    page = min(page, total)
    lo, hi = (page - 1) * size + 1, page * size
    return (
        listed.where(F.col("position").between(lo, hi))
        .withColumn("page", F.lit(page))
        .withColumn("total_pages", F.lit(total))
    )


def matches_pattern(pattern: str) -> Column:
    p = pattern
    return (
        F.coalesce(F.col("name").rlike(pattern), F.lit(False))
        | F.coalesce(F.col("description").rlike(pattern), F.lit(False))
        | F.coalesce(F.col("repo_name").rlike(pattern), F.lit(False))
        | F.coalesce(F.exists("keywords", lambda k: F.coalesce(k.rlike(p), F.lit(False))), F.lit(False))
        | F.coalesce(F.exists("sources", lambda k: F.coalesce(k.rlike(p), F.lit(False))), F.lit(False))
        | F.coalesce(
            F.exists("maintainers", lambda m: F.coalesce(m["name"].rlike(p), F.lit(False))), F.lit(False)
        )
    )


def search_charts(
    charts: DataFrame,
    pattern: str,
    repo: tuple[str, str] | None = None,
    show_duplicates: bool = False,
) -> DataFrame:
    """Case-sensitive, unanchored Java-regex search over name, description,
    repository name, keywords, sources and maintainer names; then repository
    filter and de-duplication."""
    found = _repo_filter(charts.where(matches_pattern(pattern)), repo)
    return found if show_duplicates else dedupe(found)


def filter_by_text(df: DataFrame, column: str, text: str) -> DataFrame:
    """Case-insensitive literal substring filter."""
    if not text:
        return df
    return df.where(F.contains(F.lower(F.col(column)), F.lower(F.lit(text))))


def lookup_charts(charts: DataFrame, names: DataFrame) -> DataFrame:
    """For each distinct ``chart_name``: found and the number of charts of that name.

    The catalog is reduced to one row per name before the join, so a popular
    name never fans out."""
    per_name = charts.groupBy(F.col("name").alias("chart_name")).agg(F.count(F.lit(1)).alias("matches"))
    keys = names.select("chart_name").where(F.col("chart_name").isNotNull()).distinct()
    return keys.join(per_name, "chart_name", "left").select(
        "chart_name",
        F.col("matches").isNotNull().alias("found"),
        F.coalesce("matches", F.lit(0)).cast("long").alias("matches"),
    )


def list_versions(charts: DataFrame, top: int | None = None) -> DataFrame:
    """One row per version (pos 0 newest), optionally only the first ``top``."""
    versions = F.col("versions") if top is None else F.slice("versions", 1, int(top))
    return charts.select("chart_id", F.posexplode(versions).alias("pos", "v")).select(
        "chart_id",
        F.col("pos").cast("int").alias("pos"),
        "v.version",
        "v.app_version",
        "v.created",
        "v.digest",
    )


def lookup_versions(charts: DataFrame, requests: DataFrame) -> DataFrame:
    """For each request (``request_id, chart_id, version``): the first stored
    version equal to the requested text, or the latest when it is ''. A chart
    without versions is found when none is named."""
    c = charts.select("chart_id", "versions")
    joined = requests.join(c, "chart_id", "left")
    want = F.coalesce(F.col("version"), F.lit(""))
    first_match = F.get(F.filter("versions", lambda v: v["version"] == want), 0)
    hit = F.when(want == "", latest()).otherwise(first_match)
    return joined.select(
        "request_id",
        "chart_id",
        (F.col("versions").isNotNull() & ((want == "") | hit.isNotNull())).alias("found"),
        hit["version"].alias("version"),
    )


def charts_with_version(charts: DataFrame, keys: DataFrame, show_duplicates: bool = False) -> DataFrame:
    """Charts named ``chart_name`` where one version matches both
    ``chart_version`` and ``app_version``; each chart's latest version is
    returned. De-duplicated per key."""
    k = keys.select("chart_name", "chart_version", "app_version").distinct()
    offered = (
        charts.select(
            "chart_id",
            "name",
            *REPO,
            F.slice("versions", 1, 1).alias("versions"),  # only the latest goes with each version
            F.explode(F.array_distinct(F.transform("versions", lambda v: F.struct(v["version"], v["app_version"])))).alias("va"),
        )
        .select(
            F.col("name").alias("chart_name"),
            F.col("va.version").alias("chart_version"),
            F.col("va.app_version").alias("app_version"),
            "chart_id",
            "name",
            *REPO,
            "versions",
        )
    )
    matched = k.join(offered, ["chart_name", "chart_version", "app_version"])
    if not show_duplicates:
        matched = dedupe(matched, by=["chart_name", "chart_version", "app_version"])
    return matched.select(
        "chart_name",
        "chart_version",
        "app_version",
        "chart_id",
        *REPO,
        latest()["version"].alias("latest_version"),
        latest()["app_version"].alias("latest_app_version"),
    )


def short_description(col: str = "description") -> Column:
    """At most 90 characters: else cut at the last space at or before index 90, plus '...'."""
    d = F.coalesce(F.col(col), F.lit(""))
    head = F.substring(d, 1, 91)
    cut = F.regexp_extract(head, r"(?s)^(.*) ", 1)
    has_space = head.contains(" ")
    return F.when(F.length(d) <= 90, d).otherwise(
        F.when(has_space, F.concat(cut, F.lit("..."))).otherwise(F.lit("..."))
    )


def chart_summaries(charts: DataFrame) -> DataFrame:
    """Listing projection: latest version and app version, short description, asset paths."""
    lv = latest()["version"]
    av = latest()["app_version"]
    base = F.concat(F.lit("/v1/assets/"), F.col("chart_id"))
    return charts.select(
        "chart_id",
        lv.alias("latest_version"),
        F.when(F.coalesce(av, F.lit("")) == "", F.lit("-")).otherwise(av).alias("app_version"),
        short_description().alias("short_description"),
        F.when(F.coalesce(F.col("icon"), F.lit("")) != "", F.concat(base, F.lit("/logo"))).otherwise(F.lit("")).alias(
            "icon_path"
        ),
        F.concat(base, F.lit("/versions/"), lv, F.lit("/README.md")).alias("readme_path"),
        F.concat(base, F.lit("/versions/"), lv, F.lit("/values.yaml")).alias("values_path"),
    )


# ---------------------------------------------------------------- resolution


CARET = r"^\^v?(\d+)\.(\d+)\.(\d+)$"
TILDE = r"^~v?(\d+)\.(\d+)(?:\.(\d+))?$"


def _bounds(want: Column) -> tuple[Column, Column]:
    """Keys of the least version in a ``^`` or ``~`` range and of the release above it; null for other texts."""
    part = lambda pattern, i: F.regexp_extract(want, pattern, i)
    release = lambda *numbers: semver_key(F.concat_ws(".", *numbers))
    zero = F.lit("0")
    caret, tilde = want.rlike(CARET), want.rlike(TILDE)
    major, minor = (F.when(caret, part(CARET, i)).otherwise(part(TILDE, i)) for i in (1, 2))
    patch = F.when(caret, part(CARET, 3)).otherwise(F.concat(zero, part(TILDE, 3)))
    by_major = caret & ~major.rlike("^0+$")
    above = F.when(by_major, release(next_number(major), zero, zero)).otherwise(release(major, next_number(minor), zero))
    return F.when(caret | tilde, release(major, minor, patch)), F.when(caret | tilde, above)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _count_below(versions: Column, key: Column, or_equal: Column) -> Column:
    """How many elements of an array sorted by ``key`` are below a key (or equal to it), by binary search."""
    def halve(range_: Column, _: Column) -> Column:
        middle = F.shiftright(range_["lo"] + range_["hi"], 1)
        at = F.get(versions, middle)["key"]
        step = lambda below: F.when(range_["lo"] >= range_["hi"], range_).when(
            below, F.struct((middle + 1).alias("lo"), range_["hi"].alias("hi"))
        ).otherwise(F.struct(range_["lo"].alias("lo"), middle.alias("hi")))
        return step((at < key) | (or_equal & (at == key)))

    steps = F.sequence(F.lit(0), F.length(F.bin(F.size(versions))))
    return F.aggregate(steps, F.struct(F.lit(0).alias("lo"), F.size(versions).alias("hi")), halve)["lo"]


def _find_version(versions: Column, want: Column) -> Column:
    """The newest of the sorted versions that a range holds or that equals a version."""
    lower, upper = _bounds(want)

    def search(ask: Column) -> Column:
        last = F.get(versions, _count_below(versions, ask["key"], ask["lower"].isNull()) - 1)
        return _let(last, lambda near: F.when(near["key"] >= F.coalesce(ask["lower"], ask["key"]), near["entry"]))

    return _let(F.struct(lower.alias("lower"), F.coalesce(upper, semver_key(want)).alias("key")), search)


def resolve_packages(entries: DataFrame, requests: DataFrame) -> DataFrame:
    """Download URL for each ``(request_id, repo_namespace, repo_name, name, version)``.

    ``entries`` are index entries of each repository's current fetch with the
    fetch ``url``, deprecated ones included. '' picks the newest release,
    exact text picks that entry, ``^`` and ``~`` ranges the newest match,
    anything else the newest entry of equal version. A pre-release sorts below its
    release, so a range holds those of the release that ends it. Relative URLs resolve
    against the index URL's directory. Status is ok, not_found or no_urls.

    Each chart is one row with its versions in order, in which a request's version is
    found by binary search; no request meets all versions of its chart.
    """
    chart = [*REPO, "name"]
    asked = requests.select("request_id", *chart, F.trim(F.coalesce(F.col("version"), F.lit(""))).alias("want"))
    offered = entries.select(
        *chart, "version", "pos", semver_key("version").alias("key"),
        F.struct("version", F.get("urls", F.lit(0)).alias("first_url"), F.col("url").alias("index_url")).alias("entry"),
    )
    # Of equal versions, the first in the index stands last.
    version = F.struct("key", (-F.col("pos")).alias("place"), "entry")
    charts = offered.where("key is not null").groupBy(*chart).agg(
        F.sort_array(F.collect_list(version)).alias("versions"),
        F.max_by("entry", F.when(F.col("key.is_release") == 1, F.struct("key", -F.col("pos")))).alias("newest"),
    )
    same_text = offered.groupBy(*chart, F.col("version").alias("want")).agg(F.min_by("entry", "pos").alias("named"))
    # Many requests ask for the same package: each is resolved once.
    wanted = asked.select(*chart, "want").distinct().join(same_text, [*chart, "want"], "left").join(charts, chart, "left")
    is_range = F.col("want").rlike(CARET) | F.col("want").rlike(TILDE)
    entry = F.when(F.col("want") == "", F.col("newest")).otherwise(
        F.coalesce(F.when(~is_range, F.col("named")), _find_version(F.col("versions"), F.col("want")))
    )
    # Kept apart from what is read from it, so that the search isn't repeated for each of those columns.
    found = wanted.select(*chart, "want", F.explode(F.array(entry)).alias("entry"))
    out = asked.join(found, [*chart, "want"], "left")
    return out.select(
        "request_id",
        F.when(F.col("entry").isNull(), "not_found").when(F.col("entry.first_url").isNull(), "no_urls").otherwise("ok").alias("status"),
        "entry.version",
        resolve_against_directory(F.col("entry.first_url"), F.col("entry.index_url")).alias("url"),
    )


def mirror_groups(charts: DataFrame) -> DataFrame:
    """Charts that several repositories publish identically: same name and the
    same versions with the same digests, in any order.

    Each chart is reduced to a signature (SHA-256 of its sorted version and
    digest list) and charts are grouped by name and signature, so no pairs of
    repositories are ever compared. Groups of one are left out."""
    items = F.transform(
        "versions", lambda v: F.concat_ws("\u0001", v["version"], F.coalesce(v["digest"], F.lit("")))
    )
    signed = charts.select(
        *REPO, "name", F.sha2(F.array_join(F.array_sort(items), "\u0002"), 256).alias("signature"),
        F.size("versions").alias("n_versions"),
    )
    groups = signed.groupBy("name", "signature").agg(
        F.sort_array(F.collect_list(F.struct(*REPO))).alias("repos"),
        F.max("n_versions").cast("long").alias("versions"),
    )
    return groups.where(F.size("repos") > 1).select(
        "name",
        "signature",
        F.array_join(F.transform("repos", lambda r: F.concat_ws("/", r["repo_namespace"], r["repo_name"])), ",").alias("repos"),
        F.size("repos").cast("long").alias("mirrors"),
        "versions",
    )
