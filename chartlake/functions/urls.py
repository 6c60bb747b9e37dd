"""URL expressions for chart downloads and Kubernetes API paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HAS_SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:"


def trimmed(url: Column) -> Column:
    """Without white space at both ends: tabs and line ends as well as spaces."""
    return F.btrim(url, F.lit(" \t\n\r\x0b\f"))


def is_relative(url: Column) -> Column:
    return ~url.rlike(HAS_SCHEME)


def join_to_repo(url: Column, repo_url: Column) -> Column:
    """Sync rule: a relative URL is appended to the repository URL."""
    return F.when(
        url.isNotNull() & is_relative(url),
        F.concat(F.regexp_replace(F.coalesce(repo_url, F.lit("")), "/+$", ""), F.lit("/"), url),
    ).otherwise(url)


def resolve_against_directory(url: Column, base: Column) -> Column:
    """Install rule: resolve a relative URL against the directory of ``base``.

    ``http://h/repo/index.yaml`` and ``http://h/repo/`` resolve under
    ``http://h/repo/``; ``http://h/repo`` under ``http://h/``. A URL starting
    with '/' replaces the whole path.
    """
    origin = F.regexp_extract(base, r"^([A-Za-z][A-Za-z0-9+.-]*://[^/]*)", 1)
    path = F.substring(base, F.length(origin) + 1, F.length(base))
    directory = F.concat(origin, F.regexp_replace(F.when(path == "", F.lit("/")).otherwise(path), r"[^/]*$", ""))
    rel = F.when(url.startswith("/"), F.concat(origin, url)).otherwise(F.concat(directory, url))
    return F.when(url.isNull(), F.lit(None).cast("string")).when(is_relative(url) & base.isNotNull(), rel).otherwise(url)
