"""Small builders for catalog and release rows used across tests."""

import datetime as dt

from chartlake.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def version(v, app="1.0", digest="", urls=None):
    return (v, app, T0, digest, urls if urls is not None else [f"files/{v}.tgz"])


def chart(ns, repo, name, versions, description="", keywords=None, sources=None, maintainers=None, icon="", repo_url="https://h.example/repo"):
    return (
        ns, repo, f"{repo}/{name}", name, repo_url, description, "", icon, keywords or [], sources or [],
        maintainers or [], versions, T0,
    )


def charts_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["catalog_charts"])


def release(cluster, ns, name, revision, status, chart_name, chart_version, app_version="1.0", values="{}", manifest="", deleted=None):
    return (cluster, ns, name, revision, status, chart_name, chart_version, app_version, T0, deleted, values, manifest, "")


def releases_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["release_revisions"])
