"""Which repositories publish what is installed.

Publishers are counted once for each chart version and weighted by its installs, so
releases never meet repositories one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.operators.catalog import CHART, REPO, rank_versions

PACKAGE = ["chart_name", "chart_version", "app_version"]


def offered_packages(charts: DataFrame) -> DataFrame:
    """Each repository's packages, once however often a chart lists a version."""
    version = F.explode(F.array_distinct(F.transform("versions", lambda v: F.struct(v["version"], v["app_version"]))))
    return charts.select(*REPO, F.col("name").alias("chart_name"), version.alias("v")).select(
        *REPO, "chart_name", F.col("v.version").alias("chart_version"), F.col("v.app_version").alias("app_version")
    ).distinct()


def removal_impact(releases: DataFrame, charts: DataFrame, repos: DataFrame) -> DataFrame:
    """For each repository, the ``releases`` it publishes and those that no other one does (``sole_source``)."""
    installs = releases.groupBy(*PACKAGE).agg(F.count("*").alias("installs"))
    offered = offered_packages(charts).join(installs, PACKAGE)
    publishers = offered.groupBy(*PACKAGE).agg(F.count("*").alias("publishers"))
    counted = offered.join(publishers, PACKAGE).groupBy(*REPO).agg(
        F.sum("installs").alias("releases"), F.sum(F.when(F.col("publishers") == 1, F.col("installs")).otherwise(0)).alias("sole_source")
    )
    every = charts.select(*REPO).union(repos.select(*REPO)).distinct()
    return every.join(counted, REPO, "left").fillna(0, ["releases", "sole_source"])


def deprecated_installs(releases: DataFrame, entries: DataFrame) -> DataFrame:
    """For each release, how many repositories publish its version and in how many of
    them the newest entry of the chart is deprecated.

    ``entries`` are those of every repository's current index, deprecated ones included."""
    ranked = rank_versions(entries)
    given_up = ranked.where("rank = 1").select(*CHART, F.coalesce("deprecated", F.lit(False)).alias("given_up"))
    packages = ranked.select(*CHART, F.col("version").alias("chart_version"), "app_version").distinct()
    counts = packages.join(given_up, CHART).withColumnRenamed("name", "chart_name").groupBy(*PACKAGE).agg(
        F.count("*").alias("publishers"), F.count_if("given_up").alias("deprecated_in")
    )
    found = releases.join(counts, PACKAGE, "left").fillna(0, ["publishers", "deprecated_in"])
    return found.withColumn("deprecated", F.expr("publishers > 0 and publishers = deprecated_in"))
