"""The catalog as static API documents that can be found by their path.

Documents are dealt into folders by a hash of their path and sorted by path in each.
Finding one lists a single folder, and the ranges in its file's footer lead to the few
rows around it, however large the catalog is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.sources.documents import JSON_OPTIONS
from chartlake.streaming.feeds import path_exists

SCHEMA = (
    "path string, id string, type string, relationship string, related_path string, app_version string, digest string, "
    "readme_path string, document string"
)


def _document(relationship: str, attributes: Column, related: Column) -> Column:
    links = F.struct(F.col("path").alias("self"))
    relation = F.struct(related.alias("data"), F.struct(F.col("related_path").alias("self")).alias("links"))
    return F.to_json(F.struct("id", "type", attributes.alias("attributes"), links.alias("links"), F.struct(relation.alias(relationship)).alias("relationships")), JSON_OPTIONS)


def catalog_documents(charts: DataFrame) -> DataFrame:
    """One document for each chart, linked to its newest version, and one for each
    version, linked to its chart. Of a repeated version text the first element counts."""
    chart = F.struct("name", "repo_namespace", "repo_name", "repo_url", "description", "home", "icon", "keywords", "sources", "maintainers")
    readme = lambda version: F.concat(F.lit("/v1/assets/"), "chart_id", F.lit("/versions/"), version, F.lit("/README.md"))
    known = charts.select("chart_id", "versions", chart.alias("chart"), F.concat(F.lit("/v1/charts/"), "chart_id").alias("chart_path"))
    version_path = F.concat("chart_path", F.lit("/versions/"), "v.version")

    of_charts = known.withColumn("v", F.get("versions", F.lit(0))).select(
        F.col("chart_path").alias("path"), F.col("chart_id").alias("id"), F.lit("chart").alias("type"), F.lit("latestChartVersion").alias("relationship"),
        version_path.alias("related_path"), "v.app_version", "v.digest", readme(F.col("v.version")).alias("readme_path"), "chart", "v",
    ).withColumn("document", _document("latestChartVersion", F.col("chart"), F.col("v")))
    first = F.expr("array_position(transform(versions, x -> x.version), v.version) = pos + 1")
    of_versions = known.select("*", F.posexplode("versions").alias("pos", "v")).where(first).select(
        version_path.alias("path"), F.concat("chart_id", F.lit("-"), "v.version").alias("id"), F.lit("chartVersion").alias("type"),
        F.lit("chart").alias("relationship"), F.col("chart_path").alias("related_path"), "v.app_version", "v.digest",
        readme(F.col("v.version")).alias("readme_path"), "chart", "v",
    ).withColumn("document", _document("chart", F.col("v"), F.col("chart")))
    return of_charts.unionByName(of_versions).drop("chart", "v")


def _folder(path: Column, folders: int) -> Column:
    return F.pmod(F.xxhash64(path), F.lit(folders)).cast("int")


def write_documents(docs: DataFrame, root: str, rows_per_folder: int = 100_000) -> DataFrame:
    """Writes documents into the new folder ``root`` and returns them read back."""
    spark, folders = docs.sparkSession, docs.count() // rows_per_folder + 1
    dealt = docs.withColumn("folder", _folder(F.col("path"), folders))
    dealt.repartition(folders, "folder").sortWithinPartitions("folder", "path").write.partitionBy("folder").parquet(f"{root}/documents")
    # Written last: without it, there is nothing to read yet.
    spark.createDataFrame([(folders,)], "folders int").coalesce(1).write.json(f"{root}/layout")
    return read_documents(spark, root)


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(f"{SCHEMA}, folder int").parquet(f"{root}/documents").drop("folder")


def find_document(spark: SparkSession, root: str, path: str) -> DataFrame:
    """The document of a path, or no row."""
    folders = spark.read.schema("folders int").json(f"{root}/layout").first().folders
    own = f"{root}/documents/folder={spark.range(1).select(_folder(F.lit(path), folders)).first()[0]}"
    if not path_exists(spark, own):
        return spark.createDataFrame([], SCHEMA)
    return spark.read.schema(SCHEMA).parquet(own).where(F.col("path") == path)
