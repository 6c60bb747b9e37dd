"""Snapshot storage of the catalog tables (charts, repos, files) on Parquet.

Parquet has no transactions, so every write goes to a new snapshot folder and
is published by a marker written last. A reader picks the newest published
snapshot and sees either the whole old or the whole new state. Writers are
assumed to be one at a time.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from chartlake.sources.tables import SCHEMAS

FILES_SCHEMA = StructType(
    [
        StructField("repo_namespace", StringType()),
        StructField("repo_name", StringType()),
        StructField("name", StringType()),
        StructField("version", StringType()),
        StructField("files_id", StringType()),
        StructField("digest", StringType()),
        StructField("readme", StringType()),
        StructField("values", StringType()),
        StructField("schema", StringType()),
    ]
)

TABLE_SCHEMAS = {"charts": SCHEMAS["catalog_charts"], "repos": SCHEMAS["catalog_repos"], "files": FILES_SCHEMA}
#: Tables that only the sync jobs write.
SYNC_SCHEMAS = {
    "icons": "repo_namespace string, repo_name string, name string, chart_id string, icon_content_type string, raw_icon binary",
    "failures": "repo_namespace string, repo_name string, chart_id string, asset string, pos int, version string, url string, http_status int, reason string",
    "actions": "repo_namespace string, repo_name string, action string, seq long",
}

_MARKERS = "_published"
_MARKER_SCHEMA = "snapshot string, folder string, number long"


def write_snapshot(
    spark: SparkSession, root: str, tables: dict[str, DataFrame], name: str | None = None
) -> tuple[str, DataFrame]:
    """Writes ``tables`` into a new snapshot under ``root`` and publishes it.

    Returns the snapshot name and a DataFrame of ``(table_name, rows_written)``
    read back from the written files.
    """
    name = name or f"snapshot-{time.time_ns():020d}"
    # Each attempt writes to its own folder; only the marker names the one published.
    folder = f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:8]}"
    for table, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{folder}/{table}")
    counts = [(t, spark.read.parquet(f"{folder}/{t}").count()) for t in tables]
    published = _markers(spark, root)
    last = published.agg(F.max("number")).first()[0] if published is not None else None
    spark.createDataFrame([(name, folder, (last or 0) + 1)], _MARKER_SCHEMA).coalesce(1).write.mode(
        "errorifexists"
    ).json(f"{root.rstrip('/')}/{_MARKERS}/{name}")
    schema = StructType([StructField("table_name", StringType()), StructField("rows_written", LongType())])
    return name, spark.createDataFrame(counts, schema)


def _markers(spark: SparkSession, root: str) -> DataFrame | None:
    from chartlake.streaming.feeds import path_exists

    path = f"{root.rstrip('/')}/{_MARKERS}"
    if not path_exists(spark, path):
        return None
    return spark.read.schema(_MARKER_SCHEMA).json(f"{path}/*")


def is_published(spark: SparkSession, root: str, name: str) -> bool:
    markers = _markers(spark, root)
    return markers is not None and markers.where(F.col("snapshot") == name).limit(1).count() > 0


def newest_published(spark: SparkSession, root: str) -> tuple[str, str] | None:
    """Name and folder of the newest published snapshot, or None."""
    markers = _markers(spark, root)
    newest = markers and markers.agg(F.max_by(F.struct("snapshot", "folder"), F.struct("number", "snapshot"))).first()[0]
    return tuple(newest) if newest else None


def latest_snapshot(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest published snapshot, or None."""
    newest = newest_published(spark, root)
    return newest and newest[1]


def read_table(spark: SparkSession, root: str, table: str, snapshot: str | None = None) -> DataFrame:
    """One table of a snapshot folder (the newest published by default)."""
    folder, schema = snapshot or latest_snapshot(spark, root), (TABLE_SCHEMAS | SYNC_SCHEMAS)[table]
    if folder is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{folder}/{table}")


def write_catalog(
    spark: SparkSession,
    root: str,
    charts: DataFrame,
    repos: DataFrame,
    files: DataFrame | None = None,
    mode: str = "append-snapshot",
) -> DataFrame:
    """Persists the catalog. ``reset`` publishes three empty tables so that the
    next sync treats every repository as new."""
    if mode not in ("append-snapshot", "reset"):
        raise ValueError(f"unknown mode {mode!r}")
    if mode == "reset":
        tables = {t: spark.createDataFrame([], s) for t, s in TABLE_SCHEMAS.items()}
    else:
        if files is None:
            files = spark.createDataFrame([], FILES_SCHEMA)
        tables = {
            "charts": charts.select(*TABLE_SCHEMAS["charts"].fieldNames()).distinct(),
            "repos": repos.select(*TABLE_SCHEMAS["repos"].fieldNames()).distinct(),
            "files": files.select(*FILES_SCHEMA.fieldNames()).distinct(),
        }
    return write_snapshot(spark, root, tables)[1]
