"""Explicit schemas of the platform's input tables and a loader for them.

Every job reads its inputs through :func:`load` so that the schema is fixed up
front (no inference, no surprise types) and Parquet can prune columns and push
filters down to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _s(*fields: tuple) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, L, I, B, T, BIN = StringType(), LongType(), IntegerType(), BooleanType(), TimestampType(), BinaryType()

MAINTAINER = _s(("name", S), ("email", S), ("url", S))
VERSION = _s(
    ("version", S),
    ("app_version", S),
    ("created", T),
    ("digest", S),
    ("urls", ArrayType(S)),
)

SCHEMAS: dict[str, StructType] = {
    "repo_specs": _s(
        ("repo_namespace", S), ("repo_name", S), ("repo_type", S), ("url", S),
        ("auth_secret", S), ("resync_requests", L), ("created_at", T),
    ),
    "index_fetches": _s(
        ("fetch_id", L), ("repo_namespace", S), ("repo_name", S), ("url", S),
        ("fetched_at", T), ("http_status", I), ("content", BIN), ("error", S),
    ),
    "asset_fetches": _s(
        ("fetch_id", L), ("repo_namespace", S), ("repo_name", S), ("url", S), ("asset", S),
        ("fetched_at", T), ("http_status", I), ("content_type", S), ("content", BIN),
    ),
    "catalog_charts": _s(
        ("repo_namespace", S), ("repo_name", S), ("chart_id", S), ("name", S), ("repo_url", S),
        ("description", S), ("home", S), ("icon", S), ("keywords", ArrayType(S)),
        ("sources", ArrayType(S)), ("maintainers", ArrayType(MAINTAINER)),
        ("versions", ArrayType(VERSION)), ("synced_at", T),
    ),
    "catalog_repos": _s(
        ("repo_namespace", S), ("repo_name", S), ("checksum", S), ("last_update", T),
    ),
    "release_revisions": _s(
        ("cluster", S), ("namespace", S), ("release_name", S), ("revision", I), ("status", S),
        ("chart_name", S), ("chart_version", S), ("app_version", S), ("updated_at", T),
        ("deleted_at", T), ("values", S), ("manifest", S), ("notes", S),
    ),
    "watch_events": _s(
        ("seq", L), ("received_at", T), ("event_type", S), ("cluster", S), ("api_version", S),
        ("kind", S), ("namespace", S), ("name", S), ("resource_version", S), ("object", S),
    ),
    "api_resources": _s(
        ("cluster", S), ("api_version", S), ("kind", S), ("resource", S), ("namespaced", B),
    ),
    "rbac_grants": _s(
        ("cluster", S), ("principal", S), ("verb", S), ("api_group", S), ("resource", S),
        ("namespace", S),
    ),
    "change_requests": _s(
        ("request_id", L), ("requested_at", T), ("cluster", S), ("principal", S), ("action", S),
        ("namespace", S), ("release_name", S), ("revision", I), ("repo_namespace", S),
        ("repo_name", S), ("chart_name", S), ("chart_version", S), ("values", S), ("manifest", S),
    ),
    "op_log": _s(
        ("log_id", L), ("logged_at", T), ("cluster", S), ("namespace", S), ("release_name", S),
        ("source", S), ("status", S), ("message", S),
    ),
    "value_edits": _s(
        ("edit_id", L), ("cluster", S), ("namespace", S), ("release_name", S), ("revision", I),
        ("seq", I), ("op", S), ("path", ArrayType(S)), ("value_json", S),
    ),
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one input table from ``base`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


class Tables:
    """Lazy accessor: ``Tables(spark, base).release_revisions`` reads that table."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return load(self.spark, self.base, name)
