"""Kubernetes list responses: one row per listed object.

A list response is ``{"kind": "<Kind>List", "items": [...]}`` as returned by
the API server, page by page. Each page is exploded on the executors; an
optional namespace keeps only items whose ``metadata.namespace`` equals it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LIST_SCHEMA = (
    "struct<kind:string,apiVersion:string,items:array<struct<apiVersion:string,kind:string,"
    "metadata:struct<name:string,namespace:string,resourceVersion:string>>>>"
)


def explode_resource_lists(lists: DataFrame, namespace: str | None = None, keys: list[str] | None = None) -> DataFrame:
    """``lists`` holds a ``body`` JSON column plus identifying ``keys``."""
    keys = keys if keys is not None else ["cluster", "api_version", "kind"]
    parsed = lists.select(*keys, F.from_json("body", LIST_SCHEMA).alias("l"))
    items = parsed.select(*keys, F.explode(F.coalesce(F.col("l.items"), F.array())).alias("i"))
    if namespace is not None:
        items = items.where(F.col("i.metadata.namespace") == namespace)
    return items.select(
        *keys,
        F.col("i.metadata.namespace").alias("namespace"),
        F.col("i.metadata.name").alias("name"),
        F.col("i.metadata.resourceVersion").alias("resource_version"),
    )
