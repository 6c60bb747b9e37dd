"""Catalog documents: API export and reading stored JSON documents back.

``export_documents`` produces the catalog API's ``{id, type, attributes,
links}`` documents. ``read_catalog_documents`` types chart documents stored
as JSON in either storage dialect: dialect A keys the id ``ID`` and versions
``chartVersions`` with ``app_version``; dialect B uses ``_id``,
``chartversions`` and ``appversion``. Both read to the same catalog rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.sources.tables import SCHEMAS

TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
JSON_OPTIONS = {"timestampFormat": TS_FORMAT}

DIALECTS = {
    "A": {"id": "ID", "versions": "chartVersions", "app_version": "app_version"},
    "B": {"id": "_id", "versions": "chartversions", "app_version": "appversion"},
}

_VERSION_FIELDS = "version:string,{av}:string,created:timestamp,digest:string,urls:array<string>"
_COMMON = (
    "repo:struct<namespace:string,name:string,url:string>,name:string,description:string,home:string,"
    "icon:string,keywords:array<string>,sources:array<string>,"
    "maintainers:array<struct<name:string,email:string,url:string>>,raw_icon:string,"
    "icon_content_type:string,synced_at:timestamp"
)
# JSON field names are case-sensitive but column names are not, so each
# dialect is read with its own schema.
DOCUMENT_SCHEMAS = {
    d: f"struct<{k['id']}:string,{_COMMON},{k['versions']}:array<struct<{_VERSION_FIELDS.format(av=k['app_version'])}>>>"
    for d, k in DIALECTS.items()
}


def export_documents(charts: DataFrame, kind: str = "chart") -> DataFrame:
    """API documents for charts or chart versions; icon bytes and the nested
    version list are left out of chart attributes."""
    if kind == "chart":
        attrs = F.struct(
            "repo_namespace", "repo_name", "repo_url", "name", "description", "home", "icon", "keywords", "sources",
            "maintainers",
        )
        return charts.select(
            F.col("chart_id").alias("id"),
            F.lit("chart").alias("type"),
            F.concat(F.lit("/v1/charts/"), F.col("chart_id")).alias("self_link"),
            F.to_json(attrs, JSON_OPTIONS).alias("attributes"),
        )
    if kind == "chartVersion":
        v = charts.select("chart_id", F.explode("versions").alias("v"))
        return v.select(
            F.concat(F.col("chart_id"), F.lit("-"), F.col("v.version")).alias("id"),
            F.lit("chartVersion").alias("type"),
            F.concat(F.lit("/v1/charts/"), F.col("chart_id"), F.lit("/versions/"), F.col("v.version")).alias("self_link"),
            F.to_json(F.col("v"), JSON_OPTIONS).alias("attributes"),
        )
    raise ValueError(f"unknown document kind {kind!r}")


def read_catalog_documents(docs: DataFrame, text: str = "document") -> DataFrame:
    """Typed catalog rows from stored chart documents of either dialect."""
    a, b = DIALECTS["A"], DIALECTS["B"]
    da = F.from_json(F.col(text), DOCUMENT_SCHEMAS["A"], JSON_OPTIONS)
    db = F.from_json(F.col(text), DOCUMENT_SCHEMAS["B"], JSON_OPTIONS)
    parsed = docs.select(da.alias("a"), db.alias("b"))
    is_a = F.col("a")[a["id"]].isNotNull()

    def pick(field: str) -> Column:
        return F.when(is_a, F.col("a")[field]).otherwise(F.col("b")[field])

    def versions(doc: str, k: dict) -> Column:
        return F.transform(
            F.col(doc)[k["versions"]],
            lambda x: F.struct(
                x["version"].alias("version"), x[k["app_version"]].alias("app_version"), x["created"].alias("created"),
                x["digest"].alias("digest"), x["urls"].alias("urls"),
            ),
        )

    out = parsed.select(
        pick("repo")["namespace"].alias("repo_namespace"),
        pick("repo")["name"].alias("repo_name"),
        F.when(is_a, F.col("a")[a["id"]]).otherwise(F.col("b")[b["id"]]).alias("chart_id"),
        pick("name").alias("name"),
        pick("repo")["url"].alias("repo_url"),
        pick("description").alias("description"),
        pick("home").alias("home"),
        pick("icon").alias("icon"),
        pick("keywords").alias("keywords"),
        pick("sources").alias("sources"),
        pick("maintainers").alias("maintainers"),
        F.when(is_a, versions("a", a)).otherwise(versions("b", b)).alias("versions"),
        pick("synced_at").alias("synced_at"),
        F.try_to_binary(pick("raw_icon"), F.lit("base64")).alias("raw_icon"),
        pick("icon_content_type").alias("icon_content_type"),
    )
    cols = SCHEMAS["catalog_charts"].fieldNames()
    return out.select(*cols, "raw_icon", "icon_content_type")


def to_storage_documents(charts: DataFrame, dialect: str) -> DataFrame:
    """One JSON document per chart in a storage dialect (``A`` or ``B``)."""
    k = DIALECTS[dialect]
    versions = F.transform(
        "versions",
        lambda x: F.struct(
            x["version"].alias("version"), x["app_version"].alias(k["app_version"]), x["created"].alias("created"),
            x["digest"].alias("digest"), x["urls"].alias("urls"),
        ),
    )
    raw = F.col("raw_icon") if "raw_icon" in charts.columns else F.lit(None).cast("binary")
    doc = F.struct(
        F.col("chart_id").alias(k["id"]),
        F.struct(F.col("repo_namespace").alias("namespace"), F.col("repo_name").alias("name"), F.col("repo_url").alias("url")).alias("repo"),
        "name", "description", "home", "icon", "keywords", "sources", "maintainers",
        F.regexp_replace(F.base64(raw), r"\s", "").alias("raw_icon"),
        "synced_at",
        versions.alias(k["versions"]),
    )
    return charts.select(F.to_json(doc, JSON_OPTIONS).alias("document"))
