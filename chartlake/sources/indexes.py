"""Repository index documents: reachability scan and typed parsing.

An index is one YAML document per repository that lists every chart version.
Parsing is the only step that needs Python: a UDF over Arrow batches turns each
document into a JSON array of normalised entries, and ``from_json`` plus
``explode`` do the rest on the JVM. Bad documents become error rows.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from chartlake.functions.partitioning import spread
from chartlake.functions.urls import trimmed
from chartlake.functions.yamltext import PARSE_ERRORS, as_bool, as_text, load_text_yaml

INVALID_INDEX = "invalid index"

ENTRY_JSON_SCHEMA = (
    "array<struct<name:string,pos:int,version:string,app_version:string,created:string,digest:string,"
    "description:string,home:string,icon:string,keywords:array<string>,sources:array<string>,"
    "urls:array<string>,maintainers:array<struct<name:string,email:string,url:string>>,"
    "deprecated:boolean>>"
)

_TEXT_FIELDS = {
    "version": "version",
    "app_version": "appVersion",
    "created": "created",
    "digest": "digest",
    "description": "description",
    "home": "home",
    "icon": "icon",
}


def _text_list(value) -> list[str]:
    if not isinstance(value, list):
        return []
    return [t for t in (as_text(v) for v in value) if t is not None]


def _entry(name: str, raw: dict) -> dict:
    out = {k: as_text(raw.get(src)) for k, src in _TEXT_FIELDS.items()}
    out["name"] = name
    out["keywords"] = _text_list(raw.get("keywords"))
    out["sources"] = _text_list(raw.get("sources"))
    out["urls"] = _text_list(raw.get("urls"))
    maint = raw.get("maintainers")
    out["maintainers"] = [
        {"name": as_text(m.get("name")), "email": as_text(m.get("email")), "url": as_text(m.get("url"))}
        for m in (maint if isinstance(maint, list) else [])
        if isinstance(m, dict)
    ]
    out["deprecated"] = as_bool(raw.get("deprecated"))
    return out


def parse_index_document(content: bytes | None) -> str | None:
    """JSON array of entries of one index, or None when the document is invalid."""
    if content is None:
        return None
    try:
        doc = load_text_yaml(bytes(content).decode("utf-8"))
    except PARSE_ERRORS:
        return None
    if not isinstance(doc, dict):
        return None
    entries = doc.get("entries")
    if not isinstance(entries, dict):
        return None
    out = []
    for name, versions in entries.items():
        if not isinstance(versions, list) or not all(isinstance(v, dict) for v in versions):
            return None
        for pos, v in enumerate(versions):
            e = _entry(str(name), v)
            e["pos"] = pos
            out.append(e)
    return json.dumps(out, ensure_ascii=False)


def __parse_index_udf_impl(contents: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """One document at a time: parsed ones are as large as what they were read from, and
    many of them come together."""
    for some in contents:
        for content in some:
            yield pa.array([parse_index_document(content.as_py())], pa.string())


# Marked non-deterministic so the optimizer never copies the call into a
# pushed-down filter, which would run the Python code twice.
_parse_index_udf = F.arrow_udf(__parse_index_udf_impl, StringType()).asNondeterministic()


def current_fetches(index_fetches: DataFrame) -> DataFrame:
    """Each repository's latest fetch by ``fetched_at``, then ``fetch_id``."""
    latest = index_fetches.groupBy("repo_namespace", "repo_name").agg(
        F.max_by("fetch_id", F.struct("fetched_at", "fetch_id")).alias("fetch_id")
    )
    return index_fetches.join(latest.select("fetch_id"), "fetch_id", "left_semi")


def parse_index_entries(fetches: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """One typed row per chart version of every fetched index.

    Input: rows with ``fetch_id, repo_namespace, repo_name, content``. A
    document that is not a mapping with an ``entries`` mapping of lists gives
    one row with ``pos`` null and ``error = 'invalid index'``. Columns named in
    ``carry`` (say, the fetch ``url``) are passed through to every row.
    """
    carry = list(carry or [])
    parsed = (
        spread(fetches.where(F.col("content").isNotNull()))
        .select(
            "fetch_id",
            "repo_namespace",
            "repo_name",
            *carry,
            F.from_json(_parse_index_udf("content"), ENTRY_JSON_SCHEMA).alias("entries"),
        )
    )
    # An invalid document becomes a one-element array holding a null entry, so
    # a single explode yields its error row, while an index without entries
    # yields nothing. (A filter on the UDF output would make the optimizer run
    # the parser twice.)
    entry_type = ENTRY_JSON_SCHEMA[len("array<"):-1]
    rows = parsed.select(
        "fetch_id",
        "repo_namespace",
        "repo_name",
        *carry,
        F.explode(
            F.when(F.col("entries").isNull(), F.array(F.lit(None).cast(entry_type))).otherwise(F.col("entries"))
        ).alias("e"),
        F.when(F.col("entries").isNull(), F.lit(INVALID_INDEX)).alias("error"),
    )
    return rows.select(
        "fetch_id",
        "repo_namespace",
        "repo_name",
        F.col("e.name").alias("name"),
        F.col("e.pos").alias("pos"),
        F.col("e.version").alias("version"),
        F.col("e.app_version").alias("app_version"),
        F.try_to_timestamp(F.col("e.created")).alias("created"),
        F.col("e.digest").alias("digest"),
        F.col("e.description").alias("description"),
        F.col("e.home").alias("home"),
        F.col("e.icon").alias("icon"),
        F.coalesce(F.col("e.keywords"), F.array().cast("array<string>")).alias("keywords"),
        F.coalesce(F.col("e.sources"), F.array().cast("array<string>")).alias("sources"),
        F.coalesce(F.col("e.urls"), F.array().cast("array<string>")).alias("urls"),
        F.col("e.maintainers").alias("maintainers"),
        F.coalesce(F.col("e.deprecated"), F.lit(False)).alias("deprecated"),
        "error",
        *carry,
    )


def current_entries(index_fetches: DataFrame) -> DataFrame:
    """Entries of every repository's current fetch, bad documents left out."""
    return parse_index_entries(current_fetches(index_fetches)).where(F.col("error").isNull())


VALID_URL = r"(?i)^https?://[^/?#\s]+"


def index_url(url: Column) -> Column:
    u = trimmed(url)
    return F.when(
        u.rlike(VALID_URL),
        F.when(u.endswith(".yaml"), u).otherwise(F.concat(F.regexp_replace(u, "/+$", ""), F.lit("/index.yaml"))),
    )


def scan_repo_indexes(repo_specs: DataFrame, index_fetches: DataFrame) -> DataFrame:
    """Per declared repository: trimmed URL, validity, index URL and latest fetch result."""
    cur = current_fetches(index_fetches).select(
        "repo_namespace",
        "repo_name",
        "fetched_at",
        "http_status",
        F.sha2("content", 256).alias("checksum"),
    )
    specs = repo_specs.select("repo_namespace", "repo_name", trimmed(F.col("url")).alias("url"))
    valid = F.coalesce(F.col("url").rlike(VALID_URL), F.lit(False))
    return specs.join(cur, ["repo_namespace", "repo_name"], "left").select(
        "repo_namespace",
        "repo_name",
        "url",
        valid.alias("valid"),
        index_url(F.col("url")).alias("index_url"),
        "fetched_at",
        "http_status",
        "checksum",
        (valid & F.coalesce(F.col("http_status") == 200, F.lit(False)) & F.col("checksum").isNotNull()).alias(
            "reachable"
        ),
    )
