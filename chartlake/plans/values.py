"""Values jobs over a folder of platform tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.functions.late_columns import rows_near
from chartlake.functions.partitioning import spread
from chartlake.operators import releases as R
from chartlake.operators import sync as S
from chartlake.operators import values as V
from chartlake.plans.catalog import catalog_charts
from chartlake.plans.releases import listed_releases, release_history
from chartlake.sources import archives
from chartlake.sources.tables import Tables
from chartlake.session import materialize

RELEASE = ["cluster", "namespace", "release_name"]


# Reference SQL (DuckDB) for top-level key usage, over the tables as views.
VALUES_KEY_USAGE_SQL = """
WITH heads AS (
  SELECT values FROM release_revisions
  QUALIFY row_number() OVER (PARTITION BY cluster, namespace, release_name ORDER BY revision DESC) = 1
),
docs AS (SELECT CAST(values AS JSON) AS doc FROM heads WHERE json_valid(values) AND json_type(CAST(values AS JSON)) = 'OBJECT'),
keys AS (SELECT doc, unnest(json_keys(doc)) AS key FROM docs),
typed AS (
  SELECT key, json_extract(doc, '$."' || replace(key, '"', '\\"') || '"') AS v FROM keys
)
SELECT key, count(*) AS releases,
       count(*) FILTER (WHERE json_type(v) <> 'NULL' AND NOT (json_type(v) IN ('OBJECT', 'ARRAY') AND CAST(v AS VARCHAR) IN ('{}', '[]'))) AS non_empty
FROM typed GROUP BY key
"""


GET_VALUES_SQL = """
WITH docs AS (
  SELECT DISTINCT cluster || '/' || namespace || '/' || release_name || '#' || CAST(revision AS VARCHAR) AS doc_id, "values"
  FROM release_revisions
),
v AS (SELECT doc_id, CASE WHEN json_valid("values") THEN json_extract("values", '$."service"."type"') END AS j FROM docs)
SELECT doc_id, CASE WHEN j IS NULL OR json_type(j) = 'NULL' THEN '"ClusterIP"' ELSE CAST(j AS VARCHAR) END AS value_json FROM v
"""


def value_documents(t: Tables) -> DataFrame:
    """Values of every distinct revision as ``(doc_id, text)``."""
    r = t.release_revisions.dropDuplicates(RELEASE + ["revision"])
    return spread(r.select(V.doc_id().alias("doc_id"), F.col("values").alias("text")), after_shuffle=True)


def flatten_values(spark: SparkSession, base: str) -> DataFrame:
    return V.flatten_values(value_documents(Tables(spark, base)))


def nest_values(spark: SparkSession, base: str) -> DataFrame:
    return V.nest_values(V.flatten_values(value_documents(Tables(spark, base))))


def get_values(
    spark: SparkSession, base: str, path: tuple[str, ...] = ("service", "type"), default: str = '"ClusterIP"'
) -> DataFrame:
    return V.get_values(value_documents(Tables(spark, base)), list(path), default)


def _edits(t: Tables) -> DataFrame:
    return t.value_edits.select(V.doc_id().alias("doc_id"), "seq", "edit_id", "op", "path", "value_json")


def apply_edits(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return V.edited_documents(value_documents(t), _edits(t)).select("doc_id", "document")


def diff_values(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return V.diff_values(V.edited_documents(value_documents(t), _edits(t)), ["doc_id"])


def release_values_drift(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return V.revision_drift(t.release_revisions, RELEASE)


def prune_empty_parameters(spark: SparkSession, base: str) -> DataFrame:
    return V.prune_empty_parameters(V.flatten_values(value_documents(Tables(spark, base))))


def values_key_usage(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    head = R.latest_revisions(release_history(t).select(*RELEASE, "revision", "values"))
    docs = head.select(V.doc_id().alias("doc_id"), F.col("values").alias("text"))
    return V.values_key_usage(V.flatten_values(spread(docs, after_shuffle=True)))


def chart_files(t: Tables) -> DataFrame:
    """Package files of every catalog chart version: repo, chart, version, texts.

    Checkpointed, because jobs join it more than once and extraction is the
    expensive step."""
    return materialize(S.merge_files(None, archives.extract_package_files(t.asset_fetches), catalog_charts(t)), "chart-files")


def rebase_values(spark: SparkSession, base: str) -> DataFrame:
    """For each release with a newer chart: its values rebased on the new defaults."""
    t = Tables(spark, base)
    hist = release_history(t)
    report = R.update_report(None, catalog_charts(t), listed=listed_releases(t)).where(~F.col("up_to_date") & F.col("error").isNull())
    files = chart_files(t).select("repo_name", "name", "version", "values")
    old = files.select(
        "repo_name", F.col("name").alias("chart_name"), F.col("version").alias("chart_version"), F.col("values").alias("old_defaults")
    )
    new = files.select(
        "repo_name", F.col("name").alias("chart_name"), F.col("version").alias("latest_version"), F.col("values").alias("new_defaults")
    )
    deployed = R.latest_revisions(hist.select(*RELEASE, "revision", "values")).select(*RELEASE, F.col("values").alias("deployed"))
    rows = (
        report.join(old.dropDuplicates(["repo_name", "chart_name", "chart_version"]), ["repo_name", "chart_name", "chart_version"])
        .join(new.dropDuplicates(["repo_name", "chart_name", "latest_version"]), ["repo_name", "chart_name", "latest_version"])
        .join(deployed, RELEASE)
    )
    return V.rebase_values(rows, RELEASE)


def schema_files(t: Tables) -> DataFrame:
    """Each successfully read archive with its schema and default values texts."""
    return archives.extract_package_files(t.asset_fetches).where(F.col("error").isNull())


def form_parameters(spark: SparkSession, base: str) -> DataFrame:
    """Deployment form of every archive's schema, filled with the archive's own values
    and with those of every release of that chart version."""
    t = Tables(spark, base)
    chart = ["chart_name", "chart_version"]
    files = schema_files(t).where(F.coalesce("schema", F.lit("")) != "").select("fetch_id", *chart, "schema", "values")
    files = materialize(files, "schema-files")
    nobody = [F.lit(None).cast("string").alias(c) for c in RELEASE]
    own = files.select("fetch_id", *nobody, F.col("values").alias("text"), F.lit(True).alias("is_yaml"))
    heads = t.release_revisions.groupBy(*RELEASE).agg(F.max(F.struct("revision", *chart)).alias("r")).select(*RELEASE, "r.*")
    wanted = heads.join(files.select(*chart), chart, "left_semi")
    # Only values of revisions that have a schema are moved.
    texts = rows_near(t.release_revisions.select(*RELEASE, "revision", "values"), wanted, RELEASE + ["revision"]).dropDuplicates(RELEASE + ["revision"])
    installed = wanted.join(texts, RELEASE + ["revision"]).select(*chart, *RELEASE, F.col("values").alias("text"), F.lit(False).alias("is_yaml"))
    forms = V.form_parameters(files, own, RELEASE).unionByName(V.form_parameters(files, installed, RELEASE, chart))
    return forms.drop("slider_value")


def validate_values(spark: SparkSession, base: str) -> DataFrame:
    """Latest values of every release checked against its chart version's schema."""
    t = Tables(spark, base)
    files = chart_files(t).where(F.col("schema") != "").select(
        F.col("name").alias("chart_name"), F.col("version").alias("chart_version"), "repo_namespace", "repo_name", "schema"
    )
    one_schema = files.groupBy("chart_name", "chart_version").agg(
        F.min_by("schema", F.struct("repo_namespace", "repo_name")).alias("schema")
    )
    head = R.latest_revisions(release_history(t).select(*RELEASE, "revision", "chart_name", "chart_version", "values"))
    pairs = head.join(one_schema, ["chart_name", "chart_version"]).select(
        V.doc_id().alias("doc_id"), "schema", "values"
    )
    return V.validate_values(pairs, ["doc_id"])


def default_overrides(spark: SparkSession, base: str) -> DataFrame:
    """Which default values of each chart installed releases override, and what most set instead."""
    t = Tables(spark, base)
    heads = listed_releases(t).select(*RELEASE, "revision", "chart_name", "chart_version")
    texts = rows_near(t.release_revisions.select(*RELEASE, "revision", "values"), heads, RELEASE + ["revision"]).dropDuplicates(RELEASE + ["revision"])
    packages = schema_files(t).groupBy("chart_name", "chart_version").agg(F.max_by("values", F.struct("fetched_at", "fetch_id")).alias("values"))
    return V.default_overrides(heads.join(texts, RELEASE + ["revision"]), packages)
