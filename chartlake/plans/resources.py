"""Resource, live-state and health jobs over a folder of platform tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartlake.operators import availability as V
from chartlake.operators import releases as R
from chartlake.operators import resources as K
from chartlake.sources.manifests import manifest_objects as parse_manifests
from chartlake.functions.late_columns import rows_near
from chartlake.session import materialize, write_table
from chartlake.sources.tables import Tables

RELEASE = ["cluster", "namespace", "release_name"]


# Reference SQL (DuckDB) for live state, over the tables as views.
LIVE_RESOURCES_SQL = """
SELECT cluster, api_version, kind, coalesce(namespace, '') AS namespace, name,
       arg_max(seq, seq) AS seq, arg_max(resource_version, seq) AS resource_version, arg_max(object, seq) AS object
FROM watch_events
GROUP BY cluster, api_version, kind, coalesce(namespace, ''), name
HAVING arg_max(event_type, seq) <> 'DELETED'
"""

WORKLOAD_SUMMARY_SQL = f"""
WITH live AS ({LIVE_RESOURCES_SQL})
SELECT cluster, kind, namespace, name,
  coalesce(CAST(CASE WHEN kind = 'DaemonSet' THEN object->>'$.status.currentNumberScheduled'
                     ELSE object->>'$.status.replicas' END AS BIGINT), 0) AS desired,
  coalesce(CAST(CASE WHEN kind = 'DaemonSet' THEN object->>'$.status.currentNumberScheduled'
                     ELSE object->>'$.status.updatedReplicas' END AS BIGINT), 0) AS up_to_date,
  coalesce(CAST(CASE WHEN kind = 'Deployment' THEN object->>'$.status.availableReplicas'
                     WHEN kind = 'StatefulSet' THEN object->>'$.status.readyReplicas'
                     ELSE object->>'$.status.numberReady' END AS BIGINT), 0) AS available
FROM live WHERE kind IN ('Deployment', 'StatefulSet', 'DaemonSet')
"""

WORKLOAD_AVAILABILITY_SQL = """
WITH e AS (
  SELECT DISTINCT ON (seq) cluster, api_version, kind, coalesce(namespace, '') AS namespace, name, seq, received_at, event_type,
    object->>'$.status.replicas' AS replicas, object->>'$.status.availableReplicas' AS available, object->>'$.status.readyReplicas' AS ready_replicas,
    object->>'$.status.currentNumberScheduled' AS scheduled, object->>'$.status.numberReady' AS number_ready
  FROM watch_events WHERE kind IN ('Deployment', 'StatefulSet', 'DaemonSet')
),
s AS (
  SELECT *, CASE WHEN event_type = 'DELETED' THEN 'gone'
    WHEN CASE kind WHEN 'Deployment' THEN available IS NOT DISTINCT FROM replicas WHEN 'StatefulSet' THEN ready_replicas IS NOT DISTINCT FROM replicas
                   ELSE number_ready IS NOT DISTINCT FROM scheduled END THEN 'ready' ELSE 'down' END AS state
  FROM e
),
t AS (
  SELECT *, greatest(epoch_us(coalesce(lead(received_at) OVER w, (SELECT max(received_at) FROM watch_events))) - epoch_us(received_at), 0) AS lasts,
         state = 'down' AND lag(state) OVER w IS DISTINCT FROM 'down' AS began
  FROM s WINDOW w AS (PARTITION BY cluster, api_version, kind, namespace, name ORDER BY seq)
)
SELECT cluster, api_version, kind, namespace, name, coalesce(sum(lasts) FILTER (state <> 'gone'), 0) / 1e6 AS observed_seconds,
       coalesce(sum(lasts) FILTER (state = 'ready'), 0) / 1e6 AS ready_seconds, count(*) FILTER (began) AS outages
FROM t GROUP BY ALL
"""


SERVICE_SUMMARY_SQL = f"""
WITH live AS ({LIVE_RESOURCES_SQL}),
s AS (
  SELECT cluster, namespace, name, object->>'$.spec.type' AS type, object->>'$.spec.clusterIP' AS cluster_ip,
         json_transform(object->'$.spec.ports', '[{{"port":"BIGINT","nodePort":"BIGINT","protocol":"VARCHAR"}}]') AS ports,
         json_transform(object->'$.status.loadBalancer.ingress', '[{{"ip":"VARCHAR","hostname":"VARCHAR"}}]') AS ing
  FROM live WHERE kind = 'Service'
)
SELECT cluster, namespace, name, type, cluster_ip,
       CASE WHEN type <> 'LoadBalancer' THEN 'None' ELSE coalesce(ing[1].hostname, ing[1].ip, 'Pending') END AS external_ip,
       coalesce(array_to_string(list_transform(ports, lambda p: coalesce(CAST(p.port AS VARCHAR), '')
           || CASE WHEN p.nodePort IS NOT NULL THEN ':' || CAST(p.nodePort AS VARCHAR) ELSE '' END
           || '/' || coalesce(p.protocol, 'TCP')), ', '), '') AS ports
FROM s
"""


SERVICE_URLS_SQL = f"""
WITH live AS ({LIVE_RESOURCES_SQL}),
s AS (
  SELECT cluster, namespace, name,
         coalesce(json_transform(object->'$.spec.ports', '[{{"port":"BIGINT"}}]'), []) AS ports,
         coalesce(flatten(list_transform(
             json_transform(object->'$.status.loadBalancer.ingress', '[{{"ip":"VARCHAR","hostname":"VARCHAR"}}]'),
             lambda e: list_filter([e.hostname, e.ip], lambda x: x IS NOT NULL))), []) AS addrs
  FROM live WHERE kind = 'Service' AND object->>'$.spec.type' = 'LoadBalancer'
),
u AS (
  SELECT cluster, namespace, name,
         CASE WHEN len(addrs) = 0 THEN ['Pending'] ELSE flatten(list_transform(addrs, lambda a: list_transform(ports, lambda p:
             CASE WHEN p.port = 443 THEN 'https' ELSE 'http' END || '://' || a
             || CASE WHEN p.port IN (80, 443) THEN '' ELSE ':' || CAST(p.port AS VARCHAR) END))) END AS urls
  FROM s
)
SELECT DISTINCT cluster, namespace, name, unnest(urls) AS url FROM u
"""


INGRESS_URLS_SQL = f"""
WITH live AS ({LIVE_RESOURCES_SQL}),
i AS (
  SELECT cluster, namespace, name,
         coalesce(json_transform(object->'$.spec.rules', '[{{"host":"VARCHAR","http":{{"paths":[{{"path":"VARCHAR"}}]}}}}]'), []) AS rules,
         coalesce(flatten(list_transform(json_transform(object->'$.spec.tls', '[{{"hosts":["VARCHAR"]}}]'),
                                         lambda t: coalesce(t.hosts, []))), []) AS tls
  FROM live WHERE kind = 'Ingress'
),
u AS (
  SELECT cluster, namespace, name, flatten(list_transform(rules, lambda r: list_transform(
           CASE WHEN len(coalesce(r.http.paths, [])) > 0 THEN list_transform(r.http.paths, lambda p: coalesce(p.path, '')) ELSE [''] END,
           lambda path: CASE WHEN list_contains(tls, r.host) THEN 'https' ELSE 'http' END || '://' || coalesce(r.host, '') || path))) AS urls
  FROM i
)
SELECT DISTINCT cluster, namespace, name, unnest(urls) AS url FROM u
"""


def manifest_objects(spark: SparkSession, base: str, strict: bool = False) -> DataFrame:
    t = Tables(spark, base)
    # Rows sharing a revision key are copies: parse straight off the scan and
    # drop the repeated objects afterwards, so no shuffle precedes the parser.
    objs = parse_manifests(t.release_revisions, RELEASE + ["revision"], "namespace", strict)
    return objs.dropDuplicates(RELEASE + ["revision", "doc"]).select(
        *RELEASE, "revision", "doc", "api_version", "kind", "name", "object_namespace", "error"
    )


def live_state(t: Tables) -> DataFrame:
    return K.live_resources(t.watch_events)


def live_resources(spark: SparkSession, base: str) -> DataFrame:
    """Batch form of the live-state stream (see :mod:`chartlake.streaming.live`)."""
    return live_state(Tables(spark, base))


def release_heads(t: Tables) -> DataFrame:
    """The highest revision of each release, from the key columns alone."""
    return t.release_revisions.groupBy(*RELEASE).agg(F.max("revision").alias("revision"))


def declared_objects(t: Tables) -> DataFrame:
    """Lenient objects of each release's highest revision.

    Only manifests of heads are parsed, in the tasks that read them (unless a setting
    spreads them, see :mod:`chartlake.functions.partitioning`)."""
    heads = release_heads(t)
    near = rows_near(t.release_revisions.select(*RELEASE, "revision", "manifest"), heads, RELEASE + ["revision"])
    objects = parse_manifests(near, RELEASE + ["revision"], "namespace", strict=False)
    return objects.join(heads, RELEASE + ["revision"], "left_semi").dropDuplicates(RELEASE + ["doc"]).drop("revision")


def inventory(t: Tables) -> DataFrame:
    return K.resource_inventory(declared_objects(t))


def resource_inventory(spark: SparkSession, base: str) -> DataFrame:
    return inventory(Tables(spark, base)).select(
        *RELEASE, "doc", "kind", "name", "object_namespace", "bucket", "api_path"
    )


def join_live_state(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return K.join_live_state(inventory(t), live_state(t)).select(*RELEASE, "doc", "missing", "object")


def health(t: Tables, live: DataFrame | None = None) -> DataFrame:
    latest = R.latest_revisions(R.normalize_releases(t.release_revisions, dedupe=False).select(*RELEASE, "revision", "status", "deleted_at"))
    live = live_state(t) if live is None else live
    return K.release_health(latest, K.join_live_state(inventory(t), live))


def release_health(spark: SparkSession, base: str) -> DataFrame:
    return health(Tables(spark, base))


def fleet_health_report(spark: SparkSession, base: str) -> DataFrame:
    """Refreshes live state from the watch feed by the streaming job, then
    writes and returns release counts per cluster, namespace and label."""
    live = live_resources_stream(spark, base)
    report = health(Tables(spark, base), live).groupBy("cluster", "namespace", "label").agg(
        F.count(F.lit(1)).alias("releases")
    )
    return write_table(spark, report, "fleet-health")


def workload_summary(spark: SparkSession, base: str) -> DataFrame:
    return K.workload_summary(live_state(Tables(spark, base)))


def service_summary(spark: SparkSession, base: str) -> DataFrame:
    return K.service_summary(live_state(Tables(spark, base)))


def service_urls(spark: SparkSession, base: str) -> DataFrame:
    return K.service_urls(live_state(Tables(spark, base)))


def ingress_urls(spark: SparkSession, base: str) -> DataFrame:
    return K.ingress_urls(live_state(Tables(spark, base)))


def release_access_urls(spark: SparkSession, base: str) -> DataFrame:
    """Service and ingress URLs of every release, through its declared objects."""
    t = Tables(spark, base)
    live = live_state(t)
    urls = (
        K.service_urls(live).withColumn("kind", F.lit("Service")).withColumn("source", F.lit("service"))
        .unionByName(K.ingress_urls(live).withColumn("kind", F.lit("Ingress")).withColumn("source", F.lit("ingress")))
        .withColumnRenamed("namespace", "object_namespace")
    )
    decl = inventory(t).select(*RELEASE, "kind", "object_namespace", "name")
    return decl.join(urls, ["cluster", "kind", "object_namespace", "name"]).select(
        *RELEASE, "url", "source"
    ).distinct()


def live_resources_stream(spark: SparkSession, base: str) -> DataFrame:
    """Live state maintained by the streaming job over the watch feed."""
    from chartlake.session import scratch_path
    from chartlake.sources.tables import table_path
    from chartlake.streaming.live import run_live_resources

    run = scratch_path(spark, "live-resources")
    state = run_live_resources(spark, table_path(base, "watch_events"), f"{run}/state", f"{run}/checkpoint")
    return write_table(spark, state, "live-resources", f"{run}/current")


def repo_changes(spark: SparkSession, base: str) -> DataFrame:
    """Repository sync and cleanup actions emitted by the streaming job."""
    from chartlake.session import scratch_path
    from chartlake.sources.tables import table_path
    from chartlake.streaming.repo_changes import run_repo_changes

    run = scratch_path(spark, "repo-changes")
    return run_repo_changes(spark, table_path(base, "watch_events"), f"{run}/actions", f"{run}/checkpoint")


def workload_availability(spark: SparkSession, base: str, block: int = 100_000) -> DataFrame:
    """How long every workload was observed and ready, and how often it went down."""
    events = Tables(spark, base).watch_events
    end = F.lit(events.agg(F.max("received_at")).first()[0]).cast("timestamp")
    return V.availability(V.workload_states(events), end, block=block)


def revision_availability(spark: SparkSession, base: str) -> DataFrame:
    """How long the workloads of each release revision were observed and ready while it was current."""
    t = Tables(spark, base)
    end = F.lit(t.watch_events.agg(F.max("received_at")).first()[0]).cast("timestamp")
    revision = RELEASE + ["revision"]
    next_one = F.lead("updated_at").over(Window.partitionBy(*RELEASE).orderBy("revision"))
    current = t.release_revisions.select(*revision, "updated_at").dropDuplicates(revision).select(
        *revision, F.col("updated_at").alias("begin"),
        F.when(F.lead("revision").over(Window.partitionBy(*RELEASE).orderBy("revision")).isNull(), end).otherwise(next_one).alias("until"),
    )
    objects = parse_manifests(t.release_revisions, revision, "namespace", strict=False).where(F.col("kind").isin(K.WORKLOADS))
    declared = materialize(objects.select(*revision, "api_version", "kind", "object_namespace", "name").distinct(), "declared-workloads")
    counts = declared.groupBy(*revision).agg(F.count("*").alias("workloads"))
    # A release's namespace and that of its objects are different columns.
    periods = current.join(declared, revision).withColumn("id", F.struct(*revision)).select(
        "id", "cluster", "api_version", "kind", F.coalesce("object_namespace", F.lit("")).alias("namespace"), "name", "begin", "until"
    )
    shared = V.availability_within(periods, ["id"], V.workload_states(t.watch_events), end).select("id.*", "observed_seconds", "ready_seconds")
    return current.select(*revision).join(counts, revision, "left").join(shared, revision, "left").fillna(0, ["workloads", "observed_seconds", "ready_seconds"])


def resource_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Objects that planned installs and upgrades would create, but which exist already."""
    from chartlake.operators.access import request_objects

    t = Tables(spark, base)
    wide = t.api_resources.where("not namespaced").select("cluster", "api_version", "kind").distinct().withColumn("wide", F.lit(True))
    thing = ["api_version", "kind", "object_namespace", "name"]

    def placed(objects: DataFrame) -> DataFrame:
        """Objects of the whole cluster belong to no namespace."""
        return objects.join(wide, ["cluster", "api_version", "kind"], "left").withColumn(
            "object_namespace", F.when(F.col("wide"), "").otherwise(F.col("object_namespace"))
        ).drop("wide")

    changes = t.change_requests.where(F.lower("action").isin("install", "upgrade"))
    asked = request_objects(changes).where(F.col("error").isNull()).select("request_id", *thing)
    asked = placed(asked.join(changes.select("request_id", *RELEASE), "request_id"))
    heads = R.latest_revisions(R.normalize_releases(t.release_revisions, dedupe=False).select(*RELEASE, "revision", "deleted_at"))
    declared = declared_objects(t).join(heads.where("deleted_at is null"), RELEASE, "left_semi").select(*RELEASE, *thing)
    live = K.live_resources(t.watch_events.withColumn("object", F.lit(None).cast("string"))).withColumnRenamed("namespace", "object_namespace")
    return K.resource_conflicts(asked, materialize(placed(declared).distinct(), "declared-objects"), live)
