"""Service catalog jobs over a folder of platform tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartlake.operators import services as B
from chartlake.plans.resources import live_state
from chartlake.sources.tables import Tables


# Reference SQL (DuckDB) for instance status, over the tables as views.
INSTANCE_STATUS_SQL = """
WITH live AS (
  SELECT cluster, coalesce(namespace, '') AS namespace, name, arg_max(object, seq) AS object, arg_max(event_type, seq) AS ev
  FROM watch_events WHERE kind = 'ServiceInstance'
  GROUP BY cluster, api_version, kind, coalesce(namespace, ''), name
),
r AS (SELECT cluster, namespace, name, object->>'$.status.conditions[0].reason' AS reason FROM live WHERE ev <> 'DELETED')
SELECT cluster, namespace, name, reason,
  CASE WHEN contains(coalesce(reason, ''), 'Provisioning') THEN 'Provisioning'
       WHEN contains(coalesce(reason, ''), 'Provisioned') OR contains(coalesce(reason, ''), 'Success') THEN 'Provisioned'
       WHEN contains(coalesce(reason, ''), 'Failed') OR contains(coalesce(reason, ''), 'Error') THEN 'Failed'
       WHEN contains(coalesce(reason, ''), 'Deprovisioning') THEN 'Deprovisioning'
       ELSE 'Unknown' END AS status,
  coalesce(contains(lower(reason), 'provisioning'), false) AS pending
FROM r
"""


_LIVE_SQL = """
SELECT cluster, kind, coalesce(namespace, '') AS namespace, name, arg_max(object, seq) AS object
FROM watch_events GROUP BY cluster, api_version, kind, coalesce(namespace, ''), name
HAVING arg_max(event_type, seq) <> 'DELETED'
"""

CLASS_PLANS_SQL = f"""
WITH live AS ({_LIVE_SQL}),
c AS (
  SELECT cluster, name AS class_name, object->>'$.spec.externalName' AS class_external_name,
         coalesce(object->>'$.spec.externalMetadata.displayName', object->>'$.spec.externalName') AS class_display
  FROM live WHERE kind = 'ClusterServiceClass'
),
p AS (
  SELECT cluster, name AS plan_name, object->>'$.spec.clusterServiceClassRef.name' AS class_name,
         object->>'$.spec.externalName' AS plan_external_name,
         coalesce(object->>'$.spec.externalMetadata.displayName', object->>'$.spec.externalName') AS plan_display,
         CAST(object->'$.spec.free' AS BOOLEAN) AS free
  FROM live WHERE kind = 'ClusterServicePlan'
)
SELECT c.cluster, c.class_name, c.class_external_name, c.class_display, p.plan_name, p.plan_external_name, p.plan_display, p.free
FROM c LEFT JOIN p ON p.cluster = c.cluster AND p.class_name = c.class_name
"""

INSTANCE_OVERVIEW_SQL = f"""
WITH live AS ({_LIVE_SQL}),
i AS (
  SELECT cluster, namespace, name, object->>'$.spec.clusterServiceClassRef.name' AS class_ref,
         object->>'$.spec.clusterServicePlanRef.name' AS plan_ref
  FROM live WHERE kind = 'ServiceInstance'
),
c AS (SELECT cluster, name, object->>'$.spec.externalName' AS ext, object->>'$.spec.clusterServiceBrokerName' AS broker
      FROM live WHERE kind = 'ClusterServiceClass'),
p AS (SELECT cluster, name, object->>'$.spec.externalName' AS ext FROM live WHERE kind = 'ClusterServicePlan')
SELECT i.cluster, i.namespace, i.name,
       CASE WHEN c.name IS NULL THEN '-' ELSE coalesce(c.ext, '-') END AS class_external_name,
       CASE WHEN c.name IS NULL THEN '-' ELSE coalesce(c.broker, '-') END AS broker,
       CASE WHEN p.name IS NULL THEN '-' ELSE coalesce(p.ext, '-') END AS plan_external_name
FROM i LEFT JOIN c ON c.cluster = i.cluster AND c.name = i.class_ref
       LEFT JOIN p ON p.cluster = i.cluster AND p.name = i.plan_ref
"""


LATEST_CONDITION_SQL = f"""
WITH live AS ({_LIVE_SQL}),
b AS (
  SELECT cluster, namespace, name,
         json_transform(object->'$.status.conditions', '[{{"lastTransitionTime":"VARCHAR","reason":"VARCHAR","message":"VARCHAR"}}]') AS cs
  FROM live WHERE kind = 'ServiceBinding'
),
c AS (
  SELECT cluster, namespace, name, u.c, u.pos FROM b, unnest(b.cs) WITH ORDINALITY AS u(c, pos)
)
SELECT cluster, namespace, name,
       arg_max(c.reason, (try_cast(c.lastTransitionTime AS TIMESTAMPTZ), pos)) AS reason,
       arg_max(c.message, (try_cast(c.lastTransitionTime AS TIMESTAMPTZ), pos)) AS message
FROM c GROUP BY cluster, namespace, name
"""


def class_plans(spark: SparkSession, base: str) -> DataFrame:
    return B.class_plans(live_state(Tables(spark, base)))


def instance_overview(spark: SparkSession, base: str) -> DataFrame:
    return B.instance_overview(live_state(Tables(spark, base)))


def instance_status(spark: SparkSession, base: str) -> DataFrame:
    return B.instance_status(live_state(Tables(spark, base)))


def instance_bindings(spark: SparkSession, base: str) -> DataFrame:
    return B.instance_bindings(live_state(Tables(spark, base)))


def latest_condition(spark: SparkSession, base: str) -> DataFrame:
    return B.latest_condition(live_state(Tables(spark, base)))
