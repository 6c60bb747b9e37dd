"""Resource inventory, live state and health of releases.

Live state is the latest watch event per object (highest ``seq``) unless that
event is a delete. Declared objects come from each release's manifest. Object
bodies stay JSON text and are read with ``from_json`` against the few fields
each report needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RELEASE = ["cluster", "namespace", "release_name"]
OBJECT_KEY = ["cluster", "api_version", "kind", "namespace", "name"]

CLUSTER_SCOPED = ["Namespace", "ClusterRole", "ClusterRoleBinding", "ClusterServiceClass", "ClusterServicePlan"]
BUCKETS = {
    "Deployment": "deployment",
    "StatefulSet": "statefulset",
    "DaemonSet": "daemonset",
    "Service": "service",
    "Ingress": "ingress",
    "Secret": "secret",
}
WORKLOADS = ["Deployment", "StatefulSet", "DaemonSet"]


def live_resources(events: DataFrame) -> DataFrame:
    """Current state per object: the event with the highest ``seq`` wins and a
    delete is a tombstone. ``max_by`` aggregates partially before the shuffle,
    so one very busy object costs one row per task."""
    keyed = events.withColumn("namespace", F.coalesce(F.col("namespace"), F.lit("")))
    state = keyed.groupBy(*OBJECT_KEY).agg(
        F.max_by(F.struct("seq", "event_type", "resource_version", "object"), F.col("seq")).alias("s")
    )
    return state.where(F.col("s.event_type") != "DELETED").select(
        *OBJECT_KEY, "s.seq", "s.resource_version", "s.object"
    )


def plural(kind: Column) -> Column:
    k = F.lower(kind)
    return F.when(k == "ingress", F.lit("ingresses")).when(k.endswith("class"), F.concat(k, F.lit("es"))).otherwise(
        F.concat(k, F.lit("s"))
    )


def api_path(api_version: Column, kind: Column, namespace: Column, name: Column) -> Column:
    prefix = F.when(api_version == "v1", F.lit("/api/v1")).otherwise(F.concat(F.lit("/apis/"), api_version))
    ns = F.when(~kind.isin(CLUSTER_SCOPED), F.concat(F.lit("/namespaces/"), namespace)).otherwise(F.lit(""))
    return F.concat(prefix, ns, F.lit("/"), plural(kind), F.lit("/"), name)


def bucket(kind: Column) -> Column:
    expr = F.lit("other")
    for k, b in reversed(list(BUCKETS.items())):
        expr = F.when(kind == k, F.lit(b)).otherwise(expr)
    return expr


def resource_inventory(objects: DataFrame) -> DataFrame:
    """Buckets declared objects by kind and derives their API path."""
    return objects.select(
        *RELEASE,
        "doc",
        "api_version",
        "kind",
        "name",
        "object_namespace",
        bucket(F.col("kind")).alias("bucket"),
        api_path(F.col("api_version"), F.col("kind"), F.col("object_namespace"), F.col("name")).alias("api_path"),
    )


def join_live_state(inventory: DataFrame, live: DataFrame) -> DataFrame:
    """Attaches the live object to each declared one; ``missing`` when none."""
    l = live.select(
        "cluster",
        "api_version",
        "kind",
        F.col("namespace").alias("object_namespace"),
        "name",
        "object",
        F.lit(True).alias("_live"),
    )
    j = inventory.join(l, ["cluster", "api_version", "kind", "object_namespace", "name"], "left")
    return j.withColumn("missing", F.col("_live").isNull()).drop("_live")


WORKLOAD_STATUS = (
    "struct<status:struct<replicas:long,updatedReplicas:long,availableReplicas:long,readyReplicas:long,"
    "currentNumberScheduled:long,numberReady:long>>"
)


def _status(object_col: str = "object") -> Column:
    return F.from_json(F.col(object_col), WORKLOAD_STATUS)["status"]


def workload_ready(kind: Column, object_col: str = "object") -> Column:
    """Readiness of a live workload; two missing counts compare equal."""
    s = _status(object_col)
    return (
        F.when(kind == "Deployment", s["availableReplicas"].eqNullSafe(s["replicas"]))
        .when(kind == "StatefulSet", s["readyReplicas"].eqNullSafe(s["replicas"]))
        .when(kind == "DaemonSet", s["numberReady"].eqNullSafe(s["currentNumberScheduled"]))
        .otherwise(F.lit(True))
    )


def release_health(latest: DataFrame, declared_live: DataFrame) -> DataFrame:
    """Label per release: Deleted, the Helm status when not deployed, else
    Ready or Not Ready from its declared workloads (none means Ready)."""
    wl = declared_live.where(F.col("kind").isin(WORKLOADS)).withColumn(
        "ready", ~F.col("missing") & F.coalesce(workload_ready(F.col("kind")), F.lit(False))
    )
    per_release = wl.groupBy(*RELEASE).agg(
        F.count(F.lit(1)).alias("workloads"), F.count(F.when(F.col("ready"), 1)).alias("ready_workloads")
    )
    j = latest.select(*RELEASE, "status", "deleted_at").join(per_release, RELEASE, "left")
    workloads = F.coalesce(F.col("workloads"), F.lit(0))
    ready = F.coalesce(F.col("ready_workloads"), F.lit(0))
    label = (
        F.when(F.col("deleted_at").isNotNull(), F.lit("Deleted"))
        .when(F.col("status") != "DEPLOYED", F.initcap(F.col("status")))
        .when(ready == workloads, F.lit("Ready"))
        .otherwise(F.lit("Not Ready"))
    )
    return j.select(*RELEASE, label.alias("label"), workloads.cast("int").alias("workloads"), ready.cast("int").alias("ready_workloads"))


def workload_summary(live: DataFrame) -> DataFrame:
    """Desired, up-to-date and available counts of each live workload; missing is 0."""
    s = _status()
    k = F.col("kind")
    desired = F.when(k == "DaemonSet", s["currentNumberScheduled"]).otherwise(s["replicas"])
    updated = F.when(k == "DaemonSet", s["currentNumberScheduled"]).otherwise(s["updatedReplicas"])
    available = (
        F.when(k == "Deployment", s["availableReplicas"])
        .when(k == "StatefulSet", s["readyReplicas"])
        .otherwise(s["numberReady"])
    )
    return live.where(k.isin(WORKLOADS)).select(
        "cluster",
        "kind",
        "namespace",
        "name",
        F.coalesce(desired, F.lit(0)).cast("long").alias("desired"),
        F.coalesce(updated, F.lit(0)).cast("long").alias("up_to_date"),
        F.coalesce(available, F.lit(0)).cast("long").alias("available"),
    )


SERVICE_BODY = (
    "struct<spec:struct<type:string,clusterIP:string,ports:array<struct<port:long,nodePort:long,protocol:string>>>,"
    "status:struct<loadBalancer:struct<ingress:array<struct<ip:string,hostname:string>>>>>"
)
INGRESS_BODY = (
    "struct<spec:struct<rules:array<struct<host:string,http:struct<paths:array<struct<path:string>>>>>,"
    "tls:array<struct<hosts:array<string>>>>>"
)


def _services(live: DataFrame) -> DataFrame:
    return live.where(F.col("kind") == "Service").select(
        "cluster", "namespace", "name", F.from_json("object", SERVICE_BODY).alias("b")
    )


def service_summary(live: DataFrame) -> DataFrame:
    """Type, cluster IP, external address and formatted ports of each live service."""
    s = _services(live)
    first = F.get(F.col("b.status.loadBalancer.ingress"), 0)
    external = F.when(~F.col("b.spec.type").eqNullSafe("LoadBalancer"), F.lit("None")).otherwise(
        F.coalesce(first["hostname"], first["ip"], F.lit("Pending"))
    )
    port_text = F.transform(
        F.coalesce(F.col("b.spec.ports"), F.array().cast("array<struct<port:long,nodePort:long,protocol:string>>")),
        lambda p: F.concat(
            F.coalesce(p["port"].cast("string"), F.lit("")),
            F.when(p["nodePort"].isNotNull(), F.concat(F.lit(":"), p["nodePort"].cast("string"))).otherwise(F.lit("")),
            F.lit("/"),
            F.coalesce(p["protocol"], F.lit("TCP")),
        ),
    )
    return s.select(
        "cluster",
        "namespace",
        "name",
        F.col("b.spec.type").alias("type"),
        F.col("b.spec.clusterIP").alias("cluster_ip"),
        F.coalesce(external, F.lit("None")).alias("external_ip"),
        F.array_join(port_text, ", ").alias("ports"),
    )


def service_urls(live: DataFrame) -> DataFrame:
    """Every address of each LoadBalancer service with every port; 'Pending' without address."""
    s = _services(live).where(F.col("b.spec.type") == "LoadBalancer")
    addresses = F.flatten(
        F.transform(
            F.coalesce(F.col("b.status.loadBalancer.ingress"), F.array().cast("array<struct<ip:string,hostname:string>>")),
            lambda e: F.filter(F.array(e["hostname"], e["ip"]), lambda a: a.isNotNull()),
        )
    )
    ports = F.coalesce(F.col("b.spec.ports"), F.array().cast("array<struct<port:long,nodePort:long,protocol:string>>"))
    urls = F.flatten(
        F.transform(
            addresses,
            lambda a: F.transform(
                ports,
                lambda p: F.concat(
                    F.when(p["port"] == 443, F.lit("https")).otherwise(F.lit("http")),
                    F.lit("://"),
                    a,
                    F.when(p["port"].isin(80, 443), F.lit("")).otherwise(F.concat(F.lit(":"), p["port"].cast("string"))),
                ),
            ),
        )
    )
    out = F.when(F.size(addresses) == 0, F.array(F.lit("Pending"))).otherwise(urls)
    return s.select("cluster", "namespace", "name", F.explode(out).alias("url")).distinct()


def ingress_urls(live: DataFrame) -> DataFrame:
    """Every rule with every path of each live ingress; https when the host has TLS."""
    i = live.where(F.col("kind") == "Ingress").select(
        "cluster", "namespace", "name", F.from_json("object", INGRESS_BODY).alias("b")
    )
    tls_hosts = F.flatten(
        F.transform(F.coalesce(F.col("b.spec.tls"), F.array().cast("array<struct<hosts:array<string>>>")),
                    lambda t: F.coalesce(t["hosts"], F.array().cast("array<string>")))
    )
    rules = F.coalesce(
        F.col("b.spec.rules"), F.array().cast("array<struct<host:string,http:struct<paths:array<struct<path:string>>>>>")
    )
    urls = F.flatten(
        F.transform(
            rules,
            lambda r: F.transform(
                F.when(
                    F.size(F.coalesce(r["http"]["paths"], F.array().cast("array<struct<path:string>>"))) > 0,
                    F.transform(r["http"]["paths"], lambda p: F.coalesce(p["path"], F.lit(""))),
                ).otherwise(F.array(F.lit(""))),
                lambda path: F.concat(
                    F.when(F.array_contains(tls_hosts, r["host"]), F.lit("https")).otherwise(F.lit("http")),
                    F.lit("://"),
                    F.coalesce(r["host"], F.lit("")),
                    path,
                ),
            ),
        )
    )
    return i.select("cluster", "namespace", "name", F.explode(urls).alias("url")).distinct()


def resource_conflicts(asked: DataFrame, declared: DataFrame, live: DataFrame) -> DataFrame:
    """Live objects that a change would create although its own release doesn't declare
    them, with the release that does (of several, the smallest).

    ``asked``: ``request_id``, release and object of each change; ``declared``: release
    and object; ``live``: objects. An object is ``api_version``, ``kind``,
    ``object_namespace`` and ``name`` within a cluster."""
    thing = ["cluster", "api_version", "kind", "object_namespace", "name"]
    found = asked.distinct().join(live.select(*thing), thing, "left_semi")
    foreign = found.join(declared, [*thing, "namespace", "release_name"], "left_anti")
    owners = declared.groupBy(*thing).agg(F.min(F.struct("namespace", "release_name")).alias("owner"))
    return foreign.join(owners, thing, "left").select(
        "request_id", *thing[1:], F.col("owner.namespace").alias("owner_namespace"), F.col("owner.release_name").alias("owner_release")
    )
