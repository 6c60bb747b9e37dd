import json

from chartlake.operators import resources as K
from conftest import rows

LIVE = "cluster string, api_version string, kind string, namespace string, name string, object string"


def live(spark, objs):
    return spark.createDataFrame(
        [("c", o.get("apiVersion", "v1"), o["kind"], o["metadata"].get("namespace", ""), o["metadata"]["name"], json.dumps(o)) for o in objs],
        LIVE,
    )


def svc(name, ports, ingress=None, type_="LoadBalancer"):
    return {"kind": "Service", "metadata": {"name": name, "namespace": "n"},
            "spec": {"type": type_, "clusterIP": "10.0.0.1", "ports": ports},
            "status": {"loadBalancer": {"ingress": ingress or []}}}


def test_service_urls(spark):
    df = live(spark, [
        svc("pending", [{"port": 8080}]),
        svc("a", [{"port": 8080}, {"port": 80}, {"port": 443}], [{"hostname": "a"}]),
        svc("both", [{"port": 80}], [{"hostname": "h", "ip": "1.2.3.4"}]),
        svc("internal", [{"port": 80}], type_="ClusterIP"),
    ])
    assert rows(K.service_urls(df), "name", "url") == [
        ("a", "http://a"), ("a", "http://a:8080"), ("a", "https://a"), ("both", "http://1.2.3.4"), ("both", "http://h"),
        ("pending", "Pending"),
    ]


def test_service_summary(spark):
    df = live(spark, [svc("a", [{"port": 80, "nodePort": 30000}, {"port": 53, "protocol": "UDP"}], [{"ip": "1.2.3.4"}]),
                      svc("b", [], type_="ClusterIP")])
    assert rows(K.service_summary(df), "name", "external_ip", "ports") == [("a", "1.2.3.4", "80:30000/TCP, 53/UDP"), ("b", "None", "")]


def test_ingress_urls(spark):
    ing = {"kind": "Ingress", "apiVersion": "networking.k8s.io/v1", "metadata": {"name": "i", "namespace": "n"},
           "spec": {"rules": [{"host": "a", "http": {"paths": [{"path": "/x"}, {"path": "/y"}]}}, {"host": "b"}],
                    "tls": [{"hosts": ["b"]}]}}
    empty = {"kind": "Ingress", "metadata": {"name": "e", "namespace": "n"}, "spec": {}}
    assert rows(K.ingress_urls(live(spark, [ing, empty])), "name", "url") == [("i", "http://a/x"), ("i", "http://a/y"), ("i", "https://b")]


def test_release_health(spark):
    latest = spark.createDataFrame(
        [("c", "n", "none", "DEPLOYED", None), ("c", "n", "bad", "DEPLOYED", None), ("c", "n", "good", "DEPLOYED", None),
         ("c", "n", "failed", "FAILED", None), ("c", "n", "gone", "DEPLOYED", "2026-01-01 00:00:00")],
        "cluster string, namespace string, release_name string, status string, deleted_at string",
    )
    dep_ok = json.dumps({"status": {"replicas": 2, "availableReplicas": 2}})
    dep_bad = json.dumps({"status": {"replicas": 2, "availableReplicas": 1}})
    ds_missing_counts = json.dumps({"status": {}})
    decl = spark.createDataFrame(
        [("c", "n", "bad", "Deployment", False, dep_bad), ("c", "n", "good", "Deployment", False, dep_ok),
         ("c", "n", "good", "DaemonSet", False, ds_missing_counts), ("c", "n", "good", "Service", True, None),
         ("c", "n", "failed", "StatefulSet", True, None)],
        "cluster string, namespace string, release_name string, kind string, missing boolean, object string",
    )
    out = rows(K.release_health(latest, decl), "release_name", "label", "workloads", "ready_workloads")
    assert out == [("bad", "Not Ready", 1, 0), ("failed", "Failed", 1, 0), ("gone", "Deleted", 0, 0), ("good", "Ready", 2, 2), ("none", "Ready", 0, 0)]


def test_live_resources_highest_seq_wins_and_deletes_are_tombstones(spark):
    ev = spark.createDataFrame(
        [(1, "ADDED", "c", "v1", "Pod", None, "p", "1", "{}"), (3, "MODIFIED", "c", "v1", "Pod", "", "p", "3", "{}"),
         (2, "MODIFIED", "c", "v1", "Pod", "", "p", "9", "{}"), (3, "MODIFIED", "c", "v1", "Pod", "", "p", "3", "{}"),
         (5, "ADDED", "c", "v1", "Pod", "n", "q", "5", "{}"), (6, "DELETED", "c", "v1", "Pod", "n", "q", "6", "{}")],
        "seq long, event_type string, cluster string, api_version string, kind string, namespace string, name string, resource_version string, object string",
    )
    assert rows(K.live_resources(ev), "namespace", "name", "seq", "resource_version") == [("", "p", 3, "3")]


def test_api_paths(spark):
    df = spark.createDataFrame(
        [("v1", "Service", "n", "s"), ("networking.k8s.io/v1", "Ingress", "n", "i"), ("v1", "Namespace", "n", "n"),
         ("servicecatalog.k8s.io/v1beta1", "ClusterServiceClass", "n", "c")],
        "api_version string, kind string, ns string, name string",
    )
    from pyspark.sql import functions as F

    out = [r[0] for r in df.select(K.api_path(F.col("api_version"), F.col("kind"), F.col("ns"), F.col("name"))).collect()]
    assert out == [
        "/api/v1/namespaces/n/services/s", "/apis/networking.k8s.io/v1/namespaces/n/ingresses/i", "/api/v1/namespaces/n",
        "/apis/servicecatalog.k8s.io/v1beta1/clusterserviceclasses/c",
    ]
