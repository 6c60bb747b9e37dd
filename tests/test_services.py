import base64
import json

from chartlake.operators import services as B
from conftest import rows

LIVE = "cluster string, api_version string, kind string, namespace string, name string, object string"
SC = "servicecatalog.k8s.io/v1beta1"


def obj(kind, name, ns="", **body):
    return ("c", SC if kind.startswith(("Cluster", "Service")) else "v1", kind, ns, name, json.dumps({"kind": kind, "metadata": {"name": name}, **body}))


def live(spark):
    # Made-up objects for the test; the secret values are not real credentials.
    secret = {"user": base64.b64encode(b"svc-user").decode(), "raw": base64.b64encode(b"\xff\xfe").decode()}
    return spark.createDataFrame([
        obj("ClusterServiceClass", "cls", spec={"externalName": "db", "clusterServiceBrokerName": "b", "bindable": True,
                                               "externalMetadata": {"displayName": "Database"}}),
        obj("ClusterServiceClass", "lonely", spec={"externalName": "cache", "bindable": False}),
        obj("ClusterServicePlan", "p1", spec={"externalName": "small", "clusterServiceClassRef": {"name": "cls"}, "free": True}),
        obj("ServiceInstance", "i1", "n", spec={"clusterServiceClassRef": {"name": "cls"}, "clusterServicePlanRef": {"name": "p1"}},
            status={"conditions": [{"reason": "ProvisionedSuccessfully"}]}),
        obj("ServiceInstance", "i2", "n", spec={"clusterServiceClassRef": {"name": "gone"}}, status={"conditions": [{"reason": "Deprovisioning"}]}),
        obj("ServiceBinding", "b1", "n", spec={"instanceRef": {"name": "i1"}, "secretName": "s1"},
            status={"conditions": [{"lastTransitionTime": "2026-01-01T00:00:05Z", "reason": "A", "message": "first"},
                                   {"lastTransitionTime": "2026-01-01T00:00:05Z", "reason": "B", "message": "later"},
                                   {"lastTransitionTime": "2026-01-01T00:00:01Z", "reason": "C", "message": "old"}]}),
        obj("ServiceBinding", "b2", "n", spec={"instanceRef": {"name": "i1"}, "secretName": "missing"}),
        obj("Secret", "s1", "n", data=secret),
    ], LIVE)


def test_class_plans_and_overview(spark):
    df = live(spark)
    assert rows(B.class_plans(df), "class_name", "class_display", "plan_name", "free") == [
        ("cls", "Database", "p1", True), ("lonely", "cache", None, None),
    ]
    assert rows(B.instance_overview(df), "name", "class_external_name", "broker", "plan_external_name") == [
        ("i1", "db", "b", "small"), ("i2", "-", "-", "-"),
    ]


def test_instance_status(spark):
    assert rows(B.instance_status(live(spark)), "name", "status", "pending") == [("i1", "Provisioned", False), ("i2", "Deprovisioning", True)]


def test_bindings_and_latest_condition(spark):
    df = live(spark)
    assert rows(B.instance_bindings(df), "binding", "has_secret", "key", "value") == [
        ("b1", True, "raw", None), ("b1", True, "user", "svc-user"), ("b2", False, None, None),
    ]
    assert rows(B.latest_condition(df), "name", "reason", "message") == [("b1", "B", "later")]
