"""Service catalog reports over live objects: classes with plans, instances
with their class and plan, provisioning status, bindings with secret keys,
and the latest binding condition.

All inputs are live-state rows (``cluster, api_version, kind, namespace,
name, object``); the few fields each report needs are read with ``from_json``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CLASS = "struct<spec:struct<externalName:string,clusterServiceBrokerName:string,bindable:boolean,description:string,externalMetadata:struct<displayName:string>>>"
PLAN = "struct<spec:struct<externalName:string,clusterServiceClassRef:struct<name:string>,free:boolean,externalMetadata:struct<displayName:string>>>"
CONDITIONS = "array<struct<type:string,status:string,lastTransitionTime:string,reason:string,message:string>>"
INSTANCE = f"struct<spec:struct<clusterServiceClassRef:struct<name:string>,clusterServicePlanRef:struct<name:string>>,status:struct<conditions:{CONDITIONS}>>"
BINDING = f"struct<spec:struct<instanceRef:struct<name:string>,secretName:string>,status:struct<conditions:{CONDITIONS}>>"
SECRET = "struct<data:map<string,string>>"


def _of_kind(live: DataFrame, kind: str, schema: str) -> DataFrame:
    return live.where(F.col("kind") == kind).select("cluster", "namespace", "name", F.from_json("object", schema).alias("b"))


def _display(b: str) -> Column:
    return F.coalesce(F.col(f"{b}.spec.externalMetadata.displayName"), F.col(f"{b}.spec.externalName"))


def classes(live: DataFrame) -> DataFrame:
    c = _of_kind(live, "ClusterServiceClass", CLASS)
    return c.select(
        "cluster",
        F.col("name").alias("class_name"),
        F.col("b.spec.externalName").alias("class_external_name"),
        _display("b").alias("class_display"),
        F.col("b.spec.clusterServiceBrokerName").alias("broker"),
        F.coalesce(F.col("b.spec.bindable"), F.lit(False)).alias("bindable"),
    )


def plans(live: DataFrame) -> DataFrame:
    p = _of_kind(live, "ClusterServicePlan", PLAN)
    return p.select(
        "cluster",
        F.col("name").alias("plan_name"),
        F.col("b.spec.clusterServiceClassRef.name").alias("class_name"),
        F.col("b.spec.externalName").alias("plan_external_name"),
        _display("b").alias("plan_display"),
        F.col("b.spec.free").alias("free"),
    )


def class_plans(live: DataFrame) -> DataFrame:
    """Every class with each of its plans (a class without plans keeps one row)."""
    j = classes(live).join(plans(live), ["cluster", "class_name"], "left")
    return j.select(
        "cluster", "class_name", "class_external_name", "class_display", "plan_name", "plan_external_name",
        "plan_display", "free",
    ).orderBy("class_external_name", "plan_external_name", "cluster", "class_name", "plan_name")


def instances(live: DataFrame) -> DataFrame:
    i = _of_kind(live, "ServiceInstance", INSTANCE)
    return i.select(
        "cluster",
        "namespace",
        "name",
        F.col("b.spec.clusterServiceClassRef.name").alias("class_ref"),
        F.col("b.spec.clusterServicePlanRef.name").alias("plan_ref"),
        F.col("b.status.conditions").alias("conditions"),
    )


def instance_overview(live: DataFrame) -> DataFrame:
    """Each instance with its class external name, broker and plan ('-' when absent)."""
    c = classes(live).select("cluster", F.col("class_name").alias("class_ref"), "class_external_name", "broker", F.lit(True).alias("_c"))
    p = plans(live).select("cluster", F.col("plan_name").alias("plan_ref"), "plan_external_name", F.lit(True).alias("_p"))
    j = instances(live).join(c, ["cluster", "class_ref"], "left").join(p, ["cluster", "plan_ref"], "left")
    return j.select(
        "cluster",
        "namespace",
        "name",
        F.when(F.col("_c").isNull(), F.lit("-")).otherwise(F.coalesce("class_external_name", F.lit("-"))).alias("class_external_name"),
        F.when(F.col("_c").isNull(), F.lit("-")).otherwise(F.coalesce("broker", F.lit("-"))).alias("broker"),
        F.when(F.col("_p").isNull(), F.lit("-")).otherwise(F.coalesce("plan_external_name", F.lit("-"))).alias("plan_external_name"),
    )


def instance_status(live: DataFrame) -> DataFrame:
    """Provisioning state from the first condition's reason."""
    i = instances(live)
    reason = F.get(F.col("conditions"), 0)["reason"]
    r = F.coalesce(reason, F.lit(""))
    status = (
        F.when(r.contains("Provisioning"), F.lit("Provisioning"))
        .when(r.contains("Provisioned") | r.contains("Success"), F.lit("Provisioned"))
        .when(r.contains("Failed") | r.contains("Error"), F.lit("Failed"))
        .when(r.contains("Deprovisioning"), F.lit("Deprovisioning"))
        .otherwise(F.lit("Unknown"))
    )
    return i.select(
        "cluster",
        "namespace",
        "name",
        reason.alias("reason"),
        status.alias("status"),
        F.coalesce(F.lower(reason).contains("provisioning"), F.lit(False)).alias("pending"),
    )


def bindings(live: DataFrame) -> DataFrame:
    b = _of_kind(live, "ServiceBinding", BINDING)
    return b.select(
        "cluster",
        "namespace",
        F.col("name").alias("binding"),
        F.col("b.spec.instanceRef.name").alias("instance"),
        F.col("b.spec.secretName").alias("secret_name"),
        F.col("b.status.conditions").alias("conditions"),
    )


def instance_bindings(live: DataFrame) -> DataFrame:
    """Bindings of bindable instances in the same namespace, one row per secret key.

    A missing secret keeps the binding with ``has_secret`` false; one without data gives no row. Values are
    base64-decoded; bytes that are not UTF-8 text give null."""
    inst = instances(live).select("cluster", "namespace", F.col("name").alias("instance"), "class_ref")
    bindable = classes(live).where("bindable").select("cluster", F.col("class_name").alias("class_ref"))
    ok = inst.join(bindable, ["cluster", "class_ref"], "left_semi")
    pairs = bindings(live).join(ok, ["cluster", "namespace", "instance"])
    secrets = _of_kind(live, "Secret", SECRET).select(
        "cluster", "namespace", F.col("name").alias("secret_name"), F.col("b.data").alias("data"), F.lit(True).alias("_s")
    )
    j = pairs.join(secrets, ["cluster", "namespace", "secret_name"], "left")
    entries = F.array_sort(F.map_entries(F.coalesce(F.col("data"), F.create_map().cast("map<string,string>"))))
    rows = j.select("cluster", "namespace", "binding", "instance", F.coalesce("_s", F.lit(False)).alias("has_secret"),
                    F.explode_outer(entries).alias("e")).where("not has_secret or e.key is not null")
    decoded = F.try_validate_utf8(F.try_to_binary(F.col("e.value"), F.lit("base64")).cast("string"))
    return rows.select("cluster", "namespace", "binding", "instance", "has_secret", F.col("e.key").alias("key"), decoded.alias("value"))


def latest_condition(live: DataFrame) -> DataFrame:
    """Reason and message of the condition with the latest transition time; the
    later position wins ties."""
    b = bindings(live).where(F.size(F.coalesce("conditions", F.array())) > 0)
    ranked = F.transform(
        "conditions",
        lambda c, i: F.struct(
            F.try_to_timestamp(c["lastTransitionTime"]).alias("t"), i.alias("pos"), c["reason"].alias("reason"), c["message"].alias("message")
        ),
    )
    best = F.array_max(ranked)
    return b.select("cluster", "namespace", F.col("binding").alias("name"), best["reason"].alias("reason"), best["message"].alias("message"))
