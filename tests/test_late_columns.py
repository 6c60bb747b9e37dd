"""Wide columns stay where they are read until their rows are chosen."""

import re

import pytest

from chartlake.functions.late_columns import rows_near
from chartlake.functions.partitioning import SETTING
from chartlake.operators import releases as R
from chartlake.plans import releases, resources
from conftest import rows
from helpers import release, releases_df


def exchanges(df):
    """Name and columns of each exchange of the plan."""
    modes = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode  # formatted plans name each node's columns
    told = df._jdf.queryExecution().explainString(modes.fromString("formatted"))
    return re.findall(r"\n\(\d+\) (\w*Exchange)\nInput \[\d+\]: \[([^\]]*)\]", told)


@pytest.fixture
def large_tables(spark):
    """Plans as for tables that can't be broadcast and needn't be spread."""
    partitions = spark.conf.get(SETTING)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.unset(SETTING)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set(SETTING, partitions)


@pytest.mark.parametrize("job", [
    resources.resource_inventory, resources.join_live_state, resources.release_health, resources.release_access_urls, releases.latest_revisions,
], ids=lambda j: j.__name__)
def test_no_text_is_moved(spark, tiny, large_tables, job):
    moved = exchanges(job(spark, tiny))
    assert moved and not any(re.search(r"\b(manifest|values|notes)#", columns) for _, columns in moved)


def test_texts_move_after_their_revision_is_chosen(spark, tiny, large_tables):
    told = releases.lookup_releases(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    lines = told.splitlines()
    scan = next(i for i, x in enumerate(lines) if "FileScan" in x and "manifest" in x)
    above = [x for x in reversed(lines[:scan]) if "Exchange" in x or "Join" in x]
    assert "BroadcastHashJoin" in above[0] and "LeftSemi" in above[0]


def test_rows_near_keeps_all_chosen_and_few_others(spark):
    wide = spark.range(20_000).selectExpr("id", "if(id % 7 = 0, null, cast(id as string)) as k")
    chosen = wide.where("id % 10 = 3 or id = 7")
    near = {r.id for r in rows_near(wide, chosen, ["id", "k"]).collect()}
    assert {r.id for r in chosen.collect()} <= near
    assert len(near) < 2001 + 20
    assert rows_near(wide, chosen.limit(0), ["id", "k"]).count() == 0


def test_inventory_of_heads_and_their_copies(spark, tmp_path):
    manifest = lambda name: f"apiVersion: v1\nkind: Service\nmetadata:\n  name: {name}\n"
    history = [
        release("c", "n", "a", 1, "superseded", "x", "1.0.0", manifest=manifest("old")),
        release("c", "n", "a", 2, "deployed", "x", "1.0.0", manifest=manifest("new") + "---\n" + manifest("second")),
        release("c", "n", "a", 2, "deployed", "x", "1.0.0", manifest=manifest("new") + "---\n" + manifest("second")),
        release("c", "n", "b", 1, "failed", "x", "1.0.0", manifest=""),
    ]
    releases_df(spark, history).write.parquet(f"{tmp_path}/release_revisions.parquet")
    assert rows(resources.resource_inventory(spark, str(tmp_path)), "release_name", "doc", "name") == [("a", 0, "new"), ("a", 1, "second")]
    asked = spark.createDataFrame([(1, "c", "", "a", None), (2, "c", "n", "a", 1), (3, "c", "n", "a", 9), (4, "c", "m", "a", 1)], "request_id long, cluster string, namespace string, release_name string, revision int")
    got = R.lookup_releases(releases_df(spark, history), asked)
    assert rows(got, "request_id", "found", "revision") == [(1, True, 2), (2, True, 1), (3, False, None), (4, False, None)]


def test_rows_near_and_others_are_all_rows(spark):
    rows = spark.range(2000).selectExpr("if(id % 7 = 0, null, id) as k", "id")
    chosen = rows.where("k is null or k % 3 = 0")
    near, others = (rows_near(rows, chosen, ["k"], o) for o in (False, True))
    assert near.count() + others.count() == 2000 and near.join(others, "id").count() == 0
    assert others.where("k is null or k % 3 = 0").count() == 0 and others.count() > 1000
