"""Comparisons of states with plain-Python versions, over made-up rows."""

import datetime as dt
import json
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from chartlake.operators import history as H
from chartlake.operators import releases as R
from chartlake.operators import values as V
from chartlake.operators.availability import availability_within
from chartlake.operators.resources import resource_conflicts
from chartlake.plans import catalog
from chartlake.sources.tables import SCHEMAS
from conftest import rows
from helpers import T0, release, releases_df


def test_changes_between_good_downloads(spark, tmp_path):
    index = lambda **charts: json.dumps({"entries": {n: [dict(zip(("version", "digest"), v)) for v in vs] for n, vs in charts.items()}}).encode()
    first = index(app=[("1.0", "a"), ("2.0", "b"), ("2.0", "late copy")], gone=[("1", "g")])
    second = index(app=[("3.0", "c"), ("2.0", "B"), ("1.0", "a"), (None, "x")], new=[("1", None)])
    told = [(200, first), (500, second), (200, first), (200, b"not an index"), (200, second), (200, None), (200, first)]
    fetches = [(i, "ns", repo, "", T0 + dt.timedelta(i), status, content, None) for repo in "rs" for i, (status, content) in enumerate(told, 10 * (repo == "s"))]
    spark.createDataFrame([*fetches, fetches[4]], SCHEMAS["index_fetches"]).write.parquet(f"{tmp_path}/index_fetches.parquet")
    forth = [("app", "2.0", "altered", "B", "b"), ("app", "3.0", "published", "c", None), ("gone", "1", "withdrawn", None, "g"), ("new", "1", "published", "", None)]
    back = [("app", "2.0", "altered", "b", "B"), ("app", "3.0", "withdrawn", None, "c"), ("gone", "1", "published", "g", None), ("new", "1", "withdrawn", None, "")]
    got = rows(catalog.catalog_changelog(spark, str(tmp_path)), "fetch_id", "name", "version", "change", "digest", "old_digest")
    assert got == sorted([(i + s, *r) for s in (0, 10) for i, some in ((4, forth), (6, back)) for r in some], key=repr)


def one_after_the_other(history, requests):
    """The whole fleet in memory: releases with their records (status, chart, version, deleted)."""
    fleet, told = defaultdict(dict), defaultdict(Counter)
    for name, revision, status, chart, version, deleted in history:
        fleet[name][revision] = (status, chart, version, deleted)
    for _, _, action, name, revision, chart, version, has_namespace in sorted(requests, key=lambda r: r[:2]):
        own = fleet[name]
        head = own[max(own)] if own else None
        new = None
        if action == "install" and not own and has_namespace and version or action == "upgrade" and own and not head[3] and version:
            new = ("DEPLOYED", chart, version, False)
        elif action == "rollback" and own and not head[3] and revision in own:
            new = ("DEPLOYED", *own[revision][1:3], False)
        elif action == "delete" and own:
            told[name]["applied"] += 1
            if head[3]:
                own.clear()
            else:
                own[max(own)] = ("DELETED", *head[1:3], True)
            continue
        told[name]["applied" if new else "failed"] += 1
        if new:
            own[max(own, default=0) + 1] = new
    return sorted(((n, max(own), *own[max(own)][:3], told[n]["applied"], told[n]["failed"]) if own else (n, *[None] * 4, told[n]["applied"], told[n]["failed"])
                   for n, own in fleet.items()), key=repr)


def test_planned_changes_run_in_order(spark):
    rng = random.Random(5)
    history = [(f"r{i}", rev, "FAILED", "app", f"1.{rev}", i % 5 == 0 and rev == 4) for i in range(25) for rev in (1, 3, 4)]
    requests = []
    for i in range(600):
        action = rng.choice(["install", "upgrade", "upgrade", "rollback", "delete"])
        found = rng.choice(["2.0", "3.0", None]) if action in ("install", "upgrade") else None
        name = rng.randrange(40)
        requests.append((T0 + dt.timedelta(hours=rng.randrange(200)), i, action, f"r{name}", rng.choice([None, 1, 2, 3, 5]) if action == "rollback" else None, "db", found, name % 7 > 0))
    revisions = R.normalize_releases(releases_df(spark, [
        release("c", "ns" if int(n[1:]) % 7 else "gone", n, rev, s, c, v, deleted=T0 if d else None) for n, rev, s, c, v, d in [*history, *history[:9]]
    ]))
    asked = spark.createDataFrame(
        [(i, at, "c", "ns" if ns else "gone", n, rev, a.title(), c) for at, i, a, n, rev, c, _, ns in requests] + [(999, T0, "c", "ns", "other", None, "test", None)],
        "request_id long, requested_at timestamp, cluster string, namespace string, release_name string, revision int, action string, chart_name string",
    )
    packages = spark.createDataFrame([(r[1], "ok" if r[6] else "not_found", r[6]) for r in requests], "request_id long, status string, version string")
    exist = spark.createDataFrame([("c", "ns"), ("c", "ns")], "cluster string, namespace string")
    got = H.planned_fleet(revisions, asked, packages, exist)
    assert rows(got, "release_name", "revision", "status", "chart_name", "chart_version", "applied", "failed") == one_after_the_other(history, requests)


@pytest.mark.parametrize(("block", "hours"), [(1, 1), (7, 2), (1000, 24)])
def test_availability_of_periods_equals_comparing_all_states(spark, block, hours):
    rng, seconds = random.Random(block), lambda t: T0 + dt.timedelta(seconds=t)
    states = [(rng.choice("aaab"), seq, rng.randrange(30_000), rng.choice(["ready", "down", "gone"])) for seq in range(200)]  # made up; some go back in time
    periods = [(i, rng.choice("abc"), *(rng.randrange(-9, 40_000) for _ in range(2))) for i in rng.choices(range(60), k=90)]
    want = defaultdict(lambda: [0, 0])
    for i, key, begin, until in periods:
        own = [s[1:] for s in states if s[0] == key]
        for (_, at, state), (_, to, _) in zip(own, [*own[1:], (None, 35_000, None)]):
            both = max(min(to, until) - max(at, begin), 0) if until > begin else 0
            want[i][0] += both * (state != "gone")
            want[i][1] += both * (state == "ready")
    df = spark.createDataFrame([(k, q, seconds(t), s) for k, q, t, s in [*states, *states[::5]]], "name string, seq long, received_at timestamp, state string")
    asked = spark.createDataFrame([(i, k, seconds(b), seconds(u)) for i, k, b, u in periods], "id long, name string, begin timestamp, until timestamp")
    got = {r.id: [r.observed_seconds, r.ready_seconds] for r in availability_within(asked, ["id"], df, F.lit(seconds(35_000)), ["name"], block, hours).collect()}
    assert {i: v for i, v in got.items() if any(v)} == {i: v for i, v in want.items() if any(v)}


def overrides(old, new, path=()):
    """Paths that ``new`` adds or replaces, with their values."""
    if type(old) is type(new) and isinstance(new, (dict, list)):
        at = lambda doc: doc if isinstance(doc, dict) else dict(enumerate(doc))
        for k, v in at(new).items():
            yield from overrides(at(old)[k], v, (*path, str(k))) if k in at(old) else [((*path, str(k)), v)]
    elif type(old) is not type(new) or old != new:
        yield path, new


def test_overridden_defaults_equal_comparing_each_release(spark):
    rng = random.Random(8)

    def document(depth=3):
        made = rng.choice(["scalar", "object", "array"]) if 0 < depth < 3 else "object" if depth else "scalar"
        if made == "object":
            return {k: document(depth - 1) for k in rng.sample("abcd", rng.randrange(4))}
        return [document(depth - 1) for _ in range(rng.randrange(3))] if made == "array" else rng.choice([1, 2, "x", "1", None, True])

    packages = {(c, v): document() for c in ("app", "db") for v in "123"} | {("db", "4"): [1]}
    installed = [(*rng.choice([*packages, ("db", "5")]), rng.choice([document(), document(), document(), [1], None])) for _ in range(150)]
    compared, counted = Counter(), defaultdict(Counter)
    for chart, version, own in installed:
        if isinstance(own, dict) and isinstance(packages.get((chart, version)), dict):
            compared[chart] += 1
            for path, value in overrides(packages[chart, version], own):
                counted[chart, path][json.dumps(value, sort_keys=True, separators=(",", ":"))] += 1
    want = {(c, p, compared[c], sum(n.values()), min(n, key=lambda t: (-n[t], t))) for (c, p), n in counted.items()}
    schema = "chart_name string, chart_version string, values string"
    defaults = spark.createDataFrame([(*k, json.dumps(d)) for k, d in packages.items()], schema)
    releases = spark.createDataFrame([(c, v, "not JSON" if d is None else json.dumps(d)) for c, v, d in installed], schema)
    assert {(r[0], tuple(r[1]), *r[2:]) for r in V.default_overrides(releases, defaults).collect()} == want


def test_conflicts_name_the_smallest_owner(spark):
    thing = "cluster string, api_version string, kind string, object_namespace string, name string"
    live = spark.createDataFrame([("c", "v1", "Secret", "n", x) for x in "abd"], thing)
    declared = spark.createDataFrame([("n", r, "c", "v1", "Secret", "n", x) for r, x in [("own", "a"), ("two", "b"), ("one", "b"), ("own", "e")]], "namespace string, release_name string, " + thing)
    asked = spark.createDataFrame([(1, "n", "own", "c", "v1", "Secret", "n", x) for x in "abbde"], "request_id long, namespace string, release_name string, " + thing)
    assert rows(resource_conflicts(asked, declared, live), "name", "owner_namespace", "owner_release") == [("b", "n", "one"), ("d", None, None)]
