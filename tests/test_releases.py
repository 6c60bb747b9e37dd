import datetime as dt

from chartlake.operators import releases as R
from conftest import rows
from helpers import chart, charts_df, release, releases_df, version


def hist(spark, rs):
    return R.normalize_releases(releases_df(spark, rs))


def test_status_normalisation_and_zero_deletion(spark):
    zero = dt.datetime(1, 1, 1, tzinfo=dt.timezone.utc)
    h = hist(spark, [
        release("c", "n", "a", 1, "uninstalled", "x", "1.0.0", deleted=zero),
        release("c", "n", "a", 2, "pending-upgrade", "x", "1.0.0"),
        release("c", "n", "a", 3, "DEPLOYED", "x", "1.0.0"),
        release("c", "n", "a", 3, "DEPLOYED", "x", "1.0.0"),
        release("c", "n", "a", 4, "weird", "x", "1.0.0"),
        release("c", "n", "a", 5, "uninstalling", "x", "1.0.0"),
    ])
    assert rows(h, "revision", "status", "deleted_at") == [
        (1, "DELETED", None), (2, "PENDING_UPGRADE", None), (3, "DEPLOYED", None), (4, "UNKNOWN", None), (5, "DELETING", None),
    ]


def test_status_sets():
    assert R.status_set("") == ["DEPLOYED", "FAILED"]
    assert "SUPERSEDED" not in R.status_set("all") and "PENDING_INSTALL" in R.status_set("all")
    assert R.status_set("pending_install") == ["PENDING_INSTALL"]
    assert R.status_set("Deployed, bogus") == ["DEPLOYED"]
    assert R.status_set("pending") == sorted(R.PENDING)


def test_latest_revisions_one_per_release(spark):
    h = hist(spark, [release("c", "n", "a", i, "SUPERSEDED", "x", "1.0.0") for i in (1, 2, 3)]
             + [release("c", "n", "b", i, "DEPLOYED", "x", "1.0.0") for i in (1, 2)])
    assert rows(R.latest_revisions(h), "release_name", "revision") == [("a", 3), ("b", 2)]


def test_list_releases_filters_before_latest(spark):
    h = hist(spark, [
        release("c", "n", "a", 1, "DEPLOYED", "x", "1.0.0"),
        release("c", "n", "a", 2, "SUPERSEDED", "x", "1.1.0"),
        release("c", "m", "b", 1, "FAILED", "x", "1.0.0"),
    ])
    assert rows(R.list_releases(h), "release_name", "revision") == [("a", 1), ("b", 1)]
    assert rows(R.list_releases(h, namespace="m"), "release_name") == [("b",)]
    assert R.list_releases(h, limit=1).collect()[0].release_name == "a"


def test_update_report_cases(spark):
    catalog = charts_df(spark, [
        chart("ns", "r1", "app", [version("1.1.0", "2.0", "d1"), version("1.0.0", "1.0", "d0")]),
        chart("ns", "r2", "same", [version("1.0.0", "1.0", "s1")]),
        chart("ns", "r3", "loose", [version("1.0", "1.0", "l1")]),
        chart("ns", "r4", "both", [version("3.0.0", "1.0", "b3"), version("1.0.0", "1.0", "b1")]),
        chart("ns", "r5", "both", [version("2.0.0", "1.0", "b2"), version("1.0.0", "1.0", "b1x")]),
    ])
    h = hist(spark, [
        release("c", "n", "outdated", 1, "DEPLOYED", "app", "1.0.0", "1.0"),
        release("c", "n", "current", 1, "DEPLOYED", "same", "1.0.0", "1.0"),
        release("c", "n", "invalid", 1, "DEPLOYED", "loose", "1.0", "1.0"),
        release("c", "n", "unknown", 1, "DEPLOYED", "none", "1.0.0", "1.0"),
        release("c", "n", "two", 1, "DEPLOYED", "both", "1.0.0", "1.0"),
    ])
    got = {r.release_name: r for r in R.update_report(h, catalog).collect()}
    assert (got["outdated"].up_to_date, got["outdated"].latest_version, got["outdated"].update_kind) == (False, "1.1.0", "app")
    assert (got["current"].up_to_date, got["current"].update_kind, got["current"].error) == (True, None, None)
    assert (got["invalid"].up_to_date, got["invalid"].error) == (False, "invalid version")
    assert (got["unknown"].up_to_date, got["unknown"].latest_version, got["unknown"].repo_name) == (True, "", "")
    assert (got["two"].latest_version, got["two"].repo_name, got["two"].update_kind) == ("2.0.0", "r5", "chart")
    high = {r.release_name: r for r in R.update_report(h, catalog, pick="highest").collect()}
    assert high["two"].latest_version == "3.0.0"


def test_classify_errors(spark):
    log = spark.createDataFrame(
        [(1, "api", 'secret "x" already exists'), (2, "api", "release: y not found"), (3, "api", "Unauthorized"),
         (4, "api", "release x failed"), (5, "api", "Release x FAILED"), (6, "api", "boom"), (7, "test", "already exists")],
        "log_id long, source string, message string",
    )
    assert rows(R.classify_errors(log), "log_id", "status_code") == [(1, 409), (2, 404), (3, 403), (4, 422), (5, 500), (6, 500)]


def test_rollback_targets(spark):
    h = hist(spark, [release("c", "n", "a", 1, "SUPERSEDED", "x", "1"), release("c", "n", "a", 3, "DEPLOYED", "x", "1"),
                     release("c", "n", "b", 1, "DEPLOYED", "x", "1")])
    assert rows(R.rollback_targets(h), "release_name", "target", "is_default", "exists") == [
        ("a", 1, False, True), ("a", 2, True, False),
    ]


def test_check_change_requests(spark):
    h = hist(spark, [release("c", "n", "a", 1, "DEPLOYED", "x", "1")])
    ns = spark.createDataFrame([("c", "n")], "cluster string, namespace string")
    req = spark.createDataFrame(
        [(1, "c", "n", "a", None, "install"), (2, "c", "n", "b", None, "Install"), (3, "c", "zz", "b", None, "install"),
         (4, "c", "n", "a", None, "rollback"), (5, "c", "n", "a", 1, "rollback"), (6, "c", "n", "q", None, "upgrade"),
         (7, "c", "n", "a", None, "reinstall")],
        "request_id long, cluster string, namespace string, release_name string, revision int, action string",
    )
    assert rows(R.check_change_requests(req, h, ns), "request_id", "ok", "reason") == [
        (1, False, "exists"), (2, True, None), (3, False, "no_namespace"), (4, False, "no_revision"), (5, True, None),
        (6, False, "not_found"), (7, False, "unknown_action"),
    ]


def test_summarize_tests_in_arrival_order(spark):
    t0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    log = spark.createDataFrame(
        [(2, t0, "c", "n", "a", "test", "FAILED", "second"), (1, t0, "c", "n", "a", "test", "FAILED", "first"),
         (3, t0 + dt.timedelta(1), "c", None, "a", "test", "PASSED", "x"), (4, t0, "c", "n", "a", "api", None, "ignored")],
        "log_id long, logged_at timestamp, cluster string, namespace string, release_name string, source string, status string, message string",
    )
    assert rows(R.summarize_tests(log), "namespace", "status", "messages", "n") == [
        ("n", "FAILED", "first\nsecond", 2), (None, "PASSED", "x", 1),
    ]
