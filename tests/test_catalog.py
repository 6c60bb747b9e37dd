from pyspark.sql import functions as F

from chartlake.operators import catalog as C
from helpers import chart, charts_df, version
from conftest import rows


def three_charts(spark):
    return charts_df(spark, [
        chart("ns", "r1", "alpha", [version("1.0.0", digest="x")], description="the alpha", keywords=["db"]),
        chart("ns", "r2", "beta", [version("2.0.0", digest="y")], maintainers=[("Gateway Team", "g@x.example", None)]),
        chart("ns", "r3", "gamma", [version("1.0.0", digest="x")], sources=["https://src.example/gateway"]),
    ])


def test_dedupe_keeps_first_of_shared_digest(spark):
    out = rows(C.dedupe(three_charts(spark)), "chart_id")
    assert out == [("r1/alpha",), ("r2/beta",)]
    groups = rows(C.dedupe_by_digest(three_charts(spark)), "digest", "chart_id", "group_size")
    assert groups == [("x", "r1/alpha", 2), ("y", "r2/beta", 1)]


def test_empty_and_null_digests_collapse(spark):
    df = charts_df(spark, [
        chart("ns", "r1", "a", [version("1.0.0", digest="")]),
        chart("ns", "r2", "b", [("1.0.0", "1", None, None, [])]),
    ])
    assert rows(C.dedupe(df), "chart_id") == [("r1/a",)]


def test_list_positions_and_pages(spark):
    df = charts_df(spark, [chart("ns", f"r{i}", n, [version("1.0.0", digest=n)]) for i, n in enumerate("dcba")])
    listed = C.list_charts(df)
    assert rows(listed, "name", "position") == [("a", 1), ("b", 2), ("c", 3), ("d", 4)]
    p2 = C.paginate(listed, page=2, size=2)
    assert rows(p2, "name", "total_pages") == [("c", 2), ("d", 2)]
    past = C.paginate(listed, page=9, size=2)
    assert rows(past, "name", "page") == [("c", 2), ("d", 2)]
    assert rows(C.paginate(listed, page=1, size=0), "total_pages") == [(1,)] * 4


def test_empty_list_has_one_page(spark):
    empty = C.list_charts(charts_df(spark, []))
    assert C.paginate(empty, 1, 10).count() == 0


def test_search_fields_are_case_sensitive(spark):
    found = rows(C.search_charts(three_charts(spark), "Gateway|gateway", show_duplicates=True), "chart_id")
    assert found == [("r2/beta",), ("r3/gamma",)]
    assert rows(C.search_charts(three_charts(spark), "DB", show_duplicates=True), "chart_id") == []
    assert rows(C.search_charts(three_charts(spark), "^db$", show_duplicates=True), "chart_id") == [("r1/alpha",)]


def test_filter_by_text_is_literal(spark):
    df = three_charts(spark)
    assert rows(C.filter_by_text(df, "chart_id", "R1/AL"), "chart_id") == [("r1/alpha",)]
    assert C.filter_by_text(df, "chart_id", ".*").count() == 0
    assert C.filter_by_text(df, "chart_id", "").count() == 3


def test_short_description(spark):
    long_text = ("word " * 30).strip()
    nospace = "x" * 120
    df = spark.createDataFrame([("short",), (long_text,), (nospace,)], "description string")
    out = [r[0] for r in df.select(C.short_description()).collect()]
    assert out[0] == "short"
    assert out[1].endswith("...") and len(out[1]) <= 93 and not out[1][:-3].endswith(" ")
    assert out[2] == "..."


def test_charts_with_version_needs_one_matching_version(spark):
    df = charts_df(spark, [
        chart("ns", "r1", "app", [version("2.0.0", "b", "d2"), version("1.0.0", "a", "d1")]),
        chart("ns", "r2", "app", [version("1.0.0", "b", "d3")]),
    ])
    keys = spark.createDataFrame([("app", "1.0.0", "a")], "chart_name string, chart_version string, app_version string")
    out = rows(C.charts_with_version(df, keys), "chart_id", "latest_version")
    assert out == [("r1/app", "2.0.0")]


def test_lookup_versions(spark):
    df = charts_df(spark, [chart("ns", "r1", "app", [version("2.0.0"), version("1.0.0")])])
    req = spark.createDataFrame(
        [(1, "r1/app", ""), (2, "r1/app", "1.0.0"), (3, "r1/app", "9.9.9"), (4, "r1/none", "")],
        "request_id long, chart_id string, version string",
    )
    assert rows(C.lookup_versions(df, req), "request_id", "found", "version") == [
        (1, True, "2.0.0"), (2, True, "1.0.0"), (3, False, None), (4, False, None),
    ]


def entries(spark, rows_):
    return spark.createDataFrame(
        rows_, "repo_namespace string, repo_name string, name string, pos int, version string, urls array<string>, url string"
    )


def test_resolve_packages_rules(spark):
    base = "https://h.example/repo/index.yaml"
    e = entries(spark, [
        ("ns", "r", "app", 0, "1.2.3", ["files/a-1.2.3.tgz"], base),
        ("ns", "r", "app", 1, "1.4.0", ["https://cdn.example/a-1.4.0.tgz"], base),
        ("ns", "r", "app", 2, "2.0.0-rc.1", ["/abs/a-2.0.0-rc.1.tgz"], base),
        ("ns", "r", "app", 3, "1.4.5", [], base),
        ("ns", "r", "old", 0, "0.3.0-a", ["a"], base),
        ("ns", "r", "old", 1, "odd text", ["b"], base),
    ])
    req = spark.createDataFrame(
        [(1, "ns", "r", "app", ""), (2, "ns", "r", "app", "^1.2.0"), (3, "ns", "r", "app", "~1.2"),
         (4, "ns", "r", "app", "1.2.3"), (5, "ns", "r", "app", "3.0.0"), (6, "ns", "r", "app", "2.0.0-rc.1"),
         (7, "ns", "r", "nope", ""), (8, "ns", "r", "app", "^1.2.9"), (9, "ns", "r", "app", "1.2.3+other"), (10, "ns", "r", "app", "^2.0.0"),
         (11, "ns", "r", "old", ""), (12, "ns", "r", "old", "~0.3"), (13, "ns", "r", "old", "odd text")],
        "request_id long, repo_namespace string, repo_name string, name string, version string",
    )
    got = {r.request_id: (r.status, r.version, r.url) for r in C.resolve_packages(e, req).collect()}
    assert got[1] == ("no_urls", "1.4.5", None)
    # A pre-release is below its release, so the range up to 2.0.0 holds it.
    assert got[2] == got[8] == ("ok", "2.0.0-rc.1", "https://h.example/abs/a-2.0.0-rc.1.tgz")
    assert got[9][:2] == ("ok", "1.2.3")
    assert got[10] == got[11] == got[12] == ("not_found", None, None)
    assert got[13][:2] == ("ok", "odd text")
    assert got[3] == ("ok", "1.2.3", "https://h.example/repo/files/a-1.2.3.tgz")
    assert got[4] == ("ok", "1.2.3", "https://h.example/repo/files/a-1.2.3.tgz")
    assert got[5] == ("not_found", None, None)
    assert got[6] == ("ok", "2.0.0-rc.1", "https://h.example/abs/a-2.0.0-rc.1.tgz")
    assert got[7] == ("not_found", None, None)


def test_relative_urls_resolve_against_directory(spark):
    from chartlake.functions.urls import resolve_against_directory

    df = spark.createDataFrame(
        [("https://h/repo/", "a.tgz"), ("https://h/repo/index.yaml", "a.tgz"), ("https://h/repo", "a.tgz"), ("https://h", "a.tgz")],
        "base string, rel string",
    )
    out = [r[0] for r in df.select(resolve_against_directory(F.col("rel"), F.col("base"))).collect()]
    assert out == ["https://h/repo/a.tgz", "https://h/repo/a.tgz", "https://h/a.tgz", "https://h/a.tgz"]


def test_mirror_groups(spark):
    df = charts_df(spark, [
        chart("ns", "a", "x", [version("1.0.0", digest="d1"), version("0.9.0", digest="d0")]),
        chart("ns", "b", "x", [version("0.9.0", digest="d0"), version("1.0.0", digest="d1")]),
        chart("ns", "c", "x", [version("1.0.0", digest="d1")]),
    ])
    assert rows(C.mirror_groups(df), "name", "repos", "mirrors", "versions") == [("x", "ns/a,ns/b", 2, 2)]
