import datetime as dt
import hashlib
import io
import tarfile

from pyspark.sql import functions as F

from chartlake.operators import sync as S
from chartlake.sources import catalog_store
from chartlake.sources.archives import extract_package_files, package_files
from chartlake.sources.tables import SCHEMAS
from conftest import rows
from helpers import chart, charts_df, version

T = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def tgz(files):
    buf = io.BytesIO()
    with tarfile.open(fileobj=buf, mode="w:gz") as tar:
        for name, text in files:
            data = text.encode()
            info = tarfile.TarInfo(name)
            info.size = len(data)
            tar.addfile(info, io.BytesIO(data))
    return buf.getvalue()


def test_package_files_case_and_missing():
    arc = tgz([("app/Chart.yaml", "name: app\nversion: 1.10\n"), ("app/Readme.md", "hello"), ("app/values.yaml", "a: 1"),
               ("app/charts/sub/README.md", "nested"), ("app/README.MD", "last wins")])
    out = package_files(arc)
    assert out == {"readme": "last wins", "values": "a: 1", "schema": "", "chart_name": "app", "chart_version": "1.10", "error": None}
    assert package_files(arc[: len(arc) // 2])["error"] == "corrupt archive"
    assert package_files(b"<html>not found</html>")["error"] == "corrupt archive"


INDEX_V1 = b"""entries:
  app:
  - {name: app, version: 1.0.0, digest: d1, urls: [files/app-1.0.0.tgz]}
  web:
  - {name: web, version: 0.1.0, urls: [files/web-0.1.0.tgz]}
"""
INDEX_V2 = b"""entries:
  app:
  - {name: app, version: 1.1.0, digest: d2, urls: [files/app-1.1.0.tgz]}
  - {name: app, version: 1.0.0, digest: d1, urls: [files/app-1.0.0.tgz]}
"""


def inputs(spark):
    specs = spark.createDataFrame(
        [("ns", "r1", "helm", " https://h.example/r1 ", None, 0, T), ("ns", "r2", "helm", "htps:/bad", None, 0, T),
         ("ns", "r3", "helm", "https://h.example/r3", None, 0, T), ("ns", "r4", "helm", "https://h.example/r4", None, 0, T)],
        SCHEMAS["repo_specs"],
    )
    fetches = spark.createDataFrame(
        [(1, "ns", "r1", "u", T, 200, INDEX_V1, None), (2, "ns", "r1", "u", T + dt.timedelta(1), 200, INDEX_V2, None),
         (3, "ns", "r3", "u", T, 200, b"just a scalar\n", None), (4, "ns", "r4", "u", T, None, None, "timeout")],
        SCHEMAS["index_fetches"],
    )
    arc = tgz([("app/README.md", "readme of 1.1.0"), ("app/values.yaml", "a: 2")])
    assets = spark.createDataFrame(
        [(1, "ns", "r1", "https://h.example/r1/files/app-1.1.0.tgz", "archive", T, 200, "application/x-gzip", arc),
         (2, "ns", "r1", "/icon.png", "icon", T, 200, "image/png", b"\x89PNG\r\n\x1a\n...."),
         (3, "ns", "r1", "/icon.svg", "icon", T, 200, "image/svg+xml; charset=utf-8", b"<svg/>"),
         (4, "ns", "r1", "/icon.html", "icon", T, 200, "text/html", b"<html>")],
        SCHEMAS["asset_fetches"],
    )
    stored = charts_df(spark, [
        chart("ns", "r1", "app", [version("1.0.0", digest="d1")], repo_url="https://h.example/r1"),
        chart("ns", "r1", "gone", [version("0.1.0")], repo_url="https://h.example/r1"),
        chart("other", "x", "kept", [version("2.0.0")]),
    ])
    repos = spark.createDataFrame(
        [("ns", "r1", hashlib.sha256(INDEX_V1).hexdigest(), T), ("other", "x", "abc", T)], SCHEMAS["catalog_repos"]
    )
    return specs, fetches, assets, stored, repos


def test_changed_and_merge(spark):
    specs, fetches, assets, stored, repos = inputs(spark)
    changed = S.changed_repos(fetches, repos)
    assert rows(changed, "repo_name", "is_new") == [("r1", False), ("r3", True)]
    incoming = S.incoming_charts(fetches, changed)
    actions = S.merge_charts(stored, incoming, incoming.select("repo_namespace", "repo_name"))
    assert rows(actions, "repo_name", "name", "action") == [("r1", "app", "update"), ("r1", "gone", "delete"), ("x", "kept", "keep")]


def test_sync_catalog_report_and_idempotence(spark, tmp_path):
    specs, fetches, assets, stored, repos = inputs(spark)
    out = S.sync_catalog(specs, fetches, assets, stored, repos)
    assert rows(out["report"], "repo_name", "outcome", "charts") == [
        ("r1", "synced", 1), ("r2", "invalid_url", 0), ("r3", "bad_index", 0), ("r4", "fetch_failed", 0),
    ]
    assert rows(out["charts"], "chart_id") == [("r1/app",), ("x/kept",)]
    assert rows(out["files"], "name", "version", "readme") == [("app", "1.1.0", "readme of 1.1.0")]
    root = str(tmp_path / "catalog")
    catalog_store.write_snapshot(spark, root, {k: out[k] for k in ("charts", "repos", "files")})
    charts1 = catalog_store.read_table(spark, root, "charts")
    repos1 = catalog_store.read_table(spark, root, "repos")
    again = S.sync_catalog(specs, fetches, assets, charts1, repos1)
    assert rows(again["report"], "repo_name", "outcome") == [
        ("r1", "unchanged"), ("r2", "invalid_url"), ("r3", "bad_index"), ("r4", "fetch_failed"),
    ]
    cols = ("repo_namespace", "repo_name", "chart_id", "name", "description")
    assert rows(again["charts"], *cols) == rows(charts1, *cols)


def test_icons_and_pending(spark):
    specs, fetches, assets, stored, repos = inputs(spark)
    charts = charts_df(spark, [
        chart("ns", "r1", "a", [version("1.1.0", digest=hashlib.sha256(assets.where("fetch_id = 1").first().content).hexdigest(),
                                        urls=["files/app-1.1.0.tgz"]), version("1.0.0", urls=[])], icon="/icon.png",
              repo_url="https://h.example/r1/"),
        chart("ns", "r1", "b", [version("1.0.0")], icon="/icon.svg"),
        chart("ns", "r1", "c", [version("1.0.0")], icon="/icon.html"),
        chart("ns", "r1", "d", [version("1.0.0")], icon=""),
    ])
    icons = S.attach_icons(charts, assets).select("name", "has_icon", "icon_content_type", F.length("raw_icon").alias("n"))
    assert rows(icons) == [("a", True, "image/png", 12), ("b", True, "image/svg+xml; charset=utf-8", 6), ("c", False, None, None), ("d", False, None, None)]
    pend = rows(S.pending_files(charts, assets), "name", "version", "url", "is_latest")
    assert ("a", "1.0.0", None, False) in pend
    assert all(p[:2] != ("a", "1.1.0") for p in pend)


def test_extract_package_files_rows(spark):
    specs, fetches, assets, stored, repos = inputs(spark)
    out = rows(extract_package_files(assets), "fetch_id", "readme", "values", "error")
    assert out == [(1, "readme of 1.1.0", "a: 2", None)]
