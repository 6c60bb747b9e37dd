import hashlib

import pyarrow as pa
from pyspark.sql import functions as F

from chartlake.operators import catalog as C
from chartlake.sources import indexes

INDEX = b"""apiVersion: v1
entries:
  acme-db:
  - name: acme-db
    version: 1.9.0
    appVersion: 1.10
    created: 2026-01-02T03:04:05.123456789Z
    description: old one
    digest: d1
    urls: [files/acme-db-1.9.0.tgz]
  - name: acme-db
    version: 1.10.0
    appVersion: "2.0"
    created: 2026-02-02T03:04:05Z
    description: new one
    digest: d2
    keywords: [db, store]
    urls: [files/acme-db-1.10.0.tgz]
  acme-web:
  - name: acme-web
    version: 0.1.0
    deprecated: true
    urls: []
"""


def fetches(spark, docs):
    return spark.createDataFrame(
        [(i + 1, "ns", f"repo{i}", d) for i, d in enumerate(docs)],
        "fetch_id long, repo_namespace string, repo_name string, content binary",
    )


def test_entries_keep_text_and_positions(spark):
    e = indexes.parse_index_entries(fetches(spark, [INDEX]))
    got = {(r.name, r.pos): r for r in e.collect()}
    assert set(got) == {("acme-db", 0), ("acme-db", 1), ("acme-web", 0)}
    assert got[("acme-db", 0)].app_version == "1.10"
    assert str(got[("acme-db", 0)].created).startswith("2026-01-02 03:04:05.123456")
    assert got[("acme-web", 0)].deprecated is True and got[("acme-db", 1)].deprecated is False
    assert got[("acme-db", 0)].keywords == [] and got[("acme-db", 1)].keywords == ["db", "store"]
    assert all(r.error is None for r in got.values())


def test_bad_documents_are_error_rows(spark):
    docs = [b"just a scalar\n", b"entries: [1, 2]\n", b"entries: {}\n", b"a: [\n", b"apiVersion: v1\n", b"entries:\n"]
    e = indexes.parse_index_entries(fetches(spark, docs))
    out = sorted((r.fetch_id, r.pos, r.error) for r in e.collect())
    assert out == [(i, None, "invalid index") for i in (1, 2, 4, 5, 6)]


def test_parsed_documents_are_passed_on_one_at_a_time():
    read = indexes._parse_index_udf.func(iter([pa.array([INDEX, None, INDEX]), pa.array([b"a: ["])]))
    assert [[text is not None for text in part.to_pylist()] for part in read] == [[True], [False], [True], [False]]


def test_build_charts_newest_first_and_deprecated_chart_dropped(spark):
    e = indexes.parse_index_entries(fetches(spark, [INDEX]))
    charts = C.build_charts(e).collect()
    assert [c.chart_id for c in charts] == ["repo0/acme-db"]
    c = charts[0]
    assert [v.version for v in c.versions] == ["1.10.0", "1.9.0"]
    assert c.description == "new one"


def test_rank_puts_unparsable_last(spark):
    df = spark.createDataFrame(
        [("n", "r", "c", 0, "banana"), ("n", "r", "c", 1, "1.0"), ("n", "r", "c", 2, "0.9.0")],
        "repo_namespace string, repo_name string, name string, pos int, version string",
    )
    out = sorted((r.rank, r.version) for r in C.rank_versions(df).collect())
    assert out == [(1, "1.0"), (2, "0.9.0"), (3, "banana")]


def test_checksum_matches_sha256(spark):
    df = spark.createDataFrame([(b"this is a test",)], "content binary")
    got = df.select(F.sha2("content", 256)).first()[0]
    assert got == hashlib.sha256(b"this is a test").hexdigest()
    assert got.startswith("2e99758548972a8e")
