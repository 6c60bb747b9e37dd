"""One bad or unusual document neither stops a job nor hides its neighbours. All inputs are made up."""

import datetime as dt
import io
import json
import tarfile

import pytest
from chartlake.operators import resources, values
from chartlake.sources import archives, catalog_store, indexes
from pyspark.sql import functions as F

INDEX = "entries:\n  web:\n  - {version: !!int abc, created: !!timestamp abc, appVersion: !!float 1.10}\n  - {<<: &base {description: d}, version: 1.10}\n"


def entries(text):
    return json.loads(indexes.parse_index_document(text.encode()))


def test_tagged_scalars_are_text_and_merge_keys_count():
    first, second = entries(INDEX)
    assert (first["version"], first["created"], first["app_version"]) == ("abc", "abc", "1.10")
    assert (second["version"], second["description"]) == ("1.10", "d")


def test_large_documents_and_bad_neighbours(spark):
    large = "entries:\n  web:\n" + "".join(f"  - {{version: 1.0.{i}, urls: [a, b]}}\n" for i in range(4000))
    fetches = spark.createDataFrame(
        [(1, "n", "a", bytearray(large.encode())), (2, "n", "b", bytearray(b"entries: [")), (3, "n", "c", bytearray(INDEX.encode()))],
        "fetch_id long, repo_namespace string, repo_name string, content binary")
    got = {(r.fetch_id, r.error): r["count"] for r in indexes.parse_index_entries(fetches).groupBy("fetch_id", "error").count().collect()}
    assert got == {(1, None): 4000, (2, "invalid index"): 1, (3, None): 2}


def test_archive_folder_in_any_case():
    out = io.BytesIO()
    with tarfile.open(fileobj=out, mode="w:gz") as tar:
        for name in ("Web/Chart.yaml", "web/README.md"):
            info = tarfile.TarInfo(name)
            info.size = 2
            tar.addfile(info, io.BytesIO(b"hi"))
    assert archives.package_files(out.getvalue())["readme"] == "hi"


def test_urls_lose_all_outer_white_space(spark):
    df = spark.createDataFrame([("\t http://h.example/r/ \n",)], "url string").select(indexes.index_url(F.col("url")))
    assert df.first()[0] == "http://h.example/r/index.yaml"


def test_a_batch_after_a_reset_is_the_latest_snapshot(spark, tmp_path):
    root = str(tmp_path)
    catalog_store.write_catalog(spark, root, None, None, mode="reset")
    row = [("n", "r", "sum", dt.datetime(2026, 1, 1))]
    repos = spark.createDataFrame(row, catalog_store.TABLE_SCHEMAS["repos"])
    catalog_store.write_snapshot(spark, root, {"repos": repos}, "batch-1")
    assert catalog_store.read_table(spark, root, "repos").count() == 1


def live(spark, *rows):
    return spark.createDataFrame([("c", "n", *r) for r in rows], "cluster string, namespace string, kind string, name string, api_version string, object string")


def test_a_service_without_a_type_has_no_external_address(spark):
    assert resources.service_summary(live(spark, ("Service", "s", "v1", "{}"))).first().external_ip == "None"


@pytest.mark.parametrize(("path", "value"), [(["tcp", "8080"], '"x"'), (["list", "1"], "2"), (["list", "a"], "0")])
def test_digits_are_keys_or_positions(spark, path, value):
    docs = spark.createDataFrame([("d", '{"tcp":{"8080":"x"},"list":[1,2]}')], "doc_id string, text string")
    assert values.get_values(docs, path, "0").first().value_json == value


def test_half_surrogates_and_null_documents(spark):
    docs = spark.createDataFrame([("a", '{"a":"\\ud83d","é":true}'), ("b", "null")], "doc_id string, text string")
    nodes = values.flatten_values(docs)
    assert {r.doc_id: r.document for r in values.nest_values(nodes).collect()}["b"] == "null"
    assert {r.doc_id: r.kept_keys for r in values.prune_empty_parameters(nodes).collect()} == {"a": "a", "b": ""}
    assert {r.doc_id: r.kept_keys for r in values.prune_empty_parameters(nodes, keep_booleans=True).collect()} == {"a": "a,é", "b": ""}
