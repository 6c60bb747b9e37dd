import json

from chartlake.plans import catalog
from chartlake.sources import api_export
from helpers import chart, charts_df, version


def test_documents_are_found_by_path(spark, tmp_path):
    charts = charts_df(spark, [
        chart("n", "r", "web é", [version("2.0.0", "9", "d2"), version("1.0.0", "8", "d1"), version("2.0.0", "7", "other")], icon="i.png"),
        chart("n", "r", "bare", []),
        *[chart("n", "r", f"more-{i}", [version("1.0.0")]) for i in range(40)],
    ])
    root = str(tmp_path / "api")
    docs = api_export.write_documents(api_export.catalog_documents(charts), root, rows_per_folder=9)
    assert docs.count() == docs.select("path").distinct().count() == 2 + 2 + 80
    web = api_export.find_document(spark, root, "/v1/charts/r/web é")
    assert len(web.inputFiles()) == 1
    told = json.loads(web.first().document)
    assert told["attributes"]["name"] == "web é" and "versions" not in told["attributes"]
    latest = told["relationships"]["latestChartVersion"]
    assert latest["data"]["app_version"] == "9" and latest["links"]["self"] == "/v1/charts/r/web é/versions/2.0.0"
    back = json.loads(api_export.find_document(spark, root, latest["links"]["self"]).first().document)
    assert back["id"] == "r/web é-2.0.0" and back["attributes"]["digest"] == "d2"
    assert back["relationships"]["chart"] == {"data": told["attributes"], "links": {"self": told["links"]["self"]}}
    bare = api_export.find_document(spark, root, "/v1/charts/r/bare").first()
    assert bare.related_path is None and bare.readme_path is None and json.loads(bare.document)["id"] == "r/bare"
    assert api_export.find_document(spark, root, "/v1/charts/r/none").count() == 0


def test_every_written_document_is_json(spark, tiny, tmp_path):
    docs = catalog.catalog_api_export(spark, tiny, str(tmp_path / "api"))
    for r in docs.collect():
        told = json.loads(r.document)
        assert (told["id"], told["type"], told["links"]["self"]) == (r.id, r.type, r.path) and list(told["relationships"]) == [r.relationship]
