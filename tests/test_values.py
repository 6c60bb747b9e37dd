import json
import random
from hypothesis import strategies as st
from chartlake.functions.partitioning import join_in_slices
from chartlake.operators import values as V
from conftest import rows

scalars = st.one_of(st.none(), st.booleans(), st.integers(-5, 5), st.text("ab.0", max_size=3))
trees = st.recursive(
    scalars,
    lambda c: st.one_of(st.lists(c, max_size=3), st.dictionaries(st.text("ab.0", max_size=3), c, max_size=3)),
    max_leaves=10,
)


def test_edits(spark):
    docs = spark.createDataFrame(
        [("d1", '{"a": null, "l": [1, 2, 3], "k": {"x.y": 1}}'), ("d2", ""), ("d3", "{}")], "doc_id string, text string"
    )
    edits = spark.createDataFrame(
        [("d1", 1, 1, "set", ["a", "b"], '"v"'), ("d1", 2, 2, "delete", ["l", "0"], None), ("d1", 3, 3, "delete", ["nope", "x"], None),
         ("d1", 4, 4, "set", ["k", "x.y"], "2"), ("d1", 4, 5, "set", ["new"], "[]"), ("d2", 1, 6, "set", ["a"], "1"),
         ("d3", 1, 7, "rename", ["a"], "1")],
        "doc_id string, seq int, edit_id long, op string, path array<string>, value_json string",
    )
    out = dict(rows(V.edited_documents(docs, edits), "doc_id", "document"))
    assert out == {"d1": '{"a":{"b":"v"},"l":[2,3],"k":{"x.y":2},"new":[]}', "d2": '{"a":1}', "d3": "{}"}


def test_flatten_rows_and_get_values(spark):
    docs = spark.createDataFrame([("d", '{"service": {"type": null}, "e": [], "n": 0, "f": false}'), ("x", "not json")], "doc_id string, text string")
    nodes = rows(V.flatten_values(docs), "doc_id", "type", "value_json", "ordinal")
    assert ("d", "null", "null", 0) in nodes and ("d", "array", "[]", 1) in nodes and len(nodes) == 6
    got = dict(rows(V.get_values(docs, ["service", "type"], '"ClusterIP"'), "doc_id", "value_json"))
    assert got == {"d": '"ClusterIP"', "x": '"ClusterIP"'}
    assert dict(rows(V.get_values(docs, ["f"], "1"), "doc_id", "value_json"))["d"] == "false"
    assert dict(rows(V.get_values(docs, ["n"], "1"), "doc_id", "value_json"))["d"] == "0"


def test_prune_and_key_usage(spark):
    docs = spark.createDataFrame(
        [("d1", '{"a": {"b": ""}, "c": {"d": [0]}, "e": true, "f": "x"}'), ("d2", '{"a": 1, "z": null}')], "doc_id string, text string"
    )
    nodes = V.flatten_values(docs)
    assert dict(rows(V.prune_empty_parameters(nodes), "doc_id", "kept_keys")) == {"d1": "c,f", "d2": "a"}
    assert rows(V.values_key_usage(nodes), "key", "releases", "non_empty") == [
        ("a", 2, 2), ("c", 1, 1), ("e", 1, 1), ("f", 1, 1), ("z", 1, 0),
    ]


def test_form_parameters(spark):
    schema = {"properties": {
        "replicas": {"type": "integer", "form": True, "title": "Replicas", "default": 1, "sliderMin": 0},
        "disk": {"type": "string", "form": True, "default": "10.5Gi", "minimum": 2}, "cpu": {"form": True, "minimum": 3},
        "svc": {"type": "object", "form": True, "properties": {
            "type": {"type": ["string", "null"], "form": True, "hidden": {"path": "svc/hide", "value": True}},
            "port": {"type": "number", "form": True, "default": 80, "hidden": "svc.hide"},
        }},
        "plain": {"type": "object", "properties": {"debug": {"type": "boolean", "form": True, "hidden": True}}},
        "list": {"type": "array", "properties": {"no": {"form": True}}},
    }}
    schemas = spark.createDataFrame([(1, json.dumps(schema)), (2, "{}"), (3, "not json")], "fetch_id long, schema string")
    docs = spark.createDataFrame(
        [(1, None, "svc: {hide: true, port: null}\nplain: {debug: false}\n", True), (1, "r", '{"replicas": 0, "svc": {"hide": 1}}', False), (2, None, "a: 1", True), (3, None, "a: 1", True)],
        "fetch_id long, release string, text string, is_yaml boolean",
    )
    got = {(r.release, r.path): (r.parent, r.type, r.value_json, r.hidden) for r in V.form_parameters(schemas, docs, ["release"]).collect()}
    sliders = V.form_parameters(schemas, docs, ["release"]).where("release is null").select("path", "slider_value")
    assert dict(rows(sliders)) == {"replicas": 1.0, "disk": 10.5, "cpu": 3.0, "svc": None, "svc/type": None, "svc/port": 80.0, "plain/debug": None}
    for path in ("disk", "cpu"):
        assert got.pop((None, path)) == got.pop(("r", path))
    assert got == {
        (None, "replicas"): ("", "integer", "1", False), (None, "svc"): ("", "object", '{"hide":true,"port":null}', False),
        (None, "svc/type"): ("svc", "string", None, True), (None, "svc/port"): ("svc", "number", "80", True),
        (None, "plain/debug"): ("plain", "boolean", "false", True),
        ("r", "replicas"): ("", "integer", "0", False), ("r", "svc"): ("", "object", '{"hide":1}', False),
        ("r", "svc/type"): ("svc", "string", None, False), ("r", "svc/port"): ("svc", "number", "80", False),
        ("r", "plain/debug"): ("plain", "boolean", None, True),
    }


def test_what_forms_store_grows_with_documents_not_with_pairs(spark, monkeypatch):
    stored = []
    store = V.materialize
    monkeypatch.setattr(V, "materialize", lambda df, purpose: stored.append(store(df, purpose)) or stored[-1])
    schema = json.dumps({"properties": {"a": {"form": True, "default": 0}, "b": {"form": True, "hidden": "a"}}})
    schemas = spark.range(20).selectExpr("id as fetch_id", "'c' as chart", f"'{schema}' as schema")
    docs = spark.range(30).selectExpr("'c' as chart", "id as release", """concat('{"a": ', id, ', "x": [1, 2]}') as text""", "false as is_yaml")
    got = V.form_parameters(schemas, docs, ["release"], ["chart"])
    assert rows(got, "fetch_id", "release", "path", "value_json") == sorted(
        ((f, r, *p) for f in range(20) for r in range(30) for p in (("a", str(r)), ("b", None))), key=repr
    )
    assert sorted(df.count() for df in stored) == [30, 40]


def test_slices_join_every_pair_once(spark):
    left = spark.range(50).selectExpr("if(id < 40, 'much', 'little') as k", "id as a")
    right = spark.range(12).selectExpr("if(id < 9, 'much', 'little') as k", "id as b")
    got = join_in_slices(left, right, ["k"], ["a"], rows=7)
    assert rows(got, "k", "a", "b") == rows(left.join(right, "k"), "k", "a", "b")


def test_rebase_keeps_user_changes(spark):
    rows_ = [("r", "a: 1\nb: 2\nl: [1, 2]\n", "a: 10\nb: 2\nc: 3\nl: [1, 2, 3]\n", '{"a": 1, "b": 5, "l": [1], "u": true}')]
    df = spark.createDataFrame(rows_, "k string, old_defaults string, new_defaults string, deployed string")
    out = V.rebase_values(df, ["k"]).first().document
    assert json.loads(out) == {"a": 10, "b": 5, "c": 3, "l": [1, 3], "u": True}


def test_drift_between_consecutive_revisions(spark):
    history = [("a", 1, '{"x": 1}'), ("a", 2, '{"x": 2}'), ("a", 2, '{"x": 2}'), ("a", 4, '{"x": 2, "y": [1]}'), ("a", 5, '{"x": 2, "y": []}'), ("a", 6, '{"y": [], "x": 2.0}'), ("b", 1, "{}")]
    df = spark.createDataFrame(history, "release string, revision int, values string")
    got = [(r.revision, r.op, tuple(r.path), r.value_json) for r in V.revision_drift(df, ["release"]).collect()]
    assert sorted(got) == [(2, "replace", ("x",), "2"), (5, "remove", ("y", "0"), None)]
