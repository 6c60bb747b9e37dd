"""Configuration analytics over values documents as DataFrames.

Documents are ``(doc_id, text)`` rows of JSON. Flattening turns each into
``value_nodes`` rows (path, type, scalar JSON, ordinal), on which lookups,
pruning, differences, form parameters and fleet roll-ups are plain joins and
aggregations. Order-dependent work on a single document (applying edits, replaying
changes, schema checks) runs in vectorised Python UDFs, one document per call.
"""

from __future__ import annotations


import pandas as pd
import yaml
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from chartlake.functions import valuetree as vt
from chartlake.functions.partitioning import join_in_slices, spread
from chartlake.session import materialize

NODES = "array<struct<path:array<string>,type:string,value_json:string,ordinal:int>>"
WHOLE_NODES = "array<struct<path:array<string>,way:string,type:string,text:string,same:string>>"
FORM = (
    "array<struct<path:array<string>,type:string,title:string,default_json:string,slider_min:double,hidden:boolean,"
    "hidden_path:array<string>,hidden_value:string>>"
)
VIOLATIONS = "array<struct<path:array<string>,keyword:string,message:string>>"


def doc_id(cluster: str = "cluster", namespace: str = "namespace", release: str = "release_name", revision: str = "revision") -> Column:
    return F.concat(F.col(cluster), F.lit("/"), F.col(namespace), F.lit("/"), F.col(release), F.lit("#"), F.col(revision).cast("string"))


def _plain(value):
    """YAML scalars that JSON lacks (dates, times) as text."""
    if isinstance(value, dict):
        return {str(k): _plain(v) for k, v in value.items()}
    if isinstance(value, list):
        return [_plain(v) for v in value]
    if value is None or isinstance(value, (bool, int, float, str)):
        return value
    return str(value)


def load_yaml_values(text: str | None):
    if text is None:
        return vt.MISSING
    try:
        return _plain(yaml.load(text, Loader=getattr(yaml, "CSafeLoader", yaml.SafeLoader)))
    except (yaml.YAMLError, RecursionError, ValueError):
        return vt.MISSING


# ---------------------------------------------------------------- UDFs


def __flatten_udf_impl(text: pd.Series) -> pd.Series:
    def one(t):
        doc = vt.loads(t)
        return None if doc is vt.MISSING else vt.dumps(vt.flatten(doc))

    return text.map(one)


# Marked non-deterministic so the optimizer never copies the call into a
# pushed-down filter, which would run the Python code twice.
_flatten_udf = F.pandas_udf(__flatten_udf_impl, StringType()).asNondeterministic()


def __nest_udf_impl(nodes: pd.Series) -> pd.Series:
    def one(ns):
        if ns is None:
            return None
        rows = [{"path": list(n["path"]), "type": n["type"], "value_json": n["value_json"], "ordinal": n["ordinal"]} for n in ns]
        return vt.dumps(vt.nest(rows))

    return nodes.map(one)


# Marked non-deterministic so the optimizer never copies the call into a
# pushed-down filter, which would run the Python code twice.
_nest_udf = F.pandas_udf(__nest_udf_impl, StringType()).asNondeterministic()


def __apply_udf_impl(text: pd.Series, edits: pd.Series) -> pd.Series:
    def one(t, es):
        doc = vt.loads(t)
        doc = None if doc is vt.MISSING else doc
        ordered = sorted(
            ({"seq": e["seq"], "edit_id": e["edit_id"], "op": e["op"], "path": [] if e["path"] is None else list(e["path"]), "value_json": e["value_json"]} for e in es),
            key=lambda e: (e["seq"], e["edit_id"]),
        )
        return vt.dumps(vt.apply_edits(doc, ordered))

    return pd.Series([one(t, es) for t, es in zip(text, edits)])


# Marked non-deterministic so the optimizer never copies the call into a
# pushed-down filter, which would run the Python code twice.
_apply_udf = F.pandas_udf(__apply_udf_impl, StringType()).asNondeterministic()


def __whole_nodes_udf_impl(text: pd.Series, is_yaml: pd.Series, sort_keys: pd.Series) -> pd.Series:
    def one(t, from_yaml, ordered):
        doc = load_yaml_values(t) if from_yaml else vt.loads(t)
        doc = None if doc is vt.MISSING else doc
        return vt.dumps(vt.flatten_whole(vt.with_sorted_keys(doc) if ordered else doc))

    return pd.Series([one(*row) for row in zip(text, is_yaml, sort_keys)], dtype=object)


# Marked non-deterministic so the optimizer never copies the call into a
# pushed-down filter, which would run the Python code twice.
_whole_nodes_udf = F.pandas_udf(__whole_nodes_udf_impl, StringType()).asNondeterministic()


def __replay_udf_impl(defaults: pd.Series, changes: pd.Series) -> pd.Series:
    def one(text, ops):
        doc = load_yaml_values(text)
        return None if doc is vt.MISSING else vt.dumps(vt.apply_ops(doc, [] if ops is None else list(ops)))

    return pd.Series([one(t, ops) for t, ops in zip(defaults, changes)], dtype=object)


# Marked non-deterministic so the optimizer never copies the call into a
# pushed-down filter, which would run the Python code twice.
_replay_udf = F.pandas_udf(__replay_udf_impl, StringType()).asNondeterministic()


def __form_udf_impl(schema: pd.Series) -> pd.Series:
    return schema.map(lambda s: vt.dumps(vt.form_properties(vt.loads(s))))


# Marked non-deterministic so the optimizer never copies the call into a
# pushed-down filter, which would run the Python code twice.
_form_udf = F.pandas_udf(__form_udf_impl, StringType()).asNondeterministic()


def __validate_udf_impl(schema: pd.Series, values: pd.Series) -> pd.Series:
    def one(s, v):
        sch, val = vt.loads(s), vt.loads(v)
        if sch is vt.MISSING or val is vt.MISSING or not isinstance(sch, dict):
            return "[]"
        return vt.dumps(vt.validate(sch, val))

    return pd.Series([one(s, v) for s, v in zip(schema, values)])


# Marked non-deterministic so the optimizer never copies the call into a
# pushed-down filter, which would run the Python code twice.
_validate_udf = F.pandas_udf(__validate_udf_impl, StringType()).asNondeterministic()


# ---------------------------------------------------------------- operators


def flatten_values(docs: DataFrame) -> DataFrame:
    """``value_nodes``: one row per node of every parsable document."""
    # No filter on the UDF output: the optimizer would copy it below the
    # projection and run the UDF twice. explode of a null array emits nothing.
    parsed = spread(docs).select("doc_id", F.from_json(_flatten_udf("text"), NODES).alias("n"))
    return parsed.select("doc_id", F.explode("n").alias("x")).select(
        "doc_id", "x.path", "x.type", "x.value_json", F.col("x.ordinal").cast("int").alias("ordinal")
    )


def nest_values(nodes: DataFrame) -> DataFrame:
    """Inverse of :func:`flatten_values`: one compact JSON document per ``doc_id``."""
    g = nodes.groupBy("doc_id").agg(F.collect_list(F.struct("path", "type", "value_json", "ordinal")).alias("n"))
    return spread(g, after_shuffle=True).select("doc_id", _nest_udf("n").alias("document"))


def get_values(docs: DataFrame, path: list[str], default_json: str) -> DataFrame:
    """Compact JSON at ``path`` per document; the default when missing or null.

    Runs on the JVM: the document is parsed to a Variant and the path is read
    one segment after the other, so keys containing dots work. A segment of digits is an
    object's key or an array's position, whichever is there."""
    v = F.try_parse_json(F.col("text"))
    for s in path:
        by_key = F.try_variant_get(v, "$['" + s.replace("'", "\\'") + "']", "variant")
        v = F.coalesce(by_key, F.try_variant_get(v, f"$[{int(s)}]", "variant")) if s.isdecimal() else by_key
    found = F.when(v.isNotNull() & ~F.is_variant_null(v), F.to_json(v))
    return docs.select("doc_id", F.coalesce(found, F.lit(default_json)).alias("value_json"))


def edited_documents(docs: DataFrame, edits: DataFrame) -> DataFrame:
    """Each document with at least one edit, edited: ``doc_id, original, document``."""
    e = edits.groupBy("doc_id").agg(
        F.collect_list(F.struct("seq", "edit_id", "op", "path", "value_json")).alias("edits")
    )
    j = spread(docs.join(e, "doc_id"), after_shuffle=True)
    return j.select("doc_id", F.col("text").alias("original"), _apply_udf("text", "edits").alias("document"))


def whole_nodes(docs: DataFrame, keys: list[str], text: str = "text", is_yaml: Column | None = None, sort_keys: bool = False) -> DataFrame:
    """One row per node with the JSON of its subtree (``text``), the containers on the
    way to it (``way``) and what scalars compare by (``same``). A text that doesn't
    parse counts as null."""
    nodes = _whole_nodes_udf(text, F.lit(False) if is_yaml is None else is_yaml, F.lit(sort_keys))
    parsed = spread(docs).select(*keys, F.from_json(nodes, WHOLE_NODES).alias("n"))
    return parsed.select(*keys, F.explode("n").alias("x")).select(*keys, "x.*")


def diff_values(pairs: DataFrame, keys: list[str], old: str = "original", new: str = "document", old_is_yaml: bool = False) -> DataFrame:
    """Structural operations turning ``old`` into ``new`` per row of ``pairs``."""
    sides = F.array(*[F.struct(F.lit(is_new).alias("is_new"), F.col(c).alias("text")) for is_new, c in ((False, old), (True, new))])
    both = pairs.select(*keys, F.explode(sides).alias("s")).select(*keys, "s.*")
    return diff_nodes(whole_nodes(both, [*keys, "is_new"], is_yaml=~F.col("is_new") & F.lit(old_is_yaml)), keys)


def diff_nodes(nodes: DataFrame, keys: list[str]) -> DataFrame:
    """Structural operations between two documents for each of ``keys``; ``is_new`` tells whose node it is.

    Nodes of both documents meet by path and by the containers on the way to them, so
    two nodes that meet have equal surroundings. A node that differs is replaced; one
    that stands alone is added or removed if its parent is the same container in both."""
    own = lambda is_new, *columns: F.max(F.when(F.col("is_new") == is_new, F.struct("type", "same", *columns)))
    met = nodes.groupBy(*keys, "path", "way").agg(own(False).alias("old"), own(True, "text").alias("new"))
    alike = F.col("old.type") == F.col("new.type")
    both_open = alike & F.col("old.same").isNull() & F.col("new.same").isNull()
    op = (
        F.when(F.col("old").isNull(), "add").when(F.col("new").isNull(), "remove")
        .when(~(both_open | (alike & F.col("old.same").eqNullSafe(F.col("new.same")))), "replace")
    )
    told = met.select(*keys, "path", "way", op.alias("op"), both_open.alias("open"), F.when(op != "remove", F.col("new.text")).alias("value_json"))
    told = materialize(told.where("op is not null or open"), "met-nodes")
    parent = told.where("open").select(*keys, F.col("path").alias("parent"), F.col("way").alias("parent_way"))
    alone = told.where("op in ('add', 'remove')").withColumn("parent", F.expr("slice(path, 1, size(path) - 1)")).withColumn(
        "parent_way", F.expr("left(way, length(way) - 1)")
    )
    found = told.where("op = 'replace'").unionByName(alone.join(parent, [*keys, "parent", "parent_way"], "left_semi").select(*told.columns))
    return found.select(*keys, "op", "path", "value_json")


def revision_drift(history: DataFrame, release: list[str]) -> DataFrame:
    """Structural changes of ``values`` from each revision to the next number, if both exist.
    Every document is read once, as the new one of its revision and the old one of the next."""
    rows = history.select(*release, "revision", "values").repartition(*release).dropDuplicates([*release, "revision"])
    order, this = Window.partitionBy(*release).orderBy("revision"), F.col("revision")
    sides = F.array(
        F.when(F.lag("revision").over(order) == this - 1, F.struct("revision", F.lit(True).alias("is_new"))),
        F.when(F.lead("revision").over(order) == this + 1, F.struct((this + 1).alias("revision"), F.lit(False).alias("is_new"))),
    )
    docs = rows.withColumn("sides", F.array_compact(sides)).where(F.size("sides") > 0)
    nodes = whole_nodes(docs, [*release, "sides"], "values").withColumn("s", F.explode("sides"))
    return diff_nodes(nodes.select(*release, "s.*", "path", "way", "type", "text", "same"), [*release, "revision"])


def rebase_values(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Replays the user's changes (old defaults to deployed) on the new defaults. Null
    when the new defaults don't parse; deployed values that don't parse give no row."""
    known = rows.where(F.try_parse_json("deployed").isNotNull())
    changes = diff_values(known, keys, "old_defaults", "deployed", old_is_yaml=True).groupBy(*keys).agg(
        F.collect_list(F.struct("op", "path", "value_json")).alias("changes")
    )
    return known.select(*keys, "new_defaults").join(changes, keys, "left").select(*keys, _replay_udf("new_defaults", "changes").alias("document"))


def form_parameters(schemas: DataFrame, documents: DataFrame, keys: list[str], on: list[str] | None = None) -> DataFrame:
    """Form-marked schema properties with the current value in each document.

    ``schemas``: ``fetch_id, schema`` (JSON text); ``documents``: ``keys`` that identify
    one, ``text`` and ``is_yaml``. A document goes with every schema that has the same
    values of ``on``, by default ``fetch_id``. Each schema is read once and each document
    once, and of a document only the values that a schema asks for are kept, so that what
    is stored and moved grows with the documents, not with their pairs with schemas.

    A missing or null value gives the schema's default. ``slider_value`` is the number that
    the value begins with, like 10 of '10Gi', else the slider's least one."""
    on = on or ["fetch_id"]
    schema_of = list(dict.fromkeys(["fetch_id", *on]))
    props = schemas.select(*schema_of, F.explode(F.from_json(_form_udf("schema"), FORM)).alias("p")).select(
        *schema_of, "p.*", F.array_join("p.path", "/").alias("name"), F.array_join(F.expr("slice(p.path, 1, size(p.path) - 1)"), "/").alias("parent")
    )
    props = materialize(props, "form-properties")
    asked = props.select(*on, F.explode(F.array("path", "hidden_path")).alias("path")).groupBy(*on).agg(F.collect_set("path").alias("asked"))
    nodes = F.from_json(_whole_nodes_udf("text", "is_yaml", F.lit(False)), WHOLE_NODES)
    read = spread(documents.join(asked, on), after_shuffle=True).select(*on, *keys, "asked", nodes.alias("n"))
    node_at = lambda path: F.get("n", (F.array_position("n.path", path) - 1).cast("int"))
    values = F.transform("asked", lambda path: F.struct(*[node_at(path)[c].alias(c) for c in ("type", "text", "same")]))
    read = materialize(read.select(*on, *keys, F.map_from_arrays("asked", values).alias("found")), "asked-values")

    current, shown = F.col("found")[F.col("path")], F.col("found")[F.col("hidden_path")]
    value = F.coalesce(F.when(current["type"] != "null", current["text"]), "default_json")
    number = F.regexp_extract(value, r'^"?\s*(-?\d+(?:\.\d+)?)', 1).try_cast("double")
    return join_in_slices(read, props, on, keys).select(
        "fetch_id", *keys, F.col("name").alias("path"), "parent", "type", "title", value.alias("value_json"),
        (F.col("hidden") | F.coalesce(F.coalesce(shown["same"], shown["text"]) == F.col("hidden_value"), F.lit(False))).alias("hidden"),
        F.coalesce(number, "slider_min").alias("slider_value"),
    )


def validate_values(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """One row per violation of ``schema`` by ``values`` (JSON texts)."""
    p = pairs.select(*keys, F.from_json(_validate_udf("schema", "values"), VIOLATIONS).alias("v"))
    return p.select(*keys, F.explode("v").alias("x")).select(*keys, "x.path", "x.keyword", "x.message")


def prune_empty_parameters(nodes: DataFrame, keep_booleans: bool = False) -> DataFrame:
    """Top-level keys whose subtree holds a number or a non-empty string, in order.

    A per-(document, top-level key) ``bool_or`` decides; nulls, '' and
    empty containers are empty, and so are booleans unless ``keep_booleans``. One pass over the nodes, two partial
    aggregations; documents whose root is not an object keep no keys ('')."""
    depth = F.size("path")
    n = nodes.select(
        "doc_id",
        F.when(depth >= 1, F.col("path")[0]).alias("key"),
        F.when(depth == 1, F.col("ordinal")).alias("ord"),
        F.when(depth == 0, F.col("type")).alias("root_type"),
        ((F.col("type") == "number") | ((F.col("type") == "string") & (F.col("value_json") != '""'))
         | ((F.col("type") == "boolean") & F.lit(keep_booleans))).alias("filled"),
    )
    per_key = n.groupBy("doc_id", "key").agg(
        F.max("ord").alias("ord"), F.bool_or("filled").alias("keep"), F.max("root_type").alias("root_type")
    )
    per_doc = per_key.groupBy("doc_id").agg(
        F.max("root_type").alias("root_type"),
        F.sort_array(F.collect_list(F.when(F.col("key").isNotNull() & F.col("keep"), F.struct("ord", "key")))).alias("k"),
    )
    kept = F.when(F.col("root_type") == "object", F.array_join(F.transform("k", lambda x: x["key"]), ","))
    return per_doc.select("doc_id", F.coalesce(kept, F.lit("")).alias("kept_keys"))


def values_key_usage(nodes: DataFrame) -> DataFrame:
    """Per top-level key: documents that set it, and those that set it to a non-empty value.

    A key occurs once per document, so plain partial counts suffice."""
    top = nodes.where(F.size("path") == 1).select(
        "doc_id",
        F.col("path")[0].alias("key"),
        (~((F.col("type") == "null") | F.coalesce(F.col("value_json").isin("{}", "[]"), F.lit(False)))).alias(
            "non_empty"
        ),
    )
    return top.groupBy("key").agg(
        F.count(F.lit(1)).alias("releases"),
        F.count(F.when(F.col("non_empty"), 1)).alias("non_empty"),
    )


def default_overrides(installed: DataFrame, defaults: DataFrame) -> DataFrame:
    """Per chart and path that some release sets unlike its chart's default: the
    ``releases`` compared, how many are ``overridden`` there, and their ``common_value``.

    ``installed``: chart, version and ``values`` (JSON) of each release; ``defaults``:
    chart, version and ``values`` (YAML) of each package. Releases are left out if
    either document is missing or isn't an object.

    Releases that set the same are counted together before they meet the defaults,
    which are read once for each package, however many releases have it."""
    chart = ["chart_name", "chart_version"]
    node = [*chart, "path", "way"]
    given = materialize(whole_nodes(defaults, chart, "values", F.lit(True)).select(*node, "type", "same"), "default-nodes")
    own = whole_nodes(installed, chart, "values", sort_keys=True).withColumn("text", F.when(F.size("path") > 0, F.col("text")))
    own = materialize(own.groupBy(*node, "type", "same", "text").agg(F.count("*").alias("n")), "set-nodes")
    root = "size(path) = 0 and type = 'object'"
    compared = own.where(root).join(given.where(root), chart, "left_semi").groupBy("chart_name").agg(F.sum("n").alias("releases"))

    there = given.select(*node, F.struct("type", "same").alias("given"))
    # An object or array of the defaults, and how the way to what it holds continues.
    holders = given.where("type in ('object', 'array')").select(
        *chart, F.col("path").alias("parent"), F.concat("way", F.left("type", F.lit(1))).alias("way"), F.lit(True).alias("held")
    )
    met = own.where("size(path) > 0 and way like 'o%'").withColumn("parent", F.expr("slice(path, 1, size(path) - 1)")).join(there, node, "left").join(
        holders, [*chart, "parent", "way"], "left"
    )
    alike = (F.col("type") == F.col("given.type")) & F.col("same").eqNullSafe(F.col("given.same"))
    differs = F.when(F.col("given").isNull(), F.col("held").isNotNull()).otherwise(~alike)
    values = met.where(differs).groupBy("chart_name", "path", "text").agg(F.sum("n").alias("n"))
    counted = values.groupBy("chart_name", "path").agg(
        F.sum("n").alias("overridden"), F.min_by("text", F.struct(-F.col("n"), F.col("text"))).alias("common_value")
    )
    return counted.join(compared, "chart_name").select("chart_name", "path", "releases", "overridden", "common_value")
