import pytest
from chartlake.llm.mixing import plan_mix, route, share_targets
from pyspark.sql import functions as F


def test_targets_are_shared_by_weight_and_cut():
    sizes = {"a": 100, "b": 1000, "c": 10, "empty": 0}
    targets = share_targets(sizes, {"a": 1, "b": 2, "c": 3, "empty": 1})
    assert targets["c"] == 30 and targets["empty"] == 0
    assert targets["a"] == 300  # a third of the rest would be 360
    assert sum(targets.values()) == pytest.approx(1110)


def test_flow_repeats_only_where_a_quota_needs_it():
    taken = route({("a",): 10, ("a", "b"): 10, ("b",): 10}, {"a": 20, "b": 20}, 3)
    assert sum(taken.values()) == 40 and all(10 <= n <= 20 for n in taken.values())
    assert route({("a",): 10, ("a", "b"): 10}, {"a": 10, "b": 10}, 3) == {("a",): 10, ("a", "b"): 10}
    assert route({("a",): 10}, {"a": 99}, 3) == {("a",): 30}


def test_mix_meets_quotas_and_repeats_on_rerun(spark):
    rows = [(i, ["a"] if i % 3 else ["a", "b"], 1 + i % 17, "x") for i in range(600)] + [(None, None, 5, "x"), (700, ["a"], None, "x"), (701, [None], 4, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, sources array<string>, size int, copies string")
    quotas = {"a": 5000, "b": 2000}
    mixed = plan_mix(docs, quotas).copies(docs)
    assert mixed.columns == ["doc_id", "sources", "size", "copies"]
    got = {r.doc_id: r for r in mixed.collect()}
    assert len(got) == 603 and got[None].copies == got[700].copies == got[701].copies == 0
    taken = sum((r.size or 0) * r.copies for r in got.values())
    assert abs(taken - 7000) <= 2 and max(r.copies for r in got.values()) <= 3
    assert {r.doc_id: r.copies for r in plan_mix(docs, quotas).copies(docs).collect()} == {k: r.copies for k, r in got.items()}


def test_a_long_document_does_not_shut_out_later_ones(spark):
    docs = spark.range(20_000).selectExpr("id as doc_id", "array('a') as sources", "if(id % 200 = 7, 12000, 10 + id % 7) as size")
    for seed in range(2):
        for quota in (30_000, 150_000):
            rows = plan_mix(docs, {"a": quota}, seed=seed).copies(docs).select("size", "copies").collect()
            rest = quota - sum(r.size * r.copies for r in rows)
            assert 0 <= rest < min(r.size for r in rows if not r.copies)


def test_a_null_source_is_a_source_and_empty_tables_give_nothing(spark):
    docs = spark.createDataFrame([(1, None, 10), (2, "a", 10)], "doc_id long, source string, size long")
    by = F.array("source")
    assert {r.doc_id: r.copies for r in plan_mix(docs, {None: 20, "a": 10}, by).copies(docs, by).collect()} == {1: 2, 2: 1}
    assert plan_mix(docs.limit(0), {"a": 5}, by).copies(docs.limit(0), by).count() == 0
    with pytest.raises(ValueError):
        plan_mix(docs, {None: 1, "a": 1}, by, max_patterns=1)
