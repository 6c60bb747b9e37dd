import random

import duckdb
import numpy as np
import pytest
from chartlake.llm import source_divergence
from chartlake.llm.source_divergence import CountTree, difference, share, word_lists


def expected(docs):
    con = duckdb.connect()
    con.register("documents", docs.toPandas())
    return sorted(con.execute(source_divergence.SOURCE_DIVERGENCE_SQL).fetchall())


@pytest.mark.parametrize("block", [4096, 3])
def test_equals_comparing_all_sources_term_by_term(spark, block):
    rng = random.Random(5)
    rows = []
    for i in range(400):  # made-up texts: each source prefers some words
        lang, source = rng.choice(["a", "b", None]), rng.choice(["s0", "s0", "s0", "é", "", None, *(f"t{k}" for k in range(9))])
        words = [f"W{'xyzé漢'[(len(source or '') + rng.randrange(3)) % 5]}{'abcdef'[rng.randrange(6)]}" for _ in range(rng.randrange(40))]
        rows.append((i, rng.choice([" ", "-", "\n", "7"]).join(words), lang, source, 1))
    rows += [(1, None, "a", "bare", 1), (1, "", "none", "x", 1), (1, "1 2", "none", "y", 1), (1, "seldom", "none", "z", 1), (2, "wxa " * 400_000, "a", "long", 1)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string, source string, rank int")
    got = source_divergence.source_divergence(docs, block=block)
    assert sorted(map(tuple, got.collect())) == expected(docs)
    assert source_divergence.source_divergence(docs.limit(0)).count() == 0


def test_given_documents(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    assert sorted(map(tuple, source_divergence.source_divergence(docs).collect())) == expected(docs)


def test_tree_equals_dense_matrix():
    rng = np.random.default_rng(1)
    counts = rng.integers(1, 50, (37, 900)) * (rng.random((37, 900)) < 0.02)
    counts[:20, 300:] = 0
    totals = counts.sum(1) + 2 * 900
    rows, columns = np.nonzero(counts)
    got = CountTree(rows, columns, counts[rows, columns], totals, 900).differences()
    p = share(counts + 2, totals[:, None])
    for i in range(37):
        for j in range(i + 1, 37):
            assert got[i, j] == difference(p[i], p[j]).sum()


def test_shares_of_large_counts_are_exact():
    count, total = 7 * 10**14 + 3, 9 * 10**14 + 1
    assert share(np.array([count]), np.array([total]))[0] == 1 + 10**9 * count // total


def test_long_texts_are_split_between_terms():
    text = "Été-ab1c " * 50
    assert sum(word_lists(text.encode(), 7), []) == ["Été".encode(), b"ab", b"c"] * 50
