"""How far the sources of a language differ in their words.

The counts of a language's common terms by source form a matrix that is mostly
zeros. Tasks take blocks of its columns and hold each as a quadtree (K = 2): a
quadrant is empty, a small dense leaf, or four quarters. Two sources are compared
by walking their quadrants together. Where both are empty, every term adds the same
share, so the quadrant costs one multiplication; only other leaves are compared
term by term.

All shares are whole billionths, so results are exact and equal in every run.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlake.session import materialize

SCALE = 1_000_000_000
LEAF_ROWS, LEAF_COLUMNS = 8, 256

#: Bytes of a text as terms need them: A to Z in lower case, other ASCII but a to z as spaces.
TERM_BYTES = bytes(b if b >= 128 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def word_lists(text: bytes, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """The terms of a text in lists, so that a very long text isn't split at once."""
    text, at = text.translate(TERM_BYTES), 0
    while at < len(text):
        end = text.find(b" ", at + size)
        end = len(text) if end < 0 else end
        yield text[at:end].split()
        at = end


def count_terms(docs: DataFrame, most_terms: int = 400_000) -> DataFrame:
    """Parts of each term's count and number of documents by ``lang`` and ``source``.
    A task gives out its counts whenever it holds more than ``most_terms``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, n_docs, held = defaultdict(Counter), defaultdict(Counter), 0

        def take() -> Iterator[pa.RecordBatch]:
            for (lang, source), some in counts.items():
                n, found = len(some), n_docs[lang, source]
                yield pa.RecordBatch.from_arrays([
                    pa.array([lang] * n, pa.string()), pa.array([source] * n, pa.string()), pa.array(list(some), pa.binary()).cast(pa.string()),
                    pa.array(list(some.values()), pa.int64()), pa.array([found[t] for t in some], pa.int64()),
                ], ["lang", "source", "term", "count", "docs"])
            counts.clear()
            n_docs.clear()

        for batch in batches:
            for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"].cast(pa.binary()), strict=True):
                own, seen = counts[lang, source], set()
                held -= len(own)
                for words in word_lists(text.as_py()):
                    own.update(words)
                    seen.update(words)
                held += len(own)
                n_docs[lang, source].update(seen)
                if held > most_terms:
                    yield from take()
                    held = 0
        yield from take()

    return docs.mapInArrow(count, "lang string, source string, term string, count long, docs long")


def share(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(SCALE * count / total) for count <= total, by long division so that no product overflows."""
    whole, rest = np.divmod(count, total)
    for _ in range(3):
        more, rest = np.divmod(rest * 1000, total)
        whole = whole * 1000 + more
    return whole + 1


def difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


class CountTree:
    """A quadtree over the counts of a block: one row for each source, one column for each term."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, counts: np.ndarray, totals: np.ndarray, n_columns: int):
        self.totals, self.n_columns = totals, n_columns
        self.absent = share(np.full(len(totals), 2), totals)
        self.levels = 0
        while len(totals) > LEAF_ROWS << self.levels or n_columns > LEAF_COLUMNS << self.levels:
            self.levels += 1
        self.root = self._grow(rows, columns, counts, self.levels)

    def _grow(self, rows: np.ndarray, columns: np.ndarray, counts: np.ndarray, level: int):
        if not len(counts):
            return None
        if level == 0:
            leaf = np.zeros((LEAF_ROWS, LEAF_COLUMNS), np.int64)
            leaf[rows, columns] = counts
            return leaf
        height, width = LEAF_ROWS << (level - 1), LEAF_COLUMNS << (level - 1)
        quarters = []
        for low in (False, True):
            for right in (False, True):
                inside = ((rows >= height) == low) & ((columns >= width) == right)
                quarters.append(self._grow(rows[inside] - height * low, columns[inside] - width * right, counts[inside], level - 1))
        return quarters

    def differences(self) -> np.ndarray:
        """For sources i < j, the sum of their differences over all terms of the block at [i, j]."""
        out = np.zeros((len(self.totals),) * 2, np.int64)
        self._walk(self.root, self.root, 0, 0, 0, self.levels, out)
        return out

    def _walk(self, a, b, top_a: int, top_b: int, left: int, level: int, out: np.ndarray) -> None:
        width = min(LEAF_COLUMNS << level, self.n_columns - left)
        if top_b < top_a or max(top_a, top_b) >= len(self.totals) or width <= 0:
            return
        of_a, of_b = (slice(top, min(top + (LEAF_ROWS << level), len(self.totals))) for top in (top_a, top_b))
        if a is None and b is None:
            out[of_a, of_b] += width * difference(self.absent[of_a, None], self.absent[None, of_b])
        elif level == 0:
            p, q = (
                np.repeat(self.absent[rows, None], width, axis=1) if leaf is None
                else share(leaf[: rows.stop - rows.start, :width] + 2, self.totals[rows, None])
                for leaf, rows in ((a, of_a), (b, of_b))
            )
            out[of_a, of_b] += difference(p[:, None], q[None]).sum(axis=2)
        else:
            a, b = a or [None] * 4, b or [None] * 4
            height, half = LEAF_ROWS << (level - 1), LEAF_COLUMNS << (level - 1)
            for right in (0, 1):
                for low_a in (0, 1):
                    for low_b in (0, 1):
                        self._walk(
                            a[2 * low_a + right], b[2 * low_b + right], top_a + height * low_a, top_b + height * low_b,
                            left + half * right, level - 1, out,
                        )


def _compare_block(counts: pa.Table, groups: pa.Table) -> pa.Table:
    """Differences of all sources of a language over one block of terms."""
    sources = groups["source"].to_numpy()
    order = np.argsort(sources)
    sources, totals = sources[order], groups["total"].to_numpy()[order]
    rows = np.searchsorted(sources, counts["source"].to_numpy()).astype(np.int64)
    terms = counts["term"].combine_chunks().dictionary_encode()
    columns, n_columns = terms.indices.to_numpy(), len(terms.dictionary)
    # Terms that first occur in the same source stand together, which leaves larger empty quadrants.
    first = np.full(n_columns, len(sources))
    np.minimum.at(first, columns, rows)
    place = np.empty(n_columns, np.int64)
    place[np.argsort(first, kind="stable")] = np.arange(n_columns)
    values = CountTree(rows, place[columns], counts["count"].to_numpy(), totals, n_columns).differences()
    i, j = np.triu_indices(len(sources), 1)
    names = lambda x: pa.array(x, pa.string())
    return pa.table({"lang": names([groups["lang"][0].as_py()] * len(i)), "source": names(sources[i]), "item": names(sources[j]), "value": values[i, j]})


def source_divergence(docs: DataFrame, least_docs: int = 10, top: int = 10, block: int = 4096) -> DataFrame:
    """Compares the sources of each language (``text``, ``lang``, ``source``; null counts as '').

    The terms of a language are those in ``least_docs`` of its documents or more. A
    group's share of a term is 1 + floor(10^9 (count + 2) / (N + 2 V)), N being its
    count of all V terms; two shares p and q differ by floor((p - q)^2 / (p + q)).
    Returns lang, source, part, item, value and rank: for part ``pair`` every other
    source of the language with the sum of differences over all terms (0 without
    terms), for part ``term`` the ``top`` terms that the source uses more than its
    language does. Ranks go by value, then by item. Repeated rows count again; an
    empty table gives no rows; other columns don't matter.

    Work is split by blocks of about ``block`` terms, so neither a large source nor a
    common term is in one task alone; a task holds one number for each pair of sources."""
    blank = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    docs = docs.select(blank("text"), blank("lang"), blank("source"))
    # Rows of a term meet once; both sums and the test of its documents use that exchange.
    parts = count_terms(docs).repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
    of_term = Window.partitionBy("lang", "term")
    kept = parts.withColumn("docs", F.sum("docs").over(of_term)).withColumn("lang_count", F.sum("count").over(of_term))
    kept = materialize(kept.where(F.col("docs") >= least_docs).drop("docs"), "term-counts")

    terms = kept.select("lang", "term", "lang_count").distinct().groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_count").alias("n"))
    sizes = kept.groupBy("lang", "source").agg(F.sum("count").alias("n"))
    groups = docs.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(terms.withColumnRenamed("n", "lang_n"), "lang", "left")
    total = lambda n: F.coalesce(F.col(n), F.lit(0)) + 2 * F.coalesce("terms", F.lit(0))
    groups = materialize(groups.select("lang", "source", total("n").alias("total"), total("lang_n").alias("lang_total")), "term-groups")

    blocks = max(1, -(-kept.select("lang", "term").distinct().count() // block))
    dealt = kept.select("lang", "source", "term", "count", F.pmod(F.xxhash64("term"), F.lit(blocks)).cast("int").alias("block"))
    everywhere = groups.where("total > 0").select("lang", "source", "total", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    sums = dealt.groupBy("lang", "block").cogroup(everywhere.groupBy("lang", "block")).applyInArrow(
        _compare_block, "lang string, source string, item string, value long"
    ).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    both = sums.select("lang", F.explode(F.array(F.struct("source", "item", "value"), F.struct(F.col("item").alias("source"), F.col("source").alias("item"), "value"))).alias("p")).select("lang", "p.*")
    # Languages without terms have no sums; their sources are equal.
    bare = groups.where("total = 0").select("lang", "source")
    equal = bare.join(bare.withColumnRenamed("source", "item"), "lang").where("source != item").withColumn("value", F.lit(0).cast("long"))
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = both.unionByName(equal).withColumn("rank", F.row_number().over(by_value))

    part = lambda count, n: f"1 + ({SCALE} * cast({count} + 2 as decimal(28, 0))) div {n}"
    used = kept.join(groups, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), F.expr(part("count", "total")).alias("p"), F.expr(part("lang_count", "lang_total")).alias("q"))
    used = used.where("p > q").select("lang", "source", "item", F.expr("((p - q) * (p - q)) div (p + q)").alias("value"))
    terms = used.withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= top)
    columns = lambda df, name: df.select("lang", "source", F.lit(name).alias("part"), "item", "value", "rank")
    return columns(pairs, "pair").unionByName(columns(terms, "term"))


#: The same result in plain SQL (DuckDB) over a view ``documents``, comparing all sources term by term.
SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
  SELECT row_number() OVER () AS id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
  FROM documents
),
words AS (SELECT id, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs),
kept AS (SELECT lang, term, count(*) AS c FROM words GROUP BY ALL HAVING count(DISTINCT id) >= 10),
groups AS (SELECT DISTINCT lang, source FROM docs),
counts AS (SELECT lang, source, term, count(*) AS c FROM words GROUP BY ALL),
cells AS (
  SELECT g.lang, g.source, k.term, coalesce(n.c, 0) AS c, k.c AS lang_c
  FROM groups g JOIN kept k USING (lang) LEFT JOIN counts n USING (lang, source, term)
),
shares AS (
  SELECT lang, source, term, c,
    1 + (1000000000::HUGEINT * (c + 2)) // (sum(c) OVER s + 2 * count(*) OVER s) AS p,
    1 + (1000000000::HUGEINT * (lang_c + 2)) // (sum(lang_c) OVER s + 2 * count(*) OVER s) AS q
  FROM cells WINDOW s AS (PARTITION BY lang, source)
),
pairs AS (
  SELECT a.lang, a.source, b.source AS item,
         coalesce((SELECT sum((x.p - y.p) * (x.p - y.p) // (x.p + y.p)) FROM shares x JOIN shares y USING (lang, term)
                   WHERE x.lang = a.lang AND x.source = a.source AND y.source = b.source), 0) AS value
  FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
),
terms AS (SELECT lang, source, term AS item, (p - q) * (p - q) // (p + q) AS value FROM shares WHERE c > 0 AND p > q)
SELECT lang, source, 'pair' AS part, item, CAST(value AS BIGINT) AS value,
       CAST(row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, item) AS INTEGER) AS rank FROM pairs
UNION ALL
SELECT lang, source, 'term', item, CAST(value AS BIGINT), CAST(row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, item) AS INTEGER) AS rank
FROM terms QUALIFY rank <= 10
"""
