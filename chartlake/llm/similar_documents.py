"""Documents whose sets of word shingles are similar, by T-occurrence search.

Documents with equal sets are one node from the start. Nodes that may be
linked are brought together first. A match must share at least T shingles, so
the sets' shingles with the smallest hashes, somewhat more of them than may
differ, have several in common. Of these, each set leaves out the ones that most
sets have, as many as it can while one common shingle is sure to remain. Passages
that many documents share are thus left out wherever a set has rarer shingles.
Nodes that share a remaining shingle form a pool.

Within a pool, each set is a query against inverted lists of the others. A
match must occur on at least T of the query's lists. DivideSkip sets the longest
lists aside, merges the short ones, keeps what occurs there often enough, and
probes the long ones for these by binary search. Pairs that earlier links
already connect aren't probed again. Pools of many shingles are searched block
against block, in separate tasks. Nothing is sampled or capped; the links found
are those that comparing all pairs would find, as far as they change a component.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from math import ceil, log2

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlake.llm.components import connected_components
from chartlake.session import materialize

MIX = np.uint64(0x9E3779B97F4A7C15)
BLOCK_SHINGLES = 4_000_000


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``width`` words. Words are what ASCII
    white space separates, A-Z in lower case. Fewer words make one shorter run."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    width = min(width, len(words))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    runs = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        runs = _mixed(runs * MIX + hashes[i : len(hashes) - width + 1 + i])
    return np.unique(runs)


@dataclass(frozen=True)
class Similarity:
    """Links two sets if 100 times their intersection is at least ``percent`` times their union."""

    percent: int

    @property
    def share(self) -> Fraction:
        return Fraction(self.percent, 100)

    def least_size(self) -> int:
        """Smaller sets are linked with equal ones only."""
        return ceil(self.share / (1 - self.share)) if self.percent < 100 else 1 << 62

    def prefix(self, items: np.ndarray) -> tuple[np.ndarray, int]:
        """The first items of a sorted set, and how many of them it can spare: linked
        sets still share one if each leaves out so many, the commonest first.

        With T the least overlap, all but T - 1 items hold one that is shared, and each
        further item one more. T / 8 further ones grow no faster than T with the size,
        so the prefixes of two linked sets share more than either of them spares."""
        if len(items) < self.least_size():
            return items[:0], 0
        least = -(-self.percent * len(items) // 100)
        spare = least // 8
        return items[: len(items) - least + 1 + spare], spare

    def links(self, sets: list[np.ndarray], side: list[int] | None = None) -> Iterator[tuple[int, int]]:
        """Pairs of positions of linked sets that connect all that is linked. With
        ``side``, only sets of different sides are compared."""
        if len(sets) < 2:
            return
        sizes = np.array([len(s) for s in sets])
        order = np.argsort(sizes, kind="stable")
        owner = np.repeat(np.arange(len(sets)), sizes[order])  # sets are numbered by size here
        _, items = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
        n, bounds = len(sets), np.concatenate([[0], np.cumsum(sizes[order])])
        lists = np.sort(items.astype(np.int64) * n + owner)  # the inverted lists, one after the other
        starts = np.searchsorted(lists, np.arange(items.max(initial=-1) + 2) * n)
        root, sides, sizes = np.arange(n), None if side is None else np.array(side)[order], sizes[order]
        for q in range(1, n):
            own = items[bounds[q] : bounds[q + 1]]
            if not len(own):
                continue
            least = -(-self.percent * len(own) // 100)  # a match has so many of the query's items
            length = starts[own + 1] - starts[own]
            aside = min(least - 1, int(least / (0.0085 * log2(max(length.max(), 2)) + 1)))
            own = own[np.argsort(length, kind="stable")]
            short, long = own[: len(own) - aside], own[len(own) - aside :]
            spans = np.concatenate([lists[starts[i] : np.searchsorted(lists, i * n + q)] for i in short]) % n
            found, common = np.unique(spans, return_counts=True)
            keep = (common >= least - aside) & (root[found] != root[q]) & (100 * sizes[found] >= self.percent * sizes[q])
            if sides is not None:
                keep &= sides[found] != sides[q]
            found, common = found[keep], common[keep]
            if not len(found):
                continue
            for some in range(0, len(found), 4096):  # bounds the memory of the probes
                part, total = found[some : some + 4096], common[some : some + 4096]
                if len(long):
                    probes = long[:, None] * n + part[None, :]
                    at = np.minimum(np.searchsorted(lists, probes), len(lists) - 1)
                    total = total + (lists[at] == probes).sum(axis=0)
                linked = part[100 * total >= self.percent * (sizes[part] + sizes[q] - total)]
                for p in linked.tolist():
                    if root[p] != root[q]:
                        root[root == root[p]] = root[q]
                        yield int(order[p]), int(order[q])


def _arrow_rows(batches: Iterator[pa.RecordBatch], at_once: int = 256) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, at_once):
            yield from batch.slice(start, at_once).to_pylist()


def _in_batches(rows: Iterator[tuple], schema: pa.Schema, at_once: int = 2048) -> Iterator[pa.RecordBatch]:
    some = []
    for row in rows:
        some.append(row)
        if len(some) == at_once:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some, strict=True), schema.types, strict=True)], schema=schema)
            some = []
    if some:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some, strict=True), schema.types, strict=True)], schema=schema)


def _mapped(df: DataFrame, rows: Callable[[Iterator[dict]], Iterator[tuple]], schema: str, types: list[pa.DataType]) -> DataFrame:
    arrow = pa.schema(list(zip([c.split()[0] for c in schema.split(", ")], types, strict=True)))
    return df.mapInArrow(lambda batches: _in_batches(rows(_arrow_rows(batches)), arrow), schema)


def _node(items: np.ndarray) -> int | None:
    """The number that stands for a set of shingles; none for an empty set."""
    return xxhash.xxh3_64_intdigest(items.tobytes()) - (1 << 63) if len(items) else None


def _row_id(doc_id: Column, text: Column) -> Column:
    """The id, or for rows without one a negative number from the text."""
    return F.coalesce(doc_id.cast("long"), -1 - F.shiftrightunsigned(F.xxhash64(text), 2))


def _grouped(docs: DataFrame, percent: int, width: int, text: str | Column, doc_id: str | Column) -> DataFrame:
    """row_id, copy (the text's hash), doc_id, n_shingles, and of each row's group least_id
    (the smallest doc_id) and kept (the row_id and copy of one row with that id, or of the
    row with the smallest row_id without ids)."""
    rule = Similarity(percent)
    as_column = lambda c: F.col(c) if isinstance(c, str) else c
    own = docs.select(as_column(doc_id).cast("long").alias("doc_id"), as_column(text).alias("text"))
    own = own.withColumn("row_id", _row_id(F.col("doc_id"), F.col("text"))).withColumn("copy", F.xxhash64("text"))

    def measure(rows: Iterator[dict]) -> Iterator[tuple]:
        for r in rows:
            items = shingles(r["text"], width)
            yield r["doc_id"], r["row_id"], r["copy"], len(items), _node(items)

    sets = materialize(_mapped(own, measure, "doc_id long, row_id long, copy long, n_shingles long, node long", [pa.int64()] * 5), "shingle-sets")
    nodes = sets.where(F.col("n_shingles") >= rule.least_size()).groupBy("node").agg(
        F.min("row_id").alias("row_id"), F.max("n_shingles").alias("n_shingles")
    )

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()  # copies give the same rows: one of each task goes on
        for r in _arrow_rows(batches):
            items = shingles(r["text"], width)
            if (node := _node(items)) is not None and node not in seen:
                seen.add(node)
                keys, spare = rule.prefix(items)
                columns = [np.full(len(keys), node), np.full(len(keys), spare), keys.view(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["node", "spare", "key"])

    keyed = own.select("text").mapInArrow(prefixes, "node long, spare long, key long").repartition("key").distinct()
    shared = keyed.withColumn("sets", F.count("*").over(Window.partitionBy("key"))).where("sets > 1")
    commonest = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("sets"), "key"))
    rare = shared.withColumn("rank", commonest).where("rank > spare")
    near = rare.withColumn("first", F.min("node").over(Window.partitionBy("key"))).where("node != first")
    pools = connected_components(near.select(F.col("node").alias("a"), F.col("first").alias("b")))
    roots = pools.select(F.col("root").alias("node"), "root").distinct()
    members = nodes.select("node", "row_id", "n_shingles").join(pools.union(roots), "node")
    weights = members.groupBy("root").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("long").alias("blocks"))
    block = F.pmod("node", "blocks")
    tasks = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda other: F.struct(
        F.least(block, other).alias("low"), F.greatest(block, other).alias("high")))
    members = members.join(weights, "root").select("row_id", "node", "root", block.alias("block"), F.explode(tasks).alias("task"))
    texts = own.select("row_id", "text").join(members, "row_id")
    grouped = texts.repartition("root", "task").sortWithinPartitions("root", "task")

    def search(rows: Iterator[dict]) -> Iterator[tuple]:
        group, found = None, {}

        def finish() -> Iterator[tuple]:
            ids = list(found)
            side = None if group is None or group[1] == group[2] else [found[i][1] for i in ids]
            for a, b in rule.links([found[i][0] for i in ids], side):
                yield ids[a], ids[b]

        for r in rows:
            key = (r["root"], r["task"]["low"], r["task"]["high"])
            if key != group:
                yield from finish()
                group, found = key, {}
            items = shingles(r["text"], width)
            if r["node"] not in found and _node(items) == r["node"]:
                found[r["node"]] = (items, r["block"])
        yield from finish()

    links = _mapped(grouped, search, "a long, b long", [pa.int64()] * 2)
    components = connected_components(links)
    rooted = sets.select("row_id", "copy", "doc_id", "n_shingles", "node").join(components, "node", "left").select(
        "row_id", "copy", "doc_id", "n_shingles", F.coalesce("root", "node").alias("root")
    )
    least = rooted.where("root is not null").groupBy("root").agg(
        F.min("doc_id").alias("least_id"), F.min(F.struct(F.isnull("doc_id").alias("no_id"), "row_id", "copy")).alias("kept")
    )
    return rooted.join(least, "root", "left").drop("root")


def similar_documents(
    docs: DataFrame, percent: int = 80, width: int = 5, text: str | Column = "text", doc_id: str | Column = "doc_id",
) -> DataFrame:
    """doc_id, n_shingles and component_id of every row: the smallest doc_id that links reach.

    A null or empty text has no shingles and is linked with none. Rows without an
    id take part; component_id is null where no linked row has one. Rows that share
    an id are compared by their texts like any others."""
    return _grouped(docs, percent, width, text, doc_id).select(
        "doc_id", "n_shingles", F.coalesce("least_id", "doc_id").alias("component_id")
    )


def keep_one_of_each(docs: DataFrame, percent: int = 80, width: int = 5, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The rows of ``docs``, with of each group of similar documents only the one with
    the smallest id. Rows without words stay. Rows that repeat with the same id and text
    count as one; different texts that share an id are different documents."""
    gone = _grouped(docs, percent, width, text, doc_id).where("row_id != kept.row_id or copy != kept.copy")
    gone = gone.select(F.col("row_id").alias("gone_id"), F.col("copy").alias("gone_copy"))
    rows = docs.select(F.struct("*").alias("row"), _row_id(F.col(doc_id), F.col(text)).alias("row_id"), F.xxhash64(text).alias("copy"))
    left = rows.join(gone, (F.col("row_id") == F.col("gone_id")) & (F.col("copy") == F.col("gone_copy")), "left_anti")
    repeated = not rows.groupBy("row_id", "copy").count().where("count > 1").isEmpty()
    return (left.dropDuplicates(["row_id", "copy"]) if repeated else left).select("row.*")
