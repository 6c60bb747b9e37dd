"""Mixing document sources to target sizes.

Documents may belong to several overlapping sources. They are counted by
membership pattern (the set of sources a document belongs to), and a min-cost
flow routes each pattern's words to the sources' quotas. A pattern offers its
words once at no cost and again at a cost that grows with every repetition, so
the mix repeats documents only where a quota can't be met otherwise. Within a
pattern, documents are chosen in a seeded random order.

The order is gone through until no document left would fit. In each pass, only
sums per pattern and a fixed number of documents of each pattern reach the driver;
the number of patterns is checked.
"""

from __future__ import annotations

from collections import defaultdict, deque
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Ranges for each doubling of the distance, and single documents looked at in a pass.
BUCKETS = 128
POOL = 256


def share_targets(sizes: dict, weights: dict, max_repeats: int = 3) -> dict:
    """Shares the sum of ``sizes`` out by ``weights``. No target exceeds
    ``max_repeats`` times its source's size; what is cut off there is shared
    again by weight among the others."""
    targets = {s: 0.0 for s in sizes}
    open_, rest = {s for s in sizes if sizes[s] > 0}, float(sum(sizes.values()))
    while open_ and rest > 0:
        unit = rest / sum(weights[s] for s in open_)
        full = {s for s in open_ if weights[s] * unit >= max_repeats * sizes[s]}
        for s in full or open_:
            targets[s] = float(max_repeats * sizes[s]) if full else weights[s] * unit
            rest -= targets[s]
        open_ -= full or open_
    return targets


def route(patterns: dict[tuple, int], quotas: dict, max_repeats: int) -> dict[tuple, int]:
    """Words to take from each pattern: a min-cost flow from patterns to quotas.

    ``patterns`` maps a tuple of sources to the words of its documents. The
    n-th use of a word costs n - 1, so the cost is convex in the repetitions.
    Solved by shortest augmenting paths."""
    start, end = ("start",), ("end",)
    arcs: list[list] = []  # [to, capacity left, cost]; arc i ^ 1 is the reverse of arc i
    out: dict[tuple, list[int]] = defaultdict(list)

    def arc(a, b, capacity, cost):
        for x, y, c, k in ((a, b, capacity, cost), (b, a, 0, -cost)):
            out[x].append(len(arcs))
            arcs.append([y, c, k])

    first: dict[tuple, list[int]] = defaultdict(list)
    for p, words in patterns.items():
        for n in range(max_repeats):
            first[p].append(len(arcs))
            arc(start, ("pattern", p), words, n)
        for s in p:
            arc(("pattern", p), ("quota", s), max_repeats * words, 0)
    for s, quota in quotas.items():
        arc(("quota", s), end, quota, 0)
    while True:
        cost, via, queue, waiting = {start: 0}, {}, deque([start]), {start}
        while queue:
            a = queue.popleft()
            waiting.discard(a)
            for i in out[a]:
                b, left, k = arcs[i]
                if left > 0 and cost[a] + k < cost.get(b, float("inf")):
                    cost[b], via[b] = cost[a] + k, i
                    if b not in waiting:
                        waiting.add(b)
                        queue.append(b)
        if end not in via:
            return {p: sum(arcs[i ^ 1][1] for i in first[p]) for p in patterns}
        path, node = [], end
        while node != start:
            path.append(via[node])
            node = arcs[via[node] ^ 1][0]
        flow = min(arcs[i][1] for i in path)
        for i in path:
            arcs[i][1] -= flow
            arcs[i ^ 1][1] += flow


def _as_column(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


@dataclass(frozen=True)
class Mix:
    """What is taken of each pattern: ``whole`` copies of all its documents, one more
    of those in ``ranges`` of the random order that have at most so many words, and
    one more of single documents."""

    patterns: DataFrame
    extra: DataFrame
    quotas: tuple
    seed: int

    def _row(self, sources: str | Column, size: str | Column, key: str | Column) -> Column:
        known = [s for s in self.quotas if s is not None]
        member = F.filter(
            F.array_sort(F.array_distinct(F.coalesce(_as_column(sources), F.array().cast("array<string>")))),
            lambda s: F.coalesce(s.isin(known), F.lit(None in self.quotas)) if known else s.isNull() & F.lit(None in self.quotas),
        )
        words = F.coalesce(_as_column(size), F.lit(0)).cast("long")
        draw = F.shiftrightunsigned(F.xxhash64(F.lit(self.seed), _as_column(key), words), 2)
        return F.struct(member.alias("pattern"), words.alias("words"), draw.alias("draw"))

    def copies(self, docs: DataFrame, sources: str | Column = "sources", size: str | Column = "size", key: str | Column = "doc_id") -> DataFrame:
        """``docs`` with ``copies``: how often the mix takes each row. An existing column
        of that name is replaced."""
        decided = docs.select(F.struct("*").alias("doc"), self._row(sources, size, key).alias("r"))
        plan = self.patterns.select(F.col("pattern").alias("plan_pattern"), "whole", "ranges")
        extra = self.extra.select(F.col("pattern").alias("extra_pattern"), F.col("draw").alias("extra_draw"))
        draw, words = F.col("r.draw"), F.col("r.words")
        more = F.exists("ranges", lambda x: (draw > x["after"]) & (draw <= x["last"]) & (words <= x["most"])) | F.col("extra_draw").isNotNull()
        copies = F.when(F.col("r.words") > 0, F.col("whole") + F.when(more, 1).otherwise(0))
        return (
            decided.join(plan, F.col("r.pattern") == F.col("plan_pattern"), "left")
            .join(extra, (F.col("r.pattern") == F.col("extra_pattern")) & (F.col("r.draw") == F.col("extra_draw")), "left")
            .select("doc", F.coalesce(copies, F.lit(0)).cast("int").alias("copies"))
            .select(*[F.col("doc")[c].alias(c) for c in docs.columns if c.lower() != "copies"], "copies")
        )


def _bucket(distance: Column) -> Column:
    """Ranges of distances in the random order, each a small share of its distance: near
    ones are narrow, so each pass comes much closer to the document that no longer fits."""
    return F.floor(F.log2(distance.cast("double")) * BUCKETS).cast("int")


def plan_mix(
    docs: DataFrame, quotas: dict, sources: str | Column = "sources", size: str | Column = "size", key: str | Column = "doc_id",
    seed: int = 17, max_repeats: int = 3, max_patterns: int = 20_000,
) -> Mix:
    """Decides how the documents fill the ``quotas`` (words wanted from each source).

    ``sources`` is an array of the sources a row belongs to (null entries are a
    source of their own), ``key`` what the random order is drawn from. Rows of no
    source with a quota and rows of size null or 0 aren't taken. Rows that agree in
    key and size are taken or left together. ``docs`` is read several times, so pass
    a stored table. Raises ValueError for more than ``max_patterns`` patterns."""
    spark, empty = docs.sparkSession, Mix(docs, docs, tuple(quotas), seed)
    slim = docs.select(empty._row(sources, size, key).alias("r")).select("r.*").where("words > 0 and size(pattern) > 0")
    sums = slim.groupBy("pattern").agg(F.sum("words").alias("words")).limit(max_patterns + 1).collect()
    if len(sums) > max_patterns:
        raise ValueError(f"the sources overlap in more than {max_patterns} patterns")
    patterns = {tuple(r.pattern): r.words for r in sums}
    taken = route(patterns, {s: round(q) for s, q in quotas.items()}, max_repeats)
    left, after = {p: taken[p] % w for p, w in patterns.items()}, dict.fromkeys(patterns, -1)
    ranges, extra = defaultdict(list), []

    # Each pass goes on in the random order from where the last one ended, with the documents
    # that still fit: whole buckets as far as they fit, then single documents.
    open_ = [p for p in patterns if left[p] > 0]
    while open_:
        state = spark.createDataFrame([(list(p), after[p], left[p]) for p in open_], "pattern array<string>, after long, left long")
        fits = slim.join(F.broadcast(state), "pattern").where("draw > after and words <= left")
        cuts = (
            fits.groupBy("pattern", "left", _bucket(F.col("draw") - F.col("after")).alias("bucket"))
            .agg(F.sum("words").alias("words"), F.max("draw").alias("last"))
            .withColumn("upto", F.sum("words").over(Window.partitionBy("pattern").orderBy("bucket")))
            .where("upto <= left").groupBy("pattern").agg(F.max("last").alias("last"), F.max("upto").alias("upto"))
        )
        for r in cuts.collect():
            p = tuple(r.pattern)
            ranges[p].append((after[p], r.last, left[p]))
            after[p], left[p] = r.last, left[p] - r.upto
        state = spark.createDataFrame([(list(p), after[p], left[p]) for p in open_], "pattern array<string>, after long, left long")
        nearest = Window.partitionBy("pattern").orderBy("draw")
        pool = (
            slim.join(F.broadcast(state), "pattern").where("draw > after and words <= left")
            .select("pattern", "draw", "words", F.rank().over(nearest).alias("n")).where(F.col("n") <= POOL)
            .groupBy("pattern", "draw").agg(F.sum("words").alias("words"), F.count("*").alias("rows"))
        )
        seen = dict.fromkeys(open_, 0)
        for r in sorted(pool.collect(), key=lambda r: r.draw):
            p = tuple(r.pattern)
            seen[p], after[p] = seen[p] + r.rows, r.draw
            if r.words <= left[p]:
                left[p] -= r.words
                extra.append((r.pattern, r.draw))
        open_ = [p for p in open_ if left[p] > 0 and seen[p] >= POOL]  # fewer were the last ones
    plan = spark.createDataFrame(
        [(list(p), taken[p] // w, ranges[p]) for p, w in patterns.items()],
        "pattern array<string>, whole int, ranges array<struct<after:long,last:long,most:long>>",
    )
    return Mix(plan, spark.createDataFrame(extra, "pattern array<string>, draw long"), tuple(quotas), seed)
