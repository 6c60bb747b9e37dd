"""Removes passages that repeat word by word, within and across documents.

A passage is a run of at least ``min_words`` words; it may begin and end inside a
line. Comparing all such runs would shuffle every word, so documents are first
winnowed: among the runs of half as many words in each passage, the one with the
smallest hash is the passage's anchor, wherever the passage stands. Only passages
whose anchor occurs twice are compared. Those that follow each other and have the
same anchor form a block. Blocks are compared first, and single passages only
where an anchor stands in different blocks. The first occurrence stays; the words
of later ones are deleted, and lines that have none left.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.functions.late_columns import rows_near
from chartlake.llm.similar_documents import _arrow_rows
from chartlake.session import materialize

#: A word as bytes.split() sees it, and the space after it in its line.
WORD = re.compile(r"[^ \t\n\r\x0b\x0c]+[ \t\r\x0b\x0c]*")
BASE, MODULUS = 0x9E3779B97F4A7C17, 1 << 64
#: Texts are hashed in pieces of so many bytes, for which the powers are at hand.
PIECE = 1 << 20
BLANK = np.isin(np.arange(256), np.frombuffer(b" \t\n\r\x0b\x0c", np.uint8))


def _powers(count: int) -> np.ndarray:
    """Powers of the base from 0, and those of its inverse."""
    factors = np.ones((2, count), np.uint64)
    factors[:, 1:] = np.array([[BASE], [pow(BASE, -1, MODULUS)]], np.uint64)
    return np.cumprod(factors, axis=1)


POWERS = _powers(PIECE + 1)


def _mixed(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word's bytes (their sum, each times the power of its place in the word) and where it begins."""
    data = np.frombuffer(text, np.uint8)
    blank = np.ones(len(data) + 2, bool)
    blank[1:-1] = BLANK[data]
    borders = np.flatnonzero(blank[1:] != blank[:-1])  # where a word begins, where it ends, and so on
    upto, back, total = np.empty(len(borders), np.uint64), np.empty(len(borders), np.uint64), 0
    for at in range(0, len(data) + 1, PIECE):
        piece, some = data[at : at + PIECE], slice(*np.searchsorted(borders, [at, at + PIECE]))
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(piece * POWERS[0, : len(piece)], out=sums[1:])
        scale, inverse = pow(BASE, at, MODULUS), pow(BASE, -at, MODULUS)
        upto[some] = sums[borders[some] - at] * np.uint64(scale) + np.uint64(total)
        back[some] = POWERS[1, borders[some] - at] * np.uint64(inverse)
        total = (total + scale * int(sums[-1])) % MODULUS
    lengths = (borders[1::2] - borders[::2]).astype(np.uint64)
    return _mixed((upto[1::2] - upto[::2]) * back[::2] + lengths * np.uint64(BASE)), borders[::2]


def run_hashes(words: np.ndarray, begins: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
    """The hash of each run of words from one of ``begins`` up to one of ``ends``."""
    forth, back = POWERS if len(words) <= PIECE else _powers(len(words) + 1)
    upto = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * forth[: len(words)], out=upto[1:])
    return _mixed((upto[ends] - upto[begins]) * back[: len(words) + 1][begins]).view(np.int64)


class Blocks(NamedTuple):
    """Passages that follow each other and have their anchor in the same place."""

    words: np.ndarray
    text: np.ndarray  # which of the texts
    first: np.ndarray  # the text's first word
    begin: np.ndarray  # the first passage, by the word it begins with
    size: np.ndarray
    anchor: np.ndarray


def blocks_of(texts: list[str | None], least: int) -> Blocks:
    """The blocks of passages of ``least`` words in each text, found for all texts at once."""
    data = [(t or "").encode("utf-8", "replace") for t in texts]
    words, places = word_hashes(b"\n".join(data))
    bounds = np.searchsorted(places, np.cumsum([0, *(len(d) + 1 for d in data)]))
    half = (least + 1) // 2
    if len(words) < least:
        nothing = np.empty(0, np.int64)
        return Blocks(words, *[nothing] * 5)
    runs = run_hashes(words, slice(None, -half), slice(half, None))
    lowest, width, window = runs, 1, least - half + 1
    while width < window:  # the smallest of twice as many runs, or of as many as are still lacking
        step = min(width, window - width)
        lowest, width = np.minimum(lowest[:-step], lowest[step:]), width + step
    # The next passage has another anchor if this one begins with its own, or a smaller run follows.
    opens = np.append(True, (runs[: len(lowest) - 1] == lowest[:-1]) | (lowest[1:] < lowest[:-1]))
    opens[bounds[:-1][bounds[:-1] < len(opens)]] = True
    begin = np.flatnonzero(opens)
    text = np.searchsorted(bounds, begin, "right") - 1
    end = np.minimum(np.append(begin[1:], len(opens)), bounds[text + 1] - least + 1)
    whole = end > begin  # others reach into the next text
    begin, text = begin[whole], text[whole]
    return Blocks(words, text, bounds[text], begin, end[whole] - begin, lowest[begin])


def _together(batches: Iterator[pa.RecordBatch], characters: int = 1_000_000) -> Iterator[list[dict]]:
    some, held = [], 0
    for row in _arrow_rows(batches):
        some.append(row)
        held += len(row["text"] or "")
        if held > characters:
            yield some
            some, held = [], 0
    if some:
        yield some


def without_words(text: str, spans: list[tuple[int, int]]) -> tuple[str, int, int]:
    """The text without the words of the spans, and how many lines and words are gone.
    Empty lines go where a span reaches over them."""
    gone, inside = np.zeros((2, max(end for _, end in spans) + 2), int)
    for begin, end in spans:
        gone[begin] += 1
        gone[end] -= 1
        inside[begin + 1] += 1
        inside[end] -= 1
    gone, inside = np.cumsum(gone) > 0, np.cumsum(inside) > 0
    lines, kept, at = text.split("\n"), [], 0
    for line in lines:
        words = WORD.findall(line)
        cut = gone[at : at + len(words)].tolist()
        if not any(cut):
            if words or not inside[at : at + 1].any():
                kept.append(line)
        elif len(cut) < len(words) or not all(cut):
            cut += [False] * (len(words) - len(cut))
            rest = "".join(w for w, g in zip(words, cut, strict=True) if not g)
            indent = "" if cut[0] else line[: len(line) - sum(map(len, words))]
            kept.append(indent + (rest.rstrip() if cut[-1] else rest))
        at += len(words)
    return "\n".join(kept), len(lines) - len(kept), int(gone.sum())


def remove_repeated_lines(docs: DataFrame, min_words: int = 50, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """doc_id, text without repeated passages, removed_lines (those gone as a whole) and
    removed_words for every row.

    Occurrences are ordered by doc_id (null first), the text's hash and the word.
    Within a document, overlapping occurrences don't count as repeated. Rows that
    repeat with the same id and text count as one and keep the same words. A null
    text stays null."""
    own = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).withColumn("copy", F.xxhash64("text"))
    row = ["doc_id", "copy"]
    same = lambda a, b, *more: F.expr(" and ".join([f"{a}.{c} <=> {b}.{c}" for c in [*row, *more]]))

    def columns(rows: list[dict], text: np.ndarray, **more: np.ndarray | pa.Array) -> pa.RecordBatch:
        own = {c: pa.array([r[c] for r in rows], pa.int64()).take(pa.array(text)) for c in row}
        return pa.RecordBatch.from_pydict(own | {c: pa.array(v) if isinstance(v, np.ndarray) else v for c, v in more.items()})

    def winnow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _together(batches):
            found = blocks_of([r["text"] for r in rows], min_words)
            order = np.lexsort((found.anchor, found.text))
            text, anchor = found.text[order], found.anchor[order]
            third = np.append([False] * 2, (text[2:] == text[:-2]) & (anchor[2:] == anchor[:-2]))[: len(text)]
            yield columns(rows, text[~third], anchor=anchor[~third])  # twice is enough to repeat

    single = materialize(own.mapInArrow(winnow, "doc_id long, copy long, anchor long"), "anchors")
    twice = materialize(single.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"), "repeated-anchors")
    hit = rows_near(single, twice, ["anchor"]).join(twice, "anchor").groupBy(*row).agg(F.collect_set("anchor").alias("shared"))
    hit = materialize(hit, "shared-anchors")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _together(batches):
            words, *parts = blocks_of([r["text"] for r in rows], min_words)
            shared = np.isin(parts[-1], np.concatenate([r["shared"] for r in rows]))
            text, first, begin, size, anchor = (p[shared] for p in parts)
            borders = np.append(0, np.cumsum(size))
            passages = run_hashes(words, slice(None, -min_words), slice(min_words, None))
            passages = passages[np.repeat(begin - borders[:-1], size) + np.arange(borders[-1])]
            yield columns(
                rows, text, anchor=anchor, block=run_hashes(words, begin, begin + size + (min_words - 1)) ^ size, begin=begin - first,
                passages=pa.ListArray.from_arrays(pa.array(borders, pa.int32()), pa.array(passages)),
            )

    # Texts without a shared anchor stay where they are read.
    found = rows_near(own, hit, row).alias("o").join(hit.alias("h"), same("o", "h")).select("o.*", "h.shared")
    blocks = materialize(found.mapInArrow(compare, "doc_id long, copy long, anchor long, block long, begin long, passages array<long>"), "blocks")
    place = F.struct(*row, "begin")
    later = F.expr(f"not (doc_id <=> first.doc_id and copy = first.copy) or begin >= first.begin + {min_words}")
    span = lambda n: F.struct(F.col("begin"), (F.col("begin") + n + (min_words - 1)).alias("end")).alias("span")

    # Stored by itself, so that Spark can split the join of a block that many texts share.
    first = materialize(blocks.groupBy("block").agg(F.min(place).alias("first"), F.min("anchor").alias("anchor")), "first-blocks")
    several = first.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    placed = blocks.select("block", "anchor", *row, "begin", F.size("passages").alias("n")).join(first.select("block", "first"), "block")
    placed = materialize(placed.select("anchor", *row, "begin", "n", later.alias("later")), "placed-blocks")
    mixed = materialize(placed.where("not later").join(several, "anchor").select(*row, "begin").distinct(), "mixed-blocks")
    near = rows_near(blocks.select(*row, "begin", "passages"), mixed, [*row, "begin"])
    passages = near.alias("b").join(mixed.alias("m"), same("b", "m", "begin"), "left_semi").select(*row, F.posexplode("passages").alias("n", "passage"), "begin")
    passages = materialize(passages.select("passage", *row, (F.col("begin") + F.col("n")).alias("begin")), "passages")
    repeated = passages.groupBy("passage").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    spans = materialize(
        placed.where("later").select(*row, span(F.col("n")))
        .union(passages.join(repeated, "passage").where(later).select(*row, span(F.lit(1))))
        .groupBy(*row).agg(F.collect_set("span").alias("spans")), "spans",
    )

    @F.pandas_udf("text string, removed_lines long, removed_words long")
    def without(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, cuts in batches:
            out = [
                (t, 0, 0) if t is None or spans is None else without_words(t, [(s["begin"], s["end"]) for s in spans])
                for t, spans in zip(texts, cuts, strict=True)
            ]
            yield pd.DataFrame(out, columns=["text", "removed_lines", "removed_words"])

    joined = rows_near(own, spans, row).alias("o").join(spans.alias("s"), same("o", "s"), "left")
    cut = joined.select("o.doc_id", without.asNondeterministic()(F.col("o.text"), F.col("s.spans")).alias("cut"))
    whole = rows_near(own, spans, row, others=True).select("doc_id", "text", *[F.lit(0).cast("long").alias(c) for c in ("removed_lines", "removed_words")])
    return cut.select("doc_id", "cut.text", "cut.removed_lines", "cut.removed_words").union(whole)
