"""Finds passages of benchmark items in documents, also with some edits.

An item with k permitted edits is cut into k + 2 pieces. Wherever the item stands
with up to k edits, two of them at least are unchanged, and their distance has
changed by k bytes at most. So every place where two pieces of an item occur like
this is a candidate, and no item is missed, however short it is and whatever its
script. The first bytes of the pieces are looked up at every byte of the text. Each
candidate is verified by its exact edit distance.

Text is compared as words: A-Z in lower case, ASCII characters other than
letters and digits separate them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.llm.license_notices import words_of

TABLE_BITS = 22
WORDS_AT_ONCE = 20_000
#: Shorter items must begin and end where words do, or spend edits on it.
LEAST_BYTES = 40
#: Scripts that put no spaces between words.
UNSPACED = regex.compile(r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]")
MATCH = "array<struct<item_id:long,first_word:long,edits:int>>"


def _slots(pieces: np.ndarray) -> np.ndarray:
    return (pieces * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - TABLE_BITS)


def _starts(line: bytes, size: int) -> np.ndarray:
    """The ``size`` bytes (8 at most) from each byte of the line as a number."""
    whole = np.ndarray((len(line),), "<u8", line + bytes(8), strides=(1,))
    return whole & np.uint64((1 << 8 * size) - 1)


def edit_distance_within(item: bytes, text: bytes) -> tuple[int, int]:
    """The least edit distance between the item and any part of the text, and where
    that part ends (bit-parallel dynamic programming, one column for each byte)."""
    m = len(item)
    full, top, places = (1 << m) - 1, 1 << (m - 1), {}
    for i, c in enumerate(item):
        places[c] = places.get(c, 0) | 1 << i
    up, down, score, best = full, 0, m, (m, 0)
    for j, c in enumerate(text, 1):
        same = places.get(c, 0)
        across = (((same & up) + up) ^ up) | same
        more, less = down | (full & ~(across | up)), up & across
        score += bool(more & top) - bool(less & top)
        more, less, vertical = (more << 1) & full, (less << 1) & full, same | down
        up, down = less | (full & ~(vertical | more)), more & vertical
        best = min(best, (score, j))
    return best


def may_be_within(item: bytes, text: bytes, edits: int) -> bool:
    """False if the item has too many three-byte sequences that the text lacks: an
    edit changes three of them at most."""
    sequences = lambda x: (a := np.frombuffer(x, np.uint8).astype(np.int32))[:-2] << 16 | a[1:-1] << 8 | a[2:]
    return int((~np.isin(sequences(item), sequences(text))).sum()) <= 3 * edits


class ItemSearch:
    """Finds items, given as (item_id, text), with up to ``edits`` (a share of the item's
    length in bytes) changes."""

    def __init__(self, items: list[tuple[int, str]], edits: float = 0.1):
        self.items: list[tuple[int, bytes, int]] = []  # id, text to look for, permitted edits
        pieces: dict[int, list[tuple[int, int, int]]] = {}
        for item_id, text in items:
            whole = b" ".join(words_of(text or ""))
            if not whole:
                continue
            k = int(edits * len(whole))
            if len(whole) < LEAST_BYTES:
                first, last = (UNSPACED.match(whole.decode("utf-8", "replace")[i]) for i in (0, -1))
                whole = (b"" if first else b" ") + whole + (b"" if last else b" ")
            n = k + 2 if k else 1
            size = min(len(whole) // n, 8)
            for i in range(n):
                at = len(whole) * i // n
                pieces.setdefault(size, []).append((int.from_bytes(whole[at : at + size], "little"), len(self.items), at))
            self.items.append((item_id, whole, k))
        self.permitted = np.array([k for _, _, k in self.items], np.int64)
        self.pieces = []
        for size, some in pieces.items():
            some.sort()
            keys, table = np.array([p for p, _, _ in some], np.uint64), np.zeros(1 << TABLE_BITS, bool)
            table[_slots(keys)] = True
            self.pieces.append((size, table, keys, np.array([x[1:] for x in some], np.int64)))

    def _candidates(self, line: bytes, begins: np.ndarray) -> list[tuple[int, int, int]]:
        """(text, item, about where it begins) for texts that begin at ``begins`` in the line."""
        votes = []
        for size, table, keys, origin in self.pieces:
            seen = _starts(line, size)
            at = np.flatnonzero(table.take(_slots(seen).view(np.int64)))
            low, high = np.searchsorted(keys, seen[at], "left"), np.searchsorted(keys, seen[at], "right")
            where, upto = np.repeat(at, high - low), np.cumsum(high - low)
            item, offset = origin[np.arange(len(where)) + np.repeat(high - upto, high - low)].T
            votes.append(np.stack([np.searchsorted(begins, where, "right") - 1, item, where - offset, offset]))
        text, item, begin, offset = np.concatenate(votes, axis=1)
        order = np.lexsort((begin, item, text))
        text, item, begin, offset = text[order], item[order], begin[order], offset[order]
        k = self.permitted[item]
        agree = k == 0
        agree[:-1] |= (np.diff(text) == 0) & (np.diff(item) == 0) & (np.diff(begin) <= k[:-1]) & (np.diff(offset) != 0)
        return list(zip(text[agree].tolist(), item[agree].tolist(), begin[agree].tolist(), strict=True))

    def find(self, texts: list[str | None]) -> list[list[tuple[int, int, int]]]:
        """For each text, (item_id, about its first word, edits) of each item in it, at its best place."""
        found, some, n = [], [], 0
        for text in texts:
            some.append(words_of(text or ""))
            n += len(some[-1])
            if n >= WORDS_AT_ONCE:
                found, some, n = found + self._find(some), [], 0
        return found + self._find(some)

    def _find(self, texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
        best: list[dict[int, tuple[int, int]]] = [{} for _ in texts]
        lines = [b" " + b" ".join(text) + b" " for text in texts]
        begins, checked = np.cumsum([0, *map(len, lines)]), (-1, -1, 0)
        for text, n, begin in self._candidates(b"".join(lines), begins[:-1]) if texts and self.items else ():
            (item_id, whole, k), line = self.items[n], lines[text]
            known = best[text].get(item_id)
            if known and known[0] == 0 or checked[:2] == (text, n) and k and begin <= checked[2] + k:
                continue  # the window of the candidate before covers this one
            checked, begin = (text, n, begin), begin - int(begins[text])
            start = max(begin - 2 * k, 0)
            window = line[start : max(begin + len(whole) + 3 * k, 0)]
            if (at := window.find(whole)) >= 0:
                edits, end = 0, at + len(whole)
            elif k and may_be_within(whole, window, k):
                edits, end = edit_distance_within(whole, window)
            else:
                continue
            if edits <= k:
                first = line.count(b" ", 0, max(start + end - len(whole), 0) + whole.startswith(b" ")) - 1
                place = (edits, max(first, 0))
                best[text][item_id] = min(known or place, place)
        return [[(i, first, edits) for i, (edits, first) in sorted(own.items())] for own in best]


def load_items(benchmark: DataFrame, item_id: str = "item_id", text: str = "text", at_most: int = 200_000) -> list[tuple[int, str]]:
    """The benchmark's items, which every task needs. Items without a text or an id are
    left out, repeated ones count once. Raises ValueError for more than ``at_most``."""
    rows = benchmark.select(F.col(item_id).cast("long"), F.col(text)).where(F.col(item_id).isNotNull() & F.col(text).isNotNull())
    items = [tuple(r) for r in rows.distinct().limit(at_most + 1).collect()]
    if len(items) > at_most:
        raise ValueError(f"more than {at_most} benchmark items; search for them in parts")
    return sorted(items)


def find_items(spark: SparkSession, items: list[tuple[int, str]], edits: float = 0.1, text: str | Column = "text") -> Column:
    """An array of the items that the whole text contains; empty for a null text."""
    shared = spark.sparkContext.broadcast(ItemSearch(items, edits))  # bounded by the items

    @F.pandas_udf(MATCH)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        search = shared.value
        for texts in batches:
            found = search.find(list(texts))
            yield pd.Series([[{"item_id": i, "first_word": w, "edits": e} for i, w, e in some] for some in found], dtype=object)

    return scan.asNondeterministic()(text)
