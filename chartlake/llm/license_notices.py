"""Fuzzy search for short license notices.

A notice may appear with a bounded number of edits. Split into one piece more
than that, at least one piece must appear unchanged, so an automaton over all
pieces finds every candidate place in one pass. There, the text is compared
with the notice exactly, and otherwise by the regex library's bounded-error
matching, which reports the span and the number of edits.

Texts are compared as words: A-Z in lower case, everything that isn't a digit,
a letter or beyond ASCII separates words, and one space stands between them.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Mapping
from itertools import accumulate

import ahocorasick
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Notices by label, with the edits each may have. A phrase without edits is matched exactly.
PHRASES = {"mit": [("mit license", 0)], "apache": [("apache license", 0)], "gpl": [("general public license", 0)]}
NOTICES = {
    "mit": [("released under the mit license", 3), ("permission is hereby granted free of charge to any person obtaining a copy", 8)],
    "apache": [("licensed under the apache license", 3)],
    "gpl": [("under the gnu general public license", 4), ("under the terms of the gnu general public license", 5)],
    "lgpl": [("gnu lesser general public license", 3)],
    "agpl": [("gnu affero general public license", 3)],
    "mpl": [("mozilla public license", 2)],
    "bsd": [("redistribution and use in source and binary forms with or without modification are permitted", 8)],
    "isc": [("permission to use copy modify and or distribute this software for any purpose", 7)],
    "cc": [("licensed under cc by", 1), ("creative commons attribution", 2)],
    "unlicense": [("this is free and unencumbered software released into the public domain", 6)],
}
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
MATCH = "array<struct<label:string,notice:string,first_word:long,n_words:long,edits:int,similarity:double>>"


def words_of(text: str) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(WORD_BYTES).split()


class NoticeSearch:
    """Finds notices, given as {label: [(phrase, edits)]}, in texts."""

    def __init__(self, notices: Mapping[str, list[tuple[str, int]]]):
        self.notices = [(label, f" {' '.join(w.decode('latin-1') for w in words_of(p))} ", k) for label, some in notices.items() for p, k in some]
        self.patterns = [regex.compile(rf"(?b)(?:{regex.escape(p)}){{e<={k}}}") if k else None for _, p, k in self.notices]
        seeds: dict[str, list[tuple[int, int]]] = {}
        for n, (_, phrase, k) in enumerate(self.notices):
            cuts = [len(phrase) * i // (k + 1) for i in range(k + 2)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                seeds.setdefault(phrase[a:b], []).append((n, a))
        self.seeds = ahocorasick.Automaton()
        for seed, places in seeds.items():
            self.seeds.add_word(seed, (len(seed), places))
        self.seeds.make_automaton()

    def find(self, words: list[bytes]) -> list[tuple[str, str, int, int, int, float]]:
        """(label, notice, first word, words, edits, similarity) of every exact place
        and of the best inexact match around every other candidate."""
        line = f" {b' '.join(words).decode('latin-1')} "
        places: dict[int, set[int]] = {}
        for end, (length, of) in self.seeds.iter(line):
            for n, offset in of:
                places.setdefault(n, set()).add(end + 1 - length - offset)
        spans = []
        for n, starts in places.items():
            _, phrase, k = self.notices[n]
            own = [(s, s + len(phrase), 0) for s in sorted(starts) if s >= 0 and line.startswith(phrase, s)]
            taken = [(a, b) for a, b, _ in own]
            for s in sorted(starts) if k else ():
                a, b = max(s - k, 0), s + len(phrase) + k
                if any(x < b - k and a + k < y for x, y in taken):
                    continue
                if found := self.patterns[n].search(line, a, b):
                    own.append((*found.span(), sum(found.fuzzy_counts)))
                    taken.append(found.span())
            spans += [(n, *x) for x in own]
        if not spans:
            return []
        begins = [0, *accumulate(len(w) + 1 for w in words)]  # in line, the space before each word
        out = []
        for n, a, b, edits in sorted(spans, key=lambda x: x[1:]):
            label, phrase, _ = self.notices[n]
            first = min(bisect_right(begins, a) - 1, len(words) - 1)
            last = bisect_right(begins, max(b - 2, a)) - 1
            out.append((label, phrase.strip(), first, last - first + 1, edits, 1 - edits / len(phrase)))
        return out


def find_notices(notices: Mapping[str, list[tuple[str, int]]], text: str | Column = "text") -> Column:
    """A struct of ``n_words`` and ``matches`` for the whole text; none for a null text."""
    @F.pandas_udf(f"n_words long, matches {MATCH}")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        search = NoticeSearch(notices)
        names = ("label", "notice", "first_word", "n_words", "edits", "similarity")
        for texts in batches:
            split = [words_of(t or "") for t in texts]
            yield pd.DataFrame({"n_words": [len(w) for w in split], "matches": [[dict(zip(names, m, strict=True)) for m in search.find(w)] for w in split]})

    return scan.asNondeterministic()(text)
