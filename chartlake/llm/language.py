"""Language identification in two steps.

First the language family is predicted, one linear support vector machine per
family against the rest. Within the family, one machine for each pair of
languages tells closely related ones apart; most votes win. All machines see
the same thing: the frequencies of one to four neighbouring bytes of the
lower-cased letters of the whole text, hashed to a fixed number of columns.

The machines are fitted to a bounded sample: at most ``rows`` documents over
all languages, and one piece of at most ``piece`` characters of each.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Families by ISO 639-1 code. A language that isn't listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en fo is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "indo-iranian": "bn fa gu hi ku mr ne pa ps sd si ur",
    "celtic": "br cy ga gd", "baltic": "lt lv", "uralic": "et fi hu", "turkic": "az kk ky tk tr tt ug uz",
    "semitic": "am ar he mt", "dravidian": "kn ml ta te", "austronesian": "id jv mg mi ms tl",
}
FAMILY = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
BITS = 12
LETTER = regex.compile(r"\p{L}")
LETTERS_ONLY = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


def profile(text: str) -> np.ndarray:
    """The text's hashed byte sequences as a vector of length 1, after a constant."""
    words = text.lower().encode("utf-8", "replace").translate(LETTERS_ONLY).split()
    data = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8).astype(np.uint32)
    counts, key = np.zeros(1 << BITS), np.zeros(len(data), np.uint32)
    for n in range(4):
        if len(data) > n:
            key = key[: len(data) - n] * np.uint32(0x01000193) + data[n:] + np.uint32(1)
            counts += np.bincount((key * np.uint32(2654435769)) >> np.uint32(32 - BITS), minlength=1 << BITS)
    counts = np.sqrt(counts)
    return np.append(1.0, counts / max(np.linalg.norm(counts), 1e-9)).astype(np.float32)


def fit_machine(x: np.ndarray, positive: np.ndarray, cost: float = 10.0, rounds: int = 12) -> np.ndarray:
    """Weights of a linear support vector machine (squared hinge loss, dual coordinate descent)."""
    y, rng = np.where(positive, 1.0, -1.0), np.random.default_rng(0)
    w, a, norm = np.zeros(x.shape[1], np.float32), np.zeros(len(x)), np.einsum("ij,ij->i", x, x) + 0.5 / cost
    for _ in range(rounds):
        for i in rng.permutation(len(x)):
            new = max(a[i] - (y[i] * float(x[i] @ w) - 1 + 0.5 * a[i] / cost) / norm[i], 0.0)
            if new != a[i]:
                w += np.float32((new - a[i]) * y[i]) * x[i]
                a[i] = new
    return w


class LanguageModel:
    """The fitted machines. Without any language, every text is ``und``."""

    def __init__(self, x: np.ndarray, languages: list[str]):
        known, family = np.array(languages, object), np.array([FAMILY.get(c, c) for c in languages], object)
        self.families = sorted(set(family))
        self.members = {f: sorted(set(known[family == f])) for f in self.families}
        one_family = len(self.families) == 1
        self.of_family = np.array([np.eye(1, x.shape[1])[0] if one_family else fit_machine(x, family == f) for f in self.families])
        self.of_pair = {}
        for languages_ in self.members.values():
            for a, b in combinations(languages_, 2):
                some = (known == a) | (known == b)
                self.of_pair[a, b] = fit_machine(x[some], known[some] == a)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and how sure it is, from 0 to 1."""
        if not self.families or not text or not LETTER.search(text):
            return "und", 0.0
        x, sure = profile(text), lambda margin: 1 / (1 + np.exp(-4 * np.clip(margin, -9, 9)))
        margins = self.of_family @ x
        best = int(np.argmax(margins))
        members = self.members[self.families[best]]
        votes, sum_ = dict.fromkeys(members, 0.0), dict.fromkeys(members, 0.0)
        for a, b in combinations(members, 2):
            p = float(sure(self.of_pair[a, b] @ x))
            votes[a if p >= 0.5 else b] += 1
            sum_[a], sum_[b] = sum_[a] + p, sum_[b] + 1 - p
        found = max(members, key=lambda c: (votes[c], sum_[c]))
        within = sum_[found] / (len(members) - 1) if len(members) > 1 else 1.0
        return found, float(sure(margins[best])) * within


def fit(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", rows: int = 4000, piece: int = 1000) -> LanguageModel:
    """Fits the machines to rows with a text and a language (up to ``rows`` of them,
    shared equally among the languages, chosen by a hash of ``key``)."""
    draw = F.xxhash64(F.lit("language sample"), F.col(key))
    named = docs.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}"))
    slim = named.select(F.col(lang).alias("language"), draw.alias("draw"), F.col(text).alias("whole_text"))
    counts = {r.language: r.n for r in slim.groupBy("language").agg(F.count("*").alias("n")).limit(rows + 1).collect()}
    if len(counts) > rows:
        raise ValueError(f"more than {rows} languages")
    if not counts:
        return LanguageModel(np.zeros((0, (1 << BITS) + 1), np.float32), [])
    each = rows // len(counts)
    # Draws are spread evenly, so those up to this one hold somewhat more rows than are needed.
    upto = {c: min(int((1.2 * each + 50) / n * 2**64), 2**64 - 1) - 2**63 for c, n in counts.items()}
    first = slim.where(F.col("draw") <= F.create_map(*[F.lit(x) for pair in upto.items() for x in pair])[F.col("language")])
    begin = (F.pmod("draw", F.greatest(F.length("whole_text") - piece + 1, F.lit(1))) + 1).cast("int")
    cut = first.select("language", "draw", F.col("whole_text").substr(begin, F.lit(piece)).alias("piece"))
    place = F.row_number().over(Window.partitionBy("language").orderBy("draw", "piece"))
    sample = cut.withColumn("place", place).where(F.col("place") <= each).collect()
    x, y = [], []
    for r in sorted(sample, key=lambda r: (r.language, r.place)):
        # Every other piece is cut to a few words, since short texts are to be told apart too.
        x.append(profile(r.piece if r.place % 2 == 0 else r.piece[: 20 + r.draw % 180]))
        y.append(r.language)
    return LanguageModel(np.array(x, np.float32).reshape(len(x), (1 << BITS) + 1), y)


def language_of(model: LanguageModel, text: str | Column = "text") -> Column:
    """A struct of ``lang`` and ``score`` for the whole text: ``und`` and 0 for a
    null text or one without letters."""

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score"])

    return predict.asNondeterministic()(text)
