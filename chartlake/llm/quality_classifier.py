"""Text quality from compression with two dictionaries.

One zstandard dictionary is built from good and one from bad labelled text.
What resembles good text compresses better with the first. Every text is cut
into pieces of one length and all of them are compressed with both, so that
what a long text has taught the compressor doesn't hide the dictionaries'
effect. The difference of the two sizes, divided by their sum, is turned into a
probability by a logistic curve fitted to labelled texts that built no dictionary.

The classifier is fitted to a bounded sample of the labelled rows: at most
``rows`` of each label, and one piece of at most ``piece`` characters of each.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEVEL = 6
#: Bytes added to the sum of the sizes, so that a few words of text don't give extreme differences.
STEADY = 300


@dataclass(frozen=True)
class CompressionClassifier:
    good: bytes
    bad: bytes
    slope: float
    offset: float
    piece: int

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        out = []
        for content in (self.good, self.bad):
            known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=LEVEL)
            out.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=known, write_content_size=False, write_dict_id=False))
        return out

    def difference(self, data: bytes, compressors: list[zstandard.ZstdCompressor]) -> float:
        """How much smaller the text is with the good dictionary, from -1 to 1; 0 if empty."""
        pieces = [data[i : i + self.piece] for i in range(0, len(data), self.piece)]
        good, bad = (sum(len(c.compress(x)) for x in pieces) for c in compressors)
        return (bad - good) / (bad + good + STEADY)

    def probability(self, difference: float) -> float:
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, self.slope * difference + self.offset))))


def _fit_curve(x: np.ndarray, y: np.ndarray, weight: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of a logistic curve through (x, y), by Newton's method with a
    weak pull towards 0, so that separable labels give a finite slope."""
    scale, weight = float(np.std(x)) or 1.0, weight / weight.mean()
    a = np.column_stack([x / scale, np.ones(len(x))])
    w, pull = np.zeros(2), np.diag([0.01, 0.0001])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        step = np.linalg.solve((a * (weight * p * (1 - p) + 1e-9)[:, None]).T @ a + pull, a.T @ (weight * (y - p)) - pull @ w)
        w += np.clip(step, -5, 5)
    return float(w[0] / scale), float(w[1])


def fit(
    docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "quality",
    rows: int = 4000, piece: int = 1024, dictionary_bytes: int = 1 << 20,
) -> CompressionClassifier:
    """Fits the classifier to documents that ``labels`` marks 1 (good) or 0 (bad) by ``key``.

    Half of the sample builds the dictionaries, the other half fits the curve,
    weighted so that the labels count as often as in ``labels``. If a label has
    no documents, its dictionary is empty."""
    draw = F.xxhash64(F.lit("quality sample"), F.col(key))
    marked = labels.select(F.col(key).alias("marked_key"), F.col(label).alias("mark"), draw.alias("draw"))
    chosen = [marked.where(F.col("mark") == value).orderBy("draw", "marked_key").limit(rows) for value in (0, 1)]
    begin = F.pmod(F.col("draw"), F.greatest(F.length("whole_text") - piece + 1, F.lit(1))) + 1
    sample = (
        docs.select(F.col(key).alias("own_key"), F.col(text).alias("whole_text")).where(F.length("whole_text") > 0)
        .join(F.broadcast(chosen[0].union(chosen[1])), F.col("own_key") == F.col("marked_key"))  # 2 * rows at most
        .select("mark", "draw", F.col("whole_text").substr(begin.cast("int"), F.lit(piece)).alias("piece"))
    )
    counts = {r.mark: r.n for r in marked.groupBy("mark").agg(F.count("*").alias("n")).collect()}
    pieces: dict[int, list[bytes]] = {0: [], 1: []}
    for r in sorted(sample.collect(), key=lambda r: (r.draw, r.piece)):
        pieces[r.mark].append(r.piece.encode("utf-8", "replace"))
    content = {value: b"".join(some[::2])[:dictionary_bytes] or b"\0" * 8 for value, some in pieces.items()}
    model = CompressionClassifier(content[1], content[0], 0.0, 0.0, piece)
    held = [(x, value, counts[value] / len(some)) for value, some in pieces.items() for x in some[1::2]]
    if not held:
        return model
    tools = model.compressors()
    x = np.array([model.difference(t, tools) for t, _, _ in held])
    slope, offset = _fit_curve(x, np.array([v for _, v, _ in held], float), np.array([n for _, _, n in held], float))
    return CompressionClassifier(content[1], content[0], slope, offset, piece)


def quality_score(model: CompressionClassifier, text: str | Column = "text") -> Column:
    """The probability (0 to 1) that the whole text is good. Null counts as empty."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tools = model.compressors()
        for texts in batches:
            yield pd.Series([model.probability(model.difference((t or "").encode("utf-8", "replace"), tools)) for t in texts], dtype=float)

    return score.asNondeterministic()(text)
