"""Quality rules learned from labelled documents, as Spark expressions only.

``text_statistics`` measures each text with built-in functions. From labelled
statistics, ``learn_rules`` grows a decision list by sequential covering: each
rule is a conjunction of thresholds, grown on one part of the rows to find bad
documents and pruned on the other part. ``rejected_by`` turns the list into one
ordered conditional expression.

Learning reads the labelled rows twice: for the quantiles that cut every
feature into a few bins, and for one count per combination of bins. The rules
are then found in that table of counts, whose size the bins bound.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
QUANTILES = (0.02, 0.1, 0.25, 0.5, 0.75, 0.9, 0.97)


def bind(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once for each row."""
    return F.transform(F.array(value), use)[0]


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.translate(text, SPACES, " " * len(SPACES)), " "), "")


def _repeated_words(words: Column) -> Column:
    """How many words lie in windows of WINDOW words that occur twice or more.

    A window becomes one number, its position in as many low bits as the word
    count needs and its hash above them, so that sorting makes equal windows
    neighbours."""
    bits = F.length(F.bin(F.size(words).cast("long")))
    shift = lambda way, x: F.call_function(way, x, bits)
    windows = F.transform(
        F.sequence(F.lit(0).cast("long"), (F.size(words) - WINDOW).cast("long")),
        lambda i: shift("shiftleft", F.xxhash64(F.slice(words, i.cast("int") + 1, WINDOW))).bitwiseOR(i),
    )

    def twins(keys: Column) -> Column:
        same = lambda key, i: F.coalesce(shift("shiftright", key) == shift("shiftright", F.get(keys, i)), F.lit(False))
        found = F.filter(keys, lambda key, i: same(key, i - 1) | same(key, i + 1))
        position = shift("shiftleft", F.lit(1).cast("long")) - 1
        return F.sort_array(F.transform(found, lambda key: key.bitwiseAND(position)))

    def covered(starts: Column) -> Column:
        own = F.transform(starts, lambda p, i: F.least(F.lit(WINDOW).cast("long"), F.coalesce(F.get(starts, i + 1) - p, F.lit(WINDOW))))
        return F.aggregate(own, F.lit(0).cast("long"), lambda a, b: a + b)

    counted = bind(bind(F.sort_array(windows), twins), covered)
    return F.when(F.size(words) >= WINDOW, counted).otherwise(F.lit(0).cast("long"))


def text_statistics(text: Column) -> Column:
    """A struct of counts over the whole text; all 0 for a null text.

    n_words, word_chars (code points in words), n_symbols, n_capitals, n_lines
    (lines with a word), n_dup_lines (of these, equal to an earlier one) and
    n_repeat_words (words in eight-word windows that occur twice or more)."""
    text = F.coalesce(text, F.lit(""))
    length = lambda x: F.length(x).cast("long")
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, SPACES, "")) > 0)

    def with_words(words: Column) -> Column:
        return F.struct(F.size(words).cast("long").alias("n_words"), _repeated_words(words).alias("n_repeat_words"))

    def with_lines(lines: Column) -> Column:
        count = F.size(lines).cast("long")
        return F.struct(count.alias("n_lines"), (count - F.size(F.array_distinct(lines))).alias("n_dup_lines"))

    parts = F.struct(bind(_words(text), with_words).alias("w"), bind(lines, with_lines).alias("l"))
    return bind(parts, lambda p: F.struct(
        p["w"]["n_words"].alias("n_words"),
        length(F.translate(text, SPACES, "")).alias("word_chars"),
        (length(text) - length(F.translate(text, SYMBOLS, ""))).alias("n_symbols"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        p["l"]["n_lines"].alias("n_lines"),
        p["l"]["n_dup_lines"].alias("n_dup_lines"),
        p["w"]["n_repeat_words"].alias("n_repeat_words"),
    ))


def features(stats: str = "stats") -> dict[str, Column]:
    """What the rules compare with thresholds, from the struct of counts."""
    s = lambda name: F.col(f"{stats}.{name}")
    share = lambda a, b: s(a) / F.greatest(s(b), F.lit(1))
    return {
        "symbols per character": share("n_symbols", "word_chars"),
        "capitals per character": share("n_capitals", "word_chars"),
        "share of repeated lines": share("n_dup_lines", "n_lines"),
        "share of repeated words": share("n_repeat_words", "n_words"),
        "characters per word": share("word_chars", "n_words"),
        "words": s("n_words").cast("double"),
    }


@dataclass
class Rule:
    """Rejects a row if every condition holds. A condition is a feature, whether
    it must be at least (True) or below (False) the threshold, and the threshold."""

    conditions: list[tuple[str, bool, float]] = field(default_factory=list)

    def column(self, columns: dict[str, Column]) -> Column:
        holds = F.lit(True)
        for name, least, threshold in self.conditions:
            holds = holds & (columns[name] >= threshold if least else columns[name] < threshold)
        return holds

    def __str__(self) -> str:
        return " and ".join(f"{n} {'>=' if least else '<'} {t:.4g}" for n, least, t in self.conditions)


def learn_rules(
    labelled: DataFrame, label: str = "good", stats: str = "stats", key: str = "doc_id",
    min_precision: float = 0.95, min_found: float = 0.01, max_rules: int = 12,
) -> list[Rule]:
    """An ordered list of rules that reject bad rows.

    ``labelled`` has a boolean ``label`` and the struct of counts. A third of
    the rows, chosen by a hash of ``key``, prunes and judges the rules that the
    others grew. A rule stays if at least ``min_precision`` of what it rejects
    there is bad and it finds ``min_found`` of the bad rows. Rows without a label
    or statistics are left out; without bad or good rows there are no rules."""
    columns = features(stats)
    rows = labelled.where(F.col(label).isNotNull() & F.col(stats).isNotNull())
    cuts = rows.agg(*[F.percentile_approx(c, list(QUANTILES)).alias(str(i)) for i, c in enumerate(columns.values())]).first()
    cuts = [sorted(set(values or [])) for values in cuts]
    bins = [sum([(c >= t).cast("int") for t in ts], F.lit(0)).alias(f"b{i}") for i, (c, ts) in enumerate(zip(columns.values(), cuts, strict=True))]
    judge = F.pmod(F.xxhash64(F.col(key)), F.lit(3)) == 0
    count = lambda *which: F.count_if(which[0] & which[1])
    good = F.col(label)
    table = rows.groupBy(*bins).agg(count(~judge, ~good), count(~judge, good), count(judge, ~good), count(judge, good)).collect()
    cells = [(tuple(r[: len(cuts)]), tuple(r[len(cuts):])) for r in table]
    return _cover(cells, list(columns), cuts, min_precision, min_found, max_rules)


def _cover(cells, names, cuts, min_precision, min_found, max_rules) -> list[Rule]:
    """Sequential covering over (bins, (bad, good, bad to judge, good to judge))."""
    rules, bad_to_judge = [], sum(n[2] for _, n in cells)
    holds = lambda bins, c: (bins[c[0]] > c[1]) == c[2]
    while len(rules) < max_rules:
        left, conditions = cells, []
        while left:
            bad, good = sum(n[0] for _, n in left), sum(n[1] for _, n in left)
            if not bad or not good:
                break
            best, before = (0.0, None), log2(bad / (bad + good))
            for f, thresholds in enumerate(cuts):
                per_bin = [[0, 0] for _ in range(len(thresholds) + 1)]
                for bins, n in left:
                    per_bin[bins[f]][0] += n[0]
                    per_bin[bins[f]][1] += n[1]
                below = [0, 0]
                for at in range(len(thresholds)):
                    below = [below[0] + per_bin[at][0], below[1] + per_bin[at][1]]
                    for least, p, q in ((False, *below), (True, bad - below[0], good - below[1])):
                        gain = p * (log2(p / (p + q)) - before) if p else 0.0
                        best = max(best, (gain, (f, at, least)), key=lambda x: x[0])
            if best[1] is None:
                break
            conditions.append(best[1])
            left = [x for x in left if holds(x[0], best[1])]

        def judged(some):
            found = [n for bins, n in cells if all(holds(bins, c) for c in some)]
            return sum(n[2] for n in found), sum(n[3] for n in found)

        worth = lambda p, q: (p - q) / (p + q) if p + q else -1.0
        if not conditions:
            break
        kept = max((conditions[:k] for k in range(1, len(conditions) + 1)), key=lambda some: worth(*judged(some)))
        p, q = judged(kept)
        if p < max(1, min_found * bad_to_judge) or p < min_precision * (p + q):
            break
        rules.append(Rule([(names[f], least, cuts[f][at]) for f, at, least in kept]))
        cells = [x for x in cells if not all(holds(x[0], c) for c in kept)]
    return rules


def rejected_by(rules: list[Rule], stats: str = "stats") -> Column:
    """The number (from 1) of the first rule that rejects the row, else null."""
    columns, out = features(stats), F.lit(None).cast("int")
    for n, rule in reversed(list(enumerate(rules, 1))):
        out = F.when(rule.column(columns), F.lit(n)).otherwise(out)
    return out
