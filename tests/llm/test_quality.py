import random
from collections import defaultdict

from chartlake.llm import quality_classifier, quality_rules
from pyspark.sql import functions as F


def texts(seed, n=400):
    """Made-up good and bad texts: the bad ones carry symbols."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("aeioulmnrst", k=rng.randint(2, 8))) for _ in range(300)]
    for i in range(n):
        some = rng.choices(words, k=rng.randint(20, 80))
        yield i, " ".join(some) if i % 4 else " ".join(w + rng.choice(["%%%", "&&&"]) for w in some), int(i % 4 > 0)


def test_compression_tells_held_out_texts_apart(spark):
    rows = list(texts(1))
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id long, text string, mark string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i < 300], "doc_id long, quality int")
    model = quality_classifier.fit(docs, labels)
    scored = docs.where("doc_id >= 300").select("doc_id", quality_classifier.quality_score(model).alias("s")).collect()
    assert sum((r.s >= 0.5) == (r.doc_id % 4 > 0) for r in scored) >= 0.95 * len(scored)


def test_classifier_on_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "a b"), (4, "word " * 300_000)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (None, 0), (4, None)], "doc_id long, quality int")
    model = quality_classifier.fit(docs, labels)
    assert all(0 <= r.s <= 1 for r in docs.select(quality_classifier.quality_score(model).alias("s")).collect())


def statistics(text):
    words, windows = (text or "").split(), defaultdict(list)
    for i in range(len(words) - 7):
        windows[tuple(words[i : i + 8])].append(i)
    lines = [x for x in (text or "").split("\n") if x.split()]
    return {
        "n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": sum(c in "#*$%&|<>" for c in text or ""),
        "n_capitals": sum(c.isupper() for c in text or ""), "n_lines": len(lines), "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len({k for v in windows.values() if len(v) > 1 for i in v for k in range(i, i + 8)}),
    }


def test_statistics_equal_plain_counts(spark):
    rng = random.Random(4)
    some = ["".join(rng.choices(["a ", "b ", "É\n", "c$ ", "\n"], k=rng.randint(0, 90))) for _ in range(60)]
    some += [None, "", "\n \n", "x y z " * 4, "one two three four five six seven eight " * 2, "漢 " * 30_000]
    docs = spark.createDataFrame(list(enumerate(some)), "i int, text string")
    for r in docs.select("i", quality_rules.text_statistics(F.col("text")).alias("s")).collect():
        assert r.s.asDict() == statistics(some[r.i])


def test_rules_find_the_bad_and_keep_the_good(spark):
    docs = spark.createDataFrame(list(texts(2, 1200)), "doc_id long, text string, quality int")
    measured = docs.select("doc_id", (F.col("quality") == 1).alias("good"), quality_rules.text_statistics(F.col("text")).alias("stats"))
    rules = quality_rules.learn_rules(measured.where("doc_id < 900"))
    assert rules  # symbols and longer words both mark the bad texts
    got = measured.where("doc_id >= 900").select("good", quality_rules.rejected_by(rules).isNull().alias("kept")).collect()
    assert all(r.kept == r.good for r in got)
    assert quality_rules.learn_rules(measured.limit(0)) == quality_rules.learn_rules(measured.where("good")) == []
