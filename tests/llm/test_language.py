import random

from chartlake.llm import language
from pyspark.sql import functions as F

#: Made-up syllables for each language of the test.
SYLLABLES = {"en": "the ing th er on an sh wh", "de": "der sch ung ein ich zu ber ä", "es": "que ción ado os la el mente ñ", "fr": "eau ment les oi é aux que è"}


def sentence(rng, lang, words=12):
    parts = SYLLABLES[lang].split()
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(words))


def test_held_out_texts_are_recognised(spark):
    rng = random.Random(3)
    rows = [(i, sentence(rng, lang), lang, 1) for i, lang in enumerate(sorted(SYLLABLES) * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    model = language.fit(docs.where("doc_id < 160"))
    assert model.families == ["germanic", "romance"] and set(model.of_pair) == {("de", "en"), ("es", "fr")}
    found = docs.where("doc_id >= 160").select("lang", language.language_of(model).alias("f")).collect()
    assert sum(r.lang == r.f.lang for r in found) >= 0.97 * len(found)
    assert all(0 <= r.f.score <= 1 for r in found)


def test_odd_texts(spark):
    docs = spark.createDataFrame([(1, None, "en"), (2, "", "en"), (3, "12 + 3 = ½", None), (4, "thing " * 200_000, "en")], "doc_id long, text string, lang string")
    model = language.fit(docs)
    got = {r.doc_id: (r.f.lang, r.f.score) for r in docs.select("doc_id", language.language_of(model).alias("f")).collect()}
    assert got[1] == got[2] == got[3] == ("und", 0.0) and got[4][0] == "en"
    assert language.fit(docs.limit(0)).predict("thing") == ("und", 0.0)
    assert docs.limit(0).select(F.col("doc_id"), language.language_of(model)).count() == 0
