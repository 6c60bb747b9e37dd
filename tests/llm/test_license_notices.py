from chartlake.llm.license_notices import NOTICES, PHRASES, NoticeSearch, find_notices, words_of

SEARCH = NoticeSearch(NOTICES)


def test_exact_phrases_at_every_place():
    found = NoticeSearch(PHRASES).find(words_of("MIT license mit-License, é mit\nlicense limit license general public license"))
    assert [(m[0], m[2], m[3]) for m in found] == [("mit", 0, 2), ("mit", 2, 2), ("mit", 5, 2), ("gpl", 9, 3)]


def test_edited_notices_with_span_and_edits():
    text = "Some words. Licenced undr the Apache Licence, version 2. More words."
    [(label, notice, first, n, edits, similarity)] = SEARCH.find(words_of(text))
    assert (label, first, n, edits) == ("apache", 2, 5, 3) and 0.9 < similarity < 1
    long = "permission is hereby granted, free of charge, to any one obtaining a copy"
    assert SEARCH.find(words_of(long))[0][0] == "mit"
    assert SEARCH.find(words_of("the patch was released under the bridge, free of charge")) == []


def test_odd_texts(spark):
    rows = [(1, None), (2, ""), (3, "mit license " * 50_000), (3, "…"), (4, " . ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id, r.f.n_words, len(r.f.matches)) for r in docs.select("doc_id", find_notices(PHRASES).alias("f")).collect())
    assert got == [(1, 0, 0), (2, 0, 0), (3, 1, 0), (3, 100_000, 50_000), (4, 0, 0)]
