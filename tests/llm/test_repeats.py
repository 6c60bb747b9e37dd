import random
from itertools import combinations

import pytest
from chartlake.llm.components import connected_components
from chartlake.llm.repeated_lines import remove_repeated_lines, word_hashes
from chartlake.llm.similar_documents import keep_one_of_each, shingles, similar_documents
from pyspark.sql import functions as F


def smallest_reachable(nodes, edges):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in edges:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_equal_plain_search(spark):
    rng = random.Random(2)
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(120)] + [(i, i + 1) for i in range(300, 340)] + [(5, 5)]
    want = smallest_reachable({n for e in edges for n in e}, edges)
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {n: r for n, r in want.items() if n != r}


def variants(seed, bases, copies, words):
    """Made-up texts with near copies: each replaces some words of its base."""
    rng = random.Random(seed)
    for _ in range(bases):
        base = [f"w{rng.randrange(10_000)}" for _ in range(rng.randint(*words))]
        for _ in range(copies):
            text = list(base)
            for _ in range(rng.randrange(1 + len(base) // 30)):
                text[rng.randrange(len(text))] = f"w{rng.randrange(10_000)}"
            yield " ".join(text)


@pytest.mark.parametrize(("percent", "width"), [(90, 3), (80, 5)])
@pytest.mark.parametrize("block", [4_000_000, 700])
def test_similar_documents_equal_comparing_all_pairs(spark, monkeypatch, percent, width, block):
    monkeypatch.setattr("chartlake.llm.similar_documents.BLOCK_SHINGLES", block)
    passages = [*variants(3, 6, 1, (30, 60))]  # stand in many texts, between words of their own or of a near copy
    shared = [f"{passages[i % 6]} {t} {passages[i % 5]}" for i, t in enumerate(variants(4, 30, 2, (1, 90)))]
    texts = [*variants(1, 12, 12, (5, 150)), *variants(2, 30, 2, (1, 20)), *shared, "", None, "one", "ONE", "one two"]
    sets = [set(shingles(t, width).tolist()) for t in texts]
    links = [(a, b) for a, b in combinations(range(len(texts)), 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    want = smallest_reachable(range(len(texts)), links)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, node int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs, percent, width).collect()}
    assert got == {i: (len(sets[i]), want[i]) for i in want}


def test_one_of_each_group_stays_with_its_columns(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(3, text), (1, text + " more"), (1, text + " more"), (2, "other words"), (None, text), (None, "no id"), (7, ""), (8, None)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, row_id string")
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(map(repr, kept.select("doc_id", "text").collect())) == sorted(
        map(repr, docs.where("doc_id in (1, 2, 7, 8) or text = 'no id'").select("doc_id", "text").distinct().collect()))
    assert keep_one_of_each(docs.limit(0)).count() == 0


def test_different_texts_that_share_an_id_are_different_documents(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(1, text), (2, text + " more"), (2, "something else"), (2, "something else"), (3, "one text"), (3, "another text"), (4, ""), (4, None)]
    kept = keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(repr, map(tuple, kept))) == sorted(map(repr, {*rows} - {rows[1]}))


def without_repeated_words(rows, least):
    """Deletes every run of ``least`` words that stood before."""
    seen, out = {}, {}
    for doc_id, text in sorted(rows):
        words, gone, inside, kept, at = text.split(), set(), set(), [], 0
        for begin in range(len(words) - least + 1):
            first = seen.setdefault(tuple(words[begin : begin + least]), (doc_id, begin))
            if first[0] != doc_id or begin >= first[1] + least:
                gone |= set(range(begin, begin + least))
                inside |= set(range(begin + 1, begin + least))
        lines = text.split("\n")
        for line in lines:
            own = line.split()
            rest = [w for i, w in enumerate(own, at) if i not in gone]
            if rest or not own and at not in inside:
                kept.append(" ".join(rest))
            at += len(own)
        out[doc_id] = ("\n".join(kept), len(lines) - len(kept), len(gone))
    return out


def without_repeats(rows, least):
    """Deletes every shortest run of whole lines with at least ``least`` words that stood before."""
    seen, out = {}, {}
    for doc_id, text in sorted(rows):
        lines, gone = text.split("\n"), set()
        for begin in range(len(lines)):
            end = next((e for e in range(begin + 1, len(lines) + 1) if sum(len(x.split()) for x in lines[begin:e]) >= least), None)
            if lines[begin].split() and end:
                first = seen.setdefault(tuple(lines[begin:end]), (doc_id, end))
                if first[0] != doc_id or begin >= first[1]:
                    gone |= set(range(begin, end))
        out[doc_id] = ("\n".join(x for i, x in enumerate(lines) if i not in gone), len(gone))
    return out


def test_repeated_passages_equal_comparing_all_runs(spark):
    rng = random.Random(8)
    lines = [" ".join(f"w{rng.randrange(99)}" for _ in range(rng.randrange(12))) for _ in range(40)]
    passages = [[rng.choice(lines) for _ in range(9)] for _ in range(8)]
    rows = [(i, "\n".join(x for _ in range(4) for x in (rng.choice(passages) if rng.random() < 0.5 else rng.choices(lines, k=6)))) for i in range(60)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, copy int")
    got = {r.doc_id: (r.text, r.removed_lines, r.removed_words) for r in remove_repeated_lines(docs, min_words=20).collect()}
    whole_lines = without_repeats(rows, 20)
    assert got == without_repeated_words(rows, 20) and sum(n for _, n in whole_lines.values()) > 100
    assert all(got[i][1] >= n for i, (_, n) in whole_lines.items())


def test_repeated_passages_inside_lines_and_of_one_word(spark):
    rng = random.Random(9)
    text = lambda n: " ".join(f"w{rng.randrange(999)}" for _ in range(n))
    passages = [text(n) for n in (19, 20, 21, 33, 60)]
    rows = [(i, f"{text(7)} {passages[i % 5]} {text(5)}\n{text(9)}") for i in range(20)]
    rows += [(20, "la " * 70 + "end"), (21, "so " + "la " * 30 + "\nla la"), (22, "a b c " * 30), (23, f"{text(3)}\n{'b c a ' * 9}")]
    rows = [(i, t.strip()) for i, t in rows]
    got = {r.doc_id: (r.text, r.removed_lines, r.removed_words) for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), min_words=20).collect()}
    assert got == without_repeated_words(rows, 20)
    assert got[6][2] == 20 and got[5][2] == 0


def test_repeated_passages_on_odd_rows(spark):
    long = " ".join(map(str, range(60)))
    docs = spark.createDataFrame([(1, None), (2, ""), (3, long), (4, f"own\n{long}\nown"), (None, "x"), (3, long)], "doc_id long, text string")
    got = remove_repeated_lines(docs).orderBy(F.col("doc_id")).collect()
    assert [(r.doc_id, r.text, r.removed_lines) for r in got] == [(None, "x", 0), (1, None, 0), (2, "", 0), (3, long, 0), (3, long, 0), (4, "own\nown", 1)]
    assert remove_repeated_lines(docs.limit(0)).count() == 0


def test_word_hashes_don_t_depend_on_the_place(monkeypatch):
    words = ["a", "a\0", "\0a", "ab", "ba", "é", "x" * 50, "a", "日本語", "\u00a0"]
    text = ("  \n".join(words) + " ").encode()
    hashes = word_hashes(text)[0].tolist()
    assert len(hashes) == len(words) and len({*hashes}) == len({*words}) and hashes[0] == hashes[7]
    monkeypatch.setattr("chartlake.llm.repeated_lines.PIECE", 7)  # borders of pieces inside words
    assert word_hashes(text)[0].tolist() == hashes == [h for w in words for h in word_hashes(w.encode())[0].tolist()]
    assert word_hashes(b"")[0].tolist() == word_hashes(b" \n")[0].tolist() == []
