import random

from chartlake.llm.decontamination import ItemSearch, edit_distance_within, find_items, load_items, may_be_within


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefghilmnorstu", k=rng.randint(2, 8))) for _ in range(n))


def plain_distance(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def test_bit_parallel_distance_equals_the_table():
    rng = random.Random(1)
    for _ in range(200):
        item, text = ("".join(rng.choices("abc", k=rng.randint(1, 40))).encode() for _ in range(2))
        edits = plain_distance(item, text)
        assert edit_distance_within(item, text)[0] == edits
        assert may_be_within(item, text, edits)


def test_edited_items_are_found_and_clean_text_is_left_alone():
    rng = random.Random(2)
    items = [(i, words(rng, rng.randint(15, 60))) for i in range(60)]
    search, found = ItemSearch(items, edits=0.1), 0
    for i, text in items:
        edited = list(text)
        for _ in range(len(edited) // 14):
            edited[rng.randrange(len(edited))] = rng.choice("xyz")
        found += i in {m[0] for m in search.find([f"{words(rng, 200)} {''.join(edited)}. {words(rng, 200)}"])[0]}
        assert search.find([None, f"{words(rng, 90)}\n{text.upper()}!", "x"]) == [[], [(i, 90, 0)], []]
    assert found >= 0.95 * len(items)
    assert not any(search.find([words(rng, 500) for _ in range(60)]))


def test_every_item_within_its_edits_is_found_at_any_length():
    rng = random.Random(4)
    items = []
    for i, size in enumerate([*range(12, 40, 3), *range(40, 160, 4)] * 4):
        items.append((i, words(rng, 40)[:size].strip().ljust(size, "e")))
    search = ItemSearch(items, edits=0.1)
    for i, text in items:
        edited = text
        for _ in range(int(0.1 * len(text))):
            at = rng.randrange(len(edited))
            edited = edited[:at] + rng.choice(["", "x", edited[at] + "y"]) + edited[at + 1 :]
        assert i in {m[0] for m in search.find([f"{words(rng, 50)} {edited} {words(rng, 50)}"])[0]}, (text, edited)


def test_items_in_scripts_without_spaces():
    rng = random.Random(5)
    text = lambda n: "".join(chr(rng.randrange(0x4E00, 0x9FA0)) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate((2, 5, 12, 13, 14, 40, 200))] + [(7, "art")]
    search = ItemSearch(items)
    for i, item in items[:-1]:
        assert [m[::2] for m in search.find([f"{text(30)}{item}{text(30)}"])[0]] == [(i, 0)]
    changed = items[5][1][:20] + text(2) + items[5][1][22:]
    assert [m[0] for m in search.find([text(9) + changed + text(9)])[0]] == [5]
    assert search.find(["a cart", "an art"]) == [[], [(7, 1, 0)]]


def test_odd_rows(spark):
    long = words(random.Random(3), 4000)
    benchmark = spark.createDataFrame([(1, "a short one"), (1, "a short one"), (2, None), (None, "x"), (3, ""), (4, long)], "item_id long, text string")
    items = load_items(benchmark)
    assert items == [(1, "a short one"), (3, ""), (4, long)]
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "This is a  short one."), (4, f"so {long} it is"), (5, "a short")], "doc_id long, text string")
    got = {r.doc_id: [tuple(m) for m in r.m] for r in docs.select("doc_id", find_items(spark, items).alias("m")).collect()}
    assert got == {1: [], 2: [], 3: [(1, 2, 0)], 4: [(4, 1, 0)], 5: []}
    assert all(not r.m for r in docs.select(find_items(spark, []).alias("m")).collect())
