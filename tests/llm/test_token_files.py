import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from chartlake.llm import token_files
from chartlake.llm.token_files import AFTER_LETTER, Encoder, read_documents, read_sequence, write_token_files

TEXTS = ["Hello, World!  it's 'so'", "", None, "a\nb\tc d ́e É <|endoftext|> x", "don't " * 3000, "1234 ß ﬁ 漢字", "Wait...what?! (a.b), 'x'. 3.5; ½. _. é: <|ENDOFTEXT|>", "a \0 b\0."]


def tokenizer(name="word_bpe_49k.json"):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def plain(rules, text):
    from tokenizers import Tokenizer

    return Tokenizer.from_str(rules).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize(("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)])
def test_encoding_equals_encoding_whole_texts(name, by_word):
    rules = tokenizer(name)
    encoder = Encoder(rules, max_words=3)
    assert encoder.by_word == by_word
    for _ in range(2):
        ids, counts = encoder.encode([t or "" for t in TEXTS])
        parts = np.split(ids, np.cumsum(counts)[:-1])
        assert [p.tolist() for p in parts] == [plain(rules, t) for t in TEXTS]


def test_punctuation_after_any_letter_is_encoded_as_in_whole_texts():
    from tokenizers import Tokenizer

    rules = tokenizer()
    whole = Tokenizer.from_str(rules)
    # A letter or digit must be parted from the punctuation after it wherever the encoder does so.
    for c in filter(str.isalnum, map(chr, range(0x110000))):
        if AFTER_LETTER.search(f"{c}."):
            assert whole.pre_tokenizer.pre_tokenize_str(whole.normalizer.normalize_str(f"{c}."))[-1][0] == ".", hex(ord(c))
    texts = ["TAKSİ. x", "İ! İ; a", "\u0958. x", "\ufb4b, x: y"]
    ids, counts = Encoder(rules).encode(texts)
    assert [p.tolist() for p in np.split(ids, np.cumsum(counts)[:-1])] == [plain(rules, t) for t in texts]


def test_files_give_back_every_document_in_order(spark, tmp_path):
    rules = tokenizer()
    rows = [(40 - i, t, "x") for i, t in enumerate(TEXTS)] + [(None, "none", "x"), (40, TEXTS[0], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    files = write_token_files(docs, f"{tmp_path}/out", rules, length=16)
    got = sorted(tuple(r) for r in read_documents(spark, files).select("start", "doc_id", "n_tokens", "ids_crc32").collect())
    want, start = [], 0
    for doc_id, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = np.array([*plain(rules, text), 1], "<u4")
        want.append((start, doc_id, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert got == want
    first = files.orderBy("part").first()
    assert read_sequence(first.path, 0)["ids"][:2].tolist() == [*plain(rules, "none"), 1][:2]
    with pa.memory_map(first.path) as source:
        assert pa.ipc.open_file(source).schema.field("ids").type == pa.list_(pa.uint16(), 16)


def test_no_documents_no_files(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert read_documents(spark, write_token_files(docs, f"{tmp_path}/none", tokenizer())).count() == 0


def test_new_words_are_learnt_in_short_texts(monkeypatch):
    rules, sizes = tokenizer(), []
    encoder = Encoder(rules)
    monkeypatch.setattr(token_files, "WORDS_AT_ONCE", 3)
    monkeypatch.setattr(encoder, "learn", lambda words: (sizes.append(len(words)), Encoder.learn(encoder, words)))
    for kept in (1000, 4, 0):
        ids, counts = encoder.encode([t or "" for t in TEXTS])
        assert [p.tolist() for p in np.split(ids, np.cumsum(counts)[:-1])] == [plain(rules, t) for t in TEXTS]
        encoder.shrink(kept)
        assert len(encoder.number) == len(encoder.starts) - 1 <= kept
    assert max(sizes) == 3


def test_workers_give_back_the_memory_of_words(spark, tmp_path):
    rules = tokenizer() + " "  # differs from that of other tests, whose words workers may still remember
    key = zlib.crc32(rules.encode())
    docs = spark.createDataFrame([(i, " ".join(f"w{i}x{j}" for j in range(50))) for i in range(40)], "doc_id long, text string")
    files = write_token_files(docs, f"{tmp_path}/out", rules, kept_words=7)
    assert read_documents(spark, files).count() == 40

    def remembered(batches):
        for batch in batches:
            n = len(token_files._encoders[key].number) if key in token_files._encoders else -1
            yield pa.RecordBatch.from_pydict({"n": pa.array([n] * batch.num_rows, pa.int64())})

    found = {r.n for r in spark.range(64).repartition(16).mapInArrow(remembered, "n long").collect()}
    assert max(found) == 7
