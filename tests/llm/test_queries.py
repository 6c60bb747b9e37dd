"""The whole-table jobs: their columns, splits and fixed limits."""

import zlib

import pytest
from chartlake.llm import queries

COLUMNS = {
    queries.mix_documents: ["doc_id", "size", "source_size", "target", "taken"],
    queries.identify_languages: ["doc_id", "held_out", "lang_pred", "score"],
    queries.encode_tokens: ["doc_id", "start", "n_tokens", "ids_crc32"],
    queries.scan_licenses: ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"],
    queries.score_quality: ["doc_id", "held_out", "score", "predicted"],
    queries.apply_quality_rules: ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"],
    queries.link_similar_documents: ["doc_id", "n_shingles", "component_id"],
    queries.score_texts: ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
}
PARTS = {queries.identify_languages: (3, 1), queries.score_quality: (4, 2), queries.score_texts: (7, 2)}


@pytest.mark.parametrize("job", COLUMNS, ids=lambda j: j.__name__)
def test_every_document_has_a_row(spark, tiny, job):
    docs = {r.doc_id: r for r in spark.read.parquet(f"{tiny}/documents.parquet").collect()}
    result = job(spark, tiny)
    assert result.columns[: len(COLUMNS[job])] == COLUMNS[job]
    got = result.collect()
    assert sorted(r.doc_id for r in got) == sorted(docs)
    for r in got:
        if job in PARTS:
            parts, held_out = PARTS[job]
            assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % parts == held_out)
        if job is queries.score_quality:
            assert r.predicted == (r.score >= 0.7)
        if job is queries.apply_quality_rules:
            assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words) and not (r.base_failed and r.kept)
        if job is queries.mix_documents:
            assert r.size == len((docs[r.doc_id].text or "").encode().split()) and r.taken <= 3 * r.size
