import os

import corpus_pipeline
from chartlake.llm.queries import table


def test_stages_keep_columns_and_write_tokens(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = table(spark, folder, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
        assert 0 < kept.count(), name
        assert stage(spark, docs.limit(0), folder).count() == 0, name
    found = corpus_pipeline.run(spark, folder)
    assert found.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    rows = found.orderBy("start").collect()
    assert all(a.start + a.n_tokens == b.start for a, b in zip(rows, rows[1:], strict=False))
