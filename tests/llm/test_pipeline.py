"""The corpus pipeline over the sample tables and over odd ones."""

from __future__ import annotations

import corpus_pipeline
from stablelens.llm.jobs import read


def test_stages_keep_the_documents_columns(spark, odd_dir):
    docs = read(spark, odd_dir, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, odd_dir)
        assert after.dtypes == docs.dtypes
        docs = corpus_pipeline.saved(after)
    assert docs.count() > 0


def test_run_packs_what_is_left(spark, small_dir):
    out = corpus_pipeline.run(spark, small_dir)
    rows = out.collect()
    known = {r["doc_id"] for r in read(spark, small_dir, "documents").select("doc_id").collect()}
    assert rows and {r["doc_id"] for r in rows} <= known and all(r["offset"] + r["length"] <= 1024 for r in rows)
