"""The quality classifier's accuracy on documents that it has not seen."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from stablelens.llm.quality import CHUNK, chunk_bytes, score_quality, train_quality


def test_chunks_cover_every_byte():
    for size in (0, 1, CHUNK - 1, CHUNK, CHUNK + 1, 5000):
        data = np.random.default_rng(size).integers(1, 255, size, dtype=np.uint8)
        chunks, first = chunk_bytes(data, np.array([0, size]))
        assert first[-1] == len(chunks) >= 1
        rebuilt = np.concatenate([chunks[0], *[c[CHUNK - 192 :] for c in chunks[1:]]])
        assert (rebuilt[:size] == data).all() and not rebuilt[size:].any()


def test_held_out_accuracy(spark, make_docs):
    draw = random.Random(4)
    prose = lambda: " ".join("".join(draw.choice(["ba", "ko", "ri", "ten"]) for _ in range(3)) for _ in range(draw.randint(5, 200)))
    rows = [(i, prose() if i % 4 else prose().upper().replace(" ", "!! "), "s") for i in range(800)]
    docs = make_docs(rows)
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(600)] + [(5000, 1), (7, None)], "doc_id bigint, label int")
    found = {r["doc"]["doc_id"]: r["score"] for r in score_quality(docs, train_quality(docs, labels)).collect()}
    assert np.mean([(found[i] >= 0.5) == (i % 4 > 0) for i in range(600, 800)]) > 0.97


def test_training_reads_whole_documents(spark, make_docs):
    """Only the last words of these long texts tell good from poor."""
    draw = random.Random(6)
    prose = lambda n: " ".join("".join(draw.choice(["ba", "ko", "ri", "ten"]) for _ in range(3)) for _ in range(n))
    rows = [(i, f"{prose(600)} {'%$# ' * 60 if i % 2 else prose(30)}", "s") for i in range(240)]
    docs = make_docs(rows)
    labels = spark.createDataFrame([(i, i % 2) for i in range(160)], "doc_id bigint, label int")
    found = {r["doc"]["doc_id"]: r["score"] for r in score_quality(docs, train_quality(docs, labels)).collect()}
    assert np.mean([(found[i] >= 0.5) == i % 2 for i in range(160, 240)]) > 0.95


def test_odd_rows(spark, make_docs, odd_rows):
    docs = make_docs(odd_rows).withColumns({"_score": F.lit("own"), "score": F.lit(9), "doc": F.lit(None).cast("int")})
    network = train_quality(docs, spark.createDataFrame([], "doc_id bigint, label int"))
    scored = score_quality(docs, network)
    assert scored.select("doc.*").columns == docs.columns
    found = scored.collect()
    assert len(found) == len(odd_rows) and all(0 <= r["score"] <= 1 for r in found)
    assert len({r["score"] for r in found if not r["doc"]["text"]}) == 1
    assert score_quality(docs.limit(0), network).count() == 0
