"""Mixing to target weights, against targets shared out step by step."""

from __future__ import annotations

import random

import pytest

from stablelens.llm.mixing import mix_sources, mixed_documents


def shared_out(sizes: dict, weights=(3, 1, 2), share=1.5, most=2) -> dict:
    """Share by weight; fix what is above its bound there; share the rest again, until none is above."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    fixed, left = {}, share * sum(sizes.values())
    while True:
        open_ = [s for s in order if s not in fixed]
        each = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        over = [s for s in open_ if each[s] > most * sizes[s]]
        if not over:
            return fixed | each
        for s in over:
            fixed[s] = most * sizes[s]
            left -= fixed[s]


def test_targets_and_words_taken(make_docs):
    draw = random.Random(1)
    rows = [(i, "word " * draw.randint(0, 60), draw.choice(["a", "a", "a", "b", "ü", "Z", None])) for i in range(1500)]
    out = mix_sources(make_docs(rows)).collect()
    sizes, taken, target = {}, {}, {}
    for r in out:
        s = r["doc"]["source"]
        assert r["size"] == len(r["doc"]["text"].split()) and 0 <= r["copies"] <= 2
        sizes[s] = sizes.get(s, 0) + r["size"]
        taken[s] = taken.get(s, 0) + r["size"] * r["copies"]
        target[s] = r["target"]
    assert len(out) == len(rows) and all(r["source_size"] == sizes[r["doc"]["source"]] for r in out)
    for s, expected in shared_out(sizes).items():
        assert target[s] == pytest.approx(expected)
        assert abs(taken[s] - expected) <= 2 * 60


def test_reruns_agree_whatever_the_partitions(make_docs):
    docs = make_docs([(i, "a " * (i % 7), "s") for i in range(300)])
    key = lambda df: sorted((r["doc"]["doc_id"], r["copies"]) for r in mix_sources(df).collect())
    assert key(docs) == key(docs.repartition(5))


def test_odd_rows_and_empty_table(make_docs, odd_rows):
    docs = make_docs(odd_rows)
    mixed = mix_sources(docs)
    assert mixed.count() == len(odd_rows)
    assert mixed_documents(mixed).columns == docs.columns
    assert mixed_documents(mixed).count() == sum(r["copies"] for r in mixed.collect())
    assert mix_sources(docs.limit(0)).count() == 0
