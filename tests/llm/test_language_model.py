"""The language model: counts by hand, exact likelihoods by summing over all paths, and held-out texts."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from stablelens.llm.language_model import Sequences, score_texts, word_factors


def test_forward_and_expected_counts_equal_sums_over_paths():
    draw = np.random.default_rng(1)
    start, moves = draw.dirichlet([1, 1]), draw.dirichlet([1, 1], 2)
    bounds = np.array([0, 3, 4, 8])
    emit = draw.random((8, 2))
    chances = np.zeros((8, 2))
    found = Sequences(bounds).forward(start, moves, emit)
    for i, (a, b) in enumerate(itertools.pairwise(bounds)):
        total, own = 0.0, np.zeros((b - a, 2))
        for path in itertools.product(range(2), repeat=int(b - a)):
            p = start[path[0]] * math.prod(moves[x, y] for x, y in itertools.pairwise(path)) * math.prod(emit[a + t, s] for t, s in enumerate(path))
            total += p
            own[range(b - a), path] += p
        assert found[i] == pytest.approx(math.log10(total))
        chances[a:b] = own / total
    expected, starts, moved = Sequences(bounds).expect(start, moves, emit)
    assert np.allclose(expected, chances) and np.allclose(starts, chances[[0, 3, 4]].sum(axis=0)) and moved.sum() == pytest.approx(5)


def test_base_scores_and_held_out_gain(make_docs, odd_rows):
    draw = random.Random(2)
    vocabulary = [[f"{c}{i}" for i in range(200)] for c in "abc"]
    rows = odd_rows + [(100 + i, " ".join(draw.choice(vocabulary[i % 3]) for _ in range(draw.randint(1, 80))).upper(), "s") for i in range(600)]
    out = score_texts(make_docs(rows), F.col("doc_id") % 5 != 1).collect()
    tokens = [(i, [w.lower() for w in (t or "").replace(" ", "_").split()] + [None]) for i, t, _ in rows]
    counts = Counter(w for i, t in tokens if i % 5 != 1 for w in t)
    n, unit = sum(counts.values()), sum(counts.values()) + 0.5 * (len(counts) + 1)
    expected = sorted((i, len(t), sum(counts[w] > 0 for w in t), round(sum(math.log10((counts[w] + 0.5) / unit) for w in t), 4)) for i, t in tokens)
    assert sorted((r["doc_id"], r["n_tokens"], r["n_known"], round(r["base_score"], 4)) for r in out) == expected
    assert {r["train_tokens"] for r in out} == {n}
    held = [r for r in out if not r["train"] and r["doc_id"] >= 100]
    assert sum(r["score"] for r in held) > 0.9 * sum(r["base_score"] for r in held)


def test_scores_do_not_depend_on_the_blocks(make_docs):
    draw = random.Random(3)
    docs = make_docs([(i, " ".join(f"{'abcd'[i % 4]}{draw.randrange(40)}" for _ in range(30)), "s") for i in range(200)])
    scores = lambda size: {r["doc_id"]: r["score"] for r in score_texts(docs.coalesce(1), F.lit(True), block_bytes=size).collect()}
    assert scores(1000) == pytest.approx(scores(10**6), rel=1e-6)


def test_states_learn_from_texts_outside_the_first_sample(make_docs):
    draw = random.Random(4)
    docs = make_docs([(i, " ".join(f"{'abcd'[i % 4]}{draw.randrange(100)}" for _ in range(40)), "s") for i in range(400)])
    out = score_texts(docs, F.col("doc_id") % 5 != 1, start_docs=12, start_classes=40).where("not train").agg(F.sum("score"), F.sum("base_score")).first()
    assert out[0] > 0.9 * out[1]


def test_chances_of_all_words_add_up_to_one_in_every_state():
    draw = np.random.default_rng(6)
    emit, known, unknown = draw.dirichlet(np.ones(50), 3).T, draw.dirichlet(np.ones(50)) * 0.97, 0.03
    assert (known[:, None] * word_factors(emit, known)).sum(axis=0) + unknown == pytest.approx(1)


def test_without_training_texts_and_empty_table(make_docs):
    docs = make_docs([(1, "a b", "s"), (2, None, "s")])
    assert {(r["doc_id"], r["n_known"], r["train_tokens"]) for r in score_texts(docs, F.lit(False)).collect()} == {(1, 0, 0), (2, 0, 0)}
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0
