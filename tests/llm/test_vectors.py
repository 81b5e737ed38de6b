"""Linked embeddings, against the cosines of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest

from stablelens.llm.vectors import near_vectors


def all_pairs(rows: list, least: float) -> dict:
    sound = lambda v: v and all(x is not None and math.isfinite(x) for x in v) and any(v)
    good = [(i, np.array(v, np.float64) / np.linalg.norm(np.array(v, np.float64)), label) for i, v, label in rows if label is not None and sound(v)]
    links, low = {i: 0 for i, _, _ in rows}, {i: i for i, _, _ in rows}
    for n, (i, v, a) in enumerate(good):
        for j, w, b in good[:n]:
            if a == b and len(v) == len(w) and v @ w >= least:
                links[i] += 1
                links[j] += 1
                x, y = min(low[i], low[j]), max(low[i], low[j])
                low = {k: x if c == y else c for k, c in low.items()}
    return {i: (links[i], low[i], low[i] == i) for i in links}


@pytest.mark.parametrize("block_rows", [16, 2048])
def test_equal_to_all_pairs(spark, block_rows):
    draw = np.random.default_rng(2)
    centers = draw.normal(size=(12, 8))
    rows = [(i, (centers[i % 12] + draw.normal(size=8) * draw.choice([0.0, 0.02, 0.1, 0.25])).astype(np.float32).tolist(), i % 3 % 2) for i in range(500)]
    rows += [(1000, None, 1), (1001, [0.0] * 8, 1), (1002, [math.nan] * 8, 1), (1003, [1.0, None], 1), (1004, rows[0][1], None),
             (1005, [math.inf] * 8, 1), (1006, [], 0), (1007, [1.0, 1.0], 0), (1008, [2.0, 2.0], 0), (1009, [1e-30] * 8, 1), (1010, [1e30] * 8, 1)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int").repartition(3)
    found = near_vectors(df, 0.98, block_rows)
    assert {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in found.collect()} == all_pairs(rows, 0.98)
    assert near_vectors(df.limit(0)).count() == 0
