"""Fingerprints, against the generalised Jaccard similarity that they estimate."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from stablelens.llm.fingerprints import WeightedSampler, compare_with_edits, fingerprint_documents, likeness


def jaccard(a: str, b: str, k: int = 5) -> float:
    terms = lambda t: Counter(tuple(w[i : i + k]) for w in [t.split()] for i in range(max(1, len(w) - k + 1)))
    x, y = terms(a), terms(b)
    return sum((x & y).values()) / sum((x | y).values())


@pytest.mark.parametrize("vocabulary", [2, 500])
def test_collision_rate_is_weighted_jaccard(vocabulary):
    draw = random.Random(3)
    a = [str(draw.randrange(vocabulary)) for _ in range(400)]
    for share in (0.02, 0.1, 0.4):
        b = a[: int(400 * (1 - share))] + [str(draw.randrange(vocabulary)) for _ in range(int(400 * share))]
        x, y = " ".join(a), " ".join(b)
        found = WeightedSampler(4096).signatures(pa.array([x, y]))
        assert likeness(found[:1], found[1:])[0] == pytest.approx(jaccard(x, y), abs=0.05)


def test_edits_follow_the_next_id(make_docs, odd_rows):
    rows = odd_rows + [(100 + i, f"text {i} " * (i % 50), "s") for i in range(300)]
    for run_rows in (7, 10**6):
        out = sorted(compare_with_edits(make_docs(rows).repartition(4), run_rows=run_rows).collect(), key=lambda r: r["doc_id"])
        ordered = sorted((i, t or "") for i, t, _ in rows)
        expected = []
        for (doc_id, text), (_, after) in zip(ordered, ordered[1:] + ordered[:1], strict=True):
            n = len(text) // 4
            expected.append((doc_id, len(text), hashlib.sha256((text[: len(text) - n] + after[:n]).encode()).hexdigest()))
        assert sorted((r["doc_id"], r["n_chars"], r["edited_sha256"]) for r in out) == sorted(expected)
        assert all(0 <= r["near_edited"] <= 1 and 0 <= r["near_next"] <= 1 for r in out)


def test_equal_texts_have_equal_fingerprints(make_docs, odd_rows):
    found: dict[str, set] = {}
    for r in fingerprint_documents(make_docs(odd_rows).repartition(3)).collect():
        found.setdefault(r["doc_id"], set()).add(r["fingerprint"])
    assert found[5] == found[9] and len(found[5]) == 1 and found[1] == found[2] == found[3]
    assert len(set().union(*found.values())) == 6
    assert compare_with_edits(make_docs(odd_rows).limit(0)).count() == 0
    assert np.unique([len(x) for v in found.values() for x in v]).size == 1
