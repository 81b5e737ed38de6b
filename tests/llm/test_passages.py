"""Repeated passages, against every string of the length in question."""

from __future__ import annotations

import random
from collections import Counter

from stablelens.llm.passages import remove_repeated_passages


def all_strings(rows: list, length: int) -> list:
    texts = [(t or "").encode() for _, t, _ in rows]
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for (doc_id, _, _), t in zip(rows, texts, strict=True):
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        spans = sum(gone[i] and not (i and gone[i - 1]) for i in range(len(t)))
        out.append((doc_id, len(t), spans, bytes(b for b, g in zip(t, gone, strict=True) if not g)))
    return sorted(out)


def found(docs) -> list:
    return sorted((r["doc_id"], r["n_bytes"], len(r["spans"]), bytes(r["rest"])) for r in remove_repeated_passages(docs).collect())


def test_equal_to_all_strings(make_docs, odd_rows):
    draw = random.Random(8)
    prose = lambda n: "".join(draw.choice("abcdé \n") for _ in range(n))
    shared = [prose(n) for n in (150, 199, 200, 201, 260, 900)]
    rows = [r for r in odd_rows if r[0] not in (7, 8)] + [(50, "ab" * 300, "s"), (51, "x" * 250, "s"), (52, "y" * 200, "s")]
    for i in range(60):
        parts = [prose(draw.randrange(300))]
        for _ in range(draw.randrange(4)):
            text = draw.choice(shared)
            if draw.random() < 0.4:
                at = draw.randrange(len(text))
                text = text[:at] + "Z" + text[at + 1 :]
            parts += [text[draw.choice([0, 0, 30]) :], prose(draw.choice([0, 1, 200]))]
        rows.append((100 + i, "".join(parts), "s"))
    rows += rows[-1:]
    assert found(make_docs(rows)) == all_strings(rows, 200)


def test_long_texts_and_empty_table(make_docs, odd_rows):
    rest = {i: (n, spans, len(r)) for i, n, spans, r in found(make_docs(odd_rows))}
    assert rest[8] == (50000, 1, 0) and rest[7] == (60003, 1, 3) and rest[1] == (0, 0, 0)
    assert found(make_docs(odd_rows).limit(0)) == []
