"""Near-copy classes, against an alignment of every pair by dynamic programming."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from stablelens.llm.near_copies import near_copy_classes, without_near_copies


def labelled(text: str | None) -> list:
    words = (text or "").split()
    seen: Counter = Counter()
    out = []
    for i in range(max(1, len(words) - 4) if words else 0):
        run = tuple(words[i : i + 5])
        out.append((run, seen[run]))
        seen[run] += 1
    return out


def aligned(a: list, b: list) -> float:
    row = [0] * (len(b) + 1)
    for x in a:
        last = row[:]
        for j, y in enumerate(b, 1):
            row[j] = last[j - 1] + 1 if x == y else max(last[j], row[j - 1])
    return row[-1] / (len(a) + len(b) - row[-1]) if a and b else 0.0


def classes(rows: list) -> dict:
    """Every document's class from all pairs."""
    runs, low = [labelled(t) for _, t, _ in rows], [i for i, _, _ in rows]
    for i in range(len(rows)):
        for j in range(i):
            if (rows[i][1] or "") == (rows[j][1] or "") or aligned(runs[i], runs[j]) >= 0.8:
                a, b = min(low[i], low[j]), max(low[i], low[j])
                low = [a if x == b else x for x in low]
    return {i: c for (i, _, _), c in zip(rows, low, strict=True)}


def test_equal_to_all_pairs(make_docs, odd_rows):
    draw = random.Random(5)
    word = lambda: "w%d" % draw.randrange(300)
    rows = [r for r in odd_rows if len(r[1] or "") < 1000]
    for group in range(12):
        text = [word() for _ in range(draw.choice([4, 12, 60, 90]))]
        for _ in range(6):
            copy = text[:]
            for _ in range(draw.randrange(4)):
                copy[draw.randrange(len(copy))] = word()
            cut = draw.choice([0, 0, 0, 3, 30])
            rows.append((100 + len(rows), " ".join(copy[cut:] + copy[:cut]), "s"))
    found = {r["doc_id"]: r["class_id"] for r in near_copy_classes(make_docs(rows)).collect()}
    assert found == classes(rows)


def test_short_texts_with_one_word_more(make_docs):
    rows = []
    for n in range(5, 80):
        text = [f"t{n}w{i}" for i in range(n)]
        rows += [(10 * n, " ".join(text), "s"), (10 * n + 1, " ".join([*text, "more"]), "s"), (10 * n + 2, " ".join([*text, "and", "more"]), "s")]
    found = {r["doc_id"]: r["class_id"] for r in near_copy_classes(make_docs(rows)).collect()}
    assert found == classes(rows) and found[81] == 80


def test_rows_without_an_id(make_docs):
    rows = [(None, "a text that two documents have", "s"), (4, "a text that two documents have", "s"), (3, "a text that two documents have", "t"),
            (None, "a text without any id", "s"), (None, "a text without any id", "t")]
    docs = make_docs(rows).withColumns({c: F.lit("own") for c in ("id", "h1", "key", "row", "key_0", "class_id")})
    found = near_copy_classes(docs).collect()
    assert sorted(((r["doc_id"], r["class_id"]) for r in found), key=str) == [(3, 3), (4, 3), (None, 3), (None, None), (None, None)]
    kept = without_near_copies(docs).collect()
    assert all(r["id"] == r["key_0"] == "own" for r in kept)
    assert sorted(((r["doc_id"], r["text"]) for r in kept), key=str) == [(3, rows[0][1]), (None, rows[3][1])]


def test_a_large_group_of_near_copies_and_one_document_kept(make_docs):
    draw = random.Random(6)
    text = ["w%d" % draw.randrange(5000) for _ in range(150)]
    copies = []
    for i in range(400):
        copy = text[:]
        for _ in range(2):
            copy[draw.randrange(150)] = "x%d" % i
        copies.append((i + 10, " ".join(copy), "s"))
    docs = make_docs([*copies, (5, "another text of its own with enough words", "s")])
    kept = without_near_copies(docs)
    assert sorted(r["doc_id"] for r in kept.collect()) == [5, 10] and kept.columns == docs.columns


def test_very_long_text_and_empty_table(make_docs, odd_rows):
    found = near_copy_classes(make_docs(odd_rows)).collect()
    assert len(found) == len(odd_rows)
    assert {r["doc_id"]: r["class_id"] for r in found} == {1: 1, 2: 1, 3: 3, 4: 4, 5: 5, 6: 6, 7: 7, 8: 8, 9: 5}
    assert near_copy_classes(make_docs(odd_rows).limit(0)).count() == 0
