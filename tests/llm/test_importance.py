"""Importance resampling against a plain Python version."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa

from stablelens.llm import importance
from stablelens.llm.importance import BUCKETS, Frequent, frequent_words, resample

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def buckets(text: str | None) -> list[int]:
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = WORD.findall(lower.encode())
    return [zlib.crc32(b" ".join(words[i : i + k])) % BUCKETS for k in (1, 2, 3) for i in range(len(words) - k + 1)]


def expected(rows: list[tuple], target: list[str | None], percent: int, min_words: int) -> Counter:
    s, t = (Counter(b for x in texts for b in buckets(x)) for texts in ([r[1] for r in rows], target))
    n_s, n_t = s.total() + BUCKETS, t.total() + BUCKETS
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * n_s / ((s[b] + 1) * n_t)))
    scored = []
    for i, text, _ in rows:
        h = int(hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, buckets(text)))
        scored.append([i, len(buckets(text)), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    able = [r for r in scored if r[1] >= 3 * min_words - 3]
    for rank, row in enumerate(sorted(able, key=lambda r: (-r[3], r[0] or 0))[: len(able) * percent // 100]):
        row[4] = rank + 1
    return Counter(map(tuple, scored))


def test_weights_scores_and_ranks(spark, make_docs, odd_rows):
    words = "river Stone cloud ÉTÉ x9 the of and".split()
    rows = [*odd_rows, *[(i, " ".join(words[(i * j) % 8] for j in range(i)) + f"; rare{i}-word", "a") for i in range(20, 60)], (None, "The end", None)]
    target = ["the river, the stone", None, "", "CLOUD of stone"]
    found = resample(make_docs(rows), spark.createDataFrame([(t,) for t in target], "text string"), percent=30, min_words=4)
    assert Counter(map(tuple, found.collect())) == expected(rows, target, 30, 4)


def test_empty_tables(spark, make_docs):
    none = spark.createDataFrame([], "text string")
    assert resample(make_docs([]), none).collect() == []
    assert [r["n_features"] for r in resample(make_docs([(1, "a b", "s")]), none).collect()] == [3]


def test_long_texts_are_read_in_parts_without_losing_runs(monkeypatch):
    monkeypatch.setattr(importance, "SEGMENT_BYTES", 64)
    text = "One two, three! " * 40 + "x" * 300 + " é, end " + "-" * 200 + " last a b"
    for known in ([], [b"one", b"two", b"x"], [b"two", b"three", b"one", b"end", b"last", b"a", b"b"]):
        found = Counter()
        for rows, at, _, _ in importance._runs(pa.array(["short one", text, None, "a"]), Frequent(known)):
            found.update(zip(rows.tolist(), at.tolist(), strict=True))
        assert found == Counter((row, b) for row, t in enumerate(["short one", text, None, "a"]) for b in buckets(t))


def test_frequent_words_come_from_all_texts(make_docs):
    docs = make_docs([(i, "The cat the dog", "a") for i in range(9)] + [(9, "once", "a")]).coalesce(1)
    assert frequent_words(docs, share=0.1) == [b"the", b"cat", b"dog"]


def test_shifted_checksums():
    tables = importance._shift_tables(5)
    crc = np.uint32(zlib.crc32(b"ab"))
    shifted = tables[3][0][crc & 255] ^ tables[3][1][crc >> 8 & 255] ^ tables[3][2][crc >> 16 & 255] ^ tables[3][3][crc >> 24]
    assert int(shifted) ^ zlib.crc32(b"xyz") == zlib.crc32(b"abxyz")
