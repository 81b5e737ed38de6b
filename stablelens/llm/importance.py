"""Draw documents that resemble a target corpus: importance resampling over hashed runs of words.

A run of up to three words falls into the bucket that its CRC-32 names. The target's share of a bucket against that of all
documents is the bucket's gain; a document's weight is the sum over its runs. Words that make up a fixed share of all words, of
which there can't be many, are known to every task with their CRC, and the most frequent of them with the CRC of each pair. The
CRC of a run of such words follows from its parts, for all runs of a batch at once. Runs with any other word have their own bytes
checked. Both ways give the same bucket, so what counts as frequent changes the speed alone.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stablelens.llm.ranks import with_place
from stablelens.llm.storage import saved
from stablelens.llm.text_hash import Substrings, text_slices

BUCKETS = 10000
RUN_WORDS = 3
# A frequent word is at least this share of all words, so there are at most 50,000; longer words count as rare.
FREQUENT_SHARE = 2e-5
FREQUENT_BYTES = 48
# The CRC of each pair of so many of the most frequent words is kept.
PAIRED_WORDS = 512
SPACE = 0x20
SLOTS = 1 << 18
SEGMENT_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.zeros(256, dtype=bool)
_IN_WORD[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def _segments(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, int]]:
    """``(first row, words, bounds, known)``: whole texts, or one part of a long text, as words that a space follows each.

    ``bounds`` says where each text begins in ``words``. A further part of a long text begins with the last ``known`` words before it.
    """
    for row, data, offsets in text_slices(texts, SEGMENT_BYTES):
        if len(offsets) > 2 or len(data) <= 2 * SEGMENT_BYTES:
            # A space between texts, so that no word goes on in the next one.
            yield row, *_spaced(np.insert(data, offsets[1:], SPACE), offsets + np.arange(len(offsets))), 0
            continue
        begin, before = 0, np.zeros(0, dtype=np.uint8)
        while begin < len(data):
            end = min(begin + SEGMENT_BYTES, len(data))
            while end < len(data) and not (gaps := np.flatnonzero(~_IN_WORD[_LOWER[data[end : end + SEGMENT_BYTES]]])[:1]).size:
                end = min(end + SEGMENT_BYTES, len(data))
            end += int(gaps[0]) if end < len(data) else 0
            part = np.concatenate((before, data[begin:end], [SPACE])).astype(np.uint8)
            words, bounds = _spaced(part, np.array([0, len(part)]))
            yield row, words, bounds, int((before == SPACE).sum())
            ends = np.flatnonzero(words == SPACE)
            before = words[ends[-RUN_WORDS] + 1 if len(ends) >= RUN_WORDS else 0 :]
            begin = end


def _spaced(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lower-cased words of texts that a sign other than a word's ends each, every one with a space behind it."""
    data = _LOWER[data]
    keep = _IN_WORD[data]
    data[~keep] = SPACE
    keep[1:] |= keep[:-1] & ~keep[1:]
    return data[keep], np.concatenate(([0], np.cumsum(keep)))[offsets]


def frequent_words(texts: DataFrame, share: float = FREQUENT_SHARE) -> list[bytes]:
    """Words of the column ``text`` that are at least ``share`` of all words, most frequent first, and so at most ``1 / share``.

    A word that is frequent in all texts is so in some task's; tasks report only such words, and words near the border may be missed.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, total = Counter(), 0
        for batch in batches:
            for _, words, _, _ in _segments(batch.column(0)):
                ends = np.flatnonzero(words == SPACE)
                starts = np.concatenate(([0], ends[:-1] + 1)) if len(ends) else ends
                _, first, n = np.unique(Substrings(words).hashes(starts, ends), return_index=True, return_counts=True)
                total += len(ends)
                text, often = words.tobytes(), (n > 1) & (ends[first] - starts[first] <= FREQUENT_BYTES)
                for a, b, k in zip(starts[first[often]].tolist(), ends[first[often]].tolist(), n[often].tolist(), strict=True):
                    found[text[a:b]] += k
                if len(found) > 4 / share:
                    found = Counter({word: k for word, k in found.items() if k >= share * total})
        rows = [(None, total), *((word, k) for word, k in found.items() if k >= share * total)]
        yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.int64())], ["word", "n"])

    counts = saved(texts.select(F.col("text").cast("string")).mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n")))
    total = (counts.where("word is null").first() or {"n": 0})["n"]
    # No more rows than 1 / share can pass, as their counts add up to no more than the total.
    often = counts.where(F.col("word").isNotNull() & (F.col("n") >= max(1, share * total))).collect()
    return [bytes(r["word"]) for r in sorted(often, key=lambda r: (-r["n"], r["word"]))]


def _shift_tables(longest: int) -> np.ndarray:
    """How a CRC-32 changes when so many zero bytes follow: for each number, and each of the CRC's four bytes, 256 values."""
    one = np.array([[zlib.crc32(b"\0", x << 8 * byte) ^ zlib.crc32(b"\0") for x in range(256)] for byte in range(4)], dtype=np.uint32)
    tables = np.empty((longest + 1, 4, 256), dtype=np.uint32)
    tables[0] = [[x << 8 * byte for x in range(256)] for byte in range(4)]
    for n in range(1, longest + 1):
        last = tables[n - 1]
        tables[n] = one[0][last & 255] ^ one[1][last >> 8 & 255] ^ one[2][last >> 16 & 255] ^ one[3][last >> 24]
    return tables


class Frequent:
    """Frequent words with their CRCs: alone, with a space before them, and for the first ones in pairs."""

    def __init__(self, words: list[bytes]):
        data = np.frombuffer(b"".join(words), dtype=np.uint8)
        ends = np.cumsum([len(w) for w in words], dtype=np.int64)
        hashes = Substrings(data).hashes(np.concatenate(([0], ends))[:-1].astype(np.int64), ends) if words else np.zeros(0, dtype=np.uint64)
        slots = (hashes & np.uint64(SLOTS - 1)).astype(np.int64)
        _, first = np.unique(slots, return_index=True)  # of two words for one slot, the more frequent one has it
        self.hashes, self.ids = np.zeros(SLOTS, dtype=np.uint64), np.full(SLOTS, -1, dtype=np.int32)
        self.hashes[slots[first]], self.ids[slots[first]] = hashes[first], first
        self.alone = np.array([zlib.crc32(w) for w in words], dtype=np.uint32)
        self.spaced = np.array([zlib.crc32(b" " + w) for w in words], dtype=np.uint32)
        self.shift = np.array([len(w) + 1 for w in words], dtype=np.int64) * 1024
        self.tables = _shift_tables(FREQUENT_BYTES + 1).ravel()
        self.paired = min(PAIRED_WORDS, len(words))
        left, right = np.divmod(np.arange(self.paired**2), max(self.paired, 1))
        self.pairs = self.followed(self.alone[left], right)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The words' numbers; -1 for rare ones."""
        slots = (hashes & np.uint64(SLOTS - 1)).astype(np.int64)
        return np.where(self.hashes[slots] == hashes, self.ids[slots], -1)

    def followed(self, crcs: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The CRCs after a space and a frequent word each."""
        at, t = self.shift[words], self.tables
        return (t[at + (crcs & 255)] ^ t[at + 256 + (crcs >> 8 & 255)] ^ t[at + 512 + (crcs >> 16 & 255)] ^ t[at + 768 + (crcs >> 24)]
                ^ self.spaced[words])

    def pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The CRCs of two frequent words each."""
        kept = (left < self.paired) & (right < self.paired)
        out = np.empty(len(left), dtype=np.uint32)
        out[kept] = self.pairs[left[kept] * self.paired + right[kept]]
        out[~kept] = self.followed(self.alone[left[~kept]], right[~kept])
        return out


def _runs(texts: pa.Array, frequent: Frequent) -> Iterator[tuple[np.ndarray, np.ndarray, int, np.ndarray]]:
    """``(rows, buckets, first, n_words)`` for some texts at a time: each run's row and bucket, and the words of each row from ``first`` on."""
    for first, words, bounds, known in _segments(texts):
        ends = np.flatnonzero(words == SPACE)
        starts = np.concatenate(([0], ends + 1))[: len(ends)]
        n_words = np.diff(np.searchsorted(ends, bounds))
        rows = np.repeat(np.arange(len(n_words)), n_words)
        ids = frequent.find(Substrings(words).hashes(starts, ends))
        text, found, head, crcs = words.tobytes(), [], np.ones(len(ids), dtype=bool), None
        for k in range(1, min(RUN_WORDS, len(ends)) + 1):
            n = len(ends) - k + 1
            last = ids[k - 1 :]
            head = head[:n] & (last >= 0)
            now = np.zeros(n, dtype=np.uint32)
            if k == 1:
                now[head] = frequent.alone[last[head]]
            elif k == 2:
                now[head] = frequent.pair(ids[:n][head], last[head])
            else:
                now[head] = frequent.followed(crcs[:n][head], last[head])
            # Runs don't reach into the next text, and those among the words known before were counted with these.
            own = (rows[:n] == rows[k - 1 :]) & (np.arange(n) + k > known)
            rare = np.flatnonzero(~head & own)
            now[rare] = [zlib.crc32(text[a:b]) for a, b in zip(starts[rare].tolist(), ends[rare + k - 1].tolist(), strict=True)]
            found.append((first + rows[:n][own], now[own] % BUCKETS))
            crcs = now
        n_words[:1] -= known
        at, buckets = map(np.concatenate, zip(*found, strict=True)) if found else (np.zeros(0, dtype=np.int64),) * 2
        yield at, buckets, first, n_words


def bucket_counts(texts: DataFrame, frequent) -> np.ndarray:
    """How many runs of words of the column ``text`` fall into each bucket. ``frequent`` is a broadcast :class:`Frequent`."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for _, buckets, _, _ in _runs(batch.column(0), frequent.value):
                total += np.bincount(buckets, minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], ["bucket", "n"])

    total = np.zeros(BUCKETS, dtype=np.int64)
    counted = texts.select(F.col("text").cast("string")).mapInArrow(count, "bucket bigint, n bigint")
    for r in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[r["bucket"]] = r["n"]
    return total


def gains(source: np.ndarray, target: np.ndarray) -> list[int]:
    """Each bucket's gain in thousandths: the log of its share of the target over its share of the source, each with one run more."""
    n_source, n_target = int(source.sum()), int(target.sum())
    return [math.floor(1000 * math.log((t + 1) * (n_source + BUCKETS) / ((s + 1) * (n_target + BUCKETS))))
            for s, t in zip(source.tolist(), target.tolist(), strict=True)]


def draw(doc_id: int | None, seed: int) -> int:
    """A document's Gumbel noise in thousandths, from a digest of the seed and its id."""
    name = f"{seed}:{'' if doc_id is None else doc_id}"
    h = int(hashlib.sha256(name.encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42) -> DataFrame:
    """``(doc_id, n_features, weight, score, rank)`` for every row of ``docs``, which needs ``doc_id`` and ``text``, as ``target`` does ``text``.

    A word is a run of ASCII letters, lower-cased, digits and characters beyond ASCII. The features are all runs of one to three
    words. ``weight`` is the sum of their gains, and ``score`` adds noise that depends on ``seed`` and ``doc_id``, so that the highest
    scores are a draw without replacement in proportion to the weights' exponentials. ``percent`` of the documents of at least
    ``min_words`` words, rounded down, are drawn; ``rank`` counts them from 1, and is NULL for others. Equal scores ascend by ``doc_id``.
    A NULL or empty text has no features and weighs 0; a NULL ``doc_id`` has the noise of an empty id. Repeated rows are drawn each.
    An empty ``target`` is like one with each bucket equally full. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    frequent = docs.sparkSession.sparkContext.broadcast(Frequent(frequent_words(docs)))
    gain = np.array(gains(bucket_counts(docs, frequent), bucket_counts(target, frequent)), dtype=np.float64)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_runs, weight = (np.zeros(batch.num_rows, dtype=np.int64) for _ in range(3))
            for rows, buckets, first, n in _runs(batch.column(1), frequent.value):
                n_words[first : first + len(n)] += n
                if len(rows):
                    n_runs += np.bincount(rows, minlength=batch.num_rows)
                    weight += np.bincount(rows, gain[buckets], batch.num_rows).astype(np.int64)
            noise = [draw(i, seed) for i in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, (n_words, n_runs, weight, weight + np.array(noise, dtype=np.int64)))],
                                             ["doc_id", "n_words", "n_features", "weight", "score"])

    scored = saved(docs.mapInArrow(weigh, "doc_id bigint, n_words bigint, n_features bigint, weight bigint, score bigint"))
    able = (F.col("n_words") >= min_words).alias("able")
    n_drawn = scored.where(able).count() * percent // 100
    placed = with_place(scored.select("*", able), ["able"], [F.desc("score"), F.asc("doc_id")], "place")
    return placed.select("doc_id", "n_features", "weight", "score", F.when(F.col("able") & (F.col("place") < n_drawn), F.col("place") + 1).alias("rank"))
