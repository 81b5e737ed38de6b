"""Remove passages that stand elsewhere too, by a depth-limited radix sort of suffixes.

Suffixes are told apart by ever longer strings, most significant digits first, and only up to the length that
counts: suffixes that are still equal there start a repeated passage. Sorting every suffix of a corpus
would move it many times over, so each pass handles runs of neighbouring suffixes together:

* The first digit is a string of 64 bytes that every passage length contains at a place set by its content
  (Schleimer et al., "Winnowing", 2003). Runs around a string that occurs once are done.
* Each later pass parts the runs that are left into shorter ones. What all suffixes of a run
  have in common must occur twice, or the run is done; if all that they span occurs twice, every one of them is
  repeated, and one run goes on for the others to meet. The last pass compares single suffixes at full length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stablelens.llm.storage import saved
from stablelens.llm.text_hash import Substrings, text_slices

ANCHOR = 64
# Suffixes in a run, from pass to pass. Each number divides the one before.
RUN_SIZES = (16, 4, 1)


def chosen_anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The anchor of every passage of ``length`` bytes: ``(place, first start, last start, hash)`` for each run of starts that share one.

    An anchor is the string with the smallest hash in the passage, the first one among equals.
    """
    n, wide = len(data) - ANCHOR + 1, length - ANCHOR + 1
    none = np.zeros(0, dtype=np.int64)
    if len(data) < length:
        return none, none, none, none.view(np.uint64)
    at = np.arange(n)
    hashes = Substrings(data).hashes(at, at + ANCHOR)
    bits = np.uint64(n.bit_length())
    values = np.full(-(-n // wide) * wide, 2**64 - 1, dtype=np.uint64)
    values[:n] = ((hashes >> bits) << bits) | at.astype(np.uint64)
    blocks = values.reshape(-1, wide)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    last = offsets[1:] - length
    starts = np.concatenate([none, *[np.arange(a, b + 1) for a, b in zip(offsets[:-1], last, strict=True) if b >= a]])
    if not len(starts):
        return none, none, none, none.view(np.uint64)
    anchors = (np.minimum(behind[starts], ahead[starts + wide - 1]) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    new = np.flatnonzero(np.concatenate(([True], (anchors[1:] != anchors[:-1]) | (np.diff(starts) != 1))))
    ends = np.concatenate((new[1:], [len(starts)])) - 1
    return anchors[new], starts[new], starts[ends], hashes[anchors[new]]


def _anchors(texts: DataFrame, length: int) -> DataFrame:
    """``(doc, place, first, last, key)``: see :func:`chosen_anchors`; places count from the text's start."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs = batch.column(0).to_numpy()
            for row, data, offsets in text_slices(batch.column(1)):
                place, first, last, key = chosen_anchors(data, offsets, length)
                own = np.searchsorted(offsets, first, "right") - 1
                start = offsets[own]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(docs[row + own]), *[pa.array((x - start).astype(np.int32)) for x in (place, first, last)], pa.array(key.view(np.int64))],
                    ["doc", "place", "first", "last", "key"])

    return texts.mapInArrow(find, "doc bigint, place int, first int, last int, key bigint")


def _parted(texts: DataFrame, runs: DataFrame, size: int, length: int) -> DataFrame:
    """Part the runs ``(doc, starts)`` and hash what each part has in common and what it spans: ``(doc, start, common, span)``."""
    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs = batch.column(0).to_numpy()
            for row, data, offsets in text_slices(batch.column(1)):
                hashes, out = Substrings(data), []
                for i in range(len(offsets) - 1):
                    a, b = offsets[i], offsets[i + 1]
                    start = np.unique(batch.column(2)[row + i].values.to_numpy()).astype(np.int64)
                    # Some suffix of the part must have the full length.
                    start = start[(start + size > 0) & (start + length <= b - a)]
                    common = hashes.hashes(a + start + size - 1, a + np.minimum(start + length, b - a))
                    whole = (start >= 0) & (start + size - 1 + length <= b - a)
                    span = hashes.hashes(a + np.maximum(start, 0), a + np.minimum(start + size - 1 + length, b - a))
                    out.append((np.full(len(start), docs[row + i]), start, common.view(np.int64), span.view(np.int64), ~whole))
                doc, start, common, span, cut = map(np.concatenate, zip(*out, strict=True))
                yield pa.RecordBatch.from_arrays([pa.array(doc), pa.array(start.astype(np.int32)), pa.array(common), pa.array(span, mask=cut)],
                                                 ["doc", "start", "common", "span"])

    return texts.join(runs, "doc").select("doc", "text", "starts").mapInArrow(part, "doc bigint, start int, common bigint, span bigint")


def _repeated(rows: DataFrame, key: str, name: str) -> DataFrame:
    return rows.groupBy(key).agg(F.count("*").alias(name)).where(F.col(name) > 1)


def repeated_starts(texts: DataFrame, length: int) -> DataFrame:
    """``(doc, start, size)``: runs of starts in ``texts`` ``(doc, text)`` whose ``length`` bytes stand elsewhere too."""
    anchors = saved(_anchors(texts, length))
    live = anchors.join(_repeated(anchors, "key", "_n"), "key")
    # Runs are laid out from the anchor, so that equal passages are parted at equal places.
    size = RUN_SIZES[0]
    steps = F.sequence(F.expr(f"(place - last) div {size}"), F.expr(f"(place - first) div {size}"))
    live = live.select("doc", F.explode(F.transform(steps, lambda k: F.col("place") - (k + 1) * size + 1)).alias("start"))
    found = None
    for i, size in enumerate(RUN_SIZES):
        runs = live.groupBy("doc").agg(F.collect_set(F.col("start").cast("int")).alias("starts"))
        parts = saved(_parted(texts, runs, size, length))
        spans = parts.where("span is not null").groupBy("span").agg(
            F.count("*").alias("n"), F.min(F.struct("doc", "start")).alias("one")).where("n > 1")
        told = parts.join(spans, "span", "left")
        if size > 1:
            # One of several equal runs goes on, since single suffixes of other runs may be equal to its own.
            alone = F.col("n").isNull() | (F.struct("doc", "start") == F.col("one"))
            told = saved(told.select("doc", "start", "common", "n", alone.alias("alone")))
            left, finer = told.where("alone"), RUN_SIZES[i + 1]
            live = left.join(_repeated(left, "common", "_some"), "common").select(
                "doc", F.explode(F.sequence("start", F.col("start") + size - finer, F.lit(finer))).alias("start"))
        whole = told.where("n is not null").select("doc", "start", F.lit(size).alias("size"))
        found = whole if found is None else found.union(whole)
    return found


def remove_repeated_passages(docs: DataFrame, length: int = 200) -> DataFrame:
    """``(doc_id, n_bytes, spans, rest)`` for every row of ``docs``, which needs ``doc_id`` and ``text``.

    A byte goes if a string of ``length`` UTF-8 bytes that covers it also starts at any other place, in the same or
    another text. All copies go; occurrences may overlap. ``spans`` are the removed stretches as
    ``(start, end)``; ``rest`` is what remains, as bytes. NULL counts as empty, and shorter texts stay whole. Repeated rows repeat each other.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.xxhash64("doc_id", text).alias("doc"), text.alias("text"), "doc_id")
    covered = repeated_starts(rows.select("doc", "text"), length).groupBy("doc").agg(
        F.collect_set(F.struct("start", (F.col("start") + F.col("size") + length - 1).alias("end"))).alias("covered"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, spans, rests = [], [], []
            for text, stretches in zip(batch.column(1), batch.column(2), strict=True):
                data, merged = text.as_py().encode(), []
                for a, b in sorted((s["start"], s["end"]) for s in stretches.as_py() or []):
                    if merged and a <= merged[-1][1]:
                        merged[-1][1] = max(b, merged[-1][1])
                    else:
                        merged.append([a, b])
                edges = [0, *[x for s in merged for x in s], len(data)]
                sizes.append(len(data))
                spans.append([{"start": a, "end": b} for a, b in merged])
                rests.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(spans, kind), pa.array(rests, pa.binary())], ["doc_id", "n_bytes", "spans", "rest"])

    return rows.join(covered, "doc", "left").select(F.col("doc_id").cast("bigint"), "text", "covered").mapInArrow(
        cut, "doc_id bigint, n_bytes bigint, spans array<struct<start:int,end:int>>, rest binary")
