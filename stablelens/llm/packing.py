"""Pack tokenized documents into training sequences, best fit decreasing.

Only lengths matter to the packing, and there are at most as many lengths as a
sequence has tokens. So the plan is made from the number of pieces of each length:
in decreasing order, pieces go to the open sequence with the least room that holds
them, which a segment tree over remaining capacities finds. Sequences that are
filled alike are handled together. Spark then numbers the pieces of each length and
gives each its place by number. The plan's size depends on the sequence length
alone, not on the corpus.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stablelens.llm.ranks import with_rank
from stablelens.llm.storage import saved

# How byte-level tokenizers part a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class RoomTree:
    """A segment tree over capacities: how many groups of sequences have each remaining capacity."""

    def __init__(self, capacity: int):
        self.width = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.width)

    def add(self, room: int, n: int) -> None:
        node = room + self.width
        while node:
            self.counts[node] += n
            node //= 2

    def tightest(self, length: int) -> int | None:
        """The smallest remaining capacity of at least ``length`` that some sequence has."""
        node = length + self.width
        if self.counts[node]:
            return length
        while node > 1:
            if node % 2 == 0 and self.counts[node + 1]:
                node += 1
                while node < self.width:
                    node = 2 * node if self.counts[2 * node] else 2 * node + 1
                return node - self.width
            node //= 2
        return None


def plan_best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Runs ``(length, first, last, sequence, each, offset)`` that place all pieces.

    Pieces ``first`` to ``last`` of a length go, ``each`` to a sequence, into the
    sequences from ``sequence`` on, side by side from ``offset``.
    """
    tree, groups, runs, opened = RoomTree(capacity), {}, [], 0

    def put(room: int, first: int, n: int) -> None:
        if n:
            groups.setdefault(room, []).append((first, n))
            tree.add(room, 1)

    for length in sorted((x for x in counts if counts[x]), reverse=True):
        done, left = 0, counts[length]
        while left:
            room = tree.tightest(length)
            if room is None:
                fresh = -(-left // (capacity // length))
                put(capacity, opened, fresh)
                opened, room = opened + fresh, capacity
            first, n = groups[room].pop()
            tree.add(room, -1)
            most = room // length
            full = min(n, left // most)
            for take, each in ((full, most), (min(1, n - full) if full < n else 0, left - full * most)):
                if take and each:
                    runs.append((length, done, done + take * each - 1, first, each, capacity - room))
                    put(room - each * length, first, take)
                    done, left, first, n = done + take * each, left - take * each, first + take, n - take
            put(room, first, n)
    return runs


class ByteTokenizer:
    """Token ids of texts, as little-endian 32-bit bytes, for a byte-level BPE tokenizer's JSON file.

    The file's vocabulary is handed to ``tiktoken``, which gives the same ids as ``tokenizers`` in a third of the time.
    A special token's name in a text becomes that token, as it does there.
    """

    def __init__(self, tokenizer_json: str):
        import tiktoken

        # The file writes each byte as one character: printable ones as themselves, the others from U+0100 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        other = [b for b in range(256) if b not in plain]
        byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}
        content = json.loads(tokenizer_json)
        special = {t["content"]: t["id"] for t in content["added_tokens"]}
        ranks = {bytes(map(byte.__getitem__, token)): i for token, i in content["model"]["vocab"].items() if token not in special}
        self._encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> bytes:
        return np.array(self._encoding.encode(text, allowed_special="all"), dtype="<u4").tobytes()


def token_pieces(docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int = 1024, keep_ids: bool = False) -> DataFrame:
    """Tokenize whole texts, each followed by ``end_id``, and cut those over ``capacity``.

    ``tokenizer_json`` is the content of a byte-level tokenizer's JSON file. Returns
    ``(doc_id, piece, start, length, ids_crc32)`` and, with ``keep_ids``, ``ids``. All pieces of a cut
    document are full but the first. A NULL or empty text is one piece, its end token. Repeated rows are packed each.
    """
    last = end_id.to_bytes(4, "little")
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids binary" * keep_ids

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ByteTokenizer(tokenizer_json)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part, rows = batch.slice(at, 1000), []
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1), strict=True):
                    ids = tokenizer.encode(text.as_py() or "") + last
                    n = len(ids) // 4
                    starts = [0, *range(n % capacity or capacity, n, capacity)]
                    for i, (a, b) in enumerate(zip(starts, [*starts[1:], n], strict=True)):
                        own = ids[4 * a : 4 * b]
                        rows.append((doc_id, i, a, b - a, zlib.crc32(own), *[own] * keep_ids))
                if rows:
                    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                    names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=False)], names[: len(rows[0])])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(pieces, schema)


def pack(docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int = 1024, keep_ids: bool = False) -> DataFrame:
    """Pieces as :func:`token_pieces` gives them, each with its ``sequence_id`` and ``offset``.

    Sequences hold at most ``capacity`` tokens, without gaps from 0. An empty table gives an empty table.
    """
    pieces = saved(token_pieces(docs, tokenizer_json, end_id, capacity, keep_ids))
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    runs = docs.sparkSession.createDataFrame(
        plan_best_fit(counts, capacity),
        "length bigint, _first bigint, _last bigint, _sequence bigint, _each bigint, _offset bigint")
    ranked = with_rank(pieces, ["length"], ["doc_id", "piece", "ids_crc32"], "_rank")
    within = F.col("_rank") - F.col("_first")
    return (
        ranked.join(F.broadcast(runs), (ranked["length"] == runs["length"]) & F.col("_rank").between(F.col("_first"), F.col("_last")))
        .select(*[ranked[c] for c in pieces.columns],
                (F.col("_sequence") + F.expr("(_rank - _first) div _each")).alias("sequence_id"),
                (F.col("_offset") + within % F.col("_each") * ranked["length"]).alias("offset"))
    )
