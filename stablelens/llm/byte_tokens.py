"""Byte-level BPE: texts to token ids and back, long texts by many tasks.

A long text is parted into overlapping chunks. A chunk's pre-tokens, found from its own beginning, may start in the middle of a
word; after a few characters they end where those of the chunk before it end. The text is cut there, so every piece holds whole
pre-tokens and can be encoded by itself. A token stands for raw bytes, so ids are decoded by joining these.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How texts are parted before bytes are merged.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 1 << 15
# Pre-tokens found from any character on are right after the longest contraction; the overlap only has to be longer.
OVERLAP_CHARS = 64
ROWS = 500


@lru_cache(maxsize=2)
def token_bytes(ranks: str) -> dict[bytes, int]:
    """Tokens and their ids, from the content of a rank file: a base64 token and its id on each line."""
    return {base64.b64decode(token): int(i) for token, i in map(str.split, ranks.splitlines())}


@lru_cache(maxsize=2)
def _encoding(ranks: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("byte-level", pat_str=PRE_TOKEN, mergeable_ranks=token_bytes(ranks), special_tokens={})


def cuts(text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> list[int]:
    """Where pieces of ``text`` begin: 0, then for each further chunk the first place at which its pre-tokens and its neighbour's agree.

    A run of letters, digits, signs or white space that covers whole chunks isn't cut.
    """
    after, found = regex.compile(PRE_TOKEN).match, [0]
    for border in range(chunk, len(text), chunk):
        before, here = max(found[-1], border - overlap), border
        if here < found[-1]:
            continue
        while before != here:
            if before < here:
                before = after(text, before).end()
            else:
                here = after(text, here).end()
        if found[-1] < here < len(text):
            found.append(here)
    return found


def _each(batches: Iterator[pa.RecordBatch], column: str, change, kind: pa.DataType) -> Iterator[pa.RecordBatch]:
    """The batches with every value of ``column`` changed, some rows at a time."""
    for batch in batches:
        place = batch.schema.get_field_index(column)
        for at in range(0, batch.num_rows, ROWS):
            part = batch.slice(at, ROWS)
            yield part.set_column(place, pa.field(column, kind), pa.array([change(x.as_py()) for x in part.column(place)], kind))


def _encoded(rows: DataFrame, ranks: str) -> DataFrame:
    """``rows`` with their ``ids``, a text, turned into token ids."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks)
        return _each(batches, "ids", lambda text: encoding.encode_to_numpy(text, disallowed_special=()).astype("<u4").tobytes(), pa.binary())

    schema = ", ".join(f"{c} {'binary' if c == 'ids' else kind}" for c, kind in rows.dtypes)
    return rows.mapInArrow(encode, schema)


def encode(docs: DataFrame, ranks: str, chunk: int = CHUNK_CHARS) -> DataFrame:
    """``(doc_id, ids)`` for every row of ``docs``, which needs ``doc_id`` and ``text``.

    ``ids`` are little-endian unsigned 32-bit integers, the same as for the text in one piece. ``ranks`` is the content of a rank
    file. Names of special tokens are ordinary text. NULL counts as an empty text, which has no ids. Texts over ``chunk``
    characters are encoded piece by piece by different tasks; others stay where they are read. Repeated rows are encoded each,
    and other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("ids"))
    long = F.length("ids") > chunk

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, copy, text in zip(*[batch.column(i) for i in range(3)], strict=True):
                doc_id, copy, text = doc_id.as_py(), copy.as_py(), text.as_py()
                starts = cuts(text, chunk)
                pieces = [text[a:b] for a, b in zip(starts, [*starts[1:], None], strict=True)]
                for at in range(0, len(pieces), ROWS):
                    some = pieces[at : at + ROWS]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([doc_id] * len(some), pa.int64()), pa.array([copy] * len(some), pa.int64()),
                         pa.array(range(at, at + len(some)), pa.int64()), pa.array(some, pa.string())], ["doc_id", "copy", "piece", "ids"])

    pieces = docs.where(long).select("doc_id", F.xxhash64("ids").alias("copy"), "ids").mapInArrow(
        part, "doc_id bigint, copy bigint, piece bigint, ids string")
    # Repeated rows have the same pieces: these are joined once, and the first piece tells how often.
    joined = _encoded(pieces.repartition("doc_id", "copy", "piece"), ranks).groupBy("doc_id", "copy").agg(
        F.array_sort(F.collect_set(F.struct("piece", "ids"))).alias("pieces"), F.count_if(F.col("piece") == 0).alias("rows"))
    whole = F.unhex(F.array_join(F.transform("pieces", lambda x: F.hex(x["ids"])), ""))
    return _encoded(docs.where(~long), ranks).union(
        joined.select("doc_id", whole.alias("ids"), F.explode(F.sequence(F.lit(1), F.col("rows").cast("int")))).select("doc_id", "ids"))


def decode(rows: DataFrame, ranks: str) -> DataFrame:
    """``rows`` with a further column ``decoded``: the bytes that their ``ids`` stand for. NULL stays NULL."""
    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = token_bytes(ranks)
        tokens = [b""] * (max(known.values(), default=-1) + 1)
        for token, i in known.items():
            tokens[i] = token
        back = lambda ids: None if ids is None else b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return _each(batches, "decoded", back, pa.binary())

    rows = rows.withColumn("decoded", F.col("ids"))
    return rows.mapInArrow(decoded, rows.schema)
