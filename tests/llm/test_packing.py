"""Packing, against plain best-fit decreasing and the tokenizer's own ids."""

from __future__ import annotations

import bisect
import random
import zlib

import numpy as np
import pytest

from stablelens.llm.packing import pack, plan_best_fit


def plain_best_fit(counts: dict[int, int], capacity: int) -> int:
    rooms: list[int] = []
    for length in sorted(counts, reverse=True):
        for _ in range(counts[length]):
            i = bisect.bisect_left(rooms, length)
            bisect.insort(rooms, (rooms.pop(i) if i < len(rooms) else capacity) - length)
    return len(rooms)


@pytest.mark.parametrize("capacity", [1, 10, 64, 1000])
def test_plan_equals_best_fit_piece_by_piece(capacity):
    draw = random.Random(capacity)
    for n in (0, 3, 400):
        counts: dict[int, int] = {}
        for _ in range(n):
            length = draw.randint(1, capacity)
            counts[length] = counts.get(length, 0) + draw.randint(0, 6)
        sequences: dict[int, list] = {}
        for length, first, last, sequence, each, offset in plan_best_fit(counts, capacity):
            for i in range(last - first + 1):
                sequences.setdefault(sequence + i // each, []).append((offset + i % each * length, length))
        assert sum(map(len, sequences.values())) == sum(counts.values())
        assert len(sequences) == plain_best_fit(counts, capacity)
        for placed in sequences.values():
            end = 0
            for offset, length in sorted(placed):
                assert offset == end
                end += length
            assert end <= capacity


def test_round_trip_of_whole_texts(make_docs, odd_rows, tokenizer_json):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    rows = odd_rows + [(20 + i, t, "s") for i, t in enumerate(
        ["a  b", "a \n b", "\n\na b \n", " a", "a ", "it's 12 o'clock\u00a0now \u2003x", "a\x1c b", "<|endoftext|> x <|endoftext|>", "tab\t tab \tx",
         "".join(map(chr, range(1, 0x3000, 7))), "don't we'll I'M 3rd ½ ²x _a__b"])]
    out = pack(make_docs(rows), tokenizer_json, end_id=2, capacity=256, keep_ids=True).collect()
    texts, found = {i: t or "" for i, t, _ in rows}, {}
    for r in sorted(out, key=lambda r: (r["doc_id"], r["sequence_id"], r["offset"])):
        assert r["ids_crc32"] == zlib.crc32(r["ids"]) and r["length"] == len(r["ids"]) // 4 <= 256
        found.setdefault(r["doc_id"], {})[r["piece"]] = (r["start"], bytes(r["ids"]))
    for doc_id, pieces in found.items():
        ids = b"".join(pieces[i][1] for i in range(len(pieces)))
        assert np.frombuffer(ids, "<u4").tolist() == [*tokenizer.encode(texts[doc_id], add_special_tokens=False).ids, 2]
        assert all(len(pieces[i][1]) == 4 * 256 for i in range(1, len(pieces)))
    assert sum(r["piece"] == 0 for r in out) == len(rows)
    sequences: dict[int, list] = {}
    for r in out:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
    assert pack(make_docs(rows).limit(0), tokenizer_json, end_id=2).count() == 0
