"""Encoding by chunks gives the same ids as encoding whole texts, and decoding gives the texts back."""

import os
from collections import Counter
from pathlib import Path

import pytest
import regex
import tiktoken

from stablelens.llm.byte_tokens import PRE_TOKEN, cuts, decode, encode, token_bytes

TRICKY = "it's we'll ''s  'red \n\n x\t\t1234 ...'t é漢字🙂 don't   stop"


@pytest.fixture(scope="module")
def ranks() -> str:
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken").read_text()


@pytest.mark.parametrize("text", [TRICKY * 20, "a" * 500 + "'s" + "b" * 500, " " * 700 + "x", "'" * 400 + "re", "\n \n" * 300])
def test_every_cut_is_a_pre_tokens_end(text):
    ends = {0, *(m.end() for m in regex.finditer(PRE_TOKEN, text))}
    for chunk in range(20, 140, 7):
        found = cuts(text, chunk, overlap=8)
        assert found == sorted(set(found)) and set(found) <= ends


def test_a_text_of_words_is_cut_at_every_chunk():
    assert len(cuts(TRICKY * 100, 200)) == len(range(0, len(TRICKY) * 100, 200))


def test_ids_equal_those_of_whole_texts_and_decode_to_them(spark, make_docs, odd_rows, ranks):
    rows = [*odd_rows, (10, TRICKY * 200, "a"), (10, TRICKY * 200, "a"), (None, TRICKY * 90, None), (11, "<|endoftext|>", "a")]
    plain = tiktoken.Encoding("plain", pat_str=PRE_TOKEN, mergeable_ranks=token_bytes(ranks), special_tokens={})
    found = decode(encode(make_docs(rows), ranks, chunk=500), ranks).collect()
    ids = lambda b: tuple(int.from_bytes(b[i : i + 4], "little") for i in range(0, len(b), 4))
    assert Counter((r["doc_id"], ids(r["ids"]), bytes(r["decoded"]).decode()) for r in found) == Counter(
        (i, tuple(plain.encode_ordinary(t or "")), t or "") for i, t, _ in rows)


def test_an_empty_table_has_no_ids(make_docs, ranks):
    assert encode(make_docs([]), ranks).collect() == []
