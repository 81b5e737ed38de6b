"""The Merkle manifest against a tree built in plain Python."""

import hashlib
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from stablelens.llm.manifest import BLOCK, WIDTH, addresses, folded, row_digest, siblings_digest, with_proofs

H = lambda *parts: hashlib.sha256("".join(parts).encode()).hexdigest()


def levels(nodes: list[str]) -> list[list[str]]:
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([H(*found[-1][i : i + WIDTH]) for i in range(0, len(found[-1]), WIDTH)])
    return found


def siblings(tree: list[list[str]], at: int) -> list[str]:
    found = []
    for level in tree[:-1]:
        first = at // WIDTH * WIDTH
        found += level[first:at] + level[at + 1 : first + WIDTH]
        at //= WIDTH
    return found


def check(df, rows: list[tuple]) -> None:
    """``rows`` are ``(group, key, digest)``; equal rows may come in any order."""
    groups = defaultdict(list)
    for group, key, digest in rows:
        groups[group].append((key, digest))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [levels([d for _, d in sorted(groups[g])]) for g in names]
    top = levels([t[-1][0] for t in trees])
    want = sorted((d, tree[-1][0], top[-1][0], H(*siblings(tree, i), *siblings(top, k)))
                  for k, tree in enumerate(trees) for i, d in enumerate(tree[0]))
    found = with_proofs(df, F.col("digest"), F.col("group"), F.col("key")).select(
        "digest", "subroot", "root", siblings_digest(F.col("path")).alias("proof"), folded(F.col("path"), F.col("digest")).alias("folded"))
    found = found.collect()
    assert sorted(map(tuple, (r[:4] for r in found))) == want
    assert all(r["folded"] == r["root"] for r in found)


def test_small_groups_ties_and_clashing_names(spark):
    rows = [(g, k, H(str(g), str(k))) for g, n in ((None, 1), ("", 8), ("é", 9), ("z", 70), ("Z", 2)) for k in range(n)]
    rows += [("z", 3, H("again")), ("z", 5, H("z", "5"))]
    extra = spark.createDataFrame([(*r, 1, 2, 3, 4) for r in rows], "group string, key int, digest string, place int, tree int, size int, path int")
    check(extra, rows)


def test_groups_of_several_blocks(spark):
    rows = [(g, k, H(g, str(k))) for g, n in (("a", 2 * BLOCK + 9), ("b", BLOCK), ("c", BLOCK + 1)) for k in range(n)]
    check(spark.createDataFrame(rows, "group string, key int, digest string").repartition(5), rows)


def test_an_empty_table_has_no_proofs(spark):
    empty = spark.createDataFrame([], "group string, key int, digest string")
    assert with_proofs(empty, F.col("digest"), F.col("group"), F.col("key")).collect() == []


def test_a_changed_row_is_noticed(spark):
    rows = spark.createDataFrame([(i, "en", f"Text {i}") for i in range(20)], "id int, lang string, text string")
    found = with_proofs(rows, row_digest(F.col("id"), F.col("text")), F.col("lang"), F.col("id"))
    changed = folded(F.col("path"), row_digest(F.col("doc.id"), F.upper("doc.text")))
    assert found.where(changed == F.col("root")).count() == 0


def test_row_digests_tell_null_from_empty_and_count_bytes(spark):
    row = spark.createDataFrame([(7, None, "", "é")], "a int, b string, c string, d string")
    assert row.select(row_digest(*map(F.col, "abcd"))).first()[0] == H("1:7", "-", "0:", "2:é")


def test_nodes_are_stored_by_halves_of_the_height():
    tree = addresses(4)
    assert sorted(np.concatenate(tree).tolist()) == list(range(1 + 8 + 64 + 512))
    assert [x[:2].tolist() for x in tree] == [[0], [1, 2], [9, 18], [10, 11]]
