"""Near-duplicate documents by Order MinHash and banded alignment.

A document is its runs of five words, each labelled with its occurrence number, so
that repeats count. For every sketch, the few labelled runs with the smallest hashes are kept in
their text order (Marçais et al., "Locality-sensitive hashing for the edit distance", 2019): texts
agree in a sketch when they share these runs in the same order. Short texts have few runs, so like ones may agree in no
sketch; they also meet in their rarest runs, which no two texts alike enough can miss. Texts that agree in a
sketch or meet in a run are candidates; an alignment within a band decides.

Groups of copies may be of any size. Equal texts are merged first. In each bucket of candidates,
members are compared with a few pivots, never all with all, which joins nearly all that
belong together; then every pair of members that is still in different groups is compared.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stablelens.llm.components import contracted
from stablelens.llm.storage import saved
from stablelens.llm.text_hash import mix, shingles, text_slices, words

WORDS_PER_RUN = 5
SIMILARITY = 0.8
# Long texts at the threshold agree in a sketch with a chance of 0.8**6, and in none of the 32 with one of 1 in 15,000.
SKETCHES, RUNS_PER_SKETCH = 32, 6
# Texts of at most so many runs also meet in single runs. A little above, 1 pair in 10,000 at the threshold agrees in no sketch.
SHORT_RUNS = 64
# A candidate's digest has one bit for each of so many smallest hashes. At the threshold, 102 of them differ on average, with a
# standard deviation of 9.6; the chance that more than 144 do is about 1 in 100,000.
DIGEST_BITS, DIGEST_DIFFERENCES = 1024, 144
# Members of a bucket meet so many pivots in each round.
PIVOTS = (1, 16)


def labelled_runs(runs: np.ndarray) -> np.ndarray:
    """Hashes of ``runs`` with their occurrence number, so that no two are equal."""
    order = np.argsort(runs, kind="stable")
    ordered = runs[order]
    starts = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
    if len(starts) == len(runs):
        return runs
    number = np.arange(len(runs)) - np.repeat(starts, np.diff(np.concatenate((starts, [len(runs)]))))
    out = np.empty_like(runs)
    out[order] = np.where(number > 0, mix(ordered + number.astype(np.uint64)), ordered)
    return out


def digest(runs: np.ndarray) -> np.ndarray:
    """One bit of the smallest hash of ``runs`` for each of many hash functions."""
    draw = np.random.default_rng(7)
    factor, offset = (draw.integers(0, 2**32, DIGEST_BITS, dtype=np.uint32) | np.uint32(1) for _ in range(2))
    lowest = np.full(DIGEST_BITS, 2**32 - 1, dtype=np.uint32)
    for at in range(0, len(runs), 256):
        lowest = np.minimum(lowest, (runs[at : at + 256, None] * factor + offset).min(axis=0))
    return np.packbits((mix(lowest.astype(np.uint64)) & np.uint64(1)).astype(bool)).view(np.int64)


def order_sketches(runs: np.ndarray) -> np.ndarray:
    """One hash for each sketch, of its smallest labelled runs in text order; of all runs where there are fewer."""
    seeds = mix(np.arange(1, SKETCHES + 1, dtype=np.uint64))[:, None]
    n = min(RUNS_PER_SKETCH, len(runs))
    lowest = np.empty((SKETCHES, n), dtype=np.int64)
    for i in range(0, SKETCHES, 4):
        values = (runs ^ seeds[i : i + 4]) * np.uint64(0xD6E8FEB86659FD93)
        values ^= values >> np.uint64(32)
        lowest[i : i + 4] = np.argpartition(values, n - 1, axis=1)[:, :n]
    lowest.sort(axis=1)
    total = seeds[:, 0].copy()
    for j in range(n):
        total = mix(total + runs[lowest[:, j]])
    return total


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Runs that align in order, over all distinct runs of both texts; 0 if below ``least``.

    Texts as like as ``least`` differ in few runs, so partners lie within a band around the
    diagonal. Labelled runs are unique in a text, which makes the longest alignment a longest
    increasing sequence of partners' places.
    """
    band = int((1 - least) / (1 + least) * (len(a) + len(b)) + 1e-9)
    if abs(len(a) - len(b)) > band:
        return 0.0
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(i - j) <= band
    j = j[near][np.argsort(i[near])]
    n = len(j)
    if n > 1 and (np.diff(j) < 0).any():
        tails: list[int] = []
        for place in j.tolist():
            at = bisect_left(tails, place)
            tails[at : at + 1] = [place]
        n = len(tails)
    found = n / (len(a) + len(b) - n)
    return found if found >= least else 0.0


def _text_key() -> list:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return [F.xxhash64(text).alias("h1"), F.xxhash64(text, F.lit(1)).alias("h2")]


def _sketched(docs: DataFrame, least: float) -> DataFrame:
    """``(doc_id, h1, h2, sketches, short)``: ``short`` holds the labelled runs of texts that are short or may be alike to a short one.

    A text without words has neither sketches nor runs.
    """
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, short = [], []
            for _, data, offsets in text_slices(batch.column(3)):
                runs, first = shingles(*words(data, offsets), WORDS_PER_RUN)
                for a, b in zip(first[:-1], first[1:], strict=True):
                    own = labelled_runs(runs[a:b]) if b > a else runs[a:b]
                    out.append(order_sketches(own).view(np.int64) if len(own) else [])
                    short.append(own.view(np.int64) if len(own) * least <= SHORT_RUNS else [])
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *(pa.array(x, pa.list_(pa.int64())) for x in (out, short))],
                                             ["doc_id", "h1", "h2", "sketches", "short"])

    return docs.select(F.col("doc_id").cast("bigint"), *_text_key(), F.col("text").cast("string")).mapInArrow(
        sketch, "doc_id bigint, h1 bigint, h2 bigint, sketches array<bigint>, short array<bigint>")


def _rare_runs(texts: DataFrame, least: float) -> DataFrame:
    """``(id, key)``: the rarest runs of each short text, as many as it takes to share one with every text ``least`` alike.

    Of ``n`` runs, such a text has at least ``least * n`` too. So if both are put in one order, their first
    ``n - least * n + 1`` runs have one in common. Rare runs come first, which keeps common ones from drawing unlike texts together.
    """
    runs = texts.select("id", F.size("short").alias("n"), F.explode("short").alias("key"))
    shared = runs.groupBy("key").agg(F.count("*").alias("texts")).where("texts > 1")
    ordered = runs.join(shared, "key").groupBy("id", "n").agg(F.sort_array(F.collect_list(F.struct("texts", "key"))).alias("found"))
    # Runs that no other text has come before all others.
    left = F.size("found") - F.ceil(F.col("n") * least - 1e-9).cast("int") + 1
    return ordered.select("id", F.explode(F.slice("found", F.lit(1), F.greatest(left, F.lit(0)))).alias("run")).select("id", "run.key")


def _runs_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``(id, runs, digest, n_runs)``: the labelled runs of the named documents, as 32-bit values."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for _, data, offsets in text_slices(batch.column(1)):
                runs, first = shingles(*words(data, offsets), WORDS_PER_RUN)
                out += [np.unique(labelled_runs(runs[a:b]) >> np.uint64(32), return_index=True) for a, b in zip(first[:-1], first[1:], strict=True)]
            ordered = [values[np.argsort(at)].astype(np.uint32) for values, at in out]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([r.tobytes() for r in ordered], pa.binary()), pa.array([digest(r) for r in ordered], pa.list_(pa.int64())),
                 pa.array(map(len, ordered), pa.int32())], ["id", "runs", "digest", "n_runs"])

    named = docs.join(ids, F.col("doc_id") == F.col("id")).where(F.xxhash64(F.coalesce("text", F.lit(""))) == F.col("h1"))
    return named.select("id", F.col("text").cast("string")).mapInArrow(cut, "id bigint, runs binary, digest array<bigint>, n_runs int").dropDuplicates(["id"])


def _links(pairs: DataFrame, runs: DataFrame, least: float) -> DataFrame:
    """The pairs ``(u, v)`` whose texts align."""
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = [aligned_similarity(np.frombuffer(a.as_py(), np.uint32), np.frombuffer(b.as_py(), np.uint32), least) > 0
                    for a, b in zip(batch.column(2), batch.column(3), strict=True)]
            yield batch.select(["u", "v"]).filter(pa.array(good, pa.bool_()))

    left, right = runs.select(F.col("id").alias("u"), F.col("runs").alias("_a")), runs.select(F.col("id").alias("v"), F.col("runs").alias("_b"))
    return pairs.join(left, "u").join(right, "v").select("u", "v", "_a", "_b").mapInArrow(verify, "u bigint, v bigint")


def _may_be_alike(a: str, b: str, least: float) -> Column:
    """Whether two texts' numbers of runs and digests allow a similarity of ``least``."""
    differ = sum(F.bit_count(F.col(f"{a}.digest")[i].bitwiseXOR(F.col(f"{b}.digest")[i])) for i in range(DIGEST_BITS // 64))
    sizes = F.col(f"{a}.n_runs"), F.col(f"{b}.n_runs")
    return (F.least(*sizes) >= F.greatest(*sizes) * least) & (differ <= DIGEST_DIFFERENCES)


def near_copy_classes(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """``(doc_id, class_id)`` for every row of ``docs``, which needs ``doc_id`` and ``text``.

    Documents are in one class if they are linked, directly or through others, by texts that are equal or at least
    ``least`` alike; ``class_id`` is the class's smallest ``doc_id``. NULL and empty texts are equal. A text
    of fewer than five words is one run, so it is like equal words only. Repeated rows stay. A row without a ``doc_id``
    is in the class of its text; a text that only such rows carry is compared with no other, and its ``class_id`` is NULL.
    Other columns, whatever their names, are ignored.
    """
    docs = docs.select("doc_id", "text")
    sketched = saved(_sketched(docs, least))
    texts = saved(sketched.groupBy("h1", "h2").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "sketches", "short")).alias("first"))
                  .select("h1", "h2", F.col("first.doc_id").alias("id"), "first.sketches", "first.short"))
    named = texts.where("id is not null")
    members = named.select("id", F.explode("sketches").alias("key")).union(_rare_runs(named, least))
    shared = members.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    members = saved(members.join(shared, "key"))
    runs = saved(_runs_of(docs, members.select("id").distinct().join(texts.select("id", "h1"), "id")))
    # The text that agrees most with others, often the one that they were copied from, is the best pivot.
    central = members.groupBy("id").agg((-F.sum("n")).alias("rank"))
    members = saved(members.join(central.join(runs.drop("runs"), "id"), "id").select(
        F.col("key").alias("bucket"), F.struct("rank", "id", "digest", "n_runs").alias("m"), F.col("id").alias("component")))

    links = None
    for n in PIVOTS:
        slot = F.pmod(F.xxhash64("m.id", F.lit(n)), F.lit(n))
        pivots = members.groupBy("bucket", slot.alias("slot")).agg(F.min(F.struct("m", "component")).alias("p"))
        pivots = pivots.select("bucket", F.col("p.m").alias("pivot"), F.col("p.component").alias("pivot_component"))
        met = members.join(pivots, (members["bucket"] == pivots["bucket"]) & (F.col("component") != F.col("pivot_component"))
                           & _may_be_alike("m", "pivot", least))
        pairs = met.select(F.least("m.id", "pivot.id").alias("u"), F.greatest("m.id", "pivot.id").alias("v")).distinct()
        found = saved(_links(pairs, runs, least))
        links = contracted(found if links is None else links.union(found))
        members = saved(_labelled(members.drop("component").withColumn("id", F.col("m.id")), links).drop("id"))
    apart = members.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("bucket")
    own = members.groupBy("m.id").agg(F.sort_array(F.collect_set("bucket")).alias("own"))  # at most one for each sketch and rare run
    apart = members.join(apart, "bucket").withColumn("id", F.col("m.id")).join(own, "id").select("bucket", "m", "component", "own")
    a, b = apart.toDF("bucket", "a", "ca", "own_a"), apart.toDF("bucket", "b", "cb", "own_b")
    first = F.element_at(F.array_intersect("own_a", "own_b"), 1)  # a pair that shares several buckets is met in one
    rest = a.join(b, (a["bucket"] == b["bucket"]) & (F.col("ca") < F.col("cb")) & _may_be_alike("a", "b", least) & (first == a["bucket"]))
    links = contracted(links.union(saved(_links(rest.select(F.col("a.id").alias("u"), F.col("b.id").alias("v")).distinct(), runs, least))))
    classes = _labelled(texts.select("h1", "h2", "id"), links).select("h1", "h2", F.col("component").alias("class_id"))
    return sketched.select("doc_id", "h1", "h2").join(classes, ["h1", "h2"]).select("doc_id", "class_id")


def _labelled(rows: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``component``: the smallest id that ``id`` is linked to, or itself."""
    return rows.join(links.toDF("id", "component"), "id", "left").withColumn("component", F.coalesce("component", "id"))


def without_near_copies(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """One document of each class, that with the smallest ``doc_id``, with all its columns.

    Of each text that only rows without a ``doc_id`` carry, one row stays.
    """
    kept = near_copy_classes(docs, least).where(F.col("doc_id") == F.col("class_id")).select("doc_id").distinct()
    named = docs.join(kept, "doc_id").select(docs.columns).dropDuplicates(["doc_id"])
    keys = ["key_0", "key_1"]
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), *[k.alias(name) for name, k in zip(keys, _text_key(), strict=True)])
    unnamed = keyed.where("row.doc_id is null").dropDuplicates(keys).join(keyed.where("row.doc_id is not null").select(keys), keys, "left_anti")
    return named.union(unnamed.select("row.*"))
