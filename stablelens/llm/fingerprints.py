"""Document fingerprints by consistent weighted sampling.

Terms are runs of five words, weighted by how often they occur. For each of the
fingerprint's samples, every term draws gamma values that depend on the term alone
(Ioffe, "Improved Consistent Sampling, Weighted Minhash and L1 Sketching", 2010), and the term with the
smallest value is kept with its level. Two documents keep the same
sample with a chance equal to their generalised Jaccard similarity.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stablelens.llm.text_hash import mix, shingles, text_slices, words

SAMPLES = 128
WORDS_PER_TERM = 5
# A term's hash picks one of these rows of draws. Samples keep the hash itself, so terms with equal draws stay apart.
DRAW_ROWS = 1 << 14


class WeightedSampler:
    """Fingerprints of texts; equal parameters give comparable fingerprints in every process.

    A gamma(2, 1) value is the negative logarithm of a product of two uniform ones.
    """

    def __init__(self, samples: int = SAMPLES, seed: int = 1):
        draw = np.random.default_rng(seed)
        size = (DRAW_ROWS, samples)
        self.samples = samples
        gamma = lambda: -np.log((1 - draw.random(size, np.float32)) * (1 - draw.random(size, np.float32)))
        self.r, self.log_c = gamma(), np.log(np.maximum(gamma(), 1e-30))
        self.beta = draw.random(size, dtype=np.float32)
        # The value of a term that occurs once, whose level is always 0.
        self.once = self.log_c - self.r * (1 - self.beta)

    def signatures(self, texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """One row of 16-bit samples for each text. Texts without words have all zeros."""
        out = np.zeros((len(texts), self.samples), dtype=np.uint16)
        for first, data, offsets in text_slices(texts, 1 << 18):
            terms, bounds = shingles(*words(data, offsets), WORDS_PER_TERM)
            for i in range(len(offsets) - 1):
                if bounds[i] < bounds[i + 1]:
                    out[first + i] = self._sample(terms[bounds[i] : bounds[i + 1]])
        return out

    def _sample(self, terms: np.ndarray) -> np.ndarray:
        terms, weights = np.unique(terms, return_counts=True)
        best = np.full(self.samples, np.inf, dtype=np.float32)
        kept = np.zeros(self.samples, dtype=np.uint64)
        for at in range(0, len(terms), 2048):
            part, weight = terms[at : at + 2048], weights[at : at + 2048]
            row = (part % np.uint64(DRAW_ROWS)).astype(np.int64)
            value = self.once[row]
            level = None
            if weight[weight > 1].size:
                many = np.flatnonzero(weight > 1)
                r, beta = self.r[row[many]], self.beta[row[many]]
                level = np.zeros(value.shape, dtype=np.int32)
                level[many] = np.floor(np.log(weight[many, None]) / r + beta)
                value[many] = self.log_c[row[many]] - r * (level[many] - beta + 1)
            lowest = value.argmin(axis=0)
            own = value[lowest, np.arange(self.samples)]
            sample = part[lowest] + (np.uint64(0) if level is None else level[lowest, np.arange(self.samples)].astype(np.uint64))
            kept = np.where(own < best, sample, kept)
            best = np.minimum(own, best)
        return np.maximum(mix(kept) >> np.uint64(48), 1).astype(np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal samples, row by row."""
    return (a == b).mean(axis=1)


def fingerprint_documents(docs: DataFrame, samples: int = SAMPLES) -> DataFrame:
    """``(doc_id, fingerprint)``: the samples of each whole text, as hexadecimal text.

    NULL, empty and blank texts have a fingerprint of zeros. Repeated rows have one each.
    """
    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = WeightedSampler(samples)
        for batch in batches:
            found = [x.tobytes().hex() for x in sampler.signatures(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.string())], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(fingerprints, "doc_id bigint, fingerprint string")


def _in_runs(docs: DataFrame, run_rows: int, most_runs: int) -> DataFrame:
    """Rows of ``(doc_id, text, run, borrowed)``, sorted within runs of neighbouring ids.

    Each run ends with a borrowed copy of the next run's first document, the last run with that of the first.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    runs = min(most_runs, max(1, docs.count() // run_rows))
    bounds = sorted(set(docs.approxQuantile("doc_id", [i / runs for i in range(1, runs)], 0.1 / runs))) if runs > 1 else []
    run = F.lit(0) if not bounds else F.size(F.filter(F.array(*[F.lit(int(b)) for b in bounds]), lambda b: b < F.col("doc_id")))
    dealt = docs.withColumn("run", F.when(F.col("doc_id").isNull(), -1).otherwise(run))
    firsts = sorted((r["run"], r["first"]) for r in dealt.groupBy("run").agg(F.min("doc_id").alias("first")).collect())
    if not firsts:
        return dealt.withColumn("borrowed", F.lit(False))
    lender = docs.sparkSession.createDataFrame(
        [(first, firsts[i - 1][0]) for i, (_, first) in enumerate(firsts)], "doc_id bigint, run int")
    heads = docs.join(F.broadcast(lender), docs["doc_id"].eqNullSafe(lender["doc_id"])).groupBy(lender["run"]).agg(
        F.min(F.struct(docs["doc_id"], F.coalesce("text", F.lit("")).alias("text"))).alias("head"))
    both = dealt.withColumn("borrowed", F.lit(False)).union(heads.select("head.doc_id", "head.text", "run", F.lit(True)))
    return both.repartition("run").sortWithinPartitions("run", "borrowed", "doc_id", F.coalesce("text", F.lit("")))


def compare_with_edits(docs: DataFrame, samples: int = SAMPLES, run_rows: int = 1000, most_runs: int = 2000) -> DataFrame:
    """Fingerprint every text, an edited form of it, and measure how like they are.

    The edited text has its last quarter (rounded down) replaced by as many characters from the start of the next document
    by ``doc_id``, or all that it has; after the last comes the first. Returns ``(doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited, near_next)``. NULL texts count as
    empty, and NULL ids come first. Documents with one id follow each other by text.

    Ids are cut into runs at quantiles; at most ``most_runs`` bounds and first ids
    reach the driver. A run is streamed, so its length doesn't bound memory.
    """
    schema = ("doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler, held = WeightedSampler(samples), None
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = [*([held] if held else []), *zip(*[c.to_pylist() for c in batch.slice(at, 500).columns], strict=True)]
                held = rows[-1]
                texts = [r[1] or "" for r in rows]
                own = [i for i in range(len(rows) - 1) if not rows[i][3]]
                if not own:
                    continue
                edited = [texts[i][: len(texts[i]) - len(texts[i]) // 4] + texts[i + 1][: len(texts[i]) // 4] for i in own]
                found, changed = sampler.signatures(pa.array(texts, pa.string())), sampler.signatures(pa.array(edited, pa.string()))
                here, following = found[own], found[np.array(own) + 1]
                yield pa.RecordBatch.from_arrays([
                    pa.array([rows[i][0] for i in own], pa.int64()), pa.array([len(texts[i]) for i in own], pa.int64()),
                    pa.array([hashlib.sha256(x.encode()).hexdigest() for x in edited]),
                    pa.array([x.tobytes().hex() for x in here]), pa.array([x.tobytes().hex() for x in changed]),
                    pa.array(likeness(here, changed)), pa.array(likeness(here, following)),
                ], names=[x.split()[0] for x in schema.split(", ")])

    return _in_runs(docs, run_rows, most_runs).mapInArrow(compare, schema)
