"""Score text quality with a convolutional network over bytes.

A document is cut into overlapping chunks that cover all of it. Learned filters
read eight bytes at a time; each chunk keeps every filter's largest answer, the
document the chunks' mean, and one logistic unit turns that into a
probability. The network is small enough to train in numpy from a bounded sample
of labelled documents and to travel with every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stablelens.llm.text_hash import text_slices

CHUNK, STEP, WIDTH, STRIDE = 256, 192, 8, 4
# At most so many labelled documents of each class are learned from, none of them longer than so many characters.
TRAIN_DOCS, TRAIN_CHARS = 3000, 1 << 16


def chunk_bytes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All chunks of the texts, one in each row, and where each text's chunks begin. Zeros fill the last one."""
    size = np.diff(offsets)
    n = np.maximum(-(-(size - CHUNK) // STEP), 0) + 1
    first = np.concatenate(([0], np.cumsum(n)))
    within = (np.arange(first[-1]) - np.repeat(first[:-1], n)) * STEP
    at = (within + np.repeat(offsets[:-1], n))[:, None] + np.arange(CHUNK)
    there = at < np.repeat(offsets[1:], n)[:, None]
    padded = np.concatenate((data, np.zeros(1, dtype=np.uint8)))
    return np.where(there, padded[np.where(there, at, len(data))], np.uint8(0)), first


class ByteNetwork:
    """Filters as a table of ``(place, byte, filter)`` weights, and a logistic unit over their pooled answers."""

    def __init__(self, filters: int = 16, seed: int = 0):
        draw = np.random.default_rng(seed)
        self.w = draw.normal(0, 0.1, (WIDTH, 256, filters)).astype(np.float32)
        self.b = np.zeros(filters, dtype=np.float32)
        self.v = draw.normal(0, 0.3, filters).astype(np.float32)
        self.c = np.zeros(1, dtype=np.float32)

    def pool(self, chunks: np.ndarray, where: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """Each filter's largest answer in each chunk, at least 0, and its place if asked for."""
        answers = 0
        places = (CHUNK - WIDTH) // STRIDE + 1
        for k in range(WIDTH):
            answers = answers + self.w[k][chunks[:, k : k + STRIDE * places : STRIDE]]
        best = answers.argmax(axis=1) if where else None
        return np.maximum(answers.max(axis=1) + self.b, 0), best

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        chunks, first = chunk_bytes(data, offsets)
        pooled = np.concatenate([self.pool(chunks[i : i + 512])[0] for i in range(0, len(chunks), 512)])
        mean = np.add.reduceat(pooled.astype(np.float64), first[:-1]) / np.diff(first)[:, None]
        return 1 / (1 + np.exp(-(mean @ self.v + self.c)))

    def fit(self, chunks: np.ndarray, first: np.ndarray, labels: np.ndarray, weights: np.ndarray, epochs: int = 25, batch: int = 64,
            rate: float = 0.01, seed: int = 0) -> ByteNetwork:
        """Minimise the weighted logistic loss with Adam. Document ``i`` owns ``chunks[first[i]:first[i + 1]]``."""
        draw, step = np.random.default_rng(seed), 0
        parameters = [self.w, self.b, self.v, self.c]
        means, squares = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters]
        for epoch in range(epochs):
            order = draw.permutation(len(labels))
            for at in range(0, len(order), batch):
                docs = order[at : at + batch]
                n = first[docs + 1] - first[docs]
                own = np.repeat(np.arange(len(docs)), n)
                x = chunks[np.concatenate([np.arange(first[d], first[d + 1]) for d in docs])]
                pooled, best = self.pool(x, where=True)
                mean = np.add.reduceat(pooled, np.concatenate(([0], np.cumsum(n)[:-1]))) / n[:, None]
                error = (1 / (1 + np.exp(-(mean @ self.v + self.c))) - labels[docs]) * weights[docs] / len(docs)
                back = (error / n)[own, None] * self.v * (pooled > 0)
                gradient = np.zeros_like(self.w)
                rows, filters = np.arange(len(x))[:, None], np.arange(len(self.b))
                for k in range(WIDTH):
                    np.add.at(gradient[k], (x[rows, best * STRIDE + k], filters), back)
                step += 1
                speed = rate * (1 - epoch / epochs)
                for p, g, m, s in zip(parameters, (gradient + 1e-5 * self.w, back.sum(0), error @ mean, error.sum(keepdims=True)), means, squares, strict=True):
                    m += 0.1 * (g - m)
                    s += 0.001 * (g * g - s)
                    p -= (speed * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
        return self


def _sample_chunks(labelled: DataFrame) -> list:
    """``(label, chunks)`` of each sampled document, with all its chunks."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for _, data, offsets in text_slices(batch.column(1)):
                chunks, first = chunk_bytes(data, offsets)
                for a, b in zip(first[:-1], first[1:], strict=True):
                    out.append(chunks[a:b].tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(out, pa.binary())], ["label", "order", "chunks"])

    rows = labelled.select(F.col("label").cast("int"), F.col("text").cast("string"), "order")
    return sorted(rows.mapInArrow(cut, "label int, order bigint, chunks binary").collect(), key=lambda r: (r["order"], r["chunks"]))


def train_quality(docs: DataFrame, labels: DataFrame, docs_per_class: int = TRAIN_DOCS, longest: int = TRAIN_CHARS) -> ByteNetwork:
    """Fit a network to ``labels`` ``(doc_id, label)`` of ``docs``; 1 is good, 0 is poor.

    Of each class, at most ``docs_per_class`` documents are picked by a hash of their id. They are learned from whole, but for those
    of more than ``longest`` characters, which are left out; both bounds keep the sample small. Weights restore the classes' true shares. Rows without a label are ignored. Without any label the network answers about one half.
    """
    labels = labels.where(F.col("label").isin(0, 1)).select("doc_id", "label", F.xxhash64("doc_id").alias("order"))
    counts = {r["label"]: r["n"] for r in labels.groupBy("label").agg(F.count("*").alias("n")).collect()}
    picked = [labels.where(F.col("label") == c).orderBy("order", "doc_id").limit(docs_per_class) for c in (0, 1)]
    short = F.coalesce(F.length("text") <= longest, F.lit(True))
    rows = _sample_chunks(docs.select("doc_id", "text").where(short).join(F.broadcast(picked[0].union(picked[1])), "doc_id"))
    network = ByteNetwork()
    if not rows:
        return network
    chunks = [np.frombuffer(r["chunks"], dtype=np.uint8).reshape(-1, CHUNK) for r in rows]
    found = np.array([r["label"] for r in rows])
    share = np.array([counts.get(c, 0) / max(1, (found == c).sum()) for c in (0, 1)])[found]
    return network.fit(np.concatenate(chunks), np.concatenate(([0], np.cumsum([len(c) for c in chunks]))), found, share / share.mean())


def score_quality(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """``(doc, score)``: every row of ``docs``, whole, with a score from 0 to 1. ``docs`` needs ``text``; a NULL text counts as empty.

    The score depends on the text alone. Other columns, whatever their names, stay inside ``doc``.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(0)
            found = [network.scores(data, offsets) for _, data, offsets in text_slices(rows.field("text"), 1 << 18)]
            yield pa.RecordBatch.from_arrays([rows, pa.array(np.concatenate(found) if found else [], pa.float64())], ["doc", "score"])

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    return rows.mapInArrow(score, rows.withColumn("score", F.lit(0.0)).schema)
