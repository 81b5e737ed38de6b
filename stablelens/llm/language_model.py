"""A hidden Markov language model over words, trained and applied where the texts are.

Texts are turned into numbered words once, in blocks of bounded size. A state of the model tells how likely each class of words is; a
word's class is a part of its hash, and within a class words are as frequent as in all texts. So the states' table has a fixed size and can be
given to every task, while the counts of words grow with the corpus and never leave the cluster. Baum-Welch rounds run over all
training texts until their likelihood stops rising: blocks add up their own expected counts, Spark adds up the blocks'. At the end each
block is given the counts of its own words, and a scaled forward recursion gives the exact likelihood of every text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stablelens.llm.storage import saved
from stablelens.llm.text_hash import mix, text_slices, words

STATES = 4
CLASSES = 1 << 14
BLOCK_BYTES = 6 << 20
# The likelihood has stopped rising when a round adds less than this share of its logarithm.
LEAST_GAIN = 1e-4
# About so many texts, seen through the most frequent classes, give the first guess of the states.
START_DOCS, START_CLASSES = 1500, 4000
# A state's own share in a class's probability; the rest is the class's overall share, so no text is impossible.
OWN_SHARE = 0.9
END = mix(np.array([2], dtype=np.uint64))[0]
# Expected counts are added up in so many parts, by different tasks.
PARTS = 16
BLOCK = "doc_ids binary, train binary, sizes binary, words binary, classes binary, text binary"


def _block(doc_ids: list[int | None], train: list[bool], texts: list[str | None]) -> tuple[bytes, ...]:
    """A block's columns: ids with a flag for NULL, training flags, tokens of each text, distinct words with their classes, and each token's place among them."""
    tokens, sizes = [], []
    for _, data, offsets in text_slices(pa.array(texts, pa.string())):
        hashes, first = words(data, offsets, lower=True)
        n = np.diff(first)
        out = np.full(len(hashes) + len(n), END, dtype=np.uint64)
        out[np.arange(len(hashes)) + np.repeat(np.arange(len(n)), n)] = hashes
        tokens.append(out.view(np.int64))
        sizes.append(n + 1)
    known, places, counts = np.unique(np.concatenate(tokens), return_inverse=True, return_counts=True)
    # Frequent words get small numbers, whose equal upper bytes take little space side by side.
    order = np.argsort(-counts, kind="stable")
    number = np.empty(len(order), dtype=np.int32)
    number[order] = np.arange(len(order))
    text = pa.compress(number[places].view(np.uint8).reshape(-1, 4).T.tobytes(), codec="zstd", asbytes=True)
    ids = np.array([(i is None, i or 0) for i in doc_ids], dtype=np.int64)
    known = known[order]
    return *(x.tobytes() for x in (ids, np.array(train, dtype=bool), np.concatenate(sizes), known, (known & (CLASSES - 1)).astype(np.uint16))), text


def _blocks(batches: Iterator[pa.RecordBatch], block_bytes: int) -> Iterator[pa.RecordBatch]:
    """Texts of a partition, gathered into blocks; a longer text is a block of its own."""
    held, size = [], 0
    names = [c.split()[0] for c in BLOCK.split(", ")]
    made = lambda: pa.RecordBatch.from_arrays([pa.array([x], pa.binary()) for x in _block(*map(list, zip(*held, strict=True)))], names)
    for batch in batches:
        for doc_id, train, text in zip(*[batch.column(i) for i in range(3)], strict=True):
            row = (doc_id.as_py(), train.as_py(), text.as_py())
            length = len(row[2])
            if held and size + length > block_bytes:
                yield made()
                held, size = [], 0
            held.append(row)
            size += length
    if held:
        yield made()


class Block:
    """A stored block: ``ids``, ``train``, ``sizes``, ``classes`` of its words, and ``text``, which numbers the words."""

    def __init__(self, row: dict):
        self.ids = np.frombuffer(row["doc_ids"], dtype=np.int64).reshape(-1, 2)
        self.train = np.frombuffer(row["train"], dtype=bool)
        self.sizes = np.frombuffer(row["sizes"], dtype=np.int64)
        self.classes = np.frombuffer(row["classes"], dtype=np.uint16)
        text = pa.decompress(row["text"], decompressed_size=int(self.sizes.sum()) * 4, codec="zstd", asbytes=True)
        self.text = np.frombuffer(text, dtype=np.uint8).reshape(4, -1).T.copy().view(np.int32).ravel()

    def learnt(self) -> tuple[np.ndarray, np.ndarray]:
        """The training texts' tokens, as places among the words, and where each text begins."""
        return self.text[np.repeat(self.train, self.sizes)], np.concatenate(([0], np.cumsum(self.sizes[self.train])))


def _each_block(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, Block]]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            yield row, Block(row)


class Sequences:
    """Texts side by side, longest first, so that each step of the recursion handles all that are still running."""

    def __init__(self, bounds: np.ndarray):
        size = np.diff(bounds)
        self.order = np.argsort(-size, kind="stable")
        step = np.arange(bounds[-1]) - np.repeat(bounds[:-1], size)
        rank = np.empty(len(size), dtype=np.int64)
        rank[self.order] = np.arange(len(size))
        self.at = np.lexsort((np.repeat(rank, size), step))
        self.edges = np.concatenate(([0], np.cumsum(np.bincount(step))))
        self.likely = 0.0  # log10 likelihood of all texts in the last recursion

    def forward(self, start: np.ndarray, moves: np.ndarray, emit: np.ndarray) -> np.ndarray:
        """Each text's log10 likelihood."""
        return self._forward(start, moves, emit[self.at])

    def _forward(self, start: np.ndarray, moves: np.ndarray, emit: np.ndarray, every: np.ndarray | None = None, scales: np.ndarray | None = None) -> np.ndarray:
        """As :meth:`forward`, for tokens sorted by step; puts all scaled forward values and their scales into the arrays given for them."""
        edges = self.edges
        total = np.zeros(edges[1])
        now = None
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            now = (start if now is None else now[: b - a] @ moves) * emit[a:b]
            scale = now.sum(axis=1)
            now = now / scale[:, None]
            total[: b - a] += np.log10(scale)
            if every is not None:
                every[a:b], scales[a:b] = now, scale
        self.likely = total.sum()
        out = np.empty(len(total))
        out[self.order] = total
        return out

    def expect(self, start: np.ndarray, moves: np.ndarray, emit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Baum-Welch: each token's chances of the states, and the expected starts and moves."""
        emit, edges = emit[self.at], self.edges
        chances, scales, moved = np.empty_like(emit), np.empty(len(emit)), np.zeros_like(moves)
        self._forward(start, moves, emit, chances, scales)
        back = np.ones((edges[-1] - edges[-2], len(start)))
        for i in range(len(edges) - 2, -1, -1):
            a, b = edges[i], edges[i + 1]
            # From here on, these forward values are needed no more.
            chances[a:b] *= back
            if i:
                pulled = emit[a:b] * back / scales[a:b, None]
                before = edges[i - 1]
                moved += moves * (chances[before : before + b - a].T @ pulled)
                back = np.ones((a - before, len(start)))
                back[: b - a] = pulled @ moves.T
        starts = chances[: edges[1]].sum(axis=0)
        emit[self.at] = chances
        return emit, starts, moved


def starting_states(table: np.ndarray, states: int = STATES, rounds: int = 40) -> np.ndarray:
    """Each column's relative chances in each state, from a mixture fitted to the rows, which hold a text's counts."""
    unit = table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)
    # Start from texts that are unlike each other, beginning with the one most like all.
    seeds = [int((unit @ unit.sum(axis=0)).argmax())]
    while len(seeds) < states:
        seeds.append(int((unit @ unit[seeds].T).max(axis=1).argmin()))
    share = (unit @ unit[seeds].T) ** 2 + 1e-3
    for _ in range(rounds):
        share /= share.sum(axis=1, keepdims=True)
        chance = table.T @ share + 0.1
        chance /= chance.sum(axis=0)
        likely = table @ np.log(chance) + np.log(share.mean(axis=0) + 1e-9)
        share = np.exp(likely - likely.max(axis=1, keepdims=True))
    return chance


class Model:
    """The states' starts, moves and chances of each class, which is a row of ``emit``."""

    def __init__(self, start: np.ndarray, moves: np.ndarray, own: np.ndarray, overall: np.ndarray):
        self.start, self.moves = start, moves
        self.emit = OWN_SHARE * own + (1 - OWN_SHARE) * overall[:, None]

    @classmethod
    def from_counts(cls, sums: np.ndarray, overall: np.ndarray) -> Model:
        """``sums``: expected starts, expected moves from each state, then each class's expected count in each state."""
        states = sums.shape[1]
        chances = sums[: states + 1] + 1e-3
        start, *moves = chances / chances.sum(axis=1, keepdims=True)
        own = sums[states + 1 :]
        return cls(start, np.array(moves), own / np.maximum(own.sum(axis=0), 1e-9), overall)


def _added_up(blocks: DataFrame, count, size: int) -> np.ndarray:
    """The sum of ``count(block)``, an array of ``size`` numbers, over all blocks."""
    edges = np.linspace(0, size, PARTS + 1).astype(int)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for _, block in _each_block(batches):
            total += count(block)
        yield pa.RecordBatch.from_arrays([pa.array(range(PARTS), pa.int32()), pa.array([total[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary())], ["part", "sums"])

    def added(rows: pa.Table) -> pa.Table:
        return pa.table({"part": rows["part"][:1], "sums": pa.array([np.sum([np.frombuffer(x.as_py()) for x in rows["sums"]], axis=0).tobytes()], pa.binary())})

    schema = "part int, sums binary"
    found = blocks.mapInArrow(counted, schema).groupBy("part").applyInArrow(added, schema).collect()
    return np.concatenate([np.frombuffer(r["sums"]) for r in sorted(found, key=lambda r: r["part"])]) if found else np.zeros(size)


def _first_model(blocks: DataFrame, overall: np.ndarray, n_docs: int, states: int, start_docs: int, start_classes: int) -> Model:
    """A guess from about ``start_docs`` training texts, picked by a hash of their ids, and the ``start_classes`` most frequent classes."""
    seen = np.sort(np.argsort(-overall, kind="stable")[:start_classes])
    column = np.full(CLASSES, -1)
    column[seen] = np.arange(len(seen))
    limit = min(start_docs / max(n_docs, 1), 1.0) * 2.0**64

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, block in _each_block(batches):
            begins = np.cumsum(block.sizes) - block.sizes
            for i in np.flatnonzero(block.train & (mix(block.ids[:, 1].astype(np.uint64)) <= limit)):
                found = column[block.classes[block.text[begins[i] : begins[i] + block.sizes[i]]]]
                places, counts = np.unique(found[found >= 0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([int(block.ids[i, 1])]), *[pa.array([x.astype(np.int32).tobytes()], pa.binary()) for x in (places, counts)]],
                                                 ["id", "places", "counts"])

    picked = sorted(blocks.mapInArrow(pick, "id bigint, places binary, counts binary").collect())
    table = np.zeros((max(len(picked), 1), len(seen)), dtype=np.float32)
    for row, (_, places, counts) in zip(table, picked, strict=False):
        row[np.frombuffer(places, np.int32)] = np.frombuffer(counts, np.int32)
    own = np.repeat(overall[:, None], states, axis=1)
    own[seen] = starting_states(table, states) * overall[seen].sum()
    return Model(np.full(states, 1 / states), np.full((states, states), 0.02 / states) + np.eye(states) * 0.98, own, overall)


def train(blocks: DataFrame, states: int, start_docs: int, start_classes: int) -> tuple[Model, np.ndarray]:
    """The model after the last Baum-Welch round, and the number of training tokens in each class."""
    def in_classes(block: Block) -> np.ndarray:
        return np.append(np.bincount(block.classes[block.learnt()[0]], minlength=CLASSES), block.train.sum())

    *n, n_docs = _added_up(blocks, in_classes, CLASSES + 1)
    n = np.array(n)
    overall = n / max(n.sum(), 1)
    model, before, rising = _first_model(blocks, overall, int(n_docs), states, start_docs, start_classes), -np.inf, n_docs > 0
    while rising:
        def expected(block: Block, model: Model = model) -> np.ndarray:
            tokens, bounds = block.learnt()
            if len(bounds) == 1:
                return np.zeros((1 + states + CLASSES) * states + 1)
            classes, texts = block.classes[tokens], Sequences(bounds)
            inside, starts, moved = texts.expect(model.start, model.moves, model.emit[classes])
            own = np.column_stack([np.bincount(classes, x, CLASSES) for x in inside.T])
            # The part of a class's chance that all states share says nothing about this one.
            own *= 1 - (1 - OWN_SHARE) * overall[:, None] / np.maximum(model.emit, 1e-300)
            return np.append(np.vstack((starts, moved, own)).ravel(), texts.likely)

        *sums, likely = _added_up(blocks, expected, (1 + states + CLASSES) * states + 1)
        model = Model.from_counts(np.array(sums).reshape(-1, states), overall)
        rising, before = likely - before > LEAST_GAIN * abs(likely), likely
    return model, n


def _word_counts(blocks: DataFrame) -> DataFrame:
    """``(block, place, class, n, first)``: each block's words with their count in all training texts; one row of each word is its first."""
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, block in _each_block(batches):
            n = np.bincount(block.learnt()[0], minlength=len(block.classes))
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(n), row["block"])), pa.array(np.arange(len(n), dtype=np.int32)),
                                              pa.array(np.frombuffer(row["words"], dtype=np.int64)), pa.array(n)],
                                             ["block", "place", "word", "n"])

    word = Window.partitionBy("word")
    return blocks.mapInArrow(listed, "block bigint, place int, word bigint, n bigint").select(
        "block", "place", F.col("word").bitwiseAND(F.lit(CLASSES - 1)).cast("int").alias("class"), F.sum("n").over(word).alias("n"),
        (F.min("block").over(word) == F.col("block")).alias("first")).where("n > 0")


def word_factors(emit: np.ndarray, known: np.ndarray) -> np.ndarray:
    """How much likelier each state makes the known words of a class than they are overall; ``known`` is the classes' overall chance.

    All known words together stay as likely as they are overall, so the one that stands for unknown words does too.
    """
    return emit * known.sum() / np.maximum(known, 1e-300)[:, None]


def score_texts(docs: DataFrame, train_on: Column, states: int = STATES, start_docs: int = START_DOCS, start_classes: int = START_CLASSES,
                block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``(doc_id, train, n_tokens, n_known, train_tokens, base_score, score)`` for every row of ``docs``, which needs ``doc_id`` and ``text``.

    The model learns from the rows for which ``train_on`` holds. ``score`` is its log10 probability of the text, ``base_score`` that of
    independent words, each with half a count more; both treat all unknown words as one. NULL counts as an empty text, which is an end alone.
    Without any training text, all words are unknown. ``start_docs`` and ``start_classes`` bound what the first guess of the states is made from;
    everything after that counts all training texts.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("bigint"), F.coalesce(train_on, F.lit(False)).alias("train"), text.alias("text"))
    blocks = saved(rows.mapInArrow(lambda batches: _blocks(batches, block_bytes), BLOCK).select(F.monotonically_increasing_id().alias("block"), "*"))
    texts = blocks.drop("words")
    model, n = train(texts, states, start_docs, start_classes)
    counts = saved(_word_counts(blocks))
    distinct = np.zeros(CLASSES)
    for r in counts.where("first").groupBy("class").agg(F.count("*").alias("n")).collect():
        distinct[r["class"]] = r["n"]
    total, unit = int(n.sum()), n.sum() + 0.5 * (distinct.sum() + 1)
    factors = word_factors(model.emit, (n + 0.5 * distinct) / unit)

    def score(block_row: pa.Table, counted: pa.Table) -> pa.Table:
        block = Block(block_row.to_pylist()[0])
        count = np.zeros(len(block.classes))
        count[counted["place"].to_numpy()] = counted["n"].to_numpy()
        known, base = count > 0, np.log10((count + 0.5) / unit)
        each = np.where(known[:, None], factors[block.classes], 1.0)
        bounds = np.concatenate(([0], np.cumsum(block.sizes)))
        gain = Sequences(bounds).forward(model.start, model.moves, each[block.text])
        base_score = np.add.reduceat(base[block.text], bounds[:-1])
        return pa.table({
            "doc_id": pa.array(block.ids[:, 1], mask=block.ids[:, 0] == 1), "train": block.train, "n_tokens": block.sizes,
            "n_known": np.add.reduceat(known[block.text], bounds[:-1], dtype=np.int64), "train_tokens": np.full(len(block.sizes), total),
            "base_score": base_score, "score": base_score + gain})

    return texts.groupBy("block").cogroup(counts.select("block", "place", "n").groupBy("block")).applyInArrow(
        score, "doc_id bigint, train boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")
