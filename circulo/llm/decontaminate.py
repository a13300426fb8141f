"""Benchmark passages in training texts: rare n-gram seeds, then Smith-Waterman alignment."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from circulo.llm import textarrays as ta
from circulo.llm.stored import stored

SEED_WORDS = 4
#: Share of an item's n-grams, the rarest in the corpus, that serve as seeds.
RAREST = 0.75
#: Part of the highest possible score that an alignment must reach.
LEAST_SCORE = 0.5
#: Words of benchmark items that a task holds at once; further items take another pass over the texts.
BLOCK_WORDS = 2_000_000
MATCH, MISS, GAP = 2.0, -1.0, 1.0
HIT = "doc_id long, item_id long, score double, start_word long, end_word long"


def align(text: np.ndarray, item: np.ndarray) -> tuple[float, int]:
    """Best local alignment of an item's words within a text's: score, and where in the text it ends."""
    slope = GAP * np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1)
    best, end = 0.0, 0
    for word in item:
        step = np.zeros(len(text) + 1)
        np.maximum(row[:-1] + np.where(text == word, MATCH, MISS), row[1:] - GAP, out=step[1:])
        np.maximum(step, 0, out=step)
        # A gap in the item costs the same for each word skipped, so the best start is a running maximum.
        row = np.maximum.accumulate(step + slope) - slope
        at = int(row.argmax())
        if row[at] > best:
            best, end = float(row[at]), at
    return best, end


def aligned(text: np.ndarray, item: np.ndarray) -> tuple[float, int, int]:
    """Score as a part of the highest possible one, and the words of the text that it covers."""
    best, end = align(text, item)
    _, back = align(text[:end][::-1], item[::-1])
    return best / (MATCH * len(item)), end - back, end


class Items:
    """Benchmark items as word hashes, with an index of their n-grams."""

    def __init__(self, ids: list[int], texts: list[str]):
        self.words: dict[int, np.ndarray] = {}
        seeds, owners, places = [], [], []
        for piece in ta.pieces(pa.array(texts, pa.string())):
            w = ta.words(piece)
            text, at, value = ta.shingles(w, SEED_WORDS)
            seeds.append(value)
            owners.append(text + piece.first)
            places.append(at - np.searchsorted(w.text, text))
            ends = np.searchsorted(w.text, np.arange(piece.count + 1))
            self.words |= {piece.first + i: w.hash[ends[i]:ends[i + 1]] for i in range(piece.count)}
        self.ids = ids
        self.seed, self.owner, self.place = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (seeds, owners, places))
        self._sort()

    def _sort(self) -> None:
        order = np.argsort(self.seed, kind="stable")
        self.seed, self.owner, self.place = self.seed[order], self.owner[order], self.place[order]

    def keep_rarest(self, texts_with: dict[int, int]) -> None:
        """Keep the ``RAREST`` part of each item's n-grams, those in the fewest texts, with all ties."""
        spread = np.array([texts_with.get(x, 0) for x in self.seed.view(np.int64).tolist()])
        keep = np.zeros(len(spread), bool)
        for rows in np.split(np.argsort(self.owner, kind="stable"), np.cumsum(np.bincount(self.owner, minlength=1))[:-1]):
            if len(rows):
                keep[rows] = spread[rows] <= np.sort(spread[rows])[int(RAREST * (len(rows) - 1))]
        self.seed, self.owner, self.place = self.seed[keep], self.owner[keep], self.place[keep]

    def matches(self, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index pairs (in ``value``, in the seeds) of equal n-grams."""
        if not len(self.seed):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        low = np.searchsorted(self.seed, value)
        hit = np.flatnonzero(self.seed[np.minimum(low, len(self.seed) - 1)] == value)
        count = np.searchsorted(self.seed, value[hit], "right") - low[hit]
        within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        return np.repeat(hit, count), np.repeat(low[hit], count) + within


def _blocks(benchmark: DataFrame) -> Iterator[Items]:
    """The benchmark in blocks of bounded size, each item in one block."""
    held_ids: list[int] = []
    held_texts: list[str] = []
    size = 0
    for r in benchmark.where("item_id is not null and text is not null").select("item_id", "text").toLocalIterator():
        held_ids.append(r.item_id)
        held_texts.append(r.text)
        size += len(r.text) // 4 + 1
        if size >= BLOCK_WORDS:
            yield Items(held_ids, held_texts)
            held_ids, held_texts, size = [], [], 0
    if held_ids:
        yield Items(held_ids, held_texts)


def _counter(items: Items):
    known = np.unique(items.seed)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(known), np.int64)
        for batch in batches:
            for piece in ta.pieces(batch.column(0)):
                text, _, value = ta.shingles(ta.words(piece), SEED_WORDS)
                at = np.searchsorted(known, value)
                hit = known[np.minimum(at, len(known) - 1)] == value
                pairs = np.unique(text[hit] * len(known) + at[hit])
                np.add.at(total, pairs % len(known), 1)
        some = total > 0
        yield pa.RecordBatch.from_arrays([pa.array(known[some].view(np.int64)), pa.array(total[some])], ["seed", "texts"])

    return count


def _hits(items: Items, w: ta.Words, text: int, at: np.ndarray, seed: np.ndarray) -> Iterator[tuple[int, float, int, int]]:
    """The best alignment of each item whose seeds a text holds, if it is good enough."""
    first, end = np.searchsorted(w.text, [text, text + 1])
    owner = items.owner[seed]
    for item in np.unique(owner).tolist():
        words = items.words[item]
        # Where the item would begin if it stood here unchanged; seeds of one copy begin close together.
        begins = np.sort(at[owner == item] - items.place[seed[owner == item]])
        groups = np.split(begins, np.flatnonzero(np.diff(begins) > len(words) // 2) + 1)
        best = (0.0, 0, 0)
        for g in groups:
            low, high = max(first, g[0] - len(words) // 2), min(end, g[-1] + len(words) + len(words) // 2 + 1)
            score, a, b = aligned(w.hash[low:high], words)
            if score > best[0]:
                best = (score, int(low - first + a), int(low - first + b))
        if best[0] >= LEAST_SCORE:
            yield item, *best


def _finder(items: Items):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            rows = []
            for piece in ta.pieces(batch.column(1)):
                w = ta.words(piece)
                text, at, value = ta.shingles(w, SEED_WORDS)
                here, seed = items.matches(value)
                cuts = np.flatnonzero(np.diff(text[here])) + 1
                for h, s in zip(np.split(here, cuts), np.split(seed, cuts)) if len(here) else ():
                    i = int(text[h[0]])
                    rows += [(ids[piece.first + i].as_py(), items.ids[item], score, a, b)
                             for item, score, a, b in _hits(items, w, i, at[h], s)]
            yield pa.RecordBatch.from_pylist([dict(zip(_names, r)) for r in rows], _arrow)

    return find


_names = ["doc_id", "item_id", "score", "start_word", "end_word"]
_arrow = pa.schema([*((n, pa.int64()) for n in _names[:2]), ("score", pa.float64()), *((n, pa.int64()) for n in _names[3:])])


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark item that it holds a copy of, edited copies included.

    ``score`` is the alignment's part of the highest possible score, and the copy covers the
    words from ``start_word`` up to ``end_word``.  Items and texts that are null or have no
    words match nothing.  The items go to every task in blocks of bounded size, so no text
    is shuffled however large the benchmark is or often a passage occurs.
    """
    docs = docs.select("doc_id", "text")
    found = docs.sparkSession.createDataFrame([], HIT)
    for items in _blocks(benchmark):
        if len(items.seed):
            counts = docs.select("text").mapInArrow(_counter(items), "seed long, texts long").groupBy("seed").agg(F.sum("texts").alias("texts"))
            items.keep_rarest({r.seed: r.texts for r in counts.collect()})
            found = found.unionByName(docs.mapInArrow(_finder(items), HIT))
    return stored(found, "contaminated")
