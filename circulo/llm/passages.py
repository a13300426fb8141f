"""Passages that repeat across documents, by MinHash banding of paragraphs cut where their content says.

A copied passage seldom begins and ends with a line of its own.  Texts are therefore cut at
words that are chosen by their neighbours only, so a passage yields the same paragraphs
wherever it stands.  Adjacent repeated paragraphs are joined again, and where they are too
short to tell, runs of words around them are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from circulo.llm import textarrays as ta
from circulo.llm.components import components
from circulo.llm.nearduplicates import BLOCK_SHINGLES, SHINGLE_WORDS, SIMILAR, candidates, confirmed, super_minhash
from circulo.llm.stored import FILTER_BITS, rows_of, stored

#: Four bands of two values: paragraphs at similarity 0.75 share one with probability 0.96, equal ones always.
BANDS, ROWS = 4, 2
#: A text is cut after a word whose hash is the lowest among so many words on either side.
#: Paragraphs have 12 words on average, and 998 of 1000 runs of 51 words hold a whole one.
NEIGHBOURS = 5
#: Words that a repeated passage has at least.
PASSAGE_WORDS = 51
_found = pa.schema([("doc_id", pa.int64()), ("start_word", pa.int64()), ("end_word", pa.int64()), ("node", pa.int64()),
                    ("bands", pa.list_(pa.int64())), ("shingles", pa.binary())])


def _cuts(w: ta.Words) -> np.ndarray:
    """Whether a paragraph ends after each word."""
    by = ta.randoms(2, 29)
    rank = w.hash * by[0]
    rank[:-1] += w.hash[1:] * by[1]
    rank = ta.mix(rank)
    cut, lowest = np.ones(len(rank), bool), np.ones(len(rank), bool)
    for step in range(1, NEIGHBOURS + 1):
        other = w.text[step:] != w.text[:-step]
        cut[step:] &= other | (rank[step:] < rank[:-step])
        lowest[step:] &= other | (rank[step:] <= rank[:-step])
        lowest[:-step] &= other | (rank[:-step] <= rank[step:])
    cut &= lowest
    # Where a few words repeat over and over, no place differs from the next: every sixth repetition ends a paragraph.
    count = np.cumsum(lowest)
    since = count - np.maximum.accumulate(np.where(cut, count, 0))
    cut |= lowest & (since % (NEIGHBOURS + 1) == 0)
    cut[:-1] |= w.text[1:] != w.text[:-1]
    cut[-1:] = True
    return cut


class Paragraphs:
    """Paragraphs of a piece: text index, word range within the text, distinct shingles, fingerprint and bands."""

    def __init__(self, piece: ta.Piece):
        w = ta.words(piece)
        ends = np.flatnonzero(_cuts(w)) + 1
        length = np.diff(np.append(0, ends))
        # Only the rests at the edges of a text are shorter than that.
        whole = length > NEIGHBOURS
        inside = np.repeat(whole, length)
        starts, ends, length = (ends - length)[whole], ends[whole], length[whole]
        self.count = len(ends)
        self.text = w.text[starts]
        base = np.searchsorted(w.text, self.text)
        self.start, self.end = starts - base, ends - base
        self.words = np.bincount(w.text, minlength=piece.count)
        unit, _, value = ta.shingles(ta.Words(np.repeat(np.arange(self.count), length), w.start[inside], w.end[inside], w.hash[inside]), SHINGLE_WORDS)
        order = np.lexsort((value, unit))
        unit, value = unit[order], value[order]
        new = np.ones(len(value), bool)
        new[1:] = (value[1:] != value[:-1]) | (unit[1:] != unit[:-1])
        self.unit, self.value = unit[new], value[new]
        total = np.zeros(self.count, np.uint64)
        np.add.at(total, self.unit, ta.mix(self.value ^ np.uint64(0x5151)))
        self.node = ta.mix(total).view(np.int64)
        sketch = super_minhash(self.unit, self.value, self.count, BANDS * ROWS).reshape(self.count, BANDS, ROWS)
        self.bands = ta.mix((sketch * ta.randoms(ROWS, 17)).sum(2) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def _long_enough(p: Paragraphs, repeated: np.ndarray) -> np.ndarray:
    """Those of the ``repeated`` paragraphs that a repeated passage can hold.

    It ends inside the next paragraph that is not repeated, at the latest, so a few repeated
    words between others are no passage.
    """
    same = p.text[1:] == p.text[:-1]
    first = repeated.copy()
    first[1:] &= ~(repeated[:-1] & same)
    last = repeated.copy()
    last[:-1] &= ~(repeated[1:] & same)
    a, b = np.flatnonzero(first), np.flatnonzero(last)
    before, after = np.append(False, same)[a], np.append(same, False)[b]
    low = np.where(before, p.start[a - 1] + 1, 0)
    high = np.where(after, p.end[np.minimum(b + 1, p.count - 1)] - 1, p.words[p.text[b]])
    return repeated & (high - low >= PASSAGE_WORDS)[np.maximum(np.cumsum(first) - 1, 0)] if len(a) else repeated


def _all_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in ta.pieces(batch.column(1)):
            yield pa.RecordBatch.from_arrays([pa.array(Paragraphs(piece).bands.ravel())], ["band"])


def _repeated(bits: np.ndarray):
    """Paragraphs with a band whose bit is set."""
    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in ta.pieces(batch.column(1)):
                p = Paragraphs(piece)
                cell = p.bands & (FILTER_BITS - 1)
                likely = (bits[cell >> 3] >> (cell & 7).astype(np.uint8) & 1).astype(bool)
                at = np.flatnonzero(_long_enough(p, likely.any(1)))
                low, high = np.searchsorted(p.unit, at), np.searchsorted(p.unit, at, "right")
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(piece.first + p.text[at])), pa.array(p.start[at]), pa.array(p.end[at]), pa.array(p.node[at]),
                    pa.array([b[k].tolist() for b, k in zip(p.bands[at], likely[at])], pa.list_(pa.int64())),
                    pa.array([p.value[a:b].tobytes() for a, b in zip(low.tolist(), high.tolist())], pa.binary())], schema=_found)

    return repeated


def shared_bits(bands: DataFrame) -> np.ndarray:
    """A bitmap of fixed size (8 MB) with a bit for each band that occurs more than once."""
    place = F.pmod("band", F.lit(FILTER_BITS)) + 1
    rows = (bands.groupBy("band").count().where("count > 1")
            .groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")))
    bits = np.zeros(FILTER_BITS >> 3, np.uint8)
    for r in rows.toLocalIterator():
        at = (r.bucket - 1) * len(r.bits)
        bits[at:at + len(r.bits)] = np.frombuffer(r.bits, np.uint8)
    return bits


def _block(nodes: pa.ListScalar) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Ids, components and sets of a block of paragraphs."""
    node, component, shingles = nodes.values.flatten()
    return node.to_numpy(), component.to_numpy(), [np.frombuffer(v, np.uint64) for v in shingles.to_pylist()]


def _links_across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between two blocks of a bucket: from each outside paragraph one to every other component that it resembles."""
    part, whole = SIMILAR
    for batch in batches:
        links = []
        for inside, outside in zip(*batch.columns):
            x, of_x, sets = _block(inside)
            size = np.array([len(v) for v in sets])
            value, owner = np.concatenate(sets), np.repeat(np.arange(len(x)), size)
            order = np.argsort(value)
            value, owner = value[order], owner[order]
            for y, of_y, own in zip(*_block(outside)):
                low = np.searchsorted(value, own)
                count = np.searchsorted(value, own, "right") - low
                at = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
                holder, common = np.unique(owner[at], return_counts=True)
                near = holder[(whole * common >= part * (size[holder] + len(own) - common)) & (of_x[holder] != of_y)]
                links += [(x[i], y) for i in near[np.unique(of_x[near], return_index=True)[1]]]
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def remaining(buckets: DataFrame, groups: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) between paragraphs that share a bucket but no component.

    Those outside a bucket's largest component are compared with the whole bucket, in blocks
    of bounded size.
    """
    placed = (buckets.select("bucket", "node").join(groups, "node", "left").join(sets, "node")
              .select("bucket", "node", F.coalesce("component", "node").alias("component"), "shingles",
                      (F.octet_length("shingles") / 8 + 10).cast("long").alias("weight")))
    largest = (placed.groupBy("bucket", "component").agg(F.sum("weight").alias("n")).groupBy("bucket")
               .agg(F.max_by("component", F.struct("n", "component")).alias("largest"),
                    F.sum("n").alias("inside"), (F.sum("n") - F.max("n")).alias("outside")).where("outside > 0"))
    rows = stored(placed.join(largest, "bucket"), "remaining")

    def blocks(part: DataFrame, size: str) -> DataFrame:
        block = F.pmod(F.xxhash64("node"), F.ceil(F.col(size) / BLOCK_SHINGLES))
        return part.groupBy("bucket", block.alias("block")).agg(F.collect_list(F.struct("node", "component", "shingles")).alias(size))

    return (blocks(rows, "inside").join(blocks(rows.where("component <> largest"), "outside"), "bucket")
            .select("inside", "outside").mapInArrow(_links_across, "a long, b long"))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs of ``PASSAGE_WORDS`` words around given places of texts: doc_id, start_word and hash."""
    by, steps = ta.randoms(PASSAGE_WORDS, 31), np.arange(PASSAGE_WORDS)
    for batch in batches:
        for piece in ta.pieces(batch.column(1)):
            w = ta.words(piece)
            first = np.searchsorted(w.text, np.arange(piece.count + 1))
            for i, places in enumerate(batch.column(2).slice(piece.first, piece.count)):
                start, end = (x.to_numpy() for x in places.values.flatten())
                low, high = np.maximum(end - PASSAGE_WORDS, 0), np.minimum(start, first[i + 1] - first[i] - PASSAGE_WORDS)
                at = np.unique(np.concatenate([np.zeros(0, np.int64), *map(np.arange, low, high + 1)]))
                value = ta.mix((w.hash[first[i] + at[:, None] + steps] * by).sum(1))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(piece.first + i, 1).take(pa.array(np.zeros(len(at), np.int64))),
                                                  pa.array(at), pa.array(value.view(np.int64))], ["doc_id", "start_word", "run"])


def shared_runs(docs: DataFrame, places: DataFrame) -> DataFrame:
    """Runs of ``PASSAGE_WORDS`` words that hold one of the ``places`` and stand in several documents."""
    wanted = stored(places.groupBy("doc_id").agg(F.collect_set(F.struct("start_word", "end_word")).alias("places")), "places")
    texts = rows_of(docs, "doc_id", wanted.select("doc_id")).join(wanted, "doc_id").select("doc_id", "text", "places")
    runs = stored(texts.mapInArrow(_runs, "doc_id long, start_word long, run long"), "runs")
    shared = runs.groupBy("run").agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last")).where("first_doc_id < last")
    return runs.join(shared, "run").select("doc_id", "start_word", (F.col("start_word") + PASSAGE_WORDS).alias("end_word"), "first_doc_id")


def joined(places: DataFrame) -> DataFrame:
    """Adds ``passage``, a number for each stretch of a document that touching or overlapping places cover."""
    order = Window.partitionBy("doc_id").orderBy("start_word", "end_word")
    covered = F.max("end_word").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce((F.col("start_word") > covered).cast("int"), F.lit(0))
    return places.withColumn("apart", apart).withColumn("passage", F.sum("apart").over(order)).drop("apart")


def repeated_passages(docs: DataFrame, hubs: int = 4) -> DataFrame:
    """One row for each passage of at least 51 words that other documents hold too.

    doc_id, start_word and end_word (exclusive), first_doc_id, the smallest doc_id that has a
    part of the passage, and removed: false only in that document.  Paragraphs match from a
    Jaccard similarity of 0.75 of their 5-word shingles on, confirmed on the full sets, and
    form groups by components.  Null and blank texts and rows without doc_id have no
    passages; repeated rows of one document do not count as a repetition.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    bits = shared_bits(docs.mapInArrow(_all_bands, "band long"))
    found = stored(docs.mapInArrow(_repeated(bits), "doc_id long, start_word long, end_word long, node long, bands array<long>, shingles binary"), "paragraphs")

    cells = found.select("node", F.explode("bands").alias("bucket")).distinct()
    shared = cells.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    buckets = stored(cells.join(shared, "bucket"), "buckets")
    sets = stored(found.groupBy("node").agg(F.first("shingles").alias("shingles")), "sets")
    links = (candidates(buckets, hubs).join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
             .select("a", "b", "set_a", "set_b").mapInArrow(confirmed, "a long, b long"))
    groups = components(stored(links, "links"))
    # A paragraph may resemble others of a large bucket, but none of its most central ones.
    rest = stored(remaining(buckets.where(F.col("size") > hubs + 1), groups, sets), "rest")
    if not rest.isEmpty():
        groups = components(groups.toDF("a", "b").unionByName(rest))

    places = found.select("doc_id", "start_word", "end_word", "node").distinct()
    spread = places.groupBy("node").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    named = stored(spread.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")), "spread")
    across = named.groupBy("component").agg(F.min("low").alias("first_doc_id"), F.max("high").alias("last")).where("first_doc_id < last")
    known = stored(named.join(across, "component").select("node", "first_doc_id"), "repeated")

    whole = Window.partitionBy("doc_id", "passage")
    paragraphs = stored(joined(places.join(known, "node")).withColumn("words", F.max("end_word").over(whole) - F.min("start_word").over(whole)), "known")
    # Where paragraphs cover less than a passage, the words around them decide.  They are
    # compared wherever the same paragraphs stand.
    short = stored(paragraphs.where(F.col("words") < PASSAGE_WORDS).select("node").distinct(), "short")
    exact = shared_runs(docs, paragraphs.join(short, "node"))
    sure = paragraphs.where(F.col("words") >= PASSAGE_WORDS).select(exact.columns)
    return (joined(sure.unionByName(exact)).groupBy("doc_id", "passage")
            .agg(F.min("start_word").alias("start_word"), F.max("end_word").alias("end_word"), F.min("first_doc_id").alias("first_doc_id"))
            .select("doc_id", "start_word", "end_word", "first_doc_id", (F.col("doc_id") != F.col("first_doc_id")).alias("removed")))
