"""Near-duplicate documents by SuperMinHash signatures, banding and exact confirmation."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from circulo.llm import textarrays as ta
from circulo.llm.components import components
from circulo.llm.stored import rows_of, stored

SHINGLE_WORDS = 5
#: Two documents at similarity 0.75 share one of 36 bands of 5 values with probability 0.99994.
BANDS, ROWS = 36, 5
SIMILAR = (75, 100)
#: Signatures of documents at 0.75 agree in less than this share of their values once in ten million pairs.
LIKELY = 0.58
#: Blocks that a large bucket is compared in hold about so many shingles, a document counting as 100 more.
BLOCK_SHINGLES = 1 << 16
SKETCH = "doc_id long, n_shingles long, set_a long, set_b long, marks binary, bands array<long>"
_EMPTY = np.uint64(2**64 - 1)


def super_minhash(text: np.ndarray, element: np.ndarray, count: int, slots: int) -> np.ndarray:
    """SuperMinHash signatures, one row of ``slots`` values for each of ``count`` texts.

    Every element visits the slots in a random order of its own, and its value at step j
    lies in [j, j + 1), so the ranks of one element never tie and the estimate varies less
    than with independent hashes.  A slot filled at one step can't get a smaller value at
    a later one: a text stops as soon as all of its slots are filled.
    """
    sketch = np.full(count * slots, _EMPTY)
    order = None
    for step in range(slots):
        draw = ta.mix(element ^ np.uint64((step + 1) * 0xD6E8FEB86659FD93 & (1 << 64) - 1))
        pick = (draw % np.uint64(slots - step)).astype(np.int64) + step
        if order is None:
            slot = pick
        else:
            rows = np.arange(len(pick))
            slot = order[rows, pick].astype(np.int64)
            order[rows, pick] = order[:, step]
        value = np.uint64(step << 52) | (ta.mix(draw) >> np.uint64(12))
        np.minimum.at(sketch, text * slots + slot, value)
        going = (sketch.reshape(count, slots) == _EMPTY).any(1)[text]
        if not going.any():
            break
        text, element, pick = text[going], element[going], pick[going]
        if order is None:
            order = np.tile(np.arange(slots, dtype=np.uint8 if slots <= 256 else np.uint16), (len(text), 1))
            order[np.arange(len(text)), pick] = 0
        else:
            order = order[going]
    return sketch.reshape(count, slots)


def shingle_sets(piece: ta.Piece) -> tuple[np.ndarray, np.ndarray]:
    """Text index and hash of the distinct shingles, sorted within each text."""
    text, _, value = ta.shingles(ta.words(piece), SHINGLE_WORDS)
    ends = np.searchsorted(text, np.arange(piece.count + 1))
    for a, b in zip(ends[:-1].tolist(), ends[1:].tolist()):
        value[a:b].sort()
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (text[1:] != text[:-1])
    return text[new], value[new]


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    by = ta.randoms(ROWS, 3)
    for batch in batches:
        for piece in ta.pieces(batch.column(1)):
            text, value = shingle_sets(piece)
            n = piece.count
            size = np.bincount(text, minlength=n)
            sums = [np.zeros(n, np.uint64) for _ in range(2)]
            for total, salt in zip(sums, (0x1234567, 0x89ABCDEF)):
                np.add.at(total, text, ta.mix(value ^ np.uint64(salt)))
            sketch = super_minhash(text, value, n, BANDS * ROWS)
            bands = ta.mix((sketch.reshape(n, BANDS, ROWS) * by).sum(2) + np.arange(BANDS, dtype=np.uint64))
            marks = sketch.astype(np.uint8)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(piece.first, n), pa.array(size),
                *(pa.array(x.view(np.int64)) for x in sums),
                pa.FixedSizeBinaryArray.from_buffers(pa.binary(BANDS * ROWS), n, [None, pa.py_buffer(marks.tobytes())]).cast(pa.binary()),
                pa.ListArray.from_arrays(np.arange(0, n * BANDS + 1, BANDS, dtype=np.int32), bands.view(np.int64).ravel()),
            ], ["doc_id", "n_shingles", "set_a", "set_b", "marks", "bands"])


def _likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose signatures agree well enough: the limit is five standard errors below 0.75."""
    for batch in batches:
        x, y = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint8).reshape(-1, BANDS * ROWS) for i in (2, 3))
        yield batch.filter(pa.array((x == y).mean(1) >= LIKELY)).select(["a", "b"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in ta.pieces(batch.column(1)):
            text, value = shingle_sets(piece)
            ends = np.searchsorted(text, np.arange(piece.count + 1)).tolist()
            rows = [value[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(piece.first, piece.count), pa.array(rows, pa.binary())], ["id", "set"])


def similar(x: np.ndarray, y: np.ndarray) -> bool:
    """Whether two sets, as arrays of distinct hashes, overlap enough."""
    part, whole = SIMILAR
    both = np.sort(np.concatenate([x, y]))
    common = int((both[1:] == both[:-1]).sum())
    return whole * common >= part * (len(both) - common)


def confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs (a, b, set, set) whose sets of shingles are similar enough."""
    for batch in batches:
        sure = [similar(*(np.frombuffer(v.as_buffer(), np.uint64) for v in pair)) for pair in zip(batch.column(2), batch.column(3))]
        yield batch.filter(pa.array(sure, pa.bool_())).select(["a", "b"])


def _block(nodes: pa.ListScalar) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
    """Ids, components, signatures, bands and sets of a block of nodes."""
    node, component, marks, bands, shingles = nodes.values.flatten()
    return (node.to_numpy(), component.to_numpy(), np.frombuffer(b"".join(marks.to_pylist()), np.uint8).reshape(-1, BANDS * ROWS),
            bands.flatten().to_numpy().reshape(-1, BANDS), [np.frombuffer(v, np.uint64) for v in shingles.to_pylist()])


def _links_across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between two blocks of a band's bucket, without those inside a component.

    A pair that shares several buckets is compared in that of its first common band.
    """
    for batch in batches:
        links = []
        for band, inside, outside in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
            x, of_x, marks_x, bands_x, sets_x = _block(inside)
            for y, of_y, mark, bands_y, set_y in zip(*_block(outside)):
                near = np.flatnonzero((np.count_nonzero(marks_x == mark, axis=1) >= LIKELY * BANDS * ROWS) & (of_x != of_y))
                # Marks can agree by chance; only whole band values tell which buckets a pair shares.
                first = (bands_x[near] == bands_y).argmax(1)
                links += [(x[i], y) for i in near[first == band] if similar(sets_x[i], set_y)]
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def candidates(buckets: DataFrame, hubs: int) -> DataFrame:
    """Pairs (a, b) of nodes that share a bucket, each node with the ``hubs`` most central ones.

    A node is central when its buckets are full: the text that many edited copies stem from
    collides with all of them.  Buckets of up to ``hubs`` + 1 nodes give all of their pairs.
    """
    central = buckets.groupBy("node").agg(F.sum("size").alias("weight"))
    first = Window.partitionBy("bucket").orderBy(F.desc("weight"), "node")
    chosen = (buckets.join(central, "node").withColumn("place", F.row_number().over(first))
              .where(F.col("place") <= hubs).select("bucket", F.col("node").alias("hub")))
    return (buckets.join(chosen, "bucket").where("node <> hub")
            .select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct())


def sets_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The full sets (id, shingles) of the documents in the one column of ``wanted``."""
    return stored(rows_of(docs, "doc_id", stored(wanted.distinct(), "wanted")).mapInArrow(_sets, "id long, shingles binary"), "sets")


def remaining(buckets: DataFrame, groups: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """Links (a, b) between nodes that share a bucket but no component.

    Of two such nodes at least one is outside the bucket's largest component.  Those outside
    are compared with the whole bucket, in blocks of bounded size, so that only links become
    rows.
    """
    placed = (buckets.join(groups, "node", "left").join(nodes.select("node", (F.col("n_shingles") + 100).alias("weight")), "node")
              .select("bucket", "band", "node", "weight", F.coalesce("component", "node").alias("component")))
    largest = (placed.groupBy("bucket", "component").agg(F.sum("weight").alias("n")).groupBy("bucket")
               .agg(F.max_by("component", F.struct("n", "component")).alias("largest"),
                    F.sum("n").alias("inside"), (F.sum("n") - F.max("n")).alias("outside")).where("outside > 0"))
    rows = stored(placed.join(largest, "bucket"), "remaining")
    sets = sets_of(docs, rows.select("node")).toDF("node", "shingles").dropDuplicates(["node"])
    full = rows.join(nodes.select("node", "marks", "bands").join(sets, "node"), "node")

    def blocks(part: DataFrame, size: str) -> DataFrame:
        block = F.pmod(F.xxhash64("node"), F.ceil(F.col(size) / BLOCK_SHINGLES))
        return (part.groupBy("bucket", "band", block.alias("block"))
                .agg(F.collect_list(F.struct("node", "component", "marks", "bands", "shingles")).alias(size)))

    return (blocks(full, "inside").join(blocks(full.where("component <> largest"), "outside"), ["bucket", "band"])
            .select("band", "inside", "outside").mapInArrow(_links_across, "a long, b long"))


def near_duplicates(docs: DataFrame, hubs: int = 5) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    A document's set holds the distinct runs of five lower-cased words of its whole text, or
    all its words if they are fewer.  Documents are linked when their sets overlap by at
    least 0.75 (Jaccard), which is confirmed on the full sets; ``component_id`` is the
    smallest doc_id that links lead to, and the document with that id is ``kept``.

    Every node is first compared with the ``hubs`` most central ones of its buckets, which joins
    most groups, then with all others of its buckets that are still in another component.
    Texts with equal sets are one node however many there are, so copies make no pairs.  A
    null or blank text has no shingles and is linked with nothing.  A row without doc_id is
    its own, kept, with a null component, unless its set is that of a document with an id.
    Rows that repeat a doc_id belong together.  An empty table gives an empty result.
    """
    docs = docs.select("doc_id", "text")
    sketches = stored(docs.mapInArrow(_sketches, SKETCH), "sketches")
    same = ["set_a", "set_b"]
    usable = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = stored(usable.groupBy(same).agg(F.min("doc_id").alias("node")), "classes")
    members = usable.join(classes, same)
    nodes = stored(members.where("doc_id = node").select("node", "n_shingles", "marks", "bands").dropDuplicates(["node"]), "nodes")

    cells = nodes.select("node", F.posexplode("bands").alias("band", "bucket"))
    shared = cells.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    buckets = stored(cells.join(shared, "bucket"), "buckets")
    marks = nodes.select("node", "marks")
    pairs = (candidates(buckets, hubs)
             .join(marks.toDF("a", "marks_a"), "a").join(marks.toDF("b", "marks_b"), "b"))
    likely = stored(pairs.select("a", "b", "marks_a", "marks_b").mapInArrow(_likely, "a long, b long"), "likely")

    sets = sets_of(docs, likely.select(F.explode(F.array("a", "b")).alias("node")))
    links = (likely.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
             .select("a", "b", "set_a", "set_b").mapInArrow(confirmed, "a long, b long"))
    # Stored here, so that no task runs the workers of two steps at once.
    links = stored(links, "links")
    several = (members.groupBy("doc_id").agg(F.min("node").alias("a"), F.max("node").alias("b"))
               .where("a < b").select("a", "b"))
    groups = components(links.unionByName(several))

    # Most copies have met a hub; what still shares a large bucket across components is compared in full.
    rest = stored(remaining(buckets.where(F.col("size") > hubs + 1), groups, nodes, docs), "rest")
    if not rest.isEmpty():
        groups = components(groups.toDF("a", "b").unionByName(rest))

    named = classes.join(groups, "node", "left").select(*same, F.coalesce("component", "node").alias("component"))
    return (sketches.select("doc_id", "n_shingles", *same).join(named, same, "left")
            .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id")))
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()).alias("kept")))
