"""A Merkle tree over the rows of a dataset, to prove and check single rows against one root digest.

The rows of each group (of a source, say) form a tree of their own, and the roots of the
groups another one above them.  A tree is stored in blocks, aligned subtrees of bounded size,
and the roots of the blocks are the leaves of the next layer of blocks.  Inside a block the
digests lie in van Emde Boas order: the upper half of the levels first, then each subtree
below it, each laid out the same way.  So the digests along a path lie close together
whatever the size of a cache line or page is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from circulo.llm.stored import stored

#: Children of a node, and levels of a full block, its leaves included.
FAN, LEVELS = 3, 7
BLOCK = FAN ** (LEVELS - 1)
DIGEST = 32
#: For each level from the leaf up, the digests left and right of a node among its siblings.
PATH = "array<struct<left: string, right: string>>"


def size(levels: int) -> int:
    """Nodes of a full tree."""
    return (FAN**levels - 1) // (FAN - 1)


@cache
def addresses(levels: int) -> list[np.ndarray]:
    """Where the nodes of each level lie in van Emde Boas order, the root's level first."""
    if levels == 1:
        return [np.zeros(1, np.int64)]
    top = levels // 2
    below = size(top) + size(levels - top) * np.arange(FAN**top)
    return addresses(top) + [(below[:, None] + level).ravel() for level in addresses(levels - top)]


def _levels(n: int) -> int:
    """Levels that a tree over ``n`` leaves needs."""
    return next(i for i in range(1, 64) if FAN ** (i - 1) >= n)


@F.arrow_udf(T.BinaryType())
def _tree(least: pa.Array, leaves: pa.Array) -> pa.Array:
    """A block's digests from those of its leaves, with at least so many levels."""
    trees = []
    for levels, row in zip(least.to_pylist(), leaves):
        level = row.as_py()
        levels = max(levels, _levels(len(level)))
        nodes = np.zeros((size(levels), DIGEST), np.uint8)
        for depth in range(levels - 1, -1, -1):
            nodes[addresses(levels)[depth][:len(level)]] = np.frombuffer(b"".join(level), np.uint8).reshape(-1, DIGEST)
            level = [sha256(b"".join(level[i:i + FAN]).hex().encode()).digest() for i in range(0, len(level), FAN)]
        trees.append(nodes.tobytes())
    return pa.array(trees, pa.binary())


def _siblings(tree: np.ndarray, count: int, places: np.ndarray) -> pa.ListArray:
    """What lies left and right of each place among its siblings, from the leaves up to the root of a block."""
    levels = next(i for i in range(1, 64) if size(i) == len(tree))
    left, right, width = [], [], 2 * DIGEST
    steps = np.zeros((len(places), levels - 1), np.int64)
    for up in range(levels - 1):
        level = tree[addresses(levels)[levels - 1 - up][:count]].tobytes().hex()
        steps[:, up] = len(left) + places // FAN**up
        for i in range(count):
            run = i - i % FAN
            left.append(level[run * width:i * width])
            right.append(level[(i + 1) * width:(run + FAN) * width])
        count = -(-count // FAN)
    pairs = pa.StructArray.from_arrays([pa.array(x, pa.string()).take(pa.array(steps.ravel())) for x in (left, right)], ["left", "right"])
    return pa.ListArray.from_arrays(np.arange(0, steps.size + 1, levels - 1, dtype=np.int32) if levels > 1 else np.zeros(len(places) + 1, np.int32), pairs)


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each member of a block, with its path; one block at a time, as paths are long."""
    for batch in batches:
        for i in range(len(batch)):
            row = batch.slice(i, 1)
            member = row["members"].flatten()
            tree = np.frombuffer(row["nodes"][0].as_buffer(), np.uint8).reshape(-1, DIGEST)
            path = _siblings(tree, row["leaves"][0].as_py(), member.field("at").to_numpy())
            same = [row[name].take(pa.array(np.zeros(len(member), np.int64))) for name in ("grp", "block", "way")]
            yield pa.RecordBatch.from_arrays([*same, member, path], ["grp", "block", "way", "member", "path"])


def _paths(blocks: DataFrame) -> DataFrame:
    """Blocks (grp, block, way, leaves, nodes, members) as one row per member: grp, place, member and its whole path."""
    member = blocks.schema["members"].dataType.elementType.simpleString()
    rows = blocks.select("grp", "block", "way", "leaves", "nodes", "members")
    return (rows.mapInArrow(_walk, f"grp string, block long, way {PATH}, member {member}, path {PATH}")
            .select("grp", (F.col("block") * BLOCK + F.col("member.at")).alias("place"), "member", F.concat("path", "way").alias("way")))


def row_digest(columns: list[str]) -> Column:
    """SHA-256 of the named columns: each ``-`` if null, else its length in bytes, a colon and its text."""
    def part(name: str) -> Column:
        text = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.unhex(F.sha2(F.concat(*map(part, columns)), 256))


def _digested(docs: DataFrame, columns: list[str], group: str, key: str) -> DataFrame:
    """Rows as (grp, key, digest); a null group sorts before all others, an empty name included."""
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    return docs.select(name.alias("grp"), F.col(key).alias("key"), row_digest(columns).alias("digest"))


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Adds ``place``, each row's number from 0 within its ``grp``, and ``n``, the group's rows.

    Rows are sorted in ranges, however large a group is; only a count for each range and group
    is summed up afterwards.
    """
    ranged = rows.repartitionByRange("grp", *order).sortWithinPartitions("grp", *order)
    ranged = stored(ranged.withColumn("at", F.monotonically_increasing_id()).withColumn("part", F.shiftright("at", 33)), "numbered")
    counts = ranged.groupBy("grp", "part").agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    whole = Window.partitionBy("grp").orderBy("part")
    before = F.coalesce(F.sum("rows").over(whole.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counts = counts.select("grp", "part", (F.col("first") - before).alias("zero"), F.sum("rows").over(Window.partitionBy("grp")).alias("n"))
    return ranged.join(counts, ["grp", "part"]).withColumn("place", F.col("at") - F.col("zero")).drop("at", "part", "zero")


def grow(leaves: DataFrame) -> list[DataFrame]:
    """Layers of blocks over leaves (grp, n, place, digest), the lowest first."""
    layers = []
    while True:
        members = F.array_sort(F.collect_list(F.struct("place", "digest")))
        blocks = (leaves.groupBy("grp", "n", F.expr(f"place div {BLOCK}").alias("block")).agg(members.alias("members"))
                  .select("grp", "n", "block", F.size("members").alias("leaves"), _tree(F.when(F.col("n") > BLOCK, LEVELS).otherwise(1), F.col("members.digest")).alias("nodes")))
        layers.append(stored(blocks, "blocks"))
        split = layers[-1].where(F.col("n") > BLOCK)
        if split.isEmpty():
            return layers
        leaves = split.select("grp", F.ceil(F.col("n") / BLOCK).alias("n"), F.col("block").alias("place"), _root("nodes").alias("digest"))


def _root(nodes: str) -> Column:
    return F.substring(nodes, 1, DIGEST)


def _everyone(blocks: DataFrame) -> DataFrame:
    """The path of every member of some blocks."""
    places = F.sequence(F.lit(0).cast("long"), F.col("leaves").cast("long") - 1)
    return _paths(blocks.withColumn("members", F.transform(places, lambda i: F.struct(i.alias("at"))))).drop("member")


def _ways(layers: list[DataFrame], above: DataFrame | None = None) -> DataFrame:
    """The lowest blocks with ``way``, the path from each one's root up to its group's and on along ``above``."""
    lower = None
    for layer in reversed(layers):
        blocks = layer.where(F.col("n") <= BLOCK)
        blocks = blocks.join(above, "grp") if above is not None else blocks.withColumn("way", F.array().cast(PATH))
        if lower is not None:
            parts = layer.where(F.col("n") > BLOCK).join(_everyone(lower).withColumnRenamed("place", "block"), ["grp", "block"])
            blocks = blocks.unionByName(parts)
        lower = blocks
    return lower


@dataclass(frozen=True)
class Manifest:
    """Digests of a dataset.

    ``leaves`` has a row for each of its rows, ``blocks`` the trees over them with the paths
    to the root, ``groups`` the root of every group.  ``root`` stands for all rows; it is None
    for an empty table.
    """

    group: str
    key: str
    columns: list[str]
    leaves: DataFrame
    blocks: DataFrame
    groups: DataFrame
    root: str | None

    @classmethod
    def of(cls, docs: DataFrame, columns: list[str], group: str = "source", key: str = "doc_id") -> Manifest:
        """Digests every row of ``docs`` by ``columns``, ordered by ``group``, then ``key``, nulls first.

        Rows that repeat a key are ordered by their digests.  Other columns are ignored.
        """
        leaves = stored(numbered(_digested(docs, columns, group, key), ["key", "digest"]), "leaves")
        layers = grow(leaves)
        tops = reduce(DataFrame.unionByName, layers).where(F.col("n") <= BLOCK).select(F.lit("").alias("grp"), F.col("grp").alias("name"), _root("nodes").alias("digest"))
        tops = stored(numbered(tops, ["name"]), "groups")
        over = grow(tops)
        root = over[-1].select(F.lower(F.hex(_root("nodes"))).alias("root")).first()
        ways = tops.join(_everyone(_ways(over)), "place").select(F.col("name").alias("grp"), "way")
        groups = tops.select(F.col("name").alias("grp"), F.lower(F.hex("digest")).alias("subroot"))
        return cls(group, key, columns, leaves, stored(_ways(layers, ways), "ways"), groups, root and root.root)

    def check(self, docs: DataFrame) -> DataFrame:
        """Whether ``docs`` still holds the rows of the manifest: one row for each that either has.

        The key, ``leaf``, the digest that the row had, ``subroot``, its group's, ``root``,
        ``proof``, its siblings level by level on the way to the root, ``folded_root``, to
        which its present digest leads along them, and ``verified``.  A row that is gone has no
        folded_root, one that was added has only a key and the root, and both are not verified.
        Rows that repeat a key are matched in the order of their digests.
        """
        copy = F.row_number().over(Window.partitionBy("grp", "key").orderBy("digest"))
        had = self.leaves.withColumn("copy", copy)
        has = _digested(docs, self.columns, self.group, self.key).withColumn("copy", copy)
        same = had["grp"].eqNullSafe(has["grp"]) & had["key"].eqNullSafe(has["key"]) & (had["copy"] == has["copy"])
        rows = had.join(has, same, "full").select(
            had["grp"], had["place"], F.when(had["copy"].isNull(), has["key"]).otherwise(had["key"]).alias("key"),
            F.lower(F.hex(had["digest"])).alias("leaf"), F.lower(F.hex(has["digest"])).alias("now"))
        rows = stored(rows, "compared")

        member = F.struct((F.col("place") % BLOCK).alias("at"), "key", "leaf", "now")
        known = rows.where("place is not null").groupBy("grp", F.expr(f"place div {BLOCK}").alias("block")).agg(F.collect_list(member).alias("members"))
        proved = _paths(known.join(self.blocks, ["grp", "block"])).join(self.groups, "grp")
        folded = F.aggregate("way", F.col("member.now"), lambda digest, level: F.sha2(F.concat(level["left"], digest, level["right"]), 256))
        proved = proved.select("member.key", "member.leaf", "subroot", F.col("way").alias("proof"), folded.alias("folded_root"))
        added = rows.where("place is null").select("key")
        root = F.lit(self.root).cast("string")
        return proved.unionByName(added, allowMissingColumns=True).select(
            F.col("key").alias(self.key), "leaf", "subroot", root.alias("root"), "proof", "folded_root",
            F.coalesce(F.col("folded_root") == root, F.lit(False)).alias("verified"))
