"""Approximate nearest neighbours by multiprobe p-stable hashing, with exact distances at the end."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, erf, log2, sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from circulo.llm import textarrays as ta
from circulo.llm.stored import stored

#: Rows that a bucket should hold, and that one task compares at once.
OCCUPANCY = 4096
QUERY_BLOCK = 512
#: Buckets within which most queries should reach the wanted coverage in one table.
PROBES = 512
_phi = np.vectorize(lambda x: 0.5 * (1 + erf(x / sqrt(2))), otypes=[float])


@dataclass
class Index:
    """Hash tables of random projections, cut into cells of a given width."""

    projections: np.ndarray
    shifts: np.ndarray
    width: float
    reach: float
    coverage: float

    @classmethod
    def fit(cls, sample: np.ndarray, rows: int, k: int, tables: int, recall: float, seed: int = 11) -> "Index":
        """Fit the cell width, the distance at which neighbours are expected and the number of functions on a sample of the rows.

        More functions make smaller buckets, but spread a query's neighbours over more of them.
        There are only as many as let nine of ten queries cover their neighbours with ``PROBES``
        buckets; beyond that, buckets grow with the table.
        """
        rng = np.random.default_rng(seed)
        functions = max(0, round(log2(max(1, rows) / OCCUPANCY)))
        square = (sample**2).sum(1)
        apart = np.sqrt(np.maximum(0, square[:500, None] + square - 2 * sample[:500] @ sample.T))
        apart.sort(1)
        rank = min(len(sample) - 1, ceil(k * len(sample) / max(1, rows)))
        spread = float((sample @ rng.normal(size=(sample.shape[1], 32))).std()) or 1.0
        index = cls(rng.normal(size=(tables, sample.shape[1], functions)), rng.random((tables, functions)), 2 * spread,
                    max(float(np.quantile(apart[:, rank], 0.75)), 1e-9), min(1 - (1 - recall) ** (1 / tables), 1 - 1e-9))
        reached = np.array([[chance.sum() for _, chance in index.likeliest(p, PROBES)] for p in index.places(sample[:100], 0)])
        functions = int(np.flatnonzero(np.quantile(reached, 0.1, axis=0) >= index.coverage).max(initial=0))
        index.projections, index.shifts = index.projections[:, :, :functions], index.shifts[:, :functions]
        return index

    def places(self, x: np.ndarray, table: int) -> np.ndarray:
        return x @ self.projections[table] / self.width + self.shifts[table]

    @staticmethod
    def keys(cells: np.ndarray, table: int) -> np.ndarray:
        by = ta.randoms(cells.shape[1] + 1, 13)
        return ta.mix((cells.astype(np.int64).view(np.uint64) * by[1:]).sum(1, dtype=np.uint64) + by[:1] * np.uint64(table + 1)).view(np.int64)

    def likeliest(self, place: np.ndarray, most: int, span: int = 2) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The ``most`` likeliest cells of a neighbour and their chances, by the first 0, 1, 2... functions.

        A neighbour at distance r lies a normal step of deviation r away along each projection.
        """
        cells, chance = np.zeros((1, 0), np.int64), np.ones(1)
        yield cells, chance
        for at in place:
            own = np.floor(at)
            options = own + np.arange(-span, span + 1)
            edges = (np.append(options, own + span + 1) - at) * self.width / self.reach
            part = np.diff(_phi(edges))
            chance = (chance[:, None] * part).ravel()
            best = np.argsort(-chance, kind="stable")[:most]
            before, option = np.divmod(best, len(options))
            cells, chance = np.hstack([cells[before], options[option].astype(np.int64)[:, None]]), chance[best]
            yield cells, chance

    def probes(self, place: np.ndarray, table: int) -> np.ndarray:
        """Keys of the cells to visit, likeliest first, until they hold a neighbour often enough."""
        most, span = PROBES, 2
        while True:
            *_, (cells, chance) = self.likeliest(place, most, span)
            total = np.cumsum(chance)
            if total[-1] >= self.coverage:
                return self.keys(cells[:int(np.searchsorted(total, self.coverage)) + 1], table)
            most, span = 2 * most, span + 1


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def _cells(index: Index, probing: bool):
    """Rows of (bucket, id, vector) for each table: a vector's own bucket, or all that a query visits."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                x = _matrix(part.column(1))
                for table in range(len(index.projections)):
                    places = index.places(x, table)
                    keys = [index.probes(p, table) for p in places] if probing else index.keys(np.floor(places), table).reshape(-1, 1)
                    row = np.repeat(np.arange(len(part)), [len(k) for k in keys])
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), *(c.take(pa.array(row)) for c in part.columns)], ["bucket", "id", "vector"])

    return place


def _closest(k: int):
    def closest(candidates: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        """The k nearest candidates of each query within one block."""
        if candidates.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
        ids = candidates["id"].to_numpy()
        x = np.frombuffer(b"".join(candidates["vector"]), np.float64).reshape(len(ids), -1)
        rows = []
        for query, vector in zip(queries["id"], queries["vector"]):
            gap = x - np.frombuffer(vector, np.float64)
            distance = np.sqrt(np.einsum("ij,ij->i", gap, gap))
            distance[ids == query] = np.inf
            near = np.flatnonzero(distance <= np.partition(distance, k - 1)[k - 1]) if len(distance) > k else np.arange(len(distance))
            near = near[np.lexsort((ids[near], distance[near]))][:k]
            near = near[np.isfinite(distance[near])]
            rows.append(pd.DataFrame({"query_id": query, "vec_id": ids[near], "score": distance[near]}))
        return pd.concat(rows)

    return closest


def usable(vectors: DataFrame, id_column: str, column: str) -> DataFrame:
    """Ids and vectors as doubles; leaves out null ids and vectors that are null, zero or hold anything not finite."""
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(column).cast("array<double>").alias("values"))
    return (rows.where("id is not null and values is not null")
            .where(F.forall("values", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))))
            .where(F.exists("values", lambda v: v != 0)))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, tables: int = 2, recall: float = 0.97, sample: int = 4000) -> DataFrame:
    """For each query its ``k`` nearest vectors found: query_id, rank from 1, vec_id and score.

    Both tables have an id and a vector, as ``usable`` returns them.  The score is the Euclidean distance in
    double precision; equal distances go to the smaller id, and a row is no neighbour of its
    own id.  The index is fitted on at most about ``sample`` rows and holds all of them.
    Buckets are compared in blocks, so a crowded one is spread over many tasks.  Vectors of
    another length than most take no part.  Empty tables give an empty result.
    """
    schema = "query_id long, rank int, vec_id long, score double"
    lengths = vectors.groupBy(F.size("values").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], schema)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = batch.column(1).flatten().to_numpy().reshape(len(batch), -1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([x.tobytes() for x in flat], pa.binary())], ["id", "vector"])

    same = F.size("values") == lengths.length
    share = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / (1 << 30) < min(1.0, sample / lengths["count"])
    drawn = vectors.where(same).where(share).limit(2 * sample).collect() or vectors.where(same).limit(1).collect()
    index = Index.fit(np.array([r["values"] for r in drawn]), lengths["count"], k, tables, recall)

    cell = "bucket long, id long, vector binary"
    rows, asked = (stored(x.where(same).mapInArrow(packed, "id long, vector binary").mapInArrow(_cells(index, probing), cell), "cells")
                   for x, probing in ((vectors, False), (queries, True)))
    blocks = (rows.groupBy("bucket").agg(F.ceil(F.count("*") / OCCUPANCY).cast("int").alias("row_blocks"))
              .join(asked.groupBy("bucket").agg(F.ceil(F.count("*") / QUERY_BLOCK).cast("int").alias("query_blocks")), "bucket"))
    blocks = stored(blocks, "blocks")

    def dealt(x: DataFrame, own: str, other: str) -> DataFrame:
        """Each row goes to one block of its own side, once for every block of the other side."""
        return (x.join(blocks, "bucket").withColumn(own, F.pmod(F.xxhash64("id"), F.col(f"{own}s")).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1)))
                .select("bucket", "row_block", "query_block", "id", "vector"))

    key = ["bucket", "row_block", "query_block"]
    found = (dealt(rows, "row_block", "query_block").groupBy(*key)
             .cogroup(dealt(asked, "query_block", "row_block").groupBy(*key))
             .applyInPandas(_closest(k), "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
