"""Language identification by the nearest of several centroids per language."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from circulo.llm import textarrays as ta

DIMENSIONS = 1 << 12
BLOCK = 256
UNKNOWN = "und"
PREDICTION = "lang string, score double, rejected boolean"

_letter = np.full(256, 0x20, np.uint8)
_letter[0x80:] = np.arange(0x80, 0x100)
_letter[97:123] = _letter[65:91] = np.arange(97, 123)
_hash = (ta.randoms(3 * 256, 5) >> np.uint64(40)).astype(np.uint32).reshape(3, 256)[:, _letter]


def ngram_counts(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Blocks of at most 256 texts: index of the first, and counts of the texts' hashed byte trigrams.

    Letters are lower-cased and everything else in ASCII is one sign between words.
    """
    for piece in ta.pieces(column):
        d = piece.data
        gram = ((_hash[0][d[:-2]] + _hash[1][d[1:-1]] + _hash[2][d[2:]]) % DIMENSIONS) if len(d) > 2 else np.zeros(0, np.uint32)
        gram = gram.astype(np.int64)
        ends = piece.offsets.tolist()
        for at in range(0, piece.count, BLOCK):
            rows = range(at, min(piece.count, at + BLOCK))
            yield piece.first + at, np.array([np.bincount(gram[ends[i]:max(ends[i], ends[i + 1] - 2)], minlength=DIMENSIONS) for i in rows], np.float32)


def weighted(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Unit vectors of (1 + log count) * idf; a text without trigrams stays zero."""
    x = np.log1p(counts) * idf
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def closeness(cosine: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A cosine made comparable between short and long texts.

    A few trigrams can only cover a small part of a centroid, however typical they are.
    """
    kinds = (counts > 0).sum(1)
    return cosine / np.sqrt(np.maximum(kinds, 1) / (kinds + 200))


@dataclass
class LanguageModel:
    """Centroids with their languages, and the closeness below which each rejects a text."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    least: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        if not self.languages:
            n = len(texts)
            return pa.StructArray.from_arrays([pa.array([UNKNOWN] * n, pa.string()), pa.array(np.zeros(n)), pa.array(np.zeros(n, bool))], ["lang", "score", "rejected"])
        lang: list[str] = []
        score: list[np.ndarray] = [np.zeros(0)]
        rejected: list[np.ndarray] = [np.zeros(0, bool)]
        for _, counts in ngram_counts(texts):
            near = weighted(counts, self.idf) @ self.centroids.T
            best = near.argmax(1)
            cosine = near[np.arange(len(best)), best]
            lang += [self.languages[i] for i in best.tolist()]
            score.append(np.clip(cosine, 0, 1).astype(float))
            rejected.append(closeness(cosine, counts) < self.least[best])
        has = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False)
        return pa.StructArray.from_arrays([
            pc.if_else(has, pa.array(lang, pa.string()), UNKNOWN), pc.if_else(has, pa.array(np.concatenate(score)), 0.0),
            pc.or_(pa.array(np.concatenate(rejected)), pc.invert(has))], ["lang", "score", "rejected"])

    def column(self, text: str | Column) -> Column:
        """A struct of lang, score and rejected for a text column.

        ``lang`` is the nearest learned language, or ``und`` for a text that is null or has no
        letter; such a text is rejected, as is one too far from every centroid.  A model that
        had no language to learn from answers ``und`` and rejects nothing.
        """
        @F.arrow_udf(PREDICTION)
        def predict(texts: pa.Array) -> pa.Array:
            return self.predict(texts)

        return predict(text)


def _cluster(x: np.ndarray, clusters: int, steps: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means from spread-out starts; returns the centroids and each row's nearest."""
    centres = x.mean(0, keepdims=True)
    while len(centres) < min(clusters, len(x)):
        centres = np.vstack([centres, x[(x @ centres.T).max(1).argmin()]])
    for _ in range(steps):
        nearest = (x @ centres.T).argmax(1)
        centres = np.array([x[nearest == i].mean(0) if (nearest == i).any() else centres[i] for i in range(len(centres))])
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)
    return centres.astype(np.float32), (x @ centres.T).argmax(1)


def train(labelled: DataFrame, sample: int = 300, clusters: int = 4, slack: float = 0.5) -> LanguageModel:
    """Learn from the columns text and lang.

    N-gram document frequencies cover every labelled text.  The centroids are fitted on at
    most ``sample`` different texts of each language, those with the lowest hashes.  A
    centroid rejects texts whose closeness is under ``slack`` times the lowest of its own sample.
    """
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")

    def frequency(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(DIMENSIONS, np.int64)
        for batch in batches:
            for _, counts in ngram_counts(batch.column(0)):
                total += (counts > 0).sum(0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(DIMENSIONS)), pa.array(total)], ["gram", "texts"])

    known = labelled.count()
    if not known:
        return LanguageModel(np.zeros(DIMENSIONS, np.float32), np.zeros((0, DIMENSIONS), np.float32), [], np.zeros(0))
    counted = labelled.select("text").mapInArrow(frequency, "gram long, texts long").groupBy("gram").agg(F.sum("texts").alias("texts"))
    texts = np.zeros(DIMENSIONS)
    for r in counted.collect():
        texts[r.gram] = r.texts
    idf = np.log((1 + known) / (1 + texts)) + 0.1

    # Copies of a text count once, however many there are.
    keyed = labelled.withColumn("key", F.xxhash64("text"))
    lowest = Window.partitionBy("lang").orderBy("key")
    ranked = keyed.select("lang", "key").distinct().withColumn("place", F.row_number().over(lowest)).where(F.col("place") <= sample)
    limits = F.create_map(*[F.lit(x) for r in ranked.groupBy("lang").agg(F.max("key").alias("last")).collect() for x in (r.lang, r["last"])])
    drawn = keyed.where(F.col("key") <= limits[F.col("lang")]).groupBy("lang", "key").agg(F.first("text").alias("text")).select("text", "lang")

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, counts in ngram_counts(batch.column(0)):
                rows = pa.array([x.tobytes() for x in counts.astype(np.float32)], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(1).slice(at, len(counts)), rows], ["lang", "counts"])

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("counts").drop_duplicates("counts")
        counts = np.frombuffer(b"".join(rows["counts"]), np.float32).reshape(-1, DIMENSIONS)
        x = weighted(counts, idf)
        centres, nearest = _cluster(x, clusters)
        near = closeness((x * centres[nearest]).sum(1), counts)
        low = [float(near[nearest == i].min(initial=1)) for i in range(len(centres))]
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "centre": [c.tobytes() for c in centres], "low": low})

    fitted = (drawn.mapInArrow(vectors, "lang string, counts binary").groupBy("lang")
              .applyInPandas(fit, "lang string, centre binary, low double").orderBy("lang", "centre").collect())
    return LanguageModel(idf.astype(np.float32), np.array([np.frombuffer(r.centre, np.float32) for r in fitted]),
                         [r.lang for r in fitted], slack * np.array([r.low for r in fitted]))


def held_out() -> Column:
    """True for a quarter of all doc_id values, fixed by checksum; these are never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def identify(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, held_out, lang_pred, score and rejected.

    The model learns from the documents that are not held out and have a language.  If there
    are none, every language is ``und``.
    """
    model = train(docs.where(~held_out()))
    guess = docs.select("doc_id", held_out().alias("held_out"), model.column("text").alias("guess"))
    return guess.select("doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), "guess.score", "guess.rejected")
