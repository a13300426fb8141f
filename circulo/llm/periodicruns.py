"""Stretches of text that repeat a few words over and over, found from locally consistent positions.

At each dyadic scale, positions are selected by the hashes of the words that follow them, so
equal contexts select the same positions (a string synchronising set).  In a run with a period
of about that scale, a selected position therefore meets its own context again one period
later, and the pair proposes the period.  Stretches with much smaller periods select nothing;
they are known from the smaller scales, and the smallest periods are compared directly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from circulo.llm import textarrays as ta

#: A run repeats its period at least so often, and has at least so many words.
TIMES, RUN_WORDS = 4, 6
#: Periods up to this one are compared directly; it is also the first scale.
DIRECT = 8
RUNS = "array<struct<start: long, length: long, period: long>>"
_NONE = np.uint64(2**64 - 1)


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading values of two arrays agree."""
    n, at, step = min(len(a), len(b)), 0, 64
    while at < n:
        to = min(n, at + step)
        differ = a[at:to] != b[at:to]
        if differ.any():
            return at + int(differ.argmax())
        at, step = to, 2 * step
    return n


def _direct(x: np.ndarray, period: int) -> np.ndarray:
    """Runs with one given period, as rows (start, length, period)."""
    edges = np.diff(np.concatenate([[0], x[:-period] == x[period:], [0]]).astype(np.int8))
    start = np.flatnonzero(edges == 1)
    length = np.flatnonzero(edges == -1) - start + period
    full = length >= TIMES * period
    return np.column_stack([start[full], length[full], np.full(int(full.sum()), period)])


def selected(context: np.ndarray, scale: int, runs: np.ndarray) -> np.ndarray:
    """Positions chosen by the hashes ``context`` of the ``scale`` words from each position on.

    A position is chosen when the lowest hash among it and the ``scale`` next ones is at either
    end.  That depends on the next 2 * ``scale`` words only, and of ``scale`` neighbours at
    least one is chosen.  Contexts inside ``runs`` with periods up to a quarter of the scale are left out.
    """
    rank = context.copy()
    dull = runs[(runs[:, 2] * 4 <= scale) & (runs[:, 1] >= scale)]
    cover = np.zeros(len(rank) + 1, np.int64)
    np.add.at(cover, dull[:, 0], 1)
    np.add.at(cover, dull[:, 0] + dull[:, 1] - scale + 1, -1)
    rank[np.cumsum(cover)[:-1] > 0] = _NONE
    lowest, width = rank, 1
    while width < scale:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    lowest = np.minimum(lowest[:-1], lowest[1:])
    return np.flatnonzero(((lowest == rank[:len(lowest)]) | (lowest == rank[scale:])) & (lowest != _NONE))


def _proposed(x: np.ndarray, place: np.ndarray, context: np.ndarray, scale: int) -> np.ndarray:
    """Runs whose period is the distance of two neighbouring selected places with equal contexts."""
    order = np.argsort(context, kind="stable")
    place, context = place[order], context[order]
    period = np.diff(place)
    pairs = (context[1:] == context[:-1]) & (period >= scale) & (period <= 2 * scale)
    period, place = period[pairs], place[:-1][pairs]
    order = np.lexsort((place, period))
    found, last, end = [], 0, 0
    for q, i in zip(period[order].tolist(), place[order].tolist()):
        if q == last and i < end:
            continue
        start = i - _agreeing(x[:i][::-1], x[:i + q][::-1])
        last, end = q, i + _agreeing(x[i:], x[i + q:])
        if end - start >= (TIMES - 1) * q:
            found.append((start, end - start + q, q))
    return np.array(found, np.int64).reshape(-1, 3)


def periodic_runs(x: np.ndarray, longest: int | None = None) -> np.ndarray:
    """All maximal runs of 64-bit values as rows (start, length, smallest period), by start and period.

    ``longest`` bounds the length of a run where that is known.
    """
    longest = min(longest or len(x), len(x))
    runs = np.concatenate([np.zeros((0, 3), np.int64), *(_direct(x, q) for q in range(1, min(DIRECT, longest // TIMES) + 1))])
    context, scale = x, 1
    while TIMES * scale <= longest:
        double = ta.mix(context[:-scale] * np.uint64(0x9E3779B97F4A7C15) + context[scale:])
        if scale >= DIRECT:
            place = selected(context, scale, runs)
            runs = np.concatenate([runs, _proposed(x, place, double[place], scale)])
        context, scale = double, 2 * scale
    # A stretch also repeats with multiples of its period: the smallest one counts.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(1)
    runs = runs[new & (runs[:, 1] >= RUN_WORDS)]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in ta.pieces(batch.column(1)):
            w = ta.words(piece, lower=False)
            # Each text is followed by a value of its own, so no run goes on in the next text.
            first = np.searchsorted(w.text, np.arange(piece.count + 1))
            begin = first + np.arange(piece.count + 1)
            x = ta.randoms(len(w.hash) + piece.count + 1, 23)
            at = np.arange(len(w.hash)) + w.text
            x[at] = w.hash
            runs = periodic_runs(x, int(np.diff(first).max()))
            repeats = np.zeros(len(x) + 1, np.int64)
            np.add.at(repeats, runs[:, 0] + runs[:, 2], 1)
            np.add.at(repeats, runs[:, 0] + runs[:, 1], -1)
            keep = np.cumsum(repeats)[at] == 0
            texts = [b" ".join(compress(piece.data[a:b].tobytes().split(), keep[i:j])) for a, b, i, j in
                     zip(piece.offsets[:-1].tolist(), piece.offsets[1:].tolist(), first[:-1].tolist(), first[1:].tolist())]
            owner = np.searchsorted(begin, runs[:, 0], "right") - 1
            rows = pa.StructArray.from_arrays([pa.array(runs[:, 0] - begin[owner]), pa.array(runs[:, 1]), pa.array(runs[:, 2])], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(piece.first, piece.count),
                pa.ListArray.from_arrays(np.searchsorted(owner, np.arange(piece.count + 1)).astype(np.int32), rows),
                pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, runs and ``collapsed``, the text with every run cut to its first period.

    A run is a stretch of at least 6 consecutive words that repeats its first ``period`` words
    at least 4 times in all, as long as it goes; its last repetition may be cut short.  Words
    are what white space separates, compared as they are, and ``start`` and ``length`` count
    them.  ``collapsed`` joins the words that are left by single spaces.  Null and blank texts
    have no runs and an empty result.  Repeated rows are handled one by one.
    """
    return docs.select("doc_id", "text").mapInArrow(_collapsed, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, runs {RUNS}, collapsed string")
