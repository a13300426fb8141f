"""Periodic runs against a brute-force search, and collapsed texts against a plain version."""

import numpy as np
import pytest

from circulo.llm import periodicruns

SCHEMA = "doc_id long, text string, runs string"


def plain_runs(x):
    """Every maximal run, found by comparing the sequence with itself at each distance."""
    found = {}
    for q in range(1, len(x) // 4 + 1):
        i = 0
        while i + q < len(x):
            j = i
            while j + q < len(x) and x[j] == x[j + q]:
                j += 1
            if j - i >= 3 * q:
                found.setdefault((i, j - i + q), q)
            i = max(j, i) + 1
    return sorted((start, length, q) for (start, length), q in found.items() if length >= 6)


def plain_collapse(words):
    runs = plain_runs(words)
    return " ".join(w for i, w in enumerate(words) if not any(s + q <= i < s + n for s, n, q in runs))


@pytest.mark.parametrize("seed", range(60))
def test_runs_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    parts = []
    for _ in range(12):
        unit = rng.integers(0, rng.choice([2, 3, 40]), rng.integers(1, rng.choice([4, 12, 40, 90])))
        # Units may repeat inside one another: runs of runs.
        unit = np.tile(unit, rng.integers(1, 7)) if rng.random() < 0.3 else unit
        parts += [np.tile(unit, rng.integers(1, 8))[:int(rng.integers(1, 500))], rng.integers(0, 50, rng.integers(0, 9))]
    x = np.concatenate(parts)
    hashes = periodicruns.ta.mix(x.astype(np.uint64) + np.uint64(1))
    assert [tuple(r) for r in periodicruns.periodic_runs(hashes).tolist()] == plain_runs(x.tolist())


def test_sequences_without_runs_or_values():
    assert len(periodicruns.periodic_runs(np.zeros(0, np.uint64))) == 0
    assert len(periodicruns.periodic_runs(np.arange(1000, dtype=np.uint64))) == 0
    assert periodicruns.periodic_runs(np.zeros(5, np.uint64)).tolist() == []


def test_collapsed_texts(spark):
    line = "the same line of nine words comes again here"
    texts = [None, "", " \n ", "one", "no no no no no no", "No no No no No no", f"start {line}\n{line}\n{line} {line}  {line} end",
             f"{line} {line} {line}", "a b " * 50_000 + "c", "x x x", "x x x", "é é é é é é é", " ".join([line, "and on"] * 5)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r for r in periodicruns.collapse_runs(docs.coalesce(1)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split()
        if len(words) < 1000:
            assert [tuple(r) for r in got[i].runs] == plain_runs(words)
            assert got[i].collapsed == plain_collapse(words)
    assert [tuple(r) for r in got[8].runs] == [(0, 100_000, 2)] and got[8].collapsed == "a b c"
    assert periodicruns.collapse_runs(docs.limit(0)).count() == 0
