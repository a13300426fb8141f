"""The manifest against a plain Merkle tree, with several layers of blocks."""

from hashlib import sha256

import pytest

from circulo.llm import manifest
from circulo.llm.manifest import Manifest

SCHEMA = "doc_id long, source string, text string, digest int, place string"
COLUMNS = ["doc_id", "source", "text"]


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def climb(nodes):
    """The root over some digests and every leaf's siblings on the way, left to right."""
    at, proofs = list(range(len(nodes))), [""] * len(nodes)
    while len(nodes) > 1:
        runs = [nodes[i:i + 3] for i in range(0, len(nodes), 3)]
        proofs = [p + "".join(runs[i // 3][:i % 3] + runs[i // 3][i % 3 + 1:]) for p, i in zip(proofs, at)]
        at, nodes = [i // 3 for i in at], [digest(*run) for run in runs]
    return nodes[0], proofs


def plain(rows):
    """By row: leaf, subroot, root and the digests on the way."""
    groups = {}
    for r in sorted(rows, key=lambda r: (r[0] is not None, r[0], digest(*map(field, r)))):
        groups.setdefault(r[1], []).append(r)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    tops = {s: climb([digest(*map(field, r)) for r in groups[s]]) for s in names}
    root, over = climb([tops[s][0] for s in names])
    return {r: (digest(*map(field, r)), tops[s][0], root, tops[s][1][i] + over[names.index(s)]) for s in names for i, r in enumerate(groups[s])}


def documents(spark, rows):
    return spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA).repartition(7)


@pytest.fixture(params=[2, 3, 7])
def levels(request, monkeypatch):
    monkeypatch.setattr(manifest, "LEVELS", request.param)
    monkeypatch.setattr(manifest, "BLOCK", 3 ** (request.param - 1))


ROWS = ([(i, "big", f"text\n{i}") for i in range(100)] + [(i, f"s{i}", "é") for i in range(100, 112)]
        + [(200, None, "x"), (201, "", "x"), (202, None, None), (203, "é", ""), (204, "z", "y"), (None, "z", "w")])


def test_digests_match_a_plain_tree(spark, levels):
    docs = documents(spark, ROWS)
    want = plain(ROWS)
    got = Manifest.of(docs, COLUMNS).check(docs).collect()
    assert len(got) == len(ROWS) and all(r.verified and r.folded_root == r.root for r in got)
    assert sorted((r.leaf, r.subroot, r.root, "".join(p.left + p.right for p in r.proof)) for r in got) == sorted(want.values())


def test_changed_missing_and_added_rows_fail(spark):
    held = Manifest.of(documents(spark, ROWS), COLUMNS)
    now = [(i, s, "changed" if i == 7 else t) for i, s, t in ROWS if i != 8] + [(999, "big", "new")]
    got = {r.doc_id: r for r in held.check(documents(spark, now)).collect()}
    assert {i for i, r in got.items() if not r.verified} == {7, 8, 999}
    assert got[7].folded_root != held.root and got[8].folded_root is None and got[999].leaf is None


def test_repeated_rows_and_single_and_empty_tables(spark):
    rows = [(1, "a", "x"), (1, "a", "x"), (1, "a", "y")]
    got = Manifest.of(documents(spark, rows), COLUMNS).check(documents(spark, rows[::-1])).collect()
    assert len(got) == 3 and all(r.verified for r in got)
    one = Manifest.of(documents(spark, rows[:1]), COLUMNS)
    assert one.root == digest(*map(field, rows[0])) and one.check(documents(spark, rows[:1])).first().proof == []
    none = Manifest.of(documents(spark, rows).limit(0), COLUMNS)
    assert none.root is None and not none.check(documents(spark, rows[:1])).first().verified


def test_blocks_are_laid_out_by_halves():
    where = manifest.addresses(4)
    assert sorted(i for level in where for i in level) == list(range(manifest.size(4)))
    # Two levels on top take four places, and each subtree below them the next four.
    assert [level[:4].tolist() for level in where] == [[0], [1, 2, 3], [4, 8, 12, 16], [5, 6, 7, 9]]
