"""Exact copies against a plain grouping, with frequent and rare texts, nulls and repeated rows."""

import hashlib
import re

import pytest

from circulo.llm import exactduplicates

SCHEMA = "doc_id long, text string, keep_id string, digest int"


def documents(spark, rows):
    """The last two columns only have names that clash."""
    return spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(5)


def plain(rows):
    def fold(text):
        return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")

    groups = {}
    for doc_id, text in rows:
        groups.setdefault(fold(text), []).append(doc_id)
    ids = {text: max((i for i in found if i is not None), default=None) for text, found in groups.items()}
    return sorted((str(i), str(ids[fold(t)]), len(groups[fold(t)]), i == ids[fold(t)], hashlib.sha256(fold(t).encode()).hexdigest()) for i, t in rows)


ROWS = ([(i, "Often Seen" if i % 2 else "often seen") for i in range(300)] + [(i, f"Once {i}") for i in range(300, 700)]
        + [(i, f"É pair {i // 2}") for i in range(700, 760)] + [(760, "é pair 350"), (761, None), (762, ""), (763, " "), (None, "x"), (None, "Once 300")]
        + [(764, "Twice"), (764, "Twice"), (765, "long " * 300_000)])


@pytest.mark.parametrize("counters", [1, 3, 40, 4095])
def test_copies_match_a_plain_grouping(spark, counters):
    got = exactduplicates.exact_copies(documents(spark, ROWS), counters)
    assert got.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted((str(r[0]), str(r[1]), *r[2:]) for r in got.collect()) == plain(ROWS)


def test_only_frequent_digests_are_broadcast(spark):
    digests = spark.createDataFrame([(i, bytes([i % 7 if i % 3 else 99])) for i in range(900)], "doc_id long, digest binary").repartition(6)
    assert [tuple(r) for r in exactduplicates.frequent(digests, 4).collect()] == [(bytes([99]), 897, 300)]


def test_documents_that_stay_keep_their_columns(spark):
    docs = documents(spark, [r for r in ROWS if r[0] not in (None, 764)])
    kept = exactduplicates.without_copies(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.select("doc_id").collect()} == {r.doc_id for r in exactduplicates.exact_copies(docs).where("kept").collect()}


def test_an_empty_table_has_no_copies(spark):
    assert exactduplicates.exact_copies(documents(spark, ROWS).limit(0)).count() == 0
