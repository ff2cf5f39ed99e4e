"""Exact duplicates against a plain grouping in Python, with common texts and odd rows."""

from __future__ import annotations

import collections
import hashlib

import pytest

from shoplens.llm import exact_dedup

FIELDS = "doc_id long, text string, digest string, kept string, winner int"


@pytest.fixture(scope="module")
def rows():
    """A text with a third of all rows, small groups, null and empty texts, null and repeated ids."""
    found = [(i, "the common text", "x", None, i) for i in range(0, 900, 3)]
    found += [(i, f"text {i // 6}", None, "no", 1) for i in range(1, 900, 3)]
    found += [(i, f"Text {i}", None, "no", 1) for i in range(2, 900, 3)]
    found += [(1000, None, None, None, None), (1001, "", None, None, None), (None, "", None, None, None), (None, "alone", None, None, None)]
    return found + [(1002, "twice", "a", "b", 1)] * 2 + [(897, "the common text", "x", None, 897)]


@pytest.mark.parametrize("counters", [8, 4096])
def test_groups_equal_brute_force(spark, rows, counters):
    groups = collections.defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[text or ""].append(-1 if doc_id is None else doc_id)
    found = exact_dedup.duplicate_groups(spark.createDataFrame(rows, FIELDS).repartition(7), counters=counters).collect()
    keep = {hashlib.sha256(t.encode()).hexdigest(): (max(ids), len(ids)) for t, ids in groups.items()}
    assert len(found) == len(rows)
    assert all((-1 if r.keep_id is None else r.keep_id, r.group_size) == keep[r.text_sha256] for r in found)
    kept = [(r.text_sha256, -1 if r.doc_id is None else r.doc_id) for r in found if r.kept]
    assert sorted(kept) == sorted((digest, top) for digest, (top, _) in keep.items())


def test_kept_rows_are_whole(spark, rows):
    docs = spark.createDataFrame(rows, FIELDS).repartition(5)
    left = exact_dedup.without_exact_duplicates(docs, counters=8)
    groups = exact_dedup.duplicate_groups(docs, counters=8).where("kept")
    assert left.columns == docs.columns
    assert sorted(str(r.doc_id) for r in left.collect()) == sorted(str(r.doc_id) for r in groups.collect())
    assert set(map(tuple, left.collect())) <= set(rows)


def test_very_common_digests_are_always_found(spark):
    common = spark.range(3000).selectExpr("if(id % 3 = 0, 'often', cast(id as string)) as digest")
    assert "often" in {r.digest for r in exact_dedup.common_digests(common.repartition(9), 16).collect()}


def test_empty_table(spark):
    none = spark.createDataFrame([], FIELDS)
    assert exact_dedup.duplicate_groups(none).count() == 0
    assert exact_dedup.without_exact_duplicates(none).count() == 0
