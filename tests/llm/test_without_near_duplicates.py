"""One document of each class of near duplicates stays."""

from __future__ import annotations

from shoplens.llm.jaccard_join import without_near_duplicates


def test_repeated_rows_and_ids(spark):
    first, second, third = (" ".join(f"{w}{i}" for i in range(80)) for w in "abc")
    rows = [(1, first), (1, first), (2, f"{first} end"), (3, second), (3, first), (4, third), (None, third), (5, None), (6, "")]
    table = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, class_id string")
    got = without_near_duplicates(table)
    assert got.columns == table.columns
    left = sorted(((r.doc_id or 0, r.text) for r in got.collect()), key=str)
    assert left == sorted([(1, first), (3, second), (3, first), (4, third), (0, third), (5, None)], key=str)
    assert without_near_duplicates(table.limit(0)).count() == 0
