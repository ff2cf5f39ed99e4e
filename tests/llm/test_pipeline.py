"""Every stage of the corpus pipeline on odd rows: nulls, repeated rows, no rows, and columns named like an operator's own."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

WORDS = "the of and to in that is river stone light walks under seven green hills while nobody counts old paper boats again".split()
FIELDS = "doc_id long, text string, source string, n_chars long, kept string, size string, redacted string, class_id string"
# Made up for the test.
KEY = "Zx81kQ9rT2vLw7Bn"


def article(seed: int, n: int = 200) -> str:
    draw = random.Random(seed)
    return ". ".join(" ".join(draw.choice(WORDS) for _ in range(10)) for _ in range(n // 10)) + "."


@pytest.fixture(scope="module")
def docs(spark):
    texts = [article(i) for i in range(12)]
    texts[3] += f' password = "{KEY}"'
    texts += [None, "", "too short", texts[0], article(99, 20_000)]
    rows = [(i, t, None if i == 5 else f"s{i % 3}", None if t is None else len(t), "k", "z", "r", "c") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[1], (None, article(50), "s1", None, "k", "z", "r", "c")], FIELDS)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stages_return_documents(spark, docs, name, stage):
    got = stage(spark, docs, "")
    assert got.columns == docs.columns
    assert {(r.kept, r.size, r.redacted, r.class_id) for r in got.collect()} == {("k", "z", "r", "c")}
    assert stage(spark, docs.limit(0), "").count() == 0


def test_what_each_stage_does(spark, docs):
    stages = dict(corpus_pipeline.STAGES)
    good = sorted((r.doc_id for r in stages["quality rules"](spark, docs, "").collect()), key=str)
    # 16 is long but repeats most of its runs of three words.
    assert good == sorted([*range(12), 1, 15, None], key=str)
    left = sorted((r.doc_id for r in stages["near duplicates"](spark, docs, "").collect()), key=str)
    # Texts without words are one class, and 15 has the text of 0.
    assert left == sorted([*range(13), 14, 16, None], key=str)
    before = {r.doc_id: r.text for r in docs.collect()}
    after = {r.doc_id: r.text for r in stages["secrets"](spark, docs, "").collect()}
    assert KEY not in after[3] and {i for i in before if (before[i] or "") != (after[i] or "")} == {3}


def test_all_stages_in_turn(spark, docs, scratch):
    docs.write.parquet(os.path.join(scratch, "documents.parquet"))
    pieces = corpus_pipeline.run(spark, scratch).collect()
    placed = sorted((p.sequence_id, p.offset, p.length) for p in pieces)
    for (sequence, offset, length), following in zip(placed, placed[1:]):
        assert following[:2] == (sequence, offset + length) or following[1] == 0
    assert {p.doc_id for p in pieces} <= {*range(12), None} and len(pieces) > 5
