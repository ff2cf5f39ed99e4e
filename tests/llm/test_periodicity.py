"""Periodic runs against a search of every period, on made-up words."""

from __future__ import annotations

import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from shoplens.llm import periodicity


def brute_force(words: list) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                if i - start >= max(12, 2 * period):
                    found.setdefault((start, i - start), period)
                start = i - period + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def repeated(seed: int, kinds: int) -> list[int]:
    """Words of a few kinds that repeat from some place on, now and then with one changed."""
    draw = random.Random(seed)
    words = [draw.randrange(kinds) for _ in range(draw.randrange(1, 150))]
    a = draw.randrange(len(words))
    p = 1 + draw.randrange(max(1, (len(words) - a) // 2))
    words = [w if i < a else words[a + (i - a) % p] for i, w in enumerate(words)]
    if seed % 2:
        words[draw.randrange(len(words))] = draw.randrange(kinds)
    return words


@settings(max_examples=400, deadline=None)
@given(st.integers(0, 10**6), st.sampled_from([1, 2, 3, 8, 50]))
def test_runs_equal_brute_force(seed, kinds):
    words = repeated(seed, kinds)
    found = [x.tolist() for x in periodicity.word_runs(np.array(words, np.int64))]
    assert sorted(zip(*found, strict=True)) == brute_force(words)


def test_next_number_in_a_range_of_places():
    values = np.random.default_rng(2).permutation(50)
    tree = periodicity.WaveletTree(values, 50)
    for low, high, least in [(0, 50, 20), (10, 30, 0), (5, 6, 50), (7, 7, 3), (20, 45, 33)]:
        smaller = tree.smaller(np.array([low]), np.array([high]), np.array([least]))
        assert smaller[0] == sum(values[low:high] < least)
        later = [v for v in values[low:high] if v >= least]
        if later:
            assert tree.successor(np.array([low]), np.array([high]), smaller)[0] == min(later)


def test_long_repetition_of_one_word():
    start, length, period = periodicity.word_runs(np.zeros(100_000, np.int64))
    assert (start.tolist(), length.tolist(), period.tolist()) == ([0], [100_000], [1])


def test_texts_of_a_table(spark):
    texts = [" ".join(map(str, repeated(i, 3))) for i in range(60)] + [None, "", " \t ", "a\x0bb\x1cc " * 9, "x " * 700_000, "y z " * 30]
    rows = [(i, t, "old", None) for i, t in enumerate(texts)] + [(3, texts[3], "old", None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, runs string, extra string").repartition(3)
    found = periodicity.periodic_runs(docs).collect()
    assert len(found) == len(rows)
    for row in found:
        assert row.text == texts[row.doc_id]
        if len(row.text or "") > 10**6:
            assert row.collapsed == "x" and [tuple(r) for r in row.runs] == [(0, 700_000, 1)]
            continue
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        runs = brute_force(words)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert sorted(map(tuple, row.runs)) == runs
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert periodicity.periodic_runs(docs.limit(0)).count() == 0
