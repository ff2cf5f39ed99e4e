"""Score evaluation: the hand case and brute-force pair counting."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from shoplens.plans import evaluation


def test_hand_case(spark):
    df = spark.createDataFrame([(0, 0.2), (0, 0.4), (1, 0.4), (1, 0.9)], "churn int, churn_probability double")
    pred = evaluation.with_prediction(df)
    report = {r["class_label"]: r for r in evaluation.classification_report(pred).collect()}
    assert report["accuracy"]["precision"] == 0.75
    assert (report["1"]["precision"], report["1"]["recall"]) == (1.0, 0.5)
    assert evaluation.roc_auc(df).collect()[0]["auc"] == 0.875
    cm = {(r["churn"], r["prediction"]): r["customers"] for r in evaluation.confusion_matrix(pred).collect()}
    assert cm == {(0, 0): 2, (0, 1): 0, (1, 0): 1, (1, 1): 1}


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 1), st.integers(0, 4)), min_size=2, max_size=40))
def test_auc_equals_pair_count(spark, rows):
    df = spark.createDataFrame([(y, s / 4) for y, s in rows], "churn int, churn_probability double").repartition(3)
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    got = evaluation.roc_auc(df).collect()[0]
    assert (got["positives"], got["negatives"]) == (len(pos), len(neg))
    if pos and neg:
        pairs = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
        assert abs(got["auc"] - pairs / (len(pos) * len(neg))) < 1e-12
    else:
        assert got["auc"] is None


def test_undefined_ratios_are_zero(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.2)], "churn int, churn_probability double")
    report = {r["class_label"]: r for r in evaluation.classification_report(evaluation.with_prediction(df)).collect()}
    assert (report["1"]["precision"], report["1"]["recall"], report["1"]["f1"], report["1"]["support"]) == (0.0, 0.0, 0.0, 0)
    random.seed(0)
