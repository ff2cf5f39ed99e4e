"""Churn model: exact stratified split, weights, learning a planted signal, save and load."""

from __future__ import annotations

import random

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from shoplens.plans import churn, evaluation, model, retention


@pytest.fixture(scope="module")
def planted(spark):
    """Made-up accounts whose churn depends on frequency and spend (recency is noise)."""
    rng = random.Random(11)
    rows = []
    for i in range(600):
        label = 1 if i % 3 else 0
        freq = rng.randint(1, 3) if label else rng.randint(3, 8)
        spend = rng.uniform(10, 200) if label else rng.uniform(150, 900)
        review = None if i % 17 == 0 else rng.uniform(1, 5)
        rows.append((f"c{i:04d}", rng.randint(0, 400), freq, spend, review, rng.uniform(20, 300), rng.uniform(1, 6), rng.uniform(-5, 5), label))
    schema = "customer_id string, recency_days bigint, frequency bigint, monetary_value double, avg_review_score double, avg_payment_value double, avg_installments double, avg_delivery_delay double, churn int"
    return spark.createDataFrame(rows, schema)


def test_split_sizes_are_exact_and_stable(spark, planted):
    a = model.stratified_split(planted)
    b = model.stratified_split(planted.repartition(5))
    counts = {(r["churn"], r["split"]): r["count"] for r in a.groupBy("churn", "split").count().collect()}
    assert counts[(0, "test")] == int(0.2 * 200 + 0.5) and counts[(1, "test")] == int(0.2 * 400 + 0.5)
    assert sorted(a.select("customer_id", "split").collect()) == sorted(b.select("customer_id", "split").collect())


def test_class_weights(spark, planted):
    w = {r["churn"]: (r["train_rows"], r["weight"]) for r in model.class_weights(model.stratified_split(planted)).collect()}
    assert w[0] == (160, 1.0) and w[1][0] == 320 and w[1][1] == 0.5


def test_planted_signal_is_learned_and_model_round_trips(spark, planted, scratch):
    fitted, split = model.train(planted, model.BoostParams(rounds=10, max_depth=3))
    scored = model.score(fitted, planted).join(split.select("customer_id", "split"), "customer_id")
    test = scored.where("split = 'test'")
    assert evaluation.roc_auc(test).collect()[0]["auc"] > 0.8
    assert scored.where((F.col("churn_probability") < 0) | (F.col("churn_probability") > 1)).count() == 0
    importances = model.feature_importance(fitted)
    assert abs(sum(v for _, v in importances) - 1.0) < 1e-9
    assert "recency_days" not in {k for k, _ in importances}
    fitted.write().overwrite().save(f"{scratch}/m")
    again = model.score(PipelineModel.load(f"{scratch}/m"), planted.repartition(3))
    a = {r["customer_id"]: r["churn_probability"] for r in model.score(fitted, planted).collect()}
    b = {r["customer_id"]: r["churn_probability"] for r in again.collect()}
    assert a == b


def test_holdout_metrics_by_hand(spark):
    rows = [("train", 1, 0.9), ("train", 0, 0.2), ("train", 0, 0.7), ("test", 1, 0.8), ("test", 1, 0.4), ("test", 0, 0.1), ("test", 0, 0.6), ("test", 0, 0.3)]
    scored = spark.createDataFrame([(f"c{i}", *r) for i, r in enumerate(rows)], "customer_id string, split string, churn int, churn_probability double")
    got = {r["metric"]: r["value"] for r in model.holdout_metrics(scored).collect()}
    want = {
        "train_accuracy": 2 / 3, "test_accuracy": 3 / 5,
        "precision_0": 2 / 3, "recall_0": 2 / 3, "f1_0": 2 / 3, "support_0": 3,
        "precision_1": 1 / 2, "recall_1": 1 / 2, "f1_1": 1 / 2, "support_1": 2,
        "macro_f1": 7 / 12, "weighted_f1": 3 / 5, "test_auc": 5 / 6,
    }
    assert got == pytest.approx(want, abs=1e-4)


def test_batch_scoring_uses_the_newest_model(spark, planted, tiny, monkeypatch):
    model.trained_model(spark, planted, model.BoostParams(rounds=2, max_depth=2))
    newest = model.trained_model(spark, planted, model.BoostParams(rounds=3, max_depth=2))
    assert model.newest_model(spark) == newest.path

    def no_training(*_):
        raise AssertionError("a saved model exists")

    monkeypatch.setattr(model, "train", no_training)
    features = churn.features_from(spark, tiny)
    want = {r["customer_id"]: r["churn_probability"] for r in model.score(newest.model, features).collect()}
    got = model.churn_batch_scoring(spark, tiny)
    assert got.columns == ["customer_id", "churn_probability", "churn_risk"]
    assert {r["customer_id"]: r["churn_probability"] for r in got.collect()} == want


def test_published_scores_join_the_features(spark, planted):
    published = planted.where("customer_id < 'c0010'").selectExpr("customer_id", "0.5D AS churn_probability", "'Medium' AS churn_risk", "frequency")
    joined = retention.with_predictions(planted.withColumn("churn_risk", F.lit("old")), published.union(published.limit(3)))
    assert joined.count() == 10 and set(joined.columns) == {*planted.columns, "churn_probability", "churn_risk"}
    assert {r["churn_risk"] for r in joined.collect()} == {"Medium"}


def test_cross_validation_marks_the_best_setting(spark, planted):
    rows = model.cross_validate(planted, depths=(2,), rounds=(1, 4), k=2, parallelism=4).collect()
    assert [(r["max_depth"], r["rounds"]) for r in rows] == [(2, 1), (2, 4)]
    best = max(rows, key=lambda r: (r["mean_auc"], -r["rounds"]))
    assert [r["chosen"] for r in rows] == [r is best for r in rows] and best["mean_auc"] > 0.8


def test_one_fit_serves_every_number_of_rounds(spark, planted, monkeypatch):
    settings, original = [], model.boosted_trees
    monkeypatch.setattr(model, "boosted_trees", lambda params: settings.append(params.rounds) or original(params))
    model.cross_validate(planted, depths=(1, 2), rounds=(1, 3), k=2)
    assert settings == [3] * 4


def test_first_trees_are_those_of_a_shorter_training(spark, planted):
    (long, split), (short, _) = (model.train(planted, model.BoostParams(rounds=n, max_depth=3)) for n in (5, 2))
    rows = PipelineModel(stages=long.stages[:-1]).transform(split)
    first, whole = (sorted(r["margin"] for r in model.margin_after(m.stages[-1], rows, 2).collect()) for m in (long, short))
    assert first == pytest.approx(whole, abs=1e-12) and len(set(first)) > 4


def test_models_are_compared_on_one_split(spark, planted):
    rows = model.compare_models(planted, model.BoostParams(rounds=3, max_depth=2)).collect()
    assert [r["model"] for r in rows] == ["logistic_regression", "random_forest", "boosted_trees"]
    assert all(r["test_auc"] > 0.8 and r["test_accuracy"] > 0.7 for r in rows)


def test_scaled_inputs_have_training_mean_zero(spark, planted):
    split = model.stratified_split(planted)
    scaled = model.scaled_features(planted, split).where("split = 'train'")
    means = scaled.agg(*[F.avg(c).alias(c) for c in churn.MODEL_INPUTS]).collect()[0]
    assert all(abs(means[c]) < 1e-9 for c in churn.MODEL_INPUTS)
    assert scaled.where(F.col("avg_review_score").isNull()).count() == 0


def test_split_is_disjoint_and_complete(spark, planted):
    split = model.stratified_split(planted.repartition(7))
    assert split.count() == planted.count()
    assert split.select("customer_id").distinct().count() == planted.count()
    assert {r["split"] for r in split.select("split").distinct().collect()} == {"train", "test"}


def test_trees_learn_equal_rows_together(spark, monkeypatch):
    """Made-up rows: 900 of one kind, 90 of another and 10 single ones."""
    kind = F.when(F.col("id") < 900, -1).when(F.col("id") < 990, -2).otherwise(F.col("id")).cast("double")
    rows = spark.range(1000).select(F.lit(1.0).alias("label"), F.lit(0.5).alias("weight"), *[kind.alias(c) for c in model.RANGES])
    assert model.equal_rows(rows).count() == 1000
    monkeypatch.setattr(model, "PIECES", 20)
    found = [(r["ranges"][0], r["weight"]) for r in model.equal_rows(rows).collect()]
    assert len(found) == 18 + 2 + 10 and sum(w for _, w in found) == pytest.approx(500)
    assert max(w for _, w in found) <= 25 and sum(w for k, w in found if k == -1) == pytest.approx(450)


def test_ranges_of_an_input():
    assert model.range_limits([1, 1, 1, 2, 5]) == [1.5, 3.5]
    assert model.range_limits([7, 7]) == []
    # one value holds half of the rows, and the others still share the remaining ranges
    limits = model.range_limits([0] * 500 + list(range(1, 501)))
    assert len(limits) == 31 and limits[0] == 0.5 and max(b - a for a, b in zip(limits, limits[1:])) <= 18


def test_trees_split_inputs_at_limits(spark, planted):
    """Ranges are ordered, so every split compares with a limit and none picks a set of ranges."""
    fitted, _ = model.train(planted, model.BoostParams(rounds=3, max_depth=3))
    rules = fitted.stages[-1].toDebugString
    assert "<=" in rules and " in {" not in rules
