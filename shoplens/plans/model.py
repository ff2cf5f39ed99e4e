"""Churn model: stratified split, class weights, fill and scale, boosted trees, evaluation, scoring.

The model predicts the 180-day churn label from six behaviour features
(recency is excluded because the label is a threshold on it).  Training
uses a fixed recipe: mean-fill missing inputs, standardise with the
training split's means and population deviations, weight positives by
negatives / positives, and fit 200 boosted trees of depth 6 with rate 0.1 and
0.8 row and feature sampling.

A tree tells at most 32 ranges of an input apart.  Training rows are therefore
put into these ranges first, and rows with equal ranges and label are learned
from together, as one row with their summed weight.  So the 200 rounds, each
of which reads all training rows, read far fewer rows than there are accounts.

The fitted stages (fill values, scaling, ranges, trees) are saved together as one
Spark ML ``PipelineModel`` in the shared folder, keyed by a fingerprint of
the feature rows and the parameters, so evaluation, importance and batch
scoring reuse the same trained model instead of refitting it.
"""

from __future__ import annotations

import hashlib
import math
import os
from collections import Counter
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass
from itertools import pairwise

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import Bucketizer, Imputer, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.exprs import risk_band
from shoplens.operators.ranking import number_rows
from shoplens.plans import churn, evaluation, retention
from shoplens.session import scratch_path, shared_dir
from shoplens.sources.runs import read_current, run_path, write_run

INPUTS = churn.MODEL_INPUTS
AS_DOUBLE = tuple(f"{c}_input" for c in INPUTS)
FILLED = tuple(f"{c}_filled" for c in INPUTS)
SCALED = tuple(f"{c}_scaled" for c in INPUTS)
RANGES = tuple(f"{c}_range" for c in INPUTS)
# As many ranges of an input as Spark's tree learners tell apart (their maxBins).
MAX_RANGES = 32
# Equal training rows are learned from in pieces of at most this share of all rows, so that row sampling stays fine-grained.
PIECES = 20_000
ROWS_PER_TASK = 50_000
# Bumped whenever the saved pipeline's stages change, so older saved models are not reused.
PIPELINE_LAYOUT = 4


@dataclass(frozen=True)
class BoostParams:
    """Boosted-tree settings; the defaults are the standard churn recipe (200 rounds, depth 6, rate 0.1)."""

    rounds: int = 200
    max_depth: int = 6
    step_size: float = 0.1
    subsample: float = 0.8
    feature_fraction: float = 0.8
    seed: int = 42
    test_fraction: float = 0.2


# ---------------------------------------------------------------- split and weights


def stratified_split(
    features: DataFrame, label: str = "churn", key: str = "customer_id", test: float = 0.2, seed: int = 42
) -> DataFrame:
    """Add ``split``: per class, exactly floor(test x n_c + 0.5) rows are 'test', the rest 'train'.

    Rows are ordered within their class by a seeded hash of the key (ties by
    the key), so the same seed on the same rows gives the same split however
    the data is partitioned.  Positions come from the distributed row
    numbering, so no class is ever gathered into one task.
    """
    hashed = features.withColumn("_h", F.xxhash64(F.lit(seed), F.col(key)))
    ordered = number_rows(hashed, [F.col(label).asc(), F.col("_h").asc(), F.col(key).asc()], rn="_pos")
    spark = features.sparkSession
    # One row per class, counted on the numbered rows, which are already written.
    classes = ordered.df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).orderBy(label).collect()
    rows, seen = [], 0
    for r in classes:
        rows.append((r[label], seen, int(test * r["n"] + 0.5)))
        seen += r["n"]
    offsets = spark.createDataFrame(rows, f"{label} INT, _offset BIGINT, _test_rows BIGINT")
    joined = ordered.df.join(F.broadcast(offsets), label)
    in_class = F.col("_pos") - F.col("_offset")
    return joined.select(
        *features.columns, F.when(in_class <= F.col("_test_rows"), F.lit("test")).otherwise(F.lit("train")).alias("split")
    )


def class_weights(split: DataFrame, label: str = "churn") -> DataFrame:
    """Training rows per class and the weight that balances them (class 1 gets negatives / positives)."""
    train = split.where(F.col("split") == F.lit("train"))
    per = train.groupBy(label).agg(F.count(F.lit(1)).alias("train_rows"))
    neg = train.agg(F.count_if(F.col(label) == F.lit(0)).alias("_neg"))
    return (
        per.crossJoin(F.broadcast(neg))
        .select(
            label,
            F.col("train_rows").cast("bigint"),
            F.when(F.col(label) == F.lit(1), F.col("_neg").cast("double") / F.col("train_rows").cast("double"))
            .otherwise(F.lit(1.0))
            .alias("weight"),
        )
        .orderBy(label)
    )


def with_weights(split: DataFrame, label: str = "churn") -> DataFrame:
    weights = class_weights(split, label).select(label, "weight")
    return split.join(F.broadcast(weights), label, "left").withColumn("weight", F.coalesce(F.col("weight"), F.lit(1.0)))


# ---------------------------------------------------------------- fill and scale


def fit_preparation(features: DataFrame, split: DataFrame) -> PipelineModel:
    """Fill values from all feature rows, z-score scaling from the training rows (population deviation).

    Both are stored as pipeline stages so a saved model carries them.  A
    constant column is scaled by 1.
    """
    casts = ", ".join(f"CAST({c} AS DOUBLE) AS {d}" for c, d in zip(INPUTS, AS_DOUBLE))
    to_double = SQLTransformer(statement=f"SELECT *, {casts} FROM __THIS__")
    imputer = Imputer(strategy="mean", inputCols=list(AS_DOUBLE), outputCols=list(FILLED)).fit(to_double.transform(features))
    train = imputer.transform(to_double.transform(split.where(F.col("split") == F.lit("train"))))
    stats = train.agg(
        *[F.avg(c).alias(f"m{i}") for i, c in enumerate(FILLED)],
        *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(FILLED)],
    ).collect()[0]
    terms = []
    for i, (filled, scaled) in enumerate(zip(FILLED, SCALED)):
        mean = float(stats[f"m{i}"] or 0.0)
        std = float(stats[f"s{i}"] or 0.0)
        scale = std if std > 0 else 1.0
        terms.append(f"({filled} - CAST('{mean!r}' AS DOUBLE)) / CAST('{scale!r}' AS DOUBLE) AS {scaled}")
    scaler = SQLTransformer(statement=f"SELECT *, {', '.join(terms)} FROM __THIS__")
    assembler = VectorAssembler(inputCols=list(SCALED), outputCol="features")
    return PipelineModel(stages=[to_double, imputer, scaler, assembler])


def scaled_features(features: DataFrame, split: DataFrame) -> DataFrame:
    """The six model inputs after filling and scaling, with the key, label and split."""
    prep = fit_preparation(features, split)
    out = prep.transform(split)
    return out.select("customer_id", "churn", "split", *[F.col(s).alias(c) for s, c in zip(SCALED, INPUTS)])


# ---------------------------------------------------------------- ranges and equal rows


def range_limits(sample: Sequence[float], most: int = MAX_RANGES) -> list[float]:
    """Limits between at most ``most`` ranges of an input, given evenly spaced quantiles of it.

    Few distinct values get a range each.  Otherwise the ranges hold about
    equally many rows, apart from common values, which fill a range alone.
    """
    counts = Counter(sample)
    each, limits, rows, left, ranges = len(counts) <= most, set(), 0, len(sample), most
    for value, following in pairwise(sorted(counts)):
        rows += counts[value]
        if each or (ranges > 1 and rows * ranges >= left):
            limits.add((value + following) / 2)
            left, rows, ranges = left - rows, 0, ranges - 1
    return sorted(limits)


def fit_tree_inputs(features: DataFrame, split: DataFrame) -> PipelineModel:
    """``fit_preparation``, followed by the ranges of the scaled inputs as the vector ``ranges``."""
    prep = fit_preparation(features, split)
    train = prep.transform(split.where(F.col("split") == F.lit("train")))
    levels = [i / 1000 for i in range(1001)]
    quantiles = train.agg(*[F.percentile_approx(c, levels).alias(c) for c in SCALED]).collect()[0]
    # A constant input has no limits, but the stage needs one.
    limits = [[-math.inf, *(range_limits(quantiles[c] or []) or [0.0]), math.inf] for c in SCALED]
    ranges = Bucketizer(splitsArray=limits, inputCols=list(SCALED), outputCols=list(RANGES))
    return PipelineModel(stages=[*prep.stages, ranges, VectorAssembler(inputCols=list(RANGES), outputCol="ranges")])


def equal_rows(rows: DataFrame, *keys: str) -> DataFrame:
    """Training rows for trees: those with the same ranges, label (and ``keys``) as one row with their summed weight.

    Very common rows stay in several pieces, because each round of boosting
    leaves a random fifth of the rows out.  Up to ``PIECES`` rows all stay
    single.
    """
    # The cast drops the column's note that ranges are categories. Trees would follow it and look up sets of
    # ranges instead of comparing with a limit, which is many times slower and ignores the order of the ranges.
    ranges = [F.col(c).cast("int").alias(c) for c in RANGES]
    groups = rows.select(*keys, "label", "weight", *ranges).groupBy(*keys, "label", "weight", *RANGES).count().checkpoint(eager=True)
    total = groups.agg(F.sum("count")).collect()[0][0] or 0
    pieces = F.ceil(F.col("count") / F.lit(max(1, math.ceil(total / PIECES))))
    n = groups.agg(F.sum(pieces)).collect()[0][0] or 0
    # Trees are learned in a long chain of short jobs, which many small tasks would slow down.
    split = groups.coalesce(max(1, math.ceil(n / ROWS_PER_TASK))).sortWithinPartitions(*keys, "label", *RANGES)
    split = split.withColumn("weight", F.col("weight") * F.col("count") / pieces)
    split = split.withColumn("piece", F.explode(F.sequence(F.lit(1), pieces.cast("int"))))
    return VectorAssembler(inputCols=list(RANGES), outputCol="ranges").transform(split).select(*keys, "label", "weight", "ranges")


# ---------------------------------------------------------------- training and scoring


def boosted_trees(params: BoostParams) -> GBTClassifier:
    return GBTClassifier(
        featuresCol="ranges",
        labelCol="label",
        weightCol="weight",
        maxIter=params.rounds,
        maxDepth=params.max_depth,
        stepSize=params.step_size,
        subsamplingRate=params.subsample,
        featureSubsetStrategy=str(params.feature_fraction),
        seed=params.seed,
        checkpointInterval=10,
    )


def _training_rows(prepared: DataFrame) -> DataFrame:
    return prepared.withColumn("label", F.col("churn").cast("double"))


def train(features: DataFrame, params: BoostParams = BoostParams()) -> tuple[PipelineModel, DataFrame]:
    """Fit the churn model; returns the full pipeline (fill, scale, ranges, trees) and the split rows."""
    shared_dir(features.sparkSession)
    split = stratified_split(features, test=params.test_fraction, seed=params.seed).checkpoint(eager=True)
    prep = fit_tree_inputs(features, split)
    rows = _training_rows(prep.transform(with_weights(split))).where(F.col("split") == F.lit("train"))
    trees = boosted_trees(params).fit(equal_rows(rows))
    return PipelineModel(stages=[*prep.stages, trees]), split


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add ``churn_probability`` (positive-class probability) and ``churn_risk`` to feature rows."""
    out = model.transform(features)
    return out.select(
        *features.columns,
        vector_to_array("probability")[1].alias("churn_probability"),
    ).withColumn("churn_risk", risk_band("churn_probability"))


def _fingerprint(features: DataFrame, params: BoostParams) -> str:
    """A digest of the feature rows and parameters, so a saved model is reused only for the same input."""
    cols = [F.col(c) for c in features.columns]
    digest = features.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*cols).cast("decimal(38,0)"))).collect()[0]
    text = f"{PIPELINE_LAYOUT}|{digest[0]}|{digest[1]}|{sorted(asdict(params).items())}"
    return hashlib.sha256(text.encode()).hexdigest()[:20]


# Loaded pipelines by saved path; a saved model folder never changes, so reuse is safe.
_LOADED: dict[str, PipelineModel] = {}


def load_pipeline(path: str) -> PipelineModel:
    """Load a saved pipeline once per process."""
    if path not in _LOADED:
        _LOADED[path] = PipelineModel.load(path)
    return _LOADED[path]


def _models(spark: SparkSession) -> str:
    return f"{shared_dir(spark).rstrip('/')}/models"


def newest_model(spark: SparkSession) -> str | None:
    """Folder of the model that was trained and saved last, or None."""
    marker = read_current(spark, f"{_models(spark)}/newest-{PIPELINE_LAYOUT}")
    return None if marker is None else marker.first()["path"]


@dataclass
class TrainedModel:
    model: PipelineModel
    split: DataFrame
    path: str


def trained_model(spark: SparkSession, features: DataFrame, params: BoostParams = BoostParams()) -> TrainedModel:
    """Load the saved model for these features and parameters, or train and save it.

    The split is saved next to the model so evaluation uses the same rows.  A
    newly trained model becomes the one that ``newest_model`` finds.
    """
    home = f"{_models(spark)}/churn-{_fingerprint(features, params)}"
    marker = read_current(spark, f"{home}/done")
    if marker is not None:
        path = marker.collect()[0]["path"]
        return TrainedModel(load_pipeline(f"{path}/pipeline"), spark.read.parquet(f"{path}/split"), path)
    model, split = train(features, params)
    path = run_path(home)
    split.write.mode("errorifexists").parquet(f"{path}/split")
    model.write().save(f"{path}/pipeline")
    # The marker is written last: a run without one is never loaded.
    marker = spark.createDataFrame([(path,)], "path STRING").coalesce(1)
    write_run(marker, f"{home}/done")
    write_run(marker, f"{_models(spark)}/newest-{PIPELINE_LAYOUT}")
    return TrainedModel(load_pipeline(f"{path}/pipeline"), spark.read.parquet(f"{path}/split"), path)


def feature_importance(model: PipelineModel) -> list[tuple[str, float]]:
    """(input, importance) pairs of the tree stage, largest first; importances sum to 1."""
    trees = model.stages[-1]
    values = trees.featureImportances.toArray()
    return sorted(zip(INPUTS, (float(v) for v in values)), key=lambda kv: (-kv[1], kv[0]))


def holdout_metrics(scored_split: DataFrame) -> DataFrame:
    """(metric, value): train/test accuracy, per-class test precision/recall/f1/support, macro/weighted f1, test AUC."""
    pred = evaluation.with_prediction(scored_split)
    acc = pred.groupBy("split").agg(F.avg((F.col("churn") == F.col("prediction")).cast("double")).alias("a"))
    acc_row = acc.agg(
        F.max(F.when(F.col("split") == "train", F.col("a"))).alias("train_accuracy"),
        F.max(F.when(F.col("split") == "test", F.col("a"))).alias("test_accuracy"),
    )
    test = pred.where(F.col("split") == F.lit("test"))
    report = evaluation.classification_report(test)
    cls = report.agg(
        *[
            F.max(F.when(F.col("class_label") == F.lit(k), F.col(m))).alias(f"{m}_{k}")
            for k in ("0", "1")
            for m in ("precision", "recall", "f1", "support")
        ],
        F.max(F.when(F.col("class_label") == "macro avg", F.col("f1"))).alias("macro_f1"),
        F.max(F.when(F.col("class_label") == "weighted avg", F.col("f1"))).alias("weighted_f1"),
    )
    auc = evaluation.roc_auc(test).select(F.col("auc").alias("test_auc"))
    names = [
        "train_accuracy", "test_accuracy",
        "precision_0", "recall_0", "f1_0", "support_0",
        "precision_1", "recall_1", "f1_1", "support_1",
        "macro_f1", "weighted_f1", "test_auc",
    ]
    wide = acc_row.crossJoin(cls).crossJoin(auc).select(*[F.col(n).cast("double").alias(n) for n in names])
    return wide.unpivot([], names, "metric", "value")


# ---------------------------------------------------------------- jobs over a table folder


def _model_for(spark: SparkSession, folder: str, params: BoostParams = BoostParams()) -> tuple[DataFrame, TrainedModel]:
    features = churn.features_from(spark, folder).checkpoint(eager=True)
    return features, trained_model(spark, features, params)


def churn_train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's class and its reproducible 'train' or 'test' split."""
    return stratified_split(churn.features_from(spark, folder)).select("customer_id", "churn", "split")


def churn_class_weights(spark: SparkSession, folder: str) -> DataFrame:
    return class_weights(stratified_split(churn.features_from(spark, folder)))


def churn_feature_scaling(spark: SparkSession, folder: str) -> DataFrame:
    """Filled and standardised model inputs per account, with its split."""
    shared_dir(spark)
    features = churn.features_from(spark, folder).checkpoint()
    return scaled_features(features, stratified_split(features))


def churn_model_training(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Train (or reuse) the churn model, write its evaluation reports and the predictions table.

    Returns the written predictions: key features, probability and risk band.
    """
    out_dir = out_dir or scratch_path(spark, "churn-model")
    features, tm = _model_for(spark, folder)
    scored = score(tm.model, features).checkpoint(eager=True)
    with_split = scored.join(tm.split.select("customer_id", "split"), "customer_id")
    write_run(holdout_metrics(with_split), os.path.join(out_dir, "evaluation"))
    importance = spark.createDataFrame(feature_importance(tm.model), "feature STRING, importance DOUBLE")
    write_run(importance, os.path.join(out_dir, "feature_importance"))
    path = write_run(scored.select(*retention.PREDICTION_COLUMNS), os.path.join(out_dir, "predictions"))
    return spark.read.parquet(path)


def churn_holdout_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    features, tm = _model_for(spark, folder)
    scored = score(tm.model, features).join(tm.split.select("customer_id", "split"), "customer_id")
    return holdout_metrics(scored.checkpoint(eager=True))


def churn_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    _, tm = _model_for(spark, folder)
    return spark.createDataFrame(feature_importance(tm.model), "feature STRING, importance DOUBLE")


def churn_batch_scoring(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Score every account's current features with a saved model (fill values and scaling included).

    Without ``model_path`` this is the model that was trained last, whatever
    features it was trained on; only if there is none is one trained first.
    """
    shared_dir(spark)
    features = churn.features_from(spark, folder).checkpoint()
    if model_path is None:
        model_path = newest_model(spark) or trained_model(spark, features).path
    model = load_pipeline(f"{model_path}/pipeline")
    return score(model, features).select("customer_id", "churn_probability", "churn_risk")


def retention_roi_report(spark: SparkSession, folder: str) -> DataFrame:
    """The retention economics run on the trained model's scores, as one long report table."""
    features, tm = _model_for(spark, folder)
    return retention.retention_report(score(tm.model, features).checkpoint(eager=True))


# ---------------------------------------------------------------- model selection


def stratified_folds(train_rows: DataFrame, k: int = 3, seed: int = 7, label: str = "churn") -> DataFrame:
    """Add ``fold`` (0..k-1): within each class, rows in seeded hash order are dealt round-robin."""
    hashed = train_rows.withColumn("_h", F.xxhash64(F.lit(seed), F.col("customer_id")))
    ordered = number_rows(hashed, [F.col(label).asc(), F.col("_h").asc(), F.col("customer_id").asc()], rn="_pos")
    return ordered.df.select(*train_rows.columns, F.pmod(F.col("_pos"), F.lit(k)).cast("int").alias("fold"))


def margin_after(model: GBTClassificationModel, rows: DataFrame, rounds: int) -> DataFrame:
    """``churn`` and the ``margin`` that the first ``rounds`` trees give; the probability rises with it.

    Boosting only ever adds trees, so these are the trees of a shorter training.
    """
    if rounds == model.getNumTrees:
        return model.transform(rows).select("churn", vector_to_array("rawPrediction")[1].alias("margin"))
    scored, names = rows.select("churn", "ranges"), [f"tree{i}" for i in range(rounds)]
    for name, tree in zip(names, model.trees):
        scored = tree.setFeaturesCol("ranges").setPredictionCol(name).transform(scored)
    terms = F.array(*[F.col(name) * F.lit(weight) for name, weight in zip(names, model.treeWeights)])
    return scored.select("churn", F.aggregate(terms, F.lit(0.0), lambda total, term: total + term).alias("margin"))


def _auc_after(model: GBTClassificationModel, rows: DataFrame, rounds: int) -> float:
    return evaluation.roc_auc(margin_after(model, rows, rounds), score="margin").collect()[0]["auc"]


def cross_validate(
    features: DataFrame,
    depths: Sequence[int] = (3, 6),
    rounds: Sequence[int] = (50, 200),
    k: int = 3,
    parallelism: int = 8,
) -> DataFrame:
    """Mean validation AUC over k stratified folds of the training rows for each (depth, rounds).

    One fit per depth and fold serves every number of rounds.  Fits run
    concurrently as separate Spark jobs.  ``chosen`` marks the best mean AUC
    (ties: smaller depth, then fewer rounds).
    """
    spark = features.sparkSession
    shared_dir(spark)
    split = stratified_split(features)
    prep = fit_tree_inputs(features, split)
    train_rows = _training_rows(prep.transform(with_weights(split))).where(F.col("split") == F.lit("train"))
    folded = stratified_folds(train_rows, k).checkpoint(eager=True)
    examples = equal_rows(folded, "fold").checkpoint(eager=True)
    # The deepest trees take longest, so they start first.
    tasks = [(d, f) for d in sorted(depths, reverse=True) for f in range(k)]

    def run(task):
        depth, fold = task
        est = boosted_trees(BoostParams(rounds=max(rounds), max_depth=depth))
        model = est.fit(examples.where(F.col("fold") != F.lit(fold)))
        validation = folded.where(F.col("fold") == F.lit(fold))
        return [(depth, r, _auc_after(model, validation, r)) for r in rounds]

    # Each boosted-tree fit is a long chain of small Spark jobs; running several at once keeps
    # the executors busy between the jobs of any one fit.
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(tasks)))) as pool:
        results = [result for fit in pool.map(run, tasks) for result in fit]
    means: dict[tuple[int, int], list[float]] = {}
    for depth, n_rounds, auc in results:
        means.setdefault((depth, n_rounds), []).append(auc if auc is not None else float("nan"))
    rows = [(d, r, sum(v) / len(v)) for (d, r), v in sorted(means.items())]
    best = max(rows, key=lambda x: (x[2], -x[0], -x[1]))
    out = [(d, r, m, (d, r) == best[:2]) for d, r, m in rows]
    return spark.createDataFrame(out, "max_depth INT, rounds INT, mean_auc DOUBLE, chosen BOOLEAN")


def churn_model_cross_validation(spark: SparkSession, folder: str) -> DataFrame:
    return cross_validate(churn.features_from(spark, folder).checkpoint(eager=True))


def compare_models(features: DataFrame, params: BoostParams = BoostParams(), trained: TrainedModel | None = None) -> DataFrame:
    """Test accuracy and AUC of logistic regression, random forest and the boosted trees on one split."""
    spark = features.sparkSession
    split = trained.split if trained is not None else stratified_split(features)
    prep = PipelineModel(stages=trained.model.stages[:-1]) if trained is not None else fit_tree_inputs(features, split)
    rows = _training_rows(prep.transform(with_weights(split))).checkpoint(eager=True)
    train_rows = rows.where(F.col("split") == F.lit("train"))
    test_rows = rows.where(F.col("split") == F.lit("test"))
    candidates = {
        "logistic_regression": LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", maxIter=100),
        "random_forest": RandomForestClassifier(
            featuresCol="ranges", labelCol="label", weightCol="weight", numTrees=100, maxDepth=6, seed=params.seed
        ),
    }
    if trained is None:
        candidates["boosted_trees"] = boosted_trees(params)
    tree_rows = equal_rows(train_rows)

    def fit(estimator):
        return estimator.fit(train_rows if isinstance(estimator, LogisticRegression) else tree_rows)

    def evaluate(name_and_model):
        name, fitted = name_and_model
        scored = fitted.transform(test_rows).select("churn", vector_to_array("probability")[1].alias("p"))
        pred = evaluation.with_prediction(scored, score="p")
        acc = pred.agg(F.avg((F.col("churn") == F.col("prediction")).cast("double"))).collect()[0][0]
        auc = evaluation.roc_auc(scored, score="p").collect()[0]["auc"]
        return name, acc, auc

    # The fits are independent Spark jobs; run them side by side.
    with ThreadPoolExecutor(max_workers=3) as pool:
        fitted = dict(zip(candidates, pool.map(fit, candidates.values())))
        if trained is not None:
            fitted["boosted_trees"] = trained.model.stages[-1]
        order = ("logistic_regression", "random_forest", "boosted_trees")
        out = list(pool.map(evaluate, [(name, fitted[name]) for name in order]))
    return spark.createDataFrame(out, "model STRING, test_accuracy DOUBLE, test_auc DOUBLE")


def churn_alternative_models(spark: SparkSession, folder: str) -> DataFrame:
    features, tm = _model_for(spark, folder)
    return compare_models(features, trained=tm)


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

CHURN_CLASS_WEIGHTS_SQL = """
WITH labelled AS (""" + churn.CHURN_FEATURE_BUILD_SQL + """),
sizes AS (SELECT churn, count(*) - CAST(floor(0.2 * count(*) + 0.5) AS BIGINT) AS train_rows FROM labelled GROUP BY churn)
SELECT churn, train_rows,
       CASE WHEN churn = 1 THEN (SELECT train_rows FROM sizes WHERE churn = 0) * 1.0 / train_rows ELSE 1.0 END AS weight
FROM sizes
"""
