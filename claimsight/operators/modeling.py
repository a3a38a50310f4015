"""Fraud model training with Spark ML.

Preprocessing (cleaning, derived features, category codes, scaling) is fitted
on training rows only and frozen into a ``PipelineModel`` of built-in stages:
``SQLTransformer`` stages carry the fitted statistics as literals,
``StringIndexer`` carries the category codes, and ``VectorAssembler`` fixes
the feature order.  The classifier is the last stage, so one saved pipeline
turns raw claims into fraud probabilities.
"""

from __future__ import annotations

import itertools
import json
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsight.operators import cleaning as C
from claimsight.operators import features as FE
from claimsight.operators.cleaning import sql_literal
from claimsight.session import materialize
from claimsight.sources.schemas import CATEGORICAL_COLUMNS, ISSUE_COLUMNS, VALUE_COLUMNS

# Model input: the 19 raw claim columns in table order, then the 5 derived features.
RAW_FEATURES = [c for c in VALUE_COLUMNS if c != "Fraud"]
FEATURES = [*RAW_FEATURES, *FE.DERIVED_COLUMNS]
ENCODED = [*CATEGORICAL_COLUMNS, *ISSUE_COLUMNS, *FE.DERIVED_CATEGORICAL]

MODEL_NAMES = ["logistic_regression", "random_forest", "xgboost", "gradient_boosting"]

# Full hyperparameter grids per model (C of logistic regression is the inverse
# regularisation strength; None depth means unlimited).
FULL_GRIDS = {
    "logistic_regression": {"C": [0.01, 0.1, 1, 10, 100], "penalty": ["l1", "l2", "elasticnet"],
                            "solver": ["liblinear", "saga"]},
    "random_forest": {"n_estimators": [50, 100, 200, 300], "max_depth": [3, 5, 7, 10, None],
                      "min_samples_split": [2, 5, 10], "min_samples_leaf": [1, 2, 4],
                      "class_weight": ["balanced", "balanced_subsample"]},
    "gradient_boosting": {"n_estimators": [50, 100, 200], "max_depth": [3, 5, 7],
                          "learning_rate": [0.01, 0.1, 0.2], "subsample": [0.8, 0.9, 1.0]},
    "xgboost": {"n_estimators": [50, 100, 200], "max_depth": [3, 5, 7], "learning_rate": [0.01, 0.1, 0.2],
                "subsample": [0.8, 0.9, 1.0], "colsample_bytree": [0.8, 0.9, 1.0],
                "scale_pos_weight": [1, 2, 5, 10]},
    "decision_tree": {"max_depth": [2, 4, 6, 8, 10], "min_samples_leaf": [2, 4, 6, 8, 10],
                      "min_samples_split": [2, 4, 6, 8, 10], "criterion": ["gini", "entropy"]},
}

# Small grids inside the full grids' ranges, for routine runs.
COMPACT_GRIDS = {
    "logistic_regression": {"C": [0.1, 1.0], "penalty": ["l2"]},
    "random_forest": {"n_estimators": [50, 100], "max_depth": [5, 7], "min_samples_leaf": [2],
                      "class_weight": ["balanced"]},
    "gradient_boosting": {"n_estimators": [50], "max_depth": [3], "learning_rate": [0.1], "subsample": [0.8]},
    "xgboost": {"n_estimators": [50], "max_depth": [3], "learning_rate": [0.1], "subsample": [0.8],
                "colsample_bytree": [0.8], "scale_pos_weight": [5]},
    "decision_tree": {"max_depth": [4, 6], "min_samples_leaf": [2], "criterion": ["gini", "entropy"]},
}

# Default settings per model when no search is run.
DEFAULT_PARAMS = {
    "logistic_regression": {"C": 1.0, "penalty": "l2"},
    "random_forest": {"n_estimators": 100, "max_depth": 7, "min_samples_leaf": 2, "class_weight": "balanced"},
    "gradient_boosting": {"n_estimators": 50, "max_depth": 3, "learning_rate": 0.1, "subsample": 0.8},
    "xgboost": {"n_estimators": 50, "max_depth": 3, "learning_rate": 0.1, "subsample": 0.8,
                "colsample_bytree": 0.8, "scale_pos_weight": 5},
    "decision_tree": {"max_depth": 4, "min_samples_leaf": 2, "criterion": "gini"},
}

MAX_TREE_DEPTH = 15  # unlimited depth is capped for Spark's tree learners
LOGISTIC_TOLERANCE = 1e-4  # convergence tolerance of the logistic regression solver


def grid_settings(grid: dict) -> list[dict]:
    """All settings of a grid, in grid order (last key varies fastest)."""
    keys = list(grid)
    return [dict(zip(keys, values)) for values in itertools.product(*[grid[k] for k in keys])]


#: Parameters that make no difference to Spark's learners, which have one solver and no least number of rows for a split.
WITHOUT_EFFECT = {"solver", "min_samples_split"}


def shared_fits(settings: Sequence[dict]) -> list[tuple[dict, dict[int | None, list[int]]]]:
    """What has to be fitted to judge all settings: (setting to fit, {number of trees: indexes of settings}).

    Settings that differ only in parameters without effect are one fit.  So are those that differ in
    their number of trees: the most trees are fitted, and the first of them are the smaller models.
    """
    fits: dict[str, tuple[dict, dict[int | None, list[int]]]] = {}
    for i, params in enumerate(settings):
        used = {k: v for k, v in params.items() if k not in WITHOUT_EFFECT}
        if used.get("class_weight") == "balanced_subsample":  # weights are those of all training rows
            used["class_weight"] = "balanced"
        trees = used.pop("n_estimators", None)
        fitted, by_trees = fits.setdefault(params_json(used), (used, {}))
        by_trees.setdefault(trees, []).append(i)
        if trees is not None:
            fitted["n_estimators"] = max(trees, fitted.get("n_estimators", 0))
    return list(fits.values())


def first_trees(model, n: int | None):
    """The boosting or forest model that consists of the first ``n`` trees of ``model`` (None: all)."""
    if n is None or n >= model.getNumTrees:
        return model
    fitted = model._java_obj
    trees = fitted.trees()[:n]
    learned = SparkSession.active()._jvm.org.apache.spark.ml.classification
    if isinstance(model, GBTClassificationModel):
        fewer = learned.GBTClassificationModel(fitted.uid(), trees, fitted.treeWeights()[:n], fitted.numFeatures(), fitted.numClasses())
    else:
        fewer = learned.RandomForestClassificationModel(fitted.uid(), trees, fitted.numFeatures(), fitted.numClasses())
    return model._copyValues(type(model)(fewer))


def upper_levels(model, depth: int):
    """The decision tree that a fit with ``depth`` as its largest depth gives: no split depends on those below it."""
    fitted, learned = model._java_obj, SparkSession.active()._jvm.org.apache.spark.ml

    def cut(node, levels: int):
        if node.subtreeDepth() <= levels:
            return node
        if levels == 0:
            return learned.tree.LeafNode(node.prediction(), node.impurity(), node.impurityStats())
        return learned.tree.InternalNode(node.prediction(), node.impurity(), node.gain(), cut(node.leftChild(), levels - 1),
                                         cut(node.rightChild(), levels - 1), node.split(), node.impurityStats())

    smaller = learned.classification.DecisionTreeClassificationModel(
        fitted.uid(), cut(fitted.rootNode(), depth), fitted.numFeatures(), fitted.numClasses())
    return model._copyValues(type(model)(smaller))


def params_json(params: dict) -> str:
    return json.dumps(params, sort_keys=True)


# ---------------------------------------------------------------------------
# Preprocessing
# ---------------------------------------------------------------------------


@dataclass
class Preprocessing:
    """Fitted preprocessing: fill values, centre rates, category codes and scaling statistics."""

    cleaning: dict
    centre_rates: dict[int, float]
    overall_rate: float
    labels: dict[str, list[str]]
    scaling: dict[str, tuple[float, float]] = field(default_factory=dict)

    def stages(self) -> list:
        return [C.cleaning_transformer(self.cleaning), derived_transformer(self.centre_rates, self.overall_rate),
                *code_stages(self.labels), FE.scaling_transformer(self.scaling),
                VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep")]

    def model(self) -> PipelineModel:
        return PipelineModel(stages=self.stages())


def derived_transformer(rates: dict[int, float], overall: float) -> SQLTransformer:
    """Derived features with the fitted centre fraud rates; an unseen centre gets the overall rate."""
    cases = " ".join(f"WHEN {int(k)} THEN {sql_literal(float(v))}" for k, v in sorted(rates.items()))
    centre = (f"CASE CAST(`Service_Centre` AS INT) {cases} ELSE {sql_literal(float(overall))} END"
              if cases else sql_literal(float(overall)))
    v, a = "`Claim_Value`", "`Product_Age`"
    band_v = (f"CASE WHEN {v} > 30000 THEN 'Very_High' WHEN {v} > 15000 THEN 'High' WHEN {v} > 5000 THEN 'Medium' "
              f"WHEN {v} > 0 THEN 'Low' ELSE 'nan' END")
    band_a = (f"CASE WHEN {a} > 1095 THEN 'Very_Old' WHEN {a} > 365 THEN 'Old' WHEN {a} > 30 THEN 'Recent' "
              f"WHEN {a} > 0 THEN 'New' ELSE 'nan' END")
    stmt = (f"SELECT *, {band_v} AS `Claim_Value_Category`, {band_a} AS `Product_Age_Category`, "
            f"{centre} AS `Service_Centre_Risk`, "
            f"COALESCE(CONCAT(`Region`, '_', `Product_type`), 'nan') AS `Region_Product`, "
            f"try_divide(CAST({v} AS DOUBLE), {a} + 1) AS `Claim_Product_Ratio` FROM __THIS__")
    return SQLTransformer(statement=stmt)


def code_stages(labels: dict[str, list[str]]) -> list:
    """Category codes: fitted labels in code-point order; NULL is 'nan'; unseen values get code 0."""
    cols = list(labels)
    prep = SQLTransformer(statement="SELECT * EXCEPT (" + ", ".join(f"`{c}`" for c in cols) + "), "
                          + ", ".join(f"COALESCE(CAST(`{c}` AS STRING), 'nan') AS `{c}`" for c in cols)
                          + " FROM __THIS__")
    indexer = StringIndexerModel.from_arrays_of_labels(
        [labels[c] for c in cols], inputCols=cols, outputCols=[f"{c}__code" for c in cols], handleInvalid="keep")
    remap = SQLTransformer(statement="SELECT * EXCEPT (" + ", ".join(f"`{c}`, `{c}__code`" for c in cols) + "), "
                           + ", ".join(f"CASE WHEN `{c}__code` >= {len(labels[c])} THEN 0.0 ELSE `{c}__code` END "
                                       f"AS `{c}`" for c in cols) + " FROM __THIS__")
    return [prep, indexer, remap]


def in_few_partitions(df: DataFrame, n: int) -> DataFrame:
    """The rows, about ``n``, in one partition per 50,000 of them, however many the shuffle before left.

    Fits pass over cached rows hundreds of times, and several fits run at once, so partitions of few
    rows would cost more than the work in them.
    """
    parts = n // 50_000 + 1
    few = parts <= df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(parts) if few else df.coalesce(parts)  # many rows aren't moved again


def fit_preprocessing(train: DataFrame) -> Preprocessing:
    """Fit every preprocessing statistic on the training rows (deduplicated first).

    The deduplicated rows are written down and cached for the few small aggregates
    that read them, and released afterwards.
    """
    deduped = materialize(in_few_partitions(C.drop_duplicate_claims(train), train.count())).cache()
    try:
        cleaning = C.fit_cleaning(deduped, deduplicated=True)
        cleaned = C.apply_cleaning(deduped, cleaning)
        labelled = cleaned.where(F.col("Fraud").isNotNull())
        stats = labelled.groupBy(F.col("Service_Centre").cast("int").alias("c")).agg(
            F.sum("Fraud").alias("s"), F.count(F.lit(1)).alias("n")).collect()
        rates = {r.c: r.s / r.n for r in stats if r.c is not None}
        total = sum(r.n for r in stats)
        overall = (sum(r.s for r in stats) / total) if total else 0.0
        derived = derived_transformer(rates, overall).transform(cleaned)
        prep = SQLTransformer(statement="SELECT * EXCEPT (" + ", ".join(f"`{c}`" for c in ENCODED) + "), "
                              + ", ".join(f"COALESCE(CAST(`{c}` AS STRING), 'nan') AS `{c}`" for c in ENCODED)
                              + " FROM __THIS__").transform(derived)
        distinct = FE.category_code_table(prep, ENCODED).collect()
        labels: dict[str, list[str]] = {c: [] for c in ENCODED}
        for r in sorted(distinct, key=lambda r: (r.column, r.code)):
            labels[r.column].append(r.value)
        pre = Preprocessing(cleaning, rates, overall, labels)
        coded = PipelineModel(stages=[C.cleaning_transformer(cleaning), derived_transformer(rates, overall),
                                      *code_stages(labels)]).transform(deduped)
        pre.scaling = FE.fit_standard(coded, FEATURES)
    finally:
        deduped.unpersist()
    return pre


# ---------------------------------------------------------------------------
# Classifiers
# ---------------------------------------------------------------------------


def build_classifier(name: str, params: dict, n_train: int, seed: int = 42):
    """A Spark ML classifier for a model name and a parameter setting in the grids' vocabulary."""
    p = {**DEFAULT_PARAMS.get(name, {}), **params}
    if name == "logistic_regression":
        mix = {"l1": 1.0, "l2": 0.0, "elasticnet": 0.5}[p.get("penalty", "l2")]
        return LogisticRegression(maxIter=1000, tol=LOGISTIC_TOLERANCE,
                                  regParam=1.0 / (float(p["C"]) * max(n_train, 1)),
                                  elasticNetParam=mix, standardization=False, weightCol="weight")
    if name == "random_forest":
        depth = p.get("max_depth") or MAX_TREE_DEPTH
        return RandomForestClassifier(numTrees=int(p["n_estimators"]), maxDepth=int(depth),
                                      minInstancesPerNode=int(p.get("min_samples_leaf", 1)), weightCol="weight",
                                      seed=seed)
    if name == "gradient_boosting":
        return GBTClassifier(maxIter=int(p["n_estimators"]), maxDepth=int(p["max_depth"]),
                             stepSize=float(p["learning_rate"]), subsamplingRate=float(p["subsample"]),
                             weightCol="weight", seed=seed)
    if name == "xgboost":
        return GBTClassifier(maxIter=int(p["n_estimators"]), maxDepth=int(p["max_depth"]),
                             stepSize=float(p["learning_rate"]), subsamplingRate=float(p["subsample"]),
                             featureSubsetStrategy=str(float(p.get("colsample_bytree", 1.0))),
                             weightCol="pos_weight", seed=seed)
    if name == "decision_tree":
        return DecisionTreeClassifier(maxDepth=int(p["max_depth"]), minInstancesPerNode=int(p["min_samples_leaf"]),
                                      impurity=p.get("criterion", "gini"), seed=seed)
    raise ValueError(f"unknown model {name}")


def with_weights(df: DataFrame, params: dict | None = None, name: str = "") -> DataFrame:
    """Add ``weight`` (balanced class weights) and ``pos_weight`` (fixed weight on frauds)."""
    counts = {r.label: r.n for r in df.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(counts.values())
    w0 = n / (2.0 * counts[0.0]) if counts.get(0.0) else 1.0
    w1 = n / (2.0 * counts[1.0]) if counts.get(1.0) else 1.0
    pos = float((params or {}).get("scale_pos_weight", DEFAULT_PARAMS["xgboost"]["scale_pos_weight"]))
    return df.withColumns({"weight": F.when(F.col("label") == 1, F.lit(w1)).otherwise(F.lit(w0)),
                           "pos_weight": F.when(F.col("label") == 1, F.lit(pos)).otherwise(F.lit(1.0))})


def training_rows(train: DataFrame, pre: Preprocessing) -> DataFrame:
    """Deduplicated, labelled training rows as (claim_id, features, label)."""
    rows = C.drop_duplicate_claims(train).where(F.col("Fraud").isNotNull())
    out = pre.model().transform(rows)
    return in_few_partitions(out.select("claim_id", "features", F.col("Fraud").cast("double").alias("label")), train.count())


def fit_model(name: str, params: dict, train: DataFrame, seed: int = 42) -> tuple[PipelineModel, Preprocessing]:
    """Fit preprocessing and one classifier on training rows; returns the full scoring pipeline."""
    pre = fit_preprocessing(train)
    rows = with_weights(training_rows(train, pre), params, name).cache()
    clf = build_classifier(name, params, rows.count(), seed).fit(rows)
    rows.unpersist()
    return PipelineModel(stages=[*pre.stages(), clf]), pre


def score(model: PipelineModel, claims: DataFrame, keep: Sequence[str] = ("claim_id", "Fraud")) -> DataFrame:
    """Fraud probability and class per claim; class 1 exactly when the probability is at least 0.5."""
    out = model.transform(claims)
    p = vector_to_array("probability")[1]
    return out.select(*keep, p.alias("fraud_probability"),
                      (p >= 0.5).cast("int").alias("is_fraud"))
