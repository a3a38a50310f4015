import json
import random

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.linalg import Vectors

from claimsight.operators import metrics
from claimsight.operators import modeling
from claimsight.plans import training
from claimsight.sources.schemas import WARRANTY_CLAIMS


@pytest.fixture(scope="module")
def folds(spark):
    """Two folds of made-up rows, whose label follows from two of three features, with noise."""
    draw = random.Random(3)
    rows = []
    for n in range(240):
        x = [draw.random() for _ in range(3)]
        rows.append((n, Vectors.dense(x), float(x[0] + x[1] * x[1] + draw.gauss(0, 0.3) > 1)))
    df = spark.createDataFrame(rows, ["claim_id", "features", "label"]).coalesce(1).cache()
    parts = [df.where(f"claim_id % 2 = {f}") for f in (0, 1)]
    return [(parts[0], parts[1]), (parts[1], parts[0])]


def test_full_grids_need_few_fits():
    fits = {}
    for name, grid in modeling.FULL_GRIDS.items():
        settings = modeling.grid_settings(grid)
        shared = modeling.shared_fits(settings)
        judged = [i for _, by_trees in shared for own in by_trees.values() for i in own]
        assert sorted(judged) == list(range(len(settings)))
        fits[name] = (len(settings), len(shared))
    assert fits == {"logistic_regression": (30, 15), "random_forest": (360, 15), "gradient_boosting": (81, 27),
                    "xgboost": (972, 324), "decision_tree": (250, 50)}


@pytest.mark.parametrize("name", ["gradient_boosting", "xgboost"])
def test_first_trees_equal_a_smaller_fit(folds, name):
    rows = modeling.with_weights(folds[0][0])
    setting = {"max_depth": 3, "learning_rate": 0.2, "subsample": 0.8}
    large, small = (modeling.build_classifier(name, {**setting, "n_estimators": n}, 0).fit(rows) for n in (7, 3))
    cut = modeling.first_trees(large, 3)
    probabilities = lambda model: [r.probability for r in model.transform(folds[0][1]).orderBy("claim_id").collect()]
    assert cut.getNumTrees == 3
    assert probabilities(cut) == probabilities(small) != probabilities(large)


@pytest.mark.parametrize("criterion", ["gini", "entropy"])
def test_upper_levels_predict_as_a_smaller_tree(folds, criterion):
    fit = lambda depth: modeling.build_classifier(
        "decision_tree", {"max_depth": depth, "min_samples_leaf": 2, "criterion": criterion}, 0).fit(folds[0][0])
    deepest = fit(8)
    predictions = lambda model: [r.prediction for r in model.transform(folds[0][1]).orderBy("claim_id").collect()]
    found = {depth: predictions(modeling.upper_levels(deepest, depth)) for depth in (1, 2, 4, 8)}
    assert found == {depth: predictions(fit(depth)) for depth in found}
    assert found[1] != found[8]


@pytest.mark.parametrize("name, grid", [
    ("gradient_boosting", {"n_estimators": [2, 6], "max_depth": [2], "learning_rate": [0.1, 0.3], "subsample": [1.0]}),
    ("random_forest", {"n_estimators": [3, 6], "max_depth": [3], "min_samples_split": [2, 5]}),
    ("logistic_regression", {"C": [0.01, 1], "penalty": ["l2"], "solver": ["liblinear", "saga"]})])
def test_every_setting_is_judged(folds, name, grid):
    found, best = training.search(folds, name, grid, keep_best=True)
    assert [json.loads(r["params"]) for r in found] == modeling.grid_settings(grid)
    score = {r["params"]: r["cv_f1"] for r in found}
    top = next(r for r in found if r["cv_f1"] == max(score.values()))
    assert [r for r in found if r["is_best"]] == [top] and top["cv_f1"] > 0.5
    f1 = lambda preds: preds.where("side = 'test'").transform(
        lambda p: metrics.classification_metrics(p, ["fold"])).selectExpr("avg(f1_class_1)").first()[0]
    assert f1(best) == pytest.approx(top["cv_f1"])
    if name == "gradient_boosting":
        for r in found:
            assert f1(training.cross_validated_predictions(folds, name, json.loads(r["params"]))) == pytest.approx(r["cv_f1"])


def test_a_setting_that_cannot_be_fitted_scores_0(folds, caplog):
    found = training.search(folds, "random_forest", {"n_estimators": [3], "max_depth": [-1, 3]})
    assert [r["cv_f1"] > 0 for r in found] == [False, True] and found[1]["is_best"]
    assert "can't be fitted" in caplog.text


@pytest.fixture(scope="module")
def claims(spark):
    """Made-up labelled claims with a few categories; frauds are the dearer ones, with exceptions."""
    draw = random.Random(5)

    def value(field, n):
        if field.name in ("claim_id", "Fraud"):
            return n if field.name == "claim_id" else int((n % 2 == 0) != (n % 11 == 0))
        number = draw.randrange(3) if field.name != "Claim_Value" else 1000 * (2 - n % 2) + n
        kind = field.dataType.typeName()
        return f"kind {number}" if kind == "string" else float(number) if kind == "double" else number

    return spark.createDataFrame([tuple(value(f, n) for f in WARRANTY_CLAIMS) for n in range(120)], WARRANTY_CLAIMS)


def test_jobs_over_fold_vectors_do_not_plan_their_preprocessing(claims):
    for part in [part for fold in training.fold_vectors(claims, 2) for part in fold]:
        plan = part._jdf.queryExecution().analyzed().toString()
        assert plan.startswith("LogicalRDD") and len(plan.splitlines()) == 1
        assert set(part.columns) == {"claim_id", "features", "label"} and part.count() > 0


def test_refits_share_their_preprocessing(spark, claims, tmp_path, monkeypatch):
    claims.write.parquet(f"{tmp_path}/tables/warranty_claims.parquet")
    fits, fit = [], modeling.fit_preprocessing
    monkeypatch.setattr(modeling, "fit_preprocessing", lambda train: fits.append(1) or fit(train))
    grids = {"logistic_regression": {"C": [1.0]}, "random_forest": {"n_estimators": [2], "max_depth": [2]}}
    found = training.grid_search(spark, f"{tmp_path}/tables", grids, list(grids), out_dir=f"{tmp_path}/models").collect()
    assert {r.model_name for r in found if r.is_best} == set(grids)
    assert len(fits) == 5 + 1  # one for each fold and one for all refits
    for name in grids:
        assert PipelineModel.load(f"{tmp_path}/models/{name}").transform(claims).count() == 120
