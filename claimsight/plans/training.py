"""Model training jobs: split, cross-validate, tune, fit, select, save and evaluate.

All fitted state comes from training rows only: the labelled claims are split
60/20/20 before anything is fitted, and inside cross-validation each fold's
preprocessing is fitted on the other folds.  Models and their preprocessing
are saved as Spark ML pipelines under an output folder with a metadata table,
so scoring jobs load them once per run.
"""

from __future__ import annotations

import hashlib
import json
import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsight.operators import metrics as M
from claimsight.operators import modeling as MD
from claimsight.operators import profiling as P
from claimsight.operators import sampling as S
from claimsight.session import materialize
from claimsight.sources.tables import read_table

log = logging.getLogger(__name__)

PRIMARY_METRIC = "f1"

# Fits run concurrently from driver threads (as CrossValidator's parallelism does);
# each fit is itself a distributed Spark job.
DEFAULT_PARALLELISM = 8


def run_parallel(fn, items, workers: int = DEFAULT_PARALLELISM) -> list:
    """``[fn(x) for x in items]`` with up to ``workers`` Spark jobs in flight."""
    from concurrent.futures import ThreadPoolExecutor
    items = list(items)
    if len(items) <= 1 or workers <= 1:
        return [fn(x) for x in items]
    with ThreadPoolExecutor(max_workers=min(workers, len(items))) as pool:
        return list(pool.map(fn, items))


def output_root(spark: SparkSession) -> str:
    """Shared folder for models and reports: ``spark.claimsight.output.dir``, else under the checkpoint or
    warehouse folder the cluster names."""
    for key in ("spark.claimsight.output.dir", "spark.checkpoint.dir"):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/") + ("" if key == "spark.claimsight.output.dir" else "/claimsight")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/claimsight"


def artifacts_dir(spark: SparkSession, base_dir: str) -> str:
    """Per-input-folder artifact folder, so models trained on one table set are not mixed with another's."""
    tag = hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{output_root(spark)}/{tag}"


def new_run_dir(spark: SparkSession, base_dir: str) -> str:
    """A fresh folder for one training run; earlier runs are kept, never overwritten."""
    import datetime as dt
    import uuid
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{artifacts_dir(spark, base_dir)}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def latest_run_dir(spark: SparkSession, base_dir: str) -> str | None:
    """The newest run folder whose models were completely written, if any."""
    root = artifacts_dir(spark, base_dir)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(root)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return None
    runs = sorted((st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()), reverse=True)
    for name in runs:
        if name.startswith("run-") and _exists(spark, f"{root}/{name}/models/_metadata/_SUCCESS"):
            return f"{root}/{name}"
    return None


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def _write_json(spark: SparkSession, rows: DataFrame, path: str) -> None:
    rows.coalesce(1).write.json(path)


def split_claims(spark: SparkSession, claims: DataFrame, out_dir: str | None, seed: int = 42) -> DataFrame:
    """One row per labelled claim with its split (and the split's label), reusing splits written under
    ``out_dir`` when present.  The rows are computed once."""
    from claimsight.plans.sampling_jobs import load_or_create_splits
    splits = load_or_create_splits(spark, claims, f"{out_dir}/splits" if out_dir else None, seed)
    rows = S.one_row_per_claim(claims, splits.select("claim_id", "Fraud", "split")).select(*claims.columns, "split")
    return materialize(MD.in_few_partitions(rows, claims.count()))


def _predictions(model, vectors: DataFrame) -> DataFrame:
    out = model.transform(vectors)
    return out.select("claim_id", F.col("label").cast("int").alias("label"),
                      F.col("prediction").cast("int").alias("prediction"),
                      vector_to_array("probability")[1].alias("probability"))


def fold_vectors(train: DataFrame, k: int = 5, seed: int = 42) -> list[tuple[DataFrame, DataFrame]]:
    """Per fold: (training vectors fitted on the other folds, held-out vectors), both cached.

    The vectors are written down first: Spark plans each of the many jobs over them anew, and
    their preprocessing would be the larger part of every plan.
    """
    folds = S.assign_folds(train, k, seed).select("claim_id", "fold")
    with_fold = materialize(MD.in_few_partitions(train.join(folds, "claim_id"), train.count()))

    def one(f: int):
        fit_rows = with_fold.where(F.col("fold") != f).drop("fold")
        held = with_fold.where(F.col("fold") == f).drop("fold").where(F.col("Fraud").isNotNull())
        pre = MD.fit_preprocessing(fit_rows)
        tr = MD.training_rows(fit_rows, pre)
        te = pre.model().transform(held).select("claim_id", "features", F.col("Fraud").cast("double").alias("label"))
        return materialize(tr).cache(), materialize(te).cache()

    return run_parallel(one, range(k))


def fit_folds(folds: list[tuple[DataFrame, DataFrame]], name: str, params: dict, seed: int = 42) -> list:
    """One classifier per fold, fitted on the fold's training rows."""
    def fit(fold):
        tr, _ = fold
        return MD.build_classifier(name, params, tr.count(), seed).fit(MD.with_weights(tr, params, name))

    return run_parallel(fit, folds)


def fold_predictions(folds: list[tuple[DataFrame, DataFrame]], models: list, name: str) -> DataFrame:
    """Train and test predictions of each fold's classifier (model_name, fold, side, ...)."""
    parts = [_predictions(clf, data).select(F.lit(name).alias("model_name"), F.lit(f).alias("fold"),
                                            F.lit(side).alias("side"), "*")
             for f, (fold, clf) in enumerate(zip(folds, models)) for side, data in zip(("train", "test"), fold)]
    return reduce(DataFrame.unionByName, parts)


def cross_validated_predictions(folds: list[tuple[DataFrame, DataFrame]], name: str, params: dict,
                                seed: int = 42) -> DataFrame:
    """Train and test predictions of one model setting on every fold."""
    return fold_predictions(folds, fit_folds(folds, name, params, seed), name)


def cv_scores(preds: DataFrame) -> DataFrame:
    """Per model, metric and side: folds, mean and population std of the fold scores."""
    per = M.fold_metrics(preds, ["model_name", "side", "fold"])
    return per.groupBy("model_name", "metric", "side").agg(
        F.count("value").cast("int").alias("folds"), F.avg("value").alias("mean"), F.stddev_pop("value").alias("std"))


def resolve_grids(grids) -> dict:
    if grids is None or grids == "compact":
        return MD.COMPACT_GRIDS
    if grids == "full":
        return MD.FULL_GRIDS
    return grids


def search(folds, name: str, grid: dict, seed: int = 42, keep_best: bool = False):
    """Mean class-1 F1 over the folds for every setting of ``grid``, in grid order.

    Settings share fits where they can (see ``shared_fits``): the full boosting grids need a
    third of a fit per setting, the full forest grid a 24th.  A setting that cannot be fitted
    scores 0, and the cause is logged.  With ``keep_best`` also returns the cached fold
    predictions of the best setting, so callers can report its cross-validation scores
    without refitting.
    """
    settings = MD.grid_settings(grid)
    scores = [0.0] * len(settings)
    best, best_preds = None, None
    for params, by_trees in MD.shared_fits(settings):
        try:
            models = fit_folds(folds, name, params, seed)
            for trees, own in by_trees.items():
                preds = fold_predictions(folds, [MD.first_trees(m, trees) for m in models], name).cache()
                f1 = M.classification_metrics(preds.where(F.col("side") == "test"), ["fold"]).agg(
                    F.avg("f1_class_1")).first()[0] or 0.0
                for i in own:
                    scores[i] = float(f1)
                if best is None or (f1, -own[0]) > best:
                    best, preds, best_preds = (f1, -own[0]), best_preds, preds
                if preds is not None:
                    preds.unpersist()
        except Exception:
            log.exception("%s can't be fitted with %s", name, params)
    chosen = max(range(len(settings)), key=lambda i: (scores[i], -i))
    results = [{"model_name": name, "params": MD.params_json(params), "cv_f1": scores[i], "is_best": i == chosen}
               for i, params in enumerate(settings)]
    if best_preds is not None and not (keep_best and best[1] == -chosen):
        best_preds.unpersist()
        best_preds = None
    return (results, best_preds) if keep_best else results


def train_fraud_models(spark: SparkSession, base_dir: str, models: Sequence[str] = tuple(MD.MODEL_NAMES),
                       grids=None, tune: bool = True, seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """The whole training run; writes profile, splits, CV results, models, metadata and the evaluation report.

    Returns one row per model that trained: CV class-1 F1, validation weighted
    F1, test accuracy, weighted F1 and ROC AUC, and which model is best.
    """
    out_dir = out_dir or new_run_dir(spark, base_dir)
    claims = read_table(spark, base_dir, "warranty_claims")
    _write_json(spark, P.column_profile(claims), f"{out_dir}/profile")
    data = split_claims(spark, claims, out_dir, seed).cache()
    train = data.where(F.col("split") == "train").drop("split")
    val = data.where((F.col("split") == "validation") & F.col("Fraud").isNotNull()).drop("split")
    test = data.where((F.col("split") == "test") & F.col("Fraud").isNotNull()).drop("split")

    def prepared():
        """Preprocessing does not depend on the model: it is fitted once on the training split and shared."""
        pre = MD.fit_preprocessing(train)
        return pre, materialize(MD.training_rows(train, pre)).cache()

    folds, (pre, train_rows) = run_parallel(lambda job: job(), [lambda: fold_vectors(train, 5, seed), prepared])
    n_train = train_rows.count()
    chosen: dict[str, dict] = {}
    search_rows = []
    cv_parts = []
    def cv_one(name):
        params = dict(MD.DEFAULT_PARAMS[name])
        found, preds = [], None
        if tune:
            found, preds = search(folds, name, resolve_grids(grids)[name], seed, keep_best=True)
            params = json.loads(next(r["params"] for r in found if r["is_best"]))
        try:
            if preds is None:
                preds = cross_validated_predictions(folds, name, params, seed)
            written = materialize(preds)  # else every later job would get the folds' models sent along
            preds.unpersist()
            return name, params, found, written
        except Exception:  # a model that fails is left out, not fatal
            log.exception("%s is left out: no cross-validation", name)
            return name, None, found, None

    for name, params, found, preds in run_parallel(cv_one, models, len(models)):
        search_rows += found
        if preds is not None:
            cv_parts.append(preds)
            chosen[name] = params
    cv_preds = cv_parts[0]
    for p in cv_parts[1:]:
        cv_preds = cv_preds.unionByName(p)
    cv = cv_scores(cv_preds).cache()
    _write_json(spark, cv, f"{out_dir}/cv_results")
    if search_rows:
        _write_json(spark, spark.createDataFrame(search_rows), f"{out_dir}/grid_search")

    def fit_one(item):
        name, params = item
        try:
            clf = MD.build_classifier(name, params, n_train, seed).fit(MD.with_weights(train_rows, params, name))
            return name, PipelineModel(stages=[*pre.stages(), clf])
        except Exception:  # a model that fails is left out, not fatal
            log.exception("%s is left out: no fit", name)
            return name, None

    fitted: dict[str, PipelineModel] = {
        name: model for name, model in run_parallel(fit_one, list(chosen.items())) if model is not None}

    def scored(split_rows: DataFrame, split: str) -> DataFrame:
        parts = [model.transform(split_rows).select(
            F.lit(name).alias("model_name"), F.lit(split).alias("split"), "claim_id",
            F.col("Fraud").cast("int").alias("label"), F.col("prediction").cast("int").alias("prediction"),
            vector_to_array("probability")[1].alias("probability")) for name, model in fitted.items()]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    preds = materialize(scored(val, "validation").unionByName(scored(test, "test")))
    selection = M.select_best_model(preds, "validation").collect()
    best = next(r.model_name for r in selection if r.is_best)
    best_score = next(r.f1_weighted for r in selection if r.is_best)
    run_parallel(lambda item: item[1].write().save(f"{out_dir}/models/{item[0]}"), [*fitted.items(), ("best", fitted[best])])
    meta = spark.createDataFrame(
        [(name, name == best, float(best_score), PRIMARY_METRIC, list(MD.FEATURES), len(MD.FEATURES),
          MD.params_json(chosen[name])) for name in fitted],
        "model_name string, is_best boolean, best_score double, primary_metric string, "
        "feature_names array<string>, n_features int, params string")
    meta.coalesce(1).write.parquet(f"{out_dir}/models/_metadata")
    preds.write.parquet(f"{out_dir}/predictions")
    _write_json(spark, evaluation_report(preds), f"{out_dir}/evaluation_report")

    comparison = M.model_comparison(preds, "test").select(
        "model_name", F.col("accuracy").alias("test_accuracy"), F.col("f1").alias("test_f1_weighted"),
        F.col("roc_auc").alias("test_roc_auc"))
    val_f1 = M.classification_metrics(preds.where(F.col("split") == "validation"), ["model_name"]).select(
        "model_name", F.col("f1_weighted").alias("val_f1_weighted"))
    cv_f1 = cv.where((F.col("metric") == "f1") & (F.col("side") == "test")).select(
        "model_name", F.col("mean").alias("cv_f1_class_1"))
    result = (cv_f1.join(val_f1, "model_name").join(comparison, "model_name")
              .withColumn("is_best", F.col("model_name") == F.lit(best))
              .select("model_name", "cv_f1_class_1", "val_f1_weighted", "test_accuracy", "test_f1_weighted",
                      "test_roc_auc", "is_best"))
    rows = result.collect()
    data.unpersist()
    for tr, te in folds:
        tr.unpersist()
        te.unpersist()
    return spark.createDataFrame(rows, result.schema)


def evaluation_report(preds: DataFrame) -> DataFrame:
    """One JSON-able row per model: test comparison metrics with the recommendations as text."""
    comp = M.model_comparison(preds, "test")
    recs = M.model_recommendations(preds, "test")
    readiness = recs.where(F.col("kind") == "readiness").select(F.col("message").alias("readiness"))
    warnings = recs.where(F.col("kind") != "readiness").groupBy("model_name").agg(
        F.sort_array(F.collect_list("message")).alias("warnings"))
    return comp.crossJoin(readiness).join(warnings, "model_name", "left")


def ensure_models(spark: SparkSession, base_dir: str) -> str:
    """The run folder holding saved models for ``base_dir``, training them first if none exists."""
    found = latest_run_dir(spark, base_dir)
    if found:
        return found
    out_dir = new_run_dir(spark, base_dir)
    train_fraud_models(spark, base_dir, out_dir=out_dir)
    return out_dir


def load_metadata(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/models/_metadata")


def load_best_model(spark: SparkSession, out_dir: str) -> PipelineModel:
    return PipelineModel.load(f"{out_dir}/models/best")


def saved_model_info(spark: SparkSession, base_dir: str) -> DataFrame:
    """Name, selection score, metric and feature list of each saved model."""
    out_dir = ensure_models(spark, base_dir)
    return load_metadata(spark, out_dir).select("model_name", "is_best", "best_score", "primary_metric",
                                                "feature_names", "n_features")


def feature_importance(spark: SparkSession, base_dir: str, top_n: int = 20) -> DataFrame:
    """Top features per saved model: impurity importance for trees, |coefficient| for linear models."""
    out_dir = ensure_models(spark, base_dir)
    rows = []
    for r in load_metadata(spark, out_dir).collect():
        clf = PipelineModel.load(f"{out_dir}/models/{r.model_name}").stages[-1]
        if hasattr(clf, "featureImportances"):
            values = clf.featureImportances.toArray().tolist()
        else:
            values = [abs(v) for v in clf.coefficients.toArray().tolist()]
        ranked = sorted(zip(r.feature_names, values), key=lambda t: (-t[1], t[0]))[:top_n]
        rows += [(r.model_name, i + 1, f, float(v)) for i, (f, v) in enumerate(ranked)]
    return spark.createDataFrame(rows, "model_name string, rank int, feature string, importance double")


def evaluate_saved_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reload every saved model, score the saved test split and write matrices, curves and the report."""
    out_dir = ensure_models(spark, base_dir)
    claims = read_table(spark, base_dir, "warranty_claims")
    test = split_claims(spark, claims, out_dir).where((F.col("split") == "test") & F.col("Fraud").isNotNull())
    meta = load_metadata(spark, out_dir).collect()
    parts = []
    for r in meta:
        model = PipelineModel.load(f"{out_dir}/models/{r.model_name}")
        parts.append(model.transform(test).select(
            F.lit(r.model_name).alias("model_name"), F.lit("test").alias("split"), "claim_id",
            F.col("Fraud").cast("int").alias("label"), F.col("prediction").cast("int").alias("prediction"),
            vector_to_array("probability")[1].alias("probability")))
    preds = parts[0]
    for p in parts[1:]:
        preds = preds.unionByName(p)
    preds = preds.cache()
    import uuid
    eval_dir = f"{out_dir}/evaluation-{uuid.uuid4().hex[:8]}"
    M.confusion_matrix(preds).write.parquet(f"{eval_dir}/confusion_matrix")
    M.roc_curve(preds).write.parquet(f"{eval_dir}/roc_curve")
    M.precision_recall_curve(preds).write.parquet(f"{eval_dir}/precision_recall_curve")
    _write_json(spark, evaluation_report(preds), f"{eval_dir}/report")
    best = {r.model_name: r.is_best for r in meta}
    comp = M.model_comparison(preds, "test").drop("is_best")
    flag = spark.createDataFrame([(k, v) for k, v in best.items()], "model_name string, is_best boolean")
    return comp.join(flag, "model_name")


def grid_search(spark: SparkSession, base_dir: str, grids=None, models: Sequence[str] = tuple(MD.MODEL_NAMES),
                seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """5-fold class-1 F1 of every grid setting per model, then a refit of each model's best setting."""
    out_dir = out_dir or new_run_dir(spark, base_dir) + "/grid_search"
    claims = read_table(spark, base_dir, "warranty_claims")
    train = split_claims(spark, claims, None, seed).where(F.col("split") == "train").drop("split").cache()
    folds = fold_vectors(train, 5, seed)
    # Preprocessing does not depend on the model: the refits share it.
    pre = MD.fit_preprocessing(train)
    train_rows = materialize(MD.training_rows(train, pre)).cache()
    n_train = train_rows.count()

    def searched(name):
        try:
            found = search(folds, name, resolve_grids(grids)[name], seed)
        except Exception:
            log.exception("the search for %s failed", name)
            found = [{"model_name": name, "params": MD.params_json(MD.DEFAULT_PARAMS[name]), "cv_f1": 0.0,
                      "is_best": True}]
        best = json.loads(next(r["params"] for r in found if r["is_best"]))
        clf = MD.build_classifier(name, best, n_train, seed).fit(MD.with_weights(train_rows, best, name))
        PipelineModel(stages=[*pre.stages(), clf]).write().save(f"{out_dir}/{name}")
        return found

    rows = [r for found in run_parallel(searched, models) for r in found]
    return spark.createDataFrame([(r["model_name"], r["params"], r["cv_f1"], r["is_best"]) for r in rows],
                                 "model_name string, params string, cv_f1 double, is_best boolean")


def cross_validate(spark: SparkSession, base_dir: str, models: Sequence[str] = tuple(MD.MODEL_NAMES),
                   seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """5-fold train and test scores of each untuned model, written as JSON for the dashboard."""
    out_dir = out_dir or new_run_dir(spark, base_dir)
    claims = read_table(spark, base_dir, "warranty_claims")
    train = split_claims(spark, claims, None, seed).where(F.col("split") == "train").drop("split").cache()
    folds = fold_vectors(train, 5, seed)

    def predicted(name):
        try:
            return materialize(cross_validated_predictions(folds, name, MD.DEFAULT_PARAMS[name], seed))
        except Exception:
            log.exception("%s is left out", name)

    preds = reduce(DataFrame.unionByName, [p for p in run_parallel(predicted, models) if p is not None])
    result = cv_scores(preds).select("model_name", "metric", "side", "folds", "mean", "std")
    rows = result.collect()
    out = spark.createDataFrame(rows, result.schema)
    _write_json(spark, out, f"{out_dir}/cv_results")
    return out


def _single_model(spark: SparkSession, base_dir: str, name: str, grid: dict | None, seed: int) -> DataFrame:
    """Fit one model on the train split (optionally searching ``grid``) and predict the test claims."""
    claims = read_table(spark, base_dir, "warranty_claims")
    data = split_claims(spark, claims, None, seed).cache()
    train = data.where(F.col("split") == "train").drop("split")
    params = dict(MD.DEFAULT_PARAMS[name])
    if grid:
        folds = fold_vectors(train, 5, seed)
        found = search(folds, name, grid, seed)
        params = json.loads(next(r["params"] for r in found if r["is_best"]))
    model, _ = MD.fit_model(name, params, train, seed)
    test = data.where((F.col("split") == "test") & F.col("Fraud").isNotNull()).drop("split")
    return MD.score(model, test)


def train_logistic_regression(spark: SparkSession, base_dir: str, grid: dict | None = None,
                              seed: int = 42) -> DataFrame:
    return _single_model(spark, base_dir, "logistic_regression", grid, seed)


def train_random_forest(spark: SparkSession, base_dir: str, grid: dict | None = None, seed: int = 42) -> DataFrame:
    return _single_model(spark, base_dir, "random_forest", grid, seed)


def train_gradient_boosting(spark: SparkSession, base_dir: str, grid: dict | None = None,
                            seed: int = 42) -> DataFrame:
    return _single_model(spark, base_dir, "gradient_boosting", grid, seed)


def train_weighted_boosting(spark: SparkSession, base_dir: str, grid: dict | None = None,
                            seed: int = 42) -> DataFrame:
    return _single_model(spark, base_dir, "xgboost", grid, seed)


def train_decision_tree(spark: SparkSession, base_dir: str, grid: dict | None = None, seed: int = 42) -> DataFrame:
    """A decision tree on the 70/30 holdout split, its depth, leaf size and impurity chosen on accuracy.

    By default all settings of the full grid are compared; ties go to the earlier one.
    """
    claims = read_table(spark, base_dir, "warranty_claims")
    split = S.holdout_split(claims, seed).select("claim_id", "Fraud", "split")
    data = materialize(S.one_row_per_claim(claims, split).select(*claims.columns, "split"))
    train = data.where(F.col("split") == "train").drop("split")
    test = data.where((F.col("split") == "test") & F.col("Fraud").isNotNull()).drop("split")
    pre = MD.fit_preprocessing(train)
    rows = materialize(MD.training_rows(train, pre)).cache()
    # Settings are compared on accuracy over an inner hash-chosen 30% of the training rows.
    inner = rows.withColumn("_u", F.pmod(F.xxhash64(F.lit(seed), "claim_id"), F.lit(10)))
    fit_part, check_part = inner.where(F.col("_u") >= 3).cache(), inner.where(F.col("_u") < 3).cache()

    def accuracies(alike: list[tuple[int, int, dict]]) -> list[tuple[float, int, dict]]:
        """Of settings that differ only in depth, from one fit with the largest."""
        deepest = MD.build_classifier("decision_tree", max(alike, key=lambda s: s[0])[2], 0, seed).fit(fit_part)
        right = F.avg((F.col("prediction") == F.col("label")).cast("double"))
        return [(MD.upper_levels(deepest, depth).transform(check_part).agg(right).first()[0] or 0.0, -first, params)
                for depth, first, params in alike]

    by_rest: dict[str, list[tuple[int, int, dict]]] = {}
    for params, by_trees in MD.shared_fits(MD.grid_settings(grid or MD.FULL_GRIDS["decision_tree"])):
        rest = MD.params_json({k: v for k, v in params.items() if k != "max_depth"})
        depth = int({**MD.DEFAULT_PARAMS["decision_tree"], **params}["max_depth"])
        by_rest.setdefault(rest, []).append((depth, min(by_trees[None]), params))
    judged = [found for some in run_parallel(accuracies, by_rest.values()) for found in some]
    _, _, best = max(judged, key=lambda found: found[:2])
    clf = MD.build_classifier("decision_tree", best, 0, seed).fit(rows)
    for held in (rows, fit_part, check_part):
        held.unpersist()
    model = PipelineModel(stages=[*pre.stages(), clf])
    return MD.score(model, test)


def learning_curve(spark: SparkSession, base_dir: str, model_name: str = "logistic_regression", k: int = 5,
                   seed: int = 42) -> DataFrame:
    """Train and validation accuracy at training fractions 0.1 ... 1.0 of each fold's training part.

    Subsets are nested: a training row is in fraction f when its seeded hash
    draw is below f.  The fold x fraction fits run concurrently.
    """
    claims = read_table(spark, base_dir, "warranty_claims").where(F.col("Fraud").isNotNull())
    folds = fold_vectors(claims, k, seed)
    tasks = [(f, i) for f in range(len(folds)) for i in range(1, 11)]

    def one(task):
        f, i = task
        tr, te = folds[f]
        frac = i / 10.0
        keyed = tr.withColumn("_u", F.pmod(F.xxhash64(F.lit(seed + 1), "claim_id"), F.lit(1000)) / 1000.0)
        subset = keyed.where(F.col("_u") < frac).drop("_u") if i < 10 else tr
        counts = {r.label: r.n for r in subset.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
        n = sum(counts.values())
        if n == 0 or len(counts) < 2:
            return None
        clf = MD.build_classifier(model_name, MD.DEFAULT_PARAMS[model_name], n, seed).fit(
            MD.with_weights(subset, None, model_name))
        acc = F.avg((F.col("prediction") == F.col("label")).cast("double"))
        return frac, f, n, clf.transform(subset).agg(acc).first()[0], clf.transform(te).agg(acc).first()[0]

    rows = [r for r in run_parallel(one, tasks) if r is not None]
    df = spark.createDataFrame(rows, "fraction double, fold int, n long, train_acc double, val_acc double")
    return df.groupBy("fraction").agg(
        F.round(F.avg("n")).cast("long").alias("train_size"), F.avg("train_acc").alias("train_mean"),
        F.stddev_pop("train_acc").alias("train_std"), F.avg("val_acc").alias("val_mean"),
        F.stddev_pop("val_acc").alias("val_std")).orderBy("fraction")
