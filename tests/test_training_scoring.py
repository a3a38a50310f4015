import collections
import json
import os

import pyarrow.parquet as pq
import pytest

from claimsight.operators import metrics as M
from claimsight.plans import claim_features, training
from claimsight.sources import claims_csv
from claimsight.sources.schemas import WARRANTY_CLAIMS
from claimsight.sources.tables import read_table


@pytest.fixture(scope="module")
def trained(spark, sf_dir):
    out = training.new_run_dir(spark, sf_dir)
    result = training.train_fraud_models(spark, sf_dir, out_dir=out).collect()
    return out, result


def test_training_laws(trained):
    _, rows = trained
    assert {r.model_name for r in rows} == set(training.MD.MODEL_NAMES)
    assert sum(r.is_best for r in rows) == 1
    for r in rows:
        for v in (r.cv_f1_class_1, r.val_f1_weighted, r.test_accuracy, r.test_f1_weighted, r.test_roc_auc):
            assert 0.0 <= v <= 1.0
    best = next(r for r in rows if r.is_best)
    assert best.val_f1_weighted == max(r.val_f1_weighted for r in rows)
    assert best.test_roc_auc >= 0.65


def test_test_claims_never_trained_on(spark, sf_dir, trained):
    out, _ = trained
    splits = spark.read.parquet(f"{out}/splits")
    assert splits.count() == splits.select("claim_id").distinct().count()
    assert {r.split for r in splits.select("split").distinct().collect()} == {"train", "validation", "test"}


def test_feature_importance_laws(spark, sf_dir, trained):
    fi = training.feature_importance(spark, sf_dir).collect()
    per = collections.defaultdict(list)
    for r in fi:
        per[r.model_name].append(r)
        assert r.importance >= 0
    for name, rows in per.items():
        assert len(rows) <= 20 and [r.rank for r in rows] == list(range(1, len(rows) + 1))


def test_evaluate_saved_models_equals_comparison(spark, sf_dir, trained):
    out, _ = trained
    got = {r.model_name: r for r in training.evaluate_saved_models(spark, sf_dir).collect()}
    preds = spark.read.parquet(f"{out}/predictions")
    comp = {r.model_name: r for r in M.model_comparison(preds, "test").collect()}
    for name, r in got.items():
        c = comp[name]
        assert abs(r.f1 - c.f1) < 1e-12 and abs(r.roc_auc - c.roc_auc) < 1e-12


def test_csv_ingest_round_trip(spark, odd_dir, scratch_dir):
    table = read_table(spark, odd_dir, "warranty_claims")
    claims_csv.write_claims_csv(table, f"{scratch_dir}/csv")
    back = claims_csv.read_claims_csv(spark, f"{scratch_dir}/csv")
    assert back.schema == table.schema
    assert collections.Counter(map(tuple, back.collect())) == collections.Counter(map(tuple, table.collect()))
    typed = claim_features.ingest_warranty_claims(spark, odd_dir, f"{scratch_dir}/typed")
    assert collections.Counter(map(tuple, typed.collect())) == collections.Counter(map(tuple, table.collect()))


def test_csv_columns_are_found_by_name(spark, sf_dir, scratch_dir):
    table = read_table(spark, sf_dir, "warranty_claims").limit(50).cache()
    table.select(*reversed(table.columns)).write.option("header", "true").csv(f"{scratch_dir}/reordered")
    back = claims_csv.read_claims_csv(spark, f"{scratch_dir}/reordered")
    trimmed = ["claim_id", "State", "Region", "Claim_Value", "Fraud"]
    assert collections.Counter(tuple(r[c] for c in ("claim_id", "Claim_Value", "Fraud")) for r in back.collect()) \
        == collections.Counter(tuple(r[c] for c in ("claim_id", "Claim_Value", "Fraud")) for r in table.collect())
    assert back.select(*trimmed).where("State = 'North'").count() == 0


def test_few_training_rows_lie_in_few_partitions(spark, sf_dir):
    claims = read_table(spark, sf_dir, "warranty_claims")
    rows = training.MD.training_rows(claims, training.MD.fit_preprocessing(claims)).cache()
    assert rows.count() > 0 and rows.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
    rows.unpersist()


def _auc(rows):
    pos = [r.fraud_probability for r in rows if r.Fraud == 1]
    neg = [r.fraud_probability for r in rows if r.Fraud == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("job,floor", [(training.train_logistic_regression, 0.65),
                                       (training.train_decision_tree, 0.6)])
def test_single_model_quality_floor(spark, sf_dir, job, floor):
    rows = job(spark, sf_dir).collect()
    assert len(rows) == len({r.claim_id for r in rows})
    assert all(0 <= r.fraud_probability <= 1 and r.is_fraud == int(r.fraud_probability >= 0.5) for r in rows)
    assert _auc(rows) >= floor


def test_few_claims_are_kept_in_one_partition(spark):
    # Claims made up for the test: alike but for their value.
    claims = spark.createDataFrame([tuple({"claim_id": i, "Claim_Value": float(i), "Fraud": i % 2}.get(f.name)
                                          for f in WARRANTY_CLAIMS) for i in range(40)], WARRANTY_CLAIMS)
    joined = "spark.sql.adaptive.coalescePartitions.enabled"  # Spark doesn't always join the partitions of kept rows
    spark.conf.set(joined, "false")
    try:
        kept = training.split_claims(spark, claims, None).cache()
        assert kept.count() == 40 and kept.rdd.getNumPartitions() == 1
        kept.unpersist()
    finally:
        spark.conf.unset(joined)
