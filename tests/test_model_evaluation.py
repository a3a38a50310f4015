import pytest
from pyspark.sql import functions as F

from claimsight.operators import metrics as M


@pytest.fixture()
def tiny(spark):
    # Predictions made up for the test.
    rows = [("m", "test", 0, 0, 0.1), ("m", "test", 0, 0, 0.4), ("m", "test", 1, 0, 0.35), ("m", "test", 1, 1, 0.8)]
    return spark.createDataFrame(rows, "model_name string, split string, label int, prediction int, "
                                       "probability double")


def test_known_answers(tiny):
    m = M.classification_metrics(tiny).first()
    assert m.accuracy == 0.75 and round(m.f1_class_1, 4) == 0.6667 and round(m.f1_weighted, 4) == 0.7333
    assert M.roc_auc(tiny).first().roc_auc == 0.75
    assert round(M.average_precision(tiny).first().average_precision, 4) == 0.8333
    e = M.prediction_error(tiny).first()
    assert e.mse == 0.25 and e.r2 == 0.0
    cm = {(r.actual, r.predicted): r["count"] for r in M.confusion_matrix(tiny).collect()}
    assert cm == {(0, 0): 2, (0, 1): 0, (1, 0): 1, (1, 1): 1}


def test_running_totals_cross_many_ranges(spark, tiny):
    from claimsight.functions.ranking import grouped_running_totals
    pts = tiny.groupBy("model_name", "probability").agg(F.count("*").alias("c"))
    few = grouped_running_totals(pts, ["model_name"], "probability", ["c"], ranges=2, with_next=True)
    many = grouped_running_totals(pts, ["model_name"], "probability", ["c"], ranges=100, with_next=True)
    key = lambda r: r.probability
    a = sorted(few.collect(), key=key)
    b = sorted(many.collect(), key=key)
    assert [(r.cum_c, r.has_next) for r in a] == [(r.cum_c, r.has_next) for r in b] == \
        [(4, False), (3, True), (2, True), (1, True)]


def test_approximate_auc_of_crowded_scores(spark):
    from claimsight.operators.metrics import approx_roc_auc
    # Scores made up for the test: all within a millionth of 0, or nearly all equal.
    crowded = [("crowded", "test", int(i >= 4500), i * 1e-10) for i in range(5000)]
    tied = [("tied", "test", int(i < 50), 0.5 - 1e-9 * (i < 50)) for i in range(5000)]
    df = spark.createDataFrame(crowded + tied, "model_name string, split string, label int, probability double")
    got = {r.model_name: r.approx_roc_auc for r in approx_roc_auc(df).collect()}
    assert abs(got["crowded"] - 1) <= 0.005 and abs(got["tied"]) <= 0.005
