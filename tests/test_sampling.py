import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimsight.operators import sampling as S
from claimsight.plans import sampling_jobs as J
from claimsight.sources.tables import read_table


def _brute_knn(points, k):
    ids = np.array([p[0] for p in points])
    xyz = np.array([p[1:] for p in points], dtype=float)
    mean, std = xyz.mean(axis=0), xyz.std(axis=0)
    std[std == 0] = 1.0
    z = (xyz - mean) / std
    out = {}
    for i in range(len(ids)):
        d = np.sqrt(((z - z[i]) ** 2).sum(axis=1))
        order = sorted((d[j], ids[j]) for j in range(len(ids)) if ids[j] != ids[i])
        out[ids[i]] = [(int(b), a) for a, b in order[:k]]
    return out


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_minority_neighbours_exact(spark, data_root_dir, which):
    base = f"{data_root_dir}/{which}"
    claims = read_table(spark, base, "warranty_claims")
    pts = [tuple(r) for r in S.minority_points(claims).collect()]
    expected = _brute_knn(pts, 5)
    got = {}
    for r in J.minority_neighbours(spark, base).collect():
        got.setdefault(r.claim_id, []).append((r.neighbour_rank, r.neighbour_id, r.distance))
    assert set(got) == set(expected)
    for cid, exp in expected.items():
        g = sorted(got[cid])
        assert [n for _, n, _ in g] == [n for n, _ in exp], cid
        assert all(abs(a - b) < 1e-9 for (_, _, a), (_, b) in zip(g, exp))


def test_knn_with_duplicates_and_outlier(spark):
    # Points made up for the test: seven copies of one point, a far outlier and one near point.
    rows = [(i, 1.0, 1.0, 1.0) for i in range(1, 8)] + [(100, 50.0, 1.0, 1.0), (101, 2.0, 2.0, 2.0)]
    df = spark.createDataFrame(rows, "id long, a double, b double, c double")
    got = {}
    for r in S.nearest_neighbours(df, ["a", "b", "c"], 5).collect():
        got.setdefault(r.id, []).append((r.rank, r.neighbour_id))
    assert [n for _, n in sorted(got[100])] == [101, 1, 2, 3, 4]
    assert [n for _, n in sorted(got[3])] == [1, 2, 4, 5, 6]


def test_knn_over_many_blocks(spark):
    # Points made up for the test: more than one block holds, and a place shared by 3,000 of them.
    rng = np.random.default_rng(3)
    xyz = np.vstack([np.round(rng.normal(size=(3000, 3)), 2), np.zeros((3000, 3))])
    df = spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(xyz)], "id long, a double, b double, c double")
    got = {}
    for r in S.nearest_neighbours(df, ["a", "b", "c"], 5).collect():
        got.setdefault(r.id, []).append((r.rank, r.neighbour_id))
    assert len(got) == 6000
    for i in range(0, 6000, 7):
        apart = np.sqrt(((xyz - xyz[i]) ** 2).sum(axis=1))
        order = [int(j) for j in np.lexsort((np.arange(6000), apart)) if j != i][:5]
        assert [n for _, n in sorted(got[i])] == order


def test_stratified_split_counts_and_stability(spark, sf_dir):
    claims = read_table(spark, sf_dir, "warranty_claims")
    a = S.stratified_split(claims)
    b = S.stratified_split(claims.repartition(7))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    per = {(r.Fraud, r.split): r["count"] for r in a.groupBy("Fraud", "split").count().collect()}
    for label in (0, 1):
        n = sum(v for (l, _), v in per.items() if l == label)
        test = math.ceil(0.2 * n)
        assert per[(label, "test")] == test
        assert abs(per[(label, "validation")] - math.ceil(0.25 * (n - test))) <= 1
    assert a.count() == a.select("claim_id").distinct().count()


def test_holdout_and_folds(spark, sf_dir):
    h = J.holdout_split(spark, sf_dir)
    n = h.count()
    assert h.where(F.col("split") == "test").count() == math.ceil(0.3 * n)
    f = J.assign_folds(spark, sf_dir)
    sizes = f.groupBy("Fraud", "fold").count().collect()
    for label in (0, 1):
        s = [r["count"] for r in sizes if r.Fraud == label]
        assert len(s) == 5 and max(s) - min(s) <= 1
    assert f.count() == f.select("claim_id").distinct().count() == n


def test_class_weights(spark):
    # Labels made up for the test.
    df = spark.createDataFrame([(0,)] * 6 + [(1,)] * 2 + [(None,)], "Fraud int")
    got = {r.Fraud: (r.rows, r.balanced_weight, r.positive_weight) for r in S.class_weights(df, 5.0).collect()}
    assert got == {0: (6, 8 / 12, 1.0), 1: (2, 2.0, 5.0)}


def test_smote_balances_and_interpolates(spark, sf_dir):
    out = J.smote_oversample(spark, sf_dir).cache()
    counts = {r.Fraud: r["count"] for r in out.groupBy("Fraud").count().collect()}
    assert counts[0] == counts[1]
    synth = out.where("synthetic")
    assert synth.count() > 0 and synth.select("claim_id").distinct().count() == synth.count()
    real = out.where(~F.col("synthetic") & (F.col("Fraud") == 1)).agg(
        *[F.min(c).alias(f"lo_{c}") for c in ["Claim_Value", "Product_Age"]],
        *[F.max(c).alias(f"hi_{c}") for c in ["Claim_Value", "Product_Age"]]).first()
    s = synth.agg(F.min("Claim_Value").alias("a"), F.max("Claim_Value").alias("b")).first()
    assert real.lo_Claim_Value <= s.a and s.b <= real.hi_Claim_Value


def test_class_weights_matches_sql(spark, sf_dir, odd_dir):
    from tests.oracle import assert_same
    for base in (sf_dir, odd_dir):
        assert_same(J.class_weights(spark, base), base, S.CLASS_WEIGHTS_SQL)


def test_smote_computes_its_rows_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    rows = spark.createDataFrame([(i, float(i), float(i % 7), int(i % 5 == 0)) for i in range(50)],
                                 "claim_id long, a double, b double, Fraud int")
    balanced = S.smote_oversample(rows.mapInPandas(counted, rows.schema), ["a", "b"], ["a", "b"])
    assert balanced.where("Fraud = 1").count() == balanced.where("Fraud = 0").count() == 40
    assert read.value == 50
