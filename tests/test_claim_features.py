import pytest

from claimsight.operators import cleaning as C
from claimsight.operators import features as FE
from claimsight.plans import claim_features as J
from claimsight.sources.tables import read_table
from tests.oracle import assert_same

CASES = [
    ("decode_issue_codes", J.decode_issue_codes, C.DECODE_ISSUE_CODES_SQL),
    ("impute_median", J.impute_median, C.IMPUTE_MEDIAN_SQL),
    ("impute_mode", J.impute_mode, C.IMPUTE_MODE_SQL),
    ("clip_business_rules", J.clip_business_rules, C.CLIP_BUSINESS_RULES_SQL),
    ("iqr_filter", J.iqr_filter, C.IQR_FILTER_SQL),
    ("drop_duplicate_claims", J.drop_duplicate_claims, C.DROP_DUPLICATE_CLAIMS_SQL),
    ("clean_claims", J.clean_claims, C.CLEAN_CLAIMS_SQL),
    ("derive_claim_features", J.derive_claim_features, FE.DERIVE_CLAIM_FEATURES_SQL),
    ("label_encode", J.label_encode, FE.LABEL_ENCODE_SQL),
    ("standard_scale", J.standard_scale, FE.STANDARD_SCALE_SQL),
    ("minmax_scale", J.minmax_scale, FE.MINMAX_SCALE_SQL),
    ("robust_scale", J.robust_scale, FE.ROBUST_SCALE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_feature_matches_sql(spark, sf_dir, odd_dir, name, job, sql):
    for base in (sf_dir, odd_dir):
        assert_same(job(spark, base), base, sql, tol_digits=7)


def test_known_values(spark):
    # Values made up for the test.
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate([1, 2, 4, 10])] + [(9, None)],
                               "claim_id long, Claim_Value double")
    med = C.fit_medians(df, ["Claim_Value"])
    assert med == {"Claim_Value": 3.0}
    stats = FE.fit_standard(df, ["Claim_Value"])
    assert stats["Claim_Value"][0] == 4.25 and abs(stats["Claim_Value"][1] - 3.49106) < 1e-5
    modes = C.fit_modes(spark.createDataFrame([("b",), ("a",), ("b",), ("a",), ("c",), (None,)], "x string"), ["x"])
    assert modes == {"x": "a"}
    codes = FE.category_code_table(
        spark.createDataFrame([("Low",), ("Medium",), ("High",), ("Very_High",), (None,)], "x string"), ["x"])
    assert {r.value: r.code for r in codes.collect()} == {"High": 0, "Low": 1, "Medium": 2, "Very_High": 3, "nan": 4}


def test_clamp_keeps_nulls(spark):
    # Claims made up for the test, outside both limits.
    df = spark.createDataFrame([(1, -100.0, -5), (2, 150000.0, 4200), (3, None, None)],
                               "claim_id long, Claim_Value double, Product_Age int")
    got = {r.claim_id: (r.Claim_Value, r.Product_Age) for r in C.clip_business_rules(df).collect()}
    assert got == {1: (0.0, 0), 2: (100000.0, 3650), 3: (None, None)}


def test_cleaning_transformer_replays_apply(spark, odd_dir):
    raw = read_table(spark, odd_dir, "warranty_claims")
    state = C.fit_cleaning(raw)
    direct = C.apply_cleaning(raw, state).select("claim_id", *[c for c in raw.columns if c != "claim_id"])
    staged = C.cleaning_transformer(state).transform(raw).select(*direct.columns)
    assert sorted(map(tuple, direct.collect()), key=str) == sorted(map(tuple, staged.collect()), key=str)


def test_scaling_transformer_replays_apply(spark, odd_dir):
    raw = read_table(spark, odd_dir, "warranty_claims")
    stats = FE.fit_robust(raw)
    a = FE.apply_scaling(raw, stats).select("claim_id", *stats).collect()
    b = FE.scaling_transformer(stats).transform(raw).select("claim_id", *stats).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)
