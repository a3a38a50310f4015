import pytest
from pyspark.sql import functions as F

from claimsight.operators import insights as I
from claimsight.operators import profiling as P
from claimsight.plans import claim_insights as J
from tests.oracle import assert_same, duck

CASES = [
    ("column_profile", J.column_profile, P.COLUMN_PROFILE_SQL),
    ("duplicate_count", J.duplicate_count, P.DUPLICATE_COUNT_SQL),
    ("class_distribution", J.class_distribution, P.CLASS_DISTRIBUTION_SQL),
    ("iqr_outlier_counts", J.iqr_outlier_counts, P.IQR_OUTLIER_COUNTS_SQL),
    ("numeric_summary", J.numeric_summary, P.NUMERIC_SUMMARY_SQL),
    ("preview_claims", J.preview_claims, P.PREVIEW_CLAIMS_SQL),
    ("overview_kpis", J.overview_kpis, I.OVERVIEW_KPIS_SQL),
    ("label_crosstab", J.label_crosstab, I.LABEL_CROSSTAB_SQL),
    ("fraud_rate_by_segment", J.fraud_rate_by_segment, I.FRAUD_RATE_BY_SEGMENT_SQL),
    ("area_stats", J.area_stats, I.AREA_STATS_SQL),
    ("category_density", J.category_density, I.CATEGORY_DENSITY_SQL),
    ("histogram_by_class", J.histogram_by_class, I.HISTOGRAM_BY_CLASS_SQL),
    ("box_stats_by_class", J.box_stats_by_class, I.BOX_STATS_BY_CLASS_SQL),
    ("kde_by_class", J.kde_by_class, I.KDE_BY_CLASS_SQL),
    ("correlation_matrix", J.correlation_matrix, I.CORRELATION_MATRIX_SQL),
    ("fraud_value_gap", J.fraud_value_gap, I.FRAUD_VALUE_GAP_SQL),
    ("high_risk_centres", J.high_risk_centres, I.HIGH_RISK_CENTRES_SQL),
    ("riskiest_segment", J.riskiest_segment, I.RISKIEST_SEGMENT_SQL),
    ("potential_savings", J.potential_savings, I.POTENTIAL_SAVINGS_SQL),
    ("centre_risk_matrix", J.centre_risk_matrix, I.CENTRE_RISK_MATRIX_SQL),
    ("age_value_grid", J.age_value_grid, I.AGE_VALUE_GRID_SQL),
    ("rule_score", J.rule_score, I.RULE_SCORE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_insight_matches_sql(spark, sf_dir, odd_dir, name, job, sql):
    for base in (sf_dir, odd_dir):
        assert_same(job(spark, base), base, sql, tol_digits=7)


def test_quartiles_interpolate_like_pandas(spark):
    # Values made up for the test.
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 4, 10)] + [(None,)], "x double")
    from claimsight.functions.quantiles import exact_quantiles
    r = exact_quantiles(df, ["x"], [0.25, 0.5, 0.75]).first()
    assert (r.q0, r.q1, r.q2) == (1.75, 3.0, 5.5)


def test_approx_profile_exact_for_small_cardinality(spark, sf_dir):
    got = {r.column_name: r for r in J.approx_column_profile(spark, sf_dir).collect()}
    cols = ["claim_id", "customer_id", "service_center", "product_type", "purchase_date", "claim_date",
            "claim_amount", "fraud_label", "recorded_at"]
    exact = duck(sf_dir, "SELECT " + ", ".join(f"COUNT(DISTINCT {c})" for c in cols) + " FROM claim_ledger")[1][0]
    for c, e in zip(cols, exact):
        a = got[c].approx_distinct
        assert abs(a - e) <= 0.05 * e
        if e < 1000:
            assert a == e


def test_approx_iqr_quartiles_within_rank_bound(spark, sf_dir):
    import duckdb, os
    got = {r.column_name: r for r in J.approx_iqr_outlier_counts(spark, sf_dir).collect()}
    con = duckdb.connect()
    path = os.path.join(sf_dir, "claim_ledger.parquet")
    for name, expr in [("claim_amount", "CAST(claim_amount AS DOUBLE)"),
                       ("days_to_claim", "CAST(date_diff('day', purchase_date, claim_date) AS DOUBLE)")]:
        vals = sorted(v for (v,) in con.execute(f"SELECT {expr} FROM read_parquet('{path}')").fetchall()
                      if v is not None)
        n = len(vals)
        r = got[name]
        for p, q in ((0.25, r.q1), (0.75, r.q3)):
            ranks = [i for i, v in enumerate(vals) if v == q]
            assert ranks and min(abs(i - p * (n - 1)) for i in ranks) <= 0.01 * n + 1
        assert r.outliers == sum(1 for v in vals if v < r.lower_fence or v > r.upper_fence)


def test_rule_score_all_rules(spark):
    # Claims made up for the test: one firing every rule, one with every operand missing.
    df = spark.createDataFrame([(1, 25000.0, 10, 15, "Business", "TV"), (2, None, None, None, None, None)],
                               "claim_id long, Claim_Value double, Product_Age int, Service_Centre int, "
                               "Consumer_profile string, Product_type string")
    rows = {r.claim_id: r for r in I.rule_score(df).collect()}
    assert (rows[1].rule_score, rows[1].rule_level, rows[1].rule_confidence, rows[1].rule_action) == \
        (0.95, "High", 0.1, "review")
    assert (rows[2].rule_score, rows[2].rule_level, rows[2].rule_action) == (0.0, "Low", "process")


def test_histogram_constant_column_in_bin_one(spark):
    # Claims made up for the test.
    df = spark.createDataFrame([(5.0, 1, 1.0, 0), (5.0, 2, 2.0, 1)], "Claim_Value double, Product_Age int, "
                                                                      "Call_details double, Fraud int")
    rows = I.histogram_by_class(df).where(F.col("column_name") == "Claim_Value").collect()
    assert {r.bin for r in rows} == {1}
    top = I.histogram_by_class(df).where(F.col("column_name") == "Product_Age").collect()
    assert {(r.bin, r.Fraud) for r in top} == {(1, 0), (20, 1)}


def test_overview_of_an_empty_table(spark, sf_dir):
    row = I.overview_kpis(spark.read.parquet(f"{sf_dir}/warranty_claims.parquet").limit(0)).first()
    assert tuple(row) == (0, 0, None, None)
