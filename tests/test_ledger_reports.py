import pytest
from pyspark.sql import functions as F

from claimsight.operators import ledger as L
from claimsight.plans import ledger_reports as R
from tests.oracle import assert_same

CASES = [
    ("normalize_fraud_label", R.normalize_fraud_label, L.NORMALIZE_FRAUD_LABEL_SQL),
    ("valid_claims", R.valid_claims, L.VALID_CLAIMS_SQL),
    ("latest_claim_ledger", R.latest_claim_ledger, L.LATEST_CLAIM_LEDGER_SQL),
    ("current_claim_scores", R.current_claim_scores, L.CURRENT_CLAIM_SCORES_SQL),
    ("integrity_summary", R.integrity_summary, L.INTEGRITY_SUMMARY_SQL),
    ("invalid_date_breakdown", R.invalid_date_breakdown, L.INVALID_DATE_BREAKDOWN_SQL),
    ("service_center_risk", R.service_center_risk, L.SERVICE_CENTER_RISK_SQL),
    ("product_fraud_loss", R.product_fraud_loss, L.PRODUCT_FRAUD_LOSS_SQL),
    ("scored_claims", R.scored_claims, L.SCORED_CLAIMS_SQL),
    ("top_investigations", R.top_investigations, L.TOP_INVESTIGATIONS_SQL),
    ("investigation_summary", R.investigation_summary, L.INVESTIGATION_SUMMARY_SQL),
    ("repeat_customer_patterns", R.repeat_customer_patterns, L.REPEAT_CUSTOMER_PATTERNS_SQL),
    ("repeat_customer_summary", R.repeat_customer_summary, L.REPEAT_CUSTOMER_SUMMARY_SQL),
    ("monthly_fraud_trend", R.monthly_fraud_trend, L.MONTHLY_FRAUD_TREND_SQL),
    ("centre_score_summary", R.centre_score_summary, L.CENTRE_SCORE_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, sf_dir, odd_dir, name, job, sql):
    for base in (sf_dir, odd_dir):
        assert_same(job(spark, base), base, sql)


def test_investigation_rank_matches_sql_by_key(spark, odd_dir):
    # Repeated rows may swap ranks, so compare on the rank and the sort keys only.
    got = R.investigation_rank(spark, odd_dir).select("investigation_rank", "fraud_score", "claim_amount", "claim_id")
    assert_same(got, odd_dir, "SELECT investigation_rank, fraud_score, claim_amount, claim_id FROM ("
                + L.INVESTIGATION_RANK_SQL + ") r")


def test_global_rank_is_gap_free_under_many_ranges(spark, sf_dir):
    from claimsight.operators.ledger import investigation_rank
    from claimsight.sources.tables import read_table
    ranked = investigation_rank(read_table(spark, sf_dir, "claim_ledger"), read_table(spark, sf_dir, "claim_scores"),
                                ranges=37)
    stats = ranked.agg(F.count("*").alias("n"), F.min("investigation_rank").alias("lo"),
                       F.max("investigation_rank").alias("hi"),
                       F.count_distinct("investigation_rank").alias("d")).first()
    assert stats.lo == 1 and stats.hi == stats.n == stats.d


def test_label_normalisation_ignore_case(spark):
    # Labels made up for the test.
    df = spark.createDataFrame([(1, "Yes"), (2, "yes"), (3, " YES "), (4, "No"), (5, None), (6, "true")],
                               "claim_id long, fraud_label string")
    strict = {r.claim_id: r.is_fraud for r in L.normalize_fraud_label(df).collect()}
    loose = {r.claim_id: r.is_fraud for r in L.normalize_fraud_label(df, ignore_case=True).collect()}
    assert strict == {1: 1, 2: 0, 3: 0, 4: 0, 5: None, 6: 1}
    assert loose == {1: 1, 2: 1, 3: 1, 4: 0, 5: None, 6: 1}


def test_service_center_risk_known_values(spark):
    import datetime as dt
    # Claims made up for the test.
    rows = []
    # Ten valid claims for one centre by five customers: 2 claims per customer,
    # 3 early failures, amount 2000 each.
    for i in range(10):
        rows.append((i, i % 5, "SC-1", "TV", dt.date(2024, 1, 1), dt.date(2024, 1, 5 if i < 3 else 30),
                     2000, "No"))
    df = spark.createDataFrame(rows, "claim_id long, customer_id long, service_center string, product_type string, "
                                     "purchase_date date, claim_date date, claim_amount int, fraud_label string")
    df = df.withColumn("claim_amount", F.col("claim_amount").cast("decimal(12,2)"))
    r = L.service_center_risk(df).first()
    assert r.total_claims == 10 and r.early_failure_pct == 30.0 and r.claims_per_customer == 2.0
    # 0.4 * 30 + 0.3 * 20 + 0.3 * 10 = 21
    assert r.risk_score == 21.0


def test_repeat_customers_are_counted_without_multiplying_rows(spark, odd_dir):
    report = R.repeat_customer_patterns(spark, odd_dir)
    assert "Expand" not in report._jdf.queryExecution().optimizedPlan().toString()
