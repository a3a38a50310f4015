"""Ledger report jobs: read ``claim_ledger`` / ``claim_scores`` and build each report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsight.operators import history, outcomes
from claimsight.operators import ledger as L
from claimsight.plans.training import artifacts_dir
from claimsight.sources.merged_table import MergedTable
from claimsight.sources.tables import read_table

# Reports are tested against a fixed as-of date, so that the monthly trend
# does not depend on the day it runs; pass ``as_of`` to report for today.
DEFAULT_AS_OF = "2026-12-31"


def _ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "claim_ledger")


def _scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "claim_scores")


def normalize_fraud_label(spark: SparkSession, base_dir: str, ignore_case: bool = False) -> DataFrame:
    return L.normalize_fraud_label(_ledger(spark, base_dir), ignore_case)


def valid_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.valid_claims(_ledger(spark, base_dir))


def ledger_table(spark: SparkSession, root: str) -> MergedTable:
    """The lasting ledger below a folder: one current row per claim, and how many rows it was merged from."""
    return MergedTable(spark, root, "claim_id", L.LATEST_LEDGER_COLUMNS, lambda rows: L.latest_claim_ledger(rows, "versions"))


def score_table(spark: SparkSession, root: str) -> MergedTable:
    """The lasting score table below a folder: one current score per claim."""
    return MergedTable(spark, root, "claim_id", "claim_id long, score double, scored_at timestamp", L.current_claim_scores)


def latest_claim_ledger(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Merge new files of the ledger into the lasting ledger table, and return the table.

    A file that was merged before is not read again, so a repeated run only adds what has arrived since.
    """
    table = ledger_table(spark, root or f"{artifacts_dir(spark, base_dir)}/tables/claim_ledger")
    table.apply_new_files(_ledger(spark, base_dir), lambda rows: rows.withColumn("versions", F.lit(1).cast("long")))
    return table.read()


def current_claim_scores(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Merge new files of scores into the lasting score table, and return the table."""
    table = score_table(spark, root or f"{artifacts_dir(spark, base_dir)}/tables/claim_scores")
    table.apply_new_files(_scores(spark, base_dir), lambda rows: rows)
    return table.read()


def integrity_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.integrity_summary(_ledger(spark, base_dir))


def invalid_date_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.invalid_date_breakdown(_ledger(spark, base_dir))


def service_center_risk(spark: SparkSession, base_dir: str, min_claims: int = 10, early_days: int = 14) -> DataFrame:
    return L.service_center_risk(_ledger(spark, base_dir), min_claims, early_days)


def product_fraud_loss(spark: SparkSession, base_dir: str, min_claims: int = 10) -> DataFrame:
    return L.product_fraud_loss(_ledger(spark, base_dir), min_claims)


def scored_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.scored_claims(_ledger(spark, base_dir), _scores(spark, base_dir))


def investigation_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.investigation_rank(_ledger(spark, base_dir), _scores(spark, base_dir))


def top_investigations(spark: SparkSession, base_dir: str, k: int = 500) -> DataFrame:
    return L.top_investigations(_ledger(spark, base_dir), _scores(spark, base_dir), k)


def investigation_summary(spark: SparkSession, base_dir: str, k: int = 500) -> DataFrame:
    return L.investigation_summary(_ledger(spark, base_dir), _scores(spark, base_dir), k)


def repeat_customer_patterns(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.repeat_customer_patterns(_ledger(spark, base_dir))


def repeat_customer_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.repeat_customer_summary(_ledger(spark, base_dir))


def monthly_fraud_trend(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return L.monthly_fraud_trend(_ledger(spark, base_dir), _scores(spark, base_dir), as_of)


def centre_score_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.centre_score_summary(_ledger(spark, base_dir), _scores(spark, base_dir))


def claim_history_features(spark: SparkSession, base_dir: str, days: int = 365) -> DataFrame:
    return history.claim_history_features(_ledger(spark, base_dir), days)


def claim_audit_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.claim_audit_history(_ledger(spark, base_dir))


def investigation_rank_by_centre(spark: SparkSession, base_dir: str, k: int = 500) -> DataFrame:
    return outcomes.investigation_rank_by_centre(_ledger(spark, base_dir), _scores(spark, base_dir), k)


def score_outcome_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return outcomes.score_outcome_report(_ledger(spark, base_dir), _scores(spark, base_dir))


def ledger_report_suite(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                        as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Run the whole ledger report set and write each report as Parquet.

    Validates ledger rows, merges score rows into one current score per claim
    (the reports' score input), and writes the integrity summary, invalid-date
    breakdown, centre risk, product loss, top investigations, investigation
    summary, repeat customers and monthly trend.  Returns one row per report
    with its row count and folder.
    """
    import uuid
    out_dir = out_dir or f"{artifacts_dir(spark, base_dir)}/reports-{uuid.uuid4().hex[:8]}"
    ledger = _ledger(spark, base_dir)
    scores = L.current_claim_scores(_scores(spark, base_dir))
    reports = {
        "valid_claims": L.valid_claims(ledger),
        "integrity_summary": L.integrity_summary(ledger),
        "invalid_date_breakdown": L.invalid_date_breakdown(ledger),
        "service_center_risk": L.service_center_risk(ledger),
        "product_fraud_loss": L.product_fraud_loss(ledger),
        "top_investigations": L.top_investigations(ledger, scores),
        "investigation_summary": L.investigation_summary(ledger, scores),
        "repeat_customer_patterns": L.repeat_customer_patterns(ledger),
        "repeat_customer_summary": L.repeat_customer_summary(ledger),
        "monthly_fraud_trend": L.monthly_fraud_trend(ledger, scores, as_of),
    }
    rows = []
    for name, df in reports.items():
        path = f"{out_dir}/{name}"
        df.write.parquet(path)
        rows.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(rows, "report string, rows long, path string").orderBy(F.col("report"))
