"""How well scores found fraud, and at which score a claim should count as fraud."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsight.functions.columns import HIGH_RISK_THRESHOLD, is_confirmed_fraud
from claimsight.operators.ledger import _flagged_claims, current_claim_scores, latest_claim_ledger
from claimsight.operators.metrics import roc_auc, threshold_counts


def _share(part: Column, whole: Column) -> Column:
    """part / whole, and 0 where both are 0."""
    return F.coalesce(F.try_divide(part, whole), F.lit(0.0))


def score_outcome_report(ledger: DataFrame, scores: DataFrame, threshold: float = HIGH_RISK_THRESHOLD) -> DataFrame:
    """Per month of the claims: how the scores of investigated claims agree with what the investigations found.

    ``caught_amount`` and ``missed_amount`` are the fraud money in claims at or above the threshold and
    below it.  ``roc_auc`` is NULL where a month has only frauds or none.
    """
    claims = latest_claim_ledger(ledger).where("claim_date IS NOT NULL AND fraud_label IS NOT NULL")
    judged = claims.join(current_claim_scores(scores).where("score IS NOT NULL"), "claim_id").select(
        F.trunc("claim_date", "MM").alias("month"), is_confirmed_fraud("fraud_label").alias("label"),
        F.col("score").alias("probability"), F.greatest("claim_amount", F.lit(0).cast("decimal(12,2)")).alias("amount"))
    fraud, flagged = F.col("label") == 1, F.col("probability") >= threshold

    def money(found: Column) -> Column:
        return F.coalesce(F.sum(F.when(found, F.col("amount"))), F.lit(0)).cast("decimal(22,2)")

    months = judged.groupBy("month").agg(
        F.count(F.lit(1)).alias("claims"), F.count_if(fraud).alias("frauds"), F.count_if(flagged).alias("flagged"),
        F.count_if(fraud & flagged).alias("caught"), money(fraud & flagged).alias("caught_amount"),
        money(fraud & ~flagged).alias("missed_amount"))
    return months.join(roc_auc(judged, ["month"]).select("month", "roc_auc"), "month", "left").select(
        "month", "claims", "frauds", "flagged", "caught", _share(F.col("caught"), F.col("flagged")).alias("precision"),
        _share(F.col("caught"), F.col("frauds")).alias("recall"), "roc_auc", "caught_amount", "missed_amount")


def investigation_rank_by_centre(ledger: DataFrame, scores: DataFrame, k: int = 500) -> DataFrame:
    """The first ``k`` claims of each service centre by score, then amount.

    Up to 1,000, Spark drops rows that cannot be among a centre's first ``k`` before it shuffles, so a
    centre with most of the claims sends few of them to its task.
    """
    order = Window.partitionBy("service_center").orderBy(
        F.desc("fraud_score"), F.desc("claim_amount"), "claim_id", F.asc_nulls_first("product_type"), F.asc_nulls_first("days_to_claim"))
    ranked = _flagged_claims(ledger, scores).withColumn("centre_rank", F.row_number().over(order)).where(F.col("centre_rank") <= k)
    return ranked.select("service_center", F.col("centre_rank").cast("long").alias("centre_rank"), "claim_id", "claim_amount",
                         "product_type", "days_to_claim", "fraud_score", "risk_category")


def tune_decision_threshold(predictions: DataFrame) -> DataFrame:
    """Per model, the threshold with the best fraud F1 on validation rows, and what it gives on test rows.

    Each distinct probability of the validation rows is tried; of equally good ones the highest is taken.
    """
    def f1(hits: Column, predicted: Column, frauds: Column) -> Column:
        return _share(2 * hits, predicted + frauds)  # one division, so equal shares are equal numbers

    tried = threshold_counts(predictions.where("split = 'validation'"), ["model_name"]).select(
        "model_name", "probability", f1(F.col("cum_pos"), F.col("cum_pos") + F.col("cum_neg"), F.col("P")).alias("f1"))
    best = tried.groupBy("model_name").agg(F.max(F.struct("f1", "probability")).alias("best"))
    test = predictions.where("split = 'test' AND probability IS NOT NULL").join(F.broadcast(best), "model_name")  # a row per model
    fraud, over, half = F.col("label") == 1, F.col("probability") >= F.col("best.probability"), F.col("probability") >= 0.5
    counts = test.groupBy("model_name", "best").agg(
        F.count_if(fraud).alias("frauds"), F.count_if(over).alias("over"), F.count_if(over & fraud).alias("hits"),
        F.count_if(half).alias("half"), F.count_if(half & fraud).alias("half_hits"))
    return counts.select(
        "model_name", F.col("best.probability").alias("threshold"), F.col("best.f1").alias("validation_f1"),
        _share(F.col("hits"), F.col("over")).alias("test_precision"), _share(F.col("hits"), F.col("frauds")).alias("test_recall"),
        f1(F.col("hits"), F.col("over"), F.col("frauds")).alias("test_f1"),
        f1(F.col("half_hits"), F.col("half"), F.col("frauds")).alias("default_test_f1"))


SCORE_OUTCOME_REPORT_SQL = """
WITH claims AS (
  SELECT * FROM claim_ledger
  QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY recorded_at DESC, fraud_label IS NULL, fraud_label DESC NULLS LAST,
    customer_id DESC NULLS LAST, service_center DESC NULLS LAST, product_type DESC NULLS LAST, purchase_date DESC NULLS LAST,
    claim_date DESC NULLS LAST, claim_amount DESC NULLS LAST) = 1),
scores AS (
  SELECT * FROM claim_scores
  QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY scored_at DESC, score DESC NULLS LAST) = 1),
judged AS (
  SELECT CAST(date_trunc('month', claim_date) AS date) AS month, fraud_label IN ('Yes', '1', 'TRUE', 'true') AS fraud, score,
    score >= 0.7 AS flagged, greatest(claim_amount, 0) AS amount
  FROM claims JOIN scores USING (claim_id) WHERE claim_date IS NOT NULL AND fraud_label IS NOT NULL AND score IS NOT NULL),
pairs AS (
  SELECT a.month, avg(CASE WHEN a.score > b.score THEN 1 WHEN a.score = b.score THEN 0.5 ELSE 0 END) AS roc_auc
  FROM judged a JOIN judged b ON a.month = b.month AND a.fraud AND NOT b.fraud GROUP BY 1),
months AS (
  SELECT month, count(*) AS claims, count(*) FILTER (WHERE fraud) AS frauds, count(*) FILTER (WHERE flagged) AS flagged,
    count(*) FILTER (WHERE fraud AND flagged) AS caught, coalesce(sum(amount) FILTER (WHERE fraud AND flagged), 0) AS caught_amount,
    coalesce(sum(amount) FILTER (WHERE fraud AND NOT flagged), 0) AS missed_amount
  FROM judged GROUP BY month)
SELECT month, claims, frauds, flagged, caught, coalesce(caught / nullif(flagged, 0), 0) AS precision,
  coalesce(caught / nullif(frauds, 0), 0) AS recall, roc_auc, caught_amount, missed_amount
FROM months LEFT JOIN pairs USING (month)
"""

INVESTIGATION_RANK_BY_CENTRE_SQL = """
SELECT service_center, row_number() OVER (PARTITION BY service_center ORDER BY score DESC, claim_amount DESC, claim_id,
    product_type NULLS FIRST, claim_date - purchase_date NULLS FIRST) AS centre_rank,
  claim_id, claim_amount, product_type, claim_date - purchase_date AS days_to_claim, score AS fraud_score,
  CASE WHEN score >= 0.7 THEN 'High Risk' WHEN score >= 0.5 THEN 'Medium Risk' ELSE 'Low Risk' END AS risk_category
FROM claim_ledger JOIN claim_scores USING (claim_id)
WHERE score > 0 AND claim_date >= purchase_date AND claim_amount > 0 QUALIFY centre_rank <= 500
"""

TUNE_DECISION_THRESHOLD_SQL = """
WITH tried AS (
  SELECT t.model_name, t.probability AS threshold,
    2 * count(*) FILTER (WHERE r.label = 1 AND r.probability >= t.probability)
      / (count(*) FILTER (WHERE r.probability >= t.probability) + count(*) FILTER (WHERE r.label = 1)) AS f1
  FROM (SELECT DISTINCT model_name, probability FROM model_predictions WHERE split = 'validation' AND probability IS NOT NULL) t
  JOIN model_predictions r ON r.model_name = t.model_name AND r.split = 'validation' AND r.probability IS NOT NULL
  GROUP BY ALL),
best AS (SELECT * FROM tried QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY f1 DESC, threshold DESC) = 1),
counts AS (
  SELECT model_name, threshold, f1, count(*) FILTER (WHERE label = 1) AS frauds, count(*) FILTER (WHERE probability >= threshold) AS over,
    count(*) FILTER (WHERE label = 1 AND probability >= threshold) AS hits, count(*) FILTER (WHERE probability >= 0.5) AS half,
    count(*) FILTER (WHERE label = 1 AND probability >= 0.5) AS half_hits
  FROM best JOIN model_predictions USING (model_name) WHERE split = 'test' AND probability IS NOT NULL GROUP BY ALL)
SELECT model_name, threshold, f1 AS validation_f1, coalesce(hits / nullif(over, 0), 0) AS test_precision,
  coalesce(hits / nullif(frauds, 0), 0) AS test_recall, coalesce(2 * hits / nullif(over + frauds, 0), 0) AS test_f1,
  coalesce(2 * half_hits / nullif(half + frauds, 0), 0) AS default_test_f1
FROM counts
"""
