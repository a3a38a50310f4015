"""Fraud reports over the claim ledger and its scores.

The ledger (``claim_ledger``) records claims as service centres send them; the
score table (``claim_scores``) holds model scores per claim.  These operators
check the ledger's integrity, build the per-centre, per-product and
per-customer risk reports, rank claims for investigation and track the monthly
trend.  Each is a lazy DataFrame function; parameters replace the constants of
a hand-written report script.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsight.functions.columns import (
    cents,
    mean_half_up,
    days_between,
    is_confirmed_fraud,
    ratio_half_up,
    risk_category,
    round_half_up,
)
from claimsight.functions.ranking import global_row_number, join_null_safe

# ---------------------------------------------------------------------------
# Row-level validity and labels
# ---------------------------------------------------------------------------


def dates_in_order(purchase: str = "purchase_date", claim: str = "claim_date") -> Column:
    """Both dates present and the claim not dated before the purchase (never NULL)."""
    p, c = F.col(purchase), F.col(claim)
    return F.coalesce(p.isNotNull() & c.isNotNull() & (c >= p), F.lit(False))


def amount_positive(amount: str = "claim_amount") -> Column:
    a = F.col(amount)
    return F.coalesce(a.isNotNull() & (a > 0), F.lit(False))


def dated_rows() -> Column:
    """Filter form of ``dates_in_order``: plain predicates, so NOT NULL tests reach the Parquet scan."""
    p, c = F.col("purchase_date"), F.col("claim_date")
    return p.isNotNull() & c.isNotNull() & (c >= p)


def valid_rows() -> Column:
    """Filter form of dates in order and a positive amount (pushable to the scan)."""
    return dated_rows() & (F.col("claim_amount") > 0)


def normalize_fraud_label(ledger: DataFrame, ignore_case: bool = False) -> DataFrame:
    """Map the ledger's free-text fraud label to a 0/1 flag (NULL when unlabelled)."""
    return ledger.select("claim_id", "fraud_label", is_confirmed_fraud("fraud_label", ignore_case).alias("is_fraud"))


def valid_claims(ledger: DataFrame) -> DataFrame:
    """Flag each ledger row with the validity tests the reports apply."""
    return ledger.select(
        "claim_id",
        days_between("claim_date", "purchase_date").alias("days_to_claim"),
        dates_in_order().alias("dates_ok"),
        amount_positive().alias("amount_ok"),
        F.col("fraud_label").isNotNull().alias("labelled"),
    )


# ---------------------------------------------------------------------------
# Upserts: one current row per claim
# ---------------------------------------------------------------------------

_LEDGER_VALUE_COLUMNS = ["customer_id", "service_center", "product_type", "purchase_date", "claim_date",
                         "claim_amount", "fraud_label"]


def row_order() -> Column:
    """A ledger row as a struct, of which the greatest is a claim's current one."""
    return F.struct("recorded_at", F.col("fraud_label").isNotNull().alias("_labelled"), "fraud_label",
                    *[c for c in _LEDGER_VALUE_COLUMNS if c != "fraud_label"])


#: Columns of ``latest_claim_ledger``.
LATEST_LEDGER_COLUMNS = ("claim_id long, customer_id long, service_center string, product_type string, purchase_date date, "
                         "claim_date date, claim_amount decimal(12,2), fraud_label string, recorded_at timestamp, versions long")


def latest_claim_ledger(ledger: DataFrame, versions_col: str | None = None) -> DataFrame:
    """One current row per claim_id: the latest ``recorded_at`` wins.

    Among rows tied on ``recorded_at`` a non-NULL label wins, then the greatest
    label; the remaining columns only make the choice deterministic.  The choice
    is a ``max`` over a struct, so it is a partial-then-final hash aggregate that
    is independent of arrival order and of repeated rows.  ``versions`` counts
    the input rows per claim (or sums ``versions_col`` when merging state that
    already carries counts).
    """
    pick = F.max(row_order()).alias("_pick")
    count = F.sum(versions_col).cast("long") if versions_col else F.count(F.lit(1))
    merged = ledger.groupBy("claim_id").agg(pick, count.alias("versions"))
    return merged.select("claim_id", *[F.col(f"_pick.{c}").alias(c) for c in _LEDGER_VALUE_COLUMNS],
                         F.col("_pick.recorded_at").alias("recorded_at"), "versions")


def current_claim_scores(scores: DataFrame) -> DataFrame:
    """One current score per claim_id: latest ``scored_at``, then non-NULL, then higher score.

    ``max`` over a struct is associative, commutative and idempotent, so merging
    new score rows into an existing current table with the same function gives
    the same answer however often rows are re-applied.
    """
    pick = F.max(F.struct(F.col("scored_at"), F.col("score").isNotNull().alias("_has"), F.col("score"))).alias("_p")
    return (scores.groupBy("claim_id").agg(pick)
            .select("claim_id", F.col("_p.score").alias("score"), F.col("_p.scored_at").alias("scored_at")))


# ---------------------------------------------------------------------------
# Integrity reports
# ---------------------------------------------------------------------------


def integrity_summary(ledger: DataFrame) -> DataFrame:
    """One row of ledger data-quality counts and the share of claims dated before purchase."""
    p, c = F.col("purchase_date"), F.col("claim_date")
    agg = ledger.agg(
        F.count(F.lit(1)).alias("total_claims"),
        F.count_if(p.isNotNull() & c.isNotNull() & (c < p)).alias("invalid_date_claims"),
        F.count_if(p.isNull() | c.isNull()).alias("missing_dates"),
        F.count_if(F.col("claim_amount").isNull() | (F.col("claim_amount") <= 0)).alias("invalid_amounts"),
        F.count_if(F.col("service_center").isNull() | (F.trim(F.col("service_center")) == "")
                   ).alias("missing_service_centers"),
    )
    return agg.select("*", ratio_half_up(F.col("invalid_date_claims") * 100, F.col("total_claims"), 2)
                      .alias("invalid_date_pct"))


def invalid_date_breakdown(ledger: DataFrame) -> DataFrame:
    """Claims dated before purchase, per centre and product as stored, with their day-gap range."""
    p, c = F.col("purchase_date"), F.col("claim_date")
    gap = days_between(c, p)
    return (ledger.where(p.isNotNull() & c.isNotNull() & (c < p))
            .groupBy("service_center", "product_type")
            .agg(F.count(F.lit(1)).alias("invalid_claims"), F.min(gap).alias("min_days_diff"),
                 F.max(gap).alias("max_days_diff"))
            .orderBy(F.desc("invalid_claims")))


# ---------------------------------------------------------------------------
# Risk reports
# ---------------------------------------------------------------------------


def service_center_risk(ledger: DataFrame, min_claims: int = 10, early_days: int = 14) -> DataFrame:
    """Risk score per service centre over valid claims.

    risk_score = 0.4 * early-failure % + 0.3 * min(20 * (claims per customer - 1), 40)
    + 0.3 * max(0, (mean amount - 1000) / 100), from unrounded parts.  Centres
    with fewer than ``min_claims`` valid claims are left out.
    """
    valid = ledger.where(valid_rows())
    gap = days_between("claim_date", "purchase_date")
    g = valid.groupBy("service_center").agg(
        F.count(F.lit(1)).alias("total_claims"),
        F.count_if(F.col("claim_date") <= F.date_add("purchase_date", early_days)).alias("early"),
        F.sum("claim_amount").alias("amount_sum"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum(gap).alias("days_sum"),
        F.count_distinct("product_type").alias("product_variety"),
    )
    return _risk_report(g, min_claims)


def _risk_report(g: DataFrame, min_claims: int) -> DataFrame:
    """The centre risk report from per-centre totals (claims, early, amount, customers, days, products)."""
    g = g.where(F.col("total_claims") >= min_claims)
    n = F.col("total_claims")
    early_pct = F.col("early") * 100.0 / n
    per_customer = F.when(F.col("customers") > 0, n / F.col("customers"))
    mean_amount = F.col("amount_sum").cast("double") / n
    score = (F.lit(0.4) * early_pct
             + F.lit(0.3) * F.least(F.lit(20.0) * (per_customer - 1), F.lit(40.0))
             + F.lit(0.3) * F.greatest(F.lit(0.0), (mean_amount - 1000) / 100))
    score = F.when(per_customer.isNotNull(), score)
    return g.select(
        "service_center",
        F.col("total_claims").cast("long").alias("total_claims"),
        ratio_half_up(F.col("early") * 100, n, 2).alias("early_failure_pct"),
        ratio_half_up(cents("amount_sum"), n * 100, 2).alias("avg_claim_amount"),
        ratio_half_up(n, F.col("customers"), 2).alias("claims_per_customer"),
        ratio_half_up(F.col("days_sum"), n, 1).alias("avg_days_to_claim"),
        F.col("product_variety").cast("long").alias("product_variety"),
        round_half_up(score, 2).alias("risk_score"),
    ).orderBy(F.desc_nulls_last("risk_score"), F.desc("early_failure_pct"))


def center_risk_partials(ledger: DataFrame, early_days: int = 14) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Mergeable partial state of the centre risk report for a slice of ledger rows.

    Per-centre sums, plus the distinct (centre, customer) and (centre, product)
    pairs needed for the distinct counts.
    """
    valid = ledger.where(valid_rows())
    sums = valid.groupBy("service_center").agg(
        F.count(F.lit(1)).alias("total_claims"),
        F.count_if(F.col("claim_date") <= F.date_add("purchase_date", early_days)).alias("early"),
        F.sum("claim_amount").cast("decimal(30,2)").alias("amount_sum"),
        F.sum(days_between("claim_date", "purchase_date")).cast("long").alias("days_sum"))
    customers = valid.where(F.col("customer_id").isNotNull()).select("service_center", "customer_id").distinct()
    products = valid.where(F.col("product_type").isNotNull()).select("service_center", "product_type").distinct()
    return sums, customers, products


def merge_center_sums(new: DataFrame, old: DataFrame | None) -> DataFrame:
    """Add per-centre sums of two slices (NULL centre is its own key)."""
    if old is None:
        return new
    both = old.unionByName(new)
    return both.groupBy("service_center").agg(
        F.sum("total_claims").cast("long").alias("total_claims"), F.sum("early").cast("long").alias("early"),
        F.sum("amount_sum").cast("decimal(30,2)").alias("amount_sum"),
        F.sum("days_sum").cast("long").alias("days_sum"))


def center_risk_from_partials(sums: DataFrame, customers: DataFrame, products: DataFrame,
                              min_claims: int = 10) -> DataFrame:
    """The centre risk report from merged partial state."""
    c = customers.groupBy("service_center").agg(F.count(F.lit(1)).alias("customers"))
    p = products.groupBy("service_center").agg(F.count(F.lit(1)).alias("product_variety"))
    g = join_null_safe(join_null_safe(sums, c, ["service_center"], "left"), p, ["service_center"], "left")
    g = g.select("service_center", "total_claims", "early", "amount_sum", "days_sum",
                 F.coalesce("customers", F.lit(0)).alias("customers"),
                 F.coalesce("product_variety", F.lit(0)).alias("product_variety"))
    return _risk_report(g, min_claims)


def product_fraud_loss(ledger: DataFrame, min_claims: int = 10, ignore_case: bool = False) -> DataFrame:
    """Fraud rate and estimated loss per product type over labelled, validly dated claims.

    Loss = confirmed frauds x mean amount of all the product's claims.
    """
    rows = ledger.where(F.col("fraud_label").isNotNull() & dated_rows())
    g = rows.groupBy("product_type").agg(
        F.count(F.lit(1)).alias("total_claims"),
        F.sum(is_confirmed_fraud("fraud_label", ignore_case)).cast("long").alias("confirmed_fraud"),
        F.sum("claim_amount").alias("amount_sum"),
        F.count("claim_amount").alias("amount_n"),
        F.sum(days_between("claim_date", "purchase_date")).alias("days_sum"),
        F.count_distinct("service_center").alias("service_centers_involved"),
    ).where(F.col("total_claims") >= min_claims)
    n = F.col("total_claims")
    return g.select(
        "product_type", "total_claims", "confirmed_fraud",
        ratio_half_up(F.col("confirmed_fraud") * 100, n, 2).alias("fraud_rate_pct"),
        ratio_half_up(cents("amount_sum"), F.col("amount_n") * 100, 2).alias("avg_claim_amount"),
        ratio_half_up(F.col("days_sum"), n, 1).alias("avg_days_to_claim"),
        "service_centers_involved",
        ratio_half_up(cents("amount_sum") * F.col("confirmed_fraud"), F.col("amount_n") * 100, 2)
        .alias("estimated_fraud_loss"),
    ).orderBy(F.desc("fraud_rate_pct"), F.desc_nulls_last("estimated_fraud_loss"))


# ---------------------------------------------------------------------------
# Investigation ranking
# ---------------------------------------------------------------------------

_SCORED_COLUMNS = ["claim_id", "customer_id", "service_center", "product_type", "claim_amount", "days_to_claim",
                   "fraud_score", "risk_category"]
_RANK_COLUMNS = ["claim_id", "claim_amount", "service_center", "product_type", "days_to_claim", "fraud_score",
                 "risk_category"]
_RANK_KEYS = [("fraud_score", False), ("claim_amount", False), ("claim_id", True)]


def _valid_for_scoring(ledger: DataFrame) -> DataFrame:
    return (ledger.where(valid_rows())
            .withColumn("days_to_claim", days_between("claim_date", "purchase_date")))


def scored_claims(ledger: DataFrame, scores: DataFrame) -> DataFrame:
    """Every valid ledger claim with its score (0 when missing), day gap and risk category.

    A left join on claim_id: a claim with k score rows yields k rows.  Both
    sides are large, so Spark shuffles both on claim_id (sort-merge join).
    """
    joined = _valid_for_scoring(ledger).join(scores.select("claim_id", "score"), "claim_id", "left")
    return joined.select(
        "claim_id", "customer_id", "service_center", "product_type", "claim_amount", "days_to_claim",
        F.coalesce(F.col("score"), F.lit(0.0)).alias("fraud_score"),
        risk_category("score").alias("risk_category"),
    )


def _flagged_claims(ledger: DataFrame, scores: DataFrame) -> DataFrame:
    """Scored claims with a positive score: an inner join, with score > 0 pushed to the score scan."""
    positive = scores.where(F.col("score") > 0).select("claim_id", "score")
    joined = _valid_for_scoring(ledger).join(positive, "claim_id", "inner")
    return joined.select(
        "claim_id", "claim_amount", "service_center", "product_type", "days_to_claim",
        F.col("score").alias("fraud_score"), risk_category("score").alias("risk_category"),
    )


def investigation_rank(ledger: DataFrame, scores: DataFrame, ranges: int | None = None) -> DataFrame:
    """Rank every valid claim with a positive score: score, then amount, descending; claim_id last.

    The rank is global and gap-free; it is computed range by range (see
    ``global_row_number``) rather than in one single-task window.
    """
    ranked = global_row_number(_flagged_claims(ledger, scores), _RANK_KEYS, "investigation_rank", ranges)
    return ranked.select(*_RANK_COLUMNS, "investigation_rank")


def _top_k(ledger: DataFrame, scores: DataFrame, k: int) -> DataFrame:
    """The first k flagged claims in rank order (a bounded top-k, no full sort)."""
    order = [F.desc("fraud_score"), F.desc("claim_amount"), F.asc("claim_id")]
    top = _flagged_claims(ledger, scores).orderBy(*order).limit(k)
    # At most k rows reach this window, so its single partition is bounded by k.
    from pyspark.sql import Window
    return top.withColumn("investigation_rank", F.row_number().over(Window.orderBy(*order)).cast("long"))


def top_investigations(ledger: DataFrame, scores: DataFrame, k: int = 500) -> DataFrame:
    """The k claims most worth investigating, ranked on the unrounded score."""
    top = _top_k(ledger, scores, k)
    return (top.select("claim_id", "claim_amount", "service_center", "product_type", "days_to_claim",
                       round_half_up("fraud_score", 3).alias("fraud_score"), "risk_category", "investigation_rank")
            .orderBy("investigation_rank"))


def investigation_summary(ledger: DataFrame, scores: DataFrame, k: int = 500) -> DataFrame:
    """Flagged-claim count, and count, amount, mean score and high-risk count of the top k."""
    flagged = _flagged_claims(ledger, scores).agg(F.count(F.lit(1)).alias("total_flagged_claims"))
    top = _top_k(ledger, scores, k).agg(
        F.count(F.lit(1)).alias("recommended_investigations"),
        F.coalesce(F.sum("claim_amount"), F.lit(0).cast("decimal(22,2)")).cast("decimal(22,2)")
        .alias("estimated_savings_amount"),
        mean_half_up("fraud_score", 3).alias("avg_risk_score_top_k"),
        F.count_if(F.col("risk_category") == "High Risk").alias("high_risk_in_top_k"),
    )
    return flagged.crossJoin(top)


# ---------------------------------------------------------------------------
# Customers and trend
# ---------------------------------------------------------------------------


def repeat_customer_patterns(ledger: DataFrame) -> DataFrame:
    """Per customer with more than one validly dated claim: volume, spread, amount and timing.

    Grouping by customer tolerates a customer holding a large share of rows:
    each task pre-aggregates its rows before the shuffle.  Centres and products are counted apart,
    because in one aggregation with the rest Spark would hold every row three times.
    """
    rows = ledger.where(dated_rows())
    totals = (rows.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_claims"),
        F.sum("claim_amount").cast("decimal(22,2)").alias("total_claim_amount"),
        F.min("purchase_date").alias("first_purchase"),
        F.max("claim_date").alias("last_claim"),
        F.avg(days_between("claim_date", "purchase_date").cast("double")).alias("avg_days_to_claim"),
    ).where(F.col("total_claims") > 1))
    for column, name in (("service_center", "service_centers_used"), ("product_type", "product_types_claimed")):
        used = rows.select("customer_id", column).distinct().groupBy("customer_id").agg(F.count(column).alias(name))
        totals = join_null_safe(totals, used, ["customer_id"])
    return totals.select("customer_id", "total_claims", "service_centers_used", "product_types_claimed", "total_claim_amount",
                         "first_purchase", "last_claim", "avg_days_to_claim")


def repeat_customer_summary(ledger: DataFrame) -> DataFrame:
    """One-line summary of customers with repeat claims."""
    p = repeat_customer_patterns(ledger)
    agg = p.agg(
        F.count(F.lit(1)).alias("customers_with_multiple_claims"),
        F.count_if(F.col("total_claims") >= 5).alias("customers_with_5plus_claims"),
        F.count_if(F.col("service_centers_used") > 1).alias("customers_using_multiple_centers"),
        F.sum("total_claim_amount").alias("_amount_sum"),
        F.count("total_claim_amount").alias("_amount_n"),
        F.avg("avg_days_to_claim").alias("_days"),
    )
    return agg.select(
        "customers_with_multiple_claims", "customers_with_5plus_claims", "customers_using_multiple_centers",
        ratio_half_up(cents("_amount_sum"), F.col("_amount_n") * 100, 2).alias("avg_total_claimed_per_customer"),
        round_half_up("_days", 1).alias("avg_days_to_claim_overall"),
    )


def monthly_fraud_trend(ledger: DataFrame, scores: DataFrame, as_of: _dt.date | str | None = None,
                        months: int = 24) -> DataFrame:
    """Monthly claims, amount, high-risk count and mean score since ``as_of`` minus ``months``.

    No validity filter and no upper bound; the left join keeps every score row.
    """
    as_of_col = F.current_date() if as_of is None else F.lit(str(as_of)).cast("date")
    rows = ledger.where(F.col("claim_date").isNotNull() & (F.col("claim_date") >= F.add_months(as_of_col, -months)))
    joined = rows.select("claim_id", "claim_date", "claim_amount").join(
        scores.select("claim_id", "score"), "claim_id", "left")
    s = F.coalesce(F.col("score"), F.lit(0.0))
    return (joined.groupBy(F.year("claim_date").alias("claim_year"), F.month("claim_date").alias("claim_month"))
            .agg(F.count(F.lit(1)).alias("total_claims"),
                 F.sum("claim_amount").cast("decimal(22,2)").alias("total_amount"),
                 F.count_if(s >= 0.7).alias("high_risk_claims"),
                 mean_half_up(s, 3).alias("avg_fraud_score"))
            .orderBy(F.desc("claim_year"), F.desc("claim_month")))


def centre_score_summary(ledger: DataFrame, scores: DataFrame) -> DataFrame:
    """Per service centre: valid claims, how many carry a current score, mean score and high-risk share.

    Scores are first merged to one current score per claim, so re-scored claims
    count once.  Unscored claims count as claims but not in the score figures.
    """
    current = current_claim_scores(scores).where(F.col("score").isNotNull())
    joined = ledger.where(valid_rows()).select("claim_id", "service_center").join(current, "claim_id", "left")
    g = joined.groupBy("service_center").agg(
        F.count(F.lit(1)).alias("valid_claims"), F.count("score").alias("scored_claims"),
        mean_half_up("score", 3).alias("avg_score"), F.count_if(F.col("score") >= 0.7).alias("high_risk_claims"))
    return g.select("service_center", "valid_claims", "scored_claims", "avg_score",
                    "high_risk_claims",
                    ratio_half_up(F.col("high_risk_claims") * 100, F.col("scored_claims"), 2).alias("high_risk_pct"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what each report returns.  Tests run
# them over the same tables and compare.  ``half_up(n, d, k)`` below is spelled
# out inline: sign(n) * ((2|n|10^k + d) // 2d) / 10^k, exact on integers.
# ---------------------------------------------------------------------------

NORMALIZE_FRAUD_LABEL_SQL = """
SELECT claim_id, fraud_label,
       CAST(CASE WHEN fraud_label IS NULL THEN NULL
                 WHEN fraud_label IN ('Yes', '1', 'TRUE', 'true') THEN 1 ELSE 0 END AS INTEGER) AS is_fraud
FROM claim_ledger
"""

VALID_CLAIMS_SQL = """
SELECT claim_id,
       CAST(date_diff('day', purchase_date, claim_date) AS INTEGER) AS days_to_claim,
       COALESCE(purchase_date IS NOT NULL AND claim_date IS NOT NULL AND claim_date >= purchase_date, FALSE) AS dates_ok,
       COALESCE(claim_amount IS NOT NULL AND claim_amount > 0, FALSE) AS amount_ok,
       fraud_label IS NOT NULL AS labelled
FROM claim_ledger
"""

LATEST_CLAIM_LEDGER_SQL = """
SELECT claim_id, customer_id, service_center, product_type, purchase_date, claim_date, claim_amount,
       fraud_label, recorded_at, versions
FROM (
  SELECT *, COUNT(*) OVER (PARTITION BY claim_id) AS versions,
         ROW_NUMBER() OVER (PARTITION BY claim_id ORDER BY recorded_at DESC, (fraud_label IS NOT NULL) DESC,
                            fraud_label DESC NULLS LAST, customer_id DESC NULLS LAST, service_center DESC NULLS LAST,
                            product_type DESC NULLS LAST, purchase_date DESC NULLS LAST, claim_date DESC NULLS LAST,
                            claim_amount DESC NULLS LAST) AS rn
  FROM claim_ledger) t
WHERE rn = 1
"""

CURRENT_CLAIM_SCORES_SQL = """
SELECT claim_id, score, scored_at FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY claim_id
                               ORDER BY scored_at DESC, (score IS NOT NULL) DESC, score DESC) AS rn
  FROM claim_scores) t
WHERE rn = 1
"""

INTEGRITY_SUMMARY_SQL = """
SELECT total_claims, invalid_date_claims, missing_dates, invalid_amounts, missing_service_centers,
       CASE WHEN total_claims > 0 THEN
         CAST((2 * CAST(invalid_date_claims AS HUGEINT) * 10000 + total_claims) // (2 * total_claims) AS DOUBLE) / 100
       END AS invalid_date_pct
FROM (
  SELECT COUNT(*) AS total_claims,
         COUNT(*) FILTER (WHERE purchase_date IS NOT NULL AND claim_date IS NOT NULL AND claim_date < purchase_date)
           AS invalid_date_claims,
         COUNT(*) FILTER (WHERE purchase_date IS NULL OR claim_date IS NULL) AS missing_dates,
         COUNT(*) FILTER (WHERE claim_amount IS NULL OR claim_amount <= 0) AS invalid_amounts,
         COUNT(*) FILTER (WHERE service_center IS NULL OR trim(service_center) = '') AS missing_service_centers
  FROM claim_ledger) t
"""

INVALID_DATE_BREAKDOWN_SQL = """
SELECT service_center, product_type, COUNT(*) AS invalid_claims,
       CAST(MIN(date_diff('day', purchase_date, claim_date)) AS INTEGER) AS min_days_diff,
       CAST(MAX(date_diff('day', purchase_date, claim_date)) AS INTEGER) AS max_days_diff
FROM claim_ledger
WHERE purchase_date IS NOT NULL AND claim_date IS NOT NULL AND claim_date < purchase_date
GROUP BY service_center, product_type
ORDER BY invalid_claims DESC
"""

SERVICE_CENTER_RISK_SQL = """
WITH g AS (
  SELECT service_center, COUNT(*) AS n,
         COUNT(*) FILTER (WHERE claim_date <= purchase_date + INTERVAL 14 DAY) AS early,
         CAST(SUM(claim_amount) * 100 AS HUGEINT) AS amount_cents,
         COUNT(DISTINCT customer_id) AS customers,
         SUM(date_diff('day', purchase_date, claim_date)) AS days_sum,
         COUNT(DISTINCT product_type) AS product_variety
  FROM claim_ledger
  WHERE purchase_date IS NOT NULL AND claim_date IS NOT NULL AND claim_date >= purchase_date
    AND claim_amount IS NOT NULL AND claim_amount > 0
  GROUP BY service_center
  HAVING COUNT(*) >= 10),
s AS (
  SELECT *, early * 100.0 / n AS pct,
         CASE WHEN customers > 0 THEN CAST(n AS DOUBLE) / customers END AS cpc,
         CAST(amount_cents AS DOUBLE) / 100 / n AS mean_amount
  FROM g),
r AS (
  SELECT *, 0.4 * pct + 0.3 * least(20.0 * (cpc - 1), 40.0) + 0.3 * greatest(0.0, (mean_amount - 1000) / 100) AS score
  FROM s)
SELECT service_center, n AS total_claims,
       CAST((2 * CAST(early AS HUGEINT) * 10000 + n) // (2 * n) AS DOUBLE) / 100 AS early_failure_pct,
       CAST((2 * amount_cents * 100 + n * 100) // (2 * n * 100) AS DOUBLE) / 100 AS avg_claim_amount,
       CASE WHEN customers > 0 THEN
         CAST((2 * CAST(n AS HUGEINT) * 100 + customers) // (2 * customers) AS DOUBLE) / 100 END AS claims_per_customer,
       CAST((2 * CAST(days_sum AS HUGEINT) * 10 + n) // (2 * n) AS DOUBLE) / 10 AS avg_days_to_claim,
       product_variety,
       CASE WHEN cpc IS NOT NULL THEN sign(score) * floor(abs(score) * 100.0 + 0.5) / 100.0 END AS risk_score
FROM r
ORDER BY risk_score DESC NULLS LAST, early_failure_pct DESC
"""

PRODUCT_FRAUD_LOSS_SQL = """
WITH g AS (
  SELECT product_type, COUNT(*) AS n,
         SUM(CASE WHEN fraud_label IN ('Yes', '1', 'TRUE', 'true') THEN 1 ELSE 0 END) AS confirmed_fraud,
         CAST(SUM(claim_amount) * 100 AS HUGEINT) AS amount_cents,
         COUNT(claim_amount) AS amount_n,
         SUM(date_diff('day', purchase_date, claim_date)) AS days_sum,
         COUNT(DISTINCT service_center) AS service_centers_involved
  FROM claim_ledger
  WHERE fraud_label IS NOT NULL AND purchase_date IS NOT NULL AND claim_date IS NOT NULL
    AND claim_date >= purchase_date
  GROUP BY product_type
  HAVING COUNT(*) >= 10)
SELECT product_type, n AS total_claims, CAST(confirmed_fraud AS BIGINT) AS confirmed_fraud,
       CAST((2 * CAST(confirmed_fraud AS HUGEINT) * 10000 + n) // (2 * n) AS DOUBLE) / 100 AS fraud_rate_pct,
       CASE WHEN amount_n > 0 THEN sign(amount_cents) *
         CAST((2 * abs(amount_cents) * 100 + amount_n * 100) // (2 * amount_n * 100) AS DOUBLE) / 100 END
         AS avg_claim_amount,
       sign(days_sum) * CAST((2 * CAST(abs(days_sum) AS HUGEINT) * 10 + n) // (2 * n) AS DOUBLE) / 10
         AS avg_days_to_claim,
       service_centers_involved,
       CASE WHEN amount_n > 0 THEN sign(amount_cents * confirmed_fraud) *
         CAST((2 * abs(amount_cents * confirmed_fraud) * 100 + amount_n * 100) // (2 * amount_n * 100) AS DOUBLE) / 100
       END AS estimated_fraud_loss
FROM g
ORDER BY fraud_rate_pct DESC, estimated_fraud_loss DESC NULLS LAST
"""

SCORED_CLAIMS_SQL = """
SELECT l.claim_id, l.customer_id, l.service_center, l.product_type, l.claim_amount,
       CAST(date_diff('day', l.purchase_date, l.claim_date) AS INTEGER) AS days_to_claim,
       COALESCE(s.score, 0.0) AS fraud_score,
       CASE WHEN s.score >= 0.7 THEN 'High Risk' WHEN s.score >= 0.5 THEN 'Medium Risk' ELSE 'Low Risk' END
         AS risk_category
FROM claim_ledger l LEFT JOIN claim_scores s ON l.claim_id = s.claim_id
WHERE l.purchase_date IS NOT NULL AND l.claim_date IS NOT NULL AND l.claim_date >= l.purchase_date
  AND l.claim_amount > 0
"""

_FLAGGED_SQL = """
SELECT l.claim_id, l.claim_amount, l.service_center, l.product_type,
       CAST(date_diff('day', l.purchase_date, l.claim_date) AS INTEGER) AS days_to_claim,
       s.score AS fraud_score,
       CASE WHEN s.score >= 0.7 THEN 'High Risk' WHEN s.score >= 0.5 THEN 'Medium Risk' ELSE 'Low Risk' END
         AS risk_category
FROM claim_ledger l JOIN claim_scores s ON l.claim_id = s.claim_id
WHERE l.purchase_date IS NOT NULL AND l.claim_date IS NOT NULL AND l.claim_date >= l.purchase_date
  AND l.claim_amount > 0 AND s.score > 0
"""

INVESTIGATION_RANK_SQL = f"""
SELECT *, ROW_NUMBER() OVER (ORDER BY fraud_score DESC, claim_amount DESC, claim_id ASC) AS investigation_rank
FROM ({_FLAGGED_SQL}) f
"""

TOP_INVESTIGATIONS_SQL = f"""
SELECT claim_id, claim_amount, service_center, product_type, days_to_claim,
       sign(fraud_score) * floor(abs(fraud_score) * 1000.0 + 0.5) / 1000.0 AS fraud_score,
       risk_category, investigation_rank
FROM ({INVESTIGATION_RANK_SQL}) r
WHERE investigation_rank <= 500
ORDER BY investigation_rank
"""

INVESTIGATION_SUMMARY_SQL = f"""
WITH r AS ({INVESTIGATION_RANK_SQL})
SELECT (SELECT COUNT(*) FROM r) AS total_flagged_claims,
       COUNT(*) AS recommended_investigations,
       CAST(COALESCE(SUM(claim_amount), 0) AS DECIMAL(22,2)) AS estimated_savings_amount,
       CASE WHEN COUNT(fraud_score) > 0 THEN sign(CAST(SUM(CAST(fraud_score AS DECIMAL(20,10))) * 10000000000 AS HUGEINT)) * CAST((2 * abs(CAST(SUM(CAST(fraud_score AS DECIMAL(20,10))) * 10000000000 AS HUGEINT)) * 1000 + CAST(COUNT(CAST(fraud_score AS DECIMAL(20,10))) AS HUGEINT) * 10000000000) // (2 * CAST(COUNT(CAST(fraud_score AS DECIMAL(20,10))) AS HUGEINT) * 10000000000) AS DOUBLE) / 1000 END AS avg_risk_score_top_k,
       COUNT(*) FILTER (WHERE risk_category = 'High Risk') AS high_risk_in_top_k
FROM r WHERE investigation_rank <= 500
"""

REPEAT_CUSTOMER_PATTERNS_SQL = """
SELECT customer_id, COUNT(*) AS total_claims,
       COUNT(DISTINCT service_center) AS service_centers_used,
       COUNT(DISTINCT product_type) AS product_types_claimed,
       CAST(SUM(claim_amount) AS DECIMAL(22,2)) AS total_claim_amount,
       MIN(purchase_date) AS first_purchase, MAX(claim_date) AS last_claim,
       AVG(CAST(date_diff('day', purchase_date, claim_date) AS DOUBLE)) AS avg_days_to_claim
FROM claim_ledger
WHERE purchase_date IS NOT NULL AND claim_date IS NOT NULL AND claim_date >= purchase_date
GROUP BY customer_id
HAVING COUNT(*) > 1
"""

REPEAT_CUSTOMER_SUMMARY_SQL = f"""
WITH p AS ({REPEAT_CUSTOMER_PATTERNS_SQL}),
a AS (
  SELECT COUNT(*) AS customers_with_multiple_claims,
         COUNT(*) FILTER (WHERE total_claims >= 5) AS customers_with_5plus_claims,
         COUNT(*) FILTER (WHERE service_centers_used > 1) AS customers_using_multiple_centers,
         CAST(SUM(total_claim_amount) * 100 AS HUGEINT) AS amount_cents,
         COUNT(total_claim_amount) AS amount_n,
         AVG(avg_days_to_claim) AS days
  FROM p)
SELECT customers_with_multiple_claims, customers_with_5plus_claims, customers_using_multiple_centers,
       CASE WHEN amount_n > 0 THEN sign(amount_cents) *
         CAST((2 * abs(amount_cents) * 100 + amount_n * 100) // (2 * amount_n * 100) AS DOUBLE) / 100 END
         AS avg_total_claimed_per_customer,
       sign(days) * floor(abs(days) * 10.0 + 0.5) / 10.0 AS avg_days_to_claim_overall
FROM a
"""

MONTHLY_FRAUD_TREND_SQL = """
SELECT CAST(year(l.claim_date) AS INTEGER) AS claim_year, CAST(month(l.claim_date) AS INTEGER) AS claim_month,
       COUNT(*) AS total_claims,
       CAST(SUM(l.claim_amount) AS DECIMAL(22,2)) AS total_amount,
       COUNT(*) FILTER (WHERE COALESCE(s.score, 0) >= 0.7) AS high_risk_claims,
       CASE WHEN COUNT(COALESCE(s.score, 0.0)) > 0 THEN sign(CAST(SUM(CAST(COALESCE(s.score, 0.0) AS DECIMAL(20,10))) * 10000000000 AS HUGEINT)) * CAST((2 * abs(CAST(SUM(CAST(COALESCE(s.score, 0.0) AS DECIMAL(20,10))) * 10000000000 AS HUGEINT)) * 1000 + CAST(COUNT(CAST(COALESCE(s.score, 0.0) AS DECIMAL(20,10))) AS HUGEINT) * 10000000000) // (2 * CAST(COUNT(CAST(COALESCE(s.score, 0.0) AS DECIMAL(20,10))) AS HUGEINT) * 10000000000) AS DOUBLE) / 1000 END
         AS avg_fraud_score
FROM claim_ledger l LEFT JOIN claim_scores s ON l.claim_id = s.claim_id
WHERE l.claim_date IS NOT NULL AND l.claim_date >= DATE '2026-12-31' - INTERVAL 24 MONTH
GROUP BY 1, 2
ORDER BY 1 DESC, 2 DESC
"""

CENTRE_SCORE_SUMMARY_SQL = f"""
WITH cur AS (SELECT claim_id, score FROM ({CURRENT_CLAIM_SCORES_SQL}) c WHERE score IS NOT NULL),
j AS (SELECT l.service_center, cur.score FROM claim_ledger l LEFT JOIN cur ON l.claim_id = cur.claim_id
      WHERE l.purchase_date IS NOT NULL AND l.claim_date IS NOT NULL AND l.claim_date >= l.purchase_date
        AND l.claim_amount > 0)
SELECT service_center, COUNT(*) AS valid_claims, COUNT(score) AS scored_claims,
       CASE WHEN COUNT(score) > 0 THEN sign(CAST(SUM(CAST(score AS DECIMAL(20,10))) * 10000000000 AS HUGEINT)) * CAST((2 * abs(CAST(SUM(CAST(score AS DECIMAL(20,10))) * 10000000000 AS HUGEINT)) * 1000 + CAST(COUNT(CAST(score AS DECIMAL(20,10))) AS HUGEINT) * 10000000000) // (2 * CAST(COUNT(CAST(score AS DECIMAL(20,10))) AS HUGEINT) * 10000000000) AS DOUBLE) / 1000 END AS avg_score,
       COUNT(*) FILTER (WHERE score >= 0.7) AS high_risk_claims,
       CASE WHEN COUNT(score) > 0 THEN
         CAST((2 * CAST(COUNT(*) FILTER (WHERE score >= 0.7) AS HUGEINT) * 10000 + COUNT(score))
              // (2 * COUNT(score)) AS DOUBLE) / 100 END AS high_risk_pct
FROM j GROUP BY service_center
"""
