"""What was recorded about claims, and when: features without later knowledge, and every past state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsight.functions.columns import is_confirmed_fraud
from claimsight.functions.ranking import grouped_running_totals
from claimsight.session import materialize

_VALUES = ["customer_id", "service_center", "product_type", "purchase_date", "claim_date", "claim_amount", "fraud_label"]
_DAY = 24 * 60 * 60 * 1_000_000  # microseconds


def _best_row(*first: Column) -> Column:
    """Aggregate: the row that counts among several of one claim, after the given order keys."""
    others = [c for c in _VALUES if c != "fraud_label"]
    return F.max(F.struct(*first, F.col("fraud_label").isNotNull().alias("_labelled"), "fraud_label", *others))


def first_records(ledger: DataFrame) -> DataFrame:
    """The earliest row of each claim, with ``at``, its time in microseconds."""
    picked = ledger.groupBy("claim_id").agg(_best_row((-F.unix_micros("recorded_at")).alias("_before")).alias("row"))
    return picked.select("claim_id", (-F.col("row._before")).alias("at"), *[F.col(f"row.{c}").alias(c) for c in _VALUES])


def _totals_before(records: DataFrame, key: str, values: dict[str, Column], days: int) -> DataFrame:
    """Per key and time of a record: sums of ``values`` over the records of the key in the ``days`` before.

    A sum over a span of time is the difference of two running totals, so each time and the start of
    its span become points of one sequence.  The sequences of all keys are cut into ranges of equal
    size, which is why a key with most of the records takes no task longer than others.
    Adds ``last_at``, the time of the latest earlier record, however long ago.
    """
    own = records.where(F.col(key).isNotNull()).select(key, "at", *[v.alias(name) for name, v in values.items()])
    moments = own.groupBy(key, "at").agg(*[F.sum(name).alias(name) for name in values]).withColumn("moments", F.lit(1))
    starts = moments.select(key, (F.col("at") - days * _DAY).alias("at"),
                            *[F.lit(0).cast(moments.schema[c].dataType).alias(c) for c in [*values, "moments"]])
    names = [*values, "moments"]
    points = moments.unionByName(starts).groupBy(key, "at").agg(*[F.sum(c).alias(c) for c in names])
    totals = materialize(grouped_running_totals(points, [key], "at", names, descending=False)
                         .select(key, "at", "moments", *[(F.col(f"cum_{c}") - F.col(c)).alias(f"before_{c}") for c in names]))
    at = totals.where("moments > 0")
    start = totals.select(key, (F.col("at") + days * _DAY).alias("at"), *[F.col(f"before_{c}").alias(f"start_{c}") for c in names])
    last = at.select(key, (F.col("before_moments") + 1).alias("before_moments"), F.col("at").alias("last_at"))
    return at.join(start, [key, "at"]).join(last, [key, "before_moments"], "left") \
        .select(key, "at", "last_at", *[(F.col(f"before_{c}") - F.col(f"start_{c}")).alias(c) for c in values])


def claim_history_features(ledger: DataFrame, days: int = 365) -> DataFrame:
    """What was known about each claim's customer and service centre when the claim was first recorded.

    Only first records of other claims count, those of the ``days`` (in whole 24 hours) before the claim's own.
    Records of the same moment do not count.  A claim without a customer or without a centre has
    NULL in the columns concerned.
    """
    records = materialize(first_records(ledger))
    amount = F.when(F.col("claim_amount") > 0, F.col("claim_amount")).otherwise(F.lit(0).cast("decimal(12,2)"))
    one = F.lit(1).cast("long")
    customers = _totals_before(records, "customer_id", {"customer_claims": one, "customer_amount": amount}, days)
    centres = _totals_before(records, "service_center", {
        "centre_claims": one, "centre_labelled": F.col("fraud_label").isNotNull().cast("long"),
        "centre_frauds": F.coalesce(is_confirmed_fraud("fraud_label"), F.lit(0)).cast("long")}, days)
    apart = F.col("at") - F.col("last_at")
    return records.select("claim_id", "at", "customer_id", "service_center") \
        .join(customers, ["customer_id", "at"], "left").withColumn(
            "days_since_last", F.when(apart <= days * _DAY, F.floor(apart / _DAY)).cast("int")).drop("last_at") \
        .join(centres, ["service_center", "at"], "left").select(
            "claim_id", "customer_claims", F.col("customer_amount").cast("decimal(22,2)").alias("customer_amount"),
            "days_since_last", "centre_claims", "centre_labelled", "centre_frauds")


def claim_audit_history(ledger: DataFrame) -> DataFrame:
    """Every state of each claim, with the time from which and until which it was the current one.

    A row that repeats the state before it is no new version.  ``changed_columns`` names what
    differs from the version before.
    """
    states = ledger.groupBy("claim_id", "recorded_at").agg(_best_row().alias("row")) \
        .select("claim_id", "recorded_at", *[F.col(f"row.{c}").alias(c) for c in _VALUES])
    order = Window.partitionBy("claim_id").orderBy("recorded_at")
    compared = states.withColumn("_before", F.lag(F.struct(*_VALUES)).over(order))
    changes = F.concat_ws(", ", *[F.when(~F.col(c).eqNullSafe(F.col(f"_before.{c}")), F.lit(c)) for c in _VALUES])
    versions = compared.withColumn("changed_columns", F.when(F.col("_before").isNotNull(), changes)) \
        .where("_before IS NULL OR changed_columns <> ''")
    return versions.select("claim_id", F.row_number().over(order).alias("version"), *_VALUES,
                           F.col("recorded_at").alias("valid_from"), F.lead("recorded_at").over(order).alias("valid_to"),
                           "changed_columns")


CLAIM_HISTORY_FEATURES_SQL = """
WITH first AS (
  SELECT *, fraud_label IN ('Yes', '1', 'TRUE', 'true') AS fraud FROM claim_ledger
  QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY recorded_at, fraud_label IS NULL, fraud_label DESC NULLS LAST,
    customer_id DESC NULLS LAST, service_center DESC NULLS LAST, product_type DESC NULLS LAST, purchase_date DESC NULLS LAST,
    claim_date DESC NULLS LAST, claim_amount DESC NULLS LAST) = 1)
SELECT claim_id,
  CASE WHEN customer_id IS NOT NULL THEN count(*) OVER customer END AS customer_claims,
  CASE WHEN customer_id IS NOT NULL THEN coalesce(sum(greatest(claim_amount, 0)) OVER customer, 0) END AS customer_amount,
  CASE WHEN customer_id IS NOT NULL THEN floor((epoch_us(recorded_at) - epoch_us(max(recorded_at) OVER customer)) / 86400000000)
  END AS days_since_last,
  CASE WHEN service_center IS NOT NULL THEN count(*) OVER centre END AS centre_claims,
  CASE WHEN service_center IS NOT NULL THEN count(fraud_label) OVER centre END AS centre_labelled,
  CASE WHEN service_center IS NOT NULL THEN count(*) FILTER (WHERE fraud) OVER centre END AS centre_frauds
FROM first
WINDOW customer AS (PARTITION BY customer_id ORDER BY recorded_at
                    RANGE BETWEEN INTERVAL 365 DAYS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
       centre AS (PARTITION BY service_center ORDER BY recorded_at
                  RANGE BETWEEN INTERVAL 365 DAYS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
"""

CLAIM_AUDIT_HISTORY_SQL = """
WITH states AS (
  SELECT * FROM claim_ledger
  QUALIFY row_number() OVER (PARTITION BY claim_id, recorded_at ORDER BY fraud_label IS NULL, fraud_label DESC NULLS LAST,
    customer_id DESC NULLS LAST, service_center DESC NULLS LAST, product_type DESC NULLS LAST, purchase_date DESC NULLS LAST,
    claim_date DESC NULLS LAST, claim_amount DESC NULLS LAST) = 1),
changes AS (
  SELECT *, row_number() OVER w AS place, concat_ws(', ',
    CASE WHEN customer_id IS DISTINCT FROM lag(customer_id) OVER w THEN 'customer_id' END,
    CASE WHEN service_center IS DISTINCT FROM lag(service_center) OVER w THEN 'service_center' END,
    CASE WHEN product_type IS DISTINCT FROM lag(product_type) OVER w THEN 'product_type' END,
    CASE WHEN purchase_date IS DISTINCT FROM lag(purchase_date) OVER w THEN 'purchase_date' END,
    CASE WHEN claim_date IS DISTINCT FROM lag(claim_date) OVER w THEN 'claim_date' END,
    CASE WHEN claim_amount IS DISTINCT FROM lag(claim_amount) OVER w THEN 'claim_amount' END,
    CASE WHEN fraud_label IS DISTINCT FROM lag(fraud_label) OVER w THEN 'fraud_label' END) AS changed
  FROM states WINDOW w AS (PARTITION BY claim_id ORDER BY recorded_at))
SELECT claim_id, row_number() OVER w AS version, customer_id, service_center, product_type, purchase_date, claim_date,
  claim_amount, fraud_label, recorded_at AS valid_from, lead(recorded_at) OVER w AS valid_to,
  CASE WHEN place > 1 THEN changed END AS changed_columns
FROM changes WHERE place = 1 OR changed <> '' WINDOW w AS (PARTITION BY claim_id ORDER BY recorded_at)
"""
