"""Judge every claim of the ledger: by a model learned from the investigated ones, and by how unlike the others it is."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsight.functions.columns import days_between, is_confirmed_fraud
from claimsight.operators.history import claim_history_features
from claimsight.operators.ledger import latest_claim_ledger
from claimsight.operators.unusual import unusual_rows
from claimsight.plans.ledger_reports import score_table
from claimsight.plans.training import artifacts_dir, run_parallel
from claimsight.session import materialize
from claimsight.sources.tables import read_table

#: Labelled claims are split into this many parts; each part is scored by a model of the others.
FOLDS = 5
#: What a claim is judged by. All are categories, so equal claims make up one row of training data.
CELL = ["centre", "product", "amount_band", "gap_band"]
#: Days between purchase and claim at which a new band begins.
GAP_EDGES = [0, 15, 91, 366, 731]


def claim_cells(claims: DataFrame) -> DataFrame:
    """Each claim's categories, its label (NULL if not investigated) and the part it belongs to.

    Missing and impossible values are categories of their own.  Amounts fall into bands that
    double in width.
    """
    gap = days_between("claim_date", "purchase_date")
    band = sum([F.when(gap >= edge, 1).otherwise(0) for edge in GAP_EDGES], F.lit(0))
    amount = F.when(F.col("claim_amount") >= 1, F.floor(F.log2(F.col("claim_amount").cast("double"))).cast("int"))
    product = F.lower(F.trim("product_type"))
    return claims.select(
        "claim_id", F.coalesce(F.upper(F.trim("service_center")), F.lit("")).alias("centre"),
        F.when(F.length(product) <= 40, product).otherwise("").alias("product"),
        F.coalesce(amount.cast("string"), F.when(F.col("claim_amount").isNotNull(), F.lit("none")), F.lit("")).alias("amount_band"),
        F.coalesce(F.when(gap.isNotNull(), band).cast("string"), F.lit("")).alias("gap_band"),
        is_confirmed_fraud("fraud_label").alias("label"), F.pmod(F.xxhash64("claim_id"), F.lit(FOLDS)).cast("int").alias("fold"))


def fit_cells(counts: DataFrame) -> PipelineModel | None:
    """Logistic regression on counted cells (CELL, label, n), with both labels given equal weight in total.

    The cells lie in one partition in a fixed order: there is one row per combination of categories
    and label however many claims there are, and the fit does not depend on how the claims
    were distributed.  Returns None where one of the labels is missing.
    """
    held = {r["label"]: r["n"] for r in counts.groupBy("label").agg(F.sum("n").alias("n")).collect()}
    if not (held.get(0) and held.get(1)):
        return None
    size = sum(held.values())
    weight = F.col("n") * F.when(F.col("label") == 1, size / (2 * held[1])).otherwise(size / (2 * held[0]))
    rows = counts.withColumn("weight", weight).coalesce(1).sortWithinPartitions(*CELL, "label")
    hasher = FeatureHasher(inputCols=CELL, outputCol="features", numFeatures=1 << 12)
    return Pipeline(stages=[hasher, LogisticRegression(weightCol="weight", regParam=0.01, maxIter=50)]).fit(rows)


def score_ledger(ledger: DataFrame) -> tuple[DataFrame, PipelineModel | None]:
    """A fraud probability for each claim (``claim_id, score``), and the model of all labelled claims.

    A labelled claim is scored by a model fitted without its part of the claims, so its own label
    has no influence.  Models score combinations of categories; claims look theirs up.
    Where there is nothing to learn from, the score is 0.5.
    """
    cells = materialize(claim_cells(latest_claim_ledger(ledger)))
    counts = materialize(cells.where("label IS NOT NULL").groupBy("fold", *CELL, "label").agg(F.count(F.lit(1)).alias("n")))
    kinds = cells.select(*CELL).distinct()

    def fit(left_out: int) -> PipelineModel | None:
        return fit_cells(counts.where(F.col("fold") != left_out).groupBy(*CELL, "label").agg(F.sum("n").alias("n")))

    models = run_parallel(fit, range(FOLDS + 1))  # the last one leaves nothing out
    scored = None
    for left_out, model in enumerate(models):
        own = kinds.withColumn("score", F.lit(0.5)) if model is None else \
            model.transform(kinds).withColumn("score", vector_to_array("probability")[1])
        own = own.select(*CELL, F.lit(left_out).alias("model"), "score")
        scored = own if scored is None else scored.unionByName(own)
    asked = cells.withColumn("model", F.when(F.col("label").isNull(), FOLDS).otherwise(F.col("fold")))
    return asked.join(scored, [*CELL, "model"]).select("claim_id", "score"), models[-1]


def score_claim_ledger(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Score all claims of the ledger, merge the scores into a lasting score table, save the model, and return the table.

    The table has the columns of ``claim_scores``, so the ledger reports can read it in place of that.
    """
    root = root or f"{artifacts_dir(spark, base_dir)}/ledger_scoring"
    run = uuid.uuid4().hex
    scores, model = score_ledger(read_table(spark, base_dir, "claim_ledger"))
    if model is not None:
        model.save(f"{root}/models/{run}")
    table = score_table(spark, f"{root}/scores")
    table.apply(scores.withColumn("scored_at", F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp")), [(run, 0)])
    return table.read()


#: What makes a claim unusual: the categories of ``claim_cells``, and what its customer claimed in the year before.
HABITS = [*CELL, "earlier_claims", "days_since_last"]


def claim_habits(ledger: DataFrame) -> DataFrame:
    """Each claim's HABITS; NULL where something is missing.  Numbers are given as the lower end of their band."""
    lower_end = lambda n: F.when(n > 0, F.pow(F.lit(2), F.floor(F.log2(n.cast("double"))))).otherwise(n).cast("long")
    cells = claim_cells(latest_claim_ledger(ledger)).select("claim_id", *[F.nullif(F.col(c), F.lit("")).alias(c) for c in CELL])
    history = claim_history_features(ledger).select("claim_id", lower_end(F.col("customer_claims")).alias("earlier_claims"),
                                                    lower_end(F.col("days_since_last")).alias("days_since_last"))
    return cells.join(history, "claim_id")


def detect_unusual_claims(spark: SparkSession, base_dir: str, share: float = 0.01) -> DataFrame:
    """The claims least like the others, with the pair of values that is rarest; no investigation outcome is used."""
    return unusual_rows(claim_habits(read_table(spark, base_dir, "claim_ledger")), HABITS, share)
