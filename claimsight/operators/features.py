"""Feature engineering for fraud models: derived features, category codes, scaling.

Fitted state (centre fraud rates, category codes, scaling statistics) is
learned with distributed aggregates and kept either as a small DataFrame
(category codes) or as literals inside ``SQLTransformer`` stages, so a saved
pipeline replays exactly what was fitted.  Nothing is refitted at scoring.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimsight.functions.columns import right_closed_band
from claimsight.functions.quantiles import exact_quantiles
from claimsight.functions.ranking import grouped_running_totals
from claimsight.operators.cleaning import sql_literal
from claimsight.sources.schemas import CATEGORICAL_COLUMNS, NUMERIC_FEATURES

# Band edges (right-closed) and labels for claim value and product age (days).
VALUE_BANDS = ([0, 5000, 15000, 30000], ["Low", "Medium", "High", "Very_High"])
AGE_BANDS = ([0, 30, 365, 1095], ["New", "Recent", "Old", "Very_Old"])

DERIVED_CATEGORICAL = ["Claim_Value_Category", "Product_Age_Category", "Region_Product"]
DERIVED_NUMERIC = ["Service_Centre_Risk", "Claim_Product_Ratio"]
DERIVED_COLUMNS = ["Claim_Value_Category", "Product_Age_Category", "Service_Centre_Risk", "Region_Product",
                   "Claim_Product_Ratio"]

MISSING_CATEGORY = "nan"


def _banded(bands):
    edges, labels = bands
    return [float(e) for e in edges], labels


def derived_row_features(df: DataFrame) -> DataFrame:
    """Value band, age band, region-product cross and value-to-age ratio (row-local, no shuffle)."""
    return df.withColumns({
        "Claim_Value_Category": right_closed_band("Claim_Value", *_banded(VALUE_BANDS)),
        "Product_Age_Category": right_closed_band("Product_Age", *_banded(AGE_BANDS)),
        "Region_Product": F.concat(F.col("Region"), F.lit("_"), F.col("Product_type")),
        "Claim_Product_Ratio": F.try_divide(F.col("Claim_Value").cast("double"), F.col("Product_Age") + 1),
    })


def centre_fraud_rates(df: DataFrame) -> DataFrame:
    """Mean label per service centre over labelled rows (one row per centre)."""
    return (df.where(F.col("Service_Centre").isNotNull() & F.col("Fraud").isNotNull())
            .groupBy("Service_Centre").agg(F.avg("Fraud").alias("Service_Centre_Risk")))


def derive_claim_features(df: DataFrame) -> DataFrame:
    """Add the five derived features; the centre rate is unsmoothed and fitted on ``df`` itself.

    The per-centre rate table has one row per centre and is joined back; Spark
    broadcasts it when its measured size is under the broadcast threshold.
    """
    rates = centre_fraud_rates(df)
    out = derived_row_features(df).join(rates, "Service_Centre", "left")
    return out.select("claim_id", *DERIVED_COLUMNS)


# ---------------------------------------------------------------------------
# Category codes
# ---------------------------------------------------------------------------


def category_code_table(df: DataFrame, columns: Sequence[str] = CATEGORICAL_COLUMNS) -> DataFrame:
    """Fitted codes: (column, value, code) with code = rank of value in code-point order, from 0.

    NULL counts as the text 'nan'.  Distinct values are found with a
    partial-then-final aggregate; only distinct values are ranked.
    """
    kv = F.explode(F.array(*[F.struct(F.lit(c).alias("column"),
                                      F.coalesce(F.col(c).cast("string"), F.lit(MISSING_CATEGORY)).alias("value"))
                             for c in columns]))
    distinct = df.select(kv.alias("kv")).select("kv.column", "kv.value").distinct()
    w = Window.partitionBy("column").orderBy("value")
    return distinct.withColumn("code", (F.row_number().over(w) - 1).cast("int"))


def ranked_category_codes(df: DataFrame, columns: Sequence[str] = CATEGORICAL_COLUMNS) -> DataFrame:
    """The same codes as ``category_code_table``, for columns with any number of values.

    The distinct values of all columns are cut into sorted ranges that are numbered in parallel.
    """
    values = category_code_table(df, columns).drop("code").withColumn("one", F.lit(1))
    return grouped_running_totals(values, ["column"], "value", ["one"], descending=False) \
        .select("column", "value", (F.col("cum_one") - 1).cast("int").alias("code"))


def apply_category_codes(df: DataFrame, codes: DataFrame, columns: Sequence[str] = CATEGORICAL_COLUMNS,
                         unseen_code: int | None = None) -> DataFrame:
    """Replace each categorical value by its fitted code.

    NULL becomes 'nan' first; a value not seen at fit time gets ``unseen_code``
    (NULL when not given).  Each column is a join with its slice of the code
    table, which is small and broadcast by size.
    """
    out = df
    for c in columns:
        table = codes.where(F.col("column") == c).select(F.col("value").alias(f"_v_{c}"),
                                                          F.col("code").alias(f"_code_{c}"))
        key = F.coalesce(F.col(c).cast("string"), F.lit(MISSING_CATEGORY))
        out = out.withColumn(f"_k_{c}", key).join(table, F.col(f"_k_{c}") == F.col(f"_v_{c}"), "left")
        code = F.col(f"_code_{c}")
        if unseen_code is not None:
            code = F.coalesce(code, F.lit(unseen_code))
        out = out.withColumn(c, code).drop(f"_k_{c}", f"_v_{c}", f"_code_{c}")
    return out


def label_encode(df: DataFrame, columns: Sequence[str] = CATEGORICAL_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """Codes for the categorical columns fitted on ``df`` and applied to it; also returns the code table."""
    codes = category_code_table(df, columns)
    return apply_category_codes(df, codes, columns).select("claim_id", *columns), codes


# ---------------------------------------------------------------------------
# Scaling
# ---------------------------------------------------------------------------


def fit_standard(df: DataFrame, columns: Sequence[str] = NUMERIC_FEATURES) -> dict[str, tuple[float, float]]:
    """Mean and population deviation per column (a deviation of 0 becomes 1)."""
    row = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(columns)],
                 *[F.stddev_pop(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(columns)]).first()
    out = {}
    for i, c in enumerate(columns):
        m, s = row[f"m{i}"], row[f"s{i}"]
        out[c] = (m, 1.0 if (s is None or s == 0) else s)
    return out


def fit_minmax(df: DataFrame, columns: Sequence[str] = NUMERIC_FEATURES) -> dict[str, tuple[float, float]]:
    """Offset (min) and range (max - min, 0 becomes 1 so a constant column maps to 0)."""
    row = df.agg(*[F.min(F.col(c).cast("double")).alias(f"lo{i}") for i, c in enumerate(columns)],
                 *[F.max(F.col(c).cast("double")).alias(f"hi{i}") for i, c in enumerate(columns)]).first()
    out = {}
    for i, c in enumerate(columns):
        lo, hi = row[f"lo{i}"], row[f"hi{i}"]
        rng = None if lo is None else (hi - lo)
        out[c] = (lo, 1.0 if not rng else rng)
    return out


def fit_robust(df: DataFrame, columns: Sequence[str] = NUMERIC_FEATURES) -> dict[str, tuple[float, float]]:
    """Median and interquartile range per column (an IQR of 0 becomes 1)."""
    rows = {r.column_name: r for r in exact_quantiles(df, columns, [0.25, 0.5, 0.75]).collect()}
    out = {}
    for c in columns:
        r = rows.get(c)
        if r is None:
            out[c] = (None, 1.0)
        else:
            iqr = r.q2 - r.q0
            out[c] = (r.q1, 1.0 if iqr == 0 else iqr)
    return out


def apply_scaling(df: DataFrame, stats: dict[str, tuple[float, float]]) -> DataFrame:
    """(x - centre) / spread per column, as doubles; NULL stays NULL."""
    return df.withColumns({c: (F.col(c).cast("double") - F.lit(m)) / F.lit(s) for c, (m, s) in stats.items()})


def scaling_transformer(stats: dict[str, tuple[float, float]]) -> SQLTransformer:
    """A saveable stage applying fixed scaling statistics."""
    names = ", ".join(f"`{c}`" for c in stats)
    exprs = ", ".join(
        f"(CAST(`{c}` AS DOUBLE) - {sql_literal(float(m)) if m is not None else 'NULL'}) / {sql_literal(float(s))} "
        f"AS `{c}`" for c, (m, s) in stats.items())
    return SQLTransformer(statement=f"SELECT * EXCEPT ({names}), {exprs} FROM __THIS__")


def _scaled(df: DataFrame, stats) -> DataFrame:
    return apply_scaling(df, stats).select("claim_id", *stats.keys())


def standard_scale(df: DataFrame, columns: Sequence[str] = NUMERIC_FEATURES) -> tuple[DataFrame, dict]:
    stats = fit_standard(df, columns)
    return _scaled(df, stats), stats


def minmax_scale(df: DataFrame, columns: Sequence[str] = NUMERIC_FEATURES) -> tuple[DataFrame, dict]:
    stats = fit_minmax(df, columns)
    return _scaled(df, stats), stats


def robust_scale(df: DataFrame, columns: Sequence[str] = NUMERIC_FEATURES) -> tuple[DataFrame, dict]:
    stats = fit_robust(df, columns)
    return _scaled(df, stats), stats


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect)
# ---------------------------------------------------------------------------

DERIVE_CLAIM_FEATURES_SQL = """
WITH r AS (SELECT Service_Centre, AVG(Fraud) AS rate FROM warranty_claims
           WHERE Service_Centre IS NOT NULL AND Fraud IS NOT NULL GROUP BY Service_Centre)
SELECT w.claim_id,
       CASE WHEN Claim_Value > 0 AND Claim_Value <= 5000 THEN 'Low' WHEN Claim_Value > 5000 AND Claim_Value <= 15000
            THEN 'Medium' WHEN Claim_Value > 15000 AND Claim_Value <= 30000 THEN 'High'
            WHEN Claim_Value > 30000 THEN 'Very_High' END AS Claim_Value_Category,
       CASE WHEN Product_Age > 0 AND Product_Age <= 30 THEN 'New' WHEN Product_Age > 30 AND Product_Age <= 365
            THEN 'Recent' WHEN Product_Age > 365 AND Product_Age <= 1095 THEN 'Old'
            WHEN Product_Age > 1095 THEN 'Very_Old' END AS Product_Age_Category,
       r.rate AS Service_Centre_Risk,
       Region || '_' || Product_type AS Region_Product,
       CASE WHEN Product_Age + 1 <> 0 THEN Claim_Value / (Product_Age + 1) END AS Claim_Product_Ratio
FROM warranty_claims w LEFT JOIN r ON w.Service_Centre = r.Service_Centre
"""


def _codes_sql(c: str) -> str:
    return (f"(SELECT v, CAST(ROW_NUMBER() OVER (ORDER BY v) - 1 AS INTEGER) AS code FROM "
            f"(SELECT DISTINCT COALESCE({c}, 'nan') AS v FROM warranty_claims) d)")


LABEL_ENCODE_SQL = ("SELECT w.claim_id, " + ", ".join(f"k{i}.code AS {c}" for i, c in enumerate(CATEGORICAL_COLUMNS))
                    + " FROM warranty_claims w "
                    + " ".join(f"LEFT JOIN {_codes_sql(c)} k{i} ON COALESCE(w.{c}, 'nan') = k{i}.v"
                               for i, c in enumerate(CATEGORICAL_COLUMNS)))

STANDARD_SCALE_SQL = "SELECT claim_id, " + ", ".join(
    f"(CAST({c} AS DOUBLE) - (SELECT AVG(CAST({c} AS DOUBLE)) FROM warranty_claims)) / "
    f"(SELECT CASE WHEN stddev_pop(CAST({c} AS DOUBLE)) = 0 THEN 1.0 ELSE stddev_pop(CAST({c} AS DOUBLE)) END "
    f"FROM warranty_claims) AS {c}" for c in NUMERIC_FEATURES) + " FROM warranty_claims"

MINMAX_SCALE_SQL = "SELECT claim_id, " + ", ".join(
    f"(CAST({c} AS DOUBLE) - (SELECT MIN(CAST({c} AS DOUBLE)) FROM warranty_claims)) / "
    f"(SELECT CASE WHEN MAX({c}) = MIN({c}) THEN 1.0 ELSE CAST(MAX({c}) AS DOUBLE) - MIN({c}) END "
    f"FROM warranty_claims) AS {c}" for c in NUMERIC_FEATURES) + " FROM warranty_claims"

ROBUST_SCALE_SQL = "SELECT claim_id, " + ", ".join(
    f"(CAST({c} AS DOUBLE) - (SELECT quantile_cont(CAST({c} AS DOUBLE), 0.5) FROM warranty_claims)) / "
    f"(SELECT CASE WHEN quantile_cont(CAST({c} AS DOUBLE), 0.75) = quantile_cont(CAST({c} AS DOUBLE), 0.25) THEN 1.0 "
    f"ELSE quantile_cont(CAST({c} AS DOUBLE), 0.75) - quantile_cont(CAST({c} AS DOUBLE), 0.25) END "
    f"FROM warranty_claims) AS {c}" for c in NUMERIC_FEATURES) + " FROM warranty_claims"
