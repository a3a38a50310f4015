"""Data profiling of the labelled claims and the ledger.

Column profiles, duplicate counts, class balance, quartile-based outlier
counts and numeric summaries.  Every statistic of every column comes from one
aggregate pass where possible, rather than one pass per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsight.functions.columns import days_between
from claimsight.functions.quantiles import approx_quantiles, exact_quantiles, long_values
from claimsight.sources.schemas import ISSUE_COLUMNS, VALUE_COLUMNS

# Numeric columns of the labelled claims, in table order.
NUMERIC_COLUMNS = [*ISSUE_COLUMNS, "Claim_Value", "Service_Centre", "Product_Age", "Call_details", "Fraud"]


def column_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: Spark type name, row count, NULL count and exact distinct non-NULL count."""
    columns = list(columns or [c for c in df.columns if c != "claim_id"])
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(columns):
        aggs += [F.count_if(F.col(c).isNull()).alias(f"_n{i}"), F.count_distinct(F.col(c)).alias(f"_d{i}")]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(types[c]).alias("data_type"),
                              F.col("_rows").alias("rows"), F.col(f"_n{i}").alias("nulls"),
                              F.col(f"_d{i}").alias("distinct_values")) for i, c in enumerate(columns)])
    return wide.select(F.inline(rows))


def approx_column_profile(df: DataFrame, columns: Sequence[str] | None = None, rsd: float = 0.02,
                          exact_below: int = 2000) -> DataFrame:
    """Column profile with HyperLogLog++ distinct counts, for very large tables.

    Row and NULL counts are exact.  A first pass estimates each column's
    distinct count (relative error about ``rsd``); columns estimated below
    ``exact_below`` are counted exactly in the second pass, which is cheap for
    low-cardinality columns because partial aggregation collapses them.
    """
    columns = list(columns or df.columns)
    estimates = df.agg(*[F.approx_count_distinct(c, rsd).alias(f"_a{i}") for i, c in enumerate(columns)]).first()
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(columns):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_n{i}"))
        if estimates[f"_a{i}"] < exact_below:
            aggs.append(F.count_distinct(F.col(c)).alias(f"_d{i}"))
        else:
            aggs.append(F.approx_count_distinct(c, rsd).alias(f"_d{i}"))
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col("_rows").alias("rows"),
                              F.col(f"_n{i}").alias("nulls"), F.col(f"_d{i}").cast("long").alias("approx_distinct"))
                     for i, c in enumerate(columns)])
    return wide.select(F.inline(rows))


def duplicate_count(df: DataFrame, value_columns: Sequence[str] = VALUE_COLUMNS) -> DataFrame:
    """Rows, distinct value sets and repeats, comparing every value column (NULLs equal)."""
    sets = df.groupBy(*value_columns).agg(F.count(F.lit(1)).alias("_n"))
    return sets.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
                    F.count(F.lit(1)).alias("distinct_rows"),
                    F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("duplicate_rows"))


def class_distribution(df: DataFrame, label: str = "Fraud") -> DataFrame:
    """Rows per label value (NULL its own row) and their share of all rows."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    total = df.agg(F.count(F.lit(1)).alias("_total"))
    return counts.crossJoin(F.broadcast(total)).select(label, "rows", (F.col("rows") / F.col("_total")).alias("share"))


def _fences(q1, q3):
    iqr = q3 - q1
    return q1 - F.lit(1.5) * iqr, q3 + F.lit(1.5) * iqr


def iqr_outlier_counts(df: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS) -> DataFrame:
    """Per column: interpolated quartiles, 1.5 IQR fences and rows outside them."""
    q = exact_quantiles(df, columns, [0.25, 0.75]).select(
        "column_name", F.col("q0").alias("q1"), F.col("q1").alias("q3"))
    lower, upper = _fences(F.col("q1"), F.col("q3"))
    q = q.select("column_name", "q1", "q3", lower.alias("lower_fence"), upper.alias("upper_fence"))
    return _count_outside(df, columns, q)


def _count_outside(df: DataFrame, columns: Sequence[str], fences: DataFrame) -> DataFrame:
    # The fence table has one row per column, so it is broadcast to the scan.
    lv = long_values(df, columns).where(F.col("value").isNotNull())
    joined = lv.join(F.broadcast(fences), "column_name")
    counts = joined.groupBy("column_name").agg(
        F.count_if((F.col("value") < F.col("lower_fence")) | (F.col("value") > F.col("upper_fence"))).alias("outliers"))
    return fences.join(counts, "column_name", "left").select(
        "column_name", "q1", "q3", "lower_fence", "upper_fence",
        F.coalesce(F.col("outliers"), F.lit(0)).cast("long").alias("outliers"))


def approx_iqr_outlier_counts(ledger: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Outlier counts on ledger amounts and day gaps from approximate quartiles (rank error ~ n/accuracy)."""
    src = ledger.select(F.col("claim_amount").cast("double").alias("claim_amount"),
                        days_between("claim_date", "purchase_date").cast("double").alias("days_to_claim"))
    cols = ["claim_amount", "days_to_claim"]
    q = approx_quantiles(src, cols, [0.25, 0.75], accuracy).select(
        "column_name", F.col("q0").alias("q1"), F.col("q1").alias("q3"))
    lower, upper = _fences(F.col("q1"), F.col("q3"))
    q = q.select("column_name", "q1", "q3", lower.alias("lower_fence"), upper.alias("upper_fence"))
    return _count_outside(src, cols, q)


def numeric_summary(df: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max per numeric column."""
    lv = long_values(df, columns)
    moments = lv.groupBy("column_name").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.when(F.count("value") >= 2, F.stddev_samp("value")).alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    q = exact_quantiles(df, columns, [0.25, 0.5, 0.75]).select(
        "column_name", F.col("q0").alias("p25"), F.col("q1").alias("p50"), F.col("q2").alias("p75"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return (names.join(moments, "column_name", "left").join(q, "column_name", "left")
            .select("column_name", F.coalesce("count", F.lit(0)).cast("long").alias("count"), "mean", "std", "min",
                    "p25", "p50", "p75", "max"))


def preview_claims(df: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest claim_id, in claim_id order (a bounded top-n).

    Copies sharing a claim_id are ordered by their values, so the preview is
    the same on every run.
    """
    order = [F.col(c).asc_nulls_first() for c in df.columns]
    return df.orderBy(*order).limit(n)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect)
# ---------------------------------------------------------------------------

_NUMERIC_SQL_LIST = ", ".join(NUMERIC_COLUMNS)


def _unpivot_sql(columns: Sequence[str]) -> str:
    parts = [f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS value FROM warranty_claims" for c in columns]
    return " UNION ALL ".join(parts)


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{t}' AS data_type, COUNT(*) AS rows, COUNT(*) - COUNT({c}) AS nulls, "
    f"COUNT(DISTINCT {c}) AS distinct_values FROM warranty_claims"
    for c, t in [("Region", "string"), ("State", "string"), ("Area", "string"), ("City", "string"),
                 ("Consumer_profile", "string"), ("Product_category", "string"), ("Product_type", "string"),
                 ("AC_1001_Issue", "int"), ("AC_1002_Issue", "int"), ("AC_1003_Issue", "int"),
                 ("TV_2001_Issue", "int"), ("TV_2002_Issue", "int"), ("TV_2003_Issue", "int"),
                 ("Claim_Value", "double"), ("Service_Centre", "int"), ("Product_Age", "int"),
                 ("Purchased_from", "string"), ("Call_details", "double"), ("Purpose", "string"), ("Fraud", "int")])

DUPLICATE_COUNT_SQL = f"""
SELECT CAST(SUM(n) AS BIGINT) AS rows, COUNT(*) AS distinct_rows, CAST(SUM(n - 1) AS BIGINT) AS duplicate_rows
FROM (SELECT COUNT(*) AS n FROM warranty_claims GROUP BY {", ".join(VALUE_COLUMNS)}) t
"""

CLASS_DISTRIBUTION_SQL = """
SELECT Fraud, COUNT(*) AS rows, COUNT(*) / (SELECT CAST(COUNT(*) AS DOUBLE) FROM warranty_claims) AS share
FROM warranty_claims GROUP BY Fraud
"""

IQR_OUTLIER_COUNTS_SQL = f"""
WITH v AS ({_unpivot_sql(NUMERIC_COLUMNS)}),
q AS (SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
      FROM v WHERE value IS NOT NULL GROUP BY column_name),
f AS (SELECT column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT f.column_name, q1, q3, lower_fence, upper_fence,
       COUNT(*) FILTER (WHERE v.value < lower_fence OR v.value > upper_fence) AS outliers
FROM f JOIN v ON f.column_name = v.column_name
GROUP BY f.column_name, q1, q3, lower_fence, upper_fence
"""

NUMERIC_SUMMARY_SQL = f"""
WITH v AS ({_unpivot_sql(NUMERIC_COLUMNS)})
SELECT column_name, COUNT(value) AS count, AVG(value) AS mean,
       CASE WHEN COUNT(value) >= 2 THEN stddev_samp(value) END AS std, MIN(value) AS min,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
       MAX(value) AS max
FROM v GROUP BY column_name
"""

PREVIEW_CLAIMS_SQL = ("SELECT * FROM warranty_claims ORDER BY claim_id, "
                      + ", ".join(f"{c} NULLS FIRST" for c in VALUE_COLUMNS) + " LIMIT 5")
