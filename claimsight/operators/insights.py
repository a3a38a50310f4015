"""Dashboard insights over the labelled claims: the tables behind charts and KPI tiles.

Headline figures, label cross-tabs, fraud rates by segment, histograms, box
statistics, kernel densities, correlations, centre risk and the fixed-rule
scorer.  Each returns a small long-form table; none ships rows to the driver.
Rates that the dashboard rounds are rounded half to even, as pandas does.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsight.functions.columns import right_closed_band, round_half_even
from claimsight.functions.quantiles import exact_quantiles
from claimsight.operators.profiling import NUMERIC_COLUMNS
from claimsight.sources.schemas import ISSUE_COLUMNS

CROSSTAB_FIELDS = ["Product_type", "Consumer_profile", "Service_Centre", "Purchased_from", "Purpose", *ISSUE_COLUMNS]
DENSITY_FIELDS = ["Region", "State", "City", "Area"]
HISTOGRAM_BINS = {"Claim_Value": 30, "Product_Age": 20, "Call_details": 20}

# Fixed-rule scorer: points in hundredths for each rule, the cap, and the centres it treats as risky.
RULE_HIGH_VALUE = 20000
RULE_NEW_PRODUCT_DAYS = 30
RULE_RISKY_CENTRES = [10, 15, 16]
RULE_CAP = 95


def overview_kpis(df: DataFrame) -> DataFrame:
    """Claims, frauds, fraud rate (% of all rows) and mean claim value, unrounded."""
    return df.agg(
        F.count(F.lit(1)).alias("total_claims"),
        F.count_if(F.col("Fraud") == 1).alias("fraud_claims"),
        F.try_divide(F.count_if(F.col("Fraud") == 1) * F.lit(100.0), F.count(F.lit(1))).alias("fraud_rate_pct"),
        F.avg("Claim_Value").alias("avg_claim_value"),
    )


def _labelled_fields(df: DataFrame, fields: Sequence[str], name: str, value: str) -> DataFrame:
    """Unpivot ``fields`` to (field, value as text, Fraud) over rows with a label and a value."""
    kv = F.explode(F.array(*[F.struct(F.lit(f).alias(name), F.col(f).cast("string").alias(value)) for f in fields]))
    return (df.where(F.col("Fraud").isNotNull()).select(kv.alias("_kv"), "Fraud")
            .select(f"_kv.{name}", f"_kv.{value}", "Fraud").where(F.col(value).isNotNull()))


def label_crosstab(df: DataFrame, fields: Sequence[str] = CROSSTAB_FIELDS) -> DataFrame:
    """Legitimate and fraudulent counts per category of each field (zero-filled)."""
    long = _labelled_fields(df, fields, "field", "category")
    return long.groupBy("field", "category").agg(
        F.count_if(F.col("Fraud") == 0).alias("legit"), F.count_if(F.col("Fraud") == 1).alias("fraud"))


def fraud_rate_by_segment(df: DataFrame, dimensions: Sequence[str] = ("Region", "Service_Centre")) -> DataFrame:
    """Claims, frauds and fraud rate (3 dp, half even) per dimension value."""
    long = _labelled_fields(df, dimensions, "dimension", "segment")
    g = long.groupBy("dimension", "segment").agg(F.count(F.lit(1)).alias("claims"),
                                                  F.sum("Fraud").cast("long").alias("frauds"))
    return g.select("dimension", "segment", "claims", "frauds",
                    round_half_even(F.col("frauds") / F.col("claims"), 3).alias("fraud_rate"))


def area_stats(df: DataFrame) -> DataFrame:
    """Per area: labelled claims, frauds, fraud rate and mean claim value (2 dp, half even)."""
    g = df.where(F.col("Area").isNotNull()).groupBy("Area").agg(
        F.count("Fraud").alias("total_claims"),
        F.coalesce(F.sum("Fraud"), F.lit(0)).cast("long").alias("fraud_count"),
        F.avg("Claim_Value").alias("_avg"))
    return g.select("Area", "total_claims", "fraud_count",
                    round_half_even(F.try_divide(F.col("fraud_count"), F.col("total_claims")), 2).alias("fraud_rate"),
                    round_half_even("_avg", 2).alias("avg_claim_value"))


def category_density(df: DataFrame, fields: Sequence[str] = DENSITY_FIELDS) -> DataFrame:
    """Share of rows in each (value, label) cell of each field; shares of a field sum to 1."""
    long = _labelled_fields(df, fields, "field", "value")
    cells = long.groupBy("field", "value", "Fraud").agg(F.count(F.lit(1)).alias("rows"))
    totals = long.groupBy("field").agg(F.count(F.lit(1)).alias("_n"))
    return cells.join(F.broadcast(totals), "field").select(
        "field", "value", "Fraud", "rows", (F.col("rows") / F.col("_n")).alias("share"))


def _bin(x: Column, lo: Column, hi: Column, n: Column | int) -> Column:
    """Equal-width bin 1..n of x in [lo, hi]; the top edge goes in bin n, a constant column in bin 1."""
    n = F.lit(n) if isinstance(n, int) else n
    width = (hi - lo) / n
    raw = F.floor((x - lo) / width).cast("int") + 1
    return F.when(hi == lo, F.lit(1)).otherwise(F.least(raw, n.cast("int")))


def histogram_by_class(df: DataFrame, bins: dict[str, int] | None = None) -> DataFrame:
    """Equal-width histograms per column split by label; bin edges from the column's min and max."""
    bins = bins or HISTOGRAM_BINS
    cols = list(bins)
    kv = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"),
                                      F.lit(bins[c]).alias("n_bins")) for c in cols]))
    long = df.select(kv.alias("_kv"), "Fraud").select("_kv.*", "Fraud").where(F.col("value").isNotNull())
    bounds = long.groupBy("column_name").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    binned = (long.where(F.col("Fraud").isNotNull()).join(F.broadcast(bounds), "column_name")
              .withColumn("bin", _bin(F.col("value"), F.col("lo"), F.col("hi"), F.col("n_bins"))))
    g = binned.groupBy("column_name", "bin", "Fraud", "lo", "hi", "n_bins").agg(F.count(F.lit(1)).alias("rows"))
    width = (F.col("hi") - F.col("lo")) / F.col("n_bins")
    return g.select("column_name", "bin", (F.col("lo") + (F.col("bin") - 1) * width).alias("bin_low"),
                    (F.col("lo") + F.col("bin") * width).alias("bin_high"), "Fraud", "rows")


def box_stats_by_class(df: DataFrame, column: str = "Claim_Value") -> DataFrame:
    """Quartiles, whiskers (furthest values within 1.5 IQR) and outlier count per label."""
    src = df.where(F.col("Fraud").isNotNull() & F.col(column).isNotNull()).select("Fraud", F.col(column).alias("v"))
    q = exact_quantiles(src, ["v"], [0.25, 0.5, 0.75], group_cols=["Fraud"]).select(
        "Fraud", F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3"))
    lo = F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))
    hi = F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    g = src.join(F.broadcast(q), "Fraud").groupBy("Fraud", "q1", "median", "q3").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.when(F.col("v") >= lo, F.col("v"))).alias("lower_whisker"),
        F.max(F.when(F.col("v") <= hi, F.col("v"))).alias("upper_whisker"),
        F.count_if((F.col("v") < lo) | (F.col("v") > hi)).alias("outliers"))
    return g.select("Fraud", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")


def kde_by_class(df: DataFrame, column: str = "Claim_Value", grid_points: int = 100) -> DataFrame:
    """Gaussian kernel density per label on an even grid, Scott bandwidth s * n^(-1/5).

    Values are counted per distinct value first, so each distinct value is
    evaluated at the grid points once, weighted by its count.
    """
    src = df.where(F.col("Fraud").isNotNull() & F.col(column).isNotNull()).select("Fraud", F.col(column).alias("v"))
    stats = (src.groupBy("Fraud").agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("s"))
             .where((F.col("n") >= 2) & (F.col("s") > 0))
             .withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))))
    grid = src.agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    step = (F.col("hi") - F.col("lo")) / F.lit(max(grid_points - 1, 1))
    counted = src.groupBy("Fraud", "v").agg(F.count(F.lit(1)).alias("c"))
    pts = (counted.join(F.broadcast(stats), "Fraud").crossJoin(F.broadcast(grid))
           .select("Fraud", "v", "c", "n", "h", "lo", "hi",
                   F.explode(F.sequence(F.lit(0), F.lit(grid_points - 1))).alias("grid_index"))
           .withColumn("x", F.col("lo") + F.col("grid_index") * step))
    z = (F.col("x") - F.col("v")) / F.col("h")
    phi = F.exp(F.lit(-0.5) * z * z) / F.lit(math.sqrt(2 * math.pi))
    return (pts.groupBy("Fraud", "grid_index", "x", "n", "h").agg(F.sum(F.col("c") * phi).alias("_s"))
            .select("Fraud", F.col("grid_index").cast("int").alias("grid_index"), "x",
                    (F.col("_s") / (F.col("n") * F.col("h"))).alias("density")))


def correlation_matrix(df: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS) -> DataFrame:
    """Pearson r for every ordered pair, over rows where both are present; NULL if undefined.

    Each row is unpivoted into one (pair, x, y) entry per unordered pair with
    both values present, and co-moments are aggregated per pair (a small,
    partially aggregated group-by); the matrix is mirrored afterwards.
    ``try_divide`` keeps constant columns from failing.
    """
    cols = list(columns)
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    entries = F.explode(F.array(*[
        F.struct(F.lit(i).alias("a"), F.lit(j).alias("b"), F.col(cols[i]).cast("double").alias("x"),
                 F.col(cols[j]).cast("double").alias("y")) for i, j in pairs])).alias("_p")
    long = df.select(entries).select("_p.*").where(F.col("x").isNotNull() & F.col("y").isNotNull())
    g = long.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"), F.regr_sxy("x", "y").alias("sxy"),
                                   F.regr_sxx("x", "y").alias("sxx"), F.regr_syy("x", "y").alias("syy"))
    defined = (F.col("n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0)
    r = F.when(defined, F.when(F.col("a") == F.col("b"), F.lit(1.0))
               .otherwise(F.try_divide(F.col("sxy"), F.sqrt(F.col("sxx") * F.col("syy")))))
    names = F.array(*[F.lit(c) for c in cols])
    found = g.select("a", "b", r.alias("r"))
    mirrored = found.unionByName(found.where(F.col("a") != F.col("b"))
                                 .select(F.col("b").alias("a"), F.col("a").alias("b"), "r"))
    every = df.sparkSession.createDataFrame([(i, j) for i in range(len(cols)) for j in range(len(cols))], "a int, b int")
    full = every.join(mirrored, ["a", "b"], "left")
    return full.select(F.element_at(names, F.col("a") + 1).alias("column_a"),
                       F.element_at(names, F.col("b") + 1).alias("column_b"), "r")


def fraud_value_gap(df: DataFrame) -> DataFrame:
    """Mean value of fraudulent and legitimate claims, the % gap, and the fraud mean as alert threshold."""
    g = df.agg(F.avg(F.when(F.col("Fraud") == 1, F.col("Claim_Value"))).alias("avg_fraud_value"),
               F.avg(F.when(F.col("Fraud") == 0, F.col("Claim_Value"))).alias("avg_legit_value"))
    return g.select("avg_fraud_value", "avg_legit_value",
                    F.try_divide(F.lit(100.0) * (F.col("avg_fraud_value") - F.col("avg_legit_value")),
                                 F.col("avg_legit_value")).alias("value_difference_pct"),
                    F.col("avg_fraud_value").alias("alert_threshold"))


def high_risk_centres(df: DataFrame) -> DataFrame:
    """Centres whose fraud rate is strictly above the overall rate (NULL labels in its denominator)."""
    overall = df.agg((F.count_if(F.col("Fraud") == 1) / F.count(F.lit(1))).alias("overall_rate"))
    per = (df.where(F.col("Service_Centre").isNotNull() & F.col("Fraud").isNotNull())
           .groupBy("Service_Centre").agg(F.count(F.lit(1)).alias("claims"),
                                          F.sum("Fraud").cast("long").alias("frauds"))
           .withColumn("fraud_rate", F.col("frauds") / F.col("claims")))
    return (per.crossJoin(F.broadcast(overall)).where(F.col("fraud_rate") > F.col("overall_rate"))
            .select("Service_Centre", "claims", "frauds", "fraud_rate", "overall_rate")
            .orderBy(F.desc("fraud_rate"), "Service_Centre"))


def riskiest_segment(df: DataFrame, dimensions: Sequence[str] = ("Product_type", "Region")) -> DataFrame:
    """Per dimension, the value with the highest fraud rate; ties to the smallest value."""
    long = _labelled_fields(df, dimensions, "dimension", "segment")
    rates = long.groupBy("dimension", "segment").agg(F.avg("Fraud").alias("fraud_rate"))
    best = rates.groupBy("dimension").agg(
        F.min(F.struct((-F.col("fraud_rate")).alias("neg"), F.col("segment"))).alias("_b"))
    return best.select("dimension", F.col("_b.segment").alias("segment"), (-F.col("_b.neg")).alias("fraud_rate"))


def potential_savings(df: DataFrame, detection_rate: float = 0.8) -> DataFrame:
    """Total value of fraudulent claims and the savings at ``detection_rate``."""
    g = df.agg(F.coalesce(F.sum(F.when(F.col("Fraud") == 1, F.col("Claim_Value"))), F.lit(0.0))
               .alias("total_fraud_value"))
    return g.select("total_fraud_value", F.lit(float(detection_rate)).alias("detection_rate"),
                    (F.col("total_fraud_value") * F.lit(float(detection_rate))).alias("potential_savings"))


def centre_risk_matrix(df: DataFrame) -> DataFrame:
    """Per centre: counts, rate, mean and total value (3 dp), risk score and level, riskiest first."""
    g = df.where(F.col("Service_Centre").isNotNull()).groupBy("Service_Centre").agg(
        F.count("Fraud").alias("total_claims"),
        F.coalesce(F.sum("Fraud"), F.lit(0)).cast("long").alias("fraud_count"),
        F.avg("Claim_Value").alias("_avg"), F.sum("Claim_Value").alias("_sum"))
    rate = round_half_even(F.try_divide(F.col("fraud_count"), F.col("total_claims")), 3)
    out = g.select("Service_Centre", "total_claims", "fraud_count", rate.alias("fraud_rate"),
                   round_half_even("_avg", 3).alias("avg_claim_value"),
                   round_half_even("_sum", 3).alias("total_claim_value"))
    level = right_closed_band("fraud_rate", [0.0, 0.05, 0.15, 1.0], ["Low", "Medium", "High"])
    level = F.when(F.col("fraud_rate") <= 1.0, level)
    return (out.select("*", round_half_even(F.col("fraud_rate") * F.col("total_claims"), 2).alias("risk_score"),
                       level.alias("risk_level"))
            .orderBy(F.desc_nulls_last("risk_score"), "Service_Centre"))


def age_value_grid(df: DataFrame, bins: int = 20) -> DataFrame:
    """Product age x claim value on an equal-width grid per label, with mean call minutes."""
    src = df.where(F.col("Product_Age").isNotNull() & F.col("Claim_Value").isNotNull() & F.col("Fraud").isNotNull())
    b = src.agg(F.min("Product_Age").cast("double").alias("alo"), F.max("Product_Age").cast("double").alias("ahi"),
                F.min("Claim_Value").alias("vlo"), F.max("Claim_Value").alias("vhi"))
    binned = src.crossJoin(F.broadcast(b)).select(
        _bin(F.col("Product_Age").cast("double"), F.col("alo"), F.col("ahi"), bins).alias("age_bin"),
        _bin(F.col("Claim_Value"), F.col("vlo"), F.col("vhi"), bins).alias("value_bin"), "Fraud", "Call_details")
    return binned.groupBy("age_bin", "value_bin", "Fraud").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("Call_details").alias("avg_call_minutes"))


def rule_score(df: DataFrame) -> DataFrame:
    """The dashboard's fixed-rule score in exact hundredths, with level, confidence and action.

    A NULL operand keeps its rule from firing.  Confidence 1 - 2|p - 0.5| peaks
    at the extremes, and the level and action use different cut points; both
    are kept as the dashboard shows them.
    """
    def fires(cond: Column, points: int) -> Column:
        return F.when(F.coalesce(cond, F.lit(False)), F.lit(points)).otherwise(F.lit(0))

    hundredths = F.least(
        fires(F.col("Claim_Value") > RULE_HIGH_VALUE, 30)
        + fires(F.col("Product_Age") < RULE_NEW_PRODUCT_DAYS, 20)
        + fires(F.col("Service_Centre").isin(RULE_RISKY_CENTRES), 30)
        + fires((F.col("Consumer_profile") == "Business") & (F.col("Product_type") == "TV"), 20),
        F.lit(RULE_CAP))
    scored = df.select("claim_id", hundredths.alias("_h"))
    h = F.col("_h")
    return scored.select(
        "claim_id",
        (h / 100.0).alias("rule_score"),
        F.when(h < 30, "Low").when(h < 70, "Medium").otherwise("High").alias("rule_level"),
        ((F.lit(100) - F.lit(2) * F.abs(h - 50)) / 100.0).alias("rule_confidence"),
        F.when(h > 50, "review").when(h > 30, "verify").otherwise("process").alias("rule_action"),
    )



# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).  ``even(y)`` rounds half to even, as rint does:
# CASE WHEN abs(y - trunc(y)) = 0.5 THEN 2 * round(y / 2) ELSE round(y) END.
# ---------------------------------------------------------------------------


def _even(expr: str, digits: int) -> str:
    s = f"{10 ** digits}.0"
    y = f"(({expr}) * {s})"
    return f"(CASE WHEN abs({y} - trunc({y})) = 0.5 THEN 2 * round({y} / 2) ELSE round({y}) END / {s})"


def _labelled_union(fields, name, value):
    return " UNION ALL ".join(
        f"SELECT '{f}' AS {name}, CAST({f} AS VARCHAR) AS {value}, Fraud FROM warranty_claims "
        f"WHERE Fraud IS NOT NULL AND {f} IS NOT NULL" for f in fields)


OVERVIEW_KPIS_SQL = """
SELECT COUNT(*) AS total_claims, COUNT(*) FILTER (WHERE Fraud = 1) AS fraud_claims,
       CAST(COUNT(*) FILTER (WHERE Fraud = 1) AS DOUBLE) * 100.0 / COUNT(*) AS fraud_rate_pct,
       AVG(Claim_Value) AS avg_claim_value
FROM warranty_claims
"""

LABEL_CROSSTAB_SQL = f"""
SELECT field, category, COUNT(*) FILTER (WHERE Fraud = 0) AS legit, COUNT(*) FILTER (WHERE Fraud = 1) AS fraud
FROM ({_labelled_union(CROSSTAB_FIELDS, 'field', 'category')}) t GROUP BY field, category
"""

FRAUD_RATE_BY_SEGMENT_SQL = f"""
SELECT dimension, segment, COUNT(*) AS claims, CAST(SUM(Fraud) AS BIGINT) AS frauds,
       {_even('CAST(SUM(Fraud) AS DOUBLE) / COUNT(*)', 3)} AS fraud_rate
FROM ({_labelled_union(['Region', 'Service_Centre'], 'dimension', 'segment')}) t GROUP BY dimension, segment
"""

AREA_STATS_SQL = f"""
SELECT Area, COUNT(Fraud) AS total_claims, CAST(COALESCE(SUM(Fraud), 0) AS BIGINT) AS fraud_count,
       CASE WHEN COUNT(Fraud) > 0 THEN {_even('CAST(COALESCE(SUM(Fraud), 0) AS DOUBLE) / COUNT(Fraud)', 2)} END
         AS fraud_rate,
       {_even('AVG(Claim_Value)', 2)} AS avg_claim_value
FROM warranty_claims WHERE Area IS NOT NULL GROUP BY Area
"""

CATEGORY_DENSITY_SQL = f"""
WITH l AS ({_labelled_union(DENSITY_FIELDS, 'field', 'value')})
SELECT field, value, Fraud, COUNT(*) AS rows,
       COUNT(*) / CAST(SUM(COUNT(*)) OVER (PARTITION BY field) AS DOUBLE) AS share
FROM l GROUP BY field, value, Fraud
"""


def _hist_sql(col: str, n: int) -> str:
    w = f"((hi - lo) / {n})"
    return f"""
SELECT '{col}' AS column_name, b AS bin, lo + (b - 1) * {w} AS bin_low, lo + b * {w} AS bin_high, Fraud,
       COUNT(*) AS rows
FROM (SELECT CAST(CASE WHEN hi = lo THEN 1 ELSE least(CAST(floor((CAST({col} AS DOUBLE) - lo) / {w}) AS INTEGER) + 1,
                                                    {n}) END AS INTEGER) AS b, lo, hi, Fraud
      FROM warranty_claims, (SELECT CAST(MIN({col}) AS DOUBLE) AS lo, CAST(MAX({col}) AS DOUBLE) AS hi
                             FROM warranty_claims) m
      WHERE {col} IS NOT NULL AND Fraud IS NOT NULL) t
GROUP BY b, lo, hi, Fraud"""


HISTOGRAM_BY_CLASS_SQL = " UNION ALL ".join(_hist_sql(c, n) for c, n in HISTOGRAM_BINS.items())

BOX_STATS_BY_CLASS_SQL = """
WITH v AS (SELECT Fraud, Claim_Value AS v FROM warranty_claims WHERE Fraud IS NOT NULL AND Claim_Value IS NOT NULL),
q AS (SELECT Fraud, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
      FROM v GROUP BY Fraud)
SELECT q.Fraud, COUNT(*) AS n, q1, median, q3,
       MIN(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       MAX(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       COUNT(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers
FROM v JOIN q ON v.Fraud = q.Fraud GROUP BY q.Fraud, q1, median, q3
"""

KDE_BY_CLASS_SQL = """
WITH v AS (SELECT Fraud, Claim_Value AS v FROM warranty_claims WHERE Fraud IS NOT NULL AND Claim_Value IS NOT NULL),
s AS (SELECT Fraud, COUNT(*) AS n, stddev_samp(v) * pow(CAST(COUNT(*) AS DOUBLE), -0.2) AS h
      FROM v GROUP BY Fraud HAVING COUNT(*) >= 2 AND stddev_samp(v) > 0),
g AS (SELECT CAST(i AS INTEGER) AS grid_index, lo + i * (hi - lo) / 99 AS x
      FROM (SELECT MIN(v) AS lo, MAX(v) AS hi FROM v), range(0, 100) r(i))
SELECT s.Fraud, g.grid_index, g.x,
       SUM(exp(-0.5 * ((g.x - v.v) / s.h) * ((g.x - v.v) / s.h)) / sqrt(2 * pi())) / (s.n * s.h) AS density
FROM v JOIN s ON v.Fraud = s.Fraud, g
GROUP BY s.Fraud, g.grid_index, g.x, s.n, s.h
"""


def _corr_sql() -> str:
    parts = []
    for a in NUMERIC_COLUMNS:
        for b in NUMERIC_COLUMNS:
            x, y = f"CAST({a} AS DOUBLE)", f"CAST({b} AS DOUBLE)"
            ok = f"regr_count({x}, {y}) >= 2 AND regr_sxx({x}, {y}) > 0 AND regr_syy({x}, {y}) > 0"
            r = "1.0" if a == b else f"regr_sxy({x}, {y}) / sqrt(regr_sxx({x}, {y}) * regr_syy({x}, {y}))"
            parts.append(f"SELECT '{a}' AS column_a, '{b}' AS column_b, CASE WHEN {ok} THEN {r} END AS r "
                         f"FROM warranty_claims")
    return " UNION ALL ".join(parts)


CORRELATION_MATRIX_SQL = _corr_sql()

FRAUD_VALUE_GAP_SQL = """
SELECT f AS avg_fraud_value, l AS avg_legit_value,
       CASE WHEN l <> 0 THEN 100.0 * (f - l) / l END AS value_difference_pct, f AS alert_threshold
FROM (SELECT AVG(Claim_Value) FILTER (WHERE Fraud = 1) AS f, AVG(Claim_Value) FILTER (WHERE Fraud = 0) AS l
      FROM warranty_claims) t
"""

HIGH_RISK_CENTRES_SQL = """
WITH o AS (SELECT COUNT(*) FILTER (WHERE Fraud = 1) / CAST(COUNT(*) AS DOUBLE) AS overall_rate FROM warranty_claims),
c AS (SELECT Service_Centre, COUNT(*) AS claims, CAST(SUM(Fraud) AS BIGINT) AS frauds,
             SUM(Fraud) / CAST(COUNT(*) AS DOUBLE) AS fraud_rate
      FROM warranty_claims WHERE Service_Centre IS NOT NULL AND Fraud IS NOT NULL GROUP BY Service_Centre)
SELECT Service_Centre, claims, frauds, fraud_rate, overall_rate FROM c, o
WHERE fraud_rate > overall_rate ORDER BY fraud_rate DESC, Service_Centre
"""

RISKIEST_SEGMENT_SQL = f"""
SELECT dimension, segment, fraud_rate FROM (
  SELECT dimension, segment, AVG(Fraud) AS fraud_rate,
         ROW_NUMBER() OVER (PARTITION BY dimension ORDER BY AVG(Fraud) DESC, segment) AS rn
  FROM ({_labelled_union(['Product_type', 'Region'], 'dimension', 'segment')}) t GROUP BY dimension, segment) r
WHERE rn = 1
"""

POTENTIAL_SAVINGS_SQL = """
SELECT t AS total_fraud_value, 0.8 AS detection_rate, t * 0.8 AS potential_savings
FROM (SELECT COALESCE(SUM(Claim_Value) FILTER (WHERE Fraud = 1), 0.0) AS t FROM warranty_claims) s
"""

CENTRE_RISK_MATRIX_SQL = f"""
WITH g AS (
  SELECT Service_Centre, COUNT(Fraud) AS total_claims, CAST(COALESCE(SUM(Fraud), 0) AS BIGINT) AS fraud_count,
         CASE WHEN COUNT(Fraud) > 0 THEN {_even('CAST(COALESCE(SUM(Fraud), 0) AS DOUBLE) / COUNT(Fraud)', 3)} END
           AS fraud_rate,
         {_even('AVG(Claim_Value)', 3)} AS avg_claim_value, {_even('SUM(Claim_Value)', 3)} AS total_claim_value
  FROM warranty_claims WHERE Service_Centre IS NOT NULL GROUP BY Service_Centre)
SELECT *, {_even('fraud_rate * total_claims', 2)} AS risk_score,
       CASE WHEN fraud_rate > 0 AND fraud_rate <= 0.05 THEN 'Low' WHEN fraud_rate > 0.05 AND fraud_rate <= 0.15
            THEN 'Medium' WHEN fraud_rate > 0.15 AND fraud_rate <= 1 THEN 'High' END AS risk_level
FROM g ORDER BY risk_score DESC NULLS LAST, Service_Centre
"""

AGE_VALUE_GRID_SQL = """
WITH s AS (SELECT * FROM warranty_claims
           WHERE Product_Age IS NOT NULL AND Claim_Value IS NOT NULL AND Fraud IS NOT NULL),
b AS (SELECT CAST(MIN(Product_Age) AS DOUBLE) AS alo, CAST(MAX(Product_Age) AS DOUBLE) AS ahi,
             MIN(Claim_Value) AS vlo, MAX(Claim_Value) AS vhi FROM s)
SELECT CAST(CASE WHEN ahi = alo THEN 1 ELSE least(CAST(floor((Product_Age - alo) / ((ahi - alo) / 20)) AS INTEGER) + 1, 20)
       END AS INTEGER) AS age_bin,
       CAST(CASE WHEN vhi = vlo THEN 1 ELSE least(CAST(floor((Claim_Value - vlo) / ((vhi - vlo) / 20)) AS INTEGER) + 1, 20)
       END AS INTEGER) AS value_bin,
       Fraud, COUNT(*) AS rows, AVG(Call_details) AS avg_call_minutes
FROM s, b GROUP BY 1, 2, 3
"""

RULE_SCORE_SQL = """
WITH h AS (
  SELECT claim_id, least(
    CASE WHEN COALESCE(Claim_Value > 20000, FALSE) THEN 30 ELSE 0 END
    + CASE WHEN COALESCE(Product_Age < 30, FALSE) THEN 20 ELSE 0 END
    + CASE WHEN COALESCE(Service_Centre IN (10, 15, 16), FALSE) THEN 30 ELSE 0 END
    + CASE WHEN COALESCE(Consumer_profile = 'Business' AND Product_type = 'TV', FALSE) THEN 20 ELSE 0 END, 95) AS h
  FROM warranty_claims)
SELECT claim_id, h / 100.0 AS rule_score,
       CASE WHEN h < 30 THEN 'Low' WHEN h < 70 THEN 'Medium' ELSE 'High' END AS rule_level,
       (100 - 2 * abs(h - 50)) / 100.0 AS rule_confidence,
       CASE WHEN h > 50 THEN 'review' WHEN h > 30 THEN 'verify' ELSE 'process' END AS rule_action
FROM h
"""
