"""Cleaning of labelled claims: deduplicate, decode issue codes, impute, clamp.

Statistics that cleaning learns (medians, modes) are returned as small
dictionaries and can be baked into a ``SQLTransformer`` stage, so the same
fill values are replayed when new claims are scored and saved with the model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsight.functions.columns import MAX_CLAIM_AMOUNT, MAX_PRODUCT_AGE, MIN_PRODUCT_AGE, clamp
from claimsight.functions.quantiles import exact_quantiles
from claimsight.session import materialize
from claimsight.sources.schemas import CATEGORICAL_COLUMNS, ISSUE_COLUMNS, NUMERIC_FEATURES, VALUE_COLUMNS

# Text of each issue code: 0 no issue, 1 repair, 2 replacement; other codes are unknown.
ISSUE_CODE_TEXT = {0: "No Issue", 1: "repair", 2: "replacement"}


def sql_literal(value) -> str:
    """A Spark SQL literal for a Python value."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, float):
        return f"CAST('{value!r}' AS DOUBLE)"
    return str(value)


def drop_duplicate_claims(df: DataFrame, value_columns: Sequence[str] = VALUE_COLUMNS) -> DataFrame:
    """One row per set of rows equal in every value column (NULLs equal), under its smallest claim_id."""
    kept = df.groupBy(*value_columns).agg(F.min("claim_id").alias("claim_id"))
    return kept.select("claim_id", *value_columns)


def decode_issue_column(c: str):
    x = F.col(c)
    expr = None
    for code, text in ISSUE_CODE_TEXT.items():
        expr = F.when(x == code, F.lit(text)) if expr is None else expr.when(x == code, F.lit(text))
    return expr.otherwise(F.lit(None).cast("string"))


def decode_issue_codes(df: DataFrame, columns: Sequence[str] = ISSUE_COLUMNS, keep_all: bool = False) -> DataFrame:
    """Issue codes 0, 1, 2 as text; any other code, and NULL, become NULL."""
    decoded = df.withColumns({c: decode_issue_column(c) for c in columns})
    return decoded if keep_all else decoded.select("claim_id", *columns)


def fit_medians(df: DataFrame, columns: Sequence[str] = NUMERIC_FEATURES) -> dict[str, float | None]:
    """Interpolated median of each column over its non-NULL values (one small row per column)."""
    rows = exact_quantiles(df, columns, [0.5]).collect()
    found = {r.column_name: r.q0 for r in rows}
    return {c: found.get(c) for c in columns}


def fit_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, str | None]:
    """Most frequent non-NULL value of each column; ties go to the smallest value.

    Values are counted per (column, value) with map-side combining, then one
    small row per column is kept.
    """
    kv = F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v")) for c in columns]))
    counts = (df.select(kv.alias("kv")).select("kv.c", "kv.v").where(F.col("v").isNotNull())
              .groupBy("c", "v").agg(F.count(F.lit(1)).alias("n")))
    best = counts.groupBy("c").agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("v"))).alias("b"))
    found = {r.c: r.b.v for r in best.collect()}
    return {c: found.get(c) for c in columns}


def fill_values(df: DataFrame, fills: dict, cast: str | None = None) -> DataFrame:
    """Replace NULLs of each column by its fill value (a column with no fill stays as it is)."""
    out = {}
    for c, v in fills.items():
        col = F.col(c).cast(cast) if cast else F.col(c)
        out[c] = col if v is None else F.coalesce(col, F.lit(v).cast(cast) if cast else F.lit(v))
    return df.withColumns(out)


def impute_median(df: DataFrame, columns: Sequence[str] = NUMERIC_FEATURES) -> DataFrame:
    """Fill numeric gaps with the column median; the columns become doubles."""
    medians = fit_medians(df, columns)
    return fill_values(df, medians, cast="double").select("claim_id", *columns)


def impute_mode(df: DataFrame, columns: Sequence[str] = CATEGORICAL_COLUMNS) -> DataFrame:
    """Fill categorical gaps with the most frequent value (ties to the smallest)."""
    modes = fit_modes(df, columns)
    return fill_values(df, modes).select("claim_id", *columns)


def clip_business_rules(df: DataFrame, keep_all: bool = False) -> DataFrame:
    """Clamp claim value to [0, 100000] and product age to [0, 3650]; NULL stays NULL."""
    clipped = df.withColumns({
        "Claim_Value": clamp("Claim_Value", 0, MAX_CLAIM_AMOUNT),
        "Product_Age": clamp("Product_Age", MIN_PRODUCT_AGE, MAX_PRODUCT_AGE),
    })
    return clipped if keep_all else clipped.select("claim_id", "Claim_Value", "Product_Age")


def iqr_filter(df: DataFrame, column: str = "Claim_Value") -> DataFrame:
    """Keep rows whose value is NULL or inside the 1.5 IQR fences (inclusive)."""
    q = exact_quantiles(df, [column], [0.25, 0.75]).select(F.col("q0").alias("_q1"), F.col("q1").alias("_q3"))
    lo = F.col("_q1") - 1.5 * (F.col("_q3") - F.col("_q1"))
    hi = F.col("_q3") + 1.5 * (F.col("_q3") - F.col("_q1"))
    # One row of quartiles, broadcast to every task.
    joined = df.crossJoin(F.broadcast(q))
    return joined.where(F.col(column).isNull() | F.col(column).between(lo, hi)).select(*df.columns)


def fit_cleaning(df: DataFrame, deduplicated: bool = False) -> dict:
    """Fill values learned from deduplicated, decoded claims: medians and modes."""
    decoded = decode_issue_codes(df if deduplicated else drop_duplicate_claims(df), keep_all=True)
    return {
        "medians": fit_medians(decoded, NUMERIC_FEATURES),
        "modes": fit_modes(decoded, [*CATEGORICAL_COLUMNS, *ISSUE_COLUMNS]),
    }


def apply_cleaning(df: DataFrame, state: dict) -> DataFrame:
    """Decode, impute with stored fill values and clamp (no deduplication); Fraud is never filled."""
    decoded = decode_issue_codes(df, keep_all=True)
    filled = fill_values(decoded, state["medians"], cast="double")
    filled = fill_values(filled, state["modes"])
    return clip_business_rules(filled, keep_all=True)


def cleaning_transformer(state: dict) -> SQLTransformer:
    """A saveable ML stage that replays ``apply_cleaning`` with the stored fill values."""
    sel = []
    for c in ISSUE_COLUMNS:
        whens = " ".join(f"WHEN `{c}` = {k} THEN {sql_literal(v)}" for k, v in ISSUE_CODE_TEXT.items())
        sel.append(f"CASE {whens} ELSE NULL END AS `{c}`")
    decoded = ", ".join(sel)
    inner = f"SELECT * EXCEPT ({', '.join(f'`{c}`' for c in ISSUE_COLUMNS)}), {decoded} FROM __THIS__"
    fills = []
    for c, v in state["medians"].items():
        x = f"CAST(`{c}` AS DOUBLE)"
        fills.append((c, x if v is None else f"COALESCE({x}, {sql_literal(float(v))})"))
    for c, v in state["modes"].items():
        fills.append((c, f"`{c}`" if v is None else f"COALESCE(`{c}`, {sql_literal(v)})"))
    bounds = {"Claim_Value": (0, MAX_CLAIM_AMOUNT), "Product_Age": (MIN_PRODUCT_AGE, MAX_PRODUCT_AGE)}
    exprs = []
    for c, e in fills:
        if c in bounds:
            lo, hi = bounds[c]
            e = f"CASE WHEN ({e}) < {lo} THEN CAST({lo} AS DOUBLE) WHEN ({e}) > {hi} THEN CAST({hi} AS DOUBLE) ELSE ({e}) END"
        exprs.append(f"{e} AS `{c}`")
    names = ", ".join(f"`{c}`" for c, _ in fills)
    stmt = f"SELECT * EXCEPT ({names}), {', '.join(exprs)} FROM ({inner})"
    return SQLTransformer(statement=stmt)


def clean_claims(df: DataFrame) -> tuple[DataFrame, dict]:
    """Deduplicate, decode, impute (medians and modes after deduplication) and clamp.

    Returns the cleaned claims, in table column order, and the fill values to
    store for scoring.  The deduplicated claims are written down, because medians, modes and the result all read them.
    """
    deduped = materialize(drop_duplicate_claims(df))
    state = fit_cleaning(deduped, deduplicated=True)
    cleaned = apply_cleaning(deduped, state)
    return cleaned.select("claim_id", *VALUE_COLUMNS), state


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect)
# ---------------------------------------------------------------------------

_VALUES = ", ".join(VALUE_COLUMNS)

DROP_DUPLICATE_CLAIMS_SQL = f"SELECT MIN(claim_id) AS claim_id, {_VALUES} FROM warranty_claims GROUP BY ALL"


def _decode_sql(c: str) -> str:
    return (f"CASE {c} WHEN 0 THEN 'No Issue' WHEN 1 THEN 'repair' WHEN 2 THEN 'replacement' END")


DECODE_ISSUE_CODES_SQL = ("SELECT claim_id, " + ", ".join(f"{_decode_sql(c)} AS {c}" for c in ISSUE_COLUMNS)
                          + " FROM warranty_claims")

IMPUTE_MEDIAN_SQL = ("SELECT claim_id, " + ", ".join(
    f"COALESCE(CAST({c} AS DOUBLE), (SELECT quantile_cont(CAST({c} AS DOUBLE), 0.5) FROM warranty_claims)) AS {c}"
    for c in NUMERIC_FEATURES) + " FROM warranty_claims")


def _mode_sql(c: str, source: str = "warranty_claims") -> str:
    return (f"(SELECT v FROM (SELECT CAST({c} AS VARCHAR) AS v, COUNT(*) AS n FROM {source} WHERE {c} IS NOT NULL "
            f"GROUP BY 1) t ORDER BY n DESC, v LIMIT 1)")


IMPUTE_MODE_SQL = ("SELECT claim_id, " + ", ".join(f"COALESCE({c}, {_mode_sql(c)}) AS {c}"
                                                    for c in CATEGORICAL_COLUMNS) + " FROM warranty_claims")

CLIP_BUSINESS_RULES_SQL = """
SELECT claim_id,
       CASE WHEN Claim_Value < 0 THEN 0.0 WHEN Claim_Value > 100000 THEN 100000.0 ELSE Claim_Value END AS Claim_Value,
       CAST(CASE WHEN Product_Age < 0 THEN 0 WHEN Product_Age > 3650 THEN 3650 ELSE Product_Age END AS INTEGER)
         AS Product_Age
FROM warranty_claims
"""

IQR_FILTER_SQL = """
WITH q AS (SELECT quantile_cont(Claim_Value, 0.25) AS q1, quantile_cont(Claim_Value, 0.75) AS q3 FROM warranty_claims)
SELECT w.* FROM warranty_claims w, q
WHERE w.Claim_Value IS NULL OR w.Claim_Value BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
"""


def _clean_claims_sql() -> str:
    dedup = f"SELECT MIN(claim_id) AS claim_id, {_VALUES} FROM warranty_claims GROUP BY ALL"
    decoded_cols = ", ".join(
        f"{_decode_sql(c)} AS {c}" if c in ISSUE_COLUMNS else c for c in VALUE_COLUMNS)
    decoded = f"SELECT claim_id, {decoded_cols} FROM ({dedup}) d"
    out = []
    for c in VALUE_COLUMNS:
        if c in NUMERIC_FEATURES:
            e = f"COALESCE(CAST({c} AS DOUBLE), (SELECT quantile_cont(CAST({c} AS DOUBLE), 0.5) FROM dec))"
            if c == "Claim_Value":
                e = f"CASE WHEN {e} < 0 THEN 0.0 WHEN {e} > 100000 THEN 100000.0 ELSE {e} END"
            if c == "Product_Age":
                e = f"CASE WHEN {e} < 0 THEN 0.0 WHEN {e} > 3650 THEN 3650.0 ELSE {e} END"
        elif c == "Fraud":
            e = c
        else:
            e = f"COALESCE({c}, {_mode_sql(c, 'dec')})"
        out.append(f"{e} AS {c}")
    return f"WITH dec AS ({decoded}) SELECT claim_id, {', '.join(out)} FROM dec"


CLEAN_CLAIMS_SQL = _clean_claims_sql()
