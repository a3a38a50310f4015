"""Exact and approximate quantiles of several columns in one pass.

Exact quantiles interpolate linearly between order statistics at position
p * (n - 1), as pandas does.  They are computed by distributed selection over
per-value counts, so no task holds a whole column; the approximate variant
(Greenwald-Khanna sketches) needs a single pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsight.functions.ranking import grouped_running_totals, join_null_safe


def long_values(df: DataFrame, columns: Sequence[str], name_col: str = "column_name",
                value_col: str = "value") -> DataFrame:
    """Unpivot ``columns`` into (column name, value as double) rows."""
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias(name_col), F.col(c).cast("double").alias(value_col)) for c in columns
    ])).alias("_kv")).select(f"_kv.{name_col}", f"_kv.{value_col}")


def exact_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                    group_cols: Sequence[str] = (), name_col: str = "column_name") -> DataFrame:
    """Interpolated quantiles ``q0, q1, …`` (one per prob) of each column, per group.

    Exact and distributed: values are counted per distinct value, running counts
    over sorted ranges give the positions that each value covers, and the values at positions
    floor(p (n-1)) and ceil(p (n-1)) are picked.  Groups are expected to be few: one row per (group, column) is
    broadcast.  Returns one row per (group, column) with at least one non-NULL value.
    """
    keys = [*group_cols, name_col]
    kv = F.explode(F.array(*[F.struct(F.lit(c).alias(name_col), F.col(c).cast("double").alias("value"))
                             for c in columns])).alias("_kv")
    lv = df.select(*group_cols, kv).select(*group_cols, f"_kv.{name_col}", "_kv.value")
    counted = (lv.where(F.col("value").isNotNull() & ~F.isnan("value"))
               .groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("_n")))
    running = grouped_running_totals(counted, keys, "value", ["_n"], descending=False)
    totals = counted.groupBy(*keys).agg(F.sum("_n").alias("_total"))
    ranked = join_null_safe(running, F.broadcast(totals), keys).withColumn("_before", F.col("cum__n") - F.col("_n"))
    # Each value covers 0-based positions [_before, _before + _n); keep the ones holding a wanted position.
    wanted = []
    for i, p in enumerate(probs):
        pos = F.lit(float(p)) * (F.col("_total") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        wanted.append(F.struct(F.lit(i).alias("i"), (pos - lo).alias("frac"),
                               ((lo >= F.col("_before")) & (lo < F.col("_before") + F.col("_n"))).alias("is_lo"),
                               ((hi >= F.col("_before")) & (hi < F.col("_before") + F.col("_n"))).alias("is_hi")))
    hits = (ranked.select(*keys, "value", F.explode(F.array(*wanted)).alias("_w"))
            .where(F.col("_w.is_lo") | F.col("_w.is_hi")))
    picked = hits.groupBy(*keys, F.col("_w.i").alias("i")).agg(
        F.max(F.when(F.col("_w.is_lo"), F.col("value"))).alias("_vlo"),
        F.max(F.when(F.col("_w.is_hi"), F.col("value"))).alias("_vhi"),
        F.max("_w.frac").alias("_frac"))
    q = picked.select(*keys, "i", (F.col("_vlo") + F.col("_frac") * (F.col("_vhi") - F.col("_vlo"))).alias("q"))
    out = q.groupBy(*keys).agg(*[F.max(F.when(F.col("i") == i, F.col("q"))).alias(f"q{i}") for i in range(len(probs))])
    return out


def approx_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float], accuracy: int = 10000,
                     name_col: str = "column_name") -> DataFrame:
    """Approximate quantiles with rank error about n / accuracy (Greenwald-Khanna sketch)."""
    lv = long_values(df, columns, name_col).where(F.col("value").isNotNull())
    q = F.percentile_approx("value", [float(p) for p in probs], accuracy)
    out = lv.groupBy(name_col).agg(q.alias("_q"))
    return out.select(name_col, *[F.col("_q")[i].alias(f"q{i}") for i in range(len(probs))])


def values_reaching(df: DataFrame, columns: Sequence[str], tenths: Sequence[int]) -> dict[str, list[float]]:
    """Per column and number of tenths, the smallest value such that so many tenths of the values do not exceed it.

    NULL values do not count; a column without any other has an empty list.  Exact: running counts of
    distinct values over sorted ranges give it, so no task holds a whole column.
    """
    counted = long_values(df, columns).where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    totals = counted.groupBy("column_name").agg(F.sum("n").alias("total"))  # a row per column
    reached = grouped_running_totals(counted, ["column_name"], "value", ["n"], descending=False).join(F.broadcast(totals), "column_name")
    found = reached.groupBy("column_name").agg(F.array(*[
        F.min(F.when(10 * F.col("cum_n") >= t * F.col("total"), F.col("value"))) for t in tenths]).alias("cuts")).collect()
    return {c: [] for c in columns} | {r["column_name"]: r["cuts"] for r in found}
