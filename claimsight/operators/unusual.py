"""Rows that combine values as few others do."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsight.functions.ranking import grouped_running_totals, join_null_safe
from claimsight.session import materialize


def unusual_rows(rows: DataFrame, columns: Sequence[str], share: float = 0.01) -> DataFrame:
    """The most unusual rows, at most the given share of all, judged by their categories in ``columns``.

    A row's ``score`` is the mean surprise of its pairs of values: a pair that one row in 2^b has
    counts b bits.  A missing value is no surprise, so its pairs count 0.  Rows with one score are
    returned all or not at all; where all rows are alike, none is unusual.

    Counts come from all rows.  Rows with the same values in all columns are judged once, so what is
    compared grows with the number of combinations, not of rows.

    Adds ``score``, ``as_unusual`` (share of all rows with that score or a higher one), ``reason`` (the
    rarest pair) and ``reason_rows`` (how many rows have it).
    """
    kinds = materialize(rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
                        .withColumn("_kind", F.monotonically_increasing_id()))
    total = kinds.agg(F.sum("_n")).first()[0] or 0
    pairs = list(combinations(columns, 2))
    values = F.explode(F.array(*[F.struct(F.lit(i).alias("pair"), F.col(a).cast("string").alias("a"),
                                          F.col(b).cast("string").alias("b")) for i, (a, b) in enumerate(pairs)]))
    each = kinds.select("_kind", "_n", values.alias("_v")).select("_kind", "_n", "_v.*").where("a IS NOT NULL AND b IS NOT NULL")
    held = each.groupBy("pair", "a", "b").agg(F.sum("_n").alias("held"))
    names = [F.array(*[F.lit(pair[side]) for pair in pairs])[F.col("_rarest.pair")] for side in (0, 1)]
    scored = each.join(held, ["pair", "a", "b"]).groupBy("_kind", "_n").agg(
        # Rounded, because the order of a sum changes its last digits.
        F.round(F.sum(F.log2(F.lit(float(total)) / F.col("held"))) / len(pairs), 6).alias("score"),
        F.min(F.struct("held", "pair", "a", "b")).alias("_rarest"))
    scored = materialize(scored.select("_kind", "_n", "score", F.col("_rarest.held").alias("reason_rows"), F.concat(
        names[0], F.lit("="), "_rarest.a", F.lit(", "), names[1], F.lit("="), "_rarest.b").alias("reason")))
    levels = grouped_running_totals(scored.groupBy("score").agg(F.sum("_n").alias("_n")), [], "score", ["_n"]) \
        .select("score", (F.col("cum__n") / F.lit(float(max(total, 1)))).alias("as_unusual")).where(F.col("as_unusual") <= share)
    chosen = kinds.drop("_n").join(scored.join(levels, "score"), "_kind") \
        .select(*columns, "score", "as_unusual", "reason", "reason_rows")
    return join_null_safe(rows, chosen, columns).select(*rows.columns, "score", "as_unusual", "reason", "reason_rows")
