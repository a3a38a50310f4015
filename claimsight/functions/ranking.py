"""Distributed global ranking and running sums.

A window with an ORDER BY and no PARTITION BY runs on a single task, which does
not survive a large table.  Here Spark's range partitioning deals the rows to
sorted ranges of about equal row count, each range is numbered in parallel, and
the small table of range sizes says how many rows come before each range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimsight.session import materialize

SortKey = tuple[str, bool]  # (column name, ascending)


def in_sorted_ranges(df: DataFrame, keys: Sequence[SortKey], ranges: int | None = None) -> DataFrame:
    """The rows with ``_range`` and ``_place``: which sorted range holds a row, and where in it (from 0).

    NULL keys sort as the smallest values.  The ranges are cut by row count, so crowded
    values spread over many of them.  Without ``ranges``, Spark takes its number of shuffle partitions and
    joins small ones.  The rows are written as a reliable checkpoint, because a second
    computation could cut the ranges elsewhere.
    """
    order = [F.col(k).asc_nulls_first() if ascending else F.col(k).desc_nulls_last() for k, ascending in keys]
    dealt = df.repartitionByRange(*([ranges] if ranges else []), *order).sortWithinPartitions(*order)
    # The upper bits of this id are the partition's number, the lower 33 the row's place in it.
    placed = materialize(dealt.withColumn("_id", F.monotonically_increasing_id()))
    return placed.withColumn("_range", F.shiftright("_id", 33)) \
        .withColumn("_place", F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))).drop("_id")


def global_row_number(df: DataFrame, keys: Sequence[SortKey], name: str = "row_number",
                      ranges: int | None = None) -> DataFrame:
    """Number all rows 1, 2, 3, … in the order of ``keys`` without a single-task window.

    Rows equal in every key get consecutive numbers in an unspecified order.
    """
    placed = in_sorted_ranges(df, keys, ranges)
    # One row per range reaches this window.
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_n")) \
        .select("_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    return placed.join(F.broadcast(offsets), "_range") \
        .select(*df.columns, (F.col("_before") + F.col("_place") + 1).alias(name))


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL keys match each other; keeps one copy of each key column."""
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def grouped_running_totals(df: DataFrame, group_cols: Sequence[str], order_col: str, value_cols: Sequence[str],
                           descending: bool = True, ranges: int | None = None, with_next: bool = False) -> DataFrame:
    """Running sums of ``value_cols`` within each group, ordered by ``order_col``.

    Rows must already be one per (group, order value).  All groups together are cut
    into sorted ranges of about equal row count, so neither a large group nor crowded
    values fill one task.  The part of a group in one range is a window partition of its
    own, and the totals of these parts (at most one row per group and one per range)
    supply the offsets.  Adds ``cum_<v>`` (inclusive) for each value column; with
    ``with_next`` also ``next_<v>`` (the values of the following row in the
    order, across ranges) and ``has_next``.
    """
    staged = in_sorted_ranges(df, [*[(c, True) for c in group_cols], (order_col, not descending)], ranges)
    totals = staged.groupBy(*group_cols, "_range").agg(
        *[F.sum(v).alias(f"_t_{v}") for v in value_cols],
        F.min(F.struct("_place", *value_cols)).alias("_first"))
    w_tot = Window.partitionBy(*group_cols).orderBy("_range")
    w_prev = w_tot.rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group_cols, "_range",
        *[F.coalesce(F.sum(f"_t_{v}").over(w_prev), F.lit(0)).alias(f"_o_{v}") for v in value_cols],
        F.lead("_first").over(w_tot).alias("_next_first"))
    w_order = Window.partitionBy(*group_cols, "_range").orderBy("_place")
    w_in = w_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = join_null_safe(staged, offsets, [*group_cols, "_range"])
    out = [*[F.col(c) for c in df.columns],
           *[(F.col(f"_o_{v}") + F.sum(v).over(w_in)).alias(f"cum_{v}") for v in value_cols]]
    if with_next:
        has_local = F.lead(F.lit(1)).over(w_order).isNotNull()
        out += [F.when(has_local, F.lead(v).over(w_order)).otherwise(F.col(f"_next_first.{v}")).alias(f"next_{v}")
                for v in value_cols]
        out.append((has_local | F.col("_next_first").isNotNull()).alias("has_next"))
    return joined.select(*out)
