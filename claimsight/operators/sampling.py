"""Splitting, folds, class weights, nearest minority neighbours and SMOTE oversampling.

Assignments are pure functions of claim_id, class counts and a seed: each
claim gets a 64-bit hash of (seed, claim_id), claims are ranked by that hash
within their class, and exact cut points turn ranks into splits or folds.
Ranking is global and range-partitioned (see ``global_row_number``), so a
class holding most rows is not funnelled through one task.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsight.functions.ranking import global_row_number
from claimsight.session import materialize

DEFAULT_SEED = 42


def claim_labels(df: DataFrame, label: str = "Fraud") -> DataFrame:
    """One row per claim_id with a label: its most frequent label, ties to the higher one."""
    counts = df.where(F.col(label).isNotNull()).groupBy("claim_id", label).agg(F.count(F.lit(1)).alias("_n"))
    best = counts.groupBy("claim_id").agg(F.max(F.struct("_n", label)).alias("_b"))
    return best.select("claim_id", F.col(f"_b.{label}").alias(label))


def one_row_per_claim(df: DataFrame, labels: DataFrame, label: str = "Fraud") -> DataFrame:
    """One row per labelled claim_id: its smallest row by value (a deterministic pick), with the claim's label.

    A partial-then-final ``min`` over a struct, so a claim_id repeated many
    times is reduced before the shuffle.
    """
    values = [c for c in df.columns if c not in ("claim_id", label)]
    picked = df.groupBy("claim_id").agg(F.min(F.struct(*[F.col(c) for c in values])).alias("_r"))
    rows = picked.select("claim_id", *[F.col(f"_r.{c}").alias(c) for c in values])
    return rows.join(labels.select("claim_id", label, *[c for c in labels.columns if c not in ("claim_id", label)]),
                     "claim_id")


def seeded_hash(seed: int, *cols: str | Column) -> Column:
    return F.xxhash64(F.lit(seed), *cols)


def rank_within_class(claims: DataFrame, seed: int = DEFAULT_SEED, label: str | None = "Fraud") -> DataFrame:
    """Add ``_rank`` (1-based rank by seeded hash within the class) and ``_n`` (class size)."""
    keyed = claims.withColumn("_h", seeded_hash(seed, "claim_id"))
    lab = label or "_all"
    if label is None:
        keyed = keyed.withColumn("_all", F.lit(0))
    ranked = global_row_number(keyed, [(lab, True), ("_h", True), ("claim_id", True)], "_global")
    sizes = ranked.groupBy(lab).agg(F.count(F.lit(1)).alias("_n"), F.min("_global").alias("_first"))
    out = ranked.join(F.broadcast(sizes), lab).withColumn("_rank", F.col("_global") - F.col("_first") + 1)
    return out.drop("_global", "_first", "_h", *(["_all"] if label is None else []))


def stratified_split(df: DataFrame, seed: int = DEFAULT_SEED, test_size: float = 0.2,
                     validation_size: float = 0.2) -> DataFrame:
    """Train / validation / test per claim, stratified by label: test first, then validation of the rest.

    Within a class of n claims, test takes ceil(test_size n) and validation
    ceil(validation_size / (1 - test_size) * (n - test)) claims.
    """
    ranked = rank_within_class(claim_labels(df), seed)
    n = F.col("_n")
    n_test = F.ceil(n * F.lit(test_size))
    n_val = F.ceil((n - n_test) * F.lit(validation_size / (1 - test_size)))
    split = (F.when(F.col("_rank") <= n_test, "test").when(F.col("_rank") <= n_test + n_val, "validation")
             .otherwise("train"))
    return ranked.select("claim_id", "Fraud", split.alias("split"))


def holdout_split(df: DataFrame, seed: int = DEFAULT_SEED, test_size: float = 0.3) -> DataFrame:
    """Unstratified train / test: exactly ceil(test_size n) test claims chosen by seeded hash."""
    ranked = rank_within_class(claim_labels(df), seed, label=None)
    split = F.when(F.col("_rank") <= F.ceil(F.col("_n") * F.lit(test_size)), "test").otherwise("train")
    return ranked.select("claim_id", "Fraud", split.alias("split"))


def assign_folds(df: DataFrame, k: int = 5, seed: int = DEFAULT_SEED) -> DataFrame:
    """Fold 0..k-1 per claim; within each class fold sizes differ by at most one."""
    ranked = rank_within_class(claim_labels(df), seed)
    return ranked.select("claim_id", "Fraud", ((F.col("_rank") - 1) % k).cast("int").alias("fold"))


def class_weights(df: DataFrame, pos_weight: float = 1.0, label: str = "Fraud") -> DataFrame:
    """Balanced weight n / (2 n_c) per class, and the fixed positive-class weight option."""
    counts = df.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    total = counts.agg(F.sum("rows").alias("_n"))
    return counts.crossJoin(F.broadcast(total)).select(
        label, "rows", (F.col("_n") / (F.lit(2.0) * F.col("rows"))).alias("balanced_weight"),
        F.when(F.col(label) == 1, F.lit(float(pos_weight))).otherwise(F.lit(1.0)).alias("positive_weight"))


# ---------------------------------------------------------------------------
# Exact k nearest neighbours by blocks of space
# ---------------------------------------------------------------------------


def _standardise(points: DataFrame, coords: Sequence[str]) -> DataFrame:
    stats = points.agg(*[F.avg(c).alias(f"m_{c}") for c in coords], *[F.stddev_pop(c).alias(f"s_{c}") for c in coords])
    scaled = points.crossJoin(F.broadcast(stats))
    return scaled.select("id", *[((F.col(c) - F.col(f"m_{c}")) /
                                  F.when(F.col(f"s_{c}") == 0, F.lit(1.0)).otherwise(F.col(f"s_{c}"))).alias(c)
                                 for c in coords])


def cut_space(sample: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Halve space ``depth`` times, each time across the widest side: the dimension and the place of each cut."""
    axes, cuts = np.zeros(2 ** depth - 1, dtype=int), np.zeros(2 ** depth - 1)
    parts = [sample]
    for node in range(len(cuts)):
        part = parts[node]
        if len(part):
            axes[node] = np.argmax(np.ptp(part, axis=0))
            cuts[node] = np.median(part[:, axes[node]])
        left = part[:, axes[node]] <= cuts[node]
        parts += [part[left], part[~left]]
    return axes, cuts


def blocks_met(low: np.ndarray, high: np.ndarray, axes: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, block) for every block of the cut space that the box from ``low`` to ``high`` of a row meets."""
    rows, nodes = np.arange(len(low)), np.zeros(len(low), dtype=int)
    while len(nodes) and nodes[0] < len(cuts):
        left, right = low[rows, axes[nodes]] <= cuts[nodes], high[rows, axes[nodes]] > cuts[nodes]
        rows, nodes = np.concatenate([rows[left], rows[right]]), np.concatenate([2 * nodes[left] + 1, 2 * nodes[right] + 2])
    return rows, nodes


def nearest_neighbours(points: DataFrame, coords: Sequence[str], k: int = 5) -> DataFrame:
    """Exact k nearest other points by Euclidean distance; ties broken by the smaller id.

    ``points`` has ``id`` and the coordinate columns; points without all of them take no part.
    Points in the same place share one search, which needs only the k + 1 smallest ids of any place.
    Space is cut into blocks of about equal numbers of points.  Each place is compared with its own
    block first.  Only where another block is as near as the last neighbour found is that
    block searched too.  Returns (id, rank, neighbour_id, distance).
    """
    dims = list(coords)
    # Kept, because computed again the coordinates could differ in their last bits, and places are joined by them.
    pts = materialize(points.select("id", *[F.col(c).cast("double").alias(c) for c in dims]).dropna().distinct())
    first_ids = Window.partitionBy(*dims).orderBy("id")
    held = materialize(pts.withColumn("_n", F.row_number().over(first_ids)).where(F.col("_n") <= k + 1).drop("_n"))
    n = held.count()
    # The sample only decides where blocks end, not what is found.
    sample = held.select(*dims).sample(min(1.0, 100_000 / max(n, 1)), seed=1).toPandas().to_numpy(dtype=float)
    axes, cuts = cut_space(sample, min(max(n // 1000, 1).bit_length() - 1, 13))
    place = ", ".join(f"`{c}` double" for c in dims)

    def to_blocks(batches):
        for rows in batches:
            at, reach = rows[dims].to_numpy(dtype=float), rows["reach"].to_numpy()[:, None] * (1 + 1e-9)
            own, block = blocks_met(at - reach, at + reach, axes, cuts)
            met = rows.iloc[own].assign(block=block)
            yield met[met["block"] != met["home"]]

    def search(asked, there):
        there = there.sort_values("id")
        at, ids = there[dims].to_numpy(dtype=float), there["id"].to_numpy()
        asked = asked.drop_duplicates(dims)
        found = []
        for start in range(0, len(asked) if len(ids) else 0, 500):
            some = asked.iloc[start:start + 500]
            own = some[dims].to_numpy(dtype=float)
            apart = np.sqrt(sum((own[:, [i]] - at[:, i]) ** 2 for i in range(len(dims))))
            order = np.argsort(apart, axis=1, kind="stable")[:, :k + 1]
            near = np.take_along_axis(apart, order, axis=1)
            width = order.shape[1]
            out = some[dims].iloc[np.repeat(np.arange(len(some)), width)].copy()
            out["home"] = np.repeat(some["block"].to_numpy(), width)
            out["reach"] = np.repeat(near[:, -1] if width > k else np.full(len(some), np.inf), width)
            out["place_rank"] = np.tile(np.arange(width), len(some))
            out["neighbour_id"], out["distance"] = ids[order].ravel(), near.ravel()
            found.append(out)
        columns = [*dims, "home", "reach", "place_rank", "neighbour_id", "distance"]
        return pd.concat(found)[columns] if found else pd.DataFrame(columns=columns)

    found_rows = f"{place}, home long, reach double, place_rank long, neighbour_id long, distance double"
    blocks = held.withColumns({"home": F.lit(-1).cast("long"), "reach": F.lit(0.0)}).mapInPandas(
        to_blocks, f"id long, {place}, home long, reach double, block long")
    own = materialize(blocks.groupBy("block").applyInPandas(lambda rows: search(rows, rows), found_rows))
    further = own.where("place_rank = 0").select(*dims, "home", "reach").mapInPandas(
        to_blocks, f"{place}, home long, reach double, block long")
    other = further.groupBy("block").cogroup(blocks.groupBy("block")).applyInPandas(search, found_rows)
    nearest = own.unionByName(other).groupBy(*dims).agg(
        F.slice(F.array_sort(F.collect_list(F.struct("distance", "neighbour_id"))), 1, k + 1).alias("_near"))
    ranks = Window.partitionBy("id").orderBy("distance", "neighbour_id")
    return pts.join(nearest, dims).select("id", F.explode("_near").alias("_near")).select("id", "_near.*") \
        .where(F.col("id") != F.col("neighbour_id")).withColumn("rank", F.row_number().over(ranks)) \
        .where(F.col("rank") <= k).select("id", "rank", "neighbour_id", "distance")


def minority_points(df: DataFrame, coords: Sequence[str] = ("Claim_Value", "Product_Age", "Call_details")) -> DataFrame:
    """Fraud claims with all coordinates present, one row per claim_id (smallest coordinates win)."""
    rows = df.where((F.col("Fraud") == 1) & F.col(coords[0]).isNotNull() & F.col(coords[1]).isNotNull()
                    & F.col(coords[2]).isNotNull())
    best = rows.groupBy("claim_id").agg(F.min(F.struct(*[F.col(c).cast("double").alias(c) for c in coords])).alias("_p"))
    return best.select(F.col("claim_id").alias("id"), *[F.col(f"_p.{c}").alias(c) for c in coords])


def minority_neighbours(df: DataFrame, k: int = 5,
                        coords: Sequence[str] = ("Claim_Value", "Product_Age", "Call_details")) -> DataFrame:
    """For each fraud claim, its k nearest fraud claims on standardised coordinates."""
    pts = _standardise(minority_points(df, coords), coords)
    nn = nearest_neighbours(pts, coords, k)
    return nn.select(F.col("id").alias("claim_id"), F.col("rank").alias("neighbour_rank"), "neighbour_id", "distance")


# ---------------------------------------------------------------------------
# SMOTE
# ---------------------------------------------------------------------------


def _uniform(seed: int, *cols) -> Column:
    """A deterministic uniform draw in [0, 1) from a hash of the given columns."""
    h = F.xxhash64(F.lit(seed), *cols)
    return (F.pmod(h, F.lit(1 << 53)).cast("double")) / float(1 << 53)


def smote_oversample(rows: DataFrame, feature_cols: Sequence[str], neighbour_coords: Sequence[str],
                     label: str = "Fraud", k: int = 5, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add synthetic minority rows until both classes have the same count.

    Each synthetic row is x + u (y - x) for a minority row x, one of its k
    nearest minority neighbours y (exact search on ``neighbour_coords``) and u
    in [0, 1).  The base row, neighbour and u come from hashes of (seed,
    claim_id, copy number), so the result does not depend on partitioning.
    Synthetic rows get negative claim ids and ``synthetic`` = true.

    ``rows`` are written down first: they are read six times, and cleaning them shuffles whole claims.
    """
    rows = materialize(rows)
    counts = {r[label]: r["n"] for r in rows.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    n_min, n_maj = counts.get(1, 0), counts.get(0, 0)
    base = rows.withColumn("synthetic", F.lit(False))
    need = n_maj - n_min
    if need <= 0:
        return base
    if n_min < 2:
        raise ValueError(f"balancing needs at least two rows with {label} = 1 and all coordinates; found {n_min}")
    minority = rows.where(F.col(label) == 1)
    pts = minority.select(F.col("claim_id").alias("id"), *neighbour_coords)
    nn = nearest_neighbours(_standardise(pts, neighbour_coords), neighbour_coords, k)
    per, extra = divmod(need, n_min)
    ranked = global_row_number(minority.select("claim_id").withColumn("_h", seeded_hash(seed, "claim_id")),
                               [("_h", True), ("claim_id", True)], "_r")
    copies = ranked.select("claim_id", (F.lit(per) + F.when(F.col("_r") <= extra, 1).otherwise(0)).alias("_c"))
    draws = (copies.where(F.col("_c") > 0)
             .select("claim_id", F.explode(F.sequence(F.lit(1), F.col("_c"))).alias("copy")))
    avail = nn.groupBy("id").agg(F.count(F.lit(1)).alias("_k"))
    draws = (draws.join(avail, draws.claim_id == avail.id).drop("id")
             .withColumn("rank", (F.pmod(F.xxhash64(F.lit(seed), "claim_id", "copy"), F.col("_k")) + 1).cast("int"))
             .withColumn("u", _uniform(seed + 1, "claim_id", "copy")))
    pairs = draws.join(nn, (draws.claim_id == nn.id) & (draws["rank"] == nn["rank"])).select(
        draws.claim_id, "copy", "neighbour_id", "u")
    xs = minority.select(F.col("claim_id").alias("_x_id"), *[F.col(c).alias(f"x_{c}") for c in feature_cols])
    ys = minority.select(F.col("claim_id").alias("_y_id"), *[F.col(c).alias(f"y_{c}") for c in feature_cols])
    xs = xs.dropDuplicates(["_x_id"])
    ys = ys.dropDuplicates(["_y_id"])
    synth = pairs.join(xs, pairs.claim_id == xs._x_id).join(ys, pairs.neighbour_id == ys._y_id)
    synthetic = synth.select(
        (-F.pmod(F.xxhash64(F.lit(seed), "claim_id", "copy"), F.lit(1 << 62)) - 1).alias("claim_id"),
        *[(F.col(f"x_{c}") + F.col("u") * (F.col(f"y_{c}") - F.col(f"x_{c}"))).alias(c) for c in feature_cols],
        F.lit(1).cast(rows.schema[label].dataType).alias(label), F.lit(True).alias("synthetic"))
    return base.select("claim_id", *feature_cols, label, "synthetic").unionByName(synthetic)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect)
# ---------------------------------------------------------------------------

CLASS_WEIGHTS_SQL = """
SELECT Fraud, COUNT(*) AS rows, SUM(COUNT(*)) OVER () / (2.0 * COUNT(*)) AS balanced_weight,
       CASE WHEN Fraud = 1 THEN 1.0 ELSE 1.0 END AS positive_weight
FROM warranty_claims WHERE Fraud IS NOT NULL GROUP BY Fraud
"""
