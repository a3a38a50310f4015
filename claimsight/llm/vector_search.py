"""Exact search for the vectors with the largest inner product, through a pivot-distance index."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimsight.llm.shared import stored

NEIGHBOURS = 20
#: Pivots; the search is exact for any choice, and a fixed number keeps them small enough for every task.
PIVOTS = 16
#: Vectors in an annulus, queries in a pack, and packs that one task holds against an annulus.
ANNULUS_ROWS, PACK_ROWS, PACKS_PER_TASK = 4096, 1024, 16

INDEX = "pivot int, near double, far double, ids array<long>, asks array<boolean>, vectors binary"
PACKS = "ids array<long>, vectors binary, bounds array<double>, low array<double>, high array<double>"


class Pivots:
    """Distances that order vectors by inner product.

    Each stored vector gets one more component that brings all of them to the length of
    the longest; a query gets 0 there.  The squared distance of a query and a vector
    is then a constant of the query less twice their inner product, so the vectors with the
    largest products are the nearest, and the triangle inequality applies.
    """

    def __init__(self, vectors: np.ndarray, longest: float):
        self.width, self.longest = vectors.shape[1], longest
        self.vectors = np.column_stack([vectors, self.missing_length(vectors)])

    def missing_length(self, vectors: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self.longest - (vectors ** 2).sum(axis=1), 0.0))

    def distances(self, vectors: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Distance of each vector, with ``last`` as its added component, to each pivot."""
        full = np.column_stack([vectors, last])
        return np.stack([np.sqrt(((full - p) ** 2).sum(axis=1)) for p in self.vectors], axis=1)

    def reach(self, vectors: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The distance within which a query finds all products of at least its bound."""
        # The margin covers rounding, so that no annulus is left out by mistake.
        return np.sqrt(np.maximum((vectors ** 2).sum(axis=1) + self.longest - 2 * bounds, 0)) + 1e-6 * (
            1 + math.sqrt(self.longest))

    def rows(self, arrays: pd.Series) -> np.ndarray:
        """A matrix of the vectors; shorter ones are filled with zeros, which leaves their products."""
        out = np.zeros((len(arrays), self.width))
        for i, own in enumerate(arrays):
            out[i, :len(own)] = own
        return out

    def matrix(self, data: bytes) -> np.ndarray:
        return np.frombuffer(data, dtype="<f8").reshape(-1, self.width)


def build_index(vectors: DataFrame, pivots: Pivots) -> DataFrame:
    """The vectors as annuli: runs of one pivot's nearest vectors between two distances.

    Rows are dealt by ranges of (pivot, distance, id), so many equal vectors spread over
    as many annuli as they fill.
    """

    def key(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = pivots.rows(batch["vector"])
            apart = pivots.distances(rows, pivots.missing_length(rows))
            yield batch.assign(pivot=apart.argmin(axis=1).astype("int32"), distance=apart.min(axis=1))

    def annuli(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for pivot, own in batch.groupby("pivot"):
                for at in range(0, len(own), ANNULUS_ROWS):
                    part = own.iloc[at:at + ANNULUS_ROWS]
                    found.append((pivot, part["distance"].min(), part["distance"].max(), part["vec_id"].tolist(),
                                  part["asks"].tolist(), pivots.rows(part["vector"]).astype("<f8").tobytes()))
            yield pd.DataFrame(found, columns=["pivot", "near", "far", "ids", "asks", "vectors"])

    keyed = vectors.mapInPandas(key, "vec_id long, vector array<double>, asks boolean, pivot int, distance double")
    return (keyed.repartitionByRange("pivot", "distance", "vec_id").sortWithinPartitions("pivot", "distance", "vec_id")
            .mapInPandas(annuli, INDEX).withColumn("annulus", F.monotonically_increasing_id()))


def best_pairs(queries: tuple, candidates: tuple, k: int) -> pd.DataFrame:
    """Per query, its k best candidates that reach its bound; both sides are (ids, vectors), queries with bounds."""
    (query_ids, asked, bounds), (ids, stored_rows) = queries, candidates
    products = asked @ stored_rows.T
    q, v = np.nonzero((products >= bounds[:, None]) & (query_ids[:, None] != ids))
    score = products[q, v]
    order = np.lexsort((ids[v], -score, q))
    q, v, score = q[order], v[order], score[order]
    place = np.arange(len(q)) - np.searchsorted(q, q, side="left")
    best = place < k
    return pd.DataFrame({"query_id": query_ids[q[best]], "vec_id": ids[v[best]], "score": score[best].astype("int64")})


def query_packs(index: DataFrame, pivots: Pivots, k: int) -> DataFrame:
    """The queries in packs of neighbours, each with a bound that its k best products reach.

    ``low`` and ``high`` give, for each pivot, the distances between which the pack's queries
    may find better vectors.
    """

    def packs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = np.concatenate([np.asarray(own, dtype="int64") for own in batch["ids"]])
            asks = np.concatenate([np.asarray(own, dtype=bool) for own in batch["asks"]])
            rows = np.concatenate([pivots.matrix(own) for own in batch["vectors"]])
            found = []
            for at in range(0, int(asks.sum()), PACK_ROWS):
                own = np.flatnonzero(asks)[at:at + PACK_ROWS]
                products = rows[own] @ rows.T
                products[np.arange(len(own)), own] = -np.inf
                bounds = np.partition(products, -k, axis=1)[:, -k] if len(rows) > k else np.full(len(own), -np.inf)
                apart = pivots.distances(rows[own], np.zeros(len(own)))
                reach = pivots.reach(rows[own], bounds)[:, None]
                found.append((ids[own].tolist(), rows[own].astype("<f8").tobytes(), bounds.tolist(),
                              (apart - reach).min(axis=0).tolist(), (apart + reach).max(axis=0).tolist()))
            yield pd.DataFrame(found, columns=["ids", "vectors", "bounds", "low", "high"])

    return index.select("ids", "asks", "vectors").mapInPandas(packs, PACKS) \
        .withColumn("pack", F.monotonically_increasing_id())


def exact_top_k(vectors: DataFrame, k: int = NEIGHBOURS, pivot_count: int = PIVOTS) -> DataFrame:
    """For each query row, the k other rows with the largest inner product.

    ``vectors`` has ``vec_id``, ``vector`` (array<double> of whole numbers) and ``asks``, true
    for queries.  Each query first looks at the annuli read together with its own.  The
    k-th best product there bounds the distance of all better ones, and by the triangle
    inequality only annuli that this distance reaches can hold them.  Queries visit those
    in packs; a task holds one annulus and a fixed number of packs.

    Returns ``query_id, rank, vec_id, score``, ties ranked by ``vec_id``.  Rows without an id
    or a vector, or with a missing or infinite component, take no part; of rows with one
    id the smallest vector counts.  Fewer than k rows give as many results as there are.
    """
    usable = F.col("vec_id").isNotNull() & F.forall(
        "vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = stored(vectors.where(usable).groupBy("vec_id").agg(
        F.min("vector").alias("vector"), F.max(F.coalesce("asks", F.lit(False))).alias("asks")), "vectors")
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    limits = vectors.agg(F.max(length).alias("longest"), F.max(F.size("vector")).alias("width")).first()
    chosen = vectors.select("vector").orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivot_count).collect()
    first = np.zeros((max(1, len(chosen)), limits["width"] or 0))
    for i, row in enumerate(chosen):
        first[i, :len(row["vector"])] = row["vector"]
    pivots = Pivots(first, limits["longest"] or 0.0)
    index = stored(build_index(vectors, pivots), "annuli").withColumnRenamed("vectors", "rows")
    packs = stored(query_packs(index.withColumnRenamed("rows", "vectors"), pivots, k), "query-packs")
    slices = math.ceil(packs.count() / PACKS_PER_TASK) or 1
    ranges = packs.select("pack", F.pmod(F.xxhash64("pack"), F.lit(slices)).alias("slice"),
                          F.posexplode(F.arrays_zip("low", "high")).alias("pivot", "range"))
    visits = stored(index.select("annulus", "pivot", "near", "far").join(ranges, "pivot")
                    .where("near <= range.high AND far >= range.low").select("annulus", "pack", "slice"), "visits")
    visited = index.select("annulus", F.col("ids").alias("vec_ids"), "rows").join(
        visits.select("annulus", "slice").distinct(), "annulus")
    visitors = packs.select("pack", "ids", "vectors", "bounds").join(visits, "pack") \
        .select(F.col("annulus").alias("visited"), F.col("slice").alias("part"), "ids", "vectors", "bounds")

    def score(annulus: pd.DataFrame, packs: pd.DataFrame) -> pd.DataFrame:
        candidates = np.asarray(annulus["vec_ids"][0], dtype="int64"), pivots.matrix(annulus["rows"][0])
        return pd.concat([best_pairs((np.asarray(ids, dtype="int64"), pivots.matrix(rows), np.asarray(bounds)), candidates, k)
                          for ids, rows, bounds in zip(packs["ids"], packs["vectors"], packs["bounds"])])

    pairs = visited.groupBy("annulus", "slice").cogroup(visitors.groupBy("visited", "part")).applyInPandas(
        score, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (pairs.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def scaled_components(embedding: Column) -> Column:
    """floor(64 x) of each component x, so that inner products are whole numbers; missing ones stay missing."""
    return F.transform(embedding, lambda x: F.when(
        ~F.isnan(x) & (F.abs(x) < float("inf")), F.floor(x.cast("double") * 64).cast("double")))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The best matches of every twentieth embedding among all others."""
    embeddings = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return exact_top_k(embeddings.select("vec_id", scaled_components(F.col("embedding")).alias("vector"),
                                         (F.col("vec_id") % 20 == 0).alias("asks")))


NEAREST_EMBEDDINGS_SQL = """
WITH whole AS (
  SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS v FROM embeddings
  WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0),
scored AS (
  SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.v, c.v)::BIGINT AS score
  FROM whole q JOIN whole c ON q.vec_id % 20 = 0 AND q.vec_id <> c.vec_id)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank, vec_id, score
FROM scored QUALIFY rank <= 20
"""
