"""Mix sources to target weights by Poisson replication."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsight.llm.shared import stored

#: Without given weights, a source weighs as its size to this power: small sources gain, large ones shrink.
SIZE_POWER = 0.7


def poisson_thresholds(rate: float) -> list[float]:
    """P(X <= k) for k = 0, 1, ... of a Poisson variable, up to where a 53-bit uniform number can't reach."""
    if rate <= 0:
        return [1.0]
    k = np.arange(math.ceil(rate + 12 * math.sqrt(rate)) + 30)
    log_factorial = np.concatenate([[0.0], np.cumsum(np.log(k[1:]))])
    return np.minimum(np.cumsum(np.exp(k * math.log(rate) - rate - log_factorial)), 1.0).tolist()


def hash_uniform(*parts: Column) -> Column:
    """A number in [0, 1) that depends on nothing but the given values."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) * F.lit(2.0 ** -53)


def repetition_rates(documents: DataFrame, weights: dict[str | None, float] | None, source_col: str,
                     text_col: str) -> DataFrame:
    """Per source: its mean repetition rate and the thresholds that invert the Poisson distribution.

    Sizes are characters of all documents, plus one for each document's separator.  The
    rates keep the total size and give each source its share of the weights.
    """
    sizes = documents.groupBy(F.col(source_col).alias("source")).agg(
        F.sum(F.coalesce(F.length(text_col), F.lit(0)) + 1).cast("double").alias("size"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow("size", F.lit(SIZE_POWER)))
    else:
        given = documents.sparkSession.createDataFrame([(k, float(v)) for k, v in weights.items()],
                                                       "name string, weight double")
        sizes = sizes.join(F.broadcast(given), F.col("source").eqNullSafe(F.col("name")), "left") \
            .drop("name").fillna(0.0, ["weight"])
    sizes = stored(sizes, "source-sizes")
    total = sizes.agg(F.sum("size").alias("all_size"), F.sum("weight").alias("all_weight"))

    def thresholds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(thresholds=[poisson_thresholds(rate) for rate in batch["rate"]])

    rates = sizes.crossJoin(F.broadcast(total)).select(  # total is one row
        "source", F.coalesce(F.try_divide(F.col("weight") * F.col("all_size"), F.col("all_weight") * F.col("size")),
                             F.lit(0.0)).alias("rate"))
    return rates.mapInPandas(thresholds, "source string, rate double, thresholds array<double>")


def mix_sources(documents: DataFrame, weights: dict[str | None, float] | None = None, seed: int = 42,
                source_col: str = "source", text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Repeat or leave out documents so that each source gets its share of the text, in random order.

    A document of a source with mean repetition rate r appears X times, X being the
    Poisson(r) number that a hash of its id, its text and the seed selects.  So every
    executor draws the same number without knowing the other documents, and a rerun
    gives the same rows.  Copies get a hashed place: a shuffle by it deals them evenly
    to partitions, however large a source is, and each partition is sorted by it.

    ``weights`` maps sources to target shares (any scale; sources left out get none);
    by default they follow ``SIZE_POWER``.  Returns all columns, and ``_copy`` from 1.
    A missing source is a source of its own, a missing text has no characters, and equal
    rows are repeated equally often.  An empty table gives an empty result.
    """
    # Read from a file, the table of rates has a known size: Spark broadcasts it only if it is small.
    rates = stored(repetition_rates(documents, weights, source_col, text_col).coalesce(1), "source-rates")
    rows = documents.select(F.struct("*").alias("row"))
    draw = hash_uniform(F.col(f"row.{id_col}"), F.col(f"row.{text_col}"), F.lit(seed))
    counted = rows.join(rates, F.col(f"row.{source_col}").eqNullSafe(F.col("source"))) \
        .withColumn("draw", draw).withColumn("n", F.size(F.filter("thresholds", lambda p: p <= F.col("draw"))))
    copies = counted.where("n > 0").select("row", F.explode(F.sequence(F.lit(1), "n")).alias("_copy"))
    place = F.xxhash64(F.col(f"row.{id_col}"), F.col(f"row.{text_col}"), "_copy", F.lit(seed + 1))
    return (copies.withColumn("place", place).repartition("place").sortWithinPartitions("place")
            .select("row.*", "_copy"))


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The document table mixed to the default weights, one row per copy."""
    return mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet")).withColumnRenamed("_copy", "copy")
