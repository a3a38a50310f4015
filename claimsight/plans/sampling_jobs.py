"""Split, fold, weighting, neighbour and oversampling jobs over the labelled claims."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsight.operators import sampling as S
from claimsight.plans.training import artifacts_dir
from claimsight.sources.tables import read_table


def _claims(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "warranty_claims")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def write_splits(splits: DataFrame, path: str) -> None:
    """Write split assignments as Parquet partitioned by split."""
    splits.write.partitionBy("split").parquet(path)


def load_or_create_splits(spark: SparkSession, claims: DataFrame, path: str | None, seed: int = S.DEFAULT_SEED
                          ) -> DataFrame:
    """Reuse splits written at ``path``; otherwise compute, write and read them back."""
    if path and _exists(spark, f"{path}/_SUCCESS"):
        return spark.read.parquet(path).select("claim_id", "Fraud", "split")
    splits = S.stratified_split(claims, seed)
    if not path:
        return splits
    write_splits(splits, path)
    return spark.read.parquet(path).select("claim_id", "Fraud", "split")


def stratified_split(spark: SparkSession, base_dir: str, seed: int = S.DEFAULT_SEED,
                     splits_path: str | None = None) -> DataFrame:
    """The splits of the labelled claims: written by split on the first run with a seed, reused by later ones."""
    path = splits_path or f"{artifacts_dir(spark, base_dir)}/splits/seed={seed}"
    return load_or_create_splits(spark, _claims(spark, base_dir), path, seed)


def holdout_split(spark: SparkSession, base_dir: str, seed: int = S.DEFAULT_SEED) -> DataFrame:
    return S.holdout_split(_claims(spark, base_dir), seed)


def assign_folds(spark: SparkSession, base_dir: str, seed: int = S.DEFAULT_SEED) -> DataFrame:
    return S.assign_folds(_claims(spark, base_dir), seed=seed)


def class_weights(spark: SparkSession, base_dir: str, pos_weight: float = 1.0) -> DataFrame:
    return S.class_weights(_claims(spark, base_dir), pos_weight)


def minority_neighbours(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    return S.minority_neighbours(_claims(spark, base_dir), k)


def smote_oversample(spark: SparkSession, base_dir: str, seed: int = S.DEFAULT_SEED) -> DataFrame:
    """Balance the training split of the cleaned claims with synthetic fraud rows.

    Neighbours are searched on claim value, product age and call minutes; all
    numeric features of the pair are interpolated.
    """
    from claimsight.operators.cleaning import clean_claims
    claims = _claims(spark, base_dir)
    splits = S.stratified_split(claims, seed)
    cleaned, _ = clean_claims(claims.join(splits.where(F.col("split") == "train").select("claim_id"), "claim_id",
                                          "left_semi"))
    features = ["Claim_Value", "Service_Centre", "Product_Age", "Call_details"]
    train = cleaned.where(F.col("Fraud").isNotNull()).select("claim_id", *features, "Fraud")
    return S.smote_oversample(train, features, ["Claim_Value", "Product_Age", "Call_details"], seed=seed)
