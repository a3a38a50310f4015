"""Profiling and dashboard jobs over the labelled claims (``warranty_claims``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimsight.operators import insights as I
from claimsight.operators import profiling as P
from claimsight.sources.tables import read_table


def _claims(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "warranty_claims")


def column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.column_profile(_claims(spark, base_dir))


def approx_column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.approx_column_profile(read_table(spark, base_dir, "claim_ledger"))


def duplicate_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.duplicate_count(_claims(spark, base_dir))


def class_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.class_distribution(_claims(spark, base_dir))


def iqr_outlier_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.iqr_outlier_counts(_claims(spark, base_dir))


def approx_iqr_outlier_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.approx_iqr_outlier_counts(read_table(spark, base_dir, "claim_ledger"))


def numeric_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.numeric_summary(_claims(spark, base_dir))


def preview_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.preview_claims(_claims(spark, base_dir))


def overview_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return I.overview_kpis(_claims(spark, base_dir))


def label_crosstab(spark: SparkSession, base_dir: str) -> DataFrame:
    return I.label_crosstab(_claims(spark, base_dir))


def fraud_rate_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    return I.fraud_rate_by_segment(_claims(spark, base_dir))


def area_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return I.area_stats(_claims(spark, base_dir))


def category_density(spark: SparkSession, base_dir: str) -> DataFrame:
    return I.category_density(_claims(spark, base_dir))


def histogram_by_class(spark: SparkSession, base_dir: str) -> DataFrame:
    return I.histogram_by_class(_claims(spark, base_dir))


def box_stats_by_class(spark: SparkSession, base_dir: str) -> DataFrame:
    return I.box_stats_by_class(_claims(spark, base_dir))


def kde_by_class(spark: SparkSession, base_dir: str, grid_points: int = 100) -> DataFrame:
    return I.kde_by_class(_claims(spark, base_dir), grid_points=grid_points)


def correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return I.correlation_matrix(_claims(spark, base_dir))


def fraud_value_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    return I.fraud_value_gap(_claims(spark, base_dir))


def high_risk_centres(spark: SparkSession, base_dir: str) -> DataFrame:
    return I.high_risk_centres(_claims(spark, base_dir))


def riskiest_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    return I.riskiest_segment(_claims(spark, base_dir))


def potential_savings(spark: SparkSession, base_dir: str, detection_rate: float = 0.8) -> DataFrame:
    return I.potential_savings(_claims(spark, base_dir), detection_rate)


def centre_risk_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return I.centre_risk_matrix(_claims(spark, base_dir))


def age_value_grid(spark: SparkSession, base_dir: str, bins: int = 20) -> DataFrame:
    return I.age_value_grid(_claims(spark, base_dir), bins)


def rule_score(spark: SparkSession, base_dir: str) -> DataFrame:
    return I.rule_score(_claims(spark, base_dir))
