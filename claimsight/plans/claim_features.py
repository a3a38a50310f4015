"""Cleaning and feature jobs over the labelled claims.

Jobs that fit state (fill values, codes, scaling statistics) save it to ``state_dir``, so that
scoring can replay the same values.  By default that is a new folder of their own for each run,
of which ``latest_state`` finds the newest.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from claimsight.operators import cleaning as C
from claimsight.operators import features as FE
from claimsight.plans.training import artifacts_dir
from claimsight.sources.schemas import CATEGORICAL_COLUMNS
from claimsight.sources.tables import read_table


def _claims(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "warranty_claims")


def save_state(spark: SparkSession, state: dict, path: str) -> None:
    """Write small fitted state (fill values, statistics) as one JSON record."""
    spark.createDataFrame([(json.dumps(state, sort_keys=True),)], "state string").coalesce(1) \
        .write.text(path)


def new_state_dir(spark: SparkSession, base_dir: str) -> str:
    """A new folder for the fitted state of one run over this table folder; later runs sort after earlier ones."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{artifacts_dir(spark, base_dir)}/state/{now}-{uuid.uuid4().hex[:8]}"


def latest_state(spark: SparkSession, base_dir: str, name: str) -> str | None:
    """Path of the newest completely written state called ``name``, or None."""
    root = spark._jvm.org.apache.hadoop.fs.Path(f"{artifacts_dir(spark, base_dir)}/state/*/{name}/_SUCCESS")
    found = root.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(root)
    return max((status.getPath().getParent().toString() for status in found), default=None)


def load_state(spark: SparkSession, path: str) -> dict:
    return json.loads(spark.read.text(path).first()[0])


def decode_issue_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.decode_issue_codes(_claims(spark, base_dir))


def impute_median(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.impute_median(_claims(spark, base_dir))


def impute_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.impute_mode(_claims(spark, base_dir))


def clip_business_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.clip_business_rules(_claims(spark, base_dir))


def iqr_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.iqr_filter(_claims(spark, base_dir))


def drop_duplicate_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.drop_duplicate_claims(_claims(spark, base_dir))


def clean_claims(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    cleaned, state = C.clean_claims(_claims(spark, base_dir))
    save_state(spark, state, f"{state_dir or new_state_dir(spark, base_dir)}/cleaning")
    return cleaned


def derive_claim_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return FE.derive_claim_features(_claims(spark, base_dir))


def label_encode(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Codes of the categorical columns; the code table is saved first, and rows are encoded by what was saved."""
    claims = _claims(spark, base_dir)
    path = f"{state_dir or new_state_dir(spark, base_dir)}/category_codes"
    FE.ranked_category_codes(claims).write.parquet(path)
    return FE.apply_category_codes(claims, spark.read.parquet(path)).select("claim_id", *CATEGORICAL_COLUMNS)


def _scaled(spark, base_dir, fit, state_dir, name):
    df = _claims(spark, base_dir)
    stats = fit(df)
    save_state(spark, {c: list(v) for c, v in stats.items()}, f"{state_dir or new_state_dir(spark, base_dir)}/{name}")
    return FE.apply_scaling(df, stats).select("claim_id", *stats.keys())


def standard_scale(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    return _scaled(spark, base_dir, FE.fit_standard, state_dir, "standard_scaler")


def minmax_scale(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    return _scaled(spark, base_dir, FE.fit_minmax, state_dir, "minmax_scaler")


def robust_scale(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    return _scaled(spark, base_dir, FE.fit_robust, state_dir, "robust_scaler")


def ingest_warranty_claims(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Type the labelled claim extract under the declared schema and write it as Parquet.

    Here the extract is the stored ``warranty_claims`` table; ``read_claims_csv``
    does the same for header CSV files.  Returns the table read back.
    """
    from claimsight.sources.claims_csv import typed_claims, write_claims_table
    out_path = out_path or f"{artifacts_dir(spark, base_dir)}/ingest-{uuid.uuid4().hex[:8]}"
    typed = typed_claims(_claims(spark, base_dir), na_tokens=[])
    write_claims_table(typed, out_path)
    return spark.read.parquet(out_path)
