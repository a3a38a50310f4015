"""Batch and streaming readers for the claim tables stored as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimsight.sources.schemas import SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one claim table from ``base_dir`` with its declared schema.

    Parquet keeps filter pushdown and column pruning, so jobs only read the
    columns and row groups they use.
    """
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


def stream_table(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a claim table as a stream of arriving Parquet files (declared schema).

    The table may be one Parquet file or a folder of files.  The path is given
    as a one-name glob (``<name>.parque[t]``), which the file stream source
    accepts for both forms.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{base_dir.rstrip('/')}/{name}.parque[t]")
