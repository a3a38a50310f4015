"""Ingest of labelled claim extracts into a typed Parquet table.

Extracts arrive as header CSV files, mostly with an unnamed leading column that
holds the row index.  Columns are found by name, NA tokens become NULL, the index
becomes ``claim_id``, and a value that does not fit its type becomes NULL instead
of failing the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimsight.sources.schemas import WARRANTY_CLAIMS

# Texts that mean "no value" in the extracts.
NA_TOKENS = ["", "NA", "NaN", "null"]


def typed_claims(raw: DataFrame, index_name: str = "claim_id", na_tokens: list[str] | None = None) -> DataFrame:
    """Columns to the declared types: NA tokens to NULL, values that do not fit to NULL (``try_cast``)."""
    tokens = NA_TOKENS if na_tokens is None else na_tokens
    out = []
    for f in WARRANTY_CLAIMS.fields:
        src = index_name if f.name == "claim_id" else f.name
        c = F.col(src).cast("string")
        if tokens:
            c = F.when(c.isin(tokens), F.lit(None).cast("string")).otherwise(c)
        out.append(c.alias(f.name) if isinstance(f.dataType, T.StringType)
                   else c.try_cast(f.dataType).alias(f.name))
    return raw.select(*out)


def read_claims_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read header CSV extracts (file or folder of files with one header) as typed claims.

    Columns are taken by the names in the header, in any order; a missing one is an
    error.  All are read as text, then converted, so the CSV reader never guesses types.
    ``claim_id`` is the unnamed leading column (a saved row index), else a column of that
    name, else a number given to each row.  Set ``multi_line`` if quoted values hold line
    breaks; each file is then read by one task.
    """
    raw = (spark.read.option("header", "true").option("mode", "PERMISSIVE").option("nullValue", "\u0000")
           .option("emptyValue", "").option("ignoreLeadingWhiteSpace", "false")
           .option("ignoreTrailingWhiteSpace", "false").option("multiLine", str(multi_line).lower()).csv(path))
    if "_c0" in raw.columns:
        return typed_claims(raw, "_c0")
    if "claim_id" not in raw.columns:
        raw = raw.withColumn("claim_id", F.monotonically_increasing_id())
    return typed_claims(raw)


def write_claims_table(df: DataFrame, path: str) -> None:
    """Write typed claims as Parquet."""
    df.write.parquet(path)


def write_claims_csv(df: DataFrame, path: str) -> None:
    """Write claims as a header CSV extract with an unnamed leading index column."""
    cols = [F.col("claim_id").cast("string").alias("_c0")] + [F.col(c) for c in df.columns if c != "claim_id"]
    out = df.select(*cols)
    header = ["", *[c for c in df.columns if c != "claim_id"]]
    (out.toDF(*header).write.option("header", "true").option("emptyValue", "").option("nullValue", "NA")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))
