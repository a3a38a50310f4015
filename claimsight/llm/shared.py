"""What several corpus operators share: stored intermediate tables, words, and labelled samples."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsight.session import checkpoint_dir

#: A word: letters of any script.
WORD = re.compile(r"[^\W\d_]+")


def shared_path(spark, name: str) -> str:
    """A new path below the session's ``spark.checkpoint.dir``; every call gives another one."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame to the shared folder and read it back.

    The rows are computed once, their lineage ends at the files, and a lost
    executor costs no more than reading them again.  The files stay for as long as
    the folder's owner keeps them, because later actions on the result read them.
    """
    path = shared_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def stored_for_now(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Like ``stored``, for rows that only the ``with`` block reads: its end removes the files written here."""
    spark = df.sparkSession
    path = shared_path(spark, name)
    try:
        df.write.option("compression", "zstd").parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def labelled_sample(documents: DataFrame, label: str, per_label: int, max_chars: int,
                    labels: DataFrame | None = None) -> DataFrame:
    """At most ``per_label`` texts (text, label) of each label value, chosen by a hash of the document id.

    The label is a column of ``documents`` or, joined by ``doc_id``, of ``labels``.  Only texts of
    1 to ``max_chars`` characters take part, so the sample of a table of any size fits the
    driver.  The first ids by their hash are chosen: those whose hash lies far above the
    wanted share of its range are left out before any task ranks them, and only the
    chosen texts leave their partition.  Of rows with one id and label, the smallest text counts.
    """
    fits = documents.where(F.length("text").between(1, max_chars))
    named = fits.select("doc_id", label) if labels is None else fits.select("doc_id").join(labels, "doc_id")
    named = named.where(F.col(label).isNotNull()).select("doc_id", label)
    held = named.groupBy(label).agg(F.approx_count_distinct("doc_id").alias("held"))  # one row per label value
    place = F.xxhash64("doc_id") / F.lit(2.0 ** 64) + 0.5
    order = Window.partitionBy(label).orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = named.join(F.broadcast(held), label).where(place * F.col("held") <= 2 * per_label + 100) \
        .select("doc_id", label).distinct().withColumn("place", F.row_number().over(order)) \
        .where(F.col("place") <= per_label).drop("place")
    keys = ["doc_id", label] if labels is None else ["doc_id"]
    return fits.join(F.broadcast(chosen), keys).groupBy("doc_id", label).agg(F.min("text").alias("text")) \
        .select("text", label).orderBy(label, "text")


def id_remainder(doc_id: Column, divisor: int) -> Column:
    """CRC-32 of the id as text modulo a divisor: splits documents into fixed folds."""
    return F.crc32(doc_id.cast("string")) % divisor
