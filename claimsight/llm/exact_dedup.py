"""Exact duplicate documents through an extendible-hash index on shared files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimsight.llm.shared import stored

#: Bits of the key that the directory may use, so it never has more than 65,536 slots.
MAX_DEPTH = 16
#: Entries that a bucket holds before it is split, as long as the directory can still double.
BUCKET_ENTRIES = 1 << 14


def normalised_text(text: Column) -> Column:
    """The text with each run of white space replaced by one space; a missing text counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def split_buckets(cells: dict[int, int], capacity: int, max_depth: int = MAX_DEPTH) -> list[tuple[int, int, int]]:
    """Buckets (first slot, last slot, local depth) of an extendible-hash directory with 2**max_depth slots.

    ``cells`` counts the entries of each slot.  The directory starts with one bucket;
    a bucket with more than ``capacity`` entries is split at the next bit of the key,
    which doubles the directory where no slot had that depth before.
    """
    below = [0]
    for slot in range(1 << max_depth):
        below.append(below[-1] + cells.get(slot, 0))
    done, overfull = [], [(0, 0)]
    while overfull:
        first, depth = overfull.pop()
        width = 1 << (max_depth - depth)
        if depth == max_depth or below[first + width] - below[first] <= capacity:
            done.append((first, first + width - 1, depth))
        else:
            overfull += [(first + width // 2, depth + 1), (first, depth + 1)]
    return sorted(done)


def slot_of(key: Column) -> Column:
    """The directory slot of a 64-bit key: its leading bits, so each bucket owns one range of keys."""
    return F.shiftrightunsigned(key, 64 - MAX_DEPTH)


def bucket_directory(keys: DataFrame, capacity: int = BUCKET_ENTRIES) -> DataFrame:
    """The directory (slot, bucket) for a table with a ``key`` column.

    Only the entry counts of the 2**MAX_DEPTH slots reach the driver.
    """
    counts = keys.select("key").distinct().groupBy(slot_of(F.col("key")).alias("slot")).count()
    buckets = split_buckets({r["slot"]: r["count"] for r in counts.collect()}, capacity)
    ranges = keys.sparkSession.createDataFrame([(n, first, last) for n, (first, last, _) in enumerate(buckets)],
                                               "bucket int, first long, last long")
    return ranges.select("bucket", F.explode(F.sequence("first", "last")).alias("slot"))


def exact_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     capacity: int = BUCKET_ENTRIES) -> DataFrame:
    """One row per document with the group of equal texts that it belongs to.

    Texts are equal when they are identical after ``normalised_text``.  The index has
    an entry for each distinct text: grouping by key and text compares the bytes, and
    combines copies before the shuffle, so a group of copies of any size reaches its
    bucket as one entry.  Each bucket owns a range of keys; entries of different
    texts with the same key form a chain.  Documents then find their entry by key and
    digest.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``.  Missing texts equal
    empty ones.  Repeated rows count one by one and are all kept if their id is the
    smallest; a missing id never stays if its group has another.  An empty table gives
    an empty result; other columns are ignored.
    """
    texts = documents.select(F.col(id_col).alias("doc_id"), normalised_text(F.col(text_col)).alias("body"))
    texts = texts.withColumn("key", F.xxhash64("body"))
    keys = stored(texts.select("doc_id", "key", F.sha2("body", 256).alias("text_sha256")), "text-keys")
    entries = (texts.groupBy("key", "body").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
               .select("key", F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size"))
    # 2**MAX_DEPTH slots at most: well below any broadcast limit.
    directory = F.broadcast(bucket_directory(keys, capacity))
    chain = Window.partitionBy("bucket", "key").orderBy("text_sha256")
    index = stored(entries.join(directory, slot_of(F.col("key")) == F.col("slot")).drop("slot")
                   .repartition("bucket").withColumn("chain_position", F.row_number().over(chain)), "text-index")
    return (keys.join(index, ["key", "text_sha256"])
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    "text_sha256"))


def duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact duplicates over the whole document table."""
    return exact_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))


DUPLICATE_DOCUMENTS_SQL = r"""
WITH texts AS (
  SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS body FROM documents)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id IS NOT DISTINCT FROM min(doc_id) OVER same AS kept, sha256(body) AS text_sha256
FROM texts WINDOW same AS (PARTITION BY body)
"""
