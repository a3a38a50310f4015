"""Repeated lines across documents, found through levelled sorted runs of line hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsight.llm.shared import stored

WHITESPACE = b" \t\n\x0b\x0c\r"
#: Lines whose key is shorter, in code points, are never dropped.
MIN_LINE_CHARS = 20
#: Documents that must hold a line before it counts as repeated.
MIN_DOCUMENTS = 3
#: Runs that a level holds before they are merged into one run of the next level.
RUNS_PER_LEVEL = 4
#: Batches that a table is fed to the runs in.
BATCHES = 4


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """A 128-bit hash of the line without outer white space and with A-Z in lower case; None if it is short."""
    key = line.strip(WHITESPACE).lower()
    if len(key) < min_chars or len(key) < 4 * min_chars and len(key.decode("utf-8", "replace")) < min_chars:
        return None
    return xxhash.xxh3_128_digest(key)


class LineRuns:
    """Levelled sorted runs of line keys (high, low, documents, last_doc).

    Each batch adds one sorted run to level 0.  When a level is full, its runs are
    merged into one run of the next level, so a key is rewritten once per level and
    the number of runs grows with the logarithm of the number of batches.
    """

    def __init__(self, runs_per_level: int = RUNS_PER_LEVEL):
        self.runs_per_level = runs_per_level
        self.levels: list[list[DataFrame]] = [[]]

    @staticmethod
    def merged(runs: list[DataFrame]) -> DataFrame:
        """One entry per key over several runs; counts add up because no document is in two batches."""
        together = runs[0]
        for run in runs[1:]:
            together = together.unionByName(run)
        return together.groupBy("high", "low").agg(F.sum("documents").alias("documents"),
                                                   F.max("last_doc").alias("last_doc"))

    def add(self, keys: DataFrame) -> None:
        """Add a batch with one row (high, low, doc_id) per document and line key."""
        run = keys.groupBy("high", "low").agg(F.count("*").alias("documents"), F.max("doc_id").alias("last_doc"))
        self._put(0, run)

    def _put(self, level: int, run: DataFrame) -> None:
        self.levels[level].append(stored(run.sortWithinPartitions("high", "low"), f"line-run-{level}"))
        if len(self.levels[level]) == self.runs_per_level:
            full, self.levels[level] = self.levels[level], []
            if level + 1 == len(self.levels):
                self.levels.append([])
            self._put(level + 1, self.merged(full))

    def repeated(self, min_documents: int) -> DataFrame:
        """Keys held by at least ``min_documents`` documents, with the largest document id that holds each."""
        return self.merged([run for level in self.levels for run in level]).where(F.col("documents") >= min_documents)


def document_line_keys(documents: DataFrame, min_chars: int) -> DataFrame:
    """One row (doc_id, high, low) for each document and distinct line key in it."""

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, digests = [], []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                own = {line_key(line, min_chars) for line in text.encode("utf-8", "replace").split(b"\n")} - {None}
                ids += [doc_id] * len(own)
                digests += own
            pair = np.frombuffer(b"".join(digests), dtype="<i8").reshape(-1, 2)
            yield pd.DataFrame({"doc_id": pd.Series(ids, dtype="int64"), "high": pair[:, 0], "low": pair[:, 1]})

    # A document without an id or a text has no line that another document could keep for it.
    found = documents.select("doc_id", "text").where(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
    return found.mapInPandas(keys, "doc_id long, high long, low long")


def drop_repeated_lines(documents: DataFrame, min_chars: int = MIN_LINE_CHARS, min_documents: int = MIN_DOCUMENTS,
                        batches: int = BATCHES) -> DataFrame:
    """The documents without lines that a document with a larger id repeats.

    A line is compared by ``line_key``.  If at least ``min_documents`` documents hold
    it, all but the one with the largest ``doc_id`` lose it.  The table is fed to
    ``LineRuns`` in batches; afterwards each document's lines are merge-joined with
    the runs, and only lines with no later holder stay.  A line of any frequency is
    one entry of a run, and only (id, key) pairs meet it in the join, which Spark can
    split where a key is frequent.

    Returns all columns, ``text`` without the dropped lines, and a struct ``_lines``
    (total, dropped).  A missing text stays missing and counts as one empty line.
    Rows with one ``doc_id`` count as one document.  Rows without an id lose no lines
    and do not count as holders.  An empty table gives an empty result.
    """
    pairs = document_line_keys(documents, min_chars).distinct() \
        .withColumn("batch", F.pmod(F.xxhash64("doc_id"), F.lit(batches)).cast("int"))
    pairs = stored(pairs, "line-keys")
    runs = LineRuns()
    for batch in range(batches):
        runs.add(pairs.where(F.col("batch") == batch))
    repeated = stored(runs.repeated(min_documents).drop("documents"), "repeated-lines")
    dropped = (pairs.join(repeated, ["high", "low"]).where(F.col("doc_id") < F.col("last_doc"))
               .groupBy(F.col("doc_id").alias("changed_id")).agg(F.collect_list("high").alias("high"), F.collect_list("low").alias("low")))

    @F.pandas_udf("text string, dropped int")
    def remaining(texts: pd.Series, highs: pd.Series, lows: pd.Series) -> pd.DataFrame:
        kept, counts = [], []
        for text, high, low in zip(texts, highs, lows):
            if text is None:
                kept.append(None)
                counts.append(0)
                continue
            gone = {pair.tobytes() for pair in np.column_stack([high, low]).astype("<i8")}
            lines = text.split("\n")
            stay = [x for x in lines if line_key(x.encode("utf-8", "replace"), min_chars) not in gone]
            kept.append("\n".join(stay))
            counts.append(len(lines) - len(stay))
        return pd.DataFrame({"text": kept, "dropped": counts})

    # In a struct, the table's own columns can't clash with those that are joined to them.
    rows = documents.select(F.struct("*").alias("row"))
    rows = rows.join(dropped, F.col("row.doc_id") == F.col("changed_id"), "left")
    changed = F.col("changed_id").isNotNull()
    # Texts that lose nothing do not leave the JVM.
    out = rows.withColumn("kept", remaining(F.when(changed, F.col("row.text")), "high", "low"))
    text = F.col("row.text")
    total = F.when(text.isNull(), 1).otherwise(F.length(text) - F.length(F.replace(text, F.lit("\n"))) + 1)
    text = F.when(changed, F.col("kept.text")).otherwise(text).alias("text")
    return out.select(*[text if c == "text" else F.col("row")[c].alias(c) for c in documents.columns],
                      F.struct(total.cast("long").alias("total"), F.col("kept.dropped").cast("long").alias("dropped"))
                      .alias("_lines"))


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: lines, lines dropped, and the digest of what stays."""
    kept = drop_repeated_lines(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    return kept.select("doc_id", F.col("_lines.total").alias("n_lines"), F.col("_lines.dropped").alias("n_dropped"),
                       F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


DOCUMENTS_WITHOUT_REPEATED_LINES_SQL = r"""
WITH lines AS (
  SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
         generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS n FROM documents),
keyed AS (
  SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key FROM lines),
holders AS (
  SELECT key, max(doc_id) AS last_doc FROM keyed WHERE length(key) >= 20 GROUP BY key HAVING count(DISTINCT doc_id) >= 3),
marked AS (
  SELECT k.*, h.key IS NOT NULL AND k.doc_id < h.last_doc AS dropped FROM keyed k LEFT JOIN holders h USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY n) FILTER (NOT dropped), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""
