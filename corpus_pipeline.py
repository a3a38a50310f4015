"""From raw documents to packed training windows.

Each stage is a function of (spark, docs, table folder).  Its result is written to the
shared folder and read again as the next stage's documents, so a stage that fails can be
repeated without those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsight.llm.language_id import UNDETERMINED, fit_from_table, language_of
from claimsight.llm.line_dedup import drop_repeated_lines
from claimsight.llm.ngram_join import near_duplicates
from claimsight.llm.packing import pack_documents
from claimsight.llm.shared import stored
from claimsight.llm.source_mixing import mix_sources


#: How much of its words a text shares at least with the learned languages; texts in others share about a third.
LEAST_KNOWN = 0.45


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the languages that the table names; those in another one, or without a letter, go.

    A text that switches between languages stays.  A missing ``lang`` is filled in.  If no
    document names a language, there is nothing to judge by, and all stay.
    """
    tagger = fit_from_table(docs)
    if not tagger.languages:
        return docs
    judged = docs.select(F.struct("*").alias("row"), language_of(tagger)("text").alias("found"))
    kept = judged.where((F.col("found.lang") != UNDETERMINED) & (F.col("found.known") >= LEAST_KNOWN))
    lang = F.coalesce("row.lang", "found.lang").alias("lang")
    return kept.select(*[lang if c == "lang" else F.col("row")[c].alias(c) for c in docs.columns])


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that later documents repeat."""
    return drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each class of near duplicates, once; rows without an id all stay."""
    others = near_duplicates(docs).where("doc_id <> class_id").select("doc_id").distinct()
    rows = docs.select("doc_id", F.struct("*").alias("row")).join(others, "doc_id", "left_anti")
    return rows.withColumn("unnamed", F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())) \
        .dropDuplicates(["doc_id", "unnamed"]).select("row.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their target weights, in random order."""
    return mix_sources(docs).drop("_copy")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training windows."""
    return pack_documents(docs)


STAGES = [
    ("language ID", keep_known_languages),
    ("line dedup", drop_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("source mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the document table of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
