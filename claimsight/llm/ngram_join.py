"""Near-duplicate documents: a similarity join on word n-grams by MinHash banding."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsight.llm.components import connected_components
from claimsight.llm.shared import stored

#: Words in an n-gram, the similarity of a link, and the share of such links that banding must find.
NGRAM, SIMILARITY, RECALL = 5, 0.8, 0.999
#: Hash functions that a document may cost.
MOST_HASHES = 100
#: Documents that a task compares with one another; larger groups are compared block by block.
BLOCK = 256
#: N-grams that are compared at once.
COLUMNS = 4096
ODD = np.uint64(0x9E3779B97F4A7C15)


def bands_for(similarity: float, recall: float, most_hashes: int = MOST_HASHES) -> tuple[int, int]:
    """(bands, rows): the longest bands with which a pair at the given similarity is found with the given recall."""
    for rows in range(most_hashes, 0, -1):
        found = min(similarity ** rows, 1 - 1e-12)
        if found > 0 and (bands := max(1, math.ceil(math.log1p(-recall) / math.log1p(-found)))) * rows <= most_hashes:
            return bands, rows
    return most_hashes, 1


def ngrams(text: str, n: int = NGRAM) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's n-grams of lower-case words; a shorter text is one n-gram."""
    words = text.lower().split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    each = pd.util.hash_array(np.array(words, dtype=object), categorize=len(words) > 50)
    size = min(n, len(words))
    total = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for i in range(size):
        total = (total ^ each[i:i + len(total)]) * ODD
        total ^= total >> np.uint64(29)
    return np.unique(total)


def band_hashes(grams: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash per band of the set's MinHash signature."""
    rng = np.random.default_rng(19)
    factor = rng.integers(0, 2 ** 63, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    shift = rng.integers(0, 2 ** 63, bands * rows, dtype=np.uint64)
    least = np.full(bands * rows, np.iinfo(np.uint64).max)
    for at in range(0, len(grams), COLUMNS):
        least = np.minimum(least, (grams[at:at + COLUMNS, None] * factor + shift).min(axis=0))
    out = np.arange(bands, dtype=np.uint64)
    for row in least.reshape(bands, rows).T:
        out = (out ^ row) * ODD
        out ^= out >> np.uint64(31)
    return out.view(np.int64)


def linked(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Whether each two sets have at least the given Jaccard similarity (the diagonal is False)."""
    grams, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # N-grams of one set alone can't be shared; the others are numbered anew.
    shared = held > 1
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])[shared[column]]
    column = (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)))
    for at in range(0, int(shared.sum()), COLUMNS):
        first, last = np.searchsorted(column, [at, at + COLUMNS])
        part = np.zeros((len(sets), min(COLUMNS, int(shared.sum()) - at)), dtype=np.float32)
        part[row[first:last], column[first:last] - at] = 1
        common += part @ part.T
    sizes = np.array([len(s) for s in sets])
    out = common >= similarity * (sizes[:, None] + sizes - common) - 1e-9
    np.fill_diagonal(out, False)
    return out


def spanning_links(ids: np.ndarray, links: np.ndarray) -> np.ndarray:
    """For each set, the smallest id that links lead to from it (links is symmetric)."""
    root = np.full(len(ids), -1, dtype=np.int64)
    for start in np.argsort(ids, kind="stable"):
        if root[start] < 0:
            reached = np.zeros(len(ids), dtype=bool)
            reached[start] = True
            edge = reached
            while edge.any():
                edge = links[edge].any(axis=0) & ~reached
                reached |= edge
            root[reached] = start
    return ids[root]


def near_duplicates(documents: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL,
                    n: int = NGRAM) -> DataFrame:
    """One row per document: its class of near duplicates and its links.

    Two texts are linked if the sets of their word n-grams have at least the given Jaccard
    similarity; classes are the connected components.

    1. Texts that are equal but for case and white space are one text from here on, so
       copies cost a row each and no pairs.
    2. Texts with a MinHash band in common may be similar.  Each text of a band is joined to
       the band's first one only, and the components of these joins are the groups to look at.
    3. Within a group all full n-gram sets are compared, in blocks of bounded size, each pair
       of blocks in a task of its own.  A task returns a count and a link per text, no pairs.

    Returns ``doc_id, class_id`` (the smallest id of the class), ``n_links`` (other texts
    linked to the document's) and ``n_copies`` (other documents with its text).  Missing
    texts count as empty, and all empty texts are copies of each other.  Rows without an
    id are left out.  Repeated rows are copies; an id is taken to name one text.  An empty table gives an empty result.
    """
    bands, rows = bands_for(similarity, recall)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "text_key": batch["text_key"],
                                "bands": [band_hashes(g, bands, rows) if len(g := ngrams(t, n)) else []
                                          for t in batch["text"]]})

    texts = documents.where(F.col("doc_id").isNotNull()).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    key = F.md5(F.trim(F.regexp_replace(F.lower("text"), r"\s+", " ")))
    signed = stored(texts.withColumn("text_key", key).mapInPandas(
        sign, "doc_id long, text_key string, bands array<long>"), "signatures")
    copies = stored(signed.groupBy("text_key").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("held")), "texts")
    banded = signed.join(copies, "text_key").where("doc_id = first_id") \
        .select(F.col("doc_id").alias("a"), F.explode("bands").alias("band")).distinct()
    banded = stored(banded, "bands")
    heads = banded.groupBy("band").agg(F.min("a").alias("b"), F.count("*").alias("held")).where("held > 1")
    groups = connected_components(banded.join(heads, "band").select("a", "b"))
    members = stored(groups.union(groups.select("root", "root").distinct()), "candidates")

    # A group of m blocks is dealt to the m (m + 1) / 2 pairs of its blocks.
    blocks = members.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = members.join(blocks, "root").withColumn("own", own) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .select("node", "root", "own", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["node", "text"]).drop_duplicates("node")
        ids, block = rows["node"].to_numpy(), rows["own"].to_numpy()
        links = linked([ngrams(t, n) for t in rows["text"]], similarity)
        if rows["one"].iloc[0] != rows["two"].iloc[0]:
            links &= block[:, None] != block[None, :]
        return pd.DataFrame({"node": ids, "links": links.sum(axis=1), "least": spanning_links(ids, links)})

    # Merged at every size: the candidates grow with the table, so no broadcast would last.
    compared = stored(texts.join(dealt.hint("merge"), F.col("doc_id") == F.col("node")).groupBy("root", "one", "two")
                      .applyInPandas(compare, "node long, links long, least long"), "compared")
    classes = connected_components(compared.select(F.col("node").alias("a"), F.col("least").alias("b")))
    degrees = compared.groupBy("node").agg(F.sum("links").alias("links"))
    found = copies.join(classes, F.col("first_id") == F.col("node"), "left").drop("node") \
        .join(degrees, F.col("first_id") == F.col("node"), "left")
    return signed.select("doc_id", "text_key").join(found, "text_key").select(
        "doc_id", F.coalesce("root", "first_id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("n_links"),
        (F.col("held") - 1).alias("n_copies"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near duplicates over the whole document table."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
