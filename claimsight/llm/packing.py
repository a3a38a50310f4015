"""Pack documents into training windows by conflict-constrained best fit."""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import Counter
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsight.llm.ngram_join import NGRAM, ODD, SIMILARITY

#: Characters in a window.
WINDOW_CHARS = 8192
#: Characters that one task packs: enough documents for a tight fit, few enough for its memory.
SHARD_CHARS = 1 << 22
BINS = ("bin_id long, n_chars long, doc_ids array<long>, starts array<long>, lengths array<long>, "
        "texts array<string>")


def best_fit(lengths: list[int], sources: list, clusters: list, capacity: int) -> list[list[int]]:
    """Indexes of the pieces in each bin, longest piece first.

    Bins are ordered by residual capacity.  The search starts at the smallest residual
    that holds the piece and goes on to the successor until it meets a bin whose
    bitmaps have neither the piece's cluster nor its source; so it finds the tightest
    compatible bin, and opens a new one only if there is none.

    A source may take up to a given number of places in a bin: as many as it needs to
    fit into the least possible number of bins.  Each place is a bit of its own.
    """
    least_bins = max(1, math.ceil(sum(lengths) / capacity))
    held = pd.Series(sources, dtype=object).value_counts(dropna=False)
    first_bit, places = {}, {}
    at = 0
    for source, n in held.items():
        first_bit[source], places[source] = at, math.ceil(n / least_bins)
        at += places[source]
    # A piece without a second one of its cluster conflicts with none, so it needs no bit.
    shared = [c for c, n in Counter(clusters).items() if n > 1]
    cluster_bit = {c: 1 << i for i, c in enumerate(shared)}
    order: list[tuple[int, int]] = []  # (residual, bin)
    bins: list[list[int]] = []
    source_map: list[int] = []
    cluster_map: list[int] = []
    for piece in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        source, cluster = sources[piece], cluster_bit.get(clusters[piece], 0)
        own = ((1 << places[source]) - 1) << first_bit[source]
        i = bisect_left(order, (lengths[piece], -1))
        while i < len(order) and (cluster_map[order[i][1]] & cluster or source_map[order[i][1]] & own == own):
            i += 1
        if i < len(order):
            residual, chosen = order.pop(i)
        else:
            residual, chosen = capacity, len(bins)
            bins.append([])
            source_map.append(0)
            cluster_map.append(0)
        free = own & ~source_map[chosen]
        bins[chosen].append(piece)
        source_map[chosen] |= free & -free
        cluster_map[chosen] |= cluster
        insort(order, (residual - lengths[piece], chosen))
    return bins


def ngram_numbers(texts: list[str], n: int = NGRAM) -> tuple[np.ndarray, np.ndarray]:
    """(text, n-gram) numbers of the distinct n-grams of lower-case words in each text, in order of the texts.

    N-grams are numbered over all texts.  Shorter texts are filled up with empty words, so each text has one.
    """
    words = [text.lower().split() for text in texts]
    words = [own + [""] * (n - len(own)) for own in words]
    ends = np.cumsum([len(own) for own in words])
    word = pa.array(chain.from_iterable(words), pa.large_string()).dictionary_encode().indices.to_numpy().astype(np.uint64)
    total = np.zeros(len(word) - n + 1, dtype=np.uint64)
    for i in range(n):
        total = (total ^ (word[i:i + len(total)] + np.uint64(1))) * ODD
        total ^= total >> np.uint64(29)
    text = np.repeat(np.arange(len(texts)), [len(own) for own in words])[:len(total)]
    within = np.arange(len(total)) + n <= ends[text]
    grams, gram = np.unique(total[within], return_inverse=True)
    both = np.sort(text[within] * len(grams) + gram)
    return np.divmod(both[np.diff(both, prepend=-1) > 0], len(grams))


def near_clusters(texts: list[str], similarity: float = SIMILARITY) -> list[int]:
    """A cluster number for each text: texts whose n-gram sets have the given Jaccard similarity share one.

    Two such sets share one of their rarest n-grams: with k of n n-grams in common at least,
    one of the n - k + 1 rarest.  So only texts that meet there are compared, on their whole
    sets, and none that are in one cluster already.  Texts without a word are copies of each other.
    """
    if not texts:
        return []
    owner, gram = ngram_numbers(texts)
    sizes, held = np.bincount(owner), np.bincount(gram)
    ends = np.cumsum(sizes)
    by_rarity = np.argsort(held, kind="stable")
    rank = np.empty_like(by_rarity)
    rank[by_rarity] = np.arange(len(held))
    gram = np.sort(owner * len(held) + rank[gram]) % len(held)
    place = np.arange(len(gram)) - (ends - sizes)[owner]
    must_share = np.ceil(similarity * sizes - 1e-9).astype(int)
    rare = (place <= (sizes - must_share)[owner]) & (held[by_rarity][gram] > 1)
    meeting = np.argsort(gram[rare], kind="stable")
    met_gram, met_owner = gram[rare][meeting], owner[rare][meeting]
    first, last = (np.searchsorted(met_gram, gram[rare], side) for side in ("left", "right"))
    own_first = np.searchsorted(owner[rare], np.arange(len(texts) + 1))

    cluster = np.arange(len(texts))
    in_text = np.zeros(len(held), dtype=bool)
    for text in range(len(texts)):
        near = np.zeros(len(texts), dtype=bool)
        for i in range(own_first[text], own_first[text + 1]):
            near[met_owner[first[i]:last[i]]] = True
        near[:text + 1] = False
        own = gram[ends[text] - sizes[text]:ends[text]]
        in_text[own] = True
        others = np.flatnonzero(near)
        while len(others := others[cluster[others] != cluster[text]]):
            # One text of each other cluster; the rest of a cluster is looked at only if that one is unlike.
            tried = others[np.unique(cluster[others], return_index=True)[1]]
            for other in tried:
                common = np.count_nonzero(in_text[gram[ends[other] - sizes[other]:ends[other]]])
                if common >= similarity * (sizes[text] + sizes[other] - common) - 1e-9:
                    cluster[cluster == cluster[other]] = cluster[text]
            others = np.setdiff1d(others, tried, assume_unique=True)
        in_text[own] = False
    return cluster.tolist()


def pack_documents(documents: DataFrame, window: int = WINDOW_CHARS, shard_chars: int = SHARD_CHARS,
                   similarity: float = SIMILARITY) -> DataFrame:
    """One row per window: the pieces of documents in it, with their place in the document.

    Documents longer than a window are cut into full windows and a rest.  No window has
    two near duplicates (see ``near_clusters``), nor more pieces of a source than
    ``best_fit`` grants it.  The table is dealt by a hash to shards of about
    ``shard_chars`` characters, one task packs each, and their number grows with the
    table.  Only texts of one shard can meet in a window, so each task finds its own
    near duplicates.

    Needs ``doc_id, text, source``; other columns are ignored.  Returns ``bin_id,
    n_chars, doc_ids, starts, lengths, texts``; the pieces of a document, in order of
    their starts, make up its text.  Missing and empty texts have no piece.  Repeated
    rows are packed one by one, into different windows.  A missing source is a source of
    its own.  An empty table gives an empty result.
    """
    size = documents.agg(F.sum(F.length("text")).alias("n")).first()["n"] or 0
    shards = max(1, math.ceil(size / shard_chars))
    shard = F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(shards)).cast("long")
    rows = documents.where(F.length("text") > 0).select("doc_id", "text", "source", shard.alias("shard"))

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "text"], kind="stable", ignore_index=True)
        texts, ids = rows["text"].tolist(), rows["doc_id"].astype("Int64").tolist()
        pieces = [(i, start, min(window, len(text) - start))
                  for i, text in enumerate(texts) for start in range(0, len(text), window)]
        full = [[n] for n, (_, _, length) in enumerate(pieces) if length == window]
        rest = [n for n, (_, _, length) in enumerate(pieces) if length < window]
        of = [pieces[n][0] for n in rest]
        sources, clusters = rows["source"].tolist(), near_clusters(texts, similarity)
        packed = best_fit([pieces[n][2] for n in rest], [sources[i] for i in of], [clusters[i] for i in of], window)
        bins = [[pieces[n] for n in own] for own in full + [[rest[n] for n in own] for own in packed]]
        return pd.DataFrame({
            "bin_id": [(key[0] << 32) + n for n in range(len(bins))],
            "n_chars": [sum(length for _, _, length in own) for own in bins],
            "doc_ids": [[None if pd.isna(ids[i]) else ids[i] for i, _, _ in own] for own in bins],
            "starts": [[start for _, start, _ in own] for own in bins],
            "lengths": [[length for _, _, length in own] for own in bins],
            "texts": [[texts[i][start:start + length] for i, start, length in own] for own in bins]})

    return rows.groupBy("shard").applyInPandas(pack, BINS)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The document table packed into windows."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
