"""Remove passages that repeat across or within documents, found through suffix arrays of shards."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsight.llm.shared import stored, stored_for_now
from claimsight.llm.suffix_array import permuted_common_prefixes, suffix_array

#: Bytes that must repeat for a passage to count.
PASSAGE_BYTES = 100
#: Bytes of an anchor: short enough for few anchors, long enough to be rare by chance.
ANCHOR_BYTES = 20
#: Bytes of regions in one suffix array.
SHARD_BYTES = 1 << 20

REGION = "doc_id long, anchor long, region long, start long, windows int"
#: Texts whose regions are handed on at once.
TEXTS_AT_ONCE = 500


def anchor_hashes(data: np.ndarray) -> np.ndarray:
    """A 44-bit hash of the ANCHOR_BYTES bytes from each position on."""
    odd = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]
    grams = {1: (data.astype(np.uint64) + np.uint64(1)) * odd[0]}
    for size, factor in zip((1, 2, 4, 8), odd):
        one = grams[size]
        both = (one[:-size] ^ (one[:-size] >> np.uint64(31))) * factor + one[size:]
        grams[2 * size] = both
    full = grams[16][:len(data) - ANCHOR_BYTES + 1] * odd[1] + grams[4][16:16 + len(data) - ANCHOR_BYTES + 1]
    return (full ^ (full >> np.uint64(29))) * odd[0] >> np.uint64(20)


def window_anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window of ``length`` bytes: where its anchor starts, and the anchor's hash.

    The anchor is the leftmost of the least hashes in the window.  It depends on the
    window's bytes alone, so equal windows have equal anchors wherever they are.
    """
    hashes = anchor_hashes(data)
    width = length - ANCHOR_BYTES + 1
    n = len(hashes)
    # Least values from both ends of blocks as wide as the window cover any window.
    full = -(-n // width) * width
    if n >= 1 << 20:
        # Positions have 20 bits beside the hash: longer texts go piece by piece.
        step = (1 << 19)
        parts = [window_anchors(data[at:at + step + length - 1], length) for at in range(0, len(data) - length + 1, step)]
        return (np.concatenate([own + at * step for at, (own, _) in enumerate(parts)]),
                np.concatenate([h for _, h in parts]))
    keys = np.full(full, np.iinfo(np.uint64).max)
    keys[:n] = hashes << np.uint64(20) | np.arange(n, dtype=np.uint64)
    blocks = keys.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(back[:n - width + 1], ahead[width - 1:n])
    return (least & np.uint64((1 << 20) - 1)).astype(np.int64), (least >> np.uint64(20)).astype(np.int64)


def text_regions(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: first window, number of windows, anchor hash."""
    if len(data) < length:
        return (np.zeros(0, dtype=np.int64),) * 3
    place, anchor = window_anchors(np.frombuffer(data, dtype=np.uint8), length)
    first = np.flatnonzero(np.diff(place, prepend=-1))
    return first, np.diff(first, append=len(place)), anchor[first]


def finer_regions(data: bytes, starts: np.ndarray, windows: np.ndarray, length: int,
                  least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Regions cut into runs of windows whose ``least`` least hashes are at the same places.

    Returns first windows, numbers of windows, and a hash of those hashes and their
    distances, which again depends on a window's bytes alone.
    """
    found = []
    for start, n in zip(starts, windows):
        hashes = anchor_hashes(np.frombuffer(data[start:start + n + length - 1], dtype=np.uint8))
        keys = hashes << np.uint64(20) | np.arange(len(hashes), dtype=np.uint64)
        chosen = np.sort(np.partition(sliding_window_view(keys, length - ANCHOR_BYTES + 1), least - 1, axis=1)[:, :least], axis=1)
        first = np.flatnonzero(np.append(True, (chosen[1:] != chosen[:-1]).any(axis=1)))
        chosen = chosen[first]
        chosen -= chosen[:, :1] & np.uint64((1 << 20) - 1)
        anchor = np.array([xxhash.xxh3_64_intdigest(own.tobytes()) for own in chosen], dtype=np.uint64).view(np.int64)
        found.append((first + start, np.diff(first, append=n), anchor))
    first, number, anchor = (np.concatenate(own) for own in zip(*found))
    return first, number, anchor


def anchor_batches(anchors: np.ndarray, sizes: np.ndarray, most: int) -> Iterator[np.ndarray]:
    """Rows in batches of whole anchors, of at most ``most`` bytes unless a single anchor has more."""
    order = np.argsort(anchors, kind="stable")
    batch, held = [], 0
    for own in np.split(order, np.flatnonzero(np.diff(anchors[order])) + 1):
        size = int(sizes[own].sum())
        if batch and held + size > most:
            yield np.sort(np.concatenate(batch))
            batch, held = [], 0
        batch.append(own)
        held += size
    yield np.sort(np.concatenate(batch))


def repeated_windows(regions: list[bytes], length: int) -> list[np.ndarray]:
    """For each region, its windows that also start earlier: in a region before it, or before in the same one."""
    starts = np.cumsum([0, *[len(r) + 1 for r in regions]])[:-1]
    # UTF-8 has no byte above 244, so all bytes can move up by 2: 0 then ends the array, and 1 a region.
    text = np.frombuffer(b"\0".join(regions) + b"\0", dtype=np.uint8) + np.uint8(2)
    text[starts[1:] - 1], text[-1] = 1, 0
    order = suffix_array(text)
    common = permuted_common_prefixes(text, order)
    ends = np.repeat(starts + [len(r) for r in regions], [len(r) + 1 for r in regions])
    whole = ends - np.arange(len(text)) >= length
    joined = (common[order] >= length) & whole[order]
    group = np.cumsum(~joined)
    least = np.minimum.reduceat(order, np.flatnonzero(np.diff(group, prepend=0)))
    flagged = np.zeros(len(text), dtype=bool)
    flagged[order] = (order != least[group - 1]) & whole[order]
    return [np.flatnonzero(flagged[s:s + len(r)]) for s, r in zip(starts, regions)]


def runs(positions: np.ndarray, length: int) -> Iterator[tuple[int, int]]:
    """Bytes covered by windows at ascending positions, as (start, end) without overlaps."""
    if len(positions):
        cut = np.flatnonzero(np.diff(positions) > length) + 1
        for own in np.split(positions, cut):
            yield int(own[0]), int(own[-1]) + length


def repeated_passages(documents: DataFrame, length: int = PASSAGE_BYTES, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Byte ranges (doc_id, start, end) covered by strings of ``length`` bytes that also start earlier.

    1. Each window of a text belongs to the region of its anchor.  Equal windows have
       equal anchors, so only regions with a common anchor can repeat each other.
    2. Of equal regions all but the first are repeated as a whole.  This takes a count and a
       join, however many documents hold the region.
    3. An anchor whose different regions exceed ``shard_bytes`` is a common phrase in many
       surroundings.  Its regions are cut again by the two least hashes of each window, then
       by four and so on, each time with step 2.  All hashes together tell any two windows
       apart, so this ends.
    4. The different regions of the other anchors go to shards, where suffix arrays of at most
       ``shard_bytes`` and their common prefixes show the windows that they share.
    """

    def cutter(least: int):
        def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for at in range(0, len(batch), TEXTS_AT_ONCE):
                    part, keys = batch.iloc[at:at + TEXTS_AT_ONCE], []
                    found = []
                    for _, text, *places in part.itertuples(index=False):
                        data = text.encode("utf-8", "replace")
                        found.append(finer_regions(data, *places, length, least) if places else text_regions(data, length))
                        first, windows, _ = found[-1]
                        keys += [xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(
                            first.tolist(), (first + windows + length - 1).tolist())]
                    first, windows, anchor = (np.concatenate(own) for own in zip(*found))
                    yield pd.DataFrame({"doc_id": np.repeat(part["doc_id"].to_numpy(), [len(own[0]) for own in found]),
                                        "anchor": anchor, "region": np.array(keys, dtype=np.uint64).view(np.int64),
                                        "start": first, "windows": windows.astype("int32")})
        return cut

    texts = documents.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", "text")

    def with_places(regions: DataFrame, *columns: str) -> DataFrame:
        """The texts that have some of the regions, with a list of each column."""
        wanted = regions.groupBy(F.col("doc_id").alias("id")).agg(*[F.collect_list(c).alias(f"{c}_list") for c in columns])
        return texts.join(wanted.hint("merge"), F.col("doc_id") == F.col("id")).select("doc_id", "text", *[f"{c}_list" for c in columns])

    key = ["anchor", "region"]  # two hashes of different bytes, 108 bits together
    source, least = texts, 1
    copies, varied = [], []
    while True:
        with stored_for_now(source.mapInPandas(cutter(least), REGION), "regions") as every:
            # Most anchors occur once; this count shuffles no more than the anchors themselves.
            held = every.groupBy("anchor").agg(F.count("*").alias("held")).where("held > 1").select("anchor")
            regions = stored(every.join(held, "anchor"), "repeated-anchors")
        heads = stored(regions.groupBy(*key).agg(F.min(F.struct("doc_id", "start", "windows")).alias("head")), "first-regions")
        copies.append(regions.join(heads, key).where("doc_id <> head.doc_id OR start <> head.start")
                      .select("doc_id", "start", (F.col("start") + F.col("windows") + length - 1).alias("end")))
        several = heads.groupBy("anchor").agg(F.count("*").alias("held"), F.sum(F.col("head.windows") + length).alias("size")) \
            .where("held > 1").select("anchor", (F.col("size") > shard_bytes).alias("overfull"))
        found = stored(heads.select("anchor", "head.*").join(several, "anchor"), "varied-regions")
        least *= 2
        if least >= 2 * (length - ANCHOR_BYTES + 1) or found.where("overfull").isEmpty():
            varied.append(found)
            break
        varied.append(found.where("NOT overfull"))
        least = min(least, length - ANCHOR_BYTES + 1)
        source = with_places(found.where("overfull"), "start", "windows")

    different = reduce(DataFrame.unionByName, varied)
    size = different.agg(F.sum(F.col("windows") + length)).first()[0] or 0
    shards = math.ceil(size / shard_bytes) or 1

    def show(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                rows = []
                for doc_id, text, *own in batch.iloc[at:at + TEXTS_AT_ONCE].itertuples(index=False):
                    data = text.encode("utf-8", "replace")
                    rows += [(doc_id, a, h, h % shards, data[a:a + n + length - 1]) for a, n, h in zip(*own)]
                yield pd.DataFrame(rows, columns=["doc_id", "start", "anchor", "shard", "bytes"])

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates(["doc_id", "start"]).sort_values(["doc_id", "start"], ignore_index=True)
        spans = []
        for batch in anchor_batches(rows["anchor"].to_numpy(), rows["bytes"].str.len().to_numpy() + 1, shard_bytes):
            part = rows.iloc[batch]
            found = repeated_windows(part["bytes"].tolist(), length)
            spans += [(doc_id, start + a, start + b) for doc_id, start, own in zip(part["doc_id"], part["start"], found)
                      for a, b in runs(own, length)]
        return pd.DataFrame(spans, columns=["doc_id", "start", "end"])

    shown = with_places(different, "start", "windows", "anchor") \
        .mapInPandas(show, "doc_id long, start long, anchor long, shard long, bytes binary")
    shared = shown.groupBy("shard").applyInPandas(search, "doc_id long, start long, end long")
    return reduce(DataFrame.unionByName, copies).unionByName(shared)


def drop_repeated_passages(documents: DataFrame, length: int = PASSAGE_BYTES) -> DataFrame:
    """Each document without the bytes of repeated passages: ``doc_id, n_bytes, n_removed, spans, kept``.

    A byte goes if a string of ``length`` bytes over it also starts earlier: in a document
    with a smaller id, or further up in the same one.  ``spans`` are the removed ranges
    (start, end), ``kept`` the remaining bytes, which may cut a character.  A missing text
    counts as empty.  Rows without an id stay whole, and so does the first of equal rows and
    every row that repeats it with its id; an id is taken to name one text.
    """
    found = repeated_passages(documents, length).groupBy(F.col("doc_id").alias("id")).agg(
        F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, starts, ends in zip(batch["doc_id"].astype("Int64"), batch["text"], batch["starts"], batch["ends"]):
                data = (text or "").encode("utf-8", "replace")
                spans: list[list[int]] = []
                for start, end in sorted(zip(starts, ends)) if starts is not None else ():
                    if spans and start <= spans[-1][1]:
                        spans[-1][1] = max(spans[-1][1], end)
                    else:
                        spans.append([start, end])
                edges = [0, *[int(e) for span in spans for e in span], len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                rows.append((doc_id, len(data), len(data) - len(kept), spans, kept))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "spans", "kept"])

    return documents.select("doc_id", "text").join(found, F.col("doc_id") == F.col("id"), "left") \
        .select("doc_id", "text", "starts", "ends").mapInPandas(
            cut, "doc_id long, n_bytes long, n_removed long, spans array<array<long>>, kept binary")


def documents_without_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: bytes, bytes and ranges removed, and the digest of what stays."""
    kept = drop_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))
