"""Short codes for vectors: each quarter of a vector becomes the number of a similar entry in a codebook."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsight.llm.shared import stored, stored_for_now

#: Parts of a vector, entries of each part's codebook, and rounds in which the entries move.
PARTS, ENTRIES, ROUNDS = 4, 256, 4
#: Cells are components times SCALE, rounded down.
SCALE = 1024
#: Vector parts in a block.
BLOCK_ROWS = 256
BLOCKS = "part int, rows array<long>, cells binary, low array<long>, high array<long>, sums array<long>"


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Places of points (rows of whole numbers below 2**bits) along a Hilbert curve, where neighbours stay close."""
    x = points.T.astype("int64")
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for axis in range(len(x)):
            turned = (x[axis] >> bit & 1).astype(bool)
            swap = np.where(turned, 0, (x[0] ^ x[axis]) & below)
            x[0] ^= np.where(turned, below, swap)
            x[axis] ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)
    flip = np.zeros(x.shape[1], dtype="int64")
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= flip
    keys = np.zeros(x.shape[1], dtype="int64")
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            keys = keys << 1 | axis >> bit & 1
    return keys


def shortlist(low: np.ndarray, high: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Numbers of the entries that can be nearest to some point of the box: none is sure to be nearer than they are."""
    least = np.maximum(np.maximum(low - entries, entries - high), 0)
    most = np.maximum(np.abs(entries - low), np.abs(entries - high))
    return np.flatnonzero((least * least).sum(axis=1) <= (most * most).sum(axis=1).min())


def nearest(cells: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest entry, the first among equals, and its squared distance.

    Cells are whole numbers so small that doubles hold all sums exactly.
    """
    cells, entries = cells.astype(float), entries.astype(float)
    apart = (entries * entries).sum(axis=1) - 2 * cells @ entries.T
    best = apart.argmin(axis=1)
    return best, (apart[np.arange(len(cells)), best] + (cells * cells).sum(axis=1)).astype("int64")


def build_blocks(vectors: DataFrame, width: int, low: int, high: int) -> DataFrame:
    """Parts of ``width`` cells, sorted along a Hilbert curve and cut into blocks with their box and their sums.

    Rows are dealt by ranges of (part, place on the curve, row), so any number of equal
    vectors spreads over as many tasks as it fills.
    """
    axes = min(width, 62)
    bits = min(8, 62 // axes)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cells = np.zeros((len(batch), PARTS * width), dtype="<i4")
            for row, own in zip(cells, batch["cells"]):
                row[:len(own)] = own
            for part in range(PARTS):
                own = cells[:, part * width:(part + 1) * width]
                scaled = (own[:, :axes].astype("int64") - low) * ((1 << bits) - 1) // max(1, high - low)
                yield pd.DataFrame({"part": part, "place": hilbert_keys(scaled, bits), "row": batch["row"],
                                    "cells": [r.tobytes() for r in own]})

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for part, own in batch.groupby("part"):
                for at in range(0, len(own), BLOCK_ROWS):
                    data = b"".join(own["cells"].iloc[at:at + BLOCK_ROWS])
                    cells = np.frombuffer(data, dtype="<i4").reshape(-1, width).astype("int64")
                    found.append((part, own["row"].iloc[at:at + BLOCK_ROWS].tolist(), data, cells.min(axis=0).tolist(),
                                  cells.max(axis=0).tolist(), cells.sum(axis=0).tolist()))
            yield pd.DataFrame(found, columns=["part", "rows", "cells", "low", "high", "sums"])

    return vectors.select("row", "cells").mapInPandas(place, "part int, place long, row long, cells binary") \
        .repartitionByRange("part", "place", "row").sortWithinPartitions("part", "place", "row").mapInPandas(cut, BLOCKS)


def move_entries(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks after one round: each entry becomes the mean, rounded down, of the parts nearest to it.

    A block that can have only one nearest entry adds its stored sums. Tasks add up their blocks
    first, so the driver gets one number per component of the codebooks.
    """
    width = books.shape[2]

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros((*books.shape[:2], width + 1), dtype="int64")
        for batch in batches:
            for part, rows, data, low, high, sums in zip(*(batch[c] for c in ("part", "rows", "cells", "low", "high", "sums"))):
                near = shortlist(low, high, books[part])
                if len(near) == 1:
                    totals[part, near[0]] += np.append(sums, len(rows))
                    continue
                cells = np.frombuffer(data, dtype="<i4").reshape(-1, width)
                best, _ = nearest(cells, books[part][near])
                np.add.at(totals[part], near[best], np.column_stack([cells, np.ones(len(cells), dtype="int64")]))
        part, entry = np.nonzero(totals[:, :, -1])
        yield pd.DataFrame({"part": part, "entry": entry, "totals": totals[part, entry].tolist()})

    sums = blocks.mapInPandas(add_up, "part int, entry int, totals array<long>") \
        .select("part", "entry", F.posexplode("totals").alias("place", "total")) \
        .groupBy("part", "entry", "place").agg(F.sum("total").alias("total")).toPandas()
    totals = np.zeros((*books.shape[:2], width + 1), dtype="int64")
    totals[sums["part"], sums["entry"], sums["place"]] = sums["total"]
    held = totals[:, :, -1:]
    return np.where(held > 0, totals[:, :, :-1] // np.maximum(held, 1), books)


def encode_blocks(blocks: DataFrame, books: np.ndarray) -> DataFrame:
    """Per row, its entries' numbers as one hexadecimal code, and its squared distance from them: ``row, code, error``."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, rows, data, low, high in zip(*(batch[c] for c in ("part", "rows", "cells", "low", "high"))):
                near = shortlist(low, high, books[part])
                best, error = nearest(np.frombuffer(data, dtype="<i4").reshape(len(rows), -1), books[part][near])
                yield pd.DataFrame({"row": rows, "digits": near[best] << 8 * (PARTS - 1 - part), "error": error})

    return blocks.mapInPandas(encode, "row long, digits long, error long").groupBy("row").agg(
        F.lower(F.lpad(F.hex(F.sum("digits")), 2 * PARTS, "0")).alias("code"), F.sum("error").alias("error"))


def compress_vectors(vectors: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (part, entry, cell) that they point into.

    ``vectors`` has ``vec_id, vector, label``; other columns are ignored.  The codebooks
    start as the parts of the ENTRIES smallest ids.  Returns ``vec_id, label, code, error``.
    Vectors that are missing, or have a missing or non-finite component, take no part.
    Shorter vectors count as filled up with zeros.  Repeated rows are coded one by one, and
    an empty table gives an empty result.  Components must be so small that squared
    distances stay below 2**53; larger ones raise a ValueError.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    kept = vectors.where(finite).select(
        F.monotonically_increasing_id().alias("row"), "vec_id", "label",
        F.transform("vector", lambda x: F.floor(SCALE * x.cast("double"))).alias("cells"))
    with stored_for_now(kept, "vector-cells") as cells:
        size = cells.agg(F.max(F.size("cells")).alias("length"), F.min(F.array_min("cells")).alias("low"),
                         F.max(F.array_max("cells")).alias("high")).first()
        width, low, high = max(1, -(-(size["length"] or 0) // PARTS)), min(0, size["low"] or 0), max(0, size["high"] or 0)
        if PARTS * width * (2 * max(-low, high)) ** 2 >= 1 << 53:
            raise ValueError("vector components are too large for exact distances")
        first = cells.orderBy("vec_id", "cells").limit(ENTRIES).collect()
        books = np.zeros((len(first), PARTS * width), dtype="int64")
        for entry, row in zip(books, first):
            entry[:len(row["cells"])] = row["cells"]
        books = books.reshape(len(first), PARTS, width).swapaxes(0, 1)
        with stored_for_now(build_blocks(cells, width, low, high), "vector-blocks") as blocks:
            for _ in range(ROUNDS if len(first) else 0):
                books = move_entries(blocks, books)
            codes = stored(cells.join(encode_blocks(blocks, books), "row").select("vec_id", "label", "code", "error"),
                           "vector-codes")
    return codes, books


def embedding_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Codes of all embeddings, with the error of each one and of all that share its label.

    The label sums are one row per label, added up before they are shuffled; Spark sends them
    to all tasks where they turn out small, and splits a label with very many rows otherwise.
    """
    codes, books = compress_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet")
                                    .withColumnRenamed("embedding", "vector"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    errors = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(errors, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
