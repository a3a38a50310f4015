import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, strategies as st

from claimsight.llm.vector_codes import compress_vectors, embedding_codes, hilbert_keys, nearest, shortlist
from tests.llm.helpers import rows_of

VECTORS = "vec_id long, vector array<float>, label int"


def plain_codes(rows):
    """(id, vector, label) to (id, code, error, label_error, digest), comparing every part with every entry."""
    kept = [(i, [math.floor(1024 * x) for x in v], label) for i, v, label in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort()
    width = len(kept[0][1]) // 4
    cells = np.array([v for _, v, _ in kept]).reshape(len(kept), 4, width)
    books = [cells[:256, part].copy() for part in range(4)]

    def assign(part):
        apart = ((cells[:, part, None, :] - books[part][None]) ** 2).sum(axis=2)
        return apart.argmin(axis=1), apart.min(axis=1)

    for _ in range(4):
        for part in range(4):
            best, _ = assign(part)
            for entry in set(best.tolist()):
                own = cells[best == entry, part]
                books[part][entry] = own.sum(axis=0) // len(own)
    final = [assign(part) for part in range(4)]
    codes = ["".join(f"{best[n]:02x}" for best, _ in final) for n in range(len(kept))]
    errors = [int(sum(error[n] for _, error in final)) for n in range(len(kept))]
    of_label = Counter()
    for (_, _, label), error in zip(kept, errors):
        of_label[label] += error
    digest = hashlib.sha256(",".join(str(c) for book in books for c in book.ravel()).encode()).hexdigest()
    return sorted([(i, code, error, of_label[label], digest) for (i, _, label), code, error in zip(kept, codes, errors)],
                  key=repr)


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_same_codes_as_comparing_all(spark, request, folder):
    folder = request.getfixturevalue(folder)
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    assert rows_of(embedding_codes(spark, folder)) == plain_codes(rows)


def test_missing_repeated_and_short_vectors(spark):
    rows = [(1, None, 0), (2, [1.0, None], 0), (3, [float("nan")] * 8, 0), (4, [float("inf")] * 8, 0), (5, [0.5] * 8, None),
            (5, [0.5] * 8, None), (6, [0.5] * 3, 1), (7, [], 1), (None, [-0.25] * 8, None)]
    df = spark.createDataFrame(rows, VECTORS).selectExpr("*", "'x' AS `row`", "'x' AS cells", "'x' AS code")
    codes, books = compress_vectors(df)
    assert rows_of(codes.select("vec_id", "label", "error")) == sorted(
        [(5, None, 0), (5, None, 0), (6, 1, 0), (7, 1, 0), (None, None, 0)], key=repr)
    assert books.shape == (4, 5, 2)
    empty, books = compress_vectors(df.limit(0))
    assert empty.collect() == [] and books.size == 0
    with pytest.raises(ValueError):
        compress_vectors(spark.createDataFrame([(1, [1e9] * 8, 0)], VECTORS))


@pytest.mark.parametrize("axes,bits", [(1, 5), (2, 4), (3, 3), (5, 2)])
def test_next_points_on_the_curve_are_neighbours(axes, bits):
    points = np.stack(np.meshgrid(*[np.arange(1 << bits)] * axes), axis=-1).reshape(-1, axes)
    keys = hilbert_keys(points, bits)
    assert sorted(keys.tolist()) == list(range(len(points)))
    assert (np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@given(st.integers(0, 10_000))
def test_shortlist_keeps_every_nearest_entry(seed):
    rng = np.random.default_rng(seed)
    cells, entries = rng.integers(-6, 6, (20, 3)), rng.integers(-9, 9, (12, 3))
    near = shortlist(cells.min(axis=0), cells.max(axis=0), entries)
    best, error = nearest(cells, entries)
    short_best, short_error = nearest(cells, entries[near])
    assert (near[short_best] == best).all() and (short_error == error).all()
