import duckdb
import numpy as np
import pytest

from claimsight.llm import vector_search
from tests.llm.helpers import rows_of


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_same_matches_as_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW embeddings AS SELECT * FROM read_parquet('{folder}/embeddings.parquet')")
    expected = sorted(con.execute(vector_search.NEAREST_EMBEDDINGS_SQL).fetchall(), key=repr)
    assert rows_of(vector_search.nearest_embeddings(spark, folder)) == expected


def brute_force(rows, k):
    width = max(len(v) for _, v in rows)
    full = {i: np.array([*v, *[0] * (width - len(v))]) for i, v in rows}
    out = []
    for q in full:
        if q % 5 == 0:
            scored = sorted((-int(full[q] @ v), i) for i, v in full.items() if i != q)[:k]
            out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scored)]
    return sorted(out, key=repr)


def test_annuli_far_away_are_left_out_without_loss(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "ANNULUS_ROWS", 16)
    monkeypatch.setattr(vector_search, "PACK_ROWS", 8)
    monkeypatch.setattr(vector_search, "PACKS_PER_TASK", 2)
    rng = np.random.default_rng(2)
    centres = rng.integers(-200, 200, (6, 4))
    # Clusters, a large group of equal vectors, a zero vector and a shorter one.
    rows = [(n, (centres[n % 6] + rng.integers(-4, 5, 4)).tolist()) for n in range(300)]
    rows += [(n, [50, 50, 50, 50]) for n in range(300, 420)] + [(420, [0, 0, 0, 0]), (421, [9, 9])]
    df = spark.createDataFrame([(i, [float(x) for x in v], i % 5 == 0) for i, v in rows],
                               "vec_id long, vector array<double>, asks boolean").repartition(4)
    assert rows_of(vector_search.exact_top_k(df, k=7)) == brute_force(rows, 7)


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 2.0], "x"), (0, [1.0, 2.0], "x"), (1, [3.0, 1.0], "x"), (2, None, "x"), (3, [None, 1.0], "x"),
            (4, [nan, 1.0], "x"), (5, [inf, 1.0], "x"), (None, [9.0, 9.0], "x"), (7, [], "x")]
    df = spark.createDataFrame(rows, "vec_id long, vector array<double>, annulus string").selectExpr("*", "vec_id = 0 asks")
    assert rows_of(vector_search.exact_top_k(df)) == [(0, 1, 1, 5), (0, 2, 7, 0)]
    assert vector_search.exact_top_k(df.limit(0)).collect() == []
