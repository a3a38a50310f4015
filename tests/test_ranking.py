"""Randomised checks of the distributed ordering helpers against plain Python."""

import random

import pytest

from claimsight.functions.ranking import global_row_number, grouped_running_totals


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_global_row_number_orders_all_rows(spark, seed):
    rnd = random.Random(seed)
    # Rows made up for the test: few distinct values so ties are common, plus NULL keys.
    rows = [(rnd.choice([None, 1.0, 2.0, 2.5, 3.0]), rnd.randint(0, 3), rnd.randint(0, 50)) for _ in range(400)]
    df = spark.createDataFrame(rows, "a double, b int, c int")
    keys = [("a", False), ("b", True), ("c", True)]
    got = global_row_number(df, keys, "rn", ranges=7).collect()
    assert sorted(r.rn for r in got) == list(range(1, len(rows) + 1))
    ordered = [tuple(r[:3]) for r in sorted(got, key=lambda r: r.rn)]
    expected = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0), r[1], r[2]))
    assert ordered == expected


@pytest.mark.parametrize("seed", [4, 5])
def test_grouped_running_totals_match_cumulative_sums(spark, seed):
    rnd = random.Random(seed)
    # Scores made up for the test, one row per (group, score).
    pts = {(rnd.randint(0, 2), round(rnd.random(), 3)) for _ in range(300)}
    rows = [(g, s, rnd.randint(0, 5)) for g, s in sorted(pts)]
    df = spark.createDataFrame(rows, "g int, s double, v int")
    got = {(r.g, r.s): (r.cum_v, r.has_next, r.next_v)
           for r in grouped_running_totals(df, ["g"], "s", ["v"], ranges=16, with_next=True).collect()}
    for g in {g for g, _, _ in rows}:
        mine = sorted([(s, v) for gg, s, v in rows if gg == g], reverse=True)
        total = 0
        for i, (s, v) in enumerate(mine):
            total += v
            nxt = mine[i + 1][1] if i + 1 < len(mine) else None
            assert got[(g, s)] == (total, nxt is not None, nxt)
