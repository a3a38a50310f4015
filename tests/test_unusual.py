import datetime as dt
import math
from collections import Counter
from decimal import Decimal
from itertools import combinations

import pytest

from claimsight.operators.unusual import unusual_rows
from claimsight.plans import ledger_scoring
from claimsight.sources.schemas import CLAIM_LEDGER
from claimsight.sources.tables import read_table


def test_scores_equal_counted_pairs(spark):
    rows = [(n, "ab"[n % 2], n % 3 or None, "x" if n % 7 else "y") for n in range(60)] + [(60, None, None, None), (61, "b", 9, "y")]
    pairs = list(combinations((1, 2, 3), 2))
    held = Counter((i, j, r[i], r[j]) for r in rows for i, j in pairs)
    bits = {r[0]: sum(math.log2(len(rows) / held[i, j, r[i], r[j]]) for i, j in pairs if r[i] is not None and r[j] is not None) / 3
            for r in rows}
    df = spark.createDataFrame(rows, "id long, a string, b long, c string")
    got = {r.id: r for r in unusual_rows(df, ["a", "b", "c"], share=1).collect()}
    assert sorted(got) == list(range(60)) + [61]  # a row without values has no score
    for n, r in got.items():
        assert r.score == pytest.approx(bits[n], abs=1e-6)
        assert r.as_unusual == pytest.approx(sum(b >= bits[n] - 1e-9 for b in bits.values()) / len(rows))
    assert got[61].reason == "a=b, b=9" and got[61].reason_rows == 1
    few = unusual_rows(df, ["a", "b", "c"], share=0.1).collect()
    assert {r.id for r in few} == {n for n, r in got.items() if r.as_unusual <= 0.1} and 61 in {r.id for r in few}


def test_like_rows_and_no_rows(spark):
    df = spark.createDataFrame([(n, "a", "b") for n in range(5)], "id long, a string, b string")
    assert unusual_rows(df, ["a", "b"]).collect() == []
    assert unusual_rows(df.limit(0), ["a", "b"]).collect() == []


def test_planted_claims_are_found(spark, sf_dir, odd_dir):
    """Claims made up for the test: microwaves for over a million, each 40 in a row by one customer."""
    ledger = read_table(spark, sf_dir, "claim_ledger")
    start = dt.datetime(2026, 5, 1)
    odd = [(-1 - n, -5, "SC-160", "Microwave", dt.date(2026, 4, 30), dt.date(2026, 5, 1), Decimal(1_500_000), None,
            start + dt.timedelta(minutes=n)) for n in range(40)]
    found = ledger_scoring.claim_habits(ledger.unionByName(spark.createDataFrame(odd, CLAIM_LEDGER)))
    ids = {r.claim_id for r in unusual_rows(found, ledger_scoring.HABITS, share=0.02).collect()}
    assert sum(r[0] in ids for r in odd) >= 36
    assert len(ids) <= 0.02 * found.count()
    ledger_scoring.detect_unusual_claims(spark, odd_dir).collect()
