import math
from collections import Counter

import pytest

from claimsight.llm import source_mixing
from tests.llm.helpers import documents, rows_of


def test_thresholds_are_the_poisson_distribution():
    for rate in (0.1, 1.0, 7.5, 300.0):
        got = source_mixing.poisson_thresholds(rate)
        total = 0.0
        for k in range(min(len(got), 150)):
            total += math.exp(-rate + k * math.log(rate) - math.lgamma(k + 1))
            assert got[k] == pytest.approx(total, abs=1e-12)
        assert got[-1] == pytest.approx(1.0, abs=1e-9)
    assert source_mixing.poisson_thresholds(0.0) == [1.0]


def test_sources_reach_their_weights(spark):
    rows = [(n, "x" * 99, "en", "large" if n % 10 else "small") for n in range(6000)]
    df = documents(spark, rows)
    out = source_mixing.mix_sources(df, {"large": 1, "small": 1}).cache()
    held = Counter(r.source for r in out.select("source").collect())
    assert held["large"] == pytest.approx(3000, rel=0.08) and held["small"] == pytest.approx(3000, rel=0.08)
    copies = Counter(r.doc_id for r in out.where("source = 'small'").collect())
    absent = 1 - len(copies) / 600
    assert absent == pytest.approx(math.exp(-5), abs=0.02)
    assert rows_of(out) == rows_of(source_mixing.mix_sources(df.repartition(7), {"large": 1, "small": 1}))


def test_odd_rows(spark):
    long = "y" * 300_000
    rows = [(n, t, None, s) for n, (t, s) in enumerate([(None, None), ("", None), (long, "a"), ("b", "b")] * 40)]
    df = documents(spark, [*rows, *rows, (None, "b", None, "b")], extra=["rate", "n", "draw", "place", "thresholds"])
    out = source_mixing.mix_sources(df)
    assert out.columns == [*df.columns, "_copy"]
    got = Counter((r.doc_id, r._copy) for r in out.collect())
    assert got and all(n == 2 for (doc_id, _), n in got.items() if doc_id is not None)
    short = df.where("length(text) < 9")
    assert {r.source for r in source_mixing.mix_sources(short, {None: 1.0}).collect()} == {None}
    assert source_mixing.mix_sources(df.limit(0)).collect() == []
