import random

import pytest

from claimsight.operators import ledger as L
from claimsight.plans import ledger_reports
from claimsight.sources.merged_table import MOST_PIECES
from claimsight.sources.schemas import CLAIM_LEDGER
from claimsight.sources.tables import read_table


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def ledger(spark, data_root_dir):
    rows = read_table(spark, f"{data_root_dir}/sf0.001", "claim_ledger").collect()
    random.Random(5).shuffle(rows)
    return rows


def test_any_cut_and_order_of_batches_gives_the_same_table(spark, ledger, scratch_dir):
    table = ledger_reports.ledger_table(spark, scratch_dir)
    counted = spark.createDataFrame(ledger, CLAIM_LEDGER).selectExpr("*", "1L AS versions")
    parts = counted.randomSplit([1.0] * (MOST_PIECES + 3), seed=1)
    for number in random.Random(1).sample(range(len(parts)), len(parts)):
        assert table.apply(parts[number], [("post", number)])
    assert rows_of(table.read()) == rows_of(L.latest_claim_ledger(spark.createDataFrame(ledger, CLAIM_LEDGER)))
    assert table.version() == len(parts)
    assert max(len(pieces) for pieces in table._state(table.version())["pieces"].values()) <= MOST_PIECES


def test_a_batch_counts_once_even_after_a_stop(spark, ledger, scratch_dir, monkeypatch):
    table = ledger_reports.ledger_table(spark, scratch_dir)
    batch = spark.createDataFrame(ledger[:50], CLAIM_LEDGER).selectExpr("*", "1L AS versions")
    assert table.read().collect() == [] and not table.has_batch("post", 3)

    def stop(version, state):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(table, "_commit", stop)
        with pytest.raises(RuntimeError):
            table.apply(batch, [("post", 3)])
    assert table.read().collect() == []
    assert table.apply(batch, [("post", 3)]) and table.has_batch("post", 3) and not table.has_batch("post", 2)
    first = rows_of(table.read())
    assert not table.apply(batch, [("post", 3)]) and rows_of(table.read()) == first
    assert table.apply(batch, [("post", 4)])  # the same rows, delivered again
    assert rows_of(table.read()) == sorted([(*r[:-1], 2 * r[-1]) for r in first], key=repr)


def test_two_writers_cannot_publish_one_version(spark, ledger, scratch_dir):
    table = ledger_reports.ledger_table(spark, scratch_dir)
    table.apply(spark.createDataFrame(ledger[:5], CLAIM_LEDGER).selectExpr("*", "1L AS versions"), [("post", 0)])
    with pytest.raises(Exception, match="exist"):
        table._commit(1, {})
    assert table.read().count() > 0


def test_lasting_scores(spark, sf_dir, scratch_dir):
    got = ledger_reports.current_claim_scores(spark, sf_dir, scratch_dir)
    assert rows_of(got) == rows_of(L.current_claim_scores(read_table(spark, sf_dir, "claim_scores")))
