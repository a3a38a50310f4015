import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from claimsight.operators import history
from claimsight.operators.ledger import latest_claim_ledger
from claimsight.operators.metrics import roc_auc
from claimsight.plans import ledger_scoring
from claimsight.sources.schemas import CLAIM_LEDGER
from claimsight.sources.tables import read_table


def test_history_borders(spark):
    start = dt.datetime(2024, 1, 1, 12)
    times = [0, 0, 1, 365 * 86400, 365 * 86400 + 1, 365 * 86400 + 2]
    rows = [(n, 7, "SC-1", None, None, None, Decimal(10 * n - 10), "Yes" if n % 2 else None, start + dt.timedelta(seconds=t))
            for n, t in enumerate(times)] + [(9, None, None, None, None, None, None, None, start)]
    got = {r[0]: tuple(r)[1:] for r in history.claim_history_features(spark.createDataFrame(rows, CLAIM_LEDGER)).collect()}
    assert got == {0: (0, 0, None, 0, 0, 0), 1: (0, 0, None, 0, 0, 0), 2: (2, 0, 0, 2, 1, 1), 3: (3, 10, 364, 3, 1, 1),
                   4: (2, 30, 0, 2, 1, 1), 5: (2, 50, 0, 2, 1, 1), 9: (None,) * 6}


def test_past_states_equal_the_ledger_at_any_time(spark, sf_dir):
    ledger = read_table(spark, sf_dir, "claim_ledger")
    versions = history.claim_audit_history(ledger).cache()
    columns = [c for c in ledger.columns if c != "recorded_at"]
    for day in ("2020-03-01", "2023-07-15 10:30:00", "2027-01-01"):
        at = F.lit(day).cast("timestamp")
        then = versions.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select(columns)
        expected = latest_claim_ledger(ledger.where(F.col("recorded_at") <= at)).select(columns)
        assert then.count() == expected.count() and then.exceptAll(expected).isEmpty()


def test_scores_without_labels(spark):
    rows = [(1, None, None, None, None, None, None, None, dt.datetime(2024, 1, 1))]
    scores, model = ledger_scoring.score_ledger(spark.createDataFrame(rows, CLAIM_LEDGER))
    assert model is None and [tuple(r) for r in scores.collect()] == [(1, 0.5)]
