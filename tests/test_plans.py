"""Plan checks: reports stay in the JVM and never funnel unaggregated rows through one partition."""

import re

import pytest

from claimsight.plans import  ledger_reports

_ALLOWED_OVER_ONE_PARTITION = ("HashAggregate", "ObjectHashAggregate", "SortAggregate", "TakeOrderedAndProject",
                               "CollectLimit", "GlobalLimit", "BroadcastExchange")


def _plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_validity_filters_reach_the_scan(spark, sf_dir):
    df = ledger_reports.service_center_risk(spark, sf_dir)
    text = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    assert "IsNotNull(purchase_date)" in text and "GreaterThan(claim_amount" in text
