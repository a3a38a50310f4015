"""Properties of the whole-run jobs whose outputs are not fixed row by row."""

import collections

from claimsight.operators import ledger as L
from claimsight.plans import ledger_reports
from claimsight.sources.tables import read_table


def test_report_suite_writes_each_report(spark, sf_dir, scratch_dir):
    out = f"{scratch_dir}/suite"
    summary = {r.report: r for r in ledger_reports.ledger_report_suite(spark, sf_dir, out_dir=out).collect()}
    assert len(summary) == 10
    ledger = read_table(spark, sf_dir, "claim_ledger")
    expected = L.service_center_risk(ledger)
    written = spark.read.parquet(summary["service_center_risk"].path)
    assert collections.Counter(map(tuple, written.collect())) == collections.Counter(map(tuple, expected.collect()))
    trend = spark.read.parquet(summary["monthly_fraud_trend"].path)
    assert trend.count() == summary["monthly_fraud_trend"].rows > 0
