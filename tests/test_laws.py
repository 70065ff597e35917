"""Conservation laws between results on real tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlink.operators import analysis, evidence
from ledgerlink.plans import jobs


@pytest.fixture(scope="module")
def built(spark, data_root):
    folder = str(data_root / "sf0.01")
    return jobs.fact(spark, folder).cache(), jobs.tieout(spark, folder).cache()


def test_settlement_totals_are_conserved(built):
    fact, tieout = built
    fact_total = fact.agg(F.sum("signed_net_amount")).first()[0]
    tieout_total = tieout.agg(F.sum("settlement_net")).first()[0]
    assert fact_total == tieout_total
    assert fact.count() == tieout.agg(F.sum("settlement_event_count")).first()[0]


def test_drilldown_adds_up_to_each_cell(built):
    fact, tieout = built
    drill = analysis.exception_merchant_drilldown(tieout, fact)
    per_cell = drill.groupBy("posting_date", "legal_entity", "currency").agg(
        F.sum("signed_net_total").alias("total"), F.sum("event_count").alias("events")
    )
    cells = tieout.join(per_cell, ["posting_date", "legal_entity", "currency"])
    assert cells.where(
        (F.col("total") != F.col("settlement_net")) | (F.col("events") != F.col("settlement_event_count"))
    ).count() == 0
    assert cells.count() == tieout.where(
        F.col("reconciliation_status").isin("AMOUNT_VARIANCE", "SETTLEMENT_ONLY")
        & F.col("posting_date").isNotNull() & F.col("legal_entity").isNotNull()
        & F.col("currency").isNotNull()
    ).count()


def test_summaries_cover_every_row(built):
    _, tieout = built
    rows = tieout.count()
    assert evidence.per_date_digest(tieout).agg(F.sum("row_count")).first()[0] == rows
    close = analysis.close_status_by_entity(tieout)
    assert close.agg(F.sum("cell_count")).first()[0] == rows
    assert close.where(F.col("matched_count") + F.col("exception_count") != F.col("cell_count")).count() == 0
    summary = evidence.run_summary(tieout).first()
    assert summary.matched_count + summary.exception_count == summary.row_count
    assert summary.exception_count == (
        summary.amount_variance_count + summary.gl_only_count + summary.settlement_only_count
    )
