"""The daily close: stored tables brought fully up to date, certified cells left as signed off."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlink.functions.hashing import row_hash
from ledgerlink.operators import ledger
from ledgerlink.plans import build, warehouse
from ledgerlink.plans.warehouse import Warehouse
from ledgerlink.schemas import FACT
from ledgerlink.session import configure
from ledgerlink.sources import runlog, tables


def _recent_versions(settlements: DataFrame, bound: dt.datetime) -> DataFrame:
    """Versions changed since ``bound``, and those without a change time of events that have no other."""
    undated = settlements.where("source_updated_at is null")
    dated = settlements.where("source_updated_at is not null").join(undated.select("event_id"), "event_id", "left_semi")
    recent = settlements.where(F.col("source_updated_at") >= F.lit(bound).cast("timestamp_ntz"))
    return recent.unionByName(undated.join(dated.select("event_id"), "event_id", "left_anti"))


def restate_fact(
    spark: SparkSession, settlements: DataFrame, merchants: DataFrame, wh: Warehouse, run_id: str,
    lookback_days: int = warehouse.FACT_LOOKBACK_DAYS,
) -> None:
    """Make the stored fact equal to a full build, rewriting only the dates that differ.

    Changed events are replaced, those no longer FINAL removed, and stored events
    whose merchant has another legal entity now are restated from what is stored.
    """
    current = build.staged_merchants(merchants)

    def changes(target):
        newest = None if target is None else target.agg(F.max("source_updated_at")).first()[0]
        recent = settlements if newest is None else _recent_versions(settlements, newest - dt.timedelta(days=lookback_days))
        latest = build.staged_settlements(recent)
        fact = ledger.settlement_fact(ledger.signed_settlement_events(ledger.final_events(latest), current))
        if target is None:
            return fact, None
        entities = current.select("merchant_id", F.col("legal_entity").alias("entity_now"))
        moved = (
            target.join(entities, "merchant_id", "left")
            .where(~F.col("legal_entity").eqNullSafe(F.col("entity_now")))
            .join(latest.select("event_id"), "event_id", "left_anti")
            .withColumn("legal_entity", F.col("entity_now"))
        )
        columns = FACT.fieldNames()
        return (
            fact.select(*columns).unionByName(ledger.settlement_fact(moved).select(*columns)),
            latest.select(row_hash("event_id").alias("settlement_event_key")),
        )

    tables.upsert(
        spark, wh.fact, FACT, "settlement_event_key", "accounting_date", wh.work(run_id, "fact"), changes,
        derived=ledger.fact_hashes(),
    )


def daily_close(
    spark: SparkSession, settlements: DataFrame, journal: DataFrame, merchants: DataFrame,
    approvals: DataFrame, resolutions: DataFrame, wh: Warehouse, run_id: str,
) -> DataFrame:
    """Carry every source change into the stored fact and tie-out, certify closed cells and log the run.

    The tie-out is recomputed on each date, however old, on which the fact or the
    journal lines changed. Cells without rows disappear, while FINAL cells stay
    unchanged in every column. Repeating a run changes nothing, and a stopped one
    goes on under its id. Returns the stored tie-out.
    """
    configure(spark)
    started = runlog.utc_now()
    restate_fact(spark, settlements, merchants, wh, run_id)
    warehouse.refresh_journal(spark, journal, wh, run_id)
    warehouse.correct_late_dates(spark, wh, run_id)
    tieout = warehouse.certify(spark, wh, approvals, resolutions, run_id)
    warehouse.log_run(spark, wh, tieout, run_id, started)
    return tieout
