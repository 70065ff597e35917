"""Typed extract reads: declared types, and failure on files that do not fit."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerlink.schemas import MERCHANTS, SETTLEMENT_EVENTS
from ledgerlink.sources.extracts import ExtractSchemaError, load_extracts, read_extract
from tests import rows as R


def test_mistyped_parquet_fails(spark, scratch):
    path = f"{scratch}/settlement_events.parquet"
    raw = R.settlements(spark, {"event_id": "a"})
    raw.withColumn("net_amount", raw.net_amount.cast("double")).write.parquet(path)
    with pytest.raises(ExtractSchemaError, match="net_amount"):
        read_extract(spark, path, SETTLEMENT_EVENTS)


def test_missing_column_fails(spark, scratch):
    path = f"{scratch}/settlement_events.parquet"
    R.settlements(spark, {"event_id": "a"}).drop("status").write.parquet(path)
    with pytest.raises(ExtractSchemaError, match="status: missing"):
        read_extract(spark, path, SETTLEMENT_EVENTS)


def test_csv_extract_reads_declared_types_and_fails_fast(spark, scratch):
    header = ",".join(SETTLEMENT_EVENTS.fieldNames())
    # Made-up extract rows for the test.
    good = f"{scratch}/good.csv"
    with open(good, "w") as fh:
        fh.write(header + "\n")
        fh.write("e1,s1,m1,SETTLED,2026-03-01 10:00:00,10.005,0.000,10.005,usd,FINAL,2026-03-01 10:05:00\n")
        fh.write("e2,,m1,REVERSED,2026-03-01 11:00:00,,,,USD,FINAL,2026-03-01 11:05:00\n")
    rows = read_extract(spark, good, SETTLEMENT_EVENTS, "csv").orderBy("event_id").collect()
    assert rows[0].net_amount == Decimal("10.005")
    assert rows[0].event_ts == dt.datetime(2026, 3, 1, 10, 0)
    assert rows[1].settlement_id is None and rows[1].net_amount is None
    bad = f"{scratch}/bad.csv"
    with open(bad, "w") as fh:
        fh.write(header + "\n")
        fh.write("e1,s1,m1,SETTLED,not-a-time,10,0,10,USD,FINAL,2026-03-01 10:05:00\n")
    with pytest.raises(Exception):
        read_extract(spark, bad, SETTLEMENT_EVENTS, "csv").collect()


def test_load_extracts_counts_every_row(spark, data_root):
    counts = {r.table_name: r.row_count for r in load_extracts(spark, str(data_root / "sf0.001")).collect()}
    assert set(counts) == {"settlement_events", "journal_entries", "merchants"}
    assert all(v > 0 for v in counts.values())


def test_one_file_without_a_declared_column_fails(spark, scratch):
    path = f"{scratch}/merchants.parquet"
    R.merchants(spark).write.parquet(path)
    assert read_extract(spark, path, MERCHANTS).count() == 1
    R.merchants(spark).drop("country").write.mode("append").parquet(path)
    with pytest.raises(ExtractSchemaError, match="country: missing"):
        read_extract(spark, path, MERCHANTS)
