"""Sign rule, version order, rounding and the row hash on hand-built rows."""

from __future__ import annotations

import datetime as dt
import hashlib
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlink.functions.hashing import NULL_MARKER, row_hash
from ledgerlink.plans import build
from tests import rows as R


def test_sign_rule(spark):
    raw = R.settlements(
        spark,
        {"event_id": "a", "event_type": "SETTLED", "net_amount": 5},
        {"event_id": "b", "event_type": "adjusted", "net_amount": -3},
        {"event_id": "c", "event_type": "REVERSED", "net_amount": 7},
        {"event_id": "d", "event_type": "CHARGEBACK", "net_amount": -2},
        {"event_id": "e", "event_type": "REFUND", "net_amount": 4},
        {"event_id": "f", "event_type": "SETTLED ", "net_amount": 4},
        {"event_id": "g", "event_type": None, "net_amount": 4},
        {"event_id": "h", "event_type": "SETTLED", "net_amount": None},
    )
    got = {r.event_id: r.signed_net_amount for r in build.fact_from_raw(raw, R.merchants(spark)).collect()}
    assert got == {
        "a": Decimal("5.00"), "b": Decimal("-3.00"), "c": Decimal("-7.00"), "d": Decimal("-2.00"),
        "e": None, "f": None, "g": None, "h": None,
    }


def test_rounding_half_away_from_zero(spark):
    raw = R.settlements(
        spark,
        {"event_id": "a", "net_amount": "1.005", "gross_amount": "-1.005", "fee_amount": "0.004"},
    )
    row = build.staged_settlements(raw).first()
    assert (row.net_amount, row.gross_amount, row.fee_amount) == (
        Decimal("1.01"), Decimal("-1.01"), Decimal("0.00"),
    )


def test_later_pending_hides_final(spark):
    t = R.T0
    raw = R.settlements(
        spark,
        {"event_id": "a", "status": "FINAL", "source_updated_at": t},
        {"event_id": "a", "status": "pending", "source_updated_at": t + dt.timedelta(hours=1)},
    )
    staged = build.staged_settlements(raw).collect()
    assert [r.status for r in staged] == ["PENDING"]
    assert build.fact_from_raw(raw, R.merchants(spark)).count() == 0


def test_version_ties_break_the_same_way_under_any_partitioning(spark):
    t = R.T0
    versions = [
        {"event_id": "a", "source_updated_at": t, "net_amount": 3, "status": "FINAL"},
        {"event_id": "a", "source_updated_at": t, "net_amount": 2, "status": "PENDING"},
        {"event_id": "a", "source_updated_at": t, "net_amount": 2, "status": "FINAL"},
        {"event_id": "a", "source_updated_at": None, "net_amount": 1, "status": "FINAL"},
        {"event_id": "a", "source_updated_at": t, "net_amount": None, "status": "FINAL"},
    ]
    picks = set()
    for order in (versions, versions[::-1], versions[2:] + versions[:2]):
        raw = R.settlements(spark, *order).repartition(3)
        row = build.staged_settlements(raw).first()
        picks.add((row.net_amount, row.status, row.source_record_fingerprint))
    assert len(picks) == 1
    (pick,) = picks
    assert pick[:2] == (Decimal("2.00"), "FINAL")


def _python_hash(*texts):
    parts = [NULL_MARKER if t is None else t.upper().strip(" ") for t in texts]
    return hashlib.sha256("|".join(parts).encode("utf-8")).hexdigest()


def test_row_hash_text_forms(spark):
    df = spark.createDataFrame(
        [("  ab c ", dt.date(2026, 1, 2), dt.datetime(2026, 1, 2, 3, 4, 5, 500000),
          dt.datetime(2026, 1, 2, 3, 4, 5), Decimal("-0.50"), True, 7, None, "straße")],
        "s string, d date, ts timestamp_ntz, ts0 timestamp_ntz, m decimal(18,2), b boolean, "
        "i int, n string, u string",
    )
    got = df.select(row_hash("s", "d", "ts", "ts0", "m", "b", "i", "n", "u").alias("h")).first().h
    want = _python_hash(
        "  ab c ", "2026-01-02", "2026-01-02 03:04:05.5", "2026-01-02 03:04:05", "-0.50",
        "true", "7", None, "straße",
    )
    assert got == want


def test_row_hash_ignores_case_and_outer_spaces(spark):
    df = spark.createDataFrame([(" Usd ",), ("USD",), ("usd",)], "c string")
    assert df.select(row_hash("c").alias("h")).distinct().count() == 1
    spaced = spark.createDataFrame([("U SD",)], "c string").select(row_hash("c")).first()[0]
    assert spaced != df.select(row_hash("c")).first()[0]


def test_null_marker_differs_from_its_text(spark):
    df = spark.createDataFrame([(None,), (NULL_MARKER,)], "c string")
    assert df.select(row_hash("c").alias("h")).distinct().count() == 2


def test_hash_does_not_depend_on_partitioning(spark):
    raw = R.settlements(spark, *[{"event_id": f"e{i}", "net_amount": i} for i in range(40)])
    a = {r.event_id: r.record_hash for r in build.fact_from_raw(raw, R.merchants(spark)).collect()}
    b = {
        r.event_id: r.record_hash
        for r in build.fact_from_raw(raw.repartition(5).orderBy(F.rand(3)), R.merchants(spark)).collect()
    }
    assert a == b
