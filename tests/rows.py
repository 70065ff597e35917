"""Builders of small raw extracts for tests. All values are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerlink.schemas import JOURNAL_ENTRIES, MERCHANTS, SETTLEMENT_EVENTS

T0 = dt.datetime(2026, 3, 1, 10, 0, 0)
D0 = dt.date(2026, 3, 1)

_EVENT = {
    "event_id": "e1", "settlement_id": "s1", "merchant_id": "m1", "event_type": "SETTLED",
    "event_ts": T0, "gross_amount": Decimal("10.000"), "fee_amount": Decimal("0.000"),
    "net_amount": Decimal("10.000"), "currency": "USD", "status": "FINAL",
    "source_updated_at": T0 + dt.timedelta(minutes=5),
}
_LINE = {
    "je_id": "j1", "posting_date": D0, "account": 2100, "entity": "ENT_A",
    "debit": Decimal("0.000"), "credit": Decimal("10.000"), "currency": "USD",
    "memo": "made-up test line", "created_at": T0 + dt.timedelta(hours=8),
}
_MERCHANT = {
    "merchant_id": "m1", "merchant_name": "Test Merchant", "legal_entity": "ENT_A",
    "country": "us", "onboarded_at": dt.datetime(2025, 1, 1), "updated_at": dt.datetime(2025, 1, 2),
}


def _money(v):
    return None if v is None else Decimal(str(v)).quantize(Decimal("0.001"))


def _rows(defaults, schema, rows, money=()):
    out = []
    for r in rows:
        full = {**defaults, **r}
        for m in money:
            if m in r:
                full[m] = _money(r[m])
        out.append(tuple(full[f.name] for f in schema.fields))
    return out


def settlements(spark, *rows):
    return spark.createDataFrame(
        _rows(_EVENT, SETTLEMENT_EVENTS, rows, ("gross_amount", "fee_amount", "net_amount")),
        SETTLEMENT_EVENTS,
    )


def journal(spark, *rows):
    return spark.createDataFrame(_rows(_LINE, JOURNAL_ENTRIES, rows, ("debit", "credit")), JOURNAL_ENTRIES)


def merchants(spark, *rows):
    return spark.createDataFrame(_rows(_MERCHANT, MERCHANTS, rows or ({},)), MERCHANTS)
