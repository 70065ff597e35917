"""Daily close, certified archive and row accounting against plain recomputation, on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerlink.operators import accounting, ledger, landing, reconcile, staging
from ledgerlink.operators.certification import certify_periods, first_certified
from ledgerlink.plans import build, close, warehouse
from ledgerlink.schemas import ARCHIVE, FACT, GRAIN, RUN_LOG
from ledgerlink.sources import tables
from tests import rows as R

APPROVALS = "posting_date date, legal_entity string, approved_at timestamp_ntz"
RESOLUTIONS = "posting_date date, legal_entity string, currency string, resolution_code string, resolved_at timestamp_ntz"
DAYS = 7


def _day(n: int) -> dt.date:
    return R.D0 + dt.timedelta(days=n)


@pytest.fixture(scope="module")
def landed(spark):
    """Versions, approvals and resolutions that land over a week, some without a time, with repeated rows."""
    rng = random.Random(23)
    at = lambda: rng.choice([None, *[R.T0 + dt.timedelta(days=rng.randint(-2, DAYS - 1), hours=n) for n in range(9)]])
    events = [
        {"event_id": f"e{rng.randint(0, 39)}", "merchant_id": rng.choice(["m1", "m2", "m3", "unknown"]), "event_ts": rng.choice([None, *[R.T0 + dt.timedelta(days=n) for n in range(3)]]),
         "source_updated_at": at(), "net_amount": rng.choice([None, 5, 5, 10]), "status": rng.choice(["FINAL", "FINAL", "FINAL", "PENDING"]),
         "currency": rng.choice(["USD", "usd", "EUR", None]), "event_type": rng.choice(["SETTLED", "SETTLED", "REVERSED", "OTHER"])}
        for _ in range(120)
    ]
    lines = [
        {"je_id": f"j{rng.randint(0, 29)}", "posting_date": rng.choice([None, _day(0), _day(1), _day(2)]), "created_at": at(), "credit": rng.choice([None, 5, 10]),
         "entity": rng.choice(["ENT_A", "ENT_B", "ent_a"]), "account": rng.choice([2100, 2100, 2100, 4000]), "currency": rng.choice(["USD", "EUR", None])}
        for _ in range(90)
    ]
    merchants = [
        {"merchant_id": "m1"}, {"merchant_id": "m1", "legal_entity": "ENT_B", "updated_at": R.T0 + dt.timedelta(days=5)},
        {"merchant_id": "m2", "legal_entity": "ent_a"}, {"merchant_id": "m3", "legal_entity": "ENT_B", "updated_at": R.T0 + dt.timedelta(days=6)},
    ]
    entities = ["ENT_A", "ENT_B", "ent_a"]
    approvals = [(_day(rng.randint(0, 2)), rng.choice(entities), at()) for _ in range(12)]
    resolutions = [(_day(rng.randint(0, 2)), rng.choice(entities), rng.choice(["USD", "EUR"]), rng.choice(["FIXED", "REOPENED"]), at()) for _ in range(60)]
    return {
        "source_updated_at": R.settlements(spark, *events, *events[:20]),
        "created_at": R.journal(spark, *lines, *lines[:20], lines[0]),
        "updated_at": R.merchants(spark, *merchants),
        "approved_at": spark.createDataFrame(approvals, APPROVALS),
        "resolved_at": spark.createDataFrame(resolutions, RESOLUTIONS),
    }


def _until(landed, n: int, every=()):
    cut = dt.datetime.combine(_day(n), dt.time())
    return [df if column in every else warehouse.landed_before(df, column, cut) for column, df in landed.items()]


def _certified(settlements, journal, merchants, approvals, resolutions):
    return certify_periods(build.tieout_from_raw(settlements, journal, merchants), approvals, resolutions)


def _rows(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def test_first_certifications_equal_daily_builds(spark, landed):
    want = {}
    for n in range(DAYS):
        for r in _certified(*_until(landed, n + 1, every=["updated_at"])).where("certification_status = 'FINAL'").collect():
            cell = tuple(r[c] for c in GRAIN)
            want.setdefault(cell, (*[r[c] for c in ARCHIVE.fieldNames()[:-1]], _day(n)))
    settlements, journal, merchants, approvals, resolutions = landed.values()
    end = _day(DAYS - 1)
    settled = landing.settlements_by_day(staging.standardize_settlements(settlements), build.staged_merchants(merchants), _day(0), end)
    posted = landing.entries_by_day(staging.standardize_journal(journal), _day(0), end)
    found = first_certified(landing.cells_by_day(settled, posted, end), approvals, resolutions)
    assert _rows(found) == Counter(want.values())
    assert len({row[-1] for row in want.values()}) > 2 and len({row[7] for row in want.values()}) > 1


def test_archive_only_grows(spark, scratch):
    wh = warehouse.Warehouse(scratch)
    row = lambda entity, day: (R.D0, entity, "USD", None, None, None, None, None, None, None, None, None, "FINAL", _day(day))
    cells = lambda *rows: spark.createDataFrame(rows, ARCHIVE)
    warehouse.archive_certified(spark, wh, cells(row("A", 0)), "day-0")
    warehouse.archive_certified(spark, wh, cells(row("A", 1), row("a", 1)), "day-1")
    warehouse.archive_certified(spark, wh, cells(row("B", 1)), "day-1")
    found = warehouse.archive_certified(spark, wh, cells(row("A", 2)), "day-2")
    assert _rows(found) == Counter([row("A", 0), row("a", 1)])


def test_daily_close_equals_a_full_build_beside_certified_cells(spark, landed, scratch):
    wh = warehouse.Warehouse(scratch)
    first = _until(landed, 4)
    warehouse.full_build(spark, *first[:3], wh, "close-1")
    final = _rows(warehouse.certify(spark, wh, *first[3:], "close-1").where("certification_status = 'FINAL'"))
    assert final == _rows(_certified(*first).where("certification_status = 'FINAL'")) and final

    signed_off = {row[1:4] for row in final}
    want = final + Counter({row: n for row, n in _rows(_certified(*landed.values())).items() if row[1:4] not in signed_off})
    for run in ("close-2", "close-2", "close-3"):
        assert _rows(close.daily_close(spark, *landed.values(), wh, run)) == want
    fact = build.fact_from_raw(landed["source_updated_at"], landed["updated_at"]).select(*FACT.fieldNames())
    assert _rows(tables.read_table(spark, wh.fact, FACT)) == _rows(fact)
    assert Counter(r.run_id for r in tables.read_table(spark, wh.run_log, RUN_LOG).collect()) == Counter(["close-1", "close-2", "close-3"])


def test_every_settlement_row_is_accounted_for(spark, landed):
    settlements, journal, merchants = list(landed.values())[:3]
    versions = ledger.sign_amounts(staging.standardize_settlements(settlements))
    latest = {r.event_id: r for r in build.staged_settlements(settlements).collect()}
    fact = build.fact_from_raw(settlements, merchants)
    tieout = reconcile.tieout_from_sides(fact, build.entries_from_raw(journal))
    status = {tuple(r[c] for c in GRAIN): r.reconciliation_status for r in tieout.where("settlement_event_count > 0").collect()}
    cell = {r.event_id: (r.accounting_date, r.legal_entity, r.currency) for r in fact.collect()}

    want, seen = defaultdict(lambda: [0, 0]), set()
    for r in versions.collect():
        kept = latest[r.event_id]
        if r in seen:
            outcome = "REPEATED"
        elif any(r[c] != kept[c] for c in r.asDict() if c != "signed_net_amount"):
            outcome = "SUPERSEDED"
        elif r.event_id not in cell:
            outcome = "EXCLUDED"
        else:
            outcome = "UNCOUNTED" if r.signed_net_amount is None else status[cell[r.event_id]]
        seen.add(r)
        total = want[r.currency, outcome]
        total[0], total[1] = total[0] + 1, total[1] + (r.signed_net_amount or 0)

    amount = lambda df: df.withColumnRenamed("signed_net_amount", "amount")
    found = accounting.row_accounting(
        "SETTLEMENT", amount(versions), amount(ledger.sign_amounts(build.staged_settlements(settlements))),
        amount(fact.withColumn("posting_date", F.col("accounting_date"))), tieout, "settlement_event_count",
    )
    assert {(r.currency, r.outcome): [r.row_count, r.amount_total] for r in found.collect()} == want
    assert {outcome for _, outcome in want} >= {"REPEATED", "SUPERSEDED", "EXCLUDED", "UNCOUNTED", "SETTLEMENT_ONLY"}
