"""Follow-up of exceptions against plain loops and daily builds, on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from ledgerlink.operators import followup, landing, staging
from ledgerlink.plans import build
from ledgerlink.plans.warehouse import landed_before
from tests import rows as R

CELLS = (
    "posting_date date, legal_entity string, currency string, settlement_net decimal(38,2), gl_net decimal(38,2), "
    "variance decimal(38,2), reconciliation_status string"
)


def _day(n: int) -> dt.date:
    return R.D0 + dt.timedelta(days=n)


@pytest.fixture(scope="module")
def cells(spark):
    rng = random.Random(11)
    rows = []
    for entity in ("A", "a", None):
        for currency in ("USD", "EUR"):
            for n in range(90):
                if rng.random() < 0.8:
                    variance = Decimal(rng.choice([0, 1, -1, 1, -1, 2, -2, 5]))
                    rows.append((_day(n), entity, currency, 10 + variance, Decimal(10), variance, "MATCHED" if not variance else "AMOUNT_VARIANCE"))
    rows.append((None, "A", "USD", Decimal(1), Decimal(0), Decimal(1), "AMOUNT_VARIANCE"))
    return rows


@pytest.mark.parametrize("reach", [14, 2])
def test_timing_differences_equal_a_greedy_walk(spark, cells, reach):
    rows = sorted((r for r in cells if None not in r[:3] and r[5]), key=lambda r: r[0])
    taken, want = set(), set()
    for i, a in enumerate(rows):
        if i in taken:
            continue
        for k in range(i + 1, len(rows)):
            b = rows[k]
            if k not in taken and b[1:3] == a[1:3] and b[5] == -a[5] and 1 <= (b[0] - a[0]).days <= reach:
                taken |= {i, k}
                want.add((*a[1:3], a[0], b[0], a[5], (b[0] - a[0]).days))
                break
    found = followup.timing_differences(spark.createDataFrame(cells, CELLS).repartition(4), reach).collect()
    assert len(found) == len(want) > 20 and {tuple(r) for r in found} == want


def test_balances_roll_forward(spark, cells):
    found = followup.payable_balance_rollforward(spark.createDataFrame(cells, CELLS)).collect()
    balance = defaultdict(lambda: [0, 0])
    want = set()
    for day, entity, currency, settled, posted, *_ in sorted((r for r in cells if None not in r[:3]), key=lambda r: r[0]):
        b = balance[entity, currency]
        opening = b[0] - b[1]
        b[0], b[1] = b[0] + settled, b[1] + posted
        want.add((day, entity, currency, opening, settled, posted, *b, b[0] - b[1]))
    assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_exception_ages_equal_daily_builds(spark):
    rng = random.Random(5)
    at = lambda: rng.choice([None, *[R.T0 + dt.timedelta(days=rng.randint(-2, 6), hours=n) for n in range(9)]])
    events = R.settlements(spark, *[
        {"event_id": f"e{rng.randint(0, 14)}", "event_ts": rng.choice([None, R.T0, R.T0 + dt.timedelta(days=1)]), "source_updated_at": at(),
         "net_amount": rng.choice([None, 5, 10]), "status": rng.choice(["FINAL", "FINAL", "PENDING"]), "currency": rng.choice(["USD", None]),
         "event_type": rng.choice(["SETTLED", "REVERSED", "OTHER"])}
        for _ in range(60)
    ])
    lines = R.journal(spark, *[
        {"je_id": f"j{rng.randint(0, 9)}", "posting_date": rng.choice([None, _day(0), _day(1)]), "created_at": at(), "credit": rng.choice([None, 5, 10]),
         "account": rng.choice([2100, 2100, 4000]), "currency": rng.choice(["USD", None])}
        for _ in range(40)
    ])
    end = _day(5)
    seen = defaultdict(list)
    for n in range(6):
        cut = dt.datetime.combine(_day(n + 1), dt.time())
        tieout = build.tieout_from_raw(landed_before(events, "source_updated_at", cut), landed_before(lines, "created_at", cut), R.merchants(spark))
        for r in tieout.where("reconciliation_status <> 'MATCHED'").collect():
            seen[r.posting_date, r.legal_entity, r.currency].append((_day(n), r.absolute_variance))
    want = {(*cell, min(d)[0], max(d)[0], len({x for x, _ in d}), max(v for _, v in d), max(d)[0] == end) for cell, d in seen.items()}

    settled = landing.settlements_by_day(staging.standardize_settlements(events), build.staged_merchants(R.merchants(spark)), _day(0), end)
    posted = landing.entries_by_day(staging.standardize_journal(lines), _day(0), end)
    found = followup.exception_ageing(settled, posted, end).collect()
    assert len(found) == len(want) > 3 and {tuple(r) for r in found} == want


def test_merchants_are_ranked_by_their_exceptions(spark):
    event = lambda i, merchant, day, amount: {"event_id": f"e{i}", "merchant_id": merchant, "event_ts": R.T0 + dt.timedelta(days=day), "net_amount": amount}
    events = R.settlements(spark, event(1, "m1", 0, 10), event(2, "m1", 1, 3), event(3, "m2", 1, 4), event(4, None, 2, None), event(5, "m3", 0, 0))
    merchants = R.merchants(spark, *[{"merchant_id": f"m{i}"} for i in (1, 2, 3)])
    tieout = build.tieout_from_raw(events, R.journal(spark, {"je_id": "j"}), merchants)
    found = followup.merchant_exception_history(build.fact_from_raw(events, merchants), tieout).collect()
    assert {r.merchant_id: tuple(r)[1:] for r in found} == {
        "m1": (2, 1, 0.5, [_day(1)], 3, 1), "m2": (1, 1, 1.0, [_day(1)], 4, 1), None: (1, 1, 1.0, [_day(2)], 0, 1),
    }


def test_open_items_and_later_changes_of_certified_cells(spark):
    events = R.settlements(spark, {"event_id": "a"}, {"event_id": "b", "currency": "EUR"}, {"event_id": "c", "currency": None})
    tieout = build.tieout_from_raw(events, R.journal(spark, {"je_id": "j"}), R.merchants(spark))
    approvals = spark.createDataFrame([(R.D0, "ENT_A")] * 2, "posting_date date, legal_entity string")
    resolution = "posting_date date, legal_entity string, currency string, resolution_code string, resolved_at timestamp_ntz"
    reopened = spark.createDataFrame([(R.D0, "ENT_A", "EUR", "REOPENED", R.T0)], resolution)
    found = followup.unresolved_exceptions(tieout, approvals, reopened, _day(3)).collect()
    assert {r.currency: (r.resolution_state, r.period_approved, r.age_days) for r in found} == {"EUR": ("REOPENED", True, 3), None: ("NONE", True, 3)}

    from ledgerlink.operators.certification import certify_periods

    certified = certify_periods(tieout, approvals, reopened)
    assert followup.certified_cell_changes(certified, tieout).isEmpty()
    (gone,) = followup.certified_cell_changes(certified, tieout.limit(0)).collect()
    assert tuple(gone) == (R.D0, "ENT_A", "USD", 0, 0, -10, -10, -1, -1)
