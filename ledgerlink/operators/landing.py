"""Which version of a record was the latest on each day, from the times its versions landed.

A table of versions with the days on which each was current answers questions
about every past day at once, where building each day anew would read all data
as often as there are days.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlink.functions.rules import JOURNAL_VERSION_ORDER, SETTLEMENT_VERSION_ORDER, version_order
from ledgerlink.operators import ledger
from ledgerlink.operators.staging import latest_version
from ledgerlink.schemas import GRAIN, TOTAL


def versions_by_day(
    versions: DataFrame, key: str, order: list[Column], landed_at: str, start: dt.date, end: dt.date
) -> DataFrame:
    """The latest version per key and day, with ``first_day`` and ``last_day`` on which it was the latest.

    ``landed_at`` must lead the version order. Days before ``start`` count as
    ``start``; versions that land after ``end``, or never, are left out. A
    version that another replaced on the same day was never the latest at the end of a day.
    """
    day = F.to_date(landed_at)
    landed = versions.where(day <= F.lit(end)).withColumn("first_day", F.greatest(day, F.lit(start)))
    daily = latest_version(landed, [key, "first_day"], order)
    following = F.lead("first_day").over(Window.partitionBy(key).orderBy("first_day"))
    return daily.withColumn("last_day", F.coalesce(F.date_sub(following, 1), F.lit(end)))


def settlements_by_day(standardized: DataFrame, merchants: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Signed final events with their merchants' current entity, for the days on which they counted."""
    daily = versions_by_day(
        standardized, "event_id", version_order(SETTLEMENT_VERSION_ORDER), "source_updated_at", start, end
    )
    return ledger.sign_amounts(ledger.attach_entity(ledger.final_events(daily), merchants))


def entries_by_day(standardized: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Merchant payable journal lines, for the days on which they counted."""
    daily = versions_by_day(standardized, "je_id", version_order(JOURNAL_VERSION_ORDER), "created_at", start, end)
    return ledger.net_payable(daily)


def _daily_changes(rows: DataFrame, date: str, amount: str, side: str, end: dt.date) -> DataFrame:
    """How each cell's net and count change on a day, on one side, from rows with the days on which they counted."""
    cell = [F.col(date).alias("posting_date"), "legal_entity", "currency"]
    value = F.coalesce(amount, F.lit(0).cast(TOTAL)).cast(TOTAL)
    comes = F.struct(F.col("first_day").alias("day"), value.alias("net"), F.lit(1).cast("long").alias("count"))
    goes = F.struct(F.date_add("last_day", 1).alias("day"), (-value).cast(TOTAL).alias("net"), F.lit(-1).cast("long").alias("count"))
    changes = rows.select(*cell, F.inline(F.array(comes, goes))).where(F.col("day") <= F.lit(end))
    zero = {"settlement": (F.lit(0).cast(TOTAL), F.lit(0).cast("long"))} | {"gl": (F.lit(0).cast(TOTAL), F.lit(0).cast("long"))}
    zero[side] = (F.col("net"), F.col("count"))
    return changes.select(*GRAIN, "day", *[c.alias(f"{s}_{n}") for s, both in zero.items() for n, c in zip(("net", "count"), both, strict=True)])


def cells_by_day(settlements: DataFrame, entries: DataFrame, end: dt.date) -> DataFrame:
    """Totals, counts and activity flags of every tie-out cell, for the days ``from_day`` to ``to_day`` on which they held.

    The inputs come from ``settlements_by_day`` and ``entries_by_day``.
    A cell's totals change only on days on which a version lands, so summing these
    changes up gives its state on every day without building any day's tie-out.
    A cell without a date, entity or currency has a row per side, as its sides never meet.
    """
    sums = [f"{side}_{n}" for side in ("settlement", "gl") for n in ("net", "count")]
    changes = _daily_changes(settlements, "accounting_date", "signed_net_amount", "settlement", end).unionByName(
        _daily_changes(entries, "posting_date", "gl_net_amount", "gl", end)
    )
    daily = changes.groupBy(*GRAIN, "day").agg(*[F.sum(c).alias(c) for c in sums])
    cell = Window.partitionBy(*GRAIN).orderBy("day")
    states = daily.select(
        *GRAIN, F.col("day").alias("from_day"),
        F.coalesce(F.date_sub(F.lead("day").over(cell), 1), F.lit(end)).alias("to_day"),
        *[F.sum(c).over(cell).cast(TOTAL if c.endswith("net") else "long").alias(c) for c in sums],
    )

    no_money, none, dated = F.lit(0).cast(TOTAL), F.lit(0).cast("long"), F.col("posting_date").isNotNull()
    events, lines = F.col("settlement_count"), F.col("gl_count")

    def row(net: Column, gl: Column, settled: Column, posted: Column, n_events: Column, n_lines: Column) -> Column:
        return F.struct(
            net.alias("settlement_net"), gl.alias("gl_net"), settled.alias("has_settlement_activity"), posted.alias("has_gl_activity"),
            n_events.alias("settlement_event_count"), n_lines.alias("gl_entry_count"),
        )

    both = F.when((events > 0) | (lines > 0), row(F.col("settlement_net"), F.col("gl_net"), events > 0, lines > 0, events, lines))
    settled = F.when(events > 0, row(F.col("settlement_net"), no_money, dated, F.lit(False), events, none))
    posted = F.when(lines > 0, row(no_money, F.col("gl_net"), F.lit(False), dated, none, lines))
    whole = reduce(Column.__and__, [F.col(c).isNotNull() for c in GRAIN])
    rows = F.when(whole, F.array(both)).otherwise(F.array(settled, posted))
    return states.select(*GRAIN, "from_day", "to_day", F.inline(F.filter(rows, lambda r: r.isNotNull())))
