"""Follow-up of exceptions: pairs that cancel out, age, open items, merchants and balances."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlink.operators.certification import settled_cells
from ledgerlink.operators.landing import cells_by_day
from ledgerlink.operators.reconcile import MATCHED, classify_variance
from ledgerlink.schemas import GRAIN, TOTAL

FIGURES = ("settlement_net", "gl_net", "settlement_event_count", "gl_entry_count")


def _same(left: str, right: str, columns) -> Column:
    return reduce(Column.__and__, [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in columns])


def _whole_grain() -> Column:
    return reduce(Column.__and__, [F.col(c).isNotNull() for c in GRAIN])


def timing_differences(tieout: DataFrame, max_days: int = 14) -> DataFrame:
    """Exceptions of one entity and currency that cancel each other on a later date, one row per pair.

    In date order, every variance that has no partner yet takes the earliest
    later one of exactly the opposite amount, up to ``max_days`` later, that has
    none either. Only variances of one size can pair, and each size has at most one per
    posting date, so the dates walked through together are bounded by the calendar.
    """
    nothing = F.array().cast("array<struct<day:date,amount:decimal(38,2)>>")
    pairs = F.array().cast("array<struct<first_date:date,second_date:date,first_variance:decimal(38,2)>>")

    def pair_up(state: Column, item: Column) -> Column:
        # The waiting variances all have the same sign, so the oldest decides.
        waiting = F.filter(state["waiting"], lambda w: F.date_diff(item["day"], w["day"]) <= max_days)
        oldest = F.get(waiting, F.lit(0))
        pairs_off = F.coalesce(oldest["amount"] == -item["amount"], F.lit(False))
        pair = F.struct(oldest["day"].alias("first_date"), item["day"].alias("second_date"), oldest["amount"].alias("first_variance"))
        return F.struct(
            F.when(pairs_off, F.slice(waiting, 2, F.greatest(F.size(waiting), F.lit(1)))).otherwise(F.concat(waiting, F.array(item))).alias("waiting"),
            F.when(pairs_off, F.concat(state["pairs"], F.array(pair))).otherwise(state["pairs"]).alias("pairs"),
        )

    items = F.struct(F.col("posting_date").alias("day"), F.col("variance").alias("amount"))
    open_items = tieout.where(_whole_grain() & (F.col("variance") != 0))
    by_size = open_items.groupBy("legal_entity", "currency", F.abs("variance").alias("size")).agg(F.sort_array(F.collect_list(items)).alias("items"))
    start = F.struct(nothing.alias("waiting"), pairs.alias("pairs"))
    found = by_size.where(F.size("items") > 1).select("legal_entity", "currency", F.inline(F.aggregate("items", start, pair_up, lambda s: s["pairs"])))
    return found.select(
        "legal_entity", "currency", "first_date", "second_date", "first_variance",
        F.date_diff("second_date", "first_date").alias("days_apart"),
    )


def exception_ageing(settlements: DataFrame, entries: DataFrame, end: dt.date) -> DataFrame:
    """When each cell that ever was an exception was one, from rows with the days on which they counted.

    The inputs come from ``landing.settlements_by_day`` and ``entries_by_day``.
    """
    open_rows = classify_variance(cells_by_day(settlements, entries, end)).where(F.col("reconciliation_status") != MATCHED)
    spans = open_rows.groupBy(*GRAIN, "from_day", "to_day").agg(F.max("absolute_variance").alias("absolute_variance"))
    return spans.groupBy(*GRAIN).agg(
        F.min("from_day").alias("first_exception_day"),
        F.max("to_day").alias("last_exception_day"),
        F.sum(F.date_diff("to_day", "from_day") + 1).cast("long").alias("exception_days"),
        F.max("absolute_variance").alias("greatest_absolute_variance"),
        (F.max("to_day") == F.lit(end)).alias("open_at_end"),
    )


def certified_cell_changes(certified: DataFrame, current: DataFrame) -> DataFrame:
    """Certified cells whose figures would be others today, with the difference to book in an open period.

    ``certified`` is a tie-out whose FINAL rows count, ``current`` the tie-out of
    today's data. A certified cell that has gone counts as 0 in every figure.
    """
    final = certified.where(F.col("certification_status") == "FINAL").alias("old")
    joined = final.join(current.alias("new"), _same("old", "new", GRAIN), "left")
    now = {c: F.coalesce(F.col(f"new.{c}"), F.lit(0)) for c in (*FIGURES, "variance")}
    changed = reduce(Column.__or__, [now[c] != F.col(f"old.{c}") for c in FIGURES])
    change = lambda c, kind: (now[c] - F.col(f"old.{c}")).cast(kind)
    return joined.where(changed).select(
        *[F.col(f"old.{c}") for c in GRAIN],
        F.col("old.variance").alias("certified_variance"),
        now["variance"].cast(TOTAL).alias("current_variance"),
        change("settlement_net", TOTAL).alias("settlement_net_change"),
        change("gl_net", TOTAL).alias("gl_net_change"),
        change("settlement_event_count", "long").alias("settlement_event_change"),
        change("gl_entry_count", "long").alias("gl_entry_change"),
    )


def unresolved_exceptions(tieout: DataFrame, approvals: DataFrame, resolutions: DataFrame, as_of: dt.date) -> DataFrame:
    """Exceptions without a settled resolution, which block certification, with their age in days."""
    open_rows = tieout.where(F.col("reconciliation_status") != MATCHED).alias("t")
    known = resolutions.select(*GRAIN).distinct().withColumn("reopened", F.lit(True))
    days = approvals.select("posting_date", "legal_entity").distinct().withColumn("approved", F.lit(True))
    return (
        open_rows.join(settled_cells(resolutions), list(GRAIN), "left_anti")
        .join(known, list(GRAIN), "left")
        .join(days, ["posting_date", "legal_entity"], "left")
        .select(
            *GRAIN, "settlement_event_count", "gl_entry_count", "variance", "reconciliation_status",
            "investigation_priority",
            F.when(F.col("reopened"), "REOPENED").otherwise("NONE").alias("resolution_state"),
            F.coalesce("approved", F.lit(False)).alias("period_approved"),
            F.date_diff(F.lit(as_of), "posting_date").alias("age_days"),
        )
    )


def merchant_exception_history(fact: DataFrame, tieout: DataFrame) -> DataFrame:
    """Per merchant, which of the cells it contributed to were exceptions, ranked by their number.

    Events are summed up per merchant and cell before they meet the tie-out,
    and ranks come from the few distinct numbers of exceptions, so neither a busy
    merchant nor the ranking gathers rows in one task.
    """
    shares = fact.groupBy("merchant_id", F.col("accounting_date").alias("posting_date"), "legal_entity", "currency").agg(
        F.coalesce(F.sum("signed_net_amount"), F.lit(0)).cast(TOTAL).alias("net")
    )
    cells = tieout.where("settlement_event_count > 0").select(*GRAIN, (F.col("reconciliation_status") != MATCHED).alias("open"))
    joined = shares.alias("s").join(cells.alias("t"), _same("s", "t", GRAIN)).select("s.*", "open")
    history = joined.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("cell_count"),
        F.count_if("open").alias("exception_cell_count"),
        F.sort_array(F.collect_set(F.when(F.col("open"), F.col("posting_date")))).alias("exception_dates"),
        F.sum(F.when(F.col("open"), F.col("net"))).cast(TOTAL).alias("exception_net"),
    ).where("exception_cell_count > 0")
    numbers = history.groupBy("exception_cell_count").agg(F.count(F.lit(1)).alias("merchants"))
    above = F.sum("merchants").over(Window.orderBy(F.desc("exception_cell_count")).rowsBetween(Window.unboundedPreceding, -1))
    ranks = numbers.select("exception_cell_count", (F.coalesce(above, F.lit(0)) + 1).cast("long").alias("follow_up_rank"))
    return history.join(ranks, "exception_cell_count").select(
        "merchant_id", "cell_count", "exception_cell_count",
        (F.col("exception_cell_count") / F.col("cell_count")).alias("exception_share"),
        "exception_dates", "exception_net", "follow_up_rank",
    )


def payable_balance_rollforward(tieout: DataFrame) -> DataFrame:
    """Running balances of both sides per entity and currency, so that timing breaks cancel out and lasting ones remain."""
    order = Window.partitionBy("legal_entity", "currency").orderBy("posting_date")
    running = lambda c: F.sum(c).over(order).cast(TOTAL)
    closing = (running("settlement_net") - running("gl_net")).cast(TOTAL)
    own = (F.col("settlement_net") - F.col("gl_net")).cast(TOTAL)
    return tieout.where(_whole_grain()).select(
        *GRAIN, (closing - own).cast(TOTAL).alias("opening_difference"), "settlement_net", "gl_net",
        running("settlement_net").alias("settlement_balance"), running("gl_net").alias("gl_balance"),
        closing.alias("closing_difference"),
    )
