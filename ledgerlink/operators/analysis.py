"""Reports over the fact, the staged tables and the tie-out.

Each report aggregates first and joins small aggregates afterwards, so the
large side is reduced by partial aggregation before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlink.functions.hashing import join_digest
from ledgerlink.functions.rules import SETTLEMENT_SOURCE_ORDER, version_order
from ledgerlink.operators.reconcile import AMOUNT_VARIANCE, MATCHED, SETTLEMENT_ONLY
from ledgerlink.schemas import GRAIN, TOTAL


def _net(column: str = "signed_net_amount") -> Column:
    return F.coalesce(F.sum(column), F.lit(0)).cast(TOTAL)


# --- exception rates ----------------------------------------------------------


def daily_exception_rate(tieout: DataFrame) -> DataFrame:
    """Share of exception cells per posting date, in percent."""
    return (
        tieout.where(F.col("posting_date").isNotNull())
        .groupBy("posting_date")
        .agg(
            F.count(F.lit(1)).alias("total_rows"),
            F.count_if(F.col("reconciliation_status") != MATCHED).alias("exception_rows"),
        )
        .withColumn(
            "exception_pct",
            F.col("exception_rows").cast("double") * 100.0 / F.col("total_rows").cast("double"),
        )
    )


def rolling_exception_rate_anomaly(
    daily: DataFrame, days: int = 7, sigmas: float = 2.0, min_days: int = 2
) -> DataFrame:
    """Dates whose exception rate exceeds the mean plus ``sigmas`` sample
    deviations of the ``days`` days before them (dates with rows only).

    Each date's rate is sent to the ``days`` dates it is a baseline for and
    grouped there, so the baseline is an ordinary distributed aggregation
    instead of one window over the whole calendar.
    """
    offsets = F.sequence(F.lit(1), F.lit(days))
    baseline = (
        daily.select(
            F.explode(offsets).alias("_offset"), F.col("posting_date").alias("_from"), "exception_pct"
        )
        .select(F.date_add("_from", F.col("_offset")).alias("posting_date"), "exception_pct")
        .groupBy("posting_date")
        .agg(
            F.avg("exception_pct").alias("baseline_mean"),
            F.stddev_samp("exception_pct").alias("baseline_stddev"),
            F.count(F.lit(1)).alias("baseline_days"),
        )
    )
    return (
        daily.select("posting_date", "exception_pct")
        .join(baseline, "posting_date", "inner")
        .where(
            (F.col("baseline_days") >= min_days)
            & (
                F.col("exception_pct")
                > F.col("baseline_mean") + F.lit(sigmas) * F.col("baseline_stddev")
            )
        )
        .select("posting_date", "exception_pct", "baseline_mean", "baseline_stddev", "baseline_days")
    )


def close_status_by_entity(tieout: DataFrame) -> DataFrame:
    """Daily close summary per posting date and legal entity."""
    status = F.col("reconciliation_status")
    return tieout.groupBy("posting_date", "legal_entity").agg(
        F.count(F.lit(1)).alias("cell_count"),
        F.count_if(status == MATCHED).alias("matched_count"),
        (F.count(F.lit(1)) - F.count_if(status == MATCHED)).alias("exception_count"),
        F.count_if(F.col("investigation_priority") == "HIGH").alias("high_priority_count"),
        F.sum("absolute_variance").cast(TOTAL).alias("total_absolute_variance"),
        F.array_sort(F.collect_set("currency")).alias("currencies"),
    )


# --- drill-downs -------------------------------------------------------------


def exception_merchant_drilldown(tieout: DataFrame, fact: DataFrame) -> DataFrame:
    """Merchants behind each settlement-side exception cell.

    The fact is first totalled per cell and merchant (partial aggregation
    absorbs a hot merchant), then matched to the exception cells.
    """
    cells = tieout.where(
        F.col("reconciliation_status").isin(AMOUNT_VARIANCE, SETTLEMENT_ONLY)
        & F.col("posting_date").isNotNull()
        & F.col("legal_entity").isNotNull()
        & F.col("currency").isNotNull()
    ).select(*GRAIN, "settlement_net")
    by_merchant = fact.groupBy(
        F.col("accounting_date").alias("posting_date"), "legal_entity", "currency", "merchant_id"
    ).agg(F.count(F.lit(1)).alias("event_count"), _net().alias("signed_net_total"))
    return by_merchant.join(cells, list(GRAIN), "inner").select(
        *GRAIN,
        "merchant_id",
        "event_count",
        "signed_net_total",
        F.when(
            F.col("settlement_net") != 0,
            F.col("signed_net_total").cast("double") / F.col("settlement_net").cast("double"),
        ).alias("share_of_net"),
    )


def entity_restatement_impact(fact: DataFrame, as_of_events: DataFrame) -> DataFrame:
    """Per grain, how current-entity attribution differs from as-of attribution."""

    def totals(df: DataFrame, prefix: str) -> DataFrame:
        return df.groupBy(
            F.col("accounting_date").alias("posting_date"), "legal_entity", "currency"
        ).agg(_net().alias(f"{prefix}_net"), F.count(F.lit(1)).alias(f"{prefix}_events"))

    c = totals(fact, "current").withColumn("_c", F.lit(True)).alias("c")
    a = totals(as_of_events, "as_of").alias("a")
    on = [F.col(f"c.{k}").eqNullSafe(F.col(f"a.{k}")) for k in GRAIN]
    zero = F.lit(0).cast(TOTAL)

    def _side_key(k: str) -> Column:
        # NULL is a real grain value here, so take the key from the side present.
        return F.when(F.col("c._c").isNotNull(), F.col(f"c.{k}")).otherwise(F.col(f"a.{k}")).alias(k)

    joined = c.join(a, on, "full_outer").select(
        *[_side_key(k) for k in GRAIN],
        F.coalesce("c.current_net", zero).alias("current_net"),
        F.coalesce("a.as_of_net", zero).alias("as_of_net"),
        F.coalesce("c.current_events", F.lit(0).cast("bigint")).alias("current_events"),
        F.coalesce("a.as_of_events", F.lit(0).cast("bigint")).alias("as_of_events"),
    )
    return joined.where(
        (F.col("current_net") != F.col("as_of_net"))
        | (F.col("current_events") != F.col("as_of_events"))
    ).select(
        *GRAIN,
        "current_net",
        "as_of_net",
        (F.col("current_net") - F.col("as_of_net")).cast(TOTAL).alias("difference"),
        "current_events",
        "as_of_events",
    )


def pending_settlement_backlog(staged: DataFrame, merchants: DataFrame) -> DataFrame:
    """Events still PENDING in their latest version, per date, entity and currency."""
    pending = staged.where(F.col("status") == "PENDING").join(
        merchants.select("merchant_id", "legal_entity"), "merchant_id", "left"
    )
    return pending.groupBy("event_date", "legal_entity", "currency").agg(
        F.count(F.lit(1)).alias("pending_events"),
        _net("net_amount").alias("pending_net"),
        F.min("source_updated_at").alias("oldest_update"),
    )


def orphan_settlement_merchants(fact: DataFrame, merchants: DataFrame) -> DataFrame:
    """Final activity without a legal entity, per merchant, with the reason."""
    orphans = fact.where(F.col("legal_entity").isNull()).groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("event_count"), _net().alias("signed_net_total")
    )
    known = merchants.select("merchant_id").distinct().withColumn("_known", F.lit(True))
    reason = (
        F.when(F.col("merchant_id").isNull(), "NULL_MERCHANT_ID")
        .when(F.col("_known").isNull(), "UNKNOWN_MERCHANT")
        .otherwise("NULL_ENTITY")
    )
    return orphans.join(known, "merchant_id", "left").select(
        "merchant_id", reason.alias("reason"), "event_count", "signed_net_total"
    )


def entity_spelling_collisions(merchants: DataFrame, journal: DataFrame) -> DataFrame:
    """Entity names spelled more than one way across merchants and ledger lines."""
    spellings = (
        merchants.where(F.col("legal_entity").isNotNull())
        .select(F.col("legal_entity").alias("spelling"), F.lit(1).alias("m"), F.lit(0).alias("j"))
        .unionByName(
            journal.where(F.col("legal_entity").isNotNull()).select(
                F.col("legal_entity").alias("spelling"), F.lit(0).alias("m"), F.lit(1).alias("j")
            )
        )
        .groupBy("spelling")
        .agg(
            F.sum("m").cast("bigint").alias("merchant_rows"),
            F.sum("j").cast("bigint").alias("journal_rows"),
        )
        .withColumn("normalized_entity", F.trim(F.upper("spelling")))
    )
    variants = spellings.groupBy("normalized_entity").agg(F.count(F.lit(1)).alias("_variants"))
    return (
        spellings.join(variants.where(F.col("_variants") >= 2), "normalized_entity", "inner")
        .select("normalized_entity", "spelling", "merchant_rows", "journal_rows")
    )


def uncounted_amounts(fact: DataFrame, entries: DataFrame) -> DataFrame:
    """Cells that count rows whose amounts cannot be summed, per side."""
    settlement = (
        fact.where(F.col("signed_net_amount").isNull())
        .groupBy(F.col("accounting_date").alias("posting_date"), "legal_entity", "currency")
        .agg(F.count(F.lit(1)).alias("uncounted_rows"))
        .withColumn("side", F.lit("SETTLEMENT"))
    )
    gl = (
        entries.where(F.col("gl_net_amount").isNull())
        .groupBy(*GRAIN)
        .agg(F.count(F.lit(1)).alias("uncounted_rows"))
        .withColumn("side", F.lit("GL"))
    )
    return settlement.unionByName(gl).select(*GRAIN, "side", "uncounted_rows")


# --- arrival lateness --------------------------------------------------------


def _timed(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("accounting_date").isNotNull() & F.col("source_updated_at").isNotNull())


def lateness_profile(fact: DataFrame, window_days: int = 14) -> DataFrame:
    """Per accounting date: events, late ones, ones beyond the window, worst lag."""
    lag = F.datediff(F.to_date("source_updated_at"), F.col("accounting_date"))
    return (
        _timed(fact)
        .withColumn("_lag", lag)
        .groupBy("accounting_date")
        .agg(
            F.count(F.lit(1)).alias("event_count"),
            F.count_if(F.col("_lag") >= 1).alias("late_count"),
            F.count_if(F.col("_lag") > window_days).alias("beyond_window_count"),
            F.max("_lag").cast("int").alias("max_lag_days"),
        )
    )


def lag_seconds(start: str = "event_ts", end: str = "source_updated_at") -> Column:
    """Whole seconds from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("SECOND", F.col(start), F.col(end))


def approx_lateness_quantiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile arrival lag per date.

    ``percentile_approx`` keeps a bounded sketch per group and returns values
    seen in the data, with rank error about ``1 / accuracy`` of the group.
    """
    quantiles = F.percentile_approx(lag_seconds(), [0.5, 0.9, 0.99], accuracy)
    return (
        fact.where(
            F.col("accounting_date").isNotNull()
            & F.col("source_updated_at").isNotNull()
            & F.col("event_ts").isNotNull()
        )
        .groupBy("accounting_date")
        .agg(F.count(F.lit(1)).alias("event_count"), quantiles.alias("_q"))
        .select(
            "accounting_date",
            "event_count",
            F.col("_q")[0].cast("bigint").alias("p50_lag_seconds"),
            F.col("_q")[1].cast("bigint").alias("p90_lag_seconds"),
            F.col("_q")[2].cast("bigint").alias("p99_lag_seconds"),
        )
    )


def approx_daily_distinct_merchants(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Events and approximate distinct merchants per accounting date and entity."""
    return fact.groupBy("accounting_date", "legal_entity").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.approx_count_distinct("merchant_id", rsd).alias("distinct_merchants"),
    )


# --- version diagnostics -----------------------------------------------------

TIE_COLUMNS = ("currency", "event_type", "fee_amount", "gross_amount", "net_amount", "status")


def version_order_ties(standardized: DataFrame) -> DataFrame:
    """Events whose first versions under the source's own order tie yet differ.

    Only tied versions reach the distinct counts, which copy every row once per column.
    """
    distinct = standardized.select("event_id", *[c for c, _ in SETTLEMENT_SOURCE_ORDER], *TIE_COLUMNS).dropDuplicates()
    event = Window.partitionBy("event_id")
    ranked = distinct.withColumn("_rank", F.rank().over(event.orderBy(*version_order(SETTLEMENT_SOURCE_ORDER))))
    first = ranked.where(F.col("_rank") == 1).withColumn("_tied", F.count(F.lit(1)).over(event)).where(F.col("_tied") > 1)

    def values_differ(c: str) -> Column:
        distinct_values = F.count_distinct(F.col(c)) + F.max(F.col(c).isNull().cast("int"))
        return F.when(distinct_values > 1, F.lit(c))

    grouped = first.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("tied_versions"),
        F.array_compact(F.array(*[values_differ(c) for c in TIE_COLUMNS])).alias("_differ"),
    )
    return grouped.where(F.col("tied_versions") >= 2).select(
        "event_id", "tied_versions", F.array_sort("_differ").alias("differing_columns")
    )


def retracted_final_events(standardized: DataFrame, staged: DataFrame) -> DataFrame:
    """Events once FINAL whose latest version has another status or none."""
    finals = (
        standardized.where(F.col("status") == "FINAL")
        .groupBy("event_id")
        .agg(F.max("source_updated_at").alias("last_final_updated_at"))
    )
    latest = staged.where(F.col("status").isNull() | (F.col("status") != "FINAL")).select(
        "event_id",
        F.col("status").alias("latest_status"),
        F.col("source_updated_at").alias("latest_updated_at"),
    )
    return finals.join(latest, "event_id", "inner").select(
        "event_id", "last_final_updated_at", "latest_status", "latest_updated_at"
    )


def late_corrections_outside_window(before: DataFrame, after: DataFrame, cutoff) -> DataFrame:
    """Fact rows new or changed by a refresh on dates before the tie-out window.

    A row counts when its ``(event_id, record_hash)`` pair is not in the fact
    before the refresh and its accounting date is before ``cutoff``.
    """
    hashed = lambda fact: fact.withColumn("_record", join_digest("record_hash"))
    known = hashed(before).select("event_id", "_record")
    return (
        hashed(after.where(F.col("accounting_date") < F.lit(cutoff)))
        .join(known, ["event_id", "_record"], "left_anti")
        .select(
            "event_id", "accounting_date", "legal_entity", "currency",
            "signed_net_amount", "source_updated_at",
        )
    )
