"""Data controls: each returns violating rows, and contracts return one result per check.

A control never fails the job: business variances are data. Contract runs
fold every row-level check on a table (NULL counts, out-of-list values) into
a single aggregation, so a table is scanned once however many checks it has,
plus one grouping per uniqueness check.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlink.functions.hashing import join_digest
from ledgerlink.operators.reconcile import (
    AMOUNT_VARIANCE,
    CERTIFICATION_STATUSES,
    GL_ONLY,
    MATCHED,
    PRIORITIES,
    RECONCILIATION_STATUSES,
    SETTLEMENT_ONLY,
    TIEOUT_COLUMNS,
    VARIANCE_DIRECTIONS,
    VARIANCE_STATUSES,
)
from ledgerlink.schemas import GRAIN, MONEY, SOURCE_TIMEZONE

ERROR = "error"
WARN = "warn"
RESULT_COLUMNS = ("table_name", "check_name", "column_name", "severity", "failures", "status")

# Accepted event types and statuses of the settlement extract.
EVENT_TYPES = ("SETTLED", "REVERSED", "ADJUSTED", "CHARGEBACK")
SETTLEMENT_STATUSES = ("PENDING", "FINAL")
MATERIAL_VARIANCE = 1000
MAX_EXCEPTION_PCT = 50
FRESHNESS_WARN_DAYS = 90


# --- single controls: the violating rows ------------------------------------


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` found in more than one row, with counts."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_accepted_values(df: DataFrame, column: str, values) -> DataFrame:
    """Values outside ``values`` (exact comparison) with counts; NULL passes."""
    return (
        df.where(~F.col(column).isin(*values))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def check_unique_combination(df: DataFrame, columns) -> DataFrame:
    """Tuples of ``columns`` found in more than one row; NULLs form groups."""
    return (
        df.groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
    )


def status_consistency_rules() -> Column:
    """True for a tie-out row whose statuses contradict its variance and flags."""
    v = F.col("variance")
    vs = F.col("variance_status")
    rs = F.col("reconciliation_status")
    s = F.col("has_settlement_activity")
    g = F.col("has_gl_activity")
    return (
        ((v == 0) & (vs != "PASS"))
        | ((v != 0) & (vs != "FAIL"))
        | ((s == F.lit(False)) & (g == F.lit(True)) & (rs != GL_ONLY))
        | ((s == F.lit(True)) & (g == F.lit(False)) & (rs != SETTLEMENT_ONLY))
        | ((s == F.lit(True)) & (g == F.lit(True)) & (v == 0) & (rs != MATCHED))
        | ((s == F.lit(True)) & (g == F.lit(True)) & (v != 0) & (rs != AMOUNT_VARIANCE))
    )


def check_status_consistency(tieout: DataFrame) -> DataFrame:
    """Tie-out rows breaking any of the six status rules; empty when correct."""
    return tieout.where(status_consistency_rules()).select(*TIEOUT_COLUMNS)


MATERIAL_COLUMNS = GRAIN + (
    "settlement_net", "gl_net", "variance", "absolute_variance",
    "settlement_event_count", "gl_entry_count",
)


def check_material_variance(tieout: DataFrame, threshold=MATERIAL_VARIANCE) -> DataFrame:
    """Cells whose absolute variance is above ``threshold`` (warns only)."""
    return tieout.where(F.col("absolute_variance") > F.lit(threshold)).select(*MATERIAL_COLUMNS)


def check_materiality_by_entity(
    tieout: DataFrame, thresholds: DataFrame, default=MATERIAL_VARIANCE
) -> DataFrame:
    """Cells above their entity and currency's threshold, else ``default``.

    Thresholds are reduced to one row per entity and currency before the
    lookup, so a repeated row cannot multiply cells.
    """
    limits = thresholds.groupBy("legal_entity", "currency").agg(
        F.max("threshold").cast(MONEY).alias("_threshold")
    )
    t = tieout.alias("t")
    m = limits.alias("m")
    on = (F.col("t.legal_entity") == F.col("m.legal_entity")) & (
        F.col("t.currency") == F.col("m.currency")
    )
    joined = t.join(m, on, "left").select(
        *[F.col(f"t.{c}") for c in MATERIAL_COLUMNS],
        F.coalesce(F.col("m._threshold"), F.lit(default).cast(MONEY)).alias("threshold"),
    )
    return joined.where(F.col("absolute_variance") > F.col("threshold"))


def check_exception_rate(tieout: DataFrame, max_pct=MAX_EXCEPTION_PCT) -> DataFrame:
    """One row when more than ``max_pct`` percent of cells are exceptions.

    The test compares exact integers (100 * exceptions > max_pct * rows); the
    reported share is rounded to two places. An empty tie-out passes.
    """
    summary = tieout.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("reconciliation_status") != MATCHED).alias("exception_rows"),
    )
    return summary.where(
        (F.col("total_rows") > 0)
        & (F.col("exception_rows") * 100 > F.col("total_rows") * F.lit(max_pct))
    ).select(
        "total_rows",
        "exception_rows",
        F.round(
            F.col("exception_rows").cast("double") * 100.0 / F.col("total_rows").cast("double"), 2
        ).alias("exception_pct"),
        F.lit(max_pct).cast("int").alias("threshold_pct"),
    )


def check_freshness(
    sources, as_of: dt.datetime, warn_days: int = FRESHNESS_WARN_DAYS
) -> DataFrame:
    """One row per source: newest change time and ``warn`` when too old or absent.

    ``sources`` is a list of ``(source_name, DataFrame, loaded_at_column)``.
    """
    bound = as_of - dt.timedelta(days=warn_days)
    out = None
    for name, df, column in sources:
        row = df.agg(F.max(column).alias("max_loaded_at")).select(
            F.lit(name).alias("source_name"),
            F.lit(column).alias("loaded_at_column"),
            "max_loaded_at",
            F.when(
                F.col("max_loaded_at").isNull()
                | (F.col("max_loaded_at") < F.lit(bound).cast("timestamp_ntz")),
                WARN,
            )
            .otherwise("pass")
            .alias("status"),
        )
        out = row if out is None else out.unionByName(row)
    return out


# --- contract runs: one result row per check --------------------------------


def _status(failures: Column, severity: Column) -> Column:
    return (
        F.when(failures == 0, "pass")
        .when(severity == ERROR, "fail")
        .otherwise("warn")
    )


def _results(table: str, checks: list[tuple[str, str | None, str]], counts: DataFrame) -> DataFrame:
    """Turn a one-row frame of counts (one column per check) into result rows."""
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(check).alias("check_name"),
                    F.lit(column).cast("string").alias("column_name"),
                    F.lit(severity).alias("severity"),
                    F.col(f"_c{i}").cast("bigint").alias("failures"),
                )
                for i, (check, column, severity) in enumerate(checks)
            ]
        )
    )
    return (
        counts.select(rows.alias("r"))
        .select(F.lit(table).alias("table_name"), "r.*")
        .withColumn("status", _status(F.col("failures"), F.col("severity")))
        .select(*RESULT_COLUMNS)
    )


def contract_results(
    df: DataFrame,
    table: str,
    not_null=(),
    unique=(),
    accepted: dict | None = None,
    severity: str = ERROR,
    folded=(),
    hashes=(),
) -> DataFrame:
    """Results of the declared checks of one table.

    Failures: rows with NULL for not_null; distinct non-NULL values in more
    than one row for unique; distinct non-NULL values outside the list for
    accepted_values. ``folded`` adds ``(check, column, severity, failures)``
    checks whose failure count is an aggregate expression, computed in the
    same pass as the row-level checks. Unique columns named in ``hashes`` hold
    long hashes, which are grouped by a quarter of their bytes.
    """
    accepted = accepted or {}
    checks: list[tuple[str, str | None, str]] = []
    aggs: list[Column] = []
    for c in not_null:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_c{len(checks)}"))
        checks.append(("not_null", c, severity))
    for c, values in accepted.items():
        outside = F.when(~F.col(c).isin(*values), F.col(c))
        aggs.append(F.count_distinct(outside).alias(f"_c{len(checks)}"))
        checks.append(("accepted_values", c, severity))
    for check, column, level, failures in folded:
        aggs.append(failures.alias(f"_c{len(checks)}"))
        checks.append((check, column, level))
    out = _results(table, checks, df.agg(*aggs)) if checks else None
    for c in unique:
        values = df.select(join_digest(c).alias(c)) if c in hashes else df
        dup = check_unique(values, c).agg(F.count(F.lit(1)).alias("_c0"))
        one = _results(table, [("unique", c, severity)], dup)
        out = one if out is None else out.unionByName(one)
    return out


def source_contract(settlements: DataFrame, journal: DataFrame, merchants: DataFrame) -> DataFrame:
    """The raw source contract: required columns, unique ids, accepted codes."""
    return (
        contract_results(
            settlements,
            "settlement_events",
            not_null=("event_id", "settlement_id", "merchant_id", "event_type", "status",
                      "currency", "source_updated_at"),
            accepted={"event_type": EVENT_TYPES, "status": SETTLEMENT_STATUSES},
        )
        .unionByName(
            contract_results(
                journal,
                "journal_entries",
                not_null=("je_id", "posting_date", "account", "entity", "currency", "created_at"),
                unique=("je_id",),
            )
        )
        .unionByName(
            contract_results(
                merchants,
                "merchants",
                not_null=("merchant_id", "legal_entity", "country", "updated_at"),
                unique=("merchant_id",),
            )
        )
    )


def staging_contract(settlements: DataFrame, journal: DataFrame, merchants: DataFrame) -> DataFrame:
    """The staging contract over the three staged (deduplicated) tables."""
    tz = {"source_timezone": (SOURCE_TIMEZONE,)}
    return (
        contract_results(
            settlements,
            "stage_settlement_events",
            not_null=("event_id", "settlement_id", "merchant_id", "event_type", "event_ts",
                      "event_ts_utc", "event_date", "gross_amount", "fee_amount", "net_amount",
                      "currency", "status", "source_updated_at", "source_updated_at_utc",
                      "source_timezone", "source_relation"),
            unique=("event_id",),
            accepted={"event_type": EVENT_TYPES, "status": SETTLEMENT_STATUSES, **tz},
        )
        .unionByName(
            contract_results(
                journal,
                "stage_journal_entries",
                not_null=("je_id", "posting_date", "account", "legal_entity", "currency",
                          "created_at_utc", "source_timezone", "source_relation"),
                unique=("je_id",),
                accepted=tz,
            )
        )
        .unionByName(
            contract_results(
                merchants,
                "stage_merchants",
                not_null=("merchant_id", "legal_entity", "country", "updated_at_utc",
                          "source_timezone", "source_relation"),
                unique=("merchant_id",),
                accepted=tz,
            )
        )
    )


def fact_contract(fact: DataFrame) -> DataFrame:
    """The settlement fact contract."""
    return contract_results(
        fact,
        "settlement_fact",
        not_null=("settlement_event_key", "event_id", "settlement_id", "merchant_id",
                  "legal_entity", "accounting_date", "currency", "signed_net_amount",
                  "record_hash"),
        unique=("settlement_event_key", "event_id"),
        hashes=("settlement_event_key",),
    )


TIEOUT_OPTIONAL = (
    "variance_pct_of_gl", "settlement_min_event_ts", "settlement_max_event_ts",
    "gl_min_created_at", "gl_max_created_at", "latest_settlement_source_updated_at",
    "latest_gl_created_at",
)


def tieout_contract(tieout: DataFrame, table: str = "merchant_payable_tieout") -> DataFrame:
    """The tie-out contract, including the custom reconciliation controls.

    The status rules, materiality and exception-rate controls are aggregate
    counts, so they share the single pass of the row-level checks; only the
    two uniqueness checks group the table.
    """
    rows = F.count(F.lit(1))
    exceptions = F.count_if(F.col("reconciliation_status") != MATCHED)
    rate_alert = F.when(
        (rows > 0) & (exceptions * 100 > rows * F.lit(MAX_EXCEPTION_PCT)), 1
    ).otherwise(0)
    base = contract_results(
        tieout,
        table,
        not_null=tuple(c for c in TIEOUT_COLUMNS if c not in TIEOUT_OPTIONAL),
        unique=("tieout_key",),
        accepted={
            "variance_direction": VARIANCE_DIRECTIONS,
            "variance_status": VARIANCE_STATUSES,
            "reconciliation_status": RECONCILIATION_STATUSES,
            "investigation_priority": PRIORITIES,
            "certification_status": CERTIFICATION_STATUSES,
        },
        folded=[
            ("valid_reconciliation_status", None, ERROR, F.count_if(status_consistency_rules())),
            ("no_material_variance", None, WARN,
             F.count_if(F.col("absolute_variance") > F.lit(MATERIAL_VARIANCE))),
            ("exception_rate_anomaly", None, WARN, rate_alert),
        ],
    )
    duplicated = check_unique_combination(tieout, GRAIN).agg(F.count(F.lit(1)).alias("_c0"))
    return base.unionByName(
        _results(table, [("unique_combination", ",".join(GRAIN), ERROR)], duplicated)
    )


def freshness_results(freshness: DataFrame) -> DataFrame:
    """Freshness rows in the contract result shape (severity warn)."""
    failures = F.when(F.col("status") == WARN, 1).otherwise(0).cast("bigint")
    return freshness.select(
        F.col("source_name").alias("table_name"),
        F.lit("freshness").alias("check_name"),
        F.col("loaded_at_column").alias("column_name"),
        F.lit(WARN).alias("severity"),
        failures.alias("failures"),
        F.when(failures == 0, "pass").otherwise(WARN).alias("status"),
    )


# --- raw-extract reports -----------------------------------------------------

REQUIRED_SETTLEMENT_COLUMNS = (
    "event_id", "settlement_id", "merchant_id", "event_type", "status", "currency",
    "source_updated_at",
)


def null_required_columns(raw: DataFrame, required=REQUIRED_SETTLEMENT_COLUMNS) -> DataFrame:
    """One row per raw version and required column that is NULL there."""
    broken = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]),
        lambda x: x.isNotNull(),
    )
    return raw.select(
        F.explode(broken).alias("column_name"), "event_id", "source_updated_at", "status"
    )


def duplicate_key_values(tables) -> DataFrame:
    """Identifiers repeated where the raw contract demands uniqueness.

    ``tables`` is a list of ``(table_name, DataFrame, column)``.
    """
    out = None
    for name, df, column in tables:
        one = check_unique(df, column).select(
            F.lit(name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col(column).cast("string").alias("value"),
            "occurrences",
        )
        out = one if out is None else out.unionByName(one)
    return out


def unaccepted_values(raw: DataFrame, accepted: dict | None = None) -> DataFrame:
    """Raw code values outside their accepted lists, with their counts."""
    accepted = accepted or {"event_type": EVENT_TYPES, "status": SETTLEMENT_STATUSES}
    out = None
    for column, values in accepted.items():
        one = check_accepted_values(raw, column, values).select(
            F.lit(column).alias("column_name"),
            F.col(column).alias("value"),
            "occurrences",
        )
        out = one if out is None else out.unionByName(one)
    return out


def duplicate_grain_rows(tieout: DataFrame) -> DataFrame:
    """Grain combinations with more than one tie-out row."""
    return check_unique_combination(tieout, GRAIN)

