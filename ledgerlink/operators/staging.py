"""Standardization and deduplication of the change-data-capture extracts.

Standardizing casts and normalizes every raw version without dropping or
merging rows. Staging then keeps the latest version per key under a total
version order and stamps it with a source fingerprint. Deduplication comes
before any status or account filter, so a later version always hides an
earlier one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlink.functions.hashing import row_hash
from ledgerlink.functions.rules import (
    JOURNAL_VERSION_ORDER,
    MERCHANT_VERSION_ORDER,
    SETTLEMENT_VERSION_ORDER,
    version_order,
)
from ledgerlink.schemas import MONEY, SOURCE_RELATION, SOURCE_TIMEZONE

SETTLEMENT_FINGERPRINT_COLUMNS = (
    "event_id", "settlement_id", "merchant_id", "event_type", "event_ts_utc",
    "gross_amount", "fee_amount", "net_amount", "currency", "status",
    "source_updated_at_utc",
)
JOURNAL_FINGERPRINT_COLUMNS = (
    "je_id", "posting_date", "account", "legal_entity", "debit_amount",
    "credit_amount", "currency", "memo", "created_at_utc",
)
MERCHANT_FINGERPRINT_COLUMNS = (
    "merchant_id", "merchant_name", "legal_entity", "country",
    "onboarded_at_utc", "updated_at_utc",
)


def _lineage(relation: str) -> list[Column]:
    return [
        F.lit(SOURCE_TIMEZONE).alias("source_timezone"),
        F.lit(relation).alias("source_relation"),
    ]


def standardize_settlements(
    raw: DataFrame, source_relation: str = SOURCE_RELATION["settlement_events"]
) -> DataFrame:
    """Cast every raw settlement version; upper-case codes without trimming.

    Money is rounded to two places, halves away from zero; ``event_date`` is
    the accounting date of ``event_ts``.
    """
    return raw.select(
        "event_id",
        "settlement_id",
        "merchant_id",
        F.upper("event_type").alias("event_type"),
        F.col("event_ts").alias("event_ts_utc"),
        "event_ts",
        F.to_date("event_ts").alias("event_date"),
        F.col("gross_amount").cast(MONEY).alias("gross_amount"),
        F.col("fee_amount").cast(MONEY).alias("fee_amount"),
        F.col("net_amount").cast(MONEY).alias("net_amount"),
        F.upper("currency").alias("currency"),
        F.upper("status").alias("status"),
        F.col("source_updated_at").alias("source_updated_at_utc"),
        "source_updated_at",
        *_lineage(source_relation),
    )


def standardize_journal(
    raw: DataFrame, source_relation: str = SOURCE_RELATION["journal_entries"]
) -> DataFrame:
    """Cast every raw journal line version; rename entity, debit and credit."""
    return raw.select(
        "je_id",
        "posting_date",
        "account",
        F.col("entity").alias("legal_entity"),
        F.col("debit").cast(MONEY).alias("debit_amount"),
        F.col("credit").cast(MONEY).alias("credit_amount"),
        F.upper("currency").alias("currency"),
        "memo",
        F.col("created_at").alias("created_at_utc"),
        "created_at",
        *_lineage(source_relation),
    )


def standardize_merchants(
    raw: DataFrame, source_relation: str = SOURCE_RELATION["merchants"]
) -> DataFrame:
    """Cast every raw merchant version; upper-case the country code."""
    return raw.select(
        "merchant_id",
        "merchant_name",
        "legal_entity",
        F.upper("country").alias("country"),
        F.col("onboarded_at").alias("onboarded_at_utc"),
        "onboarded_at",
        F.col("updated_at").alias("updated_at_utc"),
        "updated_at",
        *_lineage(source_relation),
    )


def fingerprint_rows(
    df: DataFrame, columns, out: str = "source_record_fingerprint"
) -> DataFrame:
    """Stamp every row with the row hash of ``columns`` in the given order."""
    return df.withColumn(out, row_hash(*columns))


def latest_version(df: DataFrame, key, order: list[Column]) -> DataFrame:
    """Keep the first row per key under ``order``.

    Written as ``row_number() == 1`` so that Spark plans a partial top-1 limit
    before the shuffle: each task forwards at most one version per key, which
    also absorbs a key with very many versions.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rank = "_version_rank"
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) == 1).drop(rank)


def stage_settlement_events(standardized: DataFrame) -> DataFrame:
    """Latest standardized version per ``event_id``, fingerprinted."""
    latest = latest_version(standardized, "event_id", version_order(SETTLEMENT_VERSION_ORDER))
    return fingerprint_rows(latest, SETTLEMENT_FINGERPRINT_COLUMNS)


def stage_journal_entries(standardized: DataFrame) -> DataFrame:
    """Latest standardized version per ``je_id``, fingerprinted."""
    latest = latest_version(standardized, "je_id", version_order(JOURNAL_VERSION_ORDER))
    return fingerprint_rows(latest, JOURNAL_FINGERPRINT_COLUMNS)


def stage_merchants(standardized: DataFrame) -> DataFrame:
    """Latest standardized version per ``merchant_id``, fingerprinted."""
    latest = latest_version(standardized, "merchant_id", version_order(MERCHANT_VERSION_ORDER))
    return fingerprint_rows(latest, MERCHANT_FINGERPRINT_COLUMNS)
