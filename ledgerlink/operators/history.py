"""Merchant legal-entity history and point-in-time attribution.

History windows are partitioned by merchant, whose versions are few, so no
window holds more than one merchant's changes. The as-of lookup is an
equi-join on the merchant with a range predicate; adaptive execution splits
a hot merchant's partition on the event side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlink.functions.rules import MERCHANT_VERSION_ORDER, version_order
from ledgerlink.operators.ledger import sign_amounts
from ledgerlink.operators.staging import latest_version


def current_entity_history(staged_merchants: DataFrame) -> DataFrame:
    """Each merchant's current entity as one open type-2 range."""
    return staged_merchants.select(
        "merchant_id",
        "merchant_name",
        "legal_entity",
        "country",
        F.col("onboarded_at").alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
        F.lit(True).alias("is_current_record"),
        "updated_at",
        "source_record_fingerprint",
        "source_relation",
    )


def entity_history(standardized_merchants: DataFrame) -> DataFrame:
    """True type-2 ranges ``[valid_from, valid_to)`` of each merchant's entity.

    Exact repeats count once and versions without a change time are ignored.
    Among versions sharing a change time the first in the staging order
    counts. A version that keeps the previous entity opens no new range. The
    first range opens at onboarding (its change time if onboarding is NULL).
    """
    versions = (
        standardized_merchants.dropDuplicates()
        .where(F.col("updated_at").isNotNull())
    )
    versions = latest_version(
        versions, ["merchant_id", "updated_at"], version_order(MERCHANT_VERSION_ORDER[1:])
    )
    by_time = Window.partitionBy("merchant_id").orderBy("updated_at")
    kept = (
        versions.withColumn("_previous", F.lag("legal_entity").over(by_time))
        .withColumn("_first", F.row_number().over(by_time) == 1)
        .where(F.col("_first") | ~F.col("legal_entity").eqNullSafe(F.col("_previous")))
        .withColumn(
            "valid_from",
            F.when(F.col("_first"), F.coalesce("onboarded_at", "updated_at")).otherwise(
                F.col("updated_at")
            ),
        )
    )
    ranges = Window.partitionBy("merchant_id").orderBy("updated_at")
    return kept.select(
        "merchant_id",
        "legal_entity",
        "valid_from",
        F.lead("valid_from").over(ranges).alias("valid_to"),
    ).withColumn("is_current_record", F.col("valid_to").isNull())


def attach_entity_as_of(final: DataFrame, history: DataFrame) -> DataFrame:
    """Final events with the entity their merchant had at event time."""
    e = final.alias("e")
    h = history.select("merchant_id", "legal_entity", "valid_from", "valid_to").alias("h")
    on = (
        (F.col("e.merchant_id") == F.col("h.merchant_id"))
        & (F.col("h.valid_from") <= F.col("e.event_ts"))
        & (F.col("h.valid_to").isNull() | (F.col("e.event_ts") < F.col("h.valid_to")))
    )
    joined = e.join(h, on, "left").select(
        "e.*", F.col("h.legal_entity").alias("legal_entity")
    )
    return sign_amounts(joined).select(
        "event_id",
        "merchant_id",
        "event_ts",
        F.col("event_date").alias("accounting_date"),
        "legal_entity",
        "currency",
        "signed_net_amount",
    )


def merchant_entity_moves(history: DataFrame) -> DataFrame:
    """One row per pair of consecutive ranges of a merchant: the move."""
    w = Window.partitionBy("merchant_id").orderBy("valid_from")
    return (
        history.withColumn("from_entity", F.lag("legal_entity").over(w))
        .withColumn("_n", F.row_number().over(w))
        .where(F.col("_n") > 1)
        .select(
            "merchant_id",
            "from_entity",
            F.col("legal_entity").alias("to_entity"),
            F.col("valid_from").alias("moved_at"),
        )
    )
