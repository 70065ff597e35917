"""Run evidence: outcome counts, table digests and run-to-run differences.

A table digest joins one text part per tie-out row in grain order and hashes
the result. SHA-256 over one ordered text is sequential by nature, so the
whole-table digest runs in a single task; its size is bounded by the number
of tie-out cells (dates x entities x currencies), never by event volume.
``per_date_digest`` spreads the same work over dates for long histories.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlink.operators.reconcile import (
    AMOUNT_VARIANCE,
    GL_ONLY,
    MATCHED,
    SETTLEMENT_ONLY,
)

PART_SEPARATOR = "|"
ROW_SEPARATOR = "||"
# Order of rows inside a digest: the grain, then the two row hashes.
DIGEST_ORDER = (
    "posting_date ASC NULLS LAST, legal_entity ASC NULLS LAST, currency ASC NULLS LAST, "
    "evidence_hash ASC NULLS LAST, tieout_fingerprint ASC NULLS LAST"
)
DATE_DIGEST_ORDER = (
    "legal_entity ASC NULLS LAST, currency ASC NULLS LAST, "
    "evidence_hash ASC NULLS LAST, tieout_fingerprint ASC NULLS LAST"
)


def evidence_part() -> Column:
    """One row's digest text; NULL (so skipped) when any part is NULL."""
    return F.concat(
        F.col("tieout_key"), F.lit(PART_SEPARATOR),
        F.col("evidence_hash"), F.lit(PART_SEPARATOR),
        F.col("latest_source_activity_at").cast("string"), F.lit(PART_SEPARATOR),
        F.col("tieout_fingerprint"),
    )


def _ordered_text(order: str) -> Column:
    return F.expr(f"listagg(_part, '{ROW_SEPARATOR}') WITHIN GROUP (ORDER BY {order})")


def run_summary(tieout: DataFrame) -> DataFrame:
    """Counts of all cells, matches, exceptions and each exception status."""
    status = F.col("reconciliation_status")
    return tieout.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(status == MATCHED).alias("matched_count"),
        F.count_if(status.isNotNull() & (status != MATCHED)).alias("exception_count"),
        F.count_if(status == AMOUNT_VARIANCE).alias("amount_variance_count"),
        F.count_if(status == GL_ONLY).alias("gl_only_count"),
        F.count_if(status == SETTLEMENT_ONLY).alias("settlement_only_count"),
    )


def output_fingerprint(tieout: DataFrame) -> DataFrame:
    """SHA-256 of the whole tie-out's ordered evidence text; empty text if none."""
    return (
        tieout.select(*_digest_inputs())
        .agg(_ordered_text(DIGEST_ORDER).alias("_text"))
        .select(F.sha2(F.coalesce(F.col("_text"), F.lit("")), 256).alias("output_fingerprint"))
    )


def replay_fingerprint(tieout: DataFrame) -> DataFrame:
    """Row count and MD5 of the ordered evidence text (NULL when no part)."""
    return (
        tieout.select(*_digest_inputs())
        .agg(F.count(F.lit(1)).alias("row_count"), _ordered_text(DIGEST_ORDER).alias("_text"))
        .select("row_count", F.md5(F.col("_text")).alias("output_md5"))
    )


def per_date_digest(tieout: DataFrame) -> DataFrame:
    """Row count and SHA-256 of the ordered evidence text of each posting date."""
    return (
        tieout.select(*_digest_inputs())
        .groupBy("posting_date")
        .agg(F.count(F.lit(1)).alias("row_count"), _ordered_text(DATE_DIGEST_ORDER).alias("_text"))
        .select(
            "posting_date",
            "row_count",
            F.sha2(F.coalesce(F.col("_text"), F.lit("")), 256).alias("date_digest"),
        )
    )


def _digest_inputs() -> list[Column]:
    return [
        "posting_date", "legal_entity", "currency", "evidence_hash", "tieout_fingerprint",
        evidence_part().alias("_part"),
    ]


def diff_runs(
    before: DataFrame, after: DataFrame, key: str = "tieout_key", hash_col: str = "evidence_hash"
) -> DataFrame:
    """Keys added, removed or changed between two runs, by their row hashes.

    Each side is reduced to one row per key (the sorted distinct hashes of its
    rows) before a full outer join on the key.
    """

    def hashes(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(key).agg(F.array_sort(F.collect_set(hash_col)).alias(name))

    empty = F.array().cast("array<string>")
    joined = hashes(before, "before_hashes").join(hashes(after, "after_hashes"), key, "full_outer")
    joined = joined.select(
        key,
        F.coalesce("before_hashes", empty).alias("before_hashes"),
        F.coalesce("after_hashes", empty).alias("after_hashes"),
    )
    change = (
        F.when(F.size("before_hashes") == 0, "ADDED")
        .when(F.size("after_hashes") == 0, "REMOVED")
        .otherwise("CHANGED")
    )
    return joined.where(F.col("before_hashes") != F.col("after_hashes")).select(
        key, change.alias("change_type"), "before_hashes", "after_hashes"
    )


def compare_replays(first: DataFrame, second: DataFrame) -> DataFrame:
    """Replay fingerprints of two builds side by side and whether they agree.

    The two one-row fingerprints are stacked and folded into one row, so no
    join is needed.
    """
    stacked = replay_fingerprint(first).withColumn("_build", F.lit(1)).unionByName(
        replay_fingerprint(second).withColumn("_build", F.lit(2))
    )

    def pick(build: int, name: str) -> Column:
        return F.max(F.when(F.col("_build") == build, F.col(name)))

    folded = stacked.agg(
        pick(1, "row_count").alias("first_row_count"),
        pick(2, "row_count").alias("second_row_count"),
        pick(1, "output_md5").alias("first_md5"),
        pick(2, "output_md5").alias("second_md5"),
    )
    return folded.withColumn(
        "same",
        (F.col("first_row_count") == F.col("second_row_count"))
        & F.col("first_md5").eqNullSafe(F.col("second_md5")),
    )
