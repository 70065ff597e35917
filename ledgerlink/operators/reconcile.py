"""Daily tie-out of settlement totals against merchant payable postings.

Both sides are aggregated to the grain (posting date, legal entity, currency)
before they meet, so the full outer join only ever sees one row per cell and
side; partial aggregation absorbs skew from a few busy cells. Grain values
compare with plain equality: a NULL part never matches and stays one-sided.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlink.functions.hashing import row_hash
from ledgerlink.schemas import GRAIN, TOTAL

MATCHED = "MATCHED"
AMOUNT_VARIANCE = "AMOUNT_VARIANCE"
GL_ONLY = "GL_ONLY"
SETTLEMENT_ONLY = "SETTLEMENT_ONLY"
RECONCILIATION_STATUSES = (MATCHED, AMOUNT_VARIANCE, GL_ONLY, SETTLEMENT_ONLY)
EXCEPTION_STATUSES = (AMOUNT_VARIANCE, GL_ONLY, SETTLEMENT_ONLY)
VARIANCE_DIRECTIONS = ("NO_VARIANCE", "SETTLEMENT_GREATER_THAN_GL", "GL_GREATER_THAN_SETTLEMENT")
VARIANCE_STATUSES = ("PASS", "FAIL")
PRIORITIES = ("LOW", "MEDIUM", "HIGH")
CERTIFICATION_STATUSES = ("PROVISIONAL", "FINAL")

# Reviewer hint per reconciliation status. They enter evidence_hash, so a
# change of wording changes every evidence hash.
DEFAULT_HINTS = {
    GL_ONLY: "Ledger postings exist for this cell but no final settlement activity does; "
    "look for missing, late or misattributed settlement events.",
    SETTLEMENT_ONLY: "Final settlement activity exists for this cell but nothing was posted "
    "to merchant payable; look for a missing or late journal posting.",
    AMOUNT_VARIANCE: "Both sides have activity for this cell but their net amounts differ; "
    "compare event-level amounts with the posted lines.",
    MATCHED: "Final settlement activity equals the merchant payable postings for this cell.",
}

SIDE_COLUMNS = (
    "posting_date", "legal_entity", "currency", "has_settlement_activity",
    "has_gl_activity", "settlement_net", "gl_net", "settlement_event_count",
    "gl_entry_count", "settlement_min_event_ts", "settlement_max_event_ts",
    "gl_min_created_at", "gl_max_created_at", "latest_settlement_source_updated_at",
    "latest_gl_created_at",
)
TIEOUT_COLUMNS = (
    "tieout_key", "posting_date", "legal_entity", "currency", "settlement_net",
    "gl_net", "variance", "absolute_variance", "variance_direction",
    "variance_pct_of_gl", "variance_status", "reconciliation_status",
    "has_settlement_activity", "has_gl_activity", "settlement_event_count",
    "gl_entry_count", "settlement_min_event_ts", "settlement_max_event_ts",
    "gl_min_created_at", "gl_max_created_at", "latest_settlement_source_updated_at",
    "latest_gl_created_at", "needs_investigation", "investigation_priority",
    "deterministic_root_cause_hint", "evidence_hash", "latest_source_activity_at",
    "tieout_fingerprint", "certification_status",
)
EVIDENCE_HASH_COLUMNS = GRAIN + (
    "settlement_net", "gl_net", "variance", "variance_status", "reconciliation_status",
    "has_settlement_activity", "has_gl_activity", "settlement_event_count",
    "gl_entry_count", "deterministic_root_cause_hint",
)
TIEOUT_FINGERPRINT_COLUMNS = GRAIN + (
    "latest_settlement_source_updated_at", "latest_gl_created_at",
    "settlement_event_count", "gl_entry_count",
)
REPORT_COLUMNS = (
    "posting_date", "legal_entity", "currency", "settlement_net", "gl_net", "variance",
    "reconciliation_status", "investigation_priority", "evidence_hash",
)


def settlement_totals(fact: DataFrame, beside=()) -> DataFrame:
    """Signed totals, counts and time bounds of fact rows per grain.

    Columns named in ``beside`` split the totals further, here and in the
    functions below, so that tie-outs of several days can be built together.
    """
    return (
        fact.groupBy(
            F.col("accounting_date").alias("posting_date"), "legal_entity", "currency", *beside
        ).agg(
            F.sum("signed_net_amount").cast(TOTAL).alias("settlement_net"),
            F.count(F.lit(1)).alias("settlement_event_count"),
            F.min("event_ts").alias("settlement_min_event_ts"),
            F.max("event_ts").alias("settlement_max_event_ts"),
            F.max("source_updated_at").alias("latest_settlement_source_updated_at"),
        )
    )


def gl_totals(entries: DataFrame, beside=()) -> DataFrame:
    """Net postings, counts and creation-time bounds per grain."""
    return entries.groupBy(*GRAIN, *beside).agg(
        F.sum("gl_net_amount").cast(TOTAL).alias("gl_net"),
        F.count(F.lit(1)).alias("gl_entry_count"),
        F.min("created_at").alias("gl_min_created_at"),
        F.max("created_at").alias("gl_max_created_at"),
        F.max("created_at").alias("latest_gl_created_at"),
    )


def align_sides(settlement: DataFrame, gl: DataFrame, beside=()) -> DataFrame:
    """Full outer match of the two sides on the grain, keeping one-sided cells."""
    s = settlement.alias("s")
    g = gl.alias("g")
    on = [F.col(f"s.{c}") == F.col(f"g.{c}") for c in (*GRAIN, *beside)]
    zero = F.lit(0).cast(TOTAL)
    return s.join(g, on, "full_outer").select(
        *[F.coalesce(F.col(f"s.{c}"), F.col(f"g.{c}")).alias(c) for c in (*GRAIN, *beside)],
        F.col("s.posting_date").isNotNull().alias("has_settlement_activity"),
        F.col("g.posting_date").isNotNull().alias("has_gl_activity"),
        F.coalesce(F.col("s.settlement_net"), zero).alias("settlement_net"),
        F.coalesce(F.col("g.gl_net"), zero).alias("gl_net"),
        F.coalesce(F.col("s.settlement_event_count"), F.lit(0).cast("bigint")).alias(
            "settlement_event_count"
        ),
        F.coalesce(F.col("g.gl_entry_count"), F.lit(0).cast("bigint")).alias("gl_entry_count"),
        F.col("s.settlement_min_event_ts"),
        F.col("s.settlement_max_event_ts"),
        F.col("g.gl_min_created_at"),
        F.col("g.gl_max_created_at"),
        F.col("s.latest_settlement_source_updated_at"),
        F.col("g.latest_gl_created_at"),
    )


def classify_variance(aligned: DataFrame) -> DataFrame:
    """Add variance, size, direction, share of ledger and both statuses."""
    variance = (F.col("settlement_net") - F.col("gl_net")).cast(TOTAL)
    size = F.abs(variance).cast(TOTAL)
    has_s = F.col("has_settlement_activity")
    has_g = F.col("has_gl_activity")
    return aligned.withColumns(
        {
            "variance": variance,
            "absolute_variance": size,
            "variance_direction": F.when(variance == 0, "NO_VARIANCE")
            .when(variance > 0, "SETTLEMENT_GREATER_THAN_GL")
            .otherwise("GL_GREATER_THAN_SETTLEMENT"),
            "variance_pct_of_gl": F.when(
                F.col("gl_net") != 0,
                size.cast("double") / F.abs(F.col("gl_net")).cast("double"),
            ),
            "variance_status": F.when(variance == 0, "PASS").otherwise("FAIL"),
            "reconciliation_status": F.when(~has_s & has_g, GL_ONLY)
            .when(has_s & ~has_g, SETTLEMENT_ONLY)
            .when(variance == 0, MATCHED)
            .otherwise(AMOUNT_VARIANCE),
        }
    )


def triage(classified: DataFrame, high_at=100, hints: dict | None = None) -> DataFrame:
    """Add the investigation flag, a priority and a fixed hint per status.

    ``high_at`` is compared with ``>=`` and ignores currency.
    """
    hints = {**DEFAULT_HINTS, **(hints or {})}
    status = F.col("reconciliation_status")
    size = F.col("absolute_variance")
    hint = F.when(status == GL_ONLY, hints[GL_ONLY])
    hint = hint.when(status == SETTLEMENT_ONLY, hints[SETTLEMENT_ONLY])
    hint = hint.when(status == AMOUNT_VARIANCE, hints[AMOUNT_VARIANCE]).otherwise(hints[MATCHED])
    return classified.withColumns(
        {
            "needs_investigation": status != MATCHED,
            "investigation_priority": F.when(status.isin(GL_ONLY, SETTLEMENT_ONLY), "HIGH")
            .when(size >= F.lit(high_at), "HIGH")
            .when(size > 0, "MEDIUM")
            .otherwise("LOW"),
            "deterministic_root_cause_hint": hint,
        }
    )


def seal_evidence(triaged: DataFrame, beside=()) -> DataFrame:
    """Add the latest source activity, the three hashes and the provisional mark.

    Run ids and run times never enter a hash, so rebuilding from the same
    inputs reproduces every hash.
    """
    return triaged.withColumns(
        {
            "latest_source_activity_at": F.greatest("latest_settlement_source_updated_at", "latest_gl_created_at"),
            "tieout_key": row_hash(*GRAIN),
            "evidence_hash": row_hash(*EVIDENCE_HASH_COLUMNS),
            "tieout_fingerprint": row_hash(*TIEOUT_FINGERPRINT_COLUMNS),
            "certification_status": F.lit("PROVISIONAL"),
        }
    ).select(*TIEOUT_COLUMNS, *beside)


def tieout_from_sides(
    fact: DataFrame, entries: DataFrame, high_at=100, hints: dict | None = None, beside=()
) -> DataFrame:
    """The 29-column tie-out from fact rows and payable entries."""
    aligned = align_sides(settlement_totals(fact, beside), gl_totals(entries, beside), beside)
    return seal_evidence(triage(classify_variance(aligned), high_at, hints), beside)


def tieout_report(tieout: DataFrame, limit: int = 100) -> DataFrame:
    """Reviewer's view: the first ``limit`` cells in grain order."""
    order = [F.col(c).asc_nulls_last() for c in GRAIN]
    return tieout.orderBy(*order).limit(limit).select(*REPORT_COLUMNS)
