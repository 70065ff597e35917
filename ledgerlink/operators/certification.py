"""Period certification: mark tie-out cells FINAL once closed.

A cell is FINAL when its entity's posting day is approved and the cell is
either matched or its latest resolution is settled. Approvals and
resolutions are reduced to one row per day and cell before the lookups, so
repeated sign-offs never multiply tie-out rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlink.functions.hashing import row_hash
from ledgerlink.operators.reconcile import EVIDENCE_HASH_COLUMNS, MATCHED, TIEOUT_COLUMNS, classify_variance, triage
from ledgerlink.schemas import ARCHIVE, GRAIN

REOPENED = "REOPENED"


def settled_cells(resolutions: DataFrame) -> DataFrame:
    """Cells whose latest resolutions include one that is not a reopening.

    The maximum of ``(resolved_at, not reopened)`` picks the latest time and,
    among resolutions tied on it, prefers a settling one.
    """
    latest = resolutions.groupBy(*GRAIN).agg(
        F.max(
            F.struct(
                F.col("resolved_at"),
                (F.col("resolution_code") != REOPENED).alias("settles"),
            )
        ).alias("_latest")
    )
    return latest.where(F.col("_latest.settles")).select(*GRAIN)


def certify_periods(tieout: DataFrame, approvals: DataFrame, resolutions: DataFrame) -> DataFrame:
    """The tie-out with ``certification_status`` set to FINAL where closed."""
    approved = approvals.select("posting_date", "legal_entity").distinct().withColumn(
        "_approved", F.lit(True)
    )
    settled = settled_cells(resolutions).withColumn("_settled", F.lit(True))
    t = tieout.alias("t")
    a = approved.alias("a")
    r = settled.alias("r")
    day = (F.col("t.posting_date") == F.col("a.posting_date")) & (
        F.col("t.legal_entity") == F.col("a.legal_entity")
    )
    cell = (
        (F.col("t.posting_date") == F.col("r.posting_date"))
        & (F.col("t.legal_entity") == F.col("r.legal_entity"))
        & (F.col("t.currency") == F.col("r.currency"))
    )
    joined = t.join(a, day, "left").join(r, cell, "left")
    final = F.coalesce(F.col("a._approved"), F.lit(False)) & (
        (F.col("t.reconciliation_status") == MATCHED)
        | F.coalesce(F.col("r._settled"), F.lit(False))
    )
    status = F.when(final, "FINAL").otherwise("PROVISIONAL").alias("certification_status")
    return joined.select(
        *[F.col(f"t.{c}") for c in TIEOUT_COLUMNS if c != "certification_status"], status
    ).select(*TIEOUT_COLUMNS)


def first_certified(cells: DataFrame, approvals: DataFrame, resolutions: DataFrame) -> DataFrame:
    """Every cell that was ever FINAL, with its figures and evidence on the first day on which it was.

    ``cells`` holds the states of tie-out cells by day, from ``landing.cells_by_day``.
    A cell becomes FINAL when the last of three things begins: a state of its
    figures, its day's approval and, unless it matches, a settled resolution.
    Comparing their first and last days finds that day without certifying each day anew.
    """
    opened = approvals.groupBy("posting_date", "legal_entity").agg(F.to_date(F.min("approved_at")).alias("approved_on"))
    daily = resolutions.where("resolved_at is not null").groupBy(*GRAIN, F.to_date("resolved_at").alias("settled_from")).agg(
        F.max(F.struct("resolved_at", (F.col("resolution_code") != REOPENED).alias("settles"))).alias("last")
    )
    following = F.lead("settled_from").over(Window.partitionBy(*GRAIN).orderBy("settled_from"))
    settled = daily.withColumn("settled_to", F.date_sub(following, 1)).where("last.settles").select(*GRAIN, "settled_from", "settled_to")

    states = triage(classify_variance(cells)).withColumns({"evidence_hash": row_hash(*EVIDENCE_HASH_COLUMNS), "certification_status": F.lit("FINAL")})
    matched = F.col("reconciliation_status") == MATCHED
    closable = states.join(opened, ["posting_date", "legal_entity"]).join(settled, list(GRAIN), "left").where(matched | F.col("settled_from").isNotNull())
    final = closable.withColumns({
        "certified_on": F.when(matched, F.greatest("from_day", "approved_on")).otherwise(F.greatest("from_day", "approved_on", "settled_from")),
        "until": F.when(matched, F.col("to_day")).otherwise(F.least("to_day", "settled_to")),
    }).where("certified_on <= until")
    columns = ARCHIVE.fieldNames()
    values = F.struct("certified_on", *[c for c in columns if c not in (*GRAIN, "certified_on")])
    return final.groupBy(*GRAIN).agg(F.min(values).alias("first")).select(*GRAIN, "first.*").select(*columns)
