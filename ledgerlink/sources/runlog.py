"""Append-only run log: one evidence row per successful tie-out run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlink.operators.evidence import output_fingerprint, run_summary
from ledgerlink.schemas import RUN_LOG
from ledgerlink.sources.tables import path_exists, read_table


def run_log_row(
    tieout: DataFrame,
    run_id: str,
    model_name: str,
    started_at: dt.datetime,
    completed_at: dt.datetime,
    target_name: str,
    target_schema: str,
    model_relation: str,
) -> DataFrame:
    """The log row of one run: counts and fingerprint over the whole tie-out.

    ``run_log_id`` is the SHA-256 of ``run_id|model_name`` as given (not
    normalized). The start time is cut to whole seconds.
    """
    summary = run_summary(tieout)
    digest = output_fingerprint(tieout)
    stacked = summary.select(
        *summary.columns, F.lit(None).cast("string").alias("output_fingerprint")
    ).unionByName(
        digest.select(
            *[F.lit(None).cast("bigint").alias(c) for c in summary.columns], "output_fingerprint"
        )
    )
    folded = stacked.agg(*[F.max(c).alias(c) for c in stacked.columns])
    ts = "timestamp_ntz"
    return folded.select(
        F.sha2(F.lit(f"{run_id}|{model_name}"), 256).alias("run_log_id"),
        F.lit(run_id).alias("run_id"),
        F.lit(started_at.replace(microsecond=0)).cast(ts).alias("run_started_at_utc"),
        F.lit(completed_at).cast(ts).alias("run_completed_at_utc"),
        F.lit(target_name).alias("target_name"),
        F.lit(target_schema).alias("target_schema"),
        F.lit(model_name).alias("model_name"),
        F.lit(model_relation).alias("model_relation"),
        *[F.col(c).cast("bigint").alias(c) for c in summary.columns],
        "output_fingerprint",
        F.lit("SUCCESS").alias("run_status"),
        F.lit(completed_at).cast(ts).alias("created_at_utc"),
    )


def append_run_log(spark: SparkSession, log_path: str, row: DataFrame) -> DataFrame:
    """Append ``row`` unless its ``run_log_id`` is already logged; return the log.

    A retried run therefore leaves one row. The new row is materialized
    before the append, so the check and the write see the same values.
    """
    new = row.select(*RUN_LOG.fieldNames())
    if path_exists(spark, log_path):
        logged = read_table(spark, log_path, RUN_LOG).select("run_log_id")
        new = new.join(logged, "run_log_id", "left_anti").select(*RUN_LOG.fieldNames())
    rows = new.collect()
    if rows:
        spark.createDataFrame(rows, RUN_LOG).coalesce(1).write.mode("append").parquet(log_path)
    return read_table(spark, log_path, RUN_LOG)


def utc_now() -> dt.datetime:
    """Current UTC time without a zone, as stored in the log."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
