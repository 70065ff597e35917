"""Intermediate tables of one job, written to the folder all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerlink.session import new_run_dir


def store(df: DataFrame, label: str) -> DataFrame:
    """Write a table under ``spark.checkpoint.dir`` and read it back.

    Later steps then start from files instead of repeating the work, also when
    executors are lost.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_table(spark, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")
