"""Landed extracts: typed reads that fail on files that do not fit the schema."""

from __future__ import annotations

from multiprocessing.pool import ThreadPool
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlink.schemas import EXTRACTS, LOOKUP_TABLES


#: Parquet footers read at the same time.
FOOTER_READS = 16


class ExtractSchemaError(ValueError):
    """A landed file lacks a declared column or stores it with another type."""


def _check_fits(path: str, declared: StructType, found: StructType) -> None:
    stored = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"{field.name}: missing")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"{field.name}: stored as {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise ExtractSchemaError(f"{path} does not fit its schema: " + "; ".join(problems))


def read_extract(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read one extract with its declared schema, every column nullable.

    The footer of each Parquet file is checked against the declaration first
    (metadata reads, many at a time), so one file with a missing or mistyped column
    fails the job instead of yielding rows. CSV extracts are read with a header and
    ``FAILFAST``, so an unparsable value fails the read.
    """
    if file_format == "parquet":
        extract = spark.read.schema(schema).parquet(path)
        files = [unquote(file) for file in extract.inputFiles()]
        footer = spark.read.options(**({"basePath": path} if len(files) > 1 else {}))
        with ThreadPool(FOOTER_READS) as pool:
            for file, found in zip(files, pool.imap(lambda file: footer.parquet(file).schema, files), strict=True):
                _check_fits(file, schema, found)
        return extract
    if file_format == "csv":
        return (
            spark.read.schema(schema)
            .option("header", True)
            .option("mode", "FAILFAST")
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
            .option("dateFormat", "yyyy-MM-dd")
            .csv(path)
        )
    raise ValueError(f"unsupported extract format: {file_format}")


def extract_path(source_dir: str, name: str, file_format: str = "parquet") -> str:
    """Where table ``name`` lands in a landing folder."""
    return f"{source_dir.rstrip('/')}/{name}.{file_format}"


def read_landed(
    spark: SparkSession, source_dir: str, name: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a landed extract or lookup table by name from a landing folder."""
    schema = EXTRACTS.get(name) or LOOKUP_TABLES[name]
    return read_extract(spark, extract_path(source_dir, name, file_format), schema, file_format)


def load_extracts(spark: SparkSession, source_dir: str, file_format: str = "parquet") -> DataFrame:
    """Row counts of the three extracts as read: nothing dropped or changed."""
    counts = None
    for name in EXTRACTS:
        one = read_landed(spark, source_dir, name, file_format).agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")
        )
        counts = one if counts is None else counts.unionByName(one)
    return counts
