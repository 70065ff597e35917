"""From raw documents to token ids: filter, deduplicate, redact, mix, encode.

Every stage takes the documents that the stage before it kept and returns
documents; the last one returns token ids. ``run`` writes each stage's result
as Parquet to the shared folder and goes on from there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlink.llm import bpe, mixing, pii, quality, similar
from ledgerlink.llm.few_rows import join_few
from ledgerlink.llm.storage import read_table, store

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the fixed quality rules and aren't outliers in their source.

    NULL and empty texts go. Equal rows stay or go together.
    """
    docs = docs.select(*COLUMNS)
    judged = quality.judge(docs.withColumn("row_key", _row_key()), ["row_key"])
    rejected = store(judged.filter("not kept").select("row_key", "kept").distinct(), "rejected")
    return join_few(docs, _row_key(), rejected).filter("found is null").select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id. Texts without words stay.

    Of equal rows one stays. Different texts stay also where ids are repeated or missing.
    """
    docs = docs.select(*COLUMNS)
    found = similar.similar_components(docs).filter("n_shingles > 0")
    first = found.groupBy("component").agg(F.min(F.struct("id", "row_key")).alias("first"), F.count("*").alias("n"))
    groups = found.join(first.filter("n > 1"), "component")
    spare = groups.groupBy("row_key").agg(F.count("*").alias("rows"), F.any_value(F.col("row_key") == F.col("first.row_key")).alias("stays"))
    marked = join_few(docs, _row_key(), store(spare.filter("not stays or rows > 1"), "spare"))
    repeated = marked.filter("found.stays").select("row.*").withColumn("row_key", _row_key()).dropDuplicates(["row_key"])
    return marked.filter("found is null").select("row.*").unionByName(repeated.select(*COLUMNS))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The same documents with personal data replaced by its kind."""
    clean = pii.redact(docs.select(*COLUMNS))
    return clean.withColumn("n_chars", F.when(F.col("text").isNotNull(), F.length("text").cast("long")).otherwise(F.col("n_chars")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of the sources takes it; NULL is a source like others."""
    drawn = docs.select(*COLUMNS, mixing.draw("doc_id", "text").alias("draw"))
    sizes = store(drawn.select("source", mixing.word_count(F.col("text")).alias("size"), "draw"), "mix-sizes")
    taken = mixing.take(drawn, mixing.plan_mix(sizes, mixing.rotating_weights(sizes))).filter("repeats > 0")
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("repeats")))).select(*COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix."""
    return bpe.encode(docs, ["doc_id", "source"], bpe.default_ranks())


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
