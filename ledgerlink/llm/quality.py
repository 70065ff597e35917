"""Quality rules: fixed text rules, then robust multivariate outliers.

Every document gets word, line and symbol counts. Documents that pass the fixed
rules are compared with documents of their own language and source: the centre
and spread of each group's statistics come from a minimum-covariance-determinant
(MCD) estimate, so the junk in a group doesn't widen its own limits. The fewer
rows a group has, the more its spread is drawn towards its language's. Documents
too far away, by squared Mahalanobis distance, are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlink.llm import words as w
from ledgerlink.llm.storage import read_table, store

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Share of a group that the estimate rests on, and rounds of refinement.
CORE_SHARE = 0.75
ROUNDS = 3
#: The spread within a language counts as much as so many rows of each group, so it matters less the larger the group.
DRAWN = 100
#: Spread that is always tolerated: characters a word, log symbols a word, share
#: of duplicate lines, share of repeated words. Clean texts hardly vary in the last three.
TOLERATED = (0.25, 0.04, 0.12, 0.12)
#: Squared distance beyond which a document is rejected.
MAX_DISTANCE = 36.0


def _count(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    words = w.find_words(data, offsets)
    n_docs, counts = len(offsets) - 1, words.counts
    total = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[offsets])
    out = {"n_words": counts}
    out["word_chars"] = total(~w.SPACE[data] & ((data & 0xC0) != 0x80))
    out["n_symbols"] = total(w.SYMBOL[data])

    breaks = np.flatnonzero(data == 10)
    filled = np.flatnonzero(np.diff(offsets) > 0)
    line_starts = np.union1d(offsets[:-1][filled], breaks + 1)
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.minimum(np.append(line_starts[1:], len(data)), len(data))
    line_ends = line_ends - ((data[line_ends - 1] == 10) & (line_ends > line_starts)) if len(line_ends) else line_ends
    has_word = np.searchsorted(words.starts, line_ends) > np.searchsorted(words.starts, line_starts)
    line_starts, line_ends = line_starts[has_word], line_ends[has_word]
    doc = np.searchsorted(offsets, line_starts, "right") - 1
    key = w.mix(words.fingerprints(line_starts, line_ends) + doc.astype(w.U) * w.U(w._BASE))
    _, first = np.unique(key, return_index=True)
    out["n_dup_lines"] = np.bincount(doc, minlength=n_docs) - np.bincount(doc[first], minlength=n_docs)

    windows, ends = w.shingles(words, 3)
    doc = np.repeat(np.arange(n_docs), np.diff(ends))
    _, inverse, times = np.unique(w.mix(windows + doc.astype(w.U) * w.U(w._BASE)), return_inverse=True, return_counts=True)
    repeated = np.flatnonzero(times[inverse] > 1)
    at = repeated - ends[doc[repeated]] + words.first[doc[repeated]]
    marked = np.zeros(len(words.starts) + 3, bool)
    for k in range(3):
        marked[at + k] = True
    out["n_repeat_words"] = np.diff(np.concatenate([[0], np.cumsum(marked, dtype=np.int64)])[words.first])
    return out


def text_counts(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """Counts over each whole text, beside the columns named in ``keep``; NULL text has no words."""
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema] + [f"{c} long" for c in COUNTS])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = w.text_bytes(batch.column(len(keep)))
            parts = [_count(data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo]) for lo, hi in w.document_groups(offsets)]
            if parts:
                counts = [pa.array(np.concatenate([p[c] for p in parts]), pa.int64()) for c in COUNTS]
                yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], *counts], names=[*keep, *COUNTS])

    return docs.select(*keep, F.col(text).cast("string")).mapInArrow(run, schema)


def fails_rules(min_words: int = MIN_WORDS, max_repeat_percent: int = MAX_REPEAT_PERCENT) -> Column:
    """True for texts that are too short or mostly repeat themselves."""
    return (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))


def _features() -> list[Column]:
    n = F.greatest(F.col("n_words"), F.lit(1)).cast("double")
    return [F.col("word_chars") / n, F.log1p(F.col("n_symbols") / n), F.col("n_dup_lines") / F.greatest(F.lit(8.0), n / 12), F.col("n_repeat_words") / n]


def _inverses(tolerated: tuple[float, ...], drawn: int):
    """Per group: scatter of its core rows and of its language's -> inverse covariance."""
    d = len(tolerated)

    def run(batches):
        for rows in batches:
            inverse = []
            for n, own, n_all, common in zip(rows["n"], rows["scatter"], rows["n_all"], rows["common"], strict=True):
                cov = (np.asarray(own, float) + drawn * np.asarray(common, float) / n_all).reshape(d, d) / (n + drawn)
                # The core lacks the outer quarter; for normal data its variance is about half.
                inverse.append(np.linalg.inv(2.0 * cov + np.diag(np.square(tolerated))).ravel().tolist())
            yield rows[["stratum", "centre"]].assign(inverse=inverse)

    return run


def _distance(d: int) -> Column:
    off = [F.col("x")[i] - F.col("centre")[i] for i in range(d)]
    return sum((off[i] * off[j] * F.col("inverse")[i * d + j] for i in range(d) for j in range(d)), F.lit(0.0))


def outlier_distances(rows: DataFrame, groups: list[str], x: list[Column], tolerated: tuple[float, ...], drawn: int = DRAWN, share: float = CORE_SHARE, rounds: int = ROUNDS) -> DataFrame:
    """Add ``distance``, the squared robust distance of each row from its group.

    Groups are the combinations of the columns ``groups``; NULL is a value like
    others. Each group has its own centre. Its spread is averaged with the spread
    within all groups that share its first column, which weighs as much as ``drawn``
    rows. Rows that tie at the border of the core all belong to it.
    """
    d = len(tolerated)
    keys = [F.coalesce(F.concat(F.lit("="), F.col(g).cast("string")), F.lit("-")) for g in groups]
    named = store(rows.withColumns({"x": F.array(*x), "stratum": F.to_json(F.array(*keys)), "wide": keys[0]}), "statistics")

    # The first core lies around the medians; each round then takes the rows nearest the last estimate.
    def median(i: int) -> Column:
        return F.percentile_approx(F.col("x")[i], 0.5, 1000)

    identity = [1.0 / (t * t) if i == j else 0.0 for i, t in enumerate(tolerated) for j in range(d)]
    # Estimates are stored, so that Spark knows their size and brings small ones to the rows instead of gathering a group's rows.
    medians = named.groupBy("stratum").agg(F.array(*[median(i) for i in range(d)]).alias("centre"))
    estimate = store(medians.withColumn("inverse", F.array(*map(F.lit, identity))), "medians")
    for _ in range(rounds):
        near = named.join(estimate, "stratum").select("stratum", "wide", "x", _distance(d).alias("distance"))
        border = store(near.groupBy("stratum").agg(F.percentile_approx("distance", share, 1000).alias("border")), "borders")
        core = near.join(border, "stratum").filter("distance <= border")
        sums = core.groupBy("stratum", "wide").agg(
            F.count("*").alias("n"),
            F.array(*[F.sum(F.col("x")[i]) for i in range(d)]).alias("sums"),
            F.array(*[F.sum(F.col("x")[i] * F.col("x")[j]) for i in range(d) for j in range(d)]).alias("squares"),
        )
        scatter = [F.col("squares")[i * d + j] - F.col("sums")[i] * F.col("sums")[j] / F.col("n") for i in range(d) for j in range(d)]
        own = store(sums.select("stratum", "wide", "n", F.transform("sums", lambda s: s / F.col("n")).alias("centre"), F.array(*scatter).alias("scatter")), "scatter")
        common = own.groupBy("wide").agg(F.sum("n").alias("n_all"), F.array(*[F.sum(F.col("scatter")[i]) for i in range(d * d)]).alias("common"))
        estimate = store(own.join(common, "wide").drop("wide").mapInPandas(_inverses(tolerated, drawn), "stratum string, centre array<double>, inverse array<double>"), "estimate")
    return named.join(estimate, "stratum").withColumn("distance", _distance(d)).drop("x", "stratum", "wide", "centre", "inverse")


def judge(docs: DataFrame, keep: list[str], lang: str = "lang", source: str = "source", max_distance: float = MAX_DISTANCE) -> DataFrame:
    """Counts, ``base_failed`` and ``kept`` for every row of ``docs``, beside the columns in ``keep``.

    Empty and NULL texts fail the word rule. Rows that fail a fixed rule take
    no part in the estimates. Repeated rows are judged alike; an empty table
    gives an empty result.
    """
    selected = docs.select(*[F.col(c) for c in keep], F.col(lang).alias("_lang"), F.col(source).alias("_source"), F.col("text").alias("_text"))
    counted = store(text_counts(selected, [*keep, "_lang", "_source"], "_text").withColumn("base_failed", fails_rules()), "counts")
    passed = outlier_distances(counted.filter("not base_failed"), ["_lang", "_source"], _features(), TOLERATED)
    out = [*keep, *COUNTS, "base_failed"]
    return passed.select(*out, (F.col("distance") <= max_distance).alias("kept")).unionByName(counted.filter("base_failed").select(*out, F.lit(False).alias("kept")))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text counts and the keep-or-reject decision for every document."""
    return judge(read_table(spark, source_dir, "documents"), ["doc_id"])
