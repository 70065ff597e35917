"""Licence scan: whole texts and lines looked up among known licences by canonical digest.

Copies of a licence differ in case, punctuation, line breaks, titles, copyright
statements and spelling. Once these are made alike, a copy has the same digest as the licence,
and a hash join finds it. Parts of a licence and changed licences don't match.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlink.llm.storage import read_table

#: One-line notices that put a text under a licence.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0"],
    "GPL-2.0": ["Licensed under the GNU General Public License, version 2"],
    "GPL-3.0": ["Licensed under the GNU General Public License, version 3"],
    "MIT": ["Licensed under the MIT License", "Released under the MIT License"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "Licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0"],
    "CC0-1.0": ["Licensed under CC0 1.0"],
}
#: Spellings that mean the same, in canonical form (lower case, no punctuation).
SPELLINGS = {
    "licence": "license", "licenced": "licensed", "sub license": "sublicense", "non infringement": "noninfringement",
    "organisation": "organization", "merchantibility": "merchantability", "copyright owner": "copyright holder",
    "https": "http", "modify and or distribute": "modify and distribute",
    "59 temple place suite 330 boston ma 02111 1307": "51 franklin street fifth floor boston ma 02110 1301",
    "this work is licensed": "licensed", "this software is licensed": "licensed", "this file is licensed": "licensed",
}
TEXTS = Path(__file__).with_name("license_texts")
#: Where the terms end; copies often lack the advice that follows.
END = "END OF TERMS AND CONDITIONS"

_YEAR = r"(?:[0-9]{4}|(?i:19yy|[<\[{(]+(?:year|yyyy|date)))"
_LEGAL = r"(?:Holder|Owner|Notice|Licen[cs]e|Law|Act|Right|Treat|Statement|Disclaimer|And|Or)"
#: A line that states who holds the copyright, not one that goes on about copyright in wrapped terms.
STATEMENT = (
    r"(?m)^[^\p{L}\p{N}\n©]*(?:(?i:copyright)[ \t:,]*(?:(?i:\(c\)|©)|" + _YEAR + r")|©|(?i:\(c\))[ \t]*(?:(?i:copyright)|" + _YEAR + r")"
    r"|Copyright[ \t]+(?:by[ \t]+)?(?!" + _LEGAL + r")\p{Lu}|(?i:all rights reserved)[^\p{L}\p{N}\n]*$)[^\n]*$"
)
#: A first line that only names a short licence, in lower case.
TITLE = r"\A[^\p{L}\p{N}]*+(?=[^\n]*licen[cs]e)(?:(?:the|mit|expat|x11|isc|bsd|new|revised|modified|simplified|[23]|two|three|clause|licen[cs]e)\b[^\p{L}\p{N}\n]*+)++\n(?=\s*+\S)"


def plain_words(text: Column) -> Column:
    """The text in lower-case words parted by single spaces, in one spelling."""
    text = F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), F.lit(" "))
    for other, one in SPELLINGS.items():
        text = F.replace(text, F.lit(f" {other} "), F.lit(f" {one} "))
    text = F.regexp_replace(text, r" neither the names? of .{1,100}? nor the names of ", " neither the name of the copyright holder nor the names of ")
    return F.trim(text)


def canonical(text: Column) -> Column:
    """The plain words of a text without its title and copyright statements."""
    return plain_words(F.regexp_replace(F.lower(F.regexp_replace(text, STATEMENT, " ")), TITLE, " "))


def digest(words: Column) -> Column:
    return F.sha2(words.cast("binary"), 256)


def known_licenses(spark: SparkSession) -> DataFrame:
    """``license`` and ``text`` of the licences and notices that come with the library.

    A file is named after its licence; what follows an underscore tells versions of the text apart.
    """
    rows = [(path.stem.split("_")[0], path.read_text()) for path in sorted(TEXTS.glob("*.txt"))]
    rows += [(name, text[: text.index(END) + n]) for name, text in rows if END in text for n in (0, len(END))]
    return spark.createDataFrame(rows + [(name, text) for name, texts in NOTICES.items() for text in texts], "license string, text string")


def scan(docs: DataFrame, known: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """For each row ``text_digest``, ``text_license`` (of the whole text) and ``notices`` (licences that its lines hold).

    Every line is looked up. On one line a title or copyright statement can't be
    told from what follows, so a line matches with those of the known text or with none.

    NULL texts have a NULL digest; they, and texts without a letter or digit, match
    nothing. Repeated rows stay. If two licences have the same canonical text,
    the first name counts.
    """
    forms = F.array(digest(canonical(F.col("text"))), digest(plain_words(F.col("text"))))
    known = known.select(F.explode(forms).alias("digest"), "license").groupBy("digest").agg(F.min("license").alias("license"))
    body = F.col("_text")
    rows = docs.select(*keep, F.col(text).cast("string").alias("_text")).withColumn("_row", F.monotonically_increasing_id())
    lines = F.transform(F.split(body, "\n"), lambda line: F.struct(digest(plain_words(line)).alias("digest"), F.lit(False).alias("whole")))
    whole = F.array(F.struct(digest(canonical(body)).alias("digest"), F.lit(True).alias("whole")))
    units = rows.select(*keep, "_row", F.explode(F.concat(whole, F.coalesce(lines, F.array().cast("array<struct<digest: string, whole: boolean>>")))).alias("_unit"))
    found = units.join(known, F.col("_unit.digest") == F.col("digest"), "left").filter(F.col("_unit.whole") | F.col("license").isNotNull())
    return found.groupBy("_row").agg(
        *[F.any_value(c).alias(c) for c in keep],
        F.max(F.when(F.col("_unit.whole"), F.col("_unit.digest"))).alias("text_digest"),
        F.max(F.when(F.col("_unit.whole"), F.col("license"))).alias("text_license"),
        F.array_sort(F.collect_set(F.when(~F.col("_unit.whole"), F.col("license")))).alias("notices"),
    ).drop("_row")


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """The licence of every document, if its text is one, and the licences its lines name."""
    return scan(read_table(spark, source_dir, "documents"), known_licenses(spark), ["doc_id"])
