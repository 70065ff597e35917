"""Personal data in texts: fixed patterns, and contexts learned from the corpus.

E-mail addresses, IP addresses, payment cards and phone numbers that match fixed
patterns are the seeds. The word before a seed is a context. Contexts and the
values seen in them form a graph, and scores travel along it: a context is worth
the share of its values that are known to be of its kind, and a value is worth
as much as its contexts together. Values that no pattern describes, but that
occur in trustworthy contexts, are reported with the kind of those contexts. They
then count as known in all their contexts, until no more values are learned.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlink.llm.few_rows import join_few
from ledgerlink.llm.storage import read_table, store

KINDS = ("email", "ip", "card", "phone")
#: The patterns never give characters back once taken, so long texts need no deep stack.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
#: A run of words with digits on one line may be an identifier, and so may a word with an at sign.
_NUMBER = r"[^\s0-9@]*+[0-9][^\s@]*+(?!\S)"
CANDIDATE = rf"(?<!\S)(?:{_NUMBER}(?:[ \t]++{_NUMBER})*+|[^\s0-9@]*+[0-9@]\S*+)"

#: A context counts from so many different seeds on, learned ones included; a value, from this score on.
MIN_SEEDS, MIN_SCORE = 5, 0.8
#: Characters before a span in which its context word is looked for.
NEAR = 60

SPAN = "array<struct<start: int, end: int, value: string, before: string>>"


def matches(text: Column, pattern: str) -> Column:
    """All matches, leftmost first: start, end (code points, end exclusive), the match, and the text just before it."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        one = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"), F.right(pair["gap"], F.lit(NEAR)).alias("before"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(one)).alias("spans"))

    pairs = F.zip_with(found, F.slice(between, 1, F.size(found)), lambda v, g: F.struct(v.alias("value"), g.alias("gap")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))
    return F.aggregate(pairs, start, step, lambda state: state["spans"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def is_ip(value: Column) -> Column:
    part = lambda p: F.length(F.ltrim(p, F.lit("0"))) <= 3
    small = lambda p: F.coalesce(F.try_to_number(F.concat(F.lit("0"), F.ltrim(p, F.lit("0"))), F.lit("9999")), F.lit(0)) <= 255
    return F.forall(F.split(value, r"\."), lambda p: part(p) & small(p))


def is_card(value: Column) -> Column:
    """14 to 19 digits with a right check digit (Luhn)."""
    digits = _digits(value)
    n = F.length(digits)

    def worth(i: Column) -> Column:
        d = F.substr(digits, n - i, F.lit(1)).cast("int")
        return F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d)

    total = F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(0), lambda a, i: a + worth(i))
    return F.when(n.between(14, 19), total % 10 == 0).otherwise(False)


def is_phone(value: Column) -> Column:
    return F.length(_digits(value)).between(10, 15)


def base_spans(text: Column) -> dict[str, Column]:
    """Valid matches of each kind. Texts without the least sign of a kind aren't searched."""
    none = F.array().cast(SPAN)
    searched = {
        "email": (F.contains(text, F.lit("@")), matches(text, EMAIL)),
        "ip": (F.rlike(text, F.lit(r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]")), F.filter(matches(text, IP), lambda m: is_ip(m["value"]))),
        "card": (F.rlike(text, F.lit(r"[0-9](?:[ -]?[0-9]){13}")), F.filter(matches(text, CARD), lambda m: is_card(m["value"]))),
        "phone": (F.rlike(text, F.lit(r"\+[0-9]")), F.filter(matches(text, PHONE), lambda m: is_phone(m["value"]))),
    }
    return {kind: F.when(sign, spans).otherwise(none) for kind, (sign, spans) in searched.items()}


def _context(before: Column) -> Column:
    """The last word before a span, in lower case; NULL where there is none."""
    return F.nullif(F.lower(F.regexp_extract(before, r"(\S{1,40})\s*$", 1)), F.lit(""))


def _before_base(run: Column) -> Column:
    """A candidate up to the first of its words that touches a base span; its value is empty if that is the first word."""
    touching = lambda kind: F.filter(kind, lambda b: (b["start"] < run["end"]) & (run["start"] < b["end"]))
    first = F.least(*[F.array_min(F.transform(touching(k), lambda b: b["start"])) for k in KINDS])
    value = F.regexp_replace(F.substr(run["value"], F.lit(1), F.greatest(first - run["start"], F.lit(0))), r"(?:^|\s++)\S*+\z", "")
    cut = F.struct(run["start"].alias("start"), (run["start"] + F.length(value)).alias("end"), value.alias("value"), run["before"].alias("before"))
    return F.when(first.isNull(), run).otherwise(cut)


def find_spans(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """For each row ``base`` and ``learned``: arrays of (start, order, end, kind), sorted; beside the columns in ``keep``.

    ``learned`` holds spans that only their contexts tell, none of which touches
    a base span. NULL and empty texts have no spans. Rows that are equal get equal
    spans. ``order`` is the place of the kind in ``KINDS``; ``row_key`` is a hash of the row.
    """
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = docs.select(*keep, body.alias("_text")).withColumn("row_key", F.xxhash64(*keep, "_text"))
    found = rows.withColumns(base_spans(F.col("_text")) | {"candidate": F.when(F.rlike("_text", F.lit("[0-9@]")), matches(F.col("_text"), CANDIDATE)).otherwise(F.array().cast(SPAN))})
    short = lambda column: F.transform(column, lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"), F.xxhash64(F.lower(m["value"])).alias("value"), _context(m["before"]).alias("context")))
    # A learned value may be followed by other numbers, so the first word of a run is looked up as well.
    head = lambda value: F.regexp_extract(value, r"^\S+", 0)
    heads = lambda column: F.transform(column, lambda m: F.struct(F.xxhash64(F.lower(head(m["value"]))).alias("value"), (m["start"] + F.length(head(m["value"]))).alias("end")))
    found = found.withColumn("candidate", F.filter(F.transform("candidate", _before_base), lambda m: m["value"] != ""))
    found = store(found.select(*keep, "row_key", *[short(F.col(c)).alias(c) for c in (*KINDS, "candidate")], heads(F.col("candidate")).alias("head")), "spans")

    def tagged(kind: str) -> Column:
        return F.transform(kind, lambda m: F.struct(m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("order"), m["end"].alias("end"), F.lit(kind).alias("kind")))

    base = F.array_sort(F.concat(*[tagged(k) for k in KINDS]))
    seeds = [found.select("row_key", F.explode(k).alias("m"), F.lit(k).alias("kind")) for k in KINDS]
    seeds = reduce(DataFrame.unionByName, seeds).select(F.col("m.value").alias("value"), F.col("m.context").alias("context"), "kind")
    unknown = found.select("row_key", F.explode(F.arrays_zip("candidate", "head")).alias("m")).select("row_key", "m.candidate.*", "m.head")
    unknown = store(unknown, "candidates")

    # One row for each context, value and kind known for the value; hot contexts shrink before they are shuffled.
    # A candidate without a word before it has no context to be learned from, but is found if its value is learned elsewhere.
    edges = seeds.unionByName(unknown.select("value", "context", F.lit(None).cast("string").alias("kind"))).filter("context is not null").distinct()
    edges = store(edges, "context-graph")
    size = edges.groupBy("context").agg(F.count("*").alias("values"))
    known = store(edges.filter("kind is not null").groupBy("context", "kind").agg(F.count("*").alias("seeds")), "seeds")
    links = edges.filter("kind is null").select("context", "value")
    # Learned values are seeds of the next round, in all their contexts. More seeds never lower a score, so this ends.
    seeds, before = known, None
    while True:
        counted = seeds.groupBy("context", "kind").agg(F.sum("seeds").alias("seeds")).filter(F.col("seeds") >= MIN_SEEDS)
        worth = store(counted.join(size, "context").select("context", "kind", (F.col("seeds") / F.col("values")).alias("worth")), "contexts")
        missed = F.exp(F.sum(F.log(F.greatest(1 - F.col("worth"), F.lit(1e-9)))))
        values = links.join(worth, "context").groupBy("value", "kind").agg((1 - missed).alias("score"))
        values = store(values.filter(F.col("score") >= MIN_SCORE), "values")
        now = values.count()
        if now == 0 or (before is not None and now <= before):
            break
        before = now
        seeds = known.unionByName(links.join(values, "value").groupBy("context", "kind").agg(F.count("*").alias("seeds")))
    order = F.element_at(F.create_map(*[F.lit(x) for i, k in enumerate(KINDS) for x in (k, i)]), F.col("kind"))
    best = Window.partitionBy("value").orderBy(F.desc("score"), order)
    chosen = values.withColumn("place", F.row_number().over(best)).filter("place = 1").select("value", "kind")
    whole = unknown.select("row_key", "start", "end", "value")
    first = unknown.filter(F.col("head.end") < F.col("end")).select("row_key", "start", "head.end", "head.value")
    spans = whole.unionByName(first).join(store(chosen, "learned-values"), "value").select("row_key", F.struct("start", order.alias("order"), "end", "kind").alias("span"))
    spans = spans.groupBy("row_key", "span.start").agg(F.max_by("span", "span.end").alias("span"))
    learned = store(spans.groupBy("row_key").agg(F.array_sort(F.collect_set("span")).alias("learned")), "learned-spans")
    empty = F.array().cast(learned.schema["learned"].dataType)
    return found.withColumn("base", base).join(learned, "row_key", "left").select(*keep, "row_key", "base", F.coalesce("learned", empty).alias("learned"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """The same rows and columns, with every span in ``text`` replaced by its kind in angle brackets.

    Spans that overlap become one, of the kind that starts first. NULL texts stay NULL.
    """
    spans = find_spans(docs.select(text), [], text).select("row_key", F.array_sort(F.concat("base", "learned")).alias("spans")).filter(F.size("spans") > 0)
    spans = store(spans.dropDuplicates(["row_key"]), "redactions")
    joined = join_few(docs, F.xxhash64(F.coalesce(F.col(text).cast("string"), F.lit(""))), spans)
    body = F.coalesce(F.col("row")[text].cast("string"), F.lit(""))

    def step(state: Column, s: Column) -> Column:
        gap = F.substr(body, state["at"] + 1, s["start"] - state["at"])
        apart = s["start"] >= state["at"]
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.when(apart, F.concat(state["parts"], F.array(gap, F.concat(F.lit("<"), F.upper(s["kind"]), F.lit(">"))))).otherwise(state["parts"]).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    clean = F.aggregate("found.spans", start, step, lambda s: F.concat(F.array_join(s["parts"], ""), F.substr(body, s["at"] + 1)))
    value = {text: F.when(F.col("found").isNull(), F.col("row")[text]).otherwise(clean)}
    return joined.select(*[value.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def _is(kind: str):
    return lambda span: span["kind"] == kind


def document_identifiers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_spans(read_table(spark, source_dir, "documents"), ["doc_id"])
    counts = [F.size(F.filter("base", _is(k))).cast("long").alias(f"n_{k}") for k in KINDS]
    everything = F.array_sort(F.concat("base", "learned"))
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("base")).cast("binary"), 256).alias("base_sha256"), _listed(everything).alias("spans"))
