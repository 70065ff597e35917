"""Every stage of the corpus pipeline on made-up rows with odd ones among them, and the whole run."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline
from ledgerlink.llm import bpe

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, found int"


def prose(seed: int, words: int = 120) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    texts = [prose(i) for i in range(60)]
    rows = [(i, t, "en", None if i % 5 == 0 else f"s{i % 3}", len(t)) for i, t in enumerate(texts)]
    rows += [(100, texts[0] + " more", "en", "s1", 1), rows[1], (None, prose(200), "en", "s1", None), (None, prose(201), None, None, None), (7, prose(202), "en", "s2", 5)]
    rows += [(101, None, None, None, None), (102, "", "en", "s1", 0), (103, "too short", "en", "s1", 9), (104, "again and " * 40_000, "en", "s1", None)]
    # Extra columns whose names clash with those made on the way.
    return spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(4).persist()


def ids(df) -> list:
    return sorted((r.doc_id for r in df.collect()), key=lambda i: (i is None, i))


def test_quality_rules_keep_clean_documents(spark, docs):
    kept = pipeline.keep_good(spark, docs, "")
    assert kept.columns == pipeline.COLUMNS
    assert ids(kept) == sorted([*range(60), 1, 7, 100]) + [None, None]


def test_one_document_of_each_group_stays(spark, docs):
    kept = pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == pipeline.COLUMNS
    assert ids(kept) == sorted([*range(60), 7, 101, 102, 103, 104]) + [None, None]


def test_personal_data_is_replaced_and_counted_anew(spark):
    rows = [(1, "write to a@b.example now", "en", "s", 24), (2, "clean", "en", "s", 5), (3, None, None, None, None), (1, "write to a@b.example now", "en", "s", 24)]
    found = pipeline.redact_personal_data(spark, spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA), "")
    assert sorted(map(tuple, found.select("doc_id", "text", "n_chars").collect())) == [(1, "write to <EMAIL> now", 20)] * 2 + [(2, "clean", 5), (3, None, None)]


def test_sources_are_mixed_within_three_times_their_size(spark, docs):
    taken = pipeline.mix_sources(spark, docs, "")
    assert taken.columns == pipeline.COLUMNS
    times = {r.text: r["count"] for r in taken.groupBy("text").count().collect()}
    assert all(n <= (6 if text == prose(1) else 3) for text, n in times.items() if text)  # empty texts add no words
    assert {r.text for r in docs.collect()} >= set(times)


def test_the_whole_run_gives_token_ids(spark, docs, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    found = pipeline.run(spark, scratch).collect()
    clean = {i: prose(i) for i in range(1, 60) if i != 7}
    codec = bpe.Codec(bpe.default_ranks())
    assert len(found) > 40 and all(0 < len(r.ids) for r in found)
    for r in found:
        if r.doc_id in clean:
            assert codec.decode([[",".join(map(str, r.ids))]]) == [clean[r.doc_id].encode()]


def test_an_empty_table_passes_through_every_stage(spark, docs):
    none = docs.limit(0)
    assert all(stage(spark, none, "").isEmpty() for _, stage in pipeline.STAGES)
