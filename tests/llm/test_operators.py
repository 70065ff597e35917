"""Each training-data operator against a plain computation, on small made-up rows with odd ones among them."""

from __future__ import annotations

import base64
import hashlib
import io
import os
import random
import re
import textwrap
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from ledgerlink.llm import bpe, licenses, mixing, pii, quality, repeats, similar, token_files, topk, warc

WORD = r"[^\x20\x09-\x0D]+"
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_texts() -> list[str | None]:
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefghijé", k=rng.randint(2, 8))) for _ in range(400)]
    base = [" ".join(rng.choices(vocabulary, k=rng.randint(60, 250))) for _ in range(30)]
    near = []
    for text in base[:12]:
        for _ in range(4):
            words = text.split(" ")
            for _ in range(rng.randint(0, 5)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            near.append(" ".join(words))
    odd = [None, "", " ", "one", "one two", "ONE two", "\n\na b\na b\n", "x " * 3000, "a" * 5000, "é\x1c　😀 #*| 1.2.3.4"]
    return base + near + base[:3] + odd


@pytest.fixture(scope="module")
def rows():
    return [(i, t, "en", None if i % 7 == 0 else f"s{i % 5}", None) for i, t in enumerate(made_up_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4).persist()


def test_counts_and_verdict(docs, rows):
    def plain(text):
        words = re.findall(WORD, text or "")
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        times = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if re.search(WORD, line)]
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)

    found = {r.doc_id: r for r in quality.judge(docs, ["doc_id"]).collect()}
    for doc_id, text, *_ in rows:
        want, r = plain(text), found[doc_id]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert r.kept != r.base_failed  # these texts have no outliers


def test_small_languages_are_judged_by_themselves(spark):
    rng = random.Random(7)
    text = lambda size: " ".join("".join(rng.choices("abcdefghijklmnop", k=max(1, round(rng.gauss(size, 1))))) for _ in range(80))
    rows = [(i, text(9), "fi", "web", None) for i in range(280)] + [(i, text(4), "vi", "web", None) for i in range(280, 340)]
    rows += [(340, text(4).replace(" ", " #|# "), "vi", "web", None), (341, text(9), "vi", "web", None), (342, text(4), "ga", "web", None)]
    found = quality.judge(spark.createDataFrame(rows, SCHEMA), ["doc_id"])
    assert sorted(r.doc_id for r in found.filter("not kept").collect()) == [340, 341]


def test_components_equal_all_pairs(docs, rows):
    sets = {}
    for doc_id, text, *_ in rows:
        words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and root[a] > root[b] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                    root[a], changed = root[b], True
    found = similar.similar_components(docs, size=3, percent=90).collect()
    assert {r.id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), root[i]) for i, s in sets.items()}


def test_different_texts_stay_whatever_their_ids(spark):
    rng = random.Random(3)
    texts = [" ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(40)) for _ in range(7)]
    ids = [None, None, None, 5, 5, 6, 7]
    rows = [(i, t, "en", "s", None) for i, t in zip(ids, texts, strict=True)] + [(8, texts[5], "en", "s", None), (None, texts[0], "en", "s", None)]
    kept = corpus_pipeline.keep_one_of_each_group(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert sorted(r.text for r in kept) == sorted(texts)
    assert [r.doc_id for r in kept if r.text == texts[5]] == [6]


def test_repeated_strings_are_removed(docs, rows):
    data = {i: (t or "").encode() for i, t, *_ in rows}
    times = Counter(d[p : p + 200] for d in data.values() for p in range(len(d) - 199))
    found = {r.doc_id: r for r in repeats.remove_repeats(docs, ["doc_id"]).collect()}
    for i, d in data.items():
        gone = np.zeros(len(d) + 1, bool)
        for p in range(len(d) - 199):
            if times[d[p : p + 200]] > 1:
                gone[p : p + 200] = True
        assert bytes(found[i].kept) == bytes(b for b, g in zip(d, gone, strict=False) if not g)
        assert found[i].n_spans == np.count_nonzero(np.diff(gone.astype(int), prepend=0) == 1)


@pytest.mark.parametrize("copies", [2, 3])
def test_rows_held_several_times_are_removed_as_repeats(spark, copies):
    rng = random.Random(copies)
    text, other = ("".join(rng.choices("abcdefghij ", k=n)) for n in (260, 300))
    table = spark.createDataFrame([(1, text)] * copies + [(2, other)], "doc_id long, text string").coalesce(1)
    found = sorted((r.doc_id, bytes(r.kept).decode(), r.n_removed) for r in repeats.remove_repeats(table, ["doc_id"]).collect())
    assert found == [(1, "", 260)] * copies + [(2, other, 0)]


def test_mix_meets_its_targets(spark, docs):
    sized = docs.select("doc_id", "source", mixing.word_count(docs.text).alias("size"), mixing.draw("doc_id", "text").alias("draw"))
    found = mixing.mix(sized, mixing.rotating_weights(sized)).collect()
    assert len(found) == docs.count() and all(0 <= r.repeats <= 3 for r in found)
    sources = {r.source: (r.source_size, r.target) for r in found}
    assert sum(t for _, t in sources.values()) == pytest.approx(sum(s for s, _ in sources.values()))
    for source, (_, target) in sources.items():
        own = [r for r in found if r.source == source]
        assert abs(sum(r.repeats * r["size"] for r in own) - target) <= max(r["size"] for r in own) / 2 + 1


def test_byte_bpe_equals_tiktoken(docs, rows):
    import tiktoken

    path = bpe.default_ranks()
    plain = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=bpe.Codec(path).ranks, special_tokens={})
    ids = {r.doc_id: list(r.ids) for r in bpe.encode(docs, ["doc_id"], path).collect()}
    assert ids == {i: plain.encode_ordinary(t or "") for i, t, *_ in rows}
    for r in bpe.round_trip(docs, ["doc_id"], path).collect():
        assert r.decoded_sha256 == hashlib.sha256((rows[r.doc_id][1] or "").encode()).hexdigest()


def test_long_pieces_equal_tiktoken():
    import tiktoken

    codec = bpe.Codec(bpe.default_ranks())
    plain = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=codec.ranks, special_tokens={})
    rng = random.Random(6)
    texts = ["".join(rng.choices(letters, k=n)) for letters in ("a", "ab", "aeinrst", "abcdefghijklmnopqrstuvwxyz", "éàüñ", "日本語中文", "=-", "0123456789") for n in (513, 3000, 30_000)]
    texts += ["".join(rng.choices(["the", "ing", "tion", "a", "er", "on", "in"], k=40_000)), "".join(rng.choices("etaoinshr", k=150_000))]
    assert [[int(i) for i in ",".join(ids).split(",")] for ids in codec.encode(texts)] == [plain.encode_ordinary(t) for t in texts]


def test_packed_ids_round_trip(docs, rows, scratch):
    rng = np.random.default_rng(1)
    for ids in ([], [5], [0] * 3000, [2**64 - 1, 2**60, 2**60 - 1, 1] * 700, rng.integers(0, 50_000, 9_999)):
        ids = np.array(ids, np.uint64)
        words, escaped, blocks = token_files.pack(ids)
        assert (token_files.unpack(words, escaped, blocks, len(ids)) == ids).all()

    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain, start, want = Tokenizer.from_file(path), 0, []
    for i, text, *_ in rows:
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        want.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_files.read_token_files(token_files.write_token_files(docs, scratch, path)).collect())) == want


def test_word_ids_are_those_of_whole_texts():
    tokenizer = token_files.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rng = random.Random(3)
    # Made-up texts: letters with and without accents, contractions, white space and control words.
    letters = [*map(chr, range(0x180)), *"'''''stredlvm<|>" * 8, "\u0301", "İ", "Σ", "<|endoftext|>", *" " * 60]
    texts = ["".join(rng.choices(letters, k=rng.randrange(30))) for _ in range(5000)]
    want = [x.ids for x in tokenizer.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    assert [ids.tolist() for ids in tokenizer.encode(pa.array(texts))] == want

    # Plain words need the model only, which is several times as fast.
    plain = ["They're HERE, café-crème: 42 Straßen!!"]
    want = tokenizer.tokenizer.encode(plain[0], add_special_tokens=False).ids
    tokenizer.tokenizer = None
    assert [ids.tolist() for ids in tokenizer.encode(pa.array(plain))] == [want]


def test_archives_give_pages_back(spark, scratch):
    pages = [(1, "http://a.example/\r\nx", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u", None), (4, "u", ""), (5, "u", "\r\n\r\n" * 9)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r.page_id: r for r in warc.read_archives(warc.write_archives(table, scratch)).collect()}
    assert {i: r.refers_to for i, r in found.items()} == {1: None, 2: 1, 3: None, 4: 3, 5: None}
    for i, _, html in pages:
        payload = (html or "").encode()
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
    with pytest.raises(ValueError):
        list(warc.records(io.BytesIO(zlib.compress(warc.make_record(1, "u", b"x", None)[:-3], wbits=31))))


@pytest.mark.parametrize("block", [4096, 50])
def test_top_k_equals_all_scores(spark, monkeypatch, block):
    monkeypatch.setattr(topk, "CANDIDATES", block)
    monkeypatch.setattr(topk, "QUERIES", max(block // 10, 1))
    rng = np.random.default_rng(2)
    vectors = [(i, [float(x) for x in rng.normal(size=6)]) for i in range(300)] + [(300, None), (301, [float("nan")] * 6), (302, [None] * 6)]
    vectors += [(400 + i, vectors[0][1]) for i in range(15)]
    table = spark.createDataFrame(vectors, "vec_id long, v array<float>")
    table = table.select("vec_id", topk.quantised(table.v).alias("vector"))
    whole = {r.vec_id: np.array(r.vector) for r in table.collect() if r.vector is not None}
    assert len(whole) == 315
    found = topk.top_k(table, table.filter("vec_id % 50 = 0")).collect()
    want = [(q, n + 1, i, -s) for q in whole if q % 50 == 0 for n, (s, i) in enumerate(sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:10])]
    assert sorted(map(tuple, found)) == sorted(want)


def test_personal_data_is_found_and_learned(spark):
    # Made-up numbers: after the word "hotline:" most values are valid phone numbers, one lacks its plus sign.
    texts = [f"our hotline: +1 (555) 010-{1000 + i} works" for i in range(20)] + ["our hotline: 555-0199 works", None, "", "a.b@c.d_e@f.g 1.2.3.999 and 4111 1111 1111 1111"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in pii.find_spans(table, ["doc_id"]).collect()}
    assert [s.kind for s in found[0].base] == ["phone"] and not found[21].base and not found[22].base
    assert [(s.start, s.end, s.kind) for s in found[20].learned] == [(13, 21, "phone")]
    assert [s.kind for s in found[23].base] == ["email", "email", "card"]
    clean = {r.doc_id: r.text for r in pii.redact(table).collect()}
    assert clean[20] == clean[0] == "our hotline: <PHONE> works" and clean[21] is None
    assert clean[23] == "<EMAIL><EMAIL> 1.2.3.999 and <CARD>"


def test_learned_values_may_hold_spaces(spark):
    # Made-up numbers: the last ones lack the plus sign that the fixed pattern needs.
    texts = [f"our hotline: +1 (555) 010-{1000 + i} works" for i in range(20)]
    texts += ["our hotline: (555) 010-1234 works", "hotline: 555-0199", "try 555-0199 24 hours", "room 12 +1 (555) 010-1000 7"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in pii.redact(table).collect()}
    assert [clean[i] for i in range(20, 24)] == ["our hotline: <PHONE> works", "hotline: <PHONE>", "try <PHONE> 24 hours", "room 12 <PHONE>"]


def test_learned_values_make_new_contexts_count(spark):
    # Made-up numbers: "fax:" and "desk:" never precede one that the fixed pattern describes.
    texts = [f"hotline: +1 (555) 010-{1000 + i} works" for i in range(60)] + [f"hotline: 555-{i:04}" for i in range(8)]
    texts += [f"fax: 555-{i:04}" for i in range(10)] + [f"desk: 555-{i:04}" for i in range(2, 12)] + ["order 555-0011 or 77"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = [r.text for r in pii.redact(table).orderBy("doc_id").collect()]
    assert clean[68:] == ["fax: <PHONE>"] * 10 + ["desk: <PHONE>"] * 10 + ["order <PHONE> or 77"]


def test_licences_match_in_other_spellings(spark):
    mit = (licenses.TEXTS / "MIT.txt").read_text()
    texts = ["Copyright (c) 2020 Someone\n\n" + mit.upper().replace(",", ""), mit[:-40], "text\nLICENCED under the Apache Licence, version 2.0.", None]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.text_license, r.notices) for r in licenses.scan(table, licenses.known_licenses(spark), ["doc_id"]).collect()}
    assert found == {0: ("MIT", []), 1: (None, []), 2: (None, ["Apache-2.0"]), 3: (None, [])}


def test_usual_copies_of_whole_licences_match(spark):
    known = licenses.known_licenses(spark)
    files = [(path.stem.split("_")[0], path.read_text()) for path in sorted(licenses.TEXTS.glob("*.txt"))]
    text = {name: (licenses.TEXTS / f"{name}.txt").read_text() for name in ("MIT", "ISC", "BSD-3-Clause", "Apache-2.0")}
    wrapped = lambda name, width: "\n\n".join(textwrap.fill(part, width) for part in text[name].split("\n\n"))
    copies = [("MIT", f"{title}\n\nCopyright (c) 2020 Someone\n\n{text['MIT']}") for title in ("MIT License", "The MIT License (MIT)")]
    copies += [("ISC", f"ISC License\n\nCopyright 2020 Someone\n\n{wrapped('ISC', width)}") for width in range(60, 90)]
    copies += [("BSD-3-Clause", f"BSD 3-Clause License\n\nCopyright (c) 2020, Someone\nAll rights reserved.\n\n{wrapped('BSD-3-Clause', 79)}")]
    copies += [("Apache-2.0", text["Apache-2.0"].split("   APPENDIX:")[0]), (None, text["Apache-2.0"][:5000])]
    rows = files + copies
    found = licenses.scan(spark.createDataFrame([(i, t) for i, (_, t) in enumerate(rows)], "doc_id long, text string"), known, ["doc_id"]).collect()
    assert {r.doc_id: r.text_license for r in found} == {i: name for i, (name, _) in enumerate(rows)}


def test_licences_on_one_long_line_match(spark):
    line = " ".join((licenses.TEXTS / "MIT.txt").read_text().split())
    table = spark.createDataFrame([(1, f"about this program\n{line}\nand more")], "doc_id long, text string")
    (row,) = licenses.scan(table, licenses.known_licenses(spark), ["doc_id"]).collect()
    assert (row.text_license, row.notices) == (None, ["MIT"])


def test_empty_tables_give_empty_results(spark, scratch):
    none = spark.createDataFrame([], SCHEMA)
    assert quality.judge(none, ["doc_id"]).count() == 0
    assert similar.similar_components(none).count() == 0
    assert repeats.remove_repeats(none, ["doc_id"]).count() == 0
    assert bpe.encode(none, ["doc_id"], bpe.default_ranks()).count() == 0
    assert pii.redact(none).count() == 0
    assert licenses.scan(none, licenses.known_licenses(spark), ["doc_id"]).count() == 0
    sized = none.selectExpr("source", "0L as size", "0L as draw")
    assert mixing.mix(sized, mixing.rotating_weights(sized)).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, vector array<long>")
    assert topk.top_k(vectors, vectors).count() == 0
    assert warc.read_archives(warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/w")).count() == 0
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert token_files.read_token_files(token_files.write_token_files(none, f"{scratch}/t", path)).count() == 0


def test_learned_values_are_found_without_a_word_before_them(spark):
    # Made-up numbers: the last ones lack the plus sign that the fixed pattern needs.
    texts = [f"our hotline: +1 (555) 010-{1000 + i} works" for i in range(60)]
    texts += ["hotline: 555-0199", "hotline: 555-0198", "555-0199 is my number", "555-0198\n555-0199\n"]
    table = spark.createDataFrame(list(enumerate(texts)), "row_key long, text string").withColumnRenamed("row_key", "_key")
    clean = {r._key: r.text for r in pii.redact(table.selectExpr("_key", "text", "1 as row_key", "2 as found", "3 as maybe")).collect()}
    assert [clean[i] for i in range(60, 64)] == ["hotline: <PHONE>", "hotline: <PHONE>", "<PHONE> is my number", "<PHONE>\n<PHONE>\n"]


def test_fixed_patterns_equal_plain_regular_expressions(spark):
    email, ip = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
    card, phone = r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"

    def luhn(digits: str) -> bool:
        worth = [int(d) if i % 2 == 0 else int(d) * 2 - 9 * (int(d) > 4) for i, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(worth) % 10 == 0

    valid = {
        "email": (email, lambda v: True), "ip": (ip, lambda v: all(int(p) <= 255 for p in v.split("."))),
        "card": (card, lambda v: luhn(re.sub(r"\D", "", v))), "phone": (phone, lambda v: 10 <= len(re.sub(r"\D", "", v)) <= 15),
    }
    rng = random.Random(12)
    pieces = ["4111 1111 1111 1111", "+1 (555) 010-1234", "1.2.3.4", "a@b.c", "12", "255", ".", "@", "+", "-", " ", "é", "0", "\n", "a"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(1, 30))) for _ in range(400)]
    found = {r.i: r for r in pii.find_spans(spark.createDataFrame(list(enumerate(texts)), "i long, text string"), ["i"]).collect()}
    for i, text in enumerate(texts):
        want = sorted((m.start(), n, m.end(), kind) for n, (kind, (p, ok)) in enumerate(valid.items()) for m in re.finditer(p, text) if ok(m[0]))
        assert [tuple(s) for s in found[i].base] == want, text


def test_long_runs_of_digits_take_little_time(spark):
    texts = ["1.2.3.4 " + "7" * 1_000_000, "+" + "1" * 1_000_000 + " 1.2.3.4"]
    found = {r.i: r for r in pii.find_spans(spark.createDataFrame(list(enumerate(texts)), "i long, text string"), ["i"]).collect()}
    assert [[s.kind for s in found[i].base] for i in (0, 1)] == [["ip"], ["ip"]]


def test_every_licence_that_comes_along_is_found_on_one_line(spark):
    names = [path.stem for path in sorted(licenses.TEXTS.glob("*.txt"))]
    rows = [(i, "about this program\n" + " ".join((licenses.TEXTS / f"{n}.txt").read_text().split()) + "\nand more") for i, n in enumerate(names)]
    known = licenses.known_licenses(spark).unionByName(spark.createDataFrame([("Own", "Ask Jo before use.")], "license string, text string"))
    rows.append((len(names), "x\nask JO, before use\ny"))
    found = {r.doc_id: r.notices for r in licenses.scan(spark.createDataFrame(rows, "doc_id long, text string"), known, ["doc_id"]).collect()}
    assert found == {i: [n.split("_")[0]] for i, n in enumerate([*names, "Own"])}
