"""Operators that look at each text: benchmark passages, personal data, secrets, licences and rules."""

from __future__ import annotations

import random
import re
import textwrap

import brute_force
from pyspark.sql import functions as F

from logbrook.llm import credentials, decontamination, host_rules, licenses, personal_data


def _texts(df):
    return {r.doc_id: r.text for r in df.collect()}


def _benchmark(docs, items):
    found = decontamination.find_benchmark_text(docs, items, block_bytes=400)
    rows = found.select("doc_id", "n_words", decontamination.hit_words().alias("hit"), "item_ids").collect()
    return [(r.doc_id, r.n_words, r.hit, r.item_ids) for r in rows]


def test_benchmark_search_finds_what_a_plain_search_finds(spark):
    rng = random.Random(3)
    word = lambda: rng.choice(["a", "of", "The", "harbour", "LANTERN", "é", "x1"]) + rng.choice(["", ",", "."])
    text = lambda n: rng.choice([" ", "\n", "  "]).join(word() for _ in range(n))
    items = [(i, text(rng.choice([1, 3, 9, 10, 11, 40]))) for i in range(12)] + [(50, None), (51, ""), (52, "--")]
    items += [(60, items[5][1]), (61, items[7][1] + " more"), items[0]]
    docs = [(i, text(rng.randrange(60)) + " " + rng.choice(items[:12])[1].upper() + "! " + text(5)) for i in range(40)]
    found = _benchmark(
        spark.createDataFrame(docs, "doc_id bigint, text string"),
        spark.createDataFrame(items, "item_id bigint, text string")
    )
    texts = dict(docs)
    assert len(found) == len(docs)
    for doc_id, n_words, hit, ids in found:
        assert (n_words, hit, ids) == brute_force.benchmark_overlap(texts[doc_id], items)


def test_benchmark_search_takes_odd_rows(spark, odd_docs, no_docs):
    items = spark.createDataFrame(
        [(1, "word7 of the tale word8 of the tale word9 of"), (None, "日本語 text")], "item_id bigint, text string"
    )
    found = _benchmark(odd_docs.withColumn("hits", F.lit("clash")), items)
    assert len(found) == 10 and {f[0] for f in found if f[2]} == {4, 5, 6}
    assert not _benchmark(no_docs, items) and not any(f[2] for f in _benchmark(odd_docs, items.limit(0)))
    kept = decontamination.without_benchmark_text(odd_docs, items)
    assert kept.columns == odd_docs.columns and kept.count() == 6


def _odd_numbers(rng):
    parts = ["a.b%c@x-y.co.uk", "@x.y", "a@b", "me@x.y@z.w", "1.2.3.4.5", "300.1.1.1", "4539 1488 0343 6467", "4539-1488-0343-6468", "+1 (366) 555-9807",
             "+12", "12", "9" * 30, "token: secret: abcdefghijkl", 'API_KEY = "abcdefghijkl', "passwd=short", "AKIA" + "A" * 14, "AKIAAKIA", "deadbeef" * 3, "é", "\n", "-"]
    return "".join(rng.choice(parts) + rng.choice([" ", "", "."]) for _ in range(12))


def test_spans_match_plain_patterns(spark, odd_docs, no_docs):
    rng = random.Random(4)
    rows = [(i, _odd_numbers(rng), "s") for i in range(300)]  # made-up identifiers and credentials
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string").unionByName(
        odd_docs.selectExpr("doc_id + 1000 AS doc_id", "text", "source")
    )
    texts = _texts(docs)
    private = personal_data.find_personal_data(docs).select("doc_id", credentials.joined("base").alias("s")).collect()
    secret = credentials.find_secrets(docs).select("doc_id", credentials.joined("base").alias("s")).collect()
    assert len(private) == len(secret) == 310
    assert all(r.s == brute_force.spans(texts[r.doc_id], brute_force.PERSONAL) for r in private)
    assert all(r.s == brute_force.spans(texts[r.doc_id], brute_force.SECRET) for r in secret)
    assert not personal_data.find_personal_data(no_docs).count() and not credentials.find_secrets(no_docs).count()


def test_a_term_that_gives_an_identifier_away_is_a_span(spark):
    fill = "the cat sat on a mat near old door by warm light all day long".split()
    rng = random.Random(5)
    text = lambda mid: " ".join(rng.sample(fill, 6)) + f" {mid} " + " ".join(rng.sample(fill, 6))
    rows = [
        text("Zorblat jo@made.up") for _ in range(6)
    ] + [text(f"u{i}@made.up") for i in range(60)]  # made-up addresses
    found = personal_data.find_personal_data(
        spark.createDataFrame(list(enumerate(rows)), "doc_id bigint, text string")
    ).collect()
    for r in found:
        more = [s for s in r.spans if s not in r.base]
        assert [rows[r.doc_id][s.start : s.end] for s in more] == (["Zorblat"] if r.doc_id < 6 else [])
    first = next(r for r in found if r.doc_id == 0)
    clean = personal_data.sanitise(rows[0], [tuple(s) for s in first.spans])
    assert "Zorblat" not in clean and "[email]" in clean


def _disclosed(spark, rows):
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(rows)), "doc_id bigint, text string"))
    return {rows[r.doc_id][s.start : s.end] for r in found.collect() for s in r.spans if s not in r.base}


def _pages(names, others):
    """Made-up pages: some with the given words in the middle, the others with an address each."""
    fill = "the cat sat on a mat near old door by warm light all day long".split()
    rng = random.Random(7)
    text = lambda mid: " ".join(rng.choices(fill, k=20)) + f" {mid} " + " ".join(rng.choices(fill, k=20))
    return [text(n) for n in names], [text(f"u{i}@made.up") for i in range(others)]


def test_copies_do_not_hide_a_disclosing_term(spark):
    pages, others = _pages(["Zorblat jo@made.up"] * 6, 60)
    assert _disclosed(spark, pages * 12 + others) == {"Zorblat"}


def test_terms_near_identifiers_seen_once_or_twice_are_judged(spark):
    names = ["Zorblat +1 366 555 9807"] * 2 + ["Quimby jo@made.up"] + ["Harbour al@made.up"] + ["harbour"] * 9
    pages, others = _pages(names, 60)
    assert _disclosed(spark, pages + others) == {"Zorblat", "Quimby"}


def test_disclosing_terms_count_however_far_they_stand(spark):
    far = "- " * 250
    pages, others = _pages([f"Zorblat {far} jo@made.up"] * 6, 60)
    assert _disclosed(spark, pages + others) == {"Zorblat"}


def test_copied_examples_are_told_from_live_secrets(spark):
    copied, own = "AKIA" + "EXAMPLE" * 2, "AKIA" + "Q7" * 8  # made-up credentials
    rows = [(i, f"key {copied}", f"s{i}") for i in range(5)] + [(9, f"key {own} {copied}", "s1")]
    found = credentials.find_secrets(spark.createDataFrame(rows, "doc_id bigint, text string, source string"))
    live = {r.doc_id: [s.live for s in r.secrets] for r in found.collect()}
    assert live == {**{i: [False] for i in range(5)}, 9: [True, False]}


def test_repositories_and_owners_tell_examples_of_every_kind(spark):
    key, common, hot = "Zq7" * 9, "Xk4" * 9, "AKIA" + "R5" * 8  # made-up credentials
    rows = [(i, f"see {key}", f"s{i}") for i in range(2)] + [(10 + i, f"see {common}", f"s{i}") for i in range(3)]
    rows += [(100 + i, f"key {hot}", "s1") for i in range(40)]
    found = credentials.find_secrets(spark.createDataFrame(rows, "doc_id bigint, text string, source string"))
    live = {r.doc_id: [s.live for s in r.secrets] for r in found.collect()}
    assert live == {0: [True], 1: [True], 10: [], 11: [], 12: [], **{100 + i: [False] for i in range(40)}}


def test_licences_match_in_any_spelling(spark, odd_docs, no_docs):
    known = spark.createDataFrame(
        [("MIT", "Released under the MIT License."), ("X", "Use it as you like.\nFavor the authorized copy.")],
        "license string, text string"
    )
    rows = [
        (1, "Intro\nRELEASED under the MIT licence\nmore"),
        (2, "Copyright (c) 2020 A. Author\n\nuse it, as you like: favour the authorised copy!"),
        (3, "under the MIT License")
    ]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id bigint, text string"), known)
    assert {r.doc_id: r.licenses for r in found.collect()} == {1: ["MIT"], 2: ["X"], 3: []}
    assert licenses.find_licenses(odd_docs, known).count() == 10 and not licenses.find_licenses(no_docs, known).count()


def test_full_licence_texts_are_found_alone_and_in_files(spark, odd_docs):
    texts = {path.stem: path.read_text("utf-8") for path in licenses.TEXTS.glob("*.txt")}
    assert {"MIT", "BSD-2-Clause", "BSD-3-Clause", "ISC", "Apache-2.0", "GPL-3.0-only", "LGPL-2.1-only"} <= set(texts)
    notice = "Copyright (c) 2020 A. Author\n\n"
    rows = [(name, notice + text) for name, text in texts.items()]
    for name, text in texts.items():  # the same words as a comment in a source file, in lines of another width
        for width in (40, 71):
            comment = "\n".join(f" * {line}" for line in textwrap.wrap(" ".join(text.split()), width))
            rows.append((name, f"/* {notice}{comment}\n */\nint main() {{ return 0; }}\n"))
    other = texts["BSD-3-Clause"].replace("the University", "Lantern Works Ltd.").replace("THE REGENTS", "THE OWNER")
    rows += [("BSD-3-Clause", re.sub(r"(?m)^[123]\.", "*", other)), ("", texts["MIT"][:-20]), ("", None)]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id bigint, text string")
    known = licenses.known_licenses(spark)
    found = {r.doc_id: r.licenses for r in licenses.find_licenses(docs, known).collect()}
    assert found == {i: [name] if name else [] for i, (name, _) in enumerate(rows)}
    assert licenses.find_licenses(odd_docs, known).count() == 10


def test_rule_counts_match_plain_counts(spark, odd_docs, no_docs):
    rng = random.Random(6)
    text = lambda: "".join(
        rng.choice(["a", "b", "c#", "dd"]) + rng.choice([" ", "  ", "\n", "\n \n"]) for _ in range(rng.randrange(90))
    )
    docs = spark.createDataFrame(
        [(i, text(), f"s{i % 3}") for i in range(200)], "doc_id bigint, text string, source string"
    )
    docs = docs.unionByName(odd_docs.selectExpr("doc_id + 1000 AS doc_id", "text", "source"))
    texts = _texts(docs)
    judged = host_rules.judge(docs).collect()
    assert len(judged) == 210 and not host_rules.judge(no_docs).count()
    for r in judged:
        assert (
            r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words
        ) == brute_force.rule_counts(texts[r.doc_id])


def test_a_bad_host_loses_all_documents(spark):
    good = " ".join(f"w{i}" for i in range(60))
    rows = [
        (i, "too short" if i % 10 else good, "bad") for i in range(200)
    ] + [(200 + i, good, f"h{i % 9}") for i in range(200)] + [(500, "too short", "h1")]
    kept = host_rules.judge(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).where("kept")
    assert {r.doc_id for r in kept.collect()} == set(range(200, 400))


def test_a_licence_is_found_whatever_the_length_of_its_owners_name(spark):
    text = (licenses.TEXTS / "BSD-3-Clause.txt").read_text("utf-8")
    owner = "The Made Up Society of " + "Very " * 40 + "Long Names"
    named = text.replace("the University", owner).replace("THE REGENTS", owner.upper())
    assert len(owner) > 200 and owner in named and owner.upper() in named
    docs = spark.createDataFrame([(1, named)], "doc_id bigint, text string")
    assert licenses.find_licenses(docs, licenses.known_licenses(spark)).first().licenses == ["BSD-3-Clause"]
