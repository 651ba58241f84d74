"""Operators on the whole corpus: near duplicates, mixing, token records, models and the pipeline."""

from __future__ import annotations

import os
import random
import struct
import tracemalloc

import brute_force
import corpus_pipeline
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logbrook.llm import decontamination, language, mixing, near_duplicates, quality, token_records
from logbrook.llm.queries import held_out

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_one_row_of_each_class_stays_whatever_its_key(spark):
    text = lambda name: " ".join(f"{name}{i}" for i in range(30))
    rows = [(7, text("a")), (3, text("a")), (None, text("a")), (None, text("b")), (None, text("c")), (None, text("c"))]
    rows += [(5, None), (6, "--"), (None, ""), (8, text("d")), (8, text("e"))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = near_duplicates.one_of_each_class(docs.union(docs.where("doc_id IS NOT NULL")))  # as if loaded twice
    assert kept.columns == docs.columns
    expected = [rows[i] for i in (1, 3, 4, 6, 7, 8, 9, 10)]
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted(expected, key=repr)


def test_near_duplicates_match_all_pairs(spark, odd_docs, no_docs, monkeypatch):
    monkeypatch.setattr(near_duplicates, "GROUP_BLOCK", 8)  # so that groups are compared block by block
    rng = random.Random(7)
    rows = []
    for _ in range(12):
        words = [f"w{rng.randrange(500)}" for _ in range(120)]
        for _ in range(rng.choice([1, 2, 30])):
            copy = list(words)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = "new" + str(rng.random())[2:]
            rows.append((len(rows), " ".join(copy)))
    rows += [(len(rows), rows[0][1].upper()), (len(rows) + 1, "a b"), (len(rows) + 2, "A, b")]
    found = {
        r.doc_id: r for r in near_duplicates.join_near_duplicates(
            spark.createDataFrame(rows, "doc_id bigint, text string")
        ).collect()
    }
    root = {i: i for i, _ in rows}
    links = dict.fromkeys(root, 0)
    for i, a in rows:
        for j, b in rows[i + 1 :]:
            if brute_force.similarity(a, b) >= 0.8:
                links[i] += 1
                links[j] += 1
                low, high = sorted((root[i], root[j]))
                root = {k: low if r == high else r for k, r in root.items()}
    assert {i: (r.class_id, r.n_links) for i, r in found.items()} == {i: (root[i], links[i]) for i in root}

    odd = near_duplicates.join_near_duplicates(odd_docs).collect()
    assert len(odd) == 10 and {r.doc_id: r.class_id for r in odd} == {i: 5 if i == 6 else i for i in range(9)}
    assert not near_duplicates.join_near_duplicates(no_docs).count()


def test_prefix_is_shortened_until_the_recall_is_reached():
    length = near_duplicates.prefix_length()
    missed = lambda n: (1 - near_duplicates.SIMILARITY**n) ** near_duplicates.TREES
    assert missed(length) <= 1 - near_duplicates.RECALL < missed(length + 1)


def test_mix_meets_its_targets(spark, odd_docs, no_docs):
    rng = random.Random(8)
    sizes = {"a": 3000, "b": 300, "c": 300, "d": 20, None: 100}
    rows = [(i, "w " * rng.randrange(1, 40), s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    mixed = mixing.mix(docs, levels=3).orderBy("doc_id").collect()
    assert len(mixed) == len(rows) and mixed == mixing.mix(docs, levels=3).orderBy("doc_id").collect()
    by = {s: [r for r in mixed if r.source == s] for s in sizes}
    for rs in by.values():
        taken = sum(r.size * len(r.shards) for r in rs)
        assert abs(taken - rs[0].target) <= 20 and max(len(r.shards) for r in rs) <= 3
    total = sum(r.size for r in mixed)
    assert by["d"][0].target == 3 * by["d"][0].source_size  # its share is more than it can give
    assert sum(rs[0].target for rs in by.values()) == pytest.approx(total)
    assert by["b"][0].target <= by["a"][0].target
    copies = mixing.mixed_documents(docs)
    assert copies.columns == docs.columns and copies.count() == sum(len(r.shards) for r in mixed)
    assert mixing.mix(odd_docs.withColumn("size", F.lit("clash"))).count() == 10 and not mixing.mix(no_docs).count()


def test_token_records_round_trip(spark, odd_docs, no_docs, scratch_dir):
    token_records.write_records(odd_docs, f"{scratch_dir}/odd", TOKENIZER)
    rows = sorted(token_records.read_records(spark, f"{scratch_dir}/odd").collect(), key=lambda r: r.start)
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    assert [r.doc_id for r in rows] == sorted([*texts, 4])
    tokenizer, before = Tokenizer.from_file(TOKENIZER), 0
    for r in rows:
        ids = [*tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, token_records.END_ID]
        assert (r.start, list(struct.unpack(f"<{r.n_tokens}I", r.tokens))) == (before, ids)
        before += len(ids)
    token_records.write_records(no_docs, f"{scratch_dir}/none", TOKENIZER)
    assert not token_records.read_records(spark, f"{scratch_dir}/none").count()


def test_word_cache_gives_the_tokenizers_ids():
    words, tokenizer = token_records.WordIds(TOKENIZER), Tokenizer.from_file(TOKENIZER)
    parts = [
        "It's", "DON'T.", "a,b.", "x.", "Ünï.", "éA", "J̌", "<|endoftext|>", "<|ENDOFTEXT|>", "12.", "İ", "ΟΔΟΣ.", " ", " ", "\x1d", "日本", "!!!", ".", ","
    ]
    rng = random.Random(9)
    texts = [rng.choice([" ", "\n", ""]).join(rng.choices(parts, k=6)) for _ in range(500)]
    # Words of random characters of many scripts, with punctuation after them.
    scripts = [0x41, 0xC0, 0x130, 0x370, 0x400, 0x5D0, 0x620, 0x900, 0x9DF, 0xE01, 0x1100, 0x1E00, 0xAC00, 0xFB1D, 0x300]
    for _ in range(3000):
        word = "".join(chr(rng.choice(scripts) + rng.randrange(32)) for _ in range(rng.randint(1, 3)))
        texts.append(f"{word}{rng.choice(['', ',', '.)', '!s'])} হয়, {word}?")
    for text, found in zip(texts, words.of(texts)):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert found == struct.pack(f"<{len(ids)}H", *ids), text


def test_repeated_words_are_not_held_one_by_one():
    words, texts = token_records.WordIds(TOKENIZER), ["the tale " * 200_000, None, "", " \n"]
    tracemalloc.start()
    found = words.of(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    pair = words.tokenizer.encode("the tale", add_special_tokens=False).ids
    assert found == [words.pack(pair) * 200_000, b"", b"", b""]
    assert peak < 10_000_000  # 400,000 words of Python take more than twice that


def test_damaged_records_are_refused():
    record = token_records.frame(b"abcd")
    assert token_records.unframe(record) == b"abcd"
    for i in range(len(record)):
        with pytest.raises(ValueError):
            token_records.unframe(record[:i] + bytes([record[i] ^ 1]) + record[i + 1 :])


def test_languages_and_quality_on_held_out_documents(spark, data_root, odd_docs, no_docs):
    folder = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = language.fit(docs.where(~held_out()))
    found = language.with_language(docs.where(held_out()), model)
    assert found.where("lang_pred = lang").count() >= 0.97 * found.count()
    odd = {r.doc_id: r for r in language.with_language(odd_docs, model).collect()}
    assert {i for i, r in odd.items() if r.lang_pred == language.UNKNOWN} == {0, 1, 2}
    assert not language.with_language(no_docs, model).count()
    assert {
        r.lang_pred for r in language.with_language(odd_docs, language.fit(no_docs)).collect()
    } == {language.UNKNOWN}

    labels = spark.read.parquet(f"{folder}/labels.parquet").where("quality IS NOT NULL").select("doc_id", "quality")
    labelled = docs.join(labels, "doc_id")
    scorer = quality.fit(docs, labels.where(~held_out()))
    scored = quality.with_scores(labelled.where(held_out()), scorer).select(
        "quality", (F.col("score") >= quality.KEEP_FROM).cast("int").alias("p")
    )
    assert scored.where("p = quality").count() >= 0.93 * scored.count()
    assert all(0 <= r.score <= 1 for r in quality.with_scores(odd_docs, scorer).collect())
    assert quality.good_documents(
        odd_docs, scorer
    ).columns == odd_docs.columns and not quality.with_scores(no_docs, scorer).count()
    assert quality.with_scores(
        odd_docs, quality.fit(docs, labels.where("quality = 1"))
    ).where("score > 0.9").count() == 10


def test_pipeline_on_odd_tables(spark, odd_dir):
    rows = corpus_pipeline.run(spark, odd_dir)
    assert rows.count() > 500 and rows.select("start").distinct().count() == rows.count()


def test_stages_keep_columns_that_are_named_like_their_own(spark):
    rng = random.Random(9)
    texts = [" ".join(f"w{rng.randrange(900)}" for _ in range(60)) for _ in range(24)]
    names = ["size", "n_words", "hits", "gap", "cut", "passes", "mix_shard", "score", "shards", "row", "own_0"]
    rows = [(i, t, f"s{i % 2}", *(f"{name} {i}" for name in names)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, " + ", ".join(f"{n} string" for n in names))
    items = spark.createDataFrame([("i", texts[0])], "item_id string, text string")
    labelled = [(100 + i, " ".join(rng.choices(w, k=80)), i % 2) for i in range(80) for w in [["good", "prose", "reads"] if i % 2 else ["x1", "$$", "zz"]]]
    train = spark.createDataFrame(labelled, "doc_id bigint, text string, quality int")
    model = quality.fit(train.select("doc_id", "text"), train.select("doc_id", "quality"))
    stages = {
        "quality": quality.good_documents(docs, model, keep_from=0.0),
        "copies": near_duplicates.one_of_each_class(docs),
        "benchmark": decontamination.without_benchmark_text(docs, items),
        "mix": mixing.mixed_documents(docs),
    }
    for name, kept in stages.items():
        found = set(map(tuple, kept.collect()))
        assert kept.columns == docs.columns and found <= set(rows), name
        assert len(found) >= 12 if name == "mix" else found == set(rows[name == "benchmark" :]), name
