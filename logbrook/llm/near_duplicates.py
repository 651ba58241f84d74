"""Joining documents whose word 5-grams overlap, with banded MinHash.

Every text gets several short sequences of minimum hashes, one for each of
``TREES``.  Texts that have one of them in common are candidates.  Their length
is the greatest at which pairs at the threshold are still found with the wanted
probability.  Candidates are then compared exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logbrook.llm.texts import checkpointed, pieces, plain_words, written

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.9995
TREES = 16
SIGNATURE_LENGTH = 8
#: Texts of a prefix group that one task compares with each other; larger groups are compared block by block.
GROUP_BLOCK = 256
_MIX = 0x9E3779B97F4A7C15
_SEEDS = np.random.default_rng(5).integers(0, 1 << 63, (2, TREES * SIGNATURE_LENGTH), np.uint64)
_POWERS = np.random.default_rng(6).integers(0, 1 << 63, 64, np.uint64) | np.uint64(1)


def prefix_length(
    similarity: float = SIMILARITY, recall: float = RECALL, trees: int = TREES, longest: int = SIGNATURE_LENGTH
) -> int:
    """The longest signature prefix by which a pair at the threshold still meets in some tree with probability ``recall``."""
    length = longest
    while length > 1 and 1 - (1 - similarity**length) ** trees < recall:
        length -= 1
    return length


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(_MIX)
    return h ^ (h >> np.uint64(29))


def _word_hashes(words: bytes) -> np.ndarray:
    out, at = [], 0
    while at < len(words) - 1:  # a megabyte at a time, cut between words
        end = len(words) if at + (1 << 20) >= len(words) else words.index(b" ", at + (1 << 20)) + 1
        text = np.frombuffer(words, np.uint8, end - 1 - at, at)
        starts = np.flatnonzero(text == 32)
        place = np.arange(len(text)) - np.repeat(starts, np.diff(starts, append=len(text)))
        out.append(np.add.reduceat((text.astype(np.uint64) + np.uint64(1)) * _POWERS[place & 63], starts))
        at = end - 1
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def shingles(text: str | None) -> np.ndarray:
    """Sorted hashes of the text's runs of five words; a shorter text is one run, one without words has none."""
    words = plain_words(text)
    if not words.strip():
        return np.zeros(0, np.uint64)
    hashes = _mixed(_word_hashes(words))
    run = min(SHINGLE_WORDS, len(hashes))
    total = np.zeros(len(hashes) - run + 1, np.uint64)
    for i in range(run):
        total = total * np.uint64(0x100000001B3) + hashes[i : i + len(total)]
    return np.unique(_mixed(total))


def tree_keys(runs: np.ndarray, length: int) -> np.ndarray:
    """For every tree a number that stands for the first ``length`` minimum hashes of its signature."""
    odd, add = _SEEDS[:, : TREES * length, None]
    least = np.full(TREES * length, np.iinfo(np.uint64).max)
    for i in range(0, len(runs), 4096):
        least = np.minimum(least, (runs[None, i : i + 4096] * (odd | np.uint64(1)) + add).min(1))
    keys = np.zeros(TREES, np.uint64)
    for column in least.reshape(TREES, length).T:
        keys = _mixed(keys * np.uint64(0x100000001B3) + column)
    return keys.view(np.int64)


def _digest(runs: np.ndarray) -> bytes | None:
    return hashlib.blake2b(runs.tobytes(), digest_size=16).digest() if len(runs) else None


def _sign(length: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            runs = [shingles(t) for t in batch.column("text").to_pylist()]
            keys = [tree_keys(r, length).tolist() if len(r) else None for r in runs]
            columns = [
                batch.column("doc"), pa.array(map(_digest, runs), pa.binary()), pa.array(keys, pa.list_(pa.int64()))
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["doc", "digest", "keys"])

    return sign


def _compare(rows: list[dict], similarity: float) -> Iterator[tuple]:
    """For each text of a prefix group: the first text of its component there and the documents it links to."""
    members = {}
    for row in rows:
        runs = shingles(row["text"])
        if row["doc"] not in members and _digest(runs) == row["digest"]:
            members[row["doc"]] = (row, set(runs.tolist()))
    docs = sorted(members)
    own = [members[d] for d in docs]
    if len(own) < 2:
        return
    tree, across = own[0][0]["tree"], own[0][0]["low"] != own[0][0]["high"]
    keys = np.array([row["keys"][:tree] for row, _ in own]).reshape(len(own), tree)
    blocks = np.array([row["own_block"] for row, _ in own])
    sizes = np.array([len(s) for _, s in own])
    root, links = list(range(len(own))), [0] * len(own)

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    for i in range(len(own) - 1):
        new = ~(keys[i + 1 :] == keys[i]).any(1)  # pairs that share an earlier tree's prefix are compared there
        new &= (blocks[i + 1 :] != blocks[i]) == across
        new &= np.minimum(sizes[i + 1 :], sizes[i]) >= similarity * np.maximum(sizes[i + 1 :], sizes[i])
        for j in (np.flatnonzero(new) + i + 1).tolist():
            shared = len(own[i][1] & own[j][1])
            if shared >= similarity * (sizes[i] + sizes[j] - shared):
                links[i] += own[j][0]["copies"]
                links[j] += own[i][0]["copies"]
                a, b = sorted((top(i), top(j)))
                root[b] = a
    for i, doc in enumerate(docs):
        if links[i]:
            yield doc, docs[top(i)], links[i]


def _verify(similarity: float, schema: pa.Schema):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in pieces(batches, "text") for row in batch.to_pylist())
        found = []
        for _, group in groupby(rows, key=lambda r: (r["tree"], r["key"], r["low"], r["high"])):
            found += _compare(list(group), similarity)
            if len(found) > 10_000:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*found), schema)], schema=schema
                )
                found = []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), schema)], schema=schema)

    return verify


def components(links: DataFrame) -> DataFrame:
    """The connected component of every node of ``links`` (``a``, ``b``): ``node`` and ``root``, its least node.

    Alternates two steps until nothing changes: every node passes its larger neighbours on to the least node
    it knows, then its smaller ones.  Rounds grow with the logarithm of the links' number, and no task holds a node's neighbours together.
    """
    edges = checkpointed(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    )
    state = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")
        edges = checkpointed(small.union(least.select("a", F.col("least").alias("b"))).distinct())
        before, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
            return roots.union(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def join_near_duplicates(
    docs: DataFrame, text: str = "text", key: str = "doc_id", similarity: float = SIMILARITY, recall: float = RECALL
) -> DataFrame:
    """One row per row of ``docs``: its key, ``class_id`` and ``n_links``.

    ``n_links`` counts the other documents whose sets of 5-word runs have a Jaccard similarity of ``similarity`` or
    more; ``class_id`` is the least key that can be reached over such links.  Case and punctuation do not count.
    Texts with equal sets are compared once for all.  A null text or one without words has no links and is its own class.
    Keys must not be null; a repeated row counts as one more copy.
    """
    plain = docs.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    kind = plain.schema["doc"].dataType.simpleString()
    signed = checkpointed(
        plain.mapInArrow(_sign(prefix_length(similarity, recall)), f"doc {kind}, digest binary, keys array<bigint>")
    )
    texts = signed.where("digest IS NOT NULL").groupBy("digest").agg(
        F.min("doc").alias("doc"), F.count("*").alias("copies"), F.any_value("keys").alias("keys")
    )

    places = texts.select("doc", F.posexplode("keys").alias("tree", "key"))
    groups = places.groupBy("tree", "key").agg(
        F.count("*").alias("members"), F.bit_xor(F.xxhash64("doc")).alias("set")
    ).where("members > 1")
    blocks = F.ceil(F.col("members") / GROUP_BLOCK).cast("int")
    own = F.pmod(F.xxhash64("doc"), blocks).cast("int")
    placed = places.join(groups, ["tree", "key"]).select(
        "doc", F.struct("tree", "key", own.alias("own_block"), blocks.alias("blocks"), "members", "set").alias("place")
    )
    # Near copies often meet in many trees.  Groups of the same texts are compared in their first tree only.
    places = placed.groupBy("doc").agg(F.sort_array(F.collect_list("place")).alias("places"))
    same = F.transform("places", lambda p: F.struct(p["members"], p["set"]))
    first = F.filter("places", lambda p, i: F.array_position(same, F.struct(p["members"], p["set"])) == i + 1)
    candidates = texts.join(places.select("doc", first.alias("places")), "doc")
    pair = F.explode(F.sequence(F.lit(0), F.col("place.blocks") - 1)).alias("other")
    rows = (
        plain.join(candidates, "doc")
        .select("doc", "text", "digest", "copies", "keys", F.explode("places").alias("place"))
        .select("*", pair)
        .select("doc", "text", "digest", "copies", "keys", "place.tree", "place.key", "place.own_block",
                F.least("place.own_block", "other").alias("low"), F.greatest("place.own_block", "other").alias("high"))
    )
    group = ["tree", "key", "low", "high"]
    schema = pa.schema(
        [
            ("doc", pa.int64() if kind == "bigint" else pa.string()),
            ("root", pa.int64() if kind == "bigint" else pa.string()),
            ("links", pa.int64())
        ]
    )
    found = checkpointed(
        rows.repartition(*group).sortWithinPartitions(*group).mapInArrow(
            _verify(similarity, schema), f"doc {kind}, root {kind}, links bigint"
        )
    )

    roots = components(found.select(F.col("doc").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("doc").agg(F.sum("links").alias("links"))
    classes = (
        texts.select("digest", "doc", "copies")
        .join(links, "doc", "left")
        .join(roots.withColumnRenamed("node", "doc"), "doc", "left")
        .select(
            "digest",
            F.coalesce("root", "doc").alias("root"),
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links")
        )
    )
    return signed.join(classes, "digest", "left").select(
        F.col("doc").alias(key), F.coalesce("root", "doc").alias("class_id"), F.coalesce(
            "links", F.lit(0)
        ).cast("bigint").alias("n_links")
    )


def one_of_each_class(docs: DataFrame, text: str = "text", key: str = "doc_id", **options) -> DataFrame:
    """One row of every class, that with the least key, with its own columns.

    Keys may be null or repeated.  Rows without words are no copies of each other unless they share a key.
    """
    row = "row"
    while row in map(str.lower, docs.columns):
        row += "_"
    rows = written(docs.withColumn(row, F.monotonically_increasing_id()), "documents")
    wordless = ~F.coalesce(F.regexp_like(text, F.lit(r"[0-9A-Za-z]|[^\x00-\x7F]")), F.lit(False))
    keys = rows.select(F.col(row).alias("id"), F.col(key).alias("key"), F.when(wordless, F.col(key)).alias("same"))
    classes = join_near_duplicates(rows, text, row, **options).select(F.col(row).alias("id"), "class_id")
    first = F.min(F.struct(F.col("key").isNull().alias("keyless"), "key", "id"))["id"]
    kept = keys.join(classes, "id").groupBy("same", F.when(F.col("same").isNull(), F.col("class_id"))).agg(first.alias("kept"))
    return rows.join(kept, rows[row] == kept["kept"], "left_semi").drop(row)
