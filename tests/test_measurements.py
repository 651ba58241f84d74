"""Nested Avro values: round trips through a plain encoder, schema resolution and the measurements load."""

from __future__ import annotations

import json
import math
import random
import struct

import pytest

from logbrook.functions import avro
from logbrook.operators import decode
from logbrook.plans import measurements
from logbrook.sources.tables import read_table

POINT = {"type": "record", "name": "Point", "fields": [{"name": "x", "type": "float"}, {"name": "n", "type": "int"}]}
WRITER = {
    "type": "record", "name": "Row", "namespace": "a.b", "fields": [
        {"name": "points", "type": {"type": "array", "items": POINT}},
        {"name": "gone", "type": {"type": "map", "values": "double"}},
        {"name": "sizes", "type": {"type": "map", "values": "int"}},
        {"name": "kind", "type": {"type": "enum", "name": "Kind", "symbols": ["p", "q"]}},
        {"name": "note", "type": ["null", "string"]},
        {"name": "last", "type": "a.b.Point"},
    ]
}
WIDE_POINT = {
    "type": "record", "name": "Point", "fields": [
        {"name": "n", "type": "long"}, {"name": "x", "type": "double"}, {"name": "at", "type": "long", "default": 7}
    ]
}
READER = {
    "type": "record", "name": "Row", "fields": [
        {"name": "last", "type": WIDE_POINT},
        {"name": "points", "type": {"type": "array", "items": "Point"}},
        {"name": "sizes", "type": {"type": "map", "values": "long"}},
        {"name": "kind", "type": {"type": "enum", "name": "Kind", "symbols": ["q", "p", "r"]}},
        {"name": "note", "type": ["null", "string"], "default": None},
        {"name": "box", "type": {"type": "record", "name": "Box", "fields": [{"name": "w", "type": "int"}]}, "default": {"w": 3}},
    ]
}


def number(n: int) -> bytes:
    n, out = (n << 1) ^ (n >> 63), bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def text(s: str) -> bytes:
    return number(len(s.encode())) + s.encode()


def blocks(items: list[bytes], rng: random.Random) -> bytes:
    """The items in one block, in one with its size in bytes, or in two."""
    cut = rng.choice([len(items), len(items) // 2])
    out = b""
    for part in (items[:cut], items[cut:]):
        if part and rng.random() < 0.5:
            out += number(-len(part)) + number(len(b"".join(part))) + b"".join(part)
        elif part:
            out += number(len(part)) + b"".join(part)
    return out + number(0)


def read_as(spark, bodies: list[bytes], writer: dict, reader: dict) -> list:
    """The records that framed bodies of ``writer`` give by ``reader``, or the reason why not."""
    registry = spark.createDataFrame(
        [(1, "t-value", 1, json.dumps(writer)), (2, "t-value", 2, json.dumps(reader))],
        "schema_id int, subject string, version int, schema string",
    )
    rows = [(i, bytearray(b"\0\0\0\0\1" + body)) for i, body in enumerate(bodies)]
    messages = spark.createDataFrame(rows, "offset bigint, value binary")
    found = decode.decode_framed(messages, decode.Registry.load(registry), "t-value", record="record")
    return [r.error or r.record.asDict(recursive=True) for r in found.orderBy("offset").collect()]


def test_nested_values_round_trip_into_a_later_schema(spark):
    rng = random.Random(1)
    bodies, wanted = [], []
    for _ in range(300):
        points = [(rng.choice([0.5, -2.25, math.inf]), rng.randrange(-2**31, 2**31)) for _ in range(rng.randrange(4))]
        sizes = {rng.choice("abé") * i: rng.randrange(-99, 99) for i in range(rng.randrange(4))}
        note = rng.choice([None, "", "日本"])
        point = lambda p: struct.pack("<f", p[0]) + number(p[1])
        body = blocks([point(p) for p in points], rng) + blocks([text("k") + struct.pack("<d", 1.5)], rng)
        # The first entry comes again with another value, of which the last counts.
        entries = [text(k) + number(v) for k, v in sizes.items()]
        body += blocks([text(next(iter(sizes))) + number(5), *entries] if sizes else entries, rng) + number(1)
        body += (number(0) if note is None else number(1) + text(note)) + point((1.5, -1))
        bodies += [body, body[:-1], body + b"x"]
        row = {
            "points": [{"n": n, "x": x, "at": 7} for x, n in points], "sizes": sizes, "kind": "q",
            "note": note, "last": {"x": 1.5, "n": -1, "at": 7}, "box": {"w": 3}
        }
        wanted += [row, decode.BAD_BODY, decode.BAD_BODY]
    assert read_as(spark, bodies, WRITER, READER) == wanted


def one_field(avro_type) -> dict:
    return {"type": "record", "name": "Row", "fields": [{"name": "f", "type": avro_type}]}


@pytest.mark.parametrize(
    ("writer", "reader", "body"),
    [
        ("string", "int", text("a")), (["null", "int"], "int", number(0)),
        ({"type": "array", "items": ["null", "int"]}, {"type": "array", "items": "int"}, number(1) + number(0) * 2),
        ({"type": "map", "values": "string"}, {"type": "map", "values": "long"}, number(0)),
        (
            {"type": "array", "items": {"type": "enum", "name": "E", "symbols": ["a"]}},
            {"type": "array", "items": {"type": "enum", "name": "E", "symbols": ["b"]}}, number(1) + number(0) * 2,
        ),
        ("long", "long", b"\xff" * 10 + b"\x01"), ("bytes", "bytes", number(-1)),
        ({"type": "array", "items": "int"}, {"type": "array", "items": "int"}, number(3) + number(1)),
    ],
)
def test_values_that_the_reader_does_not_accept(spark, writer, reader, body):
    assert read_as(spark, [body], one_field(writer), one_field(reader)) == [decode.BAD_BODY]


def test_a_type_that_holds_itself_is_refused():
    with pytest.raises(avro.AvroSchemaError):
        avro.parse_record_schema('{"type": "record", "name": "R", "fields": [{"name": "r", "type": ["null", "R"]}]}')


def test_measurements_land_once_and_failures_are_kept_once(spark, small_dir, scratch_dir):
    messages = read_table(spark, small_dir, "measured_messages")
    registry = read_table(spark, small_dir, "measured_schemas")
    early = messages.where("offset < 20")

    def load(source):
        return measurements.load_measurements_into(
            spark, source, registry, "measurements_once", f"{scratch_dir}/table", f"{scratch_dir}/failed"
        )

    def positions(df, partition="partition", offset="offset"):
        return sorted((r[partition], r[offset]) for r in df.collect())

    load(early)
    loaded = positions(load(messages), "src_partition", "src_offset")
    failed = positions(spark.read.parquet(f"{scratch_dir}/failed"))
    assert loaded and len(set(loaded)) == len(loaded) and not set(loaded) & set(failed)
    assert sorted(loaded + failed) == positions(messages.where("value IS NOT NULL").select("partition", "offset").distinct())
    assert positions(load(messages), "src_partition", "src_offset") == loaded
    assert positions(spark.read.parquet(f"{scratch_dir}/failed")) == failed
    rows = spark.table("measurements_once")
    assert rows.where("pageview.userid IS NULL OR device IS NULL OR clicks IS NULL OR timings IS NULL").count() == 0
    assert rows.schema["clicks"].dataType.simpleString() == "array<struct<element:string,x:float,y:float,at_ms:bigint>>"
