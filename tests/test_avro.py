"""The expression-based Avro codec against known byte vectors, a plain-Python reader and round trips."""

from __future__ import annotations

import json
import math
import random
import struct

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logbrook import schemas
from logbrook.functions import avro
from logbrook.operators import decode

import avro_oracle

V1 = avro.parse_record_schema(schemas.PAGEVIEW_V1_AVRO)

# Bodies encoded with the Avro Java library: (viewtime, userid, pageid, hex).
VECTORS = [
    (1, "User_1", "Page_10", "020c557365725f310e506167655f3130"),
    (11, "User_9", "Page_99", "160c557365725f390e506167655f3939"),
    (1704067207179, "User_8", "Page_69", "96c090a598630c557365725f380e506167655f3639"),
    (64, "a", "b", "800102610262"),
    (-1, "", "é", "010004c3a9"),
    (9223372036854775807, "", "", "feffffffffffffffff010000"),
    (-9223372036854775808, "", "", "ffffffffffffffffff010000"),
]


def _decode(spark, bodies, writer=V1, reader=None):
    df = spark.createDataFrame([(None if b is None else bytearray(b),) for b in bodies], "value binary")
    out, ok, fields = avro.decode_record(df, "value", F.when(F.col("value").isNotNull(), F.lit(1)), writer, reader)
    return out.select(ok.alias("ok"), *[c.alias(n) for n, c in fields.items()]).collect()


def test_known_vectors_decode(spark):
    rows = _decode(spark, [bytes.fromhex(h) for *_, h in VECTORS])
    assert [(r.viewtime, r.userid, r.pageid) for r in rows] == [v[:3] for v in VECTORS]
    assert all(r.ok for r in rows)


def test_known_vectors_encode(spark):
    df = spark.createDataFrame([v[:3] for v in VECTORS], "viewtime bigint, userid string, pageid string")
    body = avro.encode_record({f: F.col(f) for f in V1.field_names}, V1)
    assert [bytes(r.b).hex() for r in df.select(body.alias("b")).collect()] == [v[3] for v in VECTORS]


def test_truncated_trailing_and_null(spark):
    good = bytes.fromhex(VECTORS[0][3])
    rows = _decode(spark, [good[:-1], good + b"\x00", b"", None, bytes.fromhex("ffffffffffffffffffff01")])
    assert [r.ok for r in rows] == [False, False, False, False, False]
    assert all(r.viewtime is None for r in rows)


def test_framed_bytes_are_not_a_plain_record(spark):
    framed = b"\x00\x00\x00\x00\x01" + bytes.fromhex(VECTORS[0][3])
    assert _decode(spark, [framed])[0].ok is False


@settings(max_examples=5, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.integers(min_value=-(2**63), max_value=2**63 - 1),
            st.text(max_size=30),
            st.text(max_size=30),
        ),
        min_size=1,
        max_size=40,
    )
)
def test_round_trip(spark, records):
    df = spark.createDataFrame(records, "viewtime bigint, userid string, pageid string")
    encoded = df.select(avro.encode_record({f: F.col(f) for f in V1.field_names}, V1).alias("value"))
    bodies = [bytes(r.value) for r in encoded.collect()]
    for body, rec in zip(bodies, records):
        assert avro_oracle.read_record(body, schemas.PAGEVIEW_V1_AVRO) == dict(zip(V1.field_names, rec))
    rows = _decode(spark, bodies)
    assert [(r.viewtime, r.userid, r.pageid) for r in rows] == records


def test_ints_unions_enums_and_defaults(spark):
    writer_text = json.dumps(
        {
            "type": "record",
            "name": "R",
            "fields": [
                {"name": "n", "type": "int"},
                {"name": "s", "type": ["null", "string"]},
                {"name": "e", "type": {"type": "enum", "name": "E", "symbols": ["A", "B", "C"]}},
                {"name": "flag", "type": "boolean"},
            ],
        }
    )
    reader_text = json.dumps(
        {
            "type": "record",
            "name": "R",
            "fields": [
                {"name": "n", "type": "long"},
                {"name": "s", "type": ["null", "string"]},
                {"name": "added", "type": "string", "default": "x"},
            ],
        }
    )
    writer, reader = avro.parse_record_schema(writer_text), avro.parse_record_schema(reader_text)
    # n=-2147483648, s=null, e=C, flag=true / n=5, s="hi", e=A, flag=false
    bodies = [bytes.fromhex("ffffffff0f" "00" "04" "01"), bytes.fromhex("0a" "02" "046869" "00" "00")]
    rows = _decode(spark, bodies, writer, reader)
    assert [(r.n, r.s, r.added) for r in rows] == [(-2147483648, None, "x"), (5, "hi", "x")]
    assert all(r.ok for r in rows)
    raw = _decode(spark, bodies, writer)
    assert [(r.e, r.flag) for r in raw] == [("C", True), ("A", False)]


def test_unresolvable_pair_is_refused():
    reader = avro.parse_record_schema(
        json.dumps({"type": "record", "name": "R", "fields": [{"name": "missing", "type": "int"}]})
    )
    assert avro.resolution_error(V1, reader) is not None
    with pytest.raises(avro.AvroSchemaError):
        avro.parse_record_schema(
            json.dumps({"type": "record", "name": "R", "fields": [{"name": "a", "type": ["null", "int", "string"]}]})
        )


def test_frame_errors(spark):
    registry = decode.Registry(
        by_id={1: schemas.PAGEVIEW_V1_AVRO}, latest={"t-value": (1, 1, schemas.PAGEVIEW_V1_AVRO)}
    )
    body = bytes.fromhex(VECTORS[0][3])
    # Made-up frames: good, short, wrong magic byte, unknown id, truncated body, trailing byte, null.
    values = [
        b"\x00\x00\x00\x00\x01" + body,
        b"\x00\x00\x01",
        b"\x01\x00\x00\x00\x01" + body,
        b"\x00\x00\x00\x00\x09" + body,
        b"\x00\x00\x00\x00\x01" + body[:-2],
        b"\x00\x00\x00\x00\x01" + body + b"\x07",
        None,
    ]
    df = spark.createDataFrame(
        [(i, None if v is None else bytearray(v)) for i, v in enumerate(values)], "i int, value binary"
    )
    rows = decode.decode_framed(df, registry, "t-value").orderBy("i").collect()
    assert [r.error for r in rows] == [None, "short_frame", "bad_magic", "unknown_schema", "bad_body", "bad_body", None]
    assert [r.schema_id for r in rows] == [1, None, None, 9, 1, 1, None]
    assert rows[0].userid == "User_1" and rows[4].userid is None
    text = decode.decode_framed_to_text(df, registry).orderBy("i").collect()
    assert json.loads(text[0].text) == {"viewtime": 1, "userid": "User_1", "pageid": "Page_10"}
    assert text[6].text == "" and text[6].error is None
    assert text[3].text is None and text[3].error == "unknown_schema"


def _same(a, b):
    return a == b and math.copysign(1, a) == math.copysign(1, b) or math.isnan(a) and math.isnan(b)


def test_floats_and_doubles_match_struct(spark):
    rng = random.Random(1)
    raw = [rng.randbytes(12) for _ in range(500)]
    raw += [struct.pack("<fd", x, x) for x in (0.0, -0.0, 1.5, -1e-40, float("inf"), float("-inf"), float("nan"))]
    raw += [struct.pack("<fd", 1e-45, 5e-324), struct.pack("<fd", 3.4028234e38, 1.7976931348623157e308)]
    fields = [{"name": "f", "type": "float"}, {"name": "d", "type": "double"}]
    writer = avro.parse_record_schema(json.dumps({"type": "record", "name": "r", "fields": fields}))
    rows = _decode(spark, [*raw, raw[0][:-1]], writer)
    assert [r.ok for r in rows] == [True] * len(raw) + [False]
    for r, b in zip(rows, raw):
        f, d = struct.unpack("<fd", b)
        assert _same(r.f, f) and _same(r.d, d), b.hex()


def test_values_that_do_not_fit_the_reader_are_errors(spark):
    record = lambda *types: avro.parse_record_schema(
        json.dumps(
            {"type": "record", "name": "r", "fields": [{"name": f"c{i}", "type": t} for i, t in enumerate(types)]}
        )
    )
    enum = lambda *symbols, **more: {"type": "enum", "name": "e", "symbols": symbols, **more}
    writer = record(["null", "int"], enum("a", "b"))
    bodies = [b"\x02\x04\x00", b"\x00\x00", b"\x02\x04\x02"]  # (2, a), (null, a), (2, b)
    assert [r.ok for r in _decode(spark, bodies, writer, record("int", enum("a")))] == [True, False, False]
    rows = _decode(spark, bodies, writer, record(["null", "int"], enum("a", "z", default="z")))
    assert [(r.ok, r.c0, r.c1) for r in rows] == [(True, 2, "a"), (True, None, "a"), (True, 2, "z")]
