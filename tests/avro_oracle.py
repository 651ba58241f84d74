"""A plain-Python Avro reader used only as an independent check of the Spark decoder.

It walks the bytes of one record the slow, obvious way and is run on collected test
rows, never inside a query.
"""

from __future__ import annotations

import json


class BadBody(Exception):
    pass


def _varint(buf: bytes, pos: int, max_bytes: int) -> tuple[int, int]:
    value, shift = 0, 0
    for k in range(max_bytes):
        if pos >= len(buf):
            raise BadBody("truncated varint")
        b = buf[pos]
        pos += 1
        value |= (b & 0x7F) << shift
        shift += 7
        if b < 0x80:
            return value, pos
    raise BadBody("varint too long")


def _zigzag(n: int, bits: int) -> int:
    n &= (1 << bits) - 1
    v = (n >> 1) ^ -(n & 1)
    return v


def read_value(buf: bytes, pos: int, avro_type):
    if isinstance(avro_type, list):
        idx_raw, pos = _varint(buf, pos, 5)
        idx = _zigzag(idx_raw, 32)
        if idx < 0 or idx >= len(avro_type):
            raise BadBody("bad union index")
        return read_value(buf, pos, avro_type[idx])
    name = avro_type if isinstance(avro_type, str) else avro_type["type"]
    if name == "null":
        return None, pos
    if name == "boolean":
        if pos >= len(buf):
            raise BadBody("truncated")
        return buf[pos] == 1, pos + 1
    if name == "int":
        raw, pos = _varint(buf, pos, 5)
        return _zigzag(raw, 32), pos
    if name == "long":
        raw, pos = _varint(buf, pos, 10)
        return _zigzag(raw, 64), pos
    if name in ("string", "bytes"):
        raw, pos = _varint(buf, pos, 10)
        n = _zigzag(raw, 64)
        if n < 0 or pos + n > len(buf):
            raise BadBody("bad length")
        data = buf[pos : pos + n]
        return (data.decode("utf-8", errors="surrogateescape") if name == "string" else data), pos + n
    if name == "enum":
        raw, pos = _varint(buf, pos, 5)
        return avro_type["symbols"][_zigzag(raw, 32)], pos
    raise NotImplementedError(name)


def read_record(buf: bytes, schema_text: str) -> dict:
    """Decode exactly one record; raise BadBody on truncated, invalid or leftover bytes."""
    schema = json.loads(schema_text)
    pos, out = 0, {}
    for f in schema["fields"]:
        out[f["name"]], pos = read_value(buf, pos, f["type"])
    if pos != len(buf):
        raise BadBody("bytes left over")
    return out


def resolve(record: dict, reader_text: str) -> dict:
    reader = json.loads(reader_text)
    out = {}
    for f in reader["fields"]:
        out[f["name"]] = record[f["name"]] if f["name"] in record else f["default"]
    return out


def decode_framed(value: bytes | None, registry: dict[int, str], reader_text: str):
    """(schema_id, resolved fields or None, error) the way the framed decoder defines them."""
    if value is None:
        return None, None, None
    if len(value) < 5:
        return None, None, "short_frame"
    if value[0] != 0:
        return None, None, "bad_magic"
    sid = int.from_bytes(value[1:5], "big", signed=True)
    if sid not in registry:
        return sid, None, "unknown_schema"
    try:
        rec = read_record(value[5:], registry[sid])
    except BadBody:
        return sid, None, "bad_body"
    return sid, resolve(rec, reader_text), None
