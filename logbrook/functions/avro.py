"""Avro binary records as built-in Spark column expressions.

Messages carry their values as Avro binary records.  Spark's own ``from_avro``
needs the separate spark-avro package, so this module reads and writes the
binary encoding with ordinary SQL functions (``substring``, ``hex``, ``conv``,
bit arithmetic).  Everything stays in the JVM and inside whole-stage code
generation: no Python UDF and no per-row Python.

A record is read field by field.  Each field step adds the field's value and
the byte position of the next field as columns, so the plan is a short chain
of projections whose expressions never repeat a previous field's work.  A
failed step (truncated bytes, an over-long varint, a negative length) leaves
a null position, and every later step stays null.  The record decodes only
when the last position lands exactly one byte past the end: leftover bytes are
an error, as the Avro specification requires when a value holds one record.

Arrays and maps have no fixed number of values, so a higher-order function walks
them: one fold over as many steps as their bytes can hold, each of which reads a
block's count or one item.

Supported field types: null, boolean, int, long, float, double, string, bytes,
enum, fixed, records, arrays, maps, and unions of null with one of these.  Schema resolution follows the Avro
specification: fields match by name, writer-only fields are skipped,
reader-only fields take their defaults, and numeric types are promoted.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NO_DEFAULT = object()

_PRIMITIVE_TYPES = {
    "null": T.NullType(),
    "boolean": T.BooleanType(),
    "int": T.IntegerType(),
    "long": T.LongType(),
    "float": T.FloatType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "bytes": T.BinaryType(),
}

# Writer type -> reader types it may be read as (Avro specification, "Schema Resolution").
_PROMOTIONS = {
    "int": {"int", "long", "float", "double"},
    "long": {"long", "float", "double"},
    "float": {"float", "double"},
    "string": {"string", "bytes"},
    "bytes": {"bytes", "string"},
}


class AvroSchemaError(ValueError):
    """A schema this decoder cannot read, or a writer/reader pair that does not resolve."""


@dataclass(frozen=True)
class AvroField:
    name: str
    type: Any
    default: Any = _NO_DEFAULT


@dataclass(frozen=True)
class RecordSchema:
    """An Avro record: a name and its fields in encoding order."""

    name: str
    fields: tuple[AvroField, ...]

    @property
    def field_names(self) -> list[str]:
        return [f.name for f in self.fields]

    def field(self, name: str) -> AvroField | None:
        for f in self.fields:
            if f.name == name:
                return f
        return None


def parse_record_schema(text: str) -> RecordSchema:
    """Parse Avro schema JSON text of a record; raise AvroSchemaError otherwise."""
    try:
        schema = json.loads(text)
    except json.JSONDecodeError as exc:
        raise AvroSchemaError(f"schema is not JSON: {exc}") from exc
    if not isinstance(schema, dict) or schema.get("type") != "record":
        raise AvroSchemaError("only record schemas can be decoded into columns")
    return _record(_spelled_out(schema, {}))


def _record(avro_type: dict) -> RecordSchema:
    fields = []
    for f in avro_type.get("fields", []):
        _check_type(f["type"])
        fields.append(AvroField(f["name"], f["type"], f.get("default", _NO_DEFAULT)))
    return RecordSchema(avro_type.get("name", ""), tuple(fields))


def _spelled_out(part: Any, named: dict[str, Any]) -> Any:
    """A schema with each reference to a named type replaced by its definition; a type that holds itself has none."""
    if isinstance(part, list):
        return [_spelled_out(branch, named) for branch in part]
    if isinstance(part, str):
        known = part in _PRIMITIVE_TYPES
        if not known and part.rsplit(".", 1)[-1] not in named:
            raise AvroSchemaError(f"type {part!r} is unknown here or holds itself")
        return part if known else named[part.rsplit(".", 1)[-1]]
    out = dict(part)
    if part["type"] == "record":
        out["fields"] = [{**f, "type": _spelled_out(f["type"], named)} for f in part.get("fields", [])]
    elif part["type"] == "array":
        out["items"] = _spelled_out(part["items"], named)
    elif part["type"] == "map":
        out["values"] = _spelled_out(part["values"], named)
    elif part["type"] not in ("enum", "fixed"):
        return _spelled_out(part["type"], named)
    if "name" in part:
        named[part["name"].rsplit(".", 1)[-1]] = out
    return out


def _type_name(avro_type: Any) -> str:
    if isinstance(avro_type, str):
        return avro_type
    if isinstance(avro_type, list):
        return "union"
    return avro_type.get("type")


def _union_branch(avro_type: list) -> tuple[int, Any]:
    """For a union of null and one type, return (index of null, the other type)."""
    if len(avro_type) != 2 or "null" not in avro_type:
        raise AvroSchemaError("only unions of null and one other type are supported")
    null_index = avro_type.index("null")
    return null_index, avro_type[1 - null_index]


def _check_type(avro_type: Any) -> None:
    name = _type_name(avro_type)
    if name == "union":
        _check_type(_union_branch(avro_type)[1])
    elif name == "record":
        _record(avro_type)
    elif name in ("array", "map"):
        _check_type(avro_type["items" if name == "array" else "values"])
    elif name in ("enum", "fixed") or name in _PRIMITIVE_TYPES:
        return
    else:
        raise AvroSchemaError(f"field type {name!r} is not supported")


def spark_type(avro_type: Any) -> T.DataType:
    """The Spark type a decoded field of this Avro type has."""
    name = _type_name(avro_type)
    if name == "union":
        return spark_type(_union_branch(avro_type)[1])
    if name == "enum":
        return T.StringType()
    if name == "fixed":
        return T.BinaryType()
    if name == "record":
        return T.StructType([T.StructField(f["name"], spark_type(f["type"])) for f in avro_type["fields"]])
    if name == "array":
        return T.ArrayType(spark_type(avro_type["items"]))
    if name == "map":
        return T.MapType(T.StringType(), spark_type(avro_type["values"]))
    return _PRIMITIVE_TYPES[name]


def resolution_error(writer: RecordSchema, reader: RecordSchema) -> str | None:
    """Why records written with ``writer`` cannot be read as ``reader``, or None if they can."""
    for rf in reader.fields:
        wf = writer.field(rf.name)
        if wf is None:
            if rf.default is _NO_DEFAULT:
                return f"reader field {rf.name!r} is missing from the writer and has no default"
            continue
        problem = _type_error(wf.type, rf.type)
        if problem:
            return f"field {rf.name!r}: {problem}"
    return None


def _type_error(writer_type: Any, reader_type: Any) -> str | None:
    """Why values of one type cannot be read as another, or None if they can."""
    w, r = _plain(writer_type), _plain(reader_type)
    wn, rn = _type_name(w), _type_name(r)
    if wn == rn == "record":
        return resolution_error(_record(w), _record(r))
    if wn == rn and wn in ("array", "map"):
        part = "items" if wn == "array" else "values"
        return _type_error(w[part], r[part])
    return None if wn == rn or rn in _PROMOTIONS.get(wn, set()) else f"type {wn} cannot be read as {rn}"


def _plain(avro_type: Any) -> Any:
    return _union_branch(avro_type)[1] if _type_name(avro_type) == "union" else avro_type


# --------------------------------------------------------------------------- decoding


def _null(data_type: str) -> Column:
    return F.lit(None).cast(data_type)


# The continuation bit of each byte of a 7-byte and a 3-byte big-endian chunk.
_HEAD_CONTINUATION = 0x0080808080808080
_TAIL_CONTINUATION = 0x808080


def _chunk(data: Column, pos: Column, width: int) -> Column:
    """The ``width`` bytes from ``pos`` as a big-endian long, zero-padded past the end of the data."""
    return F.conv(F.rpad(F.hex(data.substr(pos, F.lit(width))), 2 * width, "0"), 16, 10).cast("long")


def _first_final_byte(chunk: Column, continuation: int, top_bit: int) -> Column:
    """Index of the chunk's first byte without a continuation bit; null if every byte has one.

    The final bytes' continuation positions form a mask whose highest set bit marks the
    first of them; ``log2`` finds it (the mask's other bits lie at least 8 positions
    lower, so rounding to the nearest integer is exact).
    """
    finals = F.bitwise_not(chunk).bitwiseAND(continuation)
    highest = (F.log2(finals) + 0.5).cast("int")
    return F.when(finals != 0, F.shiftright(top_bit - highest, 3))


def _seven_bit_groups(chunk: Column, chunk_bytes: int, first_group: int) -> Column:
    """OR together the 7-bit payloads of every byte of a big-endian chunk, in varint order."""
    bits = None
    for k in range(chunk_bytes):
        group = F.shiftright(chunk, 8 * (chunk_bytes - 1 - k)).bitwiseAND(127)
        placed = F.shiftleft(group, 7 * (first_group + k))
        bits = placed if bits is None else bits.bitwiseOR(placed)
    return bits


# Masks keeping the low 7 * n bits of a long, for a varint of n bytes (n = 0..10).
_PAYLOAD_MASKS = [(1 << 7 * n) - 1 for n in range(10)] + [-1]


def _zigzag_long(bits: Column) -> Column:
    return F.shiftrightunsigned(bits, 1).bitwiseXOR(-(bits.bitwiseAND(1)))


def _zigzag_int(bits: Column) -> Column:
    low = bits.bitwiseAND(0xFFFFFFFF)
    return F.shiftrightunsigned(low, 1).bitwiseXOR(-(low.bitwiseAND(1))).cast("int")


def _little_endian(chunk: Column) -> Column:
    """A 4-byte big-endian chunk read as the little-endian number it is."""
    byte = lambda k: F.shiftright(chunk, 8 * k).bitwiseAND(255)
    return F.shiftleft(byte(0), 24) + F.shiftleft(byte(1), 16) + F.shiftleft(byte(2), 8) + byte(3)


def _binary_float(sign: Column, exponent: Column, fraction: Column, exponent_bits: int, fraction_bits: int) -> Column:
    """The IEEE 754 number of these parts as a double; every step is exact."""
    bias = (1 << (exponent_bits - 1)) - 1 + fraction_bits
    normal = (fraction + (1 << fraction_bits)).cast("double") * F.pow(F.lit(2.0), exponent - bias)
    tiny = fraction.cast("double") * F.pow(F.lit(2.0), F.lit(1 - bias))
    size = (
        F.when(exponent == 0, tiny)
        .when(exponent < (1 << exponent_bits) - 1, normal)
        .when(fraction == 0, F.lit(float("inf")))
        .otherwise(F.lit(float("nan")))
    )
    return F.when(sign == 1, -size).otherwise(size)


def _columns(stage: dict[str, Column]) -> dict[str, Column]:
    return {name: F.col(name) for name in stage}


def _in_place(stages, finish: Callable[..., Column], answer: dict[str, Column] | None = None) -> Column:
    """The stages as one expression for use inside a lambda function, where no columns can be added.

    Each stage is bound to a lambda variable, so that nothing is evaluated twice; ``finish`` makes the value from the
    stages' result.
    """
    try:
        stage = stages.send(answer)
    except StopIteration as done:
        return finish(*done.value)
    bound = F.array(F.struct(*[c.alias(n) for n, c in stage.items()]))
    return F.transform(bound, lambda row: _in_place(stages, finish, {n: row[n] for n in stage}))[0]


class _Names:
    """Unique helper column names under one prefix."""

    def __init__(self, prefix: str):
        self.prefix = prefix
        self.counter = 0

    def __call__(self, label: str) -> str:
        self.counter += 1
        return f"{self.prefix}{self.counter}_{label}"


def _read_varint(names: _Names, data: Column, pos: Column, size: Column, max_bytes: int):
    """Stages reading the varint at ``pos``; returns (byte length, unsigned payload bits).

    The first seven bytes are read as one big-endian number (56 bits fit a long) and
    bytes eight to ten, which only long values use, as a second when they are needed.  The length is the
    position of the first byte without a continuation bit; the 7-bit groups are then
    picked out with constant shifts.  A varint running past ``max_bytes`` or past the
    end of the data has a null length.  Each intermediate is its own column, so
    nothing is evaluated twice.
    """
    head_col, len_col, bits_col = (names(x) for x in ("head", "len", "bits"))
    head = (yield {head_col: _chunk(data, pos, 7)})[head_col]
    length = _first_final_byte(head, _HEAD_CONTINUATION, 55) + 1
    if max_bytes > 7:
        # Bytes eight to ten are read only for the rare varint longer than seven bytes.
        tail = _chunk(data, pos + 7, 3)
        length = F.coalesce(length, _first_final_byte(tail, _TAIL_CONTINUATION, 23) + 8)
    fits = (length <= max_bytes) & (length <= size - pos + 1)
    length = (yield {len_col: F.when(fits, length)})[len_col]
    bits = _seven_bit_groups(head, 7, 0)
    if max_bytes > 7:
        long_tail = F.when(length > 7, _seven_bit_groups(tail, 3, 7)).otherwise(F.lit(0).cast("long"))
        bits = bits.bitwiseOR(long_tail)
    payload = F.element_at(F.array(*[F.lit(m) for m in _PAYLOAD_MASKS[: max_bytes + 1]]), length + 1)
    return length, (yield {bits_col: bits.bitwiseAND(payload)})[bits_col]


def _decode_value(names: _Names, data: Column, pos: Column, size: Column, avro_type: Any):
    """Stages decoding one value at ``pos``; returns (value, next position) as column references."""
    name = _type_name(avro_type)
    value_col, next_col = names("v"), names("p")
    if name == "null":
        found = yield {value_col: F.lit(None), next_col: pos}
    elif name == "boolean":
        ok = pos <= size
        found = yield {
            value_col: F.when(ok, data.substr(pos, F.lit(1)) == F.lit(bytearray(b"\x01"))),
            next_col: F.when(ok, pos + 1),
        }
    elif name in ("int", "long", "enum"):
        length, bits = yield from _read_varint(names, data, pos, size, 10 if name == "long" else 5)
        if name == "long":
            value, ok = _zigzag_long(bits), length.isNotNull()
        elif name == "int":
            value, ok = _zigzag_int(bits), length.isNotNull()
        else:
            symbols = avro_type["symbols"]
            index = _zigzag_int(bits)
            ok = length.isNotNull() & index.between(0, len(symbols) - 1)
            value = F.element_at(F.array(*[F.lit(s) for s in symbols]), index + 1)
        found = yield {value_col: F.when(ok, value), next_col: F.when(ok, pos + length)}
    elif name in ("float", "double"):
        width = 4 if name == "float" else 8
        low_col, high_col = names("low"), names("high")
        halves = yield {
            low_col: _little_endian(_chunk(data, pos, 4)), high_col: _little_endian(_chunk(data, pos + (width - 4), 4))
        }
        low, high = halves[low_col], halves[high_col]
        sign = F.shiftright(high, 31)
        if name == "float":
            value = _binary_float(sign, F.shiftright(high, 23).bitwiseAND(0xFF), high.bitwiseAND(0x7FFFFF), 8, 23).cast("float")
        else:
            fraction = F.shiftleft(high.bitwiseAND(0xFFFFF), 32) + low
            value = _binary_float(sign, F.shiftright(high, 20).bitwiseAND(0x7FF), fraction, 11, 52)
        ok = pos + (width - 1) <= size
        found = yield {value_col: F.when(ok, value), next_col: F.when(ok, pos + width)}
    elif name in ("string", "bytes"):
        length, bits = yield from _read_varint(names, data, pos, size, 10)
        count = _zigzag_long(bits)
        start = pos + length
        fits = length.isNotNull() & (count >= 0) & (count <= (size - start + 1).cast("long"))
        raw = data.substr(start, count.cast("int"))
        found = yield {
            value_col: F.when(fits, raw.cast("string") if name == "string" else raw),
            next_col: F.when(fits, start + count.cast("int")),
        }
    elif name == "fixed":
        width = int(avro_type["size"])
        ok = pos + (width - 1) <= size
        found = yield {value_col: F.when(ok, data.substr(pos, F.lit(width))), next_col: F.when(ok, pos + width)}
    elif name == "union":
        null_index, branch = _union_branch(avro_type)
        length, bits = yield from _read_varint(names, data, pos, size, 5)
        idx_col = names("branch")
        index = (yield {idx_col: _zigzag_int(bits)})[idx_col]
        branch_pos = F.when(index == 1 - null_index, pos + length)
        inner_value, inner_next = yield from _decode_value(names, data, branch_pos, size, branch)
        found = yield {
            value_col: F.when(index == 1 - null_index, inner_value),
            next_col: F.when(index == null_index, pos + length).otherwise(inner_next),
        }
    elif name == "record":
        parts, at = [], pos
        for f in avro_type["fields"]:
            part, at = yield from _decode_value(names, data, at, size, f["type"])
            parts.append(part.cast(spark_type(f["type"])).alias(f["name"]))
        found = yield {value_col: F.when(at.isNotNull(), F.struct(*parts)), next_col: at}
    elif name in ("array", "map"):
        items_col = names("items")
        items = (yield {items_col: _walk_blocks(data, pos, size, avro_type)})[items_col]
        ended = items["ended"]
        value = items["found"] if name == "array" else F.map_from_entries(_last_of_each_key(items["found"]))
        found = yield {value_col: F.when(ended, value), next_col: F.when(ended, items["at"])}
    else:
        raise AvroSchemaError(f"field type {name!r} is not supported")
    return found[value_col], found[next_col]


def _least_bytes(avro_type: Any) -> int:
    """The fewest bytes that a value of this type takes."""
    name = _type_name(avro_type)
    if name == "record":
        return sum(_least_bytes(f["type"]) for f in avro_type["fields"])
    return {"null": 0, "float": 4, "double": 8, "fixed": avro_type["size"] if name == "fixed" else 0}.get(name, 1)


def _walk_blocks(data: Column, pos: Column, size: Column, avro_type: dict) -> Column:
    """An array's items or a map's entries from ``pos`` on, as a struct of ``at``, ``left``, ``ended`` and ``found``.

    Values come in blocks of a count each, up to an empty one; a negative count is followed by the block's size in bytes.
    ``at`` is the next position and ``ended`` is true if the last block was met.  Items must take at least a byte.
    """
    item = avro_type.get("items")
    if item is None:
        pair = [{"name": "key", "type": "string"}, {"name": "value", "type": avro_type["values"]}]
        item = {"type": "record", "name": "entry", "fields": pair}
    element = spark_type(item)
    names = _Names("w")

    def state(at: Column, left: Column, ended: Column, found: Column) -> Column:
        return F.struct(
            at.cast("int").alias("at"), left.cast("long").alias("left"), ended.alias("ended"), found.alias("found")
        )

    def header(now: Column) -> Column:
        def counted(length: Column, bits: Column) -> Column:
            count, after = _zigzag_long(bits), now["at"] + length
            plain = state(after, count, F.coalesce(count == 0, F.lit(False)), now["found"])
            sized = lambda skipped, _: state(after + skipped, -count, F.lit(False), now["found"])
            return F.when(count < 0, _in_place(_read_varint(names, data, after, size, 10), sized)).otherwise(plain)

        return _in_place(_read_varint(names, data, now["at"], size, 10), counted)

    def one_item(now: Column) -> Column:
        def added(value: Column, after: Column) -> Column:
            more = F.concat(now["found"], F.array(value.cast(element)))
            return state(after, now["left"] - 1, F.lit(False), more)

        return _in_place(_decode_value(names, data, now["at"], size, item), added)

    def step(now: Column, _: Column) -> Column:
        over = now["ended"] | now["at"].isNull()
        return F.when(over, now).when(now["left"] == 0, header(now)).otherwise(one_item(now))

    start = state(pos, F.lit(0), F.lit(False), F.array().cast(T.ArrayType(element)))
    # A block of one item takes two steps and at least a byte more than the item.
    most = 2 + F.floor(2 * (size - pos + 1) / (1 + max(1, _least_bytes(item)))).cast("int")
    return F.when(pos <= size, F.aggregate(F.sequence(F.lit(1), most), start, step))


def _last_of_each_key(entries: Column) -> Column:
    """A map's entries without those whose key comes again later."""
    keys = F.reverse(F.transform(entries, lambda e: e["key"]))
    return F.filter(entries, lambda e, i: F.size(entries) - F.array_position(keys, e["key"]) == i)



def _lockstep(generators: list):
    """Run stage generators side by side, merging stage k of each into one stage."""
    results: list = [None] * len(generators)
    active = [(i, gen, None) for i, gen in enumerate(generators)]
    while active:
        merged, still = {}, []
        for i, gen, answer in active:
            try:
                stage = gen.send(answer)
                merged.update(stage)
                still.append((i, gen, stage))
            except StopIteration as done:
                results[i] = done.value
        found = (yield merged) if merged else {}
        active = [(i, gen, {name: found[name] for name in stage}) for i, gen, stage in still]
    return results


def _default_literal(avro_type: Any, default: Any) -> Column:
    """A default, as a schema's JSON states it, in the column's type."""
    target = spark_type(avro_type)
    if default is None:
        return F.lit(None).cast(target)
    plain = _plain(avro_type)
    if isinstance(target, T.StructType):
        parts = [(f, default.get(f["name"], f.get("default"))) for f in plain["fields"]]
        return F.struct(*[_default_literal(f["type"], value).alias(f["name"]) for f, value in parts])
    if isinstance(target, T.ArrayType):
        return F.array(*[_default_literal(plain["items"], v) for v in default]).cast(target)
    if isinstance(target, T.MapType):
        pairs = [part for k, v in default.items() for part in (F.lit(k), _default_literal(plain["values"], v))]
        return F.create_map(*pairs).cast(target)
    if isinstance(target, T.BinaryType):
        return F.lit(bytearray(str(default).encode("latin-1")))
    return F.lit(default).cast(target)


def _promote(value: Column, writer_type: Any, reader_type: Any) -> Column:
    wn, rn = _type_name(_plain(writer_type)), _type_name(_plain(reader_type))
    if rn == "enum" and "default" in _plain(reader_type):
        known = value.isNull() | value.isin(_plain(reader_type)["symbols"])
        return F.when(known, value).otherwise(F.lit(_plain(reader_type)["default"]))
    if wn == "record":
        written, wanted = _record(_plain(writer_type)), _record(_plain(reader_type))
        parts = {f.name: value[f.name] for f in written.fields}
        return F.when(value.isNotNull(), F.struct(*[c.alias(n) for n, c in _read_as(parts, written, wanted).items()]))
    if wn == "array":
        items = _plain(writer_type)["items"], _plain(reader_type)["items"]
        return F.transform(value, lambda item: _promote(item, *items).cast(spark_type(items[1])))
    if wn == "map":
        values = _plain(writer_type)["values"], _plain(reader_type)["values"]
        return F.transform_values(value, lambda _, item: _promote(item, *values).cast(spark_type(values[1])))
    if wn == rn:
        return value
    if rn == "string":
        return value.cast("string")
    if rn == "bytes":
        return F.encode(value, "UTF-8") if wn == "string" else value
    return value.cast(spark_type(reader_type))


def _read_as(decoded: dict[str, Column], writer: RecordSchema, reader: RecordSchema) -> dict[str, Column]:
    """A record's decoded fields as the reader's: matched by name, promoted, or defaulted."""
    fields = {}
    for rf in reader.fields:
        wf = writer.field(rf.name)
        value = _default_literal(rf.type, rf.default) if wf is None else _promote(decoded[rf.name], wf.type, rf.type)
        fields[rf.name] = value.cast(spark_type(rf.type))
    return fields


def _field_key(f: AvroField) -> str:
    return json.dumps([f.name, f.type], sort_keys=True)


def records_decoder(data: Column, start: Column, writer_of: Column, writers: dict[Any, RecordSchema], prefix: str):
    """Projection stages decoding each row with the writer schema that ``writer_of`` names.

    ``writer_of`` holds a key of ``writers`` (null or unknown: nothing is decoded) and the
    record starts at byte ``start`` (1-based) of ``data``.  Writers that begin with the
    same fields, as versions of one schema usually do, share the decoding of those
    fields, so each distinct field prefix is decoded once.

    A generator of column dicts, one per projection; run it with ``apply_stages``.  It
    returns ``{key: (ok, fields)}``: ``ok`` is true when the row's writer is ``key`` and
    exactly one record fills the bytes from ``start`` to the end; ``fields`` maps each
    writer field to its decoded column, meaningful only when ``ok``.
    """
    names = _Names(prefix)
    size_col = names("size")
    size = (yield {size_col: F.octet_length(data)})[size_col]
    positions = {(): F.when(writer_of.isin(list(writers)), start)}
    values = {}
    depth = max((len(w.fields) for w in writers.values()), default=0)
    for i in range(depth):
        members: dict[tuple, list] = {}
        for key, w in writers.items():
            if len(w.fields) > i:
                members.setdefault(tuple(_field_key(f) for f in w.fields[: i + 1]), []).append((key, w.fields[i]))
        steps, paths = [], []
        for path, owners in members.items():
            parent = positions[path[:-1]]
            pos = F.when(writer_of.isin([k for k, _ in owners]), parent)
            steps.append(_decode_value(names, data, pos, size, owners[0][1].type))
            paths.append(path)
        results = yield from _lockstep(steps)
        for path, (value, next_pos) in zip(paths, results):
            values[path], positions[path] = value, next_pos
    out, stage = {}, {}
    for key, w in writers.items():
        path = tuple(_field_key(f) for f in w.fields)
        ok_col = names("ok")
        stage[ok_col] = F.coalesce((writer_of == key) & (positions[path] == size + 1), F.lit(False))
        fields = {f.name: values[path[: j + 1]] for j, f in enumerate(w.fields)}
        out[key] = (F.col(ok_col), fields)
    yield stage
    return out


def resolvable(decoded: dict[str, Column], writer: RecordSchema, reader: RecordSchema) -> Column:
    """Whether a decoded record's values fit the reader.

    A null does not fit a field that takes none, nor a symbol an enum that lacks both it and a default.
    """
    fits = F.lit(True)
    for rf in reader.fields:
        wf = writer.field(rf.name)
        found = None if wf is None else _fits(decoded[rf.name], wf.type, rf.type)
        if found is not None:
            fits &= found
    return fits


def _fits(value: Column, writer_type: Any, reader_type: Any) -> Column | None:
    """Whether a value fits the reader's type; None if every value does."""
    w, r = _plain(writer_type), _plain(reader_type)
    inner = None
    if _type_name(r) == "enum" and "default" not in r and r["symbols"] != w["symbols"]:
        inner = value.isin(r["symbols"])
    elif _type_name(r) == "record":
        written = {f["name"]: f["type"] for f in w["fields"]}
        parts = [_fits(value[f["name"]], written[f["name"]], f["type"]) for f in r["fields"] if f["name"] in written]
        parts = [part for part in parts if part is not None]
        inner = reduce(Column.__and__, parts) if parts else None
    elif _type_name(r) in ("array", "map"):
        part = "items" if _type_name(r) == "array" else "values"
        if _fits(value, w[part], r[part]) is not None:
            items = value if part == "items" else F.map_values(value)
            inner = F.forall(items, lambda item: _fits(item, w[part], r[part]))
    if _type_name(writer_type) == "union" and _type_name(reader_type) not in ("union", "null"):
        return value.isNotNull() if inner is None else value.isNotNull() & inner
    return None if inner is None else value.isNull() | inner


def resolve_fields(ok: Column, decoded: dict[str, Column], writer: RecordSchema, reader: RecordSchema) -> dict[str, Column]:
    """Reader fields from a writer's decoded fields: matched by name, promoted, or defaulted."""
    problem = resolution_error(writer, reader)
    if problem:
        raise AvroSchemaError(problem)
    return {name: F.when(ok, value) for name, value in _read_as(decoded, writer, reader).items()}


def _method_break(df: DataFrame) -> DataFrame:
    """Pass every column through a one-row generator.

    Whole-stage code generation puts a chain of projections into one Java method; a
    decoder's chain grows past the size the JVM will compile to native code, and then
    runs interpreted.  A generator starts a new generated method, so breaking the chain
    every few projections keeps each method small enough to be compiled.
    """
    return df.select(F.inline(F.array(F.struct("*"))))


def apply_stages(df: DataFrame, stages, stages_per_method: int = 4) -> tuple[DataFrame, Any]:
    """Apply a stage generator (or a ``(stage list, result)`` pair) to ``df``, one projection per
    stage; returns (df, the decoder's result)."""
    if isinstance(stages, tuple):
        stage_list, result = stages
    else:
        stage_list, result = _drain(stages)
    for count, columns in enumerate(stage_list):
        if count and count % stages_per_method == 0:
            df = _method_break(df)
        df = df.withColumns(columns)
    return df, result


def _drain(stages) -> tuple[list, Any]:
    out, answer = [], None
    while True:
        try:
            out.append(stages.send(answer))
        except StopIteration as done:
            return out, done.value
        answer = _columns(out[-1])


_BUILT: dict = {}


def cached_records_decoder(data: Column, start: Column, writer_of: Column, writers: dict[Any, RecordSchema], prefix: str):
    """``records_decoder``'s stages and result, built once per Spark context and decoder shape.

    Building the expressions costs thousands of calls into the JVM; column expressions are
    unresolved and can be reused by any DataFrame with the same input columns.
    """
    context = SparkContext._active_spark_context
    key = (
        id(context), prefix, str(data), str(start), str(writer_of),
        tuple((k, tuple((f.name, json.dumps(f.type, sort_keys=True)) for f in w.fields)) for k, w in sorted(writers.items())),
    )
    if key not in _BUILT:
        if len(_BUILT) > 64:
            _BUILT.clear()
        _BUILT[key] = _drain(records_decoder(data, start, writer_of, writers, prefix))
    return _BUILT[key]


def decode_record(
    df: DataFrame,
    data: str | Column,
    start: Column,
    writer: RecordSchema,
    reader: RecordSchema | None = None,
    prefix: str = "_avro_",
) -> tuple[DataFrame, Column, dict[str, Column]]:
    """Widen ``df`` with the columns decoding one record of ``writer`` at byte ``start``.

    Returns (df, ok, fields): ``fields`` are the reader's (the writer's when there is no
    reader), null unless ``ok``.  A null ``start`` leaves the row undecoded (``ok`` false).
    """
    data_col = F.col(data) if isinstance(data, str) else data
    always = F.lit(0)
    df, decoded = apply_stages(df, cached_records_decoder(data_col, start, always, {0: writer}, prefix))
    ok, fields = decoded[0]
    if reader is not None and resolution_error(writer, reader) is None:
        ok = ok & resolvable(fields, writer, reader)
    return df, ok, resolve_fields(ok, fields, writer, reader or writer)


# --------------------------------------------------------------------------- encoding


def encode_varint(unsigned: Column) -> Column:
    """Varint bytes (7 bits per byte, low group first) of a long taken as unsigned bits."""
    pieces = []
    for k in range(10):
        group = F.shiftrightunsigned(unsigned, 7 * k).bitwiseAND(127)
        if k < 9:
            more = F.shiftrightunsigned(unsigned, 7 * (k + 1)) != 0
            group = F.when(more, group.bitwiseOR(128)).otherwise(group)
        piece = F.lpad(F.hex(group), 2, "0")
        if k > 0:
            piece = F.when(F.shiftrightunsigned(unsigned, 7 * k) != 0, piece).otherwise(F.lit(""))
        pieces.append(piece)
    return F.unhex(F.concat(*pieces))


def encode_zigzag(value: Column) -> Column:
    """Zig-zag varint bytes of an int or long value."""
    v = value.cast("long")
    return encode_varint(F.shiftleft(v, 1).bitwiseXOR(F.shiftright(v, 63)))


def encode_record(values: dict[str, Column], schema: RecordSchema) -> Column:
    """Avro binary body of one record, from a column per field.  A null field gives a null body."""
    parts = []
    for f in schema.fields:
        name = _type_name(f.type)
        value = values[f.name]
        if name in ("int", "long"):
            parts.append(encode_zigzag(value))
        elif name in ("string", "bytes"):
            raw = F.encode(value, "UTF-8") if name == "string" else value
            parts.append(F.concat(encode_zigzag(F.octet_length(raw)), raw))
        elif name == "boolean":
            parts.append(F.when(value, F.lit(bytearray(b"\x01"))).when(~value, F.lit(bytearray(b"\x00"))))
        else:
            raise AvroSchemaError(f"encoding field type {name!r} is not supported")
    return F.concat(*parts)


def frame(schema_id: int, body: Column) -> Column:
    """Prefix a body with the registry frame: magic byte 0 and the 4-byte big-endian schema id."""
    header = bytearray(b"\x00" + int(schema_id).to_bytes(4, "big", signed=True))
    return F.concat(F.lit(header), body)
