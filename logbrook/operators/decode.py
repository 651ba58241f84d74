"""Decoding message values: registry frames, Avro bodies and schema resolution.

A framed value is byte 0, a 4-byte big-endian schema id, then an Avro body
written with the schema registered under that id.  Decoding reads the body
with its writer's schema and resolves it to a reader schema, normally the
latest version of the topic's value subject.

The registry is metadata: a handful of rows per subject.  It is read to the
driver once per query (with a hard bound on its size) because the decoding
expressions are built from the schema texts, just as ``from_avro`` needs its
schema when the plan is made.  The messages themselves never leave the
executors: each row picks its decoder by schema id inside one projection
chain, in a single pass over the data.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logbrook.functions import avro

SHORT_FRAME = "short_frame"
BAD_MAGIC = "bad_magic"
UNKNOWN_SCHEMA = "unknown_schema"
BAD_BODY = "bad_body"

_MAGIC = bytearray(b"\x00")


@dataclass
class Registry:
    """Registered schemas: text by id, and the latest (version, id, text) of each subject."""

    by_id: dict[int, str] = field(default_factory=dict)
    latest: dict[str, tuple[int, int, str]] = field(default_factory=dict)

    @classmethod
    def load(cls, registry: DataFrame) -> "Registry":
        """Each schema id's text and each subject's latest schema; the decoder is built from them."""
        writers = registry.groupBy("schema_id").agg(F.first("schema").alias("schema"))
        latest = latest_schemas(registry).collect()
        return cls(
            {r.schema_id: r.schema for r in writers.collect()}, {r.subject: (r.version, r.schema_id, r.schema) for r in latest}
        )

    def reader_for(self, subject: str) -> tuple[int, avro.RecordSchema]:
        if subject not in self.latest:
            raise KeyError(f"subject {subject!r} is not registered")
        _, schema_id, text = self.latest[subject]
        return schema_id, avro.parse_record_schema(text)

    def record_schemas(self) -> dict[int, avro.RecordSchema | None]:
        """Each id's schema as a record, or None when it is not one this decoder reads."""
        out = {}
        for schema_id, text in self.by_id.items():
            try:
                out[schema_id] = avro.parse_record_schema(text)
            except avro.AvroSchemaError:
                out[schema_id] = None
        return out


def value_subject(topic: str) -> str:
    """The registry subject of a topic's values."""
    return f"{topic}-value"


def frame_columns(value: Column, known_ids: list[int] | None = None) -> tuple[Column, Column, Column]:
    """(schema_id, body, error) of a framed value.

    error is 'short_frame' under 5 bytes, else 'bad_magic' when byte 0 is not 0, else null;
    schema_id (bytes 1-4, big-endian signed) and body are null on error or for a null value.
    Ids in ``known_ids`` are recognised by comparing the four bytes; only other ids are
    converted from hex.
    """
    size = F.octet_length(value)
    error = F.when(size < 5, F.lit(SHORT_FRAME)).when(value.substr(1, 1) != F.lit(_MAGIC), F.lit(BAD_MAGIC))
    id_bytes = value.substr(2, 4)
    unsigned = F.conv(F.hex(id_bytes), 16, 10).cast("long")
    signed = F.when(unsigned >= 2**31, unsigned - 2**32).otherwise(unsigned).cast("int")
    for schema_id in reversed(known_ids or []):
        pattern = F.lit(bytearray(int(schema_id).to_bytes(4, "big", signed=True)))
        signed = F.when(id_bytes == pattern, F.lit(int(schema_id))).otherwise(signed)
    ok = value.isNotNull() & error.isNull()
    return F.when(ok, signed), F.when(ok, value.substr(F.lit(6), size - 5)), error


def split_frame(messages: DataFrame) -> DataFrame:
    """Add schema_id, body and error columns splitting each framed value; the registry is not consulted."""
    schema_id, body, error = frame_columns(F.col("value"))
    return messages.withColumns({"schema_id": schema_id, "body": body, "error": error})


def _finish(df: DataFrame, prefix: str, decoded: dict[str, Column]) -> DataFrame:
    """Keep the input columns and add ``decoded`` ones, dropping the helper columns.

    The decoded columns leave through a one-row generator (``inline``).  Filters on
    them then run on the finished values: Catalyst does not push a predicate below a
    generator, and pushing it through the decoding projections would inline and
    repeat their expressions.
    """
    keep = [c for c in df.columns if not c.startswith(prefix) and c not in decoded]
    packed = F.struct(*[c.alias(n) for n, c in decoded.items()])
    return df.select(*keep, F.inline(F.array(packed)))


def decode_framed(
    messages: DataFrame,
    registry: Registry,
    reader_subject: str,
    prefix: str = "_dec_",
    record: str | None = None,
) -> DataFrame:
    """Decode framed values with their writer's schema, resolved to the subject's latest schema.

    With ``record``, the reader's fields stand in one struct column of that name, null unless the value decodes, and so
    never clash with the message's columns or the ones added here.  Else it adds ``schema_id`` (the frame's id, null without a valid frame), one column per reader
    field and ``error``: null on success or for a null value, else the first failing check
    of short_frame, bad_magic, unknown_schema, bad_body.  A body whose schema cannot be read
    as the subject's is a bad one.  Fields are null unless the value decodes.
    """
    _, reader = registry.reader_for(reader_subject)
    writers = registry.record_schemas()
    value = F.col("value")
    schema_id, _, frame_error = frame_columns(value, sorted(registry.by_id))
    frame_error_col, id_col = f"{prefix}frame_error", f"{prefix}schema_id"
    df = messages.withColumns({frame_error_col: frame_error, id_col: schema_id})
    sid = F.col(id_col)

    readable = {i: w for i, w in writers.items() if w is not None and avro.resolution_error(w, reader) is None}
    df, decoded = avro.apply_stages(df, avro.cached_records_decoder(value, F.lit(6), sid, readable, prefix=f"{prefix}w_"))
    ok_by_id = {i: decoded[i][0] & avro.resolvable(decoded[i][1], readable[i], reader) for i in readable}
    fields_by_id = {i: avro.resolve_fields(ok_by_id[i], decoded[i][1], readable[i], reader) for i in readable}

    known = sorted(registry.by_id)
    ok_any = F.lit(False)
    for schema_id_value, ok in ok_by_id.items():
        ok_any = F.when(sid == schema_id_value, ok).otherwise(ok_any)
    error = (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(F.col(frame_error_col).isNotNull(), F.col(frame_error_col))
        .when(~sid.isin(known), F.lit(UNKNOWN_SCHEMA))
        .when(~ok_any, F.lit(BAD_BODY))
    )
    read = {}
    for rf in reader.fields:
        picked = F.lit(None).cast(avro.spark_type(rf.type))
        for schema_id_value, fields in fields_by_id.items():
            picked = F.when(sid == schema_id_value, fields[rf.name]).otherwise(picked)
        read[rf.name] = picked
    if record:
        fields = F.struct(*[c.alias(n) for n, c in read.items()])
        read = {record: F.when(value.isNotNull() & error.isNull(), fields)}
    return _finish(df, prefix, {"schema_id": sid, **read, "error": error})


def decode_plain(messages: DataFrame, schema_text: str, prefix: str = "_dec_") -> DataFrame:
    """Decode unframed values as exactly one record of ``schema_text``.

    Adds one column per schema field and ``error``: 'bad_body' when the bytes are not
    exactly one record (truncated, invalid, or with bytes left over), null otherwise.
    """
    schema = avro.parse_record_schema(schema_text)
    value = F.col("value")
    start = F.when(value.isNotNull(), F.lit(1))
    df, ok, fields = avro.decode_record(messages, value, start, schema, prefix=prefix)
    out = dict(fields)
    out["error"] = F.when(value.isNotNull() & ~ok, F.lit(BAD_BODY))
    return _finish(df, prefix, out)


def record_json(fields: dict[str, Column]) -> Column:
    """A record's fields as compact JSON object text, null fields written as null."""
    return F.to_json(F.struct(*[c.alias(n) for n, c in fields.items()]), {"ignoreNullFields": "false"})


def decode_framed_to_text(messages: DataFrame, registry: Registry, prefix: str = "_txt_") -> DataFrame:
    """Decode framed values with their writer's schema alone into JSON text.

    Adds ``text`` ('' for a null value, null on error) and ``error`` (short_frame,
    bad_magic, unknown_schema or bad_body, which a registered schema that is not a
    record also gives).  No resolution and no defaults are applied.
    """
    writers = registry.record_schemas()
    value = F.col("value")
    schema_id, _, frame_error = frame_columns(value, sorted(registry.by_id))
    frame_error_col, id_col = f"{prefix}frame_error", f"{prefix}schema_id"
    df = messages.withColumns({frame_error_col: frame_error, id_col: schema_id})
    sid = F.col(id_col)
    records = {i: w for i, w in writers.items() if w is not None}
    df, decoded = avro.apply_stages(df, avro.cached_records_decoder(value, F.lit(6), sid, records, prefix=f"{prefix}w_"))
    text = F.lit(None).cast("string")
    for i, (ok, fields) in decoded.items():
        text = F.when((sid == i) & ok, record_json(fields)).otherwise(text)
    error = (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(F.col(frame_error_col).isNotNull(), F.col(frame_error_col))
        .when(~sid.isin(sorted(registry.by_id)), F.lit(UNKNOWN_SCHEMA))
        .when(text.isNull(), F.lit(BAD_BODY))
    )
    out = {
        "schema_id": sid,
        "text": F.when(value.isNull(), F.lit("")).otherwise(text),
        "error": F.when(value.isNotNull() & text.isNull(), error),
    }
    return _finish(df, prefix, out)


def latest_schemas(registry: DataFrame) -> DataFrame:
    """The highest version of every subject: subject, version, schema_id, schema."""
    latest = F.max_by(F.struct("version", "schema_id", "schema"), "version")
    return registry.groupBy("subject").agg(latest.alias("l")).select("subject", "l.version", "l.schema_id", "l.schema")


def resolve_schemas(messages: DataFrame, registry_df: DataFrame, registry: Registry, subject: str) -> DataFrame:
    """The writer and reader schemas of framed messages, one row per position.

    Returns partition, offset, schema_id, writer_schema (looked up by id through a broadcast
    join; null when unknown), and the subject's latest schema as reader_schema_id and
    reader_schema.  Positions are made distinct before the schema texts are attached, so that
    no text is shuffled or held for each of them.
    """
    schema_id, _, _ = frame_columns(F.col("value"))
    writers = registry_df.groupBy("schema_id").agg(F.first("schema").alias("writer_schema"))
    reader_id = registry.latest[subject][1]
    framed = messages.select("partition", "offset", schema_id.alias("schema_id")).distinct()
    return framed.join(writers, "schema_id", "left").withColumns(
        {"reader_schema_id": F.lit(reader_id), "reader_schema": F.lit(registry.by_id[reader_id])}
    )
