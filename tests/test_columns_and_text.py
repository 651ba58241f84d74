"""Column helpers, tokenisation and producer-line splitting on small made-up inputs."""

from __future__ import annotations

from pyspark.sql import functions as F

from logbrook.functions.columns import is_even, with_constant
from logbrook.functions.text import tokens
from logbrook.operators.logs import to_keyed_messages


def test_is_even(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (0,), (-2,), (-3,), (None,)], "some_num int")
    got = [r.e for r in df.select(is_even("some_num").alias("e")).collect()]
    assert got == [False, True, False, True, True, False, None]


def test_with_constant_is_not_nullable(spark):
    df = spark.createDataFrame([("jose",), ("li",), ("luisa",)], "name string")
    out = with_constant(df)
    assert out.schema["happy"].nullable is False
    assert [tuple(r) for r in out.collect()] == [(n, "data is fun") for n in ("jose", "li", "luisa")]


def test_tokens_match_single_space_splitting(spark):
    cases = {
        "a b": ["a", "b"],
        "a  b": ["a", "", "b"],
        " a": ["", "a"],
        "a ": ["a"],
        "a  ": ["a"],
        "": [""],
        " ": [],
        "a\tb": ["a\tb"],
        "a \n": ["a", "\n"],
        "Ab, ab.\r": ["Ab,", "ab.\r"],
    }
    df = spark.createDataFrame([(k,) for k in cases], "value string")
    got = {r.value: list(r.t) for r in df.select("value", tokens(F.col("value")).alias("t")).collect()}
    assert got == cases


def test_keyed_lines(spark):
    # Made-up producer lines.
    lines = ["k:v", "k:", "novalue", "", ":x", " a : b ", "a:b:c"]
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, value string")
    got = [(r.key, r.value) for r in to_keyed_messages(df).orderBy("line_id").collect()]
    assert got == [("k", "v"), ("k", None), ("novalue", None), ("", None), ("", "x"), (" a ", " b "), ("a", "b:c")]


def test_as_envelope_checks_the_schema(spark):
    import pytest

    from logbrook import schemas
    from logbrook.functions.columns import as_envelope

    good = spark.createDataFrame([], schemas.ENVELOPE)
    assert as_envelope(good).columns == schemas.ENVELOPE_COLUMNS
    with pytest.raises(ValueError):
        as_envelope(good.withColumn("offset", F.col("offset").cast("int")))


def test_produce_keeps_a_key_in_one_partition(spark, scratch_dir):
    from logbrook.sinks.topics import produce

    # Made-up page counts as keyed messages.
    df = spark.createDataFrame([(f"Page_{i % 7}", str(i)) for i in range(50)], "key string, value string")
    produce(df, "counts", path=scratch_dir + "/counts", partitions=3)
    back = spark.read.parquet(scratch_dir + "/counts").withColumn("f", F.input_file_name())
    per_key = back.groupBy("key").agg(F.countDistinct("f").alias("files")).collect()
    assert back.count() == 50 and all(r.files == 1 for r in per_key)


def test_literal_table_keeps_the_declared_types(spark):
    from logbrook.sources.tables import literal_table

    rows = [("Java", "20000"), ("Python", "100000"), ("Scala", "3000")]
    df = literal_table(spark, rows, "language string, users_count string")
    assert df.schema.simpleString() == "struct<language:string,users_count:string>"
    assert [tuple(r) for r in df.collect()] == rows


def test_json_fields_of_whole_objects_only(spark):
    from logbrook.functions.text import json_fields

    texts = {
        '{"title": "t", "rev": 5, "more": [1]}': ("t", 5), ' {"rev": "5", "title": 5}\n': (None, None),
        '{"title": "t"} tail': (None, None), '{"title": "t"}, {}': (None, None), '[{"title": "t"}]': (None, None),
        '{"title": "", "rev": 5.5}': ("", None), "": (None, None), '"title"': (None, None), '{"title": "t"': (None, None),
    }
    df = spark.createDataFrame([(t,) for t in [*texts, None]], "text string")
    found = df.select(*json_fields(F.col("text"), {"title": "string", "rev": "bigint"}).values()).collect()
    assert [tuple(r) for r in found] == [*texts.values(), (None, None)]
