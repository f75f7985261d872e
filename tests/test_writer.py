"""Writer-side rules: schema checks, refusals and routing."""

from __future__ import annotations

import pytest

from shardstream.functions.hashkey import decimal_to_hex, is_valid_decimal_key
from shardstream.operators.projection import SchemaError, refusal_reason, to_sink_rows


def test_schema_needs_both_columns(spark):
    with pytest.raises(SchemaError, match="required attribute not found"):
        to_sink_rows(spark.createDataFrame([("k",)], "partitionKey string"))
    with pytest.raises(SchemaError, match="required attribute not found"):
        to_sink_rows(spark.createDataFrame([("d",)], "data string"))


def test_schema_needs_string_or_binary(spark):
    with pytest.raises(SchemaError, match="must be string or binary"):
        to_sink_rows(spark.createDataFrame([(1, "d")], "partitionKey int, data string"))
    with pytest.raises(SchemaError, match="must be string or binary"):
        to_sink_rows(spark.createDataFrame([("k", 1)], "partitionKey string, data int"))


def test_string_payload_becomes_utf8_bytes(spark):
    out = to_sink_rows(spark.createDataFrame([("1", "café"), ("2", None)], "partitionKey string, data string"))
    assert [(r.partitionKey, r.data) for r in out.orderBy("partitionKey").collect()] == [
        ("1", bytearray("café".encode())),
        ("2", None),
    ]


def test_refusal_order(spark):
    rows = [
        (None, None, None),
        ("", b"x", None),
        ("é" * 257, b"x", None),  # 257 code points, 514 bytes
        ("é" * 256, b"x", None),
        ("k", None, None),
        ("k", b"x" * 1_048_577, None),
        ("k", b"", "+5"),
        ("k", b"", " 5"),
        ("k", b"", ""),
        ("k", b"", "340282366920938463463374607431768211456"),
        ("k", b"", "340282366920938463463374607431768211455"),
    ]
    df = spark.createDataFrame(
        [(k, None if d is None else bytearray(d), e, i) for i, (k, d, e) in enumerate(rows)],
        "partitionKey string, data binary, explicitHashKey string, i int",
    )
    got = [r.reason for r in df.select("i", refusal_reason().alias("reason")).orderBy("i").collect()]
    assert got == [
        "null_key",
        "empty_key",
        "key_too_long",
        None,
        "null_data",
        "data_too_large",
        "bad_explicit_hash_key",
        "bad_explicit_hash_key",
        "bad_explicit_hash_key",
        "bad_explicit_hash_key",
        None,
    ]


def test_decimal_keys():
    assert decimal_to_hex("0") == "0" * 32
    assert decimal_to_hex(str((1 << 128) - 1)) == "f" * 32
    assert decimal_to_hex(str(1 << 128)) is None
    assert decimal_to_hex("0x10") is None


def test_valid_key_check_matches_python(spark):
    values = ["0", "007", str((1 << 128) - 1), str(1 << 128), "12a", "", "-1", "1\n", "٣"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.ok for r in df.select(is_valid_decimal_key("v").alias("ok")).collect()]
    assert got == [decimal_to_hex(v) is not None for v in values]
