"""Shaping rows for the source and the writer, and the writer's row rules.

The source emits a fixed five-column schema. The writer takes exactly a
partition key and a payload, each string or binary; its schema is checked on
the driver, before any row is read or sent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shardstream.functions.hashkey import is_valid_decimal_key
from shardstream.schema import SOURCE_COLUMNS, SOURCE_SCHEMA

MAX_KEY_CHARS = 256
MAX_DATA_BYTES = 1_048_576


class SchemaError(ValueError):
    """A DataFrame's schema cannot be used by the source or the writer."""


def check_source_schema(schema: T.StructType | None) -> None:
    """The source schema is fixed: reject any user-supplied one."""
    if schema is not None:
        raise SchemaError("the source has a fixed schema; a user-supplied schema is not accepted")


def to_source_rows(records: DataFrame, schema: T.StructType | None = None) -> DataFrame:
    """The five source columns, in order, with their fixed types; shardId is dropped."""
    check_source_schema(schema)
    return records.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in SOURCE_SCHEMA.fields])


def check_sink_schema(schema: T.StructType) -> None:
    """Require columns named exactly partitionKey and data, each string or binary."""
    fields = {f.name: f.dataType for f in schema.fields}
    for name in ("partitionKey", "data"):
        if name not in fields:
            raise SchemaError(f"required attribute not found: '{name}'")
    for name in ("partitionKey", "data"):
        if not isinstance(fields[name], (T.StringType, T.BinaryType)):
            raise SchemaError(f"'{name}' attribute type must be string or binary, not {fields[name].simpleString()}")


def to_sink_rows(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Exactly a string partitionKey and a binary data column (plus ``keep`` columns).

    A string payload becomes its UTF-8 bytes; binary payloads are unchanged.
    Nulls stay null here; ``refused_rows`` handles them.
    """
    check_sink_schema(df.schema)
    key = F.col("partitionKey").cast("string")
    return df.select(*(keep or []), key.alias("partitionKey"), F.col("data").cast("binary").alias("data"))


def refusal_reason(check_explicit_key: bool = True) -> F.Column:
    """Column: the first writer rule a row breaks, or null for a valid row.

    In order: null_key, empty_key, key_too_long (over 256 code points),
    null_data, data_too_large (over 1 MiB), bad_explicit_hash_key.
    """
    key, data = F.col("partitionKey"), F.col("data")
    reason = (
        F.when(key.isNull(), F.lit("null_key"))
        .when(key == "", F.lit("empty_key"))
        .when(F.char_length(key) > MAX_KEY_CHARS, F.lit("key_too_long"))
        .when(data.isNull(), F.lit("null_data"))
        .when(F.octet_length(data) > MAX_DATA_BYTES, F.lit("data_too_large"))
    )
    if check_explicit_key:
        ehk = F.col("explicitHashKey")
        reason = reason.when(ehk.isNotNull() & ~is_valid_decimal_key(ehk), F.lit("bad_explicit_hash_key"))
    return reason


def with_refusal(df: DataFrame, check_explicit_key: bool = True) -> DataFrame:
    return df.withColumn("reason", refusal_reason(check_explicit_key))


__all__ = [
    "SOURCE_COLUMNS",
    "SchemaError",
    "check_sink_schema",
    "check_source_schema",
    "refusal_reason",
    "to_sink_rows",
    "to_source_rows",
    "with_refusal",
]
