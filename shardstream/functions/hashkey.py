"""Routing hash keys: unsigned 128-bit integers written as 32 lowercase hex digits.

A record's hash key is its explicit hash key when the producer set one, else
the MD5 of its UTF-8 partition key. Fixed-width hex strings compare in the
same order as the numbers, so range tests stay plain string comparisons
inside whole-stage code generation. Only the decimal-to-hex step needs
Python: Spark has no 128-bit integer, and ``conv`` overflows past 2^64.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shardstream.functions.order import col_of
from shardstream.session import ship_package

MAX_HASH_KEY = (1 << 128) - 1


def decimal_to_hex(text: str | None) -> str | None:
    """Hex form of a plain decimal in [0, 2^128 - 1]; None for anything else."""
    if text is None or not text or not text.isascii() or not text.isdigit():
        return None
    value = int(text)
    if value > MAX_HASH_KEY:
        return None
    return format(value, "032x")


@F.pandas_udf(T.StringType())
def _decimal_to_hex_udf(values: pd.Series) -> pd.Series:
    return values.map(decimal_to_hex, na_action="ignore")


def hex_of_decimal(c: str | Column) -> Column:
    """Column: a decimal hash key in hex, null when it is not a valid key."""
    ship_package(SparkSession.active())
    return _decimal_to_hex_udf(col_of(c))


@F.pandas_udf(T.StringType())
def _hex_to_decimal_udf(values: pd.Series) -> pd.Series:
    return values.map(lambda digits: str(int(digits, 16)), na_action="ignore")


def decimal_of_hex(c: str | Column) -> Column:
    """Column: a hash key in hex as a decimal without leading zeros."""
    ship_package(SparkSession.active())
    return _hex_to_decimal_udf(col_of(c))


def is_valid_decimal_key(c: str | Column) -> Column:
    """Column: true when the text is a plain decimal digit string in [0, 2^128 - 1].

    Checked JVM-side: digits only, and at most 39 digits with the 39-digit case
    compared against 2^128 - 1 as an equal-length string.
    """
    c = col_of(c)
    digits = c.rlike(r"^[0-9]+\z")
    stripped = F.regexp_replace(c, "^0+(?=[0-9])", "")
    fits = (F.length(stripped) < 39) | (
        (F.length(stripped) == 39) & (stripped <= F.lit(str(MAX_HASH_KEY)))
    )
    return c.isNotNull() & digits & fits


def md5_key(partition_key: str | Column) -> Column:
    """Column: MD5 of the UTF-8 partition key as 32 lowercase hex digits."""
    return F.md5(col_of(partition_key).cast("binary"))


def effective_key(partition_key: str | Column, explicit_key: str | Column | None = None) -> Column:
    """Column: the explicit key in hex when set, else the MD5 of the partition key."""
    if explicit_key is None:
        return md5_key(partition_key)
    explicit_key = col_of(explicit_key)
    return F.when(explicit_key.isNotNull(), hex_of_decimal(explicit_key)).otherwise(md5_key(partition_key))
