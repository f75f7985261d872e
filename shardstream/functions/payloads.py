"""Reading payloads that producers wrote as JSON.

The reader is strict: a payload counts only if it is valid UTF-8 and one JSON
object. Escapes that stand for no character, and objects nested deeper than
Python's JSON reader follows, make it unreadable. Spark's own JSON functions
need a schema, and turn a member of another type into text or null; jobs that
must tell a string from a number use the functions here, in Arrow batches.
"""

from __future__ import annotations

import json
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from shardstream.functions.order import col_of

_LONG = range(-(1 << 63), 1 << 63)
# Epoch milliseconds that a timestamp, which counts microseconds, can hold.
_MILLIS = range(-((1 << 63) // 1000), (1 << 63) // 1000)
# An amount of money that decimal(18,2) can hold.
_AMOUNT = re.compile(r"0*[0-9]{1,16}\.[0-9]{2}")


def _whole(digits: str) -> int:
    # Python refuses to read very long numbers. 40 digits already lie outside every column's range.
    return int(digits[:40])


def _refuse(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def read_object(payload: bytes | None) -> tuple | None:
    """The members of a JSON object as (name, value) pairs; None for any other payload.

    Objects within it are tuples of pairs too, and arrays are lists.
    """
    if payload is None:
        return None
    try:
        text = payload.decode("utf-8")
        value = json.loads(text, object_pairs_hook=tuple, parse_int=_whole, parse_constant=_refuse)
        if "\\u" in text:
            json.dumps(value, ensure_ascii=False).encode("utf-8")  # fails on half a surrogate pair
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, tuple) else None


def _typed(members, kinds: dict[str, type | tuple[type, ...]]) -> dict | None:
    """The named members, if all are there with just these types. Of a repeated name the last one counts."""
    if not isinstance(members, tuple):
        return None
    values = dict(members)
    if any(type(values.get(name)) not in (kind if isinstance(kind, tuple) else (kind,)) for name, kind in kinds.items()):
        return None
    return {name: values[name] for name in kinds}


_LINE = {"sku": str, "name": str, "qty": int}
_ORDER = {"order_ref": str, "customer": str, "ts": int, "amount": str, "currency": str, "status": str, "items": list}
_READING = {"dev": str, "ts": int, "bat": int}
_CLIMATE = {"dev": str, "ts": int, "t_c": (int, float), "rh": (int, float)}
_FIRMWARE = {"dev": str, "ts": int, "fw": str}


def read_exact_order(payload: bytes | None) -> dict | None:
    """An order and its items as written; None for a payload that is none."""
    order = _typed(read_object(payload), _ORDER)
    if order is None or order["ts"] not in _MILLIS or not _AMOUNT.fullmatch(order["amount"]):
        return None
    items = [_typed(item, _LINE) for item in order["items"]]
    if any(item is None or item["qty"] not in _LONG for item in items):
        return None
    return order | {"items": items}


def read_order(payload: bytes | None) -> dict | None:
    """An order with its status in lower case and without white space around it."""
    order = read_exact_order(payload)
    return order and order | {"status": order["status"].strip().lower()}


def read_reading(payload: bytes | None) -> dict | None:
    """A device's battery reading; None for a payload that is none."""
    reading = _typed(read_object(payload), _READING)
    return reading if reading and reading["ts"] in _MILLIS and reading["bat"] in _LONG else None


def read_climate(payload: bytes | None) -> dict | None:
    """A device's temperature and humidity; None for a payload without them."""
    reading = _typed(read_object(payload), _CLIMATE)
    return reading | {k: float(reading[k]) for k in ("t_c", "rh")} if reading and reading["ts"] in _MILLIS else None


def read_firmware(payload: bytes | None) -> dict | None:
    """The firmware that a device reports; None for a payload without it."""
    reading = _typed(read_object(payload), _FIRMWARE)
    return reading if reading and reading["ts"] in _MILLIS else None


_TYPES = {str: "string", int: "integer", float: "number", bool: "boolean", type(None): "null", tuple: "object", list: "array"}


def field_types(payload: bytes | None) -> list[dict] | None:
    """Every path of a JSON object and the types found there, each pair once; None for another payload.

    Members of inner objects add '.' and their name to the path, elements of arrays '[]'.
    """
    members = read_object(payload)
    if members is None:
        return None
    found, waiting = {}, list(members)
    while waiting:
        path, value = waiting.pop()
        found[path, _TYPES[type(value)]] = None
        if isinstance(value, tuple):
            waiting += [(f"{path}.{name}", inner) for name, inner in value]
        elif isinstance(value, list):
            waiting += [(f"{path}[]", inner) for inner in value]
    return [{"path": path, "type": kind} for path, kind in found]


_ITEM_TYPE = pa.struct({"sku": pa.string(), "name": pa.string(), "qty": pa.int64()})
_ORDER_TYPE = pa.struct({
    "order_ref": pa.string(), "customer": pa.string(), "ts": pa.int64(), "amount": pa.string(),
    "currency": pa.string(), "status": pa.string(), "items": pa.list_(_ITEM_TYPE),
})
_READING_TYPE = pa.struct({"dev": pa.string(), "ts": pa.int64(), "bat": pa.int64()})
_CLIMATE_TYPE = pa.struct({"dev": pa.string(), "ts": pa.int64(), "t_c": pa.float64(), "rh": pa.float64()})
_FIRMWARE_TYPE = pa.struct({"dev": pa.string(), "ts": pa.int64(), "fw": pa.string()})
_FIELDS_TYPE = pa.list_(pa.struct({"path": pa.string(), "type": pa.string()}))


def _orders(data: pa.Array) -> pa.Array:
    return pa.array([read_order(p) for p in data.to_pylist()], _ORDER_TYPE)


def _exact_orders(data: pa.Array) -> pa.Array:
    return pa.array([read_exact_order(p) for p in data.to_pylist()], _ORDER_TYPE)


def _readings(data: pa.Array) -> pa.Array:
    return pa.array([read_reading(p) for p in data.to_pylist()], _READING_TYPE)


def _climates(data: pa.Array) -> pa.Array:
    return pa.array([read_climate(p) for p in data.to_pylist()], _CLIMATE_TYPE)


def _firmwares(data: pa.Array) -> pa.Array:
    return pa.array([read_firmware(p) for p in data.to_pylist()], _FIRMWARE_TYPE)


def _fields(data: pa.Array) -> pa.Array:
    return pa.array([field_types(p) for p in data.to_pylist()], _FIELDS_TYPE)


def order_of(data: str | Column, exact: bool = False) -> Column:
    """Column: the order in a payload, its ``ts`` in epoch milliseconds; null if there is none.

    With ``exact`` its status is kept as written.
    """
    line = "struct<sku: string, name: string, qty: long>"
    order = f"struct<order_ref: string, customer: string, ts: long, amount: string, currency: string, status: string, items: array<{line}>>"
    return F.arrow_udf(_exact_orders if exact else _orders, order)(col_of(data))


def reading_of(data: str | Column) -> Column:
    """Column: the battery reading in a payload, its ``ts`` in epoch milliseconds; null if there is none."""
    return F.arrow_udf(_readings, "struct<dev: string, ts: long, bat: long>")(col_of(data))


def climate_of(data: str | Column) -> Column:
    """Column: the temperature and humidity in a payload, its ``ts`` in epoch milliseconds; null if there are none."""
    return F.arrow_udf(_climates, "struct<dev: string, ts: long, t_c: double, rh: double>")(col_of(data))


def firmware_of(data: str | Column) -> Column:
    """Column: the firmware version in a payload, its ``ts`` in epoch milliseconds; null if there is none."""
    return F.arrow_udf(_firmwares, "struct<dev: string, ts: long, fw: string>")(col_of(data))


def fields_of(data: str | Column) -> Column:
    """Column: the paths and types in a JSON object; null for another payload."""
    return F.arrow_udf(_fields, "array<struct<path: string, type: string>>")(col_of(data))
