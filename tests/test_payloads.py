"""The strict payload reader. All payloads are made up for these tests."""

from __future__ import annotations

import json

import pytest

from shardstream.functions.payloads import field_types, read_object, read_order, read_reading


@pytest.mark.parametrize(
    "payload",
    [None, b"", b" ", b"7", b"[{}]", b"null", b'{"a":1} x', b'{"a":1}{"b":2}', b"{'a':1}", b'{"a":01}', b'{"a":NaN}', b'{"a":-Infinity}',
     b'{"a":"\xff"}', b'\xef\xbb\xbf{"a":1}', b'{"a":"\\ud800"}', b'{"a":1,}', b'{"a":' + b"[" * 200_000],
)
def test_not_an_object(payload):
    assert read_object(payload) is None and field_types(payload) is None and read_order(payload) is None


def test_objects():
    assert read_object(b" {} \n") == ()
    assert read_object(b'{"a":{"b":[1,{}]},"a":"\\ud83d\\ude00"}') == (("a", (("b", [1, ()]),)), ("a", "\U0001f600"))
    assert field_types(b'{"n":' + b"9" * 5000 + b"}") == [{"path": "n", "type": "integer"}]


def test_paths_and_types():
    found = field_types(b'{"items":[{"sku":"a"},{"sku":null},[2.0]],"n":1,"N":1e3,"ok":true,"n":"x","e":{}}')
    assert sorted((f["path"], f["type"]) for f in found) == [
        ("N", "number"), ("e", "object"), ("items", "array"), ("items[]", "array"), ("items[]", "object"), ("items[].sku", "null"),
        ("items[].sku", "string"), ("items[][]", "number"), ("n", "integer"), ("n", "string"), ("ok", "boolean"),
    ]


ORDER = {"order_ref": "o", "customer": "c ", "ts": 1, "amount": "12.50", "currency": "EUR", "status": " Paid\t", "items": [{"sku": "s", "name": "n", "qty": 2}]}


def test_orders():
    assert read_order(json.dumps(ORDER | {"more": 1}).encode()) == ORDER | {"status": "paid"}
    assert read_order(json.dumps(ORDER | {"items": []}).encode())["items"] == []


@pytest.mark.parametrize(
    "change",
    [{"ts": 1.0}, {"ts": True}, {"ts": 10**17}, {"amount": "12.5"}, {"amount": "-1.00"}, {"amount": "1.00\n"}, {"amount": "١.00"}, {"amount": 12.5},
     {"amount": "9" * 17 + ".00"}, {"status": None}, {"items": {}}, {"items": [1]}, {"items": [{"sku": "s", "name": "n"}]}, {"items": [{"sku": "s", "name": "n", "qty": "2"}]}],
)
def test_not_an_order(change):
    assert read_order(json.dumps(ORDER | change).encode()) is None


def test_readings():
    assert read_reading(b'{"dev":"d","ts":5,"bat":9,"fw":"1"}') == {"dev": "d", "ts": 5, "bat": 9}
    assert read_reading(b'{"dev":"d","ts":5,"bat":9.0}') is None and read_reading(b'{"dev":"d","bat":9}') is None
