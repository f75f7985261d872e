"""Orders passed on without their customers. Hand-written orders are made up."""

from __future__ import annotations

import hashlib
import json
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from shardstream.functions.payloads import read_exact_order
from shardstream.operators.unpack import distinct_records, unpack
from shardstream.schema import RECORDS_SCHEMA
from shardstream.sources import tables
from shardstream.streaming import sharing


def _expected(payloads, secret):
    for p in payloads:
        o = read_exact_order(p and bytes(p))
        if o:
            name = hashlib.sha256((secret + o["customer"]).encode()).hexdigest()
            yield name, o["order_ref"], o["ts"], Decimal(o["amount"]), o["currency"], o["status"], tuple(tuple(i.values()) for i in o["items"])


def _got(rows):
    return Counter((r[0], r[1], round(r[2].timestamp() * 1000), *r[3:6], tuple(map(tuple, r[6]))) for r in rows.collect())


def test_all_orders_are_shared(spark, small_dir):
    log = tables.records(spark, small_dir).where("streamName = 'checkout-events'")
    want = Counter(_expected([r.data for r in unpack(distinct_records(log)).collect()], sharing.EXAMPLE_SECRET))
    assert want and _got(sharing.share_orders_with_partner(spark, small_dir)) == want


def test_nothing_else_is_shared_and_each_order_once(spark, small_dir, tmp_path):
    shards = tables.listing(spark, small_dir).where("streamName = 'checkout-events'").withColumn("streamName", F.lit(sharing.SHARED))
    order = {"order_ref": 'é"\n\\', "ts": 5, "amount": "01.10", "currency": "EUR", "status": " Paid ", "items": [{"sku": "s", "name": "n", "qty": 2}]}
    payloads = [json.dumps(order | {"customer": c, "email": "known-customer"}).encode() for c in ("known-customer", "b")] + [b"known-customer", None]
    for i in range(3):
        rows = [(p and bytearray(p), "x", "known-customer", str(n), None, "s") for n, p in enumerate(payloads[: i + 2])]
        spark.createDataFrame(rows, RECORDS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/log")
        records = spark.readStream.schema(RECORDS_SCHEMA).parquet(f"{tmp_path}/log")
        sharing.share_orders(spark, records, shards, f"{tmp_path}/out", f"{tmp_path}/stream", "secret")
    written = spark.read.parquet(f"{tmp_path}/stream").select(*RECORDS_SCHEMA.names)
    assert _got(sharing.shared_orders(written)) == Counter(_expected(payloads, "secret"))
    assert all(b"known-customer" not in bytes(r.data) and "known" not in r.partitionKey for r in written.collect())
    assert spark.read.parquet(f"{tmp_path}/out/quarantine").count() == 2
