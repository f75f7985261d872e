"""A Spark Python Data Source for a live sharded-log service: ``format("shardstream")``.

The service is reached through a client object the user supplies with the
``client`` option, as ``"package.module:factory"``; the factory takes the
options dict and returns an object with four calls:

* ``list_shards(stream)`` -> list of dicts with shardId, parentShardId,
  adjacentParentShardId, startingHashKey, endingHashKey,
  startingSequenceNumber and endingSequenceNumber (None while open);
* ``get_iterator(stream, shard_id, iterator_type, position)`` -> token;
* ``get_records(token, limit)`` -> (records, next_token, behind_ms): records
  are dicts with data, partitionKey, sequenceNumber and
  approximateArrivalTimestamp (datetime); next_token is None at shard end;
* ``put_records(stream, rows)`` -> list of error strings (None for success),
  one per (partitionKey, data) row.

Reading: every micro-batch has its end fixed before it is read, as an arrival
time a little in the past (``settleMillis``). The driver only lists shards;
each shard is one input partition, read on an executor from the batch start
(the stream's starting position for the first batch, else the previous end as
an AT_TIMESTAMP position) page by page until it is caught up, the shard ends,
or a record arrives at or after the batch end. Frames are unpacked on the
executor. A replayed batch has the same bounds and so the same rows, provided
arrival times do not decrease within a shard.

Writing: each task sends its partition's rows in batched puts, flushes before
it ends, and fails on the first refused record.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import importlib
import time
from collections.abc import Iterator

from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    DataSourceStreamWriter,
    DataSourceWriter,
    InputPartition,
    WriterCommitMessage,
)

from shardstream.functions import frames as fr

SOURCE_DDL = (
    "data binary, streamName string, partitionKey string, sequenceNumber string, "
    "approximateArrivalTimestamp timestamp"
)
_PAGE = 10_000
_PUT_BATCH = 500


def _options(options) -> dict[str, str]:
    return {str(k).lower(): str(v) for k, v in dict(options).items()}


def load_client(options: dict[str, str]):
    spec = options.get("client")
    if not spec or ":" not in spec:
        raise ValueError("set option 'client' to 'package.module:factory' returning a service client")
    module, factory = spec.split(":", 1)
    return getattr(importlib.import_module(module), factory)(options)


def _stream_name(options: dict[str, str]) -> str:
    name = options.get("streamname", "")
    if not name.strip():
        raise ValueError("a stream name is required: set the 'streamName' option to a non-empty value")
    return name


def _ms(t: dt.datetime) -> int:
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    return int(t.timestamp() * 1000)


class ShardSlice(InputPartition):
    """One shard's part of one batch: read from ``start`` until an arrival at or after ``end_ms``."""

    def __init__(self, shard_id: str, start_type: str, start_position: str, end_ms: int | None):
        self.shard_id = shard_id
        self.start_type = start_type
        self.start_position = start_position
        self.end_ms = end_ms


def read_shard(options: dict[str, str], part: ShardSlice) -> Iterator[tuple]:
    """Page through one shard from the slice's start and yield source rows."""
    client = load_client(options)
    stream = _stream_name(options)
    unpack = options.get("aggregationenabled", "true").lower() == "true"
    limit = int(options.get("maxrecordperread", _PAGE))
    token = client.get_iterator(stream, part.shard_id, part.start_type, part.start_position)
    while token is not None:
        records, token, behind = client.get_records(token, limit)
        for rec in records:
            arrival = rec.get("approximateArrivalTimestamp")
            if part.end_ms is not None and arrival is not None and _ms(arrival) >= part.end_ms:
                return
            data = rec.get("data")
            payload = bytes(data) if data is not None else None
            outcome, entries = (fr.PARSE_ERROR, [])
            if unpack and payload is not None and len(payload) > fr.MIN_FRAME_LEN and payload[:4] == fr.MAGIC:
                if hashlib.md5(payload[4:-16]).digest() == payload[-16:]:
                    outcome, entries = fr.decode_frame(payload)
            for key, _, value in entries:
                yield (value, stream, key, rec["sequenceNumber"], arrival)
            if outcome != fr.OK:
                yield (payload, stream, rec.get("partitionKey"), rec["sequenceNumber"], arrival)
        if not records and behind == 0:
            return


class _BatchReader(DataSourceReader):
    def __init__(self, options):
        self.options = options

    def partitions(self):
        client = load_client(self.options)
        stream = _stream_name(self.options)
        start = self.options.get("startingposition", "trim_horizon").upper()
        start = "TRIM_HORIZON" if start == "EARLIEST" else start
        end = _ms(dt.datetime.now(dt.timezone.utc))
        return [ShardSlice(s["shardId"], start, "", end) for s in client.list_shards(stream)]

    def read(self, partition):
        return read_shard(self.options, partition)


class _StreamReader(DataSourceStreamReader):
    """Offsets are ``{"until": epoch_ms}``: everything that arrived before that time."""

    def __init__(self, options):
        self.options = options
        self.settle_ms = int(options.get("settlemillis", "2000"))

    def initialOffset(self) -> dict:
        start = self.options.get("startingposition", "latest").strip().lower()
        if start in ("trim_horizon", "earliest"):
            return {"until": 0}
        if start == "latest":
            return {"until": _ms(dt.datetime.now(dt.timezone.utc))}
        raise ValueError("startingPosition must be latest, trim_horizon or earliest for the live connector")

    def latestOffset(self) -> dict:
        return {"until": int(time.time() * 1000) - self.settle_ms}

    def partitions(self, start: dict, end: dict):
        client = load_client(self.options)
        stream = _stream_name(self.options)
        begin = int(start["until"])
        kind, pos = ("TRIM_HORIZON", "") if begin == 0 else ("AT_TIMESTAMP", str(begin))
        return [ShardSlice(s["shardId"], kind, pos, int(end["until"])) for s in client.list_shards(stream)]

    def read(self, partition):
        return read_shard(self.options, partition)

    def commit(self, end: dict) -> None:
        return None


class _Sent(WriterCommitMessage):
    def __init__(self, count: int):
        self.count = count


def send_rows(options: dict[str, str], rows) -> _Sent:
    """Send rows (partitionKey, data) in batched puts; raise on the first refused record."""
    client = load_client(options)
    stream = _stream_name(options)
    pending: list[tuple[str, bytes]] = []
    sent = 0

    def flush():
        nonlocal sent
        if not pending:
            return
        errors = client.put_records(stream, list(pending))
        for err in errors:
            if err:
                raise RuntimeError(f"the service refused a record: {err}")
        sent += len(pending)
        pending.clear()

    for row in rows:
        key, data = row["partitionKey"], row["data"]
        if key is None or data is None:
            raise ValueError("partitionKey and data must not be null")
        if isinstance(data, str):
            data = data.encode("utf-8")
        pending.append((str(key), bytes(data)))
        if len(pending) >= _PUT_BATCH:
            flush()
    flush()
    return _Sent(sent)


class _BatchWriter(DataSourceWriter):
    def __init__(self, options):
        self.options = options

    def write(self, iterator):
        return send_rows(self.options, iterator)


class _StreamWriter(DataSourceStreamWriter):
    def __init__(self, options):
        self.options = options

    def write(self, iterator):
        return send_rows(self.options, iterator)

    def commit(self, messages, batchId) -> None:
        return None

    def abort(self, messages, batchId) -> None:
        return None


class ShardStreamDataSource(DataSource):
    """``spark.read/readStream/write/writeStream.format("shardstream")``."""

    @classmethod
    def name(cls):
        return "shardstream"

    def __init__(self, options):
        super().__init__(options)
        self.options = _options(options)

    def schema(self):
        return SOURCE_DDL

    def reader(self, schema):
        _check_schema(schema)
        return _BatchReader(self.options)

    def streamReader(self, schema):
        _check_schema(schema)
        return _StreamReader(self.options)

    def writer(self, schema, overwrite):
        _check_sink(schema)
        return _BatchWriter(self.options)

    def streamWriter(self, schema, overwrite):
        _check_sink(schema)
        return _StreamWriter(self.options)


def _check_schema(schema) -> None:
    names = [f.name for f in schema.fields]
    if names != ["data", "streamName", "partitionKey", "sequenceNumber", "approximateArrivalTimestamp"]:
        raise ValueError("the source has a fixed schema; a user-supplied schema is not accepted")


def _check_sink(schema) -> None:
    from shardstream.operators.projection import check_sink_schema

    check_sink_schema(schema)


def register(spark) -> None:
    """Register ``format("shardstream")`` with a session and ship this package to executors."""
    from shardstream.session import ship_package

    ship_package(spark)
    spark.dataSource.register(ShardStreamDataSource)

