"""The stream source: read one stream of the record log as an unbounded DataFrame.

Options follow the connector's names and ignore case:

* ``streamName`` (required, non-empty);
* ``startingPosition``: ``latest`` (default), ``trim_horizon``, ``earliest``
  or an offset document (JSON) with one position per shard;
* ``aggregationEnabled``: ``true`` (default) unpacks frames;
* ``failOnDataLoss``: ``true`` (default) refuses an offset document that names
  shards missing from the listing; ``false`` skips them and reads the rest;
* ``maxFilesPerTrigger``: how many files one micro-batch reads at most.

The record table is watched as a file stream with a fixed schema; a
user-supplied schema is rejected before the stream starts. Positions given as
a time are looked up in the log once: each shard starts at its first record that
arrived at or after the time, and everything after it counts, also late records
and those without an arrival time. The places found are kept beside the
checkpoint, so a restart does not move them.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shardstream.functions.order import seq_ge, seq_gt, seq_key
from shardstream.operators.positions import POSITION_SCHEMA, normalize_type, require_stream_name
from shardstream.operators.progress import check_data_loss, lost_shards
from shardstream.operators.projection import check_source_schema, to_source_rows
from shardstream.operators.unpack import unpack
from shardstream.schema import RECORDS_SCHEMA
from shardstream.sources import tables

_START_FILE = "shardstream-start.json"
_PLACES_FILE = "shardstream-places.json"


class OptionError(ValueError):
    """A source or sink option is missing or invalid."""


def lower_options(options: dict[str, str] | None) -> dict[str, str]:
    return {str(k).lower(): v for k, v in (options or {}).items()}


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def read_text(spark: SparkSession, path: str) -> str | None:
    p, fs = _hadoop_fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark._jvm.java.io.BufferedReader(spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    p, fs = _hadoop_fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def pinned_start(spark: SparkSession, checkpoint: str, now: dt.datetime | None = None) -> dt.datetime:
    """The query's start time for ``latest``: taken once, stored beside the checkpoint."""
    path = f"{checkpoint.rstrip('/')}/{_START_FILE}"
    stored = read_text(spark, path)
    if stored:
        return dt.datetime.fromisoformat(json.loads(stored)["now"])
    now = now or dt.datetime.now(dt.timezone.utc)
    if now.tzinfo is None:
        now = now.replace(tzinfo=dt.timezone.utc)
    write_text(spark, path, json.dumps({"now": now.isoformat()}))
    return now


def parse_offset_option(text: str, stream_name: str) -> list[tuple[str, str, str, str]]:
    """Positions from an offset document: (stream, shard, type, position) per shard.

    The document must be a JSON object with a 'metadata' object; every other
    member is a shard's position. Its metadata stream name is not checked: the
    positions apply to the stream being read.
    """
    try:
        doc = json.loads(text)
    except ValueError as e:
        raise OptionError(f"startingPosition is not valid JSON: {e}") from None
    if not isinstance(doc, dict) or not isinstance(doc.get("metadata"), dict):
        raise OptionError("startingPosition JSON needs a 'metadata' object")
    rows = []
    for shard, pos in doc.items():
        if shard == "metadata":
            continue
        if not isinstance(pos, dict) or not isinstance(pos.get("iteratorType"), str):
            raise OptionError(f"startingPosition JSON: bad position for shard {shard!r}")
        rows.append((stream_name, shard, normalize_type(pos["iteratorType"]), str(pos.get("iteratorPosition", ""))))
    return rows


def start_positions(spark: SparkSession, folder: str | None, opts: dict[str, str], stream_name: str) -> list[tuple[str, str, str, str]]:
    """The positions of the offset document in ``startingPosition``, checked for lost shards.

    Without ``failOnDataLoss`` a lost shard counts as ended, so nothing is read
    from it. A reader without a ``folder`` has no listing to check against.
    """
    fail = str(opts.get("failondataloss", "true")).lower()
    if fail not in ("true", "false"):
        raise OptionError("failOnDataLoss must be 'true' or 'false'")
    rows = parse_offset_option(opts["startingposition"], stream_name)
    if not rows or folder is None:
        return rows
    lost = lost_shards(spark.createDataFrame(rows, POSITION_SCHEMA), tables.listing(spark, folder))
    gone = {r.shardId for r in check_data_loss(lost, fail == "true").collect()}
    return [(stream, shard, "SHARD_END", "") if shard in gone else (stream, shard, kind, at) for stream, shard, kind, at in rows]


def shard_ends(records: DataFrame, times: dict[str, int], latest: int) -> dict[str, tuple[str | None, str]]:
    """Per shard of one stream, its first record that arrived at or after a time, and its last record.

    ``times`` holds a shard's time in microseconds; for other shards it is ``latest``. One row per shard reaches the driver.
    """
    asked = records.sparkSession.createDataFrame(list(times.items()), "shardId string, __time long")
    arrival, seq = F.unix_micros("approximateArrivalTimestamp"), seq_key("sequenceNumber")
    after = arrival >= F.coalesce("__time", F.lit(latest))
    found = records.select("shardId", "sequenceNumber", "approximateArrivalTimestamp").join(F.broadcast(asked), "shardId", "left")
    found = found.groupBy("shardId").agg(F.min(F.when(after, seq))["seq"].alias("first"), F.max(seq)["seq"].alias("last"))
    return {r.shardId: (r["first"], r["last"]) for r in found.collect()}


def micros(time: dt.datetime) -> int:
    return int(time.timestamp() * 1_000_000)


def places(
    records: DataFrame,
    shards: list[str],
    positions: list[tuple[str, str, str]],
    default: str = "LATEST",
    now: dt.datetime | None = None,
    ends: dict[str, tuple[str | None, str]] | None = None,
) -> list[tuple[str, str, str]]:
    """Where to start in each shard of one stream, by sequence number instead of time.

    ``positions`` holds (shard, type, position); other shards of ``shards`` or
    ``records`` start at ``default``. A shard without records at or after its time
    starts after its last record. ``ends`` is what :func:`shard_ends` found for
    ``now``, if the caller has it; the log is then only read if a position has a time of its own.
    """
    latest = micros(now or dt.datetime.now(dt.timezone.utc))
    named = {shard: (kind, position) for shard, kind, position in positions}
    times = {s: int(p) * 1000 for s, (k, p) in named.items() if k == "AT_TIMESTAMP"}
    if ends is None or times:
        ends = shard_ends(records, times, latest)
    out = []
    for shard in sorted({*shards, *named, *ends}):
        kind, position = named.get(shard, (default, ""))
        if kind in ("LATEST", "AT_TIMESTAMP"):
            first, last = ends.get(shard, (None, None))
            kind, position = ("AT_SEQUENCE_NUMBER", first) if first else ("AFTER_SEQUENCE_NUMBER", last) if last else ("TRIM_HORIZON", "")
        out.append((shard, kind, position))
    return out


def kept_places(spark: SparkSession, checkpoint: str | None, find) -> list[tuple[str, str, str]]:
    """The places stored beside the checkpoint, or those that ``find`` returns, which are then stored."""
    path = checkpoint and f"{checkpoint.rstrip('/')}/{_PLACES_FILE}"
    stored = read_text(spark, path) if path else None
    if stored:
        return [tuple(place) for place in json.loads(stored)]
    found = find()
    if path:
        write_text(spark, path, json.dumps(found))
    return found


def start_at(records: DataFrame, found: list[tuple[str, str, str]]) -> DataFrame:
    """The records from each shard's place on. Shards opened since are read from their first record."""
    schema = "shardId string, __type string, __pos string"
    # One row per shard, already held by the driver.
    rows = records.join(F.broadcast(records.sparkSession.createDataFrame(found, schema)), "shardId", "left")
    kind, at, seq = F.col("__type"), F.col("__pos"), F.col("sequenceNumber")
    keep = (
        F.when(kind.isNull() | (kind == "TRIM_HORIZON"), F.lit(True))
        .when(kind == "AT_SEQUENCE_NUMBER", seq_ge(seq, at))
        .when(kind == "AFTER_SEQUENCE_NUMBER", seq_gt(seq, at))
        .otherwise(F.lit(False))
    )
    return rows.where(keep).select(*records.columns)


def record_stream(spark: SparkSession, folder: str | None, name: str, limit: int | None = None, records_dir: str | None = None) -> DataFrame:
    """The physical records of one stream as they come, at most ``limit`` files at once."""
    if records_dir is None:
        records = tables.stream_records(spark, folder, limit)
    else:
        reader = spark.readStream.schema(RECORDS_SCHEMA)
        records = (reader.option("maxFilesPerTrigger", str(limit)) if limit else reader).parquet(records_dir)
    return records.filter(F.col("streamName") == name)


def read_stream(
    spark: SparkSession,
    folder: str,
    options: dict[str, str],
    checkpoint: str | None = None,
    schema: T.StructType | None = None,
    user_records: bool = False,
    max_files_per_trigger: int | None = None,
    records_dir: str | None = None,
) -> DataFrame:
    """Read one stream of the log in ``folder`` as a streaming DataFrame.

    ``records_dir`` reads a folder that holds only record files instead of
    the ``stream_records`` table of ``folder``; new files there become new
    micro-batches.

    Returns the five source columns, or with ``user_records`` the unpacked
    user-record columns (shard, sub-sequence number, explicit key). All option
    checks run here, before the stream starts.
    """
    check_source_schema(schema)
    opts = lower_options(options)
    name = require_stream_name(opts.get("streamname"))
    unpack_frames = str(opts.get("aggregationenabled", "true")).lower()
    if unpack_frames not in ("true", "false"):
        raise OptionError("aggregationEnabled must be 'true' or 'false'")
    start = str(opts.get("startingposition", "latest")).strip()
    limit = max_files_per_trigger or (int(opts["maxfilespertrigger"]) if "maxfilespertrigger" in opts else None)
    records = record_stream(spark, folder, name, limit, records_dir)
    if start.startswith("{") or normalize_type(start) == "LATEST":
        rows = []
        if start.startswith("{"):
            # A restarted query has long read from these shards; they may expire meanwhile.
            restarted = checkpoint is not None and read_text(spark, f"{checkpoint.rstrip('/')}/{_START_FILE}") is not None
            rows = [row[1:] for row in start_positions(spark, None if records_dir or restarted else folder, opts, name)]
        now = pinned_start(spark, checkpoint) if checkpoint else None
        log = (spark.read.schema(RECORDS_SCHEMA).parquet(records_dir) if records_dir else tables.records(spark, folder)).where(F.col("streamName") == name)
        records = start_at(records, kept_places(spark, checkpoint, lambda: places(log, [], rows, "LATEST", now)))
    elif normalize_type(start) != "TRIM_HORIZON":
        raise OptionError("startingPosition must be latest, trim_horizon, earliest or an offset document")
    if unpack_frames == "true":
        rows = unpack(records)
    else:
        rows = records.select(
            "streamName",
            "shardId",
            "partitionKey",
            "sequenceNumber",
            F.lit(None).cast("int").alias("subSequenceNumber"),
            F.lit(None).cast("string").alias("explicitHashKey"),
            "approximateArrivalTimestamp",
            "data",
        )
    return rows if user_records else to_source_rows(rows)
