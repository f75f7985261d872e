"""Expanding frames into user records, and labelling physical records.

Plain payloads never leave the JVM: the length, magic and digest tests are
column expressions, and only payloads that pass all three are sent to the
Python decoder. Unpacking reads its input once and keeps its partitioning, so
it adds no shuffle and runs the same way on a batch DataFrame and on a stream.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shardstream.functions import frames as fr
from shardstream.functions.hashkey import hex_of_decimal
from shardstream.operators.joins import join_small
from shardstream.schema import USER_SCHEMA
from shardstream.session import ship_package

PHYSICAL_KEY = ["streamName", "shardId", "sequenceNumber"]
USER_KEY = ["streamName", "shardId", "sequenceNumber", "subSequenceNumber"]


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per physical record (streamName, shardId, sequenceNumber).

    Copies of a record are equal in every column, so any copy serves. The
    shuffle is keyed on the sequence number, so a hot shard or key spreads
    over all tasks, and the aggregation is partial on the map side.
    """
    return records.dropDuplicates(PHYSICAL_KEY)


def _first_fault(entries, low: str | None, high: str | None) -> tuple[int, bool] | None:
    """The first entry whose hash key is at fault, and whether that drops the frame.

    A key outside the range does; an explicit key that is no integer ends the
    frame there, as an index past its table would. None if all is well.
    """
    if low is None or high is None:
        return None
    least, most = int(low, 16), int(high, 16)
    for i, (key, explicit, _) in enumerate(entries):
        h = fr.entry_hash_int(key, explicit)
        if h is None or not least <= h <= most:
            return i, h is not None
    return None


_ENTRY = T.StructType([f for f in USER_SCHEMA if f.name in ("partitionKey", "subSequenceNumber", "explicitHashKey", "data")])


def _frame_entries(frames: pa.Array, lows: pa.Array, highs: pa.Array) -> pa.Array:
    """The entries of each frame; null for a null. An entry without a number stands for the frame itself."""
    entry = pa.struct({"partitionKey": pa.string(), "subSequenceNumber": pa.int32(), "explicitHashKey": pa.string(), "data": pa.binary()})
    ends, rows = [0], []
    for payload, low, high in zip(frames.to_pylist(), lows.to_pylist(), highs.to_pylist(), strict=True):
        if payload is not None:
            outcome, entries = fr.decode_frame(payload)
            end, dropped = _first_fault(entries, low, high) or (len(entries), False)
            if not dropped:
                rows += [(key, i, explicit, data) for i, (key, explicit, data) in enumerate(entries[:end])]
                if outcome != fr.OK or end < len(entries):
                    rows.append((None, None, None, None))
        ends.append(len(rows))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(rows, entry), mask=frames.is_null())


def _shard_bounds(listing: DataFrame) -> DataFrame:
    return listing.select(
        "streamName",
        "shardId",
        hex_of_decimal("startingHashKey").alias("__lo"),
        hex_of_decimal("endingHashKey").alias("__hi"),
    ).dropDuplicates(["streamName", "shardId"])


def unpack(records: DataFrame, listing: DataFrame | None = None) -> DataFrame:
    """Expand frames into user records.

    A frame (longer than 20 bytes, magic, valid digest) whose body parses
    yields one row per entry, in order, with the entry's key, explicit key and
    data, subSequenceNumber counting from 0, and the frame's stream, shard,
    sequence number and arrival time. At the first key or explicit-key index
    past its table, the entries before it are kept and the raw frame follows
    them as a plain row. A frame with no entries yields nothing. Every other
    row passes through with null subSequenceNumber and explicitHashKey.

    With ``listing``, entries' hash keys are checked in order, and the first
    fault decides: a key outside its shard's inclusive hash range drops the frame
    whole, and an explicit key that isn't a decimal integer counts as an index past
    its table. Plain rows are never dropped.
    """
    ship_package(records.sparkSession)
    bounds = [F.lit(None).cast("string")] * 2
    if listing is not None:
        records = join_small(records, _shard_bounds(listing), ["streamName", "shardId"], "left")
        bounds = [F.col("__lo"), F.col("__hi")]
    decode = F.arrow_udf(_frame_entries, T.ArrayType(_ENTRY))
    entries = decode(F.when(fr.is_frame_candidate("data"), F.col("data")), *bounds)
    itself = F.array(F.lit(None).cast(_ENTRY))
    rows = records.withColumn("__entries", entries).withColumn("__entry", F.explode(F.coalesce("__entries", itself)))
    entry = F.col("__entry")
    whole = entry["subSequenceNumber"].isNull()
    return rows.select(
        "streamName",
        "shardId",
        F.when(whole, F.col("partitionKey")).otherwise(entry["partitionKey"]).alias("partitionKey"),
        "sequenceNumber",
        entry["subSequenceNumber"].alias("subSequenceNumber"),
        entry["explicitHashKey"].alias("explicitHashKey"),
        "approximateArrivalTimestamp",
        F.when(whole, F.col("data")).otherwise(entry["data"]).alias("data"),
    )


# ---------------------------------------------------------------------------
# Classification

KIND_SCHEMA = T.StructType(
    [
        T.StructField("streamName", T.StringType()),
        T.StructField("shardId", T.StringType()),
        T.StructField("sequenceNumber", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("entries", T.IntegerType()),
        T.StructField("entries_outside", T.IntegerType()),
        T.StructField("range_drop", T.BooleanType()),
        T.StructField("payload_bytes", T.IntegerType()),
        T.StructField("user_rows", T.IntegerType()),
    ]
)


_LABEL = T.StructType([f for f in KIND_SCHEMA if f.name not in (*PHYSICAL_KEY, "payload_bytes")])


def _frame_labels(frames: pa.Array, lows: pa.Array, highs: pa.Array) -> pa.Array:
    """What ``classify`` says of each frame whose digest holds; null for a null."""
    labels = []
    for payload, low, high in zip(frames.to_pylist(), lows.to_pylist(), highs.to_pylist(), strict=True):
        if payload is None:
            labels.append(None)
            continue
        outcome, entries = fr.decode_frame(payload)
        if outcome != fr.OK:
            labels.append({"kind": "unparsable", "reason": outcome, "range_drop": False, "user_rows": len(entries) + 1})
            continue
        outside = 0
        if low is not None and high is not None:
            least, most = int(low, 16), int(high, 16)
            hashes = [fr.entry_hash_int(key, explicit) for key, explicit, _ in entries]
            outside = sum(h is not None and not least <= h <= most for h in hashes)
        fault = _first_fault(entries, low, high)
        label = {"kind": "frame", "entries": len(entries), "entries_outside": outside, "user_rows": len(entries)}
        labels.append(label | {"range_drop": fault is not None and fault[1]})
    kinds = {"string": pa.string(), "int": pa.int32(), "boolean": pa.bool_()}
    return pa.array(labels, pa.struct([(f.name, kinds[f.dataType.simpleString()]) for f in _LABEL]))


def classify(
    records: DataFrame,
    listing: DataFrame | None = None,
    keep_data: bool = False,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Label each physical record: null, plain, corrupt, frame or unparsable.

    Returns streamName, shardId, sequenceNumber, kind, reason (digest_mismatch,
    bad_index or parse_error for bad frames), entries (for frames),
    payload_bytes, user_rows (how many rows ``unpack`` makes of it), and with ``listing`` also entries_outside and range_drop.
    With ``keep_data`` the raw payload is kept as ``data``; ``carry`` names
    further input columns to pass through unchanged, which saves a join back.
    Apply it to distinct records when each physical record must count once.
    """
    ship_package(records.sparkSession)
    bounds = [F.lit(None).cast("string")] * 2
    if listing is not None:
        records = join_small(records, _shard_bounds(listing), ["streamName", "shardId"], "left")
        bounds = [F.col("__lo"), F.col("__hi")]
    framed = F.when(fr.is_frame_candidate("data"), F.col("data"))
    rows = records.withColumn("__label", F.arrow_udf(_frame_labels, _LABEL)(framed, *bounds))
    label = F.col("__label")
    corrupt = F.coalesce(fr.looks_packed("data"), F.lit(False))  # for rows without a label
    kind = F.when(F.col("data").isNull(), "null").when(label.isNotNull(), label["kind"]).when(corrupt, "corrupt").otherwise("plain")
    return rows.select(
        *PHYSICAL_KEY,
        kind.alias("kind"),
        F.when(label.isNotNull(), label["reason"]).when(corrupt, "digest_mismatch").alias("reason"),
        label["entries"].alias("entries"),
        *([label["entries_outside"].alias("entries_outside"), label["range_drop"].alias("range_drop")] if listing is not None else []),
        F.length("data").alias("payload_bytes"),
        F.coalesce(label["user_rows"], F.lit(1)).alias("user_rows"),
        *(["data"] if keep_data else []),
        *carry,
    )


def distinct_kinds(
    records: DataFrame,
    listing: DataFrame | None = None,
    keep_data: bool = False,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """``classify`` with each physical record once.

    Copies of a record are equal, so the labels are computed on every
    delivery where the rows already are, and copies are dropped afterwards on
    the small labelled rows: the payload never crosses the shuffle.
    """
    return classify(records, listing, keep_data=keep_data, carry=carry).dropDuplicates(PHYSICAL_KEY)


def distinct_user_rows(records: DataFrame, columns: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Each user record once, with its key and only the ``columns`` asked for.

    Frames are unpacked where the rows are; copies are dropped afterwards on
    the projected rows, so a payload is shuffled only when it is asked for.
    """
    extra = [c for c in columns if c not in USER_KEY]
    return unpack(records).select(*USER_KEY, *extra).dropDuplicates(USER_KEY)
