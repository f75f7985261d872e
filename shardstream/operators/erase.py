"""Erasing one partition key from a record log, also from inside its frames."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardstream.functions import frames as fr
from shardstream.session import ship_package

KEPT, REMOVED, UNREADABLE = "kept", "removed", "unreadable"
_VERDICT = "struct<verdict: string, partitionKey: string, data: binary>"


def frame_without(payload: bytes, record_key: str | None, key: str) -> tuple[str, str | None, bytes | None]:
    """What becomes of a frame whose digest holds: a verdict, and a new key and payload if it is rewritten."""
    try:
        keys, explicit, entries = fr.parse_body(payload[len(fr.MAGIC) : -fr.DIGEST_LEN])
    except fr.FrameError:
        return UNREADABLE, None, None
    outcome, records = fr.resolve(keys, explicit, entries)
    if outcome != fr.OK:
        return UNREADABLE, None, None
    if key != record_key and key not in keys:
        return KEPT, None, None
    left = [record for record in records if record[0] != key]
    return (KEPT, left[0][0], fr.encode_frame(left)) if left else (REMOVED, None, None)


def erase_key(records: DataFrame, key: str) -> DataFrame:
    """Records with a column ``verdict``: kept, removed or unreadable.

    Plain records are removed if ``key`` is their partition key. Frames that hold
    it are rewritten without its entries and under their first remaining key, or
    removed if no entry is left. Frames that look packed but can't be unpacked
    may hide the key, and are unreadable. All else is kept as it is.
    """
    ship_package(records.sparkSession)

    def judge(payloads: pa.Array, record_keys: pa.Array) -> pa.Array:
        pairs = zip(payloads.to_pylist(), record_keys.to_pylist(), strict=True)
        rows = [None if payload is None else frame_without(payload, own, key) for payload, own in pairs]
        fields = [pa.array([row and row[i] for row in rows], kind) for i, kind in enumerate((pa.string(), pa.string(), pa.binary()))]
        return pa.StructArray.from_arrays(fields, ["verdict", "partitionKey", "data"])

    packed = fr.is_frame_candidate("data")
    rows = records.withColumn("__frame", F.arrow_udf(judge, _VERDICT)(F.when(packed, F.col("data")), "partitionKey"))
    frame = F.col("__frame")
    rewritten = frame["data"].isNotNull()
    plain = F.when(F.coalesce(fr.looks_packed("data"), F.lit(False)), UNREADABLE).when(F.col("partitionKey") == key, REMOVED).otherwise(KEPT)
    return rows.withColumns({
        "verdict": F.coalesce(frame["verdict"], plain),
        "partitionKey": F.when(rewritten, frame["partitionKey"]).otherwise(F.col("partitionKey")),
        "data": F.when(rewritten, frame["data"]).otherwise(F.col("data")),
    }).drop("__frame")
