"""Shard lineage on the five-shard layout of the events-derived log."""

from __future__ import annotations

import pytest

from shardstream.operators.lineage import ancestors, coverage, generations, reshard_checks

HALF = str((1 << 127) - 1)
TOP = str((1 << 128) - 1)
Q1 = str((1 << 126) - 1)
Q2 = str(1 << 126)
MID = str(1 << 127)


@pytest.fixture()
def listing(spark):
    rows = [
        ("events", "s0", None, None, "0", HALF, "10", "19"),
        ("events", "s1", None, None, MID, TOP, "10", "39"),
        ("events", "s2", "s0", None, "0", Q1, "20", None),
        ("events", "s3", "s0", None, Q2, HALF, "20", "29"),
        ("events", "s4", "s3", "s1", Q2, TOP, "40", None),
        ("other", "t1", "gone", None, "0", TOP, "5", None),  # parent expired and unlisted
    ]
    return spark.createDataFrame(
        rows,
        "streamName string, shardId string, parentShardId string, adjacentParentShardId string, "
        "startingHashKey string, endingHashKey string, startingSequenceNumber string, endingSequenceNumber string",
    )


def test_ancestors_with_shortest_depth(listing):
    got = {(r.shardId, r.ancestorId, r.depth) for r in ancestors(listing).collect()}
    assert got == {("s2", "s0", 1), ("s3", "s0", 1), ("s4", "s1", 1), ("s4", "s3", 1), ("s4", "s0", 2)}


def test_generations(listing):
    got = {r.shardId: (r.generation, r.is_open, r.parents) for r in generations(listing).collect()}
    assert got == {
        "s0": (0, False, 0),
        "s1": (0, False, 0),
        "s2": (1, True, 1),
        "s3": (1, False, 1),
        "s4": (2, True, 2),
        "t1": (0, True, 0),
    }


def test_coverage(listing):
    got = {r.streamName: (r.open_shards, r.gaps, r.overlaps, r.is_complete) for r in coverage(listing).collect()}
    assert got == {"events": (2, 0, 0, True), "other": (1, 0, 0, True)}


def test_reshard_checks(listing):
    got = {r.shardId: (r.kind, r.range_ok, r.sequence_ok) for r in reshard_checks(listing).collect()}
    # s0 split into s2 and s3, which tile it; s4 merges s3 and s1.
    assert got == {"s2": ("split", True, True), "s3": ("split", True, True), "s4": ("merge", True, True)}
