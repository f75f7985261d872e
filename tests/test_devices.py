"""Device tables compared with a plain walk over the readings. Hand-written readings are made up."""

from __future__ import annotations

import json
import math
from collections import defaultdict
from fractions import Fraction

from pyspark.sql import functions as F

from shardstream.operators.unpack import distinct_records, unpack
from shardstream.schema import RECORDS_SCHEMA
from shardstream.sources import tables
from shardstream.streaming import devices

HOUR = 3_600_000


def _readings(spark, folder, **kinds):
    rows = unpack(distinct_records(tables.records(spark, folder).where("streamName = 'telemetry-ingest'"))).collect()
    for r in rows:
        try:
            o = json.loads(bytes(r.data or b"").decode())
        except ValueError:
            continue
        if isinstance(o, dict) and all(type(o.get(k)) in kind for k, kind in kinds.items()):
            yield (r.shardId, len(r.sequenceNumber), r.sequenceNumber, -1 if r.subSequenceNumber is None else r.subSequenceNumber), o


def _millis(time):
    return round(time.timestamp() * 1000)


def test_climate_equals_a_plain_sum(spark, small_dir):
    hours = defaultdict(list)
    for _, o in _readings(spark, small_dir, dev=[str], ts=[int], t_c=[int, float], rh=[int, float]):
        hours[o["dev"], o["ts"] // HOUR * HOUR].append((o["t_c"], o["rh"]))
    got = {(r.dev, _millis(r.hour)): r[2:] for r in devices.device_climate_per_hour(spark, small_dir).collect()}
    assert hours and got.keys() == hours.keys()
    for key, (n, low, high, mean, humid) in got.items():
        temps, rhs = zip(*hours[key])
        assert (n, low, high) == (len(temps), min(temps), max(temps))
        assert math.isclose(mean, float(sum(map(Fraction, temps)) / n), abs_tol=1e-9) and math.isclose(humid, float(sum(map(Fraction, rhs)) / n), abs_tol=1e-9)


def _user_rows(spark, payloads):
    rows = [(bytearray(json.dumps(p).encode()), "x", "k", str(i), None, "s") for i, p in enumerate(payloads)]
    return unpack(spark.createDataFrame(rows, RECORDS_SCHEMA))


def test_means_do_not_depend_on_the_parts(spark):
    values = [0.1, 0.2, 0.3, -40, 1e300, 7.77]
    rows = devices.with_climate(_user_rows(spark, [{"dev": "d", "ts": 5, "t_c": v, "rh": 1} for v in values] + [{"dev": "d", "ts": 5, "t_c": True, "rh": 1}]))
    parts = [devices.hourly_sums(rows.where(F.col("sequenceNumber").isin(*ids))) for ids in (["0", "5"], ["3"], ["1", "2", "4", "6"])]
    (whole,), (merged,) = devices.hourly_climate(devices.hourly_sums(rows)).collect(), devices.hourly_climate(parts[2].union(parts[0]).union(parts[1])).collect()
    assert whole == merged and whole.readings == 6 and whole.min_t_c == -40 and whole.max_t_c == 1e300


def _periods(readings):
    """Per device, runs of one version: (device, version, from, to)."""
    latest, out = defaultdict(dict), set()
    for place, o in sorted(readings, key=lambda r: r[0]):
        latest[o["dev"]][o["ts"]] = o["fw"]
    for dev, times in latest.items():
        starts = []
        for ts in sorted(times):
            if not starts or starts[-1][1] != times[ts]:
                starts.append((ts, times[ts]))
        ends = [ts for ts, _ in starts[1:]] + [None]
        out |= {(dev, fw, ts, end) for (ts, fw), end in zip(starts, ends)}
    return out


def test_firmware_history_equals_a_walk_over_each_device(spark, small_dir):
    want = _periods(list(_readings(spark, small_dir, dev=[str], ts=[int], fw=[str])))
    got = devices.device_firmware_history(spark, small_dir).collect()
    assert want and {(r.dev, r.fw, _millis(r.valid_from), r.valid_to and _millis(r.valid_to)) for r in got} == want and len(got) == len(want)


def test_firmware_that_comes_back_and_equal_times(spark):
    readings = [("d", 30, "2"), ("d", 10, "1"), ("d", 20, "2"), ("d", 40, "1"), ("d", 40, "3"), ("d", 50, "1"), ("e", 1, "1"), ("d", 30, "2")]
    rows = devices.with_firmware(_user_rows(spark, [{"dev": d, "ts": ts, "fw": fw} for d, ts, fw in readings]))
    halves = [devices.reported_versions(rows.where(F.col("sequenceNumber") % 2 == i)) for i in (0, 1)]
    second = lambda t: t and round((t.timestamp()) * 1000)
    got = {(r.dev, r.fw, second(r.valid_from), second(r.valid_to)) for r in devices.firmware_periods(halves[1].union(halves[0])).collect()}
    assert got == {("d", "1", 10, 20), ("d", "2", 20, 40), ("d", "3", 40, 50), ("d", "1", 50, None), ("e", "1", 1, None)}
