"""Greedy, order-preserving framing under a byte and entry limit, in parallel.

A producer fills a frame with records in order and closes it before the
record that would push it past ``max_bytes`` or ``max_entries``; a record too
large for any frame gets one of its own. Each decision depends on the frame
so far, so a plain implementation is one sequential pass over all records.

Here the ordered records are cut into chunks that run in parallel. A frame
holds at most ``max_entries`` records, so the first frame that starts inside
a chunk starts within its first ``max_entries`` records, whatever came
before. Pass one computes, per chunk and for each of those possible entry
points, where the chunk's last frame ends in the next chunk (a small table:
at most ``max_entries`` rows per chunk; paths from different entry points
merge quickly and are memoised). The chunks' true entry points then follow
by composing those maps in order: blocks of chunks are composed in parallel,
then blocks of blocks, so no task holds more than one block's maps.
Pass two frames every chunk from its true entry point, again in parallel.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shardstream.functions.order import materialize_slices, rank_within
from shardstream.session import ship_package


def _vlen(n: int) -> int:
    size = 1
    while n >= 128:
        n >>= 7
        size += 1
    return size


def entry_bytes(index: int, key_len: int, data_len: int) -> int:
    """Bytes one record adds to a frame: its key-table field and its entry field.

    Keys are assumed distinct within the frame, so the key index is the
    entry's position in the frame.
    """
    key_field = 1 + _vlen(key_len) + key_len
    entry = 1 + _vlen(index) + 1 + _vlen(data_len) + data_len
    return key_field + 1 + _vlen(entry) + entry


FRAME_OVERHEAD = 4 + 16  # magic and digest


def _frame_end(keys: np.ndarray, datas: np.ndarray, start: int, max_bytes: int, max_entries: int) -> int:
    """Index of the first record after the frame that starts at ``start``."""
    total = FRAME_OVERHEAD
    n = 0
    i = start
    end = len(keys)
    while i < end:
        c = entry_bytes(n, int(keys[i]), int(datas[i]))
        if n > 0 and (total + c > max_bytes or n + 1 > max_entries):
            break
        total += c
        n += 1
        i += 1
    return i


# What a chunk does to each state it may be entered in: the state it leaves, and
# how many frames or batches start inside.
_MAPS = "g string, chunk long, v long, b boolean, exit_v long, exit_b boolean, count long"
# The state each chunk is entered in, and how many frames or batches start before it.
_ENTRIES = "g string, chunk long, v long, b boolean, offset long"
# Chunks whose maps are composed in one task.
BLOCK = 200


def _names(schema: str) -> list[str]:
    return [c.split()[0] for c in schema.split(", ")]


def _by_chunk(pdf: pd.DataFrame) -> dict[int, dict[tuple[int, bool], tuple[int, bool, int]]]:
    """Per chunk, in order, its map from entry to exit states."""
    out: dict = {}
    for c, v, b, exit_v, exit_b, n in pdf.sort_values("chunk")[_names(_MAPS)[1:]].itertuples(index=False, name=None):
        out.setdefault(c, {})[v, b] = exit_v, exit_b, n
    return out


def _compose(pdf: pd.DataFrame) -> pd.DataFrame:
    """One map for a whole block of chunks."""
    first, *others = _by_chunk(pdf).values()
    rows = []
    for (v, b), (to_v, to_b, count) in first.items():
        for chunk in others:
            to_v, to_b, n = chunk.get((to_v, to_b), (0, True, 0))  # only past the end of the last, short chunk
            count += n
        rows.append((pdf["g"].iloc[0], pdf["block"].iloc[0], v, b, to_v, to_b, count))
    return pd.DataFrame(rows, columns=_names(_MAPS))


def _follow(pdf: pd.DataFrame) -> pd.DataFrame:
    """The entry state of each chunk of a block, from that of the block."""
    v, b, offset = (pdf[c].iloc[0] for c in ("start_v", "start_b", "start_offset"))
    rows = []
    for chunk, states in _by_chunk(pdf).items():
        rows.append((pdf["g"].iloc[0], chunk, v, b, offset))
        v, b, n = states.get((v, b), (0, True, 0))
        offset += n
    return pd.DataFrame(rows, columns=_names(_ENTRIES))


def _entry_states(maps: DataFrame, chunks: int, block: int) -> DataFrame:
    """The state in which each of a group's ``chunks`` chunks is entered; the first one in (0, true)."""
    blocks = maps.withColumn("block", F.floor(F.col("chunk") / block).cast("long"))
    if chunks <= block:
        start = {"start_v": F.lit(0).cast("long"), "start_b": F.lit(True), "start_offset": F.lit(0).cast("long")}
        return blocks.withColumns(start).groupBy("g").applyInPandas(_follow, _ENTRIES)
    blocks = materialize_slices(blocks)
    whole = blocks.groupBy("g", "block").applyInPandas(_compose, _MAPS)
    starts = _entry_states(whole, -(-chunks // block), block).toDF("g", "block", "start_v", "start_b", "start_offset")
    return blocks.join(starts, ["g", "block"]).groupBy("g", "block").applyInPandas(_follow, _ENTRIES)


def _exits(max_bytes: int, max_entries: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("pos")
        chunk = int(pdf["chunk"].iloc[0])
        own = int((~pdf["halo"]).sum())
        keys = pdf["key_len"].to_numpy()
        datas = pdf["data_len"].to_numpy()
        memo: dict[int, int] = {}
        rows = []
        for e in range(min(max_entries, own)):
            path = []
            s = e
            while s < own and s not in memo:
                path.append(s)
                s = _frame_end(keys, datas, s, max_bytes, max_entries)
            out = memo[s] if s in memo else s - own
            for p in path:
                memo[p] = out
            rows.append(("", chunk, e, True, out, True, 0))
        return pd.DataFrame(rows, columns=_names(_MAPS))

    return run


_FRAME_SCHEMA = T.StructType(
    [
        T.StructField("pos", T.LongType()),
        T.StructField("chunk", T.LongType()),
        T.StructField("local_frame", T.IntegerType()),
        T.StructField("frame_bytes", T.LongType()),
    ]
)


def _assign(max_bytes: int, max_entries: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("pos")
        own = int((~pdf["halo"]).sum())
        start = int(pdf["v"].iloc[0])
        keys = pdf["key_len"].to_numpy()
        datas = pdf["data_len"].to_numpy()
        pos = pdf["pos"].to_numpy()
        out_pos, out_frame, out_bytes = [], [], []
        s, f = start, 0
        while s < own:
            e = _frame_end(keys, datas, s, max_bytes, max_entries)
            size = FRAME_OVERHEAD + sum(entry_bytes(j, int(keys[s + j]), int(datas[s + j])) for j in range(e - s))
            for i in range(s, e):
                out_pos.append(int(pos[i]))
                out_frame.append(f)
                out_bytes.append(size)
            s, f = e, f + 1
        return pd.DataFrame(
            {
                "pos": np.array(out_pos, dtype=np.int64),
                "chunk": np.full(len(out_pos), int(pdf["chunk"].iloc[0]), dtype=np.int64),
                "local_frame": np.array(out_frame, dtype=np.int32),
                "frame_bytes": np.array(out_bytes, dtype=np.int64),
            }
        )

    return run


def greedy_frames(
    sizes: DataFrame,
    order_col: str,
    max_bytes: int,
    max_entries: int,
    chunk_rows: int = 50_000,
    block: int = BLOCK,
) -> DataFrame:
    """Frame ``sizes`` (order_col, key_len, data_len) greedily in ``order_col`` order.

    Returns order_col, frame_index (from 0) and frame_bytes (the frame's total
    length). ``order_col`` must be unique.
    """
    spark = sizes.sparkSession
    ship_package(spark)
    if chunk_rows <= max_entries:
        raise ValueError("chunks must be longer than a frame")
    ranked = rank_within(sizes.select(order_col, "key_len", "data_len"), [], [F.col(order_col)], "pos")
    n_chunks = -(-ranked.count() // chunk_rows)
    pos0 = F.col("pos") - 1
    own = ranked.withColumn("chunk", F.floor(pos0 / chunk_rows).cast("bigint")).withColumn("halo", F.lit(False))
    halo = (
        ranked.filter((pos0 % chunk_rows < max_entries) & (pos0 >= chunk_rows))
        .withColumn("chunk", (F.floor(pos0 / chunk_rows) - 1).cast("bigint"))
        .withColumn("halo", F.lit(True))
    )
    chunks = own.unionByName(halo).select("pos", "chunk", "halo", "key_len", "data_len")
    exits = chunks.groupBy("chunk").applyInPandas(_exits(max_bytes, max_entries), _MAPS)
    entries = _entry_states(exits, n_chunks, block).select("chunk", "v")
    framed = chunks.join(entries, "chunk").groupBy("chunk").applyInPandas(_assign(max_bytes, max_entries), _FRAME_SCHEMA)
    counts = framed.groupBy("chunk").agg((F.max("local_frame") + 1).alias("n"))
    offsets = counts.withColumn(
        "before", F.coalesce(F.sum("n").over(Window.orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    framed = framed.join(offsets.select("chunk", "before"), "chunk")
    out = framed.join(ranked.select("pos", order_col), "pos")
    return out.select(
        order_col, (F.col("before") + F.col("local_frame")).cast("bigint").alias("frame_index"), "frame_bytes"
    )


# ---------------------------------------------------------------------------
# Capped batches: cut each group's items, in order, into consecutive batches.
# A batch takes items while the weight already in the batch is at most
# ``cap``; the item that passes the cap is the batch's last. With T_k the
# weight of a group's items before item k, the batch starting at item s ends
# before the first j > s with T_j > T_s + cap. A batch still open when a
# chunk begins therefore started at a weight in [T_c0 - cap, T_c0], so a
# chunk has at most cap + 2 entry states: that weight, and whether a batch
# starts exactly at the chunk's first item.


def _walk(prefix: np.ndarray, cap: int, v: int, b: bool):
    """Batch starts inside one chunk from entry state (v, b).

    ``prefix`` holds T at each of the chunk's items plus T at the chunk end.
    Returns (local start indexes, exit weight, exit starts-at-next-chunk).
    """
    n = len(prefix) - 1
    starts = []
    if b:
        starts.append(0)
        cur_t, s = int(prefix[0]), 0
    else:
        cur_t, s = v, -1
    while True:
        j = int(np.searchsorted(prefix, cur_t + cap, side="right"))
        j = max(j, s + 1)
        if j < n:
            starts.append(j)
            cur_t, s = int(prefix[j]), j
        elif j == n:
            return starts, int(prefix[n]), True
        else:
            return starts, cur_t, False


def _prefix(pdf: pd.DataFrame) -> np.ndarray:
    w = pdf["w"].to_numpy(dtype=np.int64)
    base = int(pdf["base"].iloc[0])
    return np.concatenate([[base], base + np.cumsum(w)])


def _cap_maps(cap: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("item")
        g, chunk = pdf["g"].iloc[0], int(pdf["chunk"].iloc[0])
        prefix = _prefix(pdf)
        t0 = int(prefix[0])
        entries = [(t0, True)] if chunk == 0 else [(t0, True)] + [(v, False) for v in range(max(0, t0 - cap), t0 + 1)]
        rows = []
        for v, b in entries:
            starts, ev, eb = _walk(prefix, cap, v, b)
            rows.append((g, chunk, v, b, ev, eb, len(starts)))
        return pd.DataFrame(rows, columns=_names(_MAPS))

    return run


_CAP_OUT_SCHEMA = T.StructType(
    [
        T.StructField("g", T.StringType()),
        T.StructField("item", T.LongType()),
        T.StructField("batch", T.LongType()),
    ]
)


def _cap_assign(cap: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("item")
        prefix = _prefix(pdf)
        starts, _, _ = _walk(prefix, cap, int(pdf["v"].iloc[0]), bool(pdf["b"].iloc[0]))
        marks = np.zeros(len(pdf), dtype=np.int64)
        marks[starts] = 1
        batch = int(pdf["offset"].iloc[0]) + np.cumsum(marks) - 1
        return pd.DataFrame({"g": pdf["g"].to_numpy(), "item": pdf["item"].to_numpy(), "batch": batch})

    return run


def capped_batches(
    items: DataFrame,
    group_cols: list[str],
    item_col: str,
    weight_col: str,
    cap: int,
    chunk_items: int = 4096,
    block: int = BLOCK,
) -> DataFrame:
    """Assign each item a batch number (from 0 per group) under a soft weight cap.

    ``item_col`` numbers each group's items 0, 1, 2, ... without gaps; weights
    are non-negative integers. Works in parallel over chunks of
    ``chunk_items`` items, so a group with many items is not one task.
    """
    spark = items.sparkSession
    ship_package(spark)
    gkey = F.to_json(F.struct(*group_cols))
    largest = items.agg(F.max(item_col)).collect()[0][0] or 0
    base = items.select(
        gkey.alias("g"),
        F.col(item_col).cast("long").alias("item"),
        F.col(weight_col).cast("long").alias("w"),
        F.floor(F.col(item_col) / chunk_items).cast("long").alias("chunk"),
    )
    sums = base.groupBy("g", "chunk").agg(F.sum("w").alias("s"))
    earlier = Window.partitionBy("g").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("base", F.coalesce(F.sum("s").over(earlier), F.lit(0)).cast("long")).drop("s")
    chunked = base.join(sums, ["g", "chunk"])
    maps = chunked.groupBy("g", "chunk").applyInPandas(_cap_maps(cap), _MAPS)
    all_entries = _entry_states(maps, int(largest) // chunk_items + 1, block)
    assigned = chunked.join(all_entries, ["g", "chunk"]).groupBy("g", "chunk").applyInPandas(_cap_assign(cap), _CAP_OUT_SCHEMA)
    keyed = items.withColumn("g", gkey).withColumn("item", F.col(item_col).cast("long"))
    return keyed.join(assigned, ["g", "item"]).drop("g", "item")
