"""Hashed counters filled by all tasks, merged block by block, and folded into a bitmap.

A key's counter is named by the leading 42 bits of its hash, so unlike keys
rarely share one, and a counter never falls short of the key's own count.
Each task counts what it meets and emits only the counters that it touched,
packed per block; blocks are merged wherever the cluster puts them. What
reaches the driver, and from there all tasks, is a bitmap of fixed size that
marks the keys whose counters have reached a threshold. Marks may overlap, so
the bitmap can name a key too many but never one too few.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from cinesql.functions.shipping import ship_by_value

BLOCK_BITS = 10
OFFSET_BITS = 32
BITMAP_BITS = 27
HELD_KEYS = 1 << 20

COUNTERS = "block int, offsets binary, counts binary"


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def packed_counters(keys: list[np.ndarray]) -> pd.DataFrame:
    """How often each counter is met in arrays of 64-bit hashes, one row per block, up to 255."""
    cells = np.concatenate(keys) >> np.uint64(64 - BLOCK_BITS - OFFSET_BITS)
    cells, counts = np.unique(cells, return_counts=True)
    blocks = (cells >> np.uint64(OFFSET_BITS)).astype(np.int32)
    starts = np.flatnonzero(np.diff(blocks, prepend=-1))
    ends = np.append(starts[1:], len(cells))
    offsets, counts = cells.astype("<u4"), np.minimum(counts, 255).astype(np.uint8)
    return pd.DataFrame({
        "block": blocks[starts],
        "offsets": [offsets[a:b].tobytes() for a, b in zip(starts, ends)],
        "counts": [counts[a:b].tobytes() for a, b in zip(starts, ends)],
    })


def counters_of(arrays: Iterator[np.ndarray]) -> Iterator[pd.DataFrame]:
    """Packed counters of a stream of hashes, holding a bounded number of them at once."""
    held, size = [], 0
    for keys in arrays:
        held.append(keys)
        size += len(keys)
        if size >= HELD_KEYS:
            yield packed_counters(held)
            held, size = [], 0
    if size:
        yield packed_counters(held)


def _marks(threshold: int):
    slice_bits = BITMAP_BITS - BLOCK_BITS

    def marks(block: int, offsets: np.ndarray, counts: np.ndarray) -> pd.DataFrame:
        full = offsets[counts >= threshold] >> np.uint32(OFFSET_BITS - slice_bits)
        bits = np.zeros(1 << slice_bits, np.uint8)
        bits[full] = 1
        return pd.DataFrame({"block": [block], "bits": [np.packbits(bits).tobytes()]})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, offsets, counts, held = None, [], [], 0
        for batch in batches:
            for b, more, n in zip(batch["block"], batch["offsets"], batch["counts"]):
                more, n = np.frombuffer(more, "<u4"), np.frombuffer(n, np.uint8)
                if b != block:
                    if block is not None:
                        yield marks(block, *_summed(offsets, counts))
                    block, offsets, counts, held = b, [], [], 0
                offsets.append(more)
                counts.append(n)
                held += len(more)
                if held > HELD_KEYS:
                    offsets, counts = ([part] for part in _summed(offsets, counts))
                    held = 0
        if block is not None:
            yield marks(block, *_summed(offsets, counts))

    return run


def _summed(offsets: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct offsets with the sum of their counts, up to 255."""
    joined = np.concatenate(offsets)
    order = np.argsort(joined, kind="stable")
    joined = joined[order]
    starts = np.flatnonzero(np.diff(joined.astype(np.int64), prepend=-1))
    sums = np.add.reduceat(np.concatenate(counts)[order].astype(np.int64), starts)
    return joined[starts], np.minimum(sums, 255).astype(np.uint8)


def reached(counters: DataFrame, threshold: int) -> np.ndarray:
    """The bitmap of all keys whose merged counters are at least ``threshold`` (at most 255).

    Its size is fixed: 2**BITMAP_BITS bits.
    """
    merged = counters.repartition("block").sortWithinPartitions("block").mapInPandas(
        _marks(threshold), "block int, bits binary")
    bitmap = np.zeros((1 << BLOCK_BITS, 1 << (BITMAP_BITS - BLOCK_BITS - 3)), np.uint8)
    for row in merged.collect():
        bitmap[row.block] = np.frombuffer(row.bits, np.uint8)
    return bitmap.reshape(-1)


def shared(spark: SparkSession, bitmap: np.ndarray) -> Broadcast:
    """A bitmap for all tasks, compressed: few of its bits are set."""
    return spark.sparkContext.broadcast(zlib.compress(bitmap.tobytes(), 1))


def opened(bitmap: Broadcast) -> np.ndarray:
    """The bitmap of :func:`shared`, for use in a task."""
    return np.frombuffer(zlib.decompress(bitmap.value), np.uint8)


def without_marked(counters: DataFrame, bitmap: Broadcast) -> DataFrame:
    """``counters`` without those whose keys the bitmap of :func:`shared` marks."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = opened(bitmap)
        for batch in batches:
            rest = []
            for block, offsets, counts in zip(batch["block"], batch["offsets"], batch["counts"]):
                offsets, counts = np.frombuffer(offsets, "<u4"), np.frombuffer(counts, np.uint8)
                cells = (np.uint64(block) << np.uint64(OFFSET_BITS)) | offsets.astype(np.uint64)
                new = ~is_marked(known, cells << np.uint64(64 - BLOCK_BITS - OFFSET_BITS))
                rest.append((block, offsets[new].tobytes(), counts[new].tobytes()))
            yield pd.DataFrame([row for row in rest if row[1]], columns=["block", "offsets", "counts"])

    return counters.mapInPandas(run, COUNTERS)


def is_marked(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the bitmap marks each 64-bit hash."""
    at = keys >> np.uint64(64 - BITMAP_BITS)
    return (bitmap[at >> np.uint64(3)] >> (np.uint8(7) - (at & np.uint64(7)).astype(np.uint8))) & np.uint8(1) != 0


ship_by_value(__name__)
