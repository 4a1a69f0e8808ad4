"""Sharding: cut a corpus into shards of nearly equal bytes without splitting groups.

Rows with the same text have the same hash and so stay together. The hash
range is divided into a fixed number of ordered cells whose sizes are summed
on the cluster. On these the smallest capacity is sought, by binary search,
with which a greedy pass needs no more shards than wanted; the cuts are then
placed as evenly as that capacity allows. The driver only ever sees one number
per cell, and which shard a row belongs to is a comparison with the cuts.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinesql.llm.tables import read_table

CELLS = 1 << 16
ROW_BYTES = 16
NUMBERING_CELLS = 1024


def smallest_capacity(sizes: np.ndarray, shards: int) -> int:
    """The smallest capacity with which ``sizes``, in order, fit into ``shards`` contiguous shards."""
    ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])

    def fits(capacity: int) -> bool:
        at = 0
        for _ in range(shards):
            at = int(np.searchsorted(ends, ends[at] + capacity, side="right")) - 1
            if at == len(sizes):
                return True
        return False

    low, high = max(int(sizes.max(initial=0)), -(-int(ends[-1]) // shards)), int(ends[-1])
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)
    return low


def cut_points(sizes: np.ndarray, shards: int) -> list[int]:
    """The first cell of every shard but the first, none over the smallest capacity.

    Within that capacity each shard takes as near as possible an equal part of
    what is left. Trailing shards are empty if there are fewer cells than shards.
    """
    capacity, n = smallest_capacity(sizes, shards), len(sizes)
    ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    reach = np.searchsorted(ends, ends + capacity, side="right") - 1
    needed = np.zeros(n + 1, dtype=np.int64)  # shards that the cells from here on need
    for i in range(n - 1, -1, -1):
        needed[i] = 1 + needed[reach[i]]
    cuts, at = [], 0
    for left in range(shards, 1, -1):
        goal = ends[at] + (ends[-1] - ends[at]) / left
        even = int(np.searchsorted(ends, goal))
        if even > at and goal - ends[even - 1] < ends[min(even, n)] - goal:
            even -= 1
        least = int(np.argmax(needed <= left - 1))  # the rest must fit into the other shards
        at = int(min(max(even, least, at), reach[at]))
        cuts.append(at)
    return cuts


def _cell(text: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(text), 48).cast("int")


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """One row per row of ``docs(doc_id, text)`` with its size, checksum, shard and slot.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus ROW_BYTES),
    ``text_crc32``, ``shard`` (0 to ``shards`` - 1) and ``slot``, the row's
    number in its shard, without gaps from 0. A null text has no bytes and is
    grouped with other nulls. Other columns are ignored.
    """
    binary = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    rows = docs.select(
        "doc_id", (F.length(binary) + ROW_BYTES).cast("long").alias("size"), F.crc32(binary).alias("text_crc32"),
        _cell(F.col("text")).alias("cell"),
    )
    sizes = np.zeros(CELLS, dtype=np.int64)
    for row in rows.groupBy("cell").agg(F.sum("size").alias("size")).collect():  # CELLS rows at most
        sizes[row.cell] = row["size"]
    cuts = F.array(*[F.lit(c) for c in cut_points(sizes, shards)]) if shards > 1 else F.array().cast("array<int>")
    placed = rows.select(
        "doc_id", "size", "text_crc32",
        F.aggregate(cuts, F.lit(0), lambda acc, c: acc + (F.col("cell") >= c).cast("int")).alias("shard"),
        F.pmod(F.xxhash64("doc_id"), F.lit(NUMBERING_CELLS)).cast("int").alias("part"),
    )
    return number_rows(placed)


def number_rows(placed: DataFrame) -> DataFrame:
    """Replace ``part`` with ``slot``: the rows of each ``shard`` numbered from 0.

    Rows are numbered inside (shard, part), which spreads a shard over many
    tasks; the parts' counts give each its first number.
    """
    counts = placed.groupBy("shard", "part").count()
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    inside = Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "size")
    return (
        placed.withColumn("nth", F.row_number().over(inside) - 1)
        .join(firsts, ["shard", "part"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("nth")).cast("long").alias("slot"))
    )


def document_shards(spark: SparkSession, root: str, shards: int = 40) -> DataFrame:
    """Every document's place in shards of nearly equal bytes; equal texts share a shard."""
    placed = assign_shards(read_table(spark, root, "documents"), shards)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
