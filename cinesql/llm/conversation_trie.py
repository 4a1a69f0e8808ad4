"""A trie of conversations by their turns, with totals for every subtree.

Each node stands for one beginning that some conversations share: its first
``depth`` turns. Subtree totals are found by time-forward processing: nodes
are sorted by falling depth, and each sends its totals to its parent through a
priority queue that yields them when the parent's turn comes. Nothing is ever
looked up backwards, so a task needs memory for the messages on their way
alone, and the queue spills those.

The trie is dealt into shards, each a subtree that at most one in HEAVY_NODES
of all turns passes through. Shards are processed side by side. What their
roots send is added up per parent, and the few nodes above the shards are
processed last, in the same way.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import tempfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinesql.functions.shipping import ship_by_value
from cinesql.llm.tables import read_table, written

HEAVY_NODES = 10_000
QUEUE_MESSAGES = 1_000_000
ID_CHUNK = 100_000
KEY = ["depth", "x", "y"]


def ordered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``place`` (from 1), ``role`` and ``text`` of every turn.

    Turns are ordered by ``turn``, null first, then by role and text. Null
    roles and texts become empty. Turns without a ``conv_id`` belong to no
    conversation and are left out.
    """
    known = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    return known.select("conv_id", F.row_number().over(order).alias("place"), "role", "text")


def paths(turns: DataFrame) -> DataFrame:
    """The nodes that each conversation of ``turns(conv_id, place, role, text)`` passes.

    One row per conversation and depth from 0, the root: ``conv_id``,
    ``depth``, ``x`` and ``y``, two hashes of the turns so far, ``up_x`` and
    ``up_y``, those of the parent, and ``size``, the code points of the last
    text. A row with ``place`` 0 must exist for each conversation.
    """
    # Turns are hashed with their place, so combining them by XOR keeps their order.
    own = turns.select(
        "conv_id", F.col("place").alias("depth"), F.char_length("text").alias("size"),
        *[F.when(F.col("place") > 0, F.xxhash64(F.lit(salt), "place", "role", "text")).otherwise(0).alias(name)
          for salt, name in ((1, "own_x"), (2, "own_y"))])
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    x, y = F.bit_xor("own_x").over(so_far), F.bit_xor("own_y").over(so_far)
    return own.select("conv_id", "depth", "size", x.alias("x"), y.alias("y"), "own_x", "own_y").select(
        "conv_id", *KEY, "size", F.col("x").bitwiseXOR(F.col("own_x")).alias("up_x"),
        F.col("y").bitwiseXOR(F.col("own_y")).alias("up_y"))


class SpillingQueue:
    """A priority queue that keeps at most ``limit`` messages in memory.

    Beyond that it writes them, sorted, to a temporary file of this task,
    which vanishes with the task; a task that runs again starts afresh.
    """

    def __init__(self, limit: int = QUEUE_MESSAGES):
        self.limit, self.heap, self.files, self.heads = limit, [], [], []

    def push(self, message: tuple) -> None:
        heapq.heappush(self.heap, message)
        if len(self.heap) > self.limit:
            file = tempfile.TemporaryFile()
            for one in sorted(self.heap):
                pickle.dump(one, file)
            file.seek(0)
            self.heap = []
            self.files.append(file)
            self._next(len(self.files) - 1)

    def _next(self, i: int) -> None:
        try:
            heapq.heappush(self.heads, (pickle.load(self.files[i]), i))
        except EOFError:
            self.files[i].close()

    def pop_for(self, address: tuple) -> Iterator[tuple]:
        """All messages that begin with ``address``; it must be the smallest one held."""
        while True:
            if self.heap and self.heap[0][: len(address)] == address:
                yield heapq.heappop(self.heap)
            elif self.heads and self.heads[0][0][: len(address)] == address:
                message, i = heapq.heappop(self.heads)
                self._next(i)
                yield message
            else:
                return


def send_totals_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add to each node the totals of the nodes below it; nodes come by falling depth, then by key.

    ``children``, ``leaves`` and ``saved`` hold what a node has received
    already; ``saving`` is its own part. Nodes marked ``top`` send nothing.
    """
    queue = SpillingQueue()
    for batch in batches:
        totals = []
        for depth, x, y, up_x, up_y, children, leaves, saved, saving, top in zip(
            *[batch[c].tolist() for c in (*KEY, "up_x", "up_y", "children", "leaves", "saved", "saving", "top")]
        ):
            for *_, more_leaves, more_saved in queue.pop_for((-depth, x, y)):
                children, leaves, saved = children + 1, leaves + more_leaves, saved + more_saved
            leaves, saved = leaves or 1, saved + saving
            totals.append((children, leaves, saved))
            if not top:
                queue.push((1 - depth, up_x, up_y, leaves, saved))
        batch[["children", "leaves", "saved"]] = totals
        yield batch


def subtree_totals(nodes: DataFrame, in_one: bool = False) -> DataFrame:
    """``nodes`` with their subtrees' totals; nodes of one ``shard`` are processed together."""
    dealt = nodes.repartition(1) if in_one else nodes.repartition("shard")
    order = [F.col("depth").desc(), F.col("x"), F.col("y")]
    return dealt.sortWithinPartitions(*order).mapInPandas(send_totals_up, nodes.schema)


def _id_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Runs of ids of one node as texts of bounded length; rows come sorted by node, then by id."""
    node, ids = None, []
    for batch in batches:
        rows = []
        for *key, conv_id in zip(*[batch[c].tolist() for c in (*KEY, "conv_id")]):
            if ids and (key != node or len(ids) >= ID_CHUNK):
                rows.append((*node, ids[0], ",".join(map(str, ids))))
                ids = []
            node = key
            ids.append(conv_id)
        yield pd.DataFrame(rows, columns=[*KEY, "first", "ids"])
    if ids:
        yield pd.DataFrame([(*node, ids[0], ",".join(map(str, ids)))], columns=[*KEY, "first", "ids"])


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each node's joined chunks; rows come sorted by node, then by first id."""
    node, digest = None, None
    for batch in batches:
        rows = []
        for *key, ids in zip(*[batch[c].tolist() for c in (*KEY, "ids")]):
            if key != node:
                if node:
                    rows.append((*node, digest.hexdigest()))
                node, digest = key, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield pd.DataFrame(rows, columns=[*KEY, "ends_sha256"])
    if node:
        yield pd.DataFrame([(*node, digest.hexdigest())], columns=[*KEY, "ends_sha256"])


def ends_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ids of the conversations that end at each node.

    ``ends(conv_id, depth, x, y)`` is sorted across tasks, each task joins its
    own ids, and only these texts are hashed one after the other.
    """
    node = "depth int, x bigint, y bigint"
    order = [*KEY, "conv_id"]
    chunks = ends.select(*order).repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(
        _id_chunks, f"{node}, first bigint, ids string")
    return chunks.repartition(*KEY).sortWithinPartitions(*KEY, "first").mapInPandas(
        _digests, f"{node}, ends_sha256 string")


def prefix_trie(turns: DataFrame) -> DataFrame:
    """One row per node of the trie of ``turns(conv_id, place, role, text)``.

    ``conv_id`` is the smallest member and, with ``depth``, names the node;
    ``parent_conv_id`` names its parent likewise. Members are the
    conversations that begin with the node's turns. ``n_leaves`` counts the
    childless nodes of the subtree, and ``saved_tokens`` adds up what storing
    each of its turns once saves, in code points. ``ends_sha256`` is a digest
    of the members that have no further turn. No turns give an empty table.

    Every conversation has a row with ``place`` 0; places have no gaps.
    """
    steps = written(paths(turns), "paths")
    members = steps.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id"), F.first("size").alias("size"),
        F.first("up_x").alias("up_x"), F.first("up_y").alias("up_y"))
    limit = steps.count() // HEAVY_NODES  # fewer than HEAVY_NODES nodes have more members
    nodes = written(members.withColumn("heavy", F.col("n_convs") > limit), "nodes")
    heavy = nodes.where("heavy")

    # A shard's root is the first node on the way from the root that isn't heavy.
    way = Window.partitionBy("conv_id")
    light = steps.join(F.broadcast(heavy.select(*KEY)), KEY, "left_anti")
    shards = (
        light.withColumn("shard", F.min(F.struct(*KEY)).over(way))
        .groupBy(*KEY).agg(F.first("shard").alias("shard"))
    )

    def ready(rows: DataFrame, shard: Column, top: Column, received: DataFrame | None = None) -> DataFrame:
        totals = ["children", "leaves", "saved"]
        if received is not None:
            rows = rows.join(received, KEY, "left")
        return rows.select(
            *KEY, "up_x", "up_y", "conv_id", "n_convs", shard.alias("shard"), top.alias("top"),
            ((F.col("n_convs") - 1) * F.col("size")).alias("saving"),
            *[(F.lit(0) if received is None else F.coalesce(c, F.lit(0))).cast("long").alias(c) for c in totals])

    below = written(subtree_totals(ready(
        nodes.where(~F.col("heavy")).join(shards, KEY), F.xxhash64("shard"), F.col("shard") == F.struct(*KEY))), "below")
    sent = below.where("top").groupBy((F.col("depth") - 1).alias("depth"), F.col("up_x").alias("x"), F.col("up_y").alias("y")).agg(
        F.count(F.lit(1)).alias("children"), F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    above = subtree_totals(ready(heavy, F.lit(0).cast("long"), F.col("depth") == 0, sent), in_one=True)

    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("x").alias("up_x"), F.col("y").alias("up_y"),
                           F.col("conv_id").alias("parent_conv_id"), "heavy")
    up = ["depth", "up_x", "up_y"]
    # Heavy parents may have any number of children, so these children stay where they are.
    own = below.unionByName(above)
    own = own.join(F.broadcast(parents.where("heavy").drop("heavy")), up, "left")
    inner = parents.where(~F.col("heavy")).select(*up, F.col("parent_conv_id").alias("light_parent"))
    longest = steps.groupBy("conv_id").agg(F.max(F.struct(*KEY)).alias("end")).select("conv_id", "end.*")
    return (
        own.join(inner, up, "left").join(ends_digests(longest), KEY, "left")
        .select(
            "conv_id", F.col("depth").cast("long").alias("depth"),
            F.coalesce("parent_conv_id", "light_parent").alias("parent_conv_id"), "n_convs",
            F.col("children").alias("n_children"), F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
    )


def with_shared_openings(turns: DataFrame, group: int = 100, longest: int = 5) -> DataFrame:
    """Conversations that begin alike, as those of a service with fixed openings do.

    The first ``h`` turns of conversation ``c`` are replaced by those of
    ``c - c % group``, where ``h`` is drawn from the id, 0 to ``longest``. If
    that conversation has fewer turns, all are taken; if there is none, none.
    Takes and returns ``conv_id``, ``place``, ``role`` and ``text``; the result
    has a row with ``place`` 0 for each conversation.
    """
    convs = turns.groupBy("conv_id").agg(F.count(F.lit(1)).alias("n")).select(
        "conv_id", "n", (F.col("conv_id") - F.col("conv_id") % group).alias("base"),
        F.pmod(F.crc32(F.col("conv_id").cast("string")), F.lit(longest + 1)).cast("int").alias("h"))
    lengths = convs.where(F.col("conv_id") == F.col("base")).select("base", F.col("n").alias("base_n"))
    convs = convs.join(lengths, "base", "left").select(
        "conv_id", "base", "h", F.least("h", F.coalesce("base_n", F.lit(0))).cast("int").alias("taken"))
    openings = turns.where((F.col("conv_id") % group == 0) & (F.col("place") <= longest)).withColumnRenamed("conv_id", "base")
    shared = convs.join(openings, "base").where(F.col("place") <= F.col("h")).select("conv_id", "place", "role", "text")
    own = turns.join(convs, "conv_id").where(F.col("place") > F.col("h")).select(
        "conv_id", (F.col("place") - F.col("h") + F.col("taken")).alias("place"), "role", "text")
    roots = convs.select("conv_id", F.lit(0).alias("place"), F.lit("").alias("role"), F.lit("").alias("text"))
    return roots.unionByName(shared).unionByName(own)


def conversation_nodes(spark: SparkSession, root: str) -> DataFrame:
    """The prefix trie of all conversations once they share openings."""
    turns = written(ordered_turns(read_table(spark, root, "conversations")), "turns")
    return prefix_trie(with_shared_openings(turns))


ship_by_value(__name__)
