"""Near-duplicate vectors by random hyperplanes and exact comparison within buckets.

Vectors of one label on the same side of all planes of a table share a bucket,
and all vectors of a bucket are compared, block against block. The number of
planes follows the size of the label, so buckets stay small, and the number of
tables follows the planes, so a link is as likely to be found in a large label
as in a small one. Labels for which that costs more than comparing everything
are one bucket, which misses nothing.

Vectors in overfull buckets are compared with a leader first. Those that it
joins form classes, and the largest class of a bucket isn't compared with
itself. Links are then counted exactly within the components found.
``audit_recall`` measures what was missed against brute force.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType

from cinesql.functions.shipping import ship_by_value
from cinesql.llm.components import components
from cinesql.llm.tables import read_table, written

THRESHOLD = 0.93
MISSED = 1e-4  # the chance that a link right at the threshold shares no bucket
BUCKET = 1024
BLOCK = 512


def unit_rows(vectors: pd.Series) -> np.ndarray:
    """The vectors as rows of length 1, in double precision."""
    rows = np.stack([np.asarray(v, np.float64) for v in vectors])
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


@F.pandas_udf(DoubleType())
def cosine(a: pd.Series, b: pd.Series) -> pd.Series:
    """The cosine of two vectors of the same length."""
    out = pd.Series(0.0, index=a.index)
    for at in a.groupby(a.map(len)).groups.values():
        out[at] = (unit_rows(a[at]) * unit_rows(b[at])).sum(axis=1)
    return out


def planes_and_tables(count: int, threshold: float) -> tuple[int, int]:
    """How many planes a table has, and how many tables there are, for a label of ``count`` vectors."""
    planes = int(np.ceil(np.log2(max(count / BUCKET, 1))))
    together = (1 - np.arccos(np.clip(threshold, -1, 1)) / np.pi) ** planes
    if together in (0, 1):
        return 0, 1
    tables = int(np.ceil(np.log(MISSED) / np.log1p(-together)))
    return (planes, tables) if tables < count / BUCKET else (0, 1)


def _buckets(threshold: float):
    def sides(vectors: pd.Series, counts: pd.Series) -> pd.Series:
        out = pd.Series([[0]] * len(vectors), index=vectors.index, dtype=object)
        for (length, count), at in vectors.groupby([vectors.map(len), counts]).groups.items():
            planes, tables = planes_and_tables(count, threshold)
            if planes:
                rows, random = unit_rows(vectors[at]), np.random.default_rng(11)
                bits = [(rows @ random.standard_normal((length, planes)) > 0) @ (1 << np.arange(planes)) for _ in range(tables)]
                out[at] = pd.Series((np.stack(bits, axis=1) * tables + np.arange(tables)).tolist(), index=at)
        return out

    return F.pandas_udf(sides, ArrayType(LongType()))


def comparable(embedding: Column, label: Column) -> Column:
    """Whether a vector can have links: a label, and finite components that aren't all zero."""
    bad = F.exists(embedding, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return label.isNotNull() & embedding.isNotNull() & ~bad & F.exists(embedding, lambda x: x != 0)


def _class_links(threshold: float):
    def run(cell: pd.DataFrame) -> pd.DataFrame:
        rows, classes = unit_rows(cell["embedding"]), cell["class_id"].to_numpy()
        near = (rows @ rows.T >= threshold) & (classes[:, None] != classes[None, :])
        waiting, found = near.any(axis=1), []
        for start in np.flatnonzero(waiting):
            ahead = np.array([start]) if waiting[start] else np.array([], int)
            while len(ahead):  # all that links reach is named once, however many links there are
                waiting[ahead] = False
                found += [(classes[start], classes[i]) for i in ahead]
                ahead = np.flatnonzero(near[ahead].any(axis=0) & waiting)
        return pd.DataFrame(found, columns=["a", "b"]).astype("int64")

    return run


def connecting_links(rows: DataFrame, threshold: float) -> DataFrame:
    """``(a, b)``: enough pairs of ``rows(vec_id, embedding, label)`` to connect all that links of a shared bucket connect."""
    key = ["label", "size", "bucket"]  # vectors of different lengths are never compared
    sized = rows.withColumn("size", F.size("embedding"))
    counts = sized.groupBy("label", "size").agg(F.count(F.lit(1)).alias("count"))
    banded = written(
        sized.join(counts, ["label", "size"]).select("vec_id", "label", "size", F.explode(_buckets(threshold)("embedding", "count")).alias("bucket")),
        "buckets")
    leaders = (
        banded.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(F.xxhash64("vec_id"), "vec_id")).alias("leader"))
        .where(F.col("n") > 2 * BUCKET).select(*key, F.col("leader.vec_id").alias("b"))
    )
    vectors = rows.select("vec_id", "embedding")
    led = written(
        banded.join(leaders, key).select(F.col("vec_id").alias("a"), "b").where("a != b").distinct()
        .join(vectors.toDF("a", "x"), "a").join(vectors.toDF("b", "y"), "b").where(cosine("x", "y") >= threshold).select("a", "b"),
        "led")
    classes = components(led).toDF("vec_id", "class_id")
    placed = written(banded.join(classes, "vec_id", "left").withColumn("class_id", F.coalesce("class_id", "vec_id")), "classes")

    # A class that fills blocks of its own is compared with the others of its bucket only.
    own = F.when(F.col("top.n") > BUCKET, F.col("top.n")).otherwise(0)
    mixed = (
        placed.groupBy(*key, "class_id").agg(F.count(F.lit(1)).alias("n"))
        .groupBy(key).agg(F.sum("n").alias("n"), F.max(F.struct("n", "class_id")).alias("top")).where(F.col("n") > F.col("top.n"))
        .select(*key, F.when(own > 0, F.col("top.class_id")).alias("top"), F.ceil(own / BUCKET).cast("int").alias("top_blocks"),
                F.ceil((F.col("n") - own) / BUCKET).cast("int").alias("blocks"))
    )
    in_top, total = F.col("class_id").eqNullSafe(F.col("top")), F.col("blocks") + F.col("top_blocks")
    place = F.when(in_top, F.col("blocks") + F.pmod(F.xxhash64("vec_id"), F.greatest("top_blocks", F.lit(1)))).otherwise(
        F.pmod(F.xxhash64("vec_id"), F.col("blocks"))).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.when(in_top, F.col("blocks")).otherwise(total) - 1), lambda i: (i != F.col("i")) | (total == 1))
    cells = (
        placed.join(mixed, key).withColumn("i", place).withColumn("j", F.explode(others)).join(vectors, "vec_id")
        .select(*key, F.least("i", "j").alias("i"), F.greatest("i", "j").alias("j"), "class_id", "embedding")
    )
    between = cells.groupBy(*key, "i", "j").applyInPandas(_class_links(threshold), "a long, b long").where("a != b")
    return led.unionByName(written(between, "between"))


def _count_links(threshold: float):
    def run(cell: pd.DataFrame) -> pd.DataFrame:
        left, right = cell[cell["side"] == 0], cell[cell["side"] == 1]
        if left.empty or right.empty:
            return pd.DataFrame({"vec_id": [], "n": []}).astype("int64")
        near = unit_rows(left["embedding"]) @ unit_rows(right["embedding"]).T >= threshold
        near &= left["vec_id"].to_numpy()[:, None] != right["vec_id"].to_numpy()[None, :]
        return pd.DataFrame({"vec_id": left["vec_id"], "n": near.sum(axis=1)})

    return run


def link_counts(rows: DataFrame, threshold: float, block: int = BLOCK) -> DataFrame:
    """``(vec_id, n)``: links of each of ``rows(vec_id, embedding, component)`` within its component.

    Components are dealt into blocks of about ``block`` vectors, and each pair
    of blocks is one small matrix product.
    """
    blocks = rows.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    dealt = rows.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
    others = F.sequence(F.lit(0), F.col("blocks") - 1)
    left = dealt.select("component", F.col("block").alias("i"), F.explode(others).alias("j"), F.lit(0).alias("side"), "vec_id", "embedding")
    right = dealt.select("component", F.explode(others).alias("i"), F.col("block").alias("j"), F.lit(1).alias("side"), "vec_id", "embedding")
    cells = left.unionByName(right).groupBy("component", "i", "j")
    return cells.applyInPandas(_count_links(threshold), "vec_id long, n long").groupBy("vec_id").agg(F.sum("n").alias("n"))


def near_vectors(embeddings: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per row of ``embeddings(vec_id, embedding, label)``.

    Returns ``vec_id``, ``n_links`` (other vectors of its label with a cosine
    of at least ``threshold``), ``component_id`` (the smallest id that links
    reach) and ``kept`` (whether that is its own). Vectors that are null, zero
    or hold null or non-finite components, and those without a label, have no
    links. Ids must be unique and not null. Other columns are ignored.
    """
    rows = written(embeddings.where(comparable(F.col("embedding"), F.col("label"))).select("vec_id", "embedding", "label"), "vectors")
    groups = components(connecting_links(rows, threshold))
    members = rows.join(groups, rows["vec_id"] == groups["node"]).select("vec_id", "embedding", "component")
    counts = link_counts(members, threshold)
    component = F.coalesce("component", "vec_id")
    return (
        embeddings.select("vec_id").join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .join(counts, "vec_id", "left")
        .select("vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                (F.col("vec_id") == component).alias("kept"))
    )


def audit_recall(embeddings: DataFrame, found: DataFrame, queries: DataFrame, threshold: float = THRESHOLD) -> float:
    """The share of true links of ``queries(vec_id)`` that ``found(vec_id, n_links)`` reports.

    ``queries`` is a small set of ids; each is compared with every vector of
    its label.
    """
    rows = embeddings.where(comparable(F.col("embedding"), F.col("label"))).select("vec_id", "embedding", "label")
    asked = rows.join(queries.select("vec_id"), "vec_id", "left_semi").toDF("a", "x", "label")
    true = (
        rows.toDF("b", "y", "label").join(F.broadcast(asked), "label").where((F.col("a") != F.col("b")) & (F.size("x") == F.size("y")))
        .select(F.sum((cosine("x", "y") >= threshold).cast("long")).alias("n"))
    )
    total = true.first()["n"] or 0
    got = found.join(queries.select("vec_id"), "vec_id", "left_semi").agg(F.sum("n_links")).first()[0] or 0
    return got / total if total else 1.0


def embedding_links(spark: SparkSession, root: str) -> DataFrame:
    """Links and components of all embeddings."""
    return near_vectors(read_table(spark, root, "embeddings"))


ship_by_value(__name__)
