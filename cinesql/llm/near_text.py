"""Near-duplicate documents by weighted MinHash from hashed darts.

A document is a set of word shingles weighted by how often each occurs. Every
unit of weight of a shingle owns a strip of the plane, into which darts are
thrown by hashing: the same strip gets the same darts in every document. A
dart has a rank and a coordinate, and the earliest dart of each coordinate is
kept. Two documents agree in a coordinate with a probability equal to their
weighted Jaccard similarity, and the work per document is its length plus a
constant, not their product.

Signatures are cut into bands. Documents that share a band are compared, in
full, with two leaders of their bucket, which joins most of them at two
comparisons per document. What a bucket still holds apart from its largest
class is then compared with the rest of the bucket, block against block, so
no link between classes is missed. Copies of a text are reduced to one before.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StructType

from cinesql.functions.shipping import ship_by_value
from cinesql.llm.components import components
from cinesql.llm.tables import read_table, written

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
BANDS = 16
BAND_ROWS = 4
BLOCK_ROWS = 512
BLOCK_BYTES = 16 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """A hash for each run of ``words`` words; shorter texts are one run, blank ones have none."""
    hashes = np.array([zlib.crc32(w.encode("utf-8", "replace")) for w in (text or "").split()], np.uint64)
    if not len(hashes):
        return hashes
    n = max(len(hashes) - words + 1, 1)
    out = np.zeros(n, np.uint64)
    for j in range(min(words, len(hashes))):
        out = mix(out + hashes[j: j + n] + np.uint64(0x9E3779B97F4A7C15))
    return out


def unit_strips(elements: np.ndarray) -> np.ndarray:
    """A hash for each unit of weight: the first, second, ... occurrence of each element, sorted."""
    ordered = np.sort(elements)
    if len(ordered) < 2:
        return mix(ordered)
    first = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    starts = np.maximum.accumulate(np.where(first, np.arange(len(ordered)), 0))
    return np.sort(mix(ordered + (np.arange(len(ordered)) - starts).astype(np.uint64)))


def dart_signature(strips: np.ndarray, size: int, last_width: np.ndarray | None = None) -> np.ndarray:
    """The earliest dart of each of ``size`` coordinates, as 32-bit names.

    ``strips`` are hashes of units of weight. ``last_width`` gives the part of
    each strip that is covered, for weights that aren't whole; darts outside
    it miss.
    """
    wanted = size * np.log(size) + 2 * size
    while True:
        limit = wanted / len(strips)
        block = int(limit) + 1
        live, rank, turn = np.arange(len(strips)), np.zeros(len(strips)), 0
        names, ranks = [], []
        while len(live):
            turns = np.arange(turn, turn + block, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95)
            darts = mix(strips[live][:, None] + turns[None, :])
            gaps = -np.log(((darts >> np.uint64(11)).astype(float) + 0.5) / 2.0 ** 53)
            at = rank[:, None] + np.cumsum(gaps, axis=1)
            hit = at < limit
            if last_width is not None:
                place = (mix(darts + np.uint64(1)) >> np.uint64(11)).astype(float) / 2.0 ** 53
                names.append(darts[hit & (place < last_width[live][:, None])])
                ranks.append(at[hit & (place < last_width[live][:, None])])
            else:
                names.append(darts[hit])
                ranks.append(at[hit])
            going = at[:, -1] < limit
            live, rank, turn = live[going], at[going, -1], turn + block
        name, order = mix(np.concatenate(names)), np.argsort(-np.concatenate(ranks), kind="stable")
        coordinate = (name % np.uint64(size)).astype(np.int64)
        out, filled = np.zeros(size, np.uint32), np.zeros(size, bool)
        out[coordinate[order]] = (name[order] >> np.uint64(32)).astype(np.uint32)  # the earliest is written last
        filled[coordinate] = True
        if filled.all():
            return out
        wanted *= 2


def band_keys(signature: np.ndarray, bands: int = BANDS) -> np.ndarray:
    """One 64-bit key per band of a signature; different bands never share a key by design."""
    keys = np.arange(1, bands + 1, dtype=np.uint64)
    for column in signature.reshape(bands, -1).T:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys.astype(np.int64)


def similarity(a: bytes, b: bytes) -> float:
    """The weighted Jaccard similarity of two sorted lists of 32-bit unit hashes."""
    x, y = np.frombuffer(a, "<u4"), np.frombuffer(b, "<u4")
    if not len(x) or not len(y):
        return 0.0
    at = np.searchsorted(y, x)
    shared = int((y[np.minimum(at, len(y) - 1)] == x).sum())
    return shared / (len(x) + len(y) - shared)


def _similar(min_similarity: float):
    def compare(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([similarity(x, y) >= min_similarity for x, y in zip(a, b)], dtype=bool)

    return F.pandas_udf(compare, BooleanType())


def signed(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``text_hash``, ``bands`` and ``units`` of every row of ``docs(doc_id, text)``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.iloc[at: at + 512]
                bands, units = [], []
                for text in part["text"]:
                    strips = unit_strips(shingles(text, words))
                    bands.append(band_keys(dart_signature(strips, BANDS * BAND_ROWS)) if len(strips) else [])
                    units.append((strips >> np.uint64(32)).astype("<u4").tobytes())
                yield pd.DataFrame({"doc_id": part["doc_id"], "text_hash": part["text_hash"], "bands": bands, "units": units})

    rows = docs.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"), "text")
    schema = rows.select("doc_id", "text_hash").schema.add("bands", ArrayType(LongType())).add("units", "binary")
    return rows.mapInPandas(run, schema)


def candidate_pairs(banded: DataFrame) -> DataFrame:
    """Distinct ``(a, b)``: each document of ``banded(doc_id, band)`` with the two leaders of each of its buckets.

    Leaders come first and last in one of four random orders of all documents.
    So the buckets of a group name few different leaders, yet two documents
    that are far from one leader still meet another.
    """
    place = F.struct(F.xxhash64("doc_id", F.pmod("band", F.lit(4))).alias("order"), "doc_id")
    leaders = (
        banded.groupBy("band").agg(F.min(place).alias("low"), F.max(place).alias("high"))
        .where(F.col("low") != F.col("high"))
        .select("band", F.col("low.doc_id").alias("low"), F.col("high.doc_id").alias("high"))
    )
    met = banded.join(leaders, "band").select("doc_id", F.explode(F.array("low", "high")).alias("leader"))
    return met.where(F.col("doc_id") != F.col("leader")).select(
        F.least("doc_id", "leader").alias("a"), F.greatest("doc_id", "leader").alias("b")).distinct()


def _class_links(min_similarity: float):
    def run(cell: pd.DataFrame) -> pd.DataFrame:
        left, right = cell[cell["side"] == 0], cell[cell["side"] == 1]
        found = set()
        if len(left) and len(right):
            bands, sizes = np.stack(right["bands"]), right["units"].map(len).to_numpy()
            classes, units = right["class_id"].to_numpy(), right["units"].tolist()
            for turn, own_bands, own_class, own in zip(left["turn"], left["bands"], left["class_id"], left["units"]):
                # Documents that share several bands are compared in the first of them alone.
                fresh = (classes != own_class) & ((bands == own_bands).argmax(axis=1) == turn)
                fresh &= (sizes >= min_similarity * len(own)) & (len(own) >= min_similarity * sizes)
                for i in np.flatnonzero(fresh):
                    link = (min(own_class, classes[i]), max(own_class, classes[i]))
                    if link not in found and similarity(own, units[i]) >= min_similarity:
                        found.add(link)
        return pd.DataFrame(sorted(found), columns=["a", "b"]).astype(cell["class_id"].dtype)

    return run


def links_between_classes(texts: DataFrame, classes: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """``(a, b)``: classes of ``classes(doc_id, class_id)`` that hold similar documents of a shared bucket.

    ``texts`` has ``doc_id``, ``bands`` and ``units``. In each bucket with more
    than one class, the documents outside its largest class are compared with
    all others of the bucket. Both sides are dealt into blocks of bounded size,
    and a task compares two blocks.
    """
    banded = texts.select("doc_id", F.octet_length("units").alias("bytes"), F.posexplode("bands").alias("turn", "band")).join(classes, "doc_id")
    sizes = banded.groupBy("band", "class_id").agg(F.count(F.lit(1)).alias("n"), F.sum("bytes").alias("bytes"))
    largest = F.max(F.struct("n", "class_id", "bytes"))

    def blocks(n: Column, size: Column) -> Column:
        return F.ceil(F.greatest(n / BLOCK_ROWS, size / BLOCK_BYTES)).cast("int")

    mixed = (
        sizes.groupBy("band").agg(largest.alias("top"), F.sum("n").alias("n"), F.sum("bytes").alias("bytes"))
        .where(F.col("n") > F.col("top.n"))
        .select("band", F.col("top.class_id").alias("top"), blocks(F.col("n"), F.col("bytes")).alias("all_blocks"),
                blocks(F.col("n") - F.col("top.n"), F.col("bytes") - F.col("top.bytes")).alias("apart_blocks"))
    )
    open_rows = written(banded.drop("bytes").join(mixed, "band"), "mixed-buckets")
    rows = open_rows.join(texts.select("doc_id", "bands", "units"), "doc_id")

    def dealt(side: int, own: str, own_blocks: str, other: str, other_blocks: str) -> DataFrame:
        return rows.where(F.lit(side == 1) | (F.col("class_id") != F.col("top"))).select(
            "band", "turn", "class_id", "bands", "units", F.lit(side).alias("side"),
            F.pmod(F.xxhash64("doc_id"), F.col(own_blocks)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.col(other_blocks) - 1)).alias(other))

    cells = dealt(0, "i", "apart_blocks", "j", "all_blocks").unionByName(dealt(1, "j", "all_blocks", "i", "apart_blocks"))
    kind = classes.schema["class_id"].dataType
    schema = StructType().add("a", kind).add("b", kind)
    return cells.groupBy("band", "i", "j").applyInPandas(_class_links(min_similarity), schema).distinct()


def near_duplicates(
    docs: DataFrame, min_similarity: float = MIN_SIMILARITY, words: int = SHINGLE_WORDS
) -> DataFrame:
    """One row per row of ``docs(doc_id, text)``: ``doc_id``, ``class_id`` and ``kept``.

    ``class_id`` is the smallest id of the documents that links connect, and
    ``kept`` holds for that document alone. Texts are linked if they are equal
    or their shingles are similar enough. Null texts count as empty, and
    empty texts are copies of each other. Rows that share an id share a class.
    Rows without an id get the class of an equal text that has one, else null,
    and are never ``kept``. Other columns are ignored.
    """
    table = written(signed(docs, words), "signatures")
    firsts = table.groupBy("text_hash").agg(F.min("doc_id").alias("first"))
    members = table.select("doc_id", "text_hash").join(firsts, "text_hash").select("doc_id", "first")
    texts = table.join(firsts.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    pairs = written(candidate_pairs(texts.select("doc_id", F.explode("bands").alias("band"))), "pairs")
    units = table.select("doc_id", "units")
    links = (
        pairs.join(units.toDF("a", "units_a"), "a").join(units.toDF("b", "units_b"), "b")
        .where(_similar(min_similarity)("units_a", "units_b")).select("a", "b")
    )
    near = texts.select("doc_id").distinct().join(components(links).withColumnRenamed("node", "doc_id"), "doc_id", "left")
    classes = written(near.select("doc_id", F.coalesce("component", "doc_id").alias("class_id")), "classes")
    merged = components(links_between_classes(texts, classes, min_similarity))
    class_id = F.coalesce("component", "class_id")
    return (
        members.join(classes.withColumnRenamed("doc_id", "first"), "first", "left")
        .join(merged, F.col("class_id") == F.col("node"), "left")
        .select("doc_id", class_id.alias("class_id"), F.coalesce(F.col("doc_id") == class_id, F.lit(False)).alias("kept"))
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each class of exact and near copies, with all its columns.

    Rows are told apart by id and text together, so rows without an id, or
    with the id of another text, are judged by their text like all others. Of
    rows that are repeated with id and text, one stays.
    """
    row = F.xxhash64("doc_id", F.coalesce("text", F.lit("")))
    kept = near_duplicates(docs.select(row.alias("doc_id"), "text")).where("kept").groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("_copies")).withColumnRenamed("doc_id", "_row")
    rows = docs.withColumn("_row", row).join(kept, "_row")
    once = rows.where("_copies = 1").unionByName(rows.where("_copies > 1").dropDuplicates(["_row"]))
    return once.select(*docs.columns)


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """Every document's class of exact and near copies."""
    return near_duplicates(read_table(spark, root, "documents"))


ship_by_value(__name__)
