"""Object listings of the catalog: incremental sync and table discovery.

A listing is a table of ``(listing, relative_path, length, modified)`` rows,
one per object, for the object store ('remote') and the local copy ('local').
Both jobs are relational: what to copy is an outer join of the two listings,
and the tables of a copy are a grouping of its file paths. The copy itself is
a distributed job in which every task copies its own objects.
"""

from __future__ import annotations

import os
import uuid

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinesql.functions.shipping import ship_by_value
from cinesql.sources.catalog import load_table
from cinesql.sources.storage import exists

# The per-partition and per-group functions below run in executor Python workers.
ship_by_value(__name__)

PREFIX = "silver/"
SUFFIX = ".parquet"


def _is_parquet(path: F.Column) -> F.Column:
    return F.lower(path).endswith(SUFFIX)


def list_objects(spark: SparkSession, root: str, listing: str) -> DataFrame:
    """List the files under ``root`` as listing rows, reading no file content.

    Uses the ``binaryFile`` source with only ``path``, ``length`` and
    ``modificationTime`` selected, so file bodies are never read. That source
    skips empty files and names starting with ``_`` or ``.``.
    """
    base = root.rstrip("/").split(":", 1)[-1].lstrip("/") + "/"
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    start = F.locate(base, F.col("path")) + F.lit(len(base))
    return files.select(
        F.lit(listing).alias("listing"),
        F.substring(F.col("path"), start, F.lit(1 << 30)).alias("relative_path"),
        F.col("length"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified"),
    )


def objects_to_copy(listings: DataFrame, prefix: str = PREFIX) -> DataFrame:
    """Remote Parquet objects under ``prefix`` that the local copy lacks or holds
    at another size, with the reason ('missing' or 'size_changed').

    Paths are compared whole and case-sensitively, so equal file names in
    different folders are different objects; local-only files are ignored.
    """
    remote = listings.where(
        (F.col("listing") == "remote") & F.col("relative_path").startswith(prefix) & _is_parquet(F.col("relative_path"))
    ).select("relative_path", "length")
    local = listings.where(F.col("listing") == "local").select(
        "relative_path", F.col("length").alias("local_length")
    )
    return (
        remote.join(local, "relative_path", "left")
        .where(F.col("local_length").isNull() | (F.col("local_length") != F.col("length")))
        .select(
            "relative_path",
            "length",
            F.when(F.col("local_length").isNull(), F.lit("missing")).otherwise(F.lit("size_changed")).alias("reason"),
        )
    )


def sync_silver(spark: SparkSession, root: str, prefix: str = PREFIX) -> DataFrame:
    """What an incremental sync of the catalog prefix copies, from the stored listings."""
    return objects_to_copy(load_table(spark, root, "object_listings"), prefix)


_COPIED_SCHEMA = T.StructType(
    [
        T.StructField("relative_path", T.StringType()),
        T.StructField("length", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("copied", T.BooleanType()),
    ]
)


def _arrow_uri(uri: str) -> str:
    """The same location in pyarrow's spelling (Hadoop's ``s3a://`` is ``s3://`` there)."""
    return "s3://" + uri[len("s3a://"):] if uri.startswith("s3a://") else uri


def _copy_partition(source_root: str, target_root: str):
    def copy(batches):
        from pyarrow import fs as pafs

        src_fs, src_base = pafs.FileSystem.from_uri(_arrow_uri(source_root))
        dst_fs, dst_base = pafs.FileSystem.from_uri(_arrow_uri(target_root))
        for batch in batches:
            copied = []
            for rel, length in zip(batch["relative_path"], batch["length"]):
                target = f"{dst_base.rstrip('/')}/{rel}"
                info = dst_fs.get_file_info(target)
                if info.type == pafs.FileType.File and info.size == length:
                    copied.append(False)  # already present: a retried task copies nothing twice
                    continue
                dst_fs.create_dir(os.path.dirname(target), recursive=True)
                staging = f"{target}.{uuid.uuid4().hex}.inprogress"
                pafs.copy_files(f"{src_base.rstrip('/')}/{rel}", staging, source_filesystem=src_fs, destination_filesystem=dst_fs)
                dst_fs.move(staging, target)
                copied.append(True)
            yield batch.assign(copied=pd.Series(copied, dtype="bool"))

    return copy


COPY_TASK_BYTES = 1 << 30


def copy_objects(
    plan: DataFrame, source_root: str, target_root: str, task_bytes: int = COPY_TASK_BYTES
) -> DataFrame:
    """Copy each planned object from ``source_root`` to ``target_root`` under its
    relative path, dealt over tasks of about ``task_bytes`` each.

    Each object is written to a uniquely named staging file and then moved into
    place, and an object already present at the planned size is skipped, so a
    retried task or a restarted sync never copies an object twice nor leaves a
    half-written file under the final name. Returns the plan with ``copied``.

    Roots are local paths or object-store URIs (``s3://`` or ``s3a://``,
    ``gs://``, ``hdfs://``); executors read credentials from their environment.
    """
    total = plan.agg(F.sum("length")).first()[0] or 0
    dealt = plan.select("relative_path", "length", "reason").repartition(1 + total // task_bytes, "relative_path")
    return dealt.mapInPandas(
        _copy_partition(source_root, target_root), _COPIED_SCHEMA
    )


def discover_from_listing(listings: DataFrame, prefix: str = PREFIX) -> DataFrame:
    """Tables of the local copy: single files directly under ``prefix`` and
    first-level folders holding Parquet files at any depth."""
    files = listings.where(
        (F.col("listing") == "local")
        & F.col("relative_path").startswith(prefix)
        & _is_parquet(F.col("relative_path"))
        & (F.col("length") > 0)
    ).select("relative_path", "length", F.substring(F.col("relative_path"), len(prefix) + 1, 1 << 30).alias("rest"))
    is_file = ~F.col("rest").contains("/")
    first_dir = F.substring_index(F.col("rest"), "/", 1)
    named = files.select(
        F.when(is_file, F.expr(f"substring(rest, 1, length(rest) - {len(SUFFIX)})")).otherwise(first_dir).alias("table_name"),
        F.when(is_file, F.lit("file")).otherwise(F.lit("directory")).alias("kind"),
        F.when(is_file, F.col("relative_path")).otherwise(F.concat(F.lit(prefix), first_dir)).alias("path"),
        "length",
    )
    return named.groupBy("table_name", "kind", "path").agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("length").alias("total_bytes")
    ).select("table_name", "kind", "path", "n_files", "total_bytes")


def discover_tables(spark: SparkSession, root: str, prefix: str = PREFIX) -> DataFrame:
    """Tables of the local catalog copy, found from its stored file listing."""
    return discover_from_listing(load_table(spark, root, "object_listings"), prefix)


def register_discovered(spark: SparkSession, tables: DataFrame, local_root: str) -> list[str]:
    """Register every discovered table under its name (later ones replace earlier).

    Only the table list reaches the driver: one row per table.
    """
    names = []
    for row in tables.orderBy("table_name", "kind").toLocalIterator():
        spark.read.parquet(f"{local_root.rstrip('/')}/{row.path}").createOrReplaceTempView(row.table_name)
        names.append(row.table_name)
    return names


def refreshed_tables(listings: DataFrame, prefix: str = PREFIX) -> DataFrame:
    """The tables of the local copy once all selected objects are copied, with what was copied.

    Columns are those of :func:`discover_tables`, then ``n_copied`` and
    ``copied_bytes``, which count files that belong to the table.
    """
    copied = objects_to_copy(listings, prefix).select("relative_path", "length", F.lit(True).alias("copied"))
    kept = listings.where(F.col("listing") == "local").select("relative_path", "length", F.lit(False).alias("copied"))
    after = copied.unionByName(kept.join(copied, "relative_path", "left_anti")).withColumn("listing", F.lit("local"))
    found = discover_from_listing(after, prefix)
    fresh = discover_from_listing(after.where("copied"), prefix).select(
        "table_name", "kind", "path", F.col("n_files").alias("n_copied"), F.col("total_bytes").alias("copied_bytes"))
    return found.join(fresh, ["table_name", "kind", "path"], "left").select(
        "table_name", "kind", "path", "n_files", "total_bytes",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_copied", "copied_bytes")])


def refresh_copy(spark: SparkSession, store: str, local: str, prefix: str = PREFIX) -> DataFrame:
    """Bring the catalog copy under ``local`` up to date with ``store`` and register its tables.

    Copies the objects that the copy lacks or holds at another size, finds the
    tables, registers each for SQL and returns :func:`refreshed_tables`. After
    a stop, another call copies only what is still missing.
    """
    listings = list_objects(spark, store, "remote")
    if exists(spark, local):
        listings = listings.unionByName(list_objects(spark, local, "local"))
    # The report is small, one row per table, and must tell the state before copying.
    report = refreshed_tables(listings, prefix)
    report = spark.createDataFrame(report.collect(), report.schema)
    copy_objects(objects_to_copy(listings, prefix), store, local).write.format("noop").mode("overwrite").save()
    register_discovered(spark, report, local)
    return report


def refresh_catalog(spark: SparkSession, root: str, prefix: str = PREFIX) -> DataFrame:
    """What a refresh of the catalog copy leaves and copies, from the stored listings."""
    return refreshed_tables(load_table(spark, root, "object_listings"), prefix)


# The same results in DuckDB SQL over an ``object_listings`` view.
SYNC_SILVER_SQL = """
SELECT r.relative_path, r.length, CASE WHEN l.length IS NULL THEN 'missing' ELSE 'size_changed' END AS reason
FROM (SELECT * FROM object_listings WHERE listing = 'remote' AND starts_with(relative_path, 'silver/')
        AND ends_with(lower(relative_path), '.parquet')) r
LEFT JOIN (SELECT relative_path, length FROM object_listings WHERE listing = 'local') l USING (relative_path)
WHERE l.length IS NULL OR l.length <> r.length
"""

DISCOVER_TABLES_SQL = """
WITH f AS (
  SELECT relative_path, length, substr(relative_path, 8) AS rest FROM object_listings
  WHERE listing = 'local' AND starts_with(relative_path, 'silver/') AND ends_with(lower(relative_path), '.parquet')
    AND length > 0),
n AS (
  SELECT CASE WHEN strpos(rest, '/') = 0 THEN left(rest, length(rest) - 8) ELSE split_part(rest, '/', 1) END AS table_name,
         CASE WHEN strpos(rest, '/') = 0 THEN 'file' ELSE 'directory' END AS kind,
         CASE WHEN strpos(rest, '/') = 0 THEN relative_path ELSE 'silver/' || split_part(rest, '/', 1) END AS path,
         length
  FROM f)
SELECT table_name, kind, path, count(*) AS n_files, sum(length) AS total_bytes FROM n GROUP BY ALL
"""
