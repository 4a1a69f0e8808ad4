"""Clean link tables, so that counts over them come out right.

Repeated rows and rows whose film or person doesn't exist go, and each genre
gets one spelling throughout the catalog.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesql.session import checkpoint_dir, parallel_map
from cinesql.sources.catalog import load_table, table_path
from cinesql.sources.silver import SILVER_SCHEMAS

LINK_TABLES = ("movie_roles", "movies_genres", "movies_directors", "directors_genres")
PARENTS = {"actor_id": "actors", "director_id": "directors", "movie_id": "movies"}
COLUMNS = {"actor_id": "bigint", "director_id": "bigint", "movie_id": "bigint", "role": "string", "genre": "string", "prob": "float"}


def genre_key(genre: Column) -> Column:
    """What spellings of one genre share: its letters and digits, in lower case."""
    return F.lower(F.regexp_replace(genre, r"[^\p{L}\p{N}]", ""))


def genre_spellings(spark: SparkSession, root: str) -> DataFrame:
    """``(genre, spelling)``: each stored genre and the most used spelling of it, the first by code point on ties.

    Genres without a letter or digit are left out.
    """
    tables = [load_table(spark, root, name).select("genre") for name in LINK_TABLES if "genre STRING" in SILVER_SCHEMAS[name]]
    counts = reduce(DataFrame.unionByName, tables).groupBy("genre").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn("key", genre_key(F.col("genre"))).where("key != ''")
    best = counts.groupBy("key").agg(F.min(F.struct(-F.col("n"), "genre")).alias("best")).select("key", F.col("best.genre").alias("spelling"))
    return counts.join(best, "key").select("genre", "spelling")


def clean_table(spark: SparkSession, root: str, name: str, spellings: DataFrame) -> DataFrame:
    """One link table without repeated or broken rows, its genres spelt as ``spellings`` says.

    Rows are made distinct before any join, so that a row repeated many times
    is reduced where it is read.
    """
    links = load_table(spark, root, name)
    columns = links.columns
    links = links.distinct()
    if "genre" in columns:
        links = links.join(spellings, "genre").withColumn("genre", F.col("spelling")).select(*columns).distinct()
    for column in [c for c in columns if c in PARENTS]:
        known = load_table(spark, root, PARENTS[column]).select(F.col("id").alias(column))
        links = links.join(known, column, "left_semi")
    return links.select(*columns)


def clean_links(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the four clean link tables below ``target`` and return all their rows in one table.

    ``target`` is a new folder, by default one in the shared folder. Columns
    that a table lacks are null in the result.
    """
    target = target or f"{checkpoint_dir(spark)}/clean_links/{uuid.uuid4().hex}"
    spellings = genre_spellings(spark, root)
    parallel_map(lambda name: clean_table(spark, root, name, spellings).write.parquet(table_path(target, name)), LINK_TABLES)

    def shown(name: str) -> DataFrame:
        links = load_table(spark, target, name)
        return links.select(F.lit(name).alias("table_name"), *[
            (F.col(c) if c in links.columns else F.lit(None)).cast(kind).alias(c) for c, kind in COLUMNS.items()])

    return reduce(DataFrame.unionByName, [shown(name) for name in LINK_TABLES])
