"""Gold tables: wide tables built from the catalog so that common questions need no joins.

Bridge rows are made distinct first, which Spark combines before the shuffle,
and counted or listed per id before anything is joined to the wide side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesql.sources.catalog import load_table
from cinesql.sources.storage import write_new_version


def _links(spark: SparkSession, root: str, table: str, person: str, people: str) -> DataFrame:
    """Distinct ``(person_id, movie_id)`` of a bridge table whose person is in the catalog."""
    links = load_table(spark, root, table).select(F.col(person).alias("person_id"), "movie_id").distinct()
    known = load_table(spark, root, people).select(F.col("id").alias("person_id"))
    return links.join(known, "person_id", "left_semi")


def gold_films(spark: SparkSession, root: str) -> DataFrame:
    """One row per film with its genres, directors, and numbers of actors and roles.

    Lists are sorted and never null. Directors and actors that the catalog
    doesn't know are left out, while ``n_roles`` counts every role row.
    """
    films = load_table(spark, root, "movies").select(F.col("id").alias("movie_id"), "name", "year", "rank")
    genres = load_table(spark, root, "movies_genres").groupBy("movie_id").agg(F.sort_array(F.collect_set("genre")).alias("genres"))
    names = load_table(spark, root, "directors").select(F.col("id").alias("person_id"), "full_name")
    directors = (
        _links(spark, root, "movies_directors", "director_id", "directors").join(names, "person_id")
        .groupBy("movie_id").agg(F.sort_array(F.collect_list(F.struct("person_id", "full_name"))).alias("d"))
        .select("movie_id", F.col("d.person_id").alias("director_ids"), F.col("d.full_name").alias("director_names"))
    )
    actors = _links(spark, root, "movie_roles", "actor_id", "actors").groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_actors"))
    roles = load_table(spark, root, "movie_roles").groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_roles"))
    for part in (genres, directors, actors, roles):
        films = films.join(part, "movie_id", "left")
    empty = {"genres": "array<string>", "director_ids": "array<bigint>", "director_names": "array<string>"}
    return films.select(
        "movie_id", "name", "year", "rank",
        *[F.coalesce(name, F.array().cast(kind)).alias(name) for name, kind in empty.items()],
        *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("n_actors", "n_roles")],
    )


def _careers(spark: SparkSession, root: str, kind: str, bridge: str, people: str) -> DataFrame:
    films = load_table(spark, root, "movies").select(F.col("id").alias("movie_id"), "year", F.col("rank").cast("double").alias("rank"))
    credits = _links(spark, root, bridge, f"{kind}_id", people).join(films, "movie_id")
    totals = credits.groupBy("person_id").agg(
        F.count(F.lit(1)).alias("n_films"), F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.avg("rank").alias("mean_rank"))
    genres = load_table(spark, root, "movies_genres").where(F.col("genre").isNotNull()).select("movie_id", "genre").distinct()
    # Counted per genre before the largest count is taken, so no task sees all films of a person.
    main = (
        credits.select("person_id", "movie_id").join(genres, "movie_id")
        .groupBy("person_id", "genre").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("person_id").agg(F.min(F.struct(-F.col("n"), "genre")).alias("top"))
        .select("person_id", F.col("top.genre").alias("main_genre"))
    )
    everyone = load_table(spark, root, people).select(F.col("id").alias("person_id"), "full_name")
    return everyone.join(totals, "person_id", "left").join(main, "person_id", "left").select(
        F.lit(kind).alias("kind"), "person_id", "full_name", F.coalesce("n_films", F.lit(0)).cast("long").alias("n_films"),
        "first_year", "last_year", "mean_rank", "main_genre")


def gold_careers(spark: SparkSession, root: str) -> DataFrame:
    """One row per actor and per director: films, active years, mean rating and main genre.

    Each film counts once. The main genre is the one that most of the films
    have, the first in order of code points if several do.
    """
    return _careers(spark, root, "actor", "movie_roles", "actors").unionByName(
        _careers(spark, root, "director", "movies_directors", "directors"))


def build_gold_films(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Write :func:`gold_films` as the next version of ``table`` and return it as written."""
    return write_new_version(gold_films(spark, root), table, "gold/films")


def build_gold_careers(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Write :func:`gold_careers` as the next version of ``table`` and return it as written."""
    return write_new_version(gold_careers(spark, root), table, "gold/careers")
