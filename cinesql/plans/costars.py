"""How actors are connected through the films they share.

The search goes from actors to their films and from films to their casts, so
a cast of any size costs its number of rows; pairs of actors are never built.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesql.session import checkpoint_dir
from cinesql.sources.catalog import load_table

PLACEHOLDER = "Assorted Performers"  # credited where no person is named
ROWS_PER_TASK = 1_000_000


def distinct_links(links: DataFrame) -> DataFrame:
    """The distinct rows of ``links``.

    Rows are dealt out by their number first, so a task finds the distinct
    ones among about ROWS_PER_TASK, however large the table and its files are.
    """
    tasks = links.count() // ROWS_PER_TASK + 1
    return links.repartition(tasks, *links.columns).distinct()


def _start(links: DataFrame) -> int | None:
    """The actor with the most films, the smallest id if several have as many."""
    first = links.groupBy("actor_id").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "actor_id").first()
    return first.actor_id if first else None


def costar_degrees(spark: SparkSession, root: str, start: int | None = None, ignored: list[int] | None = None) -> DataFrame:
    """Fewest co-star steps from the actor ``start`` to every actor: ``actor_id`` and ``degrees``.

    ``degrees`` is 0 for ``start`` itself and null where no chain leads. By
    default the search starts at the actor with the most films. ``ignored``
    actors link nobody and get no row; by default those named PLACEHOLDER.

    Each round reads the film links and the newly reached rows; what it
    reaches is written to the shared folder, so no round is computed again.
    """
    actors = load_table(spark, root, "actors").select(F.col("id").alias("actor_id"), "full_name")
    if ignored is None:
        actors = actors.where(F.coalesce(F.col("full_name") != PLACEHOLDER, F.lit(True)))
    else:
        actors = actors.where(~F.col("actor_id").isin(ignored))
    actors = actors.select("actor_id")
    folder = f"{checkpoint_dir(spark)}/costars/{uuid.uuid4().hex}"

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    links = load_table(spark, root, "movie_roles").where(F.col("movie_id").isNotNull()).select("actor_id", "movie_id")
    links = kept(distinct_links(links).join(actors, "actor_id", "left_semi"), "links")
    start = _start(links) if start is None else start
    frontier = actors.where(F.col("actor_id") == start)
    reached = kept(frontier.withColumn("degrees", F.lit(0)), "actors-0")
    frontier, films, step = reached, None, 0
    while not frontier.isEmpty():
        step += 1
        met = links.join(frontier.select("actor_id"), "actor_id", "left_semi").select("movie_id").distinct()
        met = kept(met if films is None else met.join(films, "movie_id", "left_anti"), f"films-{step}")
        films = met if films is None else films.unionByName(met)
        cast = links.join(met, "movie_id", "left_semi").select("actor_id").distinct()
        frontier = kept(cast.join(reached, "actor_id", "left_anti").withColumn("degrees", F.lit(step)), f"actors-{step}")
        reached = reached.unionByName(frontier)
    return actors.join(reached, "actor_id", "left").select("actor_id", "degrees")
