"""Statistics of the catalog let a selective filter spare a join the shuffle of whole tables."""

import pytest
from cinesql.session import planned_by_cost
from cinesql.sources.catalog import register_measured

ROLES_OF_ACTOR = "SELECT r.role FROM movie_roles r JOIN actors a ON r.actor_id = a.id WHERE a.first_name = 'n7'"


@pytest.fixture
def catalog(spark, tmp_path):
    """A catalog of made-up rows whose tables are all larger than what may be broadcast."""
    names = spark.range(5000).selectExpr(
        "id", "concat('n', id) AS first_name", "'x' AS last_name", "concat('n', id, ' x') AS full_name", "'F' AS gender")
    tables = {
        "movies": spark.range(5000).selectExpr("id", "concat('t', id) AS name", "2000 AS year", "float(5) AS rank"),
        "actors": names,
        "directors": names.drop("gender"),
        "movie_roles": spark.range(20000).selectExpr("id % 5000 AS actor_id", "id % 4999 AS movie_id", "concat('r', id) AS role"),
        "movies_genres": spark.range(5000).selectExpr("id AS movie_id", "concat('g', id % 20) AS genre"),
        "movies_directors": spark.range(5000).selectExpr("id AS director_id", "id AS movie_id"),
        "directors_genres": spark.range(5000).selectExpr("id AS director_id", "'g1' AS genre", "float(1) AS prob"),
        "cases": spark.createDataFrame([("c1", "Which roles?", ROLES_OF_ACTOR)], "id string, question string, gold_sql string"),
    }
    for name, rows in tables.items():
        rows.write.parquet(str(tmp_path / f"{name}.parquet"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "2000")
    yield str(tmp_path)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def _plan(spark) -> str:
    return spark.sql(ROLES_OF_ACTOR)._jdf.queryExecution().executedPlan().toString()


def test_measuring_leaves_no_tables_or_settings(spark, catalog):
    settings = {k: spark.conf.get(k) for k in ("spark.sql.cbo.enabled", "spark.sql.adaptive.advisoryPartitionSizeInBytes")}
    register_measured(spark, catalog)
    with planned_by_cost(spark):
        assert spark.sql(ROLES_OF_ACTOR).count() == 4
    assert settings == {k: spark.conf.get(k) for k in settings}
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("measured_")]
    assert spark.read.parquet(f"{catalog}/movies.parquet").count() == 5000  # the files stay
