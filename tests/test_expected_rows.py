"""Catalog queries on a small made-up catalog, with the expected rows written by hand."""

from datetime import datetime

import pytest

from cinesql.plans import benchmark_logs

TABLES = {
    "movies": ("id long, name string, year int, rank float",
               [(1, "Ash", 1990, 8.0), (2, "Bay", 1990, 4.0), (3, "Cob", 2000, None), (4, "Dew", 2000, 9.0), (5, "Elm", None, 9.5)]),
    "actors": ("id long, first_name string, last_name string, full_name string, gender string",
               [(10, "Ann", "Ray", "Ann Ray", "F"), (11, "Bob", "Sun", "Bob Sun", "M"), (12, "Ann", "Ray", "Ann Ray", "F"), (13, "Cy", None, "Cy", None)]),
    "directors": ("id long, first_name string, last_name string, full_name string",
                  [(20, "Dee", "Oak", "Dee Oak"), (21, "Eve", "Fir", "Eve Fir")]),
    "movie_roles": ("actor_id long, movie_id long, role string",
                    [(10, 1, "a"), (10, 1, "a"), (10, 2, "b"), (11, 1, "c"), (12, 2, "d"), (13, 1, ""), (99, 1, "x"), (None, 1, None)]),
    "movies_genres": ("movie_id long, genre string",
                      [(1, "Comedy"), (1, "Comedy"), (2, "Action"), (3, "Comedy"), (4, "Comedy"), (9, "Comedy")]),
    "movies_directors": ("director_id long, movie_id long", [(20, 1), (20, 1), (21, 2), (99, 1), (None, 4)]),
    "directors_genres": ("director_id long, genre string, prob float",
                         [(20, "Comedy", 0.5), (20, "Comedy", 0.2), (21, "Action", None), (99, "Comedy", 1.0)]),
}


@pytest.fixture(scope="module")
def catalog(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("catalog")
    for name, (schema, rows) in TABLES.items():
        spark.createDataFrame(rows, schema).write.parquet(str(root / f"{name}.parquet"))
    return str(root)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_statement_shapes(spark, tmp_path):
    # Made-up model outputs: two wordings of one statement, one of which failed.
    at = datetime(2025, 1, 1)
    attempts = [(1, "7", 0, "SELECT name FROM movies WHERE id = 12", "cannot resolve name", at),
                (2, "7", 0, "```sql\nselect  name\nfrom movies where id = 9;\n```", "[]", at),
                (2, "7", 1, "select 'it''s', 'x'", "[]", at)]
    spark.createDataFrame(attempts, "run_id long, case_id string, attempt int, sql string, output string, ts timestamp_ntz").write.parquet(
        f"{tmp_path}/attempts.parquet")
    got = {r["shape"]: (r.n_attempts, r.n_runs, r.n_failed) for r in benchmark_logs.statement_shapes(spark, str(tmp_path)).collect()}
    assert got == {"select name from movies where id = ?": (2, 2, 1), "select ?, ?": (1, 1, 0)}
