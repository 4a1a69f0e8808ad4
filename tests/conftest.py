import os
import tempfile

import pytest

from cinesql.session import local_session

TABLES = (
    "movies", "actors", "directors", "movie_roles", "movies_genres", "movies_directors",
    "directors_genres", "cases", "attempts", "run_records", "stage_events", "object_listings",
)


def data_dir(name: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, app_name="cinesql-tests")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="cinesql-ckpt-"))
        session.sparkContext.setCheckpointDir(session.conf.get("spark.checkpoint.dir"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")


@pytest.fixture(scope="session")
def duck_factory():
    import duckdb

    cache = {}

    def make(root: str):
        if root not in cache:
            con = duckdb.connect()
            for t in TABLES:
                path = os.path.join(root, f"{t}.parquet")
                if os.path.exists(path):
                    con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
            cache[root] = con
        return cache[root]

    return make
