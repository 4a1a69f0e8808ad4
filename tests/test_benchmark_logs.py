import pytest

from cinesql.plans import benchmark_logs as bl
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark

QUERIES = sorted(name[: -len("_SQL")].lower() for name in dir(bl) if name.endswith("_SQL") and not name.startswith("_"))


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, duck_factory, name, which):
    from tests.conftest import data_dir

    root = data_dir(which)
    df = getattr(bl, name)(spark, root)
    assert_same_rows(rows_of_spark(df), rows_of_duck(duck_factory(root), getattr(bl, name.upper() + "_SQL")))
