import json

import pytest

from cinesql.sources import catalog
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import data_dir


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "fn,sql",
    [
        (catalog.value_domains, catalog.VALUE_DOMAINS_SQL),
        (catalog.describe_catalog, catalog.DESCRIBE_CATALOG_SQL),
        (catalog.dangling_keys, catalog.DANGLING_KEYS_SQL),
        (catalog.repeated_rows, catalog.REPEATED_ROWS_SQL),
    ],
)
def test_matches_sql(spark, duck_factory, fn, sql, which):
    root = data_dir(which)
    assert_same_rows(rows_of_spark(fn(spark, root)), rows_of_duck(duck_factory(root), sql))


def test_dataset_check_counts_and_samples(spark, sf001):
    rows = {r.table_name: r for r in catalog.dataset_check(spark, sf001, n=3).collect()}
    assert set(rows) == set(catalog.CATALOG_TABLES)
    movies = spark.read.parquet(catalog.table_path(sf001, "movies"))
    assert rows["movies"].row_count == movies.count()
    sample = json.loads(rows["movies"].sample)
    assert len(sample) == 3 and set(sample[0]) == {"id", "name", "year", "rank"}


def test_unreadable_table_gives_error_row(spark, sf001, tmp_path):
    bad = tmp_path / "broken.parquet"
    bad.write_bytes(b"not parquet")  # deliberately corrupt file, made up for the test
    tables = {"movies": catalog.table_path(sf001, "movies"), "broken": str(bad)}
    described = catalog.describe_tables(spark, tables).collect()
    errors = [r for r in described if r.error]
    assert [r.table_name for r in errors] == ["broken"]
    assert len([r for r in described if r.table_name == "movies"]) == 4
    checked = {r.table_name: r for r in catalog.check_tables(spark, tables).collect()}
    assert checked["broken"].error and checked["broken"].row_count is None
    assert checked["movies"].error is None
