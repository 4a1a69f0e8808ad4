import datetime as dt
import os

import pytest

from cinesql.sources import listings
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import data_dir


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "fn,sql", [(listings.sync_silver, listings.SYNC_SILVER_SQL), (listings.discover_tables, listings.DISCOVER_TABLES_SQL)]
)
def test_matches_sql(spark, duck_factory, fn, sql, which):
    root = data_dir(which)
    assert_same_rows(rows_of_spark(fn(spark, root)), rows_of_duck(duck_factory(root), sql))


def _write(path, size):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(b"x" * size)


def test_sync_copies_then_selects_nothing(spark, tmp_path):
    src, dst = tmp_path / "store", tmp_path / "copy"
    # Made-up object store: a table folder, a single-file table, the same file
    # name in two folders, a non-Parquet file and an upper-case suffix.
    _write(str(src / "silver/movies/batch=001/part-0.parquet"), 30)
    _write(str(src / "silver/actors/batch=001/part-0.parquet"), 40)
    _write(str(src / "silver/genres.PARQUET"), 12)
    _write(str(src / "silver/movies/batch=001/notes.json"), 5)
    _write(str(dst / "silver/actors/batch=001/part-0.parquet"), 7)  # stale local copy of another size
    remote = listings.list_objects(spark, str(src), "remote")
    local = listings.list_objects(spark, str(dst), "local")
    plan = listings.objects_to_copy(remote.unionByName(local))
    got = {r.relative_path: r.reason for r in plan.collect()}
    assert got == {
        "silver/movies/batch=001/part-0.parquet": "missing",
        "silver/actors/batch=001/part-0.parquet": "size_changed",
        "silver/genres.PARQUET": "missing",
    }
    copied = listings.copy_objects(plan, str(src), str(dst)).collect()
    assert all(r.copied for r in copied) and len(copied) == 3
    assert os.path.getsize(dst / "silver/actors/batch=001/part-0.parquet") == 40
    # Running the same plan again (a restart) copies nothing twice.
    assert not any(r.copied for r in listings.copy_objects(plan, str(src), str(dst)).collect())
    local_after = listings.list_objects(spark, str(dst), "local")
    assert listings.objects_to_copy(remote.unionByName(local_after)).count() == 0


def test_discover_and_register(spark, tmp_path):
    root = tmp_path / "copy"
    spark.range(5).write.parquet(str(root / "silver/films/batch=001"))
    spark.range(3).coalesce(1).write.parquet(str(tmp_path / "one"))
    part = [f for f in os.listdir(tmp_path / "one") if f.endswith(".parquet")][0]
    os.makedirs(root / "silver", exist_ok=True)
    os.replace(tmp_path / "one" / part, root / "silver/people.parquet")
    found = listings.discover_from_listing(listings.list_objects(spark, str(root), "local"))
    rows = {(r.table_name, r.kind): r.path for r in found.collect()}
    assert rows == {("films", "directory"): "silver/films", ("people", "file"): "silver/people.parquet"}
    assert sorted(listings.register_discovered(spark, found, str(root))) == ["films", "people"]
    assert spark.sql("SELECT COUNT(*) AS n FROM films").collect()[0].n == 5
    assert spark.table("people").count() == 3


def test_refresh_copies_registers_and_then_copies_nothing(spark, tmp_path):
    store, local = str(tmp_path / "store"), str(tmp_path / "copy")
    spark.range(7).coalesce(1).write.parquet(f"{store}/silver/films")
    spark.range(2).repartition(2).write.parquet(f"{store}/silver/deep/batch=1")
    report = listings.refresh_copy(spark, store, local).collect()
    assert {(r.table_name, r.n_files, r.n_copied) for r in report} == {("films", 1, 1), ("deep", 2, 2)}
    assert all(r.total_bytes == r.copied_bytes for r in report)
    assert spark.table("films").count() == 7 and spark.table("deep").count() == 2
    again = listings.refresh_copy(spark, store, local).collect()
    assert {(r.table_name, r.n_files, r.n_copied, r.copied_bytes) for r in again} == {("films", 1, 0, 0), ("deep", 2, 0, 0)}


def test_refreshed_tables(spark):
    # Made-up listings: an empty remote file replaces a longer local one and is no longer counted.
    rows = [("remote", "silver/a/1.parquet", 5), ("local", "silver/a/1.parquet", 5), ("remote", "silver/a/2.parquet", 6),
            ("local", "silver/a/3.parquet", 7), ("remote", "silver/b/1.parquet", 0), ("local", "silver/b/1.parquet", 4),
            ("remote", "silver/c.parquet", 8), ("remote", "other/d.parquet", 9)]
    df = spark.createDataFrame(rows, "listing string, relative_path string, length bigint")
    got = sorted(tuple(r) for r in listings.refreshed_tables(df).collect())
    assert got == [("a", "directory", "silver/a", 3, 18, 1, 6), ("c", "file", "silver/c.parquet", 1, 8, 1, 8)]


def test_zero_length_and_remote_rows_are_ignored_by_discovery(spark):
    t = dt.datetime(2025, 1, 1)
    rows = [
        ("local", "silver/a/part-0.parquet", 10, t),
        ("local", "silver/a/deep/part-1.parquet", 5, t),
        ("local", "silver/b/part-0.parquet", 0, t),
        ("remote", "silver/c/part-0.parquet", 9, t),
        ("local", "silver/_SUCCESS", 0, t),
    ]
    df = spark.createDataFrame(rows, "listing string, relative_path string, length bigint, modified timestamp_ntz")
    got = [tuple(r) for r in listings.discover_from_listing(df).collect()]
    assert got == [("a", "directory", "silver/a", 2, 15)]
