"""Statements that analyse but fail while running, and statements the guard must see through."""

import time

import pytest
from pyspark.sql import functions as F

from cinesql.functions.sqltext import clean_sql, trim_ws
from cinesql.plans.benchmark_logs import statement_shape
from cinesql.sources.catalog import check_tables

FAILS = "SELECT CAST(CONCAT('x', name) AS INT) AS v FROM movies WHERE name IS NOT NULL"
RUNS = "SELECT id FROM movies WHERE name IS NOT NULL"


def test_cleaning_counts_characters_beyond_the_basic_plane(spark):
    row = spark.createDataFrame([("\U0001F680 Here: SELECT 1",)], "t string").select(clean_sql(F.col("t"))).first()
    assert row[0] == "SELECT 1"


def test_long_runs_are_handled_in_linear_time(spark):
    start = time.time()
    long = [(" " * 100_000 + "x" + " " * 100_000 + "y", "SELECT '" + "a" * 1_000_000 + "'")]
    row = spark.createDataFrame(long, "b string, s string").select(
        F.length(trim_ws(F.col("b"))), statement_shape(F.col("s"))).first()
    assert row[0] == 100_002 and row[1] == "select ?"
    assert time.time() - start < 30


def test_a_damaged_part_file_stops_no_other_table(spark, tmp_path):
    spark.range(10).repartition(2).write.parquet(str(tmp_path / "bad"))
    spark.range(5).write.parquet(str(tmp_path / "good"))
    part = sorted((tmp_path / "bad").glob("part-*.parquet"))[-1]
    part.write_bytes(part.read_bytes()[:40])  # deliberately cut short
    for crc in (tmp_path / "bad").glob(".*.crc"):
        crc.unlink()
    rows = {r.table_name: r for r in check_tables(spark, {n: str(tmp_path / n) for n in ("bad", "good")}).collect()}
    assert rows["bad"].error and rows["bad"].row_count is None
    assert rows["good"].row_count == 5 and rows["good"].error is None
