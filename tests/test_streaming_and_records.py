import os

from pyspark.sql import functions as F

from cinesql.plans.benchmark_logs import accuracy_metrics
from cinesql.sources.catalog import table_path
from cinesql.streaming.live_accuracy import read_live_accuracy, start_live_accuracy
from tests.compare import assert_same_rows, rows_of_spark


def _expected(spark, root):
    return rows_of_spark(accuracy_metrics(spark, root).select("run_id", "n_cases", "n_success", "n_correct", "accuracy_pct"))


def test_stream_matches_batch_and_resumes(spark, sf001, tmp_path):
    records = spark.read.parquet(table_path(sf001, "run_records"))
    # Split the records into batches that arrive in a shuffled order: newer
    # rows of a case may come before older ones.
    parts = records.withColumn("_b", (F.abs(F.hash("question", "recorded_at")) % 6)).cache()
    src = tmp_path / "records"
    for b in (3, 0, 5):
        parts.where(F.col("_b") == b).drop("_b").coalesce(1).write.mode("append").parquet(str(src))
    out, ckpt = str(tmp_path / "live"), str(tmp_path / "ckpt")
    start_live_accuracy(spark, str(src), out, ckpt).awaitTermination()
    first = rows_of_spark(read_live_accuracy(spark, out))
    assert first
    for b in (1, 4, 2):
        parts.where(F.col("_b") == b).drop("_b").coalesce(1).write.mode("append").parquet(str(src))
    # Replay every file once more: exact repeats must not be counted twice.
    parts.drop("_b").coalesce(1).write.mode("append").parquet(str(src))
    start_live_accuracy(spark, str(src), out, ckpt).awaitTermination()
    assert_same_rows(rows_of_spark(read_live_accuracy(spark, out)), _expected(spark, sf001))


def test_late_older_records_do_not_replace_newer_ones(spark, tmp_path):
    import datetime as dt

    schema = (
        "run_id bigint, id string, question string, is_success boolean, is_correct boolean, recorded_at timestamp_ntz"
    )
    t = dt.datetime(2025, 3, 1, 12, 0, 0)
    # Made-up graded records, one file per arrival.
    arrivals = [
        [(1, " 7 ", "q", True, False, t)],
        [(1, "7", "q", True, True, t - dt.timedelta(hours=1))],  # older: ignored
        [(1, "7", "q", False, False, t + dt.timedelta(days=2)), (2, "9", "q", True, True, t)],  # newer: replaces
        [(1, "7", "q", False, False, t + dt.timedelta(days=2))],  # exact repeat
    ]
    src = tmp_path / "records"
    out, ckpt = str(tmp_path / "live"), str(tmp_path / "ckpt")
    for rows in arrivals:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(src))
        start_live_accuracy(spark, str(src), out, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in read_live_accuracy(spark, out).collect())
    assert got == [(1, 1, 0, 0, 0.0), (2, 1, 1, 1, 100.0)]
