"""Per-run accuracy kept current while graded records are appended.

Graded records are read as a stream of Parquet files and processed
incrementally, so the work per micro-batch grows with the batch, not with the
history:

1. Each input batch is first reduced, without state, to the latest record per
   (run, case) inside each Arrow batch of each partition (a map-side combine,
   so a case with very many records never floods one task).
2. ``applyInPandasWithState``, keyed by (run, case), keeps the latest
   ``recorded_at`` and flags seen so far in Spark's fault-tolerant state store.
   A record replaces the kept one only if it is newer, whenever it arrives;
   exact repeats change nothing; nothing is dropped for lateness (there is no
   watermark, since any record may still replace another). When the kept
   record changes, the operator emits the change to the run's counts.
3. ``foreachBatch`` adds the changes to the previous per-run totals (one row
   per run) and commits them as a new version of the results table numbered
   by the micro-batch id. A replayed micro-batch recomputes the same totals
   from the same predecessor into a folder of its own, so no record is ever
   counted twice and nothing written earlier is replaced.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from cinesql.functions.shipping import ship_by_value
from cinesql.functions.sqltext import trim_ws
from cinesql.plans.benchmark_logs import RUN_METRICS_IN_DUCKDB
from cinesql.session import checkpoint_dir
from cinesql.sources.catalog import table_path
from cinesql.sources.storage import committed_versions, latest_version_path, new_version_path, stream_source_path

# The per-partition and per-group functions below run in executor Python workers.
ship_by_value(__name__)

FILES_PER_BATCH = 1_000

_ORDER = ["recorded_at", "is_success", "is_correct"]

_SLIM = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("case_id", T.StringType()),
        T.StructField("recorded_at", T.TimestampNTZType()),
        T.StructField("is_success", T.BooleanType()),
        T.StructField("is_correct", T.BooleanType()),
    ]
)

_STATE = T.StructType(
    [
        T.StructField("recorded_us", T.LongType()),
        T.StructField("is_success", T.BooleanType()),
        T.StructField("is_correct", T.BooleanType()),
    ]
)

_DELTA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("d_cases", T.LongType()),
        T.StructField("d_success", T.LongType()),
        T.StructField("d_correct", T.LongType()),
    ]
)

_TOTALS = "run_id bigint, n_cases bigint, n_success bigint, n_correct bigint, accuracy_pct double"


def _latest_in_each_batch(batches):
    """Keep the latest record per (run, case) within each Arrow batch."""
    for pdf in batches:
        if pdf.empty:
            continue
        ordered = pdf.sort_values(_ORDER, ascending=False, na_position="last", kind="stable")
        yield ordered.drop_duplicates(["run_id", "case_id"], keep="first")


def _newest(pdf: pd.DataFrame) -> tuple:
    if len(pdf) > 1:  # most cases bring one record, and there are many cases
        pdf = pdf.sort_values(_ORDER, ascending=False, na_position="last", kind="stable")
    stamp, success, correct = (pdf[name].iloc[0] for name in _ORDER)
    micros = None if pd.isna(stamp) else pd.Timestamp(stamp).value // 1000
    return (micros, bool(success), bool(correct))


def _key(record: tuple | None) -> tuple:
    """Order records as ``max(struct(recorded_at, is_success, is_correct))`` does (nulls lowest)."""
    if record is None:
        return (0, 0, False, False)
    micros, success, correct = record
    return (1 if micros is not None else 0, micros or 0, success, correct)


def _fold(key, pdfs, state):
    run_id, _ = key
    old = tuple(state.get) if state.exists else None
    best = old
    for pdf in pdfs:
        if not pdf.empty:
            candidate = _newest(pdf)
            if best is None or _key(candidate) > _key(best):
                best = candidate
    if best is not None and best != old:
        state.update(best)
        was_success = int(old[1]) if old else 0
        was_correct = int(old[2]) if old else 0
        yield pd.DataFrame(
            {
                "run_id": [run_id],
                "d_cases": [0 if old else 1],
                "d_success": [int(best[1]) - was_success],
                "d_correct": [int(best[2]) - was_correct],
            }
        )


def count_changes(records: DataFrame) -> DataFrame:
    """The stream of per-run count changes caused by incoming records."""
    slim = records.select(
        "run_id", trim_ws(F.col("id")).alias("case_id"), "recorded_at", "is_success", "is_correct"
    )
    return (
        slim.mapInPandas(_latest_in_each_batch, _SLIM)
        .groupBy("run_id", "case_id")
        .applyInPandasWithState(_fold, _DELTA, _STATE, "append", GroupStateTimeout.NoTimeout)
    )


def _with_accuracy(totals: DataFrame) -> DataFrame:
    return totals.select(
        "run_id",
        "n_cases",
        "n_success",
        "n_correct",
        F.try_divide(F.col("n_correct").cast("double") * F.lit(100.0), F.col("n_cases").cast("double")).alias(
            "accuracy_pct"
        ),
    )


def start_live_accuracy(
    spark: SparkSession,
    records_path: str,
    output_table: str,
    checkpoint: str,
    files_per_batch: int = FILES_PER_BATCH,
    available_now: bool = True,
    processing_time: str = "30 seconds",
) -> StreamingQuery:
    """Start the stream; results go to ``output_table`` as committed versions.

    Each micro-batch runs a task for every partition of the state, however few
    its records are, so it takes many files at once.
    """
    schema = spark.read.parquet(records_path).schema
    source = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(stream_source_path(spark, records_path))
    )

    def commit(changes: DataFrame, batch_id: int) -> None:
        session = changes.sparkSession
        earlier = [path for v, path in committed_versions(session, output_table) if v < batch_id]
        summed = changes.groupBy("run_id").agg(
            F.sum("d_cases").alias("n_cases"), F.sum("d_success").alias("n_success"), F.sum("d_correct").alias("n_correct")
        )
        if earlier:
            previous = session.read.parquet(earlier[-1]).select(
                "run_id", "n_cases", "n_success", "n_correct"
            )
            summed = previous.unionByName(summed).groupBy("run_id").agg(
                F.sum("n_cases").alias("n_cases"),
                F.sum("n_success").alias("n_success"),
                F.sum("n_correct").alias("n_correct"),
            )
        _with_accuracy(summed).write.mode("errorifexists").parquet(new_version_path(output_table, batch_id))

    writer = count_changes(source).writeStream.foreachBatch(commit).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read_live_accuracy(spark: SparkSession, output_table: str) -> DataFrame:
    """The newest committed per-run counts (empty before the first micro-batch)."""
    path = latest_version_path(spark, output_table)
    if path is None:
        return spark.createDataFrame([], _TOTALS)
    return spark.read.parquet(path)


def live_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Run the stream over the records under ``root`` until caught up; return the counts.

    Progress and results live below the session's shared checkpoint folder,
    in a place derived from the records path, so running it again resumes
    from the saved progress instead of starting over.
    """
    records = table_path(root, "run_records")
    key = hashlib.sha1(records.encode()).hexdigest()[:16]
    base = f"{checkpoint_dir(spark)}/live_accuracy/{key}"
    query = start_live_accuracy(spark, records, f"{base}/results", f"{base}/progress")
    query.awaitTermination()
    return read_live_accuracy(spark, f"{base}/results")


# Once every record has arrived, the counts equal these, in DuckDB SQL over a
# ``run_records`` view.
LIVE_ACCURACY_SQL = f"""
SELECT run_id, n_cases, n_success, n_correct, accuracy_pct FROM ({RUN_METRICS_IN_DUCKDB})
"""
