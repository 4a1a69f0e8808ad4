"""How busy and how slow the question service is, day by day.

Running totals and percentiles are found in two steps, first by whole second
and then inside one second, so that no task has to hold a whole day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinesql.plans.benchmark_logs import latest_stages, seconds_between

LAST_STAGE = 4


def service_runs(spark: SparkSession, root: str) -> DataFrame:
    """One row per question run: ``day`` of its start, ``start``, ``end``, ``total_seconds`` and ``finished_all``."""
    runs = latest_stages(spark, root).groupBy("trace_id").agg(
        F.min("run_started").alias("start"), F.max("finished").alias("end"),
        F.coalesce(F.bool_or(F.col("stage") == LAST_STAGE), F.lit(False)).alias("finished_all"))
    return runs.select(
        F.to_date("start").alias("day"), "start", "end", seconds_between(F.col("start"), F.col("end")).alias("total_seconds"), "finished_all")


def daily_percentile(runs: DataFrame, percent: int) -> DataFrame:
    """Per ``day`` the smallest ``total_seconds`` that at least ``percent`` % of the non-null ones don't exceed."""
    timed = runs.where(F.col("total_seconds").isNotNull()).select("day", "total_seconds", F.floor("total_seconds").alias("second"))

    def reached(upto: Column) -> Column:
        return 100 * upto >= percent * F.col("n")

    day = Window.partitionBy("day")
    seconds = (
        timed.groupBy("day", "second").agg(F.count(F.lit(1)).alias("c"))
        .select("day", "second", (F.sum("c").over(day.orderBy("second")) - F.col("c")).alias("below"), "c", F.sum("c").over(day).alias("n"))
        .where(reached(F.col("below") + F.col("c")) & ~reached(F.col("below"))).drop("c")
    )
    values = timed.join(seconds, ["day", "second"]).groupBy("day", "below", "n", "total_seconds").agg(F.count(F.lit(1)).alias("c"))
    upto = F.col("below") + F.sum("c").over(day.orderBy("total_seconds"))
    return values.withColumn("upto", upto).where(reached(F.col("upto"))).groupBy("day").agg(F.min("total_seconds").alias("seconds"))


def daily_peak(runs: DataFrame) -> DataFrame:
    """Per ``day`` the most runs in progress at one moment, for days with any.

    A run counts from its start to just before its end, on each day that it touches.
    """
    kind = runs.schema["start"].dataType
    one = F.expr("INTERVAL '0.000001' SECOND")
    pieces = runs.where("end > start").select(
        "start", "end", F.explode(F.sequence(F.to_date("start"), F.to_date(F.col("end") - one))).alias("day"))
    midnight = F.col("day").cast(kind)

    def moment(at: str) -> Column:
        return F.greatest(F.timestamp_diff("MICROSECOND", midnight, F.col(at)), F.lit(0))

    # A run that lasts past midnight has no end on this day.
    goes_on = F.to_date("end") > F.col("day")
    changes = pieces.select("day", F.explode(F.array(
        F.struct(moment("start").alias("at"), F.lit(1).alias("change")),
        F.when(~goes_on, F.struct(moment("end").alias("at"), F.lit(-1).alias("change"))))).alias("c"))
    changes = changes.where(F.col("c").isNotNull()).groupBy("day", F.col("c.at").alias("at")).agg(F.sum("c.change").alias("change"))
    changes = changes.withColumn("second", F.floor(F.col("at") / 1_000_000))
    seconds = changes.groupBy("day", "second").agg(F.sum("change").alias("c")).select(
        "day", "second", (F.sum("c").over(Window.partitionBy("day").orderBy("second")) - F.col("c")).alias("before"))
    running = F.col("before") + F.sum("change").over(Window.partitionBy("day", "second").orderBy("at"))
    return changes.join(seconds, ["day", "second"]).select("day", running.alias("running")).groupBy("day").agg(
        F.max("running").alias("peak_running"))


def service_load(spark: SparkSession, root: str) -> DataFrame:
    """Per day on which a run starts or is in progress: runs started, runs that stopped
    before the last stage, the 95th percentile of their seconds, and most runs at once."""
    runs = service_runs(spark, root)
    started = runs.groupBy("day").agg(F.count(F.lit(1)).alias("n_started"), F.count_if(~F.col("finished_all")).alias("n_stopped_early"))
    slow = daily_percentile(runs, 95).withColumnRenamed("seconds", "p95_seconds")
    return started.join(slow, "day", "left").join(daily_peak(runs), "day", "full").select(
        "day", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_started", "n_stopped_early")], "p95_seconds",
        F.coalesce("peak_running", F.lit(0)).cast("long").alias("peak_running"))
