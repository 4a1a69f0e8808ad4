"""Jobs over the benchmark logs: model attempts, graded run records and
per-stage timings.

All of them are grouped aggregations. "Latest record wins" reductions use
``max(struct(time, ...))`` rather than a ranking window, so Spark combines
rows map-side before the shuffle and even a run, case or trace holding a
large share of all rows never gathers its rows in one task. Exact repeated
rows are removed with ``distinct()``, which is also combined map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinesql.functions.sqltext import (
    ERROR_MARKERS,
    WHITE_SPACE,
    clean_sql,
    error_marker,
    has_error,
    is_select,
    trim_ws,
)
from cinesql.operators.quantiles import exact_median
from cinesql.sources.catalog import load_table

# Columns of a graded run record after merging, in table order.
RECORD_COLUMNS = (
    "run_id",
    "case_id",
    "question",
    "gold_sql",
    "pred_sql",
    "is_success",
    "is_correct",
    "time_seconds",
    "answer",
    "pred_rows_preview",
    "gold_rows_preview",
    "had_initial_error",
    "retry_count",
    "repaired_correct",
    "status",
    "recorded_at",
)


def _pct(numerator: Column, denominator: Column) -> Column:
    """100 * numerator / denominator as a double; null when the denominator is 0."""
    return F.try_divide(numerator.cast("double") * F.lit(100.0), denominator.cast("double"))


# --------------------------------------------------------------------------
# SQL text and execution output
# --------------------------------------------------------------------------


def clean_sql_text(spark: SparkSession, root: str, mode: str = "full") -> DataFrame:
    """The bare statement of every distinct raw model output."""
    raw = load_table(spark, root, "attempts").select(F.col("sql").alias("raw_sql")).distinct()
    return raw.select("raw_sql", clean_sql(F.col("raw_sql"), mode).alias("cleaned"))


def flag_select(spark: SparkSession, root: str, mode: str = "full") -> DataFrame:
    """Whether each distinct raw output, once cleaned, begins with SELECT."""
    raw = load_table(spark, root, "attempts").select(F.col("sql").alias("raw_sql")).distinct()
    return raw.select("raw_sql", is_select(clean_sql(F.col("raw_sql"), mode)).alias("is_select"))


def classify_errors(spark: SparkSession, root: str) -> DataFrame:
    """Whether each distinct execution output carries an error marker, and which first."""
    outputs = load_table(spark, root, "attempts").select("output").distinct()
    return outputs.select("output", has_error(F.col("output")).alias("has_error"), error_marker(F.col("output")).alias("marker"))


# --------------------------------------------------------------------------
# Attempts
# --------------------------------------------------------------------------


def distinct_attempts(spark: SparkSession, root: str) -> DataFrame:
    """The attempts log with exact repeated rows counted once."""
    return load_table(spark, root, "attempts").distinct()


def final_candidates_of(attempts: DataFrame) -> DataFrame:
    """Per (run, case): the most recent attempt (latest ts, then highest attempt)."""
    return (
        attempts.groupBy("run_id", "case_id")
        .agg(
            F.max(F.struct("ts", "attempt", "sql", "output")).alias("last"),
            F.count(F.lit(1)).alias("n_attempts"),
            F.bool_or(has_error(F.col("output"))).alias("had_error"),
        )
        .select(
            "run_id",
            "case_id",
            F.col("last.attempt").alias("attempt"),
            F.col("last.ts").alias("ts"),
            F.col("last.sql").alias("raw_sql"),
            clean_sql(F.col("last.sql")).alias("cleaned"),
            "n_attempts",
            "had_error",
        )
    )


def final_candidates(spark: SparkSession, root: str) -> DataFrame:
    """The candidate statement to grade for every case of every run."""
    return final_candidates_of(distinct_attempts(spark, root))


def retry_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per (run, case): attempts, failed attempts, and whether the last one succeeded."""
    attempts = distinct_attempts(spark, root).withColumn("failed", has_error(F.col("output")))
    return (
        attempts.groupBy("run_id", "case_id")
        .agg(
            F.count(F.lit(1)).alias("n_attempts"),
            F.count_if("failed").alias("retry_count"),
            F.max(F.struct("ts", "attempt", "failed")).alias("last"),
        )
        .select(
            "run_id",
            "case_id",
            "n_attempts",
            "retry_count",
            (F.col("retry_count") > 0).alias("had_initial_error"),
            (~F.col("last.failed")).alias("final_ok"),
        )
    )


def error_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Attempts and cases per (run, error marker), 'none' for clean output."""
    attempts = distinct_attempts(spark, root).withColumn(
        "marker", F.coalesce(error_marker(F.col("output")), F.lit("none"))
    )
    return attempts.groupBy("run_id", "marker").agg(
        F.count(F.lit(1)).alias("n_attempts"), F.count_distinct("case_id").alias("n_cases")
    )


# Spark names the class of an error in brackets, e.g. "[UNRESOLVED_COLUMN.WITH_SUGGESTION]";
# the part before the first dot is the condition.
ERROR_CONDITION_PATTERN = r"\[([A-Z][A-Z0-9_]*)(\.[A-Z0-9_]+)?\]"


def error_condition(output: Column) -> Column:
    """The Spark error condition named in a failed output, else its first error marker, else 'none'.

    An output has failed if it holds a marker or begins with a condition;
    otherwise it is clean, whatever its data values look like.
    """
    named = F.regexp_extract(output, ERROR_CONDITION_PATTERN, 1)
    failed = error_marker(output).isNotNull() | output.rlike(f"^{ERROR_CONDITION_PATTERN}")
    return F.when(failed & (named != ""), named).when(failed, error_marker(output)).otherwise(F.lit("none"))


def error_conditions(spark: SparkSession, root: str) -> DataFrame:
    """Attempts and cases per (run, Spark error condition), a finer split than the markers.

    Outputs naming no condition fall back to their first error marker, and
    clean outputs count as 'none'; exact repeated attempts count once.
    """
    attempts = distinct_attempts(spark, root).withColumn("condition", error_condition(F.col("output")))
    return attempts.groupBy("run_id", "condition").agg(
        F.count(F.lit(1)).alias("n_attempts"), F.count_distinct("case_id").alias("n_cases")
    )


def repair_transitions(spark: SparkSession, root: str) -> DataFrame:
    """How each case's first attempt failed versus how its last attempt ended.

    Per (run, case), the first attempt is the earliest (then lowest attempt
    number) and the last the latest (then highest); each is labelled by
    :func:`error_condition`. One row per (first_condition, final_condition):
    n_cases, the number of (run, case) pairs, and n_runs, the runs they span.
    Exact repeated attempts count once.
    """
    attempts = distinct_attempts(spark, root).withColumn("condition", error_condition(F.col("output")))
    ends = attempts.groupBy("run_id", "case_id").agg(
        F.min(F.struct("ts", "attempt", "condition")).alias("first"),
        F.max(F.struct("ts", "attempt", "condition")).alias("last"),
    )
    return ends.groupBy(
        F.col("first.condition").alias("first_condition"), F.col("last.condition").alias("final_condition")
    ).agg(F.count(F.lit(1)).alias("n_cases"), F.count_distinct("run_id").alias("n_runs"))


# Literals masked when statements are reduced to their shape: quoted strings
# (with doubled quotes inside), then numbers.
STRING_LITERAL = r"'[^']*+(?:''[^']*+)*+'"
NUMBER_LITERAL = r"\b[0-9]+(\.[0-9]+)?\b"


def statement_shape(sql: Column) -> Column:
    """A statement's shape: cleaned, lower-cased, literals masked as '?',
    white space collapsed, so rewordings of one query compare equal."""
    text = F.lower(clean_sql(sql))
    text = F.regexp_replace(text, STRING_LITERAL, "?")
    text = F.regexp_replace(text, NUMBER_LITERAL, "?")
    return trim_ws(F.regexp_replace(text, f"{WHITE_SPACE}+", " "))


def statement_shapes(spark: SparkSession, root: str) -> DataFrame:
    """Recurring statement shapes per case, with how often they failed.

    One row per (case_id, shape_id) over distinct attempts: shape (the masked
    text), shape_id (its SHA-256), n_attempts, n_runs, n_failed (outputs with
    an error marker) and example, the smallest raw statement of that shape.
    A shape written often and failing often is a mistake the model repeats.
    """
    attempts = distinct_attempts(spark, root).select(
        "run_id", "case_id", "sql", statement_shape(F.col("sql")).alias("shape"), has_error(F.col("output")).alias("failed")
    )
    return attempts.groupBy("case_id", "shape").agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.count_distinct("run_id").alias("n_runs"),
        F.count_if("failed").alias("n_failed"),
        F.min("sql").alias("example"),
    ).select(
        "case_id", F.sha2(F.col("shape"), 256).alias("shape_id"), "shape", "n_attempts", "n_runs", "n_failed", "example"
    )


# --------------------------------------------------------------------------
# Graded run records
# --------------------------------------------------------------------------


def keyed_records(records: DataFrame) -> DataFrame:
    """Raw appended records with their key: ``case_id`` is the trimmed id."""
    return records.withColumn("case_id", trim_ws(F.col("id"))).select(*RECORD_COLUMNS)


def latest_records(keyed: DataFrame) -> DataFrame:
    """One record per (run_id, case_id): the one with the latest ``recorded_at``.

    ``max`` over a struct led by ``recorded_at`` is associative and
    commutative, so merging any split of the input in any order, or merging
    the same rows twice, gives the same table.
    """
    others = [c for c in RECORD_COLUMNS if c not in ("run_id", "case_id", "recorded_at")]
    return (
        keyed.groupBy("run_id", "case_id")
        .agg(F.max(F.struct("recorded_at", *others)).alias("r"))
        .select("run_id", "case_id", *[F.col(f"r.{c}").alias(c) for c in others], F.col("r.recorded_at").alias("recorded_at"))
    )


def upsert_run_records(spark: SparkSession, root: str) -> DataFrame:
    """The run-records table reduced to the latest record per run and case."""
    return latest_records(keyed_records(load_table(spark, root, "run_records")))


def run_metrics(latest: DataFrame) -> DataFrame:
    """Every per-run benchmark metric in one aggregation over merged records."""
    answered_status = (F.col("status") == "success") & (F.coalesce(trim_ws(F.col("pred_sql")), F.lit("")) != "")
    return latest.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_cases"),
        F.count_if(F.col("is_success")).alias("n_success"),
        F.count_if(F.col("is_correct")).alias("n_correct"),
        F.count_if(answered_status).alias("n_answered_status"),
        F.count("status").alias("n_with_status"),
        F.count("time_seconds").alias("n_timed"),
        F.coalesce(F.avg("time_seconds"), F.lit(0.0)).alias("mean_seconds"),
        F.coalesce(F.sum("time_seconds"), F.lit(0.0)).alias("total_seconds"),
        F.count_if(F.col("had_initial_error")).alias("n_initial_error"),
        F.count_if(F.col("had_initial_error") & F.col("is_correct")).alias("n_repaired"),
        F.count_if(F.col("had_initial_error").isNull()).alias("n_unknown"),
    ).select(
        "*",
        _pct(F.col("n_success"), F.col("n_cases")).alias("answer_rate_pct"),
        _pct(F.col("n_correct"), F.col("n_cases")).alias("accuracy_pct"),
        F.when(F.col("n_with_status") > 0, _pct(F.col("n_answered_status"), F.col("n_cases"))).alias(
            "answer_rate_status_pct"
        ),
        F.coalesce(_pct(F.col("n_repaired"), F.col("n_initial_error")), F.lit(0.0)).alias("self_correction_pct"),
    )


def _metrics(spark, root) -> DataFrame:
    return run_metrics(upsert_run_records(spark, root))


def accuracy_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Answer rate and execution accuracy per run, under both meanings of answered."""
    return _metrics(spark, root).select(
        "run_id",
        "n_cases",
        "n_success",
        "n_correct",
        "answer_rate_pct",
        "accuracy_pct",
        "n_answered_status",
        "answer_rate_status_pct",
    )


def latency_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Mean and total end-to-end seconds per run (0.0 with no timed case)."""
    return _metrics(spark, root).select("run_id", "n_timed", "mean_seconds", "total_seconds")


def self_correction_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of cases whose first SQL failed and that still ended correct."""
    return _metrics(spark, root).select("run_id", "n_initial_error", "n_repaired", "n_unknown", "self_correction_pct")


def benchmark_report(spark: SparkSession, root: str) -> DataFrame:
    """End-of-benchmark summary per run: accuracy, latency and self-correction."""
    return report_of(upsert_run_records(spark, root))


def report_of(latest: DataFrame) -> DataFrame:
    """The summary of :func:`benchmark_report` over merged records."""
    return run_metrics(latest).select(
        "run_id",
        "n_cases",
        "n_success",
        "n_correct",
        "answer_rate_pct",
        "accuracy_pct",
        "mean_seconds",
        "total_seconds",
        "n_initial_error",
        "n_repaired",
        "self_correction_pct",
    )


def run_positions(records: DataFrame) -> DataFrame:
    """``(run_id, started_at, position)``: runs numbered from 1 by their earliest record, then by id.

    There is one row per run, so ordering them all in one task is cheap.
    """
    starts = records.groupBy("run_id").agg(F.min("recorded_at").alias("started_at"))
    return starts.withColumn("position", F.row_number().over(Window.orderBy("started_at", "run_id")))


def run_trend(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy and mean latency per run in time order, with the change from the run before."""
    runs = run_positions(load_table(spark, root, "run_records"))
    before = Window.orderBy("position")
    # A run without a timed case reports 0 seconds, which is no basis for a change.
    timed = F.when(F.col("n_timed") > 0, F.col("mean_seconds"))

    def change(value: Column) -> Column:
        return F.round(value - F.lag(value).over(before), 6)

    return _metrics(spark, root).join(runs, "run_id").select(
        "run_id", "position", "started_at", "n_cases", "accuracy_pct",
        change(F.col("accuracy_pct")).alias("accuracy_change"),
        "mean_seconds", change(timed).alias("mean_seconds_change"),
    )


def run_regressions(spark: SparkSession, root: str) -> DataFrame:
    """Cases that a run broke or fixed compared with the nearest earlier run that graded them."""
    runs = run_positions(load_table(spark, root, "run_records")).select("run_id", "position")
    history = Window.partitionBy("case_id").orderBy("position")
    record = F.struct("run_id", "is_correct", "pred_sql")
    return (
        upsert_run_records(spark, root).join(runs, "run_id")
        .withColumn("before", F.lag(record).over(history))
        .where(F.col("before").isNotNull() & (F.col("before.is_correct") != F.col("is_correct")))
        .select(
            "run_id", "case_id", F.col("before.run_id").alias("previous_run_id"),
            F.when(F.col("before.is_correct"), "broken").otherwise("fixed").alias("change"),
            "question", F.col("before.pred_sql").alias("previous_pred_sql"), "pred_sql",
        )
    )


def case_difficulty(spark: SparkSession, root: str) -> DataFrame:
    """Cases ranked by how often runs answered them correctly."""
    latest = upsert_run_records(spark, root)
    return (
        latest.groupBy("case_id")
        .agg(
            F.count_distinct("run_id").alias("n_runs"),
            F.count_if(F.col("is_success")).alias("n_success"),
            F.count_if(F.col("is_correct")).alias("n_correct"),
            F.max(F.struct("recorded_at", "question")).alias("last"),
        )
        .select(
            "case_id",
            "n_runs",
            "n_success",
            "n_correct",
            _pct(F.col("n_correct"), F.col("n_runs")).alias("correct_pct"),
            F.col("last.question").alias("question"),
        )
        .orderBy(F.col("correct_pct").asc(), F.col("case_id").asc())
    )


# --------------------------------------------------------------------------
# Stage timings
# --------------------------------------------------------------------------


def seconds_between(start: Column, end: Column) -> Column:
    """Seconds from ``start`` to ``end`` at microsecond precision; null if either is null."""
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / F.lit(1_000_000.0)


def latest_stages(spark: SparkSession, root: str) -> DataFrame:
    """One row per trace and stage of the question service: the one logged last."""
    return load_table(spark, root, "stage_events").groupBy("trace_id", "stage").agg(
        F.max(F.struct("logged_at", "stage_name", "run_started", "finished")).alias("e")
    ).select("trace_id", "stage", "e.stage_name", "e.run_started", "e.finished")


def stage_timings(spark: SparkSession, root: str) -> DataFrame:
    """How long each stage of each question run took, plus the run's total.

    Stage rows are first reduced to one per (trace, stage), the latest logged;
    a trace then has at most one row per stage, so the window over a trace is
    small whatever the input's skew.
    """
    stages = latest_stages(spark, root)
    by_stage = Window.partitionBy("trace_id").orderBy("stage")
    whole = Window.partitionBy("trace_id")
    previous = F.lag("finished").over(by_stage)
    is_lowest = F.lag("stage").over(by_stage).isNull()
    begun = F.min("run_started").over(whole)
    start = F.when(is_lowest, begun).otherwise(previous)
    return stages.select(
        "trace_id",
        "stage",
        "stage_name",
        seconds_between(start, F.col("finished")).alias("seconds"),
        seconds_between(begun, F.max("finished").over(whole)).alias("total_seconds"),
    )


def stage_latency_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per stage name: count, mean, min, max, median and share of all stage time."""
    timed = stage_timings(spark, root).where(F.col("seconds").isNotNull())
    per_stage = timed.groupBy("stage_name").agg(
        F.count(F.lit(1)).alias("n_traces"),
        F.avg("seconds").alias("mean_seconds"),
        F.min("seconds").alias("min_seconds"),
        F.max("seconds").alias("max_seconds"),
        F.sum("seconds").alias("stage_seconds"),
    )
    medians = exact_median(timed, ["stage_name"], "seconds").withColumnRenamed("median", "median_seconds")
    # One row per stage name: the share is taken over that small table.
    all_seconds = F.sum("stage_seconds").over(Window.partitionBy())
    return per_stage.join(medians, "stage_name", "left").select(
        "stage_name",
        "n_traces",
        "mean_seconds",
        "min_seconds",
        "max_seconds",
        "median_seconds",
        _pct(F.col("stage_seconds"), all_seconds).alias("share_pct"),
    )


# --------------------------------------------------------------------------
# The same results in DuckDB SQL, over views named like the tables. The text
# helpers below spell the column expressions above in DuckDB's dialect.
# --------------------------------------------------------------------------

def _duck_trim(x: str) -> str:
    return f"regexp_replace({x}, '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g')"


def _duck_clean(x: str, mode: str = "full") -> str:
    t = _duck_trim(f"coalesce({x}, '')")
    fenced = (
        f"CASE WHEN contains({t}, '```') THEN "
        + _duck_trim(
            f"array_to_string(list_filter(string_split_regex({t}, '\\r\\n|\\r|\\n'), "
            f"lambda l: NOT starts_with({_duck_trim('l')}, '```')), chr(10))"
        )
        + f" ELSE {t} END"
    )
    if mode == "fences":
        return fenced
    cut = f"CASE WHEN strpos(lower(f), 'select') > 0 THEN {_duck_trim('substr(f, strpos(lower(f), ' + chr(39) + 'select' + chr(39) + '))')} ELSE f END"
    semi = f"CASE WHEN ends_with(c, ';') THEN {_duck_trim('left(c, length(c) - 1)')} ELSE c END"
    return f"(SELECT {semi} FROM (SELECT {cut} AS c FROM (SELECT {fenced} AS f)))"


def _duck_marker(x: str) -> str:
    whens = " ".join(f"WHEN contains({x}, '{m}') THEN '{m}'" for m in ERROR_MARKERS)
    return f"CASE {whens} END"


CLEAN_SQL_TEXT_SQL = f"""
SELECT raw_sql, {_duck_clean('raw_sql')} AS cleaned FROM (SELECT DISTINCT sql AS raw_sql FROM attempts)
"""

FLAG_SELECT_SQL = f"""
SELECT raw_sql, starts_with(upper({_duck_clean('raw_sql')}), 'SELECT') AS is_select
FROM (SELECT DISTINCT sql AS raw_sql FROM attempts)
"""

CLASSIFY_ERRORS_SQL = f"""
SELECT output, coalesce({_duck_marker('output')} IS NOT NULL, false) AS has_error, {_duck_marker('output')} AS marker
FROM (SELECT DISTINCT output FROM attempts)
"""

_DISTINCT_ATTEMPTS = "a AS (SELECT DISTINCT * FROM attempts)"

FINAL_CANDIDATES_SQL = f"""
WITH {_DISTINCT_ATTEMPTS},
r AS (
  SELECT *,
    row_number() OVER (PARTITION BY run_id, case_id
                       ORDER BY ts DESC, attempt DESC, sql DESC NULLS LAST, output DESC NULLS LAST) AS rn,
    count(*) OVER (PARTITION BY run_id, case_id) AS n,
    bool_or(coalesce({_duck_marker('output')} IS NOT NULL, false)) OVER (PARTITION BY run_id, case_id) AS e
  FROM a)
SELECT run_id, case_id, attempt, ts, sql AS raw_sql, {_duck_clean('sql')} AS cleaned, n AS n_attempts, e AS had_error
FROM r WHERE rn = 1
"""

RETRY_ROLLUP_SQL = f"""
WITH {_DISTINCT_ATTEMPTS},
f AS (SELECT *, coalesce({_duck_marker('output')} IS NOT NULL, false) AS failed FROM a),
r AS (
  SELECT *,
    row_number() OVER (PARTITION BY run_id, case_id ORDER BY ts DESC, attempt DESC, failed DESC) AS rn,
    count(*) OVER (PARTITION BY run_id, case_id) AS n,
    count(*) FILTER (WHERE failed) OVER (PARTITION BY run_id, case_id) AS k
  FROM f)
SELECT run_id, case_id, n AS n_attempts, k AS retry_count, k > 0 AS had_initial_error, NOT failed AS final_ok
FROM r WHERE rn = 1
"""

ERROR_BREAKDOWN_SQL = f"""
WITH {_DISTINCT_ATTEMPTS}
SELECT run_id, coalesce({_duck_marker('output')}, 'none') AS marker,
       count(*) AS n_attempts, count(DISTINCT case_id) AS n_cases
FROM a GROUP BY ALL
"""

_LATEST_RECORDS = f"""
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT * EXCLUDE (id), {_duck_trim('id')} AS case_id,
      row_number() OVER (PARTITION BY run_id, {_duck_trim('id')}
                         ORDER BY recorded_at DESC, question DESC NULLS LAST, gold_sql DESC NULLS LAST,
                                  pred_sql DESC NULLS LAST, is_success DESC NULLS LAST, is_correct DESC NULLS LAST,
                                  time_seconds DESC NULLS LAST, answer DESC NULLS LAST) AS rn
    FROM run_records)
  WHERE rn = 1)"""

UPSERT_RUN_RECORDS_SQL = f"""
WITH {_LATEST_RECORDS}
SELECT run_id, case_id, question, gold_sql, pred_sql, is_success, is_correct, time_seconds, answer,
       pred_rows_preview, gold_rows_preview, had_initial_error, retry_count, repaired_correct, status, recorded_at
FROM latest
"""

RUN_METRICS_IN_DUCKDB = f"""
WITH {_LATEST_RECORDS},
m AS (
  SELECT run_id,
    count(*) AS n_cases,
    count(*) FILTER (WHERE is_success) AS n_success,
    count(*) FILTER (WHERE is_correct) AS n_correct,
    count(*) FILTER (WHERE status = 'success' AND coalesce({_duck_trim('pred_sql')}, '') <> '') AS n_answered_status,
    count(status) AS n_with_status,
    count(time_seconds) AS n_timed,
    coalesce(avg(time_seconds), 0.0) AS mean_seconds,
    coalesce(sum(time_seconds), 0.0) AS total_seconds,
    count(*) FILTER (WHERE had_initial_error) AS n_initial_error,
    count(*) FILTER (WHERE had_initial_error AND is_correct) AS n_repaired,
    count(*) FILTER (WHERE had_initial_error IS NULL) AS n_unknown
  FROM latest GROUP BY run_id)
SELECT *,
  100.0 * n_success / n_cases AS answer_rate_pct,
  100.0 * n_correct / n_cases AS accuracy_pct,
  CASE WHEN n_with_status > 0 THEN 100.0 * n_answered_status / n_cases END AS answer_rate_status_pct,
  CASE WHEN n_initial_error > 0 THEN 100.0 * n_repaired / n_initial_error ELSE 0.0 END AS self_correction_pct
FROM m
"""

ACCURACY_METRICS_SQL = f"""
SELECT run_id, n_cases, n_success, n_correct, answer_rate_pct, accuracy_pct, n_answered_status, answer_rate_status_pct
FROM ({RUN_METRICS_IN_DUCKDB})
"""

LATENCY_METRICS_SQL = f"SELECT run_id, n_timed, mean_seconds, total_seconds FROM ({RUN_METRICS_IN_DUCKDB})"

SELF_CORRECTION_RATE_SQL = (
    f"SELECT run_id, n_initial_error, n_repaired, n_unknown, self_correction_pct FROM ({RUN_METRICS_IN_DUCKDB})"
)

BENCHMARK_REPORT_SQL = f"""
SELECT run_id, n_cases, n_success, n_correct, answer_rate_pct, accuracy_pct, mean_seconds, total_seconds,
       n_initial_error, n_repaired, self_correction_pct
FROM ({RUN_METRICS_IN_DUCKDB})
"""

CASE_DIFFICULTY_SQL = f"""
WITH {_LATEST_RECORDS}
SELECT case_id, count(DISTINCT run_id) AS n_runs,
       count(*) FILTER (WHERE is_success) AS n_success,
       count(*) FILTER (WHERE is_correct) AS n_correct,
       100.0 * count(*) FILTER (WHERE is_correct) / count(DISTINCT run_id) AS correct_pct,
       arg_max(question, recorded_at) AS question
FROM latest GROUP BY case_id
"""

STAGE_TIMINGS_SQL = """
WITH s AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY trace_id, stage
                                 ORDER BY logged_at DESC, stage_name DESC NULLS LAST,
                                          run_started DESC NULLS LAST, finished DESC NULLS LAST) AS rn
    FROM stage_events)
  WHERE rn = 1),
w AS (
  SELECT *,
    CASE WHEN lag(stage) OVER (PARTITION BY trace_id ORDER BY stage) IS NULL
         THEN min(run_started) OVER (PARTITION BY trace_id)
         ELSE lag(finished) OVER (PARTITION BY trace_id ORDER BY stage) END AS start_at,
    min(run_started) OVER (PARTITION BY trace_id) AS trace_start,
    max(finished) OVER (PARTITION BY trace_id) AS trace_end
  FROM s)
SELECT trace_id, stage, stage_name,
       date_diff('microsecond', start_at, finished) / 1000000.0 AS seconds,
       date_diff('microsecond', trace_start, trace_end) / 1000000.0 AS total_seconds
FROM w
"""

STAGE_LATENCY_SUMMARY_SQL = f"""
WITH t AS (SELECT * FROM ({STAGE_TIMINGS_SQL}) WHERE seconds IS NOT NULL)
SELECT stage_name, count(*) AS n_traces, avg(seconds) AS mean_seconds, min(seconds) AS min_seconds,
       max(seconds) AS max_seconds, median(seconds) AS median_seconds,
       100.0 * sum(seconds) / (SELECT sum(seconds) FROM t) AS share_pct
FROM t GROUP BY stage_name
"""

ERROR_CONDITIONS_SQL = f"""
WITH {_DISTINCT_ATTEMPTS},
c AS (
  SELECT *, CASE WHEN regexp_extract(output, '{ERROR_CONDITION_PATTERN}', 1) <> ''
                  AND ({_duck_marker('output')} IS NOT NULL OR regexp_matches(output, '^{ERROR_CONDITION_PATTERN}'))
                 THEN regexp_extract(output, '{ERROR_CONDITION_PATTERN}', 1)
                 ELSE coalesce({_duck_marker('output')}, 'none') END AS condition
  FROM a)
SELECT run_id, condition, count(*) AS n_attempts, count(DISTINCT case_id) AS n_cases FROM c GROUP BY ALL
"""

REPAIR_TRANSITIONS_SQL = f"""
WITH {_DISTINCT_ATTEMPTS},
c AS (
  SELECT *, CASE WHEN regexp_extract(output, '{ERROR_CONDITION_PATTERN}', 1) <> ''
                  AND ({_duck_marker('output')} IS NOT NULL OR regexp_matches(output, '^{ERROR_CONDITION_PATTERN}'))
                 THEN regexp_extract(output, '{ERROR_CONDITION_PATTERN}', 1)
                 ELSE coalesce({_duck_marker('output')}, 'none') END AS condition
  FROM a),
r AS (
  SELECT run_id, case_id,
    first_value(condition) OVER (PARTITION BY run_id, case_id ORDER BY ts, attempt, condition) AS first_condition,
    first_value(condition) OVER (PARTITION BY run_id, case_id ORDER BY ts DESC, attempt DESC, condition DESC)
      AS final_condition
  FROM c)
SELECT first_condition, final_condition, count(*) AS n_cases, count(DISTINCT run_id) AS n_runs
FROM (SELECT DISTINCT run_id, case_id, first_condition, final_condition FROM r)
GROUP BY ALL
"""
