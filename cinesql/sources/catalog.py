"""The movie catalog: seven Parquet tables in the "silver" layer.

Tables are read lazily with ``spark.read.parquet`` so that Catalyst can push
filters and column pruning into every scan; nothing here collects data.
Each table lives at ``<root>/<name>.parquet`` (a file or a directory of part
files); ``root`` may be any Hadoop-compatible URI (local path, ``s3a://``,
``hdfs://``), with credentials supplied through the caller's ``fs.*`` settings.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinesql.session import parallel_map

# The seven catalog tables, in the order they are described and checked.
CATALOG_TABLES = (
    "movies",
    "actors",
    "directors",
    "movie_roles",
    "movies_genres",
    "movies_directors",
    "directors_genres",
)

# Categorical columns whose exact value domain is reported by value_domains.
CATEGORICAL_COLUMNS = (
    ("actors", "gender"),
    ("movies_genres", "genre"),
    ("directors_genres", "genre"),
)


def table_path(root: str, name: str) -> str:
    """Where table ``name`` is stored under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of the catalog (or of the benchmark logs) under ``root``."""
    return spark.read.parquet(table_path(root, name))


def register_catalog(spark: SparkSession, tables: dict[str, str]) -> list[str]:
    """Expose every ``name -> path`` entry as a temp view, replacing older views.

    Returns the registered names. Registration is lazy: only the Parquet
    footers are read.
    """
    for name, path in tables.items():
        spark.read.parquet(path).createOrReplaceTempView(name)
    return list(tables)


def register_directory(spark: SparkSession, root: str, names=CATALOG_TABLES) -> list[str]:
    """Register ``<root>/<name>.parquet`` for each catalog table name."""
    return register_catalog(spark, {n: table_path(root, n) for n in names})


def register_measured(spark: SparkSession, root: str, names=CATALOG_TABLES) -> list[str]:
    """Register the catalog under ``root`` together with row counts and column statistics.

    One pass over each table pays off when many statements follow: with
    :func:`cinesql.session.planned_by_cost` Spark knows how few rows a filter
    leaves, and joins those first instead of shuffling whole tables. The files
    stay where they are. A table that can't be measured is registered without.
    """
    register_directory(spark, root, names)

    def measure(name: str) -> None:
        table = f"measured_{name}_{uuid.uuid4().hex}"
        try:
            spark.catalog.createTable(table, path=table_path(root, name), source="parquet")
            spark.sql(f"ANALYZE TABLE {table} COMPUTE STATISTICS FOR ALL COLUMNS")
            spark.table(table).createOrReplaceTempView(name)  # keeps the statistics
        except Exception:  # damaged files fail only the statements that read them
            pass
        finally:
            spark.sql(f"DROP TABLE IF EXISTS {table}")  # the name alone: its files are external

    parallel_map(measure, names)
    return list(names)


_DESCRIBE_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("data_type", T.StringType()),
        T.StructField("nullable", T.BooleanType()),
        T.StructField("error", T.StringType()),
    ]
)


def describe_tables(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """One row per table and column, from the Parquet footers alone.

    A table that cannot be read gives one row with a non-empty error and
    does not stop the others. Only schemas reach the driver, never data;
    the footers of several tables are read at once.
    """

    def describe(item):
        name, path = item
        try:
            schema = spark.read.parquet(path).schema
        except Exception as exc:  # an unreadable table is reported, not raised
            return [(name, None, None, None, None, _error_text(exc))]
        return [(name, pos, f.name, f.dataType.simpleString(), True, None) for pos, f in enumerate(schema.fields, 1)]

    rows = [row for rows in parallel_map(describe, list(tables.items())) for row in rows]
    return spark.createDataFrame(rows, _DESCRIBE_SCHEMA)


def describe_catalog(spark: SparkSession, root: str) -> DataFrame:
    """List every column of the seven catalog tables with position and type."""
    return describe_tables(spark, {n: table_path(root, n) for n in CATALOG_TABLES})


def _error_text(exc: Exception) -> str:
    return str(exc).strip() or type(exc).__name__


def row_as_json(df: DataFrame) -> Column:
    """A JSON object text of the whole row, nulls written as ``null``.

    Columns must have distinct names; see :func:`rows_as_json` otherwise.
    """
    return F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]), {"ignoreNullFields": "false"})


def rows_as_json(df: DataFrame, name: str = "json") -> DataFrame:
    """One JSON object text per row, keyed by the column names in order.

    Works for results that repeat a column name (``SELECT id, m.id ...``):
    columns are addressed by position and keep their names as JSON keys.
    """
    names = df.columns
    renamed = df.toDF(*[f"_c{i}" for i in range(len(names))])
    fields = [F.col(f"_c{i}").alias(n) for i, n in enumerate(names)]
    return renamed.select(F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias(name))


_CHECK_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("sample", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)


def check_tables(spark: SparkSession, tables: dict[str, str], n: int = 5) -> DataFrame:
    """Row count and a small JSON sample of every table, one row per table.

    Tables are read side by side, each by jobs of its own, so one that can't
    be read, or only in part, gives an error row and the others are still
    checked. The driver receives a count and ``n`` rows of each.
    """
    def one(item: tuple[str, str]) -> tuple:
        name, path = item
        try:
            df = spark.read.parquet(path)
            # Reading the whole rows finds damage that a count from the footers would miss.
            rows = df.agg(F.count(F.lit(1)).alias("n"), F.max(F.xxhash64(*df.columns))).first().n
            sample = [r.j for r in rows_as_json(df.limit(n), "j").collect()]
            return name, rows, f"[{','.join(sample)}]", None
        except Exception as exc:  # an unreadable table is reported, not raised
            return name, None, None, _error_text(exc)

    return spark.createDataFrame(parallel_map(one, tables.items()), _CHECK_SCHEMA)


def dataset_check(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Count the rows of every catalog table and show a few sample rows of each."""
    return check_tables(spark, {t: table_path(root, t) for t in CATALOG_TABLES}, n)


def value_domains(spark: SparkSession, root: str, columns=CATEGORICAL_COLUMNS) -> DataFrame:
    """Exact distinct values of categorical columns with their row counts.

    Values compare exactly (case, blanks, invisible characters); null is a
    value of its own. Each column is a grouped count, which Spark combines
    map-side, so a hot value never gathers its rows in one task.
    """
    result = None
    for table, column in columns:
        part = (
            load_table(spark, root, table)
            .groupBy(F.col(column).alias("value"))
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.col("value").cast("string").alias("value"),
                "n_rows",
            )
        )
        result = part if result is None else result.unionByName(part)
    return result


# Bridge columns and the table whose ``id`` they refer to.
REFERENCES = (
    ("movie_roles", "actor_id", "actors"),
    ("movie_roles", "movie_id", "movies"),
    ("movies_genres", "movie_id", "movies"),
    ("movies_directors", "director_id", "directors"),
    ("movies_directors", "movie_id", "movies"),
    ("directors_genres", "director_id", "directors"),
)


def dangling_keys(spark: SparkSession, root: str, references=REFERENCES) -> DataFrame:
    """Per bridge column: rows, rows with a null key, and rows whose key matches no parent id.

    Each column is counted per key value first (map-side, so a key held by a
    large share of the rows becomes one row), and only those counts are
    joined to the parent ids.
    """
    result = None
    for table, column, parent in references:
        per_key = load_table(spark, root, table).groupBy(F.col(column).alias("key")).agg(F.count(F.lit(1)).alias("n"))
        # Parent ids are unique, so the left join adds at most one match per key.
        parents = load_table(spark, root, parent).select(F.col("id").alias("key"), F.lit(True).alias("found"))
        part = per_key.join(parents, "key", "left").agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"),
            F.coalesce(F.sum(F.when(F.col("key").isNull(), F.col("n"))), F.lit(0)).alias("n_null"),
            F.coalesce(F.sum(F.when(F.col("key").isNotNull() & F.col("found").isNull(), F.col("n"))), F.lit(0)).alias(
                "n_dangling"
            ),
        ).select(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.lit(parent).alias("parent_table"),
            F.col("n_rows").cast("long").alias("n_rows"),
            F.col("n_null").cast("long").alias("n_null"),
            F.col("n_dangling").cast("long").alias("n_dangling"),
        )
        result = part if result is None else result.unionByName(part)
    return result


def repeated_rows(spark: SparkSession, root: str, tables=CATALOG_TABLES) -> DataFrame:
    """Per table: rows, distinct rows, and rows that exactly repeat another.

    Identical rows are grouped (combined map-side, so a heavily repeated row
    is counted without gathering its copies in one task).
    """
    result = None
    for name in tables:
        df = load_table(spark, root, name)
        groups = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("n"))
        part = groups.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct")
        ).select(
            F.lit(name).alias("table_name"),
            "n_rows",
            "n_distinct",
            (F.col("n_rows") - F.col("n_distinct")).alias("n_repeated"),
        )
        result = part if result is None else result.unionByName(part)
    return result


# The same results in DuckDB SQL, over views named like the tables.
VALUE_DOMAINS_SQL = """
SELECT 'actors' AS table_name, 'gender' AS column_name, gender AS value, count(*) AS n_rows FROM actors GROUP BY gender
UNION ALL
SELECT 'movies_genres', 'genre', genre, count(*) FROM movies_genres GROUP BY genre
UNION ALL
SELECT 'directors_genres', 'genre', genre, count(*) FROM directors_genres GROUP BY genre
"""

DESCRIBE_CATALOG_SQL = """
SELECT table_name, CAST(ordinal_position AS INTEGER) AS position, column_name,
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'FLOAT' THEN 'float'
                      WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
                      WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END AS data_type,
       true AS nullable, CAST(NULL AS VARCHAR) AS error
FROM information_schema.columns
WHERE table_name IN ('movies', 'actors', 'directors', 'movie_roles', 'movies_genres', 'movies_directors',
                     'directors_genres')
"""

DANGLING_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, '{p}' AS parent_table, count(*) AS n_rows,
       count(*) FILTER (WHERE x.{c} IS NULL) AS n_null,
       count(*) FILTER (WHERE x.{c} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {p} y WHERE y.id = x.{c})) AS n_dangling
FROM {t} x"""
    for t, c, p in REFERENCES
)

REPEATED_ROWS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS n_distinct,
       (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS n_repeated"""
    for t in CATALOG_TABLES
)
