"""Stored values that questions mention, so that SQL filters can name them exactly.

Each question is cut into words and single other characters. Its runs of
such tokens are looked up among the stored values with one equi-join, so the
catalog isn't searched per question and no word, however common, draws values
that only begin with it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesql.functions.sqltext import WHITE_SPACE
from cinesql.sources.cases import read_cases
from cinesql.sources.catalog import CATALOG_TABLES, load_table

_TOKEN = r"[\p{L}\p{N}]+|(?s:.)"
_WORD = r"^[\p{L}\p{N}]"


def comparable(text: Column) -> Column:
    """Lower-cased, with each run of white space as one blank and none at the ends."""
    return F.btrim(F.regexp_replace(F.lower(text), f"{WHITE_SPACE}+", " "), F.lit(" "))


def _tokens(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_TOKEN), F.lit(0))


def stored_values(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct value of the catalog's text columns with ``table_name``, ``column_name`` and ``n_rows``."""
    parts = []
    for name in CATALOG_TABLES:
        table = load_table(spark, root, name)
        for column in [c for c, kind in table.dtypes if kind == "string"]:
            parts.append(table.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), "value", "n_rows"))
    return reduce(DataFrame.unionByName, parts)


def mentions(questions: DataFrame, lengths: DataFrame) -> DataFrame:
    """``questions`` with ``mention``: each distinct text in them that a value could equal.

    That is a run of tokens with no letter or digit directly before or after
    it. ``lengths`` has one row and column: the numbers of tokens that values
    have. No other runs are built.
    """
    rows = questions.select("*", _tokens(comparable(F.col("question"))).alias("_t"), lengths.scalar().alias("_sizes"))
    rows = rows.select("*", F.posexplode("_t").alias("_i", "_first"))

    def word(i: Column) -> Column:
        return F.coalesce(F.get("_t", i).rlike(_WORD), F.lit(False))

    rows = rows.where((F.col("_first") != " ") & ~word(F.when(F.col("_i") > 0, F.col("_i") - 1).otherwise(F.size("_t"))))
    rows = rows.withColumn("_n", F.explode("_sizes"))
    end = F.col("_i") + F.col("_n")
    rows = rows.where((end <= F.size("_t")) & ~word(end))
    return rows.select(*questions.columns, F.array_join(F.slice("_t", F.col("_i") + 1, F.col("_n")), "").alias("mention")).distinct()


def link_values(spark: SparkSession, root: str) -> DataFrame:
    """The stored values that each benchmark question mentions, exactly as stored, and how many rows hold them.

    Letter case and the amount of white space don't matter; accents and
    punctuation do. Mentions may overlap.
    """
    values = stored_values(spark, root).withColumn("mention", comparable(F.col("value"))).where("mention != ''")
    lengths = values.agg(F.collect_set(F.size(_tokens(F.col("mention")))).alias("sizes"))
    questions = read_cases(spark, root).select("case_id", "question").distinct()
    return mentions(questions, lengths).join(values, "mention").select(
        "case_id", "question", "table_name", "column_name", "value", "n_rows")
