"""Quality rules: base counts per document and a likelihood-ratio test of its wording.

Words and pairs of neighbouring words are hashed into a fixed number of
buckets. Two smoothed multinomials over these buckets are estimated, one from
trusted documents and one from the whole corpus; a document's score is the
mean log ratio of the two over its words and pairs. The same threshold holds
for every document, so a verdict never depends on chance or on the order of
rows. All of it is Spark columns: both multinomials have one row per bucket
and reach the documents as one array.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesql.llm.columns import let, rolling_hashes, word_hashes
from cinesql.llm.tables import read_table

BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
REPEAT_WINDOW = 8
BUCKETS = 1 << 14
MIN_RATIO = -0.07
PRIOR = 8.0


def blank_split(text: Column) -> Column:
    """The words of a text between blanks; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS), "")


def repeated_words(runs: Column, window: int = REPEAT_WINDOW) -> Column:
    """How many words lie in a run of ``window`` words that the text holds more than once.

    ``runs`` has a hash for each run, by its first word.
    """

    def covered(sorted_runs: Column) -> Column:
        # Equal runs are neighbours once sorted by hash; their places, in order, cover the words.
        def repeats(run: Column, i: Column) -> Column:
            before = F.get(sorted_runs, i - 1)["run"] == run["run"]
            after = F.get(sorted_runs, i + 1)["run"] == run["run"]
            return F.coalesce(before, F.lit(False)) | F.coalesce(after, F.lit(False))

        places = F.array_sort(F.transform(F.filter(sorted_runs, repeats), lambda r: r["at"]))
        start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("words"))
        return F.aggregate(
            places, start,
            lambda acc, at: F.struct(
                (at + window).alias("end"),
                (acc["words"] + at + window - F.greatest(at, acc["end"])).alias("words")),
            lambda acc: acc["words"],
        )

    return let(runs, lambda runs: F.when(
        F.size(F.array_distinct(runs)) == F.size(runs), F.lit(0)
    ).otherwise(let(
        F.array_sort(F.transform(runs, lambda r, i: F.struct(r.alias("run"), i.alias("at")))), covered)))


def _base_counts(text: Column, words: Column, pairs: Column) -> list[Column]:
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return [
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(rolling_hashes(pairs, REPEAT_WINDOW, 2)).cast("long").alias("n_repeat_words"),
    ]


def bucket_counts(texts: DataFrame, buckets: int) -> DataFrame:
    """``(bucket, n)`` over the words and word pairs of ``texts(text)``."""
    grams = let(word_hashes(blank_split(F.col("text"))), lambda h: F.concat(h, rolling_hashes(h, 2)))
    return (
        texts.select(F.explode(grams).alias("gram"))
        .groupBy(F.pmod("gram", F.lit(buckets)).cast("int").alias("bucket"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def log_ratios(trusted: DataFrame, corpus: DataFrame, buckets: int = BUCKETS) -> list[float]:
    """Per bucket the log of its smoothed share among trusted texts over that in the corpus.

    Both tables hold ``text``. The driver receives ``buckets`` numbers,
    however large the corpus is. Each bucket gets PRIOR counts more among the
    trusted texts, and as many times more in the corpus as that is larger, so
    rare wording and small corpora give ratios near 0.
    """
    def shares(counts: DataFrame, name: str) -> DataFrame:
        return counts.select("bucket", F.col("n").alias(name))

    every = corpus.sparkSession.range(buckets).select(F.col("id").cast("int").alias("bucket"))
    both = (
        every.join(shares(bucket_counts(trusted, buckets), "trusted"), "bucket", "left")
        .join(shares(bucket_counts(corpus, buckets), "corpus"), "bucket", "left")
        .fillna(0, ["trusted", "corpus"])
    )
    rows = both.collect()
    n_trusted, n_corpus = sum(r.trusted for r in rows), sum(r.corpus for r in rows)
    if not n_trusted or not n_corpus:
        return [0.0] * buckets
    out = [0.0] * buckets
    times = n_corpus / n_trusted
    for r in rows:
        out[r.bucket] = math.log((r.trusted + PRIOR) * times / (r.corpus + PRIOR * times))
    return out


def trusted_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts of all documents labelled as good.

    The ids of the good ones go to all tasks, so that no text is moved.
    """
    good = labels.where(F.col("quality") == 1).select("doc_id").distinct()
    return docs.select("doc_id", "text").join(F.broadcast(good), "doc_id", "left_semi").select("text")


def ratio_array(ratios: list[float]) -> Column:
    """The ratios as one constant array column."""
    return F.split(F.lit(",".join(map(repr, ratios))), ",").cast("array<double>")


def quality_columns(text: Column, ratios: list[float], min_ratio: float = MIN_RATIO) -> Column:
    """A struct of the base counts, ``ratio``, ``base_failed`` and ``kept`` for one text.

    ``ratios`` holds one log ratio per bucket.
    """
    buckets = F.lit(len(ratios))
    ratios = ratio_array(ratios)

    def judged(words: Column) -> Column:
        def total(grams: Column) -> Column:
            return F.aggregate(
                grams, F.lit(0.0), lambda acc, g: acc + F.get(ratios, F.pmod(g, buckets).cast("int")))

        def counted(hashes: Column, pairs: Column) -> Column:
            n = F.greatest(F.size(hashes) + F.size(pairs), F.lit(1))
            return F.struct(*_base_counts(text, words, pairs), ((total(hashes) + total(pairs)) / n).alias("ratio"))

        return let(word_hashes(words), lambda h: let(rolling_hashes(h, 2), lambda p: counted(h, p)))

    def verdict(x: Column) -> Column:
        failed = (x["n_words"] < 20) | (100 * x["n_repeat_words"] > 30 * x["n_words"])
        return F.struct(
            *[x[c].alias(c) for c in
              ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "ratio")],
            failed.alias("base_failed"), (~failed & (x["ratio"] >= min_ratio)).alias("kept"),
        )

    return let(let(blank_split(text), judged), verdict)


def with_quality(docs: DataFrame, ratios: list[float], min_ratio: float = MIN_RATIO) -> DataFrame:
    """``docs`` with the struct column ``quality_rules`` (see ``quality_columns``)."""
    return docs.withColumn("quality_rules", quality_columns(F.col("text"), ratios, min_ratio))


def quality_rules(docs: DataFrame, labels: DataFrame, min_ratio: float = MIN_RATIO) -> DataFrame:
    """One row per row of ``docs(doc_id, text)`` with its counts and verdict.

    A null text has no words and fails. ``labels(doc_id, quality)`` names the
    trusted documents; without any, all ratios are 0 and the base rules decide.
    """
    ratios = log_ratios(trusted_texts(docs, labels), docs.select("text"))
    return with_quality(docs.select("doc_id", "text"), ratios, min_ratio).select("doc_id", "quality_rules.*")


def keep_by_rules(docs: DataFrame, labels: DataFrame, min_ratio: float = MIN_RATIO) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns."""
    ratios = log_ratios(trusted_texts(docs, labels), docs.select("text"))
    return docs.where(quality_columns(docs["text"], ratios, min_ratio)["kept"])


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality rules over every document."""
    return quality_rules(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
