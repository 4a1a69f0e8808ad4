"""URL filter: host and path rules, and a tree of path templates for the rest.

Paths are generalised per host: segments that look like identifiers become
wildcards, and the segments left are the branches of a tree. Pages that a rule
decides are the labelled examples. Sibling branches with a similar share of
blocked examples are merged and judged together; a merged branch is rejected
when its smoothed share is high. A page that no rule decides gets the verdict
of the deepest branch on its path that holds examples. Where there is none it
is allowed, so nothing is held against sections without examples.

Only counts per template are aggregated, and only rejected templates are
joined back to the pages.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesql.llm.tables import read_table

# (verdict, host and path prefix); the longest rule that fits wins.
RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
# A segment with a digit, or a long one, is an identifier rather than a section of a site.
_IDENTIFIER = r"[0-9]|^.{25,}$"
DEPTH = 3


def url_host(url: Column) -> Column:
    """The host with A-Z lower-cased; empty without one."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """The path with its leading slash; empty without one."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 2)


def fitting_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """A struct of ``rule`` and ``verdict`` for the longest rule that fits, else null."""
    out = None
    for verdict, rule in sorted(rules, key=lambda r: (-len(r[1]), r[1])):
        name, slash, prefix = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + prefix)
        found = F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        out = F.when(fits, found) if out is None else out.when(fits, found)
    return out if out is not None else F.lit(None).cast("struct<rule:string,verdict:string>")


def _template(path: Column) -> Column:
    """The first segments of a path, with identifiers as ``*`` and anything deeper as ``**``."""
    parts = F.split(path, "/")
    shaped = F.transform(F.slice(parts, 2, DEPTH), lambda s: F.when(s.rlike(_IDENTIFIER), "*").otherwise(s))
    return F.concat(shaped, F.when(F.size(parts) > DEPTH + 1, F.array(F.lit("**"))).otherwise(F.array().cast("array<string>")))


def _branches(templates: DataFrame) -> DataFrame:
    """``templates`` repeated for each ``branch`` on their path, from the first segment on."""
    depths = F.when(F.size("template") > 0, F.sequence(F.lit(1), F.size("template")))
    return templates.select("*", F.explode(F.transform(depths, lambda n: F.slice("template", F.lit(1), n))).alias("branch"))


def rejected_templates(pages: DataFrame, weight: float = 5.0, min_purity: float = 0.8) -> DataFrame:
    """``(host, template)`` of the pages to reject, from ``pages(host, template, blocked)``.

    ``blocked`` is 1 or 0 for labelled pages and null for others. ``weight``
    is the number of imagined examples, half of them blocked, that smooth a
    share; a branch is rejected from ``min_purity`` on.
    """
    def purity(blocked: Column, labelled: Column) -> Column:
        return (blocked + weight / 2) / (labelled + weight)

    templates = pages.groupBy("host", "template").agg(F.count("blocked").alias("labelled"), F.sum("blocked").alias("blocked"))
    # Siblings are alike if their shares lie in the same fifth.
    siblings = ["host", "parent", "alike"]
    branches = (
        _branches(templates.where("labelled > 0")).groupBy("host", "branch")
        .agg(F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked"))
        .withColumn("parent", F.slice("branch", F.lit(1), F.size("branch") - 1))
        .withColumn("alike", F.floor(5 * purity(F.col("blocked"), F.col("labelled"))))
    )
    merged = branches.groupBy(*siblings).agg((purity(F.sum("blocked"), F.sum("labelled")) >= min_purity).alias("rejected"))
    verdicts = branches.join(merged, siblings).select("host", "branch", "rejected")
    deepest = F.max(F.struct(F.size("branch").alias("depth"), "rejected"))
    return (
        _branches(templates.select("host", "template")).join(verdicts, ["host", "branch"])
        .groupBy("host", "template").agg(deepest.alias("deepest")).where("deepest.rejected").select("host", "template")
    )


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """One row per row of ``pages(page_id, url)``: ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    A null url, or one without ``://``, has an empty host and path and is
    allowed unless a rule or template says otherwise. Other columns are ignored.
    """
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = parts.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules)).select(
        "page_id", "host", "path", "fit.rule", "fit.verdict", _template(F.col("path")).alias("template"))
    examples = judged.select("host", "template", (F.col("verdict") == "block").cast("int").alias("blocked"))
    rejected = rejected_templates(examples).withColumn("rejected", F.lit(True))
    return judged.join(rejected, ["host", "template"], "left").select(
        "page_id", "host", "path", "rule",
        F.coalesce("verdict", F.when(F.col("rejected"), "block").otherwise("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on the url of every page."""
    return judge_urls(read_table(spark, root, "pages"))
