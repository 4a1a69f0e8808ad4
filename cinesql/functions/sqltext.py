"""Column expressions over model-written SQL and execution logs.

Everything here is a plain ``Column`` built from Spark's built-in functions,
so it runs inside whole-stage code generation on the executors and can be
applied to a table of any size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters, as one regex class usable by both Java and
# RE2: tab, LF, VT, FF, CR, space, NEL, NBSP, Ogham space, the U+2000..U+200A
# spaces, line and paragraph separators, narrow NBSP, medium math space and
# the ideographic space.
WHITE_SPACE = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

# Error markers the benchmark harness looks for in execution output, in the
# order they are tested. Matching is case-sensitive substring search.
ERROR_MARKERS = (
    "SQL ERROR",
    "ERROR:",
    "Table or view not found",
    "cannot resolve",
    "AnalysisException",
    "ParseException",
)

# The same characters as a list, for trimming.
WHITE_SPACE_CHARS = "\t\n\x0b\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"

FENCE = "```"

CLEAN_MODES = ("full", "fences")


def trim_ws(col: Column) -> Column:
    """Trim Unicode white space (newlines and tabs included) from both ends.

    The work grows with the length of the text, also for long runs of blanks.
    """
    return F.btrim(col, F.lit(WHITE_SPACE_CHARS))


def is_blank(col: Column) -> Column:
    """True for null, empty or all-white-space text."""
    return col.isNull() | (trim_ws(col) == "")


def strip_fences(col: Column) -> Column:
    """Drop Markdown fence lines when the text holds a fence anywhere.

    Lines split at ``\\n``, ``\\r\\n`` or ``\\r``; a line is a fence line when
    its trimmed content starts with three back-quotes. The rest is joined with
    ``\\n`` and trimmed.
    """
    lines = F.split(col, "\r\n|\r|\n")
    kept = F.filter(lines, lambda line: ~F.startswith(trim_ws(line), F.lit(FENCE)))
    return F.when(col.contains(FENCE), trim_ws(F.array_join(kept, "\n"))).otherwise(col)


def cut_to_select(col: Column) -> Column:
    """Keep the text from the first ``SELECT`` (any case, even inside a word)."""
    found = F.regexp_extract(col, "(?is)select.*", 0)
    return F.when(found != "", trim_ws(found)).otherwise(col)


def drop_one_semicolon(col: Column) -> Column:
    """Drop one trailing ``;`` and trim."""
    return F.when(col.endswith(";"), trim_ws(F.substring(col, F.lit(1), F.length(col) - 1))).otherwise(col)


def clean_sql(col: Column, mode: str = "full") -> Column:
    """Extract the bare statement from raw model output.

    Null or empty gives ``''``. The text is trimmed and fence lines are
    dropped; in mode ``'full'`` everything before the first ``SELECT`` and one
    trailing ``;`` are removed too. Mode ``'fences'`` stops after the fences.
    """
    if mode not in CLEAN_MODES:
        raise ValueError(f"mode must be one of {CLEAN_MODES}, got {mode!r}")
    text = strip_fences(trim_ws(F.coalesce(col, F.lit(""))))
    if mode == "fences":
        return text
    return drop_one_semicolon(cut_to_select(text))


def is_select(cleaned: Column) -> Column:
    """True when the cleaned statement, upper-cased, starts with ``SELECT``.

    This is the harness's admission test: a cheap prefix check that says
    nothing about whether the statement parses.
    """
    return F.upper(cleaned).startswith("SELECT")


def error_marker(output: Column) -> Column:
    """The first error marker (in list order) that occurs in ``output``, or null."""
    return F.coalesce(*[F.when(output.contains(m), F.lit(m)) for m in ERROR_MARKERS])


def has_error(output: Column) -> Column:
    """True when ``output`` contains any error marker; false for null output."""
    return F.coalesce(error_marker(output).isNotNull(), F.lit(False))
