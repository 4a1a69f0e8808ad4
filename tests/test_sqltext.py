import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cinesql.functions.sqltext import clean_sql, error_marker, has_error, is_select

FIXTURES = [
    # raw text, cleaned (full), cleaned (fences), is_select (full)
    ("```sql\nSELECT 1;\n```", "SELECT 1", "SELECT 1;", True),
    ("    ```sql\n    SELECT a FROM t\n    ```", "SELECT a FROM t", "SELECT a FROM t", True),
    ("Here is the query:\n```\nselect x from t;\n```\nIt counts rows.", "select x from t;\nIt counts rows.", "Here is the query:\nselect x from t;\nIt counts rows.", True),
    ("The answer requires this SQL: SELECT COUNT(*) FROM actors", "SELECT COUNT(*) FROM actors", "The answer requires this SQL: SELECT COUNT(*) FROM actors", True),
    ("WITH t AS (SELECT 1) SELECT * FROM t", "SELECT 1) SELECT * FROM t", "WITH t AS (SELECT 1) SELECT * FROM t", True),
    ("\n\tSELECT 1;;  \n", "SELECT 1;", "SELECT 1;;", True),
    ("DROP TABLE movies;", "DROP TABLE movies", "DROP TABLE movies;", False),
    ("", "", "", False),
    (None, "", "", False),
    ("  \u3000 ", "", "", False),
    ("SELECTED 1", "SELECTED 1", "SELECTED 1", True),
    ("a\r\n```\r\nselect 2\r\n```", "select 2", "a\nselect 2", True),
]


@pytest.mark.parametrize("raw,full,fences,flag", FIXTURES)
def test_fixtures(spark, raw, full, fences, flag):
    df = spark.createDataFrame([(raw,)], "raw string")
    row = df.select(
        clean_sql(df.raw, "full").alias("full"),
        clean_sql(df.raw, "fences").alias("fences"),
        is_select(clean_sql(df.raw, "full")).alias("flag"),
    ).collect()[0]
    assert (row.full, row.fences, row.flag) == (full, fences, flag)


def test_unknown_mode_is_refused():
    with pytest.raises(ValueError):
        clean_sql(None, "prefix")


texts = st.lists(
    st.sampled_from(["```", "```sql", "SELECT", "select", ";", ";;", " ", "\n", "\t", "x", "WITH", "\r\n", "\xa0"]),
    max_size=12,
).map("".join)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(texts, min_size=1, max_size=12))
def test_laws(spark, raws):
    df = spark.createDataFrame([(r,) for r in raws], "raw string")
    out = df.select(
        clean_sql(df.raw, "full").alias("full"),
        clean_sql(df.raw, "fences").alias("fences"),
        clean_sql(clean_sql(df.raw, "fences"), "fences").alias("again"),
    )
    ws = " \t\n\r\u3000"
    for r in out.collect():
        assert r.full == r.full.strip(ws) and r.fences == r.fences.strip(ws)
        assert r.fences == r.again
        if r.full.endswith(";"):
            # the text just before one ';' was dropped: fences removed, cut at SELECT
            # ';;', or two ';' with only white space between them
            cut = r.fences.lower().find("select")
            before = r.fences[cut:].strip(ws) if cut >= 0 else r.fences
            assert before.endswith(";") and before[:-1].rstrip(ws + "\xa0").endswith(";")


def test_error_markers_in_list_order(spark):
    rows = [
        ("ParseException: [PARSE_SYNTAX_ERROR] ... SQL ERROR: x", "SQL ERROR"),
        ("AnalysisException: cannot resolve 'a'", "cannot resolve"),
        ("error: lower case is not a marker", None),
        ("[{'name': 'ERROR: in a title'}]", "ERROR:"),
        (None, None),
    ]
    df = spark.createDataFrame([(o,) for o, _ in rows], "output string")
    got = [(r.m, r.e) for r in df.select(error_marker(df.output).alias("m"), has_error(df.output).alias("e")).collect()]
    assert got == [(m, m is not None) for _, m in rows]
