"""Parsers of raw inputs: cells, SQL text dumps and CSV lines, over small
inputs built here (the dump and CSV lines are made up for the tests)."""

import os
import datetime

import pytest

from xdrlens.functions.cells import number_sql, session_time_sql, text_sql


def test_number_cells(spark):
    cells = ["42", "42.0", " 42 ", "NaN", "-", "n/a", "1.2.3", "", "\\N", None, "-1e3", ".5"]
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "i int, c string")
    got = [r["v"] for r in df.selectExpr("i", f"{number_sql('c')} AS v").orderBy("i").collect()]
    assert got == [42.0, 42.0, 42.0, None, None, None, None, None, None, None, -1000.0, 0.5]


def test_nan_doubles_become_null(spark):
    df = spark.createDataFrame([(1, float("nan")), (2, 3.5), (3, None)], "i int, d double")
    got = [r["v"] for r in df.selectExpr("i", f"{number_sql('d', 'double')} AS v").orderBy("i").collect()]
    assert got == [None, 3.5, None]


def test_text_marker_and_session_time(spark):
    df = spark.createDataFrame(
        [(1, "\\N", "4/1/2026 10:00"), (2, "abc", "4/31/2026 10:00"), (3, " x ", "junk"), (4, None, " 12/9/2026 7:05 ")],
        "i int, t string, s string")
    rows = df.selectExpr("i", f"{text_sql('t')} AS t", f"{session_time_sql('s')} AS s").orderBy("i").collect()
    assert [r["t"] for r in rows] == [None, "abc", " x ", None]
    assert [r["s"] for r in rows] == [datetime.datetime(2026, 4, 1, 10, 0), None, None,
                                      datetime.datetime(2026, 12, 9, 7, 5)]


DUMP = [
    "-- made-up dump for the test",
    "SET client_encoding = 'UTF8';",
    "CREATE TABLE public.xdr_data (",
    '    "Bearer Id" double precision,',
    '    "Handset Type" text,',
    '    "Say ""hi""" text',
    ");",
    "CREATE TABLE public.xdr_data_old (",
    '    "Other" text',
    ");",
    'COPY public.xdr_data ("Bearer Id", "Handset Type", "Say ""hi""") FROM stdin;',
    "1\tPhone A\tx",
    "2\t\\N\ttab\\there",
    "",
    "3\tback\\\\slash\t",
    "\\.",
    'COPY public.xdr_data_old ("Other") FROM stdin;',
    "not mine",
    "\\.",
]


@pytest.fixture()
def dump_lines(spark):
    rows = [("dumps/a.sql", i + 1, t) for i, t in enumerate(DUMP)]
    rows += [("exports/x.csv", 1, "COPY public.xdr_data (")]
    return spark.createDataFrame(rows, "file string, line_no long, text string")


def test_session_positions_follow_file_order(spark, tmp_path):
    from xdrlens.sources.xdr import with_file_position
    for i in range(3):
        spark.createDataFrame([(f"f{i}", j) for j in range(4 + i)], "f string, j int").coalesce(1) \
            .write.parquet(str(tmp_path / f"part{i}"))
    df = spark.read.parquet(*[str(tmp_path / f"part{i}") for i in range(3)])
    got = sorted((r["session_id"], r["f"], r["j"]) for r in with_file_position(df).collect())
    assert [g[0] for g in got] == list(range(4 + 5 + 6))
    assert [(g[1], g[2]) for g in got] == [(f"f{i}", j) for i in range(3) for j in range(4 + i)]
