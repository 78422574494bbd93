"""Locating the input tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from xdrlens.schema import SESSION_COLUMNS
from xdrlens.sources.xdr import load_sessions

# Folder of a data folder holding an already loaded canonical session table
# (written by a report run or by dump ingest); read instead of the raw file.
LOADED_SESSIONS = "sessions"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical session table S of a data folder.

    Read from the folder's loaded table ``sessions`` when there is one (so a
    multi-step run parses the raw file once), else typed from ``xdr_data``.
    """
    try:
        return spark.read.parquet(os.path.join(data_dir, LOADED_SESSIONS)).select(*SESSION_COLUMNS)
    except AnalysisException:
        return load_sessions(spark, table_path(data_dir, "xdr_data"))


# --- DuckDB expressions used by the reference SQL of the jobs ------------------
# They type raw session cells the way S does: the missing marker, NaN and text
# that is not a plain decimal number all become NULL.

_DECIMAL = r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"


def sql_text(col: str) -> str:
    return f"NULLIF({col}, '\\N')"


def sql_text_number(col: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({col}), '{_DECIMAL}') THEN TRY_CAST(trim({col}) AS DOUBLE) END"


def sql_double(col: str) -> str:
    return f"CASE WHEN isfinite({col}) OR isinf({col}) THEN {col} END"


def sql_app_bytes(app: str) -> str:
    """Lenient DL + UL bytes of one application (NULLs read as 0)."""
    return f"COALESCE({sql_double(app + '_dl_bytes')}, 0) + COALESCE({sql_double(app + '_ul_bytes')}, 0)"
