"""The canonical session table ("S") from the typed session Parquet file.

``load_sessions`` reads the session file, numbers records in file order,
turns missing markers and junk numbers into NULL and returns the 48
canonical columns. Everything downstream starts from it, so column pruning
and filter pushdown reach the Parquet scan through these projections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from xdrlens.functions.cells import number_sql, quote, session_time_sql, text_sql
from xdrlens.schema import CANONICAL_TYPES, RAW_PARQUET_NAMES, SESSION_COLUMNS


def with_file_position(df: DataFrame, name: str = "session_id") -> DataFrame:
    """Add the 0-based record position in file order (files in path order).

    Uses the Parquet reader's per-file row index plus per-file offsets, so no
    global window or single-task sort is needed. With several files, the
    offsets come from one small count per file (bounded by the file listing
    held by the driver) and are broadcast.
    """
    files = sorted(df.inputFiles())
    row_index = F.col("_metadata.row_index")
    if len(files) <= 1:
        return df.withColumn(name, row_index)
    counts = df.groupBy(F.col("_metadata.file_path").alias("_file")).count()
    w = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    # One row per input file: a window without partitioning is fine here.
    offsets = counts.select("_file", F.coalesce(F.sum("count").over(w), F.lit(0)).alias("_offset"))
    # The hidden metadata column is taken before the join, which hides it.
    return (
        df.withColumn("_file", F.col("_metadata.file_path"))
        .withColumn("_row", row_index)
        .join(F.broadcast(offsets), "_file")
        .withColumn(name, F.col("_offset") + F.col("_row"))
        .drop("_file", "_offset", "_row")
    )


def source_types(df: DataFrame) -> dict[str, str]:
    """Column name -> simple type name, read once (each schema access re-analyzes)."""
    return {f.name: f.dataType.simpleString() for f in df.schema.fields}


def canonical_cell(types: dict[str, str], canonical: str, source: str) -> str:
    """SQL expression typing one source column as its canonical column."""
    target = CANONICAL_TYPES[canonical]
    source_type = types[source]
    c = quote(source)
    if target == "string":
        text = c if source_type == "string" else f"CAST({c} AS STRING)"
        expr = text_sql(text)
    elif target == "timestamp_ntz":
        expr = f"CAST({c} AS TIMESTAMP_NTZ)" if source_type.startswith("timestamp") else session_time_sql(text_sql(c))
    else:
        expr = number_sql(c, "string" if source_type == "string" else "double")
    return f"{expr} AS {quote(canonical)}"


def read_raw_sessions(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def load_sessions(spark: SparkSession, path: str) -> DataFrame:
    """Canonical session table S: session_id plus the 47 typed columns."""
    raw = read_raw_sessions(spark, path)
    types = source_types(raw)
    raw = with_file_position(raw)
    cells = [canonical_cell(types, c, RAW_PARQUET_NAMES[c]) for c in SESSION_COLUMNS[1:]]
    return raw.selectExpr("session_id", *cells)


def scan_session_columns(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Session id plus only ``columns`` (canonical names), typed as in S.

    Fails with the missing and the available column names when the file lacks
    one of them, before any data is read.
    """
    raw = read_raw_sessions(spark, path)
    available = raw.columns
    wanted = {c: RAW_PARQUET_NAMES.get(c, c) for c in columns}
    missing = [c for c, src in wanted.items() if src not in available]
    if missing:
        raise ValueError(
            f"session file {path} lacks required columns {missing}; available columns: {available}"
        )
    types = source_types(raw)
    raw = with_file_position(raw)
    return raw.selectExpr("session_id", *[canonical_cell(types, c, wanted[c]) for c in columns])
