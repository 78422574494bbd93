"""Structured Streaming jobs over arriving session records.

Both jobs read the typed session files of a landing folder as a file stream
(new files are picked up in name order) and keep their progress in a
checkpoint folder, so a stopped job resumes where it left off.

``IncrementalSessionLoad`` appends each distinct record once to a session
table. Records are identified by a 128-bit fingerprint of their 47 source
cells (two independent 64-bit hashes; Spark's hashes treat every NaN alike
and -0.0 as 0.0). Each micro-batch is written under its batch id, and a small
ledger entry is written last as the batch's commit mark: a batch replayed
after a failure overwrites its own partial output, and a batch already in
the ledger is skipped, so the table never loses or repeats a record.

``hourly_usage_updates`` is a windowed streaming aggregation: re-deliveries
are dropped in the state store within the lateness bound, and every trigger
writes the windows it changed, keyed by batch id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from xdrlens.schema import APP_KEYS, RAW_PARQUET_NAMES, SESSION_COLUMNS, app_col
from xdrlens.sources.xdr import canonical_cell, source_types

RAW_COLUMNS = [RAW_PARQUET_NAMES[c] for c in SESSION_COLUMNS[1:]]
LATENESS = "3 days"


def session_file_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    """Raw session records of ``source`` (a folder or glob of Parquet files)
    as a stream, with each record's file and row index within the file."""
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source).select(
        *RAW_COLUMNS, F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")
    )


def fingerprint(columns: list[str]) -> list[Column]:
    """Two independent 64-bit hashes of ``columns`` (a 128-bit record key).

    Spark's hashes skip NULLs, so the places of the NULLs are hashed as well.
    """
    cells = [F.col(f"`{c}`") for c in columns]
    nulls = F.concat(*[F.when(c.isNull(), "1").otherwise("0") for c in cells])
    return [F.xxhash64(nulls, *cells).alias("_fp1"), F.xxhash64(F.lit("record"), nulls, *cells).alias("_fp2")]


def typed_cells(types: dict[str, str]) -> list[str]:
    """SQL of the 47 canonical columns from the raw session cells."""
    return [canonical_cell(types, c, RAW_PARQUET_NAMES[c]) for c in SESSION_COLUMNS[1:]]


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


class IncrementalSessionLoad:
    """``foreachBatch`` sink appending distinct session records to a table.

    ``target`` holds two folders, each partitioned by ``batch_id``:
    ``sessions`` (the canonical table plus each record's fingerprint) and
    ``ledger`` (raw and kept row counts; the commit mark of a batch).
    ``session_id`` is a record's 0-based position over all arrived records,
    files in arrival order, of its first delivery.
    """

    def __init__(self, target: str, types: dict[str, str]):
        self.target = target.rstrip("/")
        self.types = types
        self.sessions = f"{self.target}/sessions"
        self.ledger = f"{self.target}/ledger"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ledger = _read_or_none(spark, self.ledger)
        offset = 0
        if ledger is not None:
            if ledger.where(F.col("batch_id") == batch_id).limit(1).count():
                return
            # One row per committed batch.
            offset = ledger.where(F.col("batch_id") < batch_id).agg(F.sum("raw_rows")).first()[0] or 0

        # Files of one trigger are bounded by maxFilesPerTrigger: one count each.
        counts = sorted((r["_file"], r["n"]) for r in batch.groupBy("_file").agg(F.count("*").alias("n")).collect())
        starts, running = [], offset
        for path, n in counts:
            starts.append((path, running))
            running += n
        if not starts:
            return
        file_start = spark.createDataFrame(starts, "_file string, _start long")
        positioned = (
            batch.join(F.broadcast(file_start), "_file")
            .select("*", (F.col("_start") + F.col("_row")).alias("session_id"), *fingerprint(RAW_COLUMNS))
        )
        # First delivery within the batch: a partial-then-final min per key, then
        # a join on (key, position), which is unique even for a very hot key.
        firsts = positioned.groupBy("_fp1", "_fp2").agg(F.min("session_id").alias("session_id"))
        first_rows = positioned.join(firsts, ["_fp1", "_fp2", "session_id"], "left_semi")
        loaded = _read_or_none(spark, self.sessions) if ledger is not None else None
        if loaded is not None:
            # Only the two key columns of earlier batches are read.
            earlier = loaded.where(F.col("batch_id") < batch_id).select("_fp1", "_fp2")
            first_rows = first_rows.join(earlier, ["_fp1", "_fp2"], "left_anti")
        kept = first_rows.selectExpr("session_id", *typed_cells(self.types), "_fp1", "_fp2")
        part = f"batch_id={batch_id}"
        kept.write.mode("overwrite").parquet(f"{self.sessions}/{part}")
        kept_rows = spark.read.parquet(f"{self.sessions}/{part}").count()
        spark.createDataFrame(
            [(running - offset, kept_rows)], "raw_rows long, kept_rows long"
        ).write.mode("overwrite").parquet(f"{self.ledger}/{part}")


def run_incremental_load(spark: SparkSession, source: str, target: str, checkpoint: str,
                         files_per_trigger: int | None = None) -> DataFrame:
    """Load every record that has arrived in ``source`` and stop; resumable.

    Returns the session table at ``target`` after the run.
    """
    types = source_types(spark.read.parquet(source))
    sink = IncrementalSessionLoad(target, types)
    query = (
        session_file_stream(spark, source, files_per_trigger).writeStream
        .foreachBatch(sink).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return read_session_table(spark, target)


def read_session_table(spark: SparkSession, target: str) -> DataFrame:
    """The appended session table (canonical columns) of an incremental load."""
    return spark.read.parquet(f"{target.rstrip('/')}/sessions").select(*SESSION_COLUMNS)


# --- hourly application usage --------------------------------------------------

def hourly_usage_updates(raw: DataFrame, types: dict[str, str], lateness: str = LATENESS) -> DataFrame:
    """Streaming (window_start, app, sessions, bytes) over raw session records.

    Hour windows are wall-clock hours of ``start_ts``; the watermark runs on
    the same wall clock read as UTC. Re-deliveries carry the event time of
    their first delivery, so deduplicating on (fingerprint, event time)
    keeps the state bounded by the lateness allowed.
    """
    start = canonical_cell(types, "start_ts", RAW_PARQUET_NAMES["start_ts"])
    byte_cells = [canonical_cell(types, app_col(a, d), RAW_PARQUET_NAMES[app_col(a, d)])
                  for a in APP_KEYS for d in ("dl", "ul")]
    typed = raw.select(*fingerprint(RAW_COLUMNS), *RAW_COLUMNS).selectExpr("_fp1", "_fp2", start, *byte_cells)
    events = (
        typed.where(F.col("start_ts").isNotNull())
        .withColumn("_event", F.timestamp_seconds(F.unix_timestamp("start_ts")))
        .withWatermark("_event", lateness)
        .dropDuplicates(["_fp1", "_fp2", "_event"])
    )
    per_app = F.array(*[
        F.struct(F.lit(a).alias("app"),
                 (F.coalesce(F.col(app_col(a, "dl")), F.lit(0.0))
                  + F.coalesce(F.col(app_col(a, "ul")), F.lit(0.0))).alias("bytes"))
        for a in APP_KEYS
    ])
    long = events.select("_event", F.date_trunc("HOUR", "start_ts").alias("window_start"),
                         F.explode(per_app).alias("e"))
    return (
        long.groupBy(F.window("_event", "1 hour"), "window_start", F.col("e.app").alias("app"))
        .agg(F.count("*").alias("sessions"), F.sum("e.bytes").alias("bytes"))
        .select(F.col("window_start").cast("timestamp_ntz").alias("window_start"), "app", "sessions", "bytes")
    )


class WindowUpdates:
    """``foreachBatch`` sink writing each trigger's changed windows under its
    batch id; a replayed batch overwrites its own folder."""

    def __init__(self, target: str):
        self.target = target.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.target}/batch_id={batch_id}")


def read_window_table(spark: SparkSession, target: str) -> DataFrame:
    """Current value of every window: its row from the latest batch."""
    updates = spark.read.parquet(target)
    latest = updates.groupBy("window_start", "app").agg(
        F.max_by(F.struct("sessions", "bytes"), "batch_id").alias("v")
    )
    return latest.select("window_start", "app", "v.sessions", "v.bytes")


def run_hourly_usage(spark: SparkSession, source: str, target: str, checkpoint: str,
                     files_per_trigger: int | None = None, lateness: str = LATENESS) -> DataFrame:
    """Fold every arrived record of ``source`` into the hourly table and stop."""
    types = source_types(spark.read.parquet(source))
    query = (
        hourly_usage_updates(session_file_stream(spark, source, files_per_trigger), types, lateness)
        .writeStream.outputMode("update").foreachBatch(WindowUpdates(target))
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return read_window_table(spark, target)
