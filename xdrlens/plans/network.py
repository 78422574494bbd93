"""Jobs on the network's load and health over time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from xdrlens.operators.concurrency import HOUR_MICROS, hourly_peaks
from xdrlens.plans.common import sessions, table_path
from xdrlens.schema import NETWORK_COLUMNS
from xdrlens.sources.xdr import read_raw_sessions, source_types
from xdrlens.streaming.sessions import RAW_COLUMNS, fingerprint, typed_cells

# The source caps durations at a day less a millisecond.
LONGEST_SESSION_MS = 86_399_999
# Hours further from the usual value than this many deviations stand out.
UNUSUAL_DEVIATIONS = 3

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def micros(time: str) -> Column:
    """Microseconds from 1970 to a zone-free time, as written."""
    return F.expr(f"CAST(1000000 * CAST(CAST({time} - {_EPOCH} AS INTERVAL SECOND) AS DECIMAL(18, 6)) AS BIGINT)")


def clock_hour(time: str) -> Column:
    """Whole hours from 1970 to a zone-free time."""
    return F.floor(micros(time) / HOUR_MICROS)


def from_micros(value: str) -> Column:
    """The zone-free time so many microseconds after 1970."""
    return F.expr(f"{_EPOCH} + make_dt_interval(0, 0, 0, {value} / 1000000BD)")


def distinct_sessions(raw: DataFrame, columns: Sequence[str] = ("start_ts", "start_ms", "dur_ms")) -> DataFrame:
    """``columns`` of every distinct session record. Repeated deliveries of a record count once."""
    cells = raw.select(*fingerprint(RAW_COLUMNS), *RAW_COLUMNS).selectExpr("_fp1", "_fp2", *typed_cells(source_types(raw)))
    return cells.groupBy("_fp1", "_fp2").agg(*[F.first(c).alias(c) for c in columns])


def opening() -> Column:
    """The moment a session opens, from ``start_ts`` and ``start_ms``, in microseconds from 1970."""
    return micros("start_ts") + F.round(F.coalesce("start_ms", F.lit(0.0)) * 1000).cast("long")


def session_spans(s: DataFrame, *keep: Column) -> DataFrame:
    """``keep`` and the moments ``opens`` and ``closes`` of sessions with a start and a duration."""
    lasts = F.round(F.least("dur_ms", F.lit(float(LONGEST_SESSION_MS))) * 1000).cast("long")
    return s.where("start_ts IS NOT NULL AND dur_ms > 0").select(*keep, opening().alias("opens"), (opening() + lasts).alias("closes"))


def session_peaks(s: DataFrame) -> DataFrame:
    """Per hour, the largest number of sessions open at one moment, from ``start_ts``, ``start_ms`` and ``dur_ms``."""
    return hourly_peaks(session_spans(s)).select(
        from_micros("hour").alias("hour_start"), "opened", F.col("peak").alias("peak_sessions"), from_micros("peak_at").alias("peak_at"))


def peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest moment of every hour, for planning capacity."""
    return session_peaks(distinct_sessions(read_raw_sessions(spark, table_path(data_dir, "xdr_data"))))


def unusual_hours(s: DataFrame) -> DataFrame:
    """Hourly means of the network measurements against what is usual at that time of day.

    The baseline of an hour are all hours with the same hour of day, itself
    included, each weighing the same. A single hour has no spread and is
    never unusual. Missing measurements are left out, not filled.
    """
    timed = s.where("start_ts IS NOT NULL").withColumn("hour", clock_hour("start_ts"))
    wide = timed.groupBy("hour").agg(*[f for c in NETWORK_COLUMNS for f in (F.count(c).alias(f"{c}_n"), F.avg(c).alias(f"{c}_v"))])
    measures = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(f"{c}_n").alias("sessions"), F.col(f"{c}_v").alias("value")) for c in NETWORK_COLUMNS])
    hourly = wide.select("hour", F.explode(measures).alias("m")).select("hour", "m.*").where("sessions > 0")
    same_time = Window.partitionBy("measure", F.pmod("hour", F.lit(24)))
    rated = hourly.withColumn("usual", F.avg("value").over(same_time)).withColumn("spread", F.stddev_samp("value").over(same_time))
    far = F.abs(F.col("value") - F.col("usual")) > UNUSUAL_DEVIATIONS * F.col("spread")
    return rated.select(
        from_micros(f"(hour * {HOUR_MICROS})").alias("hour_start"), "measure", "sessions", "value", "usual", "spread",
        F.coalesce(far, F.lit(False)).alias("is_anomaly"))


def network_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours in which the network did not measure as it usually does at that time."""
    return unusual_hours(sessions(spark, data_dir))
