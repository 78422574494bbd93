"""Streaming jobs over the session file of a data folder.

The file stream source needs a folder or a glob; a single session file is
read through a glob that matches only itself. Each run takes fresh output
and checkpoint folders under the session's checkpoint folder unless given;
passing the same folders again resumes the earlier run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from xdrlens.operators.lateness import lateness_by_clock_hour
from xdrlens.plans.common import sessions, table_path
from xdrlens.runtime import scratch_path
from xdrlens.streaming import sessions as stream


def single_file_glob(path: str) -> str:
    """A glob matching exactly ``path`` (last character as a one-letter class)."""
    return f"{path[:-1]}[{path[-1]}]"


def session_source(data_dir: str) -> str:
    return single_file_glob(table_path(data_dir, "xdr_data"))


def incremental_session_load(spark: SparkSession, data_dir: str, target: str | None = None,
                             checkpoint: str | None = None) -> DataFrame:
    target = target or scratch_path(spark, "incremental-sessions")
    checkpoint = checkpoint or f"{target}/_checkpoint"
    return stream.run_incremental_load(spark, session_source(data_dir), target, checkpoint)


def hourly_usage_stream(spark: SparkSession, data_dir: str, target: str | None = None,
                        checkpoint: str | None = None) -> DataFrame:
    target = target or scratch_path(spark, "hourly-usage")
    checkpoint = checkpoint or f"{target}_checkpoint"
    return stream.run_hourly_usage(spark, session_source(data_dir), target, checkpoint)


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late session records arrive, per hour of the stream's clock.

    Records are taken in file order, the order the streaming jobs read them;
    the clock is the latest start time read so far. Per clock hour: records,
    records whose start time lies behind the clock, their share and the
    largest lag in seconds. With a watermark delay of at least the largest
    lag over all hours, ``hourly_usage_stream`` drops no record, however the
    records are cut into micro-batches.
    """
    s = sessions(spark, data_dir).select("session_id", "start_ts")
    return lateness_by_clock_hour(s, "session_id", "start_ts")
