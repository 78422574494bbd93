"""Jobs that follow subscribers: usage profile, time online, handsets over time and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from xdrlens.operators import binning, clean, ml, usage
from xdrlens.operators.correlation import correlation_matrix
from xdrlens.operators.timelines import merge_intervals, unchanged_runs
from xdrlens.plans.common import sessions, table_path
from xdrlens.plans.network import distinct_sessions, from_micros, opening, session_spans
from xdrlens.plans.profiling import BEHAVIOR_MEASURES, DECILE_LABELS, PCA_FEATURES
from xdrlens.plans.streams import incremental_session_load
from xdrlens.runtime import materialize, scratch_path
from xdrlens.sources.xdr import read_raw_sessions

CLIPPED_MEASURES = ["sessions", "total_duration_ms", "total_bytes"]


def profile_tables(users: DataFrame) -> dict[str, DataFrame]:
    """Profile of subscriber totals (see ``usage.user_behavior``) after clipping outliers.

    ``profile`` has a row per subscriber with volume decile and two principal
    components. ``correlations`` compares the five measures, ``volume_boxes``
    describes the volume within each decile, and ``components`` says how much
    of the variance the two components explain.
    """
    totals = users.select("msisdn", *[F.col(c).cast("double").alias(c) for c in BEHAVIOR_MEASURES])
    clipped = materialize(clean.outliers_clip_iqr(materialize(totals), CLIPPED_MEASURES))
    binned = binning.quantile_bins(clipped, "total_bytes", 10, "decile", DECILE_LABELS)
    z_names = [f"z_{c}" for c in PCA_FEATURES]
    kept = ["msisdn", *BEHAVIOR_MEASURES, "decile"]
    z = ml.standardize(binned, PCA_FEATURES, z_names, keep=kept)
    values, vectors = ml.principal_components(z, z_names)
    total = float(values.sum()) or 1.0
    return {
        "profile": ml.project(z, z_names, vectors, 2, kept).select(*kept, "pc1", "pc2"),
        "correlations": correlation_matrix(clipped, BEHAVIOR_MEASURES),
        "volume_boxes": binning.box_stats(binned, "decile", "total_bytes"),
        "components": users.sparkSession.createDataFrame(
            [(i + 1, float(values[i] / total)) for i in range(2)], "component int, explained_ratio double"),
    }


def subscriber_profile(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write all tables of the profile to ``out`` (a new folder by default) and return the one by subscriber."""
    out = out or scratch_path(spark, "subscriber-profile")
    for name, table in profile_tables(usage.user_behavior(sessions(spark, data_dir))).items():
        table.write.parquet(f"{out}/{name}")
    return spark.read.parquet(f"{out}/profile")


def periods_online(s: DataFrame) -> DataFrame:
    """Continuous periods in which a subscriber has a session open, from distinct session records."""
    traffic = F.coalesce("total_dl_bytes", F.lit(0.0)) + F.coalesce("total_ul_bytes", F.lit(0.0))
    spans = session_spans(
        s.where("msisdn IS NOT NULL"), F.col("msisdn"), F.lit(1).cast("long").alias("sessions"), traffic.alias("traffic_bytes"))
    return merge_intervals(spans, "msisdn", ["sessions", "traffic_bytes"]).select(
        "msisdn", from_micros("opens").alias("online_from"), from_micros("closes").alias("online_to"), "sessions", "traffic_bytes")


def online_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each subscriber was online, counting time with several open sessions once."""
    columns = ["msisdn", "start_ts", "start_ms", "dur_ms", "total_dl_bytes", "total_ul_bytes"]
    return periods_online(distinct_sessions(read_raw_sessions(spark, table_path(data_dir, "xdr_data")), columns))


def handset_periods(s: DataFrame) -> DataFrame:
    """A subscriber's handsets one after the other, each valid until the next one's first record."""
    known = s.where("msisdn IS NOT NULL AND start_ts IS NOT NULL AND handset_type IS NOT NULL")
    runs = unchanged_runs(known.select("msisdn", "handset_type", opening().alias("at"), F.col("session_id").alias("tie")), "msisdn", "handset_type")
    order = Window.partitionBy("msisdn").orderBy("at", "tie")
    numbered = runs.withColumn("period_no", F.row_number().over(order).cast("long")).withColumn("next", F.lead("at").over(order))
    return numbered.select(
        "msisdn", "period_no", "handset_type", from_micros("at").alias("valid_from"), from_micros("next").alias("valid_to"),
        F.col("records").alias("sessions"))


def handset_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who changed device, when, and from which to which; records delivered again count once."""
    return handset_periods(incremental_session_load(spark, data_dir))


def cohort_retention(s: DataFrame) -> DataFrame:
    """Per week of a subscriber's first record, how many are active in that and each later week.

    Weeks start on the weekday of the earliest record. A subscriber is reduced
    to the set of their active weeks before anything is shuffled.
    """
    seen = s.where("msisdn IS NOT NULL AND start_ts IS NOT NULL").select("msisdn", F.to_date("start_ts").alias("day"))
    span = seen.agg(F.min("day").alias("first"), F.max("day").alias("last")).first()
    first, last = (F.lit(span[c]).cast("date") for c in ("first", "last"))
    week_of = lambda day: F.floor(F.date_diff(day, first) / 7).cast("int")
    users = seen.groupBy("msisdn").agg(F.collect_set(week_of(F.col("day"))).alias("weeks"))
    active = users.select(F.array_min("weeks").alias("cohort"), F.explode("weeks").alias("week")).groupBy("cohort", "week").agg(
        F.count("*").alias("active"))
    # One row per pair of weeks from here on.
    sizes = active.where("week = cohort").select("cohort", F.col("active").alias("subscribers"))
    grid = sizes.select("*", F.explode(F.sequence("cohort", week_of(last))).alias("week"))
    count = F.coalesce("active", F.lit(0).cast("long"))
    return grid.join(active, ["cohort", "week"], "left").select(
        F.date_add(first, F.col("cohort") * 7).alias("cohort_start"), (F.col("week") - F.col("cohort")).alias("weeks_after"),
        "subscribers", count.alias("active"), (count / F.col("subscribers")).alias("retention"),
        (F.date_add(first, F.col("week") * 7 + 6) <= last).alias("is_complete"))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the subscribers who were first seen in a week stay active."""
    return cohort_retention(sessions(spark, data_dir))
