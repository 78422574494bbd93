"""Report runs: several jobs over one loaded session table, in one go.

Each report parses its session input once into ``<out>/sessions`` (the
canonical table S), then runs its sections against that folder, so every
section reads the already typed columns it needs instead of re-parsing the
raw file. Each section is written as a Parquet table ``<out>/<section>``;
the report returns one row per written table with its row count and path.
``out`` defaults to a new folder under the session's checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from xdrlens.plans import engagement, experience, ingest, overview, profiling, satisfaction
from xdrlens.plans.common import LOADED_SESSIONS
from xdrlens.runtime import scratch_path

Section = tuple[str, Callable[[SparkSession, str], DataFrame]]

BATCH_SECTIONS: list[Section] = [
    ("clean_sessions", overview.clean_sessions),
    ("top_handsets", overview.top_handsets),
    ("top_manufacturers", overview.top_manufacturers),
    ("top_handsets_per_manufacturer", overview.top_handsets_per_manufacturer),
    ("user_overview", overview.user_overview),
    ("app_usage_summary", overview.app_usage_summary),
    ("user_engagement", engagement.user_engagement),
    ("top_users_per_metric", engagement.top_users_per_metric),
    ("engagement_clusters", engagement.engagement_clusters),
    ("engagement_cluster_stats", engagement.engagement_cluster_stats),
    ("elbow_sweep", engagement.elbow_sweep),
    ("user_experience", experience.user_experience),
    ("throughput_by_handset", experience.throughput_by_handset),
    ("retransmission_by_handset", experience.retransmission_by_handset),
    ("experience_cluster_stats", experience.experience_cluster_stats),
]

PROFILE_SECTIONS: list[Section] = [
    ("top_handsets", overview.top_handsets),
    ("top_manufacturers", overview.top_manufacturers),
    ("top_handsets_per_manufacturer", overview.top_handsets_per_manufacturer),
    ("user_behavior", overview.user_behavior),
    ("impute_mean", overview.impute_mean),
    ("outliers_clip_iqr", overview.outliers_clip_iqr),
    ("user_duration_deciles", profiling.user_duration_deciles),
    ("usage_by_duration_decile", profiling.usage_by_duration_decile),
    ("correlation_matrix", profiling.correlation_matrix),
    ("pca_variance", profiling.pca_variance),
    ("pca_loadings", profiling.pca_loadings),
]

ENGAGEMENT_SECTIONS: list[Section] = [
    ("user_engagement_http", engagement.user_engagement_http),
    ("top_users_per_metric", engagement.top_users_per_metric),
    ("engagement_clusters", engagement.engagement_clusters),
    ("engagement_cluster_stats", engagement.engagement_cluster_stats),
    ("silhouette_sweep", engagement.silhouette_sweep),
    ("top_users_per_app_direction", engagement.top_users_per_app_direction),
]

SATISFACTION_SECTIONS: list[Section] = [
    ("engagement_score", satisfaction.engagement_score),
    ("experience_score", satisfaction.experience_score),
    ("satisfaction_score", satisfaction.satisfaction_score),
    ("top_satisfied", satisfaction.top_satisfied),
    ("satisfaction_model", satisfaction.satisfaction_model),
    ("satisfaction_clusters", satisfaction.satisfaction_clusters),
]


def run_sections(spark: SparkSession, folder: str, out: str, sections: list[Section]) -> DataFrame:
    """Write each section computed over ``folder`` to ``out``; one summary row each."""
    written = []
    for name, job in sections:
        path = f"{out}/{name}"
        job(spark, folder).write.mode("overwrite").parquet(path)
        written.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(written, "section string, rows bigint, path string")


def _report(spark: SparkSession, data_dir: str, out: str | None, name: str, sections: list[Section]) -> DataFrame:
    out = (out or scratch_path(spark, name)).rstrip("/")
    overview.load_xdr_sessions(spark, data_dir, output=f"{out}/{LOADED_SESSIONS}")
    return run_sections(spark, out, out, sections)


def batch_report(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Load, clean, overview, engagement ranking and clusters, elbow sweep and
    experience aggregates of the folder's session file."""
    return _report(spark, data_dir, out, "batch-report", BATCH_SECTIONS)


def engagement_report(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """HTTP engagement per subscriber, top users, clusters with statistics,
    silhouette sweep and top users per application and direction."""
    return _report(spark, data_dir, out, "engagement-report", ENGAGEMENT_SECTIONS)


def satisfaction_report(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Engagement, experience and satisfaction scores, the ten most satisfied,
    the forest model's fit and the two satisfaction clusters."""
    return _report(spark, data_dir, out, "satisfaction-report", SATISFACTION_SECTIONS)


def profile_report(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Ingest the session table from the folder's SQL text dumps, then profile
    it: handset rankings, user totals, mean fill, IQR clipping, duration
    deciles, correlations and principal components."""
    out = (out or scratch_path(spark, "profile-report")).rstrip("/")
    ingest.dump_ingest(spark, data_dir, output=f"{out}/{LOADED_SESSIONS}")
    return run_sections(spark, out, out, PROFILE_SECTIONS)
