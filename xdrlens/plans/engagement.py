"""Engagement jobs: who uses the network most, and which segments they form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xdrlens.functions.arith import sum_or_zero
from xdrlens.operators import ml, usage
from xdrlens.operators.ranking import top_n, top_n_per_group
from xdrlens.plans.common import sessions, sql_double, sql_text, sql_text_number
from xdrlens.runtime import materialize
from xdrlens.schema import APP_KEYS, APPS_WITHOUT_OTHER, DIRECTIONS, app_col

ENGAGEMENT_FEATURES = ["sessions", "total_minutes", "total_traffic_bytes"]
ENGAGEMENT_Z = ["z_sessions", "z_total_minutes", "z_total_traffic"]
HTTP_FEATURES = ["session_frequency", "duration_ms", "total_traffic_bytes"]


def user_engagement_http(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.user_engagement_http(sessions(spark, data_dir))


def user_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.user_engagement(sessions(spark, data_dir))


def user_app_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.user_app_traffic(sessions(spark, data_dir))


def top_users(spark: SparkSession, data_dir: str, metric: str = "total_traffic_bytes", n: int = 10) -> DataFrame:
    users = usage.user_engagement_http(sessions(spark, data_dir))
    ranked = top_n(users, [F.desc(metric), F.asc("msisdn")], n)
    return ranked.select("rank", "msisdn", "session_frequency", "duration_ms", "download_bytes", "upload_bytes",
                         "total_traffic_bytes")


def _long(df: DataFrame, columns: list[str], name: str, value: str, names: list[str] | None = None) -> DataFrame:
    names = names or columns
    entries = [F.struct(F.lit(n).alias(name), F.col(c).cast("double").alias(value)) for c, n in zip(columns, names)]
    return df.select("msisdn", F.explode(F.array(*entries)).alias("_e")).select("msisdn", f"_e.{name}", f"_e.{value}")


def top_users_per_metric(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    users = usage.user_engagement(sessions(spark, data_dir))
    long = _long(users, ENGAGEMENT_FEATURES, "metric", "value")
    ranked = top_n_per_group(long, ["metric"], [F.desc("value"), F.asc("msisdn")], n)
    return ranked.select("metric", "rank", "msisdn", "value")


def top_users_per_http_metric(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Independent top-``n`` lists by session frequency, duration and HTTP traffic, from one aggregation."""
    users = usage.user_engagement_http(sessions(spark, data_dir))
    ranked = top_n_per_group(_long(users, HTTP_FEATURES, "metric", "value"), ["metric"], [F.desc("value"), F.asc("msisdn")], n)
    return ranked.select("metric", "rank", "msisdn", "value")


def top_users_per_app(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    users = usage.user_app_traffic(sessions(spark, data_dir))
    long = _long(users, [f"{a}_bytes" for a in APP_KEYS], "app", "bytes", APP_KEYS)
    ranked = top_n_per_group(long, ["app"], [F.desc("bytes"), F.asc("msisdn")], n)
    return ranked.select("app", "rank", "msisdn", "bytes")


def top_users_per_app_direction(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Independent top-``n`` lists for six apps times two directions."""
    s = usage.with_subscriber(sessions(spark, data_dir))
    pairs = [(a, d) for a in APPS_WITHOUT_OTHER for d in DIRECTIONS]
    users = s.groupBy("msisdn").agg(*[sum_or_zero(app_col(a, d)).alias(f"{a}__{d}") for a, d in pairs])
    entries = [F.struct(F.lit(a).alias("app"), F.lit(d).alias("direction"), F.col(f"{a}__{d}").alias("bytes"))
               for a, d in pairs]
    long = users.select("msisdn", F.explode(F.array(*entries)).alias("e")).select("msisdn", "e.*")
    ranked = top_n_per_group(long, ["app", "direction"], [F.desc("bytes"), F.asc("msisdn")], n)
    return ranked.select("app", "direction", "rank", "msisdn", "bytes")


def top_app_directions(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Largest app-direction byte totals over all sessions, in GiB."""
    s = sessions(spark, data_dir)
    pairs = [(a, d) for a in APPS_WITHOUT_OTHER for d in DIRECTIONS]
    one = s.agg(*[sum_or_zero(app_col(a, d)).alias(f"{a}__{d}") for a, d in pairs])
    entries = [F.struct(F.lit(a).alias("app"), F.lit(d).alias("direction"), F.col(f"{a}__{d}").alias("bytes"))
               for a, d in pairs]
    long = one.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
    ranked = top_n(long, [F.desc("bytes"), F.asc("app"), F.asc("direction")], n)
    return ranked.select("rank", "app", "direction", (F.col("bytes") / float(1024 ** 3)).alias("gib"))


def engagement_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    users = usage.user_engagement(sessions(spark, data_dir))
    return users.agg(
        F.count("*").alias("users"),
        F.bround(F.avg("sessions"), 2).alias("avg_sessions"),
        F.bround(F.avg("total_minutes"), 2).alias("avg_total_minutes"),
        F.bround(F.avg(F.col("total_traffic_bytes") / 1e6), 2).alias("avg_total_mb"),
    )


# --- standardisation and clustering -------------------------------------------

def engagement_zscores(users: DataFrame) -> DataFrame:
    return ml.standardize(users, ENGAGEMENT_FEATURES, ENGAGEMENT_Z, keep=["msisdn"])


def engagement_z(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialized z-scores of engagement; iterative fits read them many times."""
    return materialize(engagement_zscores(usage.user_engagement(sessions(spark, data_dir))))


def user_engagement_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement_zscores(usage.user_engagement(sessions(spark, data_dir)))


def cluster_engagement(z: DataFrame, k: int = 3) -> ml.Clustering:
    return ml.kmeans(z, ENGAGEMENT_Z, k)


def engagement_clusters(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    return cluster_engagement(engagement_z(spark, data_dir), k).assigned.select("msisdn", "cluster")


def cluster_stats(clusters: DataFrame, users: DataFrame) -> DataFrame:
    """Per cluster size and min, max, mean, sum of unscaled engagement."""
    joined = clusters.select("msisdn", "cluster").join(users, "msisdn")
    aggs = [F.count("*").alias("users")]
    for src, name in zip(ENGAGEMENT_FEATURES, ["sessions", "minutes", "traffic"]):
        x = F.col(src).cast("double")
        aggs += [F.min(x).alias(f"{name}_min"), F.max(x).alias(f"{name}_max"),
                 F.avg(x).alias(f"{name}_mean"), F.sum(x).alias(f"{name}_sum")]
    return joined.groupBy("cluster").agg(*aggs)


def engagement_cluster_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    users = usage.user_engagement(sessions(spark, data_dir))
    z = materialize(engagement_zscores(users))
    return cluster_stats(cluster_engagement(z).assigned, users)


def inertia_sweep(z: DataFrame, features: list[str], ks: range) -> list[tuple[int, float, ml.Clustering | None]]:
    """Inertia for each k; all k > 1 are fitted together, one pass per Lloyd step."""
    points = ml.feature_points(z, features)
    n = points.count()
    fitted = ml.kmeans_sweep(z, features, [k for k in ks if 1 < k <= n], points=points)
    out = []
    for k in ks:
        if k > n:
            break
        if k == 1:
            out.append((1, ml.total_sum_of_squares(points, features), None))
        elif k in fitted:
            out.append((k, fitted[k].inertia, fitted[k]))
    return out


def elbow_rows(z: DataFrame) -> list[tuple[int, float, bool]]:
    sweep = inertia_sweep(z, ENGAGEMENT_Z, range(1, 11))
    ks = [k for k, _, _ in sweep]
    inertias = [i for _, i, _ in sweep]
    elbow = ml.find_elbow(ks, inertias)
    return [(k, float(i), k == elbow) for k, i in zip(ks, inertias)]


def elbow_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = elbow_rows(engagement_z(spark, data_dir))
    return spark.createDataFrame(rows, "k int, inertia double, is_elbow boolean")


def clusters_at_elbow(spark: SparkSession, data_dir: str) -> DataFrame:
    z = engagement_z(spark, data_dir)
    flagged = [k for k, _, e in elbow_rows(z) if e]
    k = flagged[0] if flagged else 3
    return cluster_engagement(z, k).assigned.select("msisdn", F.lit(k).alias("k"), "cluster")


def silhouette_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inertia and mean Euclidean silhouette for k = 2..10 on HTTP engagement."""
    users = usage.user_engagement_http(sessions(spark, data_dir))
    z = materialize(ml.standardize(users, HTTP_FEATURES, ENGAGEMENT_Z, keep=["msisdn"]))
    points = ml.feature_points(z, ENGAGEMENT_Z)
    n = points.count()
    fitted = ml.kmeans_sweep(z, ENGAGEMENT_Z, [k for k in range(2, 11) if k < n], points=points)
    scores = ml.silhouettes(points, ENGAGEMENT_Z, fitted)
    rows = [(k, c.inertia, scores[k]) for k, c in sorted(fitted.items())]
    return spark.createDataFrame(rows, "k int, inertia double, silhouette double")


ENGAGEMENT_KPIS_SQL = f"""
WITH s AS (
  SELECT {sql_text("msisdn")} AS msisdn, {sql_text("bearer_id")} AS bearer_id, {sql_double("dur_ms")} AS dur_ms,
         COALESCE({sql_text_number("http_dl_bytes")}, 0) + COALESCE({sql_text_number("http_ul_bytes")}, 0)
         + {" + ".join(f"COALESCE({sql_double(f'{a}_{d}_bytes')}, 0)" for a in APP_KEYS for d in ("dl", "ul"))} AS traffic
  FROM xdr_data),
u AS (
  SELECT msisdn, COUNT(bearer_id) AS sessions, COALESCE(SUM(dur_ms / 60000.0), 0) AS total_minutes,
         COALESCE(SUM(traffic), 0) AS total_traffic_bytes
  FROM s WHERE msisdn IS NOT NULL GROUP BY msisdn)
SELECT COUNT(*) AS users, round_even(AVG(sessions), 2) AS avg_sessions,
       round_even(AVG(total_minutes), 2) AS avg_total_minutes,
       round_even(AVG(total_traffic_bytes / 1e6), 2) AS avg_total_mb
FROM u
"""
