"""Experience jobs: retransmission, latency and throughput per user and handset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from xdrlens.operators import clean, ml, usage
from xdrlens.operators.ranking import mode_per_group
from xdrlens.plans.common import sessions, sql_double, sql_text, sql_text_number
from xdrlens.runtime import broadcast_if_small, materialize
from xdrlens.schema import NETWORK_COLUMNS

PROXY_FEATURES = ["retrans_dl_bytes", "retrans_ul_bytes", "rtt_dl_ms", "rtt_ul_ms", "tp_dl_bps", "tp_ul_bps"]
COMBINED_MEANS = ["mean_retrans_bytes", "mean_rtt_ms", "mean_tp_kbps"]
SEGMENT_NAMES = ["optimal", "average", "challenged"]
EXPERIENCE_FEATURES = ["retrans_ratio", "mean_rtt_ms", "handset_tp_dl_kbps"]


def per_handset(s: DataFrame, measure: str, mean_col: str, std_col: str) -> DataFrame:
    """Per handset type mean and sample deviation of a session measure, ranked."""
    per = s.where(F.col("handset_type").isNotNull()).groupBy("handset_type").agg(
        F.count(measure).alias("sessions"), F.avg(measure).alias(mean_col), F.stddev_samp(measure).alias(std_col)
    )
    # One row per handset type, a catalogue-sized set.
    order = Window.orderBy(F.desc_nulls_last(mean_col), F.asc("handset_type"))
    return per.withColumn("rank", F.row_number().over(order).cast("int"))


def throughput_by_handset(spark: SparkSession, data_dir: str) -> DataFrame:
    return per_handset(sessions(spark, data_dir), "tp_dl_kbps", "mean_tp_dl_kbps", "std_tp_dl_kbps")


def retransmission_by_handset(spark: SparkSession, data_dir: str) -> DataFrame:
    return per_handset(sessions(spark, data_dir), "tcp_dl_retrans_bytes", "mean_retrans_dl_bytes", "std_retrans_dl_bytes")


def experience_per_user(s: DataFrame) -> DataFrame:
    """Per user means of mean-filled network metrics and first record's handset."""
    filled = clean.impute_mode(clean.impute_mean(s, NETWORK_COLUMNS), ["handset_type"])
    return usage.with_subscriber(filled).groupBy("msisdn").agg(
        F.min_by("handset_type", "session_id").alias("handset_type"), *[F.avg(c).alias(c) for c in NETWORK_COLUMNS]
    )


def user_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    return experience_per_user(sessions(spark, data_dir))


def preview_users(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return user_experience(spark, data_dir).orderBy("msisdn").limit(n)


def combined_means(filled: DataFrame) -> DataFrame:
    """Per user mean retransmission, round trip and throughput, both directions added."""
    return usage.with_subscriber(filled).groupBy("msisdn").agg(
        F.avg(F.col("tcp_dl_retrans_bytes") + F.col("tcp_ul_retrans_bytes")).alias("mean_retrans_bytes"),
        F.avg(F.col("rtt_dl_ms") + F.col("rtt_ul_ms")).alias("mean_rtt_ms"),
        F.avg(F.col("tp_dl_kbps") + F.col("tp_ul_kbps")).alias("mean_tp_kbps"),
    )


def user_experience_combined(spark: SparkSession, data_dir: str) -> DataFrame:
    s = sessions(spark, data_dir)
    means = combined_means(clean.impute_mean(s, NETWORK_COLUMNS))
    handset = mode_per_group(usage.with_subscriber(s), ["msisdn"], "handset_type")
    return means.join(handset, "msisdn", "left").select(
        "msisdn", "handset_type", "mean_retrans_bytes", "mean_rtt_ms", "mean_tp_kbps"
    )


def user_tcp_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.user_tcp_metrics(sessions(spark, data_dir))


def features_per_user(s: DataFrame) -> DataFrame:
    """Retransmission ratio, mean RTT and handset throughput per user, mean-filled."""
    tcp = usage.user_tcp_metrics(s)
    handset = experience_per_user(s).select("msisdn", "handset_type")
    tp = per_handset(s, "tp_dl_kbps", "mean_tp_dl_kbps", "std").select(
        "handset_type", F.col("mean_tp_dl_kbps").alias("handset_tp_dl_kbps")
    )
    users = usage.with_subscriber(s).select("msisdn").distinct()
    joined = (
        users.join(tcp, "msisdn", "left")
        .join(handset, "msisdn", "left")
        .join(broadcast_if_small(tp), "handset_type", "left")
        .select("msisdn", *EXPERIENCE_FEATURES)
    )
    joined = materialize(joined)
    return clean.impute_mean(joined, EXPERIENCE_FEATURES)


def experience_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features_per_user(sessions(spark, data_dir))


def proxy_z(s: DataFrame) -> DataFrame:
    proxy = usage.session_proxy_metrics(s)
    return materialize(ml.standardize(proxy, PROXY_FEATURES, PROXY_FEATURES, keep=["session_id"]))


def experience_clusters(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    z = proxy_z(sessions(spark, data_dir))
    return ml.kmeans(z, PROXY_FEATURES, k).assigned.select("session_id", "cluster")


def experience_cluster_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    s = sessions(spark, data_dir)
    clusters = ml.kmeans(proxy_z(s), PROXY_FEATURES, 3).assigned.select("session_id", "cluster")
    joined = clusters.join(usage.session_proxy_metrics(s), "session_id")
    aggs = [F.count("*").alias("sessions")]
    for c in ["retrans_dl_bytes", "rtt_dl_ms", "tp_dl_bps"]:
        aggs += [F.avg(c).alias(f"mean_{c}"), F.stddev_samp(c).alias(f"std_{c}")]
    return joined.groupBy("cluster").agg(*aggs)


def segment_users(s: DataFrame) -> DataFrame:
    """Users in three segments of network experience, from measured values without their outliers.

    k-means on the z-scores of ``COMBINED_MEANS``. Segments are numbered from the
    centre with little retransmission and delay and much throughput.
    """
    filled = materialize(clean.impute_mean(s.select("msisdn", *NETWORK_COLUMNS), NETWORK_COLUMNS))
    users = combined_means(clean.outliers_replace_iqr(filled, NETWORK_COLUMNS))
    z_names = [f"z_{c}" for c in COMBINED_MEANS]
    z = materialize(ml.standardize(materialize(users), COMBINED_MEANS, z_names, keep=["msisdn", *COMBINED_MEANS]))
    found = ml.kmeans(z, z_names, len(SEGMENT_NAMES))
    order = (found.centres @ [1, 1, -1]).argsort().tolist()
    segment = F.get(F.array(*[F.lit(order.index(j)) for j in range(len(order))]), "cluster")
    return found.assigned.select(
        "msisdn", *COMBINED_MEANS, segment.alias("segment"), F.get(F.array(*[F.lit(n) for n in SEGMENT_NAMES]), segment).alias("label"))


def experience_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which users have an optimal, an average or a challenged network experience."""
    return segment_users(sessions(spark, data_dir))


# Reference SQL over the raw session table (\N marks missing text, NaN
# missing doubles).
THROUGHPUT_BY_HANDSET_SQL = r"""
WITH s AS (
  SELECT NULLIF(handset_type, '\N') AS handset_type,
         CASE WHEN isfinite(tp_dl_kbps) OR isinf(tp_dl_kbps) THEN tp_dl_kbps END AS tp
  FROM xdr_data)
SELECT handset_type, COUNT(tp) AS sessions, AVG(tp) AS mean_tp_dl_kbps, STDDEV_SAMP(tp) AS std_tp_dl_kbps,
       CAST(ROW_NUMBER() OVER (ORDER BY AVG(tp) DESC NULLS LAST, handset_type) AS INTEGER) AS "rank"
FROM s WHERE handset_type IS NOT NULL
GROUP BY handset_type
"""


RETRANSMISSION_BY_HANDSET_SQL = f"""
WITH s AS (
  SELECT {sql_text("handset_type")} AS handset_type, {sql_text_number("tcp_dl_retrans_bytes")} AS r
  FROM xdr_data)
SELECT handset_type, COUNT(r) AS sessions, AVG(r) AS mean_retrans_dl_bytes, STDDEV_SAMP(r) AS std_retrans_dl_bytes,
       CAST(ROW_NUMBER() OVER (ORDER BY AVG(r) DESC NULLS LAST, handset_type) AS INTEGER) AS "rank"
FROM s WHERE handset_type IS NOT NULL
GROUP BY handset_type
"""

USER_TCP_METRICS_SQL = f"""
WITH s AS (
  SELECT {sql_text("msisdn")} AS msisdn,
         COALESCE({sql_text_number("tcp_dl_retrans_bytes")}, 0) + COALESCE({sql_text_number("tcp_ul_retrans_bytes")}, 0) AS retrans,
         COALESCE({sql_double("total_dl_bytes")}, 0) + COALESCE({sql_double("total_ul_bytes")}, 0) AS total,
         COALESCE({sql_text_number("rtt_dl_ms")}, 0) + COALESCE({sql_text_number("rtt_ul_ms")}, 0) AS rtt
  FROM xdr_data)
SELECT msisdn, CASE WHEN SUM(total) = 0 THEN 0.0 ELSE SUM(retrans) / SUM(total) END AS retrans_ratio,
       AVG(rtt) AS mean_rtt_ms
FROM s WHERE msisdn IS NOT NULL
GROUP BY msisdn
"""
