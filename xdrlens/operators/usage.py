"""Session-level derived measures and per-subscriber aggregates.

Per-subscriber tables are partial-plus-final aggregates keyed by ``msisdn``:
a subscriber holding a large share of all records is combined map-side, so
no task receives its raw rows. Rows without a subscriber are dropped before
the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from xdrlens.functions.arith import sum_or_zero, zero_if_null
from xdrlens.schema import APP_KEYS, TRAFFIC_COLUMNS, app_col


def with_subscriber(df: DataFrame, key: str = "msisdn") -> DataFrame:
    return df.where(F.col(key).isNotNull())


def app_bytes_strict(app: str) -> Column:
    """DL + UL bytes of an app; NULL when either direction is."""
    return F.col(app_col(app, "dl")) + F.col(app_col(app, "ul"))


def app_bytes(app: str) -> Column:
    """DL + UL bytes of an app with missing directions read as 0."""
    return zero_if_null(app_col(app, "dl")) + zero_if_null(app_col(app, "ul"))


def traffic_bytes(columns: Sequence[str] = TRAFFIC_COLUMNS) -> Column:
    """Sum of byte columns with missing cells read as 0."""
    total = zero_if_null(columns[0])
    for c in columns[1:]:
        total = total + zero_if_null(c)
    return total


def session_app_bytes(sessions: DataFrame) -> DataFrame:
    """Per session: strict and lenient bytes of each app and total traffic."""
    return sessions.select(
        "session_id",
        "msisdn",
        *[app_bytes_strict(a).alias(f"{a}_bytes_strict") for a in APP_KEYS],
        *[app_bytes(a).alias(f"{a}_bytes") for a in APP_KEYS],
        traffic_bytes().alias("traffic_bytes"),
    )


def session_proxy_metrics(sessions: DataFrame) -> DataFrame:
    """Per session proxy retransmission, round trip and throughput from HTTP bytes.

    Missing HTTP bytes and duration read as 0. Throughput is in bits per second.
    """
    dl, ul, dur = zero_if_null("http_dl_bytes"), zero_if_null("http_ul_bytes"), zero_if_null("dur_ms")
    ratio = dl / (ul + 1)
    seconds = dur / 1000 + 1
    return sessions.select(
        "session_id",
        "msisdn",
        "handset_type",
        (dl * 0.02).alias("retrans_dl_bytes"),
        (ul * 0.02).alias("retrans_ul_bytes"),
        (ratio * 100).alias("rtt_dl_ms"),
        (ratio * 80).alias("rtt_ul_ms"),
        (dl * 8 / seconds).alias("tp_dl_bps"),
        (ul * 8 / seconds).alias("tp_ul_bps"),
    )


def user_behavior(sessions: DataFrame, with_apps: bool = False) -> DataFrame:
    """Per subscriber record count and summed duration, download, upload, total.

    ``with_apps`` adds each app's summed DL + UL over records with both known.
    """
    aggs = [
        F.count("*").alias("sessions"),
        sum_or_zero("dur_ms").alias("total_duration_ms"),
        sum_or_zero("total_dl_bytes").alias("total_dl_bytes"),
        sum_or_zero("total_ul_bytes").alias("total_ul_bytes"),
    ]
    if with_apps:
        aggs += [sum_or_zero(app_bytes_strict(a)).alias(f"{a}_bytes") for a in APP_KEYS]
    out = with_subscriber(sessions).groupBy("msisdn").agg(*aggs)
    cols = ["msisdn", "sessions", "total_duration_ms", "total_dl_bytes", "total_ul_bytes"]
    total = (F.col("total_dl_bytes") + F.col("total_ul_bytes")).alias("total_bytes")
    extra = [f"{a}_bytes" for a in APP_KEYS] if with_apps else []
    return out.select(*cols, total, *extra)


def user_engagement_http(sessions: DataFrame) -> DataFrame:
    """Per subscriber session frequency, duration and HTTP bytes (missing as 0)."""
    out = with_subscriber(sessions).groupBy("msisdn").agg(
        F.count("bearer_id").alias("session_frequency"),
        sum_or_zero("dur_ms").alias("duration_ms"),
        sum_or_zero("http_dl_bytes").alias("download_bytes"),
        sum_or_zero("http_ul_bytes").alias("upload_bytes"),
    )
    return out.withColumn("total_traffic_bytes", F.col("download_bytes") + F.col("upload_bytes"))


def user_engagement(sessions: DataFrame, traffic_columns: Sequence[str] = TRAFFIC_COLUMNS) -> DataFrame:
    """Per subscriber sessions, total and mean minutes, total and mean traffic."""
    minutes = F.col("dur_ms") / 60000
    traffic = traffic_bytes(traffic_columns)
    return with_subscriber(sessions).groupBy("msisdn").agg(
        F.count("bearer_id").alias("sessions"),
        sum_or_zero(minutes).alias("total_minutes"),
        F.avg(minutes).alias("mean_minutes"),
        sum_or_zero(traffic).alias("total_traffic_bytes"),
        F.avg(traffic).alias("mean_traffic_bytes"),
    )


def user_app_traffic(sessions: DataFrame) -> DataFrame:
    """Per subscriber lenient bytes of each of the seven apps."""
    return with_subscriber(sessions).groupBy("msisdn").agg(
        *[sum_or_zero(app_bytes(a)).alias(f"{a}_bytes") for a in APP_KEYS]
    )


def user_tcp_metrics(sessions: DataFrame) -> DataFrame:
    """Per subscriber retransmission ratio (0 when no traffic) and mean RTT."""
    z = zero_if_null
    retrans = z("tcp_dl_retrans_bytes") + z("tcp_ul_retrans_bytes")
    total = z("total_dl_bytes") + z("total_ul_bytes")
    return with_subscriber(sessions).groupBy("msisdn").agg(
        F.coalesce(F.try_divide(F.sum(retrans), F.sum(total)), F.lit(0.0)).alias("retrans_ratio"),
        F.avg(z("rtt_dl_ms") + z("rtt_ul_ms")).alias("mean_rtt_ms"),
    )
