"""Overview jobs: cleaning, handset and application rankings, user totals.

These answer "which handsets and applications dominate, and how is usage
distributed". All start from the canonical session table S.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from xdrlens.functions.arith import replace_zero_divisor, sum_or_zero
from xdrlens.operators import clean, usage
from xdrlens.operators.quantiles import SortedValues
from xdrlens.operators.ranking import count_top, top_n, top_n_per_group
from xdrlens.plans.common import sessions, sql_app_bytes, sql_text, table_path
from xdrlens.runtime import scratch_path
from xdrlens.schema import (
    APP_KEYS, BATCH_REPORT_COLUMNS, NETWORK_COLUMNS, OVERVIEW_CLEAN_COLUMNS, app_col,
)
from xdrlens.sources.xdr import scan_session_columns

OUTLIER_COLUMNS = ["dur_ms", "total_dl_bytes", "total_ul_bytes"]
CLEAN_KEYS = ["session_id", "msisdn", "bearer_id", "handset_type", "handset_manufacturer"]


# --- loading -----------------------------------------------------------------

def load_xdr_sessions(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the canonical session table as Parquet and return it.

    ``output`` defaults to a new folder under the session's checkpoint folder.
    """
    path = output or scratch_path(spark, "sessions")
    sessions(spark, data_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def scan_xdr_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the 21 columns the batch report needs (fails listing missing ones)."""
    return scan_session_columns(spark, table_path(data_dir, "xdr_data"), BATCH_REPORT_COLUMNS)


# --- cleaning ----------------------------------------------------------------

def cleaned_sessions(s: DataFrame, accuracy: int | None = None) -> DataFrame:
    """Overview cleaning of S: median fill, then IQR clip, of 17 columns."""
    return clean.clean_for_overview(s.select(*CLEAN_KEYS, *OVERVIEW_CLEAN_COLUMNS), OVERVIEW_CLEAN_COLUMNS, accuracy)


def clean_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaned_sessions(sessions(spark, data_dir))


def approx_clean_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overview cleaning with approximate statistics, one scan per statistic."""
    cleaned = cleaned_sessions(sessions(spark, data_dir), accuracy=10000)
    return cleaned.select("session_id", "msisdn", "dur_ms", "http_dl_bytes", "http_ul_bytes")


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    s = sessions(spark, data_dir).select("session_id", *NETWORK_COLUMNS)
    return clean.impute_mean(s, NETWORK_COLUMNS)


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    s = sessions(spark, data_dir).select("session_id", *OVERVIEW_CLEAN_COLUMNS)
    return clean.impute_median(s, OVERVIEW_CLEAN_COLUMNS)


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    s = sessions(spark, data_dir).select("session_id", "handset_type", "handset_manufacturer")
    return clean.impute_mode(s, ["handset_type", "handset_manufacturer"])


def outliers_clip_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    s = sessions(spark, data_dir).select("session_id", *OUTLIER_COLUMNS)
    return clean.outliers_clip_iqr(s, OUTLIER_COLUMNS)


def outliers_replace_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    s = sessions(spark, data_dir).select("session_id", *OUTLIER_COLUMNS)
    return clean.outliers_replace_zscore(s, OUTLIER_COLUMNS)


def outliers_replace_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    s = sessions(spark, data_dir).select("session_id", *OUTLIER_COLUMNS)
    return clean.outliers_replace_iqr(s, OUTLIER_COLUMNS)


# --- session projections -----------------------------------------------------

def session_app_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.session_app_bytes(sessions(spark, data_dir))


def session_proxy_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.session_proxy_metrics(sessions(spark, data_dir))


# --- handsets ----------------------------------------------------------------

def top_handsets(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return count_top(sessions(spark, data_dir), "handset_type", n)


def top_manufacturers(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    return count_top(sessions(spark, data_dir), "handset_manufacturer", n)


def handsets_per_top_manufacturer(s: DataFrame, manufacturers: int = 3, n: int = 5) -> DataFrame:
    """Top ``n`` handset types within each of the top manufacturers."""
    top = count_top(s, "handset_manufacturer", manufacturers).select("handset_manufacturer")
    # At most ``manufacturers`` rows.
    rows = s.join(F.broadcast(top), "handset_manufacturer", "left_semi").where(F.col("handset_type").isNotNull())
    counts = rows.groupBy("handset_manufacturer", "handset_type").agg(F.count("*").alias("sessions"))
    ranked = top_n_per_group(counts, ["handset_manufacturer"], [F.desc("sessions"), F.asc("handset_type")], n)
    return ranked.select("handset_manufacturer", "rank", "handset_type", "sessions")


def top_handsets_per_manufacturer(spark: SparkSession, data_dir: str) -> DataFrame:
    return handsets_per_top_manufacturer(sessions(spark, data_dir))


def manufacturer_share(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Share of all records and of the top ``n`` for the top manufacturers."""
    s = sessions(spark, data_dir)
    total = s.count()
    top = count_top(s, "handset_manufacturer", n)
    # A window over the n ranked rows only.
    within = F.sum("sessions").over(Window.partitionBy(F.lit(1)))
    return top.select(
        "rank",
        "handset_manufacturer",
        "sessions",
        (F.col("sessions") * 100.0 / F.lit(total)).alias("pct_of_all"),
        (F.col("sessions") * 100.0 / within).alias("pct_of_top"),
    )


# --- per-subscriber totals ---------------------------------------------------

def user_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.user_behavior(sessions(spark, data_dir))


def user_behavior_with_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.user_behavior(sessions(spark, data_dir), with_apps=True)


def totals_per_user(cleaned: DataFrame) -> DataFrame:
    """Per subscriber sessions, duration (sum and mean) and HTTP bytes."""
    totals = usage.with_subscriber(cleaned).groupBy("msisdn").agg(
        F.count("bearer_id").alias("sessions"),
        sum_or_zero("dur_ms").alias("total_duration_ms"),
        F.avg("dur_ms").alias("mean_duration_ms"),
        sum_or_zero("http_dl_bytes").alias("http_dl_bytes"),
        sum_or_zero("http_ul_bytes").alias("http_ul_bytes"),
    )
    return totals.withColumn("http_total_bytes", F.col("http_dl_bytes") + F.col("http_ul_bytes"))


def overview_per_user(cleaned: DataFrame) -> DataFrame:
    """``totals_per_user`` with the exact median duration, which takes a sort of all durations."""
    medians = SortedValues(usage.with_subscriber(cleaned), ["dur_ms"], ["msisdn"]).quantiles([0.5])
    return totals_per_user(cleaned).join(medians.select("msisdn", F.col("value").alias("median_duration_ms")), "msisdn", "left").select(
        "msisdn", "sessions", "total_duration_ms", "mean_duration_ms", "median_duration_ms",
        "http_dl_bytes", "http_ul_bytes", "http_total_bytes",
    )


def user_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return overview_per_user(cleaned_sessions(sessions(spark, data_dir)))


def ratios_per_user(overview: DataFrame) -> DataFrame:
    return overview.select(
        "msisdn",
        replace_zero_divisor(F.col("http_total_bytes"), F.col("sessions").cast("double")).alias("bytes_per_session"),
        replace_zero_divisor("http_dl_bytes", "http_ul_bytes").alias("dl_ul_ratio"),
    )


def user_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratios_per_user(totals_per_user(cleaned_sessions(sessions(spark, data_dir))))


# --- applications ------------------------------------------------------------

def app_summary(cleaned: DataFrame) -> DataFrame:
    """Per app bytes, active sessions and share of all app bytes, in one pass."""
    aggs = []
    for a in APP_KEYS:
        dl, ul = F.col(app_col(a, "dl")), F.col(app_col(a, "ul"))
        aggs += [
            sum_or_zero(dl).alias(f"{a}__dl"),
            sum_or_zero(ul).alias(f"{a}__ul"),
            F.count_if((dl > 0) | (ul > 0)).alias(f"{a}__active"),
        ]
    one = cleaned.agg(*aggs)
    grand = None
    for a in APP_KEYS:
        t = F.col(f"{a}__dl") + F.col(f"{a}__ul")
        grand = t if grand is None else grand + t
    rows = []
    for a in APP_KEYS:
        total = F.col(f"{a}__dl") + F.col(f"{a}__ul")
        active = F.col(f"{a}__active")
        rows.append(F.struct(
            F.lit(a).alias("app"),
            active.cast("long").alias("active_sessions"),
            F.col(f"{a}__dl").alias("dl_bytes"),
            F.col(f"{a}__ul").alias("ul_bytes"),
            total.alias("total_bytes"),
            F.when(active > 0, total / active).otherwise(F.lit(0.0)).alias("bytes_per_active_session"),
            F.when(grand != 0, total * 100.0 / grand).alias("pct_of_all"),
        ))
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def app_usage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return app_summary(cleaned_sessions(sessions(spark, data_dir)))


def app_totals(user_apps: DataFrame) -> DataFrame:
    one = user_apps.agg(*[sum_or_zero(f"{a}_bytes").alias(a) for a in APP_KEYS])
    rows = [F.struct(F.lit(a).alias("app"), F.col(a).alias("total_bytes")) for a in APP_KEYS]
    return one.select(F.explode(F.array(*rows)).alias("r")).select(
        "r.app", "r.total_bytes", F.bround(F.col("r.total_bytes") / 1e9, 2).alias("total_gb")
    )


def app_traffic_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return app_totals(usage.user_app_traffic(sessions(spark, data_dir)))


def top_apps(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    totals = app_traffic_totals(spark, data_dir)
    return top_n(totals, [F.desc("total_bytes"), F.asc("app")], n).select("rank", "app", "total_bytes")


def hourly_app_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions and lenient bytes per app and hour of day of the start time."""
    s = sessions(spark, data_dir).where(F.col("start_ts").isNotNull())
    per_hour = s.groupBy(F.hour("start_ts").alias("hour")).agg(
        F.count("*").alias("sessions"), *[F.sum(usage.app_bytes(a)).alias(a) for a in APP_KEYS]
    )
    rows = [F.struct(F.lit(a).alias("app"), F.col(a).alias("bytes")) for a in APP_KEYS]
    return per_hour.select("hour", "sessions", F.explode(F.array(*rows)).alias("r")).select(
        F.col("hour").cast("int"), "r.app", "sessions", "r.bytes"
    )


def app_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session-level correlations between the apps' cleaned DL + UL bytes."""
    from xdrlens.operators.correlation import correlation_matrix

    cleaned = cleaned_sessions(sessions(spark, data_dir))
    per_app = cleaned.select(*[usage.app_bytes_strict(a).alias(a) for a in APP_KEYS])
    return correlation_matrix(per_app, APP_KEYS, APP_KEYS, "row_app", "col_app")


# Reference SQL over the raw session table: missing text cells hold the
# two-character marker \N and missing doubles are NaN.
TOP_HANDSETS_SQL = r"""
WITH s AS (SELECT NULLIF(handset_type, '\N') AS handset_type FROM xdr_data)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, handset_type) AS INTEGER) AS "rank",
       handset_type, COUNT(*) AS sessions
FROM s WHERE handset_type IS NOT NULL
GROUP BY handset_type
ORDER BY sessions DESC, handset_type
LIMIT 10
"""

TOP_MANUFACTURERS_SQL = r"""
WITH s AS (SELECT NULLIF(handset_manufacturer, '\N') AS handset_manufacturer FROM xdr_data)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, handset_manufacturer) AS INTEGER) AS "rank",
       handset_manufacturer, COUNT(*) AS sessions
FROM s WHERE handset_manufacturer IS NOT NULL
GROUP BY handset_manufacturer
ORDER BY sessions DESC, handset_manufacturer
LIMIT 3
"""

USER_BEHAVIOR_SQL = r"""
WITH s AS (
  SELECT NULLIF(msisdn, '\N') AS msisdn,
         CASE WHEN isfinite(dur_ms) OR isinf(dur_ms) THEN dur_ms END AS dur_ms,
         CASE WHEN isfinite(total_dl_bytes) OR isinf(total_dl_bytes) THEN total_dl_bytes END AS dl,
         CASE WHEN isfinite(total_ul_bytes) OR isinf(total_ul_bytes) THEN total_ul_bytes END AS ul
  FROM xdr_data)
SELECT msisdn, COUNT(*) AS sessions,
       COALESCE(SUM(dur_ms), 0) AS total_duration_ms,
       COALESCE(SUM(dl), 0) AS total_dl_bytes,
       COALESCE(SUM(ul), 0) AS total_ul_bytes,
       COALESCE(SUM(dl), 0) + COALESCE(SUM(ul), 0) AS total_bytes
FROM s WHERE msisdn IS NOT NULL
GROUP BY msisdn
"""


APP_TRAFFIC_TOTALS_SQL = f"""
WITH s AS (
  SELECT {", ".join(f"{sql_app_bytes(a)} AS {a}" for a in APP_KEYS)}
  FROM xdr_data WHERE {sql_text("msisdn")} IS NOT NULL),
t AS ({" UNION ALL ".join(f"SELECT '{a}' AS app, SUM({a}) AS total_bytes FROM s" for a in APP_KEYS)})
SELECT app, total_bytes, round_even(total_bytes / 1e9, 2) AS total_gb FROM t
"""

HOURLY_APP_USAGE_SQL = f"""
WITH s AS (
  SELECT hour(try_strptime(trim({sql_text("start_time")}), '%m/%d/%Y %H:%M')) AS hour,
         {", ".join(f"{sql_app_bytes(a)} AS {a}" for a in APP_KEYS)}
  FROM xdr_data),
h AS (
  SELECT hour, COUNT(*) AS sessions, {", ".join(f"SUM({a}) AS {a}" for a in APP_KEYS)}
  FROM s WHERE hour IS NOT NULL GROUP BY hour)
{" UNION ALL ".join(f"SELECT CAST(hour AS INTEGER) AS hour, '{a}' AS app, sessions, {a} AS bytes FROM h" for a in APP_KEYS)}
"""
