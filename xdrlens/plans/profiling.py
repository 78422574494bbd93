"""Profiling jobs: column statistics, null profiles, quantile segments,
histograms, box statistics, correlations and principal components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xdrlens.operators import binning, ml, usage
from xdrlens.operators.correlation import correlation_matrix as corr_matrix
from xdrlens.operators.quantiles import approx_column_quantiles
from xdrlens.operators.ranks import quantiles
from xdrlens.operators.ranking import top_n
from xdrlens.plans.common import read_table, sessions
from xdrlens.plans.overview import cleaned_sessions, totals_per_user
from xdrlens.schema import APPS_WITHOUT_YOUTUBE, SESSION_DOUBLE_COLUMNS

DECILE_LABELS = [f"D{i}" for i in range(1, 11)]
SEGMENT_LABELS = ["Very Low", "Low", "Medium", "High", "Very High"]
BEHAVIOR_MEASURES = ["sessions", "total_duration_ms", "total_dl_bytes", "total_ul_bytes", "total_bytes"]
PCA_FEATURES = ["sessions", "total_duration_ms", "total_dl_bytes", "total_ul_bytes"]


def describe(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max per column.

    The moments come from one aggregation whose single row (five figures per
    column) is read on the driver, like the quartiles.
    """
    aggs = []
    for c in columns:
        aggs += [F.count(c).alias(f"{c}__n"), F.avg(c).alias(f"{c}__mean"), F.stddev_samp(c).alias(f"{c}__std"),
                 F.min(c).cast("double").alias(f"{c}__min"), F.max(c).cast("double").alias(f"{c}__max")]
    row = df.agg(*aggs).first()
    q = quantiles(df, columns, [0.25, 0.5, 0.75])
    rows = [(c, row[f"{c}__n"], row[f"{c}__mean"], row[f"{c}__std"], row[f"{c}__min"], *[q.get(c, {}).get(p) for p in (0.25, 0.5, 0.75)],
             row[f"{c}__max"]) for c in columns]
    return df.sparkSession.createDataFrame(
        rows, "column_name string, count long, mean double, std double, min double, p25 double, p50 double, p75 double, max double")

def describe_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe(sessions(spark, data_dir), SESSION_DOUBLE_COLUMNS)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    s = sessions(spark, data_dir)
    one = s.agg(F.count("*").alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in s.columns])
    entries = [F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                        F.col(f.name).alias("null_count")) for f in s.schema.fields]
    return one.select("_rows", F.explode(F.array(*entries)).alias("e")).select(
        "e.column_name", "e.data_type", "e.null_count",
        (F.col("e.null_count") * 100.0 / F.col("_rows")).alias("null_pct"),
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    users = usage.user_behavior(sessions(spark, data_dir))
    return corr_matrix(users, BEHAVIOR_MEASURES)


# --- quantile segments ---------------------------------------------------------

def duration_deciles(overview: DataFrame) -> DataFrame:
    users = overview.where(F.col("total_duration_ms").isNotNull()).select("msisdn", "total_duration_ms")
    return binning.quantile_bins(users, "total_duration_ms", 10, "decile", DECILE_LABELS)


def user_duration_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    return duration_deciles(totals_per_user(cleaned_sessions(sessions(spark, data_dir))))


def traffic_quintiles(engagement: DataFrame) -> DataFrame:
    users = engagement.select("msisdn", "total_traffic_bytes")
    return binning.quantile_bins(users, "total_traffic_bytes", 5, "segment", SEGMENT_LABELS)


def traffic_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic_quintiles(usage.user_engagement(sessions(spark, data_dir)))


def usage_by_duration_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    overview = totals_per_user(cleaned_sessions(sessions(spark, data_dir)))
    deciles = duration_deciles(overview)
    joined = deciles.select("msisdn", "decile", "label").join(overview, "msisdn")
    return joined.groupBy("decile", "label").agg(
        F.count("*").alias("users"), F.avg("http_total_bytes").alias("mean_total_bytes")
    )


def traffic_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    engagement = usage.user_engagement(sessions(spark, data_dir))
    segments = traffic_quintiles(engagement)
    per = segments.select("msisdn", "segment").join(engagement, "msisdn").groupBy("segment").agg(
        F.count("*").alias("users"), F.avg("total_minutes").alias("mean_total_minutes")
    )
    frame = spark.createDataFrame(list(enumerate(SEGMENT_LABELS, 1)), "segment int, label string")
    return frame.join(per, "segment", "left").select(
        "segment", "label", F.coalesce(F.col("users"), F.lit(0)).cast("long").alias("users"), "mean_total_minutes"
    )


def usage_histograms(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    overview = totals_per_user(cleaned_sessions(sessions(spark, data_dir)))
    marts = read_table(spark, data_dir, "user_metrics")
    return binning.histogram(overview, "sessions", bins, "sessions").unionByName(
        binning.histogram(marts, "total_data_volume", bins, "total_data_volume")
    )


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    overview = totals_per_user(cleaned_sessions(sessions(spark, data_dir)))
    joined = duration_deciles(overview).select("msisdn", "decile").join(overview, "msisdn")
    return binning.box_stats(joined, "decile", "http_total_bytes")


def approx_user_deciles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    users = usage.user_engagement(sessions(spark, data_dir))
    probs = [round(i / 10, 1) for i in range(1, 10)]
    qs = approx_column_quantiles(users, ["total_minutes", "total_traffic_bytes"], probs, accuracy)
    rows = [(m, p, float(qs[m][p])) for m in ["total_minutes", "total_traffic_bytes"] if m in qs for p in probs]
    return spark.createDataFrame(rows, "measure string, p double, edge double")


def approx_distinct_subscribers(spark: SparkSession, data_dir: str, rsd: float = 0.02, exact_below: int = 150) -> DataFrame:
    """Approximate distinct subscribers and handsets per day (HyperLogLog++).

    Days whose estimate is small are recounted exactly over their own rows only.
    """
    s = sessions(spark, data_dir).where(F.col("start_ts").isNotNull()).select(
        F.to_date("start_ts").alias("day"), "msisdn", "handset_type"
    )
    approx = s.groupBy("day").agg(
        F.approx_count_distinct("msisdn", rsd).alias("a_sub"), F.approx_count_distinct("handset_type", rsd).alias("a_hs")
    )
    small = approx.where((F.col("a_sub") <= exact_below) | (F.col("a_hs") <= exact_below)).select("day")
    # One row per calendar day.
    exact = s.join(F.broadcast(small), "day", "left_semi").groupBy("day").agg(
        F.count_distinct("msisdn").alias("e_sub"), F.count_distinct("handset_type").alias("e_hs")
    )
    return approx.join(exact, "day", "left").select(
        "day",
        F.when(F.col("a_sub") <= exact_below, F.col("e_sub")).otherwise(F.col("a_sub")).cast("long").alias("subscribers"),
        F.when(F.col("a_hs") <= exact_below, F.col("e_hs")).otherwise(F.col("a_hs")).cast("long").alias("handsets"),
    )


# --- principal components -------------------------------------------------------

def pca_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    users = usage.user_behavior(sessions(spark, data_dir))
    z_names = [f"z_{f}" for f in PCA_FEATURES]
    z = ml.standardize(users, PCA_FEATURES, z_names, keep=["msisdn"])
    values, vectors = ml.principal_components(z, z_names)
    total = float(values.sum()) or 1.0
    return ml.project(z, z_names, vectors, 2, ["msisdn"]).select(
        "msisdn", "pc1", "pc2",
        F.lit(float(values[0] / total)).alias("var_ratio1"), F.lit(float(values[1] / total)).alias("var_ratio2"),
    )


def app_components(spark: SparkSession, data_dir: str):
    cleaned = cleaned_sessions(sessions(spark, data_dir))
    per_app = cleaned.select(*[usage.app_bytes_strict(a).alias(a) for a in APPS_WITHOUT_YOUTUBE])
    z = ml.standardize(per_app, APPS_WITHOUT_YOUTUBE, APPS_WITHOUT_YOUTUBE)
    return ml.principal_components(z, APPS_WITHOUT_YOUTUBE)


def pca_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    values, _ = app_components(spark, data_dir)
    total = float(values.sum()) or 1.0
    ratios = values / total
    rows = [(i + 1, float(r), float(c)) for i, (r, c) in enumerate(zip(ratios, ratios.cumsum()))]
    return spark.createDataFrame(rows, "component int, explained_ratio double, cumulative_ratio double")


def pca_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    _, vectors = app_components(spark, data_dir)
    rows = [(f, j + 1, float(vectors[i, j])) for i, f in enumerate(APPS_WITHOUT_YOUTUBE) for j in range(vectors.shape[1])]
    return spark.createDataFrame(rows, "feature string, component int, loading double")




# --- extreme values ----------------------------------------------------------

EXTREME_METRICS = ["tcp_dl_retrans_bytes", "rtt_dl_ms", "tp_dl_kbps"]


def extreme_values_of(s: DataFrame, metrics: list[str] = EXTREME_METRICS, n: int = 10) -> DataFrame:
    """Per metric: the ``n`` largest and smallest session values (repeats
    kept) and the ``n`` most frequent distinct values with their counts.

    Each part is a global top-k (``TakeOrderedAndProject``: every task keeps
    its own k best rows before the single merge), so no metric is ever
    gathered into one window partition; value counts are combined map-side.
    """
    parts = []
    for m in metrics:
        values = s.select(F.col(m).alias("value")).where(F.col("value").isNotNull())
        top = top_n(values, [F.desc("value")], n)
        bottom = top_n(values, [F.asc("value")], n)
        counts = values.groupBy("value").agg(F.count("*").alias("count"))
        frequent = top_n(counts, [F.desc("count"), F.asc("value")], n)
        parts += [
            top.select(F.lit(m).alias("metric"), F.lit("top").alias("kind"), "rank", "value",
                       F.lit(None).cast("bigint").alias("count")),
            bottom.select(F.lit(m).alias("metric"), F.lit("bottom").alias("kind"), "rank", "value",
                          F.lit(None).cast("bigint").alias("count")),
            frequent.select(F.lit(m).alias("metric"), F.lit("frequent").alias("kind"), "rank", "value", "count"),
        ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def extreme_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return extreme_values_of(sessions(spark, data_dir))
