"""Satisfaction jobs: distance-based engagement and experience scores, their
mean, a forest model and two satisfaction clusters."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from xdrlens.operators import ml
from xdrlens.operators.ranking import top_n
from xdrlens.plans.common import sessions
from xdrlens.plans.engagement import ENGAGEMENT_Z, engagement_zscores
from xdrlens.plans.experience import EXPERIENCE_FEATURES, features_per_user
from xdrlens.operators import usage
from xdrlens.runtime import checkpoint_dir, materialize

EXPERIENCE_Z = ["z_retrans_ratio", "z_mean_rtt_ms", "z_handset_tp_dl_kbps"]
SCORES = ["engagement_score", "experience_score"]


def distance_to(features: list[str], centre: np.ndarray) -> Column:
    total = None
    for f, v in zip(features, centre):
        term = (F.col(f) - F.lit(float(v))) * (F.col(f) - F.lit(float(v)))
        total = term if total is None else total + term
    return F.sqrt(total)


def engagement_scores(s: DataFrame) -> DataFrame:
    """Distance of each user from the least engaged of three cluster centres."""
    z = materialize(engagement_zscores(usage.user_engagement(s)))
    c = ml.kmeans(z, ENGAGEMENT_Z, 3)
    least = c.centres[int(np.argmin(c.centres.mean(axis=1)))]
    return z.select("msisdn", distance_to(ENGAGEMENT_Z, least).alias("engagement_score"))


def experience_scores(s: DataFrame) -> DataFrame:
    """Distance of each user from the worst-experience of three cluster centres."""
    feats = features_per_user(s)
    z = materialize(ml.standardize(feats, EXPERIENCE_FEATURES, EXPERIENCE_Z, keep=["msisdn"]))
    c = ml.kmeans(z, EXPERIENCE_Z, 3)
    badness = c.centres[:, 0] + c.centres[:, 1] - c.centres[:, 2]
    worst = c.centres[int(np.argmax(badness))]
    return z.select("msisdn", distance_to(EXPERIENCE_Z, worst).alias("experience_score"))


def satisfaction_scores(s: DataFrame) -> DataFrame:
    joined = engagement_scores(s).join(experience_scores(s), "msisdn", "full")
    return joined.select(
        "msisdn", *SCORES, ((F.col("engagement_score") + F.col("experience_score")) / 2).alias("satisfaction_score")
    )


def engagement_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement_scores(sessions(spark, data_dir))


def experience_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return experience_scores(sessions(spark, data_dir))


def satisfaction_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return satisfaction_scores(sessions(spark, data_dir))


def scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(satisfaction_scores(sessions(spark, data_dir)))


def top_satisfied(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    scores = scored(spark, data_dir).where(F.col("satisfaction_score").isNotNull())
    ranked = top_n(scores, [F.desc("satisfaction_score"), F.asc("msisdn")], n)
    return ranked.select("rank", "msisdn", *SCORES, "satisfaction_score")


def is_test_row(key: Column, seed: int = 42, test_fraction: float = 0.2) -> Column:
    """Hash split: first 8 hex digits of md5('<seed>:<key>') below fraction * 16^8."""
    h = F.conv(F.substring(F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string"))), 1, 8), 16, 10).cast("long")
    return h < F.lit(test_fraction * 16 ** 8)


def split_users(scores: DataFrame, seed: int = 42) -> DataFrame:
    return scores.select("msisdn", is_test_row(F.col("msisdn"), seed).alias("is_test"))


def train_test_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    return split_users(scored(spark, data_dir), seed)


def fit_satisfaction_model(scores: DataFrame, seed: int = 42, num_trees: int = 100, max_depth: int = 12):
    """100-tree regression forest from the two scores to satisfaction.

    Returns (model, per-split r2 frame). R² is 1 - SSres/SStot about each
    split's own mean, computed by one aggregation per split.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import RandomForestRegressor

    rows = scores.where(F.col("engagement_score").isNotNull() & F.col("experience_score").isNotNull()
                        & F.col("satisfaction_score").isNotNull())
    data = VectorAssembler(inputCols=SCORES, outputCol="features").transform(
        rows.withColumn("is_test", is_test_row(F.col("msisdn"), seed))
    )
    data = materialize(data.select("msisdn", "features", "satisfaction_score", "is_test"))
    forest = RandomForestRegressor(
        featuresCol="features", labelCol="satisfaction_score", numTrees=num_trees, maxDepth=max_depth,
        maxBins=128, minInstancesPerNode=1, featureSubsetStrategy="all", seed=seed,
    )
    model = forest.fit(data.where(~F.col("is_test")))
    pred = model.transform(data)
    split = F.when(F.col("is_test"), F.lit("test")).otherwise(F.lit("train"))
    y, p = F.col("satisfaction_score"), F.col("prediction")
    stats = pred.groupBy(split.alias("split")).agg(
        F.count("*").alias("rows"), F.sum((y - p) * (y - p)).alias("ss_res"), F.var_pop(y).alias("var"),
    )
    r2 = stats.select(
        "split", "rows", (F.lit(1.0) - F.try_divide(F.col("ss_res"), F.col("var") * F.col("rows"))).alias("r2")
    )
    return model, r2


def satisfaction_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Fit the forest, save it for scoring and report train and test R²."""
    model, r2 = fit_satisfaction_model(scored(spark, data_dir))
    path = model_path or f"{checkpoint_dir(spark).rstrip('/')}/satisfaction-forest"
    model.write().overwrite().save(path)
    return r2


def satisfaction_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = scored(spark, data_dir).where(F.col("engagement_score").isNotNull() & F.col("experience_score").isNotNull())
    z_names = ["z_engagement", "z_experience"]
    z = materialize(ml.standardize(scores, SCORES, z_names, keep=["msisdn", *SCORES, "satisfaction_score"]))
    c = ml.kmeans(z, z_names, 2)
    return c.assigned.groupBy("cluster").agg(
        F.count("*").alias("users"),
        F.bround(F.avg("engagement_score"), 3).alias("mean_engagement"),
        F.bround(F.avg("experience_score"), 3).alias("mean_experience"),
        F.bround(F.avg("satisfaction_score"), 3).alias("mean_satisfaction"),
    )
