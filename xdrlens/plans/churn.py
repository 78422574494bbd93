"""Which subscribers are about to stop using the network.

The last days of the session table are the future to predict: features come
from the records before a cutoff, labels from those after it. Some subscribers
are kept out of training, and the model is judged on them. The same model then
scores all subscribers as they are now.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from xdrlens.functions.arith import sum_or_zero
from xdrlens.plans.common import sessions
from xdrlens.plans.satisfaction import is_test_row
from xdrlens.runtime import materialize, scratch_path

log = logging.getLogger(__name__)

DAYS = 7
# Windows before the cutoff in which sessions are counted, in days.
RECENT_DAYS = [1, 3, 7, 14]
FEATURES = ["sessions", "minutes", "bytes", "idle_days", "known_days", "active_days", *[f"sessions_{d}d" for d in RECENT_DAYS]]


@dataclass
class ChurnRun:
    """Where a run has written its results."""

    predictions: str  # msisdn, churned, is_test, churn_probability
    quality: str  # split, subscribers, churned, auc
    current: str  # msisdn, churn_probability for the coming days
    model: str | None  # the fitted model; none if only one kind of subscriber occurs


def day_start(day: dt.date) -> Column:
    return F.expr(f"TIMESTAMP_NTZ '{day.isoformat()} 00:00:00'")


def subscriber_history(s: DataFrame, cutoff: dt.date) -> DataFrame:
    """Features of every subscriber with a record before ``cutoff``, from those records alone.

    Counts and sums are taken as logarithms, so that heavy users do not outweigh the rest.
    """
    age = F.datediff(F.lit(cutoff), F.to_date("start_ts"))  # 1 on the day before the cutoff
    users = s.where(F.col("start_ts") < day_start(cutoff)).groupBy("msisdn").agg(
        F.count("*").alias("sessions"), (sum_or_zero("dur_ms") / 60000).alias("minutes"),
        (sum_or_zero("total_dl_bytes") + sum_or_zero("total_ul_bytes")).alias("bytes"),
        F.min(age).alias("idle_days"), F.max(age).alias("known_days"), F.count_distinct(age).alias("active_days"),
        *[F.count_if(age <= d).alias(f"sessions_{d}d") for d in RECENT_DAYS])
    return users.select("msisdn", *[F.log1p(F.greatest(F.col(f).cast("double"), F.lit(0.0))).alias(f) for f in FEATURES])


def fit_model(labelled: DataFrame) -> PipelineModel | None:
    """A logistic regression of ``churned``, or None if all rows are of one kind."""
    if labelled.select("churned").distinct().count() < 2:
        return None
    rows = labelled.withColumn("label", F.col("churned").cast("double"))
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), LogisticRegression(regParam=0.01)]).fit(rows)


def score(users: DataFrame, model: PipelineModel | None, otherwise: float) -> DataFrame:
    """``users`` plus ``churn_probability``; without a model all get the one given."""
    if model is None:
        return users.withColumn("churn_probability", F.lit(otherwise))
    return model.transform(users).withColumn("churn_probability", vector_to_array("probability")[1])


def quality_rows(predictions: DataFrame) -> list[tuple[str, int, int, float | None]]:
    """Per split: subscribers, how many churned, and the chance that a churned one ranks above a remaining one."""
    out = []
    for split, part in (("train", predictions.where("NOT is_test")), ("test", predictions.where("is_test"))):
        n = part.agg(F.count("*").alias("all"), F.count_if("churned").alias("churned")).first()
        auc = None
        if 0 < n["churned"] < n["all"]:
            judged = part.select(F.col("churned").cast("double").alias("label"), "churn_probability")
            auc = BinaryClassificationEvaluator(rawPredictionCol="churn_probability", numBins=0).evaluate(judged)
        out.append((split, n["all"], n["churned"], auc))
    return out


def predict_churn(s: DataFrame, output: str, days: int = DAYS) -> ChurnRun | None:
    """Fit, judge and apply a churn model under ``output``; None without any dated session.

    ``days`` is how long a subscriber must be away to count as churned, and
    how far ahead the current subscribers are scored.
    """
    spark = s.sparkSession
    dated = s.where("msisdn IS NOT NULL AND start_ts IS NOT NULL").select("msisdn", "start_ts", "dur_ms", "total_dl_bytes", "total_ul_bytes")
    last = dated.agg(F.max(F.to_date("start_ts"))).first()[0]
    if last is None:
        return None
    end = last + dt.timedelta(days=1)
    cutoff = end - dt.timedelta(days=days)
    stayed = dated.where(F.col("start_ts") >= day_start(cutoff)).select("msisdn").distinct().withColumn("stayed", F.lit(True))
    labelled = materialize(subscriber_history(dated, cutoff).join(stayed, "msisdn", "left").select(
        "msisdn", *FEATURES, F.col("stayed").isNull().alias("churned"), is_test_row(F.col("msisdn"), 42).alias("is_test")))
    training = labelled.where("NOT is_test")
    share = training.agg(F.avg(F.col("churned").cast("double"))).first()[0] or 0.0
    model = fit_model(training)

    base = output.rstrip("/")
    out = ChurnRun(f"{base}/predictions", f"{base}/quality", f"{base}/current", f"{base}/model" if model else None)
    if model:
        model.write().overwrite().save(out.model)
    score(labelled, model, share).select("msisdn", "churned", "is_test", "churn_probability").write.mode("overwrite").parquet(out.predictions)
    score(subscriber_history(dated, end), model, share).select("msisdn", "churn_probability").write.mode("overwrite").parquet(out.current)
    quality = quality_rows(spark.read.parquet(out.predictions))
    spark.createDataFrame(quality, "split string, subscribers long, churned long, auc double").coalesce(1).write.mode("overwrite").parquet(out.quality)
    for split, n, churned, auc in quality:
        log.info("%s: %d subscribers, %d churned, AUC %s", split, n, churned, auc)
    return out


def churn_risk(spark: SparkSession, data_dir: str, days: int = DAYS, output: str | None = None) -> DataFrame:
    """Churn probability of every subscriber seen before the last ``days`` days, and whether they did stay away."""
    run = predict_churn(sessions(spark, data_dir), output or scratch_path(spark, "churn"), days)
    if run is None:
        return spark.createDataFrame([], "msisdn string, churned boolean, is_test boolean, churn_probability double")
    return spark.read.parquet(run.predictions)
