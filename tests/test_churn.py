"""Churn labels against pandas, and the ranking of held-out subscribers."""

import datetime as dt
import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from xdrlens.plans import churn, satisfaction
from xdrlens.plans.common import sessions


def ranking(rows):
    """Share of pairs in which the churned subscriber has the higher probability, equal ones counted half."""
    gone = [r["churn_probability"] for r in rows if r["churned"]]
    here = [r["churn_probability"] for r in rows if not r["churned"]]
    return sum((g > h) + (g == h) / 2 for g in gone for h in here) / (len(gone) * len(here))


@pytest.mark.parametrize("folder,days", [("sf0.01", 7), ("odd", 10)])
def test_churned_subscribers_rank_above_others(spark, data_dir, scratch_dir, folder, days):
    path = os.path.join(data_dir, folder)
    rows = churn.churn_risk(spark, path, days, scratch_dir).collect()
    s = sessions(spark, path).select("msisdn", "start_ts").where("msisdn IS NOT NULL AND start_ts IS NOT NULL").toPandas()
    cutoff = s["start_ts"].max().normalize() + dt.timedelta(days=1 - days)
    seen = s.groupby("msisdn")["start_ts"].agg(["min", "max"])
    expected = {m: last < cutoff for m, first, last in seen.itertuples() if first < cutoff}
    assert {r["msisdn"]: r["churned"] for r in rows} == expected and len(rows) == len(expected)
    split = {r["msisdn"]: r["is_test"] for r in satisfaction.split_users(spark.createDataFrame([(m,) for m in expected], "msisdn string")).collect()}
    assert {r["msisdn"]: r["is_test"] for r in rows} == split
    assert all(0 <= r["churn_probability"] <= 1 for r in rows)
    assert ranking(rows) > 0.5
    quality = {r["split"]: r for r in spark.read.parquet(f"{scratch_dir}/quality").collect()}
    held_out = [r for r in rows if r["is_test"]]
    assert quality["test"]["subscribers"] == len(held_out)
    if folder == "sf0.01":
        assert quality["test"]["auc"] == pytest.approx(ranking(held_out), abs=1e-6) and quality["test"]["auc"] > 0.55
    # The saved model scores the subscribers of today.
    now = churn.subscriber_history(sessions(spark, path).where("msisdn IS NOT NULL"), s["start_ts"].max().date() + dt.timedelta(days=1))
    again = churn.score(now, PipelineModel.load(f"{scratch_dir}/model"), 0.0).select("msisdn", "churn_probability")
    current = {r["msisdn"]: r["churn_probability"] for r in spark.read.parquet(f"{scratch_dir}/current").collect()}
    assert {r["msisdn"]: pytest.approx(r["churn_probability"]) for r in again.collect()} == current and len(current) == len(seen)


def test_one_kind_of_subscriber_and_none(spark, data_dir, scratch_dir):
    s = sessions(spark, os.path.join(data_dir, "sf0.001"))
    early = s.withColumn("start_ts", F.expr("TIMESTAMP_NTZ '2026-04-02 10:00:00'")).withColumn("msisdn", F.concat("msisdn", "start_ms"))
    late = early.limit(1).withColumn("start_ts", F.expr("TIMESTAMP_NTZ '2026-04-20 00:00:00'")).withColumn("msisdn", F.lit("new"))
    run = churn.predict_churn(early.union(late), scratch_dir)
    assert run.model is None
    assert {(r["churned"], r["churn_probability"]) for r in spark.read.parquet(run.predictions).collect()} == {(True, 1.0)}
    assert churn.predict_churn(s.limit(0), scratch_dir) is None
