"""Load and health of the network over time, against plain Python."""

import collections
import datetime as dt
import os
import random
import statistics

import pytest
from pyspark.sql import functions as F

from helpers import same_rows
from xdrlens.plans import engagement, network
from xdrlens.plans.common import sessions
from xdrlens.schema import NETWORK_COLUMNS, SESSION_COLUMNS

HOUR = dt.timedelta(hours=1)
hour_of = lambda t: t.replace(minute=0, second=0, microsecond=0)


def peaks(rows):
    """(hour, opened, peak, moment) by counting the open sessions at every opening and hour start."""
    spans = []
    for start, ms, lasts in rows:
        if start is not None and lasts is not None and lasts > 0:
            opens = start + dt.timedelta(milliseconds=ms or 0)
            spans.append((opens, opens + dt.timedelta(milliseconds=min(lasts, 86_399_999))))
    moments = {a for a, _ in spans}
    for a, b in spans:
        h = hour_of(a) + HOUR
        while h < b:
            moments.add(h)
            h += HOUR
    best = {}
    for m in sorted(moments):
        n = sum(a <= m < b for a, b in spans)
        if n > best.get(hour_of(m), (0,))[0]:
            best[hour_of(m)] = (n, m)
    opened = collections.Counter(hour_of(a) for a, _ in spans)
    return [(h, opened[h], n, m) for h, (n, m) in best.items()]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_peaks_equal_a_count_at_every_moment(spark, zone):
    draw = random.Random(3)
    # Around a change to summer time, which zone-free times must not notice.
    start = dt.datetime(2026, 3, 7, 22)
    rows = [(start + dt.timedelta(minutes=draw.randrange(60 * 40)), draw.choice([None, 0.0, 999.0, 250.0]),
             draw.choice([1.0, 60_000.0, 3_600_000.0, 9e6, 9e9, 0.0, None, -5.0])) for _ in range(250)]
    rows += [(start, 0.0, 3_600_000.0), (start + HOUR, 0.0, 1000.0), (None, 0.0, 5.0), (start + 200 * HOUR, None, 1.0)]
    table = spark.createDataFrame(rows, "start_ts timestamp_ntz, start_ms double, dur_ms double")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        same_rows([tuple(r) for r in network.session_peaks(table).collect()], peaks(rows))
        assert network.session_peaks(table.limit(0)).count() == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_repeated_deliveries_count_once(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    s = sessions(spark, folder).select(*SESSION_COLUMNS[1:]).distinct()
    expected = peaks([tuple(r) for r in s.select("start_ts", "start_ms", "dur_ms").collect()])
    same_rows([tuple(r) for r in network.peak_load(spark, folder).collect()], expected)


def test_unusual_hours(spark, data_dir):
    for folder in ("odd", "sf0.001"):
        values = collections.defaultdict(list)
        rows = sessions(spark, os.path.join(data_dir, folder)).select("start_ts", *NETWORK_COLUMNS).where("start_ts IS NOT NULL").collect()
        for start, *cells in rows:
            for measure, value in zip(NETWORK_COLUMNS, cells):
                if value is not None:
                    values[hour_of(start), measure].append(value)
        means = {k: statistics.fmean(v) for k, v in values.items()}
        usual = collections.defaultdict(list)
        for (hour, measure), mean in means.items():
            usual[hour.hour, measure].append(mean)
        expected = []
        for (hour, measure), mean in means.items():
            same = usual[hour.hour, measure]
            spread = statistics.stdev(same) if len(same) > 1 else None
            unusual = spread is not None and abs(mean - statistics.fmean(same)) > 3 * spread
            expected.append((hour, measure, len(values[hour, measure]), mean, statistics.fmean(same), spread, unusual))
        same_rows([tuple(r) for r in network.network_anomalies(spark, os.path.join(data_dir, folder)).collect()], expected)


def test_top_users_per_http_metric(spark, sf_dir):
    users = engagement.user_engagement_http(spark, sf_dir).collect()
    expected = [(m, i + 1, r["msisdn"], float(r[m])) for m in engagement.HTTP_FEATURES
                for i, r in enumerate(sorted(users, key=lambda r: (-r[m], r["msisdn"]))[:10])]
    same_rows([tuple(r) for r in engagement.top_users_per_http_metric(spark, sf_dir).collect()], expected)
