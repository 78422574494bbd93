"""Jobs that follow subscribers, against plain Python and pandas."""

import collections
import datetime as dt
import itertools
import os
import random

import numpy as np
import pytest

from helpers import same_rows
from xdrlens.plans import experience, subscribers
from xdrlens.plans.common import sessions
from xdrlens.schema import NETWORK_COLUMNS, SESSION_COLUMNS

MS = dt.timedelta(milliseconds=1)
SCHEMA = """session_id long, msisdn string, start_ts timestamp_ntz, start_ms double, dur_ms double,
    total_dl_bytes double, total_ul_bytes double, handset_type string"""


def periods(rows):
    by_user = collections.defaultdict(list)
    for _, user, start, ms, lasts, down, up, _ in rows:
        if user is not None and start is not None and lasts is not None and lasts > 0:
            opens = start + (ms or 0) * MS
            by_user[user].append((opens, opens + min(lasts, 86_399_999) * MS, (down or 0) + (up or 0)))
    out = []
    for user, spans in by_user.items():
        merged = []
        for opens, closes, traffic in sorted(spans):
            if merged and opens <= merged[-1][1]:
                last = merged[-1]
                last[1:] = [max(last[1], closes), last[2] + 1, last[3] + traffic]
            else:
                merged.append([opens, closes, 1, traffic])
        out += [(user, *m) for m in merged]
    return out


def handsets(rows):
    by_user = collections.defaultdict(list)
    for number, user, start, ms, _, _, _, handset in rows:
        if None not in (user, start, handset):
            by_user[user].append((start + (ms or 0) * MS, number, handset))
    out = []
    for user, records in by_user.items():
        runs = [list(g) for _, g in itertools.groupby(sorted(records), key=lambda r: r[2])]
        ends = [*[r[0][0] for r in runs[1:]], None]
        out += [(user, n, r[0][2], r[0][0], end, len(r)) for n, (r, end) in enumerate(zip(runs, ends), 1)]
    return out


def retention(rows):
    days = collections.defaultdict(set)
    for _, user, start, *_ in rows:
        if user is not None and start is not None:
            days[user].add(start.date())
    if not days:
        return []
    first, last = min(map(min, days.values())), max(map(max, days.values()))
    weeks = {u: {(d - first).days // 7 for d in ds} for u, ds in days.items()}
    out = []
    for cohort in sorted({min(w) for w in weeks.values()}):
        members = [w for w in weeks.values() if min(w) == cohort]
        for week in range(cohort, (last - first).days // 7 + 1):
            active = sum(week in w for w in members)
            out.append((first + dt.timedelta(7 * cohort), week - cohort, len(members), active, active / len(members),
                        first + dt.timedelta(7 * week + 6) <= last))
    return out


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(8)
    start = dt.datetime(2026, 3, 2, 21, 30)
    made = [(
        i, draw.choice(["a", "a", "a", "b", "c", None]), start + dt.timedelta(minutes=draw.randrange(60 * 24 * 20)), draw.choice([None, 0.0, 999.0]),
        draw.choice([1.0, 60_000.0, 3_600_000.0, 4e7, 9e9, 0.0, None, -5.0]), draw.choice([None, 5.0]), 7.0,
        draw.choice(["x", "x", "x", "y", "undefined", None])) for i in range(400)]
    # One session opens when the other closes; equal moments; no start; one subscriber seen once, weeks later.
    made += [(900, "d", start, 0.0, 60_000.0, 1.0, 1.0, "x"), (901, "d", start + dt.timedelta(minutes=1), None, 5.0, 1.0, 1.0, "y"),
             (899, "d", start, None, 1.0, None, None, "y"), (902, "d", None, 1.0, 5.0, 1.0, 1.0, "z"),
             (903, "e", start + dt.timedelta(days=40), None, 5.0, None, 1.0, "z")]
    return made


@pytest.mark.parametrize("job, expected", [
    (subscribers.periods_online, periods), (subscribers.handset_periods, handsets), (subscribers.cohort_retention, retention)])
def test_subscribers_over_time(spark, rows, job, expected):
    table = spark.createDataFrame(rows, SCHEMA)
    same_rows([tuple(r) for r in job(table.repartition(5)).collect()], expected(rows))
    assert job(table.limit(0)).count() == 0


def test_jobs_on_tables_with_repeated_records(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    columns = [c.split()[0] for c in SCHEMA.replace("\n", " ").split(",")]
    every = [tuple(r) for r in sessions(spark, folder).select(*columns).collect()]
    same_rows([tuple(r) for r in subscribers.retention_cohorts(spark, folder).collect()], retention(every))
    once = sessions(spark, folder).groupBy(*SESSION_COLUMNS[1:]).agg({"session_id": "min"}).withColumnRenamed("min(session_id)", "session_id")
    distinct = [tuple(r) for r in once.select(*columns).collect()]
    same_rows([tuple(r) for r in subscribers.online_periods(spark, folder).collect()], periods(distinct))
    same_rows([tuple(r) for r in subscribers.handset_history(spark, folder).collect()], handsets(distinct))


def test_profile_of_clipped_totals(spark, data_dir, scratch_dir):
    folder = os.path.join(data_dir, "sf0.001")
    found = subscribers.subscriber_profile(spark, folder, f"{scratch_dir}/profile").toPandas().set_index("msisdn").sort_index()
    s = sessions(spark, folder).toPandas()
    g = s[s["msisdn"].notna()].groupby("msisdn")
    users = g[["dur_ms", "total_dl_bytes", "total_ul_bytes"]].sum().set_axis(["total_duration_ms", "total_dl_bytes", "total_ul_bytes"], axis=1)
    users.insert(0, "sessions", g.size().astype(float))
    users["total_bytes"] = users["total_dl_bytes"] + users["total_ul_bytes"]
    for c in ("sessions", "total_duration_ms", "total_bytes"):
        q1, q3 = users[c].quantile([0.25, 0.75])
        users[c] = users[c].clip(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
    np.testing.assert_allclose(found[users.columns], users.sort_index(), rtol=1e-9)
    edges = users["total_bytes"].quantile(np.arange(1, 10) / 10).to_numpy()
    assert (found["decile"] == 1 + (found["total_bytes"].to_numpy()[:, None] > edges).sum(axis=1)).all()
    x = found[list(users.columns[:4])]
    z = ((x - x.mean()) / x.std(ddof=0).replace(0, 1)).to_numpy()
    _, size, axes = np.linalg.svd(z, full_matrices=False)
    for i in range(2):
        expected = z @ axes[i]
        np.testing.assert_allclose(found[f"pc{i + 1}"] * np.sign(found[f"pc{i + 1}"] @ expected), expected, atol=1e-6)
    read = lambda name: spark.read.parquet(f"{scratch_dir}/profile/{name}").toPandas()
    np.testing.assert_allclose(read("components").sort_values("component")["explained_ratio"], (size**2 / (size**2).sum())[:2], rtol=1e-6)
    assert read("volume_boxes")["users"].sum() == len(users) and len(read("correlations")) > 0


def test_segments_of_measured_experience(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    found = experience.experience_segments(spark, folder).toPandas().set_index("msisdn").sort_index()
    s = sessions(spark, folder).toPandas()
    for c in NETWORK_COLUMNS:
        mean = s[c].mean()
        x = s[c].fillna(mean)
        q1, q3 = x.quantile([0.25, 0.75])
        s[c] = x.where(x.between(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)), mean)
    pairs = {"mean_retrans_bytes": "tcp_{}_retrans_bytes", "mean_rtt_ms": "rtt_{}_ms", "mean_tp_kbps": "tp_{}_kbps"}
    for name, column in pairs.items():
        s[name] = s[column.format("dl")] + s[column.format("ul")]
    means = s[s["msisdn"].notna()].groupby("msisdn")[list(pairs)].mean().sort_index()
    np.testing.assert_allclose(found[list(pairs)], means, rtol=1e-9)
    z = ((means - means.mean()) / means.std(ddof=0)).to_numpy()
    segment = found["segment"].to_numpy()
    centres = np.stack([z[segment == i].mean(axis=0) for i in range(3)])
    assert (((z[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1) == segment).all()
    assert (np.diff(centres @ [1, 1, -1]) > 0).all()
    assert (found["label"] == np.array(["optimal", "average", "challenged"])[segment]).all()
