"""The analysis jobs against plain pandas over the same sessions."""

import os

import numpy as np
import pandas as pd
import pytest

from helpers import same_rows
from xdrlens.plans import engagement, experience, overview, profiling, satisfaction
from xdrlens.plans.common import sessions, table_path
from xdrlens.schema import APP_KEYS, NETWORK_COLUMNS, SESSION_DOUBLE_COLUMNS, TRAFFIC_COLUMNS
from xdrlens.sources.xdr import scan_session_columns

SIX_APPS = [a for a in APP_KEYS if a != "other"]
PAIRS = [(a, d) for a in SIX_APPS for d in ("dl", "ul")]


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def s(spark, folder):
    return sessions(spark, folder).toPandas().sort_values("session_id").reset_index(drop=True)


@pytest.fixture(scope="module")
def users(s):
    return s[s["msisdn"].notna()]


def check(found, expected):
    """Equal rows, whatever their order; columns are matched by name."""
    assert set(found.columns) == set(expected.columns)
    expected = expected[found.columns].astype(object)
    rows = [tuple(x.item() if hasattr(x, "item") else x for x in r) for r in expected.where(expected.notna(), None).itertuples(index=False)]
    same_rows([tuple(r) for r in found.collect()], rows)


def top(frame, by, n, *names):
    """The ``n`` rows with the highest ``by``, ties in the order of ``names``, ranked from 1."""
    out = frame.sort_values([by, *names], ascending=[False, *[True] * len(names)]).head(n).reset_index(drop=True)
    return out.assign(rank=out.index + 1)


def app_bytes(frame, app):
    return frame[f"{app}_dl_bytes"].fillna(0) + frame[f"{app}_ul_bytes"].fillna(0)


def http_users(users):
    g = users.groupby("msisdn")
    out = pd.DataFrame({"session_frequency": g["bearer_id"].count(), "duration_ms": g["dur_ms"].sum(),
                        "download_bytes": g["http_dl_bytes"].sum(), "upload_bytes": g["http_ul_bytes"].sum()}).reset_index()
    return out.assign(total_traffic_bytes=out["download_bytes"] + out["upload_bytes"])


def engaged_users(users):
    traffic = users[TRAFFIC_COLUMNS].fillna(0).sum(axis=1)
    g = users.assign(traffic=traffic).groupby("msisdn")
    return pd.DataFrame({"sessions": g["bearer_id"].count(), "total_minutes": g["dur_ms"].sum() / 60000, "total_traffic_bytes": g["traffic"].sum()}).reset_index()


def filled(s):
    return s.assign(**{c: s[c].fillna(s[c].mean()) for c in NETWORK_COLUMNS})


def by_user(s):
    """Mean filled measurements, and the handset of the first record."""
    kinds = s["handset_type"].value_counts()
    handset = s["handset_type"].fillna(min(kinds[kinds == kinds.max()].index))
    rows = filled(s).assign(handset_type=handset)
    g = rows[rows["msisdn"].notna()].groupby("msisdn")
    return g[NETWORK_COLUMNS].mean().assign(handset_type=g["handset_type"].agg(lambda x: x.iloc[0])).reset_index()


# --- sessions -----------------------------------------------------------------------

def test_missing_columns_are_named(spark, folder):
    with pytest.raises(ValueError, match=r"\['no_such'\].*bearer_id"):
        scan_session_columns(spark, table_path(folder, "xdr_data"), ["msisdn", "no_such"])


def test_app_bytes_and_proxies(spark, folder, s):
    both = {f"{a}_bytes_strict": s[f"{a}_dl_bytes"] + s[f"{a}_ul_bytes"] for a in APP_KEYS} | {f"{a}_bytes": app_bytes(s, a) for a in APP_KEYS}
    check(overview.session_app_bytes(spark, folder),
          pd.DataFrame({"session_id": s["session_id"], "msisdn": s["msisdn"], **both, "traffic_bytes": s[TRAFFIC_COLUMNS].fillna(0).sum(axis=1)}))
    dl, ul, seconds = s["http_dl_bytes"].fillna(0), s["http_ul_bytes"].fillna(0), s["dur_ms"].fillna(0) / 1000
    check(overview.session_proxy_metrics(spark, folder), pd.DataFrame({
        "session_id": s["session_id"], "msisdn": s["msisdn"], "handset_type": s["handset_type"], "retrans_dl_bytes": 0.02 * dl, "retrans_ul_bytes": 0.02 * ul,
        "rtt_dl_ms": 100 * dl / (ul + 1), "rtt_ul_ms": 80 * dl / (ul + 1), "tp_dl_bps": 8 * dl / (seconds + 1), "tp_ul_bps": 8 * ul / (seconds + 1)}))


def test_values_outside_the_fences_become_the_mean(spark, folder, s):
    expected = s[["session_id"]].copy()
    for c in ("dur_ms", "total_dl_bytes", "total_ul_bytes"):
        q1, q3 = s[c].quantile([0.25, 0.75])
        out = (s[c] < q1 - 1.5 * (q3 - q1)) | (s[c] > q3 + 1.5 * (q3 - q1))
        expected[c] = s[c].mask(out, s[c].mean())
    found = overview.outliers_replace_iqr(spark, folder)
    check(found.select("session_id", "dur_ms", "total_dl_bytes", "total_ul_bytes"), expected)


def test_column_profiles(spark, folder, s):
    n = s[SESSION_DOUBLE_COLUMNS]
    q = lambda p: n.quantile(p).to_numpy()
    check(profiling.describe_sessions(spark, folder), pd.DataFrame({
        "column_name": n.columns, "count": n.count().to_numpy(), "mean": n.mean().to_numpy(), "std": n.std().to_numpy(), "min": n.min().to_numpy(),
        "p25": q(0.25), "p50": q(0.5), "p75": q(0.75), "max": n.max().to_numpy()}))
    nulls = {r["column_name"]: (r["null_count"], r["null_pct"]) for r in profiling.null_profile(spark, folder).collect()}
    assert nulls == {c: (s[c].isna().sum(), pytest.approx(100 * s[c].isna().mean())) for c in s.columns}


def test_extreme_values(spark, folder, s):
    rows = []
    for m in ("tcp_dl_retrans_bytes", "rtt_dl_ms", "tp_dl_kbps"):
        v = s[m].dropna().sort_values()
        rows += [(m, "bottom", i + 1, x, None) for i, x in enumerate(v[:10])] + [(m, "top", i + 1, x, None) for i, x in enumerate(v[::-1][:10])]
        counts = v.value_counts().rename_axis("v").reset_index(name="n").sort_values(["n", "v"], ascending=[False, True])
        rows += [(m, "frequent", i + 1, x, n) for i, (x, n) in enumerate(counts.head(10).itertuples(index=False))]
    found = profiling.extreme_values(spark, folder).select("metric", "kind", "rank", "value", "count").collect()
    same_rows([tuple(r) for r in found], rows)


# --- handsets and applications ----------------------------------------------------------

def test_manufacturers_and_their_handsets(spark, folder, s):
    counts = s["handset_manufacturer"].value_counts().rename_axis("handset_manufacturer").reset_index(name="sessions")
    best = top(counts, "sessions", 3, "handset_manufacturer")
    check(overview.manufacturer_share(spark, folder), best.assign(
        pct_of_all=100 * best["sessions"] / len(s), pct_of_top=100 * best["sessions"] / best["sessions"].sum()))
    kinds = s.groupby(["handset_manufacturer", "handset_type"]).size().rename("sessions").reset_index()
    lists = [top(kinds[kinds["handset_manufacturer"] == m], "sessions", 5, "handset_type") for m in best["handset_manufacturer"]]
    check(overview.top_handsets_per_manufacturer(spark, folder), pd.concat(lists))


def test_applications(spark, folder, s, users):
    totals = pd.DataFrame({"app": APP_KEYS, "total_bytes": [app_bytes(users, a).sum() for a in APP_KEYS]})
    check(overview.top_apps(spark, folder), top(totals, "total_bytes", 3, "app"))
    sums = pd.DataFrame([(a, d, s[f"{a}_{d}_bytes"].sum() / 1024 ** 3) for a, d in PAIRS], columns=["app", "direction", "gib"])
    check(engagement.top_app_directions(spark, folder), top(sums, "gib", 3, "app", "direction"))
    cleaned = overview.clean_sessions(spark, folder).toPandas()
    dl, ul = [np.array([cleaned[f"{a}_{d}_bytes"].sum() for a in APP_KEYS]) for d in ("dl", "ul")]
    active = np.array([((cleaned[f"{a}_dl_bytes"] > 0) | (cleaned[f"{a}_ul_bytes"] > 0)).sum() for a in APP_KEYS])
    check(overview.app_usage_summary(spark, folder), pd.DataFrame({
        "app": APP_KEYS, "dl_bytes": dl, "ul_bytes": ul, "total_bytes": dl + ul, "active_sessions": active,
        "bytes_per_active_session": (dl + ul) / np.maximum(active, 1), "pct_of_all": 100 * (dl + ul) / (dl + ul).sum()}))


# --- subscribers ------------------------------------------------------------------------

def test_subscriber_totals(spark, folder, users):
    check(engagement.user_engagement_http(spark, folder), http_users(users))
    g = users.assign(**{f"{a}_bytes": users[f"{a}_dl_bytes"] + users[f"{a}_ul_bytes"] for a in APP_KEYS}).groupby("msisdn")
    dl, ul = g["total_dl_bytes"].sum(), g["total_ul_bytes"].sum()
    check(overview.user_behavior_with_apps(spark, folder), pd.DataFrame({
        "sessions": g.size(), "total_duration_ms": g["dur_ms"].sum(), "total_dl_bytes": dl, "total_ul_bytes": ul, "total_bytes": dl + ul,
        **{f"{a}_bytes": g[f"{a}_bytes"].sum() for a in APP_KEYS}}).reset_index())


def test_cleaned_subscriber_overview(spark, folder):
    cleaned = overview.clean_sessions(spark, folder).toPandas()
    g = cleaned[cleaned["msisdn"].notna()].groupby("msisdn")
    dl, ul = g["http_dl_bytes"].sum(), g["http_ul_bytes"].sum()
    rows = pd.DataFrame({
        "sessions": g["bearer_id"].count(), "total_duration_ms": g["dur_ms"].sum(), "mean_duration_ms": g["dur_ms"].mean(),
        "median_duration_ms": g["dur_ms"].median(), "http_dl_bytes": dl, "http_ul_bytes": ul, "http_total_bytes": dl + ul}).reset_index()
    check(overview.user_overview(spark, folder), rows)
    check(overview.user_ratios(spark, folder), pd.DataFrame({
        "msisdn": rows["msisdn"], "bytes_per_session": rows["http_total_bytes"] / rows["sessions"].replace(0, 1),
        "dl_ul_ratio": rows["http_dl_bytes"] / rows["http_ul_bytes"].replace(0, 1)}))
    edges = rows["total_duration_ms"].quantile(np.arange(11) / 10).to_numpy()
    if len(set(edges)) < 11:
        with pytest.raises(ValueError, match="not unique"):
            profiling.user_duration_deciles(spark, folder)
        return
    decile = 1 + (rows["total_duration_ms"].to_numpy()[:, None] > edges[1:-1]).sum(axis=1)
    per = rows.groupby(decile)["http_total_bytes"].agg(["count", "mean"])
    found = profiling.usage_by_duration_decile(spark, folder).select("decile", "label", "users", "mean_total_bytes").collect()
    same_rows([tuple(r) for r in found], [(int(d), f"D{d}", int(n), m) for d, n, m in per.itertuples()])


def test_top_lists(spark, folder, users):
    check(engagement.top_users(spark, folder), top(http_users(users), "total_traffic_bytes", 10, "msisdn"))
    engaged = engaged_users(users)
    lists = [top(engaged[["msisdn"]].assign(metric=m, value=engaged[m].astype(float)), "value", 10, "msisdn")
             for m in ("sessions", "total_minutes", "total_traffic_bytes")]
    check(engagement.top_users_per_metric(spark, folder), pd.concat(lists))
    sums = lambda values: values.groupby(users["msisdn"]).sum().rename("bytes").reset_index()
    check(engagement.top_users_per_app(spark, folder), pd.concat(top(sums(app_bytes(users, a)), "bytes", 10, "msisdn").assign(app=a) for a in APP_KEYS))
    check(engagement.top_users_per_app_direction(spark, folder), pd.concat(
        top(sums(users[f"{a}_{d}_bytes"]), "bytes", 10, "msisdn").assign(app=a, direction=d) for a, d in PAIRS))


def test_traffic_segments(spark, folder, users):
    engaged = engaged_users(users)
    edges = engaged["total_traffic_bytes"].quantile(np.arange(6) / 5).to_numpy()
    segment = 1 + (engaged["total_traffic_bytes"].to_numpy()[:, None] > edges[1:-1]).sum(axis=1)
    label = np.array(["Very Low", "Low", "Medium", "High", "Very High"])
    found = profiling.traffic_segments(spark, folder).select("msisdn", "segment", "label")
    check(found, pd.DataFrame({"msisdn": engaged["msisdn"], "segment": segment, "label": label[segment - 1]}))
    per = engaged.groupby(segment)["total_minutes"].agg(["count", "mean"]).reindex(range(1, 6))
    check(profiling.traffic_segment_summary(spark, folder), pd.DataFrame({
        "segment": range(1, 6), "label": label, "users": per["count"].fillna(0).astype(int).to_numpy(), "mean_total_minutes": per["mean"].to_numpy()}))


# --- network experience -----------------------------------------------------------------

def test_experience_of_subscribers(spark, folder, s):
    rows = by_user(s)
    found = experience.user_experience(spark, folder)
    names = [c for c in found.columns if c not in ("msisdn", "handset_type")]
    measured = {c: next(m for m in NETWORK_COLUMNS if m in c) for c in names}
    expected = pd.DataFrame({"msisdn": rows["msisdn"], "handset_type": rows["handset_type"], **{c: rows[m] for c, m in measured.items()}})
    check(found, expected)
    check(experience.preview_users(spark, folder), expected.sort_values("msisdn").head(5))
    full = filled(s)
    both = full.assign(
        mean_retrans_bytes=full["tcp_dl_retrans_bytes"] + full["tcp_ul_retrans_bytes"], mean_rtt_ms=full["rtt_dl_ms"] + full["rtt_ul_ms"],
        mean_tp_kbps=full["tp_dl_kbps"] + full["tp_ul_kbps"])
    g = both[both["msisdn"].notna()].groupby("msisdn")
    most = g["handset_type"].agg(lambda x: min(x.mode()) if x.notna().any() else None)
    check(experience.user_experience_combined(spark, folder), g[["mean_retrans_bytes", "mean_rtt_ms", "mean_tp_kbps"]].mean().assign(handset_type=most).reset_index())


def test_features_of_experience(spark, folder, s):
    tcp = experience.user_tcp_metrics(spark, folder).toPandas()
    speed = experience.throughput_by_handset(spark, folder).toPandas().set_index("handset_type")["mean_tp_dl_kbps"]
    rows = by_user(s)[["msisdn", "handset_type"]].merge(tcp, on="msisdn", how="left")
    rows["handset_tp_dl_kbps"] = rows["handset_type"].map(speed)
    features = ["retrans_ratio", "mean_rtt_ms", "handset_tp_dl_kbps"]
    check(experience.experience_features(spark, folder), rows[["msisdn"]].assign(**{c: rows[c].astype(float).fillna(rows[c].astype(float).mean()) for c in features}))


# --- standardised features, components, clusters and scores ---------------------------------

def z(frame):
    deviation = frame.std(ddof=0)
    return (frame - frame.mean()) / deviation.where(deviation > 0, 1)


def test_zscores_and_components(spark, folder, users):
    engaged = engaged_users(users)
    scaled = z(engaged[["sessions", "total_minutes", "total_traffic_bytes"]].astype(float))
    scaled.columns = ["z_sessions", "z_total_minutes", "z_total_traffic"]
    check(engagement.user_engagement_zscores(spark, folder), scaled.assign(msisdn=engaged["msisdn"]))
    behavior = overview.user_behavior(spark, folder).toPandas()
    x = z(behavior[["sessions", "total_duration_ms", "total_dl_bytes", "total_ul_bytes"]].astype(float)).to_numpy()
    _, size, axes = np.linalg.svd(x, full_matrices=False)
    axes *= np.sign(axes[np.arange(4), np.abs(axes).argmax(axis=1)])[:, None]
    share = size ** 2 / (size ** 2).sum()
    found = profiling.pca_scores(spark, folder).toPandas().set_index("msisdn").loc[behavior["msisdn"]]
    assert np.allclose(found[["pc1", "pc2"]], x @ axes[:2].T, atol=1e-6)
    assert np.allclose(found[["var_ratio1", "var_ratio2"]], share[:2])


def test_cluster_statistics_add_up(spark, folder, users):
    engaged = engaged_users(users)
    stats = engagement.engagement_cluster_stats(spark, folder).toPandas()
    members = engagement.engagement_clusters(spark, folder).toPandas().merge(engaged, on="msisdn")
    for name, column in (("sessions", "sessions"), ("minutes", "total_minutes"), ("traffic", "total_traffic_bytes")):
        expected = members.groupby("cluster")[column].agg(["min", "max", "mean", "sum"])
        assert np.allclose(stats.sort_values("cluster")[[f"{name}_{f}" for f in expected.columns]].astype(float), expected)
    assert stats["users"].sum() == len(engaged)


def nearest_distance(x, clusters, worst):
    """Distances from the centre, of those of ``clusters``, that ``worst`` picks."""
    centres = np.array([x[clusters == c].mean(axis=0) for c in sorted(set(clusters))])
    return np.linalg.norm(x - centres[worst(centres)], axis=1)


def test_scores(spark, folder):
    scaled = engagement.user_engagement_zscores(spark, folder).toPandas()
    clusters = engagement.engagement_clusters(spark, folder).toPandas().set_index("msisdn")["cluster"]
    x = scaled[["z_sessions", "z_total_minutes", "z_total_traffic"]].to_numpy()
    engaged = nearest_distance(x, clusters.loc[scaled["msisdn"]].to_numpy(), lambda c: c.mean(axis=1).argmin())
    check(satisfaction.engagement_score(spark, folder), pd.DataFrame({"msisdn": scaled["msisdn"], "engagement_score": engaged}))
    scores = satisfaction.satisfaction_score(spark, folder).toPandas()
    assert np.allclose(scores["satisfaction_score"], (scores["engagement_score"] + scores["experience_score"]) / 2, equal_nan=True)
    assert (scores["experience_score"].dropna() >= 0).all() and set(scores["msisdn"]) == set(scaled["msisdn"])
    best = top(scores[scores["satisfaction_score"].notna()], "satisfaction_score", 10, "msisdn")
    check(satisfaction.top_satisfied(spark, folder), best)
    groups = satisfaction.satisfaction_clusters(spark, folder).toPandas()
    whole = scores.dropna()
    assert groups["users"].sum() == len(whole) and sorted(groups["cluster"]) == [0, 1]
    assert np.average(groups["mean_satisfaction"], weights=groups["users"]) == pytest.approx(whole["satisfaction_score"].mean(), abs=1e-3)
