"""Canonical session schema and the names used throughout the library.

Source files (SQL dumps, CSV exports) carry the operator's original column
names; the canonical session table uses snake_case names. ``SOURCE_COLUMNS``
lists the 47 source columns in source order together with the canonical name
and the canonical type of each.
"""

from __future__ import annotations

# Applications that have their own byte counters, in source order:
# (canonical prefix, name as spelled in source columns and in the app mart).
APPS: list[tuple[str, str]] = [
    ("social_media", "Social Media"),
    ("google", "Google"),
    ("email", "Email"),
    ("youtube", "Youtube"),
    ("netflix", "Netflix"),
    ("gaming", "Gaming"),
    ("other", "Other"),
]
APP_KEYS: list[str] = [a for a, _ in APPS]
APP_LABELS: dict[str, str] = dict(APPS)
# Applications ranked per direction and used for PCA leave one out.
APPS_WITHOUT_OTHER: list[str] = [a for a in APP_KEYS if a != "other"]
APPS_WITHOUT_YOUTUBE: list[str] = [a for a in APP_KEYS if a != "youtube"]
DIRECTIONS: list[str] = ["dl", "ul"]

# The 47 source columns: (source name, canonical name, canonical type).
# Identifier and name columns stay text; every measure is a double.
SOURCE_COLUMNS: list[tuple[str, str, str]] = [
    ("Bearer Id", "bearer_id", "string"),
    ("Start", "start_ts", "timestamp_ntz"),
    ("Start ms", "start_ms", "double"),
    ("End", "end_ts", "timestamp_ntz"),
    ("End ms", "end_ms", "double"),
    ("Dur. (ms)", "dur_ms", "double"),
    ("IMSI", "imsi", "string"),
    ("MSISDN/Number", "msisdn", "string"),
    ("IMEI", "imei", "string"),
    ("Last Location Name", "last_location", "string"),
    ("Avg RTT DL (ms)", "rtt_dl_ms", "double"),
    ("Avg RTT UL (ms)", "rtt_ul_ms", "double"),
    ("Avg Bearer TP DL (kbps)", "tp_dl_kbps", "double"),
    ("Avg Bearer TP UL (kbps)", "tp_ul_kbps", "double"),
    ("TCP DL Retrans. Vol (Bytes)", "tcp_dl_retrans_bytes", "double"),
    ("TCP UL Retrans. Vol (Bytes)", "tcp_ul_retrans_bytes", "double"),
    ("DL TP < 50 Kbps (%)", "tp_dl_band1_pct", "double"),
    ("50 Kbps < DL TP < 250 Kbps (%)", "tp_dl_band2_pct", "double"),
    ("250 Kbps < DL TP < 1 Mbps (%)", "tp_dl_band3_pct", "double"),
    ("DL TP > 1 Mbps (%)", "tp_dl_band4_pct", "double"),
    ("UL TP < 10 Kbps (%)", "tp_ul_band1_pct", "double"),
    ("10 Kbps < UL TP < 50 Kbps (%)", "tp_ul_band2_pct", "double"),
    ("50 Kbps < UL TP < 300 Kbps (%)", "tp_ul_band3_pct", "double"),
    ("UL TP > 300 Kbps (%)", "tp_ul_band4_pct", "double"),
    ("HTTP DL (Bytes)", "http_dl_bytes", "double"),
    ("HTTP UL (Bytes)", "http_ul_bytes", "double"),
    ("Activity Duration DL (ms)", "activity_dl_ms", "double"),
    ("Activity Duration UL (ms)", "activity_ul_ms", "double"),
    ("Dur. (ms).1", "dur_ms_1", "double"),
    ("Handset Manufacturer", "handset_manufacturer", "string"),
    ("Handset Type", "handset_type", "string"),
] + [
    (f"{label} {d.upper()} (Bytes)", f"{key}_{d}_bytes", "double")
    for key, label in APPS
    for d in DIRECTIONS
] + [
    ("Total UL (Bytes)", "total_ul_bytes", "double"),
    ("Total DL (Bytes)", "total_dl_bytes", "double"),
]

SOURCE_TO_CANONICAL: dict[str, str] = {s: c for s, c, _ in SOURCE_COLUMNS}
CANONICAL_TYPES: dict[str, str] = {c: t for _, c, t in SOURCE_COLUMNS}

# Column names of the typed Parquet session file ("xdr_data"): as canonical,
# except that start and end are still the raw text columns.
RAW_PARQUET_NAMES: dict[str, str] = {
    c: {"start_ts": "start_time", "end_ts": "end_time"}.get(c, c) for _, c, _ in SOURCE_COLUMNS
}

# Canonical session table S: session_id followed by the 47 canonical columns.
SESSION_COLUMNS: list[str] = ["session_id"] + [c for _, c, _ in SOURCE_COLUMNS]
SESSION_DOUBLE_COLUMNS: list[str] = [c for _, c, t in SOURCE_COLUMNS if t == "double"]
SESSION_STRING_COLUMNS: list[str] = [c for _, c, t in SOURCE_COLUMNS if t == "string"]
# Identifier columns are never typed as numbers: long digit strings lose
# precision as doubles.
IDENTIFIER_SOURCE_COLUMNS: list[str] = ["Bearer Id", "IMSI", "MSISDN/Number", "IMEI"]


def app_col(app: str, direction: str) -> str:
    """Canonical byte column of one application and direction."""
    return f"{app}_{direction}_bytes"


APP_BYTE_COLUMNS: list[str] = [app_col(a, d) for a in APP_KEYS for d in DIRECTIONS]

# Columns the overview cleaning works on: duration, HTTP and the 14 app columns.
OVERVIEW_CLEAN_COLUMNS: list[str] = ["dur_ms", "http_dl_bytes", "http_ul_bytes"] + APP_BYTE_COLUMNS
# Traffic of a session: HTTP bytes plus every application byte column.
TRAFFIC_COLUMNS: list[str] = ["http_dl_bytes", "http_ul_bytes"] + APP_BYTE_COLUMNS
# The six measured network metrics.
NETWORK_COLUMNS: list[str] = [
    "tcp_dl_retrans_bytes", "tcp_ul_retrans_bytes", "rtt_dl_ms", "rtt_ul_ms", "tp_dl_kbps", "tp_ul_kbps",
]
# Columns the batch report needs from the session file.
BATCH_REPORT_COLUMNS: list[str] = [
    "msisdn", "handset_type", "handset_manufacturer", "bearer_id", "dur_ms", "http_dl_bytes", "http_ul_bytes",
] + APP_BYTE_COLUMNS

# The PostgreSQL COPY text format marks a missing cell with this text.
NULL_MARKER = "\\N"
