"""Streaming laws: the incremental load equals the batch session table with
re-deliveries removed, whatever the batch split and wherever it is stopped;
the hourly stream equals the batch aggregate over distinct records."""

import os
import shutil

import pytest

from pyspark.sql import functions as F

from helpers import same_rows
from xdrlens.streaming.sessions import fingerprint
from xdrlens.plans.common import sessions, table_path
from xdrlens.schema import APP_KEYS, SESSION_COLUMNS, app_col
from xdrlens.streaming import sessions as stream

RAW_CELLS = SESSION_COLUMNS[1:]


def distinct_batch(spark, folder):
    """Batch reference: S keeping the first delivery of each distinct record."""
    s = sessions(spark, folder)
    raw = spark.read.parquet(table_path(folder, "xdr_data"))
    fp = stream.fingerprint(stream.RAW_COLUMNS)
    from xdrlens.sources.xdr import with_file_position
    pos = with_file_position(raw).select("session_id", *fp)
    firsts = pos.groupBy("_fp1", "_fp2").agg(F.min("session_id").alias("session_id"))
    return s.join(firsts.select("session_id"), "session_id", "left_semi")


def split_into_files(spark, folder, landing, parts):
    """Copy the session file into ``parts`` files of consecutive records,
    named in arrival order, so the stream sees several arrivals."""
    from xdrlens.sources.xdr import with_file_position
    raw = spark.read.parquet(table_path(folder, "xdr_data"))
    pos = with_file_position(raw, "_pos")
    n = raw.count()
    size = n // parts + 1
    for i in range(parts):
        chunk = pos.where((F.col("_pos") >= i * size) & (F.col("_pos") < (i + 1) * size)).orderBy("_pos").drop("_pos")
        tmp = os.path.join(landing, f"_tmp{i}")
        chunk.coalesce(1).write.parquet(tmp)
        [f] = [x for x in os.listdir(tmp) if x.endswith(".parquet")]
        shutil.move(os.path.join(tmp, f), os.path.join(landing, f"part-{i:03d}.parquet"))
        shutil.rmtree(tmp)


def test_incremental_load_equals_distinct_batch(spark, data_dir, scratch_dir):
    folder = os.path.join(data_dir, "odd")
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    split_into_files(spark, folder, landing, 3)
    target, ck = os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "ck")
    # Stop after one file: only one file has arrived.
    staged = os.path.join(scratch_dir, "staged")
    os.makedirs(staged)
    files = sorted(os.listdir(landing))
    shutil.copy(os.path.join(landing, files[0]), staged)
    first = stream.run_incremental_load(spark, staged, target, ck, files_per_trigger=1).count()
    assert first > 0
    for f in files[1:]:
        shutil.copy(os.path.join(landing, f), staged)
    got = stream.run_incremental_load(spark, staged, target, ck, files_per_trigger=1)
    expected = distinct_batch(spark, folder)
    assert got.count() == expected.count()
    same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.select(*SESSION_COLUMNS).collect()])


def test_replayed_batch_is_not_repeated(spark, data_dir, scratch_dir):
    folder = os.path.join(data_dir, "odd")
    source = table_path(folder, "xdr_data")
    glob = source[:-1] + "[" + source[-1] + "]"
    target, ck = os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "ck")
    types = stream.source_types(spark.read.parquet(source))
    sink = stream.IncrementalSessionLoad(target, types)
    raw = spark.read.parquet(source).select(
        *stream.RAW_COLUMNS, F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    sink(raw, 0)
    sink(raw, 0)
    once = stream.read_session_table(spark, target).count()
    assert once == distinct_batch(spark, folder).count()
    again = stream.run_incremental_load(spark, glob, os.path.join(scratch_dir, "t2"), ck)
    assert again.count() == once


@pytest.mark.parametrize("folder,lateness", [
    # Records arrive in rough time order, within the three days allowed.
    ("sf0.01", stream.LATENESS),
    # The odd rows arrive in random order over a month: the bound must cover it.
    ("odd", "60 days"),
])
def test_hourly_stream_equals_batch(spark, data_dir, scratch_dir, folder, lateness):
    folder = os.path.join(data_dir, folder)
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    split_into_files(spark, folder, landing, 4)
    got = stream.run_hourly_usage(spark, landing, os.path.join(scratch_dir, "h"), os.path.join(scratch_dir, "ck"),
                                  files_per_trigger=1, lateness=lateness)
    d = distinct_batch(spark, folder).where(F.col("start_ts").isNotNull())
    long = d.select(F.date_trunc("HOUR", "start_ts").cast("timestamp_ntz").alias("window_start"), F.explode(F.array(*[
        F.struct(F.lit(a).alias("app"), (F.coalesce(app_col(a, "dl"), F.lit(0.0)) + F.coalesce(app_col(a, "ul"), F.lit(0.0))).alias("b"))
        for a in APP_KEYS])).alias("e"))
    expected = long.groupBy("window_start", F.col("e.app").alias("app")).agg(
        F.count("*").alias("sessions"), F.sum("e.b").alias("bytes"))
    same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()], rel=1e-9)


def test_fingerprints_tell_records_apart_by_where_a_null_stands(spark):
    rows = [("5", None), (None, "5"), ("5", "5"), (None, None), ("5", None)]
    keyed = spark.createDataFrame(rows, "a string, b string").select("a", "b", *fingerprint(["a", "b"]))
    assert keyed.select("_fp1").distinct().count() == keyed.select("_fp2").distinct().count() == 4
