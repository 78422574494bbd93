"""Jobs over the data folders: loading split files, mart appends and the
train/test split."""

import os

from pyspark.sql import functions as F

from helpers import same_rows
from xdrlens.plans import satisfaction
from xdrlens.plans.common import sessions, table_path
from xdrlens.schema import SESSION_COLUMNS
from xdrlens.sources.xdr import load_sessions, with_file_position


def test_split_session_files_load_alike(spark, data_dir, scratch_dir):
    folder = os.path.join(data_dir, "odd")
    raw = spark.read.parquet(table_path(folder, "xdr_data"))
    pos = with_file_position(raw, "_pos")
    n = raw.count()
    # Three files of consecutive records, named in file order.
    for i, (lo, hi) in enumerate([(0, n // 3), (n // 3, n // 2), (n // 2, n)]):
        (pos.where((F.col("_pos") >= lo) & (F.col("_pos") < hi)).orderBy("_pos").drop("_pos")
         .coalesce(1).write.parquet(os.path.join(scratch_dir, f"part-{i}.parquet")))
    split = load_sessions(spark, os.path.join(scratch_dir, "part-*.parquet"))
    whole = sessions(spark, folder)
    same_rows([tuple(r) for r in split.select(*SESSION_COLUMNS).collect()],
              [tuple(r) for r in whole.select(*SESSION_COLUMNS).collect()])


def test_train_test_split_is_layout_free(spark):
    keys = spark.range(20000).select(F.format_string("336%08d", "id").alias("msisdn"))
    a = {r["msisdn"]: r["is_test"] for r in satisfaction.split_users(keys).collect()}
    b = {r["msisdn"]: r["is_test"] for r in satisfaction.split_users(keys.repartition(7, F.rand(1))).collect()}
    assert a == b
    share = sum(a.values()) / len(a)
    assert 0.18 < share < 0.22
