"""One session table from all deliveries: the session file, SQL dumps and CSV exports.

The same record can come in several deliveries, and more than once in one.
Records are compared on all 47 typed columns, so rounding in an export or
another spelling makes another record. Lines that are not whole records are set
aside with their place, so that they can be asked for again.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from xdrlens.plans.common import sessions
from xdrlens.plans.ingest import SESSION_EXPORTS, raw_lines, type_session_text
from xdrlens.runtime import scratch_path
from xdrlens.schema import SESSION_COLUMNS, SOURCE_COLUMNS
from xdrlens.sources import csv_lines, dump

log = logging.getLogger(__name__)

RECORD_COLUMNS = SESSION_COLUMNS[1:]
FIELDS = len(SOURCE_COLUMNS)
# Deliveries in order of preference: a record is credited to the first that holds it.
DELIVERIES = ["session_file", "dump", "csv"]


@dataclass
class Unified:
    """Where ``unify`` has written its tables."""

    sessions: str  # distinct records, with copies, source and the copies of each delivery
    quarantine: str  # source, file, line_no and text of malformed lines
    report: str  # per source: records read, repeated and quarantined


def dump_fields(text: Column) -> Column:
    """Number of fields of a dumped line. Tabs inside values are escaped."""
    return F.size(F.split(text, "\t", -1))


def csv_is_whole(text: Column) -> Column:
    """Whether a CSV line has as many fields as a session record, commas inside quotes not counted."""
    schema = ", ".join(f"c{i} STRING" for i in range(FIELDS)) + ", broken STRING"
    options = {"mode": "PERMISSIVE", "escape": "\"", "columnNameOfCorruptRecord": "broken"}
    return F.from_csv(text, schema, options)["broken"].isNull()


def unify(session_file: DataFrame, lines: DataFrame, output: str) -> Unified:
    """Write the distinct records of all deliveries, the malformed lines and a report under ``output``.

    ``session_file`` holds typed records, ``lines`` the raw lines of dumps and
    exports. The copies of all sources add up to the records read less those
    quarantined, and neither the order of files nor of lines matters.
    """
    dumped = dump.extract_copy_rows(lines).withColumn("whole", dump_fields(F.col("text")) == FIELDS)
    exports = lines.where(F.col("file").rlike(SESSION_EXPORTS)).select("file", "line_no", "text")
    exported = exports.where((F.col("line_no") > 1) & (F.col("text") != "")).withColumn("whole", csv_is_whole(F.col("text")))
    typed = {
        "session_file": session_file,
        "dump": type_session_text(dump.copy_rows_to_table(dumped.where("whole"), dump.ddl_columns(lines)), "line_no"),
        "csv": type_session_text(csv_lines.parse_csv_lines(exported.where("whole"), csv_lines.header_names(exports)), "line_no"),
    }
    records = None
    for source in DELIVERIES:
        part = typed[source].select(*RECORD_COLUMNS, F.lit(source).alias("from"))
        records = part if records is None else records.unionByName(part)
    # Copies are counted before the shuffle, so a record repeated millions of times is no hot key.
    distinct = records.groupBy(*RECORD_COLUMNS).agg(
        F.count("*").alias("copies"), *[F.count_if(F.col("from") == s).alias(f"from_{s}") for s in DELIVERIES])
    out = Unified(*[f"{output.rstrip('/')}/{name}" for name in ("sessions", "quarantine", "report")])
    distinct.withColumn("source", first_delivery(DELIVERIES)).write.mode("overwrite").parquet(out.sessions)

    broken = [frame.where("NOT whole").select(F.lit(source).alias("source"), "file", "line_no", "text")
              for source, frame in (("dump", dumped), ("csv", exported))]
    broken[0].union(broken[1]).write.mode("overwrite").parquet(out.quarantine)
    write_report(session_file.sparkSession, out)
    return out


def first_delivery(sources: Sequence[str]) -> Column:
    return F.coalesce(*[F.when(F.col(f"from_{s}") > 0, s) for s in sources])


def write_report(spark: SparkSession, out: Unified) -> None:
    """Per source: records read, those that repeat one counted already, and lines quarantined."""
    table = spark.read.parquet(out.sessions)
    held = F.array(*[F.struct(F.lit(s).alias("source"), F.col(f"from_{s}").alias("whole"), (F.col("source") == s).cast("long").alias("first"))
                     for s in DELIVERIES])
    counts = table.select(F.explode(held).alias("h")).groupBy("h.source").agg(F.sum("h.whole").alias("whole"), F.sum("h.first").alias("first"))
    every = spark.createDataFrame([(s,) for s in DELIVERIES], "source string")
    quarantined = spark.read.parquet(out.quarantine).groupBy("source").agg(F.count("*").alias("quarantined"))
    zero = lambda c: F.coalesce(F.col(c), F.lit(0))
    report = every.join(counts, "source", "left").join(quarantined, "source", "left").select(
        "source", (zero("whole") + zero("quarantined")).alias("read"), (zero("whole") - zero("first")).alias("repeated"),
        zero("quarantined").alias("quarantined"))
    report.coalesce(1).write.mode("overwrite").parquet(out.report)
    for r in spark.read.parquet(out.report).collect():
        log.info("%s: %d records read, %d repeated, %d quarantined", *r)


def unify_deliveries(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Every distinct session record of the data folder once, with its copies and first source."""
    out = unify(sessions(spark, data_dir), raw_lines(spark, data_dir), output or scratch_path(spark, "unified"))
    return spark.read.parquet(out.sessions).select(*RECORD_COLUMNS, "copies", "source")
