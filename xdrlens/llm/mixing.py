"""Mixing documents of many sources to target weights by Poisson replication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from xdrlens.llm.columns import free_name
from xdrlens.runtime import broadcast_if_small

# Sources get weights in proportion to their size to this power: small sources
# are repeated and large ones thinned, without ignoring how much text they hold.
SIZE_EXPONENT = 0.7

# A rates table of at most this many sources is broadcast; larger ones are joined by key.
BROADCAST_SOURCES = 10_000


def source_rates(docs: DataFrame, weights: dict[str, float] | None = None, exponent: float = SIZE_EXPONENT) -> DataFrame:
    """Mean number of copies (``_rate``) for the documents of every source.

    The output is meant to be as large as the input, with each source holding
    its share of the characters. ``weights`` gives the shares (they are
    normalised; sources that are not named get none); without it they follow
    ``size ** exponent``. A null source is a source of its own.
    """
    sizes = docs.groupBy(F.col("source").alias("_source")).agg(
        F.sum(F.coalesce(F.length("text"), F.lit(0)) + 1).cast("double").alias("size"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow("size", F.lit(exponent)))
    elif weights:
        named = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])
        sizes = sizes.withColumn("weight", F.coalesce(named[F.coalesce("_source", F.lit(""))].cast("double"), F.lit(0.0)))
    else:
        sizes = sizes.withColumn("weight", F.lit(0.0))
    total = sizes.agg(F.sum("size").alias("size"), F.sum("weight").alias("weight")).first()
    scale = (total["size"] or 0.0) / (total["weight"] or 1.0)
    return sizes.select("_source", (F.col("weight") / F.col("size") * scale).alias("_rate"))


# Distribution function of the Poisson distribution at 0, 1, 2, ..., far into its
# tail. Each step adds the log of rate / k, so large rates do not underflow.
_POISSON_CDF = """
aggregate(
  sequence(1, cast(ceil(_rate + 12 * sqrt(_rate) + 12) AS int)),
  named_struct('log', -_rate, 'cdf', array(exp(-_rate))),
  (acc, k) -> named_struct(
    'log', acc.log + ln(_rate / k),
    'cdf', array_append(acc.cdf, element_at(acc.cdf, -1) + exp(acc.log + ln(_rate / k)))),
  acc -> acc.cdf)
"""


def mix_sources(
    docs: DataFrame, weights: dict[str, float] | None = None, exponent: float = SIZE_EXPONENT, seed: int = 0,
) -> DataFrame:
    """``docs`` repeated to the target weights and shuffled, plus ``_copy`` (from 1; see ``free_name``).

    Every document is repeated k times, where k is the Poisson quantile (mean:
    the source's rate) of a uniform number hashed from seed, id and text. The
    result therefore does not depend on partitions or lost executors. Repeated
    rows get equal counts. Rows are dealt to partitions and ordered by a hash
    of document and copy, which is a global shuffle.
    """
    rates = source_rates(docs, weights, exponent).where("_rate > 0").withColumn("_cdf", F.expr(_POISSON_CDF))
    identity = [F.xxhash64("_row.doc_id", "_row.text")]
    uniform = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *identity), 11) / F.lit(float(1 << 53))
    copies = F.size(F.filter("_cdf", lambda c: c <= F.col("_uniform")))
    return (
        docs.select(F.struct("*").alias("_row"))
        .join(broadcast_if_small(rates, BROADCAST_SOURCES), F.col("_row.source").eqNullSafe(F.col("_source")))
        .withColumn("_uniform", uniform).withColumn("_copies", copies).where("_copies > 0")
        .select("_row", F.explode(F.sequence(F.lit(1), "_copies")).alias("_copy"))
        .withColumn("_order", F.xxhash64(F.lit(seed + 1), *identity, "_copy"))
        .repartition("_order").sortWithinPartitions("_order")
        .select("_row.*", F.col("_copy").alias(free_name(docs, "_copy")))
    )


def mixed_documents(spark, data_dir: str) -> DataFrame:
    """All documents mixed to weights that flatten the sizes of their sources."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return mix_sources(docs).toDF(*docs.columns, "copy")
