"""xdrlens: Spark-native analytics over mobile-network session (xDR) records.

The package turns raw session records into handset and application rankings,
per-subscriber engagement and network-experience metrics, quantile segments,
correlations, principal components, clusters and satisfaction scores. Every
job is a composition of DataFrame / SQL / MLlib operations, so the same code
runs on a laptop and on a large cluster.

Layout:
    xdrlens.sources    -- readers and writers (Parquet, SQL text dumps, CSV
                          lines, JDBC, subscriber marts)
    xdrlens.functions  -- column expressions (cell parsing, safe arithmetic)
    xdrlens.operators  -- generic DataFrame -> DataFrame operators (cleaning,
                          quantiles, ranking, binning, correlation, ML)
    xdrlens.plans      -- the named analytics jobs built from the operators
    xdrlens.streaming  -- Structured Streaming jobs (incremental loads,
                          running hourly usage)
"""

__version__ = "0.1.0"
