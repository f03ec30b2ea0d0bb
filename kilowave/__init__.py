"""kilowave: a Spark-native lakehouse for 15-minute smart-meter telemetry.

Keyed messages from a partitioned log are landed in Bronze, validated and
deduplicated into Silver, rolled up into Gold, summarised as KPIs and used to
forecast next-interval consumption.  Every operator is a function from
DataFrames to a DataFrame built from Spark's own expressions, so Catalyst can
prune, push down and pipeline the whole chain.
"""

__version__ = "0.1.0"
