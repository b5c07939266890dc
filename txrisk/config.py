"""Recommended Spark settings for running the jobs on a large cluster.

The jobs set no configuration themselves; these are the settings they are
designed around, to pass at submit time or through ``apply``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

CLUSTER_CONF = {
    # Re-plan at runtime: coalesce small shuffle partitions, split skewed ones,
    # and turn joins with a small measured side into broadcast joins.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # Start wide; AQE coalesces. About 2-3 partitions per core of the cluster.
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.files.maxPartitionBytes": "256m",
    # Broadcast only sides whose measured size is below this bound.
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    # UTC throughout; the operators do not depend on it, but reports print in it.
    "spark.sql.session.timeZone": "UTC",
    # Streaming state (score de-duplication, streaming aggregation) on RocksDB.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Outputs of replaced partitions: only the partitions written are replaced.
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def apply(builder: SparkSession.Builder, overrides: dict | None = None) -> SparkSession.Builder:
    """Add the recommended settings (and ``overrides``) to a session builder."""
    for key, value in {**CLUSTER_CONF, **(overrides or {})}.items():
        builder = builder.config(key, value)
    return builder
