"""Session settings sized to the data a job reads.

Spark's defaults (200 shuffle partitions, 128 MB scan splits) suit gigabytes,
not a hundred terabytes.  :func:`sized_settings` derives the shuffle and scan
partitioning from the input volume so each task handles a few hundred
megabytes: enough to amortise task overhead, small enough to sort and
aggregate in executor memory without heavy spilling.  Adaptive execution then
coalesces small shuffle partitions, splits skewed ones in joins and
rebalances, and switches joins to broadcast when a side turns out small.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

MB = 1024 * 1024
# Target bytes per task for scans and shuffles.
TARGET_PARTITION_BYTES = 256 * MB


def sized_settings(input_bytes: int, target_partition_bytes: int = TARGET_PARTITION_BYTES) -> dict[str, str]:
    """Spark SQL settings for a job reading about ``input_bytes``."""
    shuffle_partitions = max(200, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.sources.partitionOverwriteMode": "static",
    }


def apply_settings(spark: SparkSession, settings: dict[str, str]) -> None:
    for key, value in settings.items():
        spark.conf.set(key, value)
