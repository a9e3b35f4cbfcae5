"""Session settings the batch and streaming jobs rely on at scale.

Applied by the command-line job only where the launcher (spark-submit
``--conf`` or ``spark-defaults.conf``) did not set them, so a cluster's own
choices always win.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Adaptive execution re-plans joins from run-time sizes (broadcasting a side
# only when it proved small), coalesces small shuffle partitions and splits
# skewed ones; 256 MB input splits and shuffle partitions keep tasks large
# enough to amortise scheduling yet small enough to sort and aggregate in
# executor memory.
SCALE_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
}


def apply_scale_defaults(spark: SparkSession) -> dict[str, str]:
    """Set each of :data:`SCALE_DEFAULTS` the launcher left unset; return what was set."""
    launched = spark.sparkContext.getConf()
    applied = {}
    for key, value in SCALE_DEFAULTS.items():
        if not launched.contains(key):
            spark.conf.set(key, value)
            applied[key] = value
    return applied
