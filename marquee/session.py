"""A SparkSession configured the way the warehouse jobs expect to run.

Only settings that are unset are filled in, so a cluster's own configuration
(executor sizes, the shared checkpoint folder, shuffle partitions) wins.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Scan splits and post-shuffle partitions sized for large inputs: fewer,
    # fuller tasks that still fit executor memory; adaptive execution merges
    # small shuffle partitions up to the advisory size and splits skewed ones.
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # Broadcasts stay bounded: the jobs broadcast dimensions only after a row
    # count check, and the planner's own size-based choice stays modest.
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    # Streaming deduplication keeps every distinct record; RocksDB keeps that
    # state off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def get_session(app_name: str = "marquee", master: str | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    conf = spark.sparkContext.getConf()
    for key, value in RECOMMENDED.items():
        if not conf.contains(key):
            spark.conf.set(key, value)
    return spark
