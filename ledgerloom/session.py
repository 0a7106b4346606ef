"""Spark session settings the library's jobs are tuned for."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings that matter to every job: adaptive execution (coalesces small
# shuffle partitions, splits skewed join partitions, turns small shuffled
# sides into broadcasts at run time), UTC for timestamp arithmetic, no UI, and
# the RocksDB state store so streaming aggregation state (one counter per user
# and day for the activity median) lives on local disk, not on the JVM heap.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf) -> SparkSession:
    """A session with the recommended settings; extra ``conf`` entries override them."""
    builder = SparkSession.builder.master(master).appName("ledgerloom")
    settings = dict(RECOMMENDED_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update({k: str(v) for k, v in conf.items()})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
