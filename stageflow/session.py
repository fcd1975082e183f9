"""A SparkSession configured for the staging jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "stageflow",
                  shuffle_partitions: int | None = None, extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with adaptive execution on and UTC timestamps.

    On a cluster leave `master` unset so the launcher decides; size
    `shuffle_partitions` to the data (about 128-256 MB of shuffle per task).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        # Kryo serialises shuffles and broadcasts (such as a 300-tree forest) much faster.
        "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
        "spark.kryoserializer.buffer.max": "1g",
        # Scoring with a large forest is CPU-heavy per row; keep enough tasks after small shuffles.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256KB",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
