"""SparkSession setup for the planning jobs. The tuning affects performance only, not results."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import SparkSession

SPARK_TUNING_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to a sort-merge join when every partition of one side is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Names and SKUs compress so well that 1 MB of shuffle data holds enough rows for several tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Use hash aggregation for sketches up to a product catalog's worth of groups; by default Spark sorts from 128.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # One plan generates hundreds of classes, and streams and merges regenerate theirs. Cache them to compile once.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Keep the explain output cheap, because Spark re-renders the plan after every stage.
    "spark.sql.ui.explainMode": "simple",
    # Recording the Python call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit `master` to use the one set by spark-submit."""
    builder = SparkSession.builder.appName("stockwright").config(
        map={**SPARK_TUNING_CONF, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions.

    AQE coalesces partitions by shuffle size unless it is given an explicit partition count. Pass one when
    rows are widened after a shuffle, or a task may receive more rows than fit in memory.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_task_count(spark: SparkSession) -> int:
    """Return enough tasks to use every core, and at least the shuffle partition count on a cluster, which may scale up."""
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if is_local(spark)
        else max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )
