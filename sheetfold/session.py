"""SparkSession builder with defaults tuned for sheetfold jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    # Joins rely on adaptive query execution (AQE) to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Skew detection uses compressed size, which underestimates a hot key with similar rows.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Use a shuffled hash join to avoid a sort when the lookup's partitions fit in memory.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One run generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Let identical stages in different plans share one compiled class.
    "spark.sql.codegen.useIdInClassName": "false",
    # Only one session is used, and isolation makes executors fetch classes remotely during codegen.
    "spark.sql.artifact.isolation.enabled": "false",
    # High-cardinality ids and names quickly fill the first-level hash map, making it pure overhead.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    "spark.ui.enabled": "false",
    # AQE regenerates the plan description after every stage, so keep it short.
    "spark.sql.ui.explainMode": "simple",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Set master and memory via ``spark-submit`` or ``overrides``."""
    options = {**SESSION_DEFAULTS, **(overrides or {})}
    return SparkSession.builder.appName("sheetfold").config(map=options).getOrCreate()
