"""Spark session setup and concurrent action execution. The jobs themselves accept any session."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.ui.showConsoleProgress": "false",
    # HotSpot won't JIT-compile larger methods, so skipping whole-stage codegen is faster for them.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A load generates more classes than the default cache holds, and the next load reuses them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site costs a dozen JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# In local mode, launching tasks and listing or opening files are cheap, so even small inputs are
# worth parallelizing across all cores.
_LOCAL_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
}


def build_session(
    cores: int | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on `cores` local threads, or on the `spark-submit` master if None."""
    builder = SparkSession.builder.appName("shiftbook").config(map=_DEFAULT_CONF)
    if cores is not None:
        builder = builder.master(f"local[{cores}]").config(map=_LOCAL_CONF)
        builder = builder.config("spark.sql.shuffle.partitions", cores)
    return builder.config(map=dict(conf or {})).getOrCreate()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so straggler tasks don't leave the cluster idle.

    Returns results in input order. Exceptions are raised only after all actions have finished.
    """
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [pool.submit(inherit_properties(action)) for action in actions]
    return [future.result() for future in futures]
