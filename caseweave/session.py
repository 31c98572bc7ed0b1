"""SparkSession setup with settings tuned for the jobs. Results do not depend on these settings."""

import tempfile

from pyspark.sql import SparkSession

STATE_STORE_PACKAGE = "org.apache.spark.sql.execution.streaming.state"

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state never expires, so store it off-heap.
    "spark.sql.streaming.stateStore.providerClass": f"{STATE_STORE_PACKAGE}.RocksDBStateStoreProvider",
    # The jobs share many stages, so enlarge the codegen cache. Skipping per-column call-site capture speeds up planning.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# In local mode the tables are small: state fits in memory, and the default split sizes would leave cores idle.
LOCAL_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.streaming.stateStore.providerClass": f"{STATE_STORE_PACKAGE}.HDFSBackedStateStoreProvider",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Leave `master` unset under spark-submit, which supplies it."""
    local_overrides = LOCAL_SETTINGS if master and master.startswith("local") else {}
    builder = SparkSession.builder.appName("caseweave").config(
        map={**SETTINGS, **local_overrides, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def default_local_dir(spark: SparkSession, name: str) -> str | None:
    """Return a temporary directory path to use as a default in local mode, or None on a cluster."""
    context = spark.sparkContext
    if context.master.partition("[")[0] != "local":
        return None
    return f"{tempfile.gettempdir()}/caseweave-{context.applicationId}/{name}"
