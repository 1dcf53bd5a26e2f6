"""Session settings and shared work folders.

Jobs take a ready SparkSession; `build_session` is a convenience for the
command line and for tests. Scratch output (checkpoints, streaming state,
staged tables) lives under the folder the cluster names in
`spark.checkpoint.dir`, which must be a shared file system on a cluster.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that matter at scale: adaptive execution re-plans joins and
# partition counts from runtime sizes and splits skewed join partitions.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


# Streaming state (seen order ids, running group totals) grows with the
# number of keys and must survive restarts. RocksDB keeps it on executor
# disk instead of the JVM heap, and changelog checkpointing uploads only each
# batch's changes to the checkpoint folder.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STREAMING_CONF = {
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
DEFAULT_CONF.update(STREAMING_CONF)


def prepare_streaming(spark: SparkSession) -> None:
    """Use the RocksDB state store unless the session chose a provider
    other than Spark's default in-memory one."""
    current = spark.conf.get("spark.sql.streaming.stateStore.providerClass", None)
    if current is None or current.endswith("HDFSBackedStateStoreProvider"):
        for key, value in STREAMING_CONF.items():
            spark.conf.set(key, value)


def build_session(master: str | None = None, app_name: str = "basketry",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    Reads `spark.checkpoint.dir`; falls back to the SparkContext checkpoint
    folder. Raises when neither is set, because a machine-local default would
    lose data when an executor goes away.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder first")
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/basketry/{name}-{uuid.uuid4().hex[:12]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """`df` written to the session's checkpoint folder, with its lineage cut.

    For a result that several later steps read: they read the written copy
    instead of recomputing it, and a lost executor costs a reread, not a
    rerun of the plan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
