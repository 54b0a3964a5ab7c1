"""Session settings and shared work folders.

Jobs that write intermediate tables, stream checkpoints or target collections
place them under the shared folder that the cluster names in
``spark.checkpoint.dir``. Only a local-mode session without that setting gets a
fresh temporary folder, which is what tests run with.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings for a session that runs these jobs: adaptive execution to size and
# coalesce shuffle partitions and split skewed join partitions at run time,
# the RocksDB state store for streaming state that outgrows memory, and UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "docfold", shuffle_partitions: int = 8, extra=None):
    """A session with the recommended settings; for local runs and tests."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = {
        **RECOMMENDED_CONF,
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for job output: the session's checkpoint folder.

    If the session has none and runs in local mode, a new temporary folder is
    set as its checkpoint folder; on a cluster a missing setting is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="docfold-"))
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder path under the shared work root for one run of a job."""
    return f"{work_root(spark)}/docfold/{label}-{uuid.uuid4().hex[:12]}"


def ensure_state_store(spark: SparkSession) -> None:
    """Use the RocksDB state store, with changelog checkpoints, unless the session chose otherwise."""
    for key in (
        "spark.sql.streaming.stateStore.providerClass",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled",
    ):
        if not spark.conf.get(key, None):
            spark.conf.set(key, RECOMMENDED_CONF[key])
