"""Spark session settings and the shared work folder.

Jobs that persist state (exports, published warehouses, incremental marts,
stream checkpoints) keep it under the folder the cluster names in
``spark.checkpoint.dir``, which must be shared storage on a cluster.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins from runtime
# sizes, coalesces small shuffle partitions and splits skewed ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Target size of coalesced shuffle partitions: large enough that a 100 TB shuffle
    # does not explode into millions of tasks, small enough to stay in executor memory.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Streaming state (ids already seen) grows with the data; RocksDB keeps it off the heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", app_name: str = "retailstar", shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings; ``extra`` overrides them."""
    b = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the session's checkpoint directory.

    The directory comes from ``spark.checkpoint.dir``. When the session has
    none, a local run gets a fresh temporary folder, registered as the
    checkpoint directory so later calls in the same session agree; a cluster
    run stops instead, since a machine-local folder would not survive the
    loss of that machine.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir")
    if not base:
        sc = spark.sparkContext
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on storage every executor shares")
        if sc.applicationId not in _LOCAL_WORK_DIRS:
            _LOCAL_WORK_DIRS[sc.applicationId] = tempfile.mkdtemp(prefix="retailstar-")
            sc.setCheckpointDir(_LOCAL_WORK_DIRS[sc.applicationId])
        base = _LOCAL_WORK_DIRS[sc.applicationId]
    return os.path.join(base, *parts)


# Work folders made for local sessions that name no checkpoint directory, by application id.
_LOCAL_WORK_DIRS: dict[str, str] = {}


def source_tag(source_dir: str) -> str:
    """A short stable name for an extract folder, to keep per-extract state apart."""
    place = source_dir if ":/" in source_dir else os.path.abspath(source_dir)
    return hashlib.sha1(place.rstrip("/").encode()).hexdigest()[:12]
