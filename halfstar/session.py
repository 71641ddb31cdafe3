"""Session settings and shared storage locations.

Jobs that cut lineage or keep durable state (snapshots, stream checkpoints,
quarantine tables) write under the cluster's shared checkpoint folder,
``spark.checkpoint.dir``. The folder is read from the session; a fresh local
folder is chosen only when the session has none and runs in local mode, as in
tests. On a cluster without the setting the jobs refuse to guess.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings the jobs are designed around: adaptive execution re-plans joins at
# run time (broadcasting a side only when its measured size is under the
# threshold, splitting skewed partitions of sort-merge joins) and coalesces
# small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.driver.memory": "8g",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "halfstar",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and durable job state.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint folder) when set.
    Only a local-mode session without either gets a new folder of its own.
    """
    conf_dir = spark.conf.get(CHECKPOINT_CONF, None)
    if not conf_dir:
        ctx_dir = spark.sparkContext.getCheckpointDir()
        conf_dir = ctx_dir if ctx_dir else None
    if conf_dir:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a shared folder the "
            "executors can all reach before running durable jobs")
    # spark.checkpoint.dir cannot be changed on a running session; the
    # context's checkpoint folder can, and is read back above on later calls.
    local_dir = tempfile.mkdtemp(prefix="halfstar-checkpoints-")
    spark.sparkContext.setCheckpointDir(local_dir)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def state_path(spark: SparkSession, *parts: str) -> str:
    """A path for durable job state below the shared checkpoint folder."""
    return "/".join([checkpoint_root(spark), "halfstar", *parts])


def fingerprint(*values: object) -> str:
    """A short stable name for a set of inputs, used to key saved tables."""
    text = "\x1f".join(str(v) for v in values)
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:16]


def cut_lineage(df: DataFrame, name: str = "materialized", partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    The result's plan is a plain scan, so its lineage (and plan) is cut, and it
    survives the loss of executors, unlike a cache or a local checkpoint.
    Writing a table computes ``df`` once; ``Dataset.checkpoint`` would compute
    an uncached plan twice (once to count, once to write). The folder is new
    for every call. ``partition_by`` lets later filters on those columns prune
    to their folders.
    """
    spark = df.sparkSession
    path = state_path(spark, name, uuid.uuid4().hex)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
