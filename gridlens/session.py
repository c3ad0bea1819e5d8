"""Session settings and the shared work folder used for checkpoints and outputs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: ANSI arithmetic, adaptive execution with skew
# splitting, and time-zone-free timestamps handled in UTC.
DEFAULT_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# Bytes of input per file split; input bytes per shuffle partition; the size
# adaptive execution aims for when it merges small shuffle partitions.
SPLIT_BYTES = 256 * 1024 * 1024
SHUFFLE_INPUT_BYTES = 512 * 1024 * 1024
ADVISORY_BYTES = 256 * 1024 * 1024
# Upper bound on shuffle partitions: map tasks x reduce partitions is the
# number of shuffle blocks, which the cluster must track.
MAX_SHUFFLE_PARTITIONS = 50_000


def sized_conf(input_bytes: int, total_cores: int) -> dict[str, str]:
    """Partition settings for a run reading about ``input_bytes`` on ``total_cores`` executor cores.

    Shuffle partitions scale with the input (one per 512 MiB, at least two per
    core, at most 50,000), so even a shuffle of every input byte keeps tasks to
    a size that spills gently; the analyses aggregate partially before most
    shuffles, and adaptive execution merges the resulting small partitions
    towards 256 MiB. File splits are 256 MiB so map tasks stay few enough for
    the shuffle block count. Join partitions over 1 GiB are split as skewed.
    """
    if input_bytes < 0 or total_cores < 1:
        raise ValueError("input_bytes must be >= 0 and total_cores >= 1")
    partitions = min(max(-(-input_bytes // SHUFFLE_INPUT_BYTES), 2 * total_cores), MAX_SHUFFLE_PARTITIONS)
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(SPLIT_BYTES),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(ADVISORY_BYTES),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * ADVISORY_BYTES),
    }


def build_session(master: str | None = None, app_name: str = "gridlens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the library's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names in ``spark.checkpoint.dir``, or None when unset."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    return root.rstrip("/") if root else None


def use_checkpoint_dir(spark: SparkSession, path: str) -> str:
    """Set the checkpoint folder to ``path`` only when the session names none; return the one in use."""
    if checkpoint_root(spark) is None:
        spark.sparkContext.setCheckpointDir(path)
    return checkpoint_root(spark)


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for job outputs and stream state, e.g. ``work_dir(spark, "curated")``.

    It lies below the shared checkpoint folder (``spark.checkpoint.dir``) when
    the session names one, else below the session's table warehouse
    (``spark.sql.warehouse.dir``); both are folders every executor can reach
    on a cluster.
    """
    root = checkpoint_root(spark) or spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return "/".join([root, "gridlens", *parts])


def feed_key(data_dir: str) -> str:
    """A short stable name for an input folder, so each feed keeps its own state and outputs."""
    import hashlib
    return "feed-" + hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]


def new_run_id() -> str:
    """A unique id for one run of a job; outputs of each run go to their own folder."""
    return uuid.uuid4().hex[:16]
