"""Session helpers: a local session for tests and tools, and the checkpoint folder.

Jobs that cut lineage (iterative graph rounds, streaming state) write to the
folder the cluster names in ``spark.checkpoint.dir``. On a cluster that folder
must be shared storage, so it is only ever read from the session. A local
session without one gets a fresh folder of its own.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


# An object that repeats a key keeps the last value instead of spoiling its whole message.
REPEATED_JSON_KEYS = "spark.sql.variant.allowDuplicateKeys"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "tickerflow") -> SparkSession:
    """A local session configured like the jobs expect (AQE on, UI off, UTC session zone)."""
    return (SparkSession.builder.master(f"local[{cores}]").appName(app)
            .config("spark.ui.enabled", "false")
            .config("spark.ui.showConsoleProgress", "false")
            .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
            .config("spark.sql.adaptive.enabled", "true")
            .config("spark.sql.adaptive.skewJoin.enabled", "true")
            .config("spark.sql.session.timeZone", "UTC")
            .config(REPEATED_JSON_KEYS, "true")
            .config("spark.driver.memory", "8g")
            .getOrCreate())


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's checkpoint folder, or None when none is set."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    return spark.conf.get("spark.checkpoint.dir", None)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local session without one gets a fresh one.

    A cluster session must name shared storage in ``spark.checkpoint.dir``;
    a machine-local temporary folder is never used there.
    """
    current = checkpoint_dir(spark)
    if current:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(current)
        return current
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
    folder = tempfile.mkdtemp(prefix="tickerflow-checkpoint-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir()


def state_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint folder for one job run's state and outputs."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex}"


# Target bytes per shuffle partition and per file split on a cluster.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def cluster_settings(input_bytes: int, total_cores: int) -> dict[str, str]:
    """Session settings sized for a run over ``input_bytes`` of landed tables.

    Shuffle partitions are sized so that each holds about 256 MB of the
    largest stage's input (at least two per core); file splits are 256 MB;
    adaptive execution coalesces small partitions, splits skewed join
    partitions (a symbol may hold a large share of quote rows) and switches
    joins to broadcast from measured sizes.
    """
    partitions = max(2 * total_cores, -(-input_bytes // TARGET_PARTITION_BYTES))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
        "spark.sql.session.timeZone": "UTC",
        REPEATED_JSON_KEYS: "true",
    }
