"""Session defaults, input tables and shared storage locations."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

# Input tables of the study, one Parquet file (or folder) each under a base location.
TABLES = ("vote_history", "castaway_details", "reaction_sheet", "seasons", "franchises")


def session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "farewell",
            extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings these jobs assume: AQE with skew handling,
    UTC session time, the RocksDB state store for streams and no web UI."""
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Reads one input table stored as Parquet at ``{base_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for job outputs and lineage cuts.

    It is the session's checkpoint folder (``spark.checkpoint.dir``). Only a
    local-mode session without one gets a fresh temporary folder, since there
    the local disk is the only storage every task sees.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="farewell-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")


def new_location(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under :func:`shared_dir` for one run of a job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Makes this package importable by Python workers, once per application.

    Jobs that run pandas functions on executors need the package there; a
    zip of it is staged on the driver and handed to ``addPyFile``, which
    serves it to every executor (also ones started later)."""
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    staged = os.path.join(tempfile.mkdtemp(prefix="farewell-package-"), "farewell.zip")
    with zipfile.ZipFile(staged, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, _, files in os.walk(package):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    archive.write(path, os.path.relpath(path, os.path.dirname(package)))
    sc.addPyFile(staged)
    _SHIPPED.add(sc.applicationId)
