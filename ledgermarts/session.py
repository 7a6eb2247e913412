"""Shared storage locations taken from the running session.

Jobs that write tables or checkpoints need a folder every executor can reach.
The cluster names one in ``spark.checkpoint.dir``; without it the SQL
warehouse folder is used, unless that is a local folder while the executors are elsewhere. Each job run writes under its own fresh subfolder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _context_checkpoint_dir(spark: SparkSession) -> str | None:
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def shared_root(spark: SparkSession) -> str:
    """Folder for job outputs: the session's checkpoint folder, else the warehouse."""
    root = spark.conf.get("spark.checkpoint.dir", None) or _context_checkpoint_dir(spark)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
        is_local_folder = root.startswith("file:") or "://" not in root
        if is_local_folder and not spark.sparkContext.master.startswith("local"):
            raise ValueError("executors can't share the local folder " + root + ": set spark.checkpoint.dir to a folder that all of them reach")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one under the shared root only if unset."""
    current = _context_checkpoint_dir(spark)
    if current:
        return current
    path = spark.conf.get("spark.checkpoint.dir", None) or f"{shared_root(spark)}/ledgermarts-checkpoints"
    spark.sparkContext.setCheckpointDir(path)
    return _context_checkpoint_dir(spark) or path


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; nothing else writes there."""
    return f"{shared_root(spark)}/ledgermarts-runs/{job}/{uuid.uuid4().hex}"


def _file_system(spark: SparkSession, path: str):
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any storage that Spark reads."""
    files, target = _file_system(spark, path)
    return files.exists(target)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in a folder, in order; empty if the folder doesn't exist."""
    files, target = _file_system(spark, path)
    return sorted(entry.getPath().getName() for entry in files.listStatus(target)) if files.exists(target) else []


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a written table was committed: its success marker is written last."""
    return path_exists(spark, f"{path}/_SUCCESS")


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller itself wrote in this run."""
    files, target = _file_system(spark, path)
    files.delete(target, True)
