"""Where jobs put the folders they create.

A job that writes an intermediate or result table needs a folder every executor can reach.
On a cluster that is the shared folder named by ``spark.checkpoint.dir``.  Only when the
session runs in local mode and names no such folder do we create one under the system
temporary directory and register it as the checkpoint folder, so tests work unchanged.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, creating a local one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current:
            sc.setCheckpointDir(current)
            current = sc.getCheckpointDir() or current
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write folders need a shared location"
        )
    local = tempfile.mkdtemp(prefix="strata-shared-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def new_folder(spark: SparkSession, label: str) -> str:
    """A fresh, never-used folder path under the shared root (the folder itself is not created)."""
    root = shared_root(spark)
    name = f"{label}-{uuid.uuid4().hex[:12]}"
    if "://" in root:
        return root.rstrip("/") + "/" + name
    return os.path.join(root, name)


def table_path(tables_dir: str, name: str) -> str:
    """Path of one Parquet table inside a folder of tables."""
    return tables_dir.rstrip("/") + f"/{name}.parquet"
