"""Where jobs put the tables they write.

Jobs that write (cleaned tables, parsed uploads, stream state) use folders
under the shared folder the cluster names in ``spark.checkpoint.dir``.  Only
when that is unset and Spark runs in local mode does a job pick a fresh
local folder itself (and registers it as the checkpoint folder).
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="tableaudit-")
        spark.sparkContext.setCheckpointDir(root)
        return spark.sparkContext.getCheckpointDir() or root
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def job_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared root."""
    return os.path.join(shared_root(spark), f"{job}-{uuid.uuid4().hex[:12]}")


def resumable_folder(spark: SparkSession, job: str, source: str) -> str:
    """The same folder for every run of ``job`` on the same state of ``source``, so that a stopped run is taken up again.

    The state is the path, size and time of the file or folder.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source)
    status = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path)
    state = f"{status.getPath()} {status.getLen()} {status.getModificationTime()}"
    return os.path.join(shared_root(spark), f"{job}-{hashlib.sha256(state.encode()).hexdigest()[:12]}")
