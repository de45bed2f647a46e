"""Cutting long lineages between the steps of a job.

Steps that first compute statistics and then apply them would otherwise
re-run everything before them for every statistic.  ``cut_lineage`` writes
the frame once to the checkpoint folder the session names
(``spark.checkpoint.dir``), so later jobs read it back and a lost executor
does not force a recomputation from the sources.  Without a checkpoint folder
the frame is persisted instead.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame


def cut_lineage(df: DataFrame) -> DataFrame:
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        folder = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        if folder:
            sc.setCheckpointDir(folder)
    if sc.getCheckpointDir() is not None:
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)
