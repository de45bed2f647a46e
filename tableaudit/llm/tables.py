"""Reading corpus tables and naming rows in them."""

from __future__ import annotations

import os
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableaudit.plans.workspace import job_folder

#: Where this process has written the tables that are still in use.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def row_key(id_column: str, text_column: str) -> Column:
    """A join key that stays usable when ids are null or repeat.

    Rows share a key only if both id and text are equal; such rows are
    interchangeable.
    """
    return F.struct(F.coalesce(F.col(id_column).cast("string"), F.lit("")).alias("id"),
                    F.xxhash64(F.coalesce(F.col(text_column), F.lit(""))).alias("text"))


def task_count(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder in the shared folder and read it back.

    Later jobs neither repeat the work before it nor depend on the executors that did it.
    """
    path = job_folder(df.sparkSession, name)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``written`` has returned, once everything made from them is written itself."""
    for table in tables:
        context = table.sparkSession.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
