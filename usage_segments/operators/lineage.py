"""Materialising intermediate results of multi-pass jobs.

Two tools, by how long the plan behind a frame can grow:

* :func:`cut` for loops whose round count depends on the data (connected
  components, radius levels): it writes the frame to the shared folder named
  by the session's ``spark.checkpoint.dir`` (or, when that is unset, a
  ``_checkpoints`` folder under the session's warehouse directory) and reads
  it back, so a lost executor costs a re-read, the plan stays small and Spark
  knows the size of what it joins next.
* :func:`keep` for a frame that later steps read several times within a
  plan of fixed depth: persisted to memory and disk, computed once.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.split("[")[0] == "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir()


def keep(df: DataFrame) -> DataFrame:
    """Persist ``df`` (memory and disk) and compute it once."""
    out = df.persist(StorageLevel.MEMORY_AND_DISK)
    out.count()
    return out


def cut(df: DataFrame) -> DataFrame:
    """Write ``df`` out once and return a frame whose plan starts from it."""
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/part-{uuid.uuid4().hex}"
    schema = df.schema
    df.write.parquet(path)
    return spark.read.schema(schema).parquet(path)


def scatter(df: DataFrame) -> DataFrame:
    """Deal rows out evenly over all cores, before costly work on each row."""
    spark = df.sparkSession
    return df.repartition(max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))))
