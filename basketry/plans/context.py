"""Session-level helpers: shared scratch folders, and lineage cuts.

Jobs never pick a machine-local folder. Intermediate tables and default output
folders live under the checkpoint folder that the cluster configures
(``spark.checkpoint.dir``), which every executor can reach.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    A session that runs in this process alone gets a temporary folder if it names
    none. On a cluster that would be out of the executors' reach, so there the
    setting is required.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        if not re.fullmatch(r"local(\[[^\]]*\])?", context.master):
            raise RuntimeError("spark.checkpoint.dir is not set: jobs need a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="basketry-"))
    return context.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder path under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/basketry/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and continue from it.

    Later stages read the written files, so their plans stay short, a lost
    executor never forces recomputing earlier steps, and the planner sees the
    table's real size when it chooses join strategies.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def keep(df: DataFrame) -> DataFrame:
    """Compute a table that several later steps read, once.

    It goes to a fresh path. A cached plan would also answer later reads of the
    same source, with the rows of today, after the source has grown.
    """
    return cut_lineage(df, "kept")
