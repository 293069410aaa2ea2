"""Text folders: the file form of itemsets, recommendations and raw lines.

Writing sorts globally first, so part files hold consecutive ranges and the
folder read in file-name order is in sorted order. Reading back numbers every
line densely in file order without a single-task pass: each file split
reports its row count, a prefix sum over the (few) splits gives its first
line number, and each row adds its offset within its split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.plans.context import cut_lineage


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``; none if it does not exist."""
    if not path_exists(spark, path):
        return []
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def refuse_existing(spark: SparkSession, *paths: str) -> None:
    """Fail before any work when an output folder already exists."""
    for p in paths:
        if path_exists(spark, p):
            raise FileExistsError(f"output folder already exists: {p}")


def write_text_folder(lines: DataFrame, path: str, order: str = "line") -> None:
    """Write one text line per row, globally ordered by ``order``; never into an existing folder."""
    lines.orderBy(order).select(F.col("line").cast("string").alias("value")).write.mode("errorifexists").text(path)


def read_text_folder(spark: SparkSession, path: str, any_line_end: bool = False) -> DataFrame:
    """Lines of a text file or folder with their dense 0-based ``line_index`` in file order.

    With ``any_line_end``, LF, CR LF and CR each end a line. Otherwise lines end at ``\\n``; a carriage return just before the break belongs to the
    break and is dropped, while any other carriage return stays in the line.
    """
    reader = spark.read if any_line_end else spark.read.option("lineSep", "\n")
    raw = reader.text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
    )
    raw = cut_lineage(raw)
    splits = raw.groupBy("_file", "_block").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    starts = splits.withColumn(
        "_start",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_file", "_block", "_first", "_start")
    return raw.join(starts, ["_file", "_block"]).select(
        (F.col("_start") + F.col("_row") - F.col("_first")).cast("long").alias("line_index"),
        F.regexp_replace("line", "\r\\z", "").alias("line"),
    )


def number_file_lines(spark: SparkSession, lines: DataFrame, path: str, files: int = 4) -> DataFrame:
    """Write ``lines`` (ordered by ``line_no``) as a text folder of several files and read it back numbered."""
    (
        lines.repartitionByRange(files, "line_no")
        .sortWithinPartitions("line_no")
        .select(F.col("line").alias("value"))
        .write.mode("errorifexists")
        .text(path)
    )
    return read_text_folder(spark, path)
