"""Lines of text files with their numbers, however a file is split over tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txmine.workspace import materialize


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``path``, ``line_no`` (from 1, without gaps) and ``line`` of every line of
    the UTF-8 text files in ``folder`` and the folders below it.

    A line ends at LF, CR or CR LF, and at the end of its file. Empty and equal
    lines are all kept, and no character of a line changes; only a byte order
    mark that starts a file is left out. Files without text have no rows.

    A large file is read in several splits at once. The rows of one split come in
    order from one task, so each has its place in the split; the line counts of the
    splits before it give the rest of its number.
    """
    lines = spark.read.option("recursiveFileLookup", True).text(folder)
    lines = materialize(
        lines.select(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("place"),
            F.col("value").alias("line"),
        ),
        "text-lines",
    )
    splits = lines.groupBy("path", "split").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    numbered = lines.join(F.broadcast(splits.drop("n")), ["path", "split"])
    return numbered.select("path", (F.col("place") - F.col("first") + F.col("before") + 1).alias("line_no"), "line")
