"""Writers for reports and cleaning artifacts.

By default every writer produces a Spark dataset folder, written in parallel by
all tasks.  ``single_file=True`` funnels the rows through one writer task and
moves the only part file to the requested name; it is meant for artifacts that
people or other tools open as one file (a review CSV, a removal list, a relabel
map), whose size is bounded by the number of flagged or removed samples.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# CSV options that give standard quoting: fields holding the delimiter, a quote
# or a newline are quoted, quotes are doubled, and no whitespace is trimmed.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "lineSep": "\n",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _move_single_part(spark: SparkSession, folder: str, target: str) -> str:
    """Move the one data file that a single-task write left in ``folder`` to ``target``."""
    p, fs = hadoop_path(spark, folder)
    parts = [s.getPath() for s in fs.listStatus(p) if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {folder}, found {len(parts)}")
    tp, _ = hadoop_path(spark, target)
    if fs.exists(tp):
        raise FileExistsError(target)
    if not fs.rename(parts[0], tp):
        raise RuntimeError(f"could not move {parts[0]} to {target}")
    fs.delete(p, True)  # the staging folder of this write
    return target


def write_csv(df: DataFrame, path: str, single_file: bool = False, order_by: Sequence[str] = ()) -> str:
    """Write ``df`` as CSV with a header and no index column.

    The one task that writes a single file also sorts its rows by ``order_by``.
    """
    spark = df.sparkSession
    if not single_file:
        df.write.options(**CSV_WRITE_OPTIONS).mode("errorifexists").csv(path)
        return path
    staging = path + ".parts"
    rows = df.repartition(1).sortWithinPartitions(*order_by) if order_by else df.coalesce(1)
    rows.write.options(**CSV_WRITE_OPTIONS).mode("errorifexists").csv(staging)
    return _move_single_part(spark, staging, path)


def read_csv_strings(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV with a header, every column as a string, bound by header name."""
    return spark.read.options(**CSV_READ_OPTIONS).csv(path)


def write_lines(lines: DataFrame, path: str, single_file: bool = False) -> str:
    """Write a one-string-column DataFrame as plain text, one value per line."""
    spark = lines.sparkSession
    col = lines.columns[0]
    out = lines.select(F.col(col).cast("string"))
    if not single_file:
        out.write.mode("errorifexists").text(path)
        return path
    staging = path + ".parts"
    out.coalesce(1).write.mode("errorifexists").text(staging)
    return _move_single_part(spark, staging, path)


def write_sorted_lines(values: DataFrame, path: str, single_file: bool = True) -> str:
    """Write the values of a one-column DataFrame sorted ascending, one per line.

    With ``single_file`` the one task that writes also sorts, spilling to disk;
    otherwise the part files are ranges in order.
    """
    col = values.columns[0]
    if single_file:
        return write_lines(values.repartition(1).sortWithinPartitions(F.col(col).asc()), path, single_file)
    return write_lines(values.orderBy(F.col(col).asc()), path, single_file)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path
