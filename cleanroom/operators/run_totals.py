"""Totals over a long series of leak checks, from a small summary of each run.

A summary holds a run's number of pairs and a sketch of its leaking files.  Sketches
merge, and a file found by several runs counts once in the merged one, so totals
never need an earlier report again.  With ``SKETCH_BITS`` the estimate is usually
within 1% of the exact number; a sketch has 16 KB at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cleanroom.sources.sinks import hadoop_path

SKETCH_BITS = 14

SUMMARY = "run long, label string, pairs long, files binary"


def add_runs(runs: DataFrame, reports: DataFrame, folder: str) -> None:
    """Append the summaries of ``runs`` (``run, label``) whose pairs are in ``reports`` (``run, test_image``).

    Runs that ``folder`` holds already are left as they are, so nothing counts twice.
    """
    spark = runs.sparkSession
    found = reports.groupBy("run").agg(F.count(F.lit(1)).alias("pairs"), F.hll_sketch_agg("test_image", F.lit(SKETCH_BITS)).alias("files"))
    path, fs = hadoop_path(spark, folder)
    known = spark.read.schema(SUMMARY).parquet(folder) if fs.exists(path) else spark.createDataFrame([], SUMMARY)
    new = runs.join(known.select("run"), "run", "left_anti").join(found, "run", "left")
    new.select(F.col("run").cast("long"), "label", F.coalesce("pairs", F.lit(0)).cast("long").alias("pairs"), "files").write.mode("append").parquet(folder)


def running_totals(spark: SparkSession, folder: str) -> DataFrame:
    """``run, label, pairs, leaked_so_far``: distinct leaking files of each run and all before it, estimated.

    One task merges the sketches in order, a small row for each run.
    """
    so_far = Window.orderBy("run").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summaries = spark.read.schema(SUMMARY).parquet(folder)
    merged = summaries.withColumn("files", F.hll_union_agg("files").over(so_far))
    return merged.select("run", "label", "pairs", F.coalesce(F.hll_sketch_estimate("files"), F.lit(0)).cast("long").alias("leaked_so_far"))
