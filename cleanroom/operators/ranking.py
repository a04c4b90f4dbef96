"""Global positions without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the rows are range-partitioned and sorted by Spark, the sorted result is
checkpointed (so positions are stable if a task is retried), each partition
counts its rows, and a row's position is the count of all earlier partitions
plus its index inside its own partition.  Only the per-partition counts, one
row per partition, are gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cleanroom.session import ensure_checkpoint_dir

_PID, _MID, _OFF = "_rank_pid", "_rank_mid", "_rank_off"


def positioned(sorted_df: DataFrame, position_col: str = "position") -> tuple[DataFrame, int]:
    """Add 0-based positions to a DataFrame whose partitions are already in order.

    The partitions must be in global order and each sorted (the output of
    ``orderBy`` or of a scan in file order).  Returns the DataFrame and the
    total row count.
    """
    ensure_checkpoint_dir(sorted_df.sparkSession)
    stable = sorted_df.checkpoint(eager=True)
    tagged = stable.withColumn(_PID, F.spark_partition_id()).withColumn(_MID, F.monotonically_increasing_id())
    counts = tagged.groupBy(_PID).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        _PID,
        (F.sum("_n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, 0)) - F.col("_n")).alias(_OFF),
        F.sum("_n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_total"),
    ).cache()
    total_rows = offsets.agg(F.max("_total")).first()[0] or 0
    out = (
        tagged.join(F.broadcast(offsets.select(_PID, _OFF)), _PID)
        .withColumn(position_col, F.col(_OFF) + (F.col(_MID) - F.shiftleft(F.col(_PID).cast("long"), 33)))
        .drop(_PID, _MID, _OFF)
    )
    return out, int(total_rows)


def rank_by(df: DataFrame, order: list[Column], rank_col: str = "rank") -> tuple[DataFrame, int]:
    """1-based rank of every row under ``order`` (ties broken by the order itself)."""
    out, n = positioned(df.orderBy(*order), "_pos0")
    return out.withColumn(rank_col, F.col("_pos0") + 1).drop("_pos0"), n


def running_total(df: DataFrame, order: list[Column], amount: str, total_col: str) -> DataFrame:
    """Add the sum of ``amount`` over each row and all rows before it under ``order``."""
    ensure_checkpoint_dir(df.sparkSession)
    stable = df.orderBy(*order).checkpoint(eager=True)
    tagged = stable.withColumn(_PID, F.spark_partition_id()).withColumn(_MID, F.monotonically_increasing_id())
    sums = tagged.groupBy(_PID).agg(F.sum(amount).alias("_n"))
    earlier = F.sum("_n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, 0)) - F.col("_n")
    inside = F.sum(amount).over(Window.partitionBy(_PID).orderBy(_MID).rowsBetween(Window.unboundedPreceding, 0))
    out = tagged.withColumn(total_col, inside).join(sums.select(_PID, earlier.alias(_OFF)), _PID)
    return out.withColumn(total_col, F.col(total_col) + F.col(_OFF)).drop(_PID, _MID, _OFF)


def number_in_file_order(scan: DataFrame, id_col: str = "row_id") -> DataFrame:
    """0-based row numbers of a file scan in stored order: files by path, rows by place in file.

    ``scan`` must come straight from ``spark.read`` (projections are fine) so
    that the hidden ``_metadata`` column is available.  The numbering depends
    only on the files, not on how they are split into tasks.
    """
    keyed = scan.select("*", F.col("_metadata.file_path").alias("_nf_file"), F.col("_metadata.row_index").alias("_nf_row"))
    ranked, _ = rank_by(keyed, [F.col("_nf_file").asc(), F.col("_nf_row").asc()], "_nf_rank")
    return ranked.withColumn(id_col, (F.col("_nf_rank") - 1).cast("long")).drop("_nf_file", "_nf_row", "_nf_rank")
