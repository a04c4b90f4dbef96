"""The whole review queue in storage, where every page costs what the first one costs.

Rows are sorted once, by all tasks, and stored by position in blocks of equal
length.  A page's positions say which block holds it, so no index has to be read and no
other block is listed or opened; within the block, rows are in order and the scan
skips to the positions that it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanroom.operators.manifest import queue_order, queue_rows
from cleanroom.operators.ranking import rank_by
from cleanroom.sources.sinks import hadoop_path

BLOCK_ROWS = 1 << 20
_SCHEMA = (
    "pos long, image_id string, image_path string, vl_flag_type string, confidence double, vl_reason string, original_label string, vl_suggested_label string"
)


class StoredQueue:
    """A review queue in ``folder``; readers need the ``block_rows`` that it was written with."""

    def __init__(self, spark: SparkSession, folder: str, block_rows: int = BLOCK_ROWS):
        self.spark, self.folder, self.block_rows = spark, folder.rstrip("/"), block_rows

    def write(self, manifest: DataFrame, by: str = "id") -> int:
        """Store the flags of ``manifest`` in the order of ``review_queue``; their number. The folder must be new."""
        ranked, rows = rank_by(manifest, queue_order(by), "pos")
        placed = queue_rows(ranked).withColumn("block", F.floor((F.col("pos") - 1) / self.block_rows))
        placed.sortWithinPartitions("block", "pos").write.partitionBy("block").parquet(self.folder)
        return rows

    def read(self) -> DataFrame:
        return self.spark.read.schema(_SCHEMA).parquet(self.folder)

    def page(self, page: int, size: int = 50) -> DataFrame:
        """The rows of one page, counted from 0; none after the end of the queue."""
        before = page * size
        blocks = range(before // self.block_rows, (before + size - 1) // self.block_rows + 1)
        paths = [f"{self.folder}/block={block}" for block in blocks]
        there = [path for path in paths if (lambda p, fs: fs.exists(p))(*hadoop_path(self.spark, path))]
        if not there:
            return self.spark.createDataFrame([], _SCHEMA)
        return self.spark.read.schema(_SCHEMA).parquet(*there).where(F.col("pos").between(before + 1, before + size)).orderBy("pos")
