"""Files whose feature vector fits another class better than their own.

Every class has a centre, the mean unit vector of its training files.  Vectors are
summed in the tasks that hold them, so only one vector per class and task is
shuffled, however large a class is.  The centres then go to the files, in blocks of
bounded size, and the files stay where they are: with a few thousand classes there is
one block and one pass.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cleanroom.functions.splits import TRAIN

# Class centres that one pass over the files sends to every task.
CENTRE_BYTES = 32 << 20
# A shorter centre has no direction.
MIN_LENGTH = 1e-9
# Cosines of one matrix product.
TILE_COSINES = 1 << 21

_FOUND = "image_path string, split string, label string, own_score double, own_similarity double, other string, score double, similarity double"


def class_sums(files: DataFrame) -> DataFrame:
    """Number and summed unit vectors of each class's training files: ``label, width, files, total``."""
    train = files.where(F.col("split") == TRAIN)
    sums = train.groupBy("label", F.size("unit").alias("width")).agg(F.count(F.lit(1)).alias("files"), Summarizer.sum(array_to_vector("unit")).alias("_sum"))
    return sums.select("label", "width", "files", vector_to_array("_sum").alias("total"))


class _Classes:
    """The classes of one block that have vectors of one width, in label order."""

    def __init__(self, sums: pa.Table):
        sums = sums.sort_by("label").combine_chunks()
        self.labels = np.array(sums["label"].to_pylist(), object)
        self.at = {label: i for i, label in enumerate(self.labels)}
        self.files = sums["files"].to_numpy()
        self.totals = pc.list_flatten(sums["total"]).to_numpy().reshape(len(self.labels), -1)
        length = np.linalg.norm(self.totals, axis=1)
        self.missing = length / self.files < MIN_LENGTH
        self.centres = self.totals / np.where(length > 0, length, 1)[:, None]

    def compare(self, units: np.ndarray, labels: list[str], train: np.ndarray, decimals: int) -> list[np.ndarray]:
        """Own score and similarity (NaN without a centre), then the closest other class, its score and similarity."""
        products = units @ self.centres.T
        scores = np.round(products, decimals)
        scores[:, self.missing] = -np.inf
        own = np.array([self.at.get(label, -1) for label in labels])
        here = np.flatnonzero(own >= 0)
        scores[here, own[here]] = -np.inf
        best, each = scores.argmax(axis=1), np.arange(len(units))
        found = scores[each, best] > -np.inf

        # A training file is left out of its own class's centre.
        rest = self.totals[own[here]] - units[here] * train[here, None]
        files, length = self.files[own[here]] - train[here], np.linalg.norm(rest, axis=1)
        similarity = np.full(len(units), np.nan)
        valid = (files > 0) & (length >= MIN_LENGTH * files)
        similarity[here[valid]] = (units[here[valid]] * rest[valid]).sum(axis=1) / length[valid]
        nan = lambda values: np.where(found, values, np.nan)
        return [np.round(similarity, decimals), similarity, np.where(found, self.labels[best], None), nan(scores[each, best]), nan(products[each, best])]


def _compare_with(sums: pa.Table, decimals: int):
    def run(batches):
        classes = {width: _Classes(sums.filter(pc.equal(sums["width"], width))) for width in pc.unique(sums["width"]).to_pylist()}
        for batch in batches:
            widths = pc.list_value_length(batch.column("unit")).to_numpy()
            for width in np.unique(widths):
                if width not in classes:
                    continue
                same = batch.filter(pa.array(widths == width))
                rows = max(1, TILE_COSINES // len(classes[width].labels))
                for start in range(0, same.num_rows, rows):
                    tile = same.slice(start, rows)
                    units = tile.column("unit").flatten().to_numpy().reshape(tile.num_rows, width)
                    train = np.array(tile.column("split").to_pylist(), object) == TRAIN
                    numbers = classes[width].compare(units, tile.column("label").to_pylist(), train.astype(np.int64), decimals)
                    columns = [pa.array(x, pa.string() if x.dtype == object else pa.float64(), from_pandas=True) for x in numbers]
                    yield pa.record_batch([*(tile.column(c) for c in ("image_path", "split", "label")), *columns], names=[c.split()[0] for c in _FOUND.split(", ")])

    return run


def better_classes(units: DataFrame, labels: DataFrame, folder: str, tie_decimals: int = 9, centre_bytes: int = CENTRE_BYTES) -> DataFrame:
    """``image_path, split, label, suggested_label, own_similarity, suggested_similarity`` of files that fit another class better.

    ``units`` has ``image_path, split, unit`` and ``labels`` one ``image_path, label``
    per path; files without a label don't count.  Cosines that are equal after
    rounding to ``tie_decimals`` tie: then the file's own class wins, or else the
    smallest label.  A file whose own class has no other training file, or whose
    centre has no direction, isn't judged.  Vectors of different widths are never
    compared.  Each pass over the files is written below ``folder``, which must be new.
    """
    files = units.join(labels.where("label IS NOT NULL").select("image_path", "label"), "image_path").persist(StorageLevel.MEMORY_AND_DISK)
    sums = class_sums(files).persist(StorageLevel.MEMORY_AND_DISK)
    size = sums.agg(F.sum(8 * F.col("width"))).first()[0] or 0
    passes = max(1, math.ceil(size / centre_bytes))
    for number in range(passes):
        block = sums.where(F.pmod(F.xxhash64("label"), F.lit(passes)) == number).toArrow()  # about centre_bytes
        files.select("image_path", "split", "label", "unit").mapInArrow(_compare_with(block, tie_decimals), _FOUND).write.parquet(f"{folder}/pass={number}")
    sums.unpersist()
    files.unpersist()
    closest = F.min_by(F.struct("other", "score", "similarity"), F.when(F.col("other").isNotNull(), F.struct(-F.col("score"), F.col("other"))))
    found = units.sparkSession.read.schema(_FOUND).parquet(*(f"{folder}/pass={number}" for number in range(passes)))
    judged = found.groupBy("image_path", "split", "label").agg(F.max("own_score").alias("own_score"), F.max("own_similarity").alias("own_similarity"), closest.alias("_best"))
    return judged.where(F.col("_best.score") > F.col("own_score")).select(
        "image_path", "split", "label", F.col("_best.other").alias("suggested_label"), "own_similarity", F.col("_best.similarity").alias("suggested_similarity")
    )
