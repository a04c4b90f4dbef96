"""The most similar training vector of each validation vector, by tiled matrix products.

Large validation splits are first cut into regions: each vector belongs to the
nearest of a few pivot vectors.  Angles obey the triangle inequality, so a training
vector can only have a partner in a region if its angle to the region's pivot is at
most the region's radius, or its angle to its own nearest pivot plus another
allowed angle, each plus the angle that the least similarity allows.  It is sent to
those regions and never compared with the others.

Regions are cut into blocks of validation vectors and slices of training vectors,
both by bytes; every (slice, block) cell is one shuffle partition.  Inside a
partition the validation rows come first, then the training rows stream past them, so a
task holds one block and one tile of products, whatever the size of the tables.
Vectors travel in their stored precision and are multiplied in double precision.
"""

from __future__ import annotations

import logging
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cleanroom.functions.splits import VAL

log = logging.getLogger(__name__)

# Vectors in one block or slice.
BLOCK_BYTES = 256 << 20
# Most pivots; each task holds them, and the driver a few numbers for each region.
PIVOTS = 256
# Room for rounding when angles are compared.
ANGLE_MARGIN = 1e-6
# Rows of each side in one matrix product.
TILE_ROWS = 1024

_BEST_SCHEMA = "test_image string, train_image string, score double, similarity double"
_BEST_ARROW = pa.schema(
    [("test_image", pa.string()), ("train_image", pa.string()), ("score", pa.float64()), ("similarity", pa.float64())]
)


def _matrix(part: pa.RecordBatch) -> np.ndarray:
    return part.column("embedding").flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1)


def _units(rows: np.ndarray) -> np.ndarray:
    rows = rows.astype(np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


class _Block:
    """One block of validation vectors and the best training vector seen for each."""

    def __init__(self, parts: list[pa.RecordBatch], decimals: int):
        self.paths = pa.concat_arrays([p.column("image_path") for p in parts])
        self.rows = np.concatenate([_matrix(p) for p in parts])
        self.decimals = decimals
        self.score = np.full(len(self.rows), -np.inf)
        self.similarity = np.zeros(len(self.rows))
        self.partner = np.full(len(self.rows), None, dtype=object)

    def compare(self, train: pa.RecordBatch) -> None:
        """Training rows arrive in path order, so only a higher score replaces an earlier path."""
        for t in range(0, train.num_rows, TILE_ROWS):
            tile = train.slice(t, TILE_ROWS)
            right = _units(_matrix(tile)).T
            for v in range(0, len(self.rows), TILE_ROWS):
                products = _units(self.rows[v : v + TILE_ROWS]) @ right
                rounded = np.round(products, self.decimals)
                best = rounded.argmax(axis=1)
                each = np.arange(len(best))
                better = np.flatnonzero(rounded[each, best] > self.score[v : v + TILE_ROWS])
                self.score[v + better] = rounded[better, best[better]]
                self.similarity[v + better] = products[better, best[better]]
                self.partner[v + better] = tile.column("image_path").take(pa.array(best[better])).to_pylist()

    def reaching(self, min_score: float) -> pa.RecordBatch:
        keep = np.flatnonzero(self.score >= min_score)
        columns = [
            self.paths.take(pa.array(keep)),
            pa.array(self.partner[keep], pa.string()),
            pa.array(self.score[keep]),
            pa.array(self.similarity[keep]),
        ]
        return pa.RecordBatch.from_arrays(columns, schema=_BEST_ARROW)


def _best_of_cells(min_score: float, decimals: int):
    def run(batches):
        cell, held, block = None, [], None
        for batch in batches:
            if not batch.num_rows:
                continue
            cells = batch.column("_cell").to_numpy()
            trains = batch.column("_train").to_numpy()
            cuts = np.flatnonzero((np.diff(cells) != 0) | (np.diff(trains) != 0)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(cells)]):
                part = batch.slice(start, end - start)
                if cells[start] != cell:
                    if block is not None:
                        yield block.reaching(min_score)
                    cell, held, block = cells[start], [], None
                if not trains[start]:
                    held.append(part)
                    continue
                if block is None and held:
                    block, held = _Block(held, decimals), []
                if block is not None:
                    block.compare(part)
        if block is not None:
            yield block.reaching(min_score)

    return run


def _angles(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(_units(rows) @ pivots.T, -1.0, 1.0))


def _by_region(pivots: np.ndarray, radii: np.ndarray | None = None, allowed: float = 0.0):
    """Add ``_regions`` and ``_angle``: the region of a validation vector and its angle to the pivot,
    or, given the regions' ``radii``, all regions where a training vector may have a partner.

    Vectors that are wider or narrower than the pivots have a region of their own, the last one.
    """

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, TILE_ROWS):
                tile = batch.slice(start, TILE_ROWS)
                fits = pc.equal(pc.list_value_length(tile.column("embedding")), pivots.shape[1]).to_numpy(zero_copy_only=False)
                regions, angle = np.zeros((tile.num_rows, len(pivots) + 1), bool), np.zeros(tile.num_rows)
                regions[~fits, -1] = True
                if fits.any():
                    angles = _angles(_matrix(tile.filter(pa.array(fits))), pivots)
                    nearest = angles.min(axis=1)
                    if radii is None:
                        regions[np.flatnonzero(fits), angles.argmin(axis=1)] = True
                        angle[fits] = nearest
                    else:
                        within = np.minimum(radii[:-1], nearest[:, None] + allowed) + allowed + ANGLE_MARGIN
                        regions[fits, :-1] = angles <= within
                offsets = np.concatenate([[0], np.cumsum(regions.sum(axis=1))]).astype(np.int32)
                listed = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.nonzero(regions)[1].astype(np.int32)))
                yield pa.record_batch([*tile.columns, listed, pa.array(angle)], names=[*tile.schema.names, "_regions", "_angle"])

    return run


def _in_regions(test: DataFrame, train: DataFrame, min_similarity: float, pivots: int) -> tuple[DataFrame, DataFrame]:
    """Both sides with ``_regions``: one for each validation vector, those worth a comparison for each training vector."""
    widths = test.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count")).limit(1).collect()
    chosen = test.where(F.size("embedding") == widths[0].width).orderBy(F.xxhash64("image_path"), "image_path").limit(pivots)
    units = _units(np.array([row.embedding for row in chosen.select("embedding").collect()]))
    schema = T.StructType([*test.schema.fields, T.StructField("_regions", T.ArrayType(T.IntegerType())), T.StructField("_angle", T.DoubleType())])
    test = test.mapInArrow(_by_region(units), schema)
    radii = np.full(len(units) + 1, -np.inf)  # a region without vectors is never worth a comparison
    for region, radius in test.groupBy(F.col("_regions")[0]).agg(F.max("_angle")).collect():
        radii[region] = radius
    allowed = math.acos(max(-1.0, min(1.0, min_similarity)))
    return test, train.mapInArrow(_by_region(units, radii, allowed), schema)


def nearest_training_vectors(
    vectors: DataFrame, min_similarity: float, tie_decimals: int = 9, block_bytes: int = BLOCK_BYTES, pivots: int = PIVOTS
) -> DataFrame:
    """``test_image, train_image, similarity`` of the best pairs reaching ``min_similarity``.

    ``vectors`` is the output of ``usable_vectors``.  Cosines equal after
    rounding to ``tie_decimals`` tie, and the smaller training path wins.
    Vectors of different widths are never compared.
    """
    least = min_similarity - 10.0**-tie_decimals
    spark = vectors.sparkSession
    is_val = F.col("split") == VAL
    width = F.size("embedding")
    item = 4 if isinstance(vectors.schema["embedding"].dataType.elementType, T.FloatType) else 8
    sizes = {r.v: r.n * item for r in vectors.groupBy(is_val.alias("v")).agg(F.sum(width).alias("n")).collect()}
    train_bytes, test_bytes = sizes.get(False, 0), sizes.get(True, 0)
    test = vectors.where(is_val).select("image_path", "embedding")
    train = vectors.where(~is_val).select("image_path", "embedding")
    if test_bytes <= block_bytes:  # one block: every training vector passes it once
        whole = F.array(F.lit(0)).alias("_regions")
        test, train = test.select("*", whole), train.select("*", whole)
        # Enough slices for all cores, as long as the copies of the validation side stay below the training side.
        spread = min(train_bytes // max(1, test_bytes), spark.sparkContext.defaultParallelism)
        cells = {0: (1, max(1, math.ceil(train_bytes / block_bytes), spread))}
        tasks = cells[0][1]
    else:
        test, train = _in_regions(test, train, least, pivots)
        test_sizes, train_sizes = (
            dict(side.select(width.alias("n"), F.explode("_regions").alias("r")).groupBy("r").agg(F.sum("n") * item).collect()) for side in (test, train)
        )
        cells = {r: (math.ceil(n / block_bytes), math.ceil(train_sizes[r] / block_bytes)) for r, n in test_sizes.items() if r in train_sizes}
        compared = sum(n * train_sizes.get(r, 0) for r, n in test_sizes.items()) / max(1, test_bytes * train_bytes)
        shuffled = sum(test_sizes[r] * slices + train_sizes[r] * blocks for r, (blocks, slices) in cells.items())
        tasks = max(spark.sparkContext.defaultParallelism, math.ceil(shuffled / block_bytes))  # small cells share a task
        log.info("%d regions; %.1f%% of all pairs are compared", len(test_sizes), 100 * compared)
    if not cells:
        return spark.createDataFrame([], "test_image string, train_image string, similarity double")

    # Per region: its number of blocks and slices, and the number of cells before it.
    last, total = max(cells), 0
    layout = []
    for region in range(last + 1):
        blocks, slices = cells.get(region, (0, 0))
        layout.append((blocks, slices, total))
        total += blocks * slices
    blocks, slices, before = (F.element_at(F.lit([row[i] for row in layout]), F.col("_region") + 1).cast("long") for i in range(3))
    own = F.xxhash64("image_path")
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), n - 1))
    placed = [
        side.select("image_path", "embedding", F.lit(is_train).alias("_train"), F.explode("_regions").alias("_region"))
        .where(F.col("_region").isin(*cells))
        .select("*", (each(blocks) if is_train else each(slices)).alias("_copy"))
        .select("*", (F.col("_copy") * slices + F.pmod(own, slices) if is_train else F.pmod(own, blocks) * slices + F.col("_copy")).alias("_at"))
        for is_train, side in ((0, test), (1, train))
    ]
    cell = width.cast("long") * total + before + F.col("_at")
    laid_out = (
        placed[1]
        .unionByName(placed[0])
        .select(cell.alias("_cell"), "_train", "image_path", "embedding")
        .repartitionById(tasks, F.pmod("_cell", F.lit(tasks)).cast("int"))
        .sortWithinPartitions("_cell", "_train", "image_path")
    )
    found = laid_out.mapInArrow(_best_of_cells(least, tie_decimals), _BEST_SCHEMA)
    best = found.groupBy("test_image").agg(
        F.min_by(F.struct("train_image", "similarity"), F.struct(-F.col("score"), F.col("train_image"))).alias("b")
    )
    return best.select("test_image", "b.train_image", "b.similarity").where(F.col("similarity") >= min_similarity)
