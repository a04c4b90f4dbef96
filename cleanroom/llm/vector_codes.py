"""Short codes for vectors: each part of a vector is named by the nearest entry of a codebook.

The codebooks are learned from all vectors.  Every round has to compare each part
with all entries of its codebook.  Tasks do so along a trie of their distinct parts:
parts that begin with the same integers share nodes, and a node holds the squared
distances that have built up so far, one per entry, so what parts have in common is
compared once.  At a leaf the sums are complete; it picks the least and adds its
part to that entry, times the number of vectors that have the part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanroom.llm.integer_vectors import as_matrix, integers, is_whole
from cleanroom.session import scratch_dir

#: Nodes of the trie that are extended at a time; what is held is at most this many a level.
BLOCK_NODES = 4096


class PartTrie:
    """The distinct rows of ``parts`` in lexicographic order, as the paths of a trie."""

    def __init__(self, parts: np.ndarray):
        order = np.lexsort(parts.T[::-1])
        ranked = parts[order]
        #: By row and level: whether the row leaves the path of the row before it there or earlier.
        leaves = np.ones(ranked.shape, bool)
        np.logical_or.accumulate(ranked[1:] != ranked[:-1], axis=1, out=leaves[1:])
        first = np.flatnonzero(leaves[:, -1])
        self.parts, self.leaves = ranked[first], leaves[first]
        self.weights = np.diff(np.append(first, len(ranked)))
        #: For each row of ``parts`` as given, its place among the distinct ones.
        self.place = np.empty(len(parts), np.int64)
        self.place[order] = np.repeat(np.arange(len(first)), self.weights)

    def distances(self, entries: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Runs of distinct parts with their squared distances to all ``entries``, in order.

        The walk is depth first: a stack holds blocks of neighbouring nodes of one
        level, each with its sums, and the first block goes down to its leaves
        before the next one is touched.
        """
        n, width = self.parts.shape
        stack = [(0, np.zeros(1, np.int64), n, np.zeros((1, len(entries)), np.int64))] if n else []
        while stack:
            level, nodes, stop, sums = stack.pop()
            if level == width:
                yield slice(int(nodes[0]), stop), sums
                continue
            children = np.flatnonzero(self.leaves[nodes[0] : stop, level]) + nodes[0]
            for start in reversed(range(0, len(children), BLOCK_NODES)):
                block = children[start : start + BLOCK_NODES]
                end = int(children[start + BLOCK_NODES]) if start + BLOCK_NODES < len(children) else stop
                shared = sums[np.searchsorted(nodes, block, "right") - 1]
                stack.append((level + 1, block, end, shared + (self.parts[block, level, None] - entries[:, level]) ** 2))

    def nearest(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of each distinct part: its nearest entry, the first of equal ones, and the squared distance."""
        best, least = np.empty(len(self.parts), np.int64), np.empty(len(self.parts), np.int64)
        for rows, sums in self.distances(entries):
            best[rows] = sums.argmin(axis=1)
            least[rows] = sums.min(axis=1)
        return best, least


def _next_codebooks(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Every entry replaced by the mean, rounded down, of the parts nearest to it; unused entries stay."""
    parts, entries, width = codebooks.shape

    def add_up(batches):
        total, members = np.zeros(codebooks.shape, np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            matrix = as_matrix(batch.column(0), parts * width)
            for part in range(parts):
                trie = PartTrie(matrix[:, part * width : (part + 1) * width])
                best, _ = trie.nearest(codebooks[part])
                np.add.at(total[part], best, trie.parts * trie.weights[:, None])
                np.add.at(members[part], best, trie.weights)
        part, entry = np.nonzero(members)
        yield pa.record_batch([pa.array(part), pa.array(entry), pa.array(members[part, entry]), pa.array(list(total[part, entry]), pa.list_(pa.int64()))], names=["part", "entry", "members", "total"])

    sums = vectors.select("vector").mapInArrow(add_up, "part long, entry long, members long, total array<long>")
    rows = sums.groupBy("part", "entry").agg(F.sum("members"), *(F.sum(F.col("total")[i]) for i in range(width))).collect()
    following = codebooks.copy()
    for part, entry, members, *total in rows:  # at most one row per entry
        following[part, entry] = [x // members for x in total]
    return following


def compress_vectors(spark: SparkSession, vectors: DataFrame, dimensions: int = 64, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096) -> tuple[DataFrame, np.ndarray]:
    """``vec_id, label, code, error`` of every whole vector of ``vectors`` (``vec_id, embedding, label``), and the codebooks.

    A component ``x`` counts as the integer ``floor(scale * x)``.  The codebooks
    start as the parts of the vectors with the smallest ids, and follow the data for
    ``rounds`` rounds.  ``code`` has two hex digits per part, ``error`` is the squared
    distance between the vector and what its code stands for.

    Rows without a vector, or with null or non-finite components, are dropped.  Rows
    with another number of components than ``dimensions``, or with components too
    large for exact distances, keep a null code and error.  Null ids come last;
    repeated rows count each.  With fewer vectors than ``entries`` the codebooks are
    shorter, and empty if there is none.
    """
    path = f"{scratch_dir(spark, 'vectors')}/vectors"
    whole = vectors.where(is_whole(F.col("embedding")))
    whole.select("vec_id", "label", integers(F.col("embedding"), scale, dimensions).alias("vector")).write.parquet(path)
    whole = spark.read.parquet(path)
    usable = whole.where("vector IS NOT NULL")
    first = usable.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).collect()
    codebooks = np.array([row.vector for row in first], np.int64).reshape(len(first), parts, dimensions // parts).transpose(1, 0, 2)
    for _ in range(rounds if first else 0):
        codebooks = _next_codebooks(usable, codebooks)
    width = dimensions // parts

    def assign(batches):
        for batch in batches:
            known = batch.column(2).is_valid().to_numpy(zero_copy_only=False)
            matrix = as_matrix(batch.column(2).drop_null(), dimensions)
            digits, error = np.zeros((len(matrix), parts), np.uint8), np.zeros(len(matrix), np.int64)
            for part in range(parts if len(matrix) else 0):
                trie = PartTrie(matrix[:, part * width : (part + 1) * width])
                best, least = trie.nearest(codebooks[part])
                digits[:, part] = best[trie.place]
                error += least[trie.place]
            at = pa.array(np.cumsum(known) - 1, mask=~known)
            codes = pa.array([row.tobytes().hex() for row in digits], pa.string())
            yield pa.record_batch([batch.column(0), batch.column(1), codes.take(at), pa.array(error).take(at)], names=["vec_id", "label", "code", "error"])

    out = whole.select("vec_id", "label", F.lit(None).cast("string").alias("code"), F.lit(None).cast("long").alias("error")).schema
    return whole.mapInArrow(assign, out), codebooks


def coded_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Codes of all embeddings, with their errors singly and by label, and a digest of the codebooks."""
    coded, codebooks = compress_vectors(spark, spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    path = f"{scratch_dir(spark, 'vector-codes')}/codes"
    coded.write.parquet(path)
    coded = spark.read.parquet(path)
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
