"""Near-duplicate texts: a grouped prefix join on word shingles.

Two texts are linked when the Jaccard similarity of their sets of 5-word
shingles reaches a threshold.  The join is exact, up to collisions of 56-bit
shingle hashes:

1. Texts with the same shingles collapse into one *node*.
2. Shingles are exchanged once, packed by hash range, to learn how many nodes
   hold each.  A shingle of one node can't be shared, so it never leaves that
   step, and a node whose shared shingles are too few to reach the threshold
   with any partner is done.  Usually few nodes remain.
3. All shingles have one global order, rare ones first.  Linked nodes share a
   shingle within their first ``n - needed + 1``, their *prefix*.  Nodes with
   equal size and prefix form one group; the groups that meet at a prefix
   shingle, with sizes close enough, are joined to the smallest of them.  The
   connected groups form families: a link can't leave its family.
4. Families expand to their nodes, which are verified in tiles of bounded size.
   A tile returns a row per node, not per pair: its number of links and the
   component that it belongs to.

The work of step 4 grows with the square of a family of different texts, as all
its links are counted; it is spread over tiles, and copies count once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanroom.llm.words import NOT_SPACE, hash_spans, mix, text_blocks, word_windows
from cleanroom.operators.components import hash_components
from cleanroom.session import ensure_checkpoint_dir

#: Shingles that one task holds at once while they are counted.
RANGE_SHINGLES = 1 << 21
#: Shingles on one side of a tile; each node counts as NODE_WEIGHT more.
TILE_SHINGLES = 1 << 18
NODE_WEIGHT = 256

_COUNT_BITS = np.uint64(8)
_PACKED = "part int, nodes binary, sizes binary, counts binary, shingles binary"


def _shingle_sets(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted distinct shingle hashes of every text."""
    for block in text_blocks(column):
        starts, ends, ranges = block.runs(NOT_SPACE)
        shingles, of = word_windows(block.word_hashes(starts, ends), ranges, size)
        shingles = shingles >> _COUNT_BITS << _COUNT_BITS
        for i in range(len(block)):
            yield block.first + i, np.unique(shingles[of[i] : of[i + 1]])


def _node_id(shingles: np.ndarray) -> int:
    return int(hash_spans(shingles, np.array([0]), np.array([len(shingles)]))[0].astype(np.int64)) if len(shingles) else 0


def _range_of(hashes: np.ndarray, n_ranges: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(n_ranges) >> np.uint64(32)).astype(np.int32)


def _packed(parts: np.ndarray, nodes: np.ndarray, sizes: np.ndarray, shingles: np.ndarray) -> pa.RecordBatch:
    """One row per part; within it, the shingles of each node lie together."""
    order = np.lexsort((nodes, parts))
    parts, nodes, sizes, shingles = parts[order], nodes[order], sizes[order], shingles[order]
    new_part = np.flatnonzero(np.diff(parts, prepend=-1))
    heads = np.flatnonzero((np.diff(parts, prepend=-1) != 0) | np.concatenate([[True], nodes[1:] != nodes[:-1]]))
    counts = np.diff(np.append(heads, len(nodes))).astype(np.uint32)
    cuts, head_cuts = np.append(new_part, len(parts)), np.append(np.searchsorted(heads, new_part), len(heads))
    rows: list[list] = [[], [], [], [], []]
    for k in range(len(new_part)):
        h = slice(head_cuts[k], head_cuts[k + 1])
        rows[0].append(int(parts[cuts[k]]))
        rows[1].append(nodes[heads[h]].tobytes())
        rows[2].append(sizes[heads[h]].tobytes())
        rows[3].append(counts[h].tobytes())
        rows[4].append(shingles[cuts[k] : cuts[k + 1]].tobytes())
    return pa.record_batch([pa.array(rows[0], pa.int32()), *(pa.array(x, pa.binary()) for x in rows[1:])], names=["part", "nodes", "sizes", "counts", "shingles"])


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Nodes, sizes and shingles of each part, from rows sorted by part."""
    part, held = None, []

    def joined():
        nodes, sizes, counts, shingles = (np.concatenate([np.frombuffer(x[k], t) for x in held]) for k, t in enumerate((np.int64, np.uint32, np.uint32, np.uint64)))
        return np.repeat(nodes, counts), np.repeat(sizes, counts), shingles

    for batch in batches:
        columns = [batch.column(i) for i in range(5)]
        for i in range(batch.num_rows):
            now = columns[0][i].as_py()
            if now != part and held:
                yield joined()
                held = []
            part = now
            held.append([c[i].as_py() for c in columns[1:]])
    if held:
        yield joined()


def text_nodes(docs: DataFrame, size: int = 5) -> DataFrame:
    """``doc_id, n_shingles, node`` of each row; rows with equal shingles share their node."""

    def digest(batches):
        for batch in batches:
            found = [(len(s), _node_id(s)) for _, s in _shingle_sets(batch.column(1), size)]
            yield pa.record_batch([batch.column(0), pa.array([x[0] for x in found], pa.int64()), pa.array([x[1] for x in found], pa.int64())], names=["doc_id", "n_shingles", "node"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(digest, "doc_id long, n_shingles long, node long")


def _shared_shingles(docs: DataFrame, size: int, percent: int, n_ranges: int) -> DataFrame:
    """Nodes that can have a partner: ``node, n, grp, prefix, shingles``.

    ``prefix`` has the prefix's shared shingles, ``shingles`` all shared ones.
    """

    def by_shingle(batches):
        seen: set[int] = set()  # a task sends equal sets once, so a huge group of copies costs little
        for batch in batches:
            nodes, sets, held = [], [], 0
            for _, s in _shingle_sets(batch.column(0), size):
                if len(s) and (node := _node_id(s)) not in seen:
                    seen.add(node)
                    nodes.append(node)
                    sets.append(s)
                    held += len(s)
                    if held >= RANGE_SHINGLES // 4:
                        yield packed_sets(nodes, sets)
                        nodes, sets, held = [], [], 0
            if sets:
                yield packed_sets(nodes, sets)

    def packed_sets(nodes, sets):
        sizes = np.array([len(s) for s in sets], np.uint32)
        shingles = np.concatenate(sets)
        return _packed(_range_of(shingles, n_ranges), np.repeat(np.array(nodes, np.int64), sizes), np.repeat(sizes, sizes), shingles)

    def by_node(batches):
        for nodes, sizes, shingles in _unpacked(batches):
            order = np.lexsort((nodes, shingles))
            nodes, sizes, shingles = nodes[order], sizes[order], shingles[order]
            new = np.concatenate([[True], shingles[1:] != shingles[:-1]])
            once = new | np.concatenate([[True], nodes[1:] != nodes[:-1]])  # other tasks may have sent the same set
            nodes, sizes, shingles, new = nodes[once], sizes[once], shingles[once], new[once]
            counts = np.diff(np.append(np.flatnonzero(new), len(new)))
            holders = np.repeat(counts, counts)
            shared = holders > 1
            if shared.any():
                nodes, holders = nodes[shared], holders[shared]
                ranks = np.minimum(4 * np.log2(holders), 255).astype(np.uint64)  # holders on a log scale
                yield _packed(_range_of(mix(nodes.view(np.uint64)), n_ranges), nodes, sizes[shared], shingles[shared] | ranks)

    def prefixes(batches):
        for nodes, sizes, shingles in _unpacked(batches):
            rank = shingles & np.uint64(255)
            order = np.lexsort((shingles, rank, nodes))
            nodes, sizes, shingles = nodes[order], sizes[order].astype(np.int64), shingles[order]
            heads = np.flatnonzero(np.concatenate([[True], nodes[1:] != nodes[:-1]]))
            ends = np.append(heads[1:], len(nodes))
            needed = -(-percent * sizes[heads] // 100)
            rows: list[list] = [[], [], [], [], []]
            for k in np.flatnonzero(ends - heads >= needed):
                own, n = shingles[heads[k] : ends[k]].view(np.int64), int(sizes[heads[k]])
                alone = n - len(own)
                prefix = own[: max(n - int(needed[k]) + 1 - alone, 0)]
                node = int(nodes[heads[k]])
                for column, value in zip(rows, (node, n, node if alone else _node_id(prefix.view(np.uint64)) ^ n, prefix, np.sort(own).tobytes()), strict=True):
                    column.append(value)
            yield pa.record_batch([pa.array(rows[0], pa.int64()), pa.array(rows[1], pa.int64()), pa.array(rows[2], pa.int64()), pa.array(rows[3], pa.list_(pa.int64())), pa.array(rows[4], pa.binary())], names=["node", "n", "grp", "prefix", "shingles"])

    def regrouped(df):
        return df.repartition(n_ranges, "part").sortWithinPartitions("part")

    counted = regrouped(docs.select("text").mapInArrow(by_shingle, _PACKED)).mapInArrow(by_node, _PACKED)
    return regrouped(counted).mapInArrow(prefixes, "node long, n long, grp long, prefix array<long>, shingles binary")


def _components(pairs: DataFrame) -> DataFrame:
    """``h, comp`` for the ends of the edges ``a, b``."""
    edges = pairs.where("a != b").select(F.explode(F.expr("array(struct(a AS src, b AS dst), struct(b AS src, a AS dst))")).alias("e")).select("e.*").distinct().checkpoint()
    return hash_components(edges.select(F.col("src").alias("h")).distinct(), edges)


def _families(nodes: DataFrame, percent: int) -> DataFrame:
    """``grp, family`` of the groups that meet another one at a prefix shingle."""
    # Sizes of linked texts differ by less than one step of this scale, so they share one of two bands.
    step = float(np.log(100 / percent)) if percent < 100 else 1.0
    meets = (
        nodes.select("grp", "n", "prefix").dropDuplicates(["grp"])
        .select("grp", F.explode("prefix").alias("shingle"), F.floor(F.log("n") / step + 1e-9).alias("band"))
        .select("grp", "shingle", F.explode(F.array("band", F.col("band") + 1)).alias("band"))
    )
    first = meets.groupBy("shingle", "band").agg(F.min("grp").alias("b"), F.max("grp").alias("last")).where("b != last").drop("last")
    pairs = meets.join(first, ["shingle", "band"]).select(F.col("grp").alias("a"), "b").distinct()
    return _components(pairs).select(F.col("h").alias("grp"), F.col("comp").alias("family"))


def _linked(adjacent: np.ndarray) -> np.ndarray:
    """The smallest row number in the connected component of each row."""
    label = np.arange(len(adjacent))
    while True:
        new = np.minimum(label, np.where(adjacent, label[None, :], len(label)).min(1))
        new = np.minimum(new, new[new])
        if (new == label).all():
            return label
        label = new


def _verified(percent: int):
    def verify(tile: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        _, i, j = (x.as_py() for x in tile)
        nodes, n, copies, block = (table[c].to_numpy() for c in ("node", "n", "copies", "block"))
        sets = [np.frombuffer(x.as_py(), np.int64) for x in table["shingles"]]
        owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        _, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = held[column] > 1
        owner, column = owner[shared], (np.cumsum(held > 1) - 1)[column[shared]]
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        common = np.zeros((len(sets), len(sets)), np.float32)
        width = 2048
        for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
            a, b = np.searchsorted(column, [start, start + width])
            has = np.zeros((len(sets), width), np.float32)
            has[owner[a:b], column[a:b] - start] = 1
            common += has @ has.T
        linked = 100 * common >= percent * (n[:, None] + n[None, :] - common)
        np.fill_diagonal(linked, False)
        if i != j:  # pairs within a block are those of its own tile
            linked &= block[:, None] != block[None, :]
        return pa.table({"node": nodes, "root": nodes[_linked(linked)], "links": (linked @ copies.astype(np.float64)).astype(np.int64)})

    return verify


def node_links(docs: DataFrame, copies: DataFrame, size: int, percent: int, n_ranges: int) -> tuple[DataFrame, DataFrame]:
    """``node, links``, the number of rows linked to it with other shingles, and ``node, comp``."""
    nodes = _shared_shingles(docs, size, percent, n_ranges).checkpoint()
    members = (
        nodes.drop("prefix").join(_families(nodes, percent), "grp", "left")
        .withColumn("family", F.coalesce("family", "grp")).join(copies, "node")
    )
    weight = F.length("shingles") / 8 + NODE_WEIGHT
    families = members.groupBy("family").agg(F.ceil(F.sum(weight) / TILE_SHINGLES).alias("blocks"), F.count(F.lit(1)).alias("members")).where("members > 1")
    tiles = (
        members.join(families, "family")
        .withColumn("block", F.expr("pmod(xxhash64(node), blocks)"))
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .select("family", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "node", "n", "copies", "block", "shingles")
    )
    found = tiles.groupBy("family", "i", "j").applyInArrow(_verified(percent), "node long, root long, links long").where("links > 0").checkpoint()
    return found.groupBy("node").agg(F.sum("links").alias("links")), _components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))


def jaccard_join(docs: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """Links between the rows of ``docs`` (``doc_id, text``) by shared shingles.

    Returns a row per row of ``docs``: ``doc_id``, ``n_shingles`` (distinct
    shingles of ``size`` words, lower-cased; a shorter text is one shingle),
    ``component_id`` (the smallest ``doc_id`` that links reach, its own
    included) and ``n_links`` (rows linked to it).  Two rows are linked when
    ``100 * shared >= percent * united``.  Texts that are null or have no words
    are linked with nothing.  Rows with a null or repeated ``doc_id`` are rows
    of their own; a component of null ids only has a null id.  Other columns are
    ignored.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    docs = docs.select("doc_id", "text")
    rows = text_nodes(docs, size).checkpoint()
    copies = rows.where("n_shingles > 0").groupBy("node").agg(F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("first"), F.max("n_shingles").alias("n"))
    total = copies.agg(F.sum("n")).first()[0] or 0
    n_ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // RANGE_SHINGLES), 1)
    links, comps = node_links(docs, copies.select("node", "copies"), size, percent, n_ranges)
    joined = copies.join(links, "node", "left").join(comps.select(F.col("h").alias("node"), "comp"), "node", "left").withColumn("comp", F.coalesce("comp", "node"))
    smallest = joined.groupBy("comp").agg(F.min("first").alias("component_id"))
    classes = joined.join(smallest, "comp").select("node", "component_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    empty = F.col("n_shingles") == 0
    return rows.join(classes, "node", "left").select(
        "doc_id", "n_shingles",
        F.when(empty, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        F.when(empty, F.lit(0)).otherwise(F.col("n_links")).cast("long").alias("n_links"),
    )


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate links over the whole ``documents`` table."""
    return jaccard_join(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def keep_one_of_each(docs: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: one row stays of each component.

    That is the row with the smallest ``doc_id``; of rows repeating an id, one
    stays.  Rows without words are linked with nothing and stay, as do rows
    with a null id.
    """
    found = jaccard_join(docs, size, percent)
    dropped = found.where("doc_id != component_id").select("doc_id").distinct()
    repeated = docs.groupBy("doc_id").count().where("count > 1 AND doc_id IS NOT NULL").select("doc_id")
    kept = docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
    once = kept.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(once)
