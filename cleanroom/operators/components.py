"""Duplicate clusters formed from scratch: connected groups of near-identical hashes.

Files with the same hash are one node of the hash graph, so the blank image,
however many copies it has, is a single node.  Edges join distinct hash values
within ``threshold`` bits (the exact block join of ``hash_pairs``).  Components
are found by iterated minimum-label propagation with pointer jumping; each round
is checkpointed to the shared checkpoint folder so lineage stays short and a
lost executor only repeats the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cleanroom.functions.splits import VAL
from cleanroom.operators.leaks import hash_pairs
from cleanroom.operators.skew import join_to_unique
from cleanroom.session import ensure_checkpoint_dir


def hash_components(hashes: DataFrame, edges: DataFrame) -> DataFrame:
    """Component label (the smallest hash value) of every node: ``h, comp``.

    ``hashes`` has distinct ``h``; ``edges`` has ``src, dst`` in both directions.
    """
    ensure_checkpoint_dir(hashes.sparkSession)
    labels = hashes.select("h", F.col("h").alias("comp")).checkpoint(eager=True)
    while True:
        # Each node takes the smallest label among itself and its neighbours.
        via_edges = edges.join(labels.withColumnRenamed("h", "src"), "src").select(F.col("dst").alias("h"), "comp")
        step = labels.unionByName(via_edges).groupBy("h").agg(F.min("comp").alias("comp"))
        # Pointer jumping: also take the label of the node named by the label.
        jumped = step.join(step.select(F.col("h").alias("comp"), F.col("comp").alias("_c2")), "comp", "left").select(
            "h", F.least(F.col("comp"), F.coalesce(F.col("_c2"), F.col("comp"))).alias("comp")
        )
        new = jumped.checkpoint(eager=True)
        changed = new.join(labels.withColumnRenamed("comp", "_old"), "h").where(F.col("comp") != F.col("_old")).limit(1).count()
        labels = new
        if changed == 0:
            return labels


def duplicate_components(phashes: DataFrame, threshold: int = 2, bits: int = 64) -> DataFrame:
    """Groups of two or more files linked by hashes within ``threshold`` bits.

    Returns ``image_path, component, size`` where ``component`` is the smallest
    path of the group and ``size`` its number of files.
    """
    files = (
        phashes.where(F.col("phash").isNotNull())
        .select("image_path", F.col("phash").alias("h"))
        .dropDuplicates(["image_path"])
    )
    hashes = files.select("h").distinct()
    pairs = hash_pairs(hashes, hashes, threshold, bits).where(F.col("h_left") != F.col("h_right"))
    edges = pairs.select(F.col("h_left").alias("src"), F.col("h_right").alias("dst")).checkpoint(eager=True)
    comps = hash_components(hashes, edges)
    labelled = join_to_unique(files, comps, ["h"])
    stats = labelled.groupBy("comp").agg(F.min("image_path").alias("component"), F.count(F.lit(1)).alias("size"))
    out = join_to_unique(labelled, stats.where(F.col("size") >= 2), ["comp"])
    return out.select("image_path", "component", F.col("size").cast("long"))


def keep_best_of_groups(grouped: DataFrame, labels: DataFrame) -> DataFrame:
    """Choose the file that stays of each group: ``image_path, component, split, label, kept``.

    ``grouped`` has ``image_path, component, split`` and ``labels`` one
    ``image_path, label`` per path.  Training files come first, then files with
    the group's commonest label (the smallest on a tie), then the smallest path.
    """
    files = join_to_unique(grouped, labels, ["image_path"], "left")
    counts = files.where(F.col("label").isNotNull()).groupBy("component", "label").agg(F.count(F.lit(1)).alias("_n"))
    common = counts.groupBy("component").agg(F.min_by("label", F.struct(-F.col("_n"), F.col("label"))).alias("_common"))
    files = join_to_unique(files, common, ["component"], "left")
    usual = F.coalesce(F.col("label") == F.col("_common"), F.lit(False))
    order = F.struct((F.col("split") == VAL).alias("v"), (~usual).alias("u"), F.col("image_path"))
    best = files.groupBy("component").agg(F.min(order).alias("_best"))
    chosen = join_to_unique(files, best, ["component"])
    return chosen.select("image_path", "component", "split", "label", (F.col("image_path") == F.col("_best.image_path")).alias("kept"))
