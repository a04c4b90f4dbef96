"""Duplicate-cluster analysis: members, verdicts, pair reports and removal lists.

Clusters arrive already formed, one row per cluster with an array of members.
Members are kept flat, keyed by ``cluster_key`` (the cluster's position in the
export, never its display id, which several clusters may share).  Verdicts
aggregate only counts and the set of labels, so even one cluster holding a
third of all images is combined on the map side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cleanroom.functions.splits import VAL, TRAIN, split_by_substring
from cleanroom.functions.vocab import DIFFERENT_LABELS, MULTI_LABEL_NO_LEAK, SAME_LABEL
from cleanroom.operators.ranking import rank_by
from cleanroom.operators.skew import join_to_unique, spread_join

LEAK_TYPES = (SAME_LABEL[0], DIFFERENT_LABELS[0])

# Ways to settle a cluster whose members carry different labels.
RESOLVE_POLICIES = ("majority", "remove_all", "keep_one")


def flatten_clusters(clusters: DataFrame) -> DataFrame:
    """One row per member: ``cluster_key, member, cluster_id, image_id, image_path, label, split``.

    ``clusters`` has ``position``, ``cluster_id`` and ``images`` (an array of
    ``id, path, label, filename``).  A missing path falls back to the file name;
    the split is inferred from the path by the substring rule.
    """
    m = clusters.select(
        F.col("position").cast("long").alias("cluster_key"),
        F.coalesce(F.col("cluster_id"), F.lit("unknown")).alias("cluster_id"),
        F.posexplode("images").alias("member", "m"),
    )
    path = F.coalesce(F.col("m.path"), F.col("m.filename"))
    return m.select(
        "cluster_key",
        F.col("member").cast("int"),
        "cluster_id",
        F.col("m.id").alias("image_id"),
        path.alias("image_path"),
        F.col("m.label").alias("label"),
        F.when(path.isNull(), F.lit(TRAIN)).otherwise(split_by_substring(path)).alias("split"),
    )


def members_from_table(
    table: DataFrame,
    cluster_col: str = "cluster_id",
    id_col: str = "image_id",
    path_col: str = "image_path",
    label_col: str = "label",
) -> DataFrame:
    """Members in the flat form of ``flatten_clusters`` from a table of one row per member.

    Clusters are numbered 0.. in order of their ``cluster_col`` value by a
    distributed rank of the distinct values (exact, no hash collisions);
    ``member`` is a unique id within the table.  The split is inferred from
    the path as for exported clusters.
    """
    names = table.select(F.col(cluster_col).alias("_cluster")).where(F.col("_cluster").isNotNull()).distinct()
    numbered, _ = rank_by(names, [F.col("_cluster").asc()], "_rank")
    keys = numbered.select("_cluster", (F.col("_rank") - 1).cast("long").alias("cluster_key"))
    rows = table.select(
        F.col(cluster_col).alias("_cluster"),
        F.monotonically_increasing_id().alias("member"),
        F.col(id_col).cast("string").alias("image_id"),
        F.col(path_col).alias("image_path"),
        F.col(label_col).cast("string").alias("label"),
    ).where(F.col("_cluster").isNotNull())
    joined = join_to_unique(rows, keys, ["_cluster"])
    path = F.col("image_path")
    return joined.select(
        "cluster_key",
        "member",
        F.col("_cluster").cast("string").alias("cluster_id"),
        "image_id",
        "image_path",
        "label",
        F.when(path.isNull(), F.lit(TRAIN)).otherwise(split_by_substring(path)).alias("split"),
    )


def classify_clusters(members: DataFrame) -> DataFrame:
    """Verdict per cluster with one: same-label leak, different-label leak or label conflict.

    Labels compare as exact strings and a missing label counts as ``''``.
    """
    agg = members.groupBy("cluster_key", "cluster_id").agg(
        F.count_if(F.col("split") == TRAIN).alias("num_train"),
        F.count_if(F.col("split") == VAL).alias("num_val"),
        F.array_sort(F.collect_set(F.coalesce(F.col("label"), F.lit("")))).alias("labels"),
    )
    both = (F.col("num_train") > 0) & (F.col("num_val") > 0)
    n = F.size("labels")
    leak_type = (
        F.when(both & (n == 1), F.lit(SAME_LABEL[0]))
        .when(both & (n > 1), F.lit(DIFFERENT_LABELS[0]))
        .when(~both & (n > 1), F.lit(MULTI_LABEL_NO_LEAK[0]))
    )
    action = (
        F.when(both & (n == 1), F.lit(SAME_LABEL[1]))
        .when(both & (n > 1), F.lit(DIFFERENT_LABELS[1]))
        .when(~both & (n > 1), F.lit(MULTI_LABEL_NO_LEAK[1]))
    )
    return agg.select(
        "cluster_key",
        "cluster_id",
        leak_type.alias("leak_type"),
        n.cast("int").alias("num_labels"),
        "labels",
        F.col("num_train").cast("long"),
        F.col("num_val").cast("long"),
        action.alias("action"),
    ).where(F.col("leak_type").isNotNull())


def _members_of(members: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Members joined to their cluster's verdict (one verdict per cluster)."""
    v = verdicts.select(
        "cluster_key",
        F.col("leak_type").alias("_leak_type"),
        F.col("action").alias("_action"),
        F.col("labels").alias("_labels"),
        F.col("num_labels").alias("_num_labels"),
    )
    return join_to_unique(members, v, ["cluster_key"])


def cluster_leak_pairs(members: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Every (val member, train member) pair of each leaking cluster, with review priority."""
    leaking = _members_of(members, verdicts.where(F.col("leak_type").isin(*LEAK_TYPES)))
    val = leaking.where(F.col("split") == VAL).select(
        "cluster_key",
        F.col("member").alias("val_member"),
        "cluster_id",
        "_leak_type",
        "_action",
        "_labels",
        F.col("image_path").alias("val_image_path"),
        F.col("image_id").alias("val_image_id"),
        F.coalesce(F.col("label"), F.lit("")).alias("val_label"),
    )
    train = leaking.where(F.col("split") == TRAIN).select(
        "cluster_key",
        F.col("member").alias("train_member"),
        F.col("image_path").alias("train_image_path"),
        F.col("image_id").alias("train_image_id"),
        F.coalesce(F.col("label"), F.lit("")).alias("train_label"),
    )
    pairs = spread_join(val, train, ["cluster_key"])
    return pairs.select(
        "cluster_key",
        "val_member",
        "train_member",
        "cluster_id",
        F.col("_leak_type").alias("leak_type"),
        "train_image_path",
        "train_image_id",
        "train_label",
        "val_image_path",
        "val_image_id",
        "val_label",
        F.array_join("_labels", ",").alias("labels_in_cluster"),
        F.col("_action").alias("recommended_action"),
        F.when(F.col("_leak_type") == DIFFERENT_LABELS[0], F.lit("HIGH")).otherwise(F.lit("MEDIUM")).alias("priority"),
    )


def label_conflict_report(members: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Every member of every cluster with more than one label, for manual label review."""
    conflicted = _members_of(members, verdicts.where(F.col("num_labels") > 1))
    return conflicted.select(
        "cluster_key",
        "member",
        "cluster_id",
        "image_path",
        "image_id",
        F.coalesce(F.col("label"), F.lit("")).alias("current_label"),
        F.array_join("_labels", ",").alias("all_labels_in_cluster"),
        F.col("_num_labels").alias("num_different_labels"),
        "split",
        F.lit("MANUAL_REVIEW").alias("recommended_action"),
        F.lit("ambiguous_class,needs_review").alias("user_tags"),
    )


def val_removal_list(members: DataFrame, verdicts: DataFrame, conflicts_as_leaks: bool = False) -> DataFrame:
    """Distinct ids of validation members of leaking clusters: ``split, image_id``.

    With ``conflicts_as_leaks`` a label conflict inside one split also counts,
    which reproduces the original tooling's behaviour.
    """
    kinds = list(LEAK_TYPES) + ([MULTI_LABEL_NO_LEAK[0]] if conflicts_as_leaks else [])
    keys = verdicts.where(F.col("leak_type").isin(*kinds)).select("cluster_key")
    val = members.where((F.col("split") == VAL) & F.col("image_id").isNotNull()).select("cluster_key", "image_id")
    return join_to_unique(val, keys, ["cluster_key"]).select(F.lit(VAL).alias("split"), "image_id").distinct()


def members_without_id(members: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Validation members of leaking clusters that have no id (reported, never listed)."""
    keys = verdicts.where(F.col("leak_type").isin(*LEAK_TYPES)).select("cluster_key")
    val = members.where((F.col("split") == VAL) & F.col("image_id").isNull())
    return join_to_unique(val, keys, ["cluster_key"])


def cluster_summary(clusters: DataFrame, members: DataFrame, verdicts: DataFrame) -> DataFrame:
    """One row: clusters, leaks by label agreement, conflicts, val ids to remove, members without id.

    A single aggregation over the union of the inputs, tagged by kind.
    """
    k = F.col("_kind")
    parts = [
        clusters.select(F.lit("cluster").alias("_kind"), F.lit(None).cast("string").alias("_v"), F.lit(None).cast("string").alias("_id")),
        verdicts.select(F.lit("verdict").alias("_kind"), F.col("leak_type").alias("_v"),
                        F.when(F.col("num_labels") > 1, F.lit("multi")).alias("_id")),
        val_removal_list(members, verdicts).select(F.lit("remove").alias("_kind"), F.lit(None).cast("string").alias("_v"), F.col("image_id").alias("_id")),
        members_without_id(members, verdicts).select(F.lit("noid").alias("_kind"), F.lit(None).cast("string").alias("_v"), F.lit(None).cast("string").alias("_id")),
    ]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    is_v = k == "verdict"
    return u.agg(
        F.count_if(k == "cluster").cast("long").alias("total_clusters"),
        F.count_if(is_v & F.col("_v").isin(*LEAK_TYPES)).cast("long").alias("leak_clusters"),
        F.count_if(is_v & (F.col("_v") == SAME_LABEL[0])).cast("long").alias("same_label_leaks"),
        F.count_if(is_v & (F.col("_v") == DIFFERENT_LABELS[0])).cast("long").alias("different_label_leaks"),
        F.count_if(is_v & (F.col("_id") == "multi")).cast("long").alias("multi_label_clusters"),
        F.count_if(k == "remove").cast("long").alias("val_to_remove"),
        F.count_if(k == "noid").cast("long").alias("members_without_id"),
    )


def resolve_cluster_labels(members: DataFrame, verdicts: DataFrame, policy: str = "majority") -> DataFrame:
    """Propose how to settle each conflicting cluster; nothing is applied.

    ``majority`` relabels every member with an id to the cluster's most
    frequent non-empty label (exact strings; ties go to the smallest label);
    ``remove_all`` proposes removing every member; ``keep_one`` keeps the
    listed member (one with an id) with the smallest path and proposes
    removing the rest.  The
    proposals feed review.
    """
    if policy not in RESOLVE_POLICIES:
        raise ValueError(f"policy must be one of {RESOLVE_POLICIES}")
    conflicted = verdicts.where(F.col("num_labels") > 1).select("cluster_key")
    m = join_to_unique(members, conflicted, ["cluster_key"])
    counts = (
        m.where(F.col("label").isNotNull() & (F.col("label") != ""))
        .groupBy("cluster_key", "label")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    per_cluster = counts.groupBy("cluster_key").agg(
        F.min_by(F.col("label"), F.struct(-F.col("_n"), F.col("label"))).alias("majority_label")
    )
    if policy == "keep_one":
        listed = m.where(F.col("image_id").isNotNull())
        first = listed.groupBy("cluster_key").agg(
            F.min_by(F.struct("image_path", "member"), F.struct(F.col("image_path").isNull(), "image_path", "member")).alias("_first")
        )
        per_cluster = join_to_unique(per_cluster, first, ["cluster_key"], how="left")
    out = join_to_unique(m.where(F.col("image_id").isNotNull()), per_cluster, ["cluster_key"], how="left")
    keep = F.col("label").eqNullSafe(F.col("majority_label"))
    if policy == "majority":
        action = F.when(keep, F.lit("keep")).otherwise(F.lit("relabel"))
        label = F.when(keep, F.lit(None).cast("string")).otherwise(F.col("majority_label"))
    elif policy == "remove_all":
        action, label = F.lit("remove"), F.lit(None).cast("string")
    else:
        chosen = F.col("member") == F.col("_first.member")
        action, label = F.when(chosen, F.lit("keep")).otherwise(F.lit("remove")), F.lit(None).cast("string")
    return out.select(
        "cluster_key",
        "member",
        "image_id",
        "split",
        F.col("label").alias("current_label"),
        "majority_label",
        action.alias("proposed_action"),
        label.alias("proposed_label"),
        F.array(F.lit("multi_label"), F.lit("ambiguous_class")).alias("tags"),
    )


def cluster_purity(members: DataFrame) -> DataFrame:
    """Per cluster: members, distinct labels, the majority label, its count and share.

    A missing label counts as ``''``; ties go to the smallest label.  Counting
    per (cluster, label) first keeps even a cluster with a third of all members
    to one partial aggregate per label.
    """
    label = F.coalesce(F.col("label"), F.lit(""))
    per_label = members.groupBy("cluster_key", "cluster_id", label.alias("label")).agg(F.count(F.lit(1)).alias("n"))
    agg = per_label.groupBy("cluster_key", "cluster_id").agg(
        F.sum("n").alias("members"),
        F.count(F.lit(1)).alias("labels"),
        F.min_by(F.struct("label", "n"), F.struct(-F.col("n"), F.col("label"))).alias("top"),
    )
    return agg.select(
        "cluster_key",
        "cluster_id",
        F.col("members").cast("long"),
        F.col("labels").cast("int"),
        F.col("top.label").alias("majority_label"),
        F.col("top.n").cast("long").alias("majority_count"),
        (F.col("top.n") / F.col("members")).alias("purity"),
    )
