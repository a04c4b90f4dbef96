"""Duplicate-cluster audit queries over a folder of audit tables.

Each function takes a session and the folder holding the tables.  The SQL
constants state the same results as DuckDB queries over views named after the
tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanroom.functions.splits import split_by_substring, split_by_token
from cleanroom.operators import clusters as ops
from cleanroom.operators.components import duplicate_components as _components
from cleanroom.operators.components import keep_best_of_groups
from cleanroom.operators.leaks import hashed_files
from cleanroom.operators.ranking import rank_by
from cleanroom.session import scratch_dir
from cleanroom.sources import sinks
from cleanroom.sources.artifacts import write_removal_list
from cleanroom.sources.exports import read_cluster_export
from cleanroom.sources.tables import read_table


def members(spark: SparkSession, root: str) -> DataFrame:
    return ops.flatten_clusters(read_table(spark, root, "dup_clusters")).persist(StorageLevel.MEMORY_AND_DISK)


def _verdicts(m: DataFrame) -> DataFrame:
    return ops.classify_clusters(m).persist(StorageLevel.MEMORY_AND_DISK)


def flatten_clusters(spark: SparkSession, root: str) -> DataFrame:
    """One row per cluster member with aliases resolved and the split inferred."""
    return ops.flatten_clusters(read_table(spark, root, "dup_clusters"))


MEMBERS_SQL = """
SELECT position AS cluster_key, i::INTEGER AS member, coalesce(cluster_id, 'unknown') AS cluster_id,
       images[i + 1].id AS image_id, coalesce(images[i + 1].path, images[i + 1].filename) AS image_path,
       images[i + 1].label AS label,
       CASE WHEN contains(lower(coalesce(images[i + 1].path, images[i + 1].filename)), 'val') THEN 'val' ELSE 'train' END AS split
FROM dup_clusters, LATERAL (SELECT unnest(range(len(images))) AS i) r
"""

FLATTEN_CLUSTERS_SQL = MEMBERS_SQL


def infer_split(spark: SparkSession, root: str) -> DataFrame:
    """Recorded split beside the substring-rule and token-rule splits of every distinct path."""
    files = read_table(spark, root, "image_files").select("image_path", "split")
    # Rows equal in path are copies, so any row's recorded split is the path's.
    per_path = files.groupBy("image_path").agg(F.first("split", ignorenulls=True).alias("recorded"))
    path = F.col("image_path")
    return per_path.select(
        "image_path", "recorded", split_by_substring(path).alias("by_substring"), split_by_token(path).alias("by_token")
    )


INFER_SPLIT_SQL = r"""
SELECT DISTINCT image_path, split AS recorded,
       CASE WHEN contains(lower(image_path), 'val') THEN 'val' ELSE 'train' END AS by_substring,
       CASE WHEN regexp_matches(lower(image_path), '(^|[^\p{L}])(val|validation)([^\p{L}]|$)') THEN 'val' ELSE 'train' END AS by_token
FROM image_files
"""


def classify_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Verdict of every cluster that has one."""
    return ops.classify_clusters(flatten_clusters(spark, root))


CLASSIFY_CLUSTERS_SQL = f"""
WITH m AS ({MEMBERS_SQL}),
g AS (
  SELECT cluster_key, any_value(cluster_id) AS cluster_id,
         count(*) FILTER (WHERE split = 'train') AS num_train, count(*) FILTER (WHERE split = 'val') AS num_val,
         list_sort(list_distinct(list(coalesce(label, '')))) AS labels
  FROM m GROUP BY cluster_key
),
v AS (
  SELECT *, len(labels) AS n,
         CASE WHEN num_train > 0 AND num_val > 0 AND len(labels) = 1 THEN 'same_label'
              WHEN num_train > 0 AND num_val > 0 THEN 'different_labels'
              WHEN len(labels) > 1 THEN 'multi_label_no_leak' END AS leak_type
  FROM g
)
SELECT cluster_key, cluster_id, leak_type, n::INTEGER AS num_labels, labels, num_train::BIGINT AS num_train,
       num_val::BIGINT AS num_val,
       CASE leak_type WHEN 'same_label' THEN 'REMOVE_VAL' WHEN 'different_labels' THEN 'REVIEW_MANUAL'
                      ELSE 'REVIEW_LABELS' END AS action
FROM v WHERE leak_type IS NOT NULL
"""

AUDIT_CLUSTERS_SQL = CLASSIFY_CLUSTERS_SQL


def cluster_leak_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Every (val member, train member) pair of each leaking cluster."""
    m = members(spark, root)
    return ops.cluster_leak_pairs(m, _verdicts(m))


CLUSTER_LEAK_PAIRS_SQL = f"""
WITH m AS ({MEMBERS_SQL}), v AS ({CLASSIFY_CLUSTERS_SQL})
SELECT v.cluster_key, a.member AS val_member, b.member AS train_member, v.cluster_id, v.leak_type,
       b.image_path AS train_image_path, b.image_id AS train_image_id, coalesce(b.label, '') AS train_label,
       a.image_path AS val_image_path, a.image_id AS val_image_id, coalesce(a.label, '') AS val_label,
       array_to_string(v.labels, ',') AS labels_in_cluster, v.action AS recommended_action,
       CASE WHEN v.leak_type = 'different_labels' THEN 'HIGH' ELSE 'MEDIUM' END AS priority
FROM v JOIN m a ON a.cluster_key = v.cluster_key AND a.split = 'val'
       JOIN m b ON b.cluster_key = v.cluster_key AND b.split = 'train'
WHERE v.leak_type IN ('same_label', 'different_labels')
"""


def label_conflict_report(spark: SparkSession, root: str) -> DataFrame:
    """Every member of every cluster holding more than one label."""
    m = members(spark, root)
    return ops.label_conflict_report(m, _verdicts(m))


LABEL_CONFLICT_REPORT_SQL = f"""
WITH m AS ({MEMBERS_SQL}), v AS ({CLASSIFY_CLUSTERS_SQL})
SELECT m.cluster_key, m.member, m.cluster_id, m.image_path, m.image_id, coalesce(m.label, '') AS current_label,
       array_to_string(v.labels, ',') AS all_labels_in_cluster, v.num_labels AS num_different_labels, m.split,
       'MANUAL_REVIEW' AS recommended_action, 'ambiguous_class,needs_review' AS user_tags
FROM m JOIN v ON m.cluster_key = v.cluster_key WHERE v.num_labels > 1
"""


def val_removal_list(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Distinct ids of validation members of leaking clusters, also written to ``removals_val.txt``."""
    m = members(spark, root)
    removals = ops.val_removal_list(m, _verdicts(m))
    write_removal_list(removals.select("image_id"), f"{out_dir or scratch_dir(spark, 'val_removal_list')}/removals_val.txt")
    return removals


def _removal_sql(kinds: str) -> str:
    return f"""
WITH m AS ({MEMBERS_SQL}), v AS ({CLASSIFY_CLUSTERS_SQL})
SELECT DISTINCT 'val' AS split, m.image_id
FROM m JOIN v ON m.cluster_key = v.cluster_key
WHERE m.split = 'val' AND m.image_id IS NOT NULL AND v.leak_type IN ({kinds})
"""


VAL_REMOVAL_LIST_SQL = _removal_sql("'same_label', 'different_labels'")


def val_removal_list_conflicts_as_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Removal list where label conflicts inside one split also count as leaks."""
    m = members(spark, root)
    return ops.val_removal_list(m, _verdicts(m), conflicts_as_leaks=True)


VAL_REMOVAL_LIST_CONFLICTS_AS_LEAKS_SQL = _removal_sql("'same_label', 'different_labels', 'multi_label_no_leak'")


def cluster_summary(spark: SparkSession, root: str) -> DataFrame:
    """One-row counts of clusters, leaks, conflicts and validation ids to remove."""
    clusters = read_table(spark, root, "dup_clusters")
    m = members(spark, root)
    return ops.cluster_summary(clusters, m, _verdicts(m))


CLUSTER_SUMMARY_SQL = f"""
WITH m AS ({MEMBERS_SQL}), v AS ({CLASSIFY_CLUSTERS_SQL}), r AS ({VAL_REMOVAL_LIST_SQL})
SELECT (SELECT count(*) FROM dup_clusters)::BIGINT AS total_clusters,
       (SELECT count(*) FROM v WHERE leak_type IN ('same_label', 'different_labels'))::BIGINT AS leak_clusters,
       (SELECT count(*) FROM v WHERE leak_type = 'same_label')::BIGINT AS same_label_leaks,
       (SELECT count(*) FROM v WHERE leak_type = 'different_labels')::BIGINT AS different_label_leaks,
       (SELECT count(*) FROM v WHERE num_labels > 1)::BIGINT AS multi_label_clusters,
       (SELECT count(*) FROM r)::BIGINT AS val_to_remove,
       (SELECT count(*) FROM m JOIN v USING (cluster_key)
        WHERE m.split = 'val' AND m.image_id IS NULL AND v.leak_type IN ('same_label', 'different_labels'))::BIGINT
         AS members_without_id
"""


def resolve_cluster_labels(spark: SparkSession, root: str, policy: str = "majority") -> DataFrame:
    """Proposals for every member with an id of each conflicting cluster (majority label by default)."""
    m = members(spark, root)
    return ops.resolve_cluster_labels(m, _verdicts(m), policy)


RESOLVE_CLUSTER_LABELS_SQL = f"""
WITH m AS ({MEMBERS_SQL}), v AS ({CLASSIFY_CLUSTERS_SQL}),
c AS (
  SELECT m.cluster_key, m.label, count(*) AS n FROM m JOIN v USING (cluster_key)
  WHERE v.num_labels > 1 AND m.label IS NOT NULL AND m.label <> '' GROUP BY m.cluster_key, m.label
),
maj AS (SELECT cluster_key, arg_min(label, (-n, label)) AS majority_label FROM c GROUP BY cluster_key)
SELECT m.cluster_key, m.member, m.image_id, m.split, m.label AS current_label, maj.majority_label,
       CASE WHEN m.label IS NOT DISTINCT FROM maj.majority_label THEN 'keep' ELSE 'relabel' END AS proposed_action,
       CASE WHEN m.label IS NOT DISTINCT FROM maj.majority_label THEN NULL ELSE maj.majority_label END AS proposed_label,
       ['multi_label', 'ambiguous_class'] AS tags
FROM m JOIN v USING (cluster_key) LEFT JOIN maj USING (cluster_key)
WHERE v.num_labels > 1 AND m.image_id IS NOT NULL
"""


def audit_clusters(spark: SparkSession, root: str, out_dir: str | None = None, prefix: str = "clusters") -> DataFrame:
    """Whole cluster audit of the table's export; returns the verdicts.

    Writes into ``out_dir``: ``{prefix}_leak_pairs.csv`` (a folder of sorted CSV parts),
    ``{prefix}_val_removal.txt`` (sorted ids, one per line),
    ``{prefix}_label_conflicts.csv``, ``{prefix}_members_without_id.csv`` (val
    members of leaking clusters that cannot be listed for lack of an id) and
    ``{prefix}_summary.csv`` (the one-row summary).
    """
    return audit_cluster_table(read_table(spark, root, "dup_clusters"), out_dir, prefix)


def audit_cluster_table(clusters: DataFrame, out_dir: str | None = None, prefix: str = "clusters") -> DataFrame:
    spark = clusters.sparkSession
    out_dir = out_dir or scratch_dir(spark, "audit_clusters")
    m = ops.flatten_clusters(clusters).persist(StorageLevel.MEMORY_AND_DISK)
    verdicts = _verdicts(m)
    sinks.write_csv(
        ops.cluster_leak_pairs(m, verdicts).orderBy("cluster_key", "val_member", "train_member"),
        f"{out_dir}/{prefix}_leak_pairs.csv",
    )
    sinks.write_sorted_lines(ops.val_removal_list(m, verdicts).select("image_id"), f"{out_dir}/{prefix}_val_removal.txt")
    sinks.write_csv(
        ops.label_conflict_report(m, verdicts).orderBy("cluster_key", "member"),
        f"{out_dir}/{prefix}_label_conflicts.csv",
        single_file=True,
    )
    sinks.write_csv(
        ops.members_without_id(m, verdicts).select("cluster_key", "member", "cluster_id", "image_path", "label"),
        f"{out_dir}/{prefix}_members_without_id.csv",
        single_file=True,
    )
    sinks.write_csv(ops.cluster_summary(clusters, m, verdicts), f"{out_dir}/{prefix}_summary.csv", single_file=True)
    return verdicts


def duplicate_components(spark: SparkSession, root: str, threshold: int = 2) -> DataFrame:
    """Connected groups of files whose perceptual hashes differ in at most ``threshold`` bits."""
    return _components(read_table(spark, root, "phashes"), threshold)


DUPLICATE_COMPONENTS_SQL = """
WITH RECURSIVE n AS (SELECT DISTINCT image_path, phash FROM phashes WHERE phash IS NOT NULL),
e AS (SELECT a.image_path AS s, b.image_path AS d FROM n a JOIN n b ON bit_count(xor(a.phash, b.phash)) <= 2),
r(s, d) AS (SELECT s, d FROM e UNION SELECT r.s, e.d FROM r JOIN e ON r.d = e.s)
SELECT s AS image_path, min(d) AS component, count(*)::BIGINT AS size FROM r GROUP BY s HAVING count(*) >= 2
"""


def cluster_purity(spark: SparkSession, root: str) -> DataFrame:
    """Majority label and its share of every duplicate cluster."""
    return ops.cluster_purity(members(spark, root))


CLUSTER_PURITY_SQL = f"""
WITH m AS ({MEMBERS_SQL}),
c AS (SELECT cluster_key, cluster_id, coalesce(label, '') AS label, count(*) AS n FROM m GROUP BY 1, 2, 3)
SELECT cluster_key, cluster_id, sum(n)::BIGINT AS members, count(*)::INTEGER AS labels,
       arg_min(label, (-n, label)) AS majority_label, max(n)::BIGINT AS majority_count, max(n) / sum(n) AS purity
FROM c GROUP BY cluster_key, cluster_id
"""


def deduplicate_files(spark: SparkSession, root: str, out_dir: str | None = None, threshold: int = 2) -> DataFrame:
    """Group near-identical files and keep the best one of each group.

    The others are written to the CSV folder ``duplicates_to_remove.csv`` in
    ``out_dir`` with their split.
    """
    out_dir = out_dir or scratch_dir(spark, "deduplicate_files")
    hashes = read_table(spark, root, "phashes")
    splits = hashed_files(hashes).select("image_path", "split")
    grouped = _components(hashes, threshold).select("image_path", "component").join(splits, "image_path")
    labels = read_table(spark, root, "image_files").groupBy("image_path").agg(F.min("label").alias("label"))
    chosen = keep_best_of_groups(grouped, labels).persist(StorageLevel.MEMORY_AND_DISK)
    sinks.write_csv(chosen.where(~F.col("kept")).select("split", "image_path"), f"{out_dir}/duplicates_to_remove.csv")
    return chosen


DEDUPLICATE_FILES_SQL = f"""
WITH g AS ({DUPLICATE_COMPONENTS_SQL}),
s AS (SELECT DISTINCT image_path, coalesce(split, CASE WHEN contains(lower(image_path), 'val') THEN 'val' ELSE 'train' END) AS split
      FROM phashes WHERE phash IS NOT NULL),
f AS (SELECT g.image_path, g.component, s.split, l.label FROM g JOIN s USING (image_path)
      LEFT JOIN (SELECT image_path, min(label) AS label FROM image_files GROUP BY image_path) l USING (image_path)),
n AS (SELECT component, label, count(*) AS n FROM f WHERE label IS NOT NULL GROUP BY component, label),
c AS (SELECT component, arg_min(label, (-n, label)) AS common FROM n GROUP BY component)
SELECT image_path, component, split, label,
       row_number() OVER (PARTITION BY component ORDER BY split = 'val', coalesce(label = common, false) DESC, image_path) = 1 AS kept
FROM f LEFT JOIN c USING (component)
"""


def audit_cluster_files(spark: SparkSession, path: str | list[str], out_dir: str | None = None) -> DataFrame:
    """Whole cluster audit of one or more export files: verdicts by ``file`` and ``index``.

    Clusters are numbered over all files, so equal places or display ids in
    different files never merge.  Writes the reports of ``audit_clusters``.
    """
    numbered, _ = rank_by(read_cluster_export(spark, path), [F.col("file").asc(), F.col("index").asc()], "position")
    numbered = numbered.persist(StorageLevel.MEMORY_AND_DISK)
    verdicts = audit_cluster_table(numbered.select("position", "cluster_id", "images"), out_dir)
    name = F.element_at(F.split("file", "/"), -1)
    places = numbered.select(F.col("position").cast("long").alias("cluster_key"), name.alias("file"), "index")
    found = places.join(verdicts, "cluster_key")
    return found.select("file", "index", *[c for c in verdicts.columns if c != "cluster_key"])
