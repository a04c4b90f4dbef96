"""Review and cleaning queries over a folder of audit tables.

The review state is built in layers, each a DataFrame over the previous one:
flags -> manifest -> latest decisions applied -> leak findings merged.  The
removal list, relabel map and cleaned dataset derive from the merged state, the
leak report and the cluster verdicts.  The SQL constants state the same
results as DuckDB queries over views named after the tables.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanroom.operators import cleaning as cl
from cleanroom.operators import clusters as cops
from cleanroom.operators import manifest as mf
from cleanroom.operators.skew import shuffled
from cleanroom.plans import leaks as leak_plans
from cleanroom.plans.clusters import VAL_REMOVAL_LIST_SQL
from cleanroom.plans.leaks import DETECT_LEAKS_SQL, SPLIT_SQL
from cleanroom.plans.shared import layer
from cleanroom.session import scratch_dir
from cleanroom.sources import sinks
from cleanroom.sources.stored_queue import StoredQueue
from cleanroom.sources.tables import read_table

log = logging.getLogger(__name__)

DATASET = "audit"
TAG_BATCH_COLUMNS = (
    "image_id", "image_path", "split", "vl_flag_type", "vl_confidence",
    "user_tags", "user_action", "new_label", "reviewer", "review_date",
)
MERGED_COLUMNS = ("image_id", "image_path", "split", "vl_flag_type", "user_tags", "user_action", "new_label", "reviewer")


# ---------------------------------------------------------------- layers


def manifest(spark: SparkSession, root: str, dataset: str = DATASET) -> DataFrame:
    return mf.build_manifest(read_table(spark, root, "flag_export"), dataset)


def decisions(spark: SparkSession, root: str) -> DataFrame:
    return mf.latest_decisions(read_table(spark, root, "review_log"))


def tagged(spark: SparkSession, root: str, report_matches: bool = False) -> DataFrame:
    out = layer(spark, root, "tagged", lambda: mf.tag_batch(manifest(spark, root), decisions(spark, root)))
    if report_matches:
        matched = out.where("_matched").count()
        log.info("review decisions matched %d manifest rows", matched)
    return out.drop("_matched")


def merged(spark: SparkSession, root: str) -> DataFrame:
    return layer(spark, root, "merged", lambda: mf.merge_leaks(tagged(spark, root), leak_plans.leaking_tests(spark, root)))


def keys(spark: SparkSession, root: str) -> DataFrame:
    return layer(spark, root, "keys", lambda: cl.file_keys(read_table(spark, root, "image_files")))


def leaked_files(spark: SparkSession, root: str) -> DataFrame:
    return cl.leaked_file_keys(keys(spark, root), leak_plans.leaking_tests(spark, root))


def cluster_val_removals(spark: SparkSession, root: str) -> DataFrame:
    m = cops.flatten_clusters(read_table(spark, root, "dup_clusters"))
    return cops.val_removal_list(m, cops.classify_clusters(m))


def removals(spark: SparkSession, root: str) -> DataFrame:
    return layer(
        spark,
        root,
        "removals",
        lambda: cl.final_removal_list(
            cl.manifest_removal_list(merged(spark, root)), leaked_files(spark, root), cluster_val_removals(spark, root)
        ),
    )


# ---------------------------------------------------------------- queries


def build_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The fifteen-column review manifest of the flag export, review fields blank."""
    return manifest(spark, root)


BUILD_MANIFEST_SQL = """
SELECT image_id, image_path, 'audit' AS dataset, split, label AS original_label, issue_type AS vl_flag_type,
       confidence AS vl_confidence, suggested_label AS vl_suggested_label, reason AS vl_reason,
       []::VARCHAR[] AS user_tags, NULL::VARCHAR AS user_action, NULL::VARCHAR AS new_label,
       NULL::VARCHAR AS reviewer, NULL::TIMESTAMP AS review_date, NULL::VARCHAR AS notes
FROM flag_export
"""

DECISIONS_SQL = """
SELECT split, image_id, tags, lower(trim(action)) AS action, new_label, reviewer, review_date
FROM (SELECT *, row_number() OVER (PARTITION BY split, image_id
                                   ORDER BY review_date DESC, logged_at DESC, decision_id DESC) AS rn
      FROM review_log)
WHERE rn = 1
"""


def filter_flags(spark: SparkSession, root: str, issue_type: str = "mislabel", threshold: float = 0.9) -> DataFrame:
    """Flags of one type with confidence strictly above the threshold."""
    return mf.filter_flags(read_table(spark, root, "flag_export"), issue_type, threshold)


FILTER_FLAGS_SQL = """
SELECT image_id, image_path, split, label, suggested_label, confidence FROM flag_export
WHERE issue_type = 'mislabel' AND confidence > 0.9 AND NOT isnan(confidence)
"""


def tag_batch(spark: SparkSession, root: str) -> DataFrame:
    """The manifest with each file's latest review decision applied."""
    return tagged(spark, root, report_matches=True).select(*TAG_BATCH_COLUMNS)


TAGGED_SQL = f"""
SELECT m.image_id, m.image_path, m.dataset, m.split, m.original_label, m.vl_flag_type, m.vl_confidence,
       m.vl_suggested_label, m.vl_reason,
       CASE WHEN d.image_id IS NOT NULL THEN coalesce(d.tags, []::VARCHAR[]) ELSE m.user_tags END AS user_tags,
       CASE WHEN d.image_id IS NOT NULL THEN d.action ELSE m.user_action END AS user_action,
       CASE WHEN d.image_id IS NOT NULL THEN d.new_label ELSE m.new_label END AS new_label,
       CASE WHEN d.image_id IS NOT NULL THEN d.reviewer ELSE m.reviewer END AS reviewer,
       CASE WHEN d.image_id IS NOT NULL THEN d.review_date ELSE m.review_date END AS review_date,
       m.notes
FROM ({BUILD_MANIFEST_SQL}) m LEFT JOIN ({DECISIONS_SQL}) d ON m.split = d.split AND m.image_id = d.image_id
"""

TAG_BATCH_SQL = f"SELECT {', '.join(TAG_BATCH_COLUMNS)} FROM ({TAGGED_SQL})"


def merge_leaks(spark: SparkSession, root: str) -> DataFrame:
    """The reviewed manifest with leaking files tagged and forced to removal."""
    return merged(spark, root).select(*MERGED_COLUMNS)


MERGED_SQL = f"""
SELECT t.image_id, t.image_path, t.dataset, t.split, t.original_label, t.vl_flag_type, t.vl_confidence,
       t.vl_suggested_label, t.vl_reason,
       CASE WHEN l.test_image IS NULL THEN t.user_tags
            WHEN list_contains(t.user_tags, 'train_test_leak') THEN t.user_tags
            ELSE list_append(t.user_tags, 'train_test_leak') END AS user_tags,
       CASE WHEN l.test_image IS NULL THEN t.user_action ELSE 'remove' END AS user_action,
       t.new_label, t.reviewer, t.review_date, t.notes
FROM ({TAGGED_SQL}) t LEFT JOIN (SELECT DISTINCT test_image FROM ({DETECT_LEAKS_SQL})) l ON t.image_path = l.test_image
"""

MERGE_LEAKS_SQL = f"SELECT {', '.join(MERGED_COLUMNS)} FROM ({MERGED_SQL})"


def review_progress(spark: SparkSession, root: str) -> DataFrame:
    """Total, reviewed and pending rows of the reviewed manifest."""
    return mf.review_progress(tagged(spark, root))


REVIEW_PROGRESS_SQL = f"""
SELECT count(*)::BIGINT AS total, count(user_action)::BIGINT AS reviewed,
       count(*) FILTER (WHERE user_action IS NULL)::BIGINT AS pending
FROM ({TAGGED_SQL})
"""


def manifest_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Reviewed-manifest row counts by action and by flag type."""
    return mf.manifest_breakdown(tagged(spark, root))


MANIFEST_BREAKDOWN_SQL = f"""
WITH t AS ({TAGGED_SQL})
SELECT 'action' AS dimension, coalesce(user_action, 'pending') AS value, count(*)::BIGINT AS rows FROM t GROUP BY 2
UNION ALL
SELECT 'flag_type' AS dimension, vl_flag_type AS value, count(*)::BIGINT AS rows FROM t GROUP BY 2
"""


def review_queue(spark: SparkSession, root: str, page: int = 0, size: int = 50, by: str = "id") -> DataFrame:
    """One page of fifty manifest rows in id order (``by="confidence"``: most confident first)."""
    return mf.review_queue(manifest(spark, root), page, size, by)


REVIEW_QUEUE_SQL = f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY image_id ASC NULLS LAST, image_path ASC NULLS LAST, vl_flag_type ASC NULLS LAST,
                                     vl_confidence DESC NULLS LAST, vl_reason ASC NULLS LAST,
                                     original_label ASC NULLS LAST, vl_suggested_label ASC NULLS LAST)::INTEGER AS pos,
         image_id, image_path, vl_flag_type, round(vl_confidence, 2) AS confidence, vl_reason, original_label,
         vl_suggested_label
  FROM ({BUILD_MANIFEST_SQL})
) WHERE pos <= 50
"""


def review_queue_pages(spark: SparkSession, root: str, folder: str | None = None, size: int = 50) -> DataFrame:
    """Store the whole review queue, and list its pages with their first and last file, to deal them out to reviewers.

    ``StoredQueue(spark, folder).page(n)`` then opens any of them.
    """
    queue = StoredQueue(spark, folder or f"{scratch_dir(spark, 'review_queue')}/queue")
    queue.write(manifest(spark, root))
    page = F.floor((F.col("pos") - 1) / size).alias("page")
    return queue.read().groupBy(page).agg(
        F.count(F.lit(1)).alias("flags"), F.min_by("image_id", "pos").alias("first_image_id"), F.max_by("image_id", "pos").alias("last_image_id")
    )


REVIEW_QUEUE_PAGES_SQL = f"""
WITH q AS (
  SELECT image_id, row_number() OVER (ORDER BY image_id NULLS LAST) - 1 AS place, count(*) OVER () AS total FROM ({BUILD_MANIFEST_SQL})
)
SELECT place // 50 AS page, count(*) AS flags, max(image_id) FILTER (WHERE place % 50 = 0) AS first_image_id,
       max(image_id) FILTER (WHERE place % 50 = 49 OR place = total - 1) AS last_image_id
FROM q GROUP BY 1
"""

DIFF_CUTOFF = "2026-04-15 00:00:00"


def diff_manifests(spark: SparkSession, root: str, cutoff: str = DIFF_CUTOFF) -> DataFrame:
    """Decisions known at ``cutoff`` (logged before it) against the final decisions."""
    logdf = read_table(spark, root, "review_log")
    earlier = mf.latest_decisions(logdf.where(F.col("logged_at") < F.lit(cutoff).cast("timestamp_ntz")))
    return mf.diff_decisions(earlier, mf.latest_decisions(logdf))


DIFF_MANIFESTS_SQL = f"""
WITH a AS ({DECISIONS_SQL.replace("FROM review_log", f"FROM review_log WHERE logged_at < TIMESTAMP '{DIFF_CUTOFF}'")}),
b AS ({DECISIONS_SQL})
SELECT coalesce(a.split, b.split) AS split, coalesce(a.image_id, b.image_id) AS image_id,
       CASE WHEN a.image_id IS NULL THEN 'added' WHEN b.image_id IS NULL THEN 'dropped'
            WHEN a.action IS NOT DISTINCT FROM b.action AND a.new_label IS NOT DISTINCT FROM b.new_label THEN 'agreeing'
            ELSE 'conflicting' END AS status,
       a.action AS old_action, b.action AS new_action
FROM a FULL OUTER JOIN b ON a.split = b.split AND a.image_id = b.image_id
"""


def validate_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Rule violations of the latest review decisions."""
    d = mf.latest_decisions(read_table(spark, root, "review_log"), keep_raw_action=True)
    return mf.validate_decisions(d, read_table(spark, root, "flag_export"))


_VOCAB_SQL = "[" + ", ".join(f"'{t}'" for t in mf.USER_TAGS) + "]"

VALIDATE_MANIFEST_SQL = f"""
WITH d AS (
  SELECT split, image_id, tags, action AS raw_action, lower(trim(action)) AS action, new_label
  FROM (SELECT *, row_number() OVER (PARTITION BY split, image_id
                                     ORDER BY review_date DESC, logged_at DESC, decision_id DESC) AS rn
        FROM review_log) WHERE rn = 1
)
SELECT DISTINCT * FROM (
  SELECT split, image_id, 'unknown_tag' AS violation, tag AS detail
  FROM (SELECT split, image_id, unnest(tags) AS tag FROM d WHERE tags IS NOT NULL)
  WHERE tag IS NULL OR NOT list_contains({_VOCAB_SQL}, tag)
  UNION ALL
  SELECT split, image_id, 'unknown_action', raw_action FROM d
  WHERE raw_action IS NOT NULL AND action NOT IN ('keep', 'remove', 'relabel')
  UNION ALL
  SELECT split, image_id, 'relabel_without_label', NULL FROM d
  WHERE action = 'relabel' AND (new_label IS NULL OR trim(new_label) = '')
  UNION ALL
  SELECT split, image_id, 'unknown_id', NULL FROM d
  WHERE NOT EXISTS (SELECT 1 FROM flag_export f WHERE f.split = d.split AND f.image_id = d.image_id)
)
"""


def relabel_map(spark: SparkSession, root: str) -> DataFrame:
    """New label of every file decided for relabelling."""
    return layer(spark, root, "relabels", lambda: cl.relabel_map(merged(spark, root)))


RELABEL_MAP_SQL = f"""
SELECT split, image_id, arg_max(trim(new_label), (review_date, trim(new_label))) AS new_label
FROM ({MERGED_SQL})
WHERE split IS NOT NULL AND image_id IS NOT NULL AND user_action = 'relabel'
  AND new_label IS NOT NULL AND trim(new_label) <> ''
GROUP BY split, image_id
"""


def manifest_removal_list(spark: SparkSession, root: str) -> DataFrame:
    """Files whose reviewed action is remove."""
    return cl.manifest_removal_list(merged(spark, root))


MANIFEST_REMOVAL_LIST_SQL = f"""
SELECT DISTINCT split, image_id FROM ({MERGED_SQL})
WHERE split IS NOT NULL AND image_id IS NOT NULL AND user_action = 'remove'
"""


def final_removal_list(spark: SparkSession, root: str) -> DataFrame:
    """Every file to drop, with its reasons."""
    return removals(spark, root)


KEYS_SQL = f"SELECT DISTINCT image_path, {SPLIT_SQL} AS split, image_id, label FROM image_files"

FINAL_REMOVAL_LIST_SQL = f"""
SELECT split, image_id, list_sort(list_distinct(list(reason))) AS reasons FROM (
  SELECT split, image_id, 'review' AS reason FROM ({MANIFEST_REMOVAL_LIST_SQL})
  UNION ALL
  SELECT k.split, k.image_id, 'leak' FROM ({KEYS_SQL}) k
  WHERE k.image_path IN (SELECT test_image FROM ({DETECT_LEAKS_SQL}))
  UNION ALL
  SELECT 'val', image_id, 'cluster' FROM ({VAL_REMOVAL_LIST_SQL})
) GROUP BY split, image_id
"""


def cleaned(spark: SparkSession, root: str) -> DataFrame:
    return cl.clean_dataset(keys(spark, root), removals(spark, root), relabel_map(spark, root))


def with_content(spark: SparkSession, root: str, files: DataFrame) -> DataFrame:
    """``files`` with their bytes.

    A file that is listed twice is taken from its first row, which narrow columns
    decide, so the bytes are shuffled once.
    """
    place = F.struct("_metadata.file_path", "_metadata.row_index").alias("place")
    listed = read_table(spark, root, "image_files")
    first = listed.select("image_path", place).groupBy("image_path").agg(F.min("place").alias("place"))
    content = listed.select("image_path", place, "content")
    return files.join(shuffled(first), "image_path").join(content, ["image_path", "place"]).drop("place")


def write_with_content(spark: SparkSession, root: str, files: DataFrame, folder: str) -> None:
    """Write ``files`` with their bytes, partitioned by split."""
    sinks.write_parquet(with_content(spark, root, files), folder, partition_by=["split"])


def clean_dataset(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Files left after removals, with new labels applied.

    They are also written with their content to ``cleaned`` in ``out_dir``.
    """
    kept = cleaned(spark, root)
    write_with_content(spark, root, kept, f"{out_dir or scratch_dir(spark, 'clean_dataset')}/cleaned")
    return kept


CLEAN_DATASET_SQL = f"""
SELECT k.image_path, k.split, k.image_id, coalesce(r.new_label, k.label) AS label, r.new_label IS NOT NULL AS relabelled
FROM ({KEYS_SQL}) k LEFT JOIN ({RELABEL_MAP_SQL}) r ON k.split = r.split AND k.image_id = r.image_id
WHERE NOT EXISTS (SELECT 1 FROM ({FINAL_REMOVAL_LIST_SQL}) x WHERE x.split = k.split AND x.image_id = k.image_id)
"""


def subset_with_labels(spark: SparkSession, root: str) -> DataFrame:
    """Validation files listed by the model's top prediction, with that label."""
    entries = cl.prediction_entries(read_table(spark, root, "predictions"))
    return cl.subset_with_labels(keys(spark, root), entries)


SUBSET_WITH_LABELS_SQL = f"""
SELECT p.image_id, k.image_path, p.ranked[1] AS label
FROM predictions p JOIN ({KEYS_SQL}) k ON k.image_id = p.image_id AND k.split = 'val'
WHERE p.ranked IS NOT NULL AND len(p.ranked) > 0
"""


def topk_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Top-1 and top-5 accuracy over all predictions and without leaked validation files."""
    leaked_val = leaked_files(spark, root).where(F.col("split") == "val").select("image_id")
    return cl.topk_accuracy(read_table(spark, root, "predictions"), leaked_val)


TOPK_ACCURACY_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM predictions WHERE label IS NOT NULL AND ranked IS NOT NULL),
lv AS (SELECT DISTINCT image_id FROM ({KEYS_SQL}) k
       WHERE k.split = 'val' AND k.image_path IN (SELECT test_image FROM ({DETECT_LEAKS_SQL}))),
s AS (
  SELECT 'all' AS scope, * FROM p
  UNION ALL SELECT 'without_leaks', * FROM p WHERE image_id NOT IN (SELECT image_id FROM lv)
),
ks AS (SELECT unnest([1, 5]) AS k),
sc AS (SELECT unnest(['all', 'without_leaks']) AS scope)
SELECT ks.k::INTEGER AS k, sc.scope, count(s.image_id)::BIGINT AS n,
       CASE WHEN count(s.image_id) > 0
            THEN count(*) FILTER (WHERE list_contains(s.ranked[1:ks.k], s.label)) / count(s.image_id) END AS accuracy
FROM ks CROSS JOIN sc LEFT JOIN s ON s.scope = sc.scope
GROUP BY ks.k, sc.scope
"""


def cleaning_changes(spark: SparkSession, root: str) -> DataFrame:
    confirmed = decisions(spark, root).where(F.array_contains("tags", "mislabel_confirmed"))
    return cl.cleaning_changes(keys(spark, root), cleaned(spark, root), leaked_files(spark, root), confirmed)


def cleaning_summary(spark: SparkSession, root: str) -> DataFrame:
    """Sizes before and after cleaning and what changed, per split and overall."""
    splits = spark.createDataFrame([(split,) for split in cl.SPLITS], "split string")
    return cl.count_changes(cleaning_changes(spark, root), splits)


CLEANING_SUMMARY_SQL = f"""
WITH k AS ({KEYS_SQL}), c AS ({CLEAN_DATASET_SQL}),
lf AS (SELECT * FROM k WHERE image_path IN (SELECT test_image FROM ({DETECT_LEAKS_SQL}))),
cf AS (SELECT DISTINCT d.split, d.image_id FROM ({DECISIONS_SQL}) d
       WHERE list_contains(d.tags, 'mislabel_confirmed')
         AND EXISTS (SELECT 1 FROM k WHERE k.split = d.split AND k.image_id = d.image_id)),
t AS (
  SELECT split, 'before' AS kind FROM k UNION ALL SELECT split, CASE WHEN relabelled THEN 'relab' ELSE 'after' END FROM c
  UNION ALL SELECT split, 'leaked' FROM lf UNION ALL SELECT split, 'conf' FROM cf
),
u AS (SELECT split, kind FROM t UNION ALL SELECT 'all', kind FROM t),
g AS (
  SELECT split, count(*) FILTER (WHERE kind = 'before') AS b, count(*) FILTER (WHERE kind IN ('after', 'relab')) AS a,
         count(*) FILTER (WHERE kind = 'relab') AS r, count(*) FILTER (WHERE kind = 'leaked') AS l,
         count(*) FILTER (WHERE kind = 'conf') AS m
  FROM u GROUP BY split
)
SELECT s.split, coalesce(b, 0)::BIGINT AS before, coalesce(a, 0)::BIGINT AS after,
       (coalesce(b, 0) - coalesce(a, 0))::BIGINT AS removed,
       CASE WHEN coalesce(b, 0) > 0 THEN 100.0 * (a - b) / b END AS pct_change,
       coalesce(r, 0)::BIGINT AS relabelled, coalesce(l, 0)::BIGINT AS leaked, coalesce(m, 0)::BIGINT AS mislabels_confirmed
FROM (SELECT unnest(['train', 'val', 'all']) AS split) s LEFT JOIN g USING (split)
"""


def leaks_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Leak pairs and distinct leaked validation files per class label of the validation file."""
    labels = keys(spark, root).select(F.col("image_path").alias("test_image"), "label")
    per_file = leak_plans.partner_counts(spark, root).groupBy("test_image").agg(F.sum("pairs").alias("_pairs"))
    return per_file.join(labels, "test_image").groupBy("label").agg(
        F.count(F.lit(1)).alias("leaked_val_files"), F.sum("_pairs").cast("long").alias("pairs")
    )


LEAKS_BY_CLASS_SQL = f"""
SELECT k.label, count(DISTINCT l.test_image)::BIGINT AS leaked_val_files, count(*)::BIGINT AS pairs
FROM ({DETECT_LEAKS_SQL}) l JOIN ({KEYS_SQL}) k ON k.image_path = l.test_image
GROUP BY k.label
"""


def reviewer_agreement(spark: SparkSession, root: str) -> DataFrame:
    """How often each reviewer's decisions match the files' final decisions."""
    return mf.reviewer_agreement(read_table(spark, root, "review_log"))


REVIEWER_AGREEMENT_SQL = f"""
WITH own AS (
  SELECT split, image_id, reviewer, lower(trim(action)) AS action, trim(new_label) AS new_label
  FROM (SELECT *, row_number() OVER (PARTITION BY split, image_id, reviewer
                                     ORDER BY review_date DESC, logged_at DESC, decision_id DESC) AS rn
        FROM review_log)
  WHERE rn = 1
),
fin AS ({DECISIONS_SQL})
SELECT own.reviewer, count(*)::BIGINT AS files,
       count(*) FILTER (WHERE own.action IS NOT DISTINCT FROM fin.action
                        AND (fin.action IS DISTINCT FROM 'relabel' OR own.new_label IS NOT DISTINCT FROM trim(fin.new_label)))::BIGINT AS agreeing,
       100.0 * agreeing / count(*) AS agreement_pct
FROM own JOIN fin ON own.split = fin.split AND own.image_id = fin.image_id
GROUP BY own.reviewer
"""


def reviewer_pair_agreement(spark: SparkSession, root: str, first: str = "rv_ahn", second: str = "rv_dagny") -> DataFrame:
    """Files of the cross-review that two reviewers both decided; logs the share they agree on."""
    both = mf.reviewer_pair_agreement(read_table(spark, root, "cross_reviews"), first, second)
    files, agreed = both.agg(F.count(F.lit(1)), F.count_if("agrees")).first()
    log.warning("%s and %s both decided %d files and agree on %.1f%%", first, second, files, 100 * agreed / max(files, 1))
    return both


REVIEWER_PAIR_AGREEMENT_SQL = """
WITH last AS (
  SELECT split, image_id, reviewer, lower(trim(action)) AS action,
         CASE WHEN lower(trim(action)) = 'relabel' THEN nullif(trim(new_label), '') END AS label
  FROM (SELECT *, row_number() OVER (PARTITION BY split, image_id, reviewer ORDER BY review_date DESC, logged_at DESC, decision_id DESC) AS rn FROM cross_reviews)
  WHERE rn = 1
)
SELECT a.split, a.image_id, a.action AS first_action, b.action AS second_action, a.label AS first_label, b.label AS second_label,
       a.action = b.action AND a.label IS NOT DISTINCT FROM b.label AS agrees
FROM last a JOIN last b ON a.split = b.split AND a.image_id = b.image_id
WHERE a.reviewer = 'rv_ahn' AND b.reviewer = 'rv_dagny' AND a.action IN ('keep', 'remove', 'relabel') AND b.action IN ('keep', 'remove', 'relabel')
"""


def flag_precision(spark: SparkSession, root: str) -> DataFrame:
    """How often reviewers confirm the auditor's flags, by issue type and confidence band."""
    return mf.flag_precision(read_table(spark, root, "flag_export"), decisions(spark, root))


FLAG_PRECISION_SQL = f"""
WITH j AS (
  SELECT f.issue_type, d.action,
         CASE WHEN f.confidence IS NULL OR isnan(f.confidence) THEN 'none' WHEN f.confidence > 0.9 THEN 'high'
              WHEN f.confidence > 0.7 THEN 'medium' ELSE 'low' END AS band
  FROM (SELECT DISTINCT * FROM flag_export) f LEFT JOIN ({DECISIONS_SQL}) d ON f.split = d.split AND f.image_id = d.image_id
),
g AS (
  SELECT issue_type, band, count(*) AS flags, count(*) FILTER (WHERE action IN ('keep', 'remove', 'relabel')) AS reviewed,
         count(*) FILTER (WHERE action IN ('remove', 'relabel')) AS confirmed
  FROM j GROUP BY issue_type, band
)
SELECT *, CASE WHEN reviewed > 0 THEN confirmed / reviewed END AS precision FROM g
"""


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    """What cleaning does to each class: files removed and moved in or out by new labels."""
    return cl.class_balance(keys(spark, root), cleaned(spark, root))


CLASS_BALANCE_SQL = f"""
WITH f AS (
  SELECT k.split, k.label AS old, c.label AS new, c.image_path IS NOT NULL AS kept
  FROM ({KEYS_SQL}) k LEFT JOIN ({CLEAN_DATASET_SQL}) c USING (image_path)
),
p AS (
  SELECT split, old AS label, 1 AS b, (NOT kept)::INT AS r, (kept AND old IS DISTINCT FROM new)::INT AS o, 0 AS i, 0 AS a FROM f
  UNION ALL SELECT split, new, 0, 0, 0, (old IS DISTINCT FROM new)::INT, 1 FROM f WHERE kept
)
SELECT split, label, sum(b)::BIGINT AS before, sum(r)::BIGINT AS removed, sum(o)::BIGINT AS moved_out,
       sum(i)::BIGINT AS moved_in, sum(a)::BIGINT AS after,
       CASE WHEN sum(b) > 0 THEN 100.0 * (sum(a) - sum(b)) / sum(b) END AS pct_change
FROM p GROUP BY split, label
"""
