"""Jobs that produce review work themselves: flags from feature vectors, decisions from cross-reviews."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanroom.operators import class_fit, consensus
from cleanroom.operators import fingerprints as fp
from cleanroom.plans.leaks import NORMALIZE_VECTORS_SQL
from cleanroom.session import scratch_dir
from cleanroom.sources import sinks
from cleanroom.sources.tables import read_table


def flag_mislabels(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Whole flagging job without an outside auditor: files whose feature vector fits another class better than their own.

    The flags are also written to ``mislabels.csv``, a folder that ``read_flag_export`` reads; their confidence is how
    much more similar the file is to the other class, at most 1.
    """
    out_dir = out_dir or scratch_dir(spark, "flag_mislabels")
    files = read_table(spark, root, "image_files").select("image_path", "image_id", "label").dropDuplicates(["image_path"])
    found = class_fit.better_classes(fp.normalize_vectors(read_table(spark, root, "image_vectors")), files, f"{out_dir}/compared")
    gain = F.col("suggested_similarity") - F.col("own_similarity")
    flags = found.join(files.select("image_path", "image_id"), "image_path").select(
        "image_id", "image_path", "label", F.lit("mislabel").alias("issue_type"), F.least(gain, F.lit(1.0)).alias("confidence"), "suggested_label",
        F.format_string("cosine %.3f with %s, %.3f with %s", "suggested_similarity", "suggested_label", "own_similarity", "label").alias("reason"), "split",
    )
    sinks.write_csv(flags, f"{out_dir}/mislabels.csv")
    return found


FLAG_MISLABELS_SQL = f"""
WITH f AS (
  SELECT u.*, label, (split = 'train')::INT AS train
  FROM ({NORMALIZE_VECTORS_SQL}) u JOIN (SELECT DISTINCT image_path, label FROM image_files WHERE label IS NOT NULL) USING (image_path)
),
s AS (
  SELECT label, list(x ORDER BY i) AS total, any_value(n) AS n
  FROM (SELECT label, i, sum(unit[i]) AS x, count(*) AS n FROM (SELECT label, unit, unnest(range(1, len(unit) + 1)) AS i FROM f WHERE train = 1) GROUP BY ALL)
  GROUP BY label
),
p AS (SELECT f.*, s.label AS other, n, total, CASE WHEN f.label = s.label THEN train ELSE 0 END AS own FROM f CROSS JOIN s),
c AS (SELECT image_path, split, label, other, unit, n - own AS n, list_transform(list_zip(total, unit), lambda z: z[1] - own * z[2]) AS centre FROM p),
d AS (
  SELECT image_path, split, label, other, list_dot_product(unit, centre) / sqrt(list_dot_product(centre, centre)) AS cos
  FROM c WHERE n > 0 AND sqrt(list_dot_product(centre, centre)) / n >= 1e-9
),
b AS (SELECT *, row_number() OVER (PARTITION BY image_path ORDER BY round(cos, 9) DESC, other <> label, other) AS place FROM d)
SELECT b.image_path, b.split, b.label, b.other AS suggested_label, d.cos AS own_similarity, b.cos AS suggested_similarity
FROM b JOIN d ON d.image_path = b.image_path AND d.other = d.label WHERE place = 1 AND b.other <> b.label
"""


def settle_cross_reviews(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Whole cross-review job: one agreed decision per file, and a list of the files that still need discussion.

    Writes the agreed decisions to ``settled``, as ``tag_batch`` applies them, and every
    reviewer's verdict on the other files to ``unsettled.csv``.
    """
    out_dir = out_dir or scratch_dir(spark, "cross_reviews")
    verdicts = consensus.reviewer_verdicts(read_table(spark, root, "cross_reviews")).persist(StorageLevel.MEMORY_AND_DISK)
    files = consensus.settle_verdicts(verdicts).persist(StorageLevel.MEMORY_AND_DISK)
    decisions = files.where("settled").select("split", "image_id", "tags", "action", "new_label", F.lit("cross_review").alias("reviewer"), "review_date")
    sinks.write_parquet(decisions, f"{out_dir}/settled")
    open_files = files.where("NOT settled").select("split", "image_id")
    sinks.write_csv(verdicts.join(open_files, ["split", "image_id"], "left_semi").select("split", "image_id", "reviewer", "action", "new_label"), f"{out_dir}/unsettled.csv")
    verdicts.unpersist()
    return files.select("split", "image_id", "reviewers", "votes", "settled", "action", "new_label")


SETTLE_CROSS_REVIEWS_SQL = """
WITH last AS (
  SELECT split, image_id, lower(trim(action)) AS action, CASE WHEN lower(trim(action)) = 'relabel' THEN nullif(trim(new_label), '') END AS label
  FROM (SELECT *, row_number() OVER (PARTITION BY split, image_id, reviewer ORDER BY review_date DESC, logged_at DESC, decision_id DESC) AS rn FROM cross_reviews)
  WHERE rn = 1
),
votes AS (
  SELECT split, image_id, action, label, count(*) AS n FROM last
  WHERE action IN ('keep', 'remove') OR (action = 'relabel' AND label IS NOT NULL) GROUP BY ALL
),
top AS (SELECT split, image_id, sum(n)::BIGINT AS reviewers, max(n) AS votes, arg_max({'a': action, 'l': label}, n) AS v FROM votes GROUP BY ALL)
SELECT f.split, f.image_id, coalesce(reviewers, 0) AS reviewers, coalesce(votes, 0) AS votes, coalesce(votes >= 2 AND 2 * votes > reviewers, false) AS settled,
       CASE WHEN votes >= 2 AND 2 * votes > reviewers THEN v.a END AS action, CASE WHEN votes >= 2 AND 2 * votes > reviewers THEN v.l END AS new_label
FROM (SELECT DISTINCT split, image_id FROM cross_reviews) f LEFT JOIN top USING (split, image_id)
"""
