"""Agreement of several reviewers on each file.

Every reviewer has one verdict per file, their latest.  Verdicts are counted
before the files are grouped, so a file that everyone has judged many times is a
few counts by the time it reaches one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cleanroom.functions.vocab import USER_TAGS
from cleanroom.operators.manifest import normalize_action


def reviewer_verdicts(log: DataFrame) -> DataFrame:
    """Latest judgement per file and reviewer: ``split, image_id, reviewer, action, new_label, tags, review_date``.

    ``action`` is null where the latest row is no verdict: an unknown action, or a
    relabel without a label.  ``new_label`` is trimmed, and null but for relabels.
    """
    order = F.struct("review_date", "logged_at", "decision_id")
    last = log.groupBy("split", "image_id", "reviewer").agg(F.max_by(F.struct("action", "new_label", "tags", "review_date"), order).alias("_last"))
    action, label = normalize_action(F.col("_last.action")), F.trim("_last.new_label")
    valid = action.isin("keep", "remove") | ((action == "relabel") & (label != ""))
    return last.select(
        "split", "image_id", "reviewer",
        F.when(valid, action).alias("action"),
        F.when(valid & (action == "relabel"), label).alias("new_label"),
        "_last.tags", "_last.review_date",
    )


def settle_verdicts(verdicts: DataFrame, least_votes: int = 2) -> DataFrame:
    """One row per file: ``split, image_id, reviewers, votes, settled, action, new_label, tags, review_date``.

    ``reviewers`` have a verdict and ``votes`` of them the commonest one.  It is
    agreed if they are ``least_votes`` or more, and more than half of the reviewers.
    ``tags`` are the known tags of those behind the agreed verdict, and
    ``review_date`` is their latest; both are null, like the verdict, if there is none.
    """
    known = F.array(*map(F.lit, USER_TAGS))
    tags = verdicts.withColumn("tags", F.array_intersect("tags", known))
    counts = tags.groupBy("split", "image_id", "action", "new_label").agg(
        F.when(F.col("action").isNotNull(), F.count(F.lit(1))).otherwise(0).alias("votes"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("tags")))).alias("tags"),
        F.max("review_date").alias("review_date"),
    )
    agreed = ("action", "new_label", "tags", "review_date")
    files = counts.groupBy("split", "image_id").agg(
        F.sum("votes").alias("reviewers"), F.max("votes").alias("votes"), F.max_by(F.struct(*agreed), "votes").alias("_top")
    )
    settled = (F.col("votes") >= least_votes) & (2 * F.col("votes") > F.col("reviewers"))
    return files.select("split", "image_id", "reviewers", "votes", settled.alias("settled"), *(F.when(settled, F.col(f"_top.{c}")).alias(c) for c in agreed))
