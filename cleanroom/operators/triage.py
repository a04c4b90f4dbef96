"""Flag triage: a flag and the tags of its review decision give one tag and an action.

The rule table of the review guide.  Per issue type the first tag counts that the
decision has, in this order:

==========================  ===================  ==================
flag                        tag                  action
==========================  ===================  ==================
mislabel, confidence > 0.9  mislabel_confirmed   policy (relabel)
mislabel, confidence > 0.9  mislabel_uncertain   pending
outlier                     outlier_valid        keep
outlier                     outlier_invalid      remove
duplicate                   duplicate_exact      remove
duplicate                   duplicate_near       remove
quality                     low_quality_corrupt  remove
quality                     low_quality_blur     reviewer's choice
==========================  ===================  ==================

Every other flag stays pending (null tag and action) for manual review.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MISLABEL_CONFIDENCE = 0.9
POLICIES = ("relabel", "remove")


def surely_above(confidence: Column, threshold: float) -> Column:
    """Whether a confidence exceeds ``threshold``; one that is missing or not a number doesn't."""
    return F.coalesce((confidence > F.lit(threshold)) & ~F.isnan(confidence), F.lit(False))


def triage(flags: DataFrame, mislabel_policy: str = "relabel") -> DataFrame:
    """Add ``tag`` and ``action`` to rows holding ``issue_type``, ``confidence``, and the
    ``tags`` and ``chosen_action`` of the file's review decision (null if there is none)."""
    if mislabel_policy not in POLICIES:
        raise ValueError(f"mislabel_policy must be one of {POLICIES}")
    kind = F.lower(F.trim("issue_type"))
    mislabel = (kind == "mislabel") & surely_above(F.col("confidence"), MISLABEL_CONFIDENCE)
    chosen = F.when(F.col("chosen_action").isin("keep", "remove"), F.col("chosen_action"))
    rules = [
        (mislabel, "mislabel_confirmed", F.lit(mislabel_policy)),
        (mislabel, "mislabel_uncertain", F.lit(None).cast("string")),
        (kind == "outlier", "outlier_valid", F.lit("keep")),
        (kind == "outlier", "outlier_invalid", F.lit("remove")),
        (kind == "duplicate", "duplicate_exact", F.lit("remove")),
        (kind == "duplicate", "duplicate_near", F.lit("remove")),
        (kind == "quality", "low_quality_corrupt", F.lit("remove")),
        (kind == "quality", "low_quality_blur", chosen),
    ]
    fitting = [F.when(applies & F.array_contains("tags", tag), F.struct(F.lit(tag).alias("tag"), action.alias("action"))) for applies, tag, action in rules]
    found = F.coalesce(*fitting)
    return flags.withColumns({"tag": found["tag"], "action": found["action"]})
