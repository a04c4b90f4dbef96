"""The review manifest: flags mapped to review rows, decisions applied, leaks merged.

A manifest row is one flag of the auditor's export plus the reviewer's fields
(tags, action, new label, reviewer, date, notes).  Review decisions arrive as a
log; the latest decision per file is a partial aggregation (``max_by`` over an
ordering struct), so a reviewer or a file with many decisions never gathers
its rows in one task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cleanroom.functions.vocab import ACTIONS, USER_TAGS
from cleanroom.operators.skew import shuffled
from cleanroom.operators.triage import surely_above

LEAK_TAG = "train_test_leak"

MANIFEST_COLUMNS = (
    "image_id",
    "image_path",
    "dataset",
    "split",
    "original_label",
    "vl_flag_type",
    "vl_confidence",
    "vl_suggested_label",
    "vl_reason",
    "user_tags",
    "user_action",
    "new_label",
    "reviewer",
    "review_date",
    "notes",
)


def normalize_action(action: Column) -> Column:
    """Actions compare trimmed and lower-cased; null stays null."""
    return F.lower(F.trim(action))


def build_manifest(flags: DataFrame, dataset: str) -> DataFrame:
    """One manifest row per flag (repeats kept) with blank review fields."""
    null_s = F.lit(None).cast("string")
    return flags.select(
        "image_id",
        "image_path",
        F.lit(dataset).alias("dataset"),
        "split",
        F.col("label").alias("original_label"),
        F.col("issue_type").alias("vl_flag_type"),
        F.col("confidence").alias("vl_confidence"),
        F.col("suggested_label").alias("vl_suggested_label"),
        F.col("reason").alias("vl_reason"),
        F.array().cast(T.ArrayType(T.StringType())).alias("user_tags"),
        null_s.alias("user_action"),
        null_s.alias("new_label"),
        null_s.alias("reviewer"),
        F.lit(None).cast(T.TimestampNTZType()).alias("review_date"),
        null_s.alias("notes"),
    )


def latest_decisions(log: DataFrame, keep_raw_action: bool = False) -> DataFrame:
    """Latest decision per ``(split, image_id)``: greatest review_date, then logged_at, then decision_id.

    Redelivered rows are exact repeats and cannot change the winner; a late
    row with an older review date loses to the newer decision.  With
    ``keep_raw_action`` the winning action as logged is kept as ``raw_action``.
    """
    order = F.struct("review_date", "logged_at", "decision_id")
    value = F.struct("tags", "action", "new_label", "reviewer", "review_date")
    latest = log.groupBy("split", "image_id").agg(F.max_by(value, order).alias("d"))
    raw = [F.col("d.action").alias("raw_action")] if keep_raw_action else []
    return latest.select(
        "split",
        "image_id",
        F.col("d.tags").alias("tags"),
        normalize_action(F.col("d.action")).alias("action"),
        *raw,
        F.col("d.new_label").alias("new_label"),
        F.col("d.reviewer").alias("reviewer"),
        F.col("d.review_date").alias("review_date"),
    )


def tag_batch(manifest: DataFrame, decisions: DataFrame) -> DataFrame:
    """Apply one decision per file to every manifest row of that file.

    Decisions are unique per key, so the join never multiplies manifest rows.
    Adds a boolean ``_matched`` column; callers drop it after reporting.
    """
    d = decisions.select(
        "split",
        "image_id",
        F.lit(True).alias("_matched"),
        F.coalesce("tags", F.array().cast(T.ArrayType(T.StringType()))).alias("_tags"),
        F.col("action").alias("_action"),
        F.col("new_label").alias("_new_label"),
        F.col("reviewer").alias("_reviewer"),
        F.col("review_date").alias("_review_date"),
    )
    joined = manifest.join(shuffled(d), ["split", "image_id"], "left")
    hit = F.coalesce(F.col("_matched"), F.lit(False))
    replaced = {
        "user_tags": "_tags",
        "user_action": "_action",
        "new_label": "_new_label",
        "reviewer": "_reviewer",
        "review_date": "_review_date",
    }
    cols = [
        F.when(hit, F.col(replaced[c])).otherwise(F.col(c)).alias(c) if c in replaced else F.col(c)
        for c in manifest.columns
    ]
    return joined.select(*cols, hit.alias("_matched"))


def merge_leaks(manifest: DataFrame, leaks: DataFrame) -> DataFrame:
    """Tag rows whose file leaked (a ``test_image`` of the report) and force their removal.

    The tag is appended only when absent, so merging twice equals merging once.
    """
    leaked = leaks.select(F.col("test_image").alias("image_path")).distinct().withColumn("_leaked", F.lit(True))
    joined = manifest.join(shuffled(leaked), "image_path", "left")
    hit = F.coalesce(F.col("_leaked"), F.lit(False))
    tags = F.coalesce(F.col("user_tags"), F.array().cast(T.ArrayType(T.StringType())))
    with_tag = F.when(F.array_contains(tags, LEAK_TAG), tags).otherwise(F.concat(tags, F.array(F.lit(LEAK_TAG))))
    cols = []
    for c in manifest.columns:
        if c == "user_tags":
            cols.append(F.when(hit, with_tag).otherwise(F.col(c)).alias(c))
        elif c == "user_action":
            cols.append(F.when(hit, F.lit("remove")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)


def review_progress(manifest: DataFrame) -> DataFrame:
    """One row: total, reviewed (an action is set) and pending manifest rows."""
    return manifest.agg(
        F.count(F.lit(1)).alias("total"),
        F.count("user_action").alias("reviewed"),
        F.count_if(F.col("user_action").isNull()).cast("long").alias("pending"),
    )


def manifest_breakdown(manifest: DataFrame) -> DataFrame:
    """Row counts by review action (null as ``pending``) and by flag type, most frequent first.

    One pass: every row contributes one (dimension, value) per dimension.
    """
    pairs = manifest.select(
        F.explode(
            F.array(
                F.struct(F.lit("action").alias("dimension"), F.coalesce("user_action", F.lit("pending")).alias("value")),
                F.struct(F.lit("flag_type").alias("dimension"), F.col("vl_flag_type").alias("value")),
            )
        ).alias("p")
    )
    counts = pairs.groupBy("p.dimension", "p.value").agg(F.count(F.lit(1)).alias("rows"))
    return counts.orderBy("dimension", F.col("rows").desc(), F.col("value").asc_nulls_last())


def queue_order(by: str = "id") -> list[Column]:
    """Order of the review queue, by id or most confident first; only equal rows tie."""
    if by not in ("id", "confidence"):
        raise ValueError("by must be 'id' or 'confidence'")
    lead = [F.col("vl_confidence").desc_nulls_last()] if by == "confidence" else []
    return lead + [
        F.col("image_id").asc_nulls_last(),
        F.col("image_path").asc_nulls_last(),
        F.col("vl_flag_type").asc_nulls_last(),
        F.col("vl_confidence").desc_nulls_last(),
        F.col("vl_reason").asc_nulls_last(),
        F.col("original_label").asc_nulls_last(),
        F.col("vl_suggested_label").asc_nulls_last(),
    ]


def queue_rows(ranked: DataFrame) -> DataFrame:
    """What a reviewer needs to judge each flag, with its place ``pos`` in the queue."""
    return ranked.select(
        "pos",
        "image_id",
        "image_path",
        "vl_flag_type",
        F.round("vl_confidence", 2).alias("confidence"),
        "vl_reason",
        "original_label",
        "vl_suggested_label",
    )


def review_queue(manifest: DataFrame, page: int = 0, size: int = 50, by: str = "id") -> DataFrame:
    """One page of the review queue in id order (or most confident first), with 1-based positions.

    A page is a top-k: each task keeps its best ``(page + 1) * size`` rows and
    only those are merged, so the whole manifest is never sorted in one place.
    For pages far down a long queue, store it once with ``StoredQueue``.
    """
    order = queue_order(by)
    top = manifest.orderBy(*order).limit((page + 1) * size)
    ranked = top.withColumn("pos", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return queue_rows(ranked.where(F.col("pos") > page * size))


def diff_decisions(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Compare two decision tables keyed by ``(split, image_id)``."""
    a = earlier.select("split", "image_id", F.col("action").alias("old_action"), F.col("new_label").alias("_old_label"),
                       F.lit(True).alias("_in_old"))
    b = later.select("split", "image_id", F.col("action").alias("new_action"), F.col("new_label").alias("_new_label"),
                     F.lit(True).alias("_in_new"))
    j = a.join(b, ["split", "image_id"], "full")
    agree = F.col("old_action").eqNullSafe(F.col("new_action")) & F.col("_old_label").eqNullSafe(F.col("_new_label"))
    status = (
        F.when(F.col("_in_old").isNull(), F.lit("added"))
        .when(F.col("_in_new").isNull(), F.lit("dropped"))
        .when(agree, F.lit("agreeing"))
        .otherwise(F.lit("conflicting"))
    )
    return j.select("split", "image_id", status.alias("status"), "old_action", "new_action")


def compare_manifests(old: DataFrame, new: DataFrame) -> DataFrame:
    """What became of the rows of each ``(image_path, vl_flag_type)`` between two saved manifests.

    Rows that are equal in all fifteen columns are paired one to one, repeats
    included, and null equals null: ``unchanged`` counts these pairs.  Remaining old
    and new rows pair up as ``changed`` as far as they go; the rest are ``dropped``
    or ``added``.  Both steps are counts, so no row is ever joined with another.
    """
    sides = [m.select(*MANIFEST_COLUMNS, F.lit(side).alias("_new")) for side, m in ((0, old), (1, new))]
    rows = sides[0].unionByName(sides[1]).groupBy(*MANIFEST_COLUMNS).agg(F.count_if(F.col("_new") == 0).alias("_o"), F.count_if(F.col("_new") == 1).alias("_n"))
    paired = F.least("_o", "_n")
    left = rows.groupBy("image_path", "vl_flag_type").agg(
        F.sum(paired).alias("unchanged"), F.sum(F.col("_o") - paired).alias("_o"), F.sum(F.col("_n") - paired).alias("_n")
    )
    changed = F.least("_o", "_n")
    return left.select("image_path", "vl_flag_type", "unchanged", changed.alias("changed"), (F.col("_o") - changed).alias("dropped"), (F.col("_n") - changed).alias("added"))


def validate_decisions(decisions: DataFrame, flags: DataFrame) -> DataFrame:
    """Rule violations of the latest decisions: ``split, image_id, violation, detail``.

    ``decisions`` comes from ``latest_decisions(log, keep_raw_action=True)``.
    """
    vocab = F.array(*[F.lit(t) for t in USER_TAGS])
    tags = decisions.select(
        "split", "image_id", F.explode(F.coalesce("tags", F.array().cast(T.ArrayType(T.StringType())))).alias("tag")
    )
    unknown_tag = tags.where(~F.array_contains(vocab, F.col("tag"))).select(
        "split", "image_id", F.lit("unknown_tag").alias("violation"), F.col("tag").alias("detail")
    )
    null_s = F.lit(None).cast("string")
    # Raw actions are needed for the detail, so these rules read the raw column.
    unknown_action = decisions.where(
        F.col("raw_action").isNotNull() & ~normalize_action(F.col("raw_action")).isin(*ACTIONS)
    ).select("split", "image_id", F.lit("unknown_action").alias("violation"), F.col("raw_action").alias("detail"))
    no_label = decisions.where(
        (F.col("action") == "relabel") & (F.col("new_label").isNull() | (F.trim("new_label") == ""))
    ).select("split", "image_id", F.lit("relabel_without_label").alias("violation"), null_s.alias("detail"))
    known = flags.select("split", "image_id").where(F.col("split").isNotNull() & F.col("image_id").isNotNull()).distinct()
    unknown_id = decisions.join(known, ["split", "image_id"], "left_anti").select(
        "split", "image_id", F.lit("unknown_id").alias("violation"), null_s.alias("detail")
    )
    return unknown_tag.unionByName(unknown_action).unionByName(no_label).unionByName(unknown_id).distinct()


def filter_flags(flags: DataFrame, issue_type: str = "mislabel", threshold: float = 0.9) -> DataFrame:
    """Flags of one type whose confidence is strictly above ``threshold`` (repeats kept); one that is no number isn't."""
    return flags.where((F.col("issue_type") == issue_type) & surely_above(F.col("confidence"), threshold)).select(
        "image_id", "image_path", "split", "label", "suggested_label", "confidence"
    )


def reviewer_agreement(log: DataFrame) -> DataFrame:
    """Per reviewer: files decided, how many of those decisions match the file's final decision.

    A reviewer's decision on a file is their own latest one; the final
    decision is the file's latest overall (``latest_decisions``).  Actions
    compare normalised, a missing action equal only to a missing action; relabels
  agree only on the same new label.  Both
    sides are one row per key, so the join never multiplies rows, and the
    per-reviewer counts are partial aggregations (a reviewer making a large
    share of decisions is combined on the map side).
    """
    order = F.struct("review_date", "logged_at", "decision_id")
    own = log.groupBy("split", "image_id", "reviewer").agg(F.max_by(F.struct("action", "new_label"), order).alias("_own"))
    final = latest_decisions(log).select("split", "image_id", F.col("action").alias("_final"), F.col("new_label").alias("_label"))
    joined = own.join(final, ["split", "image_id"])
    relabels = F.coalesce(F.col("_final") == "relabel", F.lit(False))
    same_label = F.trim("_own.new_label").eqNullSafe(F.trim("_label"))
    agree = normalize_action(F.col("_own.action")).eqNullSafe(F.col("_final")) & (~relabels | same_label)
    counts = joined.groupBy("reviewer").agg(F.count(F.lit(1)).alias("files"), F.count_if(agree).alias("agreeing"))
    return counts.select(
        "reviewer",
        F.col("files").cast("long"),
        F.col("agreeing").cast("long"),
        (F.lit(100.0) * F.col("agreeing") / F.col("files")).alias("agreement_pct"),
    )


def reviewer_diff(log: DataFrame, first: str, second: str) -> DataFrame:
    """Compare two reviewers: each one's latest decision per file, as ``diff_decisions`` does.

    ``added`` files were decided only by ``second``, ``dropped`` only by
    ``first``; files both decided are ``agreeing`` or ``conflicting``.
    """
    a = latest_decisions(log.where(F.col("reviewer") == F.lit(first)))
    b = latest_decisions(log.where(F.col("reviewer") == F.lit(second)))
    return diff_decisions(a, b)


def reviewer_pair_agreement(log: DataFrame, first: str, second: str) -> DataFrame:
    """Files that two reviewers both decided, what each decided, and whether they agree.

    Per reviewer and file only the latest row counts.  A last action other than
    keep, remove or relabel means that the reviewer is undecided.  Relabels agree
    only on the same label; a blank label is null.
    """
    order = F.struct("review_date", "logged_at", "decision_id")
    action = normalize_action(F.col("_last.action"))
    label = F.trim("_last.new_label")

    def decided(reviewer: str, name: str) -> DataFrame:
        last = log.where(F.col("reviewer") == F.lit(reviewer)).groupBy("split", "image_id").agg(F.max_by(F.struct("action", "new_label"), order).alias("_last"))
        named = last.select("split", "image_id", action.alias(f"{name}_action"), F.when((action == "relabel") & (label != ""), label).alias(f"{name}_label"))
        return named.where(F.col(f"{name}_action").isin("keep", "remove", "relabel"))

    both = decided(first, "first").join(decided(second, "second"), ["split", "image_id"])
    agrees = (F.col("first_action") == F.col("second_action")) & F.col("first_label").eqNullSafe(F.col("second_label"))
    return both.select("split", "image_id", "first_action", "second_action", "first_label", "second_label", agrees.alias("agrees"))


def flag_precision(flags: DataFrame, decisions: DataFrame) -> DataFrame:
    """How often reviewers confirm flags, per issue type and confidence band.

    Equal flags count once.  A decision to remove or relabel confirms the flag,
    one to keep the file rejects it; any other leaves it unreviewed.  Missing
    confidences have a band of their own.
    """
    sure = F.col("confidence")
    band = (
        F.when(sure.isNull() | F.isnan(sure), "none").when(sure > 0.9, "high").when(sure > 0.7, "medium").otherwise("low")
    )
    judged = flags.distinct().join(decisions.select("split", "image_id", "action"), ["split", "image_id"], "left")
    counts = judged.groupBy("issue_type", band.alias("band")).agg(
        F.count(F.lit(1)).alias("flags"),
        F.count_if(F.col("action").isin("keep", "remove", "relabel")).alias("reviewed"),
        F.count_if(F.col("action").isin("remove", "relabel")).alias("confirmed"),
    )
    return counts.withColumn("precision", F.when(F.col("reviewed") > 0, F.col("confirmed") / F.col("reviewed")))
