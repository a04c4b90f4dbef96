"""Queries that write the cleaning artifacts and read them back.

Each query writes into a fresh folder below the session's shared checkpoint
folder (or into ``out_dir``) and returns what a downstream reader gets back
from the written files, so that the round trip itself is what is checked.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanroom.operators import cleaning as cl
from cleanroom.operators import clusters as cops
from cleanroom.operators import manifest as mf
from cleanroom.operators.ranking import number_in_file_order
from cleanroom.operators.triage import triage
from cleanroom.plans import review
from cleanroom.plans.clusters import VAL_REMOVAL_LIST_SQL
from cleanroom.plans.review import BUILD_MANIFEST_SQL, CLEAN_DATASET_SQL, DECISIONS_SQL, RELABEL_MAP_SQL
from cleanroom.session import scratch_dir
from cleanroom.sources import artifacts as art
from cleanroom.sources import sinks
from cleanroom.sources.exports import quarantine_flags, read_flag_export
from cleanroom.sources.tables import read_table

log = logging.getLogger(__name__)

REPORT_COLUMNS = (
    "image_id", "image_path", "split", "original_label", "vl_flag_type", "vl_confidence", "vl_reason", "user_tags",
)


def report_name(dataset: str, kind: str, version: int | None = None) -> str:
    """File name of a report: ``{dataset}_{kind}[_v{version}].csv``."""
    return f"{dataset}_{kind}" + (f"_v{int(version)}" if version is not None else "") + ".csv"


def write_report_csv(
    spark: SparkSession, root: str, dataset: str = "audit", out_dir: str | None = None, version: int | None = None
) -> DataFrame:
    """Write the manifest to ``{dataset}_manifest[_v{N}].csv`` and return the file read back."""
    out_dir = out_dir or scratch_dir(spark, "report_csv")
    path = art.write_report_csv(review.manifest(spark, root, dataset), f"{out_dir}/{report_name(dataset, 'manifest', version)}")
    back = sinks.read_csv_strings(spark, path)
    return back.select(
        *[F.col(c).cast("double").alias(c) if c == "vl_confidence" else F.col(c) for c in REPORT_COLUMNS]
    )


WRITE_REPORT_CSV_SQL = f"""
SELECT image_id, image_path, split, original_label, vl_flag_type, vl_confidence, vl_reason,
       NULL::VARCHAR AS user_tags
FROM ({BUILD_MANIFEST_SQL})
"""


def write_removal_list(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the cluster audit's validation removal list as sorted lines; return the lines."""
    out_dir = out_dir or scratch_dir(spark, "removal_list")
    m = cops.flatten_clusters(read_table(spark, root, "dup_clusters"))
    ids = cops.val_removal_list(m, cops.classify_clusters(m)).select("image_id")
    path = art.write_removal_list(ids, f"{out_dir}/val_removal.txt")
    return art.read_lines(spark, path).select("line_no", F.col("value").alias("image_id"))


WRITE_REMOVAL_LIST_SQL = f"""
SELECT row_number() OVER (ORDER BY image_id)::BIGINT AS line_no, image_id FROM ({VAL_REMOVAL_LIST_SQL})
"""


def write_relabel_map(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write one ``{image_id: new_label}`` JSON object per split; return the files read back."""
    out_dir = out_dir or scratch_dir(spark, "relabel_map")
    relabels = review.relabel_map(spark, root).persist(StorageLevel.MEMORY_AND_DISK)
    paths = art.write_relabel_map(relabels, out_dir)
    if not paths:
        return relabels.limit(0)
    return art.read_relabel_maps(spark, paths)


WRITE_RELABEL_MAP_SQL = RELABEL_MAP_SQL


def export_by_class(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the cleaned files into split and class folders; count files and bytes per folder."""
    out_dir = out_dir or scratch_dir(spark, "export_by_class")
    return art.export_by_class(review.with_content(spark, root, review.cleaned(spark, root)), f"{out_dir}/dataset")


EXPORT_BY_CLASS_SQL = f"""
SELECT c.split, c.label, count(*)::BIGINT AS files, coalesce(sum(octet_length(f.content)), 0)::BIGINT AS bytes
FROM ({CLEAN_DATASET_SQL}) c JOIN (SELECT DISTINCT image_path, content FROM image_files) f USING (image_path)
GROUP BY c.split, c.label
"""


def review_and_clean(spark: SparkSession, root: str, dataset: str = "audit", out_dir: str | None = None) -> DataFrame:
    """Whole review job, from the flag export to the cleaned dataset.

    Steps: list unusable flags with their reason in ``quarantined_flags`` (they stay
    in the manifest, as their files may have been reviewed), build the manifest, apply the latest review decision per file, merge the leak
    report, then derive the final removal list (review, leaks and cluster
    verdicts) and the relabel map and apply both.  Writes
    ``{dataset}_manifest_reviewed.csv``, ``removals_{split}.txt``,
    ``relabel/{split}.json`` and the cleaned rows partitioned by split under
    ``cleaned``; returns the cleaned rows.  Every output is a pure function of
    the inputs, so a rerun into a new folder writes the same files.
    """
    out_dir = out_dir or scratch_dir(spark, "review_and_clean")
    _, bad = quarantine_flags(read_table(spark, root, "flag_export"))
    sinks.write_parquet(bad, f"{out_dir}/quarantined_flags")
    tagged = mf.tag_batch(review.manifest(spark, root, dataset), review.decisions(spark, root)).drop("_matched")
    merged = mf.merge_leaks(tagged, review.leak_plans.leaking_tests(spark, root)).persist(StorageLevel.MEMORY_AND_DISK)
    art.write_report_csv(
        merged, f"{out_dir}/{dataset}_manifest_reviewed.csv", order_by=["image_id", "image_path", "vl_flag_type", "vl_reason"]
    )
    removals = cl.final_removal_list(
        cl.manifest_removal_list(merged), review.leaked_files(spark, root), review.cluster_val_removals(spark, root)
    ).persist(StorageLevel.MEMORY_AND_DISK)
    relabels = cl.relabel_map(merged).persist(StorageLevel.MEMORY_AND_DISK)
    for split in sorted(row.split for row in removals.select("split").distinct().collect()):
        art.write_removal_list(
            removals.where(F.col("split") == split).select("image_id"), f"{out_dir}/removals_{split}.txt"
        )
    art.write_relabel_map(relabels, f"{out_dir}/relabel")
    cleaned = cl.clean_dataset(review.keys(spark, root), removals, relabels)
    review.write_with_content(spark, root, cleaned, f"{out_dir}/cleaned")
    return spark.read.schema(cleaned.schema).parquet(f"{out_dir}/cleaned").select(*cleaned.columns)


REVIEW_AND_CLEAN_SQL = CLEAN_DATASET_SQL


def review_exports(
    spark: SparkSession, paths: list[str], review_log: DataFrame, dataset: str = "audit", out_dir: str | None = None
) -> DataFrame:
    """Whole review job from export files whose columns may differ: the manifest with decisions applied.

    Writes unusable flags with their reason to ``quarantined_flags`` and the
    manifest to ``{dataset}_manifest_reviewed.csv``, and logs how many rows are
    reviewed and pending.
    """
    out_dir = out_dir or scratch_dir(spark, "review_exports")
    flags = read_flag_export(spark, paths[0])
    for path in paths[1:]:
        flags = flags.unionByName(read_flag_export(spark, path))
    good, bad = quarantine_flags(flags)
    sinks.write_parquet(bad, f"{out_dir}/quarantined_flags")
    tagged = mf.tag_batch(mf.build_manifest(good, dataset), mf.latest_decisions(review_log)).persist(StorageLevel.MEMORY_AND_DISK)
    manifest = tagged.drop("_matched")
    art.write_report_csv(manifest.select(*mf.MANIFEST_COLUMNS), f"{out_dir}/{dataset}_manifest_reviewed.csv")
    rows = tagged.agg(F.count(F.lit(1)).alias("total"), F.count("user_action").alias("reviewed")).first()
    log.info("%d manifest rows: %d reviewed, %d pending", rows.total, rows.reviewed, rows.total - rows.reviewed)
    return manifest


def assign_row_ids(spark: SparkSession, root: str) -> DataFrame:
    """Number the flag export's rows in stored order, as for an export without ids."""
    flags = read_table(spark, root, "flag_export").select("image_path", "issue_type", "confidence")
    # A scan keeps its hidden file metadata through this projection.
    numbered = number_in_file_order(flags, "row_id")
    return numbered.select(
        "row_id", F.col("row_id").cast("string").alias("image_id"), "image_path", "issue_type", "confidence"
    )


# Row numbers in stored order: the table is one file read by a single ordered scan.
ASSIGN_ROW_IDS_SQL = """
SELECT (row_number() OVER () - 1)::BIGINT AS row_id, (row_number() OVER () - 1)::VARCHAR AS image_id,
       image_path, issue_type, confidence
FROM flag_export
"""


def triage_flags(spark: SparkSession, root: str, mislabel_policy: str = "relabel") -> DataFrame:
    """Each flag with the tag and action that the rule table gives for its file's latest review decision (null = pending)."""
    decided = review.decisions(spark, root).select("split", "image_id", "tags", F.col("action").alias("chosen_action"))
    judged = triage(read_table(spark, root, "flag_export").join(decided, ["split", "image_id"], "left"), mislabel_policy)
    return judged.select("image_id", "image_path", "split", "issue_type", "confidence", "tag", "action")


_TRIAGE_RULES = {
    "issue_type = 'mislabel' AND confidence > 0.9 AND NOT isnan(confidence)": [("mislabel_confirmed", "'relabel'"), ("mislabel_uncertain", "NULL")],
    "issue_type = 'outlier'": [("outlier_valid", "'keep'"), ("outlier_invalid", "'remove'")],
    "issue_type = 'duplicate'": [("duplicate_exact", "'remove'"), ("duplicate_near", "'remove'")],
    "issue_type = 'quality'": [("low_quality_corrupt", "'remove'"), ("low_quality_blur", "CASE WHEN d.action IN ('keep', 'remove') THEN d.action END")],
}
_TRIAGE_CASES = [(f"{condition} AND list_contains(d.tags, '{tag}')", tag, action) for condition, rules in _TRIAGE_RULES.items() for tag, action in rules]

TRIAGE_FLAGS_SQL = f"""
SELECT f.image_id, image_path, f.split, issue_type, confidence,
       CASE {" ".join(f"WHEN {condition} THEN '{tag}'" for condition, tag, _ in _TRIAGE_CASES)} END AS tag,
       CASE {" ".join(f"WHEN {condition} THEN {action}" for condition, _, action in _TRIAGE_CASES)} END AS action
FROM flag_export f LEFT JOIN ({DECISIONS_SQL}) d ON f.split = d.split AND f.image_id = d.image_id
"""
