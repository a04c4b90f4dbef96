"""Jobs over saved manifests and over several datasets at once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanroom.operators import cleaning as cl
from cleanroom.operators import manifest as mf
from cleanroom.plans import review
from cleanroom.plans.review import BUILD_MANIFEST_SQL
from cleanroom.plans.shared import forget_folder
from cleanroom.session import scratch_dir
from cleanroom.sources import artifacts as art
from cleanroom.sources import sinks
from cleanroom.sources.manifest_store import ManifestStore, latest_of_batch
from cleanroom.sources.tables import read_table


def compare_manifest_files(spark: SparkSession, old: str, new: str) -> DataFrame:
    """What was added, dropped or changed between two saved manifest files, per file and flag type."""
    return mf.compare_manifests(art.read_manifest(spark, old), art.read_manifest(spark, new))


def apply_daily_decisions(store: ManifestStore, log: DataFrame) -> list[dict]:
    """Apply each calendar day of ``logged_at`` that isn't stored yet, in order; the commits of all days in ``log``."""
    log = log.where("logged_at IS NOT NULL").withColumn("day", F.to_date("logged_at"))
    latest = latest_of_batch(log, "day").persist()
    days = log.groupBy("day").agg(
        F.count_distinct("decision_id").alias("decisions"), F.count_distinct("split", "image_id").alias("files"), store.touched_buckets().alias("buckets")
    )
    commits = []
    for row in sorted(days.collect()):  # one row a day
        of_day = latest.where(F.col("day") == F.lit(row.day)).drop("day")
        commits.append(store.apply(row.day.isoformat(), of_day, row.decisions, row.files, row.buckets))
    latest.unpersist()
    return commits


def update_stored_manifest(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Whole daily review job: keep the manifest in storage, apply each day's decisions, and list what every batch changed.

    A second run on the same ``folder`` applies only days that are new.
    """
    store = ManifestStore(spark, folder or f"{scratch_dir(spark, 'stored_manifest')}/manifest")
    if not store.commits:
        store.create(review.manifest(spark, root))
    commits = apply_daily_decisions(store, read_table(spark, root, "review_log"))
    rows = [(dt.date.fromisoformat(c["batch"]), c["decisions"], c["matched"], c["changed"]) for c in commits]
    return spark.createDataFrame(rows, "batch_date date, decisions long, matched long, changed long")


# State of each file after every day that decides it, beside its state after the last such day before.
UPDATE_STORED_MANIFEST_SQL = f"""
WITH days AS (SELECT DISTINCT logged_at::DATE AS day, split, image_id FROM review_log),
states AS (
  SELECT k.day, k.split, k.image_id,
         arg_max({{'t': coalesce(l.tags, []::VARCHAR[]), 'a': lower(trim(l.action)), 'n': l.new_label, 'r': l.reviewer, 'd': l.review_date}},
                 (l.review_date, l.logged_at, l.decision_id)) AS state
  FROM days k JOIN review_log l ON l.split = k.split AND l.image_id = k.image_id AND l.logged_at::DATE <= k.day
  GROUP BY ALL
),
steps AS (SELECT *, lag(state) OVER (PARTITION BY split, image_id ORDER BY day) AS before FROM states),
files AS (SELECT split, image_id, count(*) AS n FROM ({BUILD_MANIFEST_SQL}) GROUP BY ALL),
found AS (
  SELECT day, sum(n) AS matched,
         sum(n) FILTER (WHERE state IS DISTINCT FROM coalesce(before, {{'t': []::VARCHAR[], 'a': NULL, 'n': NULL, 'r': NULL, 'd': NULL}})) AS changed
  FROM steps JOIN files USING (split, image_id) GROUP BY day
)
SELECT d.day AS batch_date, d.decisions, coalesce(matched, 0)::BIGINT AS matched, coalesce(changed, 0)::BIGINT AS changed
FROM (SELECT logged_at::DATE AS day, count(DISTINCT decision_id) AS decisions FROM review_log GROUP BY 1) d LEFT JOIN found USING (day)
"""


def compare_datasets(spark: SparkSession, datasets: dict[str, str], out_dir: str | None = None) -> DataFrame:
    """Whole cleaning job over several datasets, each in a folder of tables of its own, and one report that compares them.

    Writes each dataset's removal lists and relabel maps into a folder of its name, and the report to ``comparison.csv``.
    """
    out_dir = out_dir or scratch_dir(spark, "compare_datasets")
    counts = {}
    for name, root in datasets.items():
        removals = review.removals(spark, root)
        for split in sorted(row.split for row in removals.select("split").distinct().collect()):
            art.write_removal_list(removals.where(F.col("split") == split).select("image_id"), f"{out_dir}/{name}/removals_{split}.txt")
        art.write_relabel_map(review.relabel_map(spark, root), f"{out_dir}/{name}/relabel")
        # A few numbers: written, so that no plan spans more than one dataset.
        changes = review.cleaning_changes(spark, root)
        counts[name] = spark.read.schema(changes.schema).parquet(sinks.write_parquet(changes.coalesce(1), f"{out_dir}/{name}/changes"))
        forget_folder(spark, root)
    report = cl.compare_datasets(counts).persist()
    sinks.write_csv(report, f"{out_dir}/comparison.csv", single_file=True, order_by=["dataset", "split"])
    return report
