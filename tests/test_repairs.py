"""Rules that small made-up rows pin down: written files, fresh input, findings and agreement."""

import datetime as dt
import json
import os
import shutil

import pytest
from pyspark.sql import functions as F

from cleanroom.operators import manifest as mf
from cleanroom.operators.triage import triage
from cleanroom.plans import artifacts, clusters, leaks, review
from cleanroom.sources import artifacts as files
from cleanroom.sources.exports import load_flag_export

T = dt.datetime(2026, 3, 2)
LOG = "decision_id long, split string, image_id string, tags array<string>, action string, new_label string, reviewer string, review_date timestamp_ntz, logged_at timestamp_ntz"


def log_of(spark, rows):
    """Rows of (image_id, tags, action, new_label, reviewer), one second apart."""
    return spark.createDataFrame([(i, "train", *r, T + dt.timedelta(seconds=i), T) for i, r in enumerate(rows)], LOG)


def test_relabels_agree_on_the_same_label_only(spark):
    log = log_of(spark, [("1", None, "relabel", "cat", "ann"), ("1", None, "relabel", "dog", "bob"), ("2", None, "keep", "x", "ann"), ("2", None, " Keep", None, "bob")])
    assert {r.reviewer: (r.files, r.agreeing) for r in mf.reviewer_agreement(log).collect()} == {"ann": (2, 1), "bob": (2, 2)}
    pair = {r.image_id: (r.first_label, r.second_label, r.agrees) for r in mf.reviewer_pair_agreement(log, "ann", "bob").collect()}
    assert pair == {"1": ("cat", "dog", False), "2": (None, None, True)}


def test_undecided_reviewers_are_left_out(spark):
    log = log_of(spark, [("1", None, "keep", None, "ann"), ("1", None, "skip", None, "ann"), ("1", None, "keep", None, "bob")])
    assert mf.reviewer_pair_agreement(log, "ann", "bob").count() == 0


def test_tags_count_for_their_issue_type(spark):
    rows = [(kind, 0.95, ["mislabel_confirmed", "outlier_invalid"], None) for kind in ("mislabel", "outlier", "quality")]
    flags = spark.createDataFrame(rows, "issue_type string, confidence double, tags array<string>, chosen_action string")
    assert {r.issue_type: r.tag for r in triage(flags).collect()} == {"mislabel": "mislabel_confirmed", "outlier": "outlier_invalid", "quality": None}


def test_confidence_must_exceed_the_threshold(spark):
    flags = spark.createDataFrame([(str(c), "p", "train", "a", "b", "mislabel", c) for c in (0.89, 0.9, 0.91, None, float("nan"))], "image_id string, image_path string, split string, label string, suggested_label string, issue_type string, confidence double")
    assert [r.confidence for r in mf.filter_flags(flags).collect()] == [0.91]


def test_unusable_flags_are_quarantined(spark, tmp_path):
    (tmp_path / "flags.csv").write_text("image_id,image_path,confidence\n1,a.png,0.5\n,,0.5\n2,b.png,1.5\n3,,\n")
    good = load_flag_export(spark, f"file:{tmp_path}/flags.csv", f"file:{tmp_path}/bad")
    assert [r.image_id for r in good.collect()] == ["1", "3"]
    assert {r.quarantine_reason for r in spark.read.parquet(f"file:{tmp_path}/bad").collect()} == {"no_id_or_path", "confidence_out_of_range"}


def test_cleaned_dataset_is_written_with_content(spark, small_dir, tmp_path):
    kept = review.clean_dataset(spark, small_dir, f"file:{tmp_path}")
    written = spark.read.parquet(f"file:{tmp_path}/cleaned")
    assert sorted(r.image_path for r in written.collect()) == sorted(r.image_path for r in kept.collect())
    assert written.where(F.length("content") > 0).count() > 0


def test_removal_list_is_written_sorted(spark, small_dir, tmp_path):
    rows = clusters.val_removal_list(spark, small_dir, f"file:{tmp_path}")
    lines = (tmp_path / "removals_val.txt").read_text().split()
    assert lines == sorted({r.image_id for r in rows.collect()})
    assert not list(tmp_path.glob("*.parts"))


@pytest.mark.parametrize("query", [leaks.content_digests])
def test_new_files_are_seen(spark, small_dir, tmp_path, query):
    """Another program adds rows to a table between two calls of one session."""
    table = tmp_path / "image_files.parquet"
    table.mkdir()
    shutil.copy(f"{small_dir}/image_files.parquet", table / "a.parquet")
    before = query(spark, f"file:{tmp_path}").count()
    extra = spark.read.parquet(f"{small_dir}/image_files.parquet").where("length(content) > 0").limit(1).withColumn("image_path", F.lit("train/new/new_1.png"))
    extra.toPandas().to_parquet(table / "b.parquet")
    assert query(spark, f"file:{tmp_path}").count() == before + 1


def test_every_label_has_a_folder(spark, tmp_path):
    labels = [None, "", "%", "%x", "a/b", "__HIVE_DEFAULT_PARTITION__", "oval é"]
    rows = [(f"p{i}", str(i), bytes(i), "train", label) for i, label in enumerate(labels)]
    given = spark.createDataFrame(rows, files.EXPORT_SCHEMA)
    got = files.export_by_class(given, f"file:{tmp_path}/classes").collect()
    assert {(r.label, r.files, r.bytes) for r in got} == {(label, 1, i) for i, label in enumerate(labels)}
    assert len(list((tmp_path / "classes/split=train").glob("label=*"))) == len(labels)


def test_relabel_map_is_one_ordered_object(spark, tmp_path):
    rows = [("train", f"id{i:04}", 'a "b"') for i in range(3000)]
    files.write_relabel_map(spark.createDataFrame(rows, "split string, image_id string, new_label string").repartition(7), f"file:{tmp_path}")
    written = json.loads((tmp_path / "train.json").read_text())
    assert list(written.items()) == [row[1:] for row in rows]


def test_unusable_flags_keep_their_review_decisions(spark, small_dir, tmp_path):
    """A confidence outside 0 to 1 spoils the flag, not what reviewers decided about the file."""
    folder = tmp_path / "tables"
    folder.mkdir()
    for name in set(os.listdir(small_dir)) - {"flag_export.parquet"}:
        os.symlink(f"{small_dir}/{name}", folder / name)
    flags = spark.read.parquet(f"{small_dir}/flag_export.parquet").withColumn("confidence", F.lit(1.5))
    flags.write.parquet(f"file:{folder}/flag_export.parquet")
    rows = lambda df: sorted(map(tuple, df.collect()), key=repr)
    assert rows(artifacts.review_and_clean(spark, str(folder))) == rows(review.clean_dataset(spark, str(folder)))
