"""Queries over the smallest table folder against brute-force DuckDB statements of their results."""

import pytest

from cleanroom.plans import artifacts, clusters, images, leaks, review
from oracle import assert_same

CASES = [
    (leaks.hamming_leaks, leaks.HAMMING_LEAKS_SQL),
    (leaks.detect_leaks, leaks.DETECT_LEAKS_SQL),
    (leaks.leak_rate, leaks.LEAK_RATE_SQL),
    (clusters.classify_clusters, clusters.CLASSIFY_CLUSTERS_SQL),
    (clusters.val_removal_list, clusters.VAL_REMOVAL_LIST_SQL),
    (clusters.val_removal_list_conflicts_as_leaks, clusters.VAL_REMOVAL_LIST_CONFLICTS_AS_LEAKS_SQL),
    (clusters.cluster_summary, clusters.CLUSTER_SUMMARY_SQL),
    (review.tag_batch, review.TAG_BATCH_SQL),
    (review.clean_dataset, review.CLEAN_DATASET_SQL),
    (review.validate_manifest, review.VALIDATE_MANIFEST_SQL),
    (review.leaks_by_class, review.LEAKS_BY_CLASS_SQL),
    (review.reviewer_agreement, review.REVIEWER_AGREEMENT_SQL),
    (clusters.cluster_purity, clusters.CLUSTER_PURITY_SQL),
    (images.decode_images, images.DECODE_IMAGES_SQL),
    (artifacts.write_report_csv, artifacts.WRITE_REPORT_CSV_SQL),
    (artifacts.export_by_class, artifacts.EXPORT_BY_CLASS_SQL),
    (artifacts.triage_flags, artifacts.TRIAGE_FLAGS_SQL),
    (artifacts.write_relabel_map, artifacts.WRITE_RELABEL_MAP_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_oracle(spark, small_dir, query, sql):
    assert_same(query(spark, small_dir), small_dir, sql, digits=6)


def test_odd_tables(spark):
    import os

    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same(review.clean_dataset(spark, odd), odd, review.CLEAN_DATASET_SQL, digits=6)
    assert_same(clusters.classify_clusters(spark, odd), odd, clusters.CLASSIFY_CLUSTERS_SQL, digits=6)


def test_merging_leaks_twice_equals_once(spark, small_dir):
    from cleanroom.operators import manifest as mf

    once = review.merged(spark, small_dir)
    twice = mf.merge_leaks(once, leaks.leaking_tests(spark, small_dir))
    cols = ["image_id", "image_path", "vl_flag_type", "vl_reason", "user_tags", "user_action"]
    assert sorted(map(tuple, once.select(*cols).collect()), key=repr) == sorted(map(tuple, twice.select(*cols).collect()), key=repr)


def test_kept_and_removed_files_add_up(spark, small_dir):
    from pyspark.sql import functions as F

    keys = review.keys(spark, small_dir)
    kept = artifacts.review_and_clean(spark, small_dir)
    removed = keys.join(review.removals(spark, small_dir), ["split", "image_id"], "left_semi")
    assert kept.count() + removed.count() == keys.count()
    assert kept.join(removed, "image_path", "left_semi").count() == 0
    assert kept.where(F.col("relabelled")).join(review.relabel_map(spark, small_dir), ["split", "image_id"], "left_anti").count() == 0
