"""Rules of the audit operators, each with small rows and results worked out by hand."""

import datetime as dt
import json

from pyspark.sql import functions as F

from cleanroom.functions.splits import split_by_substring, split_by_token
from cleanroom.operators import clusters as cops
from cleanroom.operators import fingerprints as fp
from cleanroom.operators import leaks as ops
from cleanroom.operators import manifest as mf
from cleanroom.operators.components import keep_best_of_groups
from cleanroom.plans import clusters
from cleanroom.sources.exports import read_cluster_export, read_flag_export

KEYS = "image_path string, split string, image_id string, label string"


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=repr)


def test_split_rules_differ_inside_words(spark):
    paths = spark.createDataFrame([("train/valley/1.png",), ("val_2/3.png",), ("x/VALIDATION-4.png",), ("a/b.png",)], "p string")
    got = {r.p: (r.s, r.t) for r in paths.select("p", split_by_substring(F.col("p")).alias("s"), split_by_token(F.col("p")).alias("t")).collect()}
    assert got == {
        "train/valley/1.png": ("val", "train"), "val_2/3.png": ("val", "val"), "x/VALIDATION-4.png": ("val", "val"), "a/b.png": ("train", "train"),
    }


def test_flag_bands_and_confirmations(spark):
    flags = spark.createDataFrame(
        [("1", "train", "m", 0.95), ("1", "train", "m", 0.95), ("2", "train", "m", 0.9), ("3", "train", "m", 0.8), ("4", "train", "m", 0.7), (None, None, "m", float("nan"))],
        "image_id string, split string, issue_type string, confidence double",
    )
    decisions = spark.createDataFrame([("train", "1", "remove"), ("train", "2", "keep"), ("train", "3", "relabel"), ("train", "4", "skip")], "split string, image_id string, action string")
    assert rows(mf.flag_precision(flags, decisions)) == [
        ("m", "high", 1, 1, 1, 1.0), ("m", "low", 1, 0, 0, None), ("m", "medium", 2, 2, 1, 0.5), ("m", "none", 1, 0, 0, None),
    ]


def test_progress_and_breakdown(spark):
    manifest = spark.createDataFrame([("keep", "a"), (None, "a"), (None, "b")], "user_action string, vl_flag_type string")
    assert rows(mf.review_progress(manifest)) == [(3, 1, 2)]
    assert rows(mf.manifest_breakdown(manifest)) == [("action", "keep", 1), ("action", "pending", 2), ("flag_type", "a", 2), ("flag_type", "b", 1)]


def test_best_file_of_a_group_stays(spark):
    grouped = spark.createDataFrame(
        [("t3", "g", "train"), ("t1", "g", "train"), ("t2", "g", "train"), ("a", "g", "val"), ("v2", "h", "val"), ("v1", "h", "val")],
        "image_path string, component string, split string",
    )
    labels = spark.createDataFrame([("t1", "dog"), ("t2", "cat"), ("t3", "cat"), ("a", "cat")], "image_path string, label string")
    assert rows(keep_best_of_groups(grouped, labels).where("kept"), "component", "image_path") == [("g", "t2"), ("h", "v1")]


def test_partners_are_counted_once_per_pair(spark):
    """val/1 equals train/1 in bytes and hash; val/2 is only close to both training hashes."""
    files = spark.createDataFrame([("train/1", None, b"x"), ("train/2", None, b"y"), ("val/1", None, b"x"), ("val/2", None, b"z")], "image_path string, split string, content binary")
    hashes = spark.createDataFrame([("train/1", None, 0), ("train/2", None, 0), ("val/1", None, 0), ("val/2", None, 3)], "image_path string, split string, phash long")
    vectors = spark.createDataFrame([("train/2", None, [1.0, 0.0]), ("val/2", None, [2.0, 0.0])], "image_path string, split string, embedding array<float>")
    counts = ops.partner_counts(fp.content_digests(files), hashes, fp.usable_vectors(vectors))
    assert rows(counts, "test_image", "method", "found", "pairs") == [
        ("val/1", "md5_exact", 1, 1), ("val/1", "phash", 2, 1), ("val/2", "phash", 2, 2), ("val/2", "resnet50_features", 1, 0),
    ]
    assert rows(ops.leaked_val_samples(counts)) == [("val/1", 2, "md5_exact", 1.0), ("val/2", 2, "phash", 1.0)]
    assert rows(ops.leak_rate(files, counts)) == [(2, 2, 4, 2, 200.0, 100.0)]
    assert ("method", "phash", 3) in rows(ops.leak_breakdown(counts)) and len(rows(ops.leak_breakdown(counts).where("dimension = 'method'"))) == 2


def _export(folder, name, document):
    (folder / name).write_text(json.dumps(document))
    return f"file:{folder}/{name}"


def test_clusters_of_several_exports_stay_apart(spark, tmp_path):
    leak = [{"id": "1", "path": "train/1.png", "label": "cat"}, {"id": "2", "path": "val/2.png", "label": "cat"}]
    renamed = [{"image_id": "3", "image_path": "train/3.png", "class": "cat"}, {"image_id": "4", "image_path": "val/4.png", "category": "dog"}]
    paths = [
        _export(tmp_path, "a.json", [{"cluster_id": "c"}, {"cluster_id": "c", "images": leak}]),
        _export(tmp_path, "b.json", {"duplicates": [{"id": "c", "members": renamed}]}),
        _export(tmp_path, "c.json", {"other": [{"id": "c", "images": leak}]}),
    ]
    assert rows(read_cluster_export(spark, paths), "wrapper", "index") == [("array", 1), ("duplicates", 0)]
    got = clusters.audit_cluster_files(spark, paths, f"file:{tmp_path}/out")
    assert rows(got, "file", "index", "leak_type") == [("a.json", 1, "same_label"), ("b.json", 0, "different_labels")]
    assert (tmp_path / "out/clusters_val_removal.txt").read_text() == "2\n4\n"
    assert spark.read.csv(f"file:{tmp_path}/out/clusters_leak_pairs.csv", header=True).count() == 2


def test_absent_flag_columns_get_defaults(spark, tmp_path):
    (tmp_path / "f.csv").write_text("path,flag\na.png,mislabel\nb.png,outlier\n")
    got = read_flag_export(spark, f"file:{tmp_path}/f.csv")
    assert rows(got, "image_id", "image_path", "split", "confidence") == [("0", "a.png", "train", 0.0), ("1", "b.png", "train", 0.0)]


def test_conflict_report_and_summary(spark):
    table = spark.createDataFrame(
        [(0, "c", [("1", "train/1", "cat", None), ("2", "val/2", "dog", None), (None, "val/3", None, None)]), (1, "c", [("4", "train/4", "cat", None), ("5", "val/5", "cat", None)])],
        "position long, cluster_id string, images array<struct<id:string,path:string,label:string,filename:string>>",
    )
    m = cops.flatten_clusters(table)
    v = cops.classify_clusters(m)
    assert rows(cops.label_conflict_report(m, v), "image_path", "current_label", "num_different_labels") == [("train/1", "cat", 3), ("val/2", "dog", 3), ("val/3", "", 3)]
    assert rows(cops.cluster_leak_pairs(m, v), "val_member", "train_member") == sorted([(1, 0), (2, 0), (1, 0)], key=repr)
    assert rows(cops.cluster_summary(table, m, v)) == [(2, 2, 1, 1, 1, 2, 1)]


def test_clusters_of_a_wrapped_export_do_not_carry_the_whole_array(spark, tmp_path):
    """Rows of the exploded array hold the file, the wrapper and one cluster only."""
    path = tmp_path / "export.json"
    path.write_text('{"clusters": [{"cluster_id": "a", "images": [{"id": "1"}]}, {"cluster_id": "b", "images": []}]}')
    export = read_cluster_export(spark, str(path))
    plan = export._jdf.queryExecution().optimizedPlan().toString()
    generate = next(line for line in plan.splitlines() if "Generate posexplode" in line)
    assert "coalesce" not in generate
    assert rows(export, "wrapper", "index", "cluster_id") == [("clusters", 0, "a"), ("clusters", 1, "b")]
