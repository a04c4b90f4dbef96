import datetime as dt
import os

import pytest

from cleanroom.sources import artifacts as art
from cleanroom.sources import exports

MANIFEST = "image_id string, image_path string, reason string, vl_confidence double, user_tags array<string>, new_label string"


def test_manifest_csv_round_trip_keeps_text(spark, tmp_out):
    # Made-up review rows with awkward text.
    rows = [
        ("1", "train/a/1.png", 'comma, "quote"\nnew line', 0.7, ["a", "b"], "156.0"),
        ("2", "val/2.png", "  leading and trailing  ", 0.9, [], None),
        ("3", "val/ünï.png", "ünïcödé", None, ["x"], "cat"),
    ]
    df = spark.createDataFrame(rows, MANIFEST)
    path = art.write_report_csv(df, f"{tmp_out}/m.csv")
    assert os.path.isfile(path[len("file:"):])
    back = {r.image_id: r for r in art.read_manifest(spark, path).collect()}
    assert back["1"].reason == 'comma, "quote"\nnew line' and back["1"].user_tags == ["a", "b"]
    assert back["1"].new_label == "156" and back["1"].vl_confidence == 0.7
    assert back["2"].reason == "  leading and trailing  " and back["2"].user_tags == []
    assert back["3"].image_path == "val/ünï.png" and back["3"].vl_confidence is None


def test_removal_list_and_relabel_map_round_trip(spark, tmp_out):
    ids = spark.createDataFrame([("9",), ("10",), ("1",)], "image_id string")
    p = art.write_removal_list(ids, f"{tmp_out}/r.txt")
    assert [r.value for r in art.read_lines(spark, p).orderBy("line_no").collect()] == ["1", "10", "9"]
    rel = spark.createDataFrame([("train", "1", "crème"), ("train", "2", "b"), ("val", "3", "c")], "split string, image_id string, new_label string")
    paths = art.write_relabel_map(rel, f"{tmp_out}/rel")
    assert sorted(paths) == ["train", "val"]
    got = {tuple(r) for r in art.read_relabel_maps(spark, paths).collect()}
    assert got == {tuple(r) for r in rel.collect()}


def test_flag_export_suffix_and_quarantine(spark, tmp_out):
    with pytest.raises(ValueError):
        exports.read_flag_export(spark, f"{tmp_out}/flags.txt")
    rows = [("1", "p1", 0.5), (None, None, 0.5), ("3", "p3", 1.5), ("4", "p4", None)]
    df = spark.createDataFrame(rows, "image_id string, image_path string, confidence double")
    good, bad = exports.quarantine_flags(df)
    assert {r.image_id for r in good.collect()} == {"1", "4"}
    assert sorted(r.quarantine_reason for r in bad.collect()) == ["confidence_out_of_range", "no_id_or_path"]


LOG = "decision_id long, split string, image_id string, tags array<string>, action string, new_label string, reviewer string, review_date timestamp_ntz, logged_at timestamp_ntz"


def _ts(day, hour=0):
    return dt.datetime(2026, 3, day, hour)


def test_row_ids_follow_stored_order_under_any_split(spark, small_dir):
    import os

    import pyarrow.parquet as pq

    from cleanroom.plans.artifacts import assign_row_ids

    stored = pq.read_table(os.path.join(small_dir, "flag_export.parquet")).to_pylist()
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    try:
        got = sorted((r.row_id, r.image_id, r.image_path) for r in assign_row_ids(spark, small_dir).collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == [(i, str(i), r["image_path"]) for i, r in enumerate(stored)]


def test_flag_export_column_oriented_json(spark, tmp_path):
    import json

    # Made-up flags in the column-oriented JSON layout.
    doc = {
        "id": {"0": "7", "1": "8", "10": None, "2": "9"},
        "path": {"0": "val/7.png", "1": "train/a/8.png", "10": "val/x.png", "2": "val/9.png"},
        "flag": {"0": "mislabel", "1": "outlier", "10": "quality", "2": "duplicate"},
        "confidence": {"0": 0.95, "1": 0.5, "10": 0.7, "2": 1.0},
        "reason": {"0": 'a, "b"', "1": "ü", "10": "", "2": "x\ny"},
    }
    p = tmp_path / "flags.json"
    p.write_text(json.dumps(doc))
    got = exports.read_flag_export(spark, f"file:{p}", orient="columns").collect()
    assert [r.image_path for r in got] == ["val/7.png", "train/a/8.png", "val/9.png", "val/x.png"]
    assert [r.confidence for r in got] == [0.95, 0.5, 1.0, 0.7]
    assert got[0].issue_type == "mislabel" and got[3].image_id is None and got[3].reason is None
    assert got[0].reason == 'a, "b"' and got[1].reason == "ü" and got[2].reason == "x\ny"


def test_cluster_json_lines_keep_file_order(spark, tmp_path):
    import json

    # Made-up clusters, one per line, with aliased member fields.
    lines = []
    for i in range(300):
        members = [{"image_id": str(i), "image_path": f"train/c/{i}.png", "class": "c"}, {"id": f"v{i}", "filename": f"val_{i}.png"}]
        lines.append(json.dumps({"id": f"dc_{i}", "members": members} if i % 2 else {"cluster_id": f"dc_{i}", "images": members}))
    (tmp_path / "a.jsonl").write_text("\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        got = exports.read_cluster_lines(spark, f"file:{tmp_path}/a.jsonl").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by_index = sorted((r["index"], r.cluster_id, r.images[0].id, r.images[0].label, r.images[1].path) for r in got)
    assert by_index == [(i, f"dc_{i}", str(i), "c", None) for i in range(300)]


def test_row_numbers_across_files_follow_path_then_stored_order(spark, tmp_path):
    from cleanroom.operators.ranking import number_in_file_order

    for name, start in (("b", 100), ("a", 0), ("c", 200)):
        rows = [(start + i,) for i in range(37)]
        spark.createDataFrame(rows, "v long").coalesce(1).write.parquet(str(tmp_path / name))
    scan = spark.read.parquet(f"file:{tmp_path}/a", f"file:{tmp_path}/c", f"file:{tmp_path}/b")
    got = [r.v for r in number_in_file_order(scan, "row_id").orderBy("row_id").collect()]
    assert got == list(range(37)) + list(range(100, 137)) + list(range(200, 237))
