"""Manifests: what flags and decisions make of them, in memory, in files and in storage; on hand-worked rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from cleanroom.operators import manifest as mf
from cleanroom.operators import run_totals, sampling
from cleanroom.plans import leaks, manifests, noise, review
from cleanroom.sources import artifacts as art
from cleanroom.sources.manifest_store import ManifestStore
from oracle import assert_same

FLAG = "image_id string, image_path string, label string, issue_type string, confidence double, suggested_label string, reason string, split string"
LOG = "decision_id long, split string, image_id string, tags array<string>, action string, new_label string, reviewer string, review_date timestamp_ntz, logged_at timestamp_ntz"


def day(n, hour=0):
    return dt.datetime(2026, 3, 1, hour) + dt.timedelta(days=n)


def flags(spark, ids, **changes):
    row = {"label": "cat", "issue_type": "outlier", "confidence": 0.5, "suggested_label": None, "reason": 'a "b",\nc', "split": "train"} | changes
    return spark.createDataFrame([(i, f"{i}.png", *row.values()) for i in ids], FLAG)


def decided(manifest):
    return {(r.image_id, r.user_action, r.new_label) for r in manifest.collect() if r.user_action}


def test_manifest_row_of_a_flag(spark):
    row = mf.build_manifest(flags(spark, ["1"]), "pets").first().asDict()
    assert row.pop("user_tags") == []
    assert {k: v for k, v in row.items() if v is not None} == {
        "image_id": "1", "image_path": "1.png", "dataset": "pets", "split": "train", "original_label": "cat",
        "vl_flag_type": "outlier", "vl_confidence": 0.5, "vl_reason": 'a "b",\nc',
    }


def test_latest_decision_is_applied_to_every_row_of_its_file(spark):
    log = spark.createDataFrame(
        [
            (1, "train", "1", ["keep"], " Keep", None, "ann", day(2), day(2)),
            (2, "train", "1", None, "RELABEL", "dog", "bob", day(3), day(3)),
            (3, "train", "1", ["x"], "remove", None, "cyd", day(1), day(9)),
            (4, "val", "2", ["x"], "remove", None, "cyd", day(1), day(1)),
        ],
        LOG,
    )
    rows = mf.tag_batch(mf.build_manifest(flags(spark, ["1", "1", "2", None]), "a"), mf.latest_decisions(log)).collect()
    got = sorted((r.image_id or "", r.user_tags, r.user_action, r.new_label, r.reviewer, r._matched) for r in rows)
    assert got == [("", [], None, None, None, False), *[("1", [], "relabel", "dog", "bob", True)] * 2, ("2", [], None, None, None, False)]


def test_decisions_are_never_broadcast(spark):
    """Decisions look small to Spark's estimates, as a range does here; the flags look large."""
    decided = spark.range(2).selectExpr(
        "'train' AS split", "CAST(id AS string) AS image_id", "array('t') AS tags", "'keep' AS action", "'x' AS new_label", "'r' AS reviewer",
        "CAST(NULL AS timestamp_ntz) AS review_date",
    )
    applied = mf.tag_batch(mf.build_manifest(flags(spark, ["1", "2"]), "a"), decided)
    assert "Broadcast" not in applied._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.image_id, r.user_action) for r in applied.collect()) == [("1", "keep"), ("2", None)]


def test_rule_violations(spark):
    log = spark.createDataFrame(
        [
            (1, "train", "1", ["keep", "odd"], "skip", None, "ann", day(1), day(1)),
            (2, "train", "2", None, "relabel", " ", "ann", day(1), day(1)),
            (3, "train", "9", ["keep"], "KEEP", None, "ann", day(1), day(1)),
        ],
        LOG,
    )
    found = mf.validate_decisions(mf.latest_decisions(log, keep_raw_action=True), flags(spark, ["1", "2"]))
    assert {tuple(r) for r in found.collect()} == {
        ("train", "1", "unknown_tag", "odd"), ("train", "1", "unknown_action", "skip"),
        ("train", "2", "relabel_without_label", None), ("train", "9", "unknown_id", None),
    }


def test_written_artifacts_are_read_as_keyed_rows(spark, tmp_path):
    (tmp_path / "removed.txt").write_text("3\n\n 4 \n3\n")
    (tmp_path / "map.json").write_text('{"5": "a \\"b\\"", "6": "é"}')
    rows = art.read_cleaning_artifacts(spark, {"val": f"file:{tmp_path}/removed.txt"}, {"train": f"file:{tmp_path}/map.json"})
    assert {tuple(r) for r in rows.collect()} == {("remove", "val", "3", None), ("remove", "val", "4", None), ("relabel", "train", "5", 'a "b"'), ("relabel", "train", "6", "é")}


def test_rows_of_two_versions_are_paired(spark, tmp_path):
    """Three equal rows of which one goes; a changed row; one that is new; and a flag type that only the old file has."""
    old = flags(spark, ["1", "1", "1", "2", "4"]).unionAll(flags(spark, ["1"], issue_type="quality"))
    new = flags(spark, ["1", "1", "3", "4"]).unionAll(flags(spark, ["2"], confidence=0.6, label=""))
    for name, rows in (("old", old), ("new", new)):
        art.write_report_csv(mf.build_manifest(rows, "a"), f"file:{tmp_path}/{name}.csv")
    compare = lambda a, b: {tuple(r) for r in manifests.compare_manifest_files(spark, f"file:{tmp_path}/{a}.csv", f"file:{tmp_path}/{b}.csv").collect()}
    want = {("1.png", "outlier", 2, 0, 1, 0), ("2.png", "outlier", 0, 1, 0, 0), ("3.png", "outlier", 0, 0, 0, 1), ("4.png", "outlier", 1, 0, 0, 0), ("1.png", "quality", 0, 0, 1, 0)}
    assert compare("old", "new") == want
    assert compare("new", "old") == {(p, t, u, c, a, d) for p, t, u, c, d, a in want}


def test_batches_rewrite_only_what_they_touch(spark, tmp_path, monkeypatch):
    """Late decisions lose, a repeated or stopped batch changes nothing, and files of other buckets stay."""
    folder = f"file:{tmp_path}/store"
    store = ManifestStore(spark, folder).create(mf.build_manifest(flags(spark, [*map(str, range(40)), "1", None]), "a"), buckets=8)
    log = spark.createDataFrame(
        [
            (1, "train", "1", ["keep"], "keep", None, "ann", day(1), day(1)),
            (2, "train", "1", ["keep"], "remove", None, "ann", day(0), day(2)),  # late and older
            (3, "train", "2", None, "relabel", "dog", "ann", day(2), day(2, 23)),
            (3, "train", "2", None, "relabel", "dog", "ann", day(2), day(2, 23)),
            (4, "train", "1", ["keep"], "keep", None, "ann", day(1), day(3)),  # logged later, says the same
            (5, "val", "1", None, "keep", None, "ann", day(3), day(3)),
        ],
        LOG,
    )
    before = {p: p.read_bytes() for p in tmp_path.rglob("*.parquet")}
    counts = lambda commits: [(c["decisions"], c["matched"], c["changed"]) for c in commits]
    commit, stopped = ManifestStore._commit, []

    def stop_once(self, batch, *rest):
        if not stopped:
            stopped.append(batch)
            raise KeyboardInterrupt  # the rows are written, but don't count yet
        return commit(self, batch, *rest)

    monkeypatch.setattr(ManifestStore, "_commit", stop_once)
    with pytest.raises(KeyboardInterrupt):
        manifests.apply_daily_decisions(store, log)
    store = ManifestStore(spark, folder)
    want = [(1, 2, 2), (2, 3, 1), (2, 2, 0)]
    assert counts(manifests.apply_daily_decisions(store, log)) == want
    assert counts(manifests.apply_daily_decisions(ManifestStore(spark, folder), log)) == want
    assert len(ManifestStore(spark, folder).commits) == 4
    manifest = ManifestStore(spark, folder).manifest()
    assert manifest.columns == list(mf.MANIFEST_COLUMNS) and manifest.count() == 42
    assert decided(manifest) == {("1", "keep", None), ("2", "relabel", "dog")}
    assert all(p.read_bytes() == content for p, content in before.items())
    assert max(len(c["buckets"]) for c in store.commits[1:]) <= 2


def test_stored_manifest_ends_like_one_review(spark, small_dir, tmp_path):
    folder = f"file:{tmp_path}/store"
    assert_same(manifests.update_stored_manifest(spark, small_dir, folder), small_dir, manifests.UPDATE_STORED_MANIFEST_SQL)
    rows = lambda df: sorted(map(repr, df.select(*review.TAG_BATCH_COLUMNS).collect()))
    assert rows(ManifestStore(spark, folder).manifest()) == rows(review.tag_batch(spark, small_dir))


def test_empty_manifest_can_be_stored(spark, tmp_path):
    store = ManifestStore(spark, f"file:{tmp_path}/store").create(mf.build_manifest(flags(spark, []), "a"))
    log = spark.createDataFrame([(1, "train", "1", None, "keep", None, "ann", day(1), day(1))], LOG)
    assert [(c["decisions"], c["matched"]) for c in manifests.apply_daily_decisions(store, log)] == [(1, 0)]
    assert store.manifest().count() == 0


def test_datasets_have_folders_of_their_own(spark, small_dir, tmp_path):
    report = manifests.compare_datasets(spark, {"x": small_dir}, f"file:{tmp_path}")
    assert_same(report.where("dataset = 'x'").drop("dataset"), small_dir, review.CLEANING_SUMMARY_SQL, digits=6)
    assert (tmp_path / "comparison.csv").read_text().count("\n") == 7
    assert {p.name for p in (tmp_path / "x").iterdir() if p.suffix == ".txt"} <= {"removals_train.txt", "removals_val.txt"}


def test_totals_grow_with_new_runs_only(spark, tmp_path):
    runs = [(1, "a"), (2, "b"), (3, "c"), (4, "d")]
    found = {1: range(0), 2: range(300), 3: range(200, 1200), 4: range(100)}
    reports = spark.createDataFrame([(run, f"v{i}") for run, ids in found.items() for i in ids] + [(2, "v0")], "run long, test_image string")
    given = spark.createDataFrame(runs, "run long, label string")
    leaks.leak_totals(given.where("run < 3"), reports, f"file:{tmp_path}/runs")
    for _ in range(2):
        totals = leaks.leak_totals(given, reports, f"file:{tmp_path}/runs").orderBy("run").collect()
        assert [(r.run, r.label, r.pairs) for r in totals] == [(1, "a", 0), (2, "b", 301), (3, "c", 1000), (4, "d", 100)]
        assert [r.leaked_so_far for r in totals] == pytest.approx([0, 300, 1200, 1200], rel=0.03)
    assert run_totals.running_totals(spark, f"file:{tmp_path}/runs").count() == 4


def test_confusions_are_counted_once(spark, small_dir, tmp_path):
    rows = [("1", "a", ["b", "a"]), ("1", "a", ["b", "a"]), ("2", "a", ["b"]), ("3", "a", ["c"]), ("4", "a", ["d"]), ("5", "a", ["a"]), ("6", "e", ["e"]), ("7", None, ["e"]), ("8", "a", []), ("9", "a", None), ("10", "a", [None, "b"])]
    given = spark.createDataFrame(rows, "image_id string, label string, ranked array<string>")
    assert {tuple(map(str, r)) for r in sampling.confusions(given, most=2).collect()} == {("a", "5", "4", "['b', 'c']", "[2, 1]"), ("e", "1", "0", "[]", "[]")}
    assert_same(noise.learn_class_neighbours(spark, small_dir, f"file:{tmp_path}"), small_dir, noise.LEARN_CLASS_NEIGHBOURS_SQL)
    learned = spark.read.parquet(f"file:{tmp_path}/class_neighbours.parquet")
    noisy = sampling.inject_neighbor_noise(noise.train_samples(spark, small_dir), learned, rate=1.0)
    wrong = noisy.join(learned, F.col("original_label") == learned["label"]).where(~F.array_contains("neighbours", noisy["label"]))
    assert wrong.count() == 0
