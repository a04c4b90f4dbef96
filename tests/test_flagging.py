import os

import numpy as np
import pytest
from oracle import assert_same
from pyspark.sql import functions as F

from cleanroom.operators import class_fit, consensus
from cleanroom.operators import fingerprints as fp
from cleanroom.operators import manifest as mf
from cleanroom.plans import flagging, noise, review
from cleanroom.sources.exports import quarantine_flags, read_flag_export


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_flagged_mislabels_match_sql_and_read_back(spark, folder, tmp_out):
    found = flagging.flag_mislabels(spark, folder, tmp_out)
    assert_same(found, folder, flagging.FLAG_MISLABELS_SQL, digits=6)
    good, bad = quarantine_flags(read_flag_export(spark, f"{tmp_out}/mislabels.csv"))
    assert bad.isEmpty() and {r.issue_type for r in good.collect()} <= {"mislabel"}
    pairs = lambda df: sorted(map(tuple, df.select("image_path", "split", "label", "suggested_label").collect()))
    assert pairs(good) == pairs(found)


def _by_hand(rows):
    """The same rule for ``path, split, label, vector`` rows, one file at a time."""
    out = {}
    for path, split, label, vector in rows:
        if label is None or not np.any(vector):
            continue
        unit = np.array(vector) / np.linalg.norm(vector)
        cosines = {}
        for other in {row[2] for row in rows} - {None}:
            members = [v / np.linalg.norm(v) for p, s, o, v in rows if o == other and s == "train" and p != path and np.any(v) and len(v) == len(vector)]
            centre = np.mean(members, axis=0) if members else np.zeros(len(vector))
            if np.linalg.norm(centre) >= 1e-9:
                cosines[other] = round(float(unit @ centre / np.linalg.norm(centre)), 9)
        if label in cosines:
            best = min(cosines, key=lambda o: (-cosines[o], o != label, o))
            if best != label:
                out[path] = (best, cosines[label], cosines[best])
    return out


@pytest.mark.parametrize("centre_bytes", [1, 1 << 20])
def test_better_classes_equal_a_loop_over_files(spark, tmp_out, centre_bytes):
    random = np.random.default_rng(5)
    rows = [(f"p{i}", "val" if i % 4 == 0 else "train", "abcde"[i % 5], random.integers(-3, 4, 3).astype(float).tolist()) for i in range(120)]
    rows += [
        ("alone", "train", "only one", [1.0, 0.0, 0.0]),
        ("no label", "train", None, [1.0, 0.0, 0.0]),
        ("no centre", "val", "opposites", [1.0, 0.0, 0.0]),
        ("left", "train", "opposites", [0.0, 2.0, 0.0]),
        ("right", "train", "opposites", [0.0, -1.0, 0.0]),
        ("wide", "train", "a", [1.0, 0.0, 0.0, 1.0]),
        ("empty label", "train", "", [3.0, 1.0, 0.0]),
        ("zeros", "val", "a", [0.0, 0.0, 0.0]),
    ]
    table = spark.createDataFrame(rows, "image_path string, split string, label string, embedding array<float>")
    found = class_fit.better_classes(fp.normalize_vectors(table), table.select("image_path", "label"), f"{tmp_out}/compared", centre_bytes=centre_bytes).collect()
    got = {r.image_path: (r.suggested_label, round(r.own_similarity, 9), round(r.suggested_similarity, 9)) for r in found}
    want = _by_hand(rows)
    assert got.keys() == want.keys() and len(got) > 20 and {"left", "right"} <= got.keys()
    for path, (label, own, suggested) in want.items():
        assert got[path][0] == label and got[path][1:] == pytest.approx((own, suggested), abs=2e-7)


def test_no_files_no_mislabels(spark, tmp_out):
    units = spark.createDataFrame([], "image_path string, split string, unit array<double>")
    labels = spark.createDataFrame([], "image_path string, label string")
    assert class_fit.better_classes(units, labels, f"{tmp_out}/compared").isEmpty()


def test_settled_reviews_match_sql_and_apply(spark, folder, tmp_out):
    files = flagging.settle_cross_reviews(spark, folder, tmp_out)
    assert_same(files, folder, flagging.SETTLE_CROSS_REVIEWS_SQL)
    decisions = spark.read.parquet(f"{tmp_out}/settled")
    assert decisions.count() == files.where("settled").count()
    applied = mf.tag_batch(review.manifest(spark, folder), decisions).where("_matched")
    settled = {(r.split, r.image_id): (r.action, r.new_label) for r in files.where("settled").collect()}
    assert all((r.user_action, r.new_label) == settled[r.split, r.image_id] for r in applied.collect())
    undecided = spark.read.option("header", True).csv(f"{tmp_out}/unsettled.csv").select("split", "image_id").distinct()
    assert undecided.count() == files.where("NOT settled").count()


def test_verdicts_by_hand(spark):
    # Made-up reviews: file, reviewer, day, action, new label.
    reviews = [
        ("agreed", "a", 1, " Keep", None), ("agreed", "b", 1, "keep", "left over"), ("agreed", "c", 1, "remove", None),
        ("tie", "a", 1, "keep", None), ("tie", "b", 1, "keep", None), ("tie", "c", 1, "remove", None), ("tie", "d", 1, "remove", None),
        ("labels", "a", 1, "relabel", "x"), ("labels", "b", 1, "relabel", "x "), ("labels", "c", 1, "relabel", "X"),
        ("taken back", "a", 1, "keep", None), ("taken back", "b", 1, "keep", None), ("taken back", "b", 2, "skip", None),
        ("none", "a", 1, "relabel", " "), ("none", "b", 1, None, None),
    ]
    rows = [(i, "val", f, ["keep", "odd"], action, label, who, day, day) for i, (f, who, day, action, label) in enumerate(reviews)]
    log = spark.createDataFrame(rows, "decision_id long, split string, image_id string, tags array<string>, action string, new_label string, reviewer string, review_date int, logged_at int")
    files = consensus.settle_verdicts(consensus.reviewer_verdicts(log.union(log))).collect()
    assert {r.image_id: (r.reviewers, r.votes, r.settled, r.action, r.new_label, r.tags) for r in files} == {
        "agreed": (3, 2, True, "keep", None, ["keep"]),
        "tie": (4, 2, False, None, None, None),
        "labels": (3, 2, True, "relabel", "x", ["keep"]),
        "taken back": (1, 1, False, None, None, None),
        "none": (0, 0, False, None, None, None),
    }


def test_noise_experiments_keep_their_laws(spark, folder, tmp_out):
    labels = noise.noise_experiment_labels(spark, folder, tmp_out).toPandas()
    n = noise.train_samples(spark, folder).count()
    tables = {name: rows.set_index("image_path").sort_index() for name, rows in labels.groupby("experiment")}
    assert tables.keys() == noise.EXPERIMENTS.keys() and {len(t) for t in tables.values()} == {n}
    for name, (rate, share) in noise.EXPERIMENTS.items():
        t = tables[name]
        assert t.noisy.sum() == int(n * rate) and t.restored.sum() == int(int(n * rate) * share)
        assert ((t.label != t.original_label) == (t.noisy & ~t.restored)).all()
        if share:
            partner = tables[name.removesuffix("_cleaned")]
            assert (t.noisy == partner.noisy).all() and ((t.label != partner.label) == t.restored).all()
    changed = spark.read.parquet(f"{tmp_out}/noise_manifests").groupBy("experiment").agg(F.count("*").alias("n")).collect()
    assert {r.experiment: r.n for r in changed} == {name: (t.label != t.original_label).sum() for name, t in tables.items() if name != "clean"}
