import pytest

from cleanroom.operators.triage import triage

ROWS = "issue_type string, confidence double, tags array<string>, chosen_action string"


@pytest.mark.parametrize(
    "flag, tag, action",
    [
        (("mislabel", 0.95, ["mislabel_confirmed"], None), "mislabel_confirmed", "relabel"),
        (("mislabel", 0.9, ["mislabel_confirmed"], None), None, None),
        (("mislabel", None, ["mislabel_confirmed"], None), None, None),
        (("mislabel", float("nan"), ["mislabel_confirmed"], None), None, None),
        (("mislabel", 0.95, ["mislabel_uncertain"], "remove"), "mislabel_uncertain", None),
        (("mislabel", 0.95, ["mislabel_uncertain", "mislabel_confirmed"], None), "mislabel_confirmed", "relabel"),
        (("outlier", 0.5, ["outlier_valid"], "remove"), "outlier_valid", "keep"),
        (("outlier", 0.5, ["outlier_odd", None, "outlier_invalid"], None), "outlier_invalid", "remove"),
        (("outlier", 0.5, ["OUTLIER_VALID", " outlier_valid"], None), None, None),
        (("duplicate", 0.5, ["duplicate_exact"], None), "duplicate_exact", "remove"),
        (("duplicate", None, ["duplicate_near"], None), "duplicate_near", "remove"),
        (("quality", 0.5, ["low_quality_blur", "low_quality_corrupt"], "keep"), "low_quality_corrupt", "remove"),
        (("quality", 0.5, ["low_quality_blur"], "keep"), "low_quality_blur", "keep"),
        (("quality", 0.5, ["low_quality_blur"], "relabel"), "low_quality_blur", None),
        (("quality", 0.5, ["outlier_valid"], "keep"), None, None),
        (("duplicate", 0.5, [], None), None, None),
        (("duplicate", 0.5, None, None), None, None),
        (("other", 0.5, ["duplicate_exact"], None), None, None),
    ],
)
def test_rule_table(spark, flag, tag, action):
    got = triage(spark.createDataFrame([flag], ROWS)).first()
    assert (got.tag, got.action) == (tag, action)


def test_confirmed_mislabels_can_be_removed(spark):
    flags = spark.createDataFrame([("mislabel", 0.95, ["mislabel_confirmed"], None)], ROWS)
    assert triage(flags, "remove").first().action == "remove"


def test_review_queue_pages_and_confidence_order(spark):
    from cleanroom.operators import manifest as mf
    from cleanroom.plans.artifacts import report_name

    rows = [(str(i), f"p{i}", "mislabel", (i % 10) / 10, "r", "c", None) for i in range(120)]
    m = spark.createDataFrame(rows, "image_id string, image_path string, vl_flag_type string, vl_confidence double, vl_reason string, original_label string, vl_suggested_label string")
    page1 = mf.review_queue(m, page=1, size=50).collect()
    assert [r.pos for r in page1] == list(range(51, 101))
    assert page1[0].image_id == sorted(str(i) for i in range(120))[50]
    top = mf.review_queue(m, size=5, by="confidence").collect()
    assert [r.confidence for r in top] == [0.9] * 5
    assert report_name("audit", "manifest", 2) == "audit_manifest_v2.csv" and report_name("a", "leaks") == "a_leaks.csv"


def test_reviewer_diff(spark):
    import datetime as dt

    from cleanroom.operators import manifest as mf

    t = dt.datetime(2026, 3, 2)
    rows = [
        (1, "train", "1", None, "keep", None, "ann", t, t),
        (2, "train", "1", None, "Keep", None, "bob", t, t),
        (3, "train", "2", None, "remove", None, "ann", t, t),
        (4, "train", "2", None, "relabel", "cat", "bob", t, t),
        (5, "val", "3", None, "remove", None, "ann", t, t),
        (6, "val", "4", None, "keep", None, "bob", t, t),
    ]
    log = spark.createDataFrame(rows, "decision_id long, split string, image_id string, tags array<string>, action string, new_label string, reviewer string, review_date timestamp_ntz, logged_at timestamp_ntz")
    got = {r.image_id: r.status for r in mf.reviewer_diff(log, "ann", "bob").collect()}
    assert got == {"1": "agreeing", "2": "conflicting", "3": "dropped", "4": "added"}
