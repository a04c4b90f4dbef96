from cleanroom.operators import sampling as smp


def _samples(spark, n, parts):
    rows = [(f"train/c{i % 7}/{i}.png", str(i), f"c{i % 7}") for i in range(n)]
    return spark.createDataFrame(rows, "image_path string, image_id string, label string").repartition(parts)


def test_exact_count_truncates_in_double():
    assert smp.exact_count(100, 0.29) == 28
    assert smp.exact_count(100, 0.2) == 20
    assert smp.exact_count(0, 0.5) == 0


def test_exact_sample_size_and_partition_independence(spark):
    for n, k in ((1, 0), (1, 1), (37, 7), (500, 123)):
        picks = []
        for parts in (1, 5):
            out = smp.exact_sample(_samples(spark, n, parts), "image_path", k, 42, "s", "hit")
            picks.append({r.image_path for r in out.where("hit").collect()})
            assert out.count() == n
        assert len(picks[0]) == k and picks[0] == picks[1]


def test_label_noise_restore_and_manifest(spark):
    classes = spark.createDataFrame([(f"c{i}",) for i in range(7)], "label string")
    samples = _samples(spark, 100, 3).union(
        spark.createDataFrame([("train/odd/x.png", "x", "not_a_class")], "image_path string, image_id string, label string")
    )
    noisy = smp.inject_label_noise(samples, classes, 0.20, 42)
    rows = noisy.collect()
    flipped = [r for r in rows if r.noisy]
    assert len(rows) == 101 and len(flipped) == 20
    assert all(r.label != r.original_label and r.label.startswith("c") for r in flipped)
    assert all(r.label == r.original_label for r in rows if not r.noisy)
    again = {r.image_path: r.label for r in smp.inject_label_noise(samples.repartition(7), classes, 0.20, 42).collect()}
    assert again == {r.image_path: r.label for r in rows}
    restored = smp.restore_labels(noisy, 0.80, 42)
    got = restored.collect()
    assert sum(r.restored for r in got) == 16 and len(got) == 101
    manifest = smp.noise_manifest(restored, "uniform", 0.2, 42).collect()
    assert len(manifest) == 4 and {m.reason for m in manifest} == {"injected_noise"}


def test_neighbor_noise_draws_from_neighbours(spark):
    nb = spark.createDataFrame(
        [("c0", ["c1", "c2"]), ("c1", ["c1"]), ("c2", []), ("c3", ["c3", "c4"]), ("c4", ["c0"]), ("c5", ["c6"]), ("c6", ["c5", None])],
        "label string, neighbours array<string>",
    )
    out = smp.inject_neighbor_noise(_samples(spark, 140, 4), nb, 0.25, 42).collect()
    allowed = {"c0": {"c1", "c2"}, "c3": {"c4"}, "c4": {"c0"}, "c5": {"c6"}, "c6": {"c5"}}
    assert {r.original_label for r in out} == set(allowed)
    flipped = [r for r in out if r.noisy]
    assert len(flipped) == int(len(out) * 0.25)
    assert all(r.label in allowed[r.original_label] for r in flipped)
