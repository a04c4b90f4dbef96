import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cleanroom.operators import fingerprints as fp
from cleanroom.operators import leaks as ops
from cleanroom.operators.nearest import nearest_training_vectors

FILES = "image_path string, split string, content binary"


def test_exact_leaks_keeps_greatest_train_partner_and_skips_null(spark):
    blank = b"\x00" * 4
    rows = [
        ("train/a/1.png", "train", blank),
        ("train/b/2.png", "train", blank),
        ("train/c/3.png", None, b"xyz"),
        ("val/4.png", "val", blank),
        ("val/5.png", None, blank),
        ("val/6.png", "val", None),
        ("train/d/7.png", "train", None),
        ("val/8.png", "val", b"other"),
        ("val/4.png", "val", blank),  # a listing repeat
    ]
    df = spark.createDataFrame(rows, FILES)
    got = {(r.train_image, r.test_image) for r in ops.exact_leaks(fp.content_digests(df)).collect()}
    assert got == {("train/b/2.png", "val/4.png"), ("train/b/2.png", "val/5.png")}
    pairs = ops.exact_leaks(fp.content_digests(df), all_pairs=True).collect()
    assert len(pairs) == 4
    assert {r.method for r in pairs} == {"md5_exact"} and {r.similarity for r in pairs} == {1.0}


def test_exact_leaks_hot_digest_spreads_without_losing_pairs(spark):
    hot = b"blank"
    rows = [(f"train/x/{i}.png", "train", hot) for i in range(50)]
    rows += [(f"val/{i}.png", "val", hot) for i in range(5000)]
    df = spark.createDataFrame(rows, FILES)
    from cleanroom.operators.skew import spread_join

    d = fp.content_digests(df)
    train = d.where("split = 'train'").select("digest", F.col("image_path").alias("t"))
    test = d.where("split = 'val'").select("digest", F.col("image_path").alias("v"))
    assert spread_join(test, train, ["digest"], blocks=64).count() == 50 * 5000
    got = ops.exact_leaks(d).collect()
    assert len(got) == 5000 and {r.train_image for r in got} == {"train/x/9.png"}


def _brute_hamming(train, test, t):
    out = set()
    for tp, th in train:
        for vp, vh in test:
            d = bin((th ^ vh) & (2**64 - 1)).count("1")
            if d <= t:
                out.add((tp, vp, d))
    return out


def _signed(x):
    return x - 2**64 if x >= 2**63 else x


@pytest.mark.parametrize("threshold", [0, 3, 5])
def test_hamming_leaks_equal_brute_force(spark, threshold):
    rng = random.Random(7)
    base = [_signed(rng.getrandbits(64)) for _ in range(40)] + [0, -1, -(2**63)]
    train = [(f"train/c/{i}.png", h) for i, h in enumerate(base)]
    test = []
    for i, h in enumerate(base):
        flips = rng.sample(range(64), rng.randint(0, 8))
        v = h & (2**64 - 1)
        for b in flips:
            v ^= 1 << b
        test.append((f"val/{i}.png", _signed(v)))
    test.append(("val/blank.png", 0))
    test.append(("val/signbit.png", _signed(1 << 63)))
    rows = [(p, "train", h) for p, h in train] + [(p, "val", h) for p, h in test] + [("val/none.png", "val", None)]
    df = spark.createDataFrame(rows, "image_path string, split string, phash long")
    got = {(r.train_image, r.test_image, r.hamming_distance) for r in ops.hamming_leaks(df, threshold).collect()}
    assert got == _brute_hamming(train, test, threshold)


def test_near_blank_hashes_share_blocks_without_losing_pairs(spark):
    """Thousands of different hashes with few set bits meet under the all-zero blocks."""
    values = [0] + [1 << i for i in range(64)] + [1 << i | 1 << j for i in range(64) for j in range(i)]
    rows = [(f"{'val' if i % 8 == 0 else 'train'}/{i}.png", None, _signed(h)) for i, h in enumerate(values)]
    df = spark.createDataFrame(rows, "image_path string, split string, phash long")
    h = np.array(values, dtype=np.uint64)
    val = np.arange(len(h)) % 8 == 0
    want = np.bincount(np.bitwise_count(h[val][:, None] ^ h[~val][None, :]).ravel(), minlength=4)[:4]
    got = {r.hamming_distance: r["count"] for r in ops.hamming_leaks(df, 3).groupBy("hamming_distance").count().collect()}
    assert got == {d: n for d, n in enumerate(want) if n}


def test_block_layout_covers_threshold():
    for t in range(0, 12):
        blocks, combos = ops.block_layout(t)
        assert sum(w for _, w in blocks) == 64
        m, r = len(blocks), len(combos[0])
        assert m - r == t


@pytest.mark.parametrize("block_bytes", [2048, 1 << 26], ids=["several_blocks", "one_block"])
def test_cosine_leaks_equal_numpy_top1(spark, block_bytes):
    rng = np.random.default_rng(3)
    train = rng.normal(size=(300, 16))
    test = rng.normal(size=(80, 16))
    test[:20] = train[:20] * rng.uniform(0.5, 3.0, size=(20, 1)) + rng.normal(scale=0.05, size=(20, 16))
    test[20] = train[5] * 2.0
    rows = [(f"train/c/{i:04d}.png", "train", [float(x) for x in v]) for i, v in enumerate(train)]
    rows += [(f"val/{i:04d}.png", "val", [float(x) for x in v]) for i, v in enumerate(test)]
    rows += [("val/zero.png", "val", [0.0] * 16), ("val/nan.png", "val", [float("nan")] * 16), ("val/null.png", "val", None)]
    df = spark.createDataFrame(rows, "image_path string, split string, embedding array<float>")
    vectors = fp.usable_vectors(df)
    got = {r.test_image: (r.train_image, r.similarity, r.leak_type) for r in ops.cosine_leaks(vectors, 0.95, block_bytes=block_bytes).collect()}
    a = np.array([np.array(r[2], dtype=np.float32) for r in rows[:300]], dtype=np.float64)
    b = np.array([np.array(r[2], dtype=np.float32) for r in rows[300:380]], dtype=np.float64)
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b /= np.linalg.norm(b, axis=1, keepdims=True)
    sims = b @ a.T
    want = {}
    for i in range(len(b)):
        j = int(np.argmax(np.round(sims[i], 9)))
        if sims[i, j] >= 0.95:
            want[f"val/{i:04d}.png"] = (f"train/c/{j:04d}.png", sims[i, j])
    assert set(got) == set(want)
    for k, (t, s) in want.items():
        assert got[k][0] == t and abs(got[k][1] - s) < 1e-9
        assert got[k][2] == ("near_duplicate" if s >= 0.99 else "semantic_duplicate")


def test_dedup_prefers_bytes_then_hash_then_features(spark):
    rows = [
        ("t", "v", "resnet50_features", 0.999, "near_duplicate", None),
        ("t", "v", "phash", 1.0, "exact_duplicate", 0),
        ("t", "v", "md5_exact", 1.0, "exact_duplicate", None),
        ("t", "w", "resnet50_features", 0.97, "semantic_duplicate", None),
        ("t", "w", "phash", 0.953125, "near_duplicate", 3),
    ]
    df = spark.createDataFrame(rows, "train_image string, test_image string, method string, similarity double, leak_type string, hamming_distance int")
    got = {r.test_image: r.method for r in ops.dedup_leak_pairs(df).collect()}
    assert got == {"v": "md5_exact", "w": "phash"}


def test_similarity_stats_interpolates_quartiles(spark):
    vals = [0.91, 0.95, 0.97, 1.0, 1.0]
    df = spark.createDataFrame([("t", f"v{i}", "m", v, "x", None) for i, v in enumerate(vals)], "train_image string, test_image string, method string, similarity double, leak_type string, hamming_distance int")
    r = ops.similarity_stats(df).first()
    assert r.n == 5 and abs(r.q1 - np.percentile(vals, 25)) < 1e-12 and abs(r.median - 0.97) < 1e-12
    assert abs(r.std - np.std(vals, ddof=1)) < 1e-12


def test_similarity_joins_plan_no_nested_loops(spark, small_dir):
    from cleanroom.plans import leaks as plans

    for df in (plans.exact_leaks(spark, small_dir), plans.hamming_leaks(spark, small_dir)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_leaking_files_equal_the_report_tests(spark, small_dir):
    import os

    from cleanroom.plans import leaks as plans

    for root in (small_dir, os.path.join(os.environ["TEST_DATA_DIR"], "odd")):
        want = {r.test_image for r in plans.leaks_report(spark, root).select("test_image").distinct().collect()}
        got = {r.test_image for r in plans.leaking_tests(spark, root).collect()}
        assert got == want and got


def test_rank_top_k_matches_full_rank(spark):
    rows = [("t%d" % (i % 3), "v%d" % i, "phash", 1.0 - (i % 7) / 64, "near_duplicate", i % 7) for i in range(40)]
    df = spark.createDataFrame(rows, "train_image string, test_image string, method string, similarity double, leak_type string, hamming_distance int")
    full = [tuple(r) for r in ops.rank_leaks(df).orderBy("rank").collect()]
    top = [tuple(r) for r in ops.rank_leaks(df, top=10).orderBy("rank").collect()]
    assert top == full[:10] and [r[0] for r in full] == list(range(1, 41))


def test_approximate_cosine_reports_only_exact_pairs_with_high_recall(spark):
    rng = np.random.default_rng(11)
    train = rng.normal(size=(400, 32))
    test = rng.normal(size=(100, 32))
    test[:60] = train[:60] + rng.normal(scale=0.05, size=(60, 32))
    rows = [(f"train/c/{i:04d}.png", "train", [float(x) for x in v]) for i, v in enumerate(train)]
    rows += [(f"val/{i:04d}.png", "val", [float(x) for x in v]) for i, v in enumerate(test)]
    table = spark.createDataFrame(rows, "image_path string, split string, embedding array<float>")
    units = fp.normalize_vectors(table)
    exact = {(r.train_image, r.test_image): r.similarity for r in ops.cosine_leaks(fp.usable_vectors(table), 0.95).collect()}
    approx = {(r.train_image, r.test_image): r.similarity for r in ops.cosine_leaks_approx(units, 0.95).collect()}
    assert len(exact) >= 55
    assert all(k in exact and abs(approx[k] - exact[k]) < 1e-9 for k in approx)
    assert len(approx) >= 0.9 * len(exact)


def test_approximate_counts_and_quartiles_within_bounds(spark, small_dir):
    import os

    from cleanroom.plans import leaks as plans

    for root in (small_dir, os.path.join(os.environ["TEST_DATA_DIR"], "odd")):
        u = plans.union_leaks(spark, root)
        exact = {
            r.method: (r.n, r.d)
            for r in u.groupBy("method").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("test_image").alias("d")).collect()
        }
        for r in plans.approx_leaked_val_count(spark, root).collect():
            n, d = exact[r.method]
            assert r.pairs == n and abs(r.estimate - d) <= (2 if d < 40 else 0.05 * d)
        sims = {m: sorted(x.similarity for x in u.where(F.col("method") == m).collect()) for m in exact}
        for r in plans.similarity_quantiles_approx(spark, root).collect():
            s = sims[r.method]
            assert r.n == len(s)
            for p, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
                below, upto = sum(x < v for x in s), sum(x <= v for x in s)
                assert v in s and below - 0.01 * len(s) <= p * len(s) <= upto + 0.01 * len(s)


@pytest.mark.parametrize("least", [0.9, 0.99])
def test_skipped_regions_hold_no_partner(spark, caplog, least):
    """Groups of similar vectors of two widths: far regions are skipped, and the result equals comparing all pairs."""
    rng = np.random.default_rng(8)
    rows = []
    for width, n in ((24, 1500), (16, 200)):
        centres = rng.normal(size=(12, width))
        for i in range(n):
            vector = centres[i % 12] + rng.normal(scale=rng.choice([0.02, 0.2, 0.6]), size=width)
            rows.append((f"{width}/{i:04}", "val" if i // 12 % 3 else "train", vector.tolist()))
    vectors = spark.createDataFrame(rows, "image_path string, split string, embedding array<double>")
    caplog.set_level("INFO", "cleanroom.operators.nearest")
    found = nearest_training_vectors(vectors, least, block_bytes=4000, pivots=40)
    want = {}
    for width in (24, 16):
        unit = {path: np.array(v) / np.linalg.norm(v) for path, _, v in rows if len(v) == width}
        train = sorted(path for path, split, _ in rows if split == "train" and path in unit)
        matrix = np.array([unit[path] for path in train])
        for path, split, _ in rows:
            if split == "val" and path in unit:
                scores = matrix @ unit[path]
                if scores.max() >= least:
                    want[path] = (train[int(np.round(scores, 9).argmax())], round(float(scores.max()), 6))
    assert want and {r.test_image: (r.train_image, round(r.similarity, 6)) for r in found.collect()} == want
    assert float(caplog.messages[-1].split("; ")[1].split("%")[0]) < 40


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_packed_rows_are_never_broadcast(spark):
    """Exploded and packed rows look small to Spark's estimates; joins must shuffle them all the same."""
    from cleanroom.operators.skew import spread_join

    left = spark.range(100).selectExpr("id AS a", "explode(sequence(0, 9)) AS k")
    right = spark.range(100).selectExpr("id AS b", "explode(sequence(0, 9)) AS k")
    pairs = spread_join(left, right, ["k"])
    assert "Broadcast" not in _plan(pairs)
    assert pairs.count() == 10 * 100 * 100


def test_hashes_are_never_broadcast_when_partners_are_counted(spark):
    """Hashes look small to Spark's estimates, as a range does here; the other tables look large."""
    from cleanroom.operators.leaks import leaking_test_files, partner_counts

    hashes = spark.range(40).selectExpr("CAST(id AS string) AS image_path", "IF(id % 4 = 0, 'val', 'train') AS split", "id DIV 4 AS phash")
    digests = spark.createDataFrame([("0", "val", "a"), ("1", "train", "a")], "image_path string, split string, digest string")
    vectors = spark.createDataFrame([("4", "val", [1.0, 2.0]), ("5", "train", [1.0, 2.0])], "image_path string, split string, embedding array<double>")
    counts, files = partner_counts(digests, hashes, vectors), leaking_test_files(digests, hashes, vectors)
    assert "Broadcast" not in _plan(counts) and "Broadcast" not in _plan(files)
    assert counts.where("method = 'phash'").agg(F.sum("found")).first()[0] == 10 * 30 and files.count() == 10


def test_digests_are_never_broadcast(spark):
    """Digests look small to Spark's estimates, as a range does here."""
    digests = spark.range(40).selectExpr("CAST(id AS string) AS image_path", "IF(id % 4 = 0, 'val', 'train') AS split", "CAST(id DIV 4 AS string) AS digest")
    found = ops.exact_leaks(digests)
    assert "Broadcast" not in _plan(found)
    assert {(r.train_image, r.test_image) for r in found.collect()} == {(str(max(str(i + n) for n in (1, 2, 3))), str(i)) for i in range(0, 40, 4)}


def test_signatures_grow_with_the_training_split():
    """Few vectors keep 16 bits; more bits keep chance meetings rare, and more tables keep the misses at 2%."""
    assert ops.signature_layout(5_000, 0.95) == (20, 16)
    tables, bits = ops.signature_layout(3_000_000, 0.95)
    assert bits == 18
    assert (1 - (1 - np.arccos(0.95) / np.pi) ** bits) ** tables <= 0.02


def test_chance_meetings_never_fetch_vectors(spark):
    """With one-bit signatures nearly all pairs meet; only the close one goes on to the exact comparison."""
    rng = np.random.default_rng(3)
    units = rng.standard_normal((60, 64))
    units[59] = units[0] + 0.01  # made-up near copy of the first vector
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    rows = [(f"f{i:02}", "train" if i < 40 else "val", u.tolist()) for i, u in enumerate(units)]
    df = spark.createDataFrame(rows, "image_path string, split string, unit array<double>")
    found = ops.cosine_leaks_approx(df, 0.95, tables=8, bits=1).collect()
    assert [(r.train_image, r.test_image) for r in found] == [("f00", "f59")]
