"""Hashes of several widths against comparing every pair."""

import random

import pytest
from pyspark.sql import functions as F

from cleanroom.operators import skew, wide_hashes

ROWS = "image_path string, split string, hash array<long>"


def words(value, bits):
    """``value`` as signed 64-bit integers, lowest bits first."""
    parts = [value >> 64 * i & (1 << 64) - 1 for i in range(-(-bits // 64))]
    return [p - (1 << 64) if p >> 63 else p for p in parts]


@pytest.mark.parametrize("bits, threshold", [(256, 20), (256, 0), (64, 5), (100, 7), (1024, 60)])
def test_wide_hash_leaks_equal_brute_force(spark, bits, threshold):
    """Copies with up to a few more changed bits than allowed, and nearly blank hashes that share most blocks."""
    rng, values = random.Random(bits + threshold), []
    for group in range(12):
        base = rng.getrandbits(bits) if group else 0
        for _ in range(8):
            changed = rng.sample(range(bits), rng.choice([0, threshold // 2, threshold, threshold + 1]))
            values.append(base ^ sum(1 << b for b in changed))
    rows = [(f"{'val' if i % 2 else 'train'}/{i}.png", None, value) for i, value in enumerate(values)]
    want = {}
    for train, _, a in rows[::2]:
        for val, _, b in rows[1::2]:
            distance = (a ^ b).bit_count()
            if distance <= threshold:
                want[train, val] = (distance, 1 - distance / bits, "near_duplicate" if distance else "exact_duplicate")
    odd = [("val/a.png", None, None), ("val/b.png", None, []), ("val/c.png", None, [None] * len(words(0, bits))), ("val/d.png", None, [0] * 99)]
    given = [(path, split, words(value, bits)) for path, split, value in rows]
    found = wide_hashes.wide_hash_leaks(spark.createDataFrame([*given, *given[:3], *odd], ROWS), threshold, bits).collect()
    assert len(found) == len(want)
    assert {(r.train_image, r.test_image): (r.hamming_distance, r.similarity, r.leak_type) for r in found} == want


def test_thresholds_out_of_range_are_refused(spark):
    with pytest.raises(ValueError):
        wide_hashes.choose_blocks(256, 61, 10)
    for bits, threshold in ((256, 20), (64, 5), (1024, 60), (1024, 3)):
        blocks, r = wide_hashes.choose_blocks(bits, threshold, 10**6)
        assert sum(width for *_, width in blocks) == bits and len(blocks) == threshold + r


def test_pairs_are_tested_before_they_are_shuffled(spark):
    """Pairs of small blocks that fail the test never leave the join, and no pair that passes is lost."""
    left = spark.range(300).select(F.lit(1).alias("k"), F.col("id").alias("a"))
    right = spark.range(300).select(F.lit(1).alias("k"), F.col("id").alias("b"))
    for blocks, most in ((1024, 300 * 8), (2, 300 * 300)):
        found = {(r.a, r.b) for r in skew.spread_join(left, right, ["k"], blocks, lambda x, y: x["a"] == y["b"]).collect()}
        assert {(i, i) for i in range(300)} <= found and len(found) <= most
