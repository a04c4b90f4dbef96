"""Leaks by perceptual hashes of any width.

A hash is an array of 64-bit words.  Two hashes that differ in at most ``t`` bits,
cut into ``t + r`` blocks, agree on ``r`` whole blocks at least.  So each hash is
looked up by every choice of ``r`` of its blocks, an equi-join, and the pairs that
meet are counted out exactly.  Blocks lie within one word, so all of this is plain
arithmetic on longs.
"""

from __future__ import annotations

import itertools
import math
from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cleanroom.functions.splits import VAL, resolve_split
from cleanroom.functions.vocab import METHOD_PHASH
from cleanroom.operators.leaks import hamming_type, leak_rows
from cleanroom.operators.skew import packed, spread_join, unpacked

#: Bits that may differ at most: the blocks' agreement is kept in one long.
MAX_THRESHOLD = 60


def word_blocks(bits: int, count: int) -> list[tuple[int, int, int]]:
    """``count`` blocks of nearly equal width as (word, offset, width), none across two words."""
    words = -(-bits // 64)
    sizes = [min(64, bits - 64 * word) for word in range(words)]
    # Each further block goes to the word whose blocks are widest.
    shares = [1] * words
    for _ in range(count - words):
        widest = max(range(words), key=lambda w: sizes[w] / shares[w])
        shares[widest] += 1
    blocks = []
    for word, (size, share) in enumerate(zip(sizes, shares, strict=True)):
        edges = [size * i // share for i in range(share + 1)]
        blocks += [(word, a, b - a) for a, b in itertools.pairwise(edges)]
    return blocks


def choose_blocks(bits: int, threshold: int, hashes: int) -> tuple[list[tuple[int, int, int]], int]:
    """The blocks, and how many of them make a key, with the least keys and chance meetings together for ``hashes`` values."""
    if not 0 <= threshold < min(bits, MAX_THRESHOLD + 1):
        raise ValueError(f"threshold must be at least 0, at most {MAX_THRESHOLD} and below {bits}")
    words = -(-bits // 64)

    def cost(r: int) -> float:
        return math.comb(threshold + r, r) * (1 + hashes / 2.0 ** (bits * r / (threshold + r)))

    most = min(62, bits) - threshold
    r = min(range(min(most, max(1, words - threshold)), most + 1), key=cost)
    return word_blocks(bits, threshold + r), r


def _block(value: str, word: int, offset: int, width: int) -> str:
    shifted = f"shiftrightunsigned({value}[{word}], {offset})"
    return shifted if width == 64 else f"({shifted} & {(1 << width) - 1}L)"


def wide_hash_pairs(left: DataFrame, right: DataFrame, threshold: int, bits: int) -> DataFrame:
    """``h_left, h_right, distance`` of the distinct hashes ``h`` of both sides that differ in at most ``threshold`` bits."""
    blocks, r = choose_blocks(bits, threshold, right.agg(F.approx_count_distinct("h")).first()[0])
    choices = list(itertools.combinations(range(len(blocks)), r))
    keys = ", ".join(f"named_struct('k', {k}, 'v', xxhash64({', '.join(_block('h', *blocks[b]) for b in choice)}))" for k, choice in enumerate(choices))
    words = range(-(-bits // 64))
    apart = lambda a, b: reduce(add, [F.bit_count(a["h_left"][w].bitwiseXOR(b["h_right"][w])) for w in words])
    left, right = left.selectExpr("h AS h_left", f"inline(array({keys}))"), right.selectExpr("h AS h_right", f"inline(array({keys}))")
    met = spread_join(left, right, ["k", "v"], wanted=lambda a, b: apart(a, b) <= threshold)
    differing = met.selectExpr("*", f"array({', '.join(f'h_left[{w}] ^ h_right[{w}]' for w in words)}) AS x")
    counted = differing.selectExpr("*", f"CAST({' + '.join(f'bit_count(x[{w}])' for w in words)} AS INT) AS distance").where(f"distance <= {threshold}")
    # A pair meets at every choice of blocks that agree; it counts at the first, which has the lowest of them.
    agree = " | ".join(f"IF({_block('x', *block)} = 0, {1 << i}L, 0L)" for i, block in enumerate(blocks))
    own = F.element_at(F.lit([sum(1 << b for b in choice) for choice in choices]), F.col("k") + 1)
    below = F.element_at(F.lit([(1 << (max(choice) + 1)) - 1 for choice in choices]), F.col("k") + 1)
    return counted.selectExpr("*", f"{agree} AS agree").where(F.col("agree").bitwiseAND(below) == own).select("h_left", "h_right", "distance")


def wide_hash_leaks(hashes: DataFrame, threshold: int = 20, bits: int = 256) -> DataFrame:
    """Every (train, val) pair of paths whose hashes differ in at most ``threshold`` bits.

    ``hashes`` has ``image_path, split, hash``; a hash is an array of longs that hold
    ``bits`` bits together.  Files without a hash, or with one of another width, match
    nothing; a path that is listed twice counts once.  Equal hashes are compared once,
    and their files attached afterwards.
    """
    usable = hashes.where((F.size("hash") == -(-bits // 64)) & ~F.exists("hash", lambda word: word.isNull()))
    files = usable.select("image_path", resolve_split(F.col("split"), F.col("image_path")).alias("split"), F.col("hash").alias("h")).dropDuplicates(["image_path"])
    train = files.where(F.col("split") != VAL).select(F.col("h").alias("h_left"), F.col("image_path").alias("train_image"))
    test = files.where(F.col("split") == VAL).select(F.col("h").alias("h_right"), F.col("image_path").alias("test_image"))
    pairs = wide_hash_pairs(train.select(F.col("h_left").alias("h")).distinct(), test.select(F.col("h_right").alias("h")).distinct(), threshold, bits)
    cells = pairs.join(packed(train, ["h_left"], "_train"), "h_left").join(packed(test, ["h_right"], "_test"), "h_right")
    distance = F.col("distance")
    return leak_rows(
        unpacked(cells, "_train", "_test", ["h_left", "h_right", "distance"]).select(
            "train_image",
            "test_image",
            F.lit(METHOD_PHASH).alias("method"),
            (1.0 - distance / float(bits)).alias("similarity"),
            hamming_type(distance).alias("leak_type"),
            distance.alias("hamming_distance"),
        )
    )
