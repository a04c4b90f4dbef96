"""Train/test leak detectors and the leak report.

Three detectors compare every validation sample with the training split:

* ``exact_leaks``: identical bytes, an equi-join on the MD5 digest;
* ``hamming_leaks``: perceptual hashes within ``t`` bits, an exact Hamming
  join built from equi-joins on hash blocks (multi-index hashing);
* ``cosine_leaks``: the most similar training vector of each validation vector,
  by blocked matrix products on the executors.

Each returns the six leak columns.  The report operators stack, deduplicate,
rank and summarise them.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cleanroom.functions.splits import VAL, resolve_split
from cleanroom.functions.vocab import (
    EXACT_DUPLICATE,
    LEAK_COLUMNS,
    LEAK_SCHEMA,
    METHOD_EXACT,
    METHOD_FEATURES,
    METHOD_ORDER,
    METHOD_PHASH,
    NEAR_DUPLICATE,
    SEMANTIC_DUPLICATE,
)
from cleanroom.operators.fingerprints import dot
from cleanroom.operators.nearest import BLOCK_BYTES, nearest_training_vectors
from cleanroom.operators.ranking import rank_by, running_total
from cleanroom.operators.skew import join_to_unique, packed, shuffled, spread_join, unpacked


def leak_rows(df: DataFrame) -> DataFrame:
    """Project to the six leak columns with their fixed types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in LEAK_SCHEMA.fields])


def empty_leaks(spark) -> DataFrame:
    return spark.createDataFrame([], LEAK_SCHEMA)


def method_rank(method: Column) -> Column:
    """Position of a method in the preference order (1 = bytes)."""
    return F.array_position(F.array(*[F.lit(m) for m in METHOD_ORDER]), method)


# ---------------------------------------------------------------- exact bytes


def exact_leaks(digests: DataFrame, all_pairs: bool = False) -> DataFrame:
    """Validation files whose digest equals a training file's digest.

    ``digests`` is the output of ``content_digests``.  By default each test file
    keeps one partner, the greatest training path, so the training side is one
    row per digest and a hot digest (the blank image) only enlarges a
    partition of the validation side.  ``all_pairs`` lists every (train, test)
    pair; there both sides of a hot digest are large, and ``spread_join``
    spreads it over many tasks.
    """
    train = digests.where(F.col("split") != VAL).select("digest", F.col("image_path").alias("train_image"))
    test = digests.where(F.col("split") == VAL).select("digest", F.col("image_path").alias("test_image"))
    if all_pairs:
        pairs = spread_join(test, train, ["digest"])
    else:
        best = train.groupBy("digest").agg(F.max("train_image").alias("train_image"))
        pairs = join_to_unique(test, shuffled(best), ["digest"])
    return leak_rows(
        pairs.select(
            "train_image",
            "test_image",
            F.lit(METHOD_EXACT).alias("method"),
            F.lit(1.0).alias("similarity"),
            F.lit(EXACT_DUPLICATE).alias("leak_type"),
            F.lit(None).cast("int").alias("hamming_distance"),
        )
    )


# ------------------------------------------------------------ perceptual hash


def block_layout(threshold: int, bits: int = 64, hashes: int = 1 << 20):
    """Choose ``m`` blocks and keys of ``r = m - threshold`` blocks.

    Two hashes within ``threshold`` bits differ in at most ``threshold`` blocks,
    so they agree on at least ``r`` whole blocks and share at least one key.
    Longer keys give fewer candidate pairs but more copies of each hash; the
    layout with the least of both together for ``hashes`` distinct values is
    taken.  Returns the (offset, width) of each block and the key combinations.
    """
    if not 0 <= threshold < bits:
        raise ValueError(f"threshold must be at least 0 and below {bits}")

    def cost(r: int) -> float:
        m = threshold + r
        return math.comb(m, r) * (1 + hashes / 2.0 ** (bits * r // m))

    r = min(range(1, bits - threshold + 1), key=cost)
    m = threshold + r
    widths = [bits // m + (1 if i < bits % m else 0) for i in range(m)]
    offsets = [sum(widths[:i]) for i in range(m)]
    return list(zip(offsets, widths)), list(itertools.combinations(range(m), r))


def _block_sql(h: str, offset: int, width: int) -> str:
    if width >= 64:
        return h
    return f"(shiftrightunsigned({h}, {offset}) & {(1 << width) - 1}L)"


def _keys_sql(h: str, blocks, combos) -> str:
    """SQL for the array of (key number, packed block values) of one hash."""
    structs = []
    for ci, combo in enumerate(combos):
        parts, shift = [], 0
        for b in combo:
            off, width = blocks[b]
            parts.append(f"shiftleft({_block_sql(h, off, width)}, {shift})")
            shift += width
        structs.append(f"named_struct('k', {ci}, 'v', {' | '.join(parts)})")
    return f"array({', '.join(structs)})"


def hash_pairs(left: DataFrame, right: DataFrame, threshold: int, bits: int = 64) -> DataFrame:
    """Pairs of distinct hash values within ``threshold`` bits.

    ``left`` and ``right`` each have one column ``h`` of distinct longs.  The
    result has ``h_left, h_right, distance``; each pair appears once because it
    is kept only at the first key on which it agrees.  Many different hashes of
    almost blank images share the all-zero blocks, so keys are spread.
    Expressions are given as SQL text so that the plan is built with one call
    per step.
    """
    hashes = right.agg(F.approx_count_distinct("h")).first()[0]
    blocks, combos = block_layout(threshold, bits, hashes)
    r = len(combos[0])
    keys = _keys_sql("h", blocks, combos)
    lk = left.selectExpr("h AS h_left", f"inline({keys})")
    rk = right.selectExpr("h AS h_right", f"inline({keys})")
    near = lambda left, right: F.bit_count(left["h_left"].bitwiseXOR(right["h_right"])) <= threshold
    cand = spread_join(lk, rk, ["k", "v"], wanted=near)
    x = "(h_left ^ h_right)"
    agree = " + ".join(f"IF({_block_sql(x, off, width)} = 0, {1 << i}L, 0L)" for i, (off, width) in enumerate(blocks))
    # A key is the first agreeing one when no agreeing block lies below its
    # highest block other than its own r - 1 lower blocks.
    low_masks = "array(" + ", ".join(f"{(1 << max(c)) - 1}L" for c in combos) + ")"
    return cand.selectExpr("h_left", "h_right", f"CAST(bit_count({x}) AS INT) AS distance", "k").where(
        f"distance <= {threshold} AND bit_count(({agree}) & element_at({low_masks}, k + 1)) = {r - 1}"
    ).select("h_left", "h_right", "distance")


def hashed_files(hashes: DataFrame) -> DataFrame:
    """``image_path, split, h`` of every file with a perceptual hash, once per path."""
    split = resolve_split(F.col("split"), F.col("image_path")).alias("split")
    found = hashes.where(F.col("phash").isNotNull()).select("image_path", split, F.col("phash").alias("h"))
    return found.dropDuplicates(["image_path"])


def hamming_type(distance: Column) -> Column:
    return F.when(distance == 0, F.lit(EXACT_DUPLICATE)).otherwise(F.lit(NEAR_DUPLICATE))


def hamming_leaks(hashes: DataFrame, threshold: int = 5, bits: int = 64) -> DataFrame:
    """Every (train, val) pair of paths whose hashes differ in at most ``threshold`` bits.

    Distinct hash values are joined first, so thousands of identical blank
    images cost one key; their paths are attached in blocks afterwards.
    """
    files = hashed_files(hashes)
    train = files.where(F.col("split") != VAL).select(F.col("h").alias("h_left"), F.col("image_path").alias("train_image"))
    test = files.where(F.col("split") == VAL).select(F.col("h").alias("h_right"), F.col("image_path").alias("test_image"))
    pairs = hash_pairs(
        train.select(F.col("h_left").alias("h")).distinct(), test.select(F.col("h_right").alias("h")).distinct(), threshold, bits
    )
    cells = pairs.join(packed(train, ["h_left"], "_train"), "h_left").join(packed(test, ["h_right"], "_test"), "h_right")
    found = unpacked(cells, "_train", "_test", ["h_left", "h_right", "distance"])
    d = F.col("distance")
    return leak_rows(
        found.select(
            "train_image",
            "test_image",
            F.lit(METHOD_PHASH).alias("method"),
            (F.lit(1.0) - d / F.lit(float(bits))).alias("similarity"),
            hamming_type(d).alias("leak_type"),
            d.alias("hamming_distance"),
        )
    )


# ------------------------------------------------------------ feature vectors

def cosine_leaks(
    vectors: DataFrame,
    threshold: float = 0.95,
    near: float = 0.99,
    method: str = METHOD_FEATURES,
    tie_decimals: int = 9,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """The most similar training vector of each validation vector, when >= ``threshold``.

    ``vectors`` is the output of ``usable_vectors``.
    """
    best = nearest_training_vectors(vectors, threshold, tie_decimals, block_bytes)
    return _scored(best, threshold, near, method)


def _scored(best: DataFrame, threshold: float, near: float, method: str) -> DataFrame:
    """Leak rows of the winning pairs whose cosine reaches the threshold."""
    return leak_rows(
        best.where(F.col("similarity") >= threshold).select(
            "train_image",
            "test_image",
            F.lit(method).alias("method"),
            "similarity",
            F.when(F.col("similarity") >= near, F.lit(NEAR_DUPLICATE)).otherwise(F.lit(SEMANTIC_DUPLICATE)).alias("leak_type"),
            F.lit(None).cast("int").alias("hamming_distance"),
        )
    )


def signature_layout(train_vectors: int, threshold: float, found: float = 0.98) -> tuple[int, int]:
    """Tables and bits of the signatures for so many training vectors.

    The bits grow with the split, so that a vector meets about as many others by
    chance in a large one as in a small one.  There are as many tables as it takes
    for two vectors at cosine ``threshold`` to meet with probability ``found``.
    """
    bits = min(62, max(16, math.ceil(math.log2(max(1, train_vectors))) - 4))
    same = (1 - math.acos(max(-1.0, min(1.0, threshold))) / math.pi) ** bits
    return (1 if same >= found else math.ceil(math.log(1 - found) / math.log(1 - same))), bits


# Signs of the sketch that candidates are sifted by: two longs of 62.
SKETCH_BITS = 124


def sketch_limit(threshold: float) -> int:
    """Signs in which sketches of vectors at cosine ``threshold`` differ at most, but for one pair in many millions."""
    share = math.acos(max(-1.0, min(1.0, threshold))) / math.pi
    return math.ceil(SKETCH_BITS * share + 6 * math.sqrt(SKETCH_BITS * share * (1 - share)))


def _signature_udf(tables: int, bits: int, seed: int):
    """Random-hyperplane signatures: ``tables`` integers of ``bits`` sign bits each."""

    @F.pandas_udf(T.ArrayType(T.LongType()))
    def signatures(units):
        import numpy as np
        import pandas as pd

        if len(units) == 0:
            return pd.Series([], dtype=object)
        m = np.stack(units.to_numpy()).astype(np.float64)
        rng = np.random.default_rng(seed)
        planes = rng.standard_normal((m.shape[1], tables * bits))
        signs = (m @ planes) >= 0
        weights = (1 << np.arange(bits, dtype=np.int64))
        sig = (signs.reshape(len(m), tables, bits) * weights).sum(axis=2)
        return pd.Series(list(sig))

    return signatures


def cosine_leaks_approx(
    units: DataFrame,
    threshold: float = 0.95,
    near: float = 0.99,
    method: str = METHOD_FEATURES,
    tables: int | None = None,
    bits: int | None = None,
    seed: int = 17,
) -> DataFrame:
    """Approximate ``cosine_leaks`` by locality-sensitive hashing.

    Each vector gets ``tables`` signatures of ``bits`` random-hyperplane signs;
    train and test vectors that share a signature in some table become
    candidates (an equi-join, spread over tasks for hot signatures).  A short
    sketch that travels with each path sifts out those that met by chance, so
    vectors are fetched for likely pairs only; their exact cosine is computed in
    the JVM, and the best train vector per test vector is kept.
    Two vectors at the threshold share a table with probability about 0.98 under
    the defaults (``signature_layout``), so a true best partner is missed rarely;
    every reported similarity is exact.
    """
    if tables is None or bits is None:
        fitting = signature_layout(units.where(F.col("split") != VAL).count(), threshold)
        tables, bits = tables or fitting[0], bits or fitting[1]
    sig, sketch = _signature_udf(tables, bits, seed), _signature_udf(2, SKETCH_BITS // 2, seed + 1)
    signed = units.select("image_path", "split", sig(F.col("unit")).alias("_sig"), sketch(F.col("unit")).alias("_k"))
    exploded = signed.select("image_path", "split", F.col("_k")[0].alias("_a"), F.col("_k")[1].alias("_b"), F.posexplode("_sig").alias("_t", "_s"))
    train = exploded.where(F.col("split") != VAL).selectExpr("image_path AS train_image", "_a AS _ta", "_b AS _tb", "_t", "_s")
    test = exploded.where(F.col("split") == VAL).selectExpr("image_path AS test_image", "_a AS _va", "_b AS _vb", "_t", "_s")
    cand = spread_join(test, train, ["_t", "_s"])
    likely = cand.where(f"bit_count(_ta ^ _va) + bit_count(_tb ^ _vb) <= {sketch_limit(threshold)}")
    pairs = likely.select("train_image", "test_image").distinct()
    train_u = units.where(F.col("split") != VAL).select(F.col("image_path").alias("train_image"), F.col("unit").alias("_tu"))
    test_u = units.where(F.col("split") == VAL).select(F.col("image_path").alias("test_image"), F.col("unit").alias("_vu"))
    scored = (
        pairs.join(test_u, "test_image")
        .join(train_u, "train_image")
        .withColumn("similarity", dot(F.col("_vu"), F.col("_tu")))
        .where(F.col("similarity") >= threshold)
    )
    best = scored.groupBy("test_image").agg(
        F.min_by(
            F.struct("train_image", "similarity"),
            F.struct(-F.round(F.col("similarity"), 9), F.col("train_image")),
        ).alias("b")
    )
    return leak_rows(
        best.select(
            F.col("b.train_image").alias("train_image"),
            "test_image",
            F.lit(method).alias("method"),
            F.col("b.similarity").alias("similarity"),
            F.when(F.col("b.similarity") >= near, F.lit(NEAR_DUPLICATE)).otherwise(F.lit(SEMANTIC_DUPLICATE)).alias("leak_type"),
            F.lit(None).cast("int").alias("hamming_distance"),
        )
    )


# ------------------------------------------------------------------ reporting


def union_leaks(*detector_outputs: DataFrame) -> DataFrame:
    """Stack detector outputs (UNION ALL) in the six leak columns."""
    frames = [leak_rows(df) for df in detector_outputs]
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def dedup_leak_pairs(leaks: DataFrame) -> DataFrame:
    """One row per (train, test) pair: the row of the earliest method.

    An aggregation, not a window, so a pair found many times is combined on the
    map side before the shuffle.
    """
    best = leaks.groupBy("train_image", "test_image").agg(
        F.min_by(
            F.struct("method", "similarity", "leak_type", "hamming_distance"),
            method_rank(F.col("method")),
        ).alias("b")
    )
    return leak_rows(best.select("train_image", "test_image", "b.*"))


def rank_leaks(leaks: DataFrame, top: int | None = None) -> DataFrame:
    """Leak report with a 1-based rank: similarity descending, then test, then train.

    With ``top`` only the first ``top`` ranks are returned; that is a top-k
    (each task keeps its best ``top`` rows), not a sort of the whole report.
    """
    order = [F.col("similarity").desc(), F.col("test_image").asc(), F.col("train_image").asc()]
    if top is not None:
        best = leaks.orderBy(*order).limit(int(top))
        return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("long")).select("rank", *LEAK_COLUMNS)
    ranked, _ = rank_by(leaks, order)
    return ranked.select("rank", *LEAK_COLUMNS)


def partner_counts(
    digests: DataFrame,
    hashes: DataFrame,
    vectors: DataFrame,
    phash_threshold: int = 5,
    semantic_threshold: float = 0.95,
    bits: int = 64,
) -> DataFrame:
    """How many training partners each validation file has, by method and similarity.

    ``test_image, method, leak_type, similarity, found, pairs``: ``found`` counts
    the method's own rows, ``pairs`` those that no earlier method finds too.
    Equal to counting the detectors' rows, but pairs are never listed: partners
    by hash are counted per hash value, and the other two methods give at most
    one partner per file, which is looked up among the hashes.
    """
    files = hashed_files(hashes)
    train = files.where(F.col("split") != VAL)
    test = files.where(F.col("split") == VAL)
    sizes = train.groupBy(F.col("h").alias("h_left")).agg(F.count(F.lit(1)).alias("n"))
    near = hash_pairs(sizes.select(F.col("h_left").alias("h")), test.select("h").distinct(), phash_threshold, bits)
    per_hash = near.join(shuffled(sizes), "h_left").groupBy(F.col("h_right").alias("h"), "distance").agg(F.sum("n").alias("found"))

    def by_hash(rows: DataFrame, found: Column, pairs: Column) -> DataFrame:
        d = F.col("distance")
        similarity = (F.lit(1.0) - d / F.lit(float(bits))).alias("similarity")
        return rows.select(
            "test_image", F.lit(METHOD_PHASH).alias("method"), hamming_type(d).alias("leak_type"), similarity,
            found.cast("long").alias("found"), pairs.cast("long").alias("pairs"),
        )

    hashed = by_hash(shuffled(test.withColumnRenamed("image_path", "test_image")).join(per_hash, "h"), F.col("found"), F.col("found"))
    exact = exact_leaks(digests)
    same = exact.select("train_image", "test_image", F.lit(True).alias("_same"))
    single = (
        exact.withColumn("_same", F.lit(False))
        .unionByName(cosine_leaks(vectors, semantic_threshold).join(same, ["train_image", "test_image"], "left").withColumn("_same", F.coalesce("_same", F.lit(False))))
        .join(shuffled(train.select(F.col("image_path").alias("train_image"), F.col("h").alias("_train_h"))), "train_image", "left")
        .join(shuffled(test.select(F.col("image_path").alias("test_image"), F.col("h").alias("_test_h"))), "test_image", "left")
        .withColumn("distance", F.bit_count(F.col("_train_h").bitwiseXOR(F.col("_test_h"))))
    )
    close = F.coalesce(F.col("distance") <= phash_threshold, F.lit(False))
    is_exact = F.col("method") == METHOD_EXACT
    own = single.select(
        "test_image", "method", "leak_type", "similarity", F.lit(1).cast("long").alias("found"),
        F.when(is_exact | ~(close | F.col("_same")), 1).otherwise(0).cast("long").alias("pairs"),
    )
    counted_before = by_hash(single.where(is_exact & close), F.lit(0), F.lit(-1))
    return (
        hashed.unionByName(own).unionByName(counted_before)
        .groupBy("test_image", "method", "leak_type", "similarity")
        .agg(F.sum("found").alias("found"), F.sum("pairs").alias("pairs"))
    )


def _counted(leaks: DataFrame) -> DataFrame:
    """Leak rows as counts of one; the output of ``partner_counts`` as it is."""
    return leaks if "pairs" in leaks.columns else leaks.withColumns({"found": F.lit(1), "pairs": F.lit(1)})


def leaked_val_samples(leaks: DataFrame) -> DataFrame:
    """Distinct leaking test files with partner count, best method and top similarity, from ``partner_counts``."""
    return leaks.groupBy("test_image").agg(
        F.sum("pairs").alias("partners"),
        F.min_by(F.col("method"), method_rank(F.col("method"))).alias("best_method"),
        F.max("similarity").alias("max_similarity"),
    )


def leak_breakdown(leaks: DataFrame) -> DataFrame:
    """Pair counts by leak type and by method, as (dimension, value, pairs)."""
    return (
        _counted(leaks).where("pairs > 0")
        .selectExpr("stack(2, 'leak_type', leak_type, 'method', method) as (dimension, value)", "pairs")
        .groupBy("dimension", "value")
        .agg(F.sum("pairs").cast("long").alias("pairs"))
    )


def approx_leaked_val_count(leaks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per method: exact pair count and a HyperLogLog estimate of distinct test files."""
    return _counted(leaks).groupBy("method").agg(
        F.sum("found").cast("long").alias("pairs"),
        F.approx_count_distinct("test_image", rsd).cast("long").alias("estimate"),
    )


def similarity_quantiles_approx(leaks: DataFrame) -> DataFrame:
    """Per method: row count and the similarity at each quartile, always a value that occurs."""
    values = _counted(leaks).groupBy("method", "similarity").agg(F.sum("found").alias("_n"))
    running = running_total(values, [F.col("method").asc(), F.col("similarity").asc()], "_n", "_upto")
    methods = running.groupBy("method").agg(F.sum("_n").alias("n"), F.min(F.col("_upto") - F.col("_n")).alias("_before"))
    place = F.col("_upto") - F.col("_before")
    quartiles = [
        F.min(F.when(place >= F.col("n") * p, F.col("similarity"))).alias(name) for name, p in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75))
    ]
    return running.join(methods, "method").groupBy("method", F.col("n").cast("long").alias("n")).agg(*quartiles)


def similarity_stats(leaks: DataFrame) -> DataFrame:
    """Count, mean, sample std, min, exact interpolated quartiles and max of similarity.

    Quartiles use linear interpolation at position ``p * (n - 1)``.  Equal values
    are counted first; the needed order statistics come from a distributed
    running total, not from gathering the column into one task.
    """
    rows = _counted(leaks).select(F.col("similarity").cast("double").alias("s"), "pairs")
    values = rows.where("s IS NOT NULL AND pairs > 0").groupBy("s").agg(F.sum("pairs").alias("_n"))
    running = running_total(values, [F.col("s").asc()], "_n", "_upto")
    total = running.agg(F.sum("_n").alias("n"), F.sum(F.col("s") * F.col("_n")).alias("sum")).first()
    n = total.n or 0
    mean = total["sum"] / n if n else None
    squares = F.sum(F.col("_n") * F.pow(F.col("s") - F.lit(mean), 2))

    def quantile(p: float) -> Column:
        low = math.floor(p * (n - 1))
        at = [F.min(F.when(F.col("_upto") > place, F.col("s"))) for place in (low, math.ceil(p * (n - 1)))]
        return at[0] + (at[1] - at[0]) * F.lit(p * (n - 1) - low)

    return running.agg(
        F.lit(n).cast("long").alias("n"),
        F.lit(mean).cast("double").alias("mean"),
        (F.sqrt(squares / F.lit(n - 1)) if n >= 2 else F.lit(None).cast("double")).alias("std"),
        F.min("s").alias("min"),
        quantile(0.25).alias("q1"),
        quantile(0.5).alias("median"),
        quantile(0.75).alias("q3"),
        F.max("s").alias("max"),
    )


def _leak_totals(files: DataFrame, leaks: DataFrame) -> DataFrame:
    """One aggregation over deduplicated file keys, leak rows and leaked test keys.

    Each part is made distinct on its own key first, so the final aggregation
    needs no distinct counts (which would copy every row once per distinct
    expression before the shuffle) and gives the one summary row directly.
    """
    null_s = F.lit(None).cast("string")
    paths = files.select(
        F.col("image_path").alias("_key"), resolve_split(F.col("split"), F.col("image_path")).alias("_split")
    ).dropDuplicates(["_key"])
    parts = (
        paths.select(F.lit("file").alias("_part"), "_split", null_s.alias("_type"), F.lit(0).alias("pairs"))
        .unionByName(_counted(leaks).select(F.lit("pair").alias("_part"), null_s.alias("_split"), F.col("leak_type").alias("_type"), "pairs"))
        .unionByName(
            leaks.select("test_image").distinct()
            .select(F.lit("test").alias("_part"), null_s.alias("_split"), null_s.alias("_type"), F.lit(0).alias("pairs"))
        )
    )
    part = F.col("_part")

    def pairs_of(leak_type: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("_type") == leak_type, F.col("pairs"))), F.lit(0)).cast("long")

    return parts.agg(
        F.count_if((part == "file") & (F.col("_split") != VAL)).cast("long").alias("train_size"),
        F.count_if((part == "file") & (F.col("_split") == VAL)).cast("long").alias("test_size"),
        F.coalesce(F.sum("pairs"), F.lit(0)).cast("long").alias("num_pairs"),
        F.count_if(part == "test").cast("long").alias("leaked_test"),
        pairs_of(EXACT_DUPLICATE).alias("exact"),
        pairs_of(NEAR_DUPLICATE).alias("near"),
        pairs_of(SEMANTIC_DUPLICATE).alias("semantic"),
    )


def _pct(count: Column, size: Column) -> Column:
    return F.when(size > 0, F.lit(100.0) * count / size)


def leak_rate(files: DataFrame, leaks: DataFrame) -> DataFrame:
    """Split sizes, pair count, distinct leaked test files and both percentages.

    ``pair_rate_pct`` divides pairs by test files and may exceed 100;
    ``leaked_test_pct`` divides distinct leaked test files by test files.
    """
    t = _leak_totals(files, leaks)
    return t.select(
        "train_size",
        "test_size",
        "num_pairs",
        "leaked_test",
        _pct(F.col("num_pairs"), F.col("test_size")).alias("pair_rate_pct"),
        _pct(F.col("leaked_test"), F.col("test_size")).alias("leaked_test_pct"),
    )


def leak_summary(files: DataFrame, leaks: DataFrame, dataset: str) -> DataFrame:
    """One summary row: dataset, split sizes, leak count, pair rate, counts by type, status."""
    t = _leak_totals(files, leaks)
    n = F.col("num_pairs")
    return t.select(
        F.lit(dataset).alias("dataset"),
        "train_size",
        "test_size",
        n.alias("num_leaks"),
        F.when(n > 0, _pct(n, F.col("test_size"))).otherwise(F.lit(0.0)).alias("pair_rate_pct"),
        "exact",
        "near",
        "semantic",
        F.when(n > 0, F.lit("leaks_found")).otherwise(F.lit("no_leaks")).alias("status"),
    )


def leaking_test_files(
    digests: DataFrame,
    hashes: DataFrame,
    vectors: DataFrame,
    phash_threshold: int = 5,
    semantic_threshold: float = 0.95,
    bits: int = 64,
) -> DataFrame:
    """Distinct validation paths that leak by any method: ``test_image``.

    The same set as the ``test_image`` column of the three detectors, found
    without listing pairs: a file leaks by bytes when its digest occurs in
    training (a semi-join), by hash when its hash value is within the
    threshold of some training hash value (the block join on distinct values,
    then a join to the validation files of each matching value), and by
    features when its best training vector reaches the threshold (one row per
    validation file anyway).  Thousands of identical blank images on both
    sides cost one hash pair instead of a quadratic number of path pairs.
    """
    train_d = digests.where(F.col("split") != VAL).select("digest").distinct()
    exact = digests.where(F.col("split") == VAL).join(shuffled(train_d), "digest", "left_semi").select(
        F.col("image_path").alias("test_image")
    )
    files = hashed_files(hashes)
    train_h = files.where(F.col("split") != VAL).select("h").distinct()
    test_files = files.where(F.col("split") == VAL)
    near = hash_pairs(train_h, test_files.select("h").distinct(), phash_threshold, bits).select(
        F.col("h_right").alias("h")
    ).distinct()
    by_hash = join_to_unique(shuffled(test_files), near, ["h"]).select(F.col("image_path").alias("test_image"))
    by_features = cosine_leaks(vectors, semantic_threshold).select("test_image")
    return exact.unionByName(by_hash).unionByName(by_features).distinct()
