"""Seeded, exact-size samples and the label-noise transforms built on them.

``DataFrame.sample`` returns a random number of rows.  Noise experiments need
exactly ``floor(n * rate)`` rows, chosen reproducibly whatever the
partitioning.  Every row gets a seeded 64-bit hash of its key; the sample is
the ``k`` rows with the smallest ``(hash, key)``.  To find them without a
global sort or a single-task window, rows are counted per hash prefix
(``2**prefix_bits`` buckets at most, a bounded table gathered on the driver),
whole buckets below the cut are taken, and only the one boundary bucket is
ranked, by a window partitioned on that bucket.  For distinct keys the hash
spreads rows evenly, so the boundary bucket holds about ``n / 2**prefix_bits``
rows.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cleanroom.operators.ranking import rank_by

_H, _B = "_sample_h", "_sample_b"


def seeded_hash(seed: int, salt: str, *keys: Column) -> Column:
    """A 64-bit hash of the key under a seed and a salt; equal inputs, equal hashes."""
    return F.xxhash64(F.lit(int(seed)), F.lit(salt), *keys)


def exact_count(n: int, rate: float) -> int:
    """``floor(n * rate)`` computed in double, as the noise experiments define it."""
    return int(math.floor(float(n) * float(rate)))


def exact_sample(
    df: DataFrame,
    key: str,
    k: int,
    seed: int,
    salt: str,
    flag: str = "sampled",
    prefix_bits: int = 16,
) -> DataFrame:
    """``df`` with a boolean ``flag`` that is true on exactly ``min(k, n)`` rows.

    ``key`` must be unique in ``df``.  The chosen rows depend only on the keys,
    the seed and the salt.
    """
    h = seeded_hash(seed, salt, F.col(key))
    hashed = df.withColumn(_H, h).withColumn(_B, F.shiftrightunsigned(F.col(_H), 64 - prefix_bits).cast("int"))
    hashed = hashed.persist(StorageLevel.MEMORY_AND_DISK)
    if k <= 0:
        return hashed.withColumn(flag, F.lit(False)).drop(_H, _B)
    # At most 2**prefix_bits (bucket, count) pairs reach the driver.
    counts = sorted((r[0], r[1]) for r in hashed.groupBy(_B).count().collect())
    total = sum(c for _, c in counts)
    if k >= total:
        return hashed.withColumn(flag, F.lit(True)).drop(_H, _B)
    before, boundary, need = 0, None, 0
    for bucket, c in counts:
        if before + c >= k:
            boundary, need = bucket, k - before
            break
        before += c
    # Within one bucket all hashes share their top bits, so signed order is hash order.
    ranked = hashed.where(F.col(_B) == boundary).withColumn(
        "_sample_rn", F.row_number().over(Window.partitionBy(_B).orderBy(_H, key))
    )
    cut = ranked.where(F.col("_sample_rn") == need).select(_H, key).first()
    chosen = (F.col(_B) < boundary) | (
        (F.col(_B) == boundary)
        & ((F.col(_H) < F.lit(cut[0])) | ((F.col(_H) == F.lit(cut[0])) & (F.col(key) <= F.lit(cut[1]))))
    )
    return hashed.withColumn(flag, chosen).drop(_H, _B)


def indexed_classes(classes: DataFrame, label: str = "label") -> tuple[DataFrame, int]:
    """Distinct class names with a 0-based index in name order: ``(label, class_idx)``."""
    distinct = classes.select(label).where(F.col(label).isNotNull()).distinct()
    ranked, n = rank_by(distinct, [F.col(label).asc()], "_class_rank")
    return ranked.select(label, (F.col("_class_rank") - 1).alias("class_idx")), n


def inject_label_noise(
    samples: DataFrame,
    classes: DataFrame,
    rate: float = 0.20,
    seed: int = 42,
    key: str = "image_path",
) -> DataFrame:
    """Give exactly ``floor(n * rate)`` samples a uniformly chosen different class.

    ``samples`` holds distinct keys with a non-null ``label``; ``classes`` the
    class names (column ``label``).  Returns the input columns with
    ``original_label``, the new ``label`` and ``noisy``.  A class outside the
    class list can be replaced by any listed class.
    """
    n = samples.count()
    picked = exact_sample(samples, key, exact_count(n, rate), seed, "noise", "noisy")
    idx, num_classes = indexed_classes(classes)
    if num_classes < 2:
        raise ValueError("label noise needs at least two classes")
    with_idx = picked.join(idx.withColumnRenamed("class_idx", "_orig_idx"), "label", "left")
    draw = seeded_hash(seed, "noise_class", F.col(key))
    known = F.col("_orig_idx").isNotNull()
    j = F.pmod(draw, F.when(known, F.lit(num_classes - 1)).otherwise(F.lit(num_classes)))
    target = F.when(known & (j >= F.col("_orig_idx")), j + 1).otherwise(j)
    with_target = with_idx.withColumn("_target_idx", F.when(F.col("noisy"), target).cast("long"))
    names = idx.select(F.col("class_idx").alias("_target_idx"), F.col("label").alias("_target_label"))
    out = with_target.join(names, "_target_idx", "left")
    cols = [c for c in samples.columns if c != "label"]
    return out.select(
        *cols,
        F.col("label").alias("original_label"),
        F.when(F.col("noisy"), F.col("_target_label")).otherwise(F.col("label")).alias("label"),
        "noisy",
    )


def restore_labels(noisy: DataFrame, detection_rate: float = 0.80, seed: int = 42, key: str = "image_path") -> DataFrame:
    """Restore the original label on exactly ``floor(m * detection_rate)`` of the ``m`` noisy rows.

    Adds ``restored``; rows that were not noisy are unchanged.
    """
    m = noisy.where(F.col("noisy")).count()
    flagged = noisy.where(F.col("noisy"))
    picked = exact_sample(flagged, key, exact_count(m, detection_rate), seed, "restore", "restored")
    rest = noisy.where(~F.col("noisy")).withColumn("restored", F.lit(False))
    picked = picked.withColumn("label", F.when(F.col("restored"), F.col("original_label")).otherwise(F.col("label")))
    return picked.unionByName(rest)


def inject_neighbor_noise(
    samples: DataFrame,
    neighbours: DataFrame,
    rate: float = 0.20,
    seed: int = 42,
    key: str = "image_path",
) -> DataFrame:
    """Move exactly ``floor(n * rate)`` eligible samples to a class confused with their own.

    Eligible samples have a label whose neighbour list (``label, neighbours``)
    holds some class other than the label itself; the new class is drawn from
    those neighbours.  Returns eligible rows only, with ``original_label``,
    ``label`` and ``noisy``.  The neighbour table has one row per class, so
    adaptive execution broadcasts it when its measured size allows.
    """
    cand = neighbours.select(
        "label",
        F.array_distinct(F.filter("neighbours", lambda x: x.isNotNull() & (x != F.col("label")))).alias("_cands"),
    ).where(F.size("_cands") > 0)
    eligible = samples.join(cand, "label", "inner")
    n = eligible.count()
    picked = exact_sample(eligible, key, exact_count(n, rate), seed, "neighbour", "noisy")
    draw = seeded_hash(seed, "neighbour_class", F.col(key))
    new = F.element_at("_cands", (F.pmod(draw, F.size("_cands")) + 1).cast("int"))
    cols = [c for c in samples.columns if c != "label"]
    return picked.select(
        *cols,
        F.col("label").alias("original_label"),
        F.when(F.col("noisy"), new).otherwise(F.col("label")).alias("label"),
        "noisy",
    )


def confusions(predictions: DataFrame, most: int = 8) -> DataFrame:
    """Which classes a model takes each class for: ``label, predictions, errors, neighbours, times``.

    ``predictions`` has ``label`` and ``ranked``, whose first entry is the predicted
    class; equal rows count once, and rows without either don't count.  ``neighbours``
    lists the most frequent wrong classes, at most ``most``, ties in string order, and
    ``times`` how often each was predicted.  Counts per pair of classes come first, so
    a class with many errors is small before its list is made.
    """
    known = predictions.distinct().select("label", F.try_element_at("ranked", F.lit(1)).alias("predicted")).where("label IS NOT NULL AND predicted IS NOT NULL")
    pairs = known.groupBy("label", "predicted").agg(F.count(F.lit(1)).alias("times"))
    wrong = F.col("predicted") != F.col("label")
    place = F.row_number().over(Window.partitionBy("label").orderBy((~wrong).cast("int"), F.desc("times"), "predicted"))
    listed = F.when(wrong & (F.col("place") <= most), F.struct("place", "predicted", "times"))
    lists = pairs.withColumn("place", place).groupBy("label").agg(
        F.sum("times").alias("predictions"), F.sum(F.when(wrong, F.col("times")).otherwise(0)).alias("errors"), F.array_sort(F.collect_list(listed)).alias("found")
    )
    return lists.select("label", "predictions", "errors", F.col("found.predicted").alias("neighbours"), F.col("found.times").alias("times"))


def noise_manifest(
    noisy: DataFrame,
    pattern: str,
    noise_level: float,
    seed: int,
    reason: str = "injected_noise",
) -> DataFrame:
    """One audit row per sample whose final label differs from its original label."""
    changed = noisy.where(~F.col("label").eqNullSafe(F.col("original_label")))
    return changed.select(
        "image_path",
        "image_id",
        F.col("original_label").alias("old_label"),
        F.col("label").alias("new_label"),
        F.lit(reason).alias("reason"),
        F.lit(pattern).alias("pattern"),
        F.lit(float(noise_level)).alias("noise_level"),
        F.lit(int(seed)).cast("long").alias("seed"),
    )
