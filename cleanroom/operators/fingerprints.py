"""Fingerprints of samples: content digests and unit-length feature vectors.

Both are plain column expressions, so they run inside whole-stage code
generation next to the scan; the file bytes are dropped right after hashing and
never reach a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cleanroom.functions.splits import resolve_split


def content_digests(files: DataFrame) -> DataFrame:
    """MD5 of every readable file: ``image_path, split, digest, size``.

    One row per distinct path (listing repeats are copies); null content is
    absent, zero-length content gets the digest of empty input.
    """
    return (
        files.where(F.col("content").isNotNull())
        .select(
            "image_path",
            resolve_split(F.col("split"), F.col("image_path")).alias("split"),
            F.md5(F.col("content")).alias("digest"),
            F.length(F.col("content")).cast("long").alias("size"),
        )
        .dropDuplicates(["image_path"])
    )


def vector_norm(vec: Column) -> Column:
    """Euclidean length of an array, summed in double precision."""
    return F.sqrt(F.aggregate(vec, F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double") * x.cast("double")))


def usable_vector(vec: Column) -> Column:
    """Not null, at least one non-zero element, and no NaN or infinite element."""
    bad = F.exists(vec, lambda x: F.isnan(x) | (F.abs(x.cast("double")) == F.lit(float("inf"))))
    nonzero = F.exists(vec, lambda x: x != 0)
    return vec.isNotNull() & nonzero & ~bad


def dot(a: Column, b: Column) -> Column:
    """Dot product of two equal-length double arrays, summed left to right."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Vectors that have a direction, as stored: ``image_path, split, embedding``."""
    return vectors.where(usable_vector(F.col("embedding"))).select(
        "image_path", resolve_split(F.col("split"), F.col("image_path")).alias("split"), "embedding"
    )


def normalize_vectors(vectors: DataFrame) -> DataFrame:
    """Unit-length vectors: ``image_path, split, unit``; unusable vectors are dropped."""
    return usable_vectors(vectors).select("*", vector_norm(F.col("embedding")).alias("_norm")).select(
        "image_path",
        "split",
        F.transform(F.col("embedding"), lambda x: x.cast("double") / F.col("_norm")).alias("unit"),
    )
