"""Leak-detection queries over a folder of audit tables.

Every function takes a session and the folder holding the tables and returns
a DataFrame.  The SQL constants state the same results as brute-force DuckDB
queries over views named after the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanroom.functions.splits import VAL
from cleanroom.functions.vocab import METHOD_EXACT
from cleanroom.operators import fingerprints as fp
from cleanroom.operators import leaks as ops
from cleanroom.operators.images import default_model, fingerprint_images, image_embeddings, perceptual_hashes, quarantined
from cleanroom.operators.run_totals import add_runs, running_totals
from cleanroom.plans.shared import layer
from cleanroom.session import scratch_dir
from cleanroom.sources import sinks
from cleanroom.sources.images import scan_image_files
from cleanroom.sources.tables import read_table

# Split of a path in the oracle queries: recorded split, else 'val' when the
# lower-cased path contains 'val', else 'train'.
SPLIT_SQL = "coalesce(split, CASE WHEN contains(lower(image_path), 'val') THEN 'val' ELSE 'train' END)"


def _persist(df: DataFrame) -> DataFrame:
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def digests(spark: SparkSession, root: str) -> DataFrame:
    return layer(spark, root, "digests", lambda: fp.content_digests(read_table(spark, root, "image_files")))


def units(spark: SparkSession, root: str) -> DataFrame:
    return layer(spark, root, "units", lambda: fp.normalize_vectors(read_table(spark, root, "image_vectors")))


def vectors(spark: SparkSession, root: str) -> DataFrame:
    return fp.usable_vectors(read_table(spark, root, "image_vectors"))


def content_digests(spark: SparkSession, root: str) -> DataFrame:
    """MD5 digest and size of every readable file."""
    return fp.content_digests(read_table(spark, root, "image_files"))


CONTENT_DIGESTS_SQL = f"""
SELECT DISTINCT image_path, {SPLIT_SQL} AS split, md5(content) AS digest, octet_length(content)::BIGINT AS size
FROM image_files WHERE content IS NOT NULL
"""


def exact_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Validation files byte-identical to a training file, greatest train path each."""
    return ops.exact_leaks(digests(spark, root))


_DIGEST_CTE = f"""
f AS (SELECT DISTINCT image_path, {SPLIT_SQL} AS split, md5(content) AS digest
      FROM image_files WHERE content IS NOT NULL)
"""

EXACT_LEAKS_SQL = f"""
WITH {_DIGEST_CTE}
SELECT max(t.image_path) AS train_image, v.image_path AS test_image, 'md5_exact' AS method,
       1.0::DOUBLE AS similarity, 'exact_duplicate' AS leak_type, NULL::INTEGER AS hamming_distance
FROM f v JOIN f t ON v.digest = t.digest AND t.split <> 'val'
WHERE v.split = 'val'
GROUP BY v.image_path
"""


def exact_leaks_all_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Every (train, val) pair of byte-identical files."""
    return ops.exact_leaks(digests(spark, root), all_pairs=True)


EXACT_LEAKS_ALL_PAIRS_SQL = f"""
WITH {_DIGEST_CTE}
SELECT DISTINCT t.image_path AS train_image, v.image_path AS test_image, 'md5_exact' AS method,
       1.0::DOUBLE AS similarity, 'exact_duplicate' AS leak_type, NULL::INTEGER AS hamming_distance
FROM f v JOIN f t ON v.digest = t.digest AND t.split <> 'val'
WHERE v.split = 'val'
"""


def hamming_leaks(spark: SparkSession, root: str, threshold: int = 5) -> DataFrame:
    """All (train, val) pairs whose 64-bit perceptual hashes differ in <= threshold bits."""
    return ops.hamming_leaks(read_table(spark, root, "phashes"), threshold)


HAMMING_LEAKS_SQL = f"""
WITH h AS (SELECT DISTINCT image_path, {SPLIT_SQL} AS split, phash FROM phashes WHERE phash IS NOT NULL),
p AS (
  SELECT t.image_path AS train_image, v.image_path AS test_image, bit_count(xor(t.phash, v.phash))::INTEGER AS d
  FROM h t JOIN h v ON t.split <> 'val' AND v.split = 'val' AND bit_count(xor(t.phash, v.phash)) <= 5
)
SELECT train_image, test_image, 'phash' AS method, 1.0 - d / 64.0 AS similarity,
       CASE WHEN d = 0 THEN 'exact_duplicate' ELSE 'near_duplicate' END AS leak_type, d AS hamming_distance
FROM p
"""


def normalize_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Unit-length feature vectors; null, all-zero and non-finite vectors dropped."""
    return fp.normalize_vectors(read_table(spark, root, "image_vectors"))


_UNIT_CTE = f"""
u AS (
  SELECT image_path, {SPLIT_SQL} AS split, embedding,
         sqrt(list_sum(list_transform(embedding, lambda x: x::DOUBLE * x::DOUBLE))) AS nrm
  FROM image_vectors
  WHERE embedding IS NOT NULL
    AND list_bool_or(list_transform(embedding, lambda x: x <> 0))
    AND NOT list_bool_or(list_transform(embedding, lambda x: isnan(x) OR isinf(x)))
),
n AS (SELECT image_path, split, list_transform(embedding, lambda x: x::DOUBLE / nrm) AS unit FROM u)
"""

NORMALIZE_VECTORS_SQL = f"""
WITH {_UNIT_CTE}
SELECT image_path, split, unit FROM n
"""


def _cosine_sql(threshold: float) -> str:
    return f"""
WITH {_UNIT_CTE},
p AS (
  SELECT t.image_path AS train_image, v.image_path AS test_image,
         list_sum(list_transform(list_zip(v.unit, t.unit), lambda z: z[1] * z[2])) AS cos
  FROM n v JOIN n t ON v.split = 'val' AND t.split <> 'val'
),
b AS (
  SELECT *, row_number() OVER (PARTITION BY test_image ORDER BY round(cos, 9) DESC, train_image) AS rn FROM p
)
SELECT train_image, test_image, 'resnet50_features' AS method, cos AS similarity,
       CASE WHEN cos >= 0.99 THEN 'near_duplicate' ELSE 'semantic_duplicate' END AS leak_type,
       NULL::INTEGER AS hamming_distance
FROM b WHERE rn = 1 AND cos >= {threshold}
"""


def cosine_leaks(spark: SparkSession, root: str, threshold: float = 0.95) -> DataFrame:
    """Best training vector of each validation vector, when cosine >= threshold."""
    return ops.cosine_leaks(vectors(spark, root), threshold)


COSINE_LEAKS_SQL = _cosine_sql(0.95)


def cosine_leaks_approx(spark: SparkSession, root: str, threshold: float = 0.95) -> DataFrame:
    """Locality-sensitive-hashing version of cosine_leaks for very large splits."""
    return ops.cosine_leaks_approx(units(spark, root), threshold)


def _detectors(spark: SparkSession, root: str, methods=("md5", "phash", "features"), phash_threshold=5, semantic_threshold=0.95):
    out = []
    if "md5" in methods:
        out.append(ops.exact_leaks(digests(spark, root)))
    if "phash" in methods:
        out.append(ops.hamming_leaks(read_table(spark, root, "phashes"), phash_threshold))
    if "features" in methods:
        out.append(ops.cosine_leaks(vectors(spark, root), semantic_threshold))
    if not out:
        return [ops.empty_leaks(spark)]
    return out


def union_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Rows of all three detectors stacked, repeats across methods kept."""
    return ops.union_leaks(*_detectors(spark, root))


UNION_LEAKS_SQL = f"""
SELECT * FROM ({EXACT_LEAKS_SQL})
UNION ALL SELECT * FROM ({HAMMING_LEAKS_SQL})
UNION ALL SELECT * FROM ({COSINE_LEAKS_SQL})
"""


def dedup_leak_pairs(spark: SparkSession, root: str) -> DataFrame:
    """One row per (train, test) pair, the earliest method's row."""
    return ops.dedup_leak_pairs(union_leaks(spark, root))


DETECT_LEAKS_SQL = f"""
WITH x AS (
  SELECT *, row_number() OVER (
    PARTITION BY train_image, test_image
    ORDER BY CASE method WHEN 'md5_exact' THEN 1 WHEN 'phash' THEN 2 ELSE 3 END) AS rn
  FROM ({UNION_LEAKS_SQL})
)
SELECT train_image, test_image, method, similarity, leak_type, hamming_distance FROM x WHERE rn = 1
"""

DEDUP_LEAK_PAIRS_SQL = DETECT_LEAKS_SQL


def leaks_report(spark: SparkSession, root: str) -> DataFrame:
    """The deduplicated leak report (all three methods, default thresholds)."""
    return layer(spark, root, "leaks_report", lambda: ops.dedup_leak_pairs(union_leaks(spark, root)))


def partner_counts(spark: SparkSession, root: str) -> DataFrame:
    """Training partners of each leaking validation file, counted without listing pairs."""
    return layer(
        spark,
        root,
        "partner_counts",
        lambda: ops.partner_counts(digests(spark, root), read_table(spark, root, "phashes"), vectors(spark, root)),
    )


def leaking_tests(spark: SparkSession, root: str) -> DataFrame:
    """Distinct leaking validation paths of the three detectors, found without pairs."""
    return layer(
        spark,
        root,
        "leaking_tests",
        lambda: ops.leaking_test_files(digests(spark, root), read_table(spark, root, "phashes"), vectors(spark, root)),
    )


def detect_leaks(
    spark: SparkSession,
    root: str,
    out_dir: str | None = None,
    dataset: str = "audit",
    methods=("md5", "phash", "features"),
    phash_threshold: int = 5,
    semantic_threshold: float = 0.95,
) -> DataFrame:
    """Whole leak job: run the detectors, deduplicate, write the ranked report and summary.

    Writes the folder ``{dataset}_leaks.csv`` (part files in order of similarity,
    then test and train path) and ``{dataset}_leaks_summary.txt`` into ``out_dir`` and returns the
    deduplicated report.
    """
    out_dir = out_dir or scratch_dir(spark, "detect_leaks")
    if tuple(methods) == ("md5", "phash", "features") and phash_threshold == 5 and semantic_threshold == 0.95:
        report = leaks_report(spark, root)
    else:
        report = _persist(
            ops.dedup_leak_pairs(ops.union_leaks(*_detectors(spark, root, methods, phash_threshold, semantic_threshold)))
        )
    write_leak_report(report, read_table(spark, root, "image_files"), dataset, out_dir)
    return report


def write_leak_report(report: DataFrame, files: DataFrame, dataset: str, out_dir: str) -> None:
    """The ranked pairs as a folder of sorted CSV parts, and the summary text beside it."""
    ordered = report.orderBy(F.col("similarity").desc(), F.col("test_image"), F.col("train_image"))
    sinks.write_csv(ordered, f"{out_dir}/{dataset}_leaks.csv")
    write_leak_summary_text(ops.leak_summary(files, report, dataset), f"{out_dir}/{dataset}_leaks_summary.txt")


def write_leak_summary_text(summary: DataFrame, path: str) -> str:
    """Render the one-row summary as a short text file (a status line when no leaks)."""
    s = F.col
    text = F.when(
        s("num_leaks") > 0,
        F.concat_ws(
            "\n",
            F.format_string("Dataset: %s", s("dataset")),
            F.format_string("Train images: %d", s("train_size")),
            F.format_string("Test images: %d", s("test_size")),
            F.format_string("Leak pairs: %d", s("num_leaks")),
            F.format_string("Pair rate: %.2f%%", s("pair_rate_pct")),
            F.format_string("Exact duplicates: %d", s("exact")),
            F.format_string("Near duplicates: %d", s("near")),
            F.format_string("Semantic duplicates: %d", s("semantic")),
            F.format_string("Status: %s", s("status")),
        ),
    ).otherwise(F.concat_ws("\n", F.format_string("Dataset: %s", s("dataset")), F.lit("Status: no_leaks - no train/test leaks found")))
    return sinks.write_lines(summary.select(text.alias("value")), path, single_file=True)


def rank_leaks(spark: SparkSession, root: str) -> DataFrame:
    """The leak report with a 1-based rank by similarity, test path, train path."""
    return ops.rank_leaks(leaks_report(spark, root))


RANK_LEAKS_SQL = f"""
SELECT row_number() OVER (ORDER BY similarity DESC, test_image, train_image)::BIGINT AS rank, *
FROM ({DETECT_LEAKS_SQL})
"""


def leak_rate(spark: SparkSession, root: str) -> DataFrame:
    """Split sizes, pair count, leaked test files, pair-based and sample-based rates."""
    return ops.leak_rate(read_table(spark, root, "image_files"), partner_counts(spark, root))


_SIZES_CTE = f"""
s AS (
  SELECT count(DISTINCT image_path) FILTER (WHERE {SPLIT_SQL} <> 'val')::BIGINT AS train_size,
         count(DISTINCT image_path) FILTER (WHERE {SPLIT_SQL} = 'val')::BIGINT AS test_size
  FROM image_files
),
l AS (
  SELECT count(*)::BIGINT AS num_pairs, count(DISTINCT test_image)::BIGINT AS leaked_test,
         count(*) FILTER (WHERE leak_type = 'exact_duplicate')::BIGINT AS exact,
         count(*) FILTER (WHERE leak_type = 'near_duplicate')::BIGINT AS near,
         count(*) FILTER (WHERE leak_type = 'semantic_duplicate')::BIGINT AS semantic
  FROM ({DETECT_LEAKS_SQL})
)
"""

LEAK_RATE_SQL = f"""
WITH {_SIZES_CTE}
SELECT train_size, test_size, num_pairs, leaked_test,
       CASE WHEN test_size > 0 THEN 100.0 * num_pairs / test_size END AS pair_rate_pct,
       CASE WHEN test_size > 0 THEN 100.0 * leaked_test / test_size END AS leaked_test_pct
FROM s, l
"""


def write_leak_summary(spark: SparkSession, root: str, dataset: str = "audit", out_dir: str | None = None) -> DataFrame:
    """The one-row leak summary; also written as ``{dataset}_leaks_summary.txt``."""
    out_dir = out_dir or scratch_dir(spark, "leak_summary")
    summary = ops.leak_summary(read_table(spark, root, "image_files"), partner_counts(spark, root), dataset)
    write_leak_summary_text(summary, f"{out_dir}/{dataset}_leaks_summary.txt")
    return summary


WRITE_LEAK_SUMMARY_SQL = f"""
WITH {_SIZES_CTE}
SELECT 'audit' AS dataset, train_size, test_size, num_pairs AS num_leaks,
       CASE WHEN num_pairs > 0 THEN 100.0 * num_pairs / test_size ELSE 0.0 END AS pair_rate_pct,
       exact, near, semantic,
       CASE WHEN num_pairs > 0 THEN 'leaks_found' ELSE 'no_leaks' END AS status
FROM s, l
"""


def leak_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated pair counts by leak type and by method."""
    return ops.leak_breakdown(partner_counts(spark, root))


LEAK_BREAKDOWN_SQL = f"""
WITH d AS ({DETECT_LEAKS_SQL})
SELECT 'leak_type' AS dimension, leak_type AS value, count(*)::BIGINT AS pairs FROM d GROUP BY leak_type
UNION ALL
SELECT 'method' AS dimension, method AS value, count(*)::BIGINT AS pairs FROM d GROUP BY method
"""


def similarity_stats(spark: SparkSession, root: str) -> DataFrame:
    """Descriptive statistics of the report's similarity column."""
    return ops.similarity_stats(partner_counts(spark, root))


SIMILARITY_STATS_SQL = f"""
SELECT count(similarity)::BIGINT AS n, avg(similarity) AS mean,
       CASE WHEN count(similarity) >= 2 THEN stddev_samp(similarity) END AS std,
       min(similarity) AS min, quantile_cont(similarity, 0.25) AS q1, quantile_cont(similarity, 0.5) AS median,
       quantile_cont(similarity, 0.75) AS q3, max(similarity) AS max
FROM ({DETECT_LEAKS_SQL})
"""


def leaked_val_samples(spark: SparkSession, root: str) -> DataFrame:
    """Distinct leaking validation files with partner count, best method and top similarity."""
    return ops.leaked_val_samples(partner_counts(spark, root))


LEAKED_VAL_SAMPLES_SQL = f"""
SELECT test_image, count(DISTINCT train_image)::BIGINT AS partners,
       arg_min(method, CASE method WHEN 'md5_exact' THEN 1 WHEN 'phash' THEN 2 ELSE 3 END) AS best_method,
       max(similarity) AS max_similarity
FROM ({UNION_LEAKS_SQL})
GROUP BY test_image
"""


def approx_leaked_val_count(spark: SparkSession, root: str) -> DataFrame:
    """Per method: exact pair count and an estimate of distinct leaked validation files."""
    return ops.approx_leaked_val_count(partner_counts(spark, root))


def similarity_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Per method: approximate similarity quartiles."""
    return ops.similarity_quantiles_approx(partner_counts(spark, root))


def detect_leaks_in_folders(
    spark: SparkSession,
    base: str,
    train_root: str,
    test_roots: list[str],
    out_dir: str | None = None,
    dataset: str = "audit",
    methods=("md5", "phash", "features"),
    model_factory=default_model,
) -> DataFrame:
    """Whole leak job from image folders: ``test_image, exact_train_image, best_method`` per test file.

    Paths are relative to ``base``.  Only the bytes of undecodable files are
    compared; they are listed in ``quarantined``.  Writes the pair report and
    its summary as ``detect_leaks`` does.
    """
    out_dir = out_dir or scratch_dir(spark, "detect_leaks_in_folders")
    files = scan_image_files(spark, base, train_root, test_roots)
    sums = _persist(fp.content_digests(files))
    found = []
    if "md5" in methods:
        found.append(ops.exact_leaks(sums))
    if "phash" in methods or "features" in methods:
        prints = _persist(fingerprint_images(files, model_factory=model_factory if "features" in methods else None))
        sinks.write_parquet(quarantined(prints), f"{out_dir}/quarantined")
        if "phash" in methods:
            found.append(ops.hamming_leaks(perceptual_hashes(prints)))
        if "features" in methods:
            found.append(ops.cosine_leaks(fp.usable_vectors(image_embeddings(prints))))
    report = _persist(ops.dedup_leak_pairs(ops.union_leaks(*(found or [ops.empty_leaks(spark)]))))
    write_leak_report(report, sums, dataset, out_dir)
    exact = F.max(F.when(F.col("method") == METHOD_EXACT, F.col("train_image")))
    best = report.groupBy("test_image").agg(
        exact.alias("exact_train_image"), F.min_by("method", ops.method_rank(F.col("method"))).alias("best_method")
    )
    return sums.where(F.col("split") == VAL).select(F.col("image_path").alias("test_image")).join(best, "test_image", "left")


def leak_totals(runs: DataFrame, reports: DataFrame, folder: str) -> DataFrame:
    """Add a series of leak checks to the summaries in ``folder``; running totals of all runs there."""
    add_runs(runs, reports, folder)
    return running_totals(runs.sparkSession, folder)
