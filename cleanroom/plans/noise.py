"""Label-noise experiments over a folder of audit tables.

Noise is injected into the training labels of the distinct listed files: a
seeded, exact share is moved to another class (uniformly, or towards a class
commonly confused with the true one), part of it is then restored to simulate
a cleaning pass, and every label left changed gets an audit row.  The chosen
rows depend only on file paths and the seed, never on partitioning, so the
results cannot be stated as fixed SQL; the tests check their laws instead.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanroom.functions.splits import TRAIN, resolve_split
from cleanroom.operators import sampling as smp
from cleanroom.plans.shared import layer
from cleanroom.session import scratch_dir
from cleanroom.sources import sinks
from cleanroom.sources.tables import read_table, table_path

RATE = 0.20
DETECTION_RATE = 0.80
SEED = 42


def train_samples(spark: SparkSession, root: str) -> DataFrame:
    """Distinct training files with a label: ``image_path, image_id, label``."""
    files = read_table(spark, root, "image_files")
    resolved = files.select(
        "image_path", "image_id", "label", resolve_split(F.col("split"), F.col("image_path")).alias("split")
    )
    return (
        resolved.where((F.col("split") == TRAIN) & F.col("label").isNotNull())
        .select("image_path", "image_id", "label")
        .dropDuplicates(["image_path"])
    )


def noisy_labels(spark: SparkSession, root: str, rate: float = RATE, seed: int = SEED) -> DataFrame:
    classes = read_table(spark, root, "class_neighbours").select("label")
    return layer(spark, root, "noisy_labels", lambda: smp.inject_label_noise(train_samples(spark, root), classes, rate, seed), rate, seed)


def repaired_labels(
    spark: SparkSession, root: str, rate: float = RATE, detection_rate: float = DETECTION_RATE, seed: int = SEED
) -> DataFrame:
    return layer(
        spark,
        root,
        "repaired_labels",
        lambda: smp.restore_labels(noisy_labels(spark, root, rate, seed), detection_rate, seed),
        rate,
        detection_rate,
        seed,
    )


def inject_label_noise(spark: SparkSession, root: str) -> DataFrame:
    """A fifth of the training labels moved to another class, uniformly, seed 42."""
    return noisy_labels(spark, root).select("image_path", "image_id", "original_label", "label", "noisy")


def restore_labels(spark: SparkSession, root: str) -> DataFrame:
    """The uniform noise with four fifths of the corrupted labels restored."""
    return repaired_labels(spark, root).select("image_path", "original_label", "label", "noisy", "restored")


def inject_neighbor_noise(spark: SparkSession, root: str, rate: float = RATE, seed: int = SEED) -> DataFrame:
    """A fifth of the eligible training labels moved to a neighbouring class, seed 42."""
    neighbours = read_table(spark, root, "class_neighbours")
    out = smp.inject_neighbor_noise(train_samples(spark, root), neighbours, rate, seed)
    return out.select("image_path", "original_label", "label", "noisy")


def noise_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Audit rows of the labels left changed after injection and partial repair."""
    return smp.noise_manifest(repaired_labels(spark, root), "uniform", RATE, SEED)


#: Share of noisy labels, and share of those restored, by experiment of the label-noise study.
EXPERIMENTS = {
    "clean": (0.0, 0.0),
    "noise_20": (0.20, 0.0),
    "noise_20_cleaned": (0.20, 0.80),
    "noise_40": (0.40, 0.0),
    "noise_40_cleaned": (0.40, 0.60),
}


def noise_experiment_labels(spark: SparkSession, root: str, out_dir: str | None = None, seed: int = SEED) -> DataFrame:
    """Whole preparation of a label-noise study: the training labels of every experiment in ``EXPERIMENTS``.

    Writes them below ``out_dir`` as ``labels``, with a folder per experiment, and the labels left changed as
    ``noise_manifests``, with a folder per experiment with noise.  A cleaned experiment has the noisy files of its partner.
    """
    out_dir = out_dir or scratch_dir(spark, "noise_experiments")
    tables = []
    for name, (rate, restored) in EXPERIMENTS.items():
        if restored:
            labels = repaired_labels(spark, root, rate, restored, seed)
        elif rate:
            labels = noisy_labels(spark, root, rate, seed).withColumn("restored", F.lit(False))
        else:
            labels = train_samples(spark, root).select("*", F.col("label").alias("original_label"), F.lit(False).alias("noisy"), F.lit(False).alias("restored"))
        tables.append(labels.select(F.lit(name).alias("experiment"), "image_path", "image_id", "original_label", "label", "noisy", "restored"))
    every = reduce(DataFrame.unionByName, tables)
    sinks.write_parquet(every, f"{out_dir}/labels", partition_by=["experiment"])
    written = spark.read.schema(every.schema).parquet(f"{out_dir}/labels").select(every.columns)
    manifests = [
        smp.noise_manifest(written.where(F.col("experiment") == name), "uniform", rate, seed).withColumn("experiment", F.lit(name))
        for name, (rate, _) in EXPERIMENTS.items() if rate
    ]
    sinks.write_parquet(reduce(DataFrame.unionByName, manifests), f"{out_dir}/noise_manifests", partition_by=["experiment"])
    return written


def learn_class_neighbours(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The classes that a model's predictions most often confuse with each class, with counts.

    The lists are also written to ``out_dir`` as a ``class_neighbours`` table, from which
    ``inject_neighbor_noise`` makes errors like the model's own.
    """
    learned = smp.confusions(read_table(spark, root, "predictions"))
    sinks.write_parquet(learned.select("label", "neighbours"), table_path(out_dir or scratch_dir(spark, "class_neighbours"), "class_neighbours"))
    return learned


LEARN_CLASS_NEIGHBOURS_SQL = """
WITH p AS (SELECT label, ranked[1] AS predicted FROM (SELECT DISTINCT * FROM predictions) WHERE label IS NOT NULL AND ranked[1] IS NOT NULL),
n AS (
  SELECT *, row_number() OVER (PARTITION BY label ORDER BY times DESC, predicted) AS place
  FROM (SELECT label, predicted, count(*) AS times FROM p WHERE label <> predicted GROUP BY ALL)
)
SELECT t.*, coalesce(neighbours, []) AS neighbours, coalesce(times, []) AS times
FROM (SELECT label, count(*) AS predictions, count(*) FILTER (WHERE label <> predicted) AS errors FROM p GROUP BY label) t
LEFT JOIN (SELECT label, list(predicted ORDER BY place) AS neighbours, list(times ORDER BY place) AS times FROM n WHERE place <= 8 GROUP BY label) l USING (label)
"""
