"""Prepare the ``documents`` table for training: from raw texts to checked token ids.

Each stage is a function of (spark, docs, sf_dir), where ``docs`` is what the stage
before it kept and ``sf_dir`` the folder of the tables.  ``run`` writes every
stage's rows as Parquet before the next one reads them, so a lost executor never
costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanroom.llm.byte_bpe import encode_texts, multilingual_ranks
from cleanroom.llm.decontamination import decontaminate
from cleanroom.llm.jaccard_join import keep_one_of_each
from cleanroom.llm.line_dedup import remove_repeated_lines
from cleanroom.llm.quality import score_quality
from cleanroom.session import scratch_dir


def _tuned(spark: SparkSession) -> None:
    """Send texts to Python in small batches: by default one holds 10,000 rows, tens of MB of long texts, several times per task."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def _recounted(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of ``docs``, with ``n_chars`` of the text as it is now."""
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.char_length("text").cast("long"))
    return docs.select(columns)


def _new_name(docs: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``docs`` has such a column."""
    while name in docs.columns:
        name += "_"
    return name


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep; those without a text go."""
    _tuned(spark)
    score = _new_name(docs, "quality")
    return score_quality(docs, into=score).where(f"`{score}`.kept").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that stand in an earlier one; those with nothing else go.

    Null and empty texts repeat nothing and stay.
    """
    _tuned(spark)
    removed = _new_name(docs, "_removed")
    kept = remove_repeated_lines(docs, removed=removed).where(rf"`{removed}` = 0 OR text RLIKE '[^ \t-\r]'")
    return _recounted(kept, docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates; null and empty texts are in no group and stay."""
    _tuned(spark)
    return keep_one_of_each(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark; those that are mostly benchmark go, null texts stay."""
    _tuned(spark)
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _recounted(decontaminate(docs, items), docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to; a null text counts as empty."""
    _tuned(spark)
    coded = encode_texts(docs.select("doc_id", "text"), multilingual_ranks(), decoded="text")
    return coded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids", "text")


STAGES = [
    ("quality rules", drop_low_quality),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; the result of the last one."""
    folder = scratch_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
