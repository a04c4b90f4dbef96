"""Image queries over the listed files: decoding with quarantine, perceptual hashes, features.

All three rest on one decoding pass (``fingerprint_images``) that is
persisted, so the bytes are read and decoded once however many of the
results are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanroom.functions.splits import resolve_split
from cleanroom.operators import images as img
from cleanroom.session import scratch_dir
from cleanroom.sources import sinks
from cleanroom.plans.shared import layer
from cleanroom.sources.tables import read_table


def listed_files(spark: SparkSession, root: str) -> DataFrame:
    files = read_table(spark, root, "image_files")
    return files.select("image_path", resolve_split(F.col("split"), F.col("image_path")).alias("split"), "content")


def fingerprints(spark: SparkSession, root: str, model_factory=None) -> DataFrame:
    return layer(
        spark,
        root,
        "fingerprints",
        lambda: img.fingerprint_images(listed_files(spark, root), model_factory=model_factory),
        model_factory,
    )


def decode_images(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Status of every listed file; quarantined ones are also written with their reason.

    The quarantine table goes to ``out_dir/quarantined`` (a fresh folder by
    default), apart from the good rows.
    """
    out_dir = out_dir or scratch_dir(spark, "decode_images")
    fp = fingerprints(spark, root)
    sinks.write_parquet(img.quarantined(fp), f"{out_dir}/quarantined")
    return img.decoded_status(fp)


# The same statuses stated on the bytes, for PNG content: a complete file starts with the PNG
# signature and ends with the IEND chunk, and its IHDR chunk gives width and height.
DECODE_IMAGES_SQL = """
SELECT image_path,
       CASE WHEN ok THEN 'ok' ELSE 'quarantined' END AS status,
       CASE WHEN content IS NULL THEN 'unreadable' WHEN octet_length(content) = 0 THEN 'empty'
            WHEN NOT ok THEN 'undecodable' END AS reason,
       CASE WHEN ok THEN ('0x' || substr(hx, 33, 8))::BIGINT::INTEGER END AS width,
       CASE WHEN ok THEN ('0x' || substr(hx, 41, 8))::BIGINT::INTEGER END AS height,
       CASE WHEN ok THEN 3 END AS channels
FROM (
  SELECT image_path, content, hx,
         coalesce(octet_length(content) > 33 AND substr(hx, 1, 16) = '89504E470D0A1A0A'
                  AND right(hx, 24) = '0000000049454E44AE426082', false) AS ok
  FROM (SELECT DISTINCT image_path, content, hex(content) AS hx FROM image_files)
)
"""


def perceptual_hashes(spark: SparkSession, root: str) -> DataFrame:
    """64-bit DCT perceptual hash of every decodable listed image."""
    return img.perceptual_hashes(fingerprints(spark, root))


def embed_images(spark: SparkSession, root: str, model_factory=img.default_model) -> DataFrame:
    """Feature vector of every decodable listed image from the given model."""
    return img.image_embeddings(fingerprints(spark, root, model_factory))
