"""Image jobs: decode every file once, quarantine failures, hash and embed the rest.

The file bytes never leave the task that read them: ``fingerprint_images``
runs one Arrow-batched ``mapInPandas`` pass over ``(image_path, split,
content)`` that decodes each image and emits its status, size, perceptual hash
and (optionally) feature vector.  Only these small columns continue; listing
repeats are removed afterwards, on the small rows, so the bytes are never
shuffled.  Quarantined rows carry a reason and no fingerprint, so nothing
downstream can hash or embed them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cleanroom.functions import imaging

OK, QUARANTINED = "ok", "quarantined"

FINGERPRINT_SCHEMA = T.StructType(
    [
        T.StructField("image_path", T.StringType()),
        T.StructField("split", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("channels", T.IntegerType()),
        T.StructField("phash", T.LongType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
    ]
)

ModelFactory = Callable[[], Callable[[np.ndarray], np.ndarray]]


def default_model() -> Callable[[np.ndarray], np.ndarray]:
    return imaging.pooled_colour_features


default_model.cache_key = "pooled_colour_features"

# Models built in this Python worker, by the factory's ``cache_key``.  Spark
# reuses Python workers across tasks, so a model is loaded once per worker.
_MODELS: dict = {}


def _model_for(factory: ModelFactory):
    key = getattr(factory, "cache_key", None)
    if key is None:
        return factory()
    if key not in _MODELS:
        _MODELS[key] = factory()
    return _MODELS[key]


def _reason(content) -> str:
    if content is None:
        return "unreadable"
    if len(content) == 0:
        return "empty"
    return "undecodable"


def _fingerprint_batches(hash_size: int, model_factory: ModelFactory | None, batch_size: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = _model_for(model_factory) if model_factory is not None else None
        for pdf in batches:
            n = len(pdf)
            status, reason = [OK] * n, [None] * n
            width, height, channels = [None] * n, [None] * n, [None] * n
            hashes, vectors = [None] * n, [None] * n
            pending, pending_rows = [], []

            def embed():
                if pending:
                    for row, vector in zip(pending_rows, np.asarray(model(np.stack(pending)), dtype=np.float32)):
                        vectors[row] = vector.tolist()
                    pending.clear()
                    pending_rows.clear()

            for i, content in enumerate(pdf["content"]):
                try:
                    rgb = imaging.decode(content)
                except imaging.DecodeError:
                    status[i], reason[i] = QUARANTINED, _reason(content)
                    continue
                height[i], width[i], channels[i] = int(rgb.shape[0]), int(rgb.shape[1]), 3
                hashes[i] = imaging.phash(rgb, hash_size)
                if model is not None:
                    pending.append(imaging.preprocess(rgb))
                    pending_rows.append(i)
                    if len(pending) == batch_size:  # prepared images are large, so few are held at a time
                        embed()
            embed()
            yield pd.DataFrame(
                {
                    "image_path": pdf["image_path"],
                    "split": pdf["split"],
                    "status": status,
                    "reason": reason,
                    "width": pd.array(width, dtype="Int32"),
                    "height": pd.array(height, dtype="Int32"),
                    "channels": pd.array(channels, dtype="Int32"),
                    "phash": pd.array(hashes, dtype="Int64"),
                    "embedding": vectors,
                }
            )

    return run


def fingerprint_images(
    files: DataFrame,
    hash_size: int = 8,
    model_factory: ModelFactory | None = None,
    batch_size: int = 32,
) -> DataFrame:
    """Decode ``files`` (``image_path, split, content``) once and fingerprint the good ones.

    One row per distinct ``image_path``.  ``model_factory`` builds the feature
    model (a function from a float32 batch of shape (n, 3, 224, 224) to
    (n, d)); a factory with a ``cache_key`` attribute is called once per
    Python worker, otherwise once per task.  Without it no vectors are
    computed.  Only the
    64-bit hash is supported (``hash_size`` 8).
    """
    if hash_size != 8:
        raise ValueError("only 8 x 8 hashes fit the 64-bit hash column")
    slim = files.select("image_path", "split", "content")
    out = slim.mapInPandas(_fingerprint_batches(hash_size, model_factory, batch_size), FINGERPRINT_SCHEMA)
    return out.dropDuplicates(["image_path"])


def decoded_status(fingerprints: DataFrame) -> DataFrame:
    return fingerprints.select("image_path", "status", "reason", "width", "height", "channels")


def quarantined(fingerprints: DataFrame) -> DataFrame:
    return fingerprints.where(F.col("status") == QUARANTINED).select("image_path", "split", "reason")


def perceptual_hashes(fingerprints: DataFrame) -> DataFrame:
    """``image_path, split, phash`` of the decodable images."""
    return fingerprints.where(F.col("status") == OK).select("image_path", "split", "phash")


def image_embeddings(fingerprints: DataFrame) -> DataFrame:
    """``image_path, split, embedding`` of the decodable images."""
    return fingerprints.where((F.col("status") == OK) & F.col("embedding").isNotNull()).select(
        "image_path", "split", "embedding"
    )
