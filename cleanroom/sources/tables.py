"""Fixed schemas of the audit's input tables and a reader for a folder of them.

Reading with a declared schema keeps the plan stable, lets Catalyst prune
columns and push filters into the Parquet scan, and fails fast on drift.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _D = T.StringType(), T.LongType(), T.DoubleType()

MEMBER = T.StructType(
    [
        T.StructField("id", _S),
        T.StructField("path", _S),
        T.StructField("label", _S),
        T.StructField("filename", _S),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "image_files": T.StructType(
        [
            T.StructField("image_id", _S),
            T.StructField("image_path", _S),
            T.StructField("split", _S),
            T.StructField("label", _S),
            T.StructField("content", T.BinaryType()),
        ]
    ),
    "phashes": T.StructType(
        [T.StructField("image_path", _S), T.StructField("split", _S), T.StructField("phash", _L)]
    ),
    "image_vectors": T.StructType(
        [
            T.StructField("image_path", _S),
            T.StructField("split", _S),
            T.StructField("embedding", T.ArrayType(T.FloatType())),
        ]
    ),
    "flag_export": T.StructType(
        [
            T.StructField("image_id", _S),
            T.StructField("image_path", _S),
            T.StructField("label", _S),
            T.StructField("issue_type", _S),
            T.StructField("confidence", _D),
            T.StructField("suggested_label", _S),
            T.StructField("reason", _S),
            T.StructField("split", _S),
        ]
    ),
    "dup_clusters": T.StructType(
        [
            T.StructField("position", _L),
            T.StructField("cluster_id", _S),
            T.StructField("images", T.ArrayType(MEMBER)),
        ]
    ),
    "review_log": T.StructType(
        [
            T.StructField("decision_id", _L),
            T.StructField("split", _S),
            T.StructField("image_id", _S),
            T.StructField("tags", T.ArrayType(_S)),
            T.StructField("action", _S),
            T.StructField("new_label", _S),
            T.StructField("reviewer", _S),
            T.StructField("review_date", T.TimestampNTZType()),
            T.StructField("logged_at", T.TimestampNTZType()),
        ]
    ),
    "predictions": T.StructType(
        [
            T.StructField("image_id", _S),
            T.StructField("label", _S),
            T.StructField("ranked", T.ArrayType(_S)),
        ]
    ),
    "class_neighbours": T.StructType(
        [T.StructField("label", _S), T.StructField("neighbours", T.ArrayType(_S))]
    ),
}

SCHEMAS["cross_reviews"] = SCHEMAS["review_log"]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table of a folder with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
