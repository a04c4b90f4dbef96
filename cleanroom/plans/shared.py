"""Intermediate results shared by the queries of one session.

Several queries rest on the same layers (the leak report, the reviewed
manifest, the removal list).  Each layer is built once per session and table
folder and persisted, so a job that needs it twice, or several queries run
in one session, compute it once.  New or changed files drop the layers.  Plans holding Python functions are never
equal to each other, so Spark's cache alone would not recognise them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

_LAYERS: dict[tuple, DataFrame] = {}
_STATES: dict[tuple, int] = {}


def _files(spark: SparkSession, root: str) -> int:
    """A hash of the names, sizes and times of the folder's files."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found, files = [], fs.listFiles(path, True)
    while files.hasNext():
        file = files.next()
        found.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return hash(tuple(sorted(found)))


def layer(spark: SparkSession, root: str, name: str, build: Callable[[], DataFrame], *params) -> DataFrame:
    """The persisted layer ``name`` of folder ``root``, built on first use."""
    own = (id(spark), spark.sparkContext.applicationId, root.rstrip("/"))
    files = _files(spark, root)
    if _STATES.get(own) != files:  # the tables have changed since the layers were built
        for old in [k for k in _LAYERS if k[:3] == own]:
            _LAYERS.pop(old).unpersist()
        _STATES[own] = files
    key = (*own, name, params)
    df = _LAYERS.get(key)
    if df is None:
        df = build().persist(StorageLevel.MEMORY_AND_DISK)
        _LAYERS[key] = df
    return df


def forget(spark: SparkSession) -> None:
    """Drop every layer of ``spark`` (they are also unpersisted)."""
    for key in [k for k in _LAYERS if k[0] == id(spark)]:
        _LAYERS.pop(key).unpersist()


def forget_folder(spark: SparkSession, root: str) -> None:
    """Drop the layers of one table folder, when a job is done with it and goes on to others."""
    for key in [k for k in _LAYERS if k[0] == id(spark) and k[2] == root.rstrip("/")]:
        _LAYERS.pop(key).unpersist()
