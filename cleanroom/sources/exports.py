"""Readers for the external auditor's exports: duplicate clusters and flags.

Field names vary between exports, so aliases are resolved once here and the
rest of the library sees fixed schemas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cleanroom.operators.ranking import rank_by
from cleanroom.sources.sinks import CSV_READ_OPTIONS

_S = T.StringType()

# Member fields under every accepted name.
_MEMBER_ALIASES = T.StructType(
    [T.StructField(n, _S) for n in ("id", "image_id", "path", "image_path", "filename", "label", "class", "category")]
)
_CLUSTER_ALIASES = T.StructType(
    [
        T.StructField("cluster_id", _S),
        T.StructField("id", _S),
        T.StructField("images", T.ArrayType(_MEMBER_ALIASES)),
        T.StructField("members", T.ArrayType(_MEMBER_ALIASES)),
    ]
)
# One schema reads a bare array of clusters (one row per element) and an
# object wrapping the array under 'clusters' or 'duplicates' (one row).
CLUSTER_EXPORT_SCHEMA = T.StructType(
    [
        *_CLUSTER_ALIASES.fields,
        T.StructField("clusters", T.ArrayType(_CLUSTER_ALIASES)),
        T.StructField("duplicates", T.ArrayType(_CLUSTER_ALIASES)),
    ]
)


def _members(arr):
    return F.transform(
        arr,
        lambda m: F.struct(
            F.coalesce(m["id"], m["image_id"]).alias("id"),
            F.coalesce(m["path"], m["image_path"]).alias("path"),
            F.coalesce(m["label"], m["class"], m["category"]).alias("label"),
            m["filename"].alias("filename"),
        ),
    )


def read_cluster_export(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Clusters of one or more JSON export files.

    Returns ``file, wrapper, index, cluster_id, images`` where ``wrapper`` is
    ``array``, ``clusters`` or ``duplicates`` and ``index`` the cluster's place in
    its file's array.  A file whose object has neither wrapper gives no rows; a
    file with both uses ``clusters``.  A JSON document is parsed by one task, so
    very large exports should be split into several files or given as JSON
    Lines of clusters.
    """
    raw = (
        spark.read.schema(CLUSTER_EXPORT_SCHEMA)
        .option("multiLine", "true")
        .json(path)
        .withColumn("file", F.col("_metadata.file_path"))
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    # The wrapper's name is settled first, else every cluster's row would carry the whole array along.
    arrays = raw.where(F.col("clusters").isNotNull() | F.col("duplicates").isNotNull()).select(
        "file",
        F.when(F.col("clusters").isNotNull(), F.lit("clusters")).otherwise(F.lit("duplicates")).alias("wrapper"),
        F.coalesce("clusters", "duplicates").alias("_all"),
    )
    wrapped = arrays.select("file", "wrapper", F.posexplode("_all").alias("index", "c"))
    wrapped = wrapped.select("file", "wrapper", F.col("index").cast("long"), "c.*")
    elements = raw.where(F.col("clusters").isNull() & F.col("duplicates").isNull())
    # Elements of a bare array keep file order inside the file's single task.
    first = elements.groupBy("file").agg(F.min("_mid").alias("_first"))
    bare = elements.where(F.col("images").isNotNull() | F.col("members").isNotNull()).join(first, "file").select(
        "file",
        F.lit("array").alias("wrapper"),
        (F.col("_mid") - F.col("_first")).alias("index"),
        *[F.col(f.name) for f in _CLUSTER_ALIASES.fields],
    )
    both = wrapped.unionByName(bare)
    return both.select(
        "file",
        "wrapper",
        "index",
        F.coalesce("cluster_id", "id").alias("cluster_id"),
        _members(F.coalesce("images", "members")).alias("images"),
    )


def read_cluster_lines(spark: SparkSession, path: str) -> DataFrame:
    """Clusters of JSON Lines files, one cluster object per line; same columns as ``read_cluster_export``.

    Unlike one JSON document, a JSON Lines file is split over many tasks, so a
    very large export is read in parallel.  ``wrapper`` is ``lines`` and
    ``index`` the line's place among the file's clusters, found by a
    distributed sort (file, block, place in block) and per-partition offsets,
    never by gathering a file in one task.
    """
    raw = spark.read.schema(_CLUSTER_ALIASES).json(path).select(
        "*",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    raw = raw.where(F.col("images").isNotNull() | F.col("members").isNotNull())
    ranked, _ = rank_by(raw, [F.col("file").asc(), F.col("_block").asc(), F.col("_mid").asc()], "_pos")
    first = ranked.groupBy("file").agg(F.min("_pos").alias("_first"))
    placed = ranked.join(first, "file")
    return placed.select(
        "file",
        F.lit("lines").alias("wrapper"),
        (F.col("_pos") - F.col("_first")).cast("long").alias("index"),
        F.coalesce("cluster_id", "id").alias("cluster_id"),
        _members(F.coalesce("images", "members")).alias("images"),
    )


# Flag export: the eight columns under their accepted names, in preference order.
FLAG_ALIASES = {
    "image_id": ("image_id", "id"),
    "image_path": ("image_path", "path"),
    "label": ("label", "class", "current_label"),
    "issue_type": ("issue_type", "flag"),
    "confidence": ("confidence",),
    "suggested_label": ("suggested_label",),
    "reason": ("reason",),
    "split": ("split",),
}


# Values of columns that an export lacks; the others are null.
ABSENT_COLUMNS = {"split": "train", "confidence": 0.0}


def _resolve_aliases(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The eight flag columns from whichever accepted name is present; empty text is null.

    Without a split column all rows are training files, and without a
    confidence column all confidences are 0.
    """
    cols = []
    present = set(df.columns)
    for name, aliases in FLAG_ALIASES.items():
        found = next((a for a in aliases if a in present), None)
        if found is None:
            col = F.lit(ABSENT_COLUMNS.get(name)).cast("double" if name == "confidence" else "string")
        elif name == "confidence":
            col = F.expr(f"try_cast(`{found}` AS DOUBLE)")
        else:
            raw = F.col(f"`{found}`").cast("string")
            col = F.when(raw != "", raw)
        cols.append(col.alias(name))
    return df.select(*cols, *keep)


def _columns_json(spark: SparkSession, path: str) -> DataFrame:
    """Rows of column-oriented JSON files: ``{"column": {"row key": value, ...}, ...}``.

    Every (column, row, value) cell is exploded and the cells are regrouped by
    file and row key; only the accepted column names that occur are
    pivoted.  Row keys that are integers order numerically.
    """
    cells_type = T.MapType(_S, T.MapType(_S, _S))
    docs = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("_file"), F.from_json("value", cells_type).alias("doc")
    )
    cols = docs.select("_file", F.explode("doc").alias("_col", "cells"))
    cells = cols.select("_file", "_col", F.explode("cells").alias("_row", "_value"))
    # Aliases apply by column presence, so the present names are needed (a handful of values).
    accepted = {a for aliases in FLAG_ALIASES.values() for a in aliases}
    names = sorted(r[0] for r in cols.select("_col").distinct().collect() if r[0] in accepted)
    rows = cells.groupBy("_file", "_row").pivot("_col", names).agg(F.first("_value"))
    order = F.coalesce(F.expr("try_cast(_row AS BIGINT)"), F.lit(None).cast("long"))
    return rows.select("*", order.alias("_pos"))


def read_flag_export(spark: SparkSession, path: str, orient: str = "records") -> DataFrame:
    """Flags from a ``.csv`` or ``.json`` export, mapped to the eight flag columns, in file order.

    Text is kept exactly (commas, quotes, newlines, surrounding spaces); empty
    values become null.  JSON is an array of records (or JSON Lines) by
    default; ``orient="columns"`` reads the column-oriented form that
    spreadsheet tools and pandas also write.  A CSV or JSON document is parsed
    whole by one task, so rows keep their order inside a file; files are
    ordered by path.  Without an id column, rows are numbered from 0.  Any
    other suffix is an error.
    """
    lower = path.lower().rstrip("/")
    if lower.endswith(".csv"):
        raw = spark.read.options(**CSV_READ_OPTIONS).csv(path)
    elif lower.endswith(".json") and orient == "columns":
        ordered = _columns_json(spark, path)
        return _resolve_aliases(ordered, ("_file", "_pos", "_row")).orderBy("_file", "_pos", "_row").drop(
            "_file", "_pos", "_row"
        )
    elif lower.endswith(".json"):
        raw = spark.read.option("multiLine", "true").option("primitivesAsString", "true").json(path)
    else:
        raise ValueError(f"unsupported flag export format: {path!r} (expected .csv or .json)")
    ordered = raw.select(
        "*", F.col("_metadata.file_path").alias("_file"), F.monotonically_increasing_id().alias("_pos")
    )
    if not set(FLAG_ALIASES["image_id"]) & set(raw.columns):
        ranked, _ = rank_by(ordered, [F.col("_file").asc(), F.col("_pos").asc()], "_rank")
        ordered = ranked.withColumn("image_id", F.col("_rank") - 1).drop("_rank")
    return _resolve_aliases(ordered, ("_file", "_pos")).orderBy("_file", "_pos").drop("_file", "_pos")


def quarantine_flags(flags: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split flags into usable rows and quarantined rows with a reason.

    A row is unusable when it has neither id nor path, or a confidence outside
    [0, 1].
    """
    reason = (
        F.when(F.col("image_id").isNull() & F.col("image_path").isNull(), F.lit("no_id_or_path"))
        .when((F.col("confidence") < 0) | (F.col("confidence") > 1), F.lit("confidence_out_of_range"))
    )
    tagged = flags.withColumn("_quarantine", reason)
    good = tagged.where(F.col("_quarantine").isNull()).drop("_quarantine")
    bad = tagged.where(F.col("_quarantine").isNotNull()).withColumnRenamed("_quarantine", "quarantine_reason")
    return good, bad


def load_flag_export(spark: SparkSession, path: str, quarantine: str, orient: str = "records") -> DataFrame:
    """The usable flags of an export; the others are written to the folder ``quarantine`` with a reason."""
    good, bad = quarantine_flags(read_flag_export(spark, path, orient))
    bad.write.mode("errorifexists").parquet(quarantine)
    return good
