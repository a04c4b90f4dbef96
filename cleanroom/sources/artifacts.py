"""Cleaning artifacts on disk: review CSV, removal lists, relabel maps, class folders.

These are the files people and downstream tools exchange: a manifest CSV that
opens in a spreadsheet, a plain list of ids to drop, a JSON object mapping ids
to new labels, and the cleaned files laid out by split and class.  Writers and
readers here keep text exact (quotes, commas, newlines, non-ASCII) so that a
round trip gives back what was written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cleanroom.operators.ranking import positioned
from cleanroom.sources import sinks

# Manifest columns with a non-string type; every other column is text.
_TYPED = {"vl_confidence": "double", "review_date": "timestamp_ntz"}


def manifest_for_csv(manifest: DataFrame) -> DataFrame:
    """The manifest with list columns joined by ',' so that it fits a CSV cell.

    An empty tag list becomes null, as an empty cell reads back.
    """
    cols = []
    for f in manifest.schema.fields:
        if isinstance(f.dataType, T.ArrayType):
            joined = F.array_join(F.col(f.name), ",")
            cols.append(F.when(F.size(f.name) > 0, joined).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return manifest.select(*cols)


def write_report_csv(manifest: DataFrame, path: str, order_by: Sequence[str] = (), single_file: bool = True) -> str:
    """Write the manifest as one CSV file with a header and standard quoting.

    One file means one writing task; a manifest too large for that becomes a folder
    of files with ``single_file=False``, which ``read_manifest`` reads as well.
    """
    return sinks.write_csv(manifest_for_csv(manifest), path, single_file, order_by)


_WHOLE_NUMBER = r"^(-?[0-9]+)\.0$"


def read_manifest(spark: SparkSession, path: str, tag_columns=("user_tags",)) -> DataFrame:
    """Reload a manifest CSV, binding columns by header name in any order.

    Tags split on ',' with empty pieces dropped; ``new_label`` written as a
    whole number with ``.0`` (as spreadsheet tools do) loses the ``.0``;
    confidences are doubles and review dates timestamps; empty cells (quoted
    or not) are null.
    """
    raw = sinks.read_csv_strings(spark, path)
    cols = []
    for c in raw.columns:
        col = F.col(f"`{c}`")
        if c in tag_columns:
            col = F.filter(F.split(F.coalesce(col, F.lit("")), ","), lambda x: x != "")
        elif c == "new_label":
            col = F.when(col != "", F.regexp_replace(col, _WHOLE_NUMBER, "$1"))
        elif c in _TYPED:
            col = col.cast(_TYPED[c])
        else:
            col = F.when(col != "", col)
        cols.append(col.alias(c))
    return raw.select(*cols)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of one text file with their 1-based number: ``line_no, value``."""
    text = spark.read.text(path)
    numbered, _ = positioned(text, "_line0")
    return numbered.select((F.col("_line0") + 1).alias("line_no"), "value")


def write_removal_list(ids: DataFrame, path: str) -> str:
    """Write ids (first column) sorted ascending as strings, one per line, as one text file."""
    return sinks.write_sorted_lines(ids.select(F.col(ids.columns[0]).cast("string")), path)


def read_removal_list(spark: SparkSession, path: str) -> DataFrame:
    """Distinct non-blank, trimmed lines of a removal list: ``image_id``."""
    text = spark.read.text(path)
    return text.select(F.trim("value").alias("image_id")).where(F.col("image_id") != "").distinct()


def write_json_object(entries: DataFrame, path: str) -> str:
    """Write ``(key, value)`` rows as one JSON object in one file, one member per line.

    The object is streamed as lines (``{``, members, ``}``) in key order by the one
    task that sorts and writes them, so no single row or group ever holds the whole map.
    """
    k, v = entries.columns[:2]
    first = entries.select(F.min(k)).scalar()
    member = F.regexp_replace(F.to_json(F.create_map(F.col(k), F.col(v))), r"^\{|\}$", "")
    body = entries.select(
        F.lit(1).alias("_part"),
        F.col(k).alias("_key"),
        F.concat(F.when(F.col(k) == first, F.lit("")).otherwise(F.lit(",")), member).alias("value"),
    )
    spark = entries.sparkSession
    edges = spark.createDataFrame([(0, None, "{"), (2, None, "}")], "_part int, _key string, value string")
    lines = edges.unionByName(body).repartition(1).sortWithinPartitions("_part", "_key").select("value")
    return sinks.write_lines(lines, path, single_file=True)


def read_json_object(spark: SparkSession, path: str, key: str = "key", value: str = "value") -> DataFrame:
    """Members of JSON object files as rows ``(key, value)``; each file is one object.

    A JSON document can only be parsed whole, so each file is read by one task.
    """
    docs = spark.read.text(path, wholetext=True)
    parsed = docs.select(F.explode(F.from_json("value", T.MapType(T.StringType(), T.StringType()))).alias(key, value))
    return parsed


def write_relabel_map(relabels: DataFrame, out_dir: str) -> dict[str, str]:
    """Write one JSON object ``{image_id: new_label}`` per split to ``{split}.json``.

    The distinct splits are a handful of names and the only values gathered.
    """
    splits = sorted(r[0] for r in relabels.select("split").distinct().collect())
    paths = {}
    for s in splits:
        part = relabels.where(F.col("split") == s).select("image_id", "new_label")
        paths[s] = write_json_object(part, f"{out_dir}/{s}.json")
    return paths


def read_relabel_maps(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Rows ``split, image_id, new_label`` of the relabel map file of each split."""
    frames = [
        read_json_object(spark, p, "image_id", "new_label").select(F.lit(s).alias("split"), "image_id", "new_label")
        for s, p in paths.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def read_cleaning_artifacts(spark: SparkSession, removal_files: dict[str, str], relabel_files: dict[str, str]) -> DataFrame:
    """Removal lists and relabel maps of each split as keyed rows.

    Returns ``kind, split, image_id, new_label`` with kind ``remove`` (one row
    per distinct id of a removal list) or ``relabel``.
    """
    null_s = F.lit(None).cast("string")
    parts = [
        read_removal_list(spark, p).select(F.lit("remove").alias("kind"), F.lit(s).alias("split"), "image_id", null_s.alias("new_label"))
        for s, p in removal_files.items()
    ]
    if relabel_files:
        parts.append(read_relabel_maps(spark, relabel_files).select(F.lit("relabel").alias("kind"), "split", "image_id", "new_label"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("image_path", T.StringType()),
        T.StructField("image_id", T.StringType()),
        T.StructField("content", T.BinaryType()),
        T.StructField("split", T.StringType()),
        T.StructField("label", T.StringType()),
    ]
)


_NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


def _folder_of(label: Column) -> Column:
    """Folder name of a label.

    Spark names the folder of nulls itself and would put empty text there too, so a
    percent sign goes before empty labels, and before those that would then be unclear.
    """
    unclear = (label == "") | label.startswith("%") | (label == _NULL_FOLDER)
    return F.when(unclear, F.concat(F.lit("%"), label)).otherwise(label)


def _label_of(folder: Column) -> Column:
    return F.when(folder.startswith("%"), F.substring(folder, 2, 2**31 - 1)).otherwise(folder)


def export_by_class(files: DataFrame, out_dir: str, images_per_file: int = 10_000) -> DataFrame:
    """Write files (with ``content``) into ``split=<s>/label=<l>`` folders; describe what was written.

    A class is shuffled into parts of about ``images_per_file`` images, each
    written as one file, so small classes have one file and large ones are
    written by many tasks.  Null labels get a folder of their own, and so do empty
    ones (named ``%``).  The description is read back from the written folders: per
    ``(split, label)`` the file count and the byte total.
    """
    sizes = files.groupBy(F.col("split").alias("_split"), F.col("label").alias("_label")).agg(
        F.ceil(F.count(F.lit(1)) / images_per_file).alias("_parts")
    )
    sized = files.join(sizes, F.col("split").eqNullSafe(F.col("_split")) & F.col("label").eqNullSafe(F.col("_label")))
    part = F.pmod(F.xxhash64("image_path"), F.col("_parts"))
    placed = sized.repartition("split", "label", part)
    placed.select("image_path", "image_id", "content", "split", _folder_of(F.col("label")).alias("label")).write.mode("errorifexists").partitionBy(
        "split", "label"
    ).parquet(out_dir)
    written = files.sparkSession.read.schema(EXPORT_SCHEMA).parquet(out_dir)
    return written.groupBy("split", _label_of(F.col("label")).alias("label")).agg(
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum(F.octet_length("content")), F.lit(0)).cast("long").alias("bytes"),
    )
