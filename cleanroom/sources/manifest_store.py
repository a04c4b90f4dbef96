"""A review manifest kept in storage while batches of decisions arrive.

Rows are dealt to buckets by file.  A batch rewrites only the buckets that hold
files it decides, into a folder of its own, and then adds one small commit file that
names them; readers take each bucket from the last commit that has it.  So a batch
that was stopped leaves nothing that anyone reads, is simply applied again, and one
that is committed is never applied twice.  Files in storage never change.

Beside the manifest's columns the files keep when the deciding review was logged,
and its id: a late, older decision must lose also against a tie.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cleanroom.operators.manifest import MANIFEST_COLUMNS, normalize_action
from cleanroom.sources.sinks import hadoop_path

#: A batch that decides at most this many files is sent to every task; a larger one is shuffled.
SMALL_BATCH = 100_000

COMMIT = "number long, of int, batch string, folder string, buckets array<int>, decisions long, matched long, changed long"
_TYPES = {"vl_confidence": "double", "user_tags": "array<string>", "review_date": "timestamp_ntz"}
STORED = ", ".join([*(f"{name} {_TYPES.get(name, 'string')}" for name in MANIFEST_COLUMNS), "_logged_at timestamp_ntz", "_decision_id long"])
_DECIDED = {"user_tags": "tags", "user_action": "action", "new_label": "new_label", "reviewer": "reviewer", "review_date": "review_date"}


def latest_of_batch(log: DataFrame, *batch: Column | str) -> DataFrame:
    """``split, image_id`` and, as ``_new``, the deciding row of each file in every ``batch`` of the review log."""
    order = F.struct("review_date", "logged_at", "decision_id")
    decision = F.struct("tags", "action", "new_label", "reviewer", "review_date", "logged_at", "decision_id")
    return log.groupBy(*batch, "split", "image_id").agg(F.max_by(decision, order).alias("_new"))


class ManifestStore:
    """The manifest in ``folder``; create it once with ``create``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        path, fs = hadoop_path(spark, f"{self.folder}/commits")
        found = spark.read.schema(COMMIT).json(f"{self.folder}/commits").collect() if fs.exists(path) else []
        self.commits = sorted((row.asDict() for row in found), key=lambda row: row["number"])
        self.n_buckets = self.commits[0]["of"] if found else 0

    def _places(self, buckets: set[int] | None = None) -> list[str]:
        """The folders that hold the current rows, of all or of some ``buckets``."""
        current = {bucket: commit["folder"] for commit in self.commits for bucket in commit["buckets"]}
        return [f"{self.folder}/parts/{at}/bucket={b}" for b, at in sorted(current.items()) if buckets is None or b in buckets]

    def _bucket(self, *without_key: str) -> Column:
        """The bucket of a file; rows without a key, which no decision can match, may be spread by other columns."""
        keyed = F.col("split").isNotNull() & F.col("image_id").isNotNull()
        number = F.when(keyed, F.xxhash64("split", "image_id"))
        if without_key:
            number = F.coalesce(number, F.xxhash64(*without_key))
        return F.pmod(number, F.lit(self.n_buckets)).cast("int")

    def create(self, manifest: DataFrame, buckets: int = 32) -> ManifestStore:
        """Store ``manifest``, whose rows carry no decisions yet."""
        if self.commits:
            raise FileExistsError(self.folder)
        name, self.n_buckets = uuid.uuid4().hex, buckets
        undecided = [F.lit(None).cast("timestamp_ntz").alias("_logged_at"), F.lit(None).cast("long").alias("_decision_id")]
        rows = manifest.select(*MANIFEST_COLUMNS, *undecided, self._bucket("image_path").alias("bucket"))
        rows.repartition(buckets, "bucket").write.partitionBy("bucket").parquet(f"{self.folder}/parts/{name}")
        written = self.spark.read.schema(f"{STORED}, bucket int").parquet(f"{self.folder}/parts/{name}").select("bucket").distinct().collect()
        self._commit("", name, sorted(row.bucket for row in written), 0, 0, 0)
        return self

    def _commit(self, batch: str, folder: str, buckets: list[int], decisions: int, matched: int, changed: int) -> dict:
        """Make a batch count: its commit file appears whole or not at all."""
        entry = dict(number=len(self.commits), of=self.n_buckets, batch=batch, folder=folder, buckets=buckets, decisions=decisions, matched=matched, changed=changed)
        hidden, fs = hadoop_path(self.spark, f"{self.folder}/commits/_{uuid.uuid4().hex}")
        out = fs.create(hidden, False)
        out.write(bytearray(json.dumps(entry).encode()))
        out.close()
        final, _ = hadoop_path(self.spark, f"{self.folder}/commits/{entry['number']:08d}.json")
        if fs.exists(final) or not fs.rename(hidden, final):
            raise RuntimeError(f"another writer has committed {final}")
        self.commits.append(entry)
        return entry

    def manifest(self) -> DataFrame:
        """The fifteen-column manifest as of the last commit."""
        return self._rows(self._places()).select(*MANIFEST_COLUMNS)

    def _rows(self, places: list[str]) -> DataFrame:
        return self.spark.read.schema(STORED).parquet(*places) if places else self.spark.createDataFrame([], STORED)

    def touched_buckets(self) -> Column:
        """For rows with ``split`` and ``image_id``: the buckets that their files may be in."""
        return F.collect_set(self._bucket())

    def apply(self, batch: str, latest: DataFrame, decisions: int, files: int, buckets: list[int]) -> dict:
        """Apply one batch, unless it has been; returns its commit.

        ``latest`` comes from ``latest_of_batch``.  ``decisions`` is the number of the
        batch's decisions, ``files`` that of the files decided, and ``buckets`` are those
        of ``touched_buckets``.
        """
        for commit in self.commits:
            if commit["batch"] == batch:
                return commit
        places = self._places(set(buckets))
        if not places:
            return self._commit(batch, "", [], decisions, 0, 0)
        rows = self._rows(places).join(F.broadcast(latest) if files <= SMALL_BATCH else latest, ["split", "image_id"], "left")
        old = F.struct("review_date", "_logged_at", "_decision_id")
        new = F.struct(*(F.col(f"_new.{name}").alias(n) for name, n in (("review_date", "review_date"), ("logged_at", "_logged_at"), ("decision_id", "_decision_id"))))
        matched = F.col("_new").isNotNull()
        newer = matched & (F.col("_decision_id").isNull() | (new > old))
        value = {name: F.col(f"_new.{source}") for name, source in _DECIDED.items()}
        value["user_tags"] = F.coalesce(value["user_tags"], F.array().cast("array<string>"))
        value["user_action"] = normalize_action(value["user_action"])
        value |= {"_logged_at": F.col("_new.logged_at"), "_decision_id": F.col("_new.decision_id")}
        differs = F.lit(False)
        for name in _DECIDED:
            differs = differs | ~value[name].eqNullSafe(F.col(name))
        counts = Observation()
        after = rows.observe(counts, F.count_if(matched).alias("matched"), F.count_if(newer & differs).alias("changed")).select(
            *(F.when(newer, value[name]).otherwise(F.col(name)).alias(name) if name in value else name for name in rows.columns if name != "_new"),
            self._bucket("image_path").alias("bucket"),
        )
        name = uuid.uuid4().hex
        after.write.partitionBy("bucket").parquet(f"{self.folder}/parts/{name}")
        rewritten = sorted(int(place.rsplit("=", 1)[1]) for place in places)
        return self._commit(batch, name, rewritten, decisions, counts.get["matched"], counts.get["changed"])
