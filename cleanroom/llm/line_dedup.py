"""Remove passages that repeat across a corpus, found as windows of consecutive lines.

Three consecutive lines are a window, and so are fewer lines that have ``LONG_WORDS``
words together; windows overlap.  A shorter text is one window.  Where a window
occurs more than once anywhere, its first occurrence stays and the lines that later
ones cover go.  "First" is by ``doc_id`` (nulls last), then by position.  Lines are
compared without the white space around them; lines of white space only are
skipped and never removed.

Only hashes and positions are shuffled to find the repeats, with a partial
minimum before the shuffle, so a window that every text holds costs little.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanroom.llm.words import NOT_SPACE, TextBlock, hash_spans, small_batches, text_blocks

#: Words that make a passage of any number of lines.
LONG_WORDS = 50

_IN_LINE = np.ones(256, dtype=bool)
_IN_LINE[10] = False


def _lines(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the trimmed lines with a word, their numbers of words, and each text's range of lines."""
    starts, ends, _ = block.runs(_IN_LINE)
    word_starts, word_ends, _ = block.runs(NOT_SPACE)
    first, last = np.searchsorted(word_starts, starts), np.searchsorted(word_starts, ends)
    filled = last > first
    first, last = first[filled], last[filled]
    starts, ends = word_starts[first], word_ends[last - 1]
    return starts, ends, last - first, np.searchsorted(starts, block.offsets)


def _spans(n_words: np.ndarray, of: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First line and end of every window, and each text's range of windows.

    Windows of equal length are in the order of their lines.  Those made of long
    lines only are left out, as each of these lines is a window itself.
    """
    text = np.repeat(np.arange(len(of) - 1), np.diff(of))
    words = np.concatenate([[0], np.cumsum(n_words)])
    long = np.concatenate([[0], np.cumsum(n_words >= LONG_WORDS)])
    firsts, ends = [], []
    for lines in range(1, size + 1):
        first = np.arange(len(n_words) - lines + 1)
        end = first + lines
        found = text[first] == text[end - 1]
        if lines < size:
            whole = (first == of[text[first]]) & (end == of[text[first] + 1])
            found &= whole | (words[end] - words[first] >= LONG_WORDS)
        if lines > 1:
            found &= long[end] - long[first] < lines
        firsts.append(first[found])
        ends.append(end[found])
    first, end = np.concatenate(firsts), np.concatenate(ends)
    order = np.argsort(text[first], kind="stable")
    first, end = first[order], end[order]
    return first, end, np.searchsorted(text[first], np.arange(len(of)))


def _windows(size: int):
    def windows(batches):
        for batch in batches:
            out: list[np.ndarray] = []
            for block in text_blocks(batch.column("text")):
                starts, ends, n_words, of = _lines(block)
                first, end, at = _spans(n_words, of, size)
                hashes = hash_spans(block.word_hashes(starts, ends, fold=False), first, end).view(np.int64)
                out += [hashes[at[i] : at[i + 1]] for i in range(len(block))]
            yield pa.record_batch([batch.column("doc_id"), batch.column("version"), pa.array(out, pa.list_(pa.int64()))], names=["doc_id", "version", "windows"])

    return windows


def _cut(size: int):
    def cut(batches):
        for batch in small_batches(batches):
            texts, repeats = batch.column("text").to_pylist(), batch.column("repeats").to_pylist()
            removed = [0] * batch.num_rows
            for block in text_blocks(batch.column("text")):
                if not any(repeats[block.first : block.first + len(block)]):
                    continue
                starts, ends, n_words, of = _lines(block)
                first, end, windows = _spans(n_words, of, size)
                for i in range(len(block)):
                    if repeats[block.first + i]:
                        gone = np.zeros(of[i + 1] - of[i], bool)
                        for k in repeats[block.first + i]:
                            gone[first[windows[i] + k] - of[i] : end[windows[i] + k] - of[i]] = True
                        kept, at = [], int(block.offsets[i])
                        for k in (np.flatnonzero(gone) + of[i]).tolist():
                            # The line goes with its line break, so no blank line is left.
                            line_end = int(ends[k])
                            while line_end < block.offsets[i + 1] and block.data[line_end] != 10:
                                line_end += 1
                            start = int(starts[k])
                            while start > block.offsets[i] and block.data[start - 1] != 10:
                                start -= 1
                            kept.append(block.data[at:start].tobytes())
                            at = min(line_end + 1, int(block.offsets[i + 1]))
                        kept.append(block.data[at : block.offsets[i + 1]].tobytes())
                        texts[block.first + i] = b"".join(kept).decode()
                        removed[block.first + i] = int(gone.sum())
            yield pa.record_batch([batch.column("row"), pa.array(texts, pa.string()), pa.array(removed, pa.int64())], names=["row", "text", "removed"])

    return cut


def remove_repeated_lines(docs: DataFrame, size: int = 3, removed: str = "n_removed_lines") -> DataFrame:
    """``docs`` (with ``doc_id, text``) without later occurrences of repeated line windows.

    All rows and columns stay; ``removed`` counts the lines that went and
    replaces a column of that name.  ``size`` is the number of lines that make a
    window whatever their length.  Null texts are returned as they are.  Rows that
    repeat both id and text count as one text and keep the same lines.
    """
    columns = [c for c in docs.columns if c != removed]
    version = F.xxhash64("text").alias("version")
    keyed = docs.select(F.col("doc_id").cast("long"), version, "text")
    windows = (
        keyed.mapInArrow(_windows(size), "doc_id long, version long, windows array<long>")
        .select(F.struct(F.col("doc_id").isNull().alias("null"), "doc_id", "version").alias("doc"), F.posexplode("windows").alias("at", "window"))
    )
    place = F.struct("doc", "at")
    repeated = windows.groupBy("window").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last").drop("last")
    later = windows.join(repeated, "window").where(place != F.col("first")).groupBy("doc").agg(F.collect_set("at").alias("repeats"))
    others = [c for c in columns if c != "text"]
    rows = docs.select(F.struct(*others).alias("row"), "text", F.struct(F.col("doc_id").isNull().alias("null"), F.col("doc_id").cast("long").alias("doc_id"), version).alias("doc"))
    joined = rows.join(later, "doc", "left").select("row", "text", "repeats")
    out = joined.mapInArrow(_cut(size), joined.select("row", "text", F.lit(0).cast("long").alias("removed")).schema)
    return out.select(*(F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in columns), F.col("removed").alias(removed))


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The whole ``documents`` table after removal of repeated passages."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_lines(docs)
