"""Quality rules: plain counts, and how far a text's make-up is from its language's.

A text has two histograms: its characters by class, and its words by how common they
are in its language.  Each language's common words are counted over all its texts,
and put into bands of doubling size: the most frequent word, the next two, the next
four, and so on.  A language's reference has the same two histograms over all its texts.
A text with a high Jensen-Shannon distance from its reference (shouting, symbol salad,
lists of numbers, word salad) is rejected; texts below a minimum length are judged by
the counts only, as their histograms are mostly noise.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cleanroom.llm.words import NOT_SPACE, hash_spans, mix, text_blocks, word_windows

#: Bands of common words in a language, 127 words in all.
BANDS = 7
COMMON_WORDS = 2**BANDS - 1

_SYMBOLS = b"#*$%&|<>"
#: Character classes: lower case, capitals, digits, white space, punctuation, symbols, outside ASCII; continuation bytes don't count.
_CLASS = np.full(256, 5, np.uint8)
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58], _CLASS[128:192], _CLASS[192:] = 0, 1, 2, 7, 6
_CLASS[[32, 9, 10, 11, 12, 13]] = 3
_CLASS[list(b".,;:!?'\"()-")] = 4
N_CLASSES = 7

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeated(hashes: np.ndarray, of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes occur more than once within their text, and which are not the first such one."""
    text = np.repeat(np.arange(len(of) - 1, dtype=np.uint64), np.diff(of))
    own = mix(hashes + text * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(own, kind="stable")
    same = own[order][1:] == own[order][:-1]
    many, later = np.zeros(len(own), bool), np.zeros(len(own), bool)
    later[order[1:][same]] = True
    many[order[:-1][same]] = True
    return many | later, later


def _languages(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
    """The distinct languages of a batch, null included, and each row's place among them."""
    coded = batch.column("lang").dictionary_encode(null_encoding="encode")
    return coded.dictionary, coded.indices.to_numpy()


def _tallies(batches):
    """Per language: words (by hash) with their number, then characters by class, and all words as one more class."""
    for batch in batches:
        names, lang = _languages(batch)
        for block in text_blocks(batch.column("text")):
            starts, ends, of = block.runs(NOT_SPACE)
            own, words = lang[block.first : block.first + len(block)], block.word_hashes(starts, ends).view(np.int64)
            word_lang = np.repeat(own, np.diff(of))
            order = np.lexsort((words, word_lang))
            words, word_lang = words[order], word_lang[order]
            heads = np.flatnonzero(np.concatenate([[True], (words[1:] != words[:-1]) | (word_lang[1:] != word_lang[:-1])])[: len(words)])
            classes = np.bincount(np.repeat(own, np.diff(block.offsets)) * 8 + _CLASS[block.data], minlength=8 * len(names)).reshape(-1, 8)
            classes[:, N_CLASSES] = np.bincount(word_lang, minlength=len(names))
            for is_word, of_lang, item, n in (
                (True, word_lang[heads], words[heads], np.diff(np.append(heads, len(words)))),
                (False, np.repeat(np.arange(len(names)), 8), np.tile(np.arange(8), len(names)), classes.ravel()),
            ):
                yield pa.record_batch([names.take(pa.array(of_lang)), pa.array([is_word] * len(item), pa.bool_()), pa.array(item, pa.int64()), pa.array(n, pa.int64())], names=["lang", "is_word", "item", "n"])


class _Reference:
    """Common words of a language with their bands, and its histograms."""

    def __init__(self, words: list[int], times: list[int], classes: list[int]):
        band = np.log2(np.arange(1, len(words) + 1)).astype(np.int64)
        self.histogram = np.concatenate([classes[:N_CLASSES], np.bincount(band, times, minlength=BANDS), [classes[N_CLASSES] - sum(times)]])
        order = np.argsort(np.array(words, np.int64))
        self.words, self.band = np.array(words, np.int64)[order], band[order]

    def bands(self, words: np.ndarray) -> np.ndarray:
        """How many of ``words`` are in each band, and in none."""
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.bincount(np.where(self.words[at] == words, self.band[at], BANDS), minlength=BANDS + 1)


def _measures(batches):
    """For blocks of texts: their counts (by ``_COUNTS``), histograms, references, and rows of the batch."""
    in_line = np.ones(256, dtype=bool)
    in_line[10] = False
    symbol = np.isin(np.arange(256), list(_SYMBOLS))
    for batch in batches:
        names, lang = _languages(batch)
        first = [int(np.argmax(lang == i)) for i in range(len(names))]
        known = [_Reference(*(batch.column(c)[i].as_py() for c in ("words", "times", "classes"))) for i in first]
        for block in text_blocks(batch.column("text")):
            n, total = len(block), lambda flags: np.concatenate([[0], np.cumsum(flags)])
            starts, ends, of = block.runs(NOT_SPACE)
            exact = block.word_hashes(starts, ends, fold=False)
            points = total((block.data & 0xC0) != 0x80)
            chars = total(points[ends] - points[starts])
            symbols = total(symbol[block.data])

            line_starts, line_ends, _ = block.runs(in_line)
            filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
            line_starts, line_ends = line_starts[filled], line_ends[filled]
            lines_of = np.searchsorted(line_starts, block.offsets)
            _, later = _repeated(block.word_hashes(line_starts, line_ends, fold=False), lines_of)
            dup_lines = total(later)

            windows, windows_of = word_windows(exact, of, 8)
            many, _ = _repeated(windows, windows_of)
            at = np.flatnonzero(many)
            row = np.searchsorted(windows_of, at, "right") - 1
            begin = at - windows_of[row] + of[row]
            cover = np.zeros(len(starts) + 9, np.int64)
            np.add.at(cover, begin, 1)
            np.add.at(cover, begin + 8, -1)
            repeats = total(np.cumsum(cover)[: len(starts)] > 0)

            counts = np.stack([np.diff(of), np.diff(chars[of]), np.diff(symbols[block.offsets]), np.diff(dup_lines[lines_of]), np.diff(repeats[of])])
            folded = block.word_hashes(starts, ends).view(np.int64)
            kinds = _CLASS[block.data]
            own = [known[i] for i in lang[block.first : block.first + n]]
            histograms = np.zeros((n, N_CLASSES + BANDS + 1), np.int64)
            for i in range(n):
                histograms[i, :N_CLASSES] = np.bincount(kinds[block.offsets[i] : block.offsets[i + 1]], minlength=8)[:N_CLASSES]
                histograms[i, N_CLASSES:] = own[i].bands(folded[of[i] : of[i + 1]])
            yield counts, histograms, np.array([x.histogram for x in own]).reshape(histograms.shape), batch.slice(block.first, n)


def _distance(own: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) between rows of counts; 0 where a row has none."""
    p = own / np.maximum(own.sum(1, keepdims=True), 1)
    q = reference / np.maximum(reference.sum(1, keepdims=True), 1)
    middle = np.maximum((p + q) / 2, 1e-300)
    part = lambda x: np.where(x > 0, x * np.log2(np.maximum(x, 1e-300) / middle), 0).sum(1)
    return np.where(own.sum(1) > 0, np.sqrt(np.maximum((part(p) + part(q)) / 2, 0)), 0)


def references(docs: DataFrame) -> DataFrame:
    """One row per ``lang``: its common ``words`` (hashes, most frequent first), their ``times``, and ``classes``.

    ``classes`` counts its characters by class, and then its words.  Words are
    counted in the tasks first, and each task ranks its own before the languages meet.
    """
    counts = docs.select("lang", "text").mapInArrow(_tallies, "lang string, is_word boolean, item long, n long").groupBy("lang", "is_word", "item").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang", "is_word").orderBy(F.desc("n"), "item"))
    common = counts.withColumn("place", place).where(F.col("place") <= COMMON_WORDS)
    of_class = (F.coalesce(F.sum(F.when(~F.col("is_word") & (F.col("item") == i), F.col("n"))), F.lit(0)) for i in range(N_CLASSES + 1))
    words = F.array_sort(F.collect_list(F.when(F.col("is_word"), F.struct("place", "item", "n"))))
    return common.groupBy("lang").agg(words.alias("words"), F.array(*of_class).alias("classes")).select("lang", "words.item", "words.n", "classes").toDF("lang", "words", "times", "classes")


def score_quality(
    docs: DataFrame,
    max_char_distance: float = 0.3,
    max_word_distance: float = 0.5,
    min_words: int = 50,
    into: str = "quality",
) -> DataFrame:
    """``docs`` (with ``text`` and ``lang``) and a struct named ``into``.

    It has ``n_words``; ``word_chars``, code points in words; ``n_symbols``;
    ``n_dup_lines``, lines equal to an earlier one; ``n_repeat_words``, words in
    8-word windows that the text repeats; ``base_failed`` (under 20 words, or over
    30 % in repeated windows); ``char_distance`` and ``word_distance`` from the
    language's reference; and ``kept``.  Null texts have no words and fail.  Rows
    without ``lang`` are a language of their own.  The distances of texts under
    ``min_words`` words don't count.  A column named like ``into`` is replaced.
    """
    columns = [c for c in docs.columns if c != into]
    known = references(docs).persist(StorageLevel.MEMORY_AND_DISK)
    known.count()  # with its size known, a small table is joined without a shuffle of the texts

    def score(batches):
        for counts, histograms, own, part in _measures(batches):
            char = _distance(histograms[:, :N_CLASSES], own[:, :N_CLASSES])
            word = _distance(histograms[:, N_CLASSES:], own[:, N_CLASSES:])
            n_words, n_repeat = counts[0], counts[4]
            failed = (n_words < 20) | (100 * n_repeat > 30 * n_words)
            far = (n_words >= min_words) & ((char > max_char_distance) | (word > max_word_distance))
            yield pa.record_batch([part.column("row"), part.column("text"), *map(pa.array, (*counts, failed, char, word, ~failed & ~far))], names=["row", "text", *_COUNTS, "base_failed", "char_distance", "word_distance", "kept"])

    rows = docs.select(F.struct(*(c for c in columns if c != "text")).alias("row"), "lang", "text")
    kinds = dict.fromkeys(_COUNTS, "long") | {"base_failed": "boolean", "char_distance": "double", "word_distance": "double", "kept": "boolean"}
    schema = rows.select("row", "text", *(F.lit(None).cast(kind).alias(c) for c, kind in kinds.items())).schema
    kept = [F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in columns]
    joined = rows.join(known.withColumnRenamed("lang", "_of"), F.col("lang").eqNullSafe(F.col("_of"))).drop("_of")
    return joined.mapInArrow(score, schema).select(*kept, F.struct(*kinds).alias(into))


def rated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "lang", "text")
    return score_quality(docs).select("doc_id", "quality.*")
