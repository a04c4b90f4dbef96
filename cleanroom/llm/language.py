"""Language of texts, also of texts that mix languages.

Every word has a score per language: the log-likelihood of its byte trigrams.
The scripts of its characters narrow the candidates to languages that use them.
A Viterbi path over the words, with a penalty for each switch, labels spans; the
language with most of the text is the prediction.

Training counts the trigrams of all labelled texts.  Tasks send sums of a table
of fixed size, so the model doesn't grow with the corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanroom.llm.words import LOWER, text_blocks

#: Trigrams are hashed into so many classes.
TRIGRAMS = 1 << 15
#: Words that belong to another language count only if they gain more than this many nats.
SWITCH_PENALTY = 25.0
#: A script belongs to a language that has at least this share of its words in it.
SCRIPT_SHARE = 0.001

_IN_WORD = np.zeros(256, dtype=bool)
_IN_WORD[65:91] = _IN_WORD[97:123] = _IN_WORD[128:] = True

#: First lead byte of UTF-8 characters of each script range: ASCII, Latin, Greek, Cyrillic, Armenian and Hebrew, Arabic
#: and its neighbours, Indic and South East Asian, Latin and Greek extensions and punctuation, kana and Han, Han, Hangul, others.
SCRIPT_STARTS = (0x00, 0xC2, 0xCD, 0xD0, 0xD5, 0xD8, 0xE0, 0xE1, 0xE3, 0xE4, 0xEA, 0xEE)
_SCRIPT = np.searchsorted(SCRIPT_STARTS, np.arange(256), "right").astype(np.uint8) - 1
_SCRIPT[0x80:0xC0] = 0


def _features(block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words (starts, ends, range per text), a trigram class per byte, and each word's script."""
    starts, ends, of = block.runs(_IN_WORD)
    text = np.where(_IN_WORD[block.data], LOWER[block.data], 32).astype(np.uint32)
    padded = np.concatenate([[32, 32], text, [32]]).astype(np.uint32)
    # The trigram of a byte has one byte on either side; white space and marks stand for word ends.
    trigrams = (padded[1:-2] * np.uint32(0x9E3779B1) + padded[2:-1] * np.uint32(0x85EBCA6B) + padded[3:] * np.uint32(0xC2B2AE35)) >> np.uint32(17)
    scripts = np.maximum.reduceat(_SCRIPT[block.data], starts) if len(starts) else np.zeros(0, np.uint8)
    return starts, ends, of, trigrams, scripts


def train(labelled: DataFrame) -> dict:
    """A model from ``text`` and ``lang`` of all rows where both are set."""

    def count(batches):
        trigrams: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            for block in text_blocks(batch.column("text")):
                _, _, of, grams, scripts = _features(block)
                inside = _IN_WORD[block.data]
                for i in range(len(block)):
                    table = trigrams.setdefault(langs[block.first + i], np.zeros(TRIGRAMS + len(SCRIPT_STARTS), np.int64))
                    own = slice(block.offsets[i], block.offsets[i + 1])
                    table[:TRIGRAMS] += np.bincount(grams[own][inside[own]], minlength=TRIGRAMS)
                    table[TRIGRAMS:] += np.bincount(scripts[of[i] : of[i + 1]], minlength=len(SCRIPT_STARTS))
        for lang, table in trigrams.items():
            at = np.flatnonzero(table)
            yield pa.record_batch([pa.array([lang] * len(at), pa.string()), pa.array(at, pa.int64()), pa.array(table[at], pa.int64())], names=["lang", "feature", "n"])

    rows = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
    counts = rows.mapInArrow(count, "lang string, feature long, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas()
    langs = sorted(counts["lang"].unique())
    table = np.zeros((len(langs), TRIGRAMS + len(SCRIPT_STARTS)))
    table[np.searchsorted(langs, counts["lang"]), counts["feature"].to_numpy(int)] = counts["n"]
    grams, scripts = table[:, :TRIGRAMS] + 0.5, table[:, TRIGRAMS:]
    scores = np.log(grams / grams.sum(1, keepdims=True))
    used = scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(1, keepdims=True), 1)
    used[:, ~used.any(0)] = True  # a script that no language uses rules out none
    return {"langs": langs, "scores": scores.astype(np.float32), "scripts": used}


def _path(scores: np.ndarray, penalty: float) -> np.ndarray:
    """The best language of each word (rows of ``scores``), when each switch costs ``penalty``."""
    best = int(scores.sum(0).argmax())
    gain = np.cumsum(scores.max(1) - scores[:, best])
    # No run of words gains a switch's price in any other way: the path stays in one language.
    if gain[-1] <= penalty:
        return np.full(len(scores), best)
    others = np.delete(scores, best, 1).max(1) - scores[:, best]
    sums = np.concatenate([[0.0], np.cumsum(others)])
    if (sums - np.minimum.accumulate(sums)).max() <= penalty:
        return np.full(len(scores), best)
    total, came = scores[0].tolist(), []
    n = range(len(total))
    for row in scores[1:].tolist():
        top = max(total)
        at, least = total.index(top), top - penalty
        came.append([i if total[i] >= least else at for i in n])
        total = [max(total[i], least) + row[i] for i in n]
    path = [total.index(max(total))]
    for back in reversed(came):
        path.append(back[path[-1]])
    return np.array(path[::-1])


def identify(docs: DataFrame, model: dict, into: str = "language", penalty: float = SWITCH_PENALTY) -> DataFrame:
    """``docs`` with a struct of ``lang``, ``score`` and ``spans`` of ``text``.

    ``spans`` lists runs of words (``lang, first, end``, in words).  ``lang`` has
    most letters in its spans, ``score`` is their share.  A null text and one
    without letters is ``und`` with score 0 and no spans.  A column named like
    ``into`` is replaced.
    """
    columns = [c for c in docs.columns if c != into]
    langs, scores, scripts = model["langs"], np.ascontiguousarray(model["scores"]), model["scripts"]
    kind = "struct<lang string, score double, spans array<struct<lang string, first long, end long>>>"

    def label(batches):
        ascii_letter = _IN_WORD.copy()
        ascii_letter[128:] = False
        for batch in batches:
            out = []
            for block in text_blocks(batch.column("text")):
                starts, ends, of, grams, used = _features(block)
                if len(starts) and langs:
                    # A gap after a word would be summed with it, so bytes outside words score 0.
                    inside = _IN_WORD[block.data]
                    words = np.stack([np.add.reduceat(np.where(inside, own[grams], 0), starts) for own in scores], 1)
                    words = np.where(scripts.T[used], words, words - 1000)
                lettered = np.concatenate([[0], np.cumsum(ascii_letter[block.data])])[block.offsets]
                for i in range(len(block)):
                    own = slice(of[i], of[i + 1])
                    letters = lettered[i + 1] > lettered[i] or any(c.isalpha() for c in block.text(i).tobytes().decode())
                    if not langs or not letters:
                        out.append({"lang": "und", "score": 0.0, "spans": []})
                        continue
                    path = _path(words[own], penalty)
                    size = np.bincount(path, (ends - starts)[own], len(langs))
                    cuts = [0, *(np.flatnonzero(np.diff(path)) + 1).tolist(), len(path)]
                    spans = [{"lang": langs[path[a]], "first": a, "end": b} for a, b in zip(cuts, cuts[1:], strict=False)]
                    out.append({"lang": langs[int(size.argmax())], "score": float(size.max() / size.sum()), "spans": spans})
            yield pa.record_batch([batch.column("row"), pa.array(out, found)], names=["row", "found"])

    span = pa.struct([("lang", pa.string()), ("first", pa.int64()), ("end", pa.int64())])
    found = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("spans", pa.list_(span))])
    rows = docs.select(F.struct(*columns).alias("row"), "text")
    return rows.mapInArrow(label, rows.select("row", F.expr(f"CAST(NULL AS {kind})").alias("found")).schema).select("row.*", F.col("found").alias(into))


def held_out(doc_id: str = "doc_id") -> Column:
    """The fixed quarter of the documents that no model is trained on."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, from a model of the others' labels."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    model = train(docs.where(~held_out()))
    found = identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"))
