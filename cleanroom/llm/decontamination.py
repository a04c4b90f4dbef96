"""Find and remove passages of test items in training texts.

Texts and items are compared as words: runs of digits, letters and characters
outside ASCII, with A to Z lower-cased.  A generalised suffix automaton of the
items reads a text word by word and always knows the longest suffix read so far
that occurs in an item.  Where that suffix reaches ``window`` words, those words
are *hit*; an item with fewer words is hit where it occurs whole.

The automaton lives in each Python worker.  Items of more than ``PART_BYTES`` of
text are split into parts of about that size, long items into pieces, and each part
takes a pass of its own over the texts.  So neither a worker nor Spark's driver ever
holds more than one part.  Passes write what they find to the shared folder; the
last one joins it to the texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanroom.llm.words import ALPHANUMERIC, small_batches, text_blocks
from cleanroom.session import scratch_dir

#: Item text in one automaton; its states take some hundred times as much memory.
PART_BYTES = 1 << 19


class SuffixAutomaton:
    """Substrings of word sequences, and which items hold each ``window``-word one."""

    def __init__(self, items: list[np.ndarray], window: int):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for words in items:
            last = 0
            for word in words.tolist():
                last = self._extend(last, word)
        self.windows: dict[int, set[int]] = {}
        self.whole: dict[int, list[tuple[int, int]]] = {}
        for item, words in enumerate(items):
            if len(words) >= window:
                for _, state, length in self._walk(words.tolist()):
                    if length >= window:
                        self.windows.setdefault(self._window_state(state), set()).add(item)
            elif len(words):
                *_, (_, state, _) = self._walk(words.tolist())
                self.whole.setdefault(state, []).append((len(words), item))
        self.above = [-1] * len(self.link)  # the nearest suffix at which a short item may end
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            up = self.link[state]
            self.above[state] = up if up in self.whole else self.above[up]

    def _extend(self, last: int, word: int) -> int:
        following, link, length = self.next, self.link, self.length
        if (known := following[last].get(word)) is not None:
            return known if length[known] == length[last] + 1 else self._split(last, word, known)
        state = self._state({}, 0, length[last] + 1)
        while last >= 0 and word not in following[last]:
            following[last][word] = state
            last = link[last]
        if last >= 0:
            known = following[last][word]
            link[state] = known if length[known] == length[last] + 1 else self._split(last, word, known)
        return state

    def _state(self, following: dict[int, int], link: int, length: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1

    def _split(self, last: int, word: int, known: int) -> int:
        """Give the shorter strings of ``known`` a state of their own."""
        state = self._state(dict(self.next[known]), self.link[known], self.length[last] + 1)
        self.link[known] = state
        while last >= 0 and self.next[last].get(word) == known:
            self.next[last][word] = state
            last = self.link[last]
        return state

    def _walk(self, words: list[int]):
        """After each word: its position, the state and the length of the longest match."""
        following, link, lengths = self.next, self.link, self.length
        state = length = 0
        for i, word in enumerate(words):
            while state and word not in following[state]:
                state = link[state]
                length = lengths[state]
            if word in following[state]:
                state = following[state][word]
                length += 1
            yield i, state, length

    def _window_state(self, state: int) -> int:
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def matches(self, words: list[int]):
        """Occurrences of windows: first word, end and the items that hold them."""
        for i, state, length in self._walk(words):
            if length >= self.window:
                yield i + 1 - self.window, i + 1, self.windows.get(self._window_state(state), ())
            if self.whole:
                at, most = (state if state in self.whole else self.above[state]), length
                while at > 0:
                    for size, item in self.whole[at]:
                        if size <= most:
                            yield i + 1 - size, i + 1, (item,)
                    at = self.above[at]


_held: dict[tuple, tuple[np.ndarray, SuffixAutomaton, int]] = {}


def _compiled(texts: tuple[str, ...], window: int) -> tuple[np.ndarray, SuffixAutomaton, int]:
    """The items' distinct word hashes, their automaton and the length of the shortest window.

    Only the latest result is held for the tasks that follow; it goes before the next is made.
    """
    if (texts, window) not in _held:
        _held.clear()
        _held[texts, window] = _compile(texts, window)
    return _held[texts, window]


def _compile(texts: tuple[str, ...], window: int) -> tuple[np.ndarray, SuffixAutomaton, int]:
    items = []
    for block in text_blocks(pa.array(texts, pa.string())):
        starts, ends, of = block.runs(ALPHANUMERIC)
        hashes = block.word_hashes(starts, ends)
        items += [hashes[of[i] : of[i + 1]] for i in range(len(block))]
    vocabulary = np.unique(np.concatenate(items))
    items = [np.searchsorted(vocabulary, x) for x in items]
    shortest = min((len(x) for x in items if len(x)), default=window)
    return vocabulary, SuffixAutomaton(items, window), min(shortest, window)


def _intervals(marked: np.ndarray) -> np.ndarray:
    """Starts and ends of the runs of true values, alternating."""
    return np.flatnonzero(np.diff(np.concatenate([[False], marked, [False]]).astype(np.int8)))


def _marks(hits: list[int], n_words: int) -> np.ndarray:
    marks = np.zeros(n_words, bool)
    for start, end in zip(hits[::2], hits[1::2], strict=True):
        marks[start:end] = True
    return marks


def _matcher(ids: list[str | None], texts: tuple[str, ...], window: int):
    """Add the hits and ids of these items to those that the rows already have."""

    def match(batches):
        vocabulary, automaton, shortest = _compiled(texts, window)
        for batch in small_batches(batches):
            hits, found = batch.column("hits").to_pylist(), batch.column("items").to_pylist()
            n_words: list[int] = []
            for block in text_blocks(batch.column("text")):
                starts, ends, of = block.runs(ALPHANUMERIC)
                n_words += np.diff(of).tolist()
                marks = {i: _marks(hits[block.first + i], of[i + 1] - of[i]) for i in range(len(block)) if hits[block.first + i]}
                if len(vocabulary) and len(starts):
                    hashes = block.word_hashes(starts, ends)
                    words = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                    known = vocabulary[words] == hashes
                    # A match holds known words of one text only: runs of those that are long enough are read.
                    breaks = ~known
                    new_run = np.concatenate([[True], breaks[1:] | breaks[:-1]])
                    new_run[of[:-1][of[:-1] < len(known)]] = True
                    heads = np.flatnonzero(new_run)
                    tails = np.append(heads[1:], len(known))
                    for a, b in zip(*(x[known[heads] & (tails - heads >= shortest)].tolist() for x in (heads, tails)), strict=True):
                        i = int(np.searchsorted(of, a, "right")) - 1
                        for start, end, items in automaton.matches(words[a:b].tolist()):
                            if i not in marks:
                                marks[i] = np.zeros(of[i + 1] - of[i], bool)
                            marks[i][a + start - of[i] : a + end - of[i]] = True
                            found[block.first + i] += [ids[x] for x in items if ids[x] is not None]
                for i, marked in marks.items():
                    hits[block.first + i] = _intervals(marked).tolist()
            new = {"hits": pa.array(hits, pa.list_(pa.int32())), "items": pa.array([sorted(set(x)) for x in found], pa.list_(pa.string())), "n_words": pa.array(n_words, pa.int64())}
            yield pa.record_batch([new.get(c, batch.column(c)) for c in batch.schema.names], names=batch.schema.names)

    return match


def _cut(batches):
    """Replace each text by what remains without its hits."""
    for batch in small_batches(batches):
        texts, hits = batch.column("text").to_pylist(), batch.column("hits").to_pylist()
        for block in text_blocks(batch.column("text")):
            touched = [i for i in range(len(block)) if hits[block.first + i]]
            if not touched:
                continue
            starts, ends, of = block.runs(ALPHANUMERIC)
            for i in touched:
                own, at, kept = hits[block.first + i], block.offsets[i], []
                for a, b in zip(own[::2], own[1::2], strict=True):
                    kept.append(block.data[at : starts[of[i] + a]].tobytes())
                    at = ends[of[i] + b - 1]
                kept.append(block.data[at : block.offsets[i + 1]].tobytes())
                texts[block.first + i] = b"".join(kept).decode()
        new = {"text": pa.array(texts, pa.string())}
        yield pa.record_batch([new.get(c, batch.column(c)) for c in batch.schema.names], names=batch.schema.names)


def _pieces(size: int, window: int):
    """Cut items into pieces of at most ``size`` words, so that each window stands whole in one."""

    def pieces(batches):
        for batch in batches:
            ids, texts = [], []
            for block in text_blocks(batch.column("text")):
                starts, ends, of = block.runs(ALPHANUMERIC)
                for i in range(len(block)):
                    first, last = int(of[i]), int(of[i + 1])
                    for a in range(first, max(last - window + 1, min(first + 1, last)), size - window + 1):
                        ids.append(batch.column("item_id")[block.first + i].as_py())
                        texts.append(block.data[starts[a] : ends[min(a + size, last) - 1]].tobytes().decode())
            yield pa.record_batch([pa.array(ids, pa.string()), pa.array(texts, pa.string())], names=["item_id", "text"])

    return pieces


def _parts(items: DataFrame, window: int) -> list[DataFrame]:
    """``item_id, text`` of all items, in parts of about ``PART_BYTES``."""
    tests = items.select(F.col("item_id").cast("string"), "text").where("text IS NOT NULL")
    size = tests.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size <= PART_BYTES:
        return [tests]
    n_parts = -(-size // PART_BYTES)
    folder = scratch_dir(items.sparkSession, "items")
    pieces = tests.mapInArrow(_pieces(max(PART_BYTES // 64, 2 * window), window), "item_id string, text string").distinct()
    pieces.withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(n_parts)).cast("int")).write.mode("append").partitionBy("part").parquet(folder)
    written = items.sparkSession.read.schema("item_id string, text string, part int").parquet(folder)
    return [written.where(F.col("part") == part).select("item_id", "text") for part in range(n_parts)]


def _matched(docs: DataFrame, items: DataFrame, window: int, cut: bool = False) -> DataFrame:
    """Columns of ``docs`` but ``text`` as ``row``; ``text``; and what ``match_items`` finds.

    The last part of the items, and the cut, take one pass of one Python worker.
    """

    def matcher(part: DataFrame):
        rows = part.collect()
        return _matcher([r.item_id for r in rows] or [None], tuple(r.text for r in rows) or ("",), window)

    *before, last = _parts(items, window)
    none = {"hits": F.expr("CAST(array() AS array<int>)"), "items": F.expr("CAST(array() AS array<string>)")}
    n_words = F.lit(0).cast("long").alias("n_words")
    start = docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("row"), "text")
    if before:
        # What is found depends on the text alone, so two hashes of it stand for the row.
        key = F.struct(F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b")).alias("key")
        texts = docs.where("text IS NOT NULL").select(key, "text", n_words, *(x.alias(c) for c, x in none.items()))
        folder = scratch_dir(docs.sparkSession, "matches")
        for part in before:
            found = texts.mapInArrow(matcher(part), texts.schema).where("size(hits) > 0").select("key", "hits", "items")
            found.dropDuplicates(["key"]).write.mode("append").parquet(folder)
        found = docs.sparkSession.read.schema(found.schema).parquet(folder).groupBy("key").agg(*(F.flatten(F.collect_list(c)).alias(c) for c in none))
        start = start.withColumn("key", key).join(found, "key", "left").select("row", "text", n_words, *(F.coalesce(c, x).alias(c) for c, x in none.items()))
    else:
        start = start.select("row", "text", n_words, *(x.alias(c) for c, x in none.items()))
    match = matcher(last)
    return start.mapInArrow((lambda batches: _cut(match(batches))) if cut else match, start.schema)


def _own(docs: DataFrame) -> list:
    return [F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns]


def match_items(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Words of ``docs.text`` that belong to passages of ``items`` (``item_id, text``).

    Returns the columns of ``docs`` with a struct ``found``: ``n_words``,
    ``hits`` (starts and ends of runs of hit words, alternating, counted in
    words) and ``items`` (ids of the items with an occurring window, sorted as
    strings).  Null texts have no words.  An item with a null id marks words but
    isn't listed; a repeated id is listed once.
    """
    return _matched(docs, items, window).select(*_own(docs), F.struct("n_words", "hits", "items").alias("found"))


def _n_hit(hits: str):
    """Number of words between alternating starts and ends."""
    return F.expr(f"aggregate({hits}, struct(0L AS n, -1L AS sign), (s, x) -> struct(s.n + s.sign * x AS n, -s.sign AS sign), s -> s.n)")


def decontaminate(docs: DataFrame, items: DataFrame, window: int = 10, max_coverage: float = 0.5) -> DataFrame:
    """``docs`` without passages of test items.

    Hit words go with all that lies between them; the text around stays as it
    is.  A text with more than ``max_coverage`` of its words hit is dropped.
    Rows without hits, null texts included, are returned unchanged.
    """
    return _matched(docs, items, window, cut=True).where(_n_hit("hits") <= max_coverage * F.col("n_words")).select(*_own(docs))


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document is found in the ``benchmark`` table, and in which items."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = match_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "found.n_words",
        _n_hit("found.hits").alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (F.size("found.hits") > 0).alias("contaminated"),
    )
