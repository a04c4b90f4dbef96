"""BPE over a trie of words: what two words begin with is encoded once.

BPE has one property that makes this possible: the encoding of a text's first
``n`` bytes ends with one certain token, and without that token it is the encoding
of the bytes before it.  So a word's encoding follows from the *last token* at each
of its positions, and these depend only on the bytes up to there.

``WordTrie.encode`` takes the distinct words of many texts.  In sorted order they
are the paths of their trie, depth first: a word shares with the one before it the
nodes of their common beginning, whose last tokens stand on a stack, and only the
rest of the word is worked out.  Texts are then put together from their words.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanroom.llm.splitting import Splitter, byte_characters

#: Words whose ids a worker remembers, and the longest of them; beyond the number it starts anew.
MAX_WORDS = 400_000
MAX_WORD = 64
#: Steps between beginnings of tokens, and pairs of tokens, that a worker remembers.
MAX_STEPS = 2_000_000
#: Characters of texts that are split into words at a time.
SPLIT_CHARS = 1 << 19


class Vocabulary:
    """Tokens and merges of a byte-level BPE file of the ``tokenizers`` library."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model, split = content["model"], content["pre_tokenizer"]
        plain = content["normalizer"] is None and split["type"] == "ByteLevel" and not split["add_prefix_space"] and split["use_regex"]
        if not plain or model["type"] != "BPE" or any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in content["added_tokens"]):
            raise ValueError(f"{path} is no plain byte-level BPE tokenizer")
        byte_of = byte_characters()
        self.special = {token["content"]: token["id"] for token in content["added_tokens"]}
        ids = {bytes(map(byte_of.__getitem__, text)): i for text, i in model["vocab"].items() if text not in self.special}
        self.bytes_of = {i: text for text, i in ids.items()} | {i: text.encode() for text, i in self.special.items()}
        self.byte_ids = [ids[bytes((byte,))] for byte in range(256)]
        #: By pair of tokens: the place of their merge among all merges, and the token it makes.
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = (bytes(map(byte_of.__getitem__, part)) for part in (pair.split(" ") if isinstance(pair, str) else pair))
            self.merges[ids[left], ids[right]] = (rank, ids[left + right])


class WordTrie:
    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.halves = {token: pair for pair, (_, token) in vocabulary.merges.items()}
        self.rank = {token: rank for rank, token in vocabulary.merges.values()}
        #: Spellings of all tokens: a number for each of their beginnings, and the token it is (or -1).
        self.longer: dict[int, int] = {}  # by beginning and byte (``number << 8 | byte``)
        self.token_of = [-1]
        self.text_of = [b""]
        for token in [*self.halves, *vocabulary.byte_ids]:
            at, text = 0, vocabulary.bytes_of[token]
            for n, byte in enumerate(text, 1):
                key = at << 8 | byte
                at = self.longer.get(key, 0)
                if not at:
                    at = self.longer[key] = len(self.token_of)
                    self.token_of.append(-1)
                    self.text_of.append(text[:n])
            self.token_of[at] = token
        self.forget()

    def forget(self) -> None:
        self.following: dict[int, int] = {}
        self.endings: dict[int, tuple[tuple[int, int], ...]] = {}
        self.apart: dict[int, bool] = {}

    def _longest(self, text: bytes) -> int:
        """The longest beginning of a token that ``text`` ends with."""
        for start in range(len(text)):
            at = 0
            for byte in text[start:]:
                at = self.longer.get(at << 8 | byte, 0)
                if not at:
                    break
            if at:
                return at
        return 0

    def _follow(self, key: int) -> int:
        """``_longest`` after one more byte, and the tokens that end there with their lengths, longest first."""
        text = self.text_of[key >> 8] + bytes((key & 255,))
        at = self.following[key] = self._longest(text)
        if at not in self.endings:
            tokens, rest = [], at
            while rest:
                if self.token_of[rest] >= 0:
                    tokens.append((self.token_of[rest], len(self.text_of[rest])))
                rest = self._longest(self.text_of[rest][1:])
            self.endings[at] = tuple(tokens)
        return at

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether BPE leaves two tokens as they are when they stand side by side.

        It does unless, at some time while it builds them, the parts on both sides
        of the border could merge before the next merge within either token.
        """
        merges, rank, halves = self.vocabulary.merges, self.rank, self.halves
        # Parts that touch the border, from the whole tokens down, each with the merge that ends its time.
        lefts, rights = [(left, len(rank))], [(right, len(rank))]
        while lefts[-1][0] in halves:
            lefts.append((halves[lefts[-1][0]][1], rank[lefts[-1][0]]))
        while rights[-1][0] in halves:
            rights.append((halves[rights[-1][0]][0], rank[rights[-1][0]]))
        known = True
        while known:
            (a, a_ends), (b, b_ends) = lefts[-1], rights[-1]
            met = merges.get((a, b))
            # Of equal merges the leftmost comes first: the one within ``left``, then this one.
            if met and met[0] < a_ends and met[0] <= b_ends:
                known = False
            elif len(lefts) == len(rights) == 1:
                break
            elif len(rights) == 1 or len(lefts) > 1 and a_ends <= b_ends:
                lefts.pop()
            else:
                rights.pop()
        self.apart[left << 32 | right] = known
        return known

    def encode(self, words: Iterable[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """Each word with its token ids, packed as little-endian unsigned 32-bit integers."""
        if len(self.apart) + len(self.following) > MAX_STEPS:
            self.forget()
        following, endings, apart = self.following, self.endings, self.apart
        ends = [(-1, 0)]  # by depth: the last token of what leads there, and its length
        places = [0]  # by depth: the longest beginning of a token that ends there
        before = b""
        for word in sorted(words):
            depth = 0
            for a, b in zip(before, word, strict=False):
                if a != b:
                    break
                depth += 1
            del ends[depth + 1 :], places[depth + 1 :]
            at = places[depth]
            for byte in word[depth:]:
                depth += 1
                key = at << 8 | byte
                at = following[key] if key in following else self._follow(key)
                for end in endings[at]:
                    left = ends[depth - end[1]][0]
                    if left < 0:
                        break
                    pair = left << 32 | end[0]
                    if apart[pair] if pair in apart else self.stay_apart(left, end[0]):
                        break
                ends.append(end)
                places.append(at)
            ids = []
            while depth:
                token, length = ends[depth]
                ids.append(token)
                depth -= length
            yield word, array("I", ids[::-1]).tobytes()
            before = word


class TextEncoder:
    """Token ids of whole texts, equal to those of the ``tokenizers`` library.

    As there, the name of a special token in a text becomes that token.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary, self.trie, self.split = vocabulary, WordTrie(vocabulary), Splitter()
        self.known: dict[str, bytes] = {name: np.array([i], "<u4").tobytes() for name, i in vocabulary.special.items()}
        self.names = set(self.known)
        longest_first = sorted(map(re.escape, self.names), key=len, reverse=True)
        self.special = re.compile(f"({'|'.join(longest_first)})") if self.names else None
        #: A space between two other characters always starts a word.
        self.border = re.compile(r"(?<=[^\s\x1c-\x1f]) (?=[^\s\x1c-\x1f])")

    def _stretches(self, text: str) -> Iterator[str]:
        """The text in stretches that can be split into words on their own."""
        for part in self.special.split(text) if self.special else [text]:
            start = 0
            while len(part) - start > SPLIT_CHARS:
                border = self.border.search(part, start + SPLIT_CHARS)
                if border is None:
                    break
                yield part[start : border.start()]
                start = border.start()
            yield part[start:] if start else part

    def _learn(self, words: set[str]) -> list[str]:
        """Have the ids of all ``words`` in ``known``; returns those too long to stay there."""
        new = words - self.known.keys()
        if len(self.known) + len(new) > MAX_WORDS:
            self.known = {word: ids for word, ids in self.known.items() if word in words or word in self.names}
        self.known.update((word.decode(), ids) for word, ids in self.trie.encode(map(str.encode, new)))
        return [word for word in new if len(word) > MAX_WORD]

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Packed ids of each text; a null text has none."""
        held: list[tuple[int, list[str]]] = []  # stretches as words, with the number of their text
        done: dict[int, list[bytes]] = {}
        size = first = count = 0

        def flush() -> None:
            long = self._learn(set().union(*(words for _, words in held)))
            for number, words in held:
                done.setdefault(number, []).append(b"".join(map(self.known.__getitem__, words)))
            held.clear()
            for word in long:
                del self.known[word]

        for text in texts:
            for stretch in self._stretches(text or ""):
                held.append((count, [stretch] if stretch in self.names else self.split(stretch)))
                size += len(stretch)
                if size >= SPLIT_CHARS:
                    flush()
                    size = 0
            count += 1
            if not held:
                yield from (b"".join(done.pop(i)) for i in range(first, count))
                first = count
        if held:
            flush()
        yield from (b"".join(done.pop(i)) for i in range(first, count))

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.vocabulary.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def _encoder(path: str) -> TextEncoder:
    return TextEncoder(Vocabulary(path))


def encode_with_trie(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id``, ``token_ids`` (array) and ``decoded``, the text that the ids stand for, of every row of ``docs``.

    ``tokenizer_file`` must be readable on every machine.  A null or empty text
    has an empty array and decodes to an empty text.  Repeated rows, and rows that
    share an id or have none, stay as they are.  Other columns are not read.
    """

    def encode(batches):
        encoder = _encoder(tokenizer_file)
        for batch in batches:
            number, rows = 0, []
            size = 0
            for packed in encoder.encode(text.as_py() for text in batch.column(1)):
                rows.append(np.frombuffer(packed, "<u4"))
                size += len(rows[-1])
                if size >= SPLIT_CHARS:
                    yield coded(encoder, batch.column(0).slice(number, len(rows)), rows)
                    number, rows, size = number + len(rows), [], 0
            if rows:
                yield coded(encoder, batch.column(0).slice(number), rows)

    def coded(encoder, doc_ids, rows):
        offsets = np.concatenate([[0], np.cumsum([len(ids) for ids in rows])]).astype(np.int32)
        ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(rows).astype(np.int32)))
        texts = pa.array([encoder.decode(x.tolist()) for x in rows], pa.string())
        return pa.record_batch([doc_ids, ids, texts], names=["doc_id", "token_ids", "decoded"])

    chosen = docs.select("doc_id", "text")
    out = chosen.select("doc_id", F.array(F.lit(0)).alias("token_ids"), F.lit("").alias("decoded")).schema
    return chosen.mapInArrow(encode, out)


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document by its words' trie and decode the ids again; both results as digests."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    coded = encode_with_trie(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer)
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
