"""Byte-level BPE: a lazily determinised transducer encodes, a UTF-8 state machine decodes.

BPE merges the pairs of lowest rank first, so a token may depend on bytes to its
right, but only on a few.  ``Transducer`` reads a piece of text byte by byte.
Every position has one last token that BPE would end on there; the tokens before
the place where the chains of all positions that a longer token could still start
from meet are final, and are emitted.  What remains, a few bytes and the token
before them, is the state.  States and transitions are made when first reached,
so the machine holds only what the texts need, up to a bound.
"""

from __future__ import annotations

import base64
import codecs
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanroom.llm.splitting import SPLIT_PATTERN, PieceEncoder
from cleanroom.llm.words import small_batches

#: States of the transducer in a worker; it starts anew beyond them, with the same results.
MAX_STATES = 100_000
#: Ids that the decoder turns into text at a time.
DECODE_IDS = 1 << 16


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks by token bytes, from lines of a base64 token and its rank."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class Transducer:
    """Encodes one piece of text; ids come as little-endian unsigned 32-bit integers.

    A state stands for the bytes that aren't final yet and the token before them.
    It is a tuple of these bytes; ``last``, the last token of BPE on what ends at
    each of their positions; ``cuts``, a bit for every token boundary up to there;
    and ``open``, the places where a token has begun that may go on, each with its
    node in the trie of all tokens.  ``last[0]`` is the token before the bytes, -1
    at the start of a piece.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values()) + 1)
        self.trie: dict[int, int] = {}  # by node and byte (``node << 8 | byte``)
        self.token_at, self.goes_on = [-1], [True]
        for token, rank in ranks.items():
            self.tokens[rank] = token
            node = 0
            for byte in token:
                self.goes_on[node] = True
                key = node << 8 | byte
                node = self.trie.get(key, 0)
                if not node:
                    node = self.trie[key] = len(self.token_at)
                    self.token_at.append(-1)
                    self.goes_on.append(False)
            self.token_at[node] = rank
        self.halves: dict[int, tuple[int, int] | None] = {}
        self.reset()

    def reset(self) -> None:
        self.follows: dict[int, bool] = {}
        self.numbers: dict[tuple[int, bytes], int] = {}
        self.states = [(b"", (-1,), (1,), ((0, 0),))]
        self.ends: dict[int, bytes] = {}
        #: By state and byte (``state << 8 | byte``): the next state, and tokens that become final.
        self.next: dict[int, int] = {}
        self.final: dict[int, bytes] = {}
        self.met: set[int] = set()  # transitions that were needed once

    def _halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes ``token``, by the definition of BPE; None for a byte."""
        if token not in self.halves:
            text = self.tokens[token]
            parts = [text[i : i + 1] for i in range(len(text))]
            while len(parts) > 2:
                _, at = min((self.ranks.get(a + b, len(self.tokens)), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            self.halves[token] = (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) == 2 else None
        return self.halves[token]

    def _can_follow(self, left: int, right: int) -> bool:
        """Whether BPE keeps the two tokens apart when they stand side by side.

        The merges on both sides of the border are undone, the latest first.  If
        the parts that then touch could merge before the merge last undone, BPE
        would have joined them.
        """
        key = left << 32 | right
        tokens, ranks, never = self.tokens, self.ranks, len(self.tokens)
        undone, known = never, True
        on_left = False
        while True:
            joined = ranks.get(tokens[left] + tokens[right], never)
            # Of equal merges the one further left comes first.
            if joined < undone or joined == undone != never and not on_left:
                known = False
                break
            a, b = self._halves(left), self._halves(right)
            if a is None and b is None:
                break
            on_left = b is None or a is not None and left > right
            undone = left if on_left else right
            if on_left:
                left = a[1]
            else:
                right = b[0]
        self.follows[key] = known
        return known

    def _packed(self, last: tuple[int, ...], end: int) -> bytes:
        """The tokens that end at ``end``, back to the start of the bytes."""
        out = []
        while end:
            out.append(last[end].to_bytes(4, "little"))
            end -= len(self.tokens[last[end]])
        return b"".join(out[::-1])

    def _advance(self, begun, last, byte: int) -> tuple[int, int, list[tuple[int, int]]]:
        """The last token after one more byte, where it starts, and the tokens that may go on from there."""
        trie, token_at, goes_on, follows = self.trie, self.token_at, self.goes_on, self.follows
        token, own, still = -1, 0, []
        for start, node in begun:
            node = trie.get(node << 8 | byte)
            if node is None:
                continue
            if goes_on[node]:
                still.append((start, node))
            if token < 0 and token_at[node] >= 0:
                before = last[start]
                fits = before < 0 or follows.get(before << 32 | token_at[node])
                if fits is None:
                    fits = self._can_follow(before, token_at[node])
                if fits:
                    token, own = token_at[node], start
        return token, own, still

    def _step(self, key: int) -> int:
        """Make the transition that ``key`` names."""
        rest, last, cuts, begun = self.states[key >> 8]
        n = len(rest) + 1
        token, own, still = self._advance(begun, last, key & 255)
        last += (token,)
        cuts += (cuts[own] | 1 << n,)
        still.append((n, 0))
        common = cuts[n]
        for start, _ in still:
            common &= cuts[start]
        final = common.bit_length() - 1
        if final:
            self.final[key] = self._packed(last, final)
        name = (last[final], (rest + bytes((key & 255,)))[final:])
        following = self.numbers.get(name)
        if following is None:
            following = self.numbers[name] = len(self.states)
            if final:
                last, cuts, still = last[final:], tuple([x >> final for x in cuts[final:]]), [(start - final, node) for start, node in still]
            self.states.append((name[1], last, cuts, tuple(still)))
        self.next[key] = following
        return following

    def _finish(self, state: int, text: bytes) -> bytes:
        """The ids from ``state`` to the end of a piece, without new states."""
        _, last, _, begun = self.states[state]
        last, n = list(last), len(last)
        trie, token_at, goes_on, follows = self.trie, self.token_at, self.goes_on, self.follows
        for byte in text:
            found, still = -1, []
            for start, node in begun:
                node = trie.get(node << 8 | byte)
                if node is None:
                    continue
                if goes_on[node]:
                    still.append((start, node))
                if found < 0:
                    token = token_at[node]
                    if token >= 0:
                        before = last[start]
                        fits = before < 0 or follows.get(before << 32 | token)
                        if fits or fits is None and self._can_follow(before, token):
                            found = token
            last.append(found)
            still.append((n, 0))
            n += 1
            begun = still
        return self._packed(last, n - 1)

    def encode(self, piece: bytes) -> bytes:
        """A transition is made when it is needed for the second time: most rare words never return."""
        state, out, following, final = 0, b"", self.next, self.final
        for at, byte in enumerate(piece):
            key = state << 8 | byte
            new = following.get(key)
            if new is None:
                if key not in self.met:
                    self.met.add(key)
                    out += self._finish(state, piece[at:])
                    if len(self.states) > MAX_STATES or len(self.follows) + len(self.met) > 5 * MAX_STATES:
                        self.reset()
                    return out
                new = self._step(key)
            state = new
            if key in final:
                out += final[key]
        if state not in self.ends:
            self.ends[state] = self._finish(state, b"")
        return out + self.ends[state]


def text_encoder(ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> PieceEncoder:
    transducer = Transducer(ranks)
    return PieceEncoder(lambda piece: transducer.encode(piece.encode()), pattern)


class Decoder:
    """Text of ids; characters whose bytes are spread over tokens or chunks are put together."""

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = {rank: token for token, rank in ranks.items()}

    def decode(self, ids: np.ndarray) -> str:
        machine, out = codecs.getincrementaldecoder("utf-8")("replace"), []
        for start in range(0, len(ids), DECODE_IDS):
            out.append(machine.decode(b"".join(map(self.tokens.__getitem__, ids[start : start + DECODE_IDS].tolist()))))
        out.append(machine.decode(b"", final=True))
        return "".join(out)


@lru_cache(maxsize=2)
def _encoder(path: str, pattern: str) -> PieceEncoder:
    return text_encoder(read_ranks(path), pattern)


@lru_cache(maxsize=2)
def _decoder(path: str) -> Decoder:
    return Decoder(read_ranks(path))


def encode_texts(docs: DataFrame, rank_file: str, pattern: str = SPLIT_PATTERN, into: str = "token_ids", decoded: str | None = None) -> DataFrame:
    """``docs`` with the token ids of ``text``: a binary column of little-endian 32-bit integers.

    ``rank_file`` must be readable on every machine.  A null text counts as
    empty and has no ids.  With ``decoded``, a column of that name has the text
    that the ids decode to, made in the same pass.  Columns named like the new
    ones are replaced.
    """
    columns = [c for c in docs.columns if c not in (into, decoded)]

    def encode(batches):
        encoder = _encoder(rank_file, pattern)
        decoder = _decoder(rank_file) if decoded else None
        for batch in small_batches(batches):
            ids = [encoder.encode(text.as_py() or "") for text in batch.column(1)]
            texts = [decoder.decode(np.frombuffer(x, "<u4")) if decoder else None for x in ids]
            yield pa.record_batch([batch.column(0), pa.array(ids, pa.binary()), pa.array(texts, pa.string())], names=["row", "ids", "decoded"])

    rows = docs.select(F.struct(*columns).alias("row"), "text")
    out = rows.select("row", F.lit(None).cast("binary").alias("ids"), F.lit(None).cast("string").alias("decoded")).schema
    new = [F.col("ids").alias(into), *([F.col("decoded").alias(decoded)] if decoded else [])]
    return rows.mapInArrow(encode, out).select("row.*", *new)


def decode_ids(docs: DataFrame, rank_file: str, ids: str = "token_ids", into: str = "text") -> DataFrame:
    """``docs`` with the text of its ``ids`` column; bytes that are no UTF-8 become U+FFFD."""
    columns = [c for c in docs.columns if c != into]

    def decode(batches):
        decoder = _decoder(rank_file)
        for batch in small_batches(batches):
            texts = [decoder.decode(np.frombuffer(x.as_py() or b"", "<u4")) for x in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(texts, pa.string())], names=["row", "text"])

    rows = docs.select(F.struct(*columns).alias("row"), F.col(ids).alias("ids"))
    return rows.mapInArrow(decode, rows.select("row", F.lit("").alias("text")).schema).select("row.*", F.col("text").alias(into))


def multilingual_ranks(folder: str | None = None) -> str:
    """Path of the multilingual vocabulary in ``folder``, by default $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document and decode the ids again; both results as digests."""
    ranks = multilingual_ranks()
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return encode_texts(docs, ranks, decoded="text").select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )
