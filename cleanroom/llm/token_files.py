"""Token ids in compact binary files, written and read back by Spark tasks.

A file holds the ids of many documents one after another, in blocks of
``BLOCK_IDS``.  Each block is a patched frame of reference: the block's minimum is
subtracted, most differences are packed at one bit width, and the few that need
more bits stand in a list of exceptions.  The width is that of the percentile in
``PERCENTILES`` that makes the block smallest.  The footer has the start of every
block and document, so any range of ids is read without the rest.

``write_token_files`` gives each file a new name and lists only what successful
tasks wrote, so a repeated task leaves no half-written or doubled data in the list.
"""

from __future__ import annotations

import os
import struct
import uuid
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanroom.llm.splitting import PieceEncoder, byte_characters
from cleanroom.session import scratch_dir

MAGIC = b"TOKPFOR1"
BLOCK_IDS = 4096
PERCENTILES = (90, 95, 99, 100)
#: A file is closed once it holds so many ids.
FILE_IDS = 1 << 26
#: Ids that a reader unpacks at once, unless a document has more.
READ_IDS = 1 << 20
#: Pieces whose ids a worker remembers: the library is slow for single pieces, and a writer holds little else.
KEPT_PIECES = 300_000

_HEAD = struct.Struct("<IHHB")  # minimum, ids, exceptions, bit width


def pack_block(ids: np.ndarray) -> bytes:
    low = int(ids.min())
    rest = (ids - np.uint32(low)).astype(np.uint32)
    ranked = np.sort(rest)
    best = None
    for percent in PERCENTILES:
        width = int(ranked[-(-len(ids) * percent // 100) - 1]).bit_length()
        over = len(ids) - int(np.searchsorted(ranked, 1 << width))
        size = (len(ids) * width + 7) // 8 + 6 * over
        if best is None or size < best[0]:
            best = (size, width, over)
    _, width, over = best
    at = np.flatnonzero(rest >> np.uint32(width)) if over else np.zeros(0, np.int64)
    exceptions = at.astype("<u2").tobytes() + rest[at].astype("<u4").tobytes()
    if width == 16:
        packed = rest.astype(">u2").tobytes()
    else:
        packed = np.packbits(np.unpackbits(rest.astype(">u4").view(np.uint8)).reshape(-1, 32)[:, 32 - width :]).tobytes()
    return _HEAD.pack(low, len(ids), len(at), width) + packed + exceptions


def unpack_block(data: bytes, start: int = 0) -> np.ndarray:
    low, n, over, width = _HEAD.unpack_from(data, start)
    start += _HEAD.size
    if width == 16:
        rest = np.frombuffer(data, ">u2", n, start).astype(np.uint32)
    else:
        bits = np.zeros((n, 32), np.uint8)
        bits[:, 32 - width :] = np.unpackbits(np.frombuffer(data, np.uint8, (n * width + 7) // 8, start), count=n * width).reshape(n, width)
        rest = np.packbits(bits).view(">u4").astype(np.uint32)
    start += (n * width + 7) // 8
    rest[np.frombuffer(data, "<u2", over, start)] = np.frombuffer(data, "<u4", over, start + 2 * over)
    return rest + np.uint32(low)


class TokenFileWriter:
    def __init__(self, path: str):
        system, name = fs.FileSystem.from_uri(path)
        self.path, self.out = path, system.open_output_stream(name)
        self.out.write(MAGIC)
        self.at, self.n_ids, self.held, self.pending = len(MAGIC), 0, 0, []
        self.blocks: list[int] = []
        self.docs: list[int | None] = []
        self.starts: list[int] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.docs.append(doc_id)
        self.starts.append(self.n_ids)
        self.pending.append(ids)
        self.n_ids += len(ids)
        self.held += len(ids)
        if self.held >= 16 * BLOCK_IDS:
            self._flush(self.held - self.held % BLOCK_IDS)

    def _flush(self, n: int) -> None:
        ids = np.concatenate(self.pending) if self.pending else np.zeros(0, np.uint32)
        for start in range(0, n, BLOCK_IDS):
            block = pack_block(ids[start : min(start + BLOCK_IDS, n)])
            self.blocks.append(self.at)
            self.out.write(block)
            self.at += len(block)
        self.pending, self.held = [ids[n:]], len(ids) - n

    def close(self) -> None:
        self._flush(self.held)
        index = [np.array(self.blocks, "<u8"), np.array([x is None for x in self.docs], np.uint8), np.array([x or 0 for x in self.docs], "<i8"), np.array([*self.starts, self.n_ids], "<u8")]
        self.out.write(b"".join(x.tobytes() for x in index) + struct.pack("<QQQ", self.at, len(self.blocks), len(self.docs)))
        self.out.close()


class TokenFile:
    """``doc_ids``, ``starts`` (one more than documents) and any range of ids."""

    def __init__(self, path: str):
        system, name = fs.FileSystem.from_uri(path)
        self.file = system.open_input_file(name)
        size = self.file.size()
        if self.file.read_at(len(MAGIC), 0) != MAGIC:
            raise ValueError(f"{path} is no token file")
        at, blocks, docs = struct.unpack("<QQQ", self.file.read_at(24, size - 24))
        index = self.file.read_at(size - 24 - at, at)
        self.blocks = np.append(np.frombuffer(index, "<u8", blocks), np.uint64(at)).astype(np.int64)
        null = np.frombuffer(index, np.uint8, docs, 8 * blocks)
        ids = np.frombuffer(index, "<i8", docs, 8 * blocks + docs)
        self.doc_ids = [None if n else int(i) for n, i in zip(null, ids, strict=True)]
        self.starts = np.frombuffer(index, "<u8", docs + 1, 8 * blocks + 9 * docs).astype(np.int64)

    def read(self, start: int, stop: int) -> np.ndarray:
        if stop <= start:
            return np.zeros(0, np.uint32)
        first, last = start // BLOCK_IDS, -(-stop // BLOCK_IDS)
        data = self.file.read_at(int(self.blocks[last] - self.blocks[first]), int(self.blocks[first]))
        ids = np.concatenate([unpack_block(data, int(x - self.blocks[first])) for x in self.blocks[first:last]])
        return ids[start - first * BLOCK_IDS : stop - first * BLOCK_IDS]

    def documents(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Id, start and token ids of each document, in order."""
        i = 0
        while i < len(self.doc_ids):
            j = max(i + 1, int(np.searchsorted(self.starts, self.starts[i] + READ_IDS, "right")) - 1)
            ids = self.read(int(self.starts[i]), int(self.starts[j]))
            for k in range(i, j):
                yield self.doc_ids[k], int(self.starts[k]), ids[self.starts[k] - self.starts[i] : self.starts[k + 1] - self.starts[i]]
            i = j


@lru_cache(maxsize=2)
def _pieces(path: str) -> PieceEncoder:
    from tokenizers import Tokenizer

    # The merges alone: pieces are split already, and special tokens' names in a text are ordinary text.
    merge = Tokenizer.from_file(path).model.tokenize
    letters = {byte: letter for letter, byte in byte_characters().items()}
    return PieceEncoder(lambda piece: array("I", [t.id for t in merge(piece.encode().decode("latin-1").translate(letters))]).tobytes(), most=KEPT_PIECES)


def piece_encoder(tokenizer_file: str) -> Callable[[], Callable[[str], np.ndarray]]:
    """For ``write_token_files``: the encoder of a tokenizer with the split pattern of ``splitting``."""
    return lambda: lambda text: np.frombuffer(_pieces(tokenizer_file).encode(text), "<u4")


def write_token_files(docs: DataFrame, folder: str, encoder: Callable[[], Callable[[str], np.ndarray]], end_id: int = 0) -> list[tuple[str, int, int]]:
    """Write the ids of ``docs`` (``doc_id, text``) in ascending ``doc_id`` order, nulls first.

    ``encoder`` is called in each task and returns the function from a text to
    its ids.  ``end_id`` follows every document; a null text is empty.  Rows that
    share an id keep some order.  Returns path, start (ids in earlier files) and
    number of ids of each file, in order; that list is as long as there are files.
    """

    def write(batches):
        encode, writer = encoder(), None
        part, end = TaskContext.get().partitionId(), np.array([end_id], np.uint32)
        done: list[tuple[int, int, str, int]] = []

        def close():
            writer.close()
            done.append((part, len(done), writer.path, writer.n_ids))

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if writer is None:
                    writer = TokenFileWriter(f"{folder}/part-{part:06d}-{len(done):04d}-{uuid.uuid4().hex}.tok")
                writer.add(doc_id, np.concatenate([encode(text.as_py() or ""), end]))
                if writer.n_ids >= FILE_IDS:
                    close()
                    writer = None
        if writer is not None:
            close()
        yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*done, strict=True), (pa.int32(), pa.int32(), pa.string(), pa.int64()), strict=True)] if done else [pa.array([], t) for t in (pa.int32(), pa.int32(), pa.string(), pa.int64())], names=["part", "seq", "path", "n_ids"])

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files, start = [], 0
    for row in sorted(ordered.mapInArrow(write, "part int, seq int, path string, n_ids long").collect()):
        files.append((row.path, start, row.n_ids))
        start += row.n_ids
    return files


def read_token_files(spark: SparkSession, files: list[tuple[str, int, int]]) -> DataFrame:
    """``doc_id, start, token_ids`` of every document in ``files``; ids are little-endian 32-bit integers."""

    def read(batches):
        names = ["doc_id", "start", "token_ids"]
        for batch in batches:
            for path, base in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                rows, size = [], 0
                for doc_id, start, ids in TokenFile(path).documents():
                    rows.append((doc_id, base + start, ids.astype("<u4").tobytes()))
                    size += len(ids)
                    if size >= READ_IDS:
                        yield batched(rows, names)
                        rows, size = [], 0
                if rows:
                    yield batched(rows, names)

    def batched(rows, names):
        return pa.record_batch([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.binary()), strict=True)], names=names)

    listed = spark.createDataFrame(files, "path string, start long, n_ids long").select("path", "start")
    return listed.repartition(max(len(files), 1)).mapInArrow(read, "doc_id long, start long, token_ids binary")


def token_file_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the whole ``documents`` table as token files and describe what they hold."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    files = write_token_files(spark.read.parquet(f"{sf_dir}/documents.parquet"), scratch_dir(spark, "token-files"), piece_encoder(tokenizer))
    return read_token_files(spark, files).select(
        "doc_id", "start", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), F.crc32("token_ids").alias("ids_crc32")
    )
