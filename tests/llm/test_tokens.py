"""Token ids against the public libraries, and exact round trips."""

import os
import random

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from cleanroom.llm import byte_bpe, token_files
from cleanroom.llm.splitting import SPLIT_PATTERN

CHARACTERS = "abcdefghing the\n\t  '1234.,!?\x1c\x85\xa0 éüñß中文日本🎉ا½Ⅷ́"


def texts():
    rng = random.Random(2)
    made = ["".join(rng.choice(CHARACTERS) for _ in range(rng.randrange(60))) for _ in range(1500)]
    return [*made, "", "a" * 5000, "<|endoftext|> it's we'll", " " * 40 + "x"]


@pytest.mark.parametrize("max_states", [100_000, 50])
def test_ids_equal_tiktoken(monkeypatch, max_states):
    monkeypatch.setattr(byte_bpe, "MAX_STATES", max_states)
    ranks = byte_bpe.read_ranks(byte_bpe.multilingual_ranks())
    reference = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoder, decoder = byte_bpe.text_encoder(ranks), byte_bpe.Decoder(ranks)
    monkeypatch.setattr(byte_bpe, "DECODE_IDS", 3)  # characters are cut between chunks
    for text in texts() * 2:
        ids = np.frombuffer(encoder.encode(text), "<u4")
        assert ids.tolist() == reference.encode_ordinary(text)
        assert decoder.decode(ids) == text


def test_encode_odd_rows(odd_docs, no_docs):
    ranks = byte_bpe.multilingual_ranks()
    coded = byte_bpe.decode_ids(byte_bpe.encode_texts(odd_docs, ranks), ranks, into="decoded")
    assert all(r.decoded == (r.text or "") for r in coded.collect())
    assert coded.columns == [*odd_docs.columns, "token_ids", "decoded"]
    assert byte_bpe.encode_texts(no_docs, ranks).count() == 0


@pytest.mark.parametrize("high", [1, 2, 300, 50_257, 2**32])
def test_blocks_round_trip(high):
    rng = np.random.default_rng(0)
    for n in (1, 7, token_files.BLOCK_IDS):
        ids = rng.integers(0, high, n, dtype=np.uint64).astype(np.uint32)
        for last in (ids[-1], 0, 2**32 - 1):  # outliers at the end
            ids[-1] = last
            assert (token_files.unpack_block(token_files.pack_block(ids)) == ids).all()


def test_token_files_hold_all_documents_in_order(spark, odd_docs, no_docs, tmp_path, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    files = token_files.write_token_files(odd_docs, f"file:{tmp_path}", token_files.piece_encoder(path))
    rows = sorted(token_files.read_token_files(spark, files).collect(), key=lambda r: r.start)
    tokenizer = Tokenizer.from_file(path)
    want = sorted(odd_docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id))
    start = 0
    for row, doc in zip(rows, want, strict=True):
        ids = np.frombuffer(row.token_ids, "<u4").tolist()
        assert (row.doc_id, row.start) == (doc.doc_id, start)
        assert ids == [*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, 0]
        start += len(ids)
    one = token_files.TokenFile(files[-1][0])
    assert (one.read(5000, 5100) == one.read(0, 6000)[5000:5100]).all()
    assert token_files.write_token_files(no_docs, f"file:{tmp_path}", token_files.piece_encoder(path)) == []
    assert token_files.read_token_files(spark, []).count() == 0
