"""Ids from the trie of words against the public library, on made-up texts."""

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from cleanroom.llm import prefix_trie

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
CHARACTERS = "abcdefghing the\n\t  '1234.,!?\x1c\x85\xa0 éüñß中文日本🎉ا½Ⅷ́"


def texts():
    rng = random.Random(5)
    made = ["".join(rng.choice(CHARACTERS) for _ in range(rng.randrange(80))) for _ in range(1500)]
    special = ["<|endoftext|> it's we'll", "a<|endoftext|><|endoftext|>  <|endoftext|> b", "<|endoftext"]
    return [*made, None, "", "a" * 5000, "12" * 3000, " " * 40 + "x", "the then them themes theme", *special]


@pytest.mark.parametrize("limits", [{}, {"MAX_WORDS": 20, "MAX_WORD": 5, "MAX_STEPS": 50, "SPLIT_CHARS": 30}])
def test_ids_equal_the_library(monkeypatch, limits):
    """Also when a worker can remember next to nothing and texts are cut into short stretches."""
    for name, value in limits.items():
        monkeypatch.setattr(prefix_trie, name, value)
    library, encoder = Tokenizer.from_file(PATH), prefix_trie.TextEncoder(prefix_trie.Vocabulary(PATH))
    for _ in range(2):
        for text, packed in zip(texts(), encoder.encode(texts()), strict=True):
            ids = np.frombuffer(packed, "<u4").tolist()
            assert ids == library.encode(text or "", add_special_tokens=False).ids
            assert encoder.decode(ids) == library.decode(ids, skip_special_tokens=False) == (text or "")


def test_shared_beginnings_are_walked_once(monkeypatch):
    trie = prefix_trie.WordTrie(prefix_trie.Vocabulary(PATH))
    words = {b"interna", b"internal", b"international", b"internationals"}
    asked = []
    monkeypatch.setattr(trie, "_follow", lambda key, follow=trie._follow: asked.append(key) or follow(key))
    assert {word for word, _ in trie.encode(words)} == words
    assert len(asked) <= len("internationals") + 1


def test_token_digests(spark, odd_docs, tmp_path):
    odd_docs.write.parquet(f"{tmp_path}/documents.parquet")
    library = Tokenizer.from_file(PATH)
    want = []
    for row in odd_docs.collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        want.append((row.doc_id, len(ids), *(hashlib.sha256(x.encode()).hexdigest() for x in (",".join(map(str, ids)), row.text or ""))))
    got = prefix_trie.token_digests(spark, str(tmp_path))
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, want))
    assert prefix_trie.encode_with_trie(odd_docs.where("false"), PATH).count() == 0
