import math
import random
from collections import Counter

import pytest

from cleanroom.llm import quality

CLASSES = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\n\v\f\r", ".,;:!?'\"()-"]


def _corpus(random, prefix, mark):
    """Texts of an invented language of 200 words, each with a frequency of its own."""
    tokens = [f"{prefix}{k}{mark}" for k in range(200) for _ in range(3000 // (k + 5) + 200 - k)]
    random.shuffle(tokens)
    return [" ".join(x.upper() if random.random() < 0.1 else x for x in tokens[i : i + 80]) for i in range(0, len(tokens), 80)]


def _kind(character):
    found = [i for i, members in enumerate(CLASSES) if character in members]
    return found[0] if found else 5 if character < "\x80" else 6


def _distance(one, other):
    """Jensen-Shannon distance of two counters, term by term."""
    p, q = ({k: n / max(1, sum(c.values())) for k, n in c.items()} for c in (one, other))
    middle = {k: (p.get(k, 0) + q.get(k, 0)) / 2 for k in {*p, *q}}
    parts = [sum(x * math.log2(x / middle[k]) for k, x in side.items() if x) / 2 for side in (p, q)]
    return math.sqrt(max(0, sum(parts)))


@pytest.fixture
def texts():
    generator = random.Random(3)
    rows = [(lang, text) for lang, prefix, mark in (("fi", "sana", ""), (None, "ord", "é"), ("xx", "to", "-#7")) for text in _corpus(generator, prefix, mark)]
    rows += [("fi", None), ("fi", ""), ("nothing", ""), (None, " \n")]
    return [(i, *row) for i, row in enumerate(rows)]


def test_distances_equal_counting_by_hand(spark, texts):
    docs = spark.createDataFrame(texts, "doc_id long, lang string, text string").repartition(5)
    lower = lambda text: (text or "").translate(dict(zip(map(ord, CLASSES[1]), CLASSES[0]))).split()  # only A to Z
    of_lang = {lang: [text or "" for _, own, text in texts if own == lang] for lang in {lang for _, lang, _ in texts}}
    characters = {lang: Counter(_kind(c) for text in own for c in text) for lang, own in of_lang.items()}
    band, words = {}, {}
    for lang, own in of_lang.items():
        ranked = Counter(w for text in own for w in lower(text)).most_common(quality.COMMON_WORDS)
        band[lang] = {word: int(math.log2(place)) for place, (word, _) in enumerate(ranked, 1)}
        words[lang] = Counter(band[lang].get(w) for text in own for w in lower(text))
    got = {r.doc_id: r.quality for r in quality.score_quality(docs).collect()}
    assert got.keys() == {i for i, _, _ in texts}
    for i, lang, text in texts:
        char = _distance(Counter(map(_kind, text)), characters[lang]) if text else 0
        word = _distance(Counter(band[lang].get(w) for w in lower(text)), words[lang]) if lower(text) else 0
        assert (got[i].char_distance, got[i].word_distance) == pytest.approx((char, word), abs=1e-6)


def test_word_salad_goes_in_any_language(spark, texts):
    rare = [f"harvinainen{i}" for i in range(60)]
    docs = spark.createDataFrame([*texts, (-1, "fi", " ".join(rare)), (-2, "fi", " ".join(["sana0", "sana1"] * 40))], "doc_id long, lang string, text string")
    kept = {r.doc_id for r in quality.score_quality(docs).where("quality.kept").collect()}
    assert not kept & {-1, -2}
    full = {i for i, _, text in texts if text and len(text.split()) == 80}
    assert len(kept & full) > 0.99 * len(full)
