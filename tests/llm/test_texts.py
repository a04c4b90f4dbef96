"""Quality rules, languages and personal data, on made-up texts and held-out documents."""

import random
import re
import time

import numpy as np
import pytest

from cleanroom.llm import language, personal_data, quality
from cleanroom.llm.sequence_tagger import Tagger, char_ids


def test_quality_counts_and_verdicts(spark, odd_docs, no_docs):
    rng = random.Random(0)
    plain = lambda n: " ".join(rng.choice(["the", "house", "of", "cards", "and", "water", "is", f"word{rng.randrange(99)}"]) for _ in range(n))
    rows = [(i, plain(200), "en") for i in range(40)] + [
        (100, "$$$ " + plain(100).replace(" ", "*** &&& "), "en"),
        (101, "too short", "en"),
        (102, "one two three four five six seven eight\n" * 5, "en"),
    ]
    got = {r.doc_id: r.quality for r in quality.score_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert all(got[i].kept for i in range(40))
    assert not got[100].base_failed and not got[100].kept and got[100].n_symbols == 3 + 99 * 6
    assert got[101].base_failed and got[101].n_words == 2
    assert (got[102].n_dup_lines, got[102].n_repeat_words, got[102].base_failed) == (4, 40, True)
    assert quality.score_quality(odd_docs).count() == odd_docs.count()
    assert quality.score_quality(no_docs).count() == 0


def test_languages_of_held_out_documents(spark, small_dir, odd_docs, no_docs):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    model = language.train(docs.where(~language.held_out()))
    rows = language.identify(docs.where(language.held_out()), model).collect()
    assert np.mean([r.language.lang == r.lang for r in rows]) >= 0.95
    found = {r.doc_id: r.language for r in language.identify(odd_docs, model).collect()}
    assert [found[i].lang for i in (3, 4, 5)] == ["und"] * 3
    assert all(0 <= x.score <= 1 for x in found.values())
    assert language.identify(no_docs, model).count() == 0
    assert language.identify(odd_docs, language.train(no_docs)).where("language.lang = 'und'").count() == odd_docs.count()


def test_path_equals_full_search():
    rng = np.random.default_rng(1)
    for _ in range(200):
        scores = rng.normal(0, 3, (6, 3))
        path = language._path(scores, 4.0)
        value = lambda p, scores=scores: scores[np.arange(6), list(p)].sum() - 4.0 * sum(a != b for a, b in zip(p, p[1:], strict=False))
        assert np.isclose(value(path), max(value([i // 3**k % 3 for k in range(6)]) for i in range(3**6)))


def test_patterns_and_their_checks():
    # Made-up personal data.
    text = "Mail a.b+c@mail.example.org, 10.0.0.255 or 10.0.0.256; 4000-0012-3456-7899, 4000001234567890; +1 (555) 010-9999, +1 23"
    spans = [(kind, text[a:b]) for kind, a, b in personal_data.pattern_spans(text)]
    assert spans == [("email", "a.b+c@mail.example.org"), ("ip", "10.0.0.255"), ("card", "4000-0012-3456-7899"), ("phone", "+1 (555) 010-9999")]


def plain_spans(text):
    """The patterns as they are defined, tried from every position."""
    digits = lambda t: re.sub("[^0-9]", "", t)
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(x) <= 255 for x in t.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda t: 16 <= len(digits(t)) <= 19 and luhn(digits(t))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 8 <= len(digits(t)) <= 15),
    }
    return [(kind, *m.span()) for kind, (pattern, fits) in kinds.items() for m in re.finditer(pattern, text) if fits(m[0])]


def test_patterns_equal_their_definition():
    rng = random.Random(6)
    parts = ["a", "Z", "@", ".", ".", "-", "+", "%", "_", " ", "1", "25", "0", "(", ")", "é", "\n", "1.1.", "4000001234567899", "a@b.c", "+1 555"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(25)))
        assert personal_data.pattern_spans(text) == plain_spans(text)


@pytest.mark.parametrize("text", ["1" * 10**6, "@" + "a" * 10**6, "a" * 10**6 + "@", "+1" + " " * 10**6, "1 " * 10**6])
def test_long_runs_take_no_time(text):
    start = time.monotonic()
    assert personal_data.pattern_spans(text) == []
    assert time.monotonic() - start < 10


def test_spans_are_reconciled_by_their_distance_from_the_edge():
    text = "x 555 010 9999 y 10.0.0.1"
    fixed = [("ip", 17, 25)]
    found = [(5, ("phone", 2, 10)), (20, ("phone", 2, 14)), (30, ("phone", 15, 25)), (1, ("card", 2, 14))]
    assert personal_data.reconcile(text, fixed, found) == [("ip", 17, 25), ("phone", 2, 14)]


def test_tagger_adds_looser_forms(spark, small_dir, odd_docs, no_docs):
    docs = spark.read.parquet(f"{small_dir}/../sf0.01/documents.parquet")
    tagger = personal_data.train_tagger(docs)
    rows = personal_data.find_personal_data(docs, tagger).collect()
    assert all(set(map(tuple, r.personal.base)) <= set(map(tuple, r.personal.spans)) for r in rows)
    assert personal_data.find_personal_data(odd_docs, tagger).where("size(personal.spans) > 0").count() == 0
    assert personal_data.train_tagger(no_docs) is None
    assert personal_data.find_personal_data(odd_docs, None).count() == odd_docs.count()


def test_tagger_learns_a_context_rule():
    """Held-out accuracy on a rule that needs both directions: digits count only between brackets."""
    rng = random.Random(0)
    windows, labels = [], []
    for _ in range(500):
        a, b = rng.choice("(x"), rng.choice(")x")
        windows.append("ab" + a + "123" + b + "cd")
        labels.append([0, 0, 0, *([1, 2, 2] if a + b == "()" else [0] * 3), 0, 0, 0])
    chars, labels = char_ids(windows, 9), np.array(labels)
    tagger = Tagger(3, hidden=8).fit(chars[:400], labels[:400], steps=150)
    assert (tagger.decode(chars[400:]) == labels[400:]).all(1).mean() > 0.98
