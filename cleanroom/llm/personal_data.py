"""Find personal data: patterns for the strict forms, a trained tagger for looser ones.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers.  A
bidirectional LSTM with a CRF learns from these spans and from variants of them
as people write them (a phone number without ``+``, blanks around ``@``, other
separators), and adds what the patterns miss.  Its spans pass the same checks
(digits, Luhn sum) and never replace or overlap a span of the patterns.

Every kind holds a digit or an at sign, so the tagger only reads windows that have
one: the others can't hold a span.  Windows overlap by half; where they disagree,
the span further from the edge of its window wins.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanroom.llm.sequence_tagger import Tagger, char_ids

KINDS = ("email", "ip", "card", "phone")
#: Each pattern reads a character a few times at most: runs are matched from their start, and never given back.
_PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[\x20-]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
_MAILBOX = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DIGIT = re.compile(r"[0-9]")
_SIGN = re.compile(r"[0-9@]")

WINDOW = 96
STRIDE = WINDOW // 2
#: Windows that the tagger labels at once.
BATCH_WINDOWS = 512
#: Labelled texts that it learns from.
TRAINING_TEXTS = 2000
#: Varied copies of each labelled window.
COPIES = 5

Span = tuple[str, int, int]


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _valid(kind: str, text: str) -> bool:
    """Whether a matching text can be of its kind."""
    if kind == "email":
        return True
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in re.findall("[0-9]+", text))
    n_digits = sum(map(text.count, "0123456789"))
    return 16 <= n_digits <= 19 and _luhn("".join(_DIGIT.findall(text))) if kind == "card" else 8 <= n_digits <= 15


def _emails(text: str) -> Iterator[Span]:
    """From each at sign, the name before it, back to where the last address ended, and the domain after it."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(_MAILBOX))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield "email", start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def pattern_spans(text: str) -> list[Span]:
    """Kind, start and end of what the patterns find, by kind and start; matches that fail their check are dropped."""
    spans = list(_emails(text))
    if _DIGIT.search(text):
        kinds = KINDS[1:] if "+" in text else KINDS[1:-1]
        spans += [(kind, *m.span()) for kind in kinds for m in _PATTERNS[kind].finditer(text) if _valid(kind, m[0])]
    return spans


def _written_otherwise(kind: str, text: str, rng: np.random.Generator) -> str:
    """One of the ways in which people write such data."""
    way = int(rng.integers(0, 3))
    if kind == "email":
        return (text.replace("@", " @ "), text.replace("@", "@ "), text.replace("@", " @"))[way]
    if kind == "ip":
        return (text.replace(".", " . "), text.replace(".", ". "), text.replace(".", ","))[way]
    digits = "".join(_DIGIT.findall(text))
    if kind == "card":
        return ("-", ".", "/")[way].join(digits[i : i + 4] for i in range(0, len(digits), 4))
    if rng.random() < 0.3:  # a number within a country
        return (f"{digits[-9:-6]} {digits[-6:-3]} {digits[-3:]}", f"0{digits[-8:-4]} {digits[-4:]}", f"{digits[-8:-4]}-{digits[-4:]}")[way]
    return (f"({digits[-10:-7]}) {digits[-7:-4]}-{digits[-4:]}", f"{digits[-10:-7]}-{digits[-7:-4]}-{digits[-4:]}", f"00{digits[:-7]} {digits[-7:]}")[way]


def _ordinary_number(rng: np.random.Generator) -> str:
    """A date, time, price, version or count, which is no personal data."""
    forms = ("20##-0#-1#", "1#.0#.19##", "##:##:##", "##.##", "#.#.#", "#,###,###", "####", "#######", "1##,### - 1##,###")
    return re.sub("#", lambda _: str(rng.integers(0, 10)), forms[int(rng.integers(0, len(forms)))])


def train_tagger(docs: DataFrame, texts: int = TRAINING_TEXTS, seed: int = 0) -> Tagger | None:
    """A tagger trained on ``texts`` texts with digits or at signs; None if no span is among them.

    They are chosen by hash and cut to the windows around such signs.  Their
    labels are the patterns' spans; some spans are rewritten or replaced by ordinary numbers.
    """

    def cut(batches):
        for batch in batches:
            rows = []
            for text in batch.column(0).to_pylist():
                spans = pattern_spans(text)
                near = spans[:4] or [("", m.start(), m.end()) for m in list(_SIGN.finditer(text))[:1]]
                for kind, start, end in near:
                    first = max(start - 40, 0)
                    rows.append((kind, text[first:start], text[start:end][:64], text[end : end + 40]))
            yield pa.record_batch([pa.array(c, pa.string()) for c in zip(*rows, strict=True)] if rows else [pa.array([], pa.string())] * 4, names=["kind", "before", "span", "after"])

    chosen = docs.where(F.col("text").rlike("[0-9@]")).select("text", F.xxhash64("text").alias("at")).orderBy("at").limit(texts).select("text")
    rows = sorted(chosen.mapInArrow(cut, "kind string, before string, span string, after string").collect())
    if not any(r.kind for r in rows):
        return None
    rng = np.random.default_rng(seed)
    windows, labels = [], np.zeros((COPIES * len(rows), WINDOW), np.int64)
    for i, r in enumerate(COPIES * rows):
        # Other digits and other lengths of text around keep the tagger from learning the sample by heart.
        span = _DIGIT.sub(lambda _: str(rng.integers(0, 10)), r.span)
        kind, way = r.kind, rng.random()
        if way < 0.2:
            kind, span = "", _ordinary_number(rng)
        elif kind and way < 0.6:
            span = _written_otherwise(kind, span, rng)
        before = r.before[int(rng.integers(0, len(r.before) + 1)) :]
        windows.append((before + span + r.after[: int(rng.integers(0, len(r.after) + 1))])[:WINDOW])
        if kind:
            label = 1 + 2 * KINDS.index(kind)
            labels[i, len(before) : len(before) + len(span)] = label + 1
            labels[i, len(before) : len(before) + 1] = label
    return Tagger(1 + 2 * len(KINDS), seed=seed).fit(char_ids(windows, WINDOW), labels, seed=seed)


def _windows(text: str) -> list[int]:
    """Starts of the windows that hold a digit or an at sign.

    Spans begin and end between words, so a window inside one long word has none.
    """
    signs = {start for start in range(0, len(text), STRIDE) if _SIGN.search(text, start, start + STRIDE)}
    found = sorted(signs | {max(start - STRIDE, 0) for start in signs})
    return found if len(text) <= WINDOW else [start for start in found if not text[start : start + WINDOW].isalnum()]


def _labelled(labels: np.ndarray) -> Iterator[tuple[str, int, int]]:
    """Spans of one window's labels: 0 is none, odd numbers start a kind, even ones go on."""
    at = 0
    while at < len(labels):
        label = int(labels[at])
        if label == 0:
            at += 1
            continue
        end = at + 1
        while end < len(labels) and labels[end] == label + label % 2:
            end += 1
        yield KINDS[(label - 1) // 2], at, end
        at = end


def reconcile(text: str, fixed: list[Span], found: list[tuple[int, Span]]) -> list[Span]:
    """``fixed`` and the spans of ``found`` (distance to the window's edge, span) that fit beside them."""
    # Kinds of fixed spans may overlap each other; what is free is known from their starts and greatest ends so far.
    taken = sorted((start, end) for _, start, end in fixed)
    ends = list(accumulate((end for _, end in taken), max))
    starts = [start for start, _ in taken]
    own: list[tuple[int, int]] = []
    added = []
    for _, (kind, start, end) in sorted(found, key=lambda x: (-x[0], x[1])):
        while start < end and text[start].isspace():
            start += 1
        while start < end and text[end - 1].isspace():
            end -= 1
        cuts_word = start and text[start - 1].isalnum() or end < len(text) and text[end].isalnum()
        before, own_before = bisect_left(starts, end), bisect_left(own, (end,))
        if start == end or cuts_word or before and ends[before - 1] > start or own_before and own[own_before - 1][1] > start:
            continue
        inside = text[start:end]
        if kind == "email":
            formed = re.search(r"\w\s*@\s*[\w-]+\s*\.", inside) is not None
        else:
            formed = not re.search(r"[^\W\d_]", inside) and (kind != "ip" or len(re.findall("[0-9]+", inside)) == 4)
        if formed and _valid(kind, inside):
            insort(own, (start, end))
            added.append((kind, start, end))
    return sorted([*fixed, *added], key=lambda s: (KINDS.index(s[0]), s[1]))


def find_personal_data(docs: DataFrame, tagger: Tagger | None, into: str = "personal") -> DataFrame:
    """``docs`` with a struct of two lists of spans (``kind, start, end``) in ``text``.

    ``base`` has those of the patterns, ``spans`` those and the tagger's.
    Positions count code points, the end is exclusive.  A null text has none.  A
    column named like ``into`` is replaced.
    """
    columns = [c for c in docs.columns if c != into]
    span = "array<struct<kind string, start long, end long>>"

    def find(batches):
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            base: list[list[Span]] = []
            touched: dict[int, str] = {}
            windows: list[tuple[int, int]] = []
            for row, value in enumerate(batch.column("text")):
                text = value.as_py() or ""
                if _SIGN.search(text):
                    touched[row] = text
                    windows += [(row, start) for start in _windows(text)]
                base.append(pattern_spans(text) if row in touched else [])
            found: dict[int, list[tuple[int, Span]]] = {}
            for at in range(0, len(windows) if tagger else 0, BATCH_WINDOWS):
                some = windows[at : at + BATCH_WINDOWS]
                labels = tagger.decode(char_ids([touched[row][start : start + WINDOW] for row, start in some], WINDOW))
                for k in np.flatnonzero(labels.any(1)):
                    row, start = some[k]
                    for name, a, b in _labelled(labels[k][: len(touched[row]) - start]):
                        edge = min(a if start else WINDOW, WINDOW - b if start + WINDOW < len(touched[row]) else WINDOW)
                        found.setdefault(row, []).append((edge, (name, start + a, start + b)))
            spans = [reconcile(touched[row], own, found[row]) if row in found else own for row, own in enumerate(base)]
            listed = [pa.array([[{"kind": k, "start": a, "end": b} for k, a, b in own] for own in x], kind) for x in (base, spans)]
            yield pa.record_batch([batch.column("row"), *listed], names=["row", "base", "spans"])

    rows = docs.select(F.struct(*columns).alias("row"), "text")
    schema = rows.select("row", F.expr(f"CAST(NULL AS {span})").alias("base"), F.expr(f"CAST(NULL AS {span})").alias("spans")).schema
    return rows.mapInArrow(find, schema).select("row.*", F.struct("base", "spans").alias(into))


def personal_data_in_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts and digest of the patterns' spans, and all spans."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs, train_tagger(docs))
    listed = lambda c: F.array_join(F.transform(c, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.expr(f"CAST(size(filter(personal.base, s -> s.kind = '{kind}')) AS long) AS n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed("personal.base"), 256).alias("base_sha256"), listed("personal.spans").alias("spans"))
