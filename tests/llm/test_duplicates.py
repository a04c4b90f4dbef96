"""Near-duplicates, repeated lines and benchmark passages against brute force on made-up texts."""

import gc
import random
import re
import weakref
from collections import defaultdict

import pytest

from cleanroom.llm import decontamination, jaccard_join, line_dedup


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_links(rows):
    sets = [shingles(text) for _, text in rows]
    root, links = list(range(len(rows))), [0] * len(rows)

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 75 * len(a | b):
                root[find(i)] = find(j)
                links[i] += 1
                links[j] += 1
    first = defaultdict(lambda: 10**9)
    for i, (doc_id, _) in enumerate(rows):
        first[find(i)] = min(first[find(i)], doc_id)
    return sorted((doc_id, len(sets[i]), first[find(i)], links[i]) for i, (doc_id, _) in enumerate(rows))


@pytest.mark.parametrize("tile", [1 << 18, 2000])
def test_jaccard_join_equals_brute_force(spark, monkeypatch, tile):
    """Copies edited by different amounts, in one tile and in many."""
    monkeypatch.setattr(jaccard_join, "TILE_SHINGLES", tile)
    rng, rows = random.Random(3), []
    for _ in range(6):
        base = [f"w{rng.randrange(500)}" for _ in range(rng.choice([4, 5, 9, 60, 200]))]
        for edits in (0, 0, 1, 1, 2, 3, 5, 8):
            words = list(base)
            for _ in range(edits):
                words[rng.randrange(len(words))] = f"n{rng.randrange(10**6)}"
            rows.append((len(rows), " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, jaccard_join.jaccard_join(docs).collect())) == brute_links(rows)


def test_links_of_long_pairs_count_once(spark, monkeypatch):
    """Pairs of texts so long that they make several blocks, both of them often in the same one."""
    monkeypatch.setattr(jaccard_join, "TILE_SHINGLES", 500)
    rows = [(2 * i + k, " ".join([f"p{i}w{n}" for n in range(400)] + [f"end{k}"])) for i in range(12) for k in range(2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, jaccard_join.jaccard_join(docs).collect())) == brute_links(rows)


def test_jaccard_join_odd_rows(odd_docs, no_docs):
    got = sorted(map(tuple, jaccard_join.jaccard_join(odd_docs).select("doc_id", "component_id", "n_links").collect()), key=repr)
    assert got == sorted([(1, 1, 1), (2, 1, 1), (3, 3, 0), (4, 4, 0), (5, 5, 0), (6, 6, 1), (6, 6, 1), (None, None, 0), (8, 8, 0)], key=repr)
    assert jaccard_join.jaccard_join(no_docs).count() == 0
    kept = jaccard_join.keep_one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 3, 4, 5, 6, 8]


def test_later_occurrences_of_lines_go(spark):
    rows = [
        (1, "a\nb\nc\nd"),
        (2, "x\n a\nb \nc\ny"),
        (3, "b\nc\nd"),
        (4, "a\nb\nq"),
        (5, "z\nz\nz\nz\n"),
        (6, "a\n\nb\nc"),
    ]
    got = {r.doc_id: (r.text, r.n_removed_lines) for r in line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: ("a\nb\nc\nd", 0), 2: ("x\ny", 3), 3: ("", 3), 4: ("a\nb\nq", 0), 5: ("z\n", 3), 6: ("\n", 3)}


def test_long_lines_and_short_texts_are_passages(spark):
    """Repeats of fewer than three lines: a long line, two lines that are long together, and whole short texts."""
    long, half, other = (" ".join(f"{x}{i}" for i in range(n)) for x, n in (("a", 50), ("b", 30), ("c", 30)))
    rows = [
        (1, f"p\n{long}\nq\n{half}\n{other}\nr"),
        (2, f"s\n{long}\nt\nu"),
        (3, f"v\n{half}\n{other}\nw"),
        (4, f"x\n{half}\ny"),
        (5, long),
        (6, "one\ntwo"),
        (7, " one\n\ntwo "),
        (8, "one"),
        (9, f"{long}\nk\nl"),
        (10, f"{long}\nk\nl"),
    ]
    got = {r.doc_id: (r.text, r.n_removed_lines) for r in line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (rows[0][1], 0), 2: ("s\nt\nu", 1), 3: ("v\nw", 2), 4: (rows[3][1], 0), 5: ("", 1), 6: ("one\ntwo", 0), 7: ("\n", 2), 8: ("one", 0), 9: ("k\nl", 1), 10: ("", 3)}


def test_line_dedup_odd_rows(odd_docs, no_docs):
    got = line_dedup.remove_repeated_lines(odd_docs)
    assert sorted(map(repr, got.select(odd_docs.columns).collect())) == sorted(map(repr, odd_docs.collect()))
    assert line_dedup.remove_repeated_lines(no_docs).count() == 0


@pytest.mark.parametrize("part_bytes", [1 << 19, 200])
@pytest.mark.parametrize("shortest", [0, 10])
def test_item_matches_equal_brute_force(spark, monkeypatch, part_bytes, shortest):
    monkeypatch.setattr(decontamination, "PART_BYTES", part_bytes)
    rng = random.Random(1)
    items = [(i, " ".join(rng.choice(["a", "b", "C", "d"]) for _ in range(rng.randrange(shortest, 15)))) for i in range(20)]
    docs = [(i, ", ".join(rng.choice(["a", "B", "c", "d", "e"]) for _ in range(rng.randrange(120)))) for i in range(60)]
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    want = {}
    for doc_id, text in docs:
        own, hit, found = words(text), set(), set()
        for item_id, item in items:
            item = words(item)
            size = min(10, len(item))
            windows = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if item else set()
            for i in range(len(own) - size + 1 if size else 0):
                if tuple(own[i : i + size]) in windows:
                    hit.update(range(i, i + size))
                    found.add(str(item_id))
        want[doc_id] = (len(own), len(hit), sorted(found))
    got = decontamination.match_items(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {r.doc_id: (r.found.n_words, sum(r.found.hits[1::2]) - sum(r.found.hits[::2]), r.found["items"]) for r in got.collect()} == want


def test_items_are_held_a_part_at_a_time(spark, monkeypatch):
    """One long item and many short ones: no pass gets much more than a part, and each window is still found."""
    monkeypatch.setattr(decontamination, "PART_BYTES", 4000)
    sent, matcher = [], decontamination._matcher
    monkeypatch.setattr(decontamination, "_matcher", lambda ids, texts, window: sent.append(sum(map(len, texts))) or matcher(ids, texts, window))
    long = [f"w{i}" for i in range(3000)]
    items = [(0, " ".join(long))] + [(i, " ".join(f"i{i}x{k}" for k in range(10))) for i in range(1, 40)]
    docs = [(i, f"before {' '.join(long[i : i + 10])} after {items[1 + i % 39][1]}") for i in range(0, 2991, 13)]
    docs.append((-1, " ".join(long)))
    got = decontamination.match_items(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    want = {i: ([1, 11, 12, 22], sorted(["0", str(1 + i % 39)])) for i, _ in docs[:-1]} | {-1: ([0, 3000], ["0"])}
    assert {r.doc_id: (r.found.hits, r.found["items"]) for r in got.collect()} == want
    assert max(sent) < 2 * 4000


def test_one_automaton_is_held():
    first = weakref.ref(decontamination._compiled(("a b c",), 2)[1])
    decontamination._compiled(("d e f",), 2)
    gc.collect()
    assert first() is None


def test_passages_are_cut(spark, odd_docs):
    item = "one two three four five six seven eight nine ten eleven"
    items = spark.createDataFrame([(1, item), (2, None), (None, "")], "item_id long, text string")
    docs = spark.createDataFrame([(1, f"Before all of that came é {' '.join(map(str, range(30)))}: {item.upper()}! After."), (2, item)], "doc_id long, text string")
    left = {r.doc_id: r.text for r in decontamination.decontaminate(docs, items).collect()}
    assert left == {1: f"Before all of that came é {' '.join(map(str, range(30)))}: ! After."}
    assert sorted(map(repr, decontamination.decontaminate(odd_docs, items).collect())) == sorted(map(repr, odd_docs.collect()))
    assert decontamination.decontaminate(odd_docs, items.where("false")).count() == odd_docs.count()
