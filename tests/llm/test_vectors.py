"""Vector codes and clusters against brute force over all pairs, on made-up vectors."""

import hashlib
import random

import numpy as np
import pytest

from cleanroom.llm import centroid_search, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, vector string, cluster string"


def digest(numbers):
    return hashlib.sha256(",".join(map(str, numbers)).encode()).hexdigest()


def vectors(n):
    """Groups, exact copies and ties; then rows that can't be compared, a null id and repeated rows."""
    rng = random.Random(n)
    centres = [[rng.uniform(-1, 1) for _ in range(64)] for _ in range(5)]
    rows = [(i * 7 % 1009, [round(x + rng.choice([0, 0, 0.25, rng.gauss(0, 0.2)]), 2) for x in rng.choice(centres)], rng.choice([None, 1, 2])) for i in range(n)]
    odd = [(5000, None, 1), (5001, [float("nan")] * 64, 1), (5002, [None] + [0.0] * 63, 2), (5003, [float("inf")] + [0.0] * 63, None)]
    return [*rows, *rows[:3], *([(None, *rows[0][1:])] if rows else []), *odd]


def whole(rows):
    return [r for r in rows if r[1] and all(x is not None and np.isfinite(x) for x in r[1])]


def as_integers(rows, scale):
    return np.floor(np.array([r[1] for r in rows], np.float32).astype(np.float64) * scale).astype(np.int64)


def stored(spark, tmp_path, rows):
    spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("n", [0, 1, 9, 700])
def test_codes_equal_brute_force(spark, tmp_path, monkeypatch, n):
    monkeypatch.setattr(vector_codes, "BLOCK_NODES", 50)
    rows = vectors(n)
    kept = whole(rows)
    parts = as_integers(kept, 4096).reshape(-1, 8, 8)
    order = sorted(range(len(kept)), key=lambda i: (kept[i][0] is None, kept[i][0] or 0, parts[i].ravel().tolist()))
    books = parts[order[:16]].transpose(1, 0, 2).copy()
    nearest = lambda: ((parts[:, :, None] - books[None]) ** 2).sum(-1)
    for _ in range(6 if kept else 0):
        chosen = nearest().argmin(-1)
        for p in range(8):
            for e in range(books.shape[1]):
                own = parts[chosen[:, p] == e, p]
                if len(own):
                    books[p, e] = own.sum(0) // len(own)
    want, by_label = [], {}
    if kept:
        chosen, errors = nearest().argmin(-1), nearest().min(-1).sum(-1).tolist()
        for row, error in zip(kept, errors, strict=True):
            by_label[row[2]] = by_label.get(row[2], 0) + error
        want = [(row[0], bytes(c.tolist()).hex(), e, by_label[row[2]], digest(books.ravel())) for row, c, e in zip(kept, chosen, errors, strict=True)]
    got = vector_codes.coded_vectors(spark, stored(spark, tmp_path, rows))
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, want))


@pytest.mark.parametrize("n", [0, 1, 9, 700])
def test_clusters_equal_brute_force(spark, tmp_path, n):
    rows = vectors(n)
    kept = whole(rows)
    points = as_integers(kept, 64).reshape(-1, 64)
    name = lambda i: "~" if kept[i][0] is None else hashlib.sha256(f"1:{kept[i][0]}".encode()).hexdigest()
    centroids = points[sorted(range(len(kept)), key=lambda i: (name(i), points[i].tolist()))[:16]].copy()
    for number in range(4 if kept else 0):
        squares = ((points[:, None] - centroids[None]) ** 2).sum(-1)
        chosen, least = squares.argmin(1), squares.min(1)
        for c in range(len(centroids) if number < 3 else 0):
            if (chosen == c).any():
                centroids[c] = points[chosen == c].sum(0) // (chosen == c).sum()
    want = [(r[0], int(c), int(d), int(least[chosen == c].sum()), int(least.sum()), digest(centroids[c])) for r, c, d in zip(kept, chosen, least, strict=True)] if kept else []
    got = centroid_search.clustered_vectors(spark, stored(spark, tmp_path, rows))
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, want))


def test_vectors_of_other_shapes(spark):
    """Vectors that are too short or too large for exact distances are never compared; only clustering drops short ones."""
    rows = [(1, [0.5] * 64, 1, "", ""), (2, [0.5] * 63, 1, "", ""), (3, [], 1, "", ""), (4, [1e30] * 64, 1, "", "")]
    given = spark.createDataFrame(rows, SCHEMA)
    codes, _ = vector_codes.compress_vectors(spark, given)
    assert sorted((r.vec_id, r.code, r.error) for r in codes.collect()) == [(1, "00" * 8, 0), (2, None, None), (3, None, None), (4, None, None)]
    found, _ = centroid_search.cluster_vectors(spark, given)
    assert sorted(map(tuple, found.collect())) == [(1, 0, 0), (4, None, None)]


def test_bounds_hold_over_many_rounds(spark):
    """Many small moves: remembered bounds give the same clusters as comparing everything."""
    rng = np.random.default_rng(4)
    points = rng.integers(-40, 40, (3000, 8))
    given = spark.createDataFrame([(i, (p / 64).tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    found, centroids = centroid_search.cluster_vectors(spark, given, dimensions=8, clusters=12, rounds=8)
    squares = ((points[:, None] - centroids[None]) ** 2).sum(-1)
    assert {r.vec_id: (r.cluster, r.distance) for r in found.collect()} == {i: (int(s.argmin()), int(s.min())) for i, s in enumerate(squares)}
