"""Clustering, vector codes and passage removal against brute-force versions.

All vectors and texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from fareway.llm.centroid_clustering import cluster_vectors
from fareway.llm.repeated_passages import remove_repeated_passages
from fareway.llm.vector_codes import compress_vectors, with_group_error

VECTORS = "vec_id long, embedding array<float>, label int, code int, cluster string"


def made_up_vectors(n: int, dimension: int = 64) -> list[tuple]:
    """Vectors around a few centres, some on a coarse grid, so that distances tie."""
    rng = random.Random(n)
    centres = [[rng.gauss(0, 1) for _ in range(dimension)] for _ in range(5)]
    rows = []
    for i in range(n):
        vector = [c + rng.gauss(0, 0.3) for c in centres[rng.randrange(5)]]
        rows.append((i * 3, [round(x * 2) / 2 for x in vector] if i % 4 == 0 else vector, rng.choice([1, 2, None]), 7, "x"))
    return rows


@pytest.fixture(scope="module")
def vectors(spark):
    rows = made_up_vectors(300)
    odd = [(1, None, 1, 0, None), (2, [], 1, 0, None), (4, [0.5, None] * 32, 1, 0, None), (5, [math.nan] * 64, 1, 0, None),
           (7, [math.inf] * 64, 1, 0, None), (8, [0.5] * 63, 1, 0, None)]
    return spark.createDataFrame([*rows, *rows[:3], *odd], VECTORS)


def usable(table) -> list[tuple]:
    """Id, float32 components and label of the rows that count."""
    return [(r.vec_id, np.array(r.embedding, "f4").astype("f8"), r.label) for r in table.collect()
            if r.embedding and len(r.embedding) == 64 and all(x is not None and math.isfinite(x) for x in r.embedding)]


def nearest(vector: list[int], points: list[list[int]]) -> tuple[int, int]:
    """Squared distance and number of the nearest point, by plain comparison."""
    return min((sum((a - b) ** 2 for a, b in zip(vector, p)), i) for i, p in enumerate(points))


def moved(points: list[list[int]], members: list[list[list[int]]]) -> list[list[int]]:
    return [[sum(x) // len(m) for x in zip(*m)] if m else p for p, m in zip(points, members)]


@pytest.mark.parametrize("n", [300, 5])
def test_clusters_equal_plain_k_means(vectors, n):
    table = vectors if n == 300 else vectors.where("vec_id < 15 and vec_id % 3 = 0").dropDuplicates(["vec_id"])
    rows = [(i, [math.floor(64 * x) for x in v]) for i, v, _ in usable(table)]
    order = sorted(rows, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    points = [v for _, v in order[:16]]
    for _ in range(3):
        members = [[] for _ in points]
        for _, v in rows:
            members[nearest(v, points)[1]].append(v)
        points = moved(points, members)
    found, centroids = cluster_vectors(table)
    expected = sorted((i, nearest(v, points)[1], nearest(v, points)[0]) for i, v in rows)
    got = found.collect()
    assert sorted((r.vec_id, r.cluster, r.distance) for r in got) == expected and centroids.tolist() == points
    assert {r.inertia for r in got} == {sum(d for *_, d in expected)}
    assert all(r.cluster_inertia == sum(d for _, c, d in expected if c == r.cluster) for r in got)


def test_codes_equal_plain_search(vectors):
    rows = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in usable(vectors)]
    first = sorted(rows, key=lambda r: r[:2])[:64]
    books = [[v[p * 4:p * 4 + 4] for _, v, _ in first] for p in range(16)]
    for _ in range(2):
        for p, book in enumerate(books):
            members = [[] for _ in book]
            for _, v, _ in rows:
                members[nearest(v[p * 4:p * 4 + 4], book)[1]].append(v[p * 4:p * 4 + 4])
            books[p] = moved(book, members)
    coded, codebooks = compress_vectors(vectors)
    assert codebooks.tolist() == books
    expected = []
    for i, v, label in rows:
        parts = [nearest(v[p * 4:p * 4 + 4], book) for p, book in enumerate(books)]
        expected.append((i, label, bytes(e for _, e in parts), sum(d for d, _ in parts)))
    got = with_group_error(coded).collect()
    assert sorted((r.vec_id, r.group or 0, bytes(r.code), r.error) for r in got) == sorted((i, g or 0, c, e) for i, g, c, e in expected)
    assert all(r.group_error == sum(e for _, g, _, e in expected if g == r.group) for r in got)


def test_no_vectors_give_no_rows(vectors):
    for table in (vectors.limit(0), vectors.where("vec_id in (1, 2, 4, 5, 7, 8)")):
        assert cluster_vectors(table)[0].count() == 0 and with_group_error(compress_vectors(table)[0]).count() == 0


def without_repeats(rows: list[tuple[int | None, str | None]], size: int = 13) -> dict:
    """Per document its number of words and the words that stay, window by window."""
    first: dict[tuple, int] = {}
    out = {}
    for doc_id, text in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(words) - size + 1):
            if first.setdefault(tuple(words[i:i + size]), doc_id) < doc_id:
                gone.update(range(i, i + size))
        out[doc_id] = len(words), " ".join(w for i, w in enumerate(words) if i not in gone)
    return out


@pytest.mark.parametrize("small_steps", [False, True])
def test_repeated_passages_go(spark, monkeypatch, small_steps):
    if small_steps:  # a few words a section, chunk and bucket, so that all borders are crossed
        for name, value in {"SECTION": 40, "CHUNK": 700, "FLUSH": 3000, "BUCKET_WINDOWS": 500}.items():
            monkeypatch.setattr(f"fareway.llm.repeated_passages.{name}", value)
    rng = random.Random(3)

    def prose(n: int) -> list[str]:
        return rng.choices(["the", "of", "a", *(f"w{i}é" for i in range(300))], k=n)

    passage, line = prose(60), prose(14)
    rows = [(900, None), (901, ""), (902, " \t\n"), (903, "one two"), (904, "again " * 400), (905, "\x0bagain\x1fagain\xa0 " * 50),
            (906, "again\n" * 13), (907, " ".join(prose(5000) + passage)), (None, " ".join(passage))]
    for i in range(120):
        words = prose(rng.randrange(5, 120))
        at = rng.randrange(len(words))
        inserted = [[], line, passage, passage[:rng.randrange(10, 60)], passage + passage][rng.randrange(5)]
        rows.append((i * 7 % 120, rng.choice([" ", "\n", "  "]).join(words[:at] + inserted + words[at:])))
    docs = spark.createDataFrame([(*r, "x", 1) for r in [*rows, rows[20]]], "doc_id long, text string, words string, bucket int")
    got = remove_repeated_passages(docs).collect()
    expected = without_repeats(rows)
    assert len(got) == len(rows) + 1
    for r in got:
        n_words, kept = expected.get(r.doc_id, (60, " ".join(passage)))
        assert (r.n_words, r.n_removed, r.kept) == (n_words, n_words - len(kept.split(" ")) * bool(kept), kept), r.doc_id
    assert remove_repeated_passages(docs.limit(0)).count() == 0
    assert remove_repeated_passages(docs.select(F.col("doc_id"), F.lit(None).cast("string").alias("text"))).agg(F.sum("n_words")).first()[0] == 0
