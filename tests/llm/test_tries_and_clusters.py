"""The prefix trie and the centroid clusters against plain walks over small tables made up for
the tests."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from logweave.llm.centroids import centroid_clusters, nearest_centroids, rotated
from logweave.llm.prefix_trie import numbered_turns, prefix_trie

TURNS = "conv_id long, turn long, role string, text string, depth string"


def plain_trie(rows, turnless=()):
    talks = defaultdict(list, {c: [] for c in turnless})
    for c, turn, role, text, _ in rows:
        if c is not None:
            talks[c].append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: [t[2:] for t in sorted(turns)] for c, turns in talks.items()}
    members = defaultdict(list)
    for c, turns in sorted(talks.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = Counter(p[:-1] for p in members if p)
    leaves, saved = Counter(), Counter()
    for prefix, of in members.items():
        for d in range(len(prefix) + 1):
            leaves[prefix[:d]] += prefix not in children
            saved[prefix[:d]] += (len(of) - 1) * len(prefix[-1][1].encode()) if prefix else 0
    ends = {}
    for prefix, of in members.items():
        last = [str(c) for c in of if len(talks[c]) == len(prefix)]
        if last:
            ends[of[0], len(prefix)] = hashlib.sha256(",".join(last).encode()).hexdigest()
    nodes = {
        (of[0], len(p), members[p[:-1]][0] if p else None, len(of), children[p], leaves[p], saved[p]) for p, of in members.items()
    }
    return nodes, ends


def compare_tries(spark, rows, turnless=()):
    turns = numbered_turns(spark.createDataFrame(rows, TURNS).repartition(3))
    trie = prefix_trie(turns, spark.createDataFrame([(c,) for c in turnless], "conv_id long"))
    nodes, ends = plain_trie(rows, turnless)
    assert {tuple(r) for r in trie.nodes.collect()} == nodes
    assert {(r.conv_id, r.depth): r.ends_sha256 for r in trie.ends().collect()} == ends


def test_trie_of_odd_turns(spark):
    # Nulls, repeated rows and turns, a very long text, and ids far apart. All turns are made up.
    rows = [
        (5, 0, "user", "hello", "x"), (5, 1, "assistant", "hi", "x"), (5, None, None, "first", "x"), (7, 0, "user", "hello", "x"),
        (7, 0, "user", "hello", "x"), (7, 3, "user", None, "x"), (7, 3, None, "", "x"), (-4, 2, "user", "hello", "x"),
        (10**12, 1, "user", "hello", None), (10**12, 2, "user", "é" * 100_000, None), (None, 0, "user", "nobody", "x"), (8, 1, "us", "er:hello", "x"),
    ]
    compare_tries(spark, rows, turnless=[99, 5])


def test_trie_of_many_and_of_long_conversations(spark):
    rng = random.Random(4)
    rows = [(c, t, "user", rng.choice("abc") * (1 + t % 3), "x") for c in range(150) for t in range(rng.randrange(1, 12))]
    rows += [(c, t, "user", f"step {min(t, 40 * c - 8000)}", "x") for c in (201, 202, 203, 204) for t in range(c - 140)]
    rows += [(c, t, "user", "same", "x") for c in range(300, 420) for t in range(3)]
    compare_tries(spark, rows)


def test_empty_trie(spark):
    empty = prefix_trie(numbered_turns(spark.createDataFrame([], TURNS)))
    assert empty.nodes.count() == empty.ends().count() == 0


def plain_clusters(rows, size, starts, rounds, seed):
    rows = [(i, v) for i, v in rows if v is not None and len(v) == size and None not in v]
    x = np.array([v for _, v in rows], dtype=np.int64)
    first = sorted(range(len(rows)), key=lambda k: (hashlib.sha256(f"{seed}:{'' if rows[k][0] is None else rows[k][0]}".encode()).hexdigest(), rows[k][1]))
    centroids = x[first[:starts]]
    for step in range(rounds + 1):
        distances = ((x[:, None] - centroids) ** 2).sum(axis=2)
        nearest = distances.argmin(axis=1)
        if step < rounds:
            centroids = np.array([x[nearest == c].sum(axis=0) // (nearest == c).sum() if (nearest == c).any() else centroids[c] for c in range(len(centroids))])
    inertia = np.bincount(nearest, distances.min(axis=1), len(centroids))
    return sorted(
        ((str(i), int(c), int(d), int(inertia[c]), int(inertia.sum()), centroids[c].tolist()) for (i, _), c, d in zip(rows, nearest, distances.min(axis=1)))
    )


@pytest.mark.parametrize("spread", [0, 3, 400])
def test_clusters_equal_all_distances(spark, spread):
    rng = np.random.default_rng(5)
    rows = [(i, (rng.integers(-spread, spread + 1, 6) + [900 * (i % 4), 0, 0, 0, 0, 0]).tolist()) for i in range(400)]
    rows += [(i, [7] * 6) for i in range(500, 700)] + [(3, rows[3][1]), (3, [0] * 6), (None, [1] * 6), (800, None), (801, [1, 2]), (802, [None] * 6), (803, [])]
    table = spark.createDataFrame([(i, v, "clash") for i, v in rows], "id long, vector array<long>, cluster string").repartition(3)
    got = sorted((str(r[0]), *r[1:]) for r in centroid_clusters(table, 6, starts=9, rounds=3, seed=1).collect())
    assert got == plain_clusters(rows, 6, 9, 3, 1)


def test_clusters_of_few_vectors(spark):
    table = spark.createDataFrame([(1, [1, 2]), (2, [5, 5])], "id long, vector array<long>")
    assert sorted(r.distance for r in centroid_clusters(table, 2).collect()) == [0, 0]
    assert centroid_clusters(table.where("id > 5"), 2).count() == 0


def test_most_centroids_are_ruled_out():
    rng = np.random.default_rng(6)
    x = np.hstack([rng.integers(-5000, 5000, (2000, 3)), rng.integers(-20, 20, (2000, 29))])
    mean, axes = x.mean(axis=0), np.eye(32)[:, :3]
    measured = nearest_centroids(x, *rotated(x.astype(float), mean, axes), x[:40], mean, axes)[2]
    assert measured < 2 * len(x)
