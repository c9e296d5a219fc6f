"""Near-duplicate vectors against a comparison of all pairs."""

import math
from collections import Counter

import numpy as np
import pytest

from reelcube.llm import embedding_dedup
from reelcube.llm.embedding_dedup import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<double>, label string, component_id string"


def near(random: np.random.Generator, vector: np.ndarray, cosine: float) -> np.ndarray:
    """A vector at exactly this cosine, of another length."""
    vector = vector / np.linalg.norm(vector)
    other = random.standard_normal(len(vector))
    other -= other @ vector * vector
    return 3 * (cosine * vector + math.sqrt(1 - cosine**2) * other / np.linalg.norm(other))


def expected(rows: list[tuple], cosine: float) -> Counter:
    usable = [k for k, (_, v) in enumerate(rows) if v and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    width = max(len(rows[k][1]) for k in usable)
    vectors = np.array([rows[k][1] + [0.0] * (width - len(rows[k][1])) for k in usable])
    vectors /= np.abs(vectors).max(axis=1)[:, None]  # so that no square overflows
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    linked = vectors @ vectors.T >= cosine
    np.fill_diagonal(linked, False)
    group, links = {k: {k} for k in range(len(rows))}, Counter()
    for a, b in zip(*np.nonzero(linked)):
        a, b = usable[a], usable[b]
        links[a] += 1
        if group[a] is not group[b]:
            group[a] |= group[b]
            for k in group[b]:
                group[k] = group[a]
    result = Counter()
    for k, (vec_id, _) in enumerate(rows):
        first = min((rows[m][0] for m in group[k] if rows[m][0] is not None), default=None)
        result[vec_id, links[k], first, vec_id == first] += 1
    return result


@pytest.mark.parametrize("block", [2048, 7])
def test_groups_match_a_comparison_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_dedup, "BLOCK", block)
    random = np.random.default_rng(5)
    vectors = list(random.standard_normal((60, 16)))
    vectors += [near(random, vectors[k % 9], 0.97) for k in range(60)]
    vectors += [near(random, vectors[20], 0.94), near(random, vectors[21], 0.999), vectors[22] * 2]
    crowd = random.standard_normal(16)
    vectors += [near(random, crowd, 0.98) for _ in range(40)]
    lists = [v.tolist() for v in vectors] + [vectors[3].tolist()] * 20
    lists += [None, [], [0.0] * 16, [math.nan] + [1.0] * 15, [math.inf] + [1.0] * 15, [None] + [1.0] * 15]
    lists += [[1.0], [1.0, 0.0], [1e-200] + [0.0] * 15, [1e200, 1e198]]
    ids = random.permutation(len(lists)).tolist()
    ids[4], ids[5], ids[70], ids[-12] = None, ids[6], None, ids[-13]
    rows = list(zip(ids, lists))
    table = spark.createDataFrame([(k, v, "x", "own") for k, v in rows], SCHEMA).repartition(5)
    got = Counter(tuple(r) for r in near_duplicate_vectors(table, 0.95).collect())
    assert got == expected(rows, 0.95)


def test_pairs_at_the_threshold_are_found(spark):
    random = np.random.default_rng(6)
    firsts = random.standard_normal((1500, 64))
    pairs = [v for first in firsts for v in (first, near(random, first, 0.9501))]
    table = spark.createDataFrame([(k, v.tolist(), "", "") for k, v in enumerate(pairs)], SCHEMA)
    assert near_duplicate_vectors(table, 0.95).where("n_links = 1").count() >= 0.96 * len(pairs)


def test_no_vectors(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
