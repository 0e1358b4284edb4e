"""Hard negatives of made-up vectors against all scores."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from brewchain.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, place int, tree string, v int"


def expected(rows, anchors, k=5):
    """Plain loops over all pairs."""
    whole = [(i, [math.floor(256 * float(np.float32(x))) for x in v], label) for i, v, label, *_ in rows if v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, q, label in whole:
        if not anchors(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(q, v)), i, other) for i, v, other in whole if i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:k]:
            fits = [s for s in scored if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p][:k]
            out += [(a, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(fits, 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors: clusters, many equal ones, ties, different lengths, nulls and infinite components."""
    draw = np.random.default_rng(3)
    middles = draw.normal(size=(6, 8))
    found = [(middles[k % 6] + draw.normal(size=8) * draw.choice([0.1, 1.0])).tolist() for k in range(500)]
    found += [middles[0].round(1).tolist()] * 150 + [[0.0] * 8, [1.0], [float("inf")] * 8, [None] * 8, None, [float("nan")] * 8]
    vectors = [(k, v, int(draw.integers(0, 4)), 1, "x", 2) for k, v in enumerate(found)]
    return vectors + [(9000, found[1], None, 1, "x", 2), vectors[7]]


@pytest.mark.parametrize("shard_rows", [10_000, 100])
def test_equals_brute_force(spark, rows, monkeypatch, shard_rows):
    monkeypatch.setattr(hn, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(hn, "ANCHOR_ROWS", 20)
    monkeypatch.setattr(hn, "LEAF_ROWS", 16)
    found = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == expected(rows, lambda i: i % 10 == 0)


def test_a_tree_skips_nodes_outside_the_window():
    draw = np.random.default_rng(1)
    vectors = np.concatenate([draw.normal(size=(1000, 4)) * 3 + 200 * middle for middle in np.eye(4)]).astype(np.int64)
    tree = hn.CoverTree(np.arange(4000), np.array(["a"] * 4000, object), vectors)
    read = []

    class Spans(list):
        def __getitem__(self, node):
            read.append(np.diff(list(self)[node])[0])
            return list(self)[node]

    tree.spans = Spans(tree.spans)
    found = tree.best(vectors[:1], np.array([-1]), ["a"], True, np.array([[-np.inf]]), np.array([[np.inf]]), 3)
    assert found[:, 3].tolist() == np.sort(vectors @ vectors[0])[::-1][:3].tolist()
    assert sum(read) < 2000


def test_no_vectors(spark):
    assert hn.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
