"""Distance-based operators against brute-force NumPy versions."""

import numpy as np
import pandas as pd
import pytest

import brute
from usage_segments.operators import components, ranking


def _frame(spark, keys, x, names=("a", "b", "c")):
    rows = [(int(k), *map(float, v)) for k, v in zip(keys, x)]
    return spark.createDataFrame(rows, "subscriberid long, " + ", ".join(f"{n} double" for n in names[: x.shape[1]]))


def _blobs(seed, n=300, d=3):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(4, d)) * 2
    x = np.vstack([centres[rng.integers(0, 4, n)] + rng.normal(scale=0.3, size=(n, d)), rng.uniform(-6, 6, size=(40, d))])
    x = np.round(x, 3)
    x = np.vstack([x, x[:25]])  # exact repeats
    keys = rng.integers(0, 200, len(x))
    return keys, x


def test_components_of_a_chain_and_a_pair(spark):
    edges = spark.createDataFrame([(1, 4), (4, 3), (3, 2), (7, 9)], "u long, v long")
    got = {r.node: r.component for r in components.components(edges).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 7: 7, 9: 7}


def test_positions_are_global(spark):
    rng = np.random.default_rng(1)
    values = rng.normal(size=1000)
    df = spark.createDataFrame([(float(v),) for v in values], "v double").repartition(6)
    got = ranking.with_positions(df, "v").orderBy("pos").toPandas()
    assert got.pos.tolist() == list(range(1000))
    assert np.allclose(got.v.to_numpy(), np.sort(values))


def test_components_settle_over_many_small_trees(spark):
    rng = np.random.default_rng(4)
    chain = [(int(a), int(b)) for a, b in zip(*(lambda p: (p[:-1], p[1:]))(rng.permutation(200)))]
    hub = [(1000, 1001 + i) for i in range(50)]
    edges = spark.createDataFrame(chain + hub + hub[:5] + [(7, 7)], "u long, v long").repartition(5)
    got = {r.node: r.component for r in components.components(edges, chunk=8).collect()}
    assert got == {n: 0 for n in range(200)} | {n: 1000 for n in range(1000, 1051)}
