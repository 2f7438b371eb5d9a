"""Finite-difference checks of the hand-written gradients used by the trainers."""

from __future__ import annotations

import numpy as np
import pandas as pd
from keelson.plans import pole


def _numeric(loss, params, k, idx, eps=1e-6):
    p = [x.copy() for x in params]
    p[k].flat[idx] += eps
    up = loss(p)
    p[k].flat[idx] -= 2 * eps
    down = loss(p)
    return (up - down) / (2 * eps)


def test_double_dqn_gradient():
    rng = np.random.default_rng(6)
    w1, w2 = rng.normal(size=(4, 64)) * 0.3, rng.normal(size=(64, 2)) * 0.3
    t1, t2 = rng.normal(size=(4, 64)) * 0.3, rng.normal(size=(64, 2)) * 0.3
    pdf = pd.DataFrame({"policy_id": [1] * 6, "obs": [rng.normal(size=4) for _ in range(6)],
                        "next_obs": [rng.normal(size=4) for _ in range(6)],
                        "action": rng.integers(0, 2, size=6), "reward": rng.normal(size=6),
                        "done": [False, True, False, False, True, False]})
    out = pole._dqn_grads(pdf, {1: [w1, w2, t1, t2]}, 0.99)
    vec = np.asarray(out["vec"].iloc[0])
    g1, g2 = vec[:256].reshape(4, 64), vec[256:].reshape(64, 2)

    def loss(ps):
        return float(pole._dqn_grads(pdf, {1: [ps[0], ps[1], t1, t2]}, 0.99)["loss"].iloc[0])
    # The target uses the online network only through an argmax, which is
    # locally constant, so the loss is differentiable in the online weights.
    for k, g in ((0, g1), (1, g2)):
        for idx in rng.choice(g.size, size=5, replace=False):
            assert abs(_numeric(loss, [w1, w2], k, idx) - g.flat[idx]) < 1e-5


def test_array_helpers(spark):
    from pyspark.sql import functions as F
    from keelson.functions.arrays import dropout, from_grid, to_grid
    from keelson.operators.features import feature_width
    df = spark.createDataFrame([(1, [float(i) for i in range(6)])], "id long, v array<double>")
    got = df.select(to_grid("v", 2, 3).alias("g"), from_grid(to_grid("v", 2, 3)).alias("f"),
                    dropout("v", 1.0, 3, F.col("id")).alias("d1"),
                    dropout("v", 0.5, 3, F.col("id")).alias("d")).first()
    assert got["g"] == [[0.0, 1.0, 2.0], [3.0, 4.0, 5.0]] and got["f"] == got["d1"]
    assert all(d in (0.0, 2 * v) for d, v in zip(got["d"], got["f"]))
    assert feature_width(df, "v") == 6
