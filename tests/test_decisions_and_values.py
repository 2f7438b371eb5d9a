"""Decisions, Q-tables, value learning, networks and matrices on small built inputs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from keelson.functions.arrays import argmax, logsumexp, sample_index, softmax
from keelson.functions.schedules import inverse_decay, linear_anneal
from keelson.operators import decisions, matrices, networks, qtables, replay, values

AV_SCHEMA = "policy_id long, state int, action int, q double"


def _transitions(spark, rows):
    # Made-up lake transitions: (run_id, t, state, action, reward, next_state, done).
    full = [(r, t, "lake", 1, 0, t, t, s, None, a, 0.5, rew, s1, None, d)
            for r, t, s, a, rew, s1, d in rows]
    return spark.createDataFrame(
        full, "run_id long, t long, env string, policy_id long, episode long, step long, "
              "position long, state int, obs array<double>, action int, action_prob double, "
              "reward double, next_state int, next_obs array<double>, done boolean")


def test_greedy_absent_cells_and_ties(spark):
    av = spark.createDataFrame([(1, 0, 0, -1.0), (1, 0, 1, -2.0), (1, 1, 2, 3.0),
                                (1, 1, 3, 3.0)], AV_SCHEMA)
    g = {(r["policy_id"], r["state"]): (r["greedy_action"], r["greedy_q"])
         for r in qtables.greedy_actions(av).collect()}
    assert len(g) == 16
    assert g[(1, 0)] == (2, 0.0)      # absent cells (0) beat the stored negatives
    assert g[(1, 1)] == (2, 3.0)      # ties go to the lowest action
    assert g[(1, 5)] == (0, 0.0)      # no stored cell at all


def test_softmax_stable_and_normalised(spark):
    df = spark.createDataFrame([([1000.0, 1000.0],), ([1.0, 2.0, 3.0],)], "q array<double>")
    rows = df.select(softmax("q").alias("p"), logsumexp("q").alias("l"), argmax("q").alias("a"))
    got = rows.collect()
    assert got[0]["p"] == [0.5, 0.5]
    assert abs(got[0]["l"] - 1000.0 - np.log(2)) < 1e-9
    assert abs(sum(got[1]["p"]) - 1.0) < 1e-12 and got[1]["a"] == 2


def test_epsilon_greedy_law_and_share(spark):
    rows = [(r, t, t % 16, 0, 0.0, (t + 1) % 16, False) for r in range(4) for t in range(3000)]
    tr = _transitions(spark, rows)
    av = spark.createDataFrame([(1, s, s % 4, 1.0) for s in range(16)], AV_SCHEMA)
    got = decisions.epsilon_greedy_actions(tr, av, epsilon=0.2, warmup=10, seed=5)
    j = got.join(tr.select("run_id", "t", "state", "position"), ["run_id", "t"])
    not_explored = j.filter(~F.col("explored"))
    assert not_explored.filter(F.col("action") != F.col("state") % 4).count() == 0
    assert j.filter((F.col("position") < 10) & ~F.col("explored")).count() == 0
    share = j.filter(F.col("explored")).count() / j.count()
    assert abs(share - 0.2) < 0.01


def test_draws_do_not_depend_on_partitioning(spark):
    rows = [(r, t, t % 16, t % 4, 0.0, 0, False) for r in range(3) for t in range(500)]
    tr = _transitions(spark, rows)
    av = spark.createDataFrame([(1, s, a, float(s - a)) for s in range(16) for a in range(4)],
                               AV_SCHEMA)
    a = decisions.boltzmann_actions(tr, av, seed=3).collect()
    b = decisions.boltzmann_actions(tr.repartition(7), av, seed=3).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    c = decisions.noisy_greedy_actions(tr.coalesce(1), av, seed=3).collect()
    d = decisions.noisy_greedy_actions(tr.repartition(5), av, seed=3).collect()
    assert sorted(map(tuple, c)) == sorted(map(tuple, d))


def test_boltzmann_shares(spark):
    rows = [(r, t, 0, 0, 0.0, 0, False) for r in range(2) for t in range(10000)]
    tr = _transitions(spark, rows)
    av = spark.createDataFrame([(1, 0, 0, 1.0), (1, 0, 1, 1.0), (1, 0, 2, 0.0)], AV_SCHEMA)
    counts = {r["action"]: r["count"] for r in
              decisions.boltzmann_actions(tr, av, seed=9).groupBy("action").count().collect()}
    q = np.array([1.0, 1.0, 0.0, 0.0])
    p = np.exp(q) / np.exp(q).sum()
    for a in range(4):
        assert abs(counts.get(a, 0) / 20000 - p[a]) < 0.03


def test_schedules(spark):
    df = spark.createDataFrame([(49, 50001), (50, 150001), (0, 250001)], "e long, n long")
    got = df.select(inverse_decay("e").alias("r"), linear_anneal("n").alias("a")).collect()
    np.testing.assert_allclose([r["r"] for r in got], [0.1, 1 / 11, 0.1])
    np.testing.assert_allclose([r["a"] for r in got], [1.0, 0.55, 0.1])


def test_q_learning_worked_example(spark):
    tr = _transitions(spark, [(1, 0, 1, 0, 1.0, 2, False), (1, 1, 0, 0, 0.0, 1, False)])
    q = {(r["state"], r["action"]): r["q"] for r in values.q_learning_fold(tr).collect()}
    assert q == {(1, 0): 0.85, (0, 0): pytest.approx(0.715275, abs=1e-12)}


def test_linear_q_zero_start_equals_q_learning_at_twice_the_rate(spark):
    rng = np.random.default_rng(1)
    rows = [(r, t, int(rng.integers(16)), int(rng.integers(4)), float(rng.integers(2)),
             int(rng.integers(16)), False) for r in range(3) for t in range(200)]
    tr = _transitions(spark, rows)
    lin = {(r["run_id"], r["state"], r["action"]): r["weight"]
           for r in values.linear_q_fold(tr, lr=0.1, zero_init=True).collect()}
    tab = {(r["run_id"], r["state"], r["action"]): r["q"]
           for r in values.q_learning_fold(tr, lr=0.2).collect()}
    assert lin.keys() == tab.keys()
    for k in tab:
        assert abs(lin[k] - tab[k]) < 1e-12
    full = values.linear_q_fold(tr, lr=0.1, seed=5)
    assert full.count() == 3 * 64


def test_fitted_q_iteration_matches_numpy(spark):
    rng = np.random.default_rng(2)
    rows = [(0, t, int(rng.integers(4)), int(rng.integers(2)), float(rng.integers(2)),
             int(rng.integers(4)), bool(rng.integers(2))) for t in range(300)]
    tr = _transitions(spark, rows)
    got = {(r["state"], r["action"]): r["q"] for r in
           values.fitted_q_iteration(tr, sweeps=7).collect()}
    q = np.zeros((16, 4))
    for _ in range(7):
        acc, n = np.zeros((16, 4)), np.zeros((16, 4))
        for _, _, s, a, r, s1, d in rows:
            acc[s, a] += r + (0.0 if d else 0.99 * q[s1].max())
            n[s, a] += 1
        q = np.where(n > 0, acc / np.maximum(n, 1), 0.0)
    for (s, a), v in got.items():
        assert abs(v - q[s, a]) < 1e-9


def test_replay_sample_exact_size(spark):
    rows = [(r, t) for r, n in ((1, 50), (2, 31), (3, 32)) for t in range(n)]
    buf = spark.createDataFrame(rows, "run_id long, t long")
    s = replay.replay_sample(buf, size=32, seed=4)
    counts = {r["run_id"]: r["count"] for r in s.groupBy("run_id").count().collect()}
    assert counts == {1: 32, 3: 32}
    again = replay.replay_sample(buf.repartition(3), size=32, seed=4)
    assert sorted(map(tuple, s.collect())) == sorted(map(tuple, again.collect()))


def test_soft_update_example(spark):
    rows = [(7, 1, role, "w1", [1, 1], [v]) for role, v in (("online", 1.0), ("target", 0.0))]
    latest = spark.createDataFrame(
        rows, "policy_id long, version int, role string, tensor string, shape array<int>, "
              "vals array<double>")
    got = networks.soft_update_weights(latest).first()
    assert got["version"] == 2 and got["role"] == "target" and got["vals"] == [0.001]


def test_matmul_example_and_brute_force(spark):
    entries = spark.createDataFrame(
        [(5, 0, 0, 1.0), (5, 0, 1, 2.0), (6, 0, 0, 3.0), (6, 1, 0, 4.0), (6, 1, 0, 4.0)],
        "matrix_id long, i int, j int, value double")
    got = matrices.matmul(matrices.matrix(entries, 5), matrices.matrix(entries, 6)).collect()
    assert [(r["i"], r["j"], r["value"]) for r in got] == [(0, 0, 11.0)]
    rng = np.random.default_rng(0)
    a = np.where(rng.random((30, 20)) < 0.2, rng.integers(-3, 4, (30, 20)), 0).astype(float)
    b = np.where(rng.random((20, 25)) < 0.2, rng.integers(-3, 4, (20, 25)), 0).astype(float)
    b[0, :] = rng.integers(1, 4, 25)      # a dense inner index, dealt out on a grid
    rows = [(1, int(i), int(j), float(a[i, j])) for i, j in zip(*np.nonzero(a))]
    rows += [(2, int(i), int(j), float(b[i, j])) for i, j in zip(*np.nonzero(b))]
    ent = spark.createDataFrame(rows, "matrix_id long, i int, j int, value double")
    prod = matrices.matmul(matrices.matrix(ent, 1), matrices.matrix(ent, 2), cells=4)
    dense = a @ b
    reach = (a != 0).astype(int) @ (b != 0).astype(int)
    got = {(r["i"], r["j"]): r["value"] for r in prod.collect()}
    assert set(got) == {(i, j) for i, j in zip(*np.nonzero(reach))}
    for (i, j), v in got.items():
        assert abs(v - dense[i, j]) < 1e-9


def test_resumed_q_state_equals_full_fold(spark):
    rng = np.random.default_rng(7)
    steps = [(r, t, "lake", int(rng.integers(16)), int(rng.integers(4)), float(rng.integers(2)))
             for r in range(4) for t in range(0, 3 * (50 + 20 * r), 3)]
    schema = "run_id long, t long, env string, state int, action int, reward double"
    full = spark.createDataFrame(steps, schema)
    whole = values.q_table_from_states(values.q_learning_states(full))
    cut = {r: 3 * (20 + 5 * r) for r in range(4)}
    first = spark.createDataFrame([s for s in steps if s[1] <= cut[s[0]]], schema)
    saved = values.q_learning_states(first).collect()
    saved_df = spark.createDataFrame(saved, values.QSTATE_SCHEMA).select(
        "run_id", "t_next", "q", "touched")
    t_next = {r["run_id"]: r["t_next"] for r in saved}
    rest = spark.createDataFrame([s for s in steps if s[1] >= t_next[s[0]]], schema)
    resumed = values.q_table_from_states(values.q_learning_states(rest, saved_df))
    a = {(r["run_id"], r["state"], r["action"]): r["q"] for r in whole.collect()}
    b = {(r["run_id"], r["state"], r["action"]): r["q"] for r in resumed.collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert abs(a[k] - b[k]) < 1e-12


def _pole_rows(spark, n, seed=0):
    # Made-up pole transitions for the test.
    rng = np.random.default_rng(seed)
    rows = []
    for t in range(n):
        obs = [float(v) for v in rng.normal(size=4)]
        rows.append((1, t, "pole", 2001, 0, t, t, None, obs, int(rng.integers(2)),
                     float(rng.uniform(0.05, 0.95)), 1.0, None, obs, False))
    return spark.createDataFrame(
        rows, "run_id long, t long, env string, policy_id long, episode long, step long, "
              "position long, state int, obs array<double>, action int, action_prob double, "
              "reward double, next_state int, next_obs array<double>, done boolean")


def _weights(spark, seed=1):
    rng = np.random.default_rng(seed)
    rows = []
    for role in ("online", "target"):
        rows.append((2001, 3, role, "w1", [4, 64], [float(v) for v in rng.normal(size=256)]))
        rows.append((2001, 3, role, "w2", [64, 2], [float(v) for v in rng.normal(size=128)]))
    return spark.createDataFrame(
        rows, "policy_id long, version int, role string, tensor string, shape array<int>, "
              "vals array<double>")


def test_dropout_with_keep_one_is_greedy(spark):
    tr = _pole_rows(spark, 300)
    latest = networks.latest_complete_weights(_weights(spark))
    greedy = {(r["run_id"], r["t"]): r["greedy"]
              for r in networks.pole_q_values(tr, latest).collect()}
    full_keep = {(r["run_id"], r["t"]): r["action"]
                 for r in networks.dropout_actions(tr, latest, epsilon=0.1).collect()}
    assert full_keep == greedy
    dropped = {(r["run_id"], r["t"]): r["action"]
               for r in networks.dropout_actions(tr, latest, epsilon=0.6, seed=3).collect()}
    assert dropped.keys() == greedy.keys() and dropped != greedy


def test_random_and_bernoulli_shares(spark):
    rows = [(r, t, "lake" if r % 2 else "pole", 1, 0, t, t, 0, None, 1, 0.8, 0.0, 0, None,
             False) for r in range(4) for t in range(10000)]
    tr = spark.createDataFrame(
        rows, "run_id long, t long, env string, policy_id long, episode long, step long, "
              "position long, state int, obs array<double>, action int, action_prob double, "
              "reward double, next_state int, next_obs array<double>, done boolean")
    got = decisions.random_actions(tr, seed=2).join(tr.select("run_id", "t", "env"),
                                                    ["run_id", "t"])
    for env, k in (("lake", 4), ("pole", 2)):
        part = got.filter(F.col("env") == env)
        n = part.count()
        for a, c in ((r["action"], r["count"]) for r in part.groupBy("action").count().collect()):
            assert 0 <= a < k and abs(c / n - 1 / k) < 0.01
    b = decisions.bernoulli_actions(tr, seed=2)
    assert b.count() == 20000
    share = b.agg(F.avg("sampled_action")).first()[0]
    assert abs(share - 0.8) < 0.02


def test_a_draw_passes_over_its_chances_once(spark):
    cases = [([0.25, 0.25, 0.5], 0.0, 0), ([0.25, 0.25, 0.5], 0.25, 1), ([0.25, 0.25, 0.5], 0.999, 2),
             ([0.0, 0.5, 0.4, 0.0], 0.95, 2), ([0.0, 1.0], 0.0, 1), ([], 0.5, None)]
    rows = spark.createDataFrame([(chances, u, place) for chances, u, place in cases], "chances array<double>, u double, place int")
    drawn = rows.select(sample_index("chances", F.col("u")).alias("drawn"), "place")
    assert [row["drawn"] for row in drawn.collect()] == [place for *_, place in cases]
    assert str(sample_index("chances", F.col("u"))).count("chances") == 1
