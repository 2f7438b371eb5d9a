"""Block-split ordered computations equal their whole-group definitions."""

from __future__ import annotations

import numpy as np
import pytest

from keelson.operators import episodes
from keelson.operators.ordered import linear_recurrence, prefix_sums
from keelson.operators.replay import last_n_per_group
from keelson.sources import step_log


def _groups(spark, sizes, seed=3):
    rng = np.random.default_rng(seed)
    rows = []
    for g, n in enumerate(sizes):
        for p in range(n):
            rows.append((g, p, float(rng.integers(-5, 6)) / 4.0))
    return spark.createDataFrame(rows, "g long, p long, x double")


def _brute(values, factor, reverse):
    out = np.zeros(len(values))
    acc = 0.0
    order = range(len(values) - 1, -1, -1) if reverse else range(len(values))
    for i in order:
        acc = values[i] + factor * acc
        out[i] = acc
    return out


@pytest.mark.parametrize("factor", [0.0, 0.3, 0.9, 0.99, 1.0])
@pytest.mark.parametrize("reverse", [True, False])
def test_linear_recurrence_matches_loop(spark, factor, reverse):
    sizes = [1, 2, 7, 40, 2500]
    df = _groups(spark, sizes)
    got = linear_recurrence(df, ["g"], "p", "x", factor, "y", reverse=reverse).collect()
    by_group = {}
    for r in got:
        by_group.setdefault(r["g"], {})[r["p"]] = (r["x"], r["y"])
    for g, n in enumerate(sizes):
        xs = np.array([by_group[g][p][0] for p in range(n)])
        ys = np.array([by_group[g][p][1] for p in range(n)])
        np.testing.assert_allclose(ys, _brute(xs, factor, reverse), rtol=1e-9, atol=1e-9)


def test_linear_recurrence_crosses_chunks(spark):
    # factor 0.5 gives chunks of 497 rows, so a 2,500-row group spans six chunks.
    df = _groups(spark, [2500], seed=11)
    got = sorted(linear_recurrence(df, ["g"], "p", "x", 0.5, "y", reverse=True).collect(),
                 key=lambda r: r["p"])
    xs = np.array([r["x"] for r in got])
    np.testing.assert_allclose([r["y"] for r in got], _brute(xs, 0.5, True), rtol=1e-12,
                               atol=1e-12)


def test_prefix_sums_small_blocks(spark):
    df = _groups(spark, [5, 300, 1])
    got = prefix_sums(df, ["g"], "p", {"s": "x"}, block=16).collect()
    rows = sorted(got, key=lambda r: (r["g"], r["p"]))
    for g in {r["g"] for r in rows}:
        part = [r for r in rows if r["g"] == g]
        np.testing.assert_allclose([r["s"] for r in part], np.cumsum([r["x"] for r in part]))


def test_last_n_small_blocks(spark):
    rows = [(g, t) for g, n in ((1, 5), (2, 100), (3, 37)) for t in range(0, 3 * n, 3)]
    df = spark.createDataFrame(rows, "g long, t long")
    got = last_n_per_group(df, "g", "t", 10, block=8)
    expect = {(g, t) for g, n in ((1, 5), (2, 100), (3, 37))
              for t in sorted(range(0, 3 * n, 3))[-10:]}
    assert {(r["g"], r["t"]) for r in got.collect()} == expect


def test_transitions_independent_of_block_width(spark, mid_dir):
    clean = step_log.clean_steps(spark, mid_dir).persist()
    wide = episodes.build_transitions(clean)
    narrow = episodes.build_transitions(clean, block=37)
    cols = episodes.TRANSITION_COLUMNS + ["position"]
    assert wide.select(*cols).exceptAll(narrow.select(*cols)).count() == 0
    assert narrow.select(*cols).exceptAll(wide.select(*cols)).count() == 0
    clean.unpersist()


def _log(spark, rows):
    # Made-up step records for the test: (run_id, t, env, state, reward, done).
    full = [(i, r, "lake", 1001, t, s, None, 0, 0.5, rew, d, None, None, None)
            for i, (r, t, s, rew, d) in enumerate(rows)]
    return spark.createDataFrame(full, step_log.STEP_LOG_SCHEMA)


def test_transitions_by_hand(spark):
    # Run 1 has a gap in t and two done steps; run 2 is a single step.
    rows = [(1, 0, 3, 0.0, False), (1, 1, 4, 0.0, True), (1, 5, 6, 1.0, False),
            (1, 9, 7, 0.0, True), (1, 10, 2, 0.0, False), (2, 4, 9, 1.0, False)]
    tr = episodes.build_transitions(_log(spark, rows).drop("info"), block=4)
    got = {(r["run_id"], r["t"]): (r["episode"], r["step"], r["next_state"], r["position"])
           for r in tr.collect()}
    assert got == {(1, 0): (0, 0, 4, 0), (1, 1): (0, 1, 6, 1), (1, 5): (1, 0, 7, 2),
                   (1, 9): (1, 1, 2, 3), (1, 10): (2, 0, 2, 4), (2, 4): (0, 0, 9, 0)}


def test_worked_examples(spark):
    rows = [(1, 0, 0, 1.0, False), (1, 1, 0, 1.0, False), (1, 2, 0, 1.0, True)]
    tr = episodes.build_transitions(_log(spark, rows).drop("info"))
    z = sorted(episodes.standardized_returns(tr).collect(), key=lambda r: r["t"])
    np.testing.assert_allclose([r["discounted_return"] for r in z], [2.9701, 1.99, 1.0])
    np.testing.assert_allclose([r["advantage"] for r in z], [1.2227, 0.0041, -1.2268],
                               atol=1e-4)
    ep = spark.createDataFrame([(1, i, r, 1) for i, r in enumerate([0.0, 1.0, 1.0, 0.0, 1.0])],
                               "run_id long, episode long, total_reward double, steps long")
    best = episodes.best_rolling_reward(ep, n=3).first()
    assert best["best_sum"] == 2.0 and abs(best["best_mean"] - 2 / 3) < 1e-9
    assert episodes.best_rolling_reward(ep, n=6).count() == 0
    bt = spark.createDataFrame([(1, 0, 100.0), (1, 1, 200.0), (1, 2, 50.0)],
                               "run_id long, block long, mean_reward double")
    ema = sorted(episodes.ema_batch_reward(bt).collect(), key=lambda r: r["block"])
    np.testing.assert_allclose([r["ema_reward"] for r in ema], [100.0, 101.0, 100.49])


def test_single_step_episode_advantage_is_zero(spark):
    rows = [(1, 0, 0, 5.0, True), (1, 1, 0, 2.0, True)]
    tr = episodes.build_transitions(_log(spark, rows).drop("info"))
    assert {r["advantage"] for r in episodes.standardized_returns(tr).collect()} == {0.0}


def test_episode_summary_flags_unfinished(spark):
    rows = [(1, 0, 0, 1.0, False), (1, 1, 0, 0.0, True), (1, 2, 0, 2.0, False)]
    tr = episodes.build_transitions(_log(spark, rows).drop("info"))
    ep = {r["episode"]: r for r in episodes.episode_summary(tr).collect()}
    assert ep[0]["finished"] and not ep[1]["finished"]
    assert ep[1]["total_reward"] == 2.0 and ep[0]["steps"] == 2


def test_episode_reward_quantiles_rank_law(spark, mid_dir):
    ep = episodes.episode_summary(episodes.build_transitions(step_log.clean_steps(spark, mid_dir)))
    rows = ep.select("env", "total_reward", "steps").collect()
    got = episodes.episode_reward_quantiles(ep).collect()
    assert {(r["env"], r["q"]) for r in got} == {(e, q) for e in {x["env"] for x in rows}
                                                for q in (0.5, 0.9, 0.99)}
    for r in got:
        for col, out in (("total_reward", "reward_quantile"), ("steps", "steps_quantile")):
            vals = sorted(float(x[col]) for x in rows if x["env"] == r["env"])
            n = len(vals)
            lo, hi = r["q"] * n - 0.01 * n, r["q"] * n + 0.01 * n
            ranks = [i + 1 for i, v in enumerate(vals) if v == r[out]]
            assert ranks and any(lo - 1 <= k <= hi + 1 for k in ranks)
