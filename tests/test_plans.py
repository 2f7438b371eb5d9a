"""Plan shape: relational operators stay in the JVM and every window is partitioned."""

from __future__ import annotations

import re

import pytest

from keelson.plans import matrices, steps, survival

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "FlatMapCoGroupsInPandas", "PythonUDF")
WINDOW_TAIL = re.compile(r"\], \[([^\[\]]*)\](, \[[^\[\]]*\])?\s*$")

QUERIES = [
    survival.passenger_features_onehot, survival.passenger_features_ordinal,
    survival.rule_baseline_error_rate, survival.survival_rate_by_group,
    survival.random_split_passengers, survival.shuffle_split_passengers,
    survival.contiguous_batches_passengers, survival.epoch_batches_passengers,
    steps.build_transitions, steps.truncate_episodes, steps.episode_summary,
    steps.discounted_return, steps.standardized_returns, steps.best_rolling_reward,
    steps.cumulative_success, steps.trailing_mean_report, steps.ema_batch_reward,
    steps.replay_last_n, steps.replay_sample, steps.td_targets, steps.greedy_agreement,
    steps.boltzmann_actions, steps.epsilon_greedy_actions, steps.noisy_greedy_actions,
    steps.importance_weighted_return, steps.anneal_schedule, matrices.matmul,
]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_plan_shape(spark, small_dir, query):
    plan = query(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert not [n for n in PYTHON_NODES if n in plan]
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    for line in plan.splitlines():
        if "Window [" in line and "WindowGroupLimit" not in line:
            # A global rank orders its per-bucket counts (at most 256 rows) in one window.
            if "sum(_gr_n" in line:
                continue
            m = WINDOW_TAIL.search(line)
            assert m is not None and m.group(1).strip(), line
