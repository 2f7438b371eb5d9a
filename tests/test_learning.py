"""Trained networks do better than the ones they started from, on the same fixed rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from keelson.operators import episodes
from keelson.plans import pole
from keelson.sources import step_log
from keelson.sources.tables import read_table


@pytest.fixture(scope="module")
def pole_steps(spark, small_dir):
    steps = episodes.build_transitions(step_log.clean_steps(spark, small_dir)).filter("env = 'pole'")
    return episodes.standardized_returns(steps, 0.99).select(
        "policy_id", "obs", "next_obs", "action", "action_prob", "reward", "done", "advantage",
        F.lit(1).alias("episode_rows")).toPandas()


def test_double_dqn_lowers_the_error_of_its_checkpoints(spark, small_dir, pole_steps):
    trained = pole.pole_double_dqn_job(spark, small_dir).toPandas()
    stored = read_table(spark, small_dir, "policy_weights").toPandas()
    before, after = [], []
    for policy, rows in trained.groupby("policy_id"):
        def network(table):
            return [np.reshape(table[(table.role == role) & (table.tensor == name)].vals.iloc[0], shape)
                    for role in ("online", "target") for name, shape in (("w1", (4, 64)), ("w2", (64, 2)))]
        own = stored[stored.policy_id == policy]
        complete = own.groupby("version").tensor.count()
        start = network(own[own.version == complete[complete == 4].index.max()])
        end = network(rows)
        seen = pole_steps[pole_steps.policy_id == policy]
        if len(seen):
            # The target network stays that of the start, so both are measured against the same values.
            for nets, losses in ((start, before), (end[:2] + start[2:], after)):
                losses.append(float(pole._dqn_grads(seen, {policy: nets}, 0.99)["loss"].iloc[0]))
    assert before and all(end < start for end, start in zip(after, before))
