"""Batch decisions: assign an action to every row of a table of states.

Each policy is a Column expression over the row's Q-vector (or action
probability) and reproducible draws keyed by (seed, run_id, t), so the
chosen actions do not depend on partitioning and a rerun reproduces them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.functions.arrays import argmax, sample_index, softmax
from keelson.functions.random import standard_normal, uniform, uniform_int
from keelson.operators.qtables import LAKE_ACTIONS, attach_q
from keelson.sources.step_log import n_actions

KEY = ("run_id", "t")


def random_actions(transitions: DataFrame, seed: int = 7) -> DataFrame:
    """A uniformly drawn action of the row's environment."""
    return transitions.select(
        "run_id", "t", uniform_int(seed, "random_action", n_actions(F.col("env")), *KEY)
        .alias("action"))


def epsilon_greedy_actions(transitions: DataFrame, action_values: DataFrame,
                           epsilon: float = 0.1, warmup: int = 0, seed: int = 7) -> DataFrame:
    """Random action with probability epsilon (always during warm-up), else greedy."""
    j = attach_q(transitions, action_values)
    explored = (uniform(seed, "explore", *KEY) < F.lit(float(epsilon))) | (
        F.col("position") < F.lit(warmup))
    return j.select(
        "run_id", "t",
        F.when(explored, uniform_int(seed, "explore_action", LAKE_ACTIONS, *KEY))
         .otherwise(argmax("q")).alias("action"),
        explored.alias("explored"))


def noisy_greedy_actions(transitions: DataFrame, action_values: DataFrame,
                         seed: int = 7) -> DataFrame:
    """argmax_a Q(s, a) + N_a / (episode + 1) with independent normal draws."""
    j = attach_q(transitions, action_values)
    scale = F.col("episode") + F.lit(1)
    noisy = F.transform("q", lambda q, a: q + standard_normal(
        seed, "noisy_greedy", F.col("run_id"), F.col("t"), a) / scale)
    return j.select("run_id", "t", argmax(noisy).alias("action"))


def boltzmann_actions(transitions: DataFrame, action_values: DataFrame,
                      temperature: float = 1.0, seed: int = 7) -> DataFrame:
    """An action drawn from softmax(Q / temperature)."""
    j = attach_q(transitions, action_values, derived={"chances": softmax("q", temperature)})
    return j.select("run_id", "t", sample_index("chances", uniform(seed, "boltzmann", *KEY)).alias("action"))


def bernoulli_actions(transitions: DataFrame, seed: int = 7) -> DataFrame:
    """Pole rows with a logged probability: p(push right) and a draw of it."""
    pole = transitions.filter((F.col("env") == "pole") & F.col("action_prob").isNotNull())
    p = F.when(F.col("action") == 1, F.col("action_prob")).otherwise(
        F.lit(1.0) - F.col("action_prob"))
    return pole.select("run_id", "t", p.alias("p"),
                       (uniform(seed, "bernoulli", *KEY) < p).cast("int")
                       .alias("sampled_action"))
