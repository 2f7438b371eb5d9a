"""Lake Q-tables: dense value vectors, greedy and soft policies, TD targets.

A stored Q-table lists (policy, state, action, q); an absent cell means 0
(so a negative stored value loses to it).  ``q_vectors`` turns the sparse
table into one 4-value array per (policy, state) for all 16 states, which
makes every later lookup an equi-join on (policy_id, state) against a
table whose size is bounded by policies × 16, checked before it is
broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.functions.arrays import argmax, logsumexp, softmax
from keelson.operators.sizing import broadcast_if_small

LAKE_STATES = 16
LAKE_ACTIONS = 4


def q_vectors(action_values: DataFrame, n_states: int = LAKE_STATES,
              n_actions: int = LAKE_ACTIONS) -> DataFrame:
    """(policy_id, state, q) for every policy and every state; absent cells are 0.

    Rows repeating a (policy, state, action) cell are copies, so one is kept.
    """
    action_values = action_values.dropDuplicates(["policy_id", "state", "action"])
    cells = action_values.groupBy("policy_id", "state").agg(
        F.map_from_entries(F.collect_list(F.struct("action", "q"))).alias("_m"))
    grid = (action_values.select("policy_id").distinct()
            .select("policy_id", F.explode(F.sequence(F.lit(0), F.lit(n_states - 1)))
                    .alias("state")))
    return (grid.join(cells, ["policy_id", "state"], "left")
            .select("policy_id", "state",
                    F.transform(F.sequence(F.lit(0), F.lit(n_actions - 1)),
                                lambda a: F.coalesce(F.element_at(F.col("_m"), a),
                                                     F.lit(0.0))).alias("q")))


def greedy_actions(action_values: DataFrame) -> DataFrame:
    """Highest-valued action (ties to the lowest) and its value per policy and state."""
    qv = q_vectors(action_values)
    return qv.select("policy_id", "state", argmax("q").alias("greedy_action"),
                     F.array_max("q").alias("greedy_q"))


def boltzmann_probabilities(action_values: DataFrame, temperature: float = 1.0) -> DataFrame:
    """Softmax of Q / temperature per policy and state, computed max-shifted."""
    qv = q_vectors(action_values)
    return qv.select("policy_id", "state", softmax("q", temperature).alias("probs"))


def attach_q(transitions: DataFrame, action_values: DataFrame, next_state: bool = False,
             derived: dict[str, Column] | None = None) -> DataFrame:
    """Lake transitions whose policy has a Q-table, with its vector for the state
    (``q``) and optionally for the next state (``next_q``).  ``derived`` names columns
    that follow from ``q``; they are computed once for each vector, not for each transition."""
    # At most one vector per (stored cell's policy, state): bounded by the stored rows × 16.
    qv = broadcast_if_small(q_vectors(action_values).withColumns(derived or {}), bound=action_values.select("policy_id"),
                            per_row=LAKE_STATES)
    lake = transitions.filter(F.col("env") == "lake")
    out = lake.join(qv, ["policy_id", "state"])
    if next_state:
        nq = qv.select("policy_id", F.col("state").alias("next_state"),
                       F.col("q").alias("next_q"))
        out = out.join(nq, ["policy_id", "next_state"])
    return out


def td_targets(transitions: DataFrame, action_values: DataFrame, gamma: float = 0.99,
               mask_terminal: bool = False) -> DataFrame:
    """q_sa = Q(p, s, a) and td_target = r + gamma * max_b Q(p, s', b)."""
    j = attach_q(transitions, action_values, next_state=True)
    bootstrap = F.lit(float(gamma)) * F.array_max("next_q")
    if mask_terminal:
        bootstrap = F.when(F.col("done"), F.lit(0.0)).otherwise(bootstrap)
    return j.select("run_id", "t", "policy_id", "state", "action", "reward", "next_state",
                    "done", F.element_at("q", F.col("action") + 1).alias("q_sa"),
                    (F.col("reward") + bootstrap).alias("td_target"))


def squared_td_loss(targets: DataFrame) -> DataFrame:
    """Per run: row count and the summed (not averaged) squared TD error."""
    return targets.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.pow(F.col("td_target") - F.col("q_sa"), 2)).alias("td_loss"))


def greedy_agreement(transitions: DataFrame, action_values: DataFrame) -> DataFrame:
    """Per run: share of logged lake actions equal to the policy's greedy action."""
    j = attach_q(transitions, action_values)
    hit = (F.col("action") == argmax("q")).cast("long")
    return (j.groupBy("run_id").agg(F.count(F.lit(1)).alias("rows"),
                                    F.sum(hit).alias("greedy_rows"))
             .withColumn("agreement", F.col("greedy_rows") / F.col("rows")))


def logged_action_log_loss(transitions: DataFrame, action_values: DataFrame) -> DataFrame:
    """Per run: mean of logsumexp(Q) - Q[action], the logged actions' cross-entropy."""
    j = attach_q(transitions, action_values)
    ce = logsumexp("q") - F.element_at("q", F.col("action") + 1)
    return j.groupBy("run_id").agg(F.count(F.lit(1)).alias("rows"),
                                   F.avg(ce).alias("log_loss"))
