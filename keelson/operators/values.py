"""Value learning and policy evaluation over logged lake transitions.

* ``q_learning_fold`` / ``linear_q_fold`` – the exact per-run sequential
  learners.  Each run's updates depend on order, so a run is processed by
  one task in t order; rows stream through Arrow batches of a partition
  sorted by (run_id, t) and only the current run's 16×4 table is held, so
  memory stays bounded however long a run is.
* ``fitted_q_iteration`` and ``evaluate_greedy_policy`` – pooled
  estimators.  The log is first reduced by a hash aggregation to counts and
  reward sums per (state, action, next_state, done) – at most 2,048 rows
  whatever the log size – and the sweeps then run on that table.
* ``importance_weighted_return`` – ordinary importance sampling of each
  policy's greedy play, as equi-joins and aggregations.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.operators.qtables import LAKE_ACTIONS, LAKE_STATES, greedy_actions
from keelson.operators.sizing import broadcast_if_small

FOLD_INPUT = ["run_id", "t", "state", "action", "reward", "next_state"]
Q_SCHEMA = T.StructType([T.StructField("run_id", T.LongType()),
                         T.StructField("state", T.IntegerType()),
                         T.StructField("action", T.IntegerType()),
                         T.StructField("q", T.DoubleType())])


def _sorted_runs(transitions: DataFrame) -> DataFrame:
    lake = transitions.filter(F.col("env") == "lake").select(*FOLD_INPUT)
    return lake.repartition("run_id").sortWithinPartitions("run_id", "t")


def _run_fold(batches, lr: float, gamma: float, init, emit_all: bool):
    """Fold sorted (run_id, t) rows run by run; yields one frame per finished run."""
    run, q, touched = None, None, None

    def flush():
        rows = [(run, s, a, q[s][a]) for s in range(LAKE_STATES) for a in range(LAKE_ACTIONS)
                if emit_all or touched[s][a]]
        return pd.DataFrame(rows, columns=["run_id", "state", "action", "q"]).astype(
            {"run_id": "int64", "state": "int32", "action": "int32", "q": "float64"})

    for pdf in batches:
        cols = [pdf[c].to_numpy() for c in ("run_id", "state", "action", "reward",
                                            "next_state")]
        for r, s, a, rew, s1 in zip(*[c.tolist() for c in cols]):
            if r != run:
                if run is not None:
                    yield flush()
                run = r
                q = init(r)
                touched = [[False] * LAKE_ACTIONS for _ in range(LAKE_STATES)]
            row = q[s]
            row[a] += lr * (rew + gamma * max(q[s1]) - row[a])
            touched[s][a] = True
    if run is not None:
        yield flush()


def q_learning_fold(transitions: DataFrame, lr: float = 0.85, gamma: float = 0.99
                    ) -> DataFrame:
    """Tabular Q-learning per lake run from an all-zero table, in t order.

    Output: (run_id, state, action, q) for every cell updated at least once.
    """
    def fold(batches):
        yield from _run_fold(batches, lr, gamma,
                             lambda _r: [[0.0] * LAKE_ACTIONS for _ in range(LAKE_STATES)],
                             emit_all=False)
    return _sorted_runs(transitions).mapInPandas(fold, Q_SCHEMA)


def initial_linear_weights(run_id: int, seed: int) -> list[list[float]]:
    """The run's starting 16×4 weights, uniform in [0, 0.01), fixed by seed and run."""
    rng = np.random.default_rng([int(seed), int(run_id) & 0xFFFFFFFFFFFF])
    return rng.uniform(0.0, 0.01, size=(LAKE_STATES, LAKE_ACTIONS)).tolist()


def linear_q_fold(transitions: DataFrame, lr: float = 0.1, gamma: float = 0.99,
                  seed: int = 1234, zero_init: bool = False) -> DataFrame:
    """Bias-free linear Q over one-hot states, one gradient step per row.

    The gradient of (target - W[s, a])² with the target held fixed moves
    W[s, a] by 2·lr·(target - W[s, a]).  Output: all 64 weights per run.
    """
    def init(r):
        if zero_init:
            return [[0.0] * LAKE_ACTIONS for _ in range(LAKE_STATES)]
        return initial_linear_weights(r, seed)

    def fold(batches):
        yield from _run_fold(batches, 2.0 * lr, gamma, init, emit_all=not zero_init)
    return (_sorted_runs(transitions).mapInPandas(fold, Q_SCHEMA)
            .withColumnRenamed("q", "weight"))


def transition_counts(transitions: DataFrame) -> DataFrame:
    """Lake log reduced to (state, action, next_state, done) -> rows, reward sum."""
    return (transitions.filter(F.col("env") == "lake")
            .groupBy("state", "action", "next_state", "done")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("reward").alias("r")))


def _fqi(pdf: pd.DataFrame, sweeps: int, gamma: float) -> pd.DataFrame:
    s = pdf["state"].to_numpy()
    a = pdf["action"].to_numpy()
    s1 = pdf["next_state"].to_numpy()
    live = 1.0 - pdf["done"].to_numpy().astype(float)
    n = pdf["n"].to_numpy().astype(float)
    r = pdf["r"].to_numpy()
    rows = np.zeros((LAKE_STATES, LAKE_ACTIONS))
    np.add.at(rows, (s, a), n)
    rsum = np.zeros((LAKE_STATES, LAKE_ACTIONS))
    np.add.at(rsum, (s, a), r)
    seen = rows > 0
    q = np.zeros((LAKE_STATES, LAKE_ACTIONS))
    for _ in range(sweeps):
        boot = np.zeros((LAKE_STATES, LAKE_ACTIONS))
        np.add.at(boot, (s, a), n * live * q.max(axis=1)[s1])
        q = np.where(seen, (rsum + gamma * boot) / np.where(seen, rows, 1.0), 0.0)
    ss, aa = np.nonzero(seen)
    return pd.DataFrame({"state": ss.astype("int32"), "action": aa.astype("int32"),
                         "rows": rows[ss, aa].astype("int64"), "q": q[ss, aa]})


def fitted_q_iteration(transitions: DataFrame, sweeps: int = 20, gamma: float = 0.99
                       ) -> DataFrame:
    """Pooled Q_K: Q_{k+1}(s, a) = mean of r + gamma * max_b Q_k(s', b) (0 after done)."""
    counts = transition_counts(transitions)
    return (counts.groupBy(F.lit(0).alias("_g"))
            .applyInPandas(lambda pdf: _fqi(pdf, sweeps, gamma),
                           "state int, action int, rows long, q double"))


# Stands for a policy learned just now, beside stored ones; no logged policy has this id.
LEARNED_POLICY = -(1 << 62)


def best_actions(table: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """The best action of each lake state in a pooled Q-table of at most 64 cells.

    Cells that were never seen count as 0.  Values within ``tolerance`` of the
    largest tie, and the lowest of these actions wins.
    """
    q = np.zeros((LAKE_STATES, LAKE_ACTIONS))
    for row in table.select("state", "action", "q").collect():
        q[row["state"], row["action"]] = row["q"]
    best = (q >= q.max(axis=1, keepdims=True) - tolerance).argmax(axis=1)
    return table.sparkSession.createDataFrame([(state, int(action)) for state, action in enumerate(best)], "state int, action int")


def _evaluate(pdf: pd.DataFrame, starts: np.ndarray, iterations: int) -> pd.DataFrame:
    s = pdf["state"].to_numpy()
    s1 = pdf["next_state"].to_numpy()
    live = 1.0 - pdf["done"].to_numpy().astype(float)
    n = pdf["n"].to_numpy().astype(float)
    r = pdf["r"].to_numpy()
    rows = np.zeros(LAKE_STATES)
    np.add.at(rows, s, n)
    rsum = np.zeros(LAKE_STATES)
    np.add.at(rsum, s, r)
    seen = rows > 0
    v = np.zeros(LAKE_STATES)
    for _ in range(iterations):
        boot = np.zeros(LAKE_STATES)
        np.add.at(boot, s, n * live * v[s1])
        v = np.where(seen, (rsum + boot) / np.where(seen, rows, 1.0), 0.0)
    total = starts.sum()
    value = float((v * starts).sum() / total) if total > 0 else None
    return pd.DataFrame({"policy_id": [int(pdf["policy_id"].iloc[0])], "value": [value],
                         "coverage": [float(seen.mean())]})


def evaluate_greedy_policy(transitions: DataFrame, action_values: DataFrame,
                           starts: DataFrame, iterations: int = 99) -> DataFrame:
    """Per policy: start-weighted value of its greedy play estimated from the log.

    Matching rows take the policy's greedy action in their state.
    V_{k+1}(s) = mean over matching rows at s of r + V_k(s') (0 after done).
    """
    greedy = broadcast_if_small(greedy_actions(action_values)
                                .select("policy_id", "state",
                                        F.col("greedy_action").alias("action")))
    matched = transition_counts(transitions).join(greedy, ["state", "action"])
    start_vec = np.zeros(LAKE_STATES)
    for row in starts.filter(F.col("state").between(0, LAKE_STATES - 1)).collect():
        start_vec[int(row["state"])] = float(row["starts"])
    per_policy = matched.groupBy("policy_id").applyInPandas(
        lambda pdf: _evaluate(pdf, start_vec, iterations),
        "policy_id long, value double, coverage double")
    policies = action_values.select("policy_id").distinct()
    zero = 0.0 if start_vec.sum() > 0 else None
    return (policies.join(per_policy, "policy_id", "left")
            .select("policy_id", F.coalesce("value", F.lit(zero)).alias("value"),
                    F.coalesce("coverage", F.lit(0.0)).alias("coverage")))


def importance_weighted_return(transitions: DataFrame, episodes: DataFrame,
                               action_values: DataFrame) -> DataFrame:
    """Ordinary importance sampling of each policy's greedy return.

    Eligible episodes are finished lake episodes whose every step has an
    action probability.  For policy P an episode's weight is
    prod(1{a = greedy_P(s)} / prob): non-zero exactly when every distinct
    (state, action) of the episode is P's greedy choice, in which case it
    is the product of 1 / prob over the episode.
    """
    lake = transitions.filter(F.col("env") == "lake")
    per_episode = lake.groupBy("run_id", "episode").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count("action_prob").alias("_with_prob"),
        F.sum(-F.log("action_prob")).alias("_log_w"))
    eligible = (per_episode.filter(F.col("_n") == F.col("_with_prob"))
                .join(episodes.filter(F.col("finished") & (F.col("env") == "lake"))
                      .select("run_id", "episode", "total_reward"), ["run_id", "episode"]))
    pairs = lake.select("run_id", "episode", "state", "action").distinct()
    pairs = pairs.join(eligible.select("run_id", "episode"), ["run_id", "episode"])
    n_pairs = pairs.groupBy("run_id", "episode").agg(F.count(F.lit(1)).alias("_pairs"))
    greedy = broadcast_if_small(greedy_actions(action_values)
                                .select("policy_id", "state",
                                        F.col("greedy_action").alias("action")))
    hits = (pairs.join(greedy, ["state", "action"])
            .groupBy("policy_id", "run_id", "episode").agg(F.count(F.lit(1)).alias("_hits")))
    matched = (hits.join(n_pairs, ["run_id", "episode"])
               .filter(F.col("_hits") == F.col("_pairs"))
               .join(eligible, ["run_id", "episode"])
               .groupBy("policy_id").agg(
                   F.count(F.lit(1)).alias("matched"),
                   F.sum(F.exp("_log_w") * F.col("total_reward")).alias("_wsum")))
    n_eligible = int(eligible.count())
    policies = action_values.select("policy_id").distinct()
    return (policies.join(matched, "policy_id", "left")
            .select("policy_id", F.lit(n_eligible).cast("long").alias("episodes"),
                    F.coalesce("matched", F.lit(0)).cast("long").alias("matched"),
                    F.try_divide(F.coalesce("_wsum", F.lit(0.0)),
                                 F.lit(float(n_eligible))).alias("estimate")))


# ---------------------------------------------------------------- resumable Q-learning

QSTATE_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("t_next", T.LongType()),
    T.StructField("f_state", T.IntegerType()),
    T.StructField("f_action", T.IntegerType()),
    T.StructField("f_reward", T.DoubleType()),
    T.StructField("q", T.BinaryType()),
    T.StructField("touched", T.BinaryType()),
])

_HEADER_T = -(2 ** 63)


def _state_rows(batches, lr: float, gamma: float):
    """Fold (run_id, t)-sorted steps into one state row per run.

    A run's optional header row (t = minimum long) carries a saved table to
    resume from.  Every step but the run's last is applied with the next
    step's state as next state; the last step is the frontier, kept pending
    because its successor is not known yet.
    """
    out = []
    run = q = touched = pending = None

    def close():
        if run is not None and pending is not None:
            s, a, rew, t = pending
            out.append((run, t, s, a, rew, np.asarray(q, dtype=np.float64).tobytes(),
                        np.asarray(touched, dtype=np.uint8).tobytes()))

    for pdf in batches:
        cols = [pdf[c].tolist() for c in ("run_id", "t", "state", "action", "reward",
                                          "q", "touched")]
        for r, t, s, a, rew, hq, ht in zip(*cols):
            if r != run:
                close()
                run, pending = r, None
                q = [[0.0] * LAKE_ACTIONS for _ in range(LAKE_STATES)]
                touched = [[0] * LAKE_ACTIONS for _ in range(LAKE_STATES)]
            if t == _HEADER_T:
                q = np.frombuffer(hq, dtype=np.float64).reshape(LAKE_STATES, LAKE_ACTIONS).tolist()
                touched = np.frombuffer(ht, dtype=np.uint8).reshape(
                    LAKE_STATES, LAKE_ACTIONS).tolist()
                continue
            if pending is not None:
                ps, pa, prew, _ = pending
                row = q[ps]
                row[pa] += lr * (prew + gamma * max(q[s]) - row[pa])
                touched[ps][pa] = 1
            pending = (s, a, rew, t)
        if len(out) > 1000:
            yield pd.DataFrame(out, columns=QSTATE_SCHEMA.fieldNames())
            out = []
    close()
    if out:
        yield pd.DataFrame(out, columns=QSTATE_SCHEMA.fieldNames())


def q_learning_states(steps: DataFrame, saved: DataFrame | None = None, lr: float = 0.85,
                      gamma: float = 0.99) -> DataFrame:
    """Per-run Q-learning state after the given clean lake steps.

    ``saved`` (run_id, t_next, q, touched) resumes runs from an earlier
    state; those runs' steps must start at the saved frontier ``t_next``.
    """
    rows = (steps.filter(F.col("env") == "lake")
            .select("run_id", "t", "state", "action", "reward",
                    F.lit(None).cast("binary").alias("q"),
                    F.lit(None).cast("binary").alias("touched")))
    if saved is not None:
        headers = saved.select("run_id", F.lit(_HEADER_T).cast("long").alias("t"),
                               F.lit(0).alias("state"), F.lit(0).alias("action"),
                               F.lit(0.0).alias("reward"), "q", "touched")
        rows = rows.unionByName(headers)
    ordered = rows.repartition("run_id").sortWithinPartitions("run_id", "t")
    return ordered.mapInPandas(lambda it: _state_rows(it, lr, gamma), QSTATE_SCHEMA)


def q_table_from_states(states: DataFrame, lr: float = 0.85, gamma: float = 0.99
                        ) -> DataFrame:
    """The final table of each run: its state with the frontier step applied,
    using the frontier's own state as next state (the run's last step)."""
    def run(batches):
        for pdf in batches:
            rows = []
            for r, s, a, rew, hq, ht in zip(*[pdf[c].tolist() for c in (
                    "run_id", "f_state", "f_action", "f_reward", "q", "touched")]):
                q = np.frombuffer(hq, dtype=np.float64).reshape(LAKE_STATES, LAKE_ACTIONS).copy()
                touched = np.frombuffer(ht, dtype=np.uint8).reshape(
                    LAKE_STATES, LAKE_ACTIONS).copy()
                q[s, a] += lr * (rew + gamma * q[s].max() - q[s, a])
                touched[s, a] = 1
                for ss, aa in zip(*np.nonzero(touched)):
                    rows.append((r, int(ss), int(aa), float(q[ss, aa])))
            if rows:
                yield pd.DataFrame(rows, columns=["run_id", "state", "action", "q"]).astype(
                    {"run_id": "int64", "state": "int32", "action": "int32"})
    return states.mapInPandas(run, Q_SCHEMA)
