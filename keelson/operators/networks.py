"""Pole Q-networks stored as versioned weight tables.

A checkpoint of a policy holds four tensors: (online|target, w1 4×64 |
w2 64×2), row-major.  The network is bias-free:
scores(x) = tanh(x · w1) · w2.  Scoring a table of observations is a
matrix product per policy, done on Arrow batches with the weights of all
policies shipped once as a broadcast variable (their total size is checked
first); when the weights are too large to broadcast, they are joined onto
the rows instead.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.functions.random import uniform

TENSORS = [("online", "w1"), ("online", "w2"), ("target", "w1"), ("target", "w2")]
HIDDEN = 64
OBS = 4
ACTIONS = 2
# Most policies whose weights are shipped as one broadcast variable (~6 KB each).
MAX_BROADCAST_POLICIES = 50_000


def latest_complete_weights(weights: DataFrame) -> DataFrame:
    """Per policy, the four tensors of its highest version that has all four."""
    wanted = F.struct("role", "tensor").isin(*[F.struct(F.lit(r), F.lit(t))
                                              for r, t in TENSORS])
    complete = (weights.filter(wanted)
                .groupBy("policy_id", "version")
                .agg(F.count_distinct("role", "tensor").alias("_k"))
                .filter(F.col("_k") == len(TENSORS))
                .groupBy("policy_id").agg(F.max("version").alias("version")))
    return (weights.filter(wanted).join(complete, ["policy_id", "version"])
            .select("policy_id", "version", "role", "tensor", "shape", "vals"))


def policy_networks(latest: DataFrame) -> DataFrame:
    """One row per policy with its four flat tensors as columns."""
    def pick(role, tensor):
        return F.first(F.when((F.col("role") == role) & (F.col("tensor") == tensor),
                              F.col("vals")), ignorenulls=True).alias(f"{role}_{tensor}")
    return latest.groupBy("policy_id", "version").agg(*[pick(r, t) for r, t in TENSORS])


def _scores(x: np.ndarray, w1: np.ndarray, w2: np.ndarray, mask=None, keep=1.0):
    h = np.tanh(x @ w1.reshape(OBS, HIDDEN))
    if mask is not None:
        h = np.where(mask, h / keep, 0.0)
    return h @ w2.reshape(HIDDEN, ACTIONS)


def _argmax(q: np.ndarray) -> np.ndarray:
    return q.argmax(axis=1).astype("int32")


def _stack(col) -> np.ndarray:
    return np.stack([np.asarray(v, dtype=float) for v in col.to_numpy()])


def _apply(rows: DataFrame, nets: DataFrame, fn, schema: T.StructType) -> DataFrame:
    """Run ``fn(pdf, net_lookup)`` per Arrow batch with every policy's tensors.

    ``fn`` receives the batch and a dict policy_id -> {tensor name: array}.
    """
    spark = rows.sparkSession
    n = nets.limit(MAX_BROADCAST_POLICIES + 1).count()
    names = [f"{r}_{t}" for r, t in TENSORS]
    if n <= MAX_BROADCAST_POLICIES:
        table = {int(r["policy_id"]): {k: np.asarray(r[k], dtype=float) for k in names}
                 for r in nets.collect()}
        shared = spark.sparkContext.broadcast(table)
        joined = rows.join(F.broadcast(nets.select("policy_id")), "policy_id", "left_semi")

        def run(it):
            lookup = shared.value
            for pdf in it:
                if len(pdf):
                    yield fn(pdf, lookup)
        return joined.mapInPandas(run, schema)

    joined = rows.join(nets, "policy_id")

    def run_joined(it):
        for pdf in it:
            if not len(pdf):
                continue
            lookup = {}
            for pid, grp in pdf.groupby("policy_id"):
                first = grp.iloc[0]
                lookup[int(pid)] = {k: np.asarray(first[k], dtype=float) for k in names}
            yield fn(pdf.drop(columns=names), lookup)
    return joined.mapInPandas(run_joined, schema)


def _per_policy(pdf: pd.DataFrame, lookup, body) -> pd.DataFrame:
    parts = []
    for pid, grp in pdf.groupby("policy_id", sort=False):
        parts.append(body(grp, lookup[int(pid)]))
    return pd.concat(parts, ignore_index=True)


def pole_q_values(transitions: DataFrame, latest: DataFrame) -> DataFrame:
    """Online scores of every pole observation and the greedy action (ties to 0)."""
    rows = transitions.filter(F.col("env") == "pole").select("run_id", "t", "policy_id", "obs")
    schema = T.StructType([T.StructField("run_id", T.LongType()),
                           T.StructField("t", T.LongType()),
                           T.StructField("policy_id", T.LongType()),
                           T.StructField("q", T.ArrayType(T.DoubleType())),
                           T.StructField("greedy", T.IntegerType())])

    def body(grp, net):
        q = _scores(_stack(grp["obs"]), net["online_w1"], net["online_w2"])
        return pd.DataFrame({"run_id": grp["run_id"].to_numpy(), "t": grp["t"].to_numpy(),
                             "policy_id": grp["policy_id"].to_numpy(), "q": list(q),
                             "greedy": _argmax(q)})
    return _apply(rows, policy_networks(latest), lambda pdf, lk: _per_policy(pdf, lk, body),
                  schema)


def double_q_targets(transitions: DataFrame, latest: DataFrame, gamma: float = 0.99
                     ) -> DataFrame:
    """r + gamma * Q_target(s', argmax_a Q_online(s', a)), or r on done rows."""
    rows = transitions.filter(F.col("env") == "pole").select(
        "run_id", "t", "policy_id", "next_obs", "reward", "done")
    schema = T.StructType([T.StructField("run_id", T.LongType()),
                           T.StructField("t", T.LongType()),
                           T.StructField("policy_id", T.LongType()),
                           T.StructField("best_next_action", T.IntegerType()),
                           T.StructField("target", T.DoubleType())])

    def body(grp, net):
        x = _stack(grp["next_obs"])
        best = _argmax(_scores(x, net["online_w1"], net["online_w2"]))
        tq = _scores(x, net["target_w1"], net["target_w2"])[np.arange(len(best)), best]
        done = grp["done"].to_numpy().astype(bool)
        target = grp["reward"].to_numpy() + np.where(done, 0.0, gamma * tq)
        return pd.DataFrame({"run_id": grp["run_id"].to_numpy(), "t": grp["t"].to_numpy(),
                             "policy_id": grp["policy_id"].to_numpy(),
                             "best_next_action": best, "target": target})
    return _apply(rows, policy_networks(latest), lambda pdf, lk: _per_policy(pdf, lk, body),
                  schema)


def dropout_actions(transitions: DataFrame, latest: DataFrame, epsilon: float = 0.1,
                    seed: int = 7) -> DataFrame:
    """argmax of one dropout pass of the online network; keep = min(1, 1.1 - epsilon).

    The keep mask (64 draws per row) is computed by hashed draws in the JVM,
    so it is fixed by (seed, run_id, t, unit).
    """
    keep = min(1.0, 1.1 - epsilon)
    mask = F.transform(F.sequence(F.lit(0), F.lit(HIDDEN - 1)),
                       lambda k: uniform(seed, "dropout", F.col("run_id"), F.col("t"), k)
                       < F.lit(keep))
    rows = (transitions.filter(F.col("env") == "pole")
            .select("run_id", "t", "policy_id", "obs", mask.alias("keep_mask")))
    schema = T.StructType([T.StructField("run_id", T.LongType()),
                           T.StructField("t", T.LongType()),
                           T.StructField("action", T.IntegerType())])

    def body(grp, net):
        m = np.stack([np.asarray(v, dtype=bool) for v in grp["keep_mask"].to_numpy()])
        q = _scores(_stack(grp["obs"]), net["online_w1"], net["online_w2"], m, keep)
        return pd.DataFrame({"run_id": grp["run_id"].to_numpy(), "t": grp["t"].to_numpy(),
                             "action": _argmax(q)})
    return _apply(rows, policy_networks(latest), lambda pdf, lk: _per_policy(pdf, lk, body),
                  schema)


def soft_update_weights(latest: DataFrame, tau: float = 0.001) -> DataFrame:
    """target' = tau * online + (1 - tau) * target, as the next version."""
    def pick(role, col):
        return F.first(F.when(F.col("role") == role, F.col(col)), ignorenulls=True)
    pair = latest.groupBy("policy_id", "tensor", "version").agg(
        pick("online", "vals").alias("_on"), pick("target", "vals").alias("_tg"),
        pick("target", "shape").alias("shape"))
    t = F.lit(float(tau))
    return pair.select("policy_id", "tensor", (F.col("version") + 1).alias("version"),
                       F.lit("target").alias("role"), "shape",
                       F.zip_with("_on", "_tg", lambda o, g: t * o + (F.lit(1.0) - t) * g)
                       .alias("vals"))
