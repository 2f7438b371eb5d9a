"""Pole training jobs on logged episodes: REINFORCE and double Q-learning.

Both are rounds of a data-parallel gradient job: the current weights are
broadcast, every partition sums the gradient of its rows, and the driver
applies one Adam step to the (model-sized) sum.

* Policy gradient – a bias-free 4-10-1 network (ReLU, sigmoid output =
  probability of pushing right), Xavier initial weights.  Advantages are
  discounted returns standardised per episode (computed by Spark).  Each
  episode contributes the gradient of its mean loss
  -mean(log pi(a | s) * advantage); the gradients of the episodes drawn for
  a round are summed before the step.
* Double DQN – per policy, the bias-free 4-64-2 tanh network starts from
  the policy's newest complete checkpoint.  Each round draws an exact-size
  replay sample per run, builds targets
  r + gamma * Q_target(s', argmax_a Q_online(s', a)) (r on done rows),
  descends on the summed squared error and blends the online weights into
  the target (tau).  The new versions are written in the checkpoint
  table's own format.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.functions import dense_net as dn
from keelson.functions.random import uniform
from keelson.operators import episodes, networks, replay
from keelson.operators.training import gradient_rounds
from keelson.plans.survival import report
from keelson.session import work_dir
from keelson.sources import params, step_log
from keelson.sources.tables import read_table, write_table

PG_SIZES = [4, 10, 1]


def _stack(col) -> np.ndarray:
    return np.stack([np.asarray(v, dtype=float) for v in col.to_numpy()])


def _policy_loss_grad(ps, pdf: pd.DataFrame, clip: float = 5.0):
    """REINFORCE loss -sum(rho * log pi(a|s) * advantage / episode length) and its
    gradient.  rho = pi(a|s) / mu(a|s) corrects for the logging policy mu
    (the logged probability of the taken action), is clipped at ``clip``
    and treated as a constant weight; rows without a logged probability
    get rho = 1."""
    x = _stack(pdf["obs"])
    a = pdf["action"].to_numpy().astype(float)
    w = pdf["advantage"].to_numpy() / pdf["episode_rows"].to_numpy()
    z, acts = dn.forward(ps, x, "relu", bias=False)
    p = 1.0 / (1.0 + np.exp(-z[:, 0]))
    p = np.clip(p, 1e-12, 1 - 1e-12)
    pi = a * p + (1 - a) * (1 - p)
    if "action_prob" in pdf:
        mu = pdf["action_prob"].to_numpy(dtype=float, na_value=np.nan)
        rho = np.where(np.isnan(mu) | (mu <= 0), 1.0, np.minimum(pi / np.where(mu > 0, mu, 1.0),
                                                                  clip))
        w = w * rho
    logp = np.log(pi)
    loss = float(-(logp * w).sum())
    d = (-(a - p) * w)[:, None]
    return loss, dn.backward(ps, acts, d, "relu", bias=False)


def pole_policy_gradient_job(spark: SparkSession, data_dir: str, rounds: int = 30,
                             lr: float = 0.01, gamma: float = 0.99,
                             episode_share: float = 0.25, clip: float = 5.0,
                             seed: int = 1234) -> DataFrame:
    """REINFORCE on logged pole episodes; returns the saved weight table.

    Each round is one Adam step on the summed per-episode gradients of a
    hashed draw of about ``episode_share`` of the episodes (a fresh draw per
    round), weighted by clipped importance ratios against the logged
    action probabilities.
    """
    out = work_dir(spark, "pole_policy_gradient_job")
    steps = step_log.ingest_step_log(spark, data_dir, f"{out}/ingest")
    tr = episodes.build_transitions(steps).filter(F.col("env") == "pole")
    adv = episodes.standardized_returns(tr, gamma, materialize_returns=True)
    sizes = adv.groupBy("run_id", "episode").agg(F.count(F.lit(1)).alias("episode_rows"))
    rows = adv.join(sizes, ["run_id", "episode"])
    data = rows.select("run_id", "episode", "obs", "action", "action_prob", "advantage",
                       "episode_rows")

    def batch(r):
        if episode_share >= 1.0:
            return F.lit(True)
        return uniform(seed, f"pg_round_{r}", "run_id", "episode") < F.lit(episode_share)

    init = dn.init_layers(PG_SIZES, seed, bias=False, scale="xavier")
    ps, history = gradient_rounds(data, init, lambda p, pdf: _policy_loss_grad(p, pdf, clip),
                                  rounds=rounds, lr=lr, batch_filter=batch)
    store = f"{out}/params"
    params.save_tensors(spark, store, {"w1": ps[0], "w2": ps[1]})
    report(spark, out, "pole_policy_gradient_job",
            {"first_loss": history[0] if history else None,
             "last_loss": history[-1] if history else None, "rounds": len(history)})
    return params.tensor_table(spark, store)


# ---------------------------------------------------------------- double DQN

def _dqn_grads(pdf: pd.DataFrame, nets: dict, gamma: float) -> pd.DataFrame:
    out = []
    for pid, grp in pdf.groupby("policy_id", sort=False):
        w1, w2, t1, t2 = nets[int(pid)]
        x = _stack(grp["obs"])
        x1 = _stack(grp["next_obs"])
        a = grp["action"].to_numpy().astype(int)
        r = grp["reward"].to_numpy()
        live = 1.0 - grp["done"].to_numpy().astype(float)
        best = (np.tanh(x1 @ w1) @ w2).argmax(axis=1)
        tq = (np.tanh(x1 @ t1) @ t2)[np.arange(len(a)), best]
        target = r + gamma * live * tq
        h = np.tanh(x @ w1)
        q = h @ w2
        err = q[np.arange(len(a)), a] - target
        d = np.zeros_like(q)
        d[np.arange(len(a)), a] = 2.0 * err
        g2 = h.T @ d
        g1 = x.T @ ((d @ w2.T) * (1.0 - h * h))
        out.append((int(pid), len(a), float((err ** 2).sum()),
                    np.concatenate([g1.ravel(), g2.ravel()]).tolist()))
    return pd.DataFrame(out, columns=["policy_id", "rows", "loss", "vec"])


def _train_double_dqn(tr: DataFrame, nets_df: list, rounds: int, batch: int, lr: float, tau: float,
                      gamma: float, buffer: int, seed: int) -> tuple[list, list[float]]:
    """New checkpoint rows of some policies, and the loss of each round."""
    spark = tr.sparkSession
    nets = {}
    versions = {}
    for r in nets_df:
        pid = int(r["policy_id"])
        versions[pid] = int(r["version"])
        nets[pid] = [np.asarray(r[f"{role}_{t}"], dtype=float).reshape(shape)
                     for role, t, shape in (("online", "w1", (4, 64)), ("online", "w2", (64, 2)),
                                            ("target", "w1", (4, 64)),
                                            ("target", "w2", (64, 2)))]
    policies = spark.createDataFrame([(p,) for p in nets], "policy_id long")
    buf = replay.replay_last_n(
        tr.join(F.broadcast(policies), "policy_id", "left_semi"), buffer)
    buf = buf.join(tr.select("run_id", "t", "policy_id"), ["run_id", "t"])
    buf = buf.persist(StorageLevel.MEMORY_AND_DISK)
    opts = {pid: dn.Adam(ws[:2], lr=lr) for pid, ws in nets.items()}
    schema = T.StructType([T.StructField("policy_id", T.LongType()),
                           T.StructField("rows", T.LongType()),
                           T.StructField("loss", T.DoubleType()),
                           T.StructField("vec", T.ArrayType(T.DoubleType()))])
    history = []
    try:
        for rnd in range(rounds):
            sample = replay.replay_sample(buf, batch, seed=seed * 1_000_003 + rnd)
            rows = buf.join(sample, ["run_id", "t"]).select(
                "policy_id", "obs", "action", "reward", "next_obs", "done")
            shared = spark.sparkContext.broadcast(nets)

            def part(it, shared=shared):
                for pdf in it:
                    if len(pdf):
                        yield _dqn_grads(pdf, shared.value, gamma)

            grads = (rows.mapInPandas(part, schema)
                     .groupBy("policy_id").agg(
                         F.sum("rows").alias("rows"), F.sum("loss").alias("loss"),
                         F.collect_list("vec").alias("vecs"))
                     .collect())
            shared.unpersist()
            total = 0.0
            for g in grads:
                pid = int(g["policy_id"])
                flat = np.sum([np.asarray(v) for v in g["vecs"]], axis=0)
                g1, g2 = flat[:256].reshape(4, 64), flat[256:].reshape(64, 2)
                w1, w2, t1, t2 = nets[pid]
                w1, w2 = opts[pid].step([w1, w2], [g1, g2])
                t1 = tau * w1 + (1 - tau) * t1
                t2 = tau * w2 + (1 - tau) * t2
                nets[pid] = [w1, w2, t1, t2]
                total += float(g["loss"])
            history.append(total)
    finally:
        buf.unpersist()
    now = dt.datetime.now(dt.timezone.utc)
    rows_out = []
    for pid, (w1, w2, t1, t2) in nets.items():
        v = versions[pid] + 1
        for role, tensor, arr in (("online", "w1", w1), ("online", "w2", w2),
                                  ("target", "w1", t1), ("target", "w2", t2)):
            rows_out.append((pid, v, role, tensor, list(arr.shape),
                             [float(x) for x in arr.ravel()], now))
    return rows_out, history


def pole_double_dqn_job(spark: SparkSession, data_dir: str, rounds: int = 10,
                        batch: int = 32, lr: float = 0.0005, tau: float = 0.001,
                        gamma: float = 0.99, buffer: int = 10_000, seed: int = 7
                        ) -> DataFrame:
    """Double DQN per pole policy from its newest checkpoint; returns the new checkpoints."""
    out = work_dir(spark, "pole_double_dqn_job")
    steps = step_log.ingest_step_log(spark, data_dir, f"{out}/ingest")
    tr = episodes.build_transitions(steps).filter(F.col("env") == "pole")
    raw_weights = read_table(spark, data_dir, "policy_weights")
    latest = networks.latest_complete_weights(raw_weights)
    policy_nets = networks.policy_networks(latest)
    # Networks in training pass through Spark's driver, so a bounded group of policies trains at a time.
    groups = policy_nets.count() // networks.MAX_BROADCAST_POLICIES + 1
    history = np.zeros(rounds)
    for group in range(groups):
        nets_df = policy_nets.filter(F.pmod(F.xxhash64("policy_id"), F.lit(groups)) == group).collect()
        rows_out, losses = _train_double_dqn(tr, nets_df, rounds, batch, lr, tau, gamma, buffer, seed)
        write_table(spark.createDataFrame(rows_out, raw_weights.schema), f"{out}/policy_weights", mode="append")
        history += losses
    report(spark, out, "pole_double_dqn_job",
            {"first_loss": float(history[0]) if rounds else None,
             "last_loss": float(history[-1]) if rounds else None})
    return spark.read.parquet(f"{out}/policy_weights").drop("saved_at")
