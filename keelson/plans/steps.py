"""Step-log jobs: ingest, transitions, episode analytics, decisions and values.

Every job reads the raw ``step_log`` (and, where needed, ``action_values``
or ``policy_weights``) and derives clean steps and transitions with Spark,
so its work grows with the log.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions.arrays import one_hot
from keelson.functions.schedules import inverse_decay, linear_anneal
from keelson.operators import decisions, episodes, networks, qtables, replay, values
from keelson.session import materialize, work_dir
from keelson.sources import params, step_log, step_store
from keelson.sources.tables import read_table, write_table

log = logging.getLogger(__name__)

SEED = 7
# Files that a delivery day is dealt out to.
FILES_PER_DAY = 64


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean step table, written once to the shared folder and scanned from there.

    De-duplication shuffles every column of the log; writing its result
    once (with the quarantine as a second partition of the same write)
    means each later branch (rows, block summaries, joins) scans only the
    columns it needs instead of repeating that shuffle.
    """
    return step_log.ingest_step_log(spark, data_dir, work_dir(spark, "clean_steps"))


def _transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return episodes.build_transitions(_clean(spark, data_dir))


def _episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Episode summaries, checkpointed: most episode reports read them in several
    branches (running totals, shifted self-joins, block sums)."""
    return materialize(episodes.episode_summary(_transitions(spark, data_dir)))


def _action_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "action_values").select("policy_id", "state", "action",
                                                               "q")


def _latest_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return networks.latest_complete_weights(read_table(spark, data_dir, "policy_weights"))


# ---------------------------------------------------------------- ingest

def step_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean step table and its quarantine; return the clean rows."""
    return step_log.ingest_step_log(spark, data_dir, work_dir(spark, "step_log_ingest"))


def step_log_daily_load_job(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Merge the log into the lasting table ``store``, one delivery day (UTC) after
    another, and report what each load changed.  The log is first dealt out by day,
    so each load reads only its own records."""
    out = work_dir(spark, "step_log_daily_load_job")
    day = F.date_from_unix_date(F.expr("cast(floor(unix_micros(ingested_at) / 86400000000) as int)"))
    raw = read_table(spark, data_dir, "step_log").select(*step_log.CLEAN_COLUMNS, day.alias("day"))
    (raw.repartition("day", F.pmod("step_id", F.lit(FILES_PER_DAY))).write.partitionBy("day").parquet(f"{out}/deliveries"))
    deliveries = spark.read.schema(raw.schema).parquet(f"{out}/deliveries")
    rows = []
    for (when,) in deliveries.select("day").distinct().orderBy("day").collect():
        changed = step_store.load_delivery(spark, store or f"{out}/steps", deliveries.filter(F.col("day") == F.lit(when)))
        rows.append((when, *changed.values()))
    return spark.createDataFrame(rows, "day date, records long, inserted long, replaced long, removed long, stored_steps long")


def step_log_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return step_log.rejected_steps(spark, data_dir)


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return episodes.late_arrival_report(read_table(spark, data_dir, "step_log"))


def reward_restatement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late arrivals and corrections changed each run's daily reward."""
    return episodes.reward_restatement_report(read_table(spark, data_dir, "step_log"))


# ---------------------------------------------------------------- transitions, episodes

def build_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _transitions(spark, data_dir).select(*episodes.TRANSITION_COLUMNS)


def truncate_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return episodes.truncate_episodes(_transitions(spark, data_dir)).select(
        "run_id", "t", "env", "episode", "step", "reward", "done")


def episode_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _episodes(spark, data_dir)


def mean_episode_reward(spark: SparkSession, data_dir: str) -> DataFrame:
    return episodes.mean_episode_reward(_episodes(spark, data_dir))


def start_state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return episodes.start_state_counts(_transitions(spark, data_dir))


def episode_batch_reward(spark: SparkSession, data_dir: str) -> DataFrame:
    return episodes.episode_batch_reward(_episodes(spark, data_dir), size=5)


def first_solved_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return episodes.first_solved_batch(
        episodes.episode_batch_reward(_episodes(spark, data_dir), size=5), threshold=200.0)


def discounted_return(spark: SparkSession, data_dir: str) -> DataFrame:
    return episodes.discounted_return(_transitions(spark, data_dir), 0.99).select(
        "run_id", "t", "episode", "step", "reward", "discounted_return")


def standardized_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return episodes.standardized_returns(_transitions(spark, data_dir), 0.99,
                                         materialize_returns=True).select(
        "run_id", "t", "episode", "discounted_return", "advantage")


def best_rolling_reward(spark: SparkSession, data_dir: str) -> DataFrame:
    return episodes.best_rolling_reward(_episodes(spark, data_dir), n=100)


def cumulative_success(spark: SparkSession, data_dir: str) -> DataFrame:
    return episodes.cumulative_success(_episodes(spark, data_dir), every=100)


def trailing_mean_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return episodes.trailing_mean_report(_episodes(spark, data_dir), n=100)


def ema_batch_reward(spark: SparkSession, data_dir: str) -> DataFrame:
    return episodes.ema_batch_reward(
        episodes.episode_batch_reward(_episodes(spark, data_dir), size=5), alpha=0.01)


def episode_reward_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return episodes.episode_reward_quantiles(_episodes(spark, data_dir))


def state_action_visit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return episodes.state_action_visit_counts(_transitions(spark, data_dir))


def exploration_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    return _episodes(spark, data_dir).select(
        "run_id", "episode", inverse_decay("episode", 50, 10).alias("rate"))


def anneal_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    return _transitions(spark, data_dir).select(
        "run_id", "t", "position", linear_anneal("position").alias("rate"))


def one_hot_states(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = _transitions(spark, data_dir).filter(F.col("env") == "lake")
    return lake.select("run_id", "t", one_hot("state", 16).alias("state_one_hot"),
                       one_hot("action", 4).alias("action_one_hot"))


# ---------------------------------------------------------------- decisions

def greedy_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return qtables.greedy_actions(_action_values(spark, data_dir))


def boltzmann_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    return qtables.boltzmann_probabilities(_action_values(spark, data_dir), 1.0)


def random_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return decisions.random_actions(_transitions(spark, data_dir), SEED)


def epsilon_greedy_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return decisions.epsilon_greedy_actions(_transitions(spark, data_dir),
                                            _action_values(spark, data_dir), 0.1, 0, SEED)


def noisy_greedy_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return decisions.noisy_greedy_actions(_transitions(spark, data_dir),
                                          _action_values(spark, data_dir), SEED)


def boltzmann_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return decisions.boltzmann_actions(_transitions(spark, data_dir),
                                       _action_values(spark, data_dir), 1.0, SEED)


def bernoulli_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return decisions.bernoulli_actions(_transitions(spark, data_dir), SEED)


def greedy_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    return qtables.greedy_agreement(_transitions(spark, data_dir),
                                    _action_values(spark, data_dir))


def td_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return qtables.td_targets(_transitions(spark, data_dir), _action_values(spark, data_dir))


def squared_td_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    return qtables.squared_td_loss(td_targets(spark, data_dir))


def logged_action_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    return qtables.logged_action_log_loss(_transitions(spark, data_dir),
                                          _action_values(spark, data_dir))


def episode_policy_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """-mean(ln(action_prob) * advantage) per pole episode over rows with a probability."""
    adv = episodes.standardized_returns(
        _transitions(spark, data_dir).filter(F.col("env") == "pole"), 0.99,
        materialize_returns=True)
    usable = adv.filter(F.col("action_prob").isNotNull())
    return usable.groupBy("run_id", "episode").agg(
        F.count(F.lit(1)).alias("rows"),
        (-F.avg(F.log("action_prob") * F.col("advantage"))).alias("policy_loss"))


def importance_weighted_return(spark: SparkSession, data_dir: str) -> DataFrame:
    tr = materialize(_transitions(spark, data_dir))
    return values.importance_weighted_return(tr, episodes.episode_summary(tr),
                                             _action_values(spark, data_dir))


# ---------------------------------------------------------------- replay

def replay_last_n(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay.replay_last_n(_transitions(spark, data_dir), 10_000)


def replay_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay.replay_sample(replay.replay_last_n(_transitions(spark, data_dir), 10_000),
                                32, SEED)


# ---------------------------------------------------------------- pole networks

def latest_complete_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return _latest_weights(spark, data_dir)


def pole_q_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return networks.pole_q_values(_transitions(spark, data_dir),
                                  _latest_weights(spark, data_dir))


def double_q_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return networks.double_q_targets(_transitions(spark, data_dir),
                                     _latest_weights(spark, data_dir), 0.99)


def dropout_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return networks.dropout_actions(_transitions(spark, data_dir),
                                    _latest_weights(spark, data_dir), 0.1, SEED)


def soft_update_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return networks.soft_update_weights(_latest_weights(spark, data_dir), 0.001)


# ---------------------------------------------------------------- value learning

def fitted_q_iteration(spark: SparkSession, data_dir: str) -> DataFrame:
    return values.fitted_q_iteration(_transitions(spark, data_dir), sweeps=20, gamma=0.99)


def evaluate_greedy_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    tr = materialize(_transitions(spark, data_dir))
    return values.evaluate_greedy_policy(tr, _action_values(spark, data_dir),
                                         episodes.start_state_counts(tr))


def lake_policy_backtest_job(spark: SparkSession, data_dir: str, cutoff: str = "2026-02-15T00:00:00Z", store: str | None = None) -> DataFrame:
    """Learn a lake policy from episodes that began before ``cutoff`` and compare it
    with every stored policy on the later ones.  The learned Q-table becomes a new
    version in ``store``."""
    out = work_dir(spark, "lake_policy_backtest_job")
    clean = step_log.ingest_step_log(spark, data_dir, f"{out}/ingest")
    lake = materialize(episodes.build_transitions(clean).filter("env = 'lake'"))
    began = (lake.filter("step = 0").select("run_id", "episode", "t").join(clean.select("run_id", "t", "logged_at"), ["run_id", "t"])
             .select("run_id", "episode", (F.col("logged_at") < F.lit(cutoff).cast("timestamp")).alias("older")))
    parted = lake.join(began, ["run_id", "episode"])
    older, newer = parted.filter("older"), parted.filter("not older")

    store = store or f"{out}/qtables"
    version = params.save_table(spark, store, "qtable", values.fitted_q_iteration(older, sweeps=20, gamma=0.99))
    learned = values.best_actions(params.load_table(spark, store, "qtable", version))
    known = _action_values(spark, data_dir).union(learned.select(F.lit(values.LEARNED_POLICY), "state", "action", F.lit(1.0)))
    judged = values.evaluate_greedy_policy(newer, known, episodes.start_state_counts(newer))
    name = F.when(F.col("policy_id") == values.LEARNED_POLICY, "learned").otherwise(F.col("policy_id").cast("string"))
    return judged.select(name.alias("policy"), "value", "coverage")


def lake_q_learning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, build transitions, learn one Q-table per lake run, store it and
    report per-run rewards."""
    out = work_dir(spark, "lake_q_learning_job")
    steps = step_log.ingest_step_log(spark, data_dir, f"{out}/ingest")
    tr = episodes.build_transitions(steps)
    q = values.q_learning_fold(tr, lr=0.85, gamma=0.99)
    root = f"{out}/qtables"
    params.save_table(spark, root, "qtable", q)
    ep = episodes.episode_summary(tr.filter(F.col("env") == "lake"))
    report = episodes.mean_episode_reward(ep).join(
        episodes.best_rolling_reward(ep, n=100), "run_id", "left")
    write_table(report, f"{out}/report")
    return params.load_table(spark, root, "qtable").select("run_id", "state", "action", "q")


def lake_linear_q_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-run linear Q over one-hot states by per-step gradient descent."""
    out = work_dir(spark, "lake_linear_q_job")
    w = values.linear_q_fold(_transitions(spark, data_dir), lr=0.1, gamma=0.99, seed=1234)
    root = f"{out}/weights"
    params.save_table(spark, root, "weights", w)
    return params.load_table(spark, root, "weights").select("run_id", "state", "action", "weight")


# ---------------------------------------------------------------- data quality

def run_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: delivered records, re-deliveries, corrected steps, clean and
    quarantined steps, and records that arrived more than an hour late."""
    raw = read_table(spark, data_dir, "step_log")
    late = (F.unix_micros("ingested_at") - F.unix_micros("logged_at")) > F.lit(3_600_000_000)
    per_step = raw.groupBy("run_id", "t").agg(
        F.first("env").alias("env"),
        F.count(F.lit(1)).alias("_records"),
        F.count_distinct("step_id").alias("_versions"),
        F.count(F.when(late, 1)).alias("_late"))
    winners = step_log.winning_records(raw).select("run_id", "t", "reason")
    j = per_step.join(winners, ["run_id", "t"])
    return j.groupBy("run_id").agg(
        F.first("env").alias("env"),
        F.sum("_records").alias("records"),
        (F.sum("_records") - F.sum("_versions")).alias("redeliveries"),
        F.count(F.when(F.col("_versions") > 1, 1)).alias("corrected_steps"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("clean_steps"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("quarantined_steps"),
        F.sum("_late").alias("late_records"))


def policy_action_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lake policy, state and action: how often the action was logged, its
    share of the state's rows, and the mean logged probability of that action
    where it was taken.  Importance-sampling estimates are only as good as
    these logged probabilities; a share far from the mean probability flags
    a mislogged policy.  Steps without a policy id are left out."""
    tr = _transitions(spark, data_dir).filter(
        (F.col("env") == "lake") & F.col("policy_id").isNotNull())
    cells = tr.groupBy("policy_id", "state", "action").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("action_prob").alias("mean_logged_prob"))
    totals = cells.groupBy("policy_id", "state").agg(F.sum("rows").alias("_state_rows"))
    return (cells.join(totals, ["policy_id", "state"])
            .select("policy_id", "state", "action", "rows",
                    (F.col("rows") / F.col("_state_rows")).alias("share"),
                    "mean_logged_prob"))
