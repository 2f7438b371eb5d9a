"""Episodes, transitions and reward analytics over the clean step table.

A run is a sequence of steps ordered by ``t``; an episode ends at a step
with ``done`` and the next step of the run starts a new one.  Transitions
pair each step with the run's next step.  Everything here is partitioned
so that a single huge run never has to fit in one task: per-run ordering
goes through ``keelson.operators.ordered`` (blocks of t plus small block
summaries) and per-episode totals are hash aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.operators.ordered import DEFAULT_BLOCK, linear_recurrence, prefix_sums
from keelson.session import materialize
from keelson.sources.step_log import reason_column

TRANSITION_COLUMNS = ["run_id", "t", "env", "policy_id", "episode", "step", "state", "obs",
                      "action", "action_prob", "reward", "next_state", "next_obs", "done"]

DAY_MICROS = 86_400_000_000

# Default step caps per environment.
MAX_STEPS = {"lake": 99, "pole": 999}


def build_transitions(steps: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Clean steps -> transitions with episode, step, position and next state.

    * ``episode``  – number of earlier ``done`` steps of the run;
    * ``step``     – 0-based place within (run, episode) by t;
    * ``position`` – 0-based place within the run by t;
    * ``next_state`` / ``next_obs`` – the run's next step's state (lake) or
      observation (pole), across episode edges; the run's last step repeats
      its own.

    Runs are cut into blocks of ``block`` consecutive t values.  Windows run
    per (run, block); a per-block summary (row count, done count, last done
    position, first state) is ordered per run to give each block its
    offsets and its successor's first state.
    """
    cols = ["run_id", "t", "env", "policy_id", "state", "obs", "action", "action_prob",
            "reward", "done"]
    blk = "_blk"
    s = steps.select(*cols).withColumn(blk, F.floor(F.col("t") / F.lit(block)).cast("long"))
    w = Window.partitionBy("run_id", blk).orderBy("t")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    done_i = F.col("done").cast("long")
    s = (s.withColumn("_rn", F.row_number().over(w) - 1)
          .withColumn("_done_before", F.coalesce(F.sum(done_i).over(before), F.lit(0)))
          .withColumn("_last_done_rn", F.max(F.when(F.col("done"), F.col("_rn"))).over(before))
          .withColumn("_has_next", F.lead("t").over(w).isNotNull())
          .withColumn("_next_state_in", F.lead("state").over(w))
          .withColumn("_next_obs_in", F.lead("obs").over(w)))

    blocks = s.groupBy("run_id", blk).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(done_i).alias("_dones"),
        F.max(F.when(F.col("done"), F.col("_rn"))).alias("_blk_last_done"),
        F.min_by("state", "t").alias("_first_state"),
        F.min_by("obs", "t").alias("_first_obs"))
    wb = Window.partitionBy("run_id").orderBy(blk)
    wbb = wb.rowsBetween(Window.unboundedPreceding, -1)
    blocks = (blocks
              .withColumn("_rows_before", F.coalesce(F.sum("_n").over(wbb), F.lit(0)))
              .withColumn("_dones_before", F.coalesce(F.sum("_dones").over(wbb), F.lit(0)))
              .withColumn("_next_blk", F.lead(blk).over(wb))
              .withColumn("_next_first_state", F.lead("_first_state").over(wb))
              .withColumn("_next_first_obs", F.lead("_first_obs").over(wb)))
    blocks = blocks.withColumn(
        "_prev_last_done",
        F.max(F.col("_rows_before") + F.col("_blk_last_done")).over(wbb))
    blocks = blocks.select("run_id", blk, "_rows_before", "_dones_before", "_next_blk",
                           "_next_first_state", "_next_first_obs", "_prev_last_done")

    j = s.join(blocks, ["run_id", blk])
    position = F.col("_rows_before") + F.col("_rn")
    last_done = F.coalesce(F.col("_rows_before") + F.col("_last_done_rn"),
                           F.col("_prev_last_done"), F.lit(-1))
    has_next_blk = F.col("_next_blk").isNotNull()
    next_state = (F.when(F.col("_has_next"), F.col("_next_state_in"))
                   .when(has_next_blk, F.col("_next_first_state"))
                   .otherwise(F.col("state")))
    next_obs = (F.when(F.col("_has_next"), F.col("_next_obs_in"))
                 .when(has_next_blk, F.col("_next_first_obs"))
                 .otherwise(F.col("obs")))
    return j.select(
        "run_id", "t", "env", "policy_id",
        (F.col("_dones_before") + F.col("_done_before")).cast("long").alias("episode"),
        (position - last_done - 1).cast("long").alias("step"),
        position.cast("long").alias("position"),
        "state", "obs", "action", "action_prob", "reward",
        F.when(F.col("env") == "lake", next_state).cast("int").alias("next_state"),
        F.when(F.col("env") == "pole", next_obs).alias("next_obs"),
        "done")


def truncate_episodes(transitions: DataFrame, max_steps: dict[str, int] | None = None
                      ) -> DataFrame:
    """Keep rows with step below their environment's cap; ``done`` is unchanged."""
    caps = dict(MAX_STEPS, **(max_steps or {}))
    cap = F.lit(None).cast("long")
    for env, n in caps.items():
        cap = F.when(F.col("env") == env, F.lit(n)).otherwise(cap)
    return transitions.filter(F.col("step") < cap)


def episode_summary(transitions: DataFrame) -> DataFrame:
    """One row per (run, episode): reward total, length, completion, t range."""
    return (transitions.groupBy("run_id", "episode").agg(
        F.first("env").alias("env"),
        F.sum("reward").alias("total_reward"),
        F.count(F.lit(1)).alias("steps"),
        F.bool_or("done").alias("finished"),
        F.min("t").alias("first_t"),
        F.max("t").alias("last_t")))


def mean_episode_reward(episodes: DataFrame) -> DataFrame:
    """Per run: episode count, summed and mean episode reward."""
    return (episodes.groupBy("run_id").agg(
        F.first("env").alias("env"),
        F.count(F.lit(1)).alias("episodes"),
        F.sum("total_reward").alias("total_reward"))
        .withColumn("mean_reward", F.col("total_reward") / F.col("episodes")))


def start_state_counts(transitions: DataFrame, env: str = "lake") -> DataFrame:
    """How many episodes start in each state (later visits are not counted)."""
    return (transitions.filter((F.col("env") == env) & (F.col("step") == 0))
            .groupBy("state").agg(F.count(F.lit(1)).alias("starts")))


def episode_batch_reward(episodes: DataFrame, size: int = 5) -> DataFrame:
    """Sum and mean reward per block of ``size`` consecutive episodes of a run."""
    return (episodes.withColumn("block", F.floor(F.col("episode") / F.lit(size)).cast("long"))
            .groupBy("run_id", "block").agg(
                F.count(F.lit(1)).alias("episodes"),
                F.sum("total_reward").alias("total_reward"))
            .withColumn("mean_reward", F.col("total_reward") / F.col("episodes")))


def first_solved_batch(batches: DataFrame, threshold: float = 200.0) -> DataFrame:
    """Per run, the first block whose mean reward is strictly above ``threshold``."""
    solved = F.col("mean_reward") > F.lit(float(threshold))
    return batches.groupBy("run_id").agg(
        F.min(F.when(solved, F.col("block"))).alias("solved_block"),
        F.min_by(F.col("mean_reward"),
                 F.when(solved, F.col("block"))).alias("_mean_any"),
        F.max(solved.cast("int")).alias("_any")).select(
        "run_id", "solved_block",
        F.when(F.col("_any") == 1, F.col("_mean_any")).alias("solved_mean"))


def discounted_return(transitions: DataFrame, gamma: float = 0.99) -> DataFrame:
    """G[step] = reward + gamma * G[step + 1] within each episode."""
    return linear_recurrence(transitions, ["run_id", "episode"], "step", "reward", gamma,
                             "discounted_return", reverse=True)


def standardize_in_group(df: DataFrame, col: str, keys: list[str], out: str) -> DataFrame:
    """Population z-score of ``col`` within ``keys``; 0 when the deviation is 0.

    Mean and deviation come from a hash aggregation joined back, so a large
    group is combined map-side instead of being windowed in one task.
    """
    stats = df.groupBy(*keys).agg(F.avg(col).alias("_z_mean"),
                                  F.stddev_pop(col).alias("_z_sd"))
    return (df.join(stats, keys)
              .withColumn(out, F.when(F.col("_z_sd") > 0,
                                      (F.col(col) - F.col("_z_mean")) / F.col("_z_sd"))
                          .otherwise(F.lit(0.0)))
              .drop("_z_mean", "_z_sd"))


def standardized_returns(transitions: DataFrame, gamma: float = 0.99,
                         materialize_returns: bool = False) -> DataFrame:
    """Discounted returns z-scored within each episode (policy-gradient advantages).

    The returns feed both the per-episode statistics and the rows they are
    joined back to; ``materialize_returns`` checkpoints them first so they
    are computed once.
    """
    returns = discounted_return(transitions, gamma)
    if materialize_returns:
        returns = materialize(returns)
    return standardize_in_group(returns, "discounted_return", ["run_id", "episode"],
                                "advantage")


def best_rolling_reward(episodes: DataFrame, n: int = 100) -> DataFrame:
    """Per run with at least n episodes: the best sum over n consecutive episodes.

    Window sums are differences of running totals: P[i] - P[i - n], with
    the running totals computed block-wise and P[i - n] found by an
    equi-join on (run, episode + n).
    """
    p = prefix_sums(episodes.select("run_id", "episode", "total_reward"),
                    ["run_id"], "episode", {"_p": "total_reward"})
    prev = p.select("run_id", (F.col("episode") + F.lit(n)).alias("episode"),
                    F.col("_p").alias("_p_prev"))
    wins = (p.filter(F.col("episode") >= n - 1)
              .join(prev, ["run_id", "episode"], "left")
              .withColumn("_sum", F.col("_p") - F.coalesce(F.col("_p_prev"), F.lit(0.0))))
    return (wins.groupBy("run_id").agg(F.max("_sum").alias("best_sum"))
                .withColumn("best_mean", F.col("best_sum") / F.lit(float(n))))


def cumulative_success(episodes: DataFrame, every: int = 100) -> DataFrame:
    """100 * mean episode reward over episodes 0..i, at i = 0, every, 2*every, ..."""
    p = prefix_sums(episodes.select("run_id", "episode", "total_reward"),
                    ["run_id"], "episode", {"_p": "total_reward"})
    return (p.filter(F.col("episode") % F.lit(every) == 0)
             .select("run_id", "episode",
                     (F.lit(100.0) * F.col("_p") / (F.col("episode") + F.lit(1)))
                     .alias("success_pct")))


def trailing_mean_report(episodes: DataFrame, n: int = 100) -> DataFrame:
    """At i = n, 2n, ... (below the episode count): trailing means over episodes
    i-n+1..i and total steps over 0..i."""
    p = prefix_sums(episodes.select("run_id", "episode", "total_reward", "steps"),
                    ["run_id"], "episode", {"_pr": "total_reward", "_ps": "steps"})
    marks = p.filter((F.col("episode") % F.lit(n) == 0) | (F.col("episode") == 0))
    prev = marks.select("run_id", (F.col("episode") + F.lit(n)).alias("episode"),
                        F.col("_pr").alias("_pr_prev"), F.col("_ps").alias("_ps_prev"))
    return (marks.filter(F.col("episode") >= n)
                 .join(prev, ["run_id", "episode"])
                 .select("run_id", "episode",
                         ((F.col("_pr") - F.col("_pr_prev")) / F.lit(float(n)))
                         .alias("mean_reward"),
                         ((F.col("_ps") - F.col("_ps_prev")) / F.lit(float(n)))
                         .alias("mean_steps"),
                         F.col("_ps").cast("long").alias("total_steps")))


def ema_batch_reward(batches: DataFrame, alpha: float = 0.01) -> DataFrame:
    """m[0] = x[0]; m[k] = (1 - alpha) m[k-1] + alpha x[k] over blocks of a run."""
    x = batches.select("run_id", "block", "mean_reward").withColumn(
        "_x", F.when(F.col("block") == 0, F.col("mean_reward"))
               .otherwise(F.lit(float(alpha)) * F.col("mean_reward")))
    return (linear_recurrence(x, ["run_id"], "block", "_x", 1.0 - alpha, "ema_reward")
            .select("run_id", "block", "ema_reward"))


def episode_reward_quantiles(episodes: DataFrame, qs=(0.5, 0.9, 0.99),
                             accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of episode reward and length per environment."""
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    agg = episodes.groupBy("env").agg(
        F.percentile_approx("total_reward", qarr, accuracy).alias("_r"),
        F.percentile_approx(F.col("steps").cast("double"), qarr, accuracy).alias("_s"))
    z = agg.select("env", F.posexplode(qarr).alias("_i", "q"), "_r", "_s")
    return z.select("env", "q",
                    F.element_at("_r", F.col("_i") + 1).alias("reward_quantile"),
                    F.element_at("_s", F.col("_i") + 1).alias("steps_quantile"))


def state_action_visit_counts(transitions: DataFrame, env: str = "lake") -> DataFrame:
    """Per (state, action): visits, distinct episodes containing it, mean reward."""
    lake = transitions.filter(F.col("env") == env)
    per_episode = lake.groupBy("state", "action", "run_id", "episode").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("reward").alias("_r"))
    return per_episode.groupBy("state", "action").agg(
        F.sum("_n").alias("visits"),
        F.count(F.lit(1)).alias("episodes_with"),
        (F.sum("_r") / F.sum("_n")).alias("mean_reward"))


def _utc_day(time: str) -> Column:
    """Whole days since 1970 in UTC, whatever the session's time zone."""
    micros = F.unix_micros(time)
    return F.floor((micros - F.pmod(micros, F.lit(DAY_MICROS))) / F.lit(DAY_MICROS)).cast("int")


def reward_restatement_report(raw_steps: DataFrame) -> DataFrame:
    """Each run's daily steps and reward as first known at the day's end, and as they stand now.

    A record speaks for its step at the end of the day (UTC) it was logged on if it
    had arrived by then and its successor had not; the last record speaks for it now.
    So each step's few versions are looked at once, whatever the number of days.
    Copies of a record are dropped first, where they are still spread over all tasks.
    """
    records = raw_steps.select("run_id", "t", "ingested_at", "step_id", "reward", _utc_day("logged_at").alias("_day"),
                               reason_column().isNull().alias("_valid"))
    records = records.dropDuplicates(["run_id", "t", "ingested_at", "step_id"])
    versions = Window.partitionBy("run_id", "t").orderBy("ingested_at", "step_id")
    day_end = (F.col("_day").cast("long") + 1) * F.lit(DAY_MICROS)
    arrived = F.unix_micros("ingested_at") < day_end
    last = F.lead(F.lit(True)).over(versions).isNull()
    replaced_in_time = F.coalesce(F.lead(F.unix_micros("ingested_at")).over(versions) < day_end, F.lit(False))
    spoken = (records.withColumn("_first", arrived & ~replaced_in_time).withColumn("_final", last)
              .filter(F.col("_valid") & F.col("_day").isNotNull() & (F.col("_first") | F.col("_final"))))

    def total(state: str) -> Column:
        return F.sum(F.when(F.col(state), F.col("reward")).otherwise(F.lit(0.0)))

    return (spoken.groupBy("run_id", F.date_from_unix_date("_day").alias("day"))
            .agg(F.count_if("_first").alias("first_steps"), total("_first").alias("first_reward"),
                 F.count_if("_final").alias("final_steps"), total("_final").alias("final_reward")))


def late_arrival_report(raw_steps: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per UTC day of step time: delivered records, late ones, worst delay."""
    delay = (F.unix_micros("ingested_at") - F.unix_micros("logged_at")) / F.lit(1e6)
    return (raw_steps.select(F.date_from_unix_date(_utc_day("logged_at")).alias("day"), delay.alias("_d"))
            .groupBy("day").agg(
                F.count(F.lit(1)).alias("records"),
                F.count(F.when(F.col("_d") > late_after_seconds, 1)).alias("late_records"),
                F.max("_d").alias("max_delay_seconds"))
            .withColumn("late_share", F.col("late_records") / F.col("records"))
            .select("day", "records", "late_records", "late_share", "max_delay_seconds"))
