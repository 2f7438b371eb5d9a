"""Continuous ingest of the step log, with per-run views kept current.

A file stream of step-log records (Parquet, in arrival order) feeds
``foreachBatch``.  Each micro-batch:

1. reduces its records to the latest version per (run_id, t), with the
   validation reason, and appends them to ``versions/batch_id=N``,
   partitioned by a hash bucket of run_id so that later batches read only
   the buckets of the runs they touch.  Nothing
   is ever overwritten or deleted: a batch replayed after a failure appends
   the same rows again, and every reader drops such exact copies;
2. for the runs the batch touched, recomputes the derived per-run views
   from all stored versions of those runs (a late record can renumber a
   run's episodes or change its Q-table from that step on) and writes them
   to ``<view>/batch_id=N``.

Readers merge: the clean step table is the latest version per (run_id, t)
over all batches (a correction that arrives later wins, a re-delivery
changes nothing), and a run's view is the one written by the newest batch
that touched the run.  Stream progress lives in the checkpoint folder, so
a stopped job resumes where it left off.

Both views keep per-run state.  Q-tables (``qstate/batch_id=N``) keep the
table before the run's last known step and that pending step; episodes
(``epstate/batch_id=N``) keep the last clean step, where the open episode
starts, the count of finished episodes and the batch of the last refold.
When a batch only adds steps after a run's state, the run resumes: only its
recent steps are de-duplicated and folded, and new finished episodes are
appended.  Otherwise the run is refolded from its first step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators import episodes, values
from keelson.operators.sizing import broadcast_if_small
from keelson.sources import step_log
from keelson.session import path_exists
from keelson.sources.versions import latest_version

VIEWS = ("episodes", "qtables")
# Stored versions are partitioned into this many buckets of runs.
RUN_BUCKETS = 256


def run_bucket():
    """The storage bucket of a run: a hash of run_id, stable across batches."""
    return F.pmod(F.xxhash64("run_id"), F.lit(RUN_BUCKETS)).cast("int")


def current_winners(versions: DataFrame) -> DataFrame:
    """Latest record per (run_id, t) over every stored batch, with its reason."""
    cols = [*step_log.CLEAN_COLUMNS, "reason"]
    return latest_version(versions.select(*cols), ["run_id", "t"], ["ingested_at", "step_id"])


def clean_table(spark: SparkSession, store: str) -> DataFrame:
    """The clean step table as of the last committed micro-batch."""
    return step_log.clean_steps_from(current_winners(spark.read.parquet(f"{store}/versions")))


def quarantine_table(spark: SparkSession, store: str) -> DataFrame:
    return step_log.rejected_steps_from(current_winners(spark.read.parquet(f"{store}/versions")))


def latest_view(spark: SparkSession, store: str, view: str) -> DataFrame:
    """Each run's rows from the newest batch that recomputed that run.

    The newest batch is taken from the per-batch list of touched runs, so a
    run whose recomputed view became empty does not fall back to stale rows.
    """
    df = spark.read.parquet(f"{store}/{view}").dropDuplicates()
    touched = spark.read.parquet(f"{store}/touched")
    newest = touched.groupBy("run_id").agg(F.max("batch_id").alias("batch_id"))
    return df.join(newest, ["run_id", "batch_id"], "left_semi").drop("batch_id")


# What episodes are summed up from.  Only these columns of the stored versions are shuffled.
EPISODE_INPUTS = ["run_id", "t", "step_id", "ingested_at", "env", "reward", "done", "reason"]
EPISODE_COLUMNS = ["run_id", "episode", "env", "total_reward", "steps", "first_t", "last_t"]


def _touched_by(spark: SparkSession, store: str, batch_id: int) -> DataFrame:
    """The runs of one batch: few enough, as a rule, to spare the stored versions a shuffle."""
    return spark.read.parquet(f"{store}/touched/batch_id={batch_id}").select("run_id")


def _saved_episode_states(spark: SparkSession, store: str, batch_id: int) -> DataFrame | None:
    if not path_exists(spark, f"{store}/epstate"):
        return None
    touched = (spark.read.parquet(f"{store}/touched").filter(F.col("batch_id") < batch_id)
               .groupBy("run_id").agg(F.max("batch_id").alias("batch_id")))
    return (spark.read.parquet(f"{store}/epstate")
            .join(touched, ["run_id", "batch_id"], "left_semi").drop("batch_id")
            .dropDuplicates(["run_id"]))


def _episodes_of(versions: DataFrame) -> DataFrame:
    """The episodes of stored versions, finished or not."""
    winners = latest_version(versions.select(*EPISODE_INPUTS), ["run_id", "t"], ["ingested_at", "step_id"])
    unused = {field.name: F.lit(None).cast(field.dataType) for field in step_log.STEP_LOG_SCHEMA if field.name not in EPISODE_INPUTS}
    return episodes.episode_summary(episodes.build_transitions(step_log.clean_steps_from(winners.withColumns(unused))))


def _refresh_episodes(spark: SparkSession, store: str, batch_id: int, batch_winners: DataFrame,
                      stored: DataFrame) -> None:
    """Write the touched runs' newly finished episodes and their episode state.

    Finished episodes before a run's open (unfinished) episode cannot change
    while new records only arrive after the run's last clean step, so such a
    run resumes: only its steps from the open episode on are de-duplicated
    and numbered, offset by its count of finished episodes, and the new
    finished episodes are appended.  A record at or before the last clean
    step refolds the run and restarts its view at this batch (``base``).
    """
    saved = _saved_episode_states(spark, store, batch_id)
    versions = stored
    resume = None
    if saved is not None:
        first_new = batch_winners.groupBy("run_id").agg(F.min("t").alias("_first_t"))
        resume = (saved.join(first_new, "run_id")
                  .filter(F.col("_first_t") > F.col("t_last"))
                  .select("run_id", "t_last", "t_from", "done_count", "base"))
        small = broadcast_if_small(resume.select("run_id", "t_from"), bound=_touched_by(spark, store, batch_id))
        versions = (stored.join(small, "run_id", "left")
                    .filter(F.col("t_from").isNull() | (F.col("t") >= F.col("t_from")))
                    .drop("t_from"))
    ep = _episodes_of(versions)
    if resume is not None:
        ep = (ep.join(resume.select("run_id", "done_count"), "run_id", "left")
              .withColumn("episode", F.col("episode") + F.coalesce("done_count", F.lit(0)))
              .drop("done_count"))
    ep = ep.persist()
    try:
        (ep.filter(F.col("finished")).select(*EPISODE_COLUMNS).write.mode("append")
         .parquet(f"{store}/episodes/batch_id={batch_id}"))
        per_run = ep.groupBy("run_id").agg(
            F.max("last_t").alias("t_last"),
            F.count(F.when(F.col("finished"), 1)).alias("_new_done"),
            F.min(F.when(~F.col("finished"), F.col("first_t"))).alias("_open_from"),
            F.max("last_t").alias("_max_t"))
        old = (resume.select("run_id", F.col("done_count").alias("_old_done"), "base")
               if resume is not None else None)
        state = per_run
        if old is not None:
            state = state.join(old, "run_id", "left")
        else:
            state = (state.withColumn("_old_done", F.lit(None).cast("long"))
                     .withColumn("base", F.lit(None).cast("long")))
        # The next resume starts at the open episode, or after the last step when none is open.
        state = state.select(
            "run_id", "t_last",
            F.coalesce("_open_from", F.col("_max_t") + F.lit(1)).alias("t_from"),
            (F.coalesce("_old_done", F.lit(0)) + F.col("_new_done")).alias("done_count"),
            F.coalesce("base", F.lit(batch_id).cast("long")).alias("base"))
        if resume is not None:
            # Resumed runs with no step left to fold keep their state unchanged.
            idle = resume.join(per_run.select("run_id"), "run_id", "left_anti").select(
                "run_id", "t_last", "t_from", "done_count", "base")
            state = state.unionByName(idle)
        state.write.mode("append").parquet(f"{store}/epstate/batch_id={batch_id}")
    finally:
        ep.unpersist()


def _saved_states(spark: SparkSession, store: str, batch_id: int) -> DataFrame | None:
    """Each run's Q-learning state from the newest earlier batch that touched it."""
    if not path_exists(spark, f"{store}/qstate"):
        return None
    touched = (spark.read.parquet(f"{store}/touched").filter(F.col("batch_id") < batch_id)
               .groupBy("run_id").agg(F.max("batch_id").alias("batch_id")))
    return (spark.read.parquet(f"{store}/qstate")
            .join(touched, ["run_id", "batch_id"], "left_semi").drop("batch_id")
            .dropDuplicates(["run_id"]))


def _refresh_qtables(spark: SparkSession, store: str, batch_id: int, batch_winners: DataFrame,
                     stored: DataFrame) -> None:
    """Advance each touched run's Q-learning state and rewrite its table.

    A run whose new records all lie after its saved frontier step resumes
    from the saved table and folds only the steps from the frontier on (the
    frontier filter is applied to the stored versions before they are
    de-duplicated, so only those steps are shuffled); a record at or before
    the frontier (late, corrected or re-delivered) refolds the run from its
    first step.
    """
    saved = _saved_states(spark, store, batch_id)
    versions = stored
    resume = None
    if saved is not None:
        first_new = batch_winners.groupBy("run_id").agg(F.min("t").alias("_first_t"))
        resume = (saved.join(first_new, "run_id")
                  .filter(F.col("_first_t") > F.col("t_next"))
                  .select("run_id", "t_next", "q", "touched"))
        small = broadcast_if_small(resume.select("run_id", "t_next"), bound=_touched_by(spark, store, batch_id))
        versions = (stored.join(small, "run_id", "left")
                    .filter(F.col("t_next").isNull() | (F.col("t") >= F.col("t_next")))
                    .drop("t_next"))
    rows = step_log.clean_steps_from(current_winners(versions))
    states = values.q_learning_states(rows, resume)
    states.write.mode("append").parquet(f"{store}/qstate/batch_id={batch_id}")
    table = values.q_table_from_states(
        spark.read.parquet(f"{store}/qstate/batch_id={batch_id}").dropDuplicates(["run_id"]))
    table.write.mode("append").parquet(f"{store}/qtables/batch_id={batch_id}")


def make_batch_handler(store: str, views: tuple[str, ...] = ()):
    """The ``foreachBatch`` function that upserts a micro-batch and refreshes views."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        winners = step_log.winning_records(batch).withColumn("run_bucket", run_bucket())
        (winners.write.mode("append").partitionBy("run_bucket")
         .parquet(f"{store}/versions/batch_id={batch_id}"))
        if not views:
            return
        touched = spark.read.parquet(f"{store}/versions/batch_id={batch_id}").select(
            "run_id", "run_bucket").distinct()
        touched.select("run_id").write.mode("append").parquet(
            f"{store}/touched/batch_id={batch_id}")
        # At most RUN_BUCKETS ids: filtering the partition column on them prunes the
        # scan of stored versions to the touched buckets.
        buckets = [r[0] for r in touched.select("run_bucket").distinct().collect()]
        stored = (spark.read.parquet(f"{store}/versions")
                  .filter(F.col("run_bucket").isin(buckets)))
        runs = stored.join(broadcast_if_small(_touched_by(spark, store, batch_id)), "run_id", "left_semi")
        batch_winners = spark.read.parquet(f"{store}/versions/batch_id={batch_id}")
        if "episodes" in views:
            _refresh_episodes(spark, store, batch_id, batch_winners, runs)
        if "qtables" in views:
            _refresh_qtables(spark, store, batch_id, batch_winners, runs)
    return handle


def run_step_stream(spark: SparkSession, source_dir: str, store: str, checkpoint: str,
                    views: tuple[str, ...] = (), files_per_batch: int = 1) -> int:
    """Process every file now in ``source_dir`` (several micro-batches), then stop.

    Returns the number of micro-batches this call committed.  Calling again
    with the same ``store`` and ``checkpoint`` resumes after the last
    committed batch.
    """
    stream = (spark.readStream.schema(step_log.STEP_LOG_SCHEMA)
              .option("maxFilesPerTrigger", files_per_batch)
              .parquet(source_dir))
    query = (stream.writeStream.foreachBatch(make_batch_handler(store, views))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return len(query.recentProgress)


def finished_episodes(spark: SparkSession, store: str) -> DataFrame:
    """Each run's finished episodes: everything written since its last refold."""
    touched = (spark.read.parquet(f"{store}/touched").groupBy("run_id")
               .agg(F.max("batch_id").alias("batch_id")))
    state = (spark.read.parquet(f"{store}/epstate")
             .join(touched, ["run_id", "batch_id"], "left_semi")
             .select("run_id", "base").dropDuplicates(["run_id"]))
    eps = spark.read.parquet(f"{store}/episodes").dropDuplicates()
    return (eps.join(state, "run_id")
            .filter(F.col("batch_id") >= F.col("base"))
            .select(*EPISODE_COLUMNS))


def qtables(spark: SparkSession, store: str) -> DataFrame:
    return latest_view(spark, store, "qtables")
