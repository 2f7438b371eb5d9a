"""The agent step log: de-duplication, corrections, validation, quarantine.

The logger delivers each environment step as a record; some records are
delivered twice (same ``step_id``), some steps are corrected later (a new
record for the same ``(run_id, t)`` with a later ``ingested_at``), and some
arrive late.  The true step is the record with the latest ``ingested_at``
(ties: larger ``step_id``).  A winning record that breaks a rule is
quarantined with its reason; an older valid version does not stand in for
it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.sources.tables import read_table, write_table
from keelson.sources.versions import latest_version

STEP_LOG_SCHEMA = T.StructType([
    T.StructField("step_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("env", T.StringType()),
    T.StructField("policy_id", T.LongType()),
    T.StructField("t", T.LongType()),
    T.StructField("state", T.IntegerType()),
    T.StructField("obs", T.ArrayType(T.DoubleType())),
    T.StructField("action", T.IntegerType()),
    T.StructField("action_prob", T.DoubleType()),
    T.StructField("reward", T.DoubleType()),
    T.StructField("done", T.BooleanType()),
    T.StructField("logged_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("info", T.StringType()),
])

CLEAN_COLUMNS = ["step_id", "run_id", "env", "policy_id", "t", "state", "obs", "action",
                 "action_prob", "reward", "done", "logged_at", "ingested_at"]

# The table that ``ingest_step_log`` writes; named, since an empty one holds no file to read it from.
STORED_COLUMNS = ("run_id long, t long, step_id long, env string, policy_id long, state int, obs array<double>, action int, "
                  "action_prob double, reward double, done boolean, logged_at timestamp, ingested_at timestamp, reason string, "
                  "quarantined boolean")

# Number of actions of each environment: lake 0–3, pole 0–1.
N_ACTIONS = {"lake": 4, "pole": 2}
# Lake states are 0–15; pole observations have 4 values.
LAKE_STATES = 16
POLE_OBS_WIDTH = 4

# Validation rules in the order they are checked.
RULE_ORDER = ["reward", "action", "state", "obs"]


def n_actions(env: Column) -> Column:
    """Number of actions of the row's environment (null for an unknown one)."""
    expr = F.lit(None).cast("int")
    for name, n in N_ACTIONS.items():
        expr = F.when(env == name, F.lit(n)).otherwise(expr)
    return expr


def reason_column() -> Column:
    """The first validation rule a step record breaks, or null."""
    env = F.col("env")
    bad_reward = F.col("reward").isNull()
    bad_action = (F.col("action").isNull() | (F.col("action") < 0)
                  | F.coalesce(F.col("action") >= n_actions(env), F.lit(True)))
    bad_state = (env == "lake") & (F.col("state").isNull() | (F.col("state") < 0)
                                   | (F.col("state") >= LAKE_STATES))
    bad_obs = (env == "pole") & (
        F.col("obs").isNull()
        | (F.size("obs") != POLE_OBS_WIDTH)
        | F.exists("obs", lambda x: F.isnan(x)))
    reason = F.lit(None).cast("string")
    for name, failed in reversed([("reward", bad_reward), ("action", bad_action),
                                  ("state", bad_state), ("obs", bad_obs)]):
        reason = F.when(F.coalesce(failed, F.lit(False)), F.lit(name)).otherwise(reason)
    return reason


def winning_records(raw: DataFrame) -> DataFrame:
    """One record per (run_id, t): the latest arrival, with its ``reason``."""
    latest = latest_version(raw.select(*CLEAN_COLUMNS), ["run_id", "t"],
                            ["ingested_at", "step_id"])
    return latest.withColumn("reason", reason_column())


def clean_steps_from(winners: DataFrame) -> DataFrame:
    return winners.filter(F.col("reason").isNull()).select(*CLEAN_COLUMNS)


def rejected_steps_from(winners: DataFrame) -> DataFrame:
    return (winners.filter(F.col("reason").isNotNull())
                   .select("run_id", "t", "step_id", "env", "reason"))


def clean_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid winning step records of a data folder (lazy, nothing written)."""
    return clean_steps_from(winning_records(read_table(spark, data_dir, "step_log")))


def rejected_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winning step records that fail validation, with the first broken rule."""
    return rejected_steps_from(winning_records(read_table(spark, data_dir, "step_log")))


def ingest_step_log(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the checked step table once; return its clean part.

    Winning records are written in a single pass, partitioned by a
    ``quarantined`` flag: ``steps/quarantined=false`` is the clean step
    table and ``steps/quarantined=true`` the quarantine (with ``reason``).
    Readers of either table prune to their partition.
    """
    path = f"{out_dir}/steps"
    checked = winning_records(read_table(spark, data_dir, "step_log"))
    write_table(checked.withColumn("quarantined", F.col("reason").isNotNull()), path,
                partition_by=["quarantined"])
    return clean_table(spark, out_dir)


def clean_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The clean step table written by ``ingest_step_log``."""
    return (spark.read.schema(STORED_COLUMNS).parquet(f"{out_dir}/steps").filter(~F.col("quarantined"))
            .select(*CLEAN_COLUMNS))


def quarantine_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The quarantined step records written by ``ingest_step_log``."""
    return rejected_steps_from(
        spark.read.schema(STORED_COLUMNS).parquet(f"{out_dir}/steps").filter(F.col("quarantined")))
