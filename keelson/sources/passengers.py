"""Passenger manifests: current versions, validation and quarantine.

Both manifests (labelled ``passenger_train`` and unlabelled
``passenger_test``) carry repeated deliveries and later versions of a
passenger.  The current version is the latest ``updated_at``.  A current
row is invalid when a field the models need is missing or unparseable;
invalid rows go to a quarantine table with the first rule they break, so
every (source, passenger) ends up in exactly one of the two outputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.sources.tables import read_table, write_table
from keelson.sources.versions import latest_version

# A plain decimal: digits, optionally a point and more digits.
PLAIN_DECIMAL = r"^[0-9]+(\.[0-9]+)?$"

# Validation rules in the order they are checked; the first failing one is the reason.
RULE_ORDER = ["pclass", "sibsp", "parch", "survived", "age", "fare"]

CLEAN_COLUMNS = ["passenger_id", "source", "survived", "pclass", "name", "sex", "age",
                 "sibsp", "parch", "fare", "embarked", "updated_at"]


def _trimmed(c: str) -> Column:
    return F.regexp_replace(F.col(c), r"^\s+|\s+$", "")


def _bad_number(c: str) -> Column:
    t = _trimmed(c)
    return t.isNotNull() & (t != "") & ~t.rlike(PLAIN_DECIMAL)


def _to_number(c: str) -> Column:
    t = _trimmed(c)
    return F.when(t.isNull() | (t == ""), F.lit(None).cast("double")).otherwise(
        t.try_cast("double"))


def current_passengers(df: DataFrame) -> DataFrame:
    """One row per passenger_id: the version with the latest updated_at."""
    return latest_version(df, ["passenger_id"], ["updated_at"])


def with_reason(current: DataFrame, labelled: bool) -> DataFrame:
    """Adds ``reason``: the first broken rule, or null for a valid row."""
    checks = [
        ("pclass", F.col("pclass").isNull() | ~F.col("pclass").isin(1, 2, 3)),
        ("sibsp", F.col("sibsp").isNull()),
        ("parch", F.col("parch").isNull()),
        ("survived", F.col("survived").isNull() if labelled else F.lit(False)),
        ("age", _bad_number("age")),
        ("fare", _bad_number("fare")),
    ]
    reason = F.lit(None).cast("string")
    for name, failed in reversed(checks):
        reason = F.when(failed, F.lit(name)).otherwise(reason)
    return current.withColumn("reason", reason)


def _checked(spark: SparkSession, data_dir: str) -> DataFrame:
    train = read_table(spark, data_dir, "passenger_train")
    test = read_table(spark, data_dir, "passenger_test").withColumn(
        "survived", F.lit(None).cast("int"))
    parts = []
    for source, df, labelled in (("train", train, True), ("test", test, False)):
        cur = current_passengers(df.select(
            "passenger_id", "survived", "pclass", "name", "sex", "age", "sibsp", "parch",
            "fare", "embarked", "updated_at"))
        parts.append(with_reason(cur, labelled).withColumn("source", F.lit(source)))
    return parts[0].unionByName(parts[1])


def valid_passengers(checked: DataFrame) -> DataFrame:
    return (checked.filter(F.col("reason").isNull())
                   .withColumn("age", _to_number("age"))
                   .withColumn("fare", _to_number("fare"))
                   .select(*CLEAN_COLUMNS))


def invalid_passengers(checked: DataFrame) -> DataFrame:
    return (checked.filter(F.col("reason").isNotNull())
                   .select("source", "passenger_id", "updated_at", "reason"))


def passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid current passengers of both manifests (lazy, nothing written)."""
    return valid_passengers(_checked(spark, data_dir))


def passenger_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current passenger rows that fail validation, with the first broken rule."""
    return invalid_passengers(_checked(spark, data_dir))


# The table that ``ingest_passengers`` writes; named, since an empty one holds no file to read it from.
STORED_COLUMNS = ("passenger_id long, survived int, pclass int, name string, sex string, age string, sibsp int, parch int, "
                  "fare string, embarked string, updated_at timestamp, reason string, source string, quarantined boolean")


def ingest_passengers(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the checked current passengers once; return the valid ones.

    The current rows of both manifests are written in a single pass,
    partitioned by a ``quarantined`` flag: ``passengers/quarantined=false``
    holds the valid rows and ``passengers/quarantined=true`` the quarantine
    (with ``reason``).  Readers prune to their partition.
    """
    path = f"{out_dir}/passengers"
    checked = _checked(spark, data_dir).withColumn("quarantined", F.col("reason").isNotNull())
    write_table(checked, path, partition_by=["quarantined"])
    return valid_passengers(spark.read.schema(STORED_COLUMNS).parquet(path).filter(~F.col("quarantined")))


def quarantined_passengers(spark: SparkSession, out_dir: str) -> DataFrame:
    """The quarantine written by ``ingest_passengers``."""
    return invalid_passengers(
        spark.read.schema(STORED_COLUMNS).parquet(f"{out_dir}/passengers").filter(F.col("quarantined")))


def train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid current labelled passengers."""
    return passengers(spark, data_dir).filter(F.col("source") == "train")


def labelled_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current training-manifest rows with a label (no other validation)."""
    raw = read_table(spark, data_dir, "passenger_train")
    return current_passengers(raw).filter(F.col("survived").isNotNull())
