"""A lasting step table that deliveries are merged into.

The table lies in a folder that the caller names, cut into buckets of
neighbouring steps.  A delivery is compared with the stored versions of its own
steps, and only records that beat these are added, in a folder of their own.  So
a load writes no more than it was given, however large the table is.  A load
counts once its rows stand in ``loads/``, which happens last and at once: after a
failure the table is as before, and loading a delivery again changes nothing.
Nothing stored is changed or deleted: readers take the latest version of each
step.  One load runs at a time.

Both valid and quarantined winners are kept, since a later record has to beat
either.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from keelson.operators.sizing import broadcast_if_small
from keelson.session import path_exists
from keelson.sources import step_log
from keelson.sources.versions import latest_version

# Buckets of a new table.  A bucket is merged by one task, so a large table needs more.
BUCKETS = 64
# Neighbouring steps of a run that share a bucket.
STRETCH = 50_000

LOADS = "load long, bucket int, buckets int, folder string, stored_steps long"
STORED = step_log.STORED_COLUMNS + ", folder string, bucket int"


def _loads(spark: SparkSession, store: str) -> DataFrame:
    if not path_exists(spark, f"{store}/loads"):
        return spark.createDataFrame([], LOADS)
    return spark.read.schema(LOADS).parquet(f"{store}/loads")


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("run_id", F.expr(f"t div {STRETCH}")), F.lit(buckets)).cast("int")


def _versions(spark: SparkSession, store: str) -> DataFrame:
    """All records that complete loads added."""
    folders = _loads(spark, store).select("folder").distinct().collect()  # one for each load
    if not folders:
        return spark.createDataFrame([], STORED)
    return spark.read.schema(STORED).option("basePath", f"{store}/steps").parquet(*[f"{store}/steps/folder={row['folder']}" for row in folders])


def _winners(spark: SparkSession, store: str) -> DataFrame:
    return latest_version(_versions(spark, store).drop("folder", "bucket"), ["run_id", "t"], ["ingested_at", "step_id"])


def _stored_before(spark: SparkSession, store: str, new: DataFrame, touched: list[int]) -> DataFrame:
    """What is stored of the steps between the first and the last new one of each run, without their contents."""
    spans = new.groupBy("run_id").agg(F.min("t").alias("first"), F.max("t").alias("last"))
    old = _versions(spark, store).filter(F.col("bucket").isin(touched)).select("bucket", "run_id", "t", "step_id", "ingested_at", "quarantined")
    return old.join(broadcast_if_small(spans), "run_id").filter("t between first and last").drop("first", "last")


def clean_steps(spark: SparkSession, store: str) -> DataFrame:
    """The valid steps after the last complete load."""
    return _winners(spark, store).filter("not quarantined").select(*step_log.CLEAN_COLUMNS)


def rejected_steps(spark: SparkSession, store: str) -> DataFrame:
    """The quarantine after the last complete load, with the first rule that each step breaks."""
    return step_log.rejected_steps_from(_winners(spark, store).filter("quarantined"))


def load_delivery(spark: SparkSession, store: str, delivery: DataFrame, buckets: int = BUCKETS) -> dict[str, int]:
    """Merge raw records into the table and count what changed.

    ``buckets`` holds for a new table only.  An empty delivery changes nothing.
    """
    last = _loads(spark, store).orderBy(F.desc("load")).first()
    buckets, number, stored = (last["buckets"], last["load"] + 1, last["stored_steps"]) if last else (buckets, 1, 0)
    new = delivery.select(*step_log.CLEAN_COLUMNS, _bucket(buckets).alias("bucket"))
    touched = [row["bucket"] for row in new.select("bucket").distinct().collect()]
    if not touched:
        return {"records": 0, "inserted": 0, "replaced": 0, "removed": 0, "stored_steps": stored}

    both = new.withColumn("stored", F.lit(False)).unionByName(
        _stored_before(spark, store, new, touched).withColumn("stored", F.lit(True)), allowMissingColumns=True)
    keys = ["bucket", "run_id", "t"]
    others = [name for name in step_log.CLEAN_COLUMNS if name not in keys]
    order = F.struct("ingested_at", "step_id", "stored")  # a stored record beats its copies
    valid_before = F.max_by(F.expr("if(quarantined, null, step_id)"), F.when(F.col("stored"), order))
    merged = (both.repartition("bucket").groupBy(*keys)
              .agg(F.max_by(F.struct(*others, "stored"), order).alias("row"), F.count_if(~F.col("stored")).alias("delivered"), valid_before.alias("before"))
              .select(*keys, "row.*", "delivered", "before").withColumn("reason", step_log.reason_column()))
    changes, added, kept, known = Observation(), ~F.col("stored"), F.col("reason").isNull(), F.col("before").isNotNull()
    counted = merged.observe(changes, F.sum("delivered").alias("records"), F.count_if(added & kept & ~known).alias("inserted"),
                             F.count_if(added & kept & (F.col("before") != F.col("step_id"))).alias("replaced"), F.count_if(added & ~kept & known).alias("removed"))
    folder = uuid.uuid4().hex
    (counted.filter(added).drop("stored", "delivered", "before").withColumn("quarantined", ~kept)
     .write.partitionBy("bucket", "quarantined").parquet(f"{store}/steps/folder={folder}"))
    result = dict(changes.get)
    result["stored_steps"] = stored + result["inserted"] - result["removed"]
    rows = [(number, bucket, buckets, folder, result["stored_steps"]) for bucket in touched]
    spark.createDataFrame(rows, LOADS).coalesce(1).write.mode("append").parquet(f"{store}/loads")
    return result
