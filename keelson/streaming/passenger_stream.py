"""Scoring passengers as their records arrive, with a stored model.

Each micro-batch keeps the latest version of each passenger, checks it and
appends it with its prediction to ``versions/batch_id=N`` of a store.  Invalid
versions are stored with the rule that they break instead.  Nothing is ever
changed or deleted: a batch that runs again after a failure appends the same
rows once more, and readers take one row for each passenger, that of the latest
version.  So a later version replaces an earlier prediction, or withdraws it if
it is invalid.  The model is loaded, never fitted, and one run uses one version.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.session import path_exists
from keelson.sources import params, passengers
from keelson.sources.versions import latest_version

RECORDS = ("passenger_id long, pclass int, name string, sex string, age string, sibsp int, parch int, ticket string, fare string, "
           "cabin string, embarked string, updated_at timestamp")
STORED = "passenger_id long, updated_at timestamp, reason string, survived int, batch_id long"


def _scorer(model: PipelineModel, store: str) -> Callable[[DataFrame, int], None]:
    def score(batch: DataFrame, batch_id: int) -> None:
        current = passengers.current_passengers(batch.withColumn("survived", F.lit(None).cast("int")))
        checked = passengers.with_reason(current, labelled=False).withColumn("source", F.lit("test"))
        scored = model.transform(passengers.valid_passengers(checked)).select(
            "passenger_id", "updated_at", F.lit(None).cast("string").alias("reason"), F.col("prediction").cast("int").alias("survived"))
        refused = passengers.invalid_passengers(checked).select("passenger_id", "updated_at", "reason", F.lit(None).cast("int").alias("survived"))
        scored.union(refused).write.mode("append").parquet(f"{store}/versions/batch_id={batch_id}")
    return score


def run_passenger_stream(spark: SparkSession, source_dir: str, models: str, store: str, checkpoint: str, files_per_batch: int = 1) -> int:
    """Score every file now in ``source_dir``, then stop; returns the number of micro-batches.

    Calling again with the same ``store`` and ``checkpoint`` goes on after the
    last complete batch.
    """
    model = params.load_model(spark, models)
    stream = spark.readStream.schema(RECORDS).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    query = (stream.writeStream.foreachBatch(_scorer(model, store)).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return len(query.recentProgress)


def _latest(spark: SparkSession, store: str) -> DataFrame:
    if not path_exists(spark, f"{store}/versions"):
        return spark.createDataFrame([], STORED)
    return latest_version(spark.read.schema(STORED).parquet(f"{store}/versions"), ["passenger_id"], ["updated_at"])


def predictions(spark: SparkSession, store: str) -> DataFrame:
    """The prediction for each passenger whose latest version so far is valid."""
    return _latest(spark, store).filter("reason is null").select("passenger_id", "survived", "updated_at")


def quarantine(spark: SparkSession, store: str) -> DataFrame:
    """The passengers whose latest version so far is invalid, and the first rule that it breaks."""
    return _latest(spark, store).filter("reason is not null").select("passenger_id", "updated_at", "reason")
