"""Survival models that outlive the job that fitted them.

A model is saved together with its encoding, so it takes clean passengers as
``passenger_ingest`` returns them.  It lies in a store that the caller names,
and every later job scores with it without training.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators import features as feat
from keelson.operators import metrics, splits
from keelson.operators.stages import MinibatchNetwork, PassengerEncoder
from keelson.plans import survival
from keelson.session import work_dir
from keelson.sources import csv_io, params, passengers

log = logging.getLogger(__name__)

CANDIDATES = {"forest": survival.forest, "svm": survival.linear_svm, "perceptron": survival.perceptron}
REPORT = "model string, holdout_rows long, mismatches long, error_rate double, chosen boolean"


def _labelled(clean: DataFrame) -> DataFrame:
    rows = clean.filter(F.col("source") == "train").withColumn("label", F.col("survived").cast("double"))
    return splits.random_split(rows, "passenger_id", seed=survival.SPLIT_SEED)


def score_with_stored_model(spark: SparkSession, clean: DataFrame, store: str, version: int | None = None) -> DataFrame:
    """passenger_id and survived for each clean passenger to score, by a model of the store."""
    scored = params.load_model(spark, store, version).transform(clean.filter(F.col("source") == "test"))
    return scored.select("passenger_id", F.col("prediction").cast("int").alias("survived"))


def store_forest(spark: SparkSession, data_dir: str, store: str) -> int:
    """Fit the survival forest on the 'train' part and save it as a new version."""
    fit = _labelled(passengers.passengers(spark, data_dir)).filter("split = 'train'")
    encoder = PassengerEncoder()
    return params.save_model(spark, store, PipelineModel([encoder, survival.fitted(survival.forest(), encoder.transform(fit))]))


def survival_model_selection_job(spark: SparkSession, data_dir: str, store: str | None = None, predictions: str | None = None) -> DataFrame:
    """Compare all survival models, then fit the best one anew on all labelled rows.

    The new model becomes the next version in ``store``, and its predictions for
    the test passengers a CSV folder, ``predictions``, which must not exist yet.
    Both default to the job's own folder.  Returns a row for each model and for
    the rule that females survive.  Without labelled passengers there is nothing
    to fit: no model is chosen, saved or used.
    """
    out = work_dir(spark, "survival_model_selection_job")
    clean = passengers.ingest_passengers(spark, data_dir, f"{out}/ingest")
    encoder = PassengerEncoder(encoding="one_hot")
    labelled = encoder.transform(survival.dealt_out(_labelled(clean))).select("passenger_id", "sex", "split", "label", "vec").persist()
    try:
        fit, hold = labelled.filter("split = 'train'"), labelled.filter("split = 'validation'")
        fitted = {} if fit.isEmpty() else {name: survival.fitted(make(), fit) for name, make in CANDIDATES.items()}
        scored = hold.select(F.lit("rule").alias("model"), "label", feat.rule_prediction().cast("double").alias("prediction"))
        for name, model in fitted.items():
            scored = scored.union(model.transform(hold).select(F.lit(name), "label", "prediction"))
        found = {row["model"]: row for row in scored.groupBy("model").agg(F.count("*").alias("rows"), F.count_if(F.expr("label <> prediction")).alias("wrong")).collect()}
        rates = {name: found[name]["wrong"] / found[name]["rows"] for name in found}
        best = min(fitted, key=lambda name: rates.get(name, 0.0), default=None)
        if best:
            model = PipelineModel([encoder, survival.fitted(CANDIDATES[best](), labelled)])
            version = params.save_model(spark, store or f"{out}/models", model)
            predictions = predictions or f"{out}/predictions"
            csv_io.write_csv(score_with_stored_model(spark, clean, store or f"{out}/models", version), predictions)
            log.info("%s is version %d in %s; predictions in %s", best, version, store or f"{out}/models", predictions)
    finally:
        labelled.unpersist()
    rows = [(name, found[name]["rows"] if name in found else 0, found[name]["wrong"] if name in found else 0, rates.get(name), name == best)
            for name in [*CANDIDATES, "rule"]]
    return spark.createDataFrame(rows, REPORT)


def survival_custom_model_job(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Train the 12-12-8-2 network, save it with its encoding and score with what was saved.

    Validation accuracy is logged, kept in ``survival.REPORTS`` and written beside the results.
    """
    out = work_dir(spark, "survival_custom_model_job")
    clean = passengers.ingest_passengers(spark, data_dir, f"{out}/ingest")
    labelled = _labelled(clean)
    job = Pipeline(stages=[PassengerEncoder(encoding="ordinal"), MinibatchNetwork(layers=[12, 12, 8, 2])])
    store = store or f"{out}/models"
    version = params.save_model(spark, store, job.fit(labelled.filter("split = 'train'")))
    held = params.load_model(spark, store, version).transform(labelled.filter("split = 'validation'"))
    accuracy = metrics.accuracy(held, "label", "prediction").first()
    survival.report(spark, out, "survival_custom_model_job", {"accuracy": accuracy["accuracy"], "holdout_rows": accuracy["rows"]})
    return score_with_stored_model(spark, clean, store, version)
