"""Models in lasting stores: selection, versions, custom stages and scoring without training."""

from __future__ import annotations

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from keelson.operators.stages import MinibatchNetwork, PassengerEncoder
from keelson.plans import stored_models, survival
from keelson.session import work_dir
from keelson.sources import passengers


def test_custom_model_reloads_identically(spark, data_root):
    folder = work_dir(spark, "custom-test")
    table = f"{data_root}/sf0.1"
    scored = stored_models.survival_custom_model_job(spark, table, folder)
    assert survival.REPORTS["survival_custom_model_job"]["accuracy"] >= 0.78
    assert scored.select("survived").distinct().count() == 2
    assert scored.count() == passengers.passengers(spark, table).filter("source = 'test'").count()


def test_network_with_one_and_several_copies(spark, mid_dir):
    rows = passengers.train_rows(spark, mid_dir).withColumn("label", F.col("survived"))
    folder = work_dir(spark, "copies-test")
    for copies in (1, 4):
        network = MinibatchNetwork(layers=[12, 12, 8, 2], passes=20, copies=copies)
        fitted = Pipeline(stages=[PassengerEncoder(encoding="ordinal"), network]).fit(rows)
        fitted.write().save(f"{folder}/{copies}")
        scored = fitted.transform(rows).select("passenger_id", "label", "prediction")
        reloaded = PipelineModel.load(f"{folder}/{copies}").transform(rows).select("passenger_id", "label", "prediction")
        assert sorted(scored.collect()) == sorted(reloaded.collect())
        assert scored.filter("label = prediction").count() >= 0.75 * scored.count()
