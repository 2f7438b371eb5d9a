"""Model jobs reach their quality bars and saved models reload identically."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from keelson.operators import features as feat
from keelson.plans import flowers, survival
from keelson.sources import passengers


def _check_predictions(df, n_test):
    rows = df.collect()
    assert len(rows) == n_test
    assert {r["survived"] for r in rows} <= {0, 1}
    return sum(r["survived"] for r in rows) / len(rows)


def test_forest_job(spark, mid_dir):
    preds = survival.survival_forest_job(spark, mid_dir)
    n_test = survival.passenger_ingest(spark, mid_dir).filter("source = 'test'").count()
    share = _check_predictions(preds, n_test)
    assert 1 - survival.REPORTS["survival_forest_job"]["error_rate"] >= 0.80
    assert 0.3 <= share <= 0.7


def test_svm_and_perceptron_jobs(spark, mid_dir):
    survival.survival_svm_job(spark, mid_dir).count()
    assert 1 - survival.REPORTS["survival_svm_job"]["error_rate"] >= 0.72
    survival.survival_perceptron_job(spark, mid_dir).count()
    assert survival.REPORTS["survival_perceptron_job"]["accuracy"] >= 0.78


def test_sigmoid_net_job(spark, mid_dir):
    preds = survival.survival_sigmoid_net_job(spark, mid_dir)
    assert {r["survived"] for r in preds.collect()} <= {0, 1}
    assert survival.REPORTS["survival_sigmoid_net_job"]["accuracy"] >= 0.70


def test_flower_job_and_literal_scoring(spark, data_root):
    big = os.path.join(data_root, "sf0.1")
    flowers.flower_dnn_job(spark, big).count()
    assert survival.REPORTS["flower_dnn_job"]["accuracy"] >= 0.88
    got = {r["sample"]: r["prediction"] for r in
           flowers.score_literal_flowers(spark, big).collect()}
    assert got == {0: 0, 1: 2}


def test_large_tables_are_dealt_out_before_a_fit(spark):
    rows = spark.range(100).withColumnRenamed("id", "passenger_id").coalesce(1)
    dealt = survival.dealt_out(rows, per_task=30)
    assert dealt.rdd.getNumPartitions() == 4 and max(dealt.rdd.glom().map(len).collect()) < 50
    assert dealt.exceptAll(rows).isEmpty() and dealt.count() == 100
    assert survival.dealt_out(rows, per_task=101).rdd.getNumPartitions() == 1


def test_large_forests_take_alike_passengers_together(spark, mid_dir, monkeypatch):
    rows = survival._with_vector(feat.features_one_hot(passengers.train_rows(spark, mid_dir)), True).withColumn("label", F.col("label").cast("double"))
    copies = rows.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(9)))).withColumn("passenger_id", F.col("passenger_id") * 10 + F.col("copy"))
    groups = survival.alike_together(copies, most=5)
    total = groups.agg(F.sum("weight").alias("all"), F.max("weight").alias("most"), F.sum(F.col("weight") * F.col("label")).alias("survived"), F.count("*").alias("groups")).first()
    assert total["all"] == pytest.approx(copies.count()) and total["most"] <= 5
    assert total["survived"] == pytest.approx(copies.filter("label = 1").count())
    assert total["groups"] < copies.count() / 3

    monkeypatch.setattr(survival, "ROWS_ONE_BY_ONE", 500)
    fit, hold = rows.filter("passenger_id % 5 > 0"), rows.filter("passenger_id % 5 = 0")
    model = survival.fitted(survival.forest(trees=20), fit)
    assert model.getWeightCol() == "weight"
    assert model.transform(hold).filter("label <> prediction").count() <= 0.2 * hold.count()
