"""Every labelled passenger is judged by a forest that never saw them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from keelson.plans import survival
from keelson.sources.tables import read_table


@pytest.fixture
def small_forest(monkeypatch):
    monkeypatch.setattr(survival, "forest", lambda make=survival.forest: make(trees=3, depth=4))


def _copy(spark, data_dir, folder, change):
    change(read_table(spark, data_dir, "passenger_train")).write.parquet(f"{folder}/passenger_train.parquet")
    read_table(spark, data_dir, "passenger_test").write.parquet(f"{folder}/passenger_test.parquet")
    return str(folder)


def test_own_labels_do_not_matter(spark, small_dir, tmp_path, small_forest):
    first = {r["passenger_id"]: r for r in survival.survival_out_of_fold_job(spark, small_dir).collect()}
    clean = survival.passenger_ingest(spark, small_dir).filter("source = 'train'")
    assert {(k, r["survived"]) for k, r in first.items()} == {tuple(r) for r in clean.select("passenger_id", "survived").collect()}
    folds = {(r["passenger_id"], r["batch"]) for r in survival.contiguous_batches_passengers(spark, small_dir).collect()}
    assert {(k, r["fold"]) for k, r in first.items()} == folds
    assert all(0 <= r["probability"] <= 1 and r["prediction"] == (r["probability"] > 0.5) for r in first.values())
    assert survival.REPORTS["survival_out_of_fold_job"]["squared_error"] < 0.2

    turned = [k for k, r in first.items() if r["fold"] == 3]
    other = _copy(spark, small_dir, tmp_path, lambda rows: rows.withColumn(
        "survived", F.when(F.col("passenger_id").isin(turned), 1 - F.col("survived")).otherwise(F.col("survived"))))
    second = {r["passenger_id"]: r for r in survival.survival_out_of_fold_job(spark, other).collect()}
    assert [second[k]["probability"] for k in turned] == [first[k]["probability"] for k in turned]
    assert any(second[k]["probability"] != first[k]["probability"] for k in first if k not in turned)


def test_too_few_passengers(spark, small_dir, tmp_path, small_forest):
    few = [r["passenger_id"] for r in survival.contiguous_batches_passengers(spark, small_dir).limit(4).collect()]
    data = _copy(spark, small_dir, tmp_path, lambda rows: rows.filter(F.col("passenger_id").isin(few)))
    rows = survival.survival_out_of_fold_job(spark, data).collect()
    assert len(rows) == 4 and all(r["probability"] is None and r["prediction"] is None for r in rows)
