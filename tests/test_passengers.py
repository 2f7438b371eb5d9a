"""Passenger encodings, CSV round trips, splits and batches."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from keelson.operators import features, splits
from keelson.sources import csv_io

CLEAN = ("passenger_id long, source string, survived int, pclass int, name string, sex string, "
         "age double, sibsp int, parch int, fare double, embarked string")


def test_feature_examples(spark):
    rows = [(1, "test", None, 3, "A", "male", 71.25, 0, 0, 310.5, "Q"),
            (2, "test", None, 1, "B", "female", None, 1, 2, 0.0, None),
            (3, "test", None, 2, "C", None, 13.0, 0, 0, None, "X"),
            (4, "test", None, 3, "D", " male", 88.5, 0, 0, 402.75, "s")]
    df = spark.createDataFrame(rows, CLEAN)
    got = {r["passenger_id"]: r["features"] for r in features.features_one_hot(df).collect()}
    assert got[1] == [0, 0, 1, 1, 71.25, 1, 0, 0, 310.5, 1, 1, 0, 0, 1]
    assert got[2] == [1, 0, 0, 0, 0, 0, 1, 2, 0, 1, 0, 0, 0, 0]
    assert got[3] == [0, 1, 0, 0, 13, 1, 0, 0, 0, 0, 1, 0, 0, 0]
    assert got[4] == [0, 0, 1, 0, 88.5, 1, 0, 0, 402.75, 1, 1, 0, 0, 0]
    ordinal = {r["passenger_id"]: r["features"]
               for r in features.features_ordinal(df).collect()}
    assert ordinal[1] == [2, 1, 71.25, 1, 0, 0, 310.5, 1, 1, 0, 0, 1]


def test_csv_round_trip_keeps_awkward_text(spark):
    # Made-up names for the test, with commas, doubled quotes, a line break,
    # brackets, accents and surrounding spaces.
    names = ['Smith, Mrs. "Polly" (Ann)', "Bé, Miss.\nSecond line", " padded ", "",
             None, "a" * 500]
    ts = dt.datetime(2026, 2, 1, 12, 30, 15, 123456)
    rows = [(i, n, ts) for i, n in enumerate(names)]
    df = spark.createDataFrame(rows, "id long, name string, at timestamp")
    path = os.path.join(tempfile.mkdtemp(prefix="csv-test-"), "out")
    csv_io.write_csv(df, path)
    back = {r["id"]: (r["name"], r["at"]) for r in csv_io.read_csv(spark, path, df.schema).collect()}
    for i, n in enumerate(names):
        assert back[i][0] == (None if n == "" else n)
        assert back[i][1] == ts
    with pytest.raises(Exception):
        csv_io.write_csv(df, path)
    assert {r["id"] for r in csv_io.read_csv(spark, path, df.schema).collect()} == set(
        range(len(names)))


def _ids(spark, n):
    return spark.createDataFrame([(i * 7 + 3,) for i in range(n)], "passenger_id long")


def test_random_split_reproducible_and_sized(spark):
    df = _ids(spark, 20000)
    a = splits.random_split(df, "passenger_id", seed=11)
    b = splits.random_split(df.repartition(13), "passenger_id", seed=11)
    assert a.exceptAll(b).count() == 0
    share = a.filter(F.col("split") == "train").count() / 20000
    assert abs(share - 0.7) < 0.01
    c = splits.random_split(df, "passenger_id", seed=12)
    assert a.exceptAll(c).count() > 0


def test_shuffle_split_exact(spark):
    df = _ids(spark, 1234)
    out = splits.shuffle_split(df, "passenger_id", n_train=700, seed=3)
    pos = sorted(r["position"] for r in out.collect())
    assert pos == list(range(1234))
    assert out.filter(F.col("split") == "train").count() == 700
    small = splits.shuffle_split(_ids(spark, 5), "passenger_id", n_train=700, seed=3)
    assert small.filter(F.col("split") == "train").count() == 5


@pytest.mark.parametrize("n,expect", [(23, [2] * 9 + [5]), (7, [0] * 9 + [7]),
                                      (100, [10] * 10)])
def test_contiguous_batches(spark, n, expect):
    out = splits.contiguous_batches(_ids(spark, n), "passenger_id", k=10)
    counts = {r["batch"]: r["count"] for r in out.groupBy("batch").count().collect()}
    assert [counts.get(b, 0) for b in range(10)] == expect
    rows = sorted(out.collect(), key=lambda r: r["passenger_id"])
    assert [r["batch"] for r in rows] == sorted(r["batch"] for r in rows)


def test_epoch_batches(spark):
    out = splits.epoch_batches(_ids(spark, 123), "passenger_id", size=50, epochs=3, seed=1)
    per = {(r["epoch"], r["batch"]): r["count"]
           for r in out.groupBy("epoch", "batch").count().collect()}
    for e in range(3):
        assert [per[(e, b)] for b in range(3)] == [50, 50, 23]
    assert out.select("epoch", "passenger_id").distinct().count() == 369
    first = {r["passenger_id"]: r["batch"] for r in out.filter("epoch = 0").collect()}
    second = {r["passenger_id"]: r["batch"] for r in out.filter("epoch = 1").collect()}
    assert first != second


def test_decode_prediction_and_user_featurizer(spark):
    df = spark.createDataFrame([(1, 0.0), (2, 1.0)], "passenger_id long, prediction double")
    got = df.select(features.decode_prediction().alias("a"),
                    features.decode_prediction(invert=True).alias("b")).collect()
    assert [(r["a"], r["b"]) for r in got] == [(0, 1), (1, 0)]

    def doubled(pdf):
        return pdf.assign(twice=pdf["prediction"] * 2)
    out = features.map_features(df, doubled, "passenger_id long, prediction double, twice double")
    assert sorted(r["twice"] for r in out.collect()) == [0.0, 2.0]
    same = features.map_features(df, lambda d: d.withColumn("twice", F.col("prediction") * 2))
    assert sorted(r["twice"] for r in same.collect()) == [0.0, 2.0]


def test_one_hot_reverse(spark):
    from keelson.functions.arrays import one_hot
    df = spark.createDataFrame([(0,), (1,), (None,)], "y int")
    got = [r["v"] for r in df.select(one_hot("y", 2, reverse=True).alias("v")).collect()]
    assert got == [[0.0, 1.0], [1.0, 0.0], [0.0, 0.0]]
