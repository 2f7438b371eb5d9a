"""Passenger jobs: ingest, encodings, rule baseline, splits and survival models.

The model jobs follow one shape: ingest (writing the clean table and its
quarantine), encode, split the labelled rows into fit and hold-out sets by
hashed draws, fit, report the hold-out metric, score the unlabelled
passengers and write the predictions as a header CSV folder.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (LinearSVC, MultilayerPerceptronClassifier,
                                       RandomForestClassifier)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.util import inheritable_thread_target

from keelson.functions import dense_net as dn
from keelson.operators import features as feat
from keelson.operators import metrics, splits
from keelson.operators.training import predict_classes
from keelson.session import materialize, work_dir
from keelson.sources import csv_io, params, passengers
from keelson.sources.tables import read_table, write_and_reload, write_table

log = logging.getLogger(__name__)

# The metrics each job reported last in this process, by job name.
REPORTS: dict[str, dict] = {}

PREDICTION_SCHEMA = T.StructType([T.StructField("passenger_id", T.LongType()),
                                  T.StructField("survived", T.IntegerType())])
SPLIT_SEED = 42
ROWS_PER_FIT_TASK = 200_000
# Rows that a task of a forest over a whole table holds, each with its place in every tree.
ROWS_DEALT_OUT = 60_000
# Passengers that a forest takes one by one.  Of more, those who are alike are taken together.
ROWS_ONE_BY_ONE = 100_000
# Passengers whose ages and fares show where a forest may cut (a forest looks at no more itself).
ROWS_FOR_CUTS = 10_000
# Groups of passengers in a task of a forest.
GROUPS_PER_TASK = 20_000


# ---------------------------------------------------------------- ingest and rules

def passenger_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid current passengers and the quarantine table; return the valid rows."""
    return passengers.ingest_passengers(spark, data_dir, work_dir(spark, "passenger_ingest"))


def passenger_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current passenger rows rejected by validation, with the first rule broken."""
    return passengers.passenger_rejects(spark, data_dir)


def passenger_features_onehot(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.features_one_hot(passengers.passengers(spark, data_dir))


def passenger_features_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.features_ordinal(passengers.passengers(spark, data_dir))


def passenger_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far every model feature moved from the labelled passengers to those to score."""
    return metrics.feature_drift(passenger_features_onehot(spark, data_dir), len(feat.ONE_HOT_SLOTS))


def rule_baseline_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Females survive: one row per current test passenger."""
    cur = passengers.current_passengers(read_table(spark, data_dir, "passenger_test")
                                        .select("passenger_id", "sex", "updated_at"))
    return cur.select("passenger_id", feat.rule_prediction().alias("survived"))


def _rule_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return (passengers.labelled_current(spark, data_dir)
            .select("passenger_id", "survived", feat.rule_prediction().alias("prediction")))


def rule_baseline_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.error_rate(_rule_scored(spark, data_dir), "survived", "prediction")


def rule_baseline_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.mismatches(_rule_scored(spark, data_dir), "survived", "prediction")


def survival_rate_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.rate_by_group(passengers.labelled_current(spark, data_dir),
                                 ["pclass", "sex"])


def write_predictions_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule predictions written as a header CSV folder and read back."""
    path = f"{work_dir(spark, 'write_predictions_csv')}/predictions"
    csv_io.write_csv(rule_baseline_predictions(spark, data_dir), path)
    return csv_io.read_csv(spark, path, PREDICTION_SCHEMA)


def passenger_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current training passengers exported to quoted CSV and read back."""
    raw = read_table(spark, data_dir, "passenger_train")
    cur = passengers.current_passengers(raw).select(*raw.columns)
    path = f"{work_dir(spark, 'passenger_csv_roundtrip')}/passengers"
    csv_io.write_csv(cur, path)
    return csv_io.read_csv(spark, path, raw.schema)


# ---------------------------------------------------------------- splits

def random_split_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = passengers.train_rows(spark, data_dir).select("passenger_id")
    return splits.random_split(rows, "passenger_id", seed=SPLIT_SEED)


def shuffle_split_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = passengers.train_rows(spark, data_dir).select("passenger_id")
    return splits.shuffle_split(rows, "passenger_id", n_train=700, seed=SPLIT_SEED)


def contiguous_batches_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = passengers.train_rows(spark, data_dir).select("passenger_id")
    return splits.contiguous_batches(rows, "passenger_id", k=10)


def epoch_batches_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = passengers.train_rows(spark, data_dir).select("passenger_id")
    return splits.epoch_batches(rows, "passenger_id", size=50, epochs=3, seed=SPLIT_SEED)


# ---------------------------------------------------------------- Spark ML models

def _with_vector(df: DataFrame, categorical_male: bool = False) -> DataFrame:
    vec = array_to_vector("features")
    if categorical_male:
        numeric = [{"idx": i, "name": n} for i, n in enumerate(feat.ONE_HOT_SLOTS) if i != 3]
        meta = {"ml_attr": {"attrs": {
            "numeric": numeric,
            "nominal": [{"idx": 3, "name": "male", "vals": ["0", "1"]}]},
            "num_attrs": len(feat.ONE_HOT_SLOTS)}}
        vec = vec.alias("vec", metadata=meta)
    else:
        vec = vec.alias("vec")
    return df.select("*", vec)


def _prepared(spark: SparkSession, data_dir: str, job: str, categorical_male=False):
    out = work_dir(spark, job)
    clean = passengers.ingest_passengers(spark, data_dir, f"{out}/ingest")
    encoded = _with_vector(feat.features_one_hot(clean), categorical_male)
    labelled = splits.random_split(encoded.filter(F.col("source") == "train"),
                                   "passenger_id", seed=SPLIT_SEED).withColumn(
        "label", F.col("label").cast("double"))
    fit = labelled.filter(F.col("split") == "train")
    hold = labelled.filter(F.col("split") == "validation")
    test = encoded.filter(F.col("source") == "test")
    return out, fit, hold, test


def report(spark: SparkSession, out: str, job: str, values: dict) -> None:
    """Log a job's metrics, keep them in ``REPORTS`` and write them as a table."""
    log.info("%s: %s", job, json.dumps(values))
    REPORTS[job] = dict(values)
    rows = [(job, k, float(v) if v is not None else None) for k, v in values.items()]
    spark.createDataFrame(rows, "job string, metric string, value double").coalesce(1) \
        .write.mode("errorifexists").parquet(f"{out}/metrics")


def _score_and_write(spark, model, hold, test, out, job, metric):
    scored = model.transform(hold).select("label", F.col("prediction"))
    m = (metrics.error_rate(scored) if metric == "error_rate" else metrics.accuracy(scored))
    row = m.first()
    report(spark, out, job, {metric: row[metric], "holdout_rows": row["rows"]})
    preds = (model.transform(test)
             .select("passenger_id", F.col("prediction").cast("int").alias("survived")))
    path = f"{out}/predictions"
    csv_io.write_csv(preds, path)
    return csv_io.read_csv(spark, path, PREDICTION_SCHEMA)


def dealt_out(rows: DataFrame, per_task: int = ROWS_DEALT_OUT) -> DataFrame:
    """``rows`` in parts of about ``per_task``, however few files they were stored in.

    A fit caches each row with its place in every tree, so its parts must not grow
    with the table.  Tables of one part are left as they are.
    """
    parts = 1 + rows.count() // per_task
    return rows.repartition(parts, "passenger_id").sortWithinPartitions("passenger_id") if parts > 1 else rows


def _nearest(levels: np.ndarray) -> Callable[[Column], Column]:
    """The nearest of some sorted values; the lower one of two that are as near."""
    halfway = (levels[1:] + levels[:-1]) / 2

    def nearest(found: pa.Array) -> pa.Array:
        return pa.array(levels[np.searchsorted(halfway, found.to_numpy(zero_copy_only=False))], pa.float64())
    return F.arrow_udf(nearest, "double")


def alike_together(rows: DataFrame, most: int, bins: int = 64) -> DataFrame:
    """Weighted groups of passengers with the same label whom a forest need not tell apart.

    Each age and fare becomes the nearest of up to ``bins`` values.  A forest cuts
    halfway between neighbouring values, so its trees judge true ages and fares
    alike.  A tree draws a group as a whole, so a group stands for ``most``
    passengers at most.  Groups have a fixed partition and place, as draws follow them.
    """
    slots, rounded = feat.ONE_HOT_SLOTS, ["age", "fare"]
    unpacked = rows.select("passenger_id", "label", vector_to_array("vec").alias("x"))  # once, not for each cut
    values = {name: F.col("x")[place] for place, name in enumerate(slots)}
    seen = unpacked.orderBy(F.xxhash64("passenger_id"), "passenger_id").limit(ROWS_FOR_CUTS).select(*[values[name] for name in rounded]).collect()
    for name, column in zip(rounded, np.array(seen).T):
        values[name] = _nearest(np.unique(np.quantile(column, np.linspace(0, 1, bins), method="nearest")))(values[name])
    groups = (unpacked.select("label", *[column.alias(name) for name, column in values.items()])
              .groupBy("label", *slots).agg(F.count("*").alias("size"))
              .withColumn("parts", F.ceil(F.col("size") / most)).withColumn("part", F.explode(F.sequence(F.lit(1), "parts"))))
    groups = materialize(groups)
    order = ["label", *slots, "part"]
    label, vec = (rows.schema[name].metadata for name in ("label", "vec"))
    return (groups.repartition(1 + groups.count() // GROUPS_PER_TASK, *order).sortWithinPartitions(*order)
            .select(F.col("label").alias("label", metadata=label), array_to_vector(F.array(*slots)).alias("vec", metadata=vec),
                    (F.col("size") / F.col("parts")).alias("weight")))


def fitted(model: Estimator, rows: DataFrame) -> Model:
    """``model`` fitted on all ``rows`` (passenger_id, label, vec).

    The time of a forest grows with its rows, so it takes large tables as weighted groups.
    """
    if not isinstance(model, RandomForestClassifier):
        return model.fit(rows)
    number = rows.count()
    if number <= ROWS_ONE_BY_ONE:
        return model.fit(dealt_out(rows))
    return model.setWeightCol("weight").fit(alike_together(rows, -(-number // ROWS_ONE_BY_ONE)))


def forest(trees: int = 200, depth: int = 10, bins: int = 64, seed: int = SPLIT_SEED) -> RandomForestClassifier:
    """A binary Gini forest; node ids are cached per row (checkpointed every 10
    iterations to the checkpoint folder) so deep trees are not re-evaluated
    from the root on every pass, and more nodes are split per pass."""
    return RandomForestClassifier(featuresCol="vec", labelCol="label", numTrees=trees,
                                  maxDepth=depth, maxBins=bins, impurity="gini",
                                  featureSubsetStrategy="auto", seed=seed,
                                  cacheNodeIds=True, checkpointInterval=10,
                                  maxMemoryInMB=1024)


def linear_svm() -> LinearSVC:
    return LinearSVC(featuresCol="vec", labelCol="label", regParam=0.01, maxIter=100,
                     fitIntercept=False, standardization=False, threshold=0.0)


def perceptron() -> MultilayerPerceptronClassifier:
    return MultilayerPerceptronClassifier(featuresCol="vec", labelCol="label",
                                          layers=[14, 30, 30, 2], maxIter=100, blockSize=128,
                                          seed=1234)


def survival_forest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out, fit, hold, test = _prepared(spark, data_dir, "survival_forest_job", True)
    model = fitted(forest(), fit)
    return _score_and_write(spark, model, hold, test, out, "survival_forest_job",
                            "error_rate")


def survival_out_of_fold_job(spark: SparkSession, data_dir: str, folds: int = 10, at_once: int = 4) -> DataFrame:
    """A survival probability for each labelled passenger, from a forest that never saw them.

    Passengers are cut into ``folds`` slices by id.  Each slice is scored by a forest
    fitted on all others; ``at_once`` forests are fitted side by side.  With fewer
    passengers than folds there is nothing to fit on, and the probabilities are null.
    Error rates by fold and overall are reported like those of the other jobs.
    """
    out = work_dir(spark, "survival_out_of_fold_job")
    clean = passengers.ingest_passengers(spark, data_dir, f"{out}/ingest").filter(F.col("source") == "train")
    # Both classes are named, so that a forest which saw only one still gives two probabilities.
    label = F.col("label").cast("double").alias("label", metadata={"ml_attr": {"type": "nominal", "vals": ["0", "1"]}})
    encoded = _with_vector(feat.features_one_hot(clean), True).select("passenger_id", label, "vec")
    rows = encoded.count()
    # A forest draws its rows by partition and place, so both are fixed.
    table = materialize(splits.contiguous_batches(encoded, "passenger_id", folds)
                        .repartition(1 + rows // ROWS_PER_FIT_TASK, "passenger_id").sortWithinPartitions("passenger_id"))
    result = ["passenger_id", F.col("batch").alias("fold"), F.col("label").cast("int").alias("survived")]

    def scored(fold: int) -> DataFrame:
        model = fitted(forest(), table.filter(F.col("batch") != fold))
        chance = vector_to_array("probability")[1]
        return model.transform(table.filter(F.col("batch") == fold)).select(
            *result, chance.alias("probability"), (chance > 0.5).cast("int").alias("prediction"))

    if rows < folds:
        return table.select(*result, F.lit(None).cast("double").alias("probability"), F.lit(None).cast("int").alias("prediction"))
    with ThreadPoolExecutor(at_once) as pool:
        parts = list(pool.map(inheritable_thread_target(spark)(scored), range(folds)))
    scores = write_and_reload(reduce(DataFrame.union, parts), f"{out}/scores")
    wrong = F.avg((F.col("prediction") != F.col("survived")).cast("double")).alias("error_rate")
    by_fold = {f"error_rate_fold_{row['fold']}": row["error_rate"] for row in scores.groupBy("fold").agg(wrong).orderBy("fold").collect()}
    brier = F.avg(F.pow(F.col("probability") - F.col("survived"), 2)).alias("squared_error")
    report(spark, out, "survival_out_of_fold_job", scores.agg(wrong, brier).first().asDict() | by_fold)
    return scores


def survival_svm_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out, fit, hold, test = _prepared(spark, data_dir, "survival_svm_job")
    return _score_and_write(spark, linear_svm().fit(fit), hold, test, out, "survival_svm_job",
                            "error_rate")


def survival_perceptron_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out, fit, hold, test = _prepared(spark, data_dir, "survival_perceptron_job")
    return _score_and_write(spark, perceptron().fit(fit), hold, test, out,
                            "survival_perceptron_job", "accuracy")


def score_passengers_saved_model(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Fit the forest and save it in ``store`` as a new version, then score
    every test passenger with the newest complete version."""
    out, fit, _hold, test = _prepared(spark, data_dir, "score_passengers_saved_model", True)
    store = store or f"{out}/models"
    params.save_model(spark, store, fitted(forest(), fit))
    return params.load_model(spark, store).transform(test).select(
        "passenger_id", F.col("prediction").cast("int").alias("survived"))


# ---------------------------------------------------------------- sigmoid network

SIGMOID_SIZES = [12, 12, 8, 2]


def _train_sigmoid_net(pdf: pd.DataFrame, epochs: int, lr: float, seed: int,
                       k: int) -> pd.DataFrame:
    """Plain gradient descent over k contiguous batches (by passenger id) per epoch."""
    pdf = pdf.sort_values("passenger_id")
    x = np.stack([np.asarray(v, dtype=float) for v in pdf["features"].to_numpy()])
    y = pdf["label"].to_numpy().astype(int)
    mu, sd = x.mean(axis=0), x.std(axis=0)
    sd[sd == 0] = 1.0
    xs = (x - mu) / sd
    batch = pdf["batch"].to_numpy()
    groups = [np.flatnonzero(batch == b) for b in range(k)]
    ps = dn.init_layers(SIGMOID_SIZES, seed, bias=True, scale=0.5)
    for _ in range(epochs):
        for idx in groups:
            if len(idx) == 0:
                continue
            logits, acts = dn.forward(ps, xs[idx], "sigmoid")
            _, d = dn.cross_entropy_grad(logits, y[idx])
            grads = dn.backward(ps, acts, d / len(idx), "sigmoid")
            ps = [p - lr * g for p, g in zip(ps, grads)]
    tensors = {"input_mean": mu, "input_scale": sd}
    for i in range(0, len(ps), 2):
        tensors[f"w{i // 2 + 1}"] = ps[i]
        tensors[f"b{i // 2 + 1}"] = ps[i + 1]
    return pd.DataFrame({"name": list(tensors),
                         "shape": [list(np.shape(v)) for v in tensors.values()],
                         "vals": [np.asarray(v, dtype=float).ravel().tolist()
                                  for v in tensors.values()]})


def survival_sigmoid_net_job(spark: SparkSession, data_dir: str, n_train: int = 700,
                             epochs: int = 1000, lr: float = 0.2, seed: int = 1234,
                             k: int = 10) -> DataFrame:
    """12-12-8-2 sigmoid network by plain minibatch gradient descent.

    The training part is exactly ``n_train`` rows (a parameter, not the
    data size) and its 10,000 updates are strictly sequential, so it is
    trained in one task from a grouped frame; scoring is distributed with
    broadcast weights.  Inputs are standardised with training-part
    statistics, which are saved with the weights.
    """
    out = work_dir(spark, "survival_sigmoid_net_job")
    clean = passengers.ingest_passengers(spark, data_dir, f"{out}/ingest")
    encoded = feat.features_ordinal(clean)
    labelled = encoded.filter(F.col("source") == "train")
    split = splits.shuffle_split(labelled, "passenger_id", n_train=n_train, seed=SPLIT_SEED)
    split_path = f"{out}/split"
    write_table(split, split_path)
    split = spark.read.parquet(split_path)
    train = splits.contiguous_batches(split.filter(F.col("split") == "train"),
                                      "passenger_id", k=k)
    schema = "name string, shape array<int>, vals array<double>"
    weights = (train.select("passenger_id", "features", "label", "batch")
               .groupBy(F.lit(0).alias("_g"))
               .applyInPandas(lambda pdf: _train_sigmoid_net(pdf, epochs, lr, seed, k),
                              schema).collect())
    tensors = {r["name"]: np.asarray(r["vals"]).reshape(r["shape"]) for r in weights}
    store = f"{out}/params"
    params.save_tensors(spark, store, tensors)
    ps = [tensors[n] for n in ("w1", "b1", "w2", "b2", "w3", "b3")]
    mu = F.array(*[F.lit(float(v)) for v in tensors["input_mean"]])
    sd = F.array(*[F.lit(float(v)) for v in tensors["input_scale"]])
    scaled = encoded.withColumn("features", F.zip_with("features", mu, lambda a, b: a - b)) \
                    .withColumn("features", F.zip_with("features", sd, lambda a, b: a / b))
    held = predict_classes(split.filter(F.col("split") == "test")
                           .withColumn("features", F.zip_with("features", mu,
                                                              lambda a, b: a - b))
                           .withColumn("features", F.zip_with("features", sd,
                                                              lambda a, b: a / b)),
                           "features", ps, "sigmoid", ["passenger_id", "label"])
    acc = metrics.accuracy(held, "label", "prediction").first()
    report(spark, out, "survival_sigmoid_net_job",
            {"accuracy": acc["accuracy"], "holdout_rows": acc["rows"]})
    test = scaled.filter(F.col("source") == "test")
    return predict_classes(test, "features", ps, "sigmoid", ["passenger_id"]) \
        .withColumnRenamed("prediction", "survived")
