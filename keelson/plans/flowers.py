"""Flower jobs: counted-file scan, a 4-10-20-10-3 ReLU classifier, scoring of files and literals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.functions import dense_net as dn
from keelson.operators import metrics
from keelson.operators.training import averaged_fit, predict_classes, partitions_for
from keelson.plans.survival import report
from keelson.session import work_dir
from keelson.sources import flowers, params
from keelson.sources.counted_files import read_counted_files
from keelson.sources.tables import write_table

SIZES = [4, 10, 20, 10, 3]
DEFAULT_SAMPLES = [[5.0, 3.4, 1.6, 0.2], [6.8, 3.0, 5.7, 2.2]]


def flower_counted_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return flowers.scan_flowers(spark, data_dir, work_dir(spark, "flower_counted_scan"))


def _train(spark: SparkSession, data_dir: str, job: str, seed: int = 1234, store: str | None = None):
    out = work_dir(spark, job)
    ex = flowers.scan_flowers(spark, data_dir, f"{out}/scan")
    train = ex.filter(F.col("split") == "training").select(
        F.col("features").cast("array<double>").alias("features"), "label")
    init = dn.init_layers(SIZES, seed, bias=True, scale="xavier")
    partitions = partitions_for(train.count())
    ps, history = averaged_fit(train, "features", "label", init, "relu", rounds=25,
                               local_epochs=8, batch=20, lr=0.01, seed=seed,
                               partitions=partitions)
    names = {}
    for i in range(0, len(ps), 2):
        names[f"w{i // 2 + 1}"] = ps[i]
        names[f"b{i // 2 + 1}"] = ps[i + 1]
    params.save_tensors(spark, store or f"{out}/model", names)
    return out, ex, ps, history


def store_classifier(spark: SparkSession, data_dir: str, store: str) -> None:
    """Fit the flower classifier and save it in ``store`` as a new version."""
    _train(spark, data_dir, "store_classifier", store=store)


def score_flower_files(spark: SparkSession, folder: str, store: str, scored: str | None = None) -> DataFrame:
    """Whether each counted file below ``folder`` is intact, and how well it is predicted.

    Scores with the newest classifier of ``store``, without training.  Every line and
    its prediction is written to ``scored`` (by default in the job's own folder),
    with the invalid ones under ``quarantined=true``.  Returns path, split, declared
    (rows by the header), examples, rejected and accuracy of each file.
    """
    scored = scored or f"{work_dir(spark, 'score_flower_files')}/scored"
    tensors = params.load_tensors(spark, store)
    layers = [tensors[f"{kind}{i}"] for i in range(1, len(SIZES)) for kind in "wb"]
    lines = flowers.lines_to_score(read_counted_files(spark, folder))
    marked = predict_classes(lines, "features", layers, "relu", ["path", "split", "declared", "line_no", "line", "reason", "label"]).withColumn(
        "quarantined", F.coalesce(~F.col("reason").isin("header", "blank"), F.lit(False)))
    write_table(marked, scored, partition_by=["quarantined"])
    valid = F.col("reason").isNull()
    examples = F.count_if(valid)
    return (spark.read.schema(marked.schema).parquet(scored).groupBy("path", "split").agg(
        F.max("declared").alias("declared"), examples.alias("examples"), F.count_if("quarantined").alias("rejected"),
        F.try_divide(F.count_if(valid & (F.col("prediction") == F.col("label"))), examples).alias("accuracy")))


def flower_dnn_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ex, ps, history = _train(spark, data_dir, "flower_dnn_job")
    test = ex.filter(F.col("split") == "test").withColumn(
        "features", F.col("features").cast("array<double>"))
    scored = predict_classes(test, "features", ps, "relu", ["file_id", "line_no", "label"])
    acc = metrics.accuracy(scored).first()
    report(spark, out, "flower_dnn_job", {"accuracy": acc["accuracy"],
                                           "test_rows": acc["rows"],
                                           "final_train_loss": history[-1]})
    return scored.select("file_id", "line_no", "prediction")


def score_literal_flowers(spark: SparkSession, data_dir: str,
                          samples: list[list[float]] | None = None) -> DataFrame:
    """Train as the flower job, then score the given measurement rows."""
    samples = samples or DEFAULT_SAMPLES
    _out, ex, ps, _ = _train(spark, data_dir, "score_literal_flowers")
    names = (ex.filter(F.col("split") == "training")
             .groupBy("label", "class_name").count()
             .groupBy("label").agg(F.max_by("class_name", "count").alias("class_name")))
    rows = [(i, [float(v) for v in s]) for i, s in enumerate(samples)]
    schema = T.StructType([T.StructField("sample", T.IntegerType()),
                           T.StructField("features", T.ArrayType(T.DoubleType()))])
    lit = spark.createDataFrame(rows, schema)
    scored = predict_classes(lit, "features", ps, "relu", ["sample"])
    return (scored.join(F.broadcast(names), scored.prediction == names.label, "left")
            .select("sample", "prediction", "class_name"))
