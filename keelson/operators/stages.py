"""Spark ML stages of the library's own: passenger encoding and a small network.

Both fit into a ``Pipeline`` with Spark's own stages, take their settings as ML
parameters and are saved and loaded with the pipeline.
"""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.functions import dense_net as dn
from keelson.operators import features as feat
from keelson.operators.training import averaged_rounds, partitions_for

# Passes between two averages of the copies.
PASSES_PER_ROUND = 5


class PassengerEncoder(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``features`` (array) and ``vec`` (vector) to clean passengers.

    ``encoding`` is "one_hot" (14 slots) or "ordinal" (12 slots).
    """

    encoding = Param(Params._dummy(), "encoding", "one_hot or ordinal", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, encoding: str | None = None):
        super().__init__()
        self._setDefault(encoding="one_hot")
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        one_hot = self.getOrDefault(self.encoding) == "one_hot"
        slots = feat.ONE_HOT_SLOTS if one_hot else feat.ORDINAL_SLOTS
        attributes = {"numeric": [{"idx": place, "name": name} for place, name in enumerate(slots) if name != "male"],
                      "nominal": [{"idx": slots.index("male"), "name": "male", "vals": ["0", "1"]}]}
        return (dataset.withColumn("features", feat.one_hot_features() if one_hot else feat.ordinal_features())
                .withColumn("vec", array_to_vector("features").alias("vec", metadata={"ml_attr": {"attrs": attributes, "num_attrs": len(slots)}})))


class _NetworkParams(Params):
    layers = Param(Params._dummy(), "layers", "units of each layer, inputs and classes included", TypeConverters.toListInt)
    hidden = Param(Params._dummy(), "hidden", "activation of the inner layers: sigmoid, relu or tanh", TypeConverters.toString)
    featuresCol = Param(Params._dummy(), "featuresCol", "array of inputs", TypeConverters.toString)
    labelCol = Param(Params._dummy(), "labelCol", "class index", TypeConverters.toString)

    def __init__(self):
        super().__init__()
        self._setDefault(hidden="sigmoid", featuresCol="features", labelCol="label")


class MinibatchNetwork(Estimator, _NetworkParams, DefaultParamsReadable, DefaultParamsWritable):
    """A dense softmax classifier trained by gradient descent on minibatches.

    Each task trains a copy of the network on some thousand rows, with
    minibatches drawn afresh in each pass.  Every few passes the copies are
    averaged and go on from there.  The number of copies follows from the rows
    alone.  Inputs are standardised with statistics of the fit rows.
    """

    rate = Param(Params._dummy(), "rate", "step size", TypeConverters.toFloat)
    passes = Param(Params._dummy(), "passes", "passes over the rows", TypeConverters.toInt)
    batchRows = Param(Params._dummy(), "batchRows", "rows in a minibatch", TypeConverters.toInt)
    seed = Param(Params._dummy(), "seed", "seed of the first weights and of the minibatches", TypeConverters.toInt)
    copies = Param(Params._dummy(), "copies", "copies that train side by side; 0: by the number of rows", TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, layers: list[int] | None = None, hidden: str | None = None, featuresCol: str | None = None, labelCol: str | None = None,
                 rate: float | None = None, passes: int | None = None, batchRows: int | None = None,
                 seed: int | None = None, copies: int | None = None):
        super().__init__()
        self._setDefault(rate=0.2, passes=40, batchRows=50, seed=1234, copies=0)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> MinibatchNetworkModel:
        chosen = {param.name: value for param, value in self.extractParamMap().items()}
        width = chosen["layers"][0]
        rows = dataset.select(F.col(chosen["featuresCol"]).alias("x"), F.col(chosen["labelCol"]).cast("int").alias("y"))
        found = rows.agg(F.count("*"), *[measure(F.col("x")[place]) for measure in (F.avg, F.stddev_pop) for place in range(width)]).first()
        if not found[0]:
            raise ValueError("no rows to fit on")
        middle, spread = np.array(found[1:width + 1]), np.array(found[width + 1:])
        spread[spread == 0] = 1

        def train(params: list[np.ndarray], held: pd.DataFrame, number: int) -> tuple[list[np.ndarray], float]:
            x, y = (np.stack(held["x"].to_numpy()) - middle) / spread, held["y"].to_numpy().astype(int)
            draw, total = np.random.default_rng([chosen["seed"], number]), 0.0
            for _ in range(PASSES_PER_ROUND):
                order = draw.permutation(len(y))
                for start in range(0, len(y), chosen["batchRows"]):
                    some = order[start:start + chosen["batchRows"]]
                    logits, inner = dn.forward(params, x[some], chosen["hidden"])
                    loss, slope = dn.cross_entropy_grad(logits, y[some])
                    total += loss
                    changes = dn.backward(params, inner, slope / len(some), chosen["hidden"])
                    params = [values - chosen["rate"] * change for values, change in zip(params, changes)]
            return params, total / (len(y) * PASSES_PER_ROUND)

        first = dn.init_layers(chosen["layers"], chosen["seed"], scale=0.5)
        params, _ = averaged_rounds(rows, first, train, -(-chosen["passes"] // PASSES_PER_ROUND), chosen["copies"] or partitions_for(found[0]))
        weights = json.dumps([values.tolist() for values in (middle, spread, *params)])
        return MinibatchNetworkModel(weights=weights, **{name: chosen[name] for name in ("layers", "hidden", "featuresCol", "labelCol")})


class MinibatchNetworkModel(Model, _NetworkParams, DefaultParamsReadable, DefaultParamsWritable):
    """A fitted ``MinibatchNetwork``; adds ``prediction``, a class index."""

    weights = Param(Params._dummy(), "weights", "mean and spread of the inputs, then weights and biases, as JSON", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, weights: str | None = None, layers: list[int] | None = None, hidden: str | None = None, featuresCol: str | None = None,
                 labelCol: str | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        middle, spread, *params = [np.array(values) for values in json.loads(self.getOrDefault(self.weights))]
        hidden, width = self.getOrDefault(self.hidden), len(middle)

        def classify(inputs: pa.Array) -> pa.Array:
            x = inputs.flatten().to_numpy().reshape(len(inputs), width)
            logits, _ = dn.forward(params, (x - middle) / spread, hidden)
            return pa.array(logits.argmax(axis=1), pa.float64())
        return dataset.withColumn("prediction", F.arrow_udf(classify, "double")(self.getOrDefault(self.featuresCol)))
