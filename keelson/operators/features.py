"""Passenger feature vectors, built as one projection of Column expressions.

Both encodings need no fitting pass: categories are fixed, missing values
become 0 with a separate presence flag, and text is compared exactly
(case-sensitive, untrimmed), so every row is encoded independently.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Port codes with their own one-hot slot, in slot order.
PORTS = ["S", "C", "Q"]
# Ticket classes with their own one-hot slot, in slot order.
CLASSES = [1, 2, 3]

ONE_HOT_SLOTS = ["class_1", "class_2", "class_3", "male", "age", "has_age", "sibsp", "parch",
                 "fare", "has_fare", "has_port", "port_S", "port_C", "port_Q"]
ORDINAL_SLOTS = ["class_index"] + ONE_HOT_SLOTS[3:]


def equals_flag(col: str, value) -> Column:
    """1.0 on an exact match, 0.0 otherwise (missing included)."""
    return F.col(col).eqNullSafe(F.lit(value)).cast("double")


def fill_missing(col: str, value: float = 0.0) -> Column:
    return F.coalesce(F.col(col).cast("double"), F.lit(float(value)))


def presence_flag(col: str) -> Column:
    return F.col(col).isNotNull().cast("double")


def _common_slots() -> list[Column]:
    return [
        equals_flag("sex", "male"),
        fill_missing("age"), presence_flag("age"),
        F.col("sibsp").cast("double"), F.col("parch").cast("double"),
        fill_missing("fare"), presence_flag("fare"),
        (F.col("embarked").isNotNull() & (F.col("embarked") != "")).cast("double"),
        *[equals_flag("embarked", p) for p in PORTS],
    ]


def one_hot_features() -> Column:
    """The 14-slot vector: class one-hot, male, age, has age, sibsp, parch,
    fare, has fare, has port, port one-hot."""
    return F.array(*[equals_flag("pclass", c) for c in CLASSES], *_common_slots())


def ordinal_features() -> Column:
    """The 12-slot vector: class index (pclass - 1), then slots 4–14 of the one-hot one."""
    return F.array((F.col("pclass") - F.lit(1)).cast("double"), *_common_slots())


def features_one_hot(passengers: DataFrame) -> DataFrame:
    return passengers.select("source", "passenger_id", F.col("survived").alias("label"),
                             one_hot_features().alias("features"))


def features_ordinal(passengers: DataFrame) -> DataFrame:
    return passengers.select("source", "passenger_id", F.col("survived").alias("label"),
                             ordinal_features().alias("features"))


def rule_prediction(col: str = "sex", value: str = "female") -> Column:
    """The rule baseline: 1 when ``col`` equals ``value`` exactly, else 0."""
    return F.col(col).eqNullSafe(F.lit(value)).cast("int")


def decode_prediction(col: str = "prediction", invert: bool = False) -> Column:
    """A model's class prediction as an integer, optionally flipped (1 - x)."""
    pred = F.col(col).cast("int")
    return (F.lit(1) - pred) if invert else pred


def map_features(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame] | Callable,
                 schema: T.StructType | str | None = None) -> DataFrame:
    """Apply a user's featurizer to every row.

    With ``schema`` the function is arbitrary Python over pandas batches
    (run with ``mapInPandas``, one Arrow batch at a time); without it the
    function must map a DataFrame to a DataFrame of Column expressions and
    is applied with ``transform``, staying inside the JVM.
    """
    if schema is None:
        return df.transform(fn)

    def run(batches):
        for pdf in batches:
            yield fn(pdf)
    return df.mapInPandas(run, schema)


def feature_width(df: DataFrame, col: str = "features") -> int:
    """Length of the first row's feature array or vector (sizes an input layer)."""
    first = df.select(col).limit(1).first()
    if first is None:
        return 0
    value = first[0]
    return int(value.size) if hasattr(value, "size") else len(value)
