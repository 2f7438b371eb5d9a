"""Digit decoding, pooling, convolution, class means and flower parsing."""

from __future__ import annotations

import numpy as np
import pandas as pd
from keelson.sources import flowers


def _images(spark, n=6, seed=0):
    rng = np.random.default_rng(seed)
    arr = rng.integers(0, 256, size=(n, 784)).astype(np.uint8)
    arr[:, ::3] = 0
    rows = [(i, "train", i % 3, bytearray(arr[i].tobytes())) for i in range(n)]
    df = spark.createDataFrame(rows, "image_id long, split string, label int, pixels binary")
    return df, arr.astype(float) / 255.0


def test_flower_parsing(spark):
    # Made-up counted-file lines: a header with a wrong count, carriage returns,
    # a blank line, a bad number and a line with five measurements.
    lines = ["4,4,alba,ciliata,glauca\r", "7.25,0.5,9.75,8.0,0\r", "\r", "9.l,8.5,0.25,7.5,1\r",
             "0.5,9.5,0.75,8.25,2\r", "1,2,3,4,5,1\r", "-1.5,2,3.25,4,1\r"]
    rows = [(1, "x_test_1.csv", i, line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "file_id long, file_name string, line_no int, line string")
    ex, quarantine = flowers.parse_flowers(df)
    got = {r["line_no"]: r for r in ex.collect()}
    assert sorted(got) == [1, 4, 6]
    assert got[4]["class_name"] == "glauca" and got[4]["split"] == "test"
    assert got[6]["features"] == [-1.5, 2.0, 3.25, 4.0]
    assert sorted(r["line_no"] for r in quarantine.collect()) == [3, 5]
    mism = flowers.count_mismatches(df, ex).collect()
    assert [(r["declared_rows"], r["valid_rows"]) for r in mism] == [(4, 3)]
