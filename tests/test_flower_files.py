"""Counted files are read line by line and scored without training."""

from __future__ import annotations

import numpy as np
import pytest

from keelson.plans import flowers as jobs
from keelson.sources import counted_files, flowers

# Made-up files: name -> content.
FILES = {
    "a/iris_training.csv": b"3,4,setosa,versicolor,virginica\n5.1,3.3,1.7,0.5,0\n6.4,2.8,5.6,2.2,1\n\n4.9,3.1,1.5,0.1,1\n",
    "b/iris_training.csv": b"2,4,setosa,versicolor,virginica\r\n5.1,3.3,1.7,0.5,1\r\n6.4,x,5.6,2.2,1\r\n1,2,3",
    "iris_test.csv": b"many,4,setosa,versicolor,virginica\n",
    "empty.csv": b"",
    "_SUCCESS": b"left out",
}


@pytest.fixture
def folder(tmp_path):
    for name, content in FILES.items():
        (tmp_path / "files" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "files" / name).write_bytes(content)
    return str(tmp_path / "files")


def _always_class_one():
    tensors = {}
    for i, (n_in, n_out) in enumerate(zip(jobs.SIZES[:-1], jobs.SIZES[1:]), 1):
        tensors |= {f"w{i}": np.zeros((n_in, n_out)), f"b{i}": np.zeros(n_out)}
    tensors["b4"][1] = 1.0
    return tensors


def test_folder_without_files(spark, tmp_path):
    (tmp_path / "none").mkdir()
    assert counted_files.read_counted_files(spark, str(tmp_path / "none")).collect() == []


def test_long_files_keep_their_line_numbers(spark, tmp_path, monkeypatch):
    text = [f"line {i}" for i in range(2 * counted_files.LINES_PER_BATCH + 1)]
    (tmp_path / "long.csv").write_text("\n".join(text) + "\n")
    read = counted_files.read_counted_files(spark, tmp_path.as_uri()).orderBy("line_no").collect()
    assert [(r["line_no"], r["line"]) for r in read] == list(enumerate(text))


def test_small_files_share_partitions(spark, tmp_path):
    for i in range(2 * counted_files.FILES_PER_PARTITION + 1):
        (tmp_path / f"{i}.csv").write_text(f"{i}\n")
    read = counted_files.read_counted_files(spark, str(tmp_path))
    assert read.rdd.getNumPartitions() == 3
    assert {(r["path"], r["line_no"], r["line"]) for r in read.collect()} == {
        (f"{i}.csv", 0, str(i)) for i in range(2 * counted_files.FILES_PER_PARTITION + 1)}


def test_files_give_the_examples_of_their_lines(spark, folder):
    """Reading files is the same as parsing a table of their lines."""
    table = [(name, name, i, line) for name, content in FILES.items() if name != "_SUCCESS"
             for i, line in enumerate(content.decode().removesuffix("\n").split("\n"))]
    want, want_refused = flowers.parse_flowers(spark.createDataFrame(table, "file_id string, file_name string, line_no long, line string"))
    files = counted_files.read_counted_files(spark, folder).selectExpr("path as file_id", "path as file_name", "line_no", "line")
    got, got_refused = flowers.parse_flowers(files)
    assert sorted(got.collect()) == sorted(want.collect()) and want.count() == 4
    assert sorted(got_refused.collect()) == sorted(want_refused.collect())
