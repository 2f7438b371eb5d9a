"""Counted text files, read straight from a folder.

``spark.read.format("counted_files").load(folder)`` gives every line below a
folder with its number.  A file lies in one partition: its first line is a header
that the other lines depend on, so a file is read in order and as a stream.
Small files share a partition, since starting a task takes longer than reading them.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

LINES_PER_BATCH = 10_000
# A partition is full once it has as many files or bytes.
FILES_PER_PARTITION = 50
BYTES_PER_PARTITION = 32 << 20
LINES = pa.schema([("path", pa.string()), ("line_no", pa.int64()), ("line", pa.string())])


@dataclass
class FileGroup(InputPartition):
    paths: list[str]


class CountedFileReader(DataSourceReader):
    def __init__(self, folder: str):
        self.folder = folder

    def _open(self) -> tuple[fs.FileSystem, str]:
        files, root = fs.FileSystem.from_uri(self.folder)
        return files, root.rstrip("/")

    def partitions(self) -> list[FileGroup]:
        files, root = self._open()
        groups, size = [], 0
        for info in files.get_file_info(fs.FileSelector(root, recursive=True)):
            if not info.is_file or info.base_name.startswith(("_", ".")):
                continue
            if not groups or len(groups[-1].paths) == FILES_PER_PARTITION or size + info.size > BYTES_PER_PARTITION:
                groups.append(FileGroup([]))
                size = 0
            groups[-1].paths.append(info.path[len(root) + 1:])
            size += info.size
        return groups

    def read(self, partition: FileGroup | None) -> Iterator[pa.RecordBatch]:
        if partition is None:  # a folder without files
            return
        files, root = self._open()
        for path in partition.paths:
            with files.open_input_stream(f"{root}/{path}") as stream:
                yield from _lines(path, stream)


def _lines(path: str, stream: pa.NativeFile) -> Iterator[pa.RecordBatch]:
    first, lines = 0, []
    for line in io.BufferedReader(stream):
        lines.append(line.removesuffix(b"\n").decode("utf-8", "replace"))
        if len(lines) == LINES_PER_BATCH:
            yield _batch(path, first, lines)
            first, lines = first + len(lines), []
    if lines or first == 0:
        yield _batch(path, first, lines or [""])


def _batch(path: str, first: int, lines: list[str]) -> pa.RecordBatch:
    return pa.record_batch([[path] * len(lines), range(first, first + len(lines)), lines], schema=LINES)


class CountedFiles(DataSource):
    """The lines of all files below the folder given as ``path``."""

    @classmethod
    def name(cls) -> str:
        return "counted_files"

    def schema(self) -> str:
        return "path string, line_no long, line string"

    def reader(self, schema) -> CountedFileReader:
        return CountedFileReader(self.options["path"])


def read_counted_files(spark: SparkSession, folder: str) -> DataFrame:
    """path (below ``folder``), line_no (from 0) and line of every file.

    An empty file has one empty line.  Files whose names start with ``_`` or ``.``
    are left out, as Spark's own readers do.
    """
    spark.dataSource.register(CountedFiles)
    return spark.read.format("counted_files").load(folder)
