"""Counted-CSV flower files stored one text line per row.

Line 0 of a file is its header: ``ROWS,WIDTH,NAME0,NAME1,NAME2`` (declared
data-row count, feature count, class names).  Every later line holds four
measurements and a class index.  Parsing is a projection of built-in
string expressions over the line table joined with its file headers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.sources.tables import read_table, write_table

WIDTH = 4
N_CLASSES = 3
# A decimal number with an optional leading minus.
NUMBER = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
CLASS_INDEX = r"^[0-2]\z"


def _stripped() -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(F.col("line"), r"\r\z", "")


def _headers(lines: DataFrame) -> DataFrame:
    h = lines.filter(F.col("line_no") == 0).select(
        "file_id", F.split(_stripped(), ",").alias("_h"))
    return h.select(
        "file_id",
        F.element_at("_h", 1).try_cast("long").alias("declared_rows"),
        F.slice("_h", 3, N_CLASSES).alias("class_names"))


def _judged(lines: DataFrame) -> DataFrame:
    """Each line with its fields and, unless it is a valid example, the reason."""
    fields = F.col("_fields")
    nums = [F.element_at(fields, i) for i in range(1, WIDTH + 1)]
    cls = F.element_at(fields, WIDTH + 1)
    blank = F.trim(F.col("_text")) == ""
    ok = (F.size(fields) == WIDTH + 1)
    for n in nums:
        ok = ok & n.rlike(NUMBER)
    ok = ok & cls.rlike(CLASS_INDEX)
    reason = (F.when(blank, F.lit("blank"))
               .when(F.size(fields) != WIDTH + 1, F.lit("field_count"))
               .when(~ok, F.lit("bad_value")))
    return (lines.withColumn("_text", _stripped()).withColumn("_fields", F.split("_text", ","))
            .withColumn("reason", reason))


def _checked(lines: DataFrame) -> DataFrame:
    return _judged(lines.filter(F.col("line_no") > 0).select("file_id", "file_name", "line_no", "line"))


def _split(name: str) -> Column:
    return F.when(F.col(name).contains("test"), F.lit("test")).otherwise(F.lit("training"))


def _measurements() -> Column:
    return F.array(*[F.element_at("_fields", i).cast("float") for i in range(1, WIDTH + 1)])


def lines_to_score(lines: DataFrame) -> DataFrame:
    """Lines of counted files, made ready for a classifier in one pass.

    Takes path, line_no and line.  ``reason`` is null for valid examples only, and
    all other lines have zeros as features, so that they need no scan of their own.
    ``declared`` is the header's row count, on the header line.
    """
    header = F.col("line_no") == 0
    judged = _judged(lines).withColumn("reason", F.when(header, F.lit("header")).otherwise(F.col("reason")))
    valid = F.col("reason").isNull()
    return judged.select(
        "path", "line_no", "line", "reason", _split("path").alias("split"),
        F.when(header, F.element_at("_fields", 1).try_cast("long")).alias("declared"),
        F.when(valid, _measurements()).otherwise(F.array_repeat(F.lit(0.0), WIDTH)).cast("array<double>").alias("features"),
        F.when(valid, F.element_at("_fields", WIDTH + 1).cast("int")).alias("label"))


def parse_flowers(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid examples, quarantined lines) from a line table.

    Rows repeating a (file_id, line_no) are copies, so one is kept.
    """
    lines = lines.dropDuplicates(["file_id", "line_no"])
    checked = _checked(lines)
    headers = _headers(lines)
    valid = checked.filter(F.col("reason").isNull()).join(headers, "file_id", "left")
    label = F.element_at("_fields", WIDTH + 1).cast("int")
    examples = valid.select(
        "file_id", "line_no",
        _split("file_name").alias("split"),
        _measurements().alias("features"),
        label.alias("label"),
        F.element_at("class_names", label + 1).alias("class_name"))
    quarantine = (checked.filter(F.col("reason").isNotNull() & (F.col("reason") != "blank"))
                  .select("file_id", "file_name", "line_no", "line", "reason"))
    return examples, quarantine


def count_mismatches(lines: DataFrame, examples: DataFrame) -> DataFrame:
    """Files whose header count differs from their number of valid lines."""
    valid = examples.groupBy("file_id").agg(F.count(F.lit(1)).alias("valid_rows"))
    names = lines.select("file_id", "file_name").distinct()
    return (_headers(lines).join(names, "file_id").join(valid, "file_id", "left")
            .withColumn("valid_rows", F.coalesce("valid_rows", F.lit(0)))
            .filter(~F.col("declared_rows").eqNullSafe(F.col("valid_rows")))
            .select("file_id", "file_name", "declared_rows", "valid_rows"))


def flower_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_flowers(read_table(spark, data_dir, "flower_lines"))[0]


def scan_flowers(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Parse, write the quarantine and the header-count report; return examples."""
    lines = read_table(spark, data_dir, "flower_lines")
    examples, quarantine = parse_flowers(lines)
    write_table(examples, f"{out_dir}/examples")
    examples = spark.read.parquet(f"{out_dir}/examples")
    write_table(quarantine, f"{out_dir}/quarantine")
    write_table(count_mismatches(lines, examples), f"{out_dir}/count_mismatches")
    return examples
