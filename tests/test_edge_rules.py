"""Rules that hold whatever the session's settings and however odd the rows are."""

from __future__ import annotations

from keelson.operators import episodes, splits
from keelson.sources import flowers


def test_late_arrivals_count_by_utc_day_in_any_time_zone(spark):
    rows = spark.sql("select timestamp_seconds(86400 * 3 + 60) as logged_at, timestamp_seconds(86400 * 3 + 9000) as ingested_at")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = episodes.late_arrival_report(rows).selectExpr("cast(day as string) as day", "late_records").first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert (row.day, row.late_records) == ("1970-01-04", 1)


def test_flower_lines_lose_one_carriage_return_only(spark):
    # Made-up lines: one, two and no carriage returns, and a line feed at the end.
    lines = ["4,4,a,b,c", "8.5,1.5,2.5,3.5,0\r", "8.5,1.5,2.5,3.5,0\r\r", "8.5,1.5,2.5,3.5,0", "8.5,1.5,2.5,3.5,0\n"]
    rows = [(1, "x_test.csv", number, line) for number, line in enumerate(lines)]
    examples, _ = flowers.parse_flowers(spark.createDataFrame(rows, "file_id long, file_name string, line_no int, line string"))
    assert 2 not in {row.line_no for row in examples.collect()} and 4 not in {row.line_no for row in examples.collect()}


def test_rank_buckets_grow_with_the_rows():
    assert splits.buckets_for(10**9) >= 10**9 // splits.ROWS_PER_BUCKET
