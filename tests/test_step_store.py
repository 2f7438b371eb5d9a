"""The lasting step table: daily loads, repeated loads and interrupted ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from keelson.plans import steps
from keelson.session import work_dir
from keelson.sources import step_log, step_store


def _same(one, other) -> bool:
    return one.exceptAll(other).isEmpty() and other.exceptAll(one).isEmpty()


def test_daily_loads(spark, small_dir):
    store = f"{work_dir(spark, 'daily-test')}/steps"
    report = sorted(steps.step_log_daily_load_job(spark, small_dir, store).collect())
    raw = spark.read.parquet(f"{small_dir}/step_log.parquet").withColumn("day", F.to_date("ingested_at"))
    assert {row.day: row.records for row in report} == {row.day: row["count"] for row in raw.groupBy("day").count().collect()}

    before = 0
    for row in report:
        assert row.stored_steps == before + row.inserted - row.removed
        before = row.stored_steps
    assert _same(step_store.clean_steps(spark, store), step_log.clean_steps(spark, small_dir))
    assert _same(step_store.rejected_steps(spark, store), step_log.rejected_steps(spark, small_dir))

    middle = report[len(report) // 2]  # the state after one load, against the whole log up to then
    earlier = step_log.clean_steps_from(step_log.winning_records(raw.filter(F.col("day") <= middle.day)))
    assert middle.stored_steps == earlier.count()

    again = step_store.load_delivery(spark, store, raw.filter(F.col("day") == middle.day))
    assert again == {"records": middle.records, "inserted": 0, "replaced": 0, "removed": 0, "stored_steps": before}
    assert _same(step_store.clean_steps(spark, store), step_log.clean_steps(spark, small_dir))


def test_a_load_writes_only_what_it_adds(spark):
    store = f"{work_dir(spark, 'added-test')}/steps"
    for day, steps_of_day in ((1, range(50)), (2, range(48, 60)), (3, range(60, 65)), (3, range(60, 65))):
        records = [_record(100 * day + t, t, day) for t in steps_of_day]
        step_store.load_delivery(spark, store, spark.createDataFrame(records, step_log.STEP_LOG_SCHEMA), buckets=1)
    written = spark.read.parquet(f"{store}/steps")
    assert sorted(row["count"] for row in written.groupBy("folder").count().collect()) == [5, 12, 50]
    assert step_store.clean_steps(spark, store).count() == 65


def _record(step_id, t, day, reward=1.0, run=1):
    """A lake step that the test makes up."""
    at = dt.datetime(2026, 2, day, 12)
    return step_id, run, "lake", 1001, t, 3, None, 1, 0.5, reward, False, at, at, None


def test_changes_are_counted(spark, monkeypatch):
    store = f"{work_dir(spark, 'count-test')}/steps"

    def load(*records):
        found = step_store.load_delivery(spark, store, spark.createDataFrame(records, step_log.STEP_LOG_SCHEMA), buckets=3)
        return tuple(found.values())
    assert load(_record(1, 0, 1), _record(1, 0, 1), _record(2, 1, 1), _record(3, 2, 1, None)) == (4, 2, 0, 0, 2)
    assert load(_record(4, 0, 2, 5.0), _record(5, 1, 2, None), _record(6, 2, 2), _record(7, 200_000, 2)) == (4, 2, 1, 1, 3)
    assert load(_record(1, 0, 1)) == (1, 0, 0, 0, 3)  # an old version does not come back
    assert load() == (0, 0, 0, 0, 3)

    loaded = sorted(step_store.clean_steps(spark, store).select("step_id", "reward").collect())
    assert [tuple(row) for row in loaded] == [(4, 5.0), (6, 1.0), (7, 1.0)]
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(step_store, "LOADS", None)  # stops the load before it counts
        patch.setattr(step_store, "_loads", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        load(_record(8, 3, 3))
    assert step_store.clean_steps(spark, store).count() == 3
    assert load(_record(8, 3, 3)) == (1, 1, 0, 0, 4)
