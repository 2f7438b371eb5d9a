"""The step-log stream, stopped and restarted, ends equal to the batch jobs."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from keelson.operators import episodes, values
from keelson.sources import step_log
from keelson.sources.tables import read_table
from keelson.streaming import step_stream


def test_stream_restart_equals_batch(spark, small_dir):
    raw = read_table(spark, small_dir, "step_log")
    base = tempfile.mkdtemp(prefix="stream-test-")
    src, store, ckpt = (os.path.join(base, d) for d in ("source", "store", "checkpoint"))
    cuts = raw.select(F.unix_micros("ingested_at").alias("us")).approxQuantile(
        "us", [0.25, 0.5, 0.75], 0.0)
    edges = [None, *sorted(set(int(c) for c in cuts)), None]
    us = F.unix_micros("ingested_at")
    slices = []
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (us >= lo)
        if hi is not None:
            cond = cond & (us < hi)
        slices.append(raw.filter(cond))
    views = ("episodes", "qtables")
    for part in slices[:2]:
        part.coalesce(1).write.mode("append").parquet(src)
    step_stream.run_step_stream(spark, src, store, ckpt, views)
    for part in slices[2:]:
        part.coalesce(1).write.mode("append").parquet(src)
    step_stream.run_step_stream(spark, src, store, ckpt, views)
    # A third start finds nothing new and changes nothing.
    step_stream.run_step_stream(spark, src, store, ckpt, views)
    # Replaying the last batch, as after a failure before its commit, changes nothing.
    last = spark.read.parquet(os.path.join(store, "touched")).agg(F.max("batch_id")).first()[0]
    step_stream.make_batch_handler(store, views)(slices[-1], int(last))

    clean = step_log.clean_steps(spark, small_dir)
    streamed = step_stream.clean_table(spark, store)
    assert streamed.exceptAll(clean).count() == 0 and clean.exceptAll(streamed).count() == 0

    tr = episodes.build_transitions(clean)
    want = (episodes.episode_summary(tr).filter("finished").drop("finished"))
    got = step_stream.finished_episodes(spark, store)
    cols = want.columns
    assert got.select(*cols).exceptAll(want).count() == 0
    assert want.exceptAll(got.select(*cols)).count() == 0

    q_want = values.q_learning_fold(tr)
    q_got = step_stream.qtables(spark, store)
    assert q_got.select(*q_want.columns).exceptAll(q_want).count() == 0
    assert q_want.exceptAll(q_got.select(*q_want.columns)).count() == 0


def test_episodes_read_no_observations(spark, small_dir, tmp_path):
    """Observations are most of a step's bytes, and no episode total needs them."""
    raw = read_table(spark, small_dir, "step_log")
    step_log.winning_records(raw).write.parquet(str(tmp_path / "versions"))
    found = step_stream._episodes_of(spark.read.parquet(str(tmp_path / "versions")))
    scans = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "ReadSchema" in line]
    assert scans and not any("obs" in line.split("ReadSchema")[1] for line in scans)
    want = episodes.episode_summary(episodes.build_transitions(step_log.clean_steps(spark, small_dir)))
    assert found.exceptAll(want).count() == 0 and want.exceptAll(found).count() == 0
