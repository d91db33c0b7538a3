"""Streams fed in pieces, stopped and resumed, end equal to the batch jobs."""

from __future__ import annotations

import os
import shutil
import time

import pyarrow.parquet as pq

from taskcast.jobs import streams
from taskcast.plans import datasets, etas
from taskcast.plans.thresholds import duration_thresholds
from taskcast.sources.tables import TaskTables
from taskcast.streaming import streams as stream_plans
from tests.oracle import multiset


class Feed:
    """Writes a table as numbered part files, a few at a time, like arriving input."""

    def __init__(self, src_dir: str, dst_dir: str, table: str, parts: int, order=None):
        data = pq.read_table(f"{src_dir}/{table}.parquet")
        step = -(-data.num_rows // parts)
        chunks = [data.slice(i * step, step) for i in range(parts)]
        self.chunks = [chunks[i] for i in (order or range(parts))]
        self.folder = f"{dst_dir}/{table}.parquet"
        os.makedirs(self.folder, exist_ok=True)
        self.written = 0

    def add(self, n: int | None = None) -> None:
        """Write the next ``n`` parts (all remaining when None)."""
        stop = len(self.chunks) if n is None else min(len(self.chunks), self.written + n)
        for i in range(self.written, stop):
            path = f"{self.folder}/part-{i:03d}.parquet"
            pq.write_table(self.chunks[i], path)
            # Increasing modification times keep the arrival order unambiguous.
            stamp = time.time() + i
            os.utime(path, (stamp, stamp))
        self.written = stop


def test_stream_backtest_resumes_and_equals_batch(spark, sf001, scratch):
    data = f"{scratch}/data"
    os.makedirs(data)
    shutil.copy(f"{sf001}/task_production.parquet", f"{data}/task_production.parquet")
    feed = Feed(sf001, data, "task_runs", 5)
    feed.add(2)
    target = f"{scratch}/out"
    streams.stream_backtest(spark, data, target, max_files=1)
    feed.add()
    out = streams.stream_backtest(spark, data, target, max_files=1)
    t = TaskTables(spark, sf001)
    want = datasets.backtest_rows(t.production, t.runs)
    assert multiset(out.collect()) == multiset(want.select(*out.columns).collect())


def test_stream_thresholds_resume_equals_batch(spark, sf001, scratch):
    data = f"{scratch}/data"
    feed = Feed(sf001, data, "task_runs", 4)
    feed.add(1)
    target = f"{scratch}/out"
    streams.stream_thresholds(spark, data, target, max_files=1)
    feed.add()
    out = streams.stream_thresholds(spark, data, target, max_files=2)
    want = duration_thresholds(TaskTables(spark, sf001).runs)
    assert multiset(out.collect()) == multiset(want.select(*out.columns).collect())


def test_stream_eta_upsert_any_arrival_order(spark, sf001, scratch):
    data = f"{scratch}/data"
    # Newer lines first: parts arrive in reverse stored order.
    feed = Feed(sf001, data, "prediction_lines", 4, order=[3, 2, 1, 0])
    feed.add(2)
    target = f"{scratch}/out"
    streams.stream_eta_upsert(spark, data, target, max_files=1)
    feed.add()
    out = streams.stream_eta_upsert(spark, data, target, max_files=1)
    want = etas.current_etas(TaskTables(spark, sf001).prediction_lines)
    assert multiset(out.collect()) == multiset(want.select(*out.columns).collect())


def test_score_incremental_keeps_its_model_and_writes_changes_only(spark, sf001, scratch, monkeypatch):
    from taskcast.jobs import models
    from taskcast.streaming import versioned

    data = f"{scratch}/data"
    os.makedirs(data)
    for t in ("task_production", "task_runs"):
        shutil.copy(f"{sf001}/{t}.parquet", f"{data}/{t}.parquet")
    feed = Feed(sf001, data, "task_requests", 6)
    feed.add(2)
    target = f"{scratch}/out"
    first = models.load_model(spark, sf001)[1]
    streams.score_incremental(spark, data, target, max_files=1, model_run=first)
    # Another model, trained between two runs of the job, must not mix in.
    models.train_model(spark, data, params=models.ForestParams(num_trees=2, max_depth=2, max_bins=5000), home=models.model_home(spark, data, "forest"))
    monkeypatch.setattr(versioned, "MERGE_EVERY", 3)
    write, failed = versioned.write_version, []

    def stopped_after_writing(df, root, batch_id, prefix=versioned.PREFIX):
        path = write(df, root, batch_id, prefix)
        if not failed:
            failed.append(path)
            raise OSError("lost before the checkpoint")
        return path

    monkeypatch.setattr(versioned, "write_version", stopped_after_writing)
    feed.add()
    try:
        streams.score_incremental(spark, data, target, max_files=1)
    except Exception as e:  # Spark wraps what the batch raised
        assert "lost before the checkpoint" in str(e)
    out = streams.score_incremental(spark, data, target, max_files=1)
    assert failed
    t = TaskTables(spark, sf001)
    fitted = models.saved_model(spark, first)
    scored = fitted.transform(datasets.scoring_set(t.requests, t.production))
    scored = scored.withColumn("eta_s", models.completion_seconds("submittime", "prediction"))
    want = stream_plans.best_scores(scored.select("taskid", "submittime", "prediction", "eta_s"))
    assert multiset(out.collect()) == multiset(want.select(*out.columns).collect())
    folders = sorted(f for f in os.listdir(f"{target}/table"))
    assert sum(f.startswith("c") for f in folders) == 7 and any(f.startswith("b") for f in folders)
