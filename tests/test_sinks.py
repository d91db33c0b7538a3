"""Sinks refuse to replace targets unless forced; text and Avro round trips."""

from __future__ import annotations

import glob

import pytest

from taskcast.jobs import extracts, models
from taskcast.plans.etas import parse_prediction_lines
from taskcast.sources.snapshots import read_snapshot, write_snapshot
from taskcast.sources.storage import TargetExistsError, latest_version, read_dataset, write_parquet


def test_existing_target_needs_force(spark, scratch):
    df = spark.range(3)
    write_parquet(df, f"{scratch}/t")
    with pytest.raises(TargetExistsError):
        write_parquet(spark.range(5), f"{scratch}/t")
    first = latest_version(spark, f"{scratch}/t")
    write_parquet(spark.range(5), f"{scratch}/t", force=True)
    assert read_dataset(spark, f"{scratch}/t").count() == 5
    # Publishing a new version leaves the earlier one in place.
    assert spark.read.parquet(first).count() == 3


def test_dataset_job_writes_and_refuses(spark, sf0001, scratch):
    out = extracts.threshold_set(spark, sf0001, target=f"{scratch}/th")
    assert out.columns == ["project", "productionstep", "workinggroup", "duration"]
    with pytest.raises(TargetExistsError):
        extracts.threshold_set(spark, sf0001, target=f"{scratch}/th")


def test_backtest_text_is_sorted_as_text(spark, sf001, scratch):
    rows = extracts.backtest_export(spark, sf001, output=f"{scratch}/bt")
    lines = []
    for part in sorted(glob.glob(f"{latest_version(spark, f'{scratch}/bt_plain')}/part-*".replace("file:", ""))):
        with open(part, encoding="utf-8") as fh:
            lines += fh.read().splitlines()
    assert len(lines) == rows.count() > 0
    ids = [ln.split("\t")[0] for ln in lines]
    assert ids == sorted(ids)
    assert all(len(ln.split("\t")) == 6 for ln in lines)


def test_avro_snapshot_round_trip(spark, scratch):
    # Made-up rows with a long id and JSON text, including nulls and non-ASCII.
    df = spark.createDataFrame(
        [(1, '{"a": 1}'), (2**40, None), (3, '{"u": "bürger"}')], "taskid long, task_parameters string"
    )
    path = write_snapshot(df, f"{scratch}/snap")
    back = read_snapshot(spark, path, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())
    assert dict(back.dtypes) == {"taskid": "bigint", "task_parameters": "string"}


def test_prediction_lines_round_trip(spark, sf001, scratch):
    scored = models.generate_predictions(spark, sf001, output=f"{scratch}/pred")
    with pytest.raises(TargetExistsError):
        models.generate_predictions(spark, sf001, output=f"{scratch}/pred")
    text = read_dataset(spark, f"{scratch}/pred", fmt="text").selectExpr("0L AS line_id", "0L AS run_time", "value AS line")
    back = parse_prediction_lines(text).select("taskid", "submittime", "prediction")
    want = scored.selectExpr("taskid", "CAST(submittime AS DOUBLE) AS submittime", "prediction")
    assert sorted(back.collect()) == sorted(want.collect())


def test_publishing_writes_what_it_returns(spark, sf001, tmp_path):
    from taskcast.jobs import etas
    from taskcast.sources.storage import latest_version

    for job in (etas.publish_thresholds, etas.publish_etas, etas.publish_eta_blocks):
        target = str(tmp_path / job.__name__)
        returned = sorted(r.message for r in job(spark, sf001, target=target).collect())
        written = sorted(r.value for r in spark.read.text(latest_version(spark, target)).collect())
        assert returned and returned == written
