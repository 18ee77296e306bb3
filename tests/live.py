"""Helpers for testing streaming jobs. All pitches are synthetic."""

from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from moundwatch.schema import FEED_COLUMNS
from moundwatch.streaming.jobs import StreamingJob, StreamingMergeJob
from tests.building import make_appearance, make_df

FIRST_PITCH_TIME = datetime(2025, 6, 1, 23, 40)


def make_live_appearance(length: int, **overrides) -> list[dict]:
    """Build an appearance with one pitch per minute, timed so that longer appearances cross midnight."""
    timestamps = dict.fromkeys(
        ("thrown_at", "received_at"), lambda n: FIRST_PITCH_TIME + timedelta(minutes=n)
    )
    return make_appearance(length, **(timestamps | overrides))


def run_batch(job: StreamingJob, rows) -> None:
    """Resume the job from its checkpoint and process one batch, given as a list of pitches or a DataFrame."""
    rows = make_df(job.spark, rows, FEED_COLUMNS) if isinstance(rows, list) else rows
    rows.write.parquet(f"{job.folder}/inbox", mode="append")
    job.catch_up(f"{job.folder}/inbox")


def run_batch_and_crash_before_commit(job: StreamingMergeJob, rows) -> None:
    """Fail after the batch is written but before Spark commits it, then restart so that it is reprocessed."""
    original_merge = job.merge

    def merge_then_crash(batch_df):
        original_merge(batch_df)
        raise RuntimeError("made-up power cut")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up power cut"
    ):
        patch.setattr(job, "merge", merge_then_crash)
        run_batch(job, rows)
    job.catch_up(f"{job.folder}/inbox")


def read_state_store(job: StreamingJob) -> list:
    """Return the state store keys and values of the job's last stateful operator."""
    return (
        job.spark.read.format("statestore")
        .load(f"{job.folder}/checkpoint")
        .select("key", "value")
        .collect()
    )
