"""Recovery drills: inject failures at critical points to verify that a job restarts safely."""

from __future__ import annotations

from contextlib import suppress
from dataclasses import replace
from datetime import date, datetime

from pyspark.errors import StreamingQueryException

from cardsentry.plans.nightly import NightlyJob, LoadStep
from cardsentry.streaming.job import StreamJob


class DrillStop(Exception):
    """Raised during a drill to simulate a job crash."""


def run_night_until(
    job: NightlyJob, night: date, run_time: datetime, stop_at: LoadStep
) -> None:
    """Run a nightly load and simulate a crash when it reaches the given step."""

    def inject_failure(current_night: date, step: LoadStep) -> None:
        if step is stop_at:
            raise DrillStop(f"night {current_night} was {step.value}")

    with suppress(DrillStop):
        replace(job, on_step=inject_failure).run_night(night, run_time)


def drain_until(job: StreamJob, stop_after: int) -> bool:
    """Run a stream and crash it after the given batch is written but before Spark commits it.

    Return False if the stream ran out of input first.
    """
    stopped = False

    def inject_failure(batch_id: int) -> None:
        nonlocal stopped
        if batch_id >= stop_after:
            stopped = True
            raise DrillStop(f"batch {batch_id} was stored")
        job.after_publish(batch_id)

    try:
        replace(job, after_publish=inject_failure).drain()
    except StreamingQueryException:
        if not stopped:
            raise
    return stopped
