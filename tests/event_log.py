"""Helpers for inspecting executed plans and task metrics in the Spark event log."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


class ExecutionLog:
    """Events for all jobs that ran during a recording, including those triggered by operators."""

    def __init__(self) -> None:
        self.events: list[dict] = []

    def scans(self, table: str) -> list[dict]:
        """Return the file scan nodes whose location contains ``table``."""
        plans = (
            event["sparkPlanInfo"] for event in self.events if "sparkPlanInfo" in event
        )
        nodes = (node for plan in plans for node in _walk_plan(plan))
        return [node for node in nodes if table in node["metadata"].get("Location", "")]

    def rows_scanned(self, table: str) -> int:
        accumulator_ids = {
            metric["accumulatorId"]
            for scan in self.scans(table)
            for metric in scan["metrics"]
            if metric["name"] == "number of output rows"
        }
        totals = Counter()
        for event in self.events:
            if event["Event"] == "SparkListenerTaskEnd":
                updates = event["Task Info"]["Accumulables"]
                totals.update(
                    {
                        u["ID"]: int(u["Update"])
                        for u in updates
                        if u["ID"] in accumulator_ids
                    }
                )
        return totals.total()

    def shuffled_rows(self, group_id: str) -> list[int]:
        """Return the number of shuffle records read by each task in a job group."""
        jobs = (
            event for event in self.events if event["Event"] == "SparkListenerJobStart"
        )
        group_jobs = (
            job
            for job in jobs
            if job["Properties"].get("spark.jobGroup.id") == group_id
        )
        stage_ids = {stage_id for job in group_jobs for stage_id in job["Stage IDs"]}
        return [
            event["Task Metrics"]["Shuffle Read Metrics"]["Total Records Read"]
            for event in self.events
            if event["Event"] == "SparkListenerTaskEnd"
            and event["Stage ID"] in stage_ids
        ]


@contextmanager
def job_group(spark: SparkSession, name: str) -> Iterator[None]:
    """Assign the block's jobs to a job group to distinguish them from concurrent queries."""
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", name)
    try:
        yield
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


@contextmanager
def recording(spark: SparkSession, folder: Path) -> Iterator[ExecutionLog]:
    """Record Spark events to a new folder. The yielded log is populated when the block exits."""
    folder.mkdir()
    jvm, context = spark._jvm, spark._jsc.sc()
    conf = context.getConf()
    for key in ("spark.eventLog.compress", "spark.eventLog.rolling.enabled"):
        conf.set(key, "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    context.addSparkListener(listener)
    execution_log = ExecutionLog()
    try:
        yield execution_log
        context.listenerBus().waitUntilEmpty(60_000)
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    with (folder / "events").open(encoding="utf-8", newline="\n") as lines:
        execution_log.events = list(map(json.loads, lines))


def _walk_plan(plan: dict) -> Iterator[dict]:
    yield plan
    for child in plan["children"]:
        yield from _walk_plan(child)
