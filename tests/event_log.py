"""Per-task input, output and shuffle metrics from the Spark event log."""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import SparkSession


class Task(NamedTuple):
    """Metrics for a completed task, with its micro-batch ID (``batch``) and root SQL execution ID (``query``)."""

    batch: int
    query: str | None
    stage: int
    rows_read: int
    bytes_read: int
    rows_written: int
    rows_shuffled: int
    bytes_shuffled: int
    rows_received: int


@contextmanager
def recorded_tasks(spark: SparkSession, folder: Path) -> Iterator[list[Task]]:
    """Record metrics for tasks run inside the ``with`` block. The yielded list is populated on exit."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_name = f"events-{uuid.uuid4().hex}"
    spark_conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name,
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        spark_conf,
        sc.hadoopConfiguration(),
    )
    tasks: list[Task] = []
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield tasks
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    tasks += _parse_tasks(folder / log_name)


def total_by(tasks: list[Task], group_key: str, metric: str) -> Counter:
    totals = Counter()
    for task in tasks:
        totals[getattr(task, group_key)] += getattr(task, metric)
    return totals


def _parse_tasks(log_path: Path) -> Iterator[Task]:
    props_by_stage = {}
    for event in map(json.loads, log_path.read_text().split("\n")[:-1]):
        if event["Event"] == "SparkListenerJobStart":
            props_by_stage |= dict.fromkeys(event["Stage IDs"], event["Properties"])
        elif (
            event["Event"] == "SparkListenerTaskEnd"
            and "Task Metrics" in event
            and event["Stage ID"] in props_by_stage
        ):
            job_props = props_by_stage[event["Stage ID"]]
            metrics = event["Task Metrics"]
            yield Task(
                batch=int(job_props.get("streaming.sql.batchId", -1)),
                query=job_props.get("spark.sql.execution.root.id"),
                stage=event["Stage ID"],
                rows_read=metrics["Input Metrics"]["Records Read"],
                bytes_read=metrics["Input Metrics"]["Bytes Read"],
                rows_written=metrics["Output Metrics"]["Records Written"],
                rows_shuffled=metrics["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ],
                bytes_shuffled=metrics["Shuffle Write Metrics"][
                    "Shuffle Bytes Written"
                ],
                rows_received=metrics["Shuffle Read Metrics"]["Total Records Read"],
            )
