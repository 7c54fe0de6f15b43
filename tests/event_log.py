"""Collect task input and shuffle metrics for a block of code from Spark's event log."""

import json
import uuid
from contextlib import contextmanager
from types import SimpleNamespace


@contextmanager
def measured(spark, folder):
    """Yield a namespace that is populated with aggregated task metrics when the block exits."""
    jvm = spark._jvm
    sc = spark.sparkContext._jsc.sc()
    folder = folder / uuid.uuid4().hex
    folder.mkdir()
    conf = sc.getConf()
    for setting in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{setting}", "false")
    log_dir_uri = jvm.java.net.URI(folder.as_uri())
    attempt_id = jvm.scala.Option.empty()
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "measured", attempt_id, log_dir_uri, conf, sc.hadoopConfiguration()
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    totals = SimpleNamespace()
    try:
        yield totals
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (folder / "measured").read_text().splitlines())
    tasks = [event["Task Metrics"] for event in events if "Task Metrics" in event]
    totals.bytes_read = sum(task["Input Metrics"]["Bytes Read"] for task in tasks)
    totals.rows_read = sum(task["Input Metrics"]["Records Read"] for task in tasks)
    totals.bytes_shuffled = sum(
        t["Shuffle Write Metrics"]["Shuffle Bytes Written"] for t in tasks
    )
    totals.bytes_returned = sum(task["Result Size"] for task in tasks)
