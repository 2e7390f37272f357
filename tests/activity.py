"""Capture the plans and task metrics of a block of code using a temporary Spark event log.

A DataFrame's plan only goes back to its last materialization. The log also has the upstream plans.
"""

import json
import tempfile
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path


@dataclass
class ExecutionMetrics:
    """The final plan of each execution, as a list of operators, and the metrics of each task."""

    plans: list = field(default_factory=list)
    tasks: list = field(default_factory=list)
    counters: dict = field(default_factory=dict)

    def operators(self):
        return {node["nodeName"].strip() for plan in self.plans for node in plan}

    def scans_of(self, path):
        nodes = (node for plan in self.plans for node in plan)
        scans = (node for node in nodes if path in node["metadata"].get("Location", ""))
        return list({_get_output_rows_counter(node): node for node in scans}.values())

    def rows_read_from(self, path):
        return sum(
            self.counters.get(_get_output_rows_counter(node), 0)
            for node in self.scans_of(path)
        )

    def most_rows_shuffled_to_a_task(self):
        return max(
            task["Shuffle Read Metrics"]["Total Records Read"] for task in self.tasks
        )


@contextmanager
def recorded(spark, tmp_path):
    """Yield an ``ExecutionMetrics`` that is populated when the block exits."""
    log_dir = Path(tempfile.mkdtemp(dir=tmp_path))
    metrics = ExecutionMetrics()
    jvm, sc = spark._jvm, spark._jsc.sc()
    conf = sc.getConf()
    for name in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{name}", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()

    plans = {}
    for event in map(json.loads, (log_dir / "events").read_text().split("\n")[:-1]):
        if "sparkPlanInfo" in event:
            plans[event["executionId"]] = list(_walk_plan_nodes(event["sparkPlanInfo"]))
        elif "Task Metrics" in event:
            metrics.tasks.append(event["Task Metrics"])
            for counter in event["Task Info"]["Accumulables"]:
                if counter["Name"] == "number of output rows":
                    prev_total = metrics.counters.get(counter["ID"], 0)
                    metrics.counters[counter["ID"]] = prev_total + int(
                        counter["Update"]
                    )
    metrics.plans.extend(plans.values())


def _walk_plan_nodes(node):
    yield node
    for child in node["children"]:
        yield from _walk_plan_nodes(child)


def _get_output_rows_counter(node):
    accumulator_ids = {
        metric["name"]: metric["accumulatorId"] for metric in node["metrics"]
    }
    return accumulator_ids["number of output rows"]
