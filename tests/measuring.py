"""Helpers for reading Spark SQL execution metrics."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def rows_out_of(spark: SparkSession, operator: str) -> Iterator[list[int]]:
    """Capture the output row count of each plan node whose name contains ``operator``.

    The yielded list is populated when the context exits.
    """
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    status_store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark._jsc.sc().listenerBus()

    def get_latest_execution_id() -> int:
        spark.range(1).collect()
        listener_bus.waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    row_counts = []
    first_execution_id = get_latest_execution_id()
    yield row_counts
    for execution_id in range(first_execution_id, get_latest_execution_id()):
        metric_values = status_store.executionMetrics(execution_id)
        values_by_id = {
            entry._1(): entry._2() for entry in as_java(metric_values.toSeq())
        }
        for node in as_java(status_store.planGraph(execution_id).allNodes()):
            for metric in as_java(node.metrics()) if operator in node.name() else ():
                if metric.name() == "number of output rows":
                    row_counts.append(
                        int(
                            values_by_id.get(metric.accumulatorId(), "0").replace(
                                ",", ""
                            )
                        )
                    )
