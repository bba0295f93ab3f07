"""Sums that end at a time limit."""

from __future__ import annotations

import uuid

from pyspark import RDD


def sum_within(numbers: RDD, timeout_ms: int, confidence: float) -> tuple[int, float, float, float]:
    """The sum reached in ``timeout_ms``: estimate, lower and upper bound, confidence.

    The numbers are not negative, so neither is the lower bound.
    Each partition's numbers are summed by its task. At the limit the estimate
    scales up the finished tasks, and the others are cancelled. Before any task
    has finished, the estimate is 0 with confidence 0.
    """
    context, tag = numbers.context, f"sum-{uuid.uuid4().hex}"
    sums = numbers.mapPartitions(lambda rows: [float(sum(rows))])._to_java_object_rdd()
    context.addJobTag(tag)
    try:
        doubles = context._jvm.org.apache.spark.api.java.JavaDoubleRDD.fromRDD(sums.rdd())
        reached = doubles.sumApprox(int(timeout_ms), float(confidence)).initialValue()
        context.cancelJobsWithTag(tag)
    finally:
        context.removeJobTag(tag)
    return round(reached.mean()), max(reached.low(), 0.0), reached.high(), reached.confidence()
