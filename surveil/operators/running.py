"""Running totals over more ordered rows than one task should hold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surveil.session import checkpointed


def running_totals(counts: DataFrame, order: str, measures: Sequence[str], group: Sequence[str] = ()) -> DataFrame:
    """Add ``upto_<m>``, the sum of each measure up to and including the row in
    ascending ``order``, and ``all_<m>``, its sum over the group.

    ``counts`` holds one row per group and ``order`` value.  It is cut into
    ranges; each task sums its own range, and the few range totals give what
    comes before it.  The ranges are stored, so that both steps see the same.
    """
    keys = list(group)
    ranges = checkpointed(counts.repartitionByRange(*keys, order).withColumn("range", F.spark_partition_id()))
    whole = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    before = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.groupBy(*keys, "range").agg(*[F.sum(m).alias(f"sum_{m}") for m in measures]).select(
        *keys, "range", *[F.sum(f"sum_{m}").over(whole).alias(f"all_{m}") for m in measures],
        *[F.coalesce(F.sum(f"sum_{m}").over(before), F.lit(0)).alias(f"before_{m}") for m in measures])
    inside = Window.partitionBy(*keys, "range").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return ranges.join(offsets, [*keys, "range"]).withColumns(
        {f"upto_{m}": F.col(f"before_{m}") + F.sum(m).over(inside) for m in measures}).drop(
        "range", *[f"before_{m}" for m in measures])
