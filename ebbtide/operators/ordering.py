"""Global order and row positions without a single sorting task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

_ROW_BITS = 33  # monotonically_increasing_id() keeps the partition above these


def in_order(frame: DataFrame, *order: str | Column, place: str = "place") -> DataFrame:
    """``frame`` range-partitioned and sorted, with column ``place``, which
    rises in that order but has gaps between partitions.

    Write the result before ``positions`` reads it: ranges are sampled anew
    each time the plan runs.
    """
    return (frame.repartitionByRange(*order).sortWithinPartitions(*order)
            .withColumn(place, F.monotonically_increasing_id()))


def positions(stored: DataFrame, place: str = "place") -> DataFrame:
    """Turn the ``place`` of stored rows into their positions 1, 2, 3, ...

    Only the row count of each partition is gathered; there are as many as
    ``in_order`` made.
    """
    part = F.shiftright(place, _ROW_BITS)
    before = Window.orderBy("part_").rowsBetween(Window.unboundedPreceding, -1)
    starts = (stored.groupBy(part.alias("part_")).agg(F.count("*").alias("rows_"))
              .select("part_", F.coalesce(F.sum("rows_").over(before), F.lit(0)).alias("start_")))
    row = F.col(place).bitwiseAND((1 << _ROW_BITS) - 1)
    return (stored.join(F.broadcast(starts), part == F.col("part_"))
            .withColumn(place, F.col("start_") + row + 1).drop("part_", "start_"))
