"""Row numbers within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.storage import store


def number_rows(rows: DataFrame, group: str, order_by: Sequence[str]) -> DataFrame:
    """Add place (0, 1, ... in the order of `order_by`, NULLs first) and total (the group's rows).

    Rows are sorted by range over all tasks, so a large group is spread over many of them. The tables
    of range sizes have a row for each group in each range. The sort samples its input first: store
    `rows` if they are costly to compute.
    """
    order = [group, *order_by]
    ranged = store(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                   .select("*", F.spark_partition_id().alias("_range"),
                           F.monotonically_increasing_id().alias("_at")), "numbered")
    sizes = ranged.groupBy(group, "_range").agg(F.count(F.lit(1)).alias("_rows"), F.min("_at").alias("_first"))
    ranges = Window.partitionBy(group)
    starts = sizes.select(
        F.col(group).alias("_group"), F.col("_range").alias("_in"),
        (F.sum("_rows").over(ranges.orderBy("_range")) - F.col("_rows") - F.col("_first")).alias("_shift"),
        F.sum("_rows").over(ranges).alias("total"))
    return (ranged.join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_range") == F.col("_in")))
            .select(*rows.columns, (F.col("_at") + F.col("_shift")).alias("place"), "total"))
