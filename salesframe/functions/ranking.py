"""Row positions in a total order, computed across the cluster.

A global ``row_number()`` window pulls every row into one task, and a window
partitioned by customer pulls a hot customer's rows into one task. Both break
at scale, so ``positions`` numbers rows in three steps instead:

1. range-partition on (group keys, sort keys) and sort within partitions, so
   each partition holds one contiguous slice of the order and a hot group is
   split over several partitions;
2. number rows inside each partition and store them, so that both later
   passes see the very same numbers;
3. add, per (partition, group), the rows the group holds in earlier
   partitions. That table has one row per (partition, group) pair.

``small_positions`` is the plain window, for results whose size is bounded by
the business (the 40 offices, a top-100 list, the dozen product lines).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesframe.session import stored


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def small_positions(df: DataFrame, order: Sequence[str | Column],
                    group: Sequence[str] = (), name: str = "position") -> DataFrame:
    """``row_number`` over a window; only for results of bounded size."""
    w = Window.orderBy(*_cols(order))
    if group:
        w = Window.partitionBy(*group).orderBy(*_cols(order))
    return df.withColumn(name, F.row_number().over(w).cast("int"))


def _range_partitions(df: DataFrame) -> int:
    sc = df.sparkSession.sparkContext
    return max(2, sc.defaultParallelism * 2)


def positions(df: DataFrame, order: Sequence[str | Column],
              group: Sequence[str] = (), name: str = "position") -> DataFrame:
    """Number rows from 1 in ``order`` (within each ``group``), skew-safe.

    ``order`` must end in a unique key so that the numbering is deterministic.
    """
    keys = [*(F.col(g) for g in group), *_cols(order)]
    n = _range_partitions(df)
    ranged = (df.repartitionByRange(n, *keys)
              .sortWithinPartitions(*keys)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_idx", F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("long"), 33)))
    ranked = stored(ranged)
    if not group:
        # At most n rows: one per range partition.
        counts = ranked.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
        before = F.sum("_n").over(
            Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))
        offsets = counts.select("_pid", F.coalesce(before, F.lit(0)).alias("_before"))
        out = ranked.join(F.broadcast(offsets), "_pid")
        return out.withColumn(name, (F.col("_before") + F.col("_idx") + 1).cast("int")) \
            .drop("_pid", "_idx", "_before")
    firsts = ranked.groupBy("_pid", *group).agg(
        F.min("_idx").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(
        Window.partitionBy(*group).orderBy("_pid")
        .rowsBetween(Window.unboundedPreceding, -1))
    firsts = firsts.select("_pid", *[F.col(g).alias(f"_g{i}") for i, g in enumerate(group)],
                           "_first", F.coalesce(before, F.lit(0)).alias("_before"))
    cond = [ranked["_pid"] == firsts["_pid"]] + [
        ranked[g].eqNullSafe(firsts[f"_g{i}"]) for i, g in enumerate(group)]
    out = ranked.join(firsts, cond).withColumn(
        name, (F.col("_before") + F.col("_idx") - F.col("_first") + 1).cast("int"))
    return out.drop("_pid", "_idx", "_first", "_before",
                    *[f"_g{i}" for i in range(len(group))])
