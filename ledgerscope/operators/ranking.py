"""Table-wide ordinal ranks and top-k without a single-partition window.

A window with no PARTITION BY runs in one task. ``ordinal_rank`` instead
range-partitions the rows on the sort keys, pins that assignment with a
reliable checkpoint, numbers rows inside each partition and adds the row
counts of all earlier partitions. Only one row per partition reaches the
broadcast side, so the work stays spread over the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def ordinal_rank(
    df: DataFrame,
    order_by: Sequence[Column],
    name: str = "rank",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: 1..n over the whole table in ``order_by`` order.

    ``order_by`` must be a total order (end with a unique key) for the rank to
    be deterministic. Reads the input twice from the checkpoint: once to count
    rows per partition and once to number them.
    """
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    staged = (
        df.repartitionByRange(parts, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_rid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    pid = F.shiftright(F.col("_rid"), _LOCAL_BITS)
    local = F.col("_rid") - F.shiftleft(pid, _LOCAL_BITS) + 1
    numbered = staged.select("*", pid.alias("_pid"), local.alias("_local"))
    counts = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a bounded table, summed in one task and broadcast.
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    ranked = numbered.join(F.broadcast(offsets), "_pid")
    return ranked.withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint")).drop(
        "_rid", "_pid", "_local", "_offset"
    )


def quartile_from_rank(rank: Column, n: Column) -> Column:
    """``max(1, ceil(4 (r - 1) / (n - 1)))`` in integers; 1 when n = 1.

    Equal-width cuts of the rank range, which is what an interpolated
    quantile cut of distinct ranks gives; it is not ``ntile``.
    """
    r = rank.cast("bigint")
    nn = n.cast("bigint")
    q = F.floor((F.lit(4) * (r - 1) + nn - 2) / (nn - 1)).cast("int")
    return F.when(nn <= 1, F.lit(1)).otherwise(F.greatest(F.lit(1), q))


def top_k(df: DataFrame, order_by: Sequence[Column], k: int, name: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order_by`` order, numbered 1..k in ``name``.

    The limit is planned as a distributed top-k (each task keeps k rows); only
    those k rows are numbered, in one small task.
    """
    head = df.orderBy(*order_by).limit(int(k))
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order_by)).cast("int"))
