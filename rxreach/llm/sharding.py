"""Contiguous shards of nearly equal size from global prefix sums.

Rows are put in a global order and numbered without passing through one task:
each range partition sums its own sizes, the totals (one row per partition)
are prefix-summed, and every row adds its partition's offset to its running
sum. The line of all bytes is then cut at equal targets, and a row belongs to
the shard that holds its middle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxreach.operators.ranking import rank_partitions
from rxreach.sources.storage import checkpoint_root

_LOCAL_BITS = 33


def shard_by_size(rows: DataFrame, size: str, order: list[str], shards: int) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (position in the shard, from 0).

    Shards follow ``order`` and are equal in total ``size`` but for one row.
    Repeated keys are fine: equal rows are told apart by their place in the
    input, so even a key with most of the rows is dealt over many partitions.
    Sizes must be positive. An empty table stays empty. Existing columns named
    ``shard`` or ``slot`` are replaced. The rows are checkpointed once, so
    pass only the columns that are needed and join the rest by key.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    names = [c for c in rows.columns if c not in ("shard", "slot")]
    placed = (
        rows.select(*[F.col(f"`{c}`") for c in names], F.monotonically_increasing_id().alias("_row"))
        .repartitionByRange(rank_partitions(spark, rows.count()), *order, "_row")
        .sortWithinPartitions(*order, "_row")
        .withColumn("_place", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_place", _LOCAL_BITS))
        .drop("_row")
        .checkpoint(eager=True)
    )
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy("_part").agg(F.sum(size).alias("_size"), F.count(F.lit(1)).alias("_rows"))
    before = totals.select(
        "_part",
        F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_size_before"),
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows_before"),
        F.sum("_size").over(Window.partitionBy()).alias("_total"),
    )
    within = Window.partitionBy("_part").orderBy("_place")
    located = (
        placed.withColumn("_start", F.sum(size).over(within) - F.col(size))
        .withColumn("_nth", F.row_number().over(within) - 1)
        .join(F.broadcast(before), "_part")
        .withColumn("shard", F.expr(f"int((2 * (_size_before + _start) + `{size}`) * {shards} div (2 * _total))"))
        .withColumn("_nth", F.col("_rows_before") + F.col("_nth"))
    )
    first = located.groupBy("shard").agg(F.min("_nth").alias("_first"))
    return located.join(F.broadcast(first), "shard").select(
        *[F.col(f"`{c}`") for c in names], "shard", (F.col("_nth") - F.col("_first")).alias("slot")
    )
