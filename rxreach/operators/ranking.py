"""Exact global ordinal ranks and equal-count quartile scores, fully distributed.

A window without ``partitionBy`` would pull every prescriber into one task.
Instead the rows are range-partitioned on (value, key), sorted inside each
partition and numbered there; the per-partition row counts (one small row per
partition) are prefix-summed and added back as offsets. Because range bounds
are sampled, the numbered rows are checkpointed to reliable storage before
counting, so counts and local positions always come from the same partition
assignment, even if executors are lost and tasks rerun.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxreach.sources.storage import checkpoint_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits
# Target rows per range partition: a few hundred MB of narrow rows at most.
ROWS_PER_PARTITION = 2_000_000


def rank_partitions(spark, rows: int) -> int:
    """At least the shuffle setting, and enough partitions that none is oversized."""
    configured = max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
    return max(configured, -(-rows // ROWS_PER_PARTITION))


def ordinal_rank(
    df: DataFrame,
    value: str,
    key: str,
    rank_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``rank_col``: position 1..n when ordered by ``value`` then ``key`` ascending.

    ``key`` must be unique, so the order is total and the rank is a
    permutation of 1..n whatever the partitioning.
    """
    checkpoint_root(df.sparkSession)
    parts = num_partitions or rank_partitions(df.sparkSession, df.count())
    numbered = (
        df.repartitionByRange(parts, F.col(value), F.col(key))
        .sortWithinPartitions(value, key)
        .withColumn("_rank_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    located = numbered.withColumn(
        "_rank_part", F.shiftright(F.col("_rank_mid"), _LOCAL_BITS)
    ).withColumn("_rank_pos", F.col("_rank_mid").bitwiseAND((1 << _LOCAL_BITS) - 1))
    # One row per non-empty partition: a table bounded by the partition count.
    counts = located.groupBy("_rank_part").agg(F.count(F.lit(1)).alias("_rank_n"))
    before = Window.orderBy("_rank_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_rank_part", F.coalesce(F.sum("_rank_n").over(before), F.lit(0)).alias("_rank_offset")
    )
    return located.join(F.broadcast(offsets), "_rank_part").select(
        *[F.col(f"`{c}`") for c in df.columns],
        (F.col("_rank_offset") + F.col("_rank_pos") + 1).cast("long").alias(rank_col),
    )


def quartile_score(rank: Column, n: Column) -> Column:
    """Equal-count quartile of position ``rank`` among ``n``: 1..4.

    Bins cut positions 1..n at their 0/25/50/75/100% points, which is
    max(1, floor((4(r-1) + n - 2) / (n - 1))); n = 1 scores 1. This is not
    ``ntile``, which deals rows round-robin and disagrees when n mod 4 is 2 or 3.
    """
    r = rank.cast("long")
    nn = n.cast("long")
    numerator = F.lit(4) * (r - 1) + nn - 2
    score = F.when(nn <= 1, F.lit(1)).otherwise(
        F.greatest(F.lit(1), F.floor(numerator / (nn - 1)).cast("long"))
    )
    return F.least(score, F.lit(4)).cast("int")


def group_positions(df: DataFrame, groups: list[str], order: list[Column], position: str) -> DataFrame:
    """Add ``position``: 1..n without gaps inside each group, in the given order.

    Rows are range-partitioned by group and order, so a large group spreads
    over many tasks. A row's position is its place among its group's rows in
    its partition, plus those in earlier partitions. ``order`` must leave no ties.
    """
    checkpoint_root(df.sparkSession)
    parts = rank_partitions(df.sparkSession, df.count())
    keys = [*map(F.col, groups), *order]
    numbered = (
        df.repartitionByRange(parts, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_place", F.monotonically_increasing_id())
        .checkpoint(eager=True)
        .withColumn("_part", F.shiftright("_place", _LOCAL_BITS))
    )
    # One row per partition and group within it.
    pieces = numbered.groupBy("_part", *groups).agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.select("_part", *groups, (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    return numbered.join(offsets, ["_part", *groups]).select(
        *[F.col(f"`{c}`") for c in df.columns], (F.col("_place") + F.col("_shift") + 1).cast("long").alias(position)
    )
