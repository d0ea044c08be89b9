"""Totals at every level of several dimensions, with exact distinct prescriber counts."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSIONS = ["year", "territory", "specialty", "drug_type"]
# Claim lines whose prescribers one task sums for every subset. Each line can become a row per
# subset there, and all of them have to fit in a hash table.
LINES_PER_TASK = 100_000


def dashboard_cube(clean: DataFrame, dimensions: list[str] = DIMENSIONS) -> DataFrame:
    """Prescribers, claims and spend for each combination of values of each subset of dimensions.

    ``grouped_by`` names the subset; dimensions outside it are null. Claim
    lines are first summed per prescriber and combination. A prescriber has
    few of these, so they are brought together by ``npi`` and summed there for
    every subset, without another shuffle, in tasks small enough to do so in
    memory. Each prescriber then counts once per result row, and distinct
    counts become plain sums.
    """
    tasks = 1 + clean.count() // LINES_PER_TASK
    sums = [F.sum("claims").alias("claims"), F.sum("cost").alias("cost")]
    lines = clean.select(
        "npi", *dimensions, F.col("total_claim_count").alias("claims"), F.col("total_drug_cost").cast("decimal(18,2)").alias("cost")
    )
    subsets = [list(s) for size in range(len(dimensions), -1, -1) for s in combinations(dimensions, size)]
    kinds = {field.name: field.dataType for field in clean.schema}
    levels = F.array(
        *[
            F.struct(
                F.lit(",".join(subset)).alias("grouped_by"),
                *[(F.col(d) if d in subset else F.lit(None).cast(kinds[d])).alias(d) for d in dimensions],
            )
            for subset in subsets
        ]
    )
    keys = ["grouped_by", *dimensions]
    per_prescriber = (
        lines.groupBy("npi", *dimensions)
        .agg(*sums)
        .repartition(tasks, "npi")
        .select("npi", "claims", "cost", F.explode(levels).alias("level"))
        .select("npi", "claims", "cost", "level.*")
        .groupBy("npi", *keys)
        .agg(*sums)
    )
    return per_prescriber.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("long").alias("hcp_count"),
        F.sum("claims").cast("long").alias("total_claims"),
        F.sum("cost").cast("double").alias("total_drug_cost"),
    )
