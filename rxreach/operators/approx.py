"""One-pass approximate statistics for very large claim volumes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HyperLogLog++ relative standard deviation; 0.01 keeps errors well inside 5%.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
QUARTILES = [0.25, 0.5, 0.75]


def approx_distinct_prescribers(clean: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per (territory, drug_type): HLL++ estimate of distinct npi, exact claim sum.

    Sketches merge map-side, so no (group, npi) pairs are shuffled.
    """
    return clean.groupBy("territory", "drug_type").agg(
        F.approx_count_distinct("npi", rsd).cast("double").alias("approx_prescribers"),
        F.sum("total_claim_count").cast("long").alias("total_claims"),
    )


def approx_quartile_cutoffs(
    rollup: DataFrame, accuracy: int = QUANTILE_ACCURACY, quantiles=QUARTILES
) -> DataFrame:
    """Quartile cut-points of prescriber claims and spend from a mergeable sketch.

    ``percentile_approx`` returns values present in the data, never
    interpolated, with rank error at most n / accuracy.
    """
    q = F.array(*[F.lit(v) for v in quantiles])
    cuts = rollup.agg(
        F.percentile_approx(F.col("frequency").cast("double"), q, accuracy).alias("frequency"),
        F.percentile_approx(F.col("volume"), q, accuracy).alias("volume"),
    )
    pairs = []
    for measure in ("frequency", "volume"):
        for i, quantile in enumerate(quantiles):
            pairs.append(f"'{measure}', {float(quantile)}D, {measure}[{i}]")
    return cuts.selectExpr(
        f"stack({len(pairs)}, {', '.join(pairs)}) as (measure, quantile, value)"
    ).select("measure", F.col("quantile").cast("double"), F.col("value").cast("double"))
