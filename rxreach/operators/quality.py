"""Data-quality checks. Each returns (check, observed, passed) rows; none stops a run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxreach.operators.segments import SEGMENT_NAMES
from rxreach.operators.trends import SINGLE_YEAR

PLACEHOLDER_SPECIALTY = "Unknown"


def check_clean_specialty(clean: DataFrame) -> DataFrame:
    """No clean line keeps the placeholder specialty."""
    return clean.agg(
        F.count_if(F.col("specialty") == PLACEHOLDER_SPECIALTY).cast("long").alias("observed")
    ).select(
        F.lit("unknown_specialty").alias("check"),
        "observed",
        (F.col("observed") == 0).alias("passed"),
    )


def check_rfm_invariants(rfm: DataFrame) -> DataFrame:
    """Recency score within 1..4, top weighted score 4.0, npi unique."""
    stats = rfm.agg(
        F.min("R_score").cast("double").alias("r_min"),
        F.max("R_score").cast("double").alias("r_max"),
        F.max("RFM_score").cast("double").alias("rfm_max"),
        (F.count(F.lit(1)) - F.count_distinct("npi")).cast("double").alias("dups"),
    )
    rows = stats.selectExpr(
        "stack(4,"
        " 'r_score_min', r_min, coalesce(r_min >= 1, false),"
        " 'r_score_max', r_max, coalesce(r_max <= 4, false),"
        " 'rfm_score_max', rfm_max, coalesce(rfm_max = 4.0, false),"
        " 'duplicate_npi', dups, dups = 0"
        ") as (check, observed, passed)"
    )
    return rows


def check_segment_order(summary: DataFrame) -> DataFrame:
    """Segments sorted by mean score (2 dp) descending, names ascending on ties,
    come out in label order."""
    ordered = summary.select(
        F.sort_array(
            F.collect_list(F.struct(-F.col("avg_rfm").cast("double"), F.col("segment")))
        ).alias("_ordered")
    )
    observed = F.array_join(F.transform(F.col("_ordered"), lambda s: s["segment"]), ",")
    expected = ",".join(SEGMENT_NAMES)
    return ordered.select(
        F.lit("segment_order").alias("check"),
        observed.alias("observed"),
        (observed == F.lit(expected)).alias("passed"),
    )


def check_trend_invariants(final: DataFrame) -> DataFrame:
    """The slope is missing exactly for single-year prescribers."""
    slope = F.col("yoy_slope_pct")
    single = F.col("trend") == SINGLE_YEAR
    stats = final.agg(
        F.count_if(single & slope.isNotNull()).cast("long").alias("a"),
        F.count_if(~single & (slope.isNull() | F.isnan(slope))).cast("long").alias("b"),
    )
    return stats.selectExpr(
        "stack(2, 'single_year_with_slope', a, a = 0,"
        " 'multi_year_without_slope', b, b = 0) as (check, observed, passed)"
    )


__all__ = [
    "check_clean_specialty",
    "check_rfm_invariants",
    "check_segment_order",
    "check_trend_invariants",
]
