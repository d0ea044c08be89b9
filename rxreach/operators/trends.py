"""Year-over-year claim trends per prescriber."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxreach.functions import round_half_even

TREND_THRESHOLD = 10.0
MIN_YEARS = 2
SINGLE_YEAR = "Single Year"
TRENDS = ["Growing", "Stable", "Declining", SINGLE_YEAR]


def classify_trend(pct: Column, threshold: float = TREND_THRESHOLD) -> Column:
    """On the rounded slope: >= threshold Growing, <= -threshold Declining, else Stable."""
    return (
        F.when(pct >= threshold, F.lit("Growing"))
        .when(pct <= -threshold, F.lit("Declining"))
        .otherwise(F.lit("Stable"))
    )


def yoy_trend(annual: DataFrame, min_years: int = MIN_YEARS) -> DataFrame:
    """(npi, years, yoy_slope_pct, trend) for prescribers with at least ``min_years`` years.

    The least-squares slope of claims on year comes from exact integer sums,
    slope = (n*Sxy - Sx*Sy) / (n*Sxx - Sx^2), in one aggregate per prescriber
    (missing years are skipped, never zero-filled). The percentage is
    slope / (mean + 1e-9) * 100, rounded half to even at 2 dp, and the trend
    is decided on that rounded value.
    """
    x = (F.col("year") - F.lit(2000)).cast("decimal(38,0)")
    y = F.col("annual_claims").cast("decimal(38,0)")
    sums = annual.groupBy("npi").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(x).alias("sx"),
        F.sum(y).alias("sy"),
        F.sum(x * y).alias("sxy"),
        F.sum(x * x).alias("sxx"),
    )
    n = F.col("n").cast("decimal(38,0)")
    numerator = (n * F.col("sxy") - F.col("sx") * F.col("sy")).cast("double")
    denominator = (n * F.col("sxx") - F.col("sx") * F.col("sx")).cast("double")
    slope = numerator / denominator
    mean = F.col("sy").cast("double") / F.col("n").cast("double")
    pct = round_half_even(slope / (mean + F.lit(1e-9)) * F.lit(100.0), 2)
    return (
        sums.where(F.col("n") >= min_years)
        .select(
            "npi",
            F.col("n").cast("long").alias("years"),
            pct.alias("yoy_slope_pct"),
        )
        .withColumn("trend", classify_trend(F.col("yoy_slope_pct")))
    )


def attach_trend(prescribers: DataFrame, trends: DataFrame) -> DataFrame:
    """Left join; a prescriber without a fitted slope is 'Single Year' with a NULL slope."""
    return prescribers.join(trends.select("npi", "yoy_slope_pct", "trend"), "npi", "left").select(
        *[F.col(c) for c in prescribers.columns],
        F.col("yoy_slope_pct"),
        F.coalesce(F.col("trend"), F.lit(SINGLE_YEAR)).alias("trend"),
    )


def trend_distribution(final: DataFrame) -> DataFrame:
    """Prescribers per trend class, largest first."""
    return (
        final.groupBy("trend")
        .agg(F.count(F.lit(1)).cast("long").alias("prescribers"))
        .orderBy(F.desc("prescribers"), "trend")
    )


def segment_trend_counts(final: DataFrame) -> DataFrame:
    """Prescribers per (segment, trend) pair present."""
    return final.groupBy("segment", "trend").agg(
        F.count(F.lit(1)).cast("long").alias("prescribers")
    )
