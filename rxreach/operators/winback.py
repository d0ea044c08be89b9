"""Win-back valuation of lapsed high-spend prescribers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxreach.functions import round_half_even
from rxreach.operators.scoring import AS_OF_YEAR

# Base recovery rate by years since last activity: <= 2, exactly 3, more.
BASE_RATES = (0.28, 0.20, 0.14)
DEFAULT_FACTOR = 0.90
MAX_RATE = 0.35

WINBACK_COLUMNS = [
    "npi",
    "last_name",
    "specialty",
    "territory",
    "recency_year",
    "volume",
    "R_score",
    "V_score",
    "trend",
    "yoy_slope_pct",
    "recovery_rate",
    "recoverable_volume",
]


def is_candidate() -> Column:
    """Top spend quartile but least recent, whatever the segment."""
    return (F.col("V_score") == 4) & (F.col("R_score") == 1)


def winback_candidates(final: DataFrame) -> DataFrame:
    return final.where(is_candidate())


def attach_factor(prescribers: DataFrame, specialty_factors: DataFrame) -> DataFrame:
    """Add the specialty's ``recovery_factor``, null where none is listed."""
    factors = specialty_factors.select(
        F.col("specialty").alias("_factor_specialty"), F.col("recovery_factor")
    )
    joined = prescribers.join(factors, prescribers["specialty"] == factors["_factor_specialty"], "left")
    return joined.drop("_factor_specialty")


def recoverable_volume() -> Column:
    """Past spend times recovery rate, half to even at 0 dp."""
    return round_half_even(F.col("volume") * F.col("recovery_rate"), 0)


def recovery_rate(recency_year: Column, factor: Column, as_of: int = AS_OF_YEAR) -> Column:
    """min(base(gap) * factor rounded half to even at 4 dp, 0.35); gap = as_of - year."""
    gap = F.lit(as_of) - recency_year
    near, mid, far = BASE_RATES
    base = F.when(gap <= 2, F.lit(near)).when(gap == 3, F.lit(mid)).otherwise(F.lit(far))
    return F.least(round_half_even(base * factor, 4), F.lit(MAX_RATE))


def build_winback(final: DataFrame, specialty_factors: DataFrame, as_of: int = AS_OF_YEAR) -> DataFrame:
    """Candidates with recovery rate and recoverable spend (half to even at 0 dp)."""
    joined = attach_factor(winback_candidates(final), specialty_factors)
    rate = recovery_rate(
        F.col("recency_year"), F.coalesce(F.col("recovery_factor"), F.lit(DEFAULT_FACTOR)), as_of
    )
    valued = joined.withColumn("recovery_rate", rate).withColumn("recoverable_volume", recoverable_volume())
    return valued.select(*WINBACK_COLUMNS)


def winback_summary(winback: DataFrame) -> DataFrame:
    """Candidates, total recoverable spend (0 if none) and the unweighted mean rate."""
    return winback.agg(
        F.count(F.lit(1)).cast("long").alias("candidates"),
        F.coalesce(F.sum("recoverable_volume"), F.lit(0.0)).alias("recoverable_total"),
        F.avg("recovery_rate").alias("avg_recovery_rate"),
    )
