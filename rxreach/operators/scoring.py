"""Recency / frequency / volume scoring of prescribers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxreach.functions import round_half_even
from rxreach.operators.cutpoints import quartile_cut_points, score_by_cut_points
from rxreach.operators.ranking import ordinal_rank, quartile_score, rank_partitions

# The latest service year of the standard run.
AS_OF_YEAR = 2022
# Weights of the recency, frequency and volume scores in the weighted score.
RFM_WEIGHTS = (0.25, 0.35, 0.40)
SCORE_COLUMNS = ("R_score", "F_score", "V_score")
NORM_COLUMNS = ("R_norm", "F_norm", "V_norm")


def recency_scores(as_of: int = AS_OF_YEAR) -> dict[int, int]:
    """Score per last active service year, 4 for ``as_of`` itself; years not listed score 1."""
    return {as_of - gap: 4 - gap for gap in range(4)}


def recency_score(year: Column, as_of: int = AS_OF_YEAR) -> Column:
    scores, expr = recency_scores(as_of), None
    for y, s in scores.items():
        expr = F.when(year == y, F.lit(s)) if expr is None else expr.when(year == y, F.lit(s))
    return expr.otherwise(F.lit(1)).cast("int")


def rfm_score(r: Column, f: Column, v: Column, weights=RFM_WEIGHTS) -> Column:
    """Weighted score, rounded half to even at 3 dp; range 1..4."""
    wr, wf, wv = weights
    return round_half_even(r * F.lit(wr) + f * F.lit(wf) + v * F.lit(wv), 3)


def prescriber_ranks(rollup: DataFrame, n: int | None = None) -> DataFrame:
    """(npi, frequency, volume, frequency_rank, volume_rank), exact over all prescribers.

    Volume is ranked on the exact decimal sum of costs. ``n``, the number of
    prescribers, sizes the range partitions; it is counted when not given.
    """
    n = rollup.count() if n is None else n
    parts = rank_partitions(rollup.sparkSession, n)
    base = rollup.select("npi", "frequency", "volume", "volume_exact")
    by_frequency = ordinal_rank(base, "frequency", "npi", "frequency_rank", parts)
    return ordinal_rank(by_frequency, "volume_exact", "npi", "volume_rank", parts)


def quartile_scores(ranks: DataFrame, n: int | None = None) -> DataFrame:
    """(npi, F_score, V_score) from the global ranks and the prescriber count."""
    n = ranks.count() if n is None else n
    return ranks.select(
        "npi",
        quartile_score(F.col("frequency_rank"), F.lit(n)).alias("F_score"),
        quartile_score(F.col("volume_rank"), F.lit(n)).alias("V_score"),
    )


def score_stats(scored: DataFrame) -> dict[str, tuple[float, float]]:
    """Mean and population standard deviation of each score: one small aggregate."""
    row = scored.agg(
        *[F.avg(c).alias(f"{c}_mean") for c in SCORE_COLUMNS],
        *[F.stddev_pop(c).alias(f"{c}_std") for c in SCORE_COLUMNS],
    ).first()
    return {c: (row[f"{c}_mean"] or 0.0, row[f"{c}_std"] or 0.0) for c in SCORE_COLUMNS}


def standardize(value: Column, mean: float, std: float) -> Column:
    """Z-score with the population deviation; 0 when the deviation is 0."""
    if not std:
        return F.lit(0.0)
    return (value - F.lit(mean)) / F.lit(std)


def score_prescribers(rollup: DataFrame, n: int | None = None) -> DataFrame:
    """Rollup plus ``F_score`` and ``V_score``: equal-count quartiles of claims and of exact spend.

    Rows are compared with the few that begin each quartile, so prescribers
    are neither sorted nor joined. The scores equal ``quartile_scores``.
    """
    cuts = quartile_cut_points(
        rollup.select("npi", "frequency", "volume_exact"),
        ["frequency", "volume_exact"],
        "npi",
        rollup.count() if n is None else n,
    )
    return rollup.withColumns(
        {
            "F_score": score_by_cut_points(F.col("frequency"), F.col("npi"), cuts["frequency"]),
            "V_score": score_by_cut_points(F.col("volume_exact"), F.col("npi"), cuts["volume_exact"]),
        }
    )


def build_rfm(rollup: DataFrame, n: int | None = None, as_of: int = AS_OF_YEAR) -> DataFrame:
    """Rollup plus R/F/V scores, weighted score and standardised scores."""
    scored = score_prescribers(rollup, n).withColumn("R_score", recency_score(F.col("recency_year"), as_of))
    scored = scored.withColumn(
        "RFM_score", rfm_score(F.col("R_score"), F.col("F_score"), F.col("V_score"))
    )
    stats = score_stats(scored)
    for score, norm in zip(SCORE_COLUMNS, NORM_COLUMNS):
        mean, std = stats[score]
        scored = scored.withColumn(norm, standardize(F.col(score), mean, std))
    return scored
