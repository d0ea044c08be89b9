"""Planning from one year to the next: call plans, segment moves, and tests of win-back rates and score weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxreach.operators.ranking import group_positions
from rxreach.operators.scoring import RFM_WEIGHTS
from rxreach.operators.segments import SEGMENT_NAMES
from rxreach.operators.winback import DEFAULT_FACTOR, attach_factor, is_candidate, recoverable_volume, recovery_rate

NEW = "New"
VISITS, RE_ENGAGEMENT = "visits", "re-engagement"


def planning_table(segmented: DataFrame, specialty_factors: DataFrame, as_of: int) -> DataFrame:
    """Scores and segment of every prescriber, with the win-back value of lapsed high-spend ones."""
    rate = recovery_rate(F.col("recency_year"), F.coalesce("recovery_factor", F.lit(DEFAULT_FACTOR)), as_of)
    valued = (
        attach_factor(segmented, specialty_factors)
        .withColumn("winback", is_candidate())
        .withColumn("recovery_rate", F.when(F.col("winback"), rate))
        .withColumn("recoverable_volume", recoverable_volume())
    )
    return valued.select(
        "npi", "recency_year", "R_score", "F_score", "V_score", "RFM_score", "segment", "winback", "recovery_rate", "recoverable_volume"
    )


def territory_call_plan(final: DataFrame, winback: DataFrame) -> DataFrame:
    """Every prescriber's place in its territory's visits or on its re-engagement list.

    Visits go by segment, then score. Win-back candidates form the
    re-engagement track, by recoverable spend.
    """
    candidates = winback.select("npi", "recoverable_volume")
    on_visits = F.col("recoverable_volume").isNull()
    segment = F.array_position(F.array(*map(F.lit, SEGMENT_NAMES)), F.col("segment"))
    tracked = final.join(candidates, "npi", "left").select(
        "territory",
        F.when(on_visits, VISITS).otherwise(RE_ENGAGEMENT).alias("track"),
        "npi",
        "segment",
        "trend",
        F.when(
            on_visits & (F.col("segment") == SEGMENT_NAMES[0]),
            F.when(F.col("trend") == "Growing", "accelerate").when(F.col("trend") == "Declining", "protect"),
        ).alias("action"),
        F.when(on_visits, segment).otherwise(0).alias("_segment"),
        F.when(on_visits, F.col("RFM_score")).otherwise(F.col("recoverable_volume")).alias("_worth"),
    )
    order = [F.col("_segment"), F.desc("_worth"), F.col("npi")]
    return group_positions(tracked, ["territory", "track"], order, "position").select(
        "territory", "track", "position", "npi", "segment", "trend", "action"
    )


def segment_migration(before: DataFrame, after: DataFrame, spend: DataFrame, years: tuple[int, int]) -> DataFrame:
    """Prescribers and spend by segment in two snapshots (``npi, segment``).

    ``spend`` has ``npi, year, cost``; the two ``years`` name the spend columns.
    """
    by_year = spend.groupBy("npi").agg(*[F.sum(F.when(F.col("year") == y, F.col("cost"))).alias(f"spend_{y}") for y in years])
    moved = (
        after.select("npi", F.col("segment").alias("to_segment"))
        .join(before.select("npi", F.col("segment").alias("from_segment")), "npi", "left")
        .join(by_year, "npi", "left")
    )
    return moved.groupBy(F.coalesce("from_segment", F.lit(NEW)).alias("from_segment"), "to_segment").agg(
        F.count(F.lit(1)).cast("long").alias("prescribers"),
        *[F.coalesce(F.sum(f"spend_{y}"), F.lit(0)).cast("double").alias(f"spend_{y}") for y in years],
    )


def winback_backtest(scored: DataFrame, specialty_factors: DataFrame, outcome: DataFrame, as_of: int) -> DataFrame:
    """What lapsed high-spend prescribers of the past brought back, against what the rates expected.

    ``scored`` is the rollup of lines up to ``as_of`` with ``V_score``;
    ``outcome`` has ``npi, cost`` of the year that followed.
    """
    rate = recovery_rate(F.col("recency_year"), F.coalesce("recovery_factor", F.lit(DEFAULT_FACTOR)), as_of)
    lapsed = (
        attach_factor(scored.where((F.col("V_score") == 4) & (F.col("recency_year") != as_of)), specialty_factors)
        .withColumn("recovery_rate", rate)
        .withColumn("expected", recoverable_volume())
        .join(outcome.groupBy("npi").agg(F.sum("cost").alias("actual")), "npi", "left")
    )
    past = F.sum("volume_exact").cast("double")
    actual = F.coalesce(F.sum("actual"), F.lit(0)).cast("double")
    return lapsed.groupBy((F.lit(as_of) - F.col("recency_year")).cast("int").alias("gap")).agg(
        F.count(F.lit(1)).cast("long").alias("candidates"),
        F.count("actual").cast("long").alias("returned"),
        past.alias("past_volume"),
        F.sum("expected").alias("expected_volume"),
        actual.alias("actual_volume"),
        (actual / past).alias("actual_rate"),
    )


def score_weight_backtest(scored: DataFrame, outcome: DataFrame, best: float = 0.25, step: int = 5) -> DataFrame:
    """The share of next year's spend that the best-scoring prescribers bring, for every choice of weights.

    ``scored`` has the three scores of each prescriber, ``outcome`` has ``npi,
    cost`` of the year that followed. Weights are percentages in steps of
    ``step``. Where the limit of the ``best`` part falls within a group of
    equal scores, that group's spend counts in proportion.

    Prescribers are first added up by their three scores, at most 64 rows, so
    trying all weights costs the same for any number of prescribers.
    """
    spend = outcome.groupBy("npi").agg(F.sum("cost").alias("cost"))
    alike = (
        scored.join(spend, "npi", "left")
        .groupBy("R_score", "F_score", "V_score")
        .agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("cost"), F.lit(0)).cast("double").alias("spend"))
    )
    weights = ["r_weight", "f_weight", "v_weight"]
    weighted = (
        alike.withColumn("r_weight", F.explode(F.sequence(F.lit(0), F.lit(100), F.lit(step))))
        .withColumn("f_weight", F.explode(F.sequence(F.lit(0), 100 - F.col("r_weight"), F.lit(step))))
        .withColumn("v_weight", 100 - F.col("r_weight") - F.col("f_weight"))
    )
    score = F.col("r_weight") * F.col("R_score") + F.col("f_weight") * F.col("F_score") + F.col("v_weight") * F.col("V_score")
    groups = weighted.groupBy(*weights, score.alias("score")).agg(F.sum("n").alias("n"), F.sum("spend").alias("spend"))
    every = Window.partitionBy(*weights)
    upto = F.sum("n").over(every.orderBy(F.desc("score")))
    room = F.lit(best) * F.sum("n").over(every) - (upto - F.col("n"))
    part = F.greatest(F.lit(0.0), F.least(F.lit(1.0), room / F.col("n")))
    captured = groups.withColumn("captured", F.col("spend") * part).groupBy(*weights)
    in_use = F.lit(True)
    for name, weight in zip(weights, RFM_WEIGHTS):
        in_use = in_use & (F.col(name) == round(100 * weight))
    return captured.agg(
        F.when(F.sum("spend") != 0, 100 * F.sum("captured") / F.sum("spend")).alias("pct_captured")
    ).withColumn("in_use", in_use)
