"""Named jobs over a folder of input tables, each returning its result DataFrame.

Every function takes a ``SparkSession`` and the folder that holds
``partd_claims.parquet`` and the lookup tables, runs the stages it needs,
writes the tables and files its job is responsible for, and returns the
result. Jobs that write take ``out_dir``, where their tables replace those of
an earlier call; without it they use a fresh folder under the session's
checkpoint directory.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxreach.operators import (
    activity,
    approx,
    cleaning,
    cube,
    deliveries,
    planning,
    quality,
    recovery,
    rollup,
    scoring,
    segments,
    trends,
)
from rxreach.operators import winback as winback_ops
from rxreach.plans.pipeline import RESTARTS, ClaimsPipeline
from rxreach.sources.schemas import ROLLUP_COLUMNS
from rxreach.sources.sinks import write_csv, write_parquet, write_text_report


_shared: dict[tuple[str, str], ClaimsPipeline] = {}


@contextmanager
def shared_run(spark: SparkSession, input_root: str, out_dir: str | None = None) -> Iterator[None]:
    """Let the named jobs called inside share one run's stage tables.

    Outside this context every job builds its stages in a fresh folder;
    inside it, jobs over ``input_root`` reuse the stages already written.
    """
    from rxreach.plans.pipeline import FIXED_START

    previous = {k: v for k, v in _shared.items() if k[0] == input_root}
    _shared[(input_root, FIXED_START)] = ClaimsPipeline(spark, input_root, out_dir=out_dir)
    _shared[(input_root, RESTARTS)] = ClaimsPipeline(
        spark, input_root, out_dir=f"{out_dir}-restarts" if out_dir else None, segmentation=RESTARTS
    )
    try:
        yield
    finally:
        for key in [k for k in _shared if k[0] == input_root]:
            del _shared[key]
        _shared.update(previous)


def _pipeline(spark: SparkSession, input_root: str, **kwargs) -> ClaimsPipeline:
    from rxreach.plans.pipeline import FIXED_START

    shared = _shared.get((input_root, kwargs.get("segmentation", FIXED_START)))
    if shared is not None and shared.spark is spark and not kwargs.get("out_dir"):
        return shared
    return ClaimsPipeline(spark, input_root, **kwargs)


# -- ingest and cleaning ---------------------------------------------------
def ingest_raw_claims(spark: SparkSession, input_root: str) -> DataFrame:
    """Every delivered line unchanged, under the declared and checked raw schema."""
    return _pipeline(spark, input_root).raw()


def clean_claims(spark: SparkSession, input_root: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean claims table and its per-rule drop counts; return the table."""
    p = _pipeline(spark, input_root, out_dir=out_dir)
    clean = p.clean()
    p.funnel()
    return clean


def rejected_claims(spark: SparkSession, input_root: str, out_dir: str | None = None) -> DataFrame:
    """Write the quarantine table of dropped lines, tagged with the first failed rule."""
    return _pipeline(spark, input_root, out_dir=out_dir).rejected()


def raw_profile(spark: SparkSession, input_root: str) -> DataFrame:
    return cleaning.raw_profile(_pipeline(spark, input_root).raw())


def cleaning_funnel(spark: SparkSession, input_root: str) -> DataFrame:
    return cleaning.cleaning_funnel(_pipeline(spark, input_root).raw())


def clean_profile(spark: SparkSession, input_root: str) -> DataFrame:
    return cleaning.clean_profile(_pipeline(spark, input_root).clean_lines())


def specialty_normalization_audit(spark: SparkSession, input_root: str) -> DataFrame:
    p = _pipeline(spark, input_root)
    return cleaning.specialty_normalization_audit(p.raw(), p.lookups())


def state_territory_audit(spark: SparkSession, input_root: str) -> DataFrame:
    p = _pipeline(spark, input_root)
    return cleaning.state_territory_audit(p.raw(), p.lookups())


def drug_name_audit(spark: SparkSession, input_root: str) -> DataFrame:
    p = _pipeline(spark, input_root)
    return cleaning.drug_name_audit(p.raw(), p.lookups())


def late_arrival_profile(spark: SparkSession, input_root: str) -> DataFrame:
    return cleaning.late_arrival_profile(_pipeline(spark, input_root).raw())


def check_clean_specialty(spark: SparkSession, input_root: str) -> DataFrame:
    return quality.check_clean_specialty(_pipeline(spark, input_root).clean_lines())


# -- prescribers and scores ------------------------------------------------
def prescriber_rollup(spark: SparkSession, input_root: str) -> DataFrame:
    return _pipeline(spark, input_root).rollup().select(*ROLLUP_COLUMNS)


def prescriber_ordinal_ranks(spark: SparkSession, input_root: str) -> DataFrame:
    return (
        _pipeline(spark, input_root)
        .ranks()
        .select("npi", "frequency", "volume", "frequency_rank", "volume_rank")
    )


def quartile_scores(spark: SparkSession, input_root: str) -> DataFrame:
    from rxreach.operators.scoring import quartile_scores as score

    p = _pipeline(spark, input_root)
    return score(p.ranks(), p.prescriber_count())


def build_prescriber_rfm(spark: SparkSession, input_root: str, out_dir: str | None = None) -> DataFrame:
    """Write the prescriber table, replacing any previous one; return it."""
    return _pipeline(spark, input_root, out_dir=out_dir).prescribers()


def check_rfm_invariants(spark: SparkSession, input_root: str) -> DataFrame:
    return quality.check_rfm_invariants(_pipeline(spark, input_root).prescribers())


def _report_with_csv(p: ClaimsPipeline, name: str, df: DataFrame) -> DataFrame:
    write_csv(df, p.path(f"reports/{name}"), single_file=True)
    return df


# -- segments --------------------------------------------------------------
def segment_prescribers(spark: SparkSession, input_root: str, out_dir: str | None = None) -> DataFrame:
    """Seeded k-means restarts; write the segmented prescriber table; return it."""
    p = _pipeline(spark, input_root, out_dir=out_dir, segmentation=RESTARTS)
    return p.segmented().select(
        "npi", "R_norm", "F_norm", "V_norm", "RFM_score", "cluster", "segment"
    )


def segment_prescribers_fixed_start(spark: SparkSession, input_root: str) -> DataFrame:
    return _pipeline(spark, input_root).segmented().select("npi", "cluster", "segment")


def segment_labels(spark: SparkSession, input_root: str) -> DataFrame:
    return _pipeline(spark, input_root).segment_labels().where(F.col("prescribers") > 0)


def segment_summary(spark: SparkSession, input_root: str) -> DataFrame:
    return segments.segment_summary(_pipeline(spark, input_root).segmented())


def segment_spend_share(spark: SparkSession, input_root: str) -> DataFrame:
    return segments.segment_spend_share(_pipeline(spark, input_root).segmented())


def segment_silhouette(spark: SparkSession, input_root: str) -> DataFrame:
    return segments.silhouette(_pipeline(spark, input_root).assigned_points())


def sample_prescribers(spark: SparkSession, input_root: str) -> DataFrame:
    return segments.sample_prescribers(
        _pipeline(spark, input_root).prescribers().select("npi", "R_norm", "F_norm", "V_norm")
    )


def segment_silhouette_sampled(spark: SparkSession, input_root: str) -> DataFrame:
    p = _pipeline(spark, input_root)
    sample = segments.sample_prescribers(p.segmented())
    result = segments.silhouette(segments.score_points(sample, extra=("cluster",)))
    return result.select(
        F.col("prescribers").alias("sampled"), "silhouette", "actionable"
    )


def check_segment_order(spark: SparkSession, input_root: str) -> DataFrame:
    return quality.check_segment_order(
        segments.segment_summary(_pipeline(spark, input_root).segmented())
    )


def segment_trend_counts(spark: SparkSession, input_root: str) -> DataFrame:
    return trends.segment_trend_counts(_pipeline(spark, input_root).final())


# -- trends ----------------------------------------------------------------
def annual_claims(spark: SparkSession, input_root: str) -> DataFrame:
    return _pipeline(spark, input_root).annual()


def prescriber_yoy_trend(spark: SparkSession, input_root: str) -> DataFrame:
    return _pipeline(spark, input_root).trends()


def build_trends(spark: SparkSession, input_root: str, out_dir: str | None = None) -> DataFrame:
    """Write the final prescriber table; return it."""
    return _pipeline(spark, input_root, out_dir=out_dir).final()


def trend_distribution(spark: SparkSession, input_root: str) -> DataFrame:
    return trends.trend_distribution(_pipeline(spark, input_root).final())


def check_trend_invariants(spark: SparkSession, input_root: str) -> DataFrame:
    return quality.check_trend_invariants(_pipeline(spark, input_root).final())


# -- win-back --------------------------------------------------------------
def build_winback(spark: SparkSession, input_root: str, out_dir: str | None = None) -> DataFrame:
    """Write the win-back table; return it."""
    return _pipeline(spark, input_root, out_dir=out_dir).winback()


def winback_summary(spark: SparkSession, input_root: str) -> DataFrame:
    return winback_ops.winback_summary(_pipeline(spark, input_root).winback())


# -- planning --------------------------------------------------------------
def plan_next_year(spark: SparkSession, input_root: str, as_of: int = 2023, out_dir: str | None = None) -> DataFrame:
    """Scores, segments and win-back values for another planning year than the standard one."""
    p = ClaimsPipeline(spark, input_root, out_dir=out_dir, as_of=as_of)
    return planning.planning_table(p.segmented(), p.lookups().specialty_factors, as_of)


def territory_call_plan(spark: SparkSession, input_root: str, out_dir: str | None = None) -> DataFrame:
    """Write the visit plan and the re-engagement list as two tables; return both together."""
    p = _pipeline(spark, input_root, out_dir=out_dir)
    plan = p.stage("call_plan/all", lambda: planning.territory_call_plan(p.final(), p.winback()))
    for track in (planning.VISITS, planning.RE_ENGAGEMENT):
        write_parquet(plan.where(F.col("track") == track), p.path(f"call_plan/{track}"))
    return plan


def _spend(clean: DataFrame) -> DataFrame:
    return clean.select("npi", "year", F.col("total_drug_cost").cast("decimal(18,2)").alias("cost"))


def segment_migration(spark: SparkSession, input_root: str, years: tuple[int, int] = (2021, 2022)) -> DataFrame:
    """How prescribers and spend moved between segments from one year's plan to the next."""
    p = _pipeline(spark, input_root)
    before, after = (p.at_end_of(year).segmented() for year in years)
    return planning.segment_migration(before, after, _spend(p.clean()), years)


def winback_backtest(spark: SparkSession, input_root: str, as_of: int = 2021) -> DataFrame:
    """Expected and real spend, in the year after ``as_of``, of prescribers who had lapsed by then."""
    p = _pipeline(spark, input_root)
    past = p.at_end_of(as_of)
    scored = scoring.score_prescribers(past.rollup(), past.prescriber_count())
    outcome = _spend(p.clean()).where(F.col("year") == as_of + 1)
    return planning.winback_backtest(scored, p.lookups().specialty_factors, outcome, as_of)


def score_weight_backtest(spark: SparkSession, input_root: str, as_of: int = 2021) -> DataFrame:
    """How much of the spend after ``as_of`` each choice of score weights would have caught."""
    p = _pipeline(spark, input_root)
    past = p.at_end_of(as_of)
    scored = scoring.score_prescribers(past.rollup(), past.prescriber_count()).withColumn(
        "R_score", scoring.recency_score(F.col("recency_year"), as_of)
    )
    return planning.score_weight_backtest(scored, _spend(p.clean()).where(F.col("year") == as_of + 1))


def next_year_activity(spark: SparkSession, input_root: str, upto: int = 2021) -> DataFrame:
    """The chance that each prescriber known by ``upto`` prescribes in the year after, and whether it did."""
    return activity.next_year_activity(_pipeline(spark, input_root).annual(), upto)


def dashboard_cube(spark: SparkSession, input_root: str) -> DataFrame:
    """Totals at all sixteen levels of year, territory, specialty and drug type."""
    return cube.dashboard_cube(_pipeline(spark, input_root).clean_lines())


def brand_share_shift(spark: SparkSession, input_root: str) -> DataFrame:
    """Each prescriber's brand share per year and how it changed."""
    return rollup.brand_share_shift(_pipeline(spark, input_root).clean_lines())


def drug_prescriber_flow(spark: SparkSession, input_root: str) -> DataFrame:
    """Prescribers gained, kept, won back and lost per drug and year."""
    return rollup.drug_prescriber_flow(_pipeline(spark, input_root).clean_lines())


def delivery_reconciliation(spark: SparkSession, input_root: str) -> DataFrame:
    """Lines received, repeated, rejected and accepted per delivery file."""
    return deliveries.delivery_reconciliation(_pipeline(spark, input_root).raw())


def recover_unidentified_claims(spark: SparkSession, input_root: str, out_dir: str | None = None) -> DataFrame:
    """Give lines without a prescriber id the one that fits; return all such lines.

    Recovered lines are cleaned and written as a table of their own, the
    others, with all raw columns, as a table for review.
    """
    p = _pipeline(spark, input_root, out_dir=out_dir)
    lines = p.stage("unidentified/all", lambda: recovery.match_unidentified(p.raw()))
    found = lines.where("npi is not null").drop("candidates")
    p.stage("unidentified/recovered", lambda: cleaning.clean_claims(found, p.lookups()))
    p.stage("unidentified/review", lambda: lines.where("npi is null"))
    return lines.select("record_id", "candidates", "npi", "year", "total_claim_count", "total_drug_cost")


# -- approximate -----------------------------------------------------------
def approx_distinct_prescribers(spark: SparkSession, input_root: str) -> DataFrame:
    return approx.approx_distinct_prescribers(_pipeline(spark, input_root).clean_lines())


def approx_quartile_cutoffs(spark: SparkSession, input_root: str) -> DataFrame:
    return approx.approx_quartile_cutoffs(_pipeline(spark, input_root).rollup())


# Where a published run puts its outputs.
PUBLISHED = {
    "clean": "processed/cms_clean.parquet",
    "prescribers": "processed/hcp_rfm.parquet",
    "segmented": "processed/hcp_segmented.parquet",
    "final": "processed/hcp_final.parquet",
    "winback": "processed/dormant_winback.parquet",
    "reports/top_states": "outputs/top_states.csv",
    "reports/brand_generic_share": "outputs/brand_generic_sov.csv",
    "reports/specialty_by_territory": "outputs/specialty_territory.csv",
    "exports/ranked_targets": "outputs/hcp_ranked_targets.csv",
    "exports/prescriber_export": "outputs/hcp_full_export.csv",
    "exports/annual_trend_export": "outputs/hcp_annual_trend.csv",
    "exports/business_summary": "outputs/business_insight_summary.txt",
}
