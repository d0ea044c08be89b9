"""Planning jobs: snapshots of the past, published outputs, quartile cut points and gapless positions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from rxreach.operators import activity, ranking, recovery, scoring
from rxreach.plans import queries
from rxreach.plans.pipeline import ClaimsPipeline

FOLDER = data_dir("sf0.001")


@pytest.fixture(scope="module")
def run(spark):
    with queries.shared_run(spark, FOLDER):
        yield queries._pipeline(spark, FOLDER)


@pytest.mark.parametrize("n", [1, 2, 3, 6, 7, 30])
def test_cut_points_score_like_exact_positions(spark, n):
    # Many equal values, so that keys decide.
    table = spark.range(n).select(
        F.col("id").alias("npi"),
        (F.col("id") % 2).alias("frequency"),
        (F.col("id") % 3).cast("double").alias("volume"),
        (F.col("id") % 3).cast("decimal(38,2)").alias("volume_exact"),
    )
    scored = scoring.score_prescribers(table).select("npi", "F_score", "V_score")
    exact = scoring.quartile_scores(scoring.prescriber_ranks(table))
    assert sorted(scored.collect()) == sorted(exact.collect())


def test_scoring_does_not_join_or_sort_prescribers(run):
    plan = scoring.score_prescribers(run.rollup(), run.prescriber_count())._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Join", "Sort", "Exchange"))


def test_positions_have_no_gaps_in_large_groups(spark):
    table = spark.range(5000).select("id", F.when(F.col("id") % 10 == 0, "small").otherwise("large").alias("group"))
    order = [F.desc("id")]
    rows = ranking.group_positions(table, ["group"], order, "position").collect()
    for group in ("small", "large"):
        mine = sorted((r for r in rows if r["group"] == group), key=lambda r: -r["id"])
        assert [r["position"] for r in mine] == list(range(1, len(mine) + 1))


def test_planning_for_the_standard_year_gives_the_standard_tables(spark, run):
    plan = {r["npi"]: r for r in queries.plan_next_year(spark, FOLDER, as_of=2022).collect()}
    final = {r["npi"]: r for r in run.final().collect()}
    assert plan.keys() == final.keys()
    for column in ("R_score", "F_score", "V_score", "RFM_score", "segment"):
        assert all(plan[npi][column] == final[npi][column] for npi in plan)
    winback = {r["npi"]: (r["recovery_rate"], r["recoverable_volume"]) for r in run.winback().collect()}
    assert winback == {npi: (r["recovery_rate"], r["recoverable_volume"]) for npi, r in plan.items() if r["winback"]}


def test_segment_moves_add_up_to_both_snapshots(spark, run):
    moves = queries.segment_migration(spark, FOLDER).collect()
    assert sum(r["prescribers"] for r in moves) == run.at_end_of(2022).segmented().count()
    known = [r for r in moves if r["from_segment"] != "New"]
    assert sum(r["prescribers"] for r in known) == run.at_end_of(2021).segmented().count()
    assert all(r["spend_2021"] == 0 for r in moves if r["from_segment"] == "New")
    spend = run.clean().where("year = 2022").agg(F.sum("total_drug_cost")).first()[0]
    assert sum(r["spend_2022"] for r in moves) == pytest.approx(spend)


def test_backtest_counts_what_lapsed_prescribers_did(spark, run):
    rows = queries.winback_backtest(spark, FOLDER).collect()
    clean = run.clean().toPandas()
    past = clean[clean.year <= 2021].groupby("npi").agg(last=("year", "max"), volume=("total_drug_cost", "sum"))
    past = past.reset_index().sort_values(["volume", "npi"]).reset_index(drop=True)
    top = past[[max(1, (4 * r + len(past) - 2) // (len(past) - 1)) >= 4 for r in range(len(past))]]
    lapsed = top[top["last"] < 2021]
    after = clean[(clean.year == 2022) & clean.npi.isin(lapsed.npi)]
    assert sum(r["candidates"] for r in rows) == len(lapsed)
    assert sum(r["returned"] for r in rows) == after.npi.nunique()
    assert sum(r["past_volume"] for r in rows) == pytest.approx(lapsed.volume.sum())
    assert sum(r["actual_volume"] for r in rows) == pytest.approx(after.total_drug_cost.sum())


def test_activity_is_learned_from_the_past_only(spark):
    annual = ClaimsPipeline(spark, data_dir("sf0.01")).annual()
    found = activity.next_year_activity(annual, 2021).toPandas()
    ranks, active = found.probability.rank(), found.active
    n, others = active.sum(), (~active).sum()
    assert (ranks[active].sum() - n * (n + 1) / 2) / (n * others) >= 0.7
    assert abs(found.probability.mean() - active.mean()) <= 0.1
    blind = activity.next_year_activity(annual.where("year <= 2021"), 2021).toPandas()
    assert found.set_index("npi").probability.to_dict() == pytest.approx(blind.set_index("npi").probability.to_dict())
    assert not blind.active.any()


def test_only_one_fitting_prescriber_recovers_a_line(spark):
    # Made-up prescribers; lines 6 to 11 lack an id.
    people = [
        (1, 10, "Ames", "Jo", "TX"), (2, 10, "AMES ", "Jo", "tx"), (3, 11, "Ames", "Al", "TX"), (4, 12, "Clinic", None, "CA"),
        (5, 13, " ", "Jo", "TX"), (6, None, "ames", " JO\u00a0", "TX"), (7, None, "Ames", "", "TX"), (8, None, "Clinic", "Jo", "CA"),
        (9, None, "clinic", None, "CA"), (10, None, " ", "Jo", "TX"), (11, None, "Ames", "Jo", None),
    ]
    names = "record_id long, npi long, nppes_provider_last_org_name string, nppes_provider_first_name string, nppes_provider_state string"
    raw = spark.createDataFrame(people, names).selectExpr(
        "*", "'US' as nppes_provider_country", "'' as ge65_suppress_flag", "5L as total_claim_count", "2.5D as total_drug_cost"
    )
    rows = recovery.match_unidentified(raw).collect()
    assert {r["record_id"]: (r["candidates"], r["npi"]) for r in rows} == {
        6: (1, 10), 7: (2, None), 8: (0, None), 9: (1, 12), 10: (0, None), 11: (0, None)
    }


def test_recovered_lines_are_clean_lines_of_their_own(spark, scratch):
    lines = queries.recover_unidentified_claims(spark, FOLDER, scratch)
    recovered = spark.read.parquet(f"{scratch}/unidentified/recovered")
    assert recovered.count() == lines.where("npi is not null").count() > 0
    assert spark.read.parquet(f"{scratch}/unidentified/review").count() == lines.where("npi is null").count()
    assert recovered.columns == queries.clean_claims(spark, FOLDER).columns
