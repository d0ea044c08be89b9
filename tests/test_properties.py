"""Properties that must hold on any data: ranks, quartiles, conservation, shares."""

from __future__ import annotations

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import data_dir
from rxreach.operators.ranking import ordinal_rank, quartile_score
from rxreach.plans.pipeline import ClaimsPipeline


@settings(max_examples=15, deadline=None)
@given(
    values=st.lists(st.integers(min_value=0, max_value=6), min_size=1, max_size=60),
    parts=st.integers(min_value=1, max_value=7),
)
def test_rank_is_a_permutation_ordered_by_value_then_key(spark, values, parts):
    rows = [(i * 7 + 3, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "npi long, v long").repartition(3)
    ranked = {r["npi"]: r["r"] for r in ordinal_rank(df, "v", "npi", "r", parts).collect()}
    expected = {npi: i + 1 for i, (npi, _) in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))}
    assert ranked == expected


@pytest.mark.parametrize("n", list(range(2, 41)) + [97, 150, 1001])
def test_quartile_formula_equals_equal_count_bins(spark, n):
    positions = pd.Series(range(1, n + 1), dtype="float64")
    bins = pd.qcut(positions, q=4, labels=[1, 2, 3, 4]).astype(int).tolist()
    df = spark.range(1, n + 1).select(quartile_score(F.col("id"), F.lit(n)).alias("q"))
    assert [r["q"] for r in df.orderBy(F.monotonically_increasing_id()).collect()] == bins


@pytest.fixture(scope="module")
def pipeline(spark):
    return ClaimsPipeline(spark, data_dir("odd"))


def test_funnel_accounts_for_every_line(pipeline):
    raw_rows = pipeline.raw().count()
    funnel = pipeline.funnel().orderBy("step").collect()
    dropped = sum(r["dropped"] for r in funnel)
    assert funnel[-1]["remaining"] == raw_rows - dropped == pipeline.clean().count()
    assert pipeline.rejected().count() + pipeline.clean().count() == raw_rows


def test_claims_are_conserved_from_lines_to_prescribers_to_years(pipeline):
    total = pipeline.clean().agg(F.sum("total_claim_count")).first()[0]
    assert pipeline.rollup().agg(F.sum("frequency")).first()[0] == total
    assert pipeline.annual().agg(F.sum("annual_claims")).first()[0] == total


def test_prescriber_table_laws(pipeline):
    rfm = pipeline.prescribers()
    stats = rfm.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("npi").alias("d"),
        F.min("RFM_score").alias("lo"),
        F.max("RFM_score").alias("hi"),
        F.min("R_score").alias("rlo"),
        F.max("R_score").alias("rhi"),
    ).first()
    assert stats["n"] == stats["d"]
    assert 1 <= stats["lo"] <= stats["hi"] <= 4
    assert 1 <= stats["rlo"] <= stats["rhi"] <= 4


def test_segments_obey_kmeans_laws(pipeline):
    from rxreach.operators.segments import collect_points, nearest

    clustering = pipeline.clustering()
    points = collect_points(pipeline.points())
    for p in points:
        assert clustering.assignment[p.scores] == nearest(p.coords, clustering.centers)
    labels = pipeline.segment_labels().where(F.col("prescribers") > 0).orderBy("cluster").collect()
    assert len({r["segment"] for r in labels}) == len(labels)
    by_mean = sorted(labels, key=lambda r: (-r["mean_rfm"], r["cluster"]))
    names = ["High Priority", "Growth", "Maintenance", "Dormant"]
    assert [r["segment"] for r in by_mean] == names[: len(by_mean)]


def test_trend_missing_exactly_for_single_year(pipeline):
    final = pipeline.final()
    bad = final.where(
        (F.col("trend") == "Single Year") != F.col("yoy_slope_pct").isNull()
    ).count()
    assert bad == 0
    assert final.count() == pipeline.prescribers().count()


@settings(max_examples=10, deadline=None)
@given(
    texts=st.lists(
        st.text(
            alphabet=st.sampled_from(list("aBcÉñß-/' 1\t  　xYz.")),
            max_size=12,
        ),
        min_size=1,
        max_size=20,
    )
)
def test_trim_and_title_case_commute(spark, texts):
    from rxreach.functions import strip_unicode, title_case

    df = spark.createDataFrame([(t,) for t in texts], "s string")
    rows = df.select(
        strip_unicode(title_case("s")).alias("a"), title_case(strip_unicode("s")).alias("b")
    ).collect()
    assert all(r["a"] == r["b"] for r in rows)
