"""Unit cases for the cleaning, scoring, trend, win-back and ranking rules.

Inputs are small rows built here; the lookup tables are the real ones from
the smallest data set. Names and ids in the rows are made up for the test.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from rxreach.functions import ratio_round_half_up, round_half_even, strip_unicode, title_case
from rxreach.operators import cleaning, rollup, scoring, segments, trends, winback
from rxreach.operators.ranking import ordinal_rank, quartile_score
from rxreach.sources.readers import TableLayout
from rxreach.sources.schemas import RAW_CLAIMS_SCHEMA


@pytest.fixture(scope="module")
def lookups(spark):
    return TableLayout(data_dir("sf0.001")).lookups(spark)


def raw_rows(spark, rows: list[dict]):
    """Raw claim lines with sensible defaults for every column not given."""
    base = {
        "record_id": 1,
        "npi": 1000000001,
        "nppes_provider_last_org_name": "DR_TEST",
        "nppes_provider_first_name": "ANA",
        "nppes_provider_state": "CA",
        "nppes_provider_country": "US",
        "specialty_description": "Cardiology",
        "drug_name": "Lipitor",
        "drug_type": "brand",
        "year": 2021,
        "total_claim_count": 10,
        "total_30_day_fill_count": 7,
        "total_drug_cost": 100.0,
        "total_day_supply": 300,
        "bene_count": 11,
        "ge65_suppress_flag": "",
        "source_file": "feed_test.csv",
        "received_at": None,
    }
    full = []
    for i, r in enumerate(rows):
        rec = dict(base, record_id=i + 1)
        rec.update(r)
        full.append(tuple(rec[f.name] for f in RAW_CLAIMS_SCHEMA.fields))
    return spark.createDataFrame(full, RAW_CLAIMS_SCHEMA)


def test_strip_and_title_case(spark):
    df = spark.createDataFrame(
        [("\tNP ",), ("ob/gyn",), ("o'connor-type  pain",), (" Eliquis ",), ("",), (None,), ("x\u0001y z",)],
        "s string",
    )
    got = [
        (r["a"], r["b"])
        for r in df.select(strip_unicode("s").alias("a"), title_case("s").alias("b")).collect()
    ]
    assert got == [
        ("NP", "\tNp "),
        ("ob/gyn", "Ob/Gyn"),
        ("o'connor-type  pain", "O'Connor-Type  Pain"),
        ("Eliquis", " Eliquis "),
        ("", ""),
        (None, None),
        ("x\u0001y z", "X\u0001Y Z"),
    ]


def test_rounding_rules(spark):
    df = spark.createDataFrame([(0.545,), (0.575,), (1.015,)], "x double")
    assert [r[0] for r in df.select(round_half_even("x", 2)).collect()] == [0.55, 0.57, 1.01]
    halves = spark.createDataFrame([(1, 8), (3, 8), (5, 8)], "n long, d long")
    got = [r[0] for r in halves.select(ratio_round_half_up("n", "d", 2)).collect()]
    assert got == [0.13, 0.38, 0.63]


def test_suppression_and_cost_filters(spark, lookups):
    raw = raw_rows(
        spark,
        [
            {"ge65_suppress_flag": ""},
            {"ge65_suppress_flag": "#"},
            {"ge65_suppress_flag": None},
            {"ge65_suppress_flag": "*"},
            {"total_drug_cost": 0.01},
            {"total_drug_cost": 0.0},
            {"total_drug_cost": -1.0},
            {"total_drug_cost": float("nan")},
            {"total_drug_cost": None},
        ],
    )
    kept = sorted(r["record_id"] for r in cleaning.clean_claims(raw, lookups).collect())
    assert kept == [1, 3, 4, 5]


def test_first_failed_rule_charges_one_rule(spark):
    raw = raw_rows(
        spark,
        [
            {"npi": None, "nppes_provider_country": "XX"},
            {"nppes_provider_country": None},
            {"nppes_provider_country": "us"},
            {"total_claim_count": None},
            {"total_claim_count": 0, "total_drug_cost": -5.0},
            {},
        ],
    )
    funnel = {r["rule"]: (r["dropped"], r["remaining"]) for r in cleaning.cleaning_funnel(raw).collect()}
    assert funnel == {
        "null_npi": (1, 5),
        "non_us": (2, 3),
        "suppressed": (0, 3),
        "zero_claims": (2, 1),
        "non_positive_cost": (0, 1),
    }
    rejected = {r["record_id"]: r["reject_rule"] for r in cleaning.rejected_claims(raw).collect()}
    assert rejected == {1: "null_npi", 2: "non_us", 3: "non_us", 4: "zero_claims", 5: "zero_claims"}


def test_specialty_normalisation_and_imputation(spark, lookups):
    raw = raw_rows(
        spark,
        [
            {"specialty_description": "\tNP"},
            {"specialty_description": "NEPHROLOGY"},
            {"specialty_description": "ob/gyn"},
            {"specialty_description": " ", "drug_name": "Lisinopril"},
            {"specialty_description": None, "drug_name": "LIPITOR"},
            {"specialty_description": None, "drug_name": "Warfarin"},
            {"specialty_description": None, "drug_name": " Eliquis"},
        ],
    )
    got = [
        (r["specialty"], r["drug_name"])
        for r in cleaning.clean_claims(raw, lookups).orderBy("record_id").collect()
    ]
    assert got == [
        ("Nurse Practitioner", "Lipitor"),
        ("Nephrology", "Lipitor"),
        ("Ob/Gyn", "Lipitor"),
        ("Internal Medicine", "Lisinopril"),
        ("Cardiology", "Lipitor"),
        ("General Practice", "Warfarin"),
        ("General Practice", "Eliquis"),
    ]


def test_territory_and_first_name(spark, lookups):
    raw = raw_rows(
        spark,
        [
            {"nppes_provider_state": s, "nppes_provider_first_name": f}
            for s, f in [("IA", None), ("NM", ""), ("PR", "BEN"), ("ca", "CY"), (None, "DEE")]
        ],
    )
    got = [
        (r["territory"], r["state"], r["first_name"])
        for r in cleaning.clean_claims(raw, lookups).orderBy("record_id").collect()
    ]
    assert got == [
        ("Midwest", "IA", "UNKNOWN"),
        ("Southwest", "NM", ""),
        ("Other", "PR", "BEN"),
        ("Other", "ca", "CY"),
        ("Other", None, "DEE"),
    ]


def test_rollup_takes_first_non_null_in_record_order(spark, lookups):
    raw = raw_rows(
        spark,
        [
            {"record_id": 30, "nppes_provider_state": "CA", "drug_type": "generic", "bene_count": None},
            {"record_id": 10, "nppes_provider_state": None, "year": 2019, "bene_count": None},
            {"record_id": 20, "nppes_provider_state": "TX", "drug_name": "Crestor", "year": 2022},
            {"record_id": 20, "nppes_provider_state": "TX", "drug_name": "Crestor", "year": 2022},
        ],
    )
    row = rollup.prescriber_rollup(cleaning.clean_claims(raw, lookups)).first()
    assert row["state"] == "TX"
    assert row["recency_year"] == 2022
    assert row["frequency"] == 40
    assert row["unique_drugs"] == 2 and row["years_active"] == 3
    assert row["patient_count"] == 22
    assert row["brand_claims"] == 30 and row["brand_sov"] == 0.75


@pytest.mark.parametrize(
    "n, expected",
    [(6, [1, 1, 2, 3, 4, 4]), (7, [1, 1, 2, 2, 3, 4, 4]), (1, [1]), (2, [1, 4])],
)
def test_quartiles_cut_positions_not_tiles(spark, n, expected):
    df = spark.createDataFrame([(1000 + i, 5) for i in range(n)], "npi long, v long")
    ranked = ordinal_rank(df, "v", "npi", "r", num_partitions=3)
    scored = ranked.select("npi", quartile_score(F.col("r"), F.lit(n)).alias("q")).orderBy("npi")
    assert [r["q"] for r in scored.collect()] == expected


def test_recency_and_weighted_scores(spark):
    years = spark.createDataFrame([(2018,), (2019,), (2022,), (2023,)], "y int")
    assert [r[0] for r in years.select(scoring.recency_score(F.col("y"))).collect()] == [1, 1, 4, 1]
    triples = spark.createDataFrame([(2, 4, 4), (4, 1, 4), (2, 1, 3)], "r int, f int, v int")
    got = [r[0] for r in triples.select(scoring.rfm_score(F.col("r"), F.col("f"), F.col("v"))).collect()]
    assert got == [3.5, 2.95, 2.05]


def test_standardize_uses_population_deviation(spark):
    df = spark.createDataFrame([(v,) for v in [1, 2, 3, 4]], "R_score int")
    mean, std = 2.5, math.sqrt(1.25)
    got = [round(r[0], 4) for r in df.select(scoring.standardize(F.col("R_score"), mean, std)).collect()]
    assert got == [-1.3416, -0.4472, 0.4472, 1.3416]


@pytest.mark.parametrize(
    "series, pct, trend",
    [
        ({2021: 414, 2022: 130}, -104.41, "Declining"),
        ({2020: 6, 2022: 48}, 77.78, "Growing"),
        ({2019: 20, 2020: 19}, -5.13, "Stable"),
        ({2021: 95, 2022: 105}, 10.0, "Growing"),
    ],
)
def test_yoy_slope_and_trend(spark, series, pct, trend):
    annual = spark.createDataFrame([(1, y, c) for y, c in series.items()], "npi long, year int, annual_claims long")
    row = trends.yoy_trend(annual).first()
    assert (row["yoy_slope_pct"], row["trend"]) == (pct, trend)


def test_single_year_prescriber_has_no_slope(spark):
    annual = spark.createDataFrame([(1, 2021, 50), (2, 2020, 5), (2, 2021, 9)], "npi long, year int, annual_claims long")
    fitted = trends.yoy_trend(annual)
    people = spark.createDataFrame([(1,), (2,)], "npi long")
    got = {r["npi"]: (r["yoy_slope_pct"], r["trend"]) for r in trends.attach_trend(people, fitted).collect()}
    assert got[1] == (None, "Single Year") and got[2][1] == "Growing"


def test_recovery_rates(spark, lookups):
    final = spark.createDataFrame(
        [
            (1, "Cardiology", 2020, 1000.0),
            (2, "Cardiology", 2019, 1000.0),
            (3, "Cardiology", 2018, 1000.0),
            (4, "Family Practice", 2019, 1000.0),
            (5, "Neurology", 2019, 1000.0),
            (6, "Cardiology", 2023, 1000.0),
        ],
        "npi long, specialty string, recency_year int, volume double",
    ).select(
        "*",
        F.lit("DR_TEST").alias("last_name"),
        F.lit("West").alias("territory"),
        F.lit(1).alias("R_score"),
        F.lit(4).alias("V_score"),
        F.lit("Single Year").alias("trend"),
        F.lit(None).cast("double").alias("yoy_slope_pct"),
    )
    got = {
        r["npi"]: (r["recovery_rate"], r["recoverable_volume"])
        for r in winback.build_winback(final, lookups.specialty_factors).collect()
    }
    assert got == {
        1: (0.322, 322.0),
        2: (0.23, 230.0),
        3: (0.161, 161.0),
        4: (0.21, 210.0),
        5: (0.18, 180.0),
        6: (0.322, 322.0),
    }


def test_silhouette_of_two_small_clusters(spark):
    pts = spark.createDataFrame(
        [(0.0, 0.0, 0.0, 0, 2), (3.0, 0.0, 0.0, 1, 1), (5.0, 0.0, 0.0, 1, 1)],
        "R_norm double, F_norm double, V_norm double, cluster int, weight long",
    )
    row = segments.silhouette(pts).first()
    assert row["prescribers"] == 4
    assert abs(row["silhouette"] - (1 + 1 + 1 / 3 + 3 / 5) / 4) < 1e-12


def test_lloyd_is_stable_and_ties_go_low(spark):
    pts = [
        segments.Point((1, 1, 1), (0.0, 0.0, 0.0), 3, 1.0),
        segments.Point((2, 2, 2), (1.0, 0.0, 0.0), 1, 2.0),
        segments.Point((4, 4, 4), (10.0, 0.0, 0.0), 2, 4.0),
    ]
    # Round 1: both near points tie between centres 0 and 1 and go to 0, so
    # centre 0 moves to 0.25 and the empty centre 1 stays at 0.5. Round 2:
    # the point at 1.0 is now nearer centre 1. Centre 3 never gets a point.
    start = [(0.5, 0.0, 0.0), (0.5, 0.0, 0.0), (10.0, 0.0, 0.0), (20.0, 0.0, 0.0)]
    first = segments.lloyd(pts, start, max_rounds=1)
    assert first.centers[:2] == [(0.25, 0.0, 0.0), (0.5, 0.0, 0.0)]
    fitted = segments.lloyd(pts, start)
    assert fitted.assignment == {(1, 1, 1): 0, (2, 2, 2): 1, (4, 4, 4): 2}
    assert fitted.centers[3] == (20.0, 0.0, 0.0)
    assert fitted.inertia == 0.0


def test_brand_claims_match_the_rollup(spark, lookups):
    raw = raw_rows(
        spark,
        [
            {"npi": 1, "drug_type": "brand", "total_claim_count": 5},
            {"npi": 1, "drug_type": "Brand", "total_claim_count": 7},
            {"npi": 1, "drug_type": "generic", "total_claim_count": 3},
            {"npi": 2, "drug_type": "generic", "total_claim_count": 4},
        ],
    )
    clean = cleaning.clean_claims(raw, lookups)
    standalone = {r["npi"]: r["brand_claims"] for r in rollup.brand_claims(clean).collect()}
    assert standalone == {1: 5}
    folded = {r["npi"]: r["brand_claims"] for r in rollup.prescriber_rollup(clean).collect()}
    assert folded == {1: 5, 2: 0}
