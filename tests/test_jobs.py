"""Job-level behaviour without an exact SQL statement: sketches, sampling, restarts, exports, resume."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F
from conftest import TABLES, data_dir
from rxreach.operators import segments
from rxreach.plans import queries
from rxreach.plans.pipeline import RESTARTS, ClaimsPipeline
from rxreach.sources.readers import SchemaMismatchError, read_raw_claims

FOLDER = data_dir("sf0.01")


@pytest.fixture(scope="module")
def shared(spark):
    with queries.shared_run(spark, FOLDER):
        yield FOLDER


def test_approx_quartiles_are_data_values_near_the_exact_rank(spark, shared):
    rollup = queries.prescriber_rollup(spark, shared).select("frequency", "volume").toPandas()
    n = len(rollup)
    for row in queries.approx_quartile_cutoffs(spark, shared).collect():
        values = sorted(rollup[row["measure"]].astype(float))
        assert row["value"] in values
        target = math.ceil(row["quantile"] * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == row["value"]]
        assert min(abs(r - target) for r in ranks) <= 0.01 * n


def test_sample_is_exact_size_and_independent_of_partitioning(spark, shared):
    prescribers = queries.build_prescriber_rfm(spark, shared)
    n = prescribers.count()
    small = segments.sample_prescribers(prescribers.select("npi"), size=500)
    spread = segments.sample_prescribers(prescribers.select("npi").repartition(13), size=500)
    picked = {r["npi"] for r in small.collect()}
    assert len(picked) == 500
    assert picked == {r["npi"] for r in spread.collect()}
    assert queries.sample_prescribers(spark, shared).count() == min(n, 10_000)


def test_sampled_silhouette_equals_full_when_everyone_is_sampled(spark, shared):
    full = queries.segment_silhouette(spark, shared).first()
    sampled = queries.segment_silhouette_sampled(spark, shared).first()
    assert sampled["sampled"] == full["prescribers"]
    assert abs(sampled["silhouette"] - full["silhouette"]) < 1e-9


def test_restarts_obey_kmeans_laws(spark):
    p = ClaimsPipeline(spark, data_dir("sf0.001"), segmentation=RESTARTS)
    clustering = p.clustering()
    points = segments.collect_points(p.points())
    for pt in points:
        assert clustering.assignment[pt.scores] == segments.nearest(pt.coords, clustering.centers)
    fixed = ClaimsPipeline(spark, data_dir("sf0.001")).clustering()
    assert clustering.inertia <= fixed.inertia + 1e-9
    seg = queries.segment_prescribers(spark, data_dir("sf0.001"))
    per_cluster = seg.groupBy("cluster").agg(F.count_distinct("segment").alias("names")).collect()
    assert all(r["names"] == 1 for r in per_cluster)
    assert seg.select("segment").distinct().count() == len(per_cluster)


def test_mismatching_raw_file_is_refused(spark, scratch):
    bad = f"{scratch}/partd_claims.parquet"
    raw = spark.read.parquet(f"{data_dir('sf0.001')}/partd_claims.parquet")
    raw.withColumn("year", F.col("year").cast("string")).write.parquet(bad)
    with pytest.raises(SchemaMismatchError):
        read_raw_claims(spark, bad)
    missing = f"{scratch}/missing.parquet"
    raw.drop("bene_count").write.parquet(missing)
    with pytest.raises(SchemaMismatchError):
        read_raw_claims(spark, missing)


@pytest.mark.parametrize("short_first", [True, False])
def test_one_short_file_among_good_ones_is_refused(spark, scratch, short_first):
    raw = spark.read.parquet(f"{data_dir('sf0.001')}/partd_claims.parquet")
    parts = [raw.drop("bene_count"), raw] if short_first else [raw, raw.drop("bene_count")]
    for number, part in enumerate(parts):
        part.limit(10).write.parquet(f"{scratch}/part-{number}")
        for name in os.listdir(f"{scratch}/part-{number}"):
            if name.endswith(".parquet"):
                os.makedirs(f"{scratch}/feed", exist_ok=True)
                os.link(f"{scratch}/part-{number}/{name}", f"{scratch}/feed/{number}-{name}")
    with pytest.raises(SchemaMismatchError):
        read_raw_claims(spark, f"{scratch}/feed")


def copy_tables(spark, target: str, change) -> str:
    """The smallest data set with its claim lines changed."""
    for name in TABLES:
        table = spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet")
        (change(table) if name == "partd_claims" else table).write.mode("overwrite").parquet(f"{target}/{name}.parquet")
    return target


def test_resume_rebuilds_stages_of_other_input_or_settings(spark, scratch):
    folder = copy_tables(spark, f"{scratch}/in", lambda raw: raw)
    everyone = ClaimsPipeline(spark, folder, out_dir=f"{scratch}/run").prescribers().count()
    copy_tables(spark, folder, lambda raw: raw.where("npi % 2 = 0"))
    # A rerun on the new input that stops after its first stage.
    ClaimsPipeline(spark, folder, out_dir=f"{scratch}/run").clean()
    resumed = ClaimsPipeline(spark, folder, out_dir=f"{scratch}/run", resume=True)
    npis = {r["npi"] for r in resumed.clean().select("npi").distinct().collect()}
    assert {r["npi"] for r in resumed.prescribers().select("npi").collect()} == npis
    assert 0 < len(npis) < everyone
    later = ClaimsPipeline(spark, folder, out_dir=f"{scratch}/run", resume=True, as_of=2023)
    assert later.prescribers().where("recency_year = 2022 and R_score <> 3").count() == 0


def test_data_shifted_by_two_years_scores_the_same_as_of_two_years_later(spark, scratch):
    shifted = copy_tables(spark, scratch, lambda raw: raw.withColumn("year", (F.col("year") + 2).cast("int")))
    wanted = ["npi", "R_score", "RFM_score", "recovery_rate"]
    runs = [ClaimsPipeline(spark, data_dir("sf0.001")), ClaimsPipeline(spark, shifted, as_of=2024)]
    found = [
        sorted(map(tuple, p.prescribers().join(p.winback().select("npi", "recovery_rate"), "npi", "left").select(*wanted).collect()))
        for p in runs
    ]
    assert found[0] == found[1]
