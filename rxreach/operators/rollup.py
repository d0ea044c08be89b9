"""Per-prescriber and per-prescriber-year roll-ups of clean claim lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxreach.functions import round_half_even

ATTRIBUTES = ["last_name", "first_name", "state", "territory", "specialty"]
BRAND = "brand"
# Prescribers per task that are summed in a hash table; with more, the task sorts instead.
# Each takes about a kilobyte. Spark's own default of 128 would sort nearly always.
GROUPS_IN_MEMORY = 100_000


def first_in_file_order(col: str) -> Column:
    """The value on the lowest-``record_id`` line where it is not NULL.

    ``min_by`` ignores rows whose ordering key is NULL, so NULL values are
    skipped; repeated record ids are exact copies and carry equal values.
    """
    return F.min_by(F.col(col), F.when(F.col(col).isNotNull(), F.col("record_id")))


def brand_share(brand_claims: Column, frequency: Column) -> Column:
    """brand_claims / frequency clipped to [0, 1] and rounded half to even at 4 dp.

    The clip keeps NULL as NULL (``least``/``greatest`` alone would skip it).
    """
    ratio = F.try_divide(brand_claims.cast("double"), frequency.cast("double"))
    clipped = F.when(ratio.isNull(), F.lit(None)).otherwise(
        F.least(F.greatest(ratio, F.lit(0.0)), F.lit(1.0))
    )
    return round_half_even(clipped, 4)


def prescriber_rollup(clean: DataFrame) -> DataFrame:
    """One row per npi: first non-null attributes, activity totals and brand share.

    A single hash-partitioned aggregate with map-side partial aggregation, so
    a prescriber holding a large share of all lines becomes one partial row
    per input partition before the shuffle. ``volume_exact`` is the exact
    decimal sum of the 2-dp costs; ``volume`` is its double value.
    """
    agg = clean.groupBy("npi").agg(
        *[first_in_file_order(c).alias(c) for c in ATTRIBUTES],
        F.max("year").alias("recency_year"),
        F.sum("total_claim_count").alias("frequency"),
        F.sum(F.col("total_drug_cost").cast("decimal(18,2)")).alias("volume_exact"),
        F.size(F.collect_set("drug_name")).cast("long").alias("unique_drugs"),
        F.coalesce(F.sum("bene_count"), F.lit(0)).cast("long").alias("patient_count"),
        F.size(F.collect_set("year")).cast("long").alias("years_active"),
        F.coalesce(
            F.sum(F.when(F.col("drug_type") == BRAND, F.col("total_claim_count"))), F.lit(0)
        )
        .cast("long")
        .alias("brand_claims"),
    )
    return agg.select(
        "npi",
        *ATTRIBUTES,
        F.col("recency_year").cast("int"),
        F.col("frequency").cast("long"),
        F.col("volume_exact").cast("double").alias("volume"),
        "unique_drugs",
        "patient_count",
        "years_active",
        "brand_claims",
        brand_share(F.col("brand_claims"), F.col("frequency")).alias("brand_sov"),
        "volume_exact",
    )


def brand_claims(clean: DataFrame) -> DataFrame:
    """(npi, brand_claims): claims on lines whose drug type is exactly 'brand'.

    ``prescriber_rollup`` computes the same sum as a conditional aggregate in
    its single pass; this standalone form is for callers that only need it.
    """
    return (
        clean.where(F.col("drug_type") == BRAND)
        .groupBy("npi")
        .agg(F.sum("total_claim_count").cast("long").alias("brand_claims"))
    )


def annual_claims(clean: DataFrame) -> DataFrame:
    """Claims per (npi, year) with at least one clean line; no zero-filled years."""
    return clean.groupBy("npi", "year").agg(
        F.sum("total_claim_count").cast("long").alias("annual_claims")
    )


def brand_share_shift(clean: DataFrame) -> DataFrame:
    """Brand share per prescriber and active year, and its change since the active year before.

    The window runs over a prescriber's years, never over its claim lines.
    """
    brand = F.coalesce(F.sum(F.when(F.col("drug_type") == BRAND, F.col("total_claim_count"))), F.lit(0))
    yearly = clean.groupBy("npi", "year").agg(
        F.sum("total_claim_count").cast("long").alias("annual_claims"), brand.cast("long").alias("_brand")
    )
    years = Window.partitionBy("npi").orderBy("year")
    shared = yearly.withColumn("brand_sov", brand_share(F.col("_brand"), F.col("annual_claims")))
    return shared.select(
        "npi",
        "year",
        "annual_claims",
        "brand_sov",
        F.lag("year").over(years).alias("previous_year"),
        (F.col("brand_sov") - F.lag("brand_sov").over(years)).alias("sov_change"),
    )


def drug_prescriber_flow(clean: DataFrame) -> DataFrame:
    """Prescribers that each drug gained, kept, won back and lost per year, with their claims and spend.

    Lost prescribers are reported in the year after their last use, with that
    use's claims and spend. No year after the latest one of all lines is reported.
    """
    uses = clean.groupBy("drug_name", "npi", "year").agg(
        F.sum("total_claim_count").alias("claims"), F.sum(F.col("total_drug_cost").cast("decimal(18,2)")).alias("spend")
    )
    latest = clean.agg(F.max("year").alias("_latest"))
    years = Window.partitionBy("drug_name", "npi").orderBy("year")
    before, after = F.lag("year").over(years), F.lead("year").over(years)
    arrived = F.when(before.isNull(), "new").when(before == F.col("year") - 1, "kept").otherwise("won back")
    leaves = F.coalesce(after > F.col("year") + 1, F.lit(True))
    here = F.struct("year", "arrived")
    gone = F.struct((F.col("year") + 1).alias("year"), F.lit("lost").alias("arrived"))
    moves = (
        uses.withColumns({"arrived": arrived, "leaves": leaves})
        .withColumn("move", F.explode(F.array_compact(F.array(here, F.when(F.col("leaves"), gone)))))
        .select("drug_name", "claims", "spend", "move.year", F.col("move.arrived").alias("movement"))
    )
    return (
        moves.groupBy("drug_name", "year", "movement")
        .agg(
            F.count(F.lit(1)).cast("long").alias("prescribers"),
            F.sum("claims").cast("long").alias("claims"),
            F.sum("spend").cast("double").alias("spend"),
        )
        .join(F.broadcast(latest), F.col("year") <= F.col("_latest"))
        .drop("_latest")
    )
