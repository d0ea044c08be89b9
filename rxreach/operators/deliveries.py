"""Reconciliation of delivery files: what arrived, what counts, and what was delivered twice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxreach.operators.cleaning import first_failed_rule


def delivery_reconciliation(raw: DataFrame) -> DataFrame:
    """One row per delivery file: its lines, repeats, rejects, and the claims and cost accepted.

    Lines that share a ``record_id`` are exact copies. They are counted per
    record first, so that a second or further copy is told from the first one
    without ordering lines. Cleaning keeps copies, so the repeated claims and
    cost are what they add to the scores.
    """
    accepted = first_failed_rule().isNull()
    records = raw.groupBy("source_file", "record_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(accepted.cast("int")).alias("accepted"),
        F.max(F.when(accepted, F.col("total_claim_count"))).alias("claims"),
        F.max(F.when(accepted, F.col("total_drug_cost").cast("decimal(18,2)"))).alias("cost"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    again = F.col("copies") - 1

    def total(value, kind: str):
        return F.coalesce(F.sum(value), F.lit(0)).cast(kind)

    return records.groupBy("source_file").agg(
        total(F.col("copies"), "long").alias("lines"),
        total(again, "long").alias("repeated"),
        total(F.col("copies") * (1 - F.col("accepted")), "long").alias("rejected"),
        total(F.col("copies") * F.col("accepted"), "long").alias("accepted"),
        total(F.col("copies") * F.col("claims"), "long").alias("accepted_claims"),
        total(F.col("copies") * F.col("cost"), "double").alias("accepted_cost"),
        total(again * F.col("claims"), "long").alias("repeated_claims"),
        total(again * F.col("cost"), "double").alias("repeated_cost"),
        F.min("first_received").alias("first_received"),
        F.max("last_received").alias("last_received"),
    )
