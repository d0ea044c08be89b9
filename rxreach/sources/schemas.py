"""Declared schemas of the raw feed, the lookup tables and the stage tables."""

from __future__ import annotations

from pyspark.sql import types as T

RAW_CLAIMS_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("npi", T.LongType()),
        T.StructField("nppes_provider_last_org_name", T.StringType()),
        T.StructField("nppes_provider_first_name", T.StringType()),
        T.StructField("nppes_provider_state", T.StringType()),
        T.StructField("nppes_provider_country", T.StringType()),
        T.StructField("specialty_description", T.StringType()),
        T.StructField("drug_name", T.StringType()),
        T.StructField("drug_type", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("total_claim_count", T.LongType()),
        T.StructField("total_30_day_fill_count", T.LongType()),
        T.StructField("total_drug_cost", T.DoubleType()),
        T.StructField("total_day_supply", T.LongType()),
        T.StructField("bene_count", T.LongType()),
        T.StructField("ge65_suppress_flag", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

SPECIALTY_ALIASES_SCHEMA = T.StructType(
    [T.StructField("alias", T.StringType()), T.StructField("specialty", T.StringType())]
)

DRUG_CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("drug_name", T.StringType()),
        T.StructField("drug_type", T.StringType()),
        T.StructField("imputed_specialty", T.StringType()),
    ]
)

STATE_TERRITORIES_SCHEMA = T.StructType(
    [T.StructField("state", T.StringType()), T.StructField("territory", T.StringType())]
)

SPECIALTY_FACTORS_SCHEMA = T.StructType(
    [
        T.StructField("specialty", T.StringType()),
        T.StructField("recovery_factor", T.DoubleType()),
    ]
)

CLEAN_COLUMNS = [
    "record_id",
    "npi",
    "last_name",
    "first_name",
    "state",
    "territory",
    "specialty",
    "drug_name",
    "drug_type",
    "year",
    "total_claim_count",
    "total_drug_cost",
    "bene_count",
]

ROLLUP_COLUMNS = [
    "npi",
    "last_name",
    "first_name",
    "state",
    "territory",
    "specialty",
    "recency_year",
    "frequency",
    "volume",
    "unique_drugs",
    "patient_count",
    "years_active",
    "brand_claims",
    "brand_sov",
]

RFM_COLUMNS = ROLLUP_COLUMNS + [
    "R_score",
    "F_score",
    "V_score",
    "RFM_score",
    "R_norm",
    "F_norm",
    "V_norm",
]

FINAL_COLUMNS = [
    "npi",
    "last_name",
    "first_name",
    "state",
    "territory",
    "specialty",
    "recency_year",
    "frequency",
    "volume",
    "brand_sov",
    "R_score",
    "F_score",
    "V_score",
    "RFM_score",
    "cluster",
    "segment",
    "yoy_slope_pct",
    "trend",
]
