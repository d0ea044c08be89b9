"""Claim-line cleaning: validity rules, normalisation, quarantine and funnel counts.

All of it is row-local: filters and projections fused into one narrow stage
with three broadcast lookups, so cleaning never shuffles the claim lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxreach.functions import strip_unicode, title_case
from rxreach.sources.readers import Lookups

# Cleaning rules in the order they are applied; a dropped line is charged to
# the first rule it fails.
RULES = ["null_npi", "non_us", "suppressed", "zero_claims", "non_positive_cost"]

KEEP_COUNTRY = "US"
SUPPRESSED_FLAG = "#"
DEFAULT_SPECIALTY = "General Practice"
DEFAULT_TERRITORY = "Other"
UNKNOWN_FIRST_NAME = "UNKNOWN"


def rule_passes() -> dict[str, Column]:
    """Each rule as a boolean column that is true (never NULL) when a line passes."""
    cost = F.col("total_drug_cost")
    return {
        "null_npi": F.col("npi").isNotNull(),
        "non_us": F.coalesce(F.col("nppes_provider_country") == KEEP_COUNTRY, F.lit(False)),
        # A NULL flag is not the suppression mark, so the line is kept.
        "suppressed": ~F.col("ge65_suppress_flag").eqNullSafe(SUPPRESSED_FLAG),
        "zero_claims": F.coalesce(F.col("total_claim_count") > 0, F.lit(False)),
        # NaN > 0 is true in Spark, so NaN is excluded explicitly.
        "non_positive_cost": F.coalesce((cost > 0) & ~F.isnan(cost), F.lit(False)),
    }


def keep_valid(raw: DataFrame) -> DataFrame:
    """Lines that pass every rule; the predicates reach the Parquet scan."""
    passes = rule_passes()
    cond = passes[RULES[0]]
    for rule in RULES[1:]:
        cond = cond & passes[rule]
    return raw.where(cond)


def first_failed_rule() -> Column:
    """Name of the first rule a line fails, NULL when it passes all."""
    passes = rule_passes()
    expr = F.when(~passes[RULES[0]], F.lit(RULES[0]))
    for rule in RULES[1:]:
        expr = expr.when(~passes[rule], F.lit(rule))
    return expr


def rejected_claims(raw: DataFrame) -> DataFrame:
    """Every dropped line with all raw columns, tagged with its first failed rule."""
    return raw.withColumn("reject_rule", first_failed_rule()).where(
        F.col("reject_rule").isNotNull()
    )


def rule_counts() -> list[Column]:
    """Aggregates over raw lines: ``raw_rows``, and ``d1``, ``d2``, ... for the lines each rule drops."""
    rule = first_failed_rule()
    dropped = [F.count_if(rule == name).alias(f"d{i}") for i, name in enumerate(RULES, start=1)]
    return [F.count(F.lit(1)).alias("raw_rows"), *dropped]


def cleaning_funnel(raw: DataFrame) -> DataFrame:
    """(step, rule, dropped, remaining) from one aggregate pass over the raw lines."""
    return funnel_steps(raw.agg(*rule_counts()))


def funnel_steps(counts: DataFrame) -> DataFrame:
    """One row per rule from the single row of ``rule_counts``.

    ``remaining`` after step k is the raw count minus all lines dropped at
    steps 1..k; every rule appears even when it drops nothing.
    """
    parts = []
    for i, name in enumerate(RULES, start=1):
        dropped_so_far = " + ".join(f"d{j}" for j in range(1, i + 1))
        parts.append(f"{i}, '{name}', d{i}, raw_rows - ({dropped_so_far})")
    stacked = counts.selectExpr(
        f"stack({len(RULES)}, {', '.join(parts)}) as (step, rule, dropped, remaining)"
    )
    return stacked.select(
        F.col("step").cast("int"),
        F.col("rule"),
        F.col("dropped").cast("long"),
        F.col("remaining").cast("long"),
    )


def normalized_specialty_key() -> Column:
    """Raw specialty stripped of Unicode space and lower-cased: the alias key."""
    return F.lower(strip_unicode(F.col("specialty_description")))


def specialty_before_imputation(key: Column, alias_specialty: Column) -> Column:
    """Alias match, else title case of a non-empty key, else NULL."""
    return F.coalesce(alias_specialty, F.when(key != "", title_case(key)))


def clean_claims(raw: DataFrame, lookups: Lookups) -> DataFrame:
    """Valid lines with normalised specialty, drug name, territory and first name.

    Each kept line, exact copies included, gives one row; ``record_id`` is
    carried so later steps can pick attributes in file order.
    """
    aliases = lookups.specialty_aliases.select(
        F.col("alias").alias("_spec_key"), F.col("specialty").alias("_alias_specialty")
    )
    imputations = lookups.drug_catalog.select(
        F.col("drug_name").alias("_drug_key"), F.col("imputed_specialty").alias("_imputed")
    )
    territories = lookups.state_territories.select(
        F.col("state").alias("_state_key"), F.col("territory").alias("_territory")
    )
    valid = keep_valid(raw).select(
        "record_id",
        "npi",
        "nppes_provider_last_org_name",
        "nppes_provider_first_name",
        "nppes_provider_state",
        "specialty_description",
        "drug_name",
        "drug_type",
        "year",
        "total_claim_count",
        "total_drug_cost",
        "bene_count",
        normalized_specialty_key().alias("_spec_key"),
        # Missing specialties are imputed from the unstripped raw drug name.
        title_case(F.col("drug_name")).alias("_drug_key"),
    )
    joined = (
        valid.join(aliases, "_spec_key", "left")
        .join(imputations, "_drug_key", "left")
        .join(territories, valid["nppes_provider_state"] == territories["_state_key"], "left")
    )
    specialty = F.coalesce(
        specialty_before_imputation(F.col("_spec_key"), F.col("_alias_specialty")),
        F.col("_imputed"),
        F.lit(DEFAULT_SPECIALTY),
    )
    return joined.select(
        F.col("record_id"),
        F.col("npi"),
        F.col("nppes_provider_last_org_name").alias("last_name"),
        F.coalesce(F.col("nppes_provider_first_name"), F.lit(UNKNOWN_FIRST_NAME)).alias(
            "first_name"
        ),
        F.col("nppes_provider_state").alias("state"),
        F.coalesce(F.col("_territory"), F.lit(DEFAULT_TERRITORY)).alias("territory"),
        specialty.alias("specialty"),
        # White space is never a letter, so trimming commutes with title case:
        # the clean name is the trimmed imputation key, computed once per line.
        strip_unicode(F.col("_drug_key")).alias("drug_name"),
        F.col("drug_type"),
        F.col("year"),
        F.col("total_claim_count"),
        F.col("total_drug_cost"),
        F.col("bene_count"),
    )


def raw_profile(raw: DataFrame) -> DataFrame:
    """One row of line counts and the main defects of the raw feed."""
    return raw.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.lit(len(raw.columns)).cast("int").alias("raw_columns"),
        F.count_if(F.col("npi").isNull()).alias("null_npi"),
        F.count_if(F.col("specialty_description").isNull()).alias("null_specialty"),
        F.count_if(F.col("total_drug_cost") < 0).alias("negative_cost"),
        F.count_if(F.col("total_claim_count") == 0).alias("zero_claims"),
    )


def clean_profile(clean: DataFrame) -> DataFrame:
    """Clean lines, distinct prescribers and distinct normalised specialties."""
    return clean.agg(
        F.count(F.lit(1)).alias("clean_rows"),
        F.count_distinct("npi").alias("prescribers"),
        F.count_distinct("specialty").alias("specialties"),
    )


def specialty_normalization_audit(raw: DataFrame, lookups: Lookups) -> DataFrame:
    """Per raw specialty spelling on kept lines: its normalised form and counts.

    Lines are counted first and the normalisation runs once per spelling.
    """
    per_value = (
        keep_valid(raw)
        .groupBy(F.col("specialty_description").alias("raw_specialty"))
        .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("npi").alias("prescribers"))
    )
    aliases = lookups.specialty_aliases.select(
        F.col("alias").alias("_spec_key"), F.col("specialty").alias("_alias_specialty")
    )
    keyed = per_value.withColumn(
        "_spec_key", F.lower(strip_unicode(F.col("raw_specialty")))
    ).join(aliases, "_spec_key", "left")
    return keyed.select(
        "raw_specialty",
        specialty_before_imputation(F.col("_spec_key"), F.col("_alias_specialty")).alias(
            "normalized"
        ),
        F.col("lines").cast("long"),
        F.col("prescribers").cast("long"),
    )


def state_territory_audit(raw: DataFrame, lookups: Lookups) -> DataFrame:
    """Per raw state value on kept lines: its territory ('Other' when unmatched)."""
    per_value = (
        keep_valid(raw)
        .groupBy(F.col("nppes_provider_state").alias("state"))
        .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("npi").alias("prescribers"))
    )
    territories = lookups.state_territories.select(
        F.col("state").alias("_state_key"), F.col("territory").alias("_territory")
    )
    joined = per_value.join(territories, per_value["state"] == territories["_state_key"], "left")
    return joined.select(
        "state",
        F.coalesce(F.col("_territory"), F.lit(DEFAULT_TERRITORY)).alias("territory"),
        F.col("lines").cast("long"),
        F.col("prescribers").cast("long"),
    )


def drug_name_audit(raw: DataFrame, lookups: Lookups) -> DataFrame:
    """Per raw drug spelling on kept lines: clean name, catalog match, imputation use."""
    per_value = (
        keep_valid(raw)
        .groupBy(F.col("drug_name").alias("raw_drug_name"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("total_claim_count").alias("claims"),
        )
        .withColumn("_unstripped", title_case(F.col("raw_drug_name")))
        .withColumn("clean_name", strip_unicode(F.col("_unstripped")))
    )
    catalog = lookups.drug_catalog.select(F.col("drug_name").alias("_catalog_name"))
    in_catalog = catalog.select(F.col("_catalog_name").alias("_in_name"), F.lit(True).alias("_in"))
    imputes = catalog.select(F.col("_catalog_name").alias("_imp_name"), F.lit(True).alias("_imp"))
    joined = per_value.join(
        in_catalog, per_value["clean_name"] == in_catalog["_in_name"], "left"
    ).join(imputes, per_value["_unstripped"] == imputes["_imp_name"], "left")
    return joined.select(
        "raw_drug_name",
        "clean_name",
        F.coalesce(F.col("_in"), F.lit(False)).alias("in_catalog"),
        F.coalesce(F.col("_imp"), F.lit(False)).alias("imputes"),
        F.col("lines").cast("long"),
        F.col("claims").cast("long"),
    )


def arrival_year() -> Column:
    """Calendar year (UTC) in which a line was received, independent of the session time zone."""
    days = F.floor(F.unix_seconds(F.col("received_at")) / 86400).cast("int")
    return F.year(F.date_from_unix_date(days))


def late_arrival_profile(raw: DataFrame) -> DataFrame:
    """Kept lines and claims per service year by years between service and arrival.

    Shows how far back late deliveries reach, which is the window the
    streaming jobs must keep open (they keep every year open).
    """
    lagged = keep_valid(raw).select(
        "year", (arrival_year() - F.col("year")).alias("arrival_lag"), "total_claim_count"
    )
    return lagged.groupBy("year", "arrival_lag").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.sum("total_claim_count").cast("long").alias("claims"),
    )
