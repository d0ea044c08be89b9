"""Claim lines without a prescriber id: find the one known prescriber whose name and state fit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxreach.functions import strip_unicode
from rxreach.operators.cleaning import rule_passes

# Stands for any first name; a blank name counts as missing, so no line has it.
ANY = ""


def _key(column: str) -> Column:
    key = F.lower(strip_unicode(column))
    return F.when(key != "", key)


def match_unidentified(raw: DataFrame) -> DataFrame:
    """Valid lines without ``npi``, with the number of prescribers that fit (``candidates``).

    ``npi`` is filled where exactly one fits. A prescriber fits if one of its
    own valid lines has the same last name and state, and the same first name
    where the line has one. Case and outer white space do not count. Known
    names are reduced to one row per name and state before lines meet them.
    """
    valid = F.lit(True)
    for rule, passes in rule_passes().items():
        if rule != "null_npi":
            valid = valid & passes
    lines = raw.where(valid).withColumns(
        {
            "_last": _key("nppes_provider_last_org_name"),
            "_state": _key("nppes_provider_state"),
            "_first": F.coalesce(_key("nppes_provider_first_name"), F.lit(ANY)),
        }
    )
    fits = (
        lines.where("npi is not null and _last is not null and _state is not null")
        .select("_last", "_state", "_first", "npi")
        .distinct()
        .withColumn("_first", F.explode(F.array_distinct(F.array("_first", F.lit(ANY)))))
        .groupBy("_last", "_state", "_first")
        .agg(F.count_distinct("npi").alias("_fitting"), F.min("npi").alias("_fit"))
    )
    matched = lines.where("npi is null").join(fits, ["_last", "_state", "_first"], "left")
    return matched.withColumn("npi", F.when(F.col("_fitting") == 1, F.col("_fit"))).select(
        *raw.columns, F.coalesce("_fitting", F.lit(0)).cast("long").alias("candidates")
    )
