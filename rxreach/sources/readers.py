"""Readers for the raw claim feed and the lookup tables.

The raw feed is read under a declared schema. Before any row is used, the
schema stored in each file is compared with the declared one: a missing,
extra or retyped column in any file fails the run instead of being coerced.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxreach.sources.storage import fingerprint, parquet_layouts
from rxreach.sources.schemas import (
    DRUG_CATALOG_SCHEMA,
    RAW_CLAIMS_SCHEMA,
    SPECIALTY_ALIASES_SCHEMA,
    SPECIALTY_FACTORS_SCHEMA,
    STATE_TERRITORIES_SCHEMA,
)

# A lookup is broadcast to every task only when it has at most this many rows;
# larger ones fall back to a shuffled join.
MAX_BROADCAST_ROWS = 100_000


class SchemaMismatchError(ValueError):
    """The files on disk do not carry the declared columns and types."""


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


# Paths whose files were already checked in this Spark application, by
# (application, path, declared schema) -> file fingerprint at check time.
_verified: dict[tuple[str, str, str], tuple] = {}


def check_schema(spark: SparkSession, path: str, declared: T.StructType) -> DataFrame:
    """Fail unless every file at ``path`` has the columns and types ``declared``.

    Only footers are read, and files with equal footers are compared once. A
    path whose files have not changed since they were checked in this
    application is not checked again. Returns the table under ``declared``.
    """
    key = (spark.sparkContext.applicationId, path, declared.json())
    current = fingerprint(spark, path)
    table = spark.read.schema(declared).parquet(path)
    if _verified.get(key) == current:
        return table
    for file in parquet_layouts(spark, table.inputFiles()).values():
        found = _shape(spark.read.parquet(file).schema)
        if found != _shape(declared):
            raise SchemaMismatchError(f"{file}: expected columns {_shape(declared)}, found {found}")
    _verified[key] = current
    return table


def read_checked(spark: SparkSession, path: str, declared: T.StructType) -> DataFrame:
    return check_schema(spark, path, declared)


def read_raw_claims(spark: SparkSession, path: str) -> DataFrame:
    """The raw claim feed, every line as delivered, under the declared schema."""
    return read_checked(spark, path, RAW_CLAIMS_SCHEMA)


@dataclass(frozen=True)
class Lookups:
    """The four business lookups; each is size-checked before it is broadcast."""

    specialty_aliases: DataFrame
    drug_catalog: DataFrame
    state_territories: DataFrame
    specialty_factors: DataFrame


# Capped row counts of lookup files already measured in this application.
_lookup_counts: dict[tuple, dict[str, int]] = {}


def row_counts_capped(tables: dict[str, DataFrame], cap: int) -> dict[str, int]:
    """Row counts of several tables, each capped at ``cap + 1``, in one job."""
    first, *rest = [
        df.limit(cap + 1).select(F.lit(name).alias("_table")) for name, df in tables.items()
    ]
    for part in rest:
        first = first.unionByName(part)
    counted = {r["_table"]: r["n"] for r in first.groupBy("_table").agg(F.count(F.lit(1)).alias("n")).collect()}
    return {name: counted.get(name, 0) for name in tables}


def read_lookups(
    spark: SparkSession,
    specialty_aliases: str,
    drug_catalog: str,
    state_territories: str,
    specialty_factors: str,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> Lookups:
    """Read and check the lookups; broadcast each one proven to be small."""
    tables = {
        "specialty_aliases": read_checked(spark, specialty_aliases, SPECIALTY_ALIASES_SCHEMA),
        "drug_catalog": read_checked(spark, drug_catalog, DRUG_CATALOG_SCHEMA),
        "state_territories": read_checked(spark, state_territories, STATE_TERRITORIES_SCHEMA),
        "specialty_factors": read_checked(spark, specialty_factors, SPECIALTY_FACTORS_SCHEMA),
    }
    paths = {
        "specialty_aliases": specialty_aliases,
        "drug_catalog": drug_catalog,
        "state_territories": state_territories,
        "specialty_factors": specialty_factors,
    }
    key = (
        spark.sparkContext.applicationId,
        max_broadcast_rows,
        tuple((paths[n], fingerprint(spark, paths[n])) for n in sorted(paths)),
    )
    counts = _lookup_counts.get(key)
    if counts is None:
        counts = row_counts_capped(tables, max_broadcast_rows)
        _lookup_counts[key] = counts
    return Lookups(
        **{
            name: F.broadcast(df) if counts[name] <= max_broadcast_rows else df
            for name, df in tables.items()
        }
    )


@dataclass(frozen=True)
class TableLayout:
    """Where the input tables of one data set live: ``<root>/<name>.parquet``."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def raw_claims(self, spark: SparkSession) -> DataFrame:
        return read_raw_claims(spark, self.path("partd_claims"))

    def lookups(self, spark: SparkSession) -> Lookups:
        return read_lookups(
            spark,
            self.path("specialty_aliases"),
            self.path("drug_catalog"),
            self.path("state_territories"),
            self.path("specialty_factors"),
        )
