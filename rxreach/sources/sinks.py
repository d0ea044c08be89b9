"""Sinks: stage tables as Parquet, reports and exports as CSV, summaries as text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_parquet(df: DataFrame, path: str) -> None:
    """Write a stage table, replacing whatever was stored at ``path``."""
    df.write.mode("overwrite").parquet(path)


def plain_number(col: Column) -> Column:
    """A double as plain decimal text (``998393460.0``, never ``9.9839346E8``)."""
    text = F.regexp_replace(col.cast("decimal(38,6)").cast("string"), "0+$", "")
    return F.when(col.isNull(), F.lit(None)).otherwise(F.regexp_replace(text, r"\.$", ".0"))


def csv_ready(df: DataFrame) -> DataFrame:
    """Render double columns as plain decimal text so large sums stay readable."""
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = plain_number(c).alias(field.name)
        cols.append(c)
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write a CSV with a header; NULL becomes an empty field.

    Text keeps its leading and trailing spaces, and a quote inside a field is
    doubled, as spreadsheets and BI tools expect.

    ``single_file`` is only for reports whose row count is bounded by the
    lookups (territories, segments, a top-k), never for prescriber-level data.
    """
    out = csv_ready(df)
    if single_file:
        out = out.coalesce(1)
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("emptyValue", "")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_text_report(spark: SparkSession, lines: list[str], path: str) -> None:
    """Write a short text report (one line per entry) as a single text file."""
    spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.mode(
        "overwrite"
    ).text(path)
