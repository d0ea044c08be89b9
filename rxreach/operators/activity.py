"""Which prescribers will be active next year, learned from how earlier years went on."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

YEARS_BACK = 4
FEATURES = [f"active_{back}" for back in range(YEARS_BACK)] + [f"claims_{back}" for back in range(2)] + ["gap"]


def history_features(annual: DataFrame, upto: int) -> DataFrame:
    """One row per prescriber known by the end of ``upto``: activity and claims of its latest years."""
    back = F.lit(upto) - F.col("year")
    known = annual.where(F.col("year") <= upto)
    return known.groupBy("npi").agg(
        *[F.max((back == b).cast("double")).alias(f"active_{b}") for b in range(YEARS_BACK)],
        *[F.log1p(F.sum(F.when(back == b, F.col("annual_claims")).otherwise(0))).alias(f"claims_{b}") for b in range(2)],
        F.least(F.min(back), F.lit(2 * YEARS_BACK)).cast("double").alias("gap"),
    )


def with_outcome(features: DataFrame, annual: DataFrame, year: int) -> DataFrame:
    """Add ``active``: whether the prescriber has claims in ``year``."""
    seen = annual.where(F.col("year") == year).select("npi", F.lit(True).alias("_seen")).distinct()
    return features.join(seen, "npi", "left").withColumn("active", F.coalesce("_seen", F.lit(False))).drop("_seen")


def next_year_activity(annual: DataFrame, upto: int) -> DataFrame:
    """``npi, active, probability`` of claims in the year after ``upto``, for every known prescriber.

    A logistic regression learns from the two years before: who was known by
    then, and who went on in the year that followed. Only lines up to ``upto``
    reach a probability; ``active`` shows what really happened. Without any
    earlier year to learn from, every probability is one half.
    """
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    examples = None
    for year in (upto - 2, upto - 1):
        part = with_outcome(history_features(annual, year), annual, year + 1)
        examples = part if examples is None else examples.unionByName(part)
    # Prescribers with the same history are one weighted example, whatever their number.
    examples = examples.groupBy(*FEATURES, F.col("active").cast("double").alias("label")).agg(
        F.count(F.lit(1)).cast("double").alias("weight")
    )
    now = with_outcome(history_features(annual, upto), annual, upto + 1)
    if examples.select("label").distinct().count() < 2:
        return now.select("npi", "active", F.lit(0.5).alias("probability"))
    model = LogisticRegression(weightCol="weight", regParam=1e-4).fit(assembler.transform(examples))
    logit = F.lit(float(model.intercept))
    for name, weight in zip(FEATURES, model.coefficients):
        logit = logit + F.col(name) * F.lit(float(weight))
    return now.select("npi", "active", (1 / (1 + F.exp(-logit))).alias("probability"))
