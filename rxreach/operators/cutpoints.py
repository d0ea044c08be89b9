"""Exact positions in a global order without sorting: the rows where quartiles begin.

Scoring by quartiles needs only three rows of the order by (value, key), not
everyone's position. A quantile sketch finds a narrow range of values around
each wanted position. Counting what lies below the range and the few values
within it then gives the exact value, and the same is done once more for the
keys that share it. Each of the four steps is one aggregate with map-side
partial sums, so no row is moved, and a value that many rows share is no
hot spot.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A sketch misplaces a value by at most 1 / SKETCH_ACCURACY of all rows. Twice
# this on both sides bounds the values that are counted one by one.
SKETCH_ACCURACY = 50_000
QUARTILES = 4


@dataclass(frozen=True)
class CutPoint:
    """The row at one position: everything at or after it has at least ``score``.

    Without a ``key`` it is the first row with its value.
    """

    score: int
    value: int | Decimal
    key: int | None = None


@dataclass(frozen=True)
class _Wanted:
    """A 1-based position among the rows where ``where`` holds, ordered by ``value``."""

    value: Column
    position: int
    rows: int
    where: Column


def quartile_starts(n: int) -> dict[int, int]:
    """First position 1..n that scores 2, 3 and 4; scores that nobody reaches are left out.

    Position r scores max(1, floor((4 (r - 1) + n - 2) / (n - 1))).
    """
    if n < 2:
        return {}
    starts = {s: 1 + max(0, -(-(s * (n - 1) - n + 2) // QUARTILES)) for s in range(2, QUARTILES + 1)}
    return {score: at for score, at in starts.items() if at <= n}


def _positions(df: DataFrame, wanted: list[_Wanted]) -> list[tuple[object, int, int]]:
    """For each wanted position: the value there, its place among equal values, and their number."""
    margin = 2.0 / SKETCH_ACCURACY
    while True:
        ranges = df.agg(
            *[
                F.percentile_approx(
                    F.when(w.where, w.value.cast("double")),
                    F.array(*[F.lit(min(1.0, max(0.0, w.position / w.rows + side))) for side in (-margin, margin)]),
                    SKETCH_ACCURACY,
                ).alias(f"r{i}")
                for i, w in enumerate(wanted)
            ]
        ).first()
        low, high = zip(*ranges)
        places = [
            F.when(w.where & (w.value.cast("double") <= F.lit(b)), F.struct(
                F.lit(i).alias("i"), F.when(w.value.cast("double") >= F.lit(a), w.value.cast("decimal(38,2)")).alias("value")
            ))
            for i, (w, a, b) in enumerate(zip(wanted, low, high))
        ]
        counted = (
            df.select(F.explode(F.array_compact(F.array(*places))).alias("at"))
            .groupBy("at.i", "at.value")
            .count()
            .collect()
        )
        found = []
        for i, w in enumerate(wanted):
            before = sum(r["count"] for r in counted if r["i"] == i and r["value"] is None)
            if before >= w.position:
                break
            for value, count in sorted((r["value"], r["count"]) for r in counted if r["i"] == i and r["value"] is not None):
                if before + count >= w.position:
                    found.append((value, w.position - before, count))
                    break
                before += count
        if len(found) == len(wanted):
            return found
        margin *= 10


def quartile_cut_points(df: DataFrame, values: list[str], key: str, n: int) -> dict[str, list[CutPoint]]:
    """Where each quartile but the first begins when ``n`` rows are ordered by (value, key), for several columns.

    Values are integers or decimals with two places; ``key`` is a unique
    integer. Neither may be null.
    """
    starts = [(column, score, at) for column in values for score, at in quartile_starts(n).items()]
    cuts: dict[str, list[CutPoint]] = {column: [] for column in values}
    if not starts:
        return cuts
    reached = _positions(df, [_Wanted(F.col(column), at, n, F.lit(True)) for column, _, at in starts])
    inside = [at for at, (_, place, _) in enumerate(reached) if place > 1]
    ties = [
        _Wanted(F.col(key), reached[at][1], reached[at][2], F.col(starts[at][0]) == F.lit(reached[at][0])) for at in inside
    ]
    keys = dict(zip(inside, _positions(df, ties) if ties else []))
    for at, ((column, score, _), (value, _, _)) in enumerate(zip(starts, reached)):
        cuts[column].append(CutPoint(score, value, int(keys[at][0]) if at in keys else None))
    return cuts


def score_by_cut_points(value: Column, key: Column, cuts: list[CutPoint]) -> Column:
    """1 plus the number of cut points that a row reaches."""
    score = F.lit(1)
    for cut in cuts:
        reached = value >= F.lit(cut.value)
        if cut.key is not None:
            reached = (value > F.lit(cut.value)) | ((value == F.lit(cut.value)) & (key >= F.lit(cut.key)))
        score = score + reached.cast("int")
    return score.cast("int")
