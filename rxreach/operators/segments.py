"""K-means segmentation of prescribers, segment naming, separation and sampling.

The clustering features are the standardised recency, frequency and volume
scores. Each score takes one of four values, so however many prescribers
there are, they collapse to at most 4 x 4 x 4 = 64 distinct points. The data
work is one distributed aggregate from prescribers to weighted distinct
points; k-means on the weighted points has exactly the objective of k-means
on every prescriber, and equal points always share a cluster. The resulting
point -> cluster table (at most 64 rows) is broadcast back to prescribers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxreach.operators.scoring import NORM_COLUMNS, SCORE_COLUMNS

SEGMENT_NAMES = ["High Priority", "Growth", "Maintenance", "Dormant"]
K = 4
SEED = 42
N_INIT = 10
MAX_ROUNDS = 300
SAMPLE_SIZE = 10_000
ACTIONABLE_SILHOUETTE = 0.35
# Score triples whose standardised forms start clusters 0..3 in the fixed-start mode.
FIXED_START_TRIPLES = [(4, 4, 4), (3, 3, 3), (2, 2, 2), (1, 1, 1)]
# Upper bound on distinct feature points: four values per score, three scores.
MAX_POINTS = 4**3


def score_points(rfm: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Weighted distinct feature points: (scores, norms, extra, RFM_score, weight)."""
    return (
        rfm.groupBy(*SCORE_COLUMNS, *NORM_COLUMNS, *extra)
        .agg(
            F.count(F.lit(1)).alias("weight"),
            F.max("RFM_score").alias("RFM_score"),
        )
        .coalesce(1)
    )


@dataclass(frozen=True)
class Point:
    """One distinct feature point and the number of prescribers on it."""

    scores: tuple[int, int, int]
    coords: tuple[float, float, float]
    weight: int
    rfm: float


def collect_points(points: DataFrame) -> list[Point]:
    """Gather the weighted points; there are at most 64 of them at any scale."""
    rows = points.select(*SCORE_COLUMNS, *NORM_COLUMNS, "weight", "RFM_score").collect()
    if len(rows) > MAX_POINTS:
        raise ValueError(f"expected at most {MAX_POINTS} distinct points, got {len(rows)}")
    pts = [
        Point(
            scores=tuple(int(r[c]) for c in SCORE_COLUMNS),
            coords=tuple(float(r[c]) for c in NORM_COLUMNS),
            weight=int(r["weight"]),
            rfm=float(r["RFM_score"]),
        )
        for r in rows
    ]
    return sorted(pts, key=lambda p: p.scores)


def _sq(a: tuple[float, ...], b: tuple[float, ...]) -> float:
    return sum((x - y) * (x - y) for x, y in zip(a, b))


def nearest(coords: tuple[float, ...], centers: list[tuple[float, ...]]) -> int:
    """Index of the nearest centre by Euclidean distance; ties go to the lower index."""
    best, best_d = 0, None
    for i, c in enumerate(centers):
        d = _sq(coords, c)
        if best_d is None or d < best_d:
            best, best_d = i, d
    return best


@dataclass
class Clustering:
    centers: list[tuple[float, float, float]]
    assignment: dict[tuple[int, int, int], int]
    inertia: float
    rounds: int


def lloyd(
    points: list[Point], centers: list[tuple[float, float, float]], max_rounds: int = MAX_ROUNDS
) -> Clustering:
    """Lloyd rounds on the weighted points until no assignment changes.

    Assign every point to its nearest centre, then move each centre to the
    weighted mean of its points (an empty cluster keeps its centre); stop when
    an assignment repeats, or after ``max_rounds`` rounds.
    """
    centers = [tuple(float(v) for v in c) for c in centers]
    labels: list[int] | None = None
    rounds = 0
    for rounds in range(1, max_rounds + 1):
        new_labels = [nearest(p.coords, centers) for p in points]
        if new_labels == labels:
            break
        labels = new_labels
        moved = list(centers)
        for k in range(len(centers)):
            members = [p for p, lab in zip(points, labels) if lab == k]
            total = sum(p.weight for p in members)
            if total:
                moved[k] = tuple(
                    sum(p.weight * p.coords[d] for p in members) / total for d in range(3)
                )
        centers = moved
    labels = [nearest(p.coords, centers) for p in points]
    inertia = sum(p.weight * _sq(p.coords, centers[lab]) for p, lab in zip(points, labels))
    return Clustering(
        centers=centers,
        assignment={p.scores: lab for p, lab in zip(points, labels)},
        inertia=inertia,
        rounds=rounds,
    )


def fixed_start_centers(rfm: DataFrame) -> list[tuple[float, float, float]]:
    """Standardised forms of the fixed score triples, with the data's means and deviations."""
    row = rfm.agg(
        *[F.avg(c).alias(f"{c}_mean") for c in SCORE_COLUMNS],
        *[F.stddev_pop(c).alias(f"{c}_std") for c in SCORE_COLUMNS],
    ).first()
    centers = []
    for triple in FIXED_START_TRIPLES:
        center = []
        for c, v in zip(SCORE_COLUMNS, triple):
            mean, std = row[f"{c}_mean"] or 0.0, row[f"{c}_std"] or 0.0
            center.append((v - mean) / std if std else 0.0)
        centers.append(tuple(center))
    return centers


def fit_fixed_start(points: DataFrame, rfm: DataFrame) -> Clustering:
    """Deterministic k-means from the standardised (4,4,4) .. (1,1,1) centres."""
    return lloyd(collect_points(points), fixed_start_centers(rfm))


def fit_restarts(
    points: DataFrame,
    k: int = K,
    seed: int = SEED,
    n_init: int = N_INIT,
    max_iter: int = MAX_ROUNDS,
    parallel_fits: int = 4,
) -> Clustering:
    """Spark ML k-means from ``n_init`` seeds on the weighted points, each refined
    to a stable assignment; the lowest total squared distance wins, the
    earliest seed on ties.

    The fits are independent Spark jobs over at most 64 rows, so up to
    ``parallel_fits`` of them are submitted at once from driver threads.
    """
    from concurrent.futures import ThreadPoolExecutor

    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    pts = collect_points(points)
    features = VectorAssembler(inputCols=list(NORM_COLUMNS), outputCol="features").transform(
        points
    )
    features.cache()

    def fit(i: int) -> Clustering:
        model = KMeans(
            k=k, seed=seed + i, maxIter=max_iter, weightCol="weight", featuresCol="features"
        ).fit(features)
        centers = [tuple(float(v) for v in c) for c in model.clusterCenters()]
        return lloyd(pts, centers, max_iter)

    try:
        features.count()
        with ThreadPoolExecutor(max_workers=max(1, parallel_fits)) as pool:
            fitted = list(pool.map(fit, range(n_init)))
    finally:
        features.unpersist()
    best = fitted[0]
    for candidate in fitted[1:]:
        if candidate.inertia < best.inertia:
            best = candidate
    return best


def assign(points: DataFrame, clustering: Clustering) -> DataFrame:
    """Points with their cluster id, from the (at most 64-row) assignment table."""
    spark = points.sparkSession
    table = spark.createDataFrame(
        [(*scores, cluster) for scores, cluster in sorted(clustering.assignment.items())],
        "R_score int, F_score int, V_score int, cluster int",
    )
    return points.join(F.broadcast(table), list(SCORE_COLUMNS))


def cluster_labels(assigned_points: DataFrame, k: int = K) -> DataFrame:
    """(cluster, prescribers, mean_rfm, segment) for every cluster id 0..k-1.

    Non-empty clusters are named by mean weighted score descending, equal
    means to the lower id; empty clusters take the names left over.
    """
    spark = assigned_points.sparkSession
    ids = spark.range(k).select(F.col("id").cast("int").alias("cluster"))
    stats = assigned_points.groupBy("cluster").agg(
        F.sum("weight").alias("prescribers"),
        (
            F.sum(F.col("weight") * F.col("RFM_score").cast("decimal(9,3)")) / F.sum("weight")
        ).alias("_mean"),
    )
    every = ids.join(stats, "cluster", "left").withColumn(
        "_empty", F.col("prescribers").isNull()
    )
    order = Window.orderBy(F.col("_empty"), F.desc("_mean"), F.col("cluster"))
    names = F.array(*[F.lit(n) for n in SEGMENT_NAMES])
    return (
        every.withColumn("_pos", F.row_number().over(order))
        .select(
            "cluster",
            F.coalesce(F.col("prescribers"), F.lit(0)).cast("long").alias("prescribers"),
            F.col("_mean").cast("double").alias("mean_rfm"),
            F.element_at(names, F.col("_pos").cast("int")).alias("segment"),
        )
    )


def segment_table(assigned_points: DataFrame, k: int = K) -> DataFrame:
    """Score triple -> (cluster, segment): at most 64 rows, safe to broadcast."""
    labels = cluster_labels(assigned_points, k).select("cluster", "segment")
    return assigned_points.select(*SCORE_COLUMNS, "cluster").join(
        F.broadcast(labels), "cluster"
    )


def attach_segments(rfm: DataFrame, segments: DataFrame) -> DataFrame:
    """Every prescriber with its cluster and segment (broadcast of <= 64 rows)."""
    return rfm.join(F.broadcast(segments), list(SCORE_COLUMNS), "left")


def segment_summary(segmented: DataFrame) -> DataFrame:
    """Per segment: prescribers, mean weighted score and mean spend, half-even at 2 dp."""
    from rxreach.functions import round_half_even

    agg = segmented.groupBy("segment").agg(
        F.count(F.lit(1)).alias("prescribers"),
        F.sum(F.col("RFM_score").cast("decimal(9,3)")).alias("_rfm_sum"),
        F.sum(F.col("volume").cast("decimal(18,2)")).alias("_vol_sum"),
    )
    return agg.select(
        "segment",
        F.col("prescribers").cast("long"),
        round_half_even(F.col("_rfm_sum").cast("double") / F.col("prescribers"), 2).alias(
            "avg_rfm"
        ),
        round_half_even(F.col("_vol_sum").cast("double") / F.col("prescribers"), 2).alias(
            "avg_volume"
        ),
    )


def segment_spend_share(segmented: DataFrame) -> DataFrame:
    """Each segment's share of prescribers and of total spend (no rounding)."""
    agg = segmented.groupBy("segment").agg(
        F.count(F.lit(1)).alias("prescribers"),
        F.sum(F.col("volume").cast("decimal(18,2)")).alias("_spend"),
    )
    everyone = Window.partitionBy()
    return agg.select(
        "segment",
        F.col("prescribers").cast("long"),
        (F.lit(100.0) * F.col("prescribers") / F.sum("prescribers").over(everyone)).alias(
            "pct_of_base"
        ),
        F.col("_spend").cast("double").alias("spend"),
        (
            F.lit(100.0)
            * F.col("_spend").cast("double")
            / F.sum("_spend").over(everyone).cast("double")
        ).alias("pct_of_spend"),
    )


def silhouette(assigned_points: DataFrame) -> DataFrame:
    """Exact mean Euclidean silhouette over every prescriber behind the points.

    For a point in cluster C: a = summed distance to C's members / (|C| - 1);
    b = the lowest mean distance to another non-empty cluster;
    s = (b - a) / max(a, b), 0 for a one-member cluster or when a = b = 0.
    The weighted points (at most 64, checked) are gathered into one array
    that every point row scans, so the work is 64 x 64 at any data size.
    """
    rows = assigned_points.select(*NORM_COLUMNS, "cluster", "weight").collect()
    if len(rows) > MAX_POINTS:
        raise ValueError(f"expected at most {MAX_POINTS} distinct points, got {len(rows)}")
    if not rows:
        return assigned_points.sparkSession.createDataFrame(
            [(0, None, False)], "prescribers long, silhouette double, actionable boolean"
        )
    clusters = sorted({r["cluster"] for r in rows})
    others = F.array(
        *[
            F.struct(
                F.lit(float(r[NORM_COLUMNS[0]])).alias("x"),
                F.lit(float(r[NORM_COLUMNS[1]])).alias("y"),
                F.lit(float(r[NORM_COLUMNS[2]])).alias("z"),
                F.lit(int(r["cluster"])).alias("c"),
                F.lit(int(r["weight"])).cast("double").alias("w"),
            )
            for r in rows
        ]
    )
    x, y, z = (F.col(c) for c in NORM_COLUMNS)

    def summed_distance(cluster: int) -> Column:
        members = F.filter(others, lambda q: q["c"] == F.lit(cluster))
        return F.aggregate(
            members,
            F.lit(0.0),
            lambda acc, q: acc
            + q["w"]
            * F.sqrt((q["x"] - x) * (q["x"] - x) + (q["y"] - y) * (q["y"] - y) + (q["z"] - z) * (q["z"] - z)),
        )

    sizes = {c: float(sum(r["weight"] for r in rows if r["cluster"] == c)) for c in clusters}
    own_size = F.element_at(
        F.create_map(*[v for c in clusters for v in (F.lit(c), F.lit(sizes[c]))]),
        F.col("cluster"),
    )
    own_sum = F.coalesce(
        *[F.when(F.col("cluster") == c, summed_distance(c)) for c in clusters], F.lit(0.0)
    )
    a = F.when(own_size > 1, own_sum / (own_size - 1))
    other_means = [
        F.when(F.col("cluster") != c, summed_distance(c) / F.lit(sizes[c])) for c in clusters
    ]
    b = F.least(*other_means) if len(other_means) > 1 else F.lit(None).cast("double")
    s = (
        F.when((own_size <= 1) | b.isNull(), F.lit(0.0))
        .when(F.greatest(a, b) == 0, F.lit(0.0))
        .otherwise((b - a) / F.greatest(a, b))
    )
    per_point = assigned_points.select(F.col("weight"), s.alias("s"))
    result = per_point.agg(
        F.sum("weight").cast("long").alias("prescribers"),
        (F.sum(F.col("s") * F.col("weight")) / F.sum("weight")).alias("silhouette"),
    )
    return result.withColumn("actionable", F.col("silhouette") > F.lit(ACTIONABLE_SILHOUETTE))


def sample_prescribers(
    prescribers: DataFrame, size: int = SAMPLE_SIZE, seed: int = SEED, key: str = "npi"
) -> DataFrame:
    """Exactly min(n, size) prescribers chosen by a seeded hash of the key alone.

    The order is a 64-bit hash of (seed, npi), ties by npi, so the sample does
    not depend on partitioning. Rows whose hash falls below a threshold that
    keeps about three times ``size`` rows are filtered first, in every task,
    so only those candidates reach the final top-k; the result is the same as
    sorting everyone, and a full sort is the fallback when too few pass.
    """
    ordered = prescribers.withColumn("_sample_order", F.xxhash64(F.lit(seed), F.col(key)))
    n = prescribers.count()
    if n <= size:
        return prescribers
    fraction = min(1.0, 3.0 * size / n)
    threshold = min(int(-(2**63) + fraction * 2.0**64), 2**63 - 1)

    def top(df: DataFrame) -> DataFrame:
        return df.orderBy("_sample_order", key).limit(size).drop("_sample_order")

    if fraction < 1.0:
        candidates = ordered.where(F.col("_sample_order") < F.lit(threshold))
        if candidates.count() >= size:
            return top(candidates)
    return top(ordered)
