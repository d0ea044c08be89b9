"""The staged batch job: raw claims -> clean -> prescribers -> segments -> trends -> win-back.

Every stage is written as a Parquet table under one output folder and read
back, which cuts lineage (later stages never recompute earlier ones) and lets
a stopped run resume from the last complete stage. A stage counts as
complete only when Spark's ``_SUCCESS`` marker exists and the note beside it
names the same input files and settings, so a half-written table, or one left
by a run on other input, is rebuilt rather than trusted.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rxreach.operators import cleaning, rollup, scoring, segments, trends, winback
from rxreach.sources.readers import Lookups, TableLayout
from rxreach.sources.schemas import FINAL_COLUMNS, RFM_COLUMNS
from rxreach.sources.sinks import write_parquet
from rxreach.sources.storage import fingerprint, is_complete_table, new_work_dir, read_note, settings, write_note

FIXED_START = "fixed_start"
RESTARTS = "restarts"
HASHED_GROUPS = "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"
INPUT_TABLES = ["partd_claims", "specialty_aliases", "drug_catalog", "state_territories", "specialty_factors"]


class ClaimsPipeline:
    """Lazily built, written stages of one run over one set of input tables.

    ``input_root`` holds ``partd_claims.parquet`` and the four lookup tables.
    ``out_dir`` receives the stage tables (a fresh folder under the session's
    checkpoint directory when omitted). With ``resume`` a complete stage
    table already in ``out_dir`` is reused instead of rebuilt, if it was made
    from the same input files with the same settings. ``as_of`` is the latest
    service year, from which recency and win-back gaps are counted.
    ``paths`` gives outputs other places in ``out_dir`` than their names.
    ``segmentation`` picks the clustering behind every segment-based output:
    ``fixed_start`` (deterministic, reproducible) or ``restarts`` (seeded
    Spark ML k-means restarts, lowest total squared distance kept).
    """

    def __init__(
        self,
        spark: SparkSession,
        input_root: str,
        out_dir: str | None = None,
        resume: bool = False,
        segmentation: str = FIXED_START,
        as_of: int = scoring.AS_OF_YEAR,
        paths: dict[str, str] | None = None,
    ) -> None:
        if segmentation not in (FIXED_START, RESTARTS):
            raise ValueError(f"unknown segmentation {segmentation!r}")
        self.spark = spark
        self.tables = TableLayout(input_root)
        self.out_dir = (out_dir or new_work_dir(spark, "rxreach-run")).rstrip("/")
        self.resume = resume
        self.segmentation = segmentation
        self.as_of = as_of
        self.paths = paths or {}
        self._memo: dict[str, object] = {}
        self._counted: Observation | None = None

    # -- plumbing ---------------------------------------------------------
    def path(self, name: str) -> str:
        return f"{self.out_dir}/{self.paths.get(name, name)}"

    def _once(self, name: str, build: Callable[[], object]):
        if name not in self._memo:
            self._memo[name] = build()
        return self._memo[name]

    def origin(self) -> str:
        """The input files and settings that this run's stages are made from."""

        def describe() -> str:
            inputs = {t: fingerprint(self.spark, self.tables.path(t)) for t in INPUT_TABLES}
            root = self.tables.root.rstrip("/")
            return json.dumps([root, inputs, self.segmentation, self.as_of])

        return self._once("origin", describe)

    def stage(self, name: str, build: Callable[[], DataFrame], conf: dict[str, object] | None = None) -> DataFrame:
        """Write ``build()`` as table ``name`` (unless resumable) and read it back.

        ``conf`` has Spark settings that hold while it is written.
        """

        def make() -> DataFrame:
            target, note = self.path(name), self.path(f"origins/{name}.json")
            if (
                self.resume
                and is_complete_table(self.spark, target)
                and read_note(self.spark, note) == self.origin()
            ):
                return self.spark.read.parquet(target)
            df = build()
            write_note(self.spark, note, "unfinished")
            with settings(self.spark, conf or {}):
                write_parquet(df, target)
            write_note(self.spark, note, self.origin())
            return self.spark.read.schema(df.schema).parquet(target)

        return self._once(f"stage:{name}", make)

    # -- inputs -----------------------------------------------------------
    def raw(self) -> DataFrame:
        return self._once("raw", lambda: self.tables.raw_claims(self.spark))

    def lookups(self) -> Lookups:
        return self._once("lookups", lambda: self.tables.lookups(self.spark))

    # -- stages -----------------------------------------------------------
    def clean(self) -> DataFrame:
        """Clean claim lines; the lines that each rule drops are counted during the same scan."""

        def build() -> DataFrame:
            self._counted = Observation("cleaning")
            return cleaning.clean_claims(self.raw().observe(self._counted, *cleaning.rule_counts()), self.lookups())

        return self.stage("clean", build)

    def clean_lines(self) -> DataFrame:
        """The clean table if this run has written it, else the lines cleaned as they are read.

        An aggregate then scans only the columns it needs.
        """
        if "stage:clean" in self._memo:
            return self.clean()
        return cleaning.clean_claims(self.raw(), self.lookups())

    def at_end_of(self, year: int) -> ClaimsPipeline:
        """The run as it would have been at the end of ``year``: no later lines, recency counted from it."""

        def past() -> ClaimsPipeline:
            run = ClaimsPipeline(
                self.spark, self.tables.root, self.path(f"as_of={year}"), segmentation=self.segmentation, as_of=year
            )
            run._memo["stage:clean"] = self.clean().where(F.col("year") <= year)
            return run

        return self._once(f"at_end_of:{year}", past)

    def funnel(self) -> DataFrame:
        """Per-rule drop counts of the cleaning, written as a table.

        They come from the write of the clean table if this run has done it,
        else from a scan of the few columns that the rules look at.
        """

        def build() -> DataFrame:
            counts = self._counted.get if self._counted else {}
            # A task that ran twice before a shuffle is counted twice; the clean table shows it.
            if not counts or 2 * counts["raw_rows"] - sum(counts.values()) != self.clean().count():
                return cleaning.cleaning_funnel(self.raw())
            return cleaning.funnel_steps(self.spark.createDataFrame([counts], ", ".join(f"{c} long" for c in counts)))

        return self.stage("cleaning_funnel", build)

    def line_counts(self) -> tuple[int, int]:
        """How many raw lines there are and how many of them are clean."""

        def count() -> tuple[int, int]:
            steps = self.funnel().orderBy("step").collect()
            return steps[0]["dropped"] + steps[0]["remaining"], steps[-1]["remaining"]

        return self._once("line_counts", count)

    def rejected(self) -> DataFrame:
        return self.stage("rejected", lambda: cleaning.rejected_claims(self.raw()))

    def rollup(self) -> DataFrame:
        """Per-prescriber rollup, with the exact decimal spend kept for ranking."""
        return self.stage(
            "rollup", lambda: rollup.prescriber_rollup(self.clean_lines()), {HASHED_GROUPS: rollup.GROUPS_IN_MEMORY}
        )

    def prescriber_count(self) -> int:
        return self._once("prescriber_count", lambda: self.rollup().count())

    def ranks(self) -> DataFrame:
        return self._once(
            "ranks", lambda: scoring.prescriber_ranks(self.rollup(), self.prescriber_count())
        )

    def prescribers(self) -> DataFrame:
        """The prescriber table: rollup plus R/F/V, weighted and standardised scores."""
        return self.stage(
            "prescribers",
            lambda: scoring.build_rfm(self.rollup(), self.prescriber_count(), self.as_of).select(*RFM_COLUMNS),
        )

    def points(self) -> DataFrame:
        def make() -> DataFrame:
            pts = segments.score_points(self.prescribers()).cache()
            pts.count()
            return pts

        return self._once("points", make)

    def clustering(self) -> segments.Clustering:
        def make() -> segments.Clustering:
            if self.segmentation == RESTARTS:
                return segments.fit_restarts(self.points())
            return segments.fit_fixed_start(self.points(), self.prescribers())

        return self._once("clustering", make)

    def assigned_points(self) -> DataFrame:
        return self._once(
            "assigned_points",
            lambda: segments.assign(self.points(), self.clustering()).cache(),
        )

    def segment_labels(self) -> DataFrame:
        return segments.cluster_labels(self.assigned_points())

    def segmented(self) -> DataFrame:
        """Prescribers with cluster and segment."""
        return self.stage(
            "segmented",
            lambda: segments.attach_segments(
                self.prescribers(), segments.segment_table(self.assigned_points())
            ),
        )

    def annual(self) -> DataFrame:
        return self.stage("annual", lambda: rollup.annual_claims(self.clean_lines()))

    def trends(self) -> DataFrame:
        return self.stage("trends", lambda: trends.yoy_trend(self.annual()))

    def final(self) -> DataFrame:
        """Segmented prescribers with their year-over-year slope and trend."""

        def build() -> DataFrame:
            base = self.segmented().select(*[c for c in FINAL_COLUMNS if c not in ("yoy_slope_pct", "trend")])
            return trends.attach_trend(base, self.trends()).select(*FINAL_COLUMNS)

        return self.stage("final", build)

    def winback(self) -> DataFrame:
        return self.stage(
            "winback",
            lambda: winback.build_winback(self.final(), self.lookups().specialty_factors, self.as_of),
        )

