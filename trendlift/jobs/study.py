"""End-to-end study pipeline, from ingestion to lift comparison, in four resumable stages."""

from __future__ import annotations

import logging
from functools import partial, reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlift.jobs import ingest, prepare, trends
from trendlift.session import run_concurrently
from trendlift.settings import STUDY_SEASONS, SeasonComparison
from trendlift.sources import files
from trendlift.sources.schemas import WAREHOUSE_TABLES
from trendlift.sources.tables import table_path, write_table
from trendlift.sources.taxonomy import Taxonomy
from trendlift.sources.trend_store import read_trends, trend_folder
from trendlift.sources.warehouse import Warehouse, open_warehouse

log = logging.getLogger(__name__)

STAGES = ("download", "prepare", "detect", "evaluate")

_SEASONAL_TYPE = "pattern"
_COHORT_TYPE = "shoe_brand"
_COMPARISON_TABLE = "lift_comparison"


class StageInputError(RuntimeError):
    """Raised when a required upstream stage has not completed."""


class Study:
    """Run the pipeline stages and store their outputs in one directory.

    Each stage reads only the taxonomy and upstream outputs. On success, it writes a completion
    marker that extends the previous stage's marker. Rerunning a stage therefore invalidates all
    downstream stages without deleting anything.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        taxonomy: Taxonomy,
        warehouse: Warehouse | None = None,
        season_comparison: SeasonComparison = STUDY_SEASONS,
    ):
        self.spark = spark
        self.folder = base_dir
        self.taxonomy = taxonomy
        self.warehouse = warehouse
        self.test = season_comparison
        self.raw, self.prepared, self.trends, self.reports = (
            files.join_path(base_dir, name)
            for name in ("raw", "prepared", "trends", "reports")
        )

    def run(self, until: str = STAGES[-1]) -> list[str]:
        """Run the incomplete stages up to and including ``until``, and return their names."""
        executed_stages = []
        for stage in STAGES[: _get_stage_index(until) + 1]:
            if not self.is_finished(stage):
                self.run_stage(stage)
                executed_stages.append(stage)
        return executed_stages

    def run_stage(self, stage: str) -> None:
        """Run one stage, whether or not it has run before."""
        upstream_stages = STAGES[: _get_stage_index(stage)]
        for upstream in upstream_stages:
            if not self.is_finished(upstream):
                raise StageInputError(
                    f"cannot {stage}: stage {upstream} is missing or unfinished in {self.folder}"
                )
        log.info("running stage %s in %s", stage, self.folder)
        files.write_text(self.spark, self._receipt_path(stage), [])
        stage_fns = (self._download, self._prepare, self._detect, self._evaluate)
        stage_fns[_get_stage_index(stage)]()
        lineage = self._receipt(upstream_stages[-1]) if upstream_stages else ""
        files.write_text(
            self.spark, self._receipt_path(stage), [lineage, f"{stage} {uuid4()}\n"]
        )

    def is_finished(self, stage: str) -> bool:
        """Check that the stage completed on the current upstream data and has intact outputs."""
        markers = [
            self._receipt(name) for name in STAGES[: _get_stage_index(stage) + 1]
        ]
        is_up_to_date = all(
            marker and markers[-1].startswith(marker) for marker in markers
        )
        return is_up_to_date and all(
            files.is_write_complete(self.spark, p) for p in self.outputs(stage).values()
        )

    def outputs(self, stage: str) -> dict[str, str]:
        """Return the paths of a stage's output tables, keyed by name."""
        return {
            "download": {name: table_path(self.raw, name) for name in WAREHOUSE_TABLES},
            "prepare": {
                n.rpartition("/")[2]: table_path(self.prepared, n)
                for n in prepare.TABLES
            },
            "detect": {
                t: trend_folder(self.trends, t) for t in (_SEASONAL_TYPE, _COHORT_TYPE)
            },
            "evaluate": {
                _COMPARISON_TABLE: table_path(self.reports, _COMPARISON_TABLE)
            },
        }[stage]

    def inventory(self) -> DataFrame:
        """Read back each output table of the completed stages and return its ``row_count``."""
        counts = [
            self.spark.read.parquet(path).select(
                F.lit(stage).alias("stage"),
                F.lit(name).alias("output_name"),
                F.count("*").alias("row_count"),
            )
            for stage in filter(self.is_finished, STAGES)
            for name, path in self.outputs(stage).items()
        ]
        if not counts:
            raise StageInputError(f"no stage has finished in {self.folder}")
        return reduce(DataFrame.unionByName, counts)

    def _download(self) -> None:
        ingest.snapshot_tables(self.spark, self.warehouse or open_warehouse(), self.raw)

    def _prepare(self) -> None:
        prepare.prepare_tables(self.spark, self.raw, self.taxonomy, self.prepared)

    def _detect(self) -> None:
        common_args = (self.spark, self.prepared, self.trends)
        run_concurrently(
            self.spark,
            [
                partial(
                    trends.detect_seasonal, *common_args, _SEASONAL_TYPE, self.test
                ),
                partial(trends.detect_cohorts, *common_args, _COHORT_TYPE),
            ],
        )

    def _evaluate(self) -> None:
        trend_sets = {
            name: read_trends(self.spark, path)
            for name, path in self.outputs("detect").items()
        }
        authors = trends.read_prepared_authors(self.spark, self.prepared)
        write_table(
            trends.compare_trend_lift(trends.union_trend_sets(trend_sets), authors),
            self.reports,
            _COMPARISON_TABLE,
        )

    def _receipt(self, stage: str) -> str:
        path = self._receipt_path(stage)
        return (
            files.read_text(self.spark, path) if files.exists(self.spark, path) else ""
        )

    def _receipt_path(self, stage: str) -> str:
        return files.join_path(self.folder, "receipts", f"{stage}.txt")


def _get_stage_index(stage: str) -> int:
    if stage not in STAGES:
        raise ValueError(f"unknown stage {stage!r}; the stages are {', '.join(STAGES)}")
    return STAGES.index(stage)
