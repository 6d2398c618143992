"""Resumable end-to-end pipeline from raw CSV files to the published dashboard."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillcast.errors import InputError
from tillcast.models.dataset import SPLIT_DATE
from tillcast.models.store import ModelStore
from tillcast.models.training import DEFAULT_SETTINGS, ModelSettings
from tillcast.operators.cleaning import DEFAULT_RULES, CleaningRules
from tillcast.plans import analysis, dashboard, ingest, modelling, prepare
from tillcast.plans.summary import control_totals
from tillcast.sources.export_files import ExportFiles, to_export_rows
from tillcast.sources.files import Journal
from tillcast.sources.inputs import parsed_history

log = logging.getLogger(__name__)

# Control total name -> (table path, column to sum).
CONTROLLED_TABLES = {
    "ingested": ("raw/records", None),
    "monthly_revenue": ("analysis/monthly_revenue", "revenue"),
    "daily_revenue_trend": ("analysis/daily_revenue_trend", "revenue"),
    "top_categories": ("analysis/top_categories", "revenue"),
    "top_states": ("analysis/top_states", "revenue"),
    "view_kpis": ("dashboard/view_kpis", "revenue"),
    "test_predictions": ("modelling/test_predictions", "actual"),
    "model_metrics": ("modelling/model_metrics", None),
    "recursive_forecast": ("modelling/recursive_forecast", None),
    "blended_forecast": ("dashboard/blended_forecast", None),
}


@dataclass
class RefreshPipeline:
    """A full pipeline run with exclusive use of ``output_dir``. Use a new directory for each set of input files.

    Stages exchange data only through persisted tables, and a journal records each completed stage.
    A rerun skips completed stages and overwrites any partial output from the others.
    """

    spark: SparkSession
    read_files: Callable[[], ExportFiles]
    saved_views: DataFrame
    output_dir: str
    split_date: date = SPLIT_DATE
    settings: ModelSettings = DEFAULT_SETTINGS
    rules: CleaningRules = DEFAULT_RULES

    def run(self) -> DataFrame:
        """Run the unfinished stages, stopping at the first failure, and return the control totals."""
        stages = {
            "ingest": self._ingest,
            "prepare": self._prepare,
            "analyze": self._analyze,
            "train": self._train,
            "forecast": self._forecast,
            "publish": self._publish,
        }
        journal = Journal(self.spark, self._path("_progress"))
        stage_configs = {
            "prepare": repr(self.rules),
            "train": f"{self.split_date}, {self.settings}",
        }
        state = journal.latest() or {"choices": stage_configs, "finished": []}
        finished_stages = state["finished"]
        for name, config in stage_configs.items():
            if name in finished_stages and state["choices"][name] != config:
                raise InputError(
                    f"{self.output_dir} holds a run whose stage {name} used {state['choices'][name]}"
                )
        for name, stage in stages.items():
            if name in finished_stages:
                log.info("keeping finished stage %s", name)
                continue
            log.info("running stage %s", name)
            stage()
            finished_stages.append(name)
            journal.append({"choices": stage_configs, "finished": finished_stages})
        return self._control_totals()

    def _path(self, name: str) -> str:
        return f"{self.output_dir}/{name}"

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self._path(name))

    @cached_property
    def _lines(self) -> DataFrame:
        """The persisted prepared table, parsed once and reused by downstream stages."""
        return parsed_history(self.spark, self._path("prepared"))

    @cached_property
    def _store(self) -> ModelStore:
        return ModelStore(self.spark, self._path("models"))

    def _ingest(self) -> None:
        ingest.ingest(self.read_files(), self._path("raw"))

    def _prepare(self) -> None:
        prepare.prepare(
            to_export_rows(self._read("raw/records")),
            self._path("prepared"),
            self.rules,
        )

    def _analyze(self) -> None:
        analysis.analyze(self._lines, self._path("analysis"))

    def _train(self) -> None:
        modelling.train_and_compare(
            self._lines,
            self._path("modelling"),
            self._store,
            self.split_date,
            self.settings,
        )

    def _forecast(self) -> None:
        dashboard.refresh_model_panels(
            self._lines,
            self.saved_views,
            self._path("dashboard"),
            self._store,
            split_date=self.split_date,
            settings=self.settings,
        )

    def _publish(self) -> None:
        dashboard.refresh_panels(self._lines, self.saved_views, self._path("dashboard"))

    def _control_totals(self) -> DataFrame:
        tables = {
            name: (self._read(path), column)
            for name, (path, column) in CONTROLLED_TABLES.items()
        }
        return control_totals(
            {"prepared": (self._lines, "amount"), **tables}, "output_name"
        )
