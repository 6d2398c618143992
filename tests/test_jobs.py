"""End-to-end tests for the batch jobs, run through the CLI where a command exists."""

import json

import pytest

from tests import odd_tables
from tests.support import assert_matches_sql, export
from tillcast import cli
from tillcast.forecasting.lines import get_default_inputs
from tillcast.models.training import LINEAR, TREE, train_models
from tillcast.plans import ingest
from tillcast.queries import dashboard_sql, incremental_sql, preparation_sql
from tillcast.sources.tables import (
    MODEL_WEIGHTS,
    ORDER_EXPORT,
    ORDER_HISTORY,
    PREDICTION_LOG,
    SAVED_VIEWS,
    WHATIF_REQUESTS,
)

SEPARATELY_TESTED_COMMANDS = "ingest prepare analyze train forecast dashboard slice what-if compare-answers stream-outliers refresh".split()


@pytest.fixture(scope="module")
def csv_dir(tmp_path_factory):
    export_dir = tmp_path_factory.mktemp("exports")
    for file in odd_tables.csv_files():
        (export_dir / f"{file['file_id']:02}.csv").write_bytes(
            (file["csv_text"] or "").encode()
        )
    return str(export_dir)


def tillcast(*arguments):
    return cli.main([str(argument) for argument in arguments])


def test_ingest_is_idempotent_and_reports_missing_columns(
    spark, odd_dir, csv_dir, tmp_path
):
    for _ in range(2):
        assert tillcast("ingest", csv_dir, tmp_path) == 0
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/records"),
        preparation_sql.INGEST_EXPORT_FILES,
        odd_dir,
    )
    quarantined = {
        row.file_id: row.missing_columns
        for row in spark.read.parquet(f"{tmp_path}/set_aside").collect()
    }
    assert (
        sorted(quarantined) == [1, 2, 3, 5, 6]
        and quarantined[6] == "Category,Qty,ship-state,B2B"
    )
    load_log = spark.read.parquet(f"{tmp_path}/load_log").select(
        "file_id", "accepted", "records"
    )
    assert_matches_sql(
        load_log,
        f"SELECT file_id, accepted, records FROM ({incremental_sql.LOAD_LOG})",
        odd_dir,
    )


def test_compare_answers_scores_selected_models_and_trains_them_once(
    spark, odd_dir, tmp_path, caplog
):
    command = (
        "compare-answers",
        WHATIF_REQUESTS.path(odd_dir),
        ORDER_HISTORY.path(odd_dir),
        tmp_path,
        "--models",
    )
    assert tillcast(*command, "oracle") == 1 and "unknown model 'oracle'" in caplog.text
    for _ in range(2):
        assert tillcast(*command, LINEAR, TREE) == 0
    assert caplog.text.count(f"fitting {TREE}") == 1
    request_count = WHATIF_REQUESTS.load(spark, odd_dir).distinct().count()
    counts_by_model = (
        spark.read.parquet(f"{tmp_path}/answers").groupBy("model_name").count()
    )
    assert dict(counts_by_model.collect()) == {
        LINEAR: request_count,
        TREE: request_count,
    }


def test_invalid_input_logs_error_and_writes_no_output(
    spark, csv_dir, tmp_path, caplog
):
    assert tillcast("prepare", f"{csv_dir}/06.csv", tmp_path / "prepared") == 1
    assert (
        "Category, Qty, ship-state, B2B" in caplog.text
        and not (tmp_path / "prepared").exists()
    )


def test_forecast_rejects_unknown_model_and_logs_its_name(
    spark, odd_dir, tmp_path, caplog
):
    table_paths = (ORDER_HISTORY.path(odd_dir), MODEL_WEIGHTS.path(odd_dir))
    assert (
        tillcast("forecast", *table_paths, tmp_path / "forecast", "--model", "champoin")
        == 1
    )
    assert (
        "no saved model 'champoin'" in caplog.text
        and not (tmp_path / "forecast").exists()
    )


def test_slice_applies_cli_filters(spark, odd_dir, tmp_path):
    filters = ["--categories", "T-Shirt", "Sandals", "Home Décor", "--segments", "B2C"]
    assert (
        tillcast(
            "slice",
            ORDER_HISTORY.path(odd_dir),
            tmp_path,
            *filters,
            "--dates",
            "2021-10-16",
            "2022-06-01",
        )
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path)), dashboard_sql.SLICE_SALES, odd_dir
    )


@pytest.mark.parametrize(
    "command", [name for name in cli.COMMANDS if name not in SEPARATELY_TESTED_COMMANDS]
)
def test_remaining_commands_succeed_and_write_output(
    spark, odd_dir, csv_dir, tmp_path, small_ensembles, command
):
    arg_values = {
        "csv_files": csv_dir,
        "export": ORDER_EXPORT.path(odd_dir),
        "history": ORDER_HISTORY.path(odd_dir),
        "views": SAVED_VIEWS.path(odd_dir),
        "weights": MODEL_WEIGHTS.path(odd_dir),
        "requests": WHATIF_REQUESTS.path(odd_dir),
        "predictions": PREDICTION_LOG.path(odd_dir),
        "output": tmp_path / "output",
        "load_id": "first",
    }
    _, arg_spec = cli.COMMANDS[command]
    assert (
        tillcast(
            command,
            *(
                arg_values[name]
                for name in arg_spec.split()
                if not name.startswith("--")
            ),
        )
        == 0
    )
    assert list(tmp_path.glob("output/**/part-*"))


def test_streaming_command_processes_available_data(spark, odd_dir, tmp_path):
    assert (
        tillcast(
            "stream-outliers",
            ORDER_EXPORT.path(odd_dir),
            ORDER_HISTORY.path(odd_dir),
            tmp_path,
        )
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/outlier_lines"),
        incremental_sql.OUTLIER_LINES,
        odd_dir,
    )
