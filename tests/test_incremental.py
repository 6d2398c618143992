"""Streams and merges must match the batch result, regardless of arrival order or job restarts."""

import random
from datetime import date

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import odd_tables
from tests.support import (
    EXTREME_SEQUENCES,
    make_history_from_amounts,
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    column,
    export,
    make_export_rows,
    make_df,
    make_history_rows,
)
from tillcast.errors import MissingColumnsError
from tillcast.plans.upserts import DailyTotalsTable, FeatureTable
from tillcast.queries import (
    dashboard_sql,
    features_sql,
    forecasts_sql,
    incremental_sql,
    preparation_sql,
)
from tillcast.sources import tables
from tillcast.sources.files import Journal
from tillcast.sources.stored_table import StoredTable
from tillcast.streaming import history, ingest, orders, predictions, preparation
from tillcast.streaming.sinks import StreamOutput

EXPORT = tables.ORDER_EXPORT.with_arrival()
HISTORY = tables.ORDER_HISTORY.with_arrival()
PREDICTIONS = tables.PREDICTION_LOG.with_arrival()

# Maps each job to its streaming source, its static tables, and the SQL for its expected result.
JOBS = {
    ingest.ingest_texts: (tables.EXPORT_FILES, [], incremental_sql.LOAD_LOG),
    orders.clean_lines: (EXPORT, [], preparation_sql.CLEAN_ORDER_LINES),
    orders.daily_revenue: (EXPORT, [], incremental_sql.DAILY_SEGMENT_REVENUE),
    orders.feed_quality: (EXPORT, [], incremental_sql.ARRIVAL_FUNNEL),
    orders.flag_outliers: (EXPORT, [HISTORY], incremental_sql.OUTLIER_LINES),
    preparation.prepare_sales: (EXPORT, [], preparation_sql.PREPARE_SALES),
    history.view_kpis: (HISTORY, [tables.SAVED_VIEWS], dashboard_sql.VIEW_KPIS),
    history.default_inputs: (HISTORY, [], forecasts_sql.NEXT_STEP_FEATURES),
    predictions.answer_requests: (
        tables.WHATIF_REQUESTS,
        [tables.MODEL_WEIGHTS, HISTORY],
        dashboard_sql.SCORE_WHATIF_REQUESTS,
    ),
    predictions.model_metrics: (PREDICTIONS, [], incremental_sql.DAILY_MODEL_METRICS),
}


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def output(tmp_path):
    return StreamOutput(str(tmp_path / "output"))


def write_file_atomically(inbox, table, rows):
    """Write a Parquet file atomically so that a running stream never reads a partial file."""
    temp_path = inbox / "_draft"
    pq.write_table(make_arrow_table(table.ddl, rows), temp_path)
    temp_path.rename(inbox / f"{len(list(inbox.iterdir()))}.parquet")


def delete_checkpoint_commit(tmp_path, batch_id):
    """Simulate a crash after a batch is written but before Spark commits it to the checkpoint."""
    commits = list(tmp_path.glob(f"output/_progress/*/commits/*{batch_id}*"))
    assert commits
    for commit in commits:
        commit.unlink()


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_stream_matches_batch_with_out_of_order_rows_and_replay(
    spark, odd_dir, tmp_path, inbox, output, job
):
    table, static_tables, sql = JOBS[job]
    static_dfs = [static_table.load(spark, odd_dir) for static_table in static_tables]
    rows = odd_tables.ROW_GENERATORS[table]()
    random.Random(0).shuffle(rows)

    write_file_atomically(inbox, table, rows[::2])
    job(table.stream(spark, str(inbox)), *static_dfs, output).wait()
    delete_checkpoint_commit(tmp_path, 0)
    write_file_atomically(inbox, table, rows[1::2])
    result = job(table.stream(spark, str(inbox)), *static_dfs, output).wait()
    assert_matches_sql(result.drop("file_name", "received_at"), sql, odd_dir)


def test_late_arriving_outlier_updates_ewm_of_much_later_rows(
    spark, tmp_path, inbox, output
):
    values = pd.Series(EXTREME_SEQUENCES["1e200"])
    lines = make_history_from_amounts(spark, values)
    table = FeatureTable(spark, f"{tmp_path}/features")
    lines = lines.withColumn(
        "order_date", F.expr("make_date(2022, 1 + line_id div 400, 1)")
    )
    for is_outlier in (False, True):
        table.merge(lines.where((lines.amount > 100) == is_outlier))
        rows = make_history_rows({"amount": value} for value in values)
        write_file_atomically(
            inbox, HISTORY, [row for row in rows if (row["amount"] > 100) == is_outlier]
        )
        inputs = history.default_inputs(
            HISTORY.stream(spark, str(inbox)), output
        ).wait()
    expected = values.ewm(alpha=0.25, adjust=False).mean()[30:]
    np.testing.assert_allclose(
        column(table.read(), "ewm_7", "seq"), expected, rtol=1e-12
    )
    np.testing.assert_allclose(
        inputs.first().ewm_7, values.ewm(alpha=0.25).mean().iloc[-1], rtol=1e-12
    )


def test_starting_stream_does_not_modify_caller_session_config(
    spark, tmp_path, inbox, output, monkeypatch
):
    session, conf_changes = spark.newSession(), []
    monkeypatch.setattr(
        session.conf, "set", lambda *setting: conf_changes.append(setting)
    )
    write_file_atomically(inbox, EXPORT, make_export_rows([{}]))
    orders.daily_revenue(
        EXPORT.stream(session, str(inbox)),
        StreamOutput(output.folder, state_partitions=3),
    ).wait()
    assert (
        not conf_changes
        and len(list(tmp_path.glob("output/_progress/*/state/0/[0-9]*"))) == 3
    )


def test_retried_requests_are_deduplicated_without_watermark(
    spark, odd_dir, inbox, output
):
    write_file_atomically(
        inbox, tables.WHATIF_REQUESTS, [{"request_id": 1, "model_name": "champion"}] * 2
    )
    static_dfs = [
        table.load(spark, odd_dir) for table in (tables.MODEL_WEIGHTS, HISTORY)
    ]
    job = predictions.answer_requests(
        tables.WHATIF_REQUESTS.stream(spark, str(inbox)), *static_dfs, output
    )
    assert job.wait().count() == 1
    assert [
        state.operatorName for state in job.queries[0].lastProgress.stateOperators
    ] == ["dedupe"]


def test_interval_triggered_job_keeps_table_current_for_other_readers(
    spark, inbox, output
):
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    job = orders.daily_revenue(
        EXPORT.stream(spark, str(inbox)),
        StreamOutput(output.folder, "200 milliseconds"),
    )
    try:
        assert spark.conf.get("spark.sql.shuffle.partitions") == shuffle_partitions
        for count in (1, 2):
            write_file_atomically(inbox, EXPORT, make_export_rows([{"row_id": count}]))
            job.queries[0].processAllAvailable()
            stored_df = StoredTable.open(spark, output.path("daily_revenue")).read()
            assert stored_df.collect() == [
                (date(2022, 4, 30), "B2C", 100 * count, count, 100)
            ]
    finally:
        job.stop()


def test_rejected_rows_are_quarantined_with_reason(spark, inbox, output):
    write_file_atomically(
        inbox, EXPORT, make_export_rows([{}, {"status": None, "amount": "0"}])
    )
    write_file_atomically(
        inbox, EXPORT, make_export_rows([{"row_id": 3, "amount": "0"}])
    )
    orders.clean_lines(
        EXPORT.stream(spark, str(inbox), files_per_batch=1), output
    ).wait()
    quarantined_df = spark.read.parquet(output.path("quarantine"))
    assert_same_rows(
        quarantined_df.select("row_id", "reason"), [(2, "status"), (3, "amount")]
    )


def test_restart_reuses_initial_outlier_fences(spark, inbox, output):
    for row_id, baseline_amount in ((1, 5.0), (2, 100.0)):
        write_file_atomically(
            inbox, EXPORT, make_export_rows([{"row_id": row_id, "amount": "100"}])
        )
        history_df = make_df(spark, "amount double", [(baseline_amount,)])
        outliers_df = orders.flag_outliers(
            EXPORT.stream(spark, str(inbox)), history_df, output
        ).wait()
    assert_same_rows(outliers_df.select("row_id", "upper_fence"), [(1, 5.0), (2, 5.0)])


def test_stream_validates_required_columns(spark, inbox):
    pq.write_table(
        make_arrow_table(EXPORT.ddl, []).drop_columns(["qty"]), inbox / "0.parquet"
    )
    with pytest.raises(MissingColumnsError, match="qty"):
        EXPORT.stream(spark, str(inbox))


def test_streams_single_file_with_special_characters_in_name(spark, inbox, output):
    for name in ("sales, 2022.parquet", "other.parquet"):
        pq.write_table(
            make_arrow_table(EXPORT.ddl, make_export_rows([{}])), inbox / name
        )
    assert (
        orders.clean_lines(EXPORT.stream(spark, f"{inbox}/sales, 2022.parquet"), output)
        .wait()
        .count()
        == 1
    )


def test_csv_files_are_ingested_exactly_once(spark, odd_dir, tmp_path, inbox, output):
    files = odd_tables.csv_files()
    for batch_id, batch_files in enumerate((files[1::2], files[:1], files[2::2])):
        for file in batch_files:
            (inbox / f"export {file['file_id']}.csv").write_bytes(
                (file["csv_text"] or "").encode()
            )
        load_log = ingest.ingest_folder(spark, str(inbox), output).wait()
        delete_checkpoint_commit(tmp_path, batch_id)
    expected_sql = f"SELECT * EXCLUDE (file_id) FROM ({incremental_sql.LOAD_LOG})"
    assert_matches_sql(load_log.drop("file_id", "file_name"), expected_sql, odd_dir)
    assert load_log.select("file_id").distinct().count() == len(files)
    assert (
        spark.read.parquet(output.path("set_aside")).count()
        == load_log.where("NOT accepted").count()
    )


def test_daily_totals_merge_is_idempotent_per_load_id(spark, odd_dir, tmp_path):
    lines = HISTORY.load(spark, odd_dir)
    for load_id in ("first", "second", "first"):
        DailyTotalsTable(spark, str(tmp_path)).merge(lines, load_id)
    totals = DailyTotalsTable(spark, str(tmp_path)).read()
    assert totals.selectExpr("sum(orders)", "min(loads)", "max(loads)").first() == (
        2 * lines.count(),
        2,
        2,
    )


def test_rerun_completes_merge_that_failed_before_commit(
    spark, odd_dir, tmp_path, monkeypatch
):
    def fail_commit(*_):
        raise RuntimeError("stopped")

    lines = HISTORY.load(spark, odd_dir)
    FeatureTable(spark, str(tmp_path)).merge(lines.where("line_id < 0"))
    committed_rows = FeatureTable(spark, str(tmp_path)).read().collect()
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(Journal, "append", fail_commit)
        FeatureTable(spark, str(tmp_path)).merge(lines.where("line_id >= 0"))

    table = FeatureTable(spark, str(tmp_path))
    assert_same_rows(table.read(), committed_rows)
    table.merge(lines.where("line_id >= 0"))
    assert_matches_sql(table.read(), features_sql.HISTORY_FEATURES, odd_dir)


def test_feature_merge_preserves_earlier_partitions_and_is_idempotent(
    spark, odd_dir, tmp_path
):
    lines = HISTORY.load(spark, odd_dir)
    table = FeatureTable(spark, str(tmp_path))
    is_late = (lines.order_date >= date(2022, 5, 20)) & (lines.line_id > 0)
    table.merge(lines.where(~is_late))
    april_files = {path for path in table.read().inputFiles() if "=2022-04" in path}
    assert not table.merge(lines.where(is_late)).isEmpty()
    assert table.merge(lines.where(is_late)).isEmpty()
    assert april_files and april_files < set(table.read().inputFiles())
    assert_matches_sql(table.read(), features_sql.HISTORY_FEATURES, odd_dir)
