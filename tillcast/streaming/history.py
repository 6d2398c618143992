"""Streaming jobs over typed order lines. Each keeps its state in a small stored table, updated per batch."""

from pyspark.sql import DataFrame

from tillcast.forecasting.lines import (
    NEXT_STEP_DDL,
    compute_next_step_features,
    get_recent_lines,
)
from tillcast.functions.trailing import MAX_LOOKBACK_ROWS
from tillcast.operators import views
from tillcast.sources.stored_table import StoredTable
from tillcast.streaming.sinks import RunningJob, StreamOutput, is_batch_applied

_LABEL_TOTALS_DDL = (
    "view_id bigint, dimension string, label string, revenue double, orders bigint"
)
_KPIS_DDL = "view_id bigint, revenue double, orders bigint, avg_order_value double, top_category string, top_state string"


def view_kpis(
    lines: DataFrame, saved_views: DataFrame, output: StreamOutput
) -> RunningJob:
    """Refresh every saved view's KPIs after each batch. The views must not change during the job's lifetime."""
    totals_table = StoredTable(
        lines.sparkSession, output.path("view_label_totals"), _LABEL_TOTALS_DDL
    )
    kpi_table = StoredTable(lines.sparkSession, output.path("view_kpis"), _KPIS_DDL)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not is_batch_applied(totals_table.notes, batch_id):
            batch_totals = views.view_label_totals(batch_df, saved_views)
            totals_table.accumulate(
                batch_totals, [*views.VIEW, "dimension", "label"], batch_id=batch_id
            )
        kpi_table.replace(views.kpis_of_all_views(totals_table.read(), saved_views))

    return output.for_each_batch(lines, process_batch, kpi_table.read)


def default_inputs(
    lines: DataFrame, output: StreamOutput, dimension: str = "ship_state"
) -> RunningJob:
    """Maintain the next day's model features, overall and for each value of ``dimension``.

    State holds only the most recent lines of each series. An out-of-order line is either merged into that
    lookback window or is too old to have any effect on the features, regardless of its amount.
    """
    state_table = StoredTable(
        lines.sparkSession, output.path("latest_lines"), lines.schema
    )
    feature_table = StoredTable(
        lines.sparkSession,
        output.path("next_step_features"),
        f"series string, {NEXT_STEP_DDL}",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not is_batch_applied(state_table.notes, batch_id):
            recent_lines = get_recent_lines(
                state_table.read().unionByName(batch_df), [dimension], MAX_LOOKBACK_ROWS
            )
            state_table.replace(
                recent_lines.select(*lines.columns).distinct(), batch_id=batch_id
            )
        feature_table.replace(
            compute_next_step_features(state_table.read(), [dimension])
        )

    return output.for_each_batch(lines, process_batch, feature_table.read)
