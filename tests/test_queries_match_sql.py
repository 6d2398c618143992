"""Compare each SQL-expressible query with its reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql
from tillcast.errors import EmptySplitError
from tillcast.queries import (
    analysis,
    analysis_sql,
    dashboard_sql,
    features,
    features_sql,
    forecasts,
    forecasts_sql,
    incremental,
    incremental_sql,
    preparation,
    preparation_sql,
)

SQL_BY_QUERY = {
    preparation.check_export_headers: preparation_sql.CHECK_EXPORT_HEADERS,
    preparation.ingest_export_files: preparation_sql.INGEST_EXPORT_FILES,
    preparation.clean_order_lines: preparation_sql.CLEAN_ORDER_LINES,
    preparation.label_spellings: preparation_sql.LABEL_SPELLINGS,
    preparation.outlier_fences: preparation_sql.OUTLIER_FENCES,
    preparation.cleaning_funnel: preparation_sql.CLEANING_FUNNEL,
    preparation.rejected_order_lines: preparation_sql.REJECTED_ORDER_LINES,
    preparation.prepared_profile: preparation_sql.PREPARED_PROFILE,
    preparation.prepare_sales: preparation_sql.PREPARE_SALES,
    preparation.reload_prepared_sales: preparation_sql.RELOAD_PREPARED_SALES,
    preparation.export_to_monthly_revenue: preparation_sql.EXPORT_TO_MONTHLY_REVENUE,
    features.history_features: features_sql.HISTORY_FEATURES,
    features.leak_free_features: features_sql.LEAK_FREE_FEATURES,
    features.smoothed_amounts: features_sql.SMOOTHED_AMOUNTS,
    features.category_features: features_sql.CATEGORY_FEATURES,
    features.daily_features: features_sql.DAILY_FEATURES,
    features.feature_layout: features_sql.FEATURE_LAYOUT,
    features.encode_features: features_sql.ENCODE_FEATURES,
    features.align_whatif_requests: features_sql.ALIGN_WHATIF_REQUESTS,
    features.time_split: features_sql.TIME_SPLIT,
    analysis.monthly_revenue: analysis_sql.MONTHLY_REVENUE,
    analysis.daily_revenue_trend: analysis_sql.DAILY_REVENUE_TREND,
    analysis.quarterly_revenue: analysis_sql.QUARTERLY_REVENUE,
    analysis.weekday_average: analysis_sql.WEEKDAY_AVERAGE,
    analysis.segment_share: analysis_sql.SEGMENT_SHARE,
    analysis.top_categories: analysis_sql.TOP_CATEGORIES,
    analysis.top_states: analysis_sql.TOP_STATES,
    analysis.category_month_matrix: analysis_sql.CATEGORY_MONTH_MATRIX,
    analysis.top_category_lines: analysis_sql.TOP_CATEGORY_LINES,
    analysis.daily_profile: analysis_sql.DAILY_PROFILE,
    analysis.capped_amounts: analysis_sql.CAPPED_AMOUNTS,
    analysis.amount_histogram: analysis_sql.AMOUNT_HISTOGRAM,
    analysis.amount_density: analysis_sql.AMOUNT_DENSITY,
    analysis.correlation_matrix: analysis_sql.CORRELATION_MATRIX,
    analysis.analysis_report: analysis_sql.ANALYSIS_REPORT,
    forecasts.recent_level: forecasts_sql.RECENT_LEVEL,
    forecasts.weekday_index: forecasts_sql.WEEKDAY_INDEX,
    forecasts.month_index: forecasts_sql.MONTH_INDEX,
    forecasts.capped_trend: forecasts_sql.CAPPED_TREND,
    forecasts.seasonal_baseline: forecasts_sql.SEASONAL_BASELINE,
    forecasts.forecast_drivers: forecasts_sql.FORECAST_DRIVERS,
    forecasts.next_step_features: forecasts_sql.NEXT_STEP_FEATURES,
    forecasts.recent_order_lines: forecasts_sql.RECENT_ORDER_LINES,
    forecasts.recursive_forecast_by_state: forecasts_sql.RECURSIVE_FORECAST_BY_STATE,
    forecasts.order_lines_with_forecast: forecasts_sql.ORDER_LINES_WITH_FORECAST,
    forecasts.blended_forecast_by_series: forecasts_sql.BLENDED_FORECAST_BY_SERIES,
    forecasts.history_with_forecast: forecasts_sql.HISTORY_WITH_FORECAST,
    forecasts.forecast_backtest: forecasts_sql.FORECAST_BACKTEST,
    incremental.stream_ingest_export_files: incremental_sql.LOAD_LOG,
    incremental.stream_clean_order_lines: preparation_sql.CLEAN_ORDER_LINES,
    incremental.stream_prepare_sales: preparation_sql.PREPARE_SALES,
    incremental.stream_daily_revenue: incremental_sql.DAILY_SEGMENT_REVENUE,
    incremental.stream_cleaning_funnel: incremental_sql.ARRIVAL_FUNNEL,
    incremental.stream_outlier_lines: incremental_sql.OUTLIER_LINES,
    incremental.stream_view_kpis: dashboard_sql.VIEW_KPIS,
    incremental.stream_next_step_features: forecasts_sql.NEXT_STEP_FEATURES,
    incremental.stream_score_whatif_requests: dashboard_sql.SCORE_WHATIF_REQUESTS,
    incremental.stream_model_metrics: incremental_sql.DAILY_MODEL_METRICS,
    incremental.upsert_daily_totals: incremental_sql.MERGED_DAILY_TOTALS,
    incremental.upsert_history_features: incremental_sql.CHANGED_FEATURE_ROWS,
}


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Submit all selected comparisons to a thread pool up front, since each is too small to saturate Spark."""

    def compare(query, data_dir):
        assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["query"], case["tables"]): pool.submit(
            compare, case["query"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
def test_query_matches_reference_sql(comparisons, query, tables):
    if (query, tables) == (features.time_split, "empty_dir"):
        assert isinstance(comparisons[query, tables].exception(), EmptySplitError)
    else:
        comparisons[query, tables].result()
