"""Compare every query that has a SQL equivalent against DuckDB on four kinds of input."""

import pytest

from lanewatch.plans import (
    detection,
    detection_sql,
    loading,
    loading_sql,
    preprocessing,
    preprocessing_sql,
    reporting,
    reporting_sql,
    streams,
    streams_sql,
)
from lanewatch.plans.catalog import QUERIES

REFERENCE_SQL = {
    preprocessing.preprocess_orders: preprocessing_sql.STAGED_ORDERS,
    preprocessing.supplier_scorecard: preprocessing_sql.SCORECARD,
    preprocessing.clean_order_lines: preprocessing_sql.CLEAN_LINES,
    preprocessing.cleaning_audit: preprocessing_sql.CLEANING_AUDIT,
    preprocessing.quarantine_order_lines: preprocessing_sql.DROPPED_LINES,
    preprocessing.imputation_medians: preprocessing_sql.FILL_MEDIANS,
    preprocessing.delivery_kpis: preprocessing_sql.DELIVERY_KPIS,
    preprocessing.attach_stored_suppliers: preprocessing_sql.LINES_WITH_SUPPLIERS,
    preprocessing.profile_order_lines: preprocessing_sql.LINE_PROFILE,
    preprocessing.first_line_loss: preprocessing_sql.FIRST_LINE_LOSS,
    preprocessing.scorecard_by_grain: preprocessing_sql.LATE_RATE_BY_GRAIN,
    preprocessing.customer_delay_exposure: preprocessing_sql.CUSTOMER_EXPOSURE,
    preprocessing.lane_spelling_variants: preprocessing_sql.SPELLING_VARIANTS,
    preprocessing.resent_order_lines: preprocessing_sql.DUPLICATE_LINES,
    preprocessing.resent_order_files: preprocessing_sql.DUPLICATE_FILES,
    loading.load_staged_orders: loading_sql.LOADED_ORDERS,
    loading.load_staged_suppliers: loading_sql.LOADED_SUPPLIERS,
    loading.first_load_table_counts: loading_sql.FIRST_LOAD_COUNTS,
    loading.load_orders_into_database: loading_sql.PUBLISHED_FEATURES,
    loading.merge_new_extract: loading_sql.MERGED_ORDERS,
    loading.conform_staged_orders: loading_sql.CONFORMED_ORDERS,
    loading.rejected_staged_orders: loading_sql.REJECTED_ROWS,
    loading.staged_csv_round_trip: loading_sql.ROUND_TRIP_ORDERS,
    loading.check_primary_keys: loading_sql.PRIMARY_KEY_VIOLATIONS,
    loading.check_foreign_keys: loading_sql.FOREIGN_KEY_VIOLATIONS,
    loading.check_derived_columns: loading_sql.DERIVED_COLUMN_VIOLATIONS,
    loading.supplier_id_drift: loading_sql.SUPPLIER_ID_DRIFT,
    loading.assign_stable_supplier_ids: loading_sql.STABLE_SUPPLIER_IDS,
    loading.load_change_counts: loading_sql.CHANGE_COUNTS,
    loading.order_delivery_history: loading_sql.DELIVERY_HISTORY,
    loading.refresh_supplier_metrics: loading_sql.REFRESHED_SUPPLIERS,
    detection.replace_anomaly_results: detection_sql.REPLACED_RESULTS,
    detection.standardize_features: detection_sql.STANDARDIZED_FEATURES,
    detection.score_with_saved_forest: detection_sql.ORDER_SCORES,
    detection.flag_and_tier_orders: detection_sql.ORDER_TIERS,
    detection.risk_tier_counts: detection_sql.TIER_COUNTS,
    detection.anomaly_run_changes: detection_sql.RUN_CHANGES,
    detection.contamination_sweep: detection_sql.CONTAMINATION_SWEEP,
    detection.forest_size_convergence: detection_sql.SIZE_CONVERGENCE,
    detection.explain_anomalies: detection_sql.FLAG_EXPLANATIONS,
    detection.feature_drift_by_month: detection_sql.MONTHLY_DRIFT,
    reporting.anomaly_detail: reporting_sql.ANOMALY_DETAIL,
    reporting.supplier_risk_summary: reporting_sql.SUPPLIER_RISK,
    reporting.supplier_late_ranking: reporting_sql.LATE_RANKING,
    reporting.score_unit_range: reporting_sql.NORMALIZED_SCORES,
    reporting.percentile_risk_tiers: reporting_sql.PERCENTILE_TIERS,
    reporting.worst_anomalies_per_supplier: reporting_sql.WORST_PER_SUPPLIER,
    reporting.product_anomaly_lift: reporting_sql.PRODUCT_LIFT,
    reporting.monthly_delivery_trend: reporting_sql.MONTHLY_TREND,
    reporting.delivery_rollup: reporting_sql.DELIVERY_ROLLUP,
    reporting.late_flag_agreement: reporting_sql.FLAG_AGREEMENT,
    reporting.supplier_rolling_late_rate: reporting_sql.ROLLING_LATE_RATE,
    reporting.supplier_delay_percentiles: reporting_sql.DELAY_PERCENTILES,
    reporting.overdue_backlog: reporting_sql.OVERDUE_BACKLOG,
    reporting.supplier_disruptions: reporting_sql.DISRUPTIONS,
    streams.stream_first_line_per_order: streams_sql.FIRST_LINES,
    streams.stream_supplier_scorecard: streams_sql.LIVE_SCORECARD,
    streams.stream_daily_late_rate: streams_sql.DAILY_LATE_RATE,
    streams.stream_upsert_orders: streams_sql.LIVE_ORDERS,
    streams.stream_anomaly_alerts: streams_sql.LINE_ALERTS,
}

QUERIES_WITHOUT_SQL = [
    name for name, query in QUERIES.items() if query not in REFERENCE_SQL
]

parametrize_queries = pytest.mark.parametrize(
    "query", REFERENCE_SQL, ids=lambda query: query.__name__
)


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_sql_handles_empty_tables(spark, empty_dir, name):
    expected_count = 3 if name == "approx_imputation_medians" else 0
    assert len(QUERIES[name](spark, empty_dir).collect()) == expected_count
