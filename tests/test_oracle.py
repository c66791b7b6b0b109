"""Every query with a SQL statement of its result matches DuckDB over the same tables."""

import pytest

from compare import assert_same, duck
from data_paths import data_dir
from emporium.plans import features, ingest, profiling, streams, tracking

CASES = [
    (ingest, "silver_events", "SILVER_EVENTS_SQL"),
    (ingest, "parse_messages", "PARSE_MESSAGES_SQL"),
    (ingest, "rejected_messages", "REJECTED_MESSAGES_SQL"),
    (ingest, "silver_with_country", "SILVER_WITH_COUNTRY_SQL"),
    (ingest, "bronze_as_of", "BRONZE_AS_OF_SQL"),
    (ingest, "ingest_counts", "INGEST_COUNTS_SQL"),
    (ingest, "late_arrivals", "LATE_ARRIVALS_SQL"),
    (ingest, "silver_stream_required_rows", "SILVER_STREAM_REQUIRED_ROWS_SQL"),
    (ingest, "retail_csv_import", "RETAIL_CSV_IMPORT_SQL"),
    (ingest, "line_amount", "LINE_AMOUNT_SQL"),
    (ingest, "landing_quality", "LANDING_QUALITY_SQL"),
    (features, "time_cutoff", "TIME_CUTOFF_SQL"),
    (features, "time_split", "TIME_SPLIT_SQL"),
    (features, "user_history_features", "USER_HISTORY_FEATURES_SQL"),
    (features, "future_spending", "FUTURE_SPENDING_SQL"),
    (features, "build_feature_table", "BUILD_FEATURE_TABLE_SQL"),
    (features, "feature_table_as_of", "FEATURE_TABLE_AS_OF_SQL"),
    (features, "customer_features_from_orders", "CUSTOMER_FEATURES_FROM_ORDERS_SQL"),
    (features, "retail_feature_table", "RETAIL_FEATURE_TABLE_SQL"),
    (features, "assemble_features", "ASSEMBLE_FEATURES_SQL"),
    (features, "train_test_split_keyed", "TRAIN_TEST_SPLIT_KEYED_SQL"),
    (features, "standardize_features", "STANDARDIZE_FEATURES_SQL"),
    (features, "feature_table_job", "BUILD_FEATURE_TABLE_SQL"),
    (profiling, "basic_stats", "BASIC_STATS_SQL"),
    (profiling, "missing_values", "MISSING_VALUES_SQL"),
    (profiling, "retail_missing_values", "RETAIL_MISSING_VALUES_SQL"),
    (profiling, "hourly_traffic", "HOURLY_TRAFFIC_SQL"),
    (profiling, "hour_of_day_traffic", "HOUR_OF_DAY_TRAFFIC_SQL"),
    (profiling, "hourly_traffic_by_type", "HOURLY_TRAFFIC_BY_TYPE_SQL"),
    (profiling, "daily_traffic", "DAILY_TRAFFIC_SQL"),
    (profiling, "event_type_distribution", "EVENT_TYPE_DISTRIBUTION_SQL"),
    (profiling, "user_activity_histogram", "USER_ACTIVITY_HISTOGRAM_SQL"),
    (profiling, "gold_minute_counts", "GOLD_MINUTE_COUNTS_SQL"),
    (profiling, "gold_minute_counts_by_type", "GOLD_MINUTE_COUNTS_BY_TYPE_SQL"),
    (profiling, "customer_sessions", "CUSTOMER_SESSIONS_SQL"),
    (profiling, "products_bought_together", "PRODUCTS_BOUGHT_TOGETHER_SQL"),
    (tracking, "regression_metrics", "REGRESSION_METRICS_SQL"),
    (tracking, "residuals", "RESIDUALS_SQL"),
    (tracking, "identity_line", "IDENTITY_LINE_SQL"),
    (tracking, "residual_histogram", "RESIDUAL_HISTOGRAM_SQL"),
    (tracking, "residual_density", "RESIDUAL_DENSITY_SQL"),
    (tracking, "metrics_long", "METRICS_LONG_SQL"),
    (tracking, "available_models", "AVAILABLE_MODELS_SQL"),
    (tracking, "model_details", "MODEL_DETAILS_SQL"),
    (tracking, "run_history", "RUN_HISTORY_SQL"),
    (tracking, "latest_model_comparison", "LATEST_MODEL_COMPARISON_SQL"),
    (streams, "silver_backfill_merge", None),
    (streams, "gold_backfill_refresh", "GOLD_BACKFILL_REFRESH_SQL"),
    (streams, "customer_erasure_job", "CUSTOMER_ERASURE_SQL"),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name,sql_name", CASES, ids=[c[1] for c in CASES])
def test_matches_duckdb(spark, scale, module, name, sql_name):
    folder = data_dir(scale)
    sql = getattr(module, sql_name) if sql_name else ingest.SILVER_EVENTS_SQL
    assert_same(getattr(module, name)(spark, folder), duck(folder), sql)
