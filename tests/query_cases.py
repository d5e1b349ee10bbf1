"""Mapping from query to reference SQL, for every query that has a SQL equivalent."""

from tillwright.queries import (
    cleaning,
    files,
    history,
    incremental,
    investigations,
    kpis,
    predictions,
    profiling,
    reports,
    streams,
    validation,
)

QUERIES_WITH_SQL = {
    reports.full_etl_run: reports.PUBLISHED_CLEAN_DATA_SQL,
    reports.clean_transactions: reports.CLEAN_TRANSACTIONS_SQL,
    reports.merge_and_enrich: reports.MERGE_AND_ENRICH_SQL,
    reports.kpi_report_export: reports.REPORT_RECONCILIATION_SQL,
    reports.etl_restart_after_stop: reports.REVENUE_BY_SOURCE_AND_MONTH_SQL,
    reports.failed_gate_keeps_report: reports.GATED_RUNS_SQL,
    history.etl_run_log: history.RUN_LOG_SQL,
    history.catalogue_restatement: history.RESTATED_SALES_SQL,
    files.csv_export_roundtrip: reports.CLEAN_TRANSACTIONS_SQL,
    profiling.raw_profile_run: profiling.COLUMN_PROFILE_SQL,
    profiling.null_profile: profiling.NULL_PROFILE_SQL,
    profiling.duplicate_counts: profiling.DUPLICATE_COUNTS_SQL,
    profiling.value_counts: profiling.VALUE_COUNTS_SQL,
    profiling.clean_category_counts: profiling.CLEAN_CATEGORY_COUNTS_SQL,
    profiling.date_kind_counts: profiling.DATE_KIND_COUNTS_SQL,
    profiling.spelling_variants: profiling.SPELLING_VARIANTS_SQL,
    profiling.raw_quality_report: profiling.RAW_QUALITY_REPORT_SQL,
    profiling.safe_preview: profiling.SAFE_PREVIEW_SQL,
    profiling.enriched_preview: profiling.ENRICHED_PREVIEW_SQL,
    cleaning.union_sources: cleaning.UNION_SOURCES_SQL,
    cleaning.priority_dedup: cleaning.PRIORITY_DEDUP_SQL,
    cleaning.parse_mixed_dates: cleaning.PARSE_MIXED_DATES_SQL,
    cleaning.fill_missing_prices: cleaning.FILL_MISSING_PRICES_SQL,
    cleaning.valid_quantities: cleaning.VALID_QUANTITIES_SQL,
    cleaning.standard_categories: cleaning.STANDARD_CATEGORIES_SQL,
    cleaning.canonical_product_names: cleaning.CANONICAL_PRODUCT_NAMES_SQL,
    cleaning.mask_pii: cleaning.MASK_PII_SQL,
    cleaning.revenue_lines: cleaning.REVENUE_LINES_SQL,
    kpis.total_revenue: kpis.TOTAL_REVENUE_SQL,
    kpis.revenue_by_category: kpis.REVENUE_BY_CATEGORY_SQL,
    kpis.revenue_by_city: kpis.REVENUE_BY_CITY_SQL,
    kpis.monthly_trend: kpis.MONTHLY_TREND_SQL,
    kpis.top_products: kpis.TOP_PRODUCTS_SQL,
    kpis.revenue_by_payment_method: kpis.REVENUE_BY_PAYMENT_METHOD_SQL,
    kpis.revenue_by_channel: kpis.REVENUE_BY_CHANNEL_SQL,
    kpis.average_order_value: kpis.AVERAGE_ORDER_VALUE_SQL,
    kpis.revenue_cube: kpis.REVENUE_CUBE_SQL,
    kpis.top_products_per_city: kpis.TOP_PRODUCTS_PER_CITY_SQL,
    kpis.monthly_category_growth: kpis.MONTHLY_CATEGORY_GROWTH_SQL,
    kpis.product_revenue_ranking: kpis.PRODUCT_REVENUE_RANKING_SQL,
    kpis.discount_impact: kpis.DISCOUNT_IMPACT_SQL,
    kpis.revenue_highlights: kpis.REVENUE_HIGHLIGHTS_SQL,
    validation.dimension_key_check: validation.DIMENSION_KEY_CHECK_SQL,
    validation.cleaning_gate: validation.CLEANING_GATE_SQL,
    validation.merge_gate: validation.MERGE_GATE_SQL,
    validation.enrichment_gate: validation.ENRICHMENT_GATE_SQL,
    validation.orphan_rows: validation.ORPHAN_ROWS_SQL,
    validation.step_audit: validation.STEP_AUDIT_SQL,
    validation.mask_check: validation.MASK_CHECK_SQL,
    validation.quarantine_rejected_rows: validation.ROW_OUTCOMES_SQL,
    validation.cleaning_revenue_bridge: validation.CLEANING_REVENUE_BRIDGE_SQL,
    incremental.feed_upsert: incremental.SALES_WITH_FEED_SQL,
    incremental.incremental_city_kpi: incremental.CITY_KPI_PER_BATCH_SQL,
    incremental.month_refresh: incremental.MONTH_REFRESH_SQL,
    incremental.product_dimension_upsert: incremental.CURRENT_PRODUCTS_SQL,
    incremental.product_price_history: incremental.PRODUCT_PRICE_HISTORY_SQL,
    incremental.fill_prices_as_of: incremental.FILL_PRICES_AS_OF_SQL,
    incremental.orphan_repair: incremental.ORPHAN_REPAIR_SQL,
    investigations.duplicate_conflicts: investigations.DUPLICATE_CONFLICTS_SQL,
    investigations.suspected_double_charges: investigations.SUSPECTED_DOUBLE_CHARGES_SQL,
    investigations.payment_retry_outcomes: investigations.PAYMENT_RETRY_OUTCOMES_SQL,
    investigations.category_conflicts: investigations.CATEGORY_CONFLICTS_SQL,
    investigations.split_kpi_labels: investigations.SPLIT_KPI_LABELS_SQL,
    investigations.price_variance: investigations.PRICE_VARIANCE_SQL,
    investigations.robust_product_prices: investigations.ROBUST_PRODUCT_PRICES_SQL,
    investigations.ambiguous_date_exposure: investigations.AMBIGUOUS_DATE_EXPOSURE_SQL,
    investigations.batch_drift: investigations.BATCH_DRIFT_SQL,
    investigations.customer_summary: investigations.CUSTOMER_SUMMARY_SQL,
    predictions.monthly_revenue_forecast: predictions.MONTHLY_REVENUE_FORECAST_SQL,
    streams.stream_clean_ingest: streams.CLEANED_RECORDS_SQL,
    streams.stream_priority_dedup: streams.BEST_RECORDS_SQL,
    streams.stream_monthly_category_kpi: streams.MONTHLY_CATEGORY_KPI_SQL,
    streams.stream_quality_windows: streams.HOURLY_QUALITY_SQL,
    streams.stream_failed_payment_alerts: streams.FAILED_PAYMENT_ALERTS_SQL,
}
