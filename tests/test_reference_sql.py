"""Every query with a SQL statement of its result agrees with DuckDB on it."""

from __future__ import annotations

import os

import pytest

from spendplan import jobs
from spendplan.operators import campaigns, checks, cleaning, grid, history, records, versions
from spendplan.sources import columns
from tests.frames import assert_same_rows, duckdb_result

CASES = {
    # name: (query, reference SQL, key columns or None for multiset comparison)
    "clean_campaign_records": (jobs.clean_campaign_records, cleaning.CLEAN_CAMPAIGN_RECORDS_SQL, None),
    "parse_acquisition_cost": (jobs.parse_acquisition_cost, cleaning.PARSE_ACQUISITION_COST_SQL, None),
    "validate_campaign_records": (jobs.validate_campaign_records, cleaning.VALIDATE_CAMPAIGN_RECORDS_SQL, None),
    "channel_period_totals": (jobs.channel_period_totals, history.CHANNEL_PERIOD_TOTALS_SQL, ["brand", "period", "channel"]),
    "period_revenue": (jobs.period_revenue, history.PERIOD_REVENUE_SQL, ["brand", "period"]),
    "spend_revenue_trend": (jobs.spend_revenue_trend, history.SPEND_REVENUE_TREND_SQL, ["brand", "period"]),
    "channel_list": (jobs.channel_list, history.CHANNEL_LIST_SQL, ["brand", "channel"]),
    "historical_totals": (jobs.historical_totals, history.HISTORICAL_TOTALS_SQL, ["brand"]),
    "historical_roi": (jobs.historical_roi, history.HISTORICAL_ROI_SQL, ["brand"]),
    "channel_historical_roi": (jobs.channel_historical_roi, history.CHANNEL_HISTORICAL_ROI_SQL, ["brand", "channel"]),
    "invalid_log_cells": (jobs.invalid_log_cells, history.INVALID_LOG_CELLS_SQL, ["brand", "period", "channel"]),
    "data_profile": (jobs.data_profile, history.DATA_PROFILE_SQL, None),
    "prepare_model_matrix": (jobs.prepare_model_matrix, grid.PREPARE_MODEL_MATRIX_SQL, ["brand", "period", "channel"]),
    "log_features": (jobs.log_features, grid.LOG_FEATURES_SQL, ["brand", "period", "channel"]),
    "segment_fit_status": (jobs.segment_fit_status, grid.SEGMENT_FIT_STATUS_SQL, ["brand"]),
    "merge_campaign_corrections": (jobs.merge_campaign_corrections, records.MERGE_CAMPAIGN_CORRECTIONS_SQL, ["record_id"]),
    "duplicate_records": (jobs.duplicate_records, records.DUPLICATE_RECORDS_SQL, ["source_file"]),
    "late_arrivals": (jobs.late_arrivals, records.LATE_ARRIVALS_SQL, ["brand", "load_month"]),
    "restatement_impact": (jobs.restatement_impact, records.RESTATEMENT_IMPACT_SQL, ["brand"]),
    "record_version_history": (jobs.record_version_history, versions.RECORD_VERSION_HISTORY_SQL, ["record_id", "version"]),
    "spend_development": (jobs.spend_development, versions.SPEND_DEVELOPMENT_SQL, ["brand", "activity_month", "known_month"]),
    "campaign_performance": (jobs.campaign_performance, campaigns.CAMPAIGN_PERFORMANCE_SQL, ["campaign_id"]),
    "top_campaigns_by_roi": (jobs.top_campaigns_by_roi, campaigns.TOP_CAMPAIGNS_BY_ROI_SQL, ["brand", "rank"]),
    "campaign_flight_compliance": (jobs.campaign_flight_compliance, campaigns.CAMPAIGN_FLIGHT_COMPLIANCE_SQL, ["campaign_id"]),
    "channel_funnel": (jobs.channel_funnel, campaigns.CHANNEL_FUNNEL_SQL, ["brand", "channel"]),
    "validate_budget_scenarios": (jobs.validate_budget_scenarios, checks.VALIDATE_BUDGET_SCENARIOS_SQL, ["scenario_id"]),
    "check_required_columns": (jobs.check_required_columns, columns.CHECK_REQUIRED_COLUMNS_SQL, ["column_name"]),
}

FOLDERS = ("sf0.001", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, data_dir, folder, name):
    query, sql, keys = CASES[name]
    path = os.path.join(data_dir, folder)
    got = query(spark, path).toPandas()
    want = duckdb_result(path, sql)
    assert_same_rows(got, want, list(got.columns), keys)
