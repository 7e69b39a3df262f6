"""Every DuckDB SQL statement that states a job's result, by job name."""

from __future__ import annotations

from coinlake.plans import analytics, behavior, checks, incremental, models

ORACLE_SQL: dict[str, str] = {
    "stage_users": models.STAGE_USERS_SQL,
    "stage_tokens": models.STAGE_TOKENS_SQL,
    "stage_trades": models.STAGE_TRADES_SQL,
    "stage_transfers": models.STAGE_TRANSFERS_SQL,
    "user_dim": models.USER_DIM_SQL,
    "token_dim": models.TOKEN_DIM_SQL,
    "trade_side_dim": models.TRADE_SIDE_DIM_SQL,
    "trade_status_dim": models.TRADE_STATUS_DIM_SQL,
    "transfer_status_dim": models.TRANSFER_STATUS_DIM_SQL,
    "trade_facts": models.TRADE_FACTS_SQL,
    "transfer_facts": models.TRANSFER_FACTS_SQL,
    "trade_details": models.TRADE_DETAILS_SQL,
    "transfer_details": models.TRANSFER_DETAILS_SQL,
    "token_summary": models.TOKEN_SUMMARY_SQL,
    "user_pareto_monthly": models.USER_PARETO_MONTHLY_SQL,
    "user_journey": models.USER_JOURNEY_SQL,
    "region_retention": models.REGION_RETENTION_SQL,
    "region_retention_by_cohort": models.REGION_RETENTION_BY_COHORT_SQL,
    "category_retention": models.CATEGORY_RETENTION_SQL,
    "token_amount_quartiles": models.TOKEN_AMOUNT_QUARTILES_SQL,
    "transfer_volume_outliers": models.TRANSFER_VOLUME_OUTLIERS_SQL,
    "token_pareto_monthly": analytics.TOKEN_PARETO_MONTHLY_SQL,
    "token_concentration_monthly": analytics.TOKEN_CONCENTRATION_MONTHLY_SQL,
    "region_volume_monthly": analytics.REGION_VOLUME_MONTHLY_SQL,
    "category_volume_monthly": analytics.CATEGORY_VOLUME_MONTHLY_SQL,
    "daily_exchange_summary": analytics.DAILY_EXCHANGE_SUMMARY_SQL,
    "token_daily_ohlc": analytics.TOKEN_DAILY_OHLC_SQL,
    "trade_failure_rate": analytics.TRADE_FAILURE_RATE_SQL,
    "trade_side_balance_monthly": analytics.TRADE_SIDE_BALANCE_MONTHLY_SQL,
    "top_traders": analytics.TOP_TRADERS_SQL,
    "user_token_position": analytics.USER_TOKEN_POSITION_SQL,
    "user_monthly_cumulative_volume": analytics.USER_MONTHLY_CUMULATIVE_VOLUME_SQL,
    "monthly_active_users": analytics.MONTHLY_ACTIVE_USERS_SQL,
    "overall_retention": analytics.OVERALL_RETENTION_SQL,
    "first_touch_mix_monthly": analytics.FIRST_TOUCH_MIX_MONTHLY_SQL,
    "inactive_users": analytics.INACTIVE_USERS_SQL,
    "signup_conversion": analytics.SIGNUP_CONVERSION_SQL,
    "signup_after_first_activity": analytics.SIGNUP_AFTER_FIRST_ACTIVITY_SQL,
    "users_with_several_regions": analytics.USERS_WITH_SEVERAL_REGIONS_SQL,
    "transfer_net_flow": analytics.TRANSFER_NET_FLOW_SQL,
    "transfer_pairs": analytics.TRANSFER_PAIRS_SQL,
    "region_transfer_corridors": analytics.REGION_TRANSFER_CORRIDORS_SQL,
    "transfer_failure_rate": analytics.TRANSFER_FAILURE_RATE_SQL,
    "self_transfers": analytics.SELF_TRANSFERS_SQL,
    "raw_validation_report": checks.RAW_VALIDATION_REPORT_SQL,
    "null_value_profile": checks.NULL_VALUE_PROFILE_SQL,
    "duplicate_keys": checks.DUPLICATE_KEYS_SQL,
    "orphan_references": checks.ORPHAN_REFERENCES_SQL,
    "unexpected_codes": checks.UNEXPECTED_CODES_SQL,
    "trade_version_ties": checks.TRADE_VERSION_TIES_SQL,
    "trade_facts_full_refresh": incremental.TRADE_FACTS_FULL_REFRESH_SQL,
    "trade_facts_incremental": incremental.TRADE_FACTS_INCREMENTAL_SQL,
    "transfer_facts_incremental": incremental.TRANSFER_FACTS_INCREMENTAL_SQL,
    "transfer_merge_conflicts": incremental.TRANSFER_MERGE_CONFLICTS_SQL,
    "trades_above_mark": incremental.TRADES_ABOVE_MARK_SQL,
    "late_trade_rows": incremental.LATE_TRADE_ROWS_SQL,
    "trade_facts_lookback": incremental.TRADE_FACTS_LOOKBACK_SQL,
    "retention_by_first_role": analytics.RETENTION_BY_FIRST_ROLE_SQL,
    "incremental_drift_report": incremental.INCREMENTAL_DRIFT_REPORT_SQL,
    "trade_details_incremental": incremental.TRADE_DETAILS_INCREMENTAL_SQL,
    "transfer_details_incremental": incremental.TRANSFER_DETAILS_INCREMENTAL_SQL,
    "user_growth_monthly": analytics.USER_GROWTH_MONTHLY_SQL,
    "wash_trades": behavior.WASH_TRADES_SQL,
    "token_velocity_monthly": analytics.TOKEN_VELOCITY_MONTHLY_SQL,
}
