"""Explicit table schemas. Schema inference is never used."""

from __future__ import annotations

from collections.abc import Mapping

# Daily profit and loss record for one fleet.
DAILY_RECORD_COLUMNS = {
    "date": "date",
    "btc_price_usd": "double",
    "volume_usd": "bigint",
    "network_hashrate_ths": "double",
    "difficulty": "double",
    "block_reward_btc": "double",
    "blocks_per_day_expected": "double",
    "btc_mined_daily": "double",
    "daily_revenue_usd": "double",
    "daily_power_kwh": "double",
    "daily_elec_cost_usd": "double",
    "pool_fee_usd": "double",
    "opex_other_usd": "double",
    "total_cost_usd": "double",
    "gross_profit_usd": "double",
    "profit_margin_pct": "double",
    "is_profitable": "int",
    "breakeven_btc_price": "double",
    "btc_premium_pct": "double",
    "roi_annualized_pct": "double",
    "revenue_per_kwh": "double",
    "fleet_hashrate_ths": "double",
    "fleet_power_mw": "double",
    "avg_elec_cost_kwh": "double",
    "total_miners": "bigint",
}

# Master file schema: the daily record plus calendar columns.
MASTER_COLUMNS = {
    **DAILY_RECORD_COLUMNS,
    "year": "int",
    "month": "int",
    "month_name": "string",
    "quarter": "string",
}

TABLE_SCHEMAS = {
    "collection_runs": {
        "request_id": "bigint",
        "fleet_id": "bigint",
        "start_date": "date",
        "end_date": "date",
        "started_at": "timestamp_ntz",
    },
    "feed_responses": {
        "request_id": "bigint",
        "feed": "string",
        "page": "int",
        "status": "int",
        "body": "string",
        "received_at": "timestamp_ntz",
    },
    "price_ticks": {
        "tick_id": "bigint",
        "source_id": "bigint",
        "timestamp_ms": "bigint",
        "btc_price_usd": "double",
        "volume_usd": "double",
        "received_at": "timestamp_ntz",
    },
    "price_history": {
        "date": "date",
        "btc_price_usd": "double",
        "volume_usd": "bigint",
    },
    "network_history": {
        "date": "date",
        "network_hashrate_ths": "double",
        "difficulty": "double",
    },
    "miners": {
        "fleet_id": "bigint",
        "miner_id": "string",
        "model": "string",
        "hashrate_ths": "double",
        "power_watts": "double",
        "location": "string",
        "elec_cost_kwh": "double",
        "install_date": "date",
    },
    "hardware_models": {
        "model": "string",
        "hashrate_th": "double",
        "power_w": "double",
    },
    "hardware_prices": {
        "model": "string",
        "valid_from": "date",
        "unit_price_usd": "double",
    },
    "purchase_plans": {
        "plan_id": "bigint",
        "fleet_id": "bigint",
        "model": "string",
        "units": "int",
    },
    "daily_ledger": {
        "entry_id": "bigint",
        "operator_id": "bigint",
        "fleet_id": "bigint",
        **DAILY_RECORD_COLUMNS,
        "received_at": "timestamp_ntz",
    },
    "ledger_uploads": {
        "upload_id": "bigint",
        "fleet_id": "bigint",
        "content": "string",
        "received_at": "timestamp_ntz",
    },
    "saved_scenarios": {
        "scenario_id": "bigint",
        "fleet_id": "bigint",
        "scenario": "string",
        "btc_price": "bigint",
        "elec_rate_cents": "bigint",
        "base_year": "int",
    },
    "reward_schedules": {
        "schedule": "string",
        "valid_from": "date",
        "valid_to": "date",
        "block_reward_btc": "double",
    },
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format the columns as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
