"""Generate small input tables dominated by edge cases.

All data is synthetic, including the deliberately corrupted response bodies and files.
Values are sampled from short lists so that ties, duplicates and zero divisors are frequent.
"""

import json
import math
import random
from datetime import date, datetime, time, timedelta

from rigbooks.sources.schemas import DAILY_RECORD_COLUMNS, MASTER_COLUMNS
from tests.support import epoch_ms

# Dates around the default range boundaries, a year boundary, both halvings and a leap day.
DAYS = sorted(
    {
        date.fromisoformat(anchor) + timedelta(offset)
        for anchor in ("2022-01-01", "2024-01-01", "2024-04-20", "2028-03-01")
        for offset in (-31, -30, -29, -2, -1, 0, 1, 2)
    }
)
MISSING_VALUES = (None, math.nan)
MODELS = (
    "Rig 2",
    "rig 2",
    " RIG 2 ",
    "Größe X",
    "GRÖẞE X",
    "Dud",
    "Unlisted",
    "",
    None,
)
LOCATIONS = (
    "Fjord",
    " fjord ",
    "FJORD",
    "Fjörd",
    'Hall "B", east',
    "a\r\nb",
    "雾",
    "",
    " ",
    None,
)
VALID_NUMBERS = (
    0,
    1,
    2.5,
    3.5,
    41000.125,
    41000.135,
    "52000.75",
    "6.1e4",
    "+7",
    ".5",
    -3,
)
INVALID_NUMBERS = (
    None,
    "",
    "n/a",
    "NaN",
    "Infinity",
    "1e999",
    " 1",
    "1d",
    "0x10",
    True,
    [1],
    {"a": 1},
)


def _random_amount(rng, *typical_values):
    return rng.choice([*MISSING_VALUES, 0.0, *typical_values, *typical_values])


def _generate_ledger(rng):
    rows = []
    for entry_id in rng.sample(range(1, 1000), 420):
        fleet_id = rng.choice([1, 1, 1, 1, 2, 3, 4, 5, 6, 7, rng.randrange(8, 40)])
        entry_date = rng.choice(DAYS)
        row = {
            name: _random_amount(rng, 0.01, 1.05, 10.005, 333.33, -20.25)
            for name in DAILY_RECORD_COLUMNS
        }
        row |= {
            "entry_id": entry_id,
            "operator_id": rng.choice([1, 1, 2, 3]),
            "fleet_id": fleet_id,
            "date": entry_date,
            "btc_price_usd": _random_amount(
                rng, 19999.99, 20000.0, 45000.55, 104999.99
            ),
            "breakeven_btc_price": _random_amount(rng, 100.0, 200.0, 250.5, 30000.01),
            "btc_mined_daily": _random_amount(rng, 0.1, rng.random() / 100),
            "daily_power_kwh": _random_amount(rng, 1.0, 105.0, 33333.0),
            "difficulty": _random_amount(rng, 5e13, 123456789012345.0),
            "volume_usd": rng.choice([None, 7]),
            "total_miners": rng.choice([None, 3]),
            "is_profitable": rng.randrange(2),
            "received_at": datetime.combine(
                entry_date + timedelta(rng.choice([-1, 0, 3, 4])), time()
            ),
        }
        if fleet_id == 7:
            row |= {
                name: None
                for name, dtype in DAILY_RECORD_COLUMNS.items()
                if dtype == "double"
            }
        rows.append(row)
    return rows


def _generate_miners(rng):
    return [
        {
            "fleet_id": rng.choice([1, 1, 1, 2, 3, rng.randrange(4, 30)]),
            "miner_id": f"unit, {i} ",
            "model": rng.choice(MODELS),
            "hashrate_ths": _random_amount(
                rng, 92.99, 93.0, 100.125, 102.0, 101 + rng.random(), -1.0
            ),
            "power_watts": _random_amount(rng, 2910.0, 3000.5, 3090.0, 3091.0),
            "location": rng.choice(LOCATIONS),
            "elec_cost_kwh": _random_amount(rng, 0.0201, 0.05, 0.0834, 0.11),
            "install_date": rng.choice(
                [None, date(1999, 1, 1), date(2040, 1, 1), *DAYS]
            ),
        }
        for i in range(160)
    ]


def _random_timestamp_ms(rng):
    return epoch_ms(rng.choice(DAYS[:20]).isoformat()) + rng.choice(
        [0, 0, 1, 86_399_999]
    )


def _maybe_corrupt_value(rng, valid_value):
    return rng.choice(INVALID_NUMBERS) if rng.random() < 0.15 else valid_value


def _random_point(rng, feed):
    if rng.random() < 0.05:
        return rng.choice([None, 7, "[1, 2]", [], {}, [1e300, 1]])
    value = _maybe_corrupt_value(rng, rng.choice(VALID_NUMBERS))
    if feed == "market_chart":
        return [_maybe_corrupt_value(rng, _random_timestamp_ms(rng)), value]
    if feed == "candles":
        volume = _maybe_corrupt_value(rng, rng.choice(VALID_NUMBERS))
        return [
            0,
            "1",
            "1",
            "1",
            value,
            "1",
            _maybe_corrupt_value(rng, _random_timestamp_ms(rng)),
            volume,
            1,
            "1",
            "1",
            "0",
        ]
    epoch_seconds = _maybe_corrupt_value(
        rng, rng.choice([int, str])(_random_timestamp_ms(rng) // 1000)
    )
    value = _maybe_corrupt_value(rng, rng.choice([0, 5e13, "61234567890123.5", 7.5e13]))
    return rng.choice(
        [[epoch_seconds, value], {"x": epoch_seconds, "y": value}] * 4
        + [{"x": epoch_seconds}]
    )


def _random_body(rng, feed):
    def random_points():
        return [_random_point(rng, feed) for _ in range(rng.choice([0, 25, 40, 40]))]

    if feed == "market_chart":
        body = json.dumps(
            {"prices": random_points(), "extra": 1, "total_volumes": random_points()}
        )
    else:
        body = json.dumps(
            random_points() if feed == "candles" else {"values": random_points()}
        )
    malformed_bodies = [
        None,
        "",
        "<html>",
        "null",
        "[]",
        "{}",
        body[:-1],
        body[:-9],
        body + "]",
        body + " x",
    ]
    malformed_bodies += [
        body + "}",
        f"{body},{body}",
        '{"prices": [], "total_volumes": 1}',
        '{"values": 3}',
    ]
    malformed_bodies += [body + ',"z":1', body + "}]] <html>"]
    return rng.choice(malformed_bodies) if rng.random() < 0.1 else f" {body}\n"


def _generate_responses(rng):
    rows = []
    for request_id in range(1, 64):
        for feed in ("market_chart", "candles", "hashrate", "difficulty", "Candles"):
            for page in range(rng.choice([0, *[1] * 9, 2, 2, 3])):
                auth_error_codes = [401, 403] * 5 if feed == "market_chart" else [403]
                row = {
                    "request_id": request_id,
                    "feed": feed,
                    "page": page,
                    "status": rng.choice([200] * 30 + [429, *auth_error_codes]),
                    "body": _random_body(rng, feed),
                    "received_at": datetime(2028, 1, rng.randrange(1, 29)),
                }
                rows += [row] * rng.choice([1, 1, 3])
    return rows


def _generate_runs(rng):
    return [
        {
            "request_id": request_id,
            "fleet_id": rng.choice([1, 1, 2, 3, rng.randrange(4, 34)]),
            "start_date": rng.choice([None, None, *DAYS[:10]]),
            "end_date": rng.choice([None, None, *DAYS[8:20]]),
            "started_at": datetime(2028, 1, 1),
        }
        for request_id in range(3, 66)
    ]


def _generate_ticks(rng):
    rows = []
    for tick_id in rng.sample(range(1000), 300):
        row = {
            "tick_id": tick_id,
            "source_id": rng.choice([1, 1, 2, 3, 4, 5, 6]),
            "timestamp_ms": _random_timestamp_ms(rng),
            "btc_price_usd": _random_amount(
                rng, 100.0, 200.0, 200.0, 250.505, 30000.015, -1.0
            ),
            "volume_usd": _random_amount(rng, 2.5, 3.5, 1e10),
            "received_at": datetime(2028, 1, rng.randrange(1, 29)),
        }
        rows += [row] * rng.choice([1, 1, 2])
    return rows


def _random_upload_line(rng):
    values_by_type = {
        "date": DAYS,
        "double": ["", "1.50", "-2e3", "7."],
        "string": ["", " Apr 2022", '"q'],
    }
    fields = [
        str(rng.choice(values_by_type.get(dtype, ["", "1", "-007"])))
        for dtype in MASTER_COLUMNS.values()
    ]
    if rng.random() < 0.4:
        invalid_values = [
            "inf",
            "NaN",
            "1e999",
            " 1",
            "+1",
            "1.0",
            "3000000000",
            "9" * 20,
            "١",
            "x",
            "a,b",
        ]
        fields[rng.randrange(len(fields))] = rng.choice(invalid_values)
    if rng.random() < 0.15:
        fields[0] = rng.choice(
            ["", "2023-02-29", "2024-1-1", "0000-01-01", "2024-01-01 "]
        )
    return rng.choice([",".join(fields)] * 8 + ["", " ", ",".join(fields[:-1])])


def _generate_uploads(rng):
    header = ",".join(MASTER_COLUMNS)
    rows = []
    for upload_id in range(1, 40):
        first_line = rng.choice(
            [header] * 6 + ["\ufeff" + header, header + ",x", header.upper(), ""]
        )
        line_ending = rng.choice(["\n", "\r\n"])
        lines = [
            first_line,
            *(_random_upload_line(rng) for _ in range(rng.choice([0, 12, 30]))),
        ]
        content = line_ending.join(lines) + rng.choice(["", line_ending])
        row = {
            "upload_id": upload_id,
            "fleet_id": rng.choice([1, 1, 2, 99]),
            "content": rng.choice([content] * 12 + [None, ""]),
            "received_at": datetime.combine(rng.choice(DAYS[10:16]), time()),
        }
        rows += [row] * rng.choice([1, 2])
    return rows


def _generate_schedules(rng):
    boundary_dates = [None, *DAYS[::3]]
    return [
        {
            "schedule": rng.choice(["a", "A", "b", "c", ""]),
            "valid_from": rng.choice(boundary_dates),
            "valid_to": rng.choice(boundary_dates),
            "block_reward_btc": rng.choice([0.0, 1.5, 3.0, 6.0]),
        }
        for _ in range(24)
    ]


def generate_edge_case_tables(seed=1):
    """Return randomly ordered rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    tables = {
        "daily_ledger": _generate_ledger(rng),
        "miners": _generate_miners(rng),
        "feed_responses": _generate_responses(rng),
        "collection_runs": _generate_runs(rng),
        "price_ticks": _generate_ticks(rng),
        "ledger_uploads": _generate_uploads(rng),
        "reward_schedules": _generate_schedules(rng),
        "price_history": [
            {
                "date": day,
                "btc_price_usd": _random_amount(rng, 2e4, 35000.5, 6e4, 9e4),
                "volume_usd": 1,
            }
            for day in rng.sample(DAYS, 28)
        ],
        "network_history": [
            {
                "date": day,
                "network_hashrate_ths": 4e8,
                "difficulty": rng.choice([0, 5e13, 8e13]),
            }
            for day in rng.choices(DAYS[2:], k=45)
        ],
        "hardware_models": [
            {"model": "Rig 2", "hashrate_th": 100.0, "power_w": 3000.0},
            {"model": "rig 2", "hashrate_th": 50.125, "power_w": 1500.5},
            {"model": "Größe X", "hashrate_th": 100.0, "power_w": 3000.0},
            {"model": "Dud", "hashrate_th": 0.0, "power_w": 0.0},
        ],
        "purchase_plans": [
            {
                "plan_id": plan_id,
                "fleet_id": rng.choice([1, 2, rng.randrange(3, 40)]),
                "model": rng.choice(MODELS),
                "units": rng.choice([None, -4, 0, 1, 7, 600]),
            }
            for plan_id in range(60)
        ],
        "saved_scenarios": [
            {
                "scenario_id": scenario_id,
                "fleet_id": rng.choice([1, 7, rng.randrange(1, 45)]),
                "scenario": rng.choice(LOCATIONS),
                "btc_price": rng.choice([None, 0, 55000]),
                "elec_rate_cents": rng.choice([None, 0, 7]),
                "base_year": rng.choice([None, 2018, 2024, 2028]),
            }
            for scenario_id in range(80)
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    tables["hardware_prices"] = [
        {
            "model": rng.choice(MODELS[:-1]),
            "valid_from": rng.choice([DAYS[0], DAYS[9], DAYS[-1], date(2040, 1, 1)]),
            "unit_price_usd": _random_amount(rng, 999.99, 2500.0, -1.0),
        }
        for _ in range(50)
    ]
    return tables
