"""Formulas for mining rewards and energy consumption."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import element_at, lit, try_divide

from rigbooks.functions.numeric import as_column
from rigbooks.terms import STANDARD_TERMS, MiningTerms

HASHES_PER_TERAHASH = 1e12
HASHES_PER_DIFFICULTY = 2.0**32
SECONDS_PER_DAY = 86_400
DAILY_KWH_PER_WATT = 0.024
WATTS_PER_MEGAWATT = 1e6


def reward_era(
    day: Column | str = "date", terms: MiningTerms = STANDARD_TERMS
) -> Column:
    """Return the reward era: 1 before the first halving, 2 before the second, and so on."""
    halving_flags = [
        (as_column(day) >= lit(start)).cast("int") for start, _ in terms.halvings
    ]
    return sum(halving_flags, lit(1))


def block_reward(
    day: Column | str = "date", terms: MiningTerms = STANDARD_TERMS
) -> Column:
    """Return the block reward, in coins, on a given date."""
    rewards = [terms.first_reward, *(reward for _, reward in terms.halvings)]
    return element_at(
        lit([float(reward) for reward in rewards]), reward_era(day, terms)
    )


def expected_blocks(
    hashrate_ths: Column | str, difficulty: Column | str = "difficulty"
) -> Column:
    """Return the expected blocks per day for a hashrate, or null if difficulty is zero."""
    daily_hashes = as_column(hashrate_ths) * HASHES_PER_TERAHASH * SECONDS_PER_DAY
    return try_divide(daily_hashes, as_column(difficulty) * HASHES_PER_DIFFICULTY)


def daily_kwh(watts: Column | str) -> Column:
    """Convert a constant power draw in watts to kWh per day."""
    return as_column(watts) * DAILY_KWH_PER_WATT
