"""Shared business parameters: fees, the block reward schedule and default settings."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

# Key columns for a fleet, a machine and a fleet's daily record.
FLEET_KEY = ("fleet_id",)
MACHINE_KEY = ("fleet_id", "miner_id")
FLEET_DAY_KEY = ("fleet_id", "date")

DAYS_PER_YEAR = 365

# Default date range (inclusive) for collection runs that do not specify one.
DEFAULT_START = date(2022, 1, 1)
DEFAULT_END = date(2024, 1, 1)

HALVING_2024 = date(2024, 4, 20)
HALVING_2028 = date(2028, 3, 1)


@dataclass(frozen=True)
class MiningTerms:
    """The block reward schedule and fee rates.

    Attributes:
        pool_rate: Mining pool fee, as a share of revenue.
        other_rate: Other operating costs, as a share of revenue.
        first_reward: Block reward in BTC before the first halving.
        halvings: Pairs of effective date and new block reward in BTC, sorted by date.
    """

    pool_rate: float = 0.02
    other_rate: float = 0.05
    first_reward: float = 6.25
    halvings: tuple[tuple[date, float], ...] = (
        (HALVING_2024, 3.125),
        (HALVING_2028, 1.5625),
    )

    def __post_init__(self) -> None:
        halving_dates = [halving_date for halving_date, _ in self.halvings]
        if halving_dates != sorted(set(halving_dates)):
            raise ValueError("halvings must be listed in date order, each day once")

    @property
    def fee_rate(self) -> float:
        """The combined fee rate, rounded to remove floating-point error (0.07, not 0.07000000000000001)."""
        return round(self.pool_rate + self.other_rate, 12)

    @property
    def net_share(self) -> float:
        """The share of revenue remaining after fees, before electricity costs."""
        return round(1 - self.fee_rate, 12)


STANDARD_TERMS = MiningTerms()
