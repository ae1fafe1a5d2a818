"""Accounting rules for valuing fills and determining when a trade closes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rounding tolerance: amounts this close to zero count as break-even PnL or a flat position.
EPSILON = 1e-6

# Smaller investments are excluded from return ratios, which would not be meaningful.
MIN_INVESTMENT_USD = 1.0


@dataclass(frozen=True)
class Rules:
    """Accounting rules shared by every job.

    Attributes:
        stablecoins: Quote currencies valued at exactly one US dollar.
        rate_quote: The stablecoin whose pairs provide an account's conversion rates.
        dust_usd: A trade closes once the position's value is strictly below this threshold.
    """

    stablecoins: tuple[str, ...] = ("USDT", "USDC")
    rate_quote: str = "USDT"
    dust_usd: float = 1.0

    def __post_init__(self) -> None:
        if self.rate_quote not in self.stablecoins:
            raise ValueError(
                f"rate_quote {self.rate_quote!r} is not one of {self.stablecoins}"
            )

    def is_stable(self, currency_col: str = "quote") -> Column:
        """Return whether ``currency_col`` holds a stablecoin, or null if the currency is null."""
        return F.col(currency_col).isin(*self.stablecoins)

    def gives_rate(self) -> Column:
        """Return whether a fill's price can be used as a conversion rate for its coin."""
        return F.col("quote").eqNullSafe(self.rate_quote) & F.col("price").isNotNull()


DEFAULT_RULES = Rules()
