"""Tunable constants of the valuation, each with its default."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class ValuationSettings:
    """Parameters shared by the valuation operators.

    The defaults are the conventions of the customer-value method: a 75/25
    time split, three years of value at a 40% gross margin discounted at 10% a
    year, a 90-day purchase forecast and a 36-month model horizon of 30-day
    months.
    """

    train_fraction: float = 0.75
    cancellation_prefix: str = "C"
    margin: float = 0.40
    annual_discount: float = 0.10
    years: int = 3
    days_per_year: float = 365.25
    age_floor_years: float = 0.1
    forecast_days: int = 90
    months: int = 36
    month_days: int = 30
    penalty: float = 0.01
    alive_threshold: float = 0.5

    @property
    def annuity_factor(self) -> float:
        """Present value of one unit a year for ``years`` years."""
        d = self.annual_discount
        if d > 0:
            return (1.0 - (1.0 + d) ** -self.years) / d
        return float(self.years)


DEFAULTS = ValuationSettings()

# Names of the quartile value tiers, lowest first.
TIER_LABELS = ("Low Value", "Mid Value", "High Value", "Top Value")
