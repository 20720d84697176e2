"""Date and threshold settings for reports."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class ReportSettings:
    """Business parameters shared by the models.

    Attributes:
        report_date: Reference date for recency calculations.
        view_year: Year of the monthly view reports, which specify only their month.
        earlier_month: First day of the baseline month for comparing search preferences.
        later_month: First day of the month that is compared with the baseline.
        recent_days: Maximum days since the last activity for a user to count as active.
        at_risk_days: Subscribers inactive for more than this many days count as at risk.
        loyal_days: Minimum number of active days for a guest to count as loyal.
        unknown_recency: Sentinel recency value in the customer mart for users with no dated activity.
    """

    report_date: date = date(2022, 8, 1)
    view_year: int = 2022
    earlier_month: date = date(2022, 6, 1)
    later_month: date = date(2022, 7, 1)
    recent_days: int = 7
    at_risk_days: int = 30
    loyal_days: int = 10
    unknown_recency: int = 999

    def __post_init__(self) -> None:
        if self.earlier_month.day != 1 or self.later_month.day != 1:
            raise ValueError("give the compared months as their first days")
        if (
            self.earlier_month >= self.later_month
            or self.earlier_month.month == self.later_month.month
        ):
            raise ValueError(
                "compare two different months of the year, the earlier one first"
            )


DEFAULT_SETTINGS = ReportSettings()
