"""Accounting period dates used as defaults by the built-in jobs."""

from datetime import date

from ledgersift.config import Settings

FIRST_BUSINESS_DAY = date(2023, 1, 1)
CURRENT_YEAR_START = date(2024, 1, 1)
LAST_MONTH_START = date(2024, 3, 1)
LAST_BUSINESS_DAY = date(2024, 3, 31)

# Ages are computed as of this date instead of the current date, so results are reproducible.
REPORTING_DAY = date(2024, 4, 10)

SETTINGS = Settings(as_of=REPORTING_DAY)
