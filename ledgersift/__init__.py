"""Quality checks, risk scoring and fraud analytics for bank transactions, on Apache Spark."""

from ledgersift.config import RiskPolicy, RowRule, Settings

__all__ = ["RiskPolicy", "RowRule", "Settings"]
