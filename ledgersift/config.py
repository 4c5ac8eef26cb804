"""Business settings: risk weights and thresholds, quality rules and enrichment parameters."""

from dataclasses import dataclass
from datetime import date
from decimal import Decimal


@dataclass(frozen=True)
class RiskPolicy:
    """Weights and thresholds for transaction risk scoring. Defaults reflect the current policy."""

    # Points that each factor adds to the risk score.
    fraud_weight: int = 40
    credit_weight: int = 20
    balance_weight: int = 20
    kyc_weight: int = 10
    amount_weight: int = 10
    # Risk thresholds: credit scores and balances are flagged below the limit, amounts above it.
    credit_limit: int = 580
    balance_limit: Decimal = Decimal("500.00")
    amount_limit: Decimal = Decimal("50000.00")
    # An amount above this multiple of the customer's previous amount is a spike.
    spike_factor: Decimal = Decimal("3")
    # Minimum scores for the HIGH and MEDIUM labels.
    high_from: int = 60
    medium_from: int = 30
    # Customers with more spikes than this are assigned at least the MEDIUM tier.
    tolerated_spikes: int = 2


@dataclass(frozen=True)
class RowRule:
    """A row-level data quality rule.

    ``broken_when`` is a Spark SQL predicate; rows where it evaluates to null pass. If ``is_issue``
    is False, violations are counted in the report but do not cause a FAIL verdict.
    """

    name: str
    broken_when: str
    is_issue: bool = True


# Accepted-value and range checks for the raw feed.
NEGATIVE_AMOUNT = RowRule("negative_amount", "transaction_amount < 0")
INVALID_DIRECTION = RowRule(
    "invalid_direction", "transaction_direction NOT IN ('Debit', 'Credit')"
)
INVALID_FRAUD_FLAG = RowRule(
    "invalid_fraud_flag", "is_fraud NOT IN (0, 1)", is_issue=False
)
CREDIT_SCORE_RANGE = RowRule(
    "credit_score_range", "credit_score NOT BETWEEN 300 AND 850"
)
ROW_RULES = (NEGATIVE_AMOUNT, INVALID_DIRECTION, INVALID_FRAUD_FLAG, CREDIT_SCORE_RANGE)

DEFAULT_RISK_POLICY = RiskPolicy()

# USD per unit of local currency, and the quantile threshold for large amounts.
USD_RATE = Decimal("0.27")
LARGE_QUANTILE = 0.95


@dataclass(frozen=True)
class Settings:
    """Configuration for a batch run."""

    policy: RiskPolicy = DEFAULT_RISK_POLICY
    rules: tuple[RowRule, ...] = ROW_RULES
    usd_rate: Decimal = USD_RATE
    large_quantile: float = LARGE_QUANTILE
    # The exact quantile is deterministic; the approximate one saves a pass over the data.
    exact_quantile: bool = False
    # Reference date for computing transaction age; None means today.
    as_of: date | None = None
    # Number of files in the customer export, which also sets its write parallelism.
    customer_files: int = 1
