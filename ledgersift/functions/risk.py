"""Risk policy rules as column expressions that apply to both raw and enriched rows."""

from functools import reduce
from operator import add, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgersift.config import DEFAULT_RISK_POLICY, RiskPolicy
from ledgersift.functions.columns import holds
from ledgersift.functions.status import is_confirmed_fraud
from ledgersift.schema import AMOUNT

VERIFIED = "VERIFIED"

# Columns used to compute the risk score.
INPUT_COLUMNS = (AMOUNT, "account_balance", "credit_score", "kyc_status", "is_fraud")


def factor_flags(policy: RiskPolicy = DEFAULT_RISK_POLICY) -> dict[str, Column]:
    """Return non-null flags for the risk factors that do not depend on the fraud label."""
    return {
        "poor_credit": holds(F.col("credit_score") < policy.credit_limit),
        "low_balance": holds(F.col("account_balance") < policy.balance_limit),
        "unverified": holds(F.upper("kyc_status") != VERIFIED),
        "high_amount": holds(F.col(AMOUNT) > policy.amount_limit),
    }


def factor_points(policy: RiskPolicy = DEFAULT_RISK_POLICY) -> dict[str, Column]:
    """Return the score contribution of each risk factor in ``factor_flags``."""
    indicators = {name: flag.cast("int") for name, flag in factor_flags(policy).items()}
    return {
        "credit_points": indicators["poor_credit"] * policy.credit_weight,
        "balance_points": indicators["low_balance"] * policy.balance_weight,
        "kyc_points": indicators["unverified"] * policy.kyc_weight,
        "amount_points": indicators["high_amount"] * policy.amount_weight,
    }


def fraud_points(policy: RiskPolicy = DEFAULT_RISK_POLICY) -> Column:
    """Return the weighted fraud label, as a bigint to avoid overflow on out-of-range labels."""
    return F.col("is_fraud").cast("bigint") * policy.fraud_weight


def prior_score(policy: RiskPolicy = DEFAULT_RISK_POLICY) -> Column:
    """Return the risk score excluding the fraud label's contribution."""
    return reduce(add, factor_points(policy).values())


def score(policy: RiskPolicy = DEFAULT_RISK_POLICY) -> Column:
    """Return the full, unclamped risk score, or null if the fraud label is null."""
    return fraud_points(policy) + prior_score(policy)


def classify_risk_level(is_high: Column, is_medium: Column) -> Column:
    """Return HIGH if ``is_high``, else MEDIUM if ``is_medium``, else LOW."""
    return F.when(is_high, "HIGH").when(is_medium, "MEDIUM").otherwise("LOW")


def label(risk_score: Column, policy: RiskPolicy = DEFAULT_RISK_POLICY) -> Column:
    """Map a risk score to its label. A null score maps to LOW."""
    return classify_risk_level(
        risk_score >= policy.high_from, risk_score >= policy.medium_from
    )


def is_spike(policy: RiskPolicy = DEFAULT_RISK_POLICY) -> Column:
    """Return whether the amount exceeds ``previous_amount`` times the spike factor; never null."""
    return holds(F.col(AMOUNT) > F.col("previous_amount") * F.lit(policy.spike_factor))


def row_alert_flags(policy: RiskPolicy = DEFAULT_RISK_POLICY) -> dict[str, Column]:
    """Return a non-null flag for each row-level alert rule."""
    flags = factor_flags(policy)
    return {
        "by_fraud": holds(is_confirmed_fraud()),
        "by_score": holds(score(policy) >= policy.high_from),
        "by_kyc": flags["unverified"] & flags["high_amount"],
    }


def matches_row_rule(policy: RiskPolicy = DEFAULT_RISK_POLICY) -> Column:
    """Return whether any row-level alert rule matches, regardless of earlier transactions."""
    return reduce(or_, row_alert_flags(policy).values())


def is_alert(policy: RiskPolicy = DEFAULT_RISK_POLICY) -> Column:
    """Return whether a row matches a row-level rule or is a spike. Requires ``previous_amount``."""
    return matches_row_rule(policy) | is_spike(policy)
