"""Fraud odds ratios for each risk signal, estimated by ridge logistic regression.

The signals are boolean, so row and fraud counts per combination are sufficient statistics. Spark
aggregates them into at most 32 rows, which give an exact fit without another pass over the data.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.config import DEFAULT_RISK_POLICY, RiskPolicy
from ledgersift.operators.rule_tuning import signal_cells
from ledgersift.sources.folders import stage

INTERCEPT = "intercept"


def fit_odds_ratios(
    df: DataFrame, policy: RiskPolicy = DEFAULT_RISK_POLICY, penalty: float = 1.0
) -> DataFrame:
    """Return ``n_rows`` and ``odds_ratio`` per term, or no rows if either class is missing.

    The fit minimises the summed log loss plus ``penalty`` times half the squared coefficients.
    The intercept is not penalised.
    """
    counts_df = stage(signal_cells(df, policy), "signal_cells").withColumn(
        INTERCEPT, F.lit(True)
    )
    counts_pdf = counts_df.toArrow().to_pandas()
    flags_pdf = counts_pdf.drop(columns=["n_rows", "fraud_rows"])
    n_rows, fraud_rows = (
        counts_pdf[name].to_numpy(float) for name in ("n_rows", "fraud_rows")
    )
    has_both_classes = bool(0 < fraud_rows.sum() < n_rows.sum())
    penalties = penalty * (flags_pdf.columns != INTERCEPT)
    coefs = (
        fit(flags_pdf.to_numpy(float), n_rows, fraud_rows, penalties)
        if has_both_classes
        else 0 * penalties
    )
    terms = [
        F.struct(
            F.lit(term).alias("term"),
            F.sum(F.col(term).cast("int") * F.col("n_rows")).alias("n_rows"),
            F.exp(F.lit(float(coef))).alias("odds_ratio"),
        )
        for term, coef in zip(flags_pdf.columns, coefs)
    ]
    terms_df = counts_df.agg(F.array(*terms).alias("terms")).where(
        F.lit(has_both_classes)
    )
    return terms_df.select(F.inline("terms"))


def fit(
    design: np.ndarray, trials: np.ndarray, successes: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Fit a binomial regression by Newton's method, with one L2 penalty per coefficient."""

    def loss(candidate: np.ndarray) -> float:
        logit = design @ candidate
        return (
            trials @ np.logaddexp(0, logit)
            - successes @ logit
            + penalties @ candidate**2 / 2
        )

    coefs = np.zeros(design.shape[1])
    for _ in range(200):
        probs = np.exp(-np.logaddexp(0, -design @ coefs))
        gradient = design.T @ (trials * probs - successes) + penalties * coefs
        hessian = (design.T * (trials * probs * (1 - probs))) @ design + np.diag(
            penalties
        )
        step = np.linalg.solve(hessian, gradient)
        # Backtrack if a large step overshoots. Near the optimum, loss differences are numerical noise.
        while np.abs(step).max() > 1e-3 and loss(coefs - step) > loss(coefs):
            step /= 2
        coefs -= step
        if np.abs(step).max() < 1e-12:
            break
    return coefs
