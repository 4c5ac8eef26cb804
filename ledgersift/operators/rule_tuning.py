"""Evaluate risk rule performance and backtest alternative policies."""

from collections.abc import Sequence
from dataclasses import fields
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from ledgersift.config import DEFAULT_RISK_POLICY, RiskPolicy
from ledgersift.functions import money, risk
from ledgersift.functions.columns import all_not_null
from ledgersift.functions.status import is_confirmed_fraud, is_labelled
from ledgersift.operators.enrichment import with_previous_amount

# At three counters per policy, this batch size stays within the whole-stage codegen limit.
POLICIES_PER_PASS = 24

_BACKTEST_SCHEMA = (
    "policy_id bigint, policy_name string, "
    "spike_rows bigint, high_rows bigint, alert_rows bigint, alerted_customers bigint"
)


def compute_rule_overlap(
    df: DataFrame, policy: RiskPolicy = DEFAULT_RISK_POLICY
) -> DataFrame:
    """Count rows and sum amounts per combination of triggered alert rules, including none."""
    flagged_df = with_previous_amount(df.withColumns(risk.row_alert_flags(policy)))
    by_spike = risk.is_spike(policy).alias("by_spike")
    combinations = flagged_df.groupBy("by_fraud", by_spike, "by_score", "by_kyc")
    return combinations.agg(
        F.count("*").alias("n_rows"), money.total().alias("total_amount")
    )


def signal_cells(df: DataFrame, policy: RiskPolicy = DEFAULT_RISK_POLICY) -> DataFrame:
    """Count labelled and fraud rows per combination of the five label-free signals (at most 32)."""
    factors = risk.factor_flags(policy)
    return (
        with_previous_amount(df.withColumns(factors))
        .filter(is_labelled())
        .groupBy(*factors, risk.is_spike(policy).alias("spike"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(is_confirmed_fraud()).alias("fraud_rows"),
        )
    )


def compute_signal_precision(
    df: DataFrame, policy: RiskPolicy = DEFAULT_RISK_POLICY
) -> DataFrame:
    """Compute each label-free signal's precision and recall against confirmed fraud."""
    counts_df = signal_cells(df, policy)
    signals = {
        name: F.col(name) for name in counts_df.drop("n_rows", "fraud_rows").columns
    }
    signals["unverified_high_amount"] = signals["unverified"] & signals["high_amount"]

    def build_metrics(name: str, flag: Column) -> Column:
        n_flagged, true_positives = (
            F.coalesce(F.sum(F.when(flag, F.col(count_column))), F.lit(0))
            for count_column in ("n_rows", "fraud_rows")
        )
        return F.struct(
            F.lit(name).alias("signal_name"),
            n_flagged.alias("flagged"),
            true_positives.alias("flagged_fraud"),
            money.ratio(true_positives, n_flagged).alias("precision_rate"),
            money.ratio(true_positives, F.sum("fraud_rows")).alias("recall_rate"),
        )

    metrics = F.array(*(build_metrics(name, flag) for name, flag in signals.items()))
    return counts_df.agg(metrics.alias("signals")).select(F.inline("signals"))


def compute_cutoff_curve(
    df: DataFrame, policy: RiskPolicy = DEFAULT_RISK_POLICY
) -> DataFrame:
    """Compute alert volume, precision and recall per cutoff of the score without its fraud term."""
    scores_df = (
        df.filter(is_labelled())
        .groupBy(risk.prior_score(policy).alias("cutoff"))
        .agg(
            F.count("*").alias("rows_at"),
            F.count_if(is_confirmed_fraud()).alias("fraud_at"),
        )
    )
    # Unpartitioned windows are safe here: four factors give at most sixteen distinct scores.
    window = Window.orderBy(F.desc("cutoff"))
    n_flagged = F.sum("rows_at").over(window)
    true_positives = F.sum("fraud_at").over(window)
    return scores_df.select(
        "cutoff",
        "rows_at",
        n_flagged.alias("rows_from"),
        true_positives.alias("fraud_from"),
        money.ratio(true_positives, n_flagged).alias("precision_rate"),
        money.ratio(true_positives, F.sum("fraud_at").over(Window.partitionBy())).alias(
            "recall_rate"
        ),
    )


def backtest(df: DataFrame, policies_df: DataFrame) -> DataFrame:
    """Count spikes, HIGH rows, alerts and alerted customers over the full history for each policy.

    Policies are configuration, so they are compiled to column expressions rather than joined.
    Each pass evaluates a batch of policies without duplicating transaction rows.
    """
    history_df = with_previous_amount(df)
    batches = batched(policies_df.toLocalIterator(), POLICIES_PER_PASS)
    result_dfs = [_evaluate_policies(history_df, batch) for batch in batches]
    if not result_dfs:
        return df.sparkSession.createDataFrame([], _BACKTEST_SCHEMA)
    return reduce(DataFrame.unionByName, result_dfs)


def _evaluate_policies(history_df: DataFrame, policy_rows: Sequence[Row]) -> DataFrame:
    setting_names = {field.name for field in fields(RiskPolicy)}
    counters, results = [], []
    for k, policy_row in enumerate(policy_rows):
        settings = {
            name: v for name, v in policy_row.asDict().items() if name in setting_names
        }
        policy = RiskPolicy(**settings)
        rules = {**risk.row_alert_flags(policy), "by_spike": risk.is_spike(policy)}
        counters += [
            F.count_if(rules["by_spike"]).alias(f"spikes_{k}"),
            F.count_if(rules["by_score"]).alias(f"highs_{k}"),
            F.count_if(F.greatest(*rules.values())).alias(f"alerts_{k}"),
        ]
        is_alerted = all_not_null("customer_id") & (F.col(f"alerts_{k}") > 0)
        results.append(
            F.struct(
                F.lit(policy_row.policy_id).cast("bigint").alias("policy_id"),
                F.lit(policy_row.policy_name).alias("policy_name"),
                F.coalesce(F.sum(f"spikes_{k}"), F.lit(0)).alias("spike_rows"),
                F.coalesce(F.sum(f"highs_{k}"), F.lit(0)).alias("high_rows"),
                F.coalesce(F.sum(f"alerts_{k}"), F.lit(0)).alias("alert_rows"),
                F.count_if(is_alerted).alias("alerted_customers"),
            )
        )
    customer_counts_df = history_df.groupBy("customer_id").agg(*counters)
    return customer_counts_df.agg(F.array(*results).alias("results")).select(
        F.inline("results")
    )
