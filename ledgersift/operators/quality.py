"""Data quality checks for raw transactions. Values are validated as received, before cleaning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.config import ROW_RULES, RowRule
from ledgersift.functions.columns import named, all_not_null
from ledgersift.operators.skew import join_lookup
from ledgersift.schema import AMOUNT
from ledgersift.sources.folders import stage

# Names of the checks that are not defined by a row rule.
TOTAL_ROWS = "total_rows"
NULL_COUNT = "null_count"
DUPLICATE_IDS = "duplicate_ids"
STATUS_VALUE = "status_value"
FRAUD_VALUE = "fraud_value"
VERDICT = "verdict"

# A row with a null in any of these columns cannot be posted to the ledger.
REQUIRED_COLUMNS = ("transaction_id", "customer_id", "transaction_date", AMOUNT)


def percent(part: Column, total: Column) -> Column:
    """Return a percentage rounded half up to one decimal place, or null if ``total`` is 0."""
    return F.round(F.try_divide(part.cast("decimal(20,0)") * 100, total), 1).cast(
        "decimal(4,1)"
    )


def verdict(issue_count: Column) -> Column:
    """Return FAIL if there are any issues, otherwise PASS."""
    return F.when(issue_count > 0, "FAIL").otherwise("PASS")


def shape(df: DataFrame) -> DataFrame:
    """Return the row and column counts."""
    return df.agg(
        F.count("*").alias("n_rows"), F.lit(len(df.columns)).alias("n_columns")
    )


def profile_nulls(df: DataFrame) -> DataFrame:
    """Return the null count and percentage for each column that contains nulls."""
    null_counts = [
        F.struct(
            F.lit(name).alias("column_name"), _count_nulls(name).alias("null_count")
        )
        for name in df.columns
    ]
    totals_df = df.agg(
        F.count("*").alias("n_rows"), F.array(*null_counts).alias("counts")
    )
    null_percent = percent(F.col("null_count"), F.col("n_rows"))
    profile_df = totals_df.select("n_rows", F.inline("counts")).filter(
        F.col("null_count") > 0
    )
    return profile_df.select(
        "column_name", "null_count", null_percent.alias("null_percent")
    )


def count_rule_violations(df: DataFrame, rule: RowRule) -> DataFrame:
    """Count the rows that violate a rule and flag whether the result is an issue."""
    n = F.count_if(F.expr(rule.broken_when))
    return df.agg(n.alias("n_rows"), ((n > 0) & F.lit(rule.is_issue)).alias("is_issue"))


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Count rows per distinct value of a column, including null, in ascending value order."""
    return df.groupBy(column).agg(F.count("*").alias("n_rows")).orderBy(column)


def count_duplicate_ids(df: DataFrame) -> DataFrame:
    """Return the row count minus the distinct transaction id count. Null counts as one id."""
    n_duplicates = F.coalesce(F.sum(F.col("count") - 1), F.lit(0))
    id_counts_df = df.groupBy("transaction_id").count()
    return id_counts_df.agg(
        n_duplicates.alias("n_rows"), (n_duplicates > 0).alias("is_issue")
    )


def run_checks(df: DataFrame, rules: Sequence[RowRule] = ROW_RULES) -> DataFrame:
    """Run all checks and return ``check_name``, ``subject``, ``n``, ``percent`` and ``is_issue``.

    One scan computes all counts except duplicate ids, which need a second scan of the id column.
    The ``verdict`` row reports the issue count; it never fails a job or drops a row.
    """
    n_rows = F.count("*")
    check_exprs = [
        _build_check_result(TOTAL_ROWS, n_rows),
        _build_check_result(STATUS_VALUE, n_rows, F.col("transaction_status")),
        _build_check_result(FRAUD_VALUE, n_rows, F.col("is_fraud")),
        *(
            _build_check_result(NULL_COUNT, _count_nulls(name), F.lit(name))
            for name in df.columns
        ),
        *(
            _build_check_result(rule.name, F.count_if(F.expr(rule.broken_when)))
            for rule in rules
        ),
    ]
    partial_df = df.groupBy("transaction_status", "is_fraud").agg(
        F.array(*check_exprs).alias("tallies"), n_rows.alias("checked")
    )
    # Zero-count defaults ensure these checks are reported even for an empty table.
    defaults = [
        _build_check_result(name, F.lit(0))
        for name in (TOTAL_ROWS, *(rule.name for rule in rules))
    ]
    duplicate_check = _build_check_result(DUPLICATE_IDS, F.col("n_rows"))
    extra_checks_df = count_duplicate_ids(df).select(
        F.inline(F.array(duplicate_check, *defaults))
    )

    name, n = F.col("check_name"), F.col("n")
    can_fail = name.isin(
        NULL_COUNT, DUPLICATE_IDS, *(rule.name for rule in rules if rule.is_issue)
    )
    checks_df = (
        partial_df.select(F.inline("tallies"), "checked")
        .unionByName(extra_checks_df, allowMissingColumns=True)
        .groupBy("check_name", "subject")
        .agg(F.sum(n).alias("n"), percent(F.sum(n), F.sum("checked")).alias("percent"))
        .filter((name != NULL_COUNT) | (n > 0))
        .withColumn("percent", F.when(name == NULL_COUNT, F.col("percent")))
        .withColumn("is_issue", can_fail & (n > 0))
    )
    checks_df = stage(checks_df, "checks")
    n_issues = F.count_if("is_issue")
    verdict_df = checks_df.agg(
        _build_check_result(VERDICT, n_issues, verdict(n_issues)).alias("tally")
    ).select("tally.*")
    summary_df = verdict_df.withColumn("is_issue", F.lit(False))
    return checks_df.unionByName(summary_df, allowMissingColumns=True)


def find_duplicate_ids(df: DataFrame) -> DataFrame:
    """Return the non-null transaction ids that appear in more than one row."""
    id_counts_df = (
        df.filter(all_not_null("transaction_id")).groupBy("transaction_id").count()
    )
    return id_counts_df.filter(F.col("count") > 1).drop("count")


def with_violation_reasons(
    df: DataFrame, rules: Sequence[RowRule] = ROW_RULES
) -> DataFrame:
    """Add ``reasons``, the comma-separated names of all violated rules, and ``n_reasons``."""
    duplicate_ids_df = find_duplicate_ids(df).withColumn("_is_duplicated", F.lit(True))
    violations = {
        "missing_value": ~all_not_null(*REQUIRED_COLUMNS),
        **{rule.name: F.expr(rule.broken_when) for rule in rules},
        "duplicate_id": F.col("_is_duplicated"),
    }
    reasons = F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in violations.items())
    )
    n_reasons = sum(
        F.when(condition, 1).otherwise(0) for condition in violations.values()
    )
    flagged_df = join_lookup(df, duplicate_ids_df, ["transaction_id"], "left")
    return flagged_df.withColumns({"reasons": reasons, "n_reasons": n_reasons}).drop(
        "_is_duplicated"
    )


def _count_nulls(name: str) -> Column:
    return F.count("*") - F.count(named(name))


def _build_check_result(
    check_name: str, n: Column, subject: Column | None = None
) -> Column:
    return F.struct(
        F.lit(check_name).alias("check_name"),
        F.lit(subject).cast("string").alias("subject"),
        n.cast("bigint").alias("n"),
    )
