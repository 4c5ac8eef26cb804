"""Raw feed audits: duplicates, spelling variants, outages, late data, drift and reconciliation."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgersift.functions import clock, money
from ledgersift.functions.columns import holds, named, all_not_null
from ledgersift.functions.status import is_success
from ledgersift.operators import quality, quantiles
from ledgersift.operators.skew import join_lookup
from ledgersift.operators.timeline import Timeline, running_max
from ledgersift.schema import AMOUNT, CATEGORY_COLUMNS, RECORD_KEY


def duplicate_ids(df: DataFrame) -> DataFrame:
    """Classify each duplicate ID as REPLAY (exact copy), RESENT (redelivered later) or CONFLICT."""
    payload = F.struct(*(name for name in df.columns if name not in RECORD_KEY))
    duplicates_df = join_lookup(
        df, quality.find_duplicate_ids(df), ["transaction_id"], "semi"
    )
    audit_df = duplicates_df.groupBy("transaction_id").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("received_at").alias("n_deliveries"),
        F.count_distinct(payload).alias("n_versions"),
        F.count_distinct("customer_id").alias("n_customers"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    kind = (
        F.when(F.col("n_versions") > 1, "CONFLICT")
        .when(F.col("n_deliveries") > 1, "RESENT")
        .otherwise("REPLAY")
    )
    return audit_df.withColumn("kind", kind)


def find_spelling_variants(df: DataFrame) -> DataFrame:
    """Map each category value to its most frequent spelling, ignoring case and outer spaces."""
    counts_df = (
        df.unpivot([], list(CATEGORY_COLUMNS), "column_name", "raw_value")
        .filter(all_not_null("raw_value"))
        .groupBy("column_name", "raw_value")
        .agg(F.count("*").alias("n_rows"))
        .withColumn("folded_value", F.upper(F.trim("raw_value")))
    )
    variant_window = Window.partitionBy("column_name", "folded_value").orderBy(
        F.desc("n_rows"), "raw_value"
    )
    spellings_df = counts_df.withColumn(
        "usual_value", F.first("raw_value").over(variant_window)
    )
    return spellings_df.withColumn(
        "is_variant", F.col("raw_value") != F.col("usual_value")
    )


def detect_column_outages(df: DataFrame) -> DataFrame:
    """Find arrival dates on which a column had less than half its expected non-null count.

    ``expected_values`` is the day's row count times the column's overall non-null rate. Every day
    is checked, regardless of volume. ``evidence`` is the shortfall in binomial standard
    deviations; values below about 3 may be due to chance.
    """
    non_null_counts = [
        F.struct(F.lit(name), F.count(named(name))) for name in df.columns
    ]
    daily_df = (
        df.groupBy(F.col("received_at").cast("date").alias("received_date"))
        .agg(F.count("*").alias("n_rows"), F.array(*non_null_counts).alias("counts"))
        .select(
            "received_date",
            "n_rows",
            F.inline("counts").alias("column_name", "n_values"),
        )
    )
    column_window = Window.partitionBy("column_name")
    non_null_rate = F.sum("n_values").over(column_window) / F.sum("n_rows").over(
        column_window
    )
    expected_df = daily_df.withColumn(
        "expected_values", F.col("n_rows") * non_null_rate
    )
    expected = F.col("expected_values")
    actual = F.col("n_values")
    stddev = F.sqrt(expected * (1 - expected / F.col("n_rows")))
    return expected_df.filter(actual < expected / 2).withColumn(
        "evidence", (expected - actual) / stddev
    )


def summarise_late_arrivals(df: DataFrame) -> DataFrame:
    """Summarise arrival delays and out-of-order records per channel.

    A record is out of order if a later event for the same customer arrived before it. Ties in
    arrival time are broken by event time, so simultaneous arrivals do not flag each other.
    """

    def prepare_events(input_df: DataFrame) -> DataFrame:
        return input_df.filter(clock.has_event_time()).withColumn(
            "event_second", clock.event_seconds()
        )

    arrivals = Timeline.of(
        df, ["customer_id"], ["received_at", "event_second"], prepare_events
    )
    arrivals = arrivals.so_far(newest_event=running_max("event_second"))
    is_out_of_order = all_not_null("customer_id") & (
        F.col("newest_event") > F.col("event_second")
    )
    delay = F.col("delay")
    delays_df = arrivals.rows.withColumn(
        "delay", clock.to_epoch_seconds(F.col("received_at")) - F.col("event_second")
    )
    return delays_df.groupBy("channel").agg(
        F.count("*").alias("n_rows"),
        F.count_if(delay < 0).alias("early_rows"),
        F.count_if(delay > clock.HOUR).alias("over_1h"),
        F.count_if(delay > clock.DAY).alias("over_24h"),
        F.max(delay).alias("max_delay_seconds"),
        F.count_if(is_out_of_order).alias("out_of_order_rows"),
    )


def compute_amount_drift(df: DataFrame) -> DataFrame:
    """Compute each month's population stability index (PSI) against all months.

    Bins are exact amount deciles. A pseudocount of 0.5 per bin keeps the PSI finite for empty bins.
    """
    valid_df = df.filter(all_not_null(AMOUNT, "transaction_date"))
    bin_edges = quantiles.exact_quantiles(
        valid_df, [decile / 10 for decile in range(1, 10)]
    )
    bins = range(len(bin_edges) + 1)
    bin_index = reduce(
        add, ((F.col(AMOUNT) > F.lit(edge)).cast("int") for edge in bin_edges)
    )
    monthly_df = (
        valid_df.withColumn("bin", bin_index)
        .groupBy(*clock.year_and_month())
        .agg(
            F.count("*").alias("n_rows"),
            *(F.count_if(F.col("bin") == k).alias(f"bin_{k}") for k in bins),
        )
    )

    def smoothed_share(bin_count: Column, total_count: Column) -> Column:
        return (bin_count + 0.5) / (total_count + len(bins) / 2)

    def psi_term(column: str) -> Column:
        global_window = Window.partitionBy()
        actual = smoothed_share(F.col(column), F.col("n_rows"))
        expected = smoothed_share(
            F.sum(column).over(global_window), F.sum("n_rows").over(global_window)
        )
        return (actual - expected) * F.log(actual / expected)

    psi = reduce(add, (psi_term(f"bin_{k}") for k in bins))
    return monthly_df.select(
        "txn_year", "txn_month", "n_rows", psi.alias("stability_index")
    )


def reconcile(
    raw_df: DataFrame, clean_df: DataFrame, monthly_summary_df: DataFrame
) -> DataFrame:
    """Reconcile the clean table and its summary against the raw data, month by month.

    The three tables are unioned and aggregated together, so a month that is missing from any of
    them is still reported, as unbalanced.
    """
    month_columns = clock.year_and_month()
    raw_source = F.when(holds(is_success()), "kept").otherwise("excluded")
    summary_columns = [
        "txn_year",
        "txn_month",
        F.lit("summary"),
        F.lit(0),
        "total_amount",
    ]
    totals_df = (
        raw_df.select(*month_columns, raw_source.alias("book"), AMOUNT)
        .union(clean_df.select(*month_columns, F.lit("clean"), AMOUNT))
        .groupBy("txn_year", "txn_month", "book")
        .agg(F.count("*").alias("n"), money.total().alias("total_amount"))
        .union(monthly_summary_df.select(*summary_columns))
    )

    def count_rows(*sources: str) -> Column:
        return F.sum(F.when(F.col("book").isin(*sources), F.col("n")).otherwise(0))

    def sum_amount(*sources: str) -> Column:
        return money.total_or_zero(
            F.when(F.col("book").isin(*sources), F.col("total_amount"))
        )

    is_balanced = (
        (count_rows("kept") == count_rows("clean"))
        & (sum_amount("kept") == sum_amount("clean"))
        & (sum_amount("summary") == sum_amount("clean"))
    )
    return totals_df.groupBy("txn_year", "txn_month").agg(
        count_rows("kept", "excluded").alias("raw_rows"),
        sum_amount("kept", "excluded").alias("raw_amount"),
        count_rows("clean").alias("clean_rows"),
        sum_amount("clean").alias("clean_amount"),
        count_rows("excluded").alias("excluded_rows"),
        sum_amount("excluded").alias("excluded_amount"),
        sum_amount("summary").alias("summary_amount"),
        is_balanced.alias("balanced"),
    )
