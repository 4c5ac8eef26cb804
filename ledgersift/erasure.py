"""Erase customer data from the batch job's published outputs."""

from collections.abc import Callable
from decimal import Decimal
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ledgersift import batch
from ledgersift.functions import money
from ledgersift.operators import alerts, summaries
from ledgersift.operators.skew import LookupJoin
from ledgersift.schema import AMOUNT, MONEY_TOTAL_TYPE
from ledgersift.sources import sinks
from ledgersift.sources.folders import stage_with_count
from ledgersift.sources.rewrite import StagedRewrite

_AUDIT_SCHEMA = (
    "output_name string, rows_before bigint, rows_after bigint, rows_masked bigint, "
    f"total_amount {MONEY_TOTAL_TYPE}"
)


class _OutputHandler(NamedTuple):
    """Reader and writer for an output. ``read`` returns None if the path has no files."""

    read: Callable[[str], DataFrame | None]
    write: Callable[[DataFrame, str], DataFrame]


def erase(output_dir: str, customers: DataFrame, customer_files: int = 1) -> DataFrame:
    """Delete the rows of each given ``customer_id`` and null out matching counterparty ids.

    Outputs keep their format, partitioning and sort order. Outputs that reference none of the
    customers are not rewritten, so erasure is idempotent, and a rerun completes an interrupted run.
    Returns one audit row per table for this run: ``rows_before``, ``rows_after``, ``rows_masked``
    and the remaining ``total_amount``.
    """
    spark = customers.sparkSession
    id_type = customers.schema["customer_id"].dataType
    ids_df, n_ids = stage_with_count(
        customers.select("customer_id").dropna().distinct(), "erased"
    )

    def with_match_flag(
        df: DataFrame, stored_df: DataFrame, id_col: str, flag_col: str
    ) -> DataFrame:
        if id_col not in df.columns:
            return df.withColumn(flag_col, F.lit(False))
        lookup_df = ids_df.select(
            F.col("customer_id").alias("_id"), F.lit(True).alias(flag_col)
        )
        join_key = F.col(id_col).try_cast(id_type).alias("_id")
        lookup_join = LookupJoin(
            df.select("*", join_key), ["_id"], same_keys=stored_df.select(join_key)
        )
        return (
            lookup_join.join(lookup_df, "left", n_ids)
            .drop("_id")
            .fillna({flag_col: False})
        )

    def erase_from_output(name: str, handler: _OutputHandler) -> tuple:
        path = f"{output_dir}/{name}"
        rewrite = StagedRewrite(spark, path, lambda df: handler.write(df, path))
        rewrite.resume()
        if (stored_df := handler.read(path)) is None:
            return name, 0, 0, 0, None
        flagged_df = with_match_flag(stored_df, stored_df, "customer_id", "_goes")
        flagged_df = with_match_flag(
            flagged_df, stored_df, "counterparty_id", "_masked"
        )
        should_delete = F.col("_goes")
        should_mask = F.col("_masked")
        # take(1) short-circuits at the first row that references a customer being erased.
        if (
            not flagged_df.filter(should_delete | should_mask)
            .select(should_delete)
            .take(1)
        ):
            n_rows, total = _get_count_and_total(stored_df)
            return name, n_rows, n_rows, 0, total
        observation = Observation()
        metrics = F.count("*").alias("before"), F.count_if(
            should_mask & ~should_delete
        ).alias("masked")
        remaining_df = flagged_df.observe(observation, *metrics).filter(~should_delete)
        if "counterparty_id" in stored_df.columns:
            counterparty = F.when(~should_mask, F.col("counterparty_id"))
            remaining_df = remaining_df.withColumn("counterparty_id", counterparty)
        rewrite.replace_with(remaining_df.drop("_goes", "_masked"))
        n_after, total = _get_count_and_total(handler.read(path))
        return (
            name,
            observation.get["before"],
            n_after,
            observation.get["masked"],
            total,
        )

    def build_partitioned_handler(partition_col: str, order: list) -> _OutputHandler:
        read = partial(sinks.read_partitioned, spark, column=partition_col)
        return _OutputHandler(
            read, partial(sinks.write_partitioned, column=partition_col, order=order)
        )

    def write_profiles(profiles_df: DataFrame, path: str) -> DataFrame:
        order = summaries.risk_sort_order(lambda name: F.col(name).try_cast("bigint"))
        return sinks.write_sorted_csv(
            profiles_df, path, [*order, "customer_id"], customer_files
        )

    read_csv = partial(sinks.read_csv, spark)
    write_monthly_summary = partial(sinks.write_small_csv, order=summaries.MONTHLY_KEY)
    handlers = {
        batch.CLEAN_TRANSACTIONS: build_partitioned_handler("state", []),
        batch.FRAUD_ALERTS: build_partitioned_handler(
            "risk_label", alerts.highest_score_first()
        ),
        batch.MONTHLY_SUMMARY: _OutputHandler(read_csv, write_monthly_summary),
        batch.CUSTOMER_RISK_PROFILE: _OutputHandler(read_csv, write_profiles),
    }
    return spark.createDataFrame(
        [erase_from_output(*item) for item in handlers.items()], _AUDIT_SCHEMA
    )


def _get_count_and_total(df: DataFrame | None) -> tuple[int, Decimal | None]:
    if df is None:
        return 0, None
    amount = F.col(AMOUNT if AMOUNT in df.columns else "total_amount").cast(
        MONEY_TOTAL_TYPE
    )
    return tuple(df.agg(F.count("*"), money.total(amount)).first())
