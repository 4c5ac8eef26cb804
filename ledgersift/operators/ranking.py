"""Top-N ranking and exact-size sampling without a global sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgersift.sources.folders import stage_with_count


def top(df: DataFrame, order: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows by ``order``, with a 1-based rank in a leading ``place`` column.

    Each task keeps only its local top ``n``, and the window processes only the final ``n`` rows.
    """
    rank = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(n).select(rank.alias("place"), "*")


def stratified_sample(df: DataFrame, stratum: str, one_in: int, seed: int) -> DataFrame:
    """Exactly one in ``one_in`` distinct rows of each stratum, rounded up, with ``stratum_rows``.

    Each row draws a ticket, the seeded hash of its values, and the lowest tickets win, so the
    sample does not depend on row order. Tickets are counted in lots by their leading bits, and
    only the lots that hold winners are ranked, each on its own. Both the number of lots and their
    size are about the square root of the number of rows. ``stratum`` must not be null.
    """
    hashed_df = df.distinct().withColumn(
        "_ticket", F.xxhash64(F.lit(seed), *df.columns)
    )
    hashed_df, n_rows = stage_with_count(hashed_df, "tickets")
    bucket_bits = n_rows.bit_length() // 2 + 1
    hashed_df = hashed_df.withColumn("_lot", F.shiftright("_ticket", 64 - bucket_bits))
    stratum_window = Window.partitionBy(stratum)
    stratum_size = F.sum("count").over(stratum_window)
    bucket_offset = F.sum("count").over(stratum_window.orderBy("_lot")) - F.col("count")
    bucket_counts_df = hashed_df.groupBy(stratum, "_lot").count()
    quotas_df = bucket_counts_df.select(
        stratum,
        "_lot",
        stratum_size.alias("stratum_rows"),
        (F.ceil(stratum_size / one_in) - bucket_offset).alias("_quota"),
    ).filter(F.col("_quota") > 0)
    bucket_window = Window.partitionBy(stratum, "_lot").orderBy("_ticket", *df.columns)
    candidates_df = hashed_df.join(quotas_df, [stratum, "_lot"])
    ranked_df = candidates_df.withColumn("_rank", F.row_number().over(bucket_window))
    return ranked_df.filter(F.col("_rank") <= F.col("_quota")).select(
        *df.columns, "stratum_rows"
    )
