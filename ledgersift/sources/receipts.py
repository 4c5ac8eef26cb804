"""Load receipts that let a later run check whether previously loaded input has changed.

A receipt records the row count, an order-independent checksum and the latest ``received_at``.
Row counts and checksums are additive across loads.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class StoredDataMismatch(ValueError):
    """Raised when the input does not match what a previous run stored in the output folder."""


def of(rows: DataFrame, **remarks: str) -> dict:
    """Compute the receipt for a DataFrame, including ``remarks`` as extra metadata."""
    checksum_expr = F.zeroifnull(F.sum(F.xxhash64(*rows.columns).cast("decimal(20,0)")))
    latest_expr = F.max("received_at").cast("string")
    n_rows, checksum, max_received_at = rows.agg(
        F.count("*"), checksum_expr, latest_expr
    ).first()
    return {
        "n_rows": n_rows,
        "checksum": int(checksum),
        "last_received": max_received_at,
        **remarks,
    }


def verify_receipts(rows: DataFrame, receipts: Sequence[dict], folder: str) -> None:
    """Raise ``StoredDataMismatch`` if the row count or checksum differs from the receipt totals."""
    actual = of(rows)
    stored = {
        name: sum(r.get(name, 0) for r in receipts) for name in ("n_rows", "checksum")
    }
    if not stored.items() <= actual.items():
        raise StoredDataMismatch(
            f"{folder} was loaded from {stored['n_rows']:,} rows. The {actual['n_rows']:,} that the "
            "input now has in their place are not the same. Load it into a new folder."
        )


def last_received(receipts: Sequence[dict]) -> str | None:
    """Return the latest ``received_at`` across the receipts as a string, if any."""
    return max(
        filter(None, (receipt["last_received"] for receipt in receipts)), default=None
    )
