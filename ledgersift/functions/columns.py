"""General-purpose column helpers."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def named(column_name: str) -> Column:
    """Reference a column by its quoted name, since header names may contain dots or backticks."""
    return F.col("`{}`".format(column_name.replace("`", "``")))


def all_not_null(*columns: str) -> Column:
    """Return whether all columns are non-null. Unlike ``dropna``, this is pushed down to Parquet."""
    return reduce(and_, map(F.isnotnull, columns))


def holds(condition: Column) -> Column:
    """Convert a condition to a non-null flag, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def with_optimizer_barrier(expr: Column) -> Column:
    """Wrap an expensive column expression so that downstream filters do not re-evaluate it.

    The optimizer inlines a projected expression into every predicate that references it, but does
    not inline the output of a generator.
    """
    return F.explode(F.array(expr))
