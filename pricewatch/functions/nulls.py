"""Null-safe predicates and expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, zeroifnull


def all_not_null(*names: str) -> Column:
    """Check that all given columns are non-null. Unlike ``dropna``, supports predicate pushdown."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in names))


def is_true(condition: Column) -> Column:
    """Coalesce a null condition to false so it can be negated safely."""
    return coalesce(condition, lit(False))


def zero_if_null(name: str) -> Column:
    """Replace nulls with 0, such as counts for unmatched rows in an outer join."""
    return zeroifnull(name).alias(name)
