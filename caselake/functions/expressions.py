"""General-purpose building blocks for column expressions."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    concat,
    inline,
    lit,
    rint,
    sha2,
    struct,
    transform,
    try_divide,
    unhex,
)


def let_bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating an expensive ``value`` once however often it is used."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def optimization_barrier(columns: Mapping[str, Column]) -> Column:
    """Evaluate the named ``columns`` exactly once, at this point in the query plan.

    Stops Spark from inlining them or pushing filters on them down into an upstream join or shuffle.
    """
    return inline(
        F.array(struct(*(column.alias(name) for name, column in columns.items())))
    )


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when it has no non-null values."""
    return coalesce(F.sum(column), lit(0))


def length(array: Column | str) -> Column:
    """Return the size of an array, or 0 if it is null."""
    return coalesce(array_size(array), lit(0))


def percentage(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator * 100``, or null when the denominator is 0."""
    return try_divide(numerator, denominator) * 100


def round_half_even(value: Column, digits: int) -> Column:
    """Round half to even in binary floating point, so that results match NumPy and pandas."""
    scale = 10.0**digits
    return rint(value * scale) / scale


def digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of a string, for use as a hash key."""
    return unhex(sha2(text, 256))


def timestamp_ntz_literal(text: str) -> Column:
    """Create a ``timestamp_ntz`` literal, independent of the session time zone."""
    return lit(text).cast("timestamp_ntz")


def listed(array: Column | str, allowed: Sequence[str]) -> Column:
    """Filter an array to the elements in ``allowed``."""
    return F.filter(array, lambda element: element.isin(list(allowed)))


def prefix_with_tag(tag: str, texts: Column) -> Column:
    """Format each array element as ``tag:text``, so that sets can be merged without collisions."""
    return transform(texts, lambda text: concat(lit(f"{tag}:"), text))
