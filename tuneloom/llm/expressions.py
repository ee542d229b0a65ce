"""Helpers for operators that are written entirely as column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    concat_ws,
    lit,
    transform,
    zip_with,
)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Spark does not eliminate common subexpressions in lambdas."""
    return transform(array(value), func)[0]


def interleave(segments: Column, insertions: Column) -> Column:
    """Concatenate two string arrays in alternating order, starting with the first segment."""
    return array_join(
        zip_with(segments, insertions, lambda left, right: concat_ws("", left, right)),
        "",
    )


def total(numbers: Column) -> Column:
    """Sum an array of integers."""
    return aggregate(numbers, lit(0).cast("long"), lambda acc, x: acc + x)
