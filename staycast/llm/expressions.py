"""Helpers for operators implemented entirely as column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, lit, struct, transform


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    Spark does not eliminate common subexpressions across the lambdas of array functions.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def make_struct(**fields: Column | int | bool) -> Column:
    return struct(*(lit(value).alias(name) for name, value in fields.items()))
