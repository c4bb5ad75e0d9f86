"""Helpers that prevent Spark from re-evaluating expensive expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once regardless of how often it is referenced.

    Spark does not eliminate common subexpressions inside conditional branches or lambdas.
    """
    return transform(array(value), body)[0]


def compute_once(value: Column) -> Column:
    """Wrap an expression for ``withColumn`` so that downstream filters do not re-evaluate it.

    Predicate pushdown inlines the expression below a projection, but cannot cross a generator.
    """
    return explode(array(value))
