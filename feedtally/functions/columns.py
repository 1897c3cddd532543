"""Helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def quote_column_name(name: str) -> str:
    """Backtick-quote a column name that may contain dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def with_pushdown_barrier(expression: Column) -> Column:
    """Wrap ``expression`` to block predicate pushdown, so that downstream filters reuse its result.

    Catalyst pushes a filter through a projection by inlining the projected expression into every predicate, which
    would parse the same string repeatedly. Filters on a generator's output are not pushed down.
    """
    return F.explode_outer(F.array(expression))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` references it for every array element."""
    return F.transform(F.array(value), body)[0]


def map_lookup(key: Column | str, mapping: Mapping[str, str]) -> Column:
    """Look up ``key`` in ``mapping``, returning null if it is missing."""
    map_literal = F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))
    return F.try_element_at(map_literal, as_column(key))
