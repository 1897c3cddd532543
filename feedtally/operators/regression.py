"""Per-group least-squares regression, computed from sums aggregated in Spark."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtally.operators.skew import join_lookup
from feedtally.workspace import materialize_with_stats


def with_fitted_values(
    df: DataFrame, keys: Sequence[str], features: Sequence[str], target: str
) -> DataFrame:
    """Add ``fitted``, the per-group least-squares prediction of ``target`` from ``features`` and an intercept.

    All inputs are integers, so the normal equations are aggregated and solved exactly. No tolerance is needed to
    distinguish collinear features from nearly collinear ones, which row and byte counts usually are.
    """
    materialized = materialize_with_stats(df)
    terms = [F.lit(1), *map(F.col, features)]
    decimal_terms = [term.cast("decimal(19,0)") for term in (*terms, F.col(target))]
    equations = F.array(
        *(
            F.array(*(F.sum(left * right) for right in decimal_terms))
            for left in decimal_terms[:-1]
        )
    )
    sums = materialized.frame.groupBy(*keys).agg(equations.alias("equations"))
    models = sums.select(
        *keys, _solve_normal_equations(F.col("equations")).alias("_weights")
    )
    fitted = sum(F.col("_weights")[index] * term for index, term in enumerate(terms))
    return (
        join_lookup(materialized, models, keys)
        .withColumn("fitted", fitted)
        .drop("_weights")
    )


def _solve_normal_equations(equations: Column) -> Column:
    """Solve the augmented system ``[X'X | X'y]``. A term that is linearly dependent on earlier ones gets weight 0.

    The functions are nested so that they are serialized with the task and executors don't need this package.
    """

    def solve(augmented: list[list[Decimal]]) -> list[float]:
        matrix = [[Fraction(value) for value in row] for row in augmented]
        for index, pivot_row in enumerate(matrix):
            for row in matrix:
                if row is not pivot_row and pivot_row[index]:
                    factor = row[index] / pivot_row[index]
                    row[:] = [
                        value - factor * pivot for value, pivot in zip(row, pivot_row)
                    ]
        return [
            float(row[-1] / row[index]) if row[index] else 0.0
            for index, row in enumerate(matrix)
        ]

    @F.arrow_udf("array<double>")
    def solve_batch(systems: pa.Array) -> pa.Array:
        return pa.array(
            [solve(system) for system in systems.to_pylist()], pa.list_(pa.float64())
        )

    return solve_batch(equations)
