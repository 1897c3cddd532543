"""Helpers for collecting Spark results and comparing them with DuckDB results as multisets of rows."""

from __future__ import annotations

import io
import json
from collections import Counter
from collections.abc import Callable, Sequence
from contextlib import redirect_stdout
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtally import statements
from tests.builders import make_df

# JSON columns, compared ignoring whitespace, escaping and key order.
JSON_COLUMNS = {"data", "record_json"}


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in statement:
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def query(data_dir: str, statement: str) -> list[dict]:
    """Run a SQL statement, which may reference the package's own statements, and return its rows."""
    return run_sql(data_dir, statements.prepend_dependencies(statement)).to_pylist()


def assert_matches_sql(result: DataFrame, data_dir: str, statement: str) -> None:
    expected = run_sql(data_dir, statement)
    actual = result.toArrow()
    assert (
        expected.num_rows
    ), "the statement gives no rows, so the comparison would prove nothing"
    assert actual.column_names == expected.column_names
    assert [field.type.id for field in actual.schema] == [
        field.type.id for field in expected.schema
    ]
    actual_rows = _to_multiset(actual)
    expected_rows = _to_multiset(expected)
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus rows such as {str(extra[:3]):.900}, {len(missing)} missing: {str(missing[:3]):.900}"


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as sorted tuples, nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def collect_column(df: DataFrame, column: str) -> list:
    """Collect a column's values, sorted with nulls first."""
    return [value for (value,) in collect_rows(df, column)]


def evaluate_expression(
    spark: SparkSession, expression: Callable[[Column], Column], values: Sequence
) -> list:
    """Apply ``expression`` to each of ``values`` and return the results in input order."""
    rows = (
        make_df(spark, [(value,) for value in values], "value")
        .select(expression(F.col("value")))
        .collect()
    )
    return [result for (result,) in rows]


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def _to_multiset(table: pa.Table) -> Counter:
    return Counter(
        tuple(_normalize_value(name, value) for name, value in row.items())
        for row in table.to_pylist()
    )


def _normalize_value(column: str, value: object) -> object:
    if column in JSON_COLUMNS and value is not None:
        parse_options = {
            "parse_float": lambda text: ["number", str(Decimal(text).normalize())]
        }
        return json.dumps(json.loads(value, **parse_options), sort_keys=True)
    if isinstance(value, float):
        return f"{value:.12g}"
    return tuple(value) if isinstance(value, list) else value
