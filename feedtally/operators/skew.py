"""Skew-resistant joins and ordered scans, for data where one key holds a large share of all rows.

Hot keys are detected from a bounded sample of the rows, the way a range partitioner finds its bounds. The sample only
affects partitioning: every row is processed, and results don't depend on it. Keys must not be null.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from feedtally.functions.columns import as_column, with_pushdown_barrier
from feedtally.workspace import SizeLimits, MaterializedFrame, materialize_with_stats

# Approximate cap on the number of slices across all hot keys, which bounds the size of the broadcast hot-key metadata.
MAX_SLICES = 16_384
SAMPLES_PER_SLICE = 16


def join_lookup(
    rows: DataFrame | MaterializedFrame,
    lookup: DataFrame | MaterializedFrame,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` that has one row per key (``how``: inner, left, left_semi or left_anti).

    The lookup is broadcast if its measured size is small enough. Otherwise this falls back to :func:`join_salted`.
    """
    lookup = materialize_with_stats(lookup)
    if lookup.fits_broadcast:
        df = rows.frame if isinstance(rows, MaterializedFrame) else rows
        return df.join(F.broadcast(lookup.frame), list(keys), how)
    return join_salted(rows, lookup.frame, keys, how)


def join_salted(
    rows: DataFrame | MaterializedFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run a sort-merge join, salting the rows of each hot key and replicating its lookup row for every salt value."""
    rows = materialize_with_stats(rows)
    hot_keys = _find_hot_keys(rows, keys)
    if hot_keys is None:
        return rows.frame.join(lookup.hint("merge"), list(keys), how)
    num_slices = F.coalesce("_slices", F.lit(1))
    salt = F.pmod(F.xxhash64(*rows.frame.columns, F.spark_partition_id()), num_slices)
    salted = (
        rows.frame.join(F.broadcast(hot_keys), list(keys), "left")
        .withColumn("_salt", salt)
        .drop("_slices")
    )
    replicated_lookup = (
        lookup.join(F.broadcast(hot_keys), list(keys), "left")
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), num_slices - 1)))
        .drop("_slices")
    )
    return salted.join(replicated_lookup.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


class Scan(NamedTuple):
    """A window function whose result over a whole key can be computed by merging partial results from its slices.

    Attributes:
        value: the input column.
        over: applies the function over a window, both to the rows of a slice and to the summaries of a key's slices.
        summarize: aggregates a slice's values, given their sort keys, into the summary that the other slices need.
        combine: merges a row's result within its slice with the carry-over from the other slices.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def _exclusive_prefix_scan(
    value: Column | str,
    agg_fn: Callable[[Column], Column],
    combine: Callable[..., Column],
) -> Scan:
    return Scan(
        as_column(value),
        lambda column, window: agg_fn(column).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        lambda column, _: agg_fn(column),
        combine,
    )


def max_before(value: Column | str) -> Scan:
    """Return a scan for the running maximum, excluding the current row."""
    return _exclusive_prefix_scan(value, F.max, F.greatest)


def sum_before(value: Column | str) -> Scan:
    """Return a scan for the running sum, excluding the current row."""
    return _exclusive_prefix_scan(
        value, F.sum, lambda partial, carry: F.coalesce(partial + carry, partial, carry)
    )


def previous_value(value: Column | str) -> Scan:
    """Return a scan for the ``lag`` of ``value``, which must not be null."""
    return Scan(
        as_column(value),
        lambda column, window: F.lag(column).over(window),
        F.max_by,
        F.coalesce,
    )


def next_value(value: Column | str) -> Scan:
    """Return a scan for the ``lead`` of ``value``, which must not be null."""
    return Scan(
        as_column(value),
        lambda column, window: F.lead(column).over(window),
        F.min_by,
        F.coalesce,
    )


def with_scans(
    rows: DataFrame | MaterializedFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **scans: Scan,
) -> DataFrame:
    """Add one column per scan, computed over each key's rows in ``order``. It is null where the window frame is empty.

    A plain window would sort all rows of a key in one task. Here a hot key is range-partitioned by ``order`` into
    slices; each is scanned by its own task, then combined with one summary row from each of the others.
    """
    rows = materialize_with_stats(rows)
    sort_key = F.struct(*order)
    samples = F.sort_array(F.collect_list(sort_key))
    range_bounds = F.filter(
        samples, lambda _, index: (index + 1) % SAMPLES_PER_SLICE == 0
    )
    hot_keys = _find_hot_keys(rows, keys, range_bounds.alias("_cuts"))
    if hot_keys is None:
        key_window = _build_window_spec(keys, order)
        return rows.frame.withColumns(
            {name: scan.over(scan.value, key_window) for name, scan in scans.items()}
        )

    with_bounds = rows.frame.join(F.broadcast(hot_keys), list(keys), "left")
    sliced = _search_sorted(
        with_bounds, "_cuts", sort_key, "_slice", 2 * _slice_count(rows)
    ).drop("_cuts")
    carry_window = Window.partitionBy(*keys).orderBy("_slice")
    carries = (
        sliced.filter(F.col("_slices").isNotNull())
        .groupBy(*keys, "_slice")
        .agg(
            *(
                scan.summarize(scan.value, sort_key).alias(name)
                for name, scan in scans.items()
            )
        )
        .select(
            *keys,
            "_slice",
            *(
                scan.over(F.col(name), carry_window).alias(f"_{name}")
                for name, scan in scans.items()
            ),
        )
    )
    slice_window = _build_window_spec([*keys, "_slice"], order)
    scanned = sliced.drop("_slices").withColumns(
        {name: scan.over(scan.value, slice_window) for name, scan in scans.items()}
    )
    combined_cols = (
        scan.combine(F.col(name), F.col(f"_{name}")).alias(name)
        for name, scan in scans.items()
    )
    return join_lookup(scanned, carries, [*keys, "_slice"], "left").select(
        *rows.frame.columns, *combined_cols
    )


def asof_join_backward(
    rows: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    asof_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``: the greatest ``asof_col`` in ``right``, for the same key, strictly less than the row's own.

    A small right side is broadcast as sorted arrays, which avoids shuffling ``rows``. A large one is unioned with
    ``rows`` and scanned in sort order.
    """
    right = materialize_with_stats(right.select(*keys, asof_col).distinct())
    if right.fits_broadcast and not _slice_count(right):
        sorted_arrays = right.frame.groupBy(*keys).agg(
            F.sort_array(F.collect_list(asof_col)).alias("_marks")
        )
        joined = rows.join(F.broadcast(sorted_arrays), list(keys), "left")
        indexed = _search_sorted(
            joined, "_marks", F.col(asof_col), "_below", right.rows
        )
        return indexed.select(
            *rows.columns, F.get("_marks", F.col("_below") - 1).alias(output_col)
        )

    # On ties, right-side rows sort last. The hash tiebreaker lets many rows with the same value be split across slices.
    left = rows.withColumns(
        {"_is_mark": F.lit(False), "_tie": F.xxhash64(*rows.columns)}
    )
    unioned = left.unionByName(
        right.frame.withColumn("_is_mark", F.lit(True)), allowMissingColumns=True
    )
    latest_match = max_before(F.when(F.col("_is_mark"), F.col(asof_col)))
    scanned = with_scans(
        unioned, keys, [asof_col, "_is_mark", "_tie"], **{output_col: latest_match}
    )
    return scanned.filter(~F.col("_is_mark")).select(*rows.columns, output_col)


def asof_join_forward(
    rows: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    asof_col: str,
    output_col: str,
) -> DataFrame:
    """Like :func:`asof_join_backward`, but match the smallest strictly greater value of an integer ``asof_col``."""

    def invert_bits(df: DataFrame, *columns: str) -> DataFrame:
        return df.withColumns({column: F.bitwise_not(column) for column in columns})

    joined = asof_join_backward(
        invert_bits(rows, asof_col),
        invert_bits(right, asof_col),
        keys,
        asof_col,
        output_col,
    )
    return invert_bits(joined, asof_col, output_col)


def _build_window_spec(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    """Build an ordered window per key. The leading hash lets the sort tell most keys apart without comparing strings."""
    return Window.partitionBy(F.xxhash64(*keys), *keys).orderBy(*order)


def _slice_count(rows: MaterializedFrame) -> int:
    return min(
        rows.rows // SizeLimits.of(rows.frame.sparkSession).slice_rows, MAX_SLICES
    )


def _find_hot_keys(
    rows: MaterializedFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame | None:
    """Return the keys estimated to fill at least two slices, with their ``_slices`` count, or ``None`` if none do."""
    num_slices = _slice_count(rows)
    if num_slices < 2:
        return None
    sample_size = num_slices * SAMPLES_PER_SLICE
    sample = rows.frame.sample(
        fraction=min(1.0, sample_size / rows.rows), seed=0
    ).limit(2 * sample_size)
    key_stats = sample.groupBy(*keys).agg(
        F.floor(F.count("*") / SAMPLES_PER_SLICE).alias("_slices"), *aggregates
    )
    hot_keys = materialize_with_stats(key_stats.filter(F.col("_slices") >= 2))
    return hot_keys.frame if hot_keys.rows else None


def _search_sorted(
    rows: DataFrame, array_col: str, value: Column, output_col: str, max_length: int
) -> DataFrame:
    """Add ``output_col``: the number of elements below ``value`` in the sorted ``array_col`` (size <= ``max_length``).

    The binary search is unrolled into projections. A higher-order function would break whole-stage codegen, and the
    array would be copied into every row that crosses the codegen boundary.
    """
    index = F.lit(0)
    for power in reversed(range(max_length.bit_length())):
        step = 1 << power
        rows = rows.withColumn(
            output_col,
            F.when(
                F.get(array_col, index + (step - 1)) < value, index + step
            ).otherwise(index),
        )
        index = F.col(output_col)
    return rows.withColumn(output_col, with_pushdown_barrier(index))
