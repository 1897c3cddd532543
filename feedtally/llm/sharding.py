"""Size-balanced sharding that co-locates similar documents, using a k-d tree and only built-in functions."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from feedtally.llm.cuts import is_before_cutoff, find_weighted_cutoffs
from feedtally.llm.expressions import null_to_empty, pack_rows, uniform, unpack_rows
from feedtally.llm.tables import read_corpus
from feedtally.operators.skew import join_lookup
from feedtally.workspace import SizeLimits, materialize

# Number of steps used to discretize a node's range. A hash breaks ties within a step, so hot values can be split too.
STEPS = 1 << 20

# A group is split only if it is larger than both this fraction of a shard and the largest document.
GROUP_SHARE = 0.005

# Minimum total number of runs (hash buckets) across all shards. Each run's slots are numbered in its own task.
RUNS_PER_SHARD = 2048


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    target_bytes: int = 1 << 30,
    shards: int | None = None,
    size: Column | None = None,
    group: Column | None = None,
) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` columns. ``slot`` is a contiguous, zero-based index within each shard.

    Args:
        docs: documents with a ``doc_id`` column.
        dimensions: metadata columns to partition on. Numeric values keep their order; other values are hashed.
            Nulls and non-finite numbers are placed at the low end.
        target_bytes: maximum average shard size. The tree is split until its leaves meet this target.
        shards: explicit number of shards. Overrides ``target_bytes``.
        size: document size. Defaults to the UTF-8 byte length of ``text`` (0 for null), plus 1 for a separator.
        group: co-location key. Documents with the same key stay in one shard, unless the group is large enough that
            it must be split for balance. Defaults to ``text``.

    Each node is split at the byte-weighted median of its widest dimension, relative to the whole corpus. A node
    covering an odd number of shards is split proportionally. All nodes at a level are split in the same passes, which
    read only sizes and coordinates. Shard sizes deviate from the mean by about one document or unsplit group, and some
    shards stay empty if there are too few documents. Slots are assigned in hash order, which randomizes the order
    within each shard; duplicate rows each get their own slot. A document is never split, even if it is larger than a
    shard. Empty input gives empty output.
    """
    if not dimensions or target_bytes < 1 or (shards is not None and shards < 1):
        raise ValueError(
            "sharding needs a dimension, and a positive target or number of shards"
        )
    packed = pack_rows(
        docs,
        size=F.greatest(_text_size_bytes() if size is None else size, F.lit(0)).cast(
            "bigint"
        ),
        group=F.xxhash64("text" if group is None else group),
        member=F.xxhash64("doc_id"),
        point=F.array(*(_coordinate(docs, name) for name in dimensions)),
    )
    points = materialize(packed.drop("row"))
    bound_exprs = [
        agg_fn(F.col("point")[axis])
        for agg_fn in (F.min, F.max)
        for axis in range(len(dimensions))
    ]
    stats = points.agg(F.count("*"), F.sum("size"), F.max("size"), *bound_exprs).first()
    num_rows, total_bytes, max_doc_bytes, *bounds = (value or 0 for value in stats)
    shards = shards or max(1, math.ceil(total_bytes / target_bytes))

    group_sizes = points.groupBy("group").agg(F.sum("size").alias("group_size"))
    oversized_groups = materialize(
        group_sizes.filter(
            F.col("group_size") > max(max_doc_bytes, GROUP_SHARE * total_bytes / shards)
        )
    )

    def with_unit_key(df: DataFrame) -> DataFrame:
        unit_key = F.xxhash64(
            "group", F.when(F.col("group_size").isNotNull(), F.col("member"))
        )
        return join_lookup(df, oversized_groups, ["group"], "left").withColumn(
            "unit", unit_key
        )

    scaled_point = _min_max_scale(bounds[: len(dimensions)], bounds[len(dimensions) :])
    units = (
        with_unit_key(points)
        .groupBy("unit")
        .agg(F.sum("size").alias("weight"), F.min(scaled_point).alias("point"))
    )
    unit_shards = _build_kd_tree(units, len(dimensions), shards)

    num_runs = math.ceil(
        max(RUNS_PER_SHARD, num_rows / SizeLimits.of(docs.sparkSession).slice_rows)
        / shards
    )

    def with_shard_and_run(df: DataFrame) -> DataFrame:
        return join_lookup(with_unit_key(df), unit_shards, ["unit"]).withColumn(
            "run", F.pmod(_shuffle_key(), F.lit(num_runs))
        )

    return unpack_rows(
        _with_slots(with_shard_and_run(packed), with_shard_and_run(points)),
        "size",
        "shard",
        "slot",
    )


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write the output of :func:`assign_shards` as a new Parquet table, partitioned by shard and sorted by slot."""
    sharded_docs.repartition("shard").sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)


def _text_size_bytes() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + 1


def _coordinate(docs: DataFrame, name: str) -> Column:
    value = F.col(name)
    if isinstance(docs.select(value).schema[0].dataType, NumericType):
        return F.when(F.abs(value.cast("double")) < math.inf, value.cast("double"))
    return F.when(value.isNotNull(), uniform(value))


def _min_max_scale(lows: Sequence[float], highs: Sequence[float]) -> Column:
    """Scale ``point`` to the unit cube. Values are halved first so that very wide ranges do not overflow a double."""
    coordinates = (
        F.try_divide(F.col("point")[axis] / 2 - low / 2, F.lit(high / 2 - low / 2))
        for axis, (low, high) in enumerate(zip(lows, highs, strict=True))
    )
    return F.array(*(F.coalesce(coordinate, F.lit(0.0)) for coordinate in coordinates))


def _build_kd_tree(units: DataFrame, num_axes: int, shards: int) -> DataFrame:
    """Return the ``shard`` of each ``unit``. A tree node covers ``leaves`` consecutive shards, starting at ``part``."""
    nodes = materialize(units.withColumns({"part": F.lit(0), "leaves": F.lit(shards)}))
    left_leaves = F.shiftright("leaves", 1)
    for level in range((shards - 1).bit_length()):
        projected = _project_onto_widest_axis(nodes, num_axes, level)
        internal_nodes = projected.filter(F.col("leaves") > 1)
        cutoffs = find_weighted_cutoffs(
            internal_nodes.withColumn(
                "wanted", F.col("weight") * left_leaves / F.col("leaves")
            )
        )
        child_columns = {
            "part": F.when(is_before_cutoff(), F.col("part")).otherwise(
                F.col("part") + left_leaves
            ),
            "leaves": F.when(is_before_cutoff(), left_leaves).otherwise(
                F.col("leaves") - left_leaves
            ),
        }
        nodes = materialize(
            join_lookup(projected, cutoffs, ["part"], "left")
            .withColumns(child_columns)
            .select(*nodes.columns)
        )
    return nodes.select("unit", F.col("part").alias("shard"))


def _project_onto_widest_axis(nodes: DataFrame, num_axes: int, level: int) -> DataFrame:
    """Add each unit's ``position`` along its node's widest axis. Ties go to the first axis."""

    def axis_extent(axis: int) -> Column:
        low = F.min(F.col("point")[axis])
        high = F.max(F.col("point")[axis])
        return F.struct(
            (high - low).alias("width"),
            F.lit(-axis).alias("preference"),
            low.alias("low"),
        )

    widest_axes = nodes.groupBy("part").agg(
        F.array_max(F.array(*map(axis_extent, range(num_axes)))).alias("widest")
    )
    offset = F.col("point")[-F.col("widest.preference")] - F.col("widest.low")
    step = F.coalesce(
        F.floor(F.try_divide(offset, "widest.width") * (STEPS - 1)), F.lit(0)
    )
    return join_lookup(nodes, widest_axes, ["part"]).withColumn(
        "position", (step + uniform("unit", seed=level)) / STEPS
    )


def _shuffle_key() -> Column:
    return F.xxhash64("member", "group")


def _with_slots(df: DataFrame, points: DataFrame) -> DataFrame:
    """Add ``slot``: the row's index within its run, offset by the row count of the shard's preceding runs.

    ``points`` is a narrow projection of ``df``, used to compute the offsets.
    """
    preceding_rows = F.sum("count").over(
        Window.partitionBy("shard").orderBy("run")
    ) - F.col("count")
    run_offsets = (
        points.groupBy("shard", "run")
        .count()
        .select("shard", "run", preceding_rows.alias("start"))
    )
    index_in_run = (
        F.row_number().over(
            Window.partitionBy("shard", "run").orderBy(_shuffle_key(), "point")
        )
        - 1
    )
    return join_lookup(df, run_offsets, ["shard", "run"]).withColumn(
        "slot", F.col("start") + index_in_run
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Return a manifest that splits the corpus into size-balanced shards by language, source and length."""
    text = null_to_empty("text").cast("binary")
    digests = {
        "size": _text_size_bytes(),
        "text_crc32": F.crc32(text),
        "text_hash": F.xxhash64(text),
    }
    metadata = materialize(
        read_corpus(spark, data_dir).withColumns(digests).drop("text")
    )
    sharded_docs = assign_shards(
        metadata.withColumn("magnitude", F.log("size")),
        ["lang", "source", "magnitude"],
        shards=shards,
        size=F.col("size"),
        group=F.col("text_hash"),
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded_docs.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )
