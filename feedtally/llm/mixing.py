"""Mix sources to target weights using entropy balancing, with built-in functions only.

Entropy balancing (Hainmueller, 2012) finds the document sampling rates that meet the word count targets while
minimizing relative entropy from the original corpus. The rates have the form
``exp(source multiplier + constrained group multiplier)``. The multipliers maximize a concave dual whose gradient is
each target's residual in words.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtally.llm.cuts import is_before_cutoff, find_weighted_cutoffs
from feedtally.llm.expressions import pack_rows, uniform, unpack_rows, word_count
from feedtally.llm.tables import read_corpus
from feedtally.operators.skew import join_lookup, with_scans, sum_before
from feedtally.workspace import materialize

# The largest groups each get a multiplier and the rest share one. This bounds the size of the dense Newton system.
MAX_CONSTRAINED_GROUPS = 15

# Group targets are soft constraints, relaxed by this much per unit of multiplier. Source targets are hard constraints.
CONSTRAINT_SLACK = 0.02

# Step count and step size limits for the group multipliers. Source multipliers keep iterating until they converge.
MAX_CONSTRAINT_STEPS = 20
MAX_STEP_SIZE = 1.0

# Relative convergence tolerances for the source and group targets.
SOURCE_TOLERANCE = 1e-6
CONSTRAINT_TOLERANCE = 1e-3


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: int = 3,
    hold: str | None = None,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add per-document ``size``, ``rate`` and ``copies``, and per-source ``source_size`` and ``target``.

    Args:
        docs: rows with ``doc_id`` and ``source``. Null is treated as a regular source.
        weights: ``source`` and ``weight``. Sources with a missing or non-positive weight are excluded.
        budget: the size of the mix, as a multiple of the corpus size.
        max_copies: the maximum copies per document. A source's shortfall is redistributed to the others by weight.
        hold: a column, such as language, whose group proportions are preserved as far as the source targets allow.
        size: the document size expression; defaults to the word count of ``text``. Null counts as 0.
        seed: the random seed that determines which documents are rounded up.

    ``copies`` is ``rate`` rounded down or up, so that each source is within half a document of its target.
    Documents of size 0 get no copies. Rows with the same id, source and group are rounded together as one document.
    Empty input returns an empty plan. Only sizes are aggregated, so a skewed source adds no extra cost.
    """
    packed = pack_rows(
        docs,
        part=_source_key(),
        held=F.col(hold).cast("string") if hold else F.lit(None).cast("string"),
        size=F.greatest(word_count("text") if size is None else size, F.lit(0)).cast(
            "bigint"
        ),
        draw=uniform("doc_id", seed=seed),
    )
    sizes = materialize(packed.drop("row"))
    group_index, num_groups = _index_constrained_groups(sizes)
    group_sizes = F.array(
        *(
            F.sum(F.when(group_index == k, F.col("size")).otherwise(0))
            for k in range(num_groups)
        )
    )
    sources = sizes.groupBy("part").agg(
        F.sum("size").alias("source_size"), group_sizes.alias("group_sizes")
    )
    sources, multipliers = _solve_multipliers(
        _allocate_budget(sources, weights, budget, max_copies), num_groups, max_copies
    )

    def with_rates(df: DataFrame) -> DataFrame:
        joined = join_lookup(
            df, sources.select("part", "source_size", "target", "scale"), ["part"]
        )
        rate = F.least(
            F.col("scale") * _exp_array(multipliers)[group_index],
            F.lit(float(max_copies)),
        )
        return _with_rounding_order(joined.withColumn("rate", F.round(rate, 9)))

    needs_rounding = (F.col("size") > 0) & (F.col("fraction") > 0)
    cutoff_columns = {
        "weight": F.col("size"),
        "wanted": F.col("size") * F.col("fraction"),
    }
    cutoffs = find_weighted_cutoffs(
        with_rates(sizes).filter(needs_rounding).withColumns(cutoff_columns)
    )
    rounded_up = F.when(needs_rounding & is_before_cutoff(), 1).otherwise(0)
    copies = (
        F.when(F.col("size") > 0, F.floor("rate") + rounded_up).otherwise(0).cast("int")
    )
    plan = join_lookup(with_rates(packed), cutoffs, ["part"], "left").withColumn(
        "copies", copies
    )
    return unpack_rows(plan, "size", "source_size", "target", "rate", "copies")


def explode_copies(plan: DataFrame) -> DataFrame:
    """Repeat each row of :func:`plan_mix` ``copies`` times, adding a zero-based ``copy`` index."""
    return plan.withColumn(
        "copy",
        F.explode(
            F.when(F.col("copies") > 0, F.sequence(F.lit(0), F.col("copies") - 1))
        ),
    )


def assign_round_robin_weights(
    docs: DataFrame, weights: Sequence[float] = (1.0, 2.0, 3.0)
) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, sorted by code point with null last."""
    sources = (
        docs.select("source")
        .distinct()
        .withColumns({"all": F.lit(0), "unnamed": F.col("source").isNull()})
    )
    ranked = with_scans(
        sources, ["all"], ["unnamed", "source"], earlier=sum_before(F.lit(1))
    )
    return ranked.select(
        "source",
        F.lit(list(weights))[F.coalesce("earlier", F.lit(0)) % len(weights)].alias(
            "weight"
        ),
    )


def _source_key() -> Column:
    """Build a non-null join key from ``source`` so that null sources also match."""
    return F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))


def _index_constrained_groups(sizes: DataFrame) -> tuple[Column, int]:
    """Return the group index expression and the number of indices. Null and small groups share index 0."""
    totals = (
        sizes.filter(F.col("held").isNotNull())
        .groupBy("held")
        .agg(F.sum("size").alias("size"))
    )
    largest_groups = [
        row.held
        for row in totals.orderBy(F.desc("size"), "held").take(MAX_CONSTRAINED_GROUPS)
    ]
    group_index = F.array_position(
        F.lit(largest_groups).cast("array<string>"), F.col("held")
    )
    return F.coalesce(group_index, F.lit(0)).cast("int"), len(largest_groups) + 1


def _allocate_budget(
    sources: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Allocate the budget by weighted water-filling, capping each source's ``target`` at its capacity."""
    source_weights = weights.groupBy(_source_key().alias("part")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    weighted = materialize(
        sources.join(source_weights, "part", "left").withColumn(
            "weight", F.greatest("weight", F.lit(0.0))
        )
    )
    capacity = (F.col("source_size") * max_copies).cast("double")
    level = 0.0
    while True:
        is_saturated = F.col("weight") * level >= capacity
        remaining_budget = F.sum("source_size") * budget - F.sum(
            F.when(is_saturated, capacity).otherwise(0.0)
        )
        (next_level,) = weighted.agg(
            F.try_divide(
                remaining_budget, F.sum(F.when(~is_saturated, F.col("weight")))
            )
        ).first()
        if next_level is None or next_level <= level * (1 + 1e-12):
            return weighted.withColumn(
                "target", F.least(F.col("weight") * level, capacity)
            )
        level = next_level


def _solve_multipliers(
    sources: DataFrame, num_groups: int, max_copies: int
) -> tuple[DataFrame, np.ndarray]:
    """Solve the dual with Newton's method. Return the sources with ``scale``, and the group multipliers.

    ``scale`` is the exponential of a source's multiplier. The source block of the Hessian is diagonal, so each source's
    unknown is eliminated within its own row. One aggregation sums the resulting Schur complement, and only that small
    system is solved on the driver, so this scales to any number of sources.
    """
    totals = sources.agg(
        F.sum("target"), *(F.sum(F.col("group_sizes")[k]) for k in range(num_groups))
    ).first()
    mix_size, *group_sizes = (total or 0.0 for total in totals)
    group_targets = mix_size * np.array(group_sizes) / max(sum(group_sizes), 1)
    state = sources.withColumn("scale", F.lit(1.0))
    multipliers = np.zeros(num_groups)
    for iteration in count():
        terms = _compute_dual_terms(state, multipliers, max_copies)
        source_error, sampled, correction, hessian = _build_reduced_system(
            terms, num_groups
        )
        relaxed_targets = group_targets * np.exp(-CONSTRAINT_SLACK * multipliers)
        step = np.zeros(num_groups)
        if iteration < MAX_CONSTRAINT_STEPS and np.any(
            np.abs(relaxed_targets - sampled) > CONSTRAINT_TOLERANCE * group_targets
        ):
            system = hessian + np.diag(CONSTRAINT_SLACK * relaxed_targets)
            step = np.linalg.lstsq(system, relaxed_targets - sampled - correction)[0]
            step /= max(1.0, np.abs(step).max() / MAX_STEP_SIZE)
        elif source_error <= SOURCE_TOLERANCE:
            return state, multipliers
        elif iteration > MAX_CONSTRAINT_STEPS + num_groups + 2:
            raise ArithmeticError(
                f"a source still misses its target by {source_error:.2%}"
            )
        multipliers = multipliers + step
        state = materialize(
            terms.withColumn(
                "scale", _next_scale(step, multipliers, max_copies)
            ).select(*state.columns)
        )


def _compute_dual_terms(
    state: DataFrame, multipliers: np.ndarray, max_copies: int
) -> DataFrame:
    """Add each source's sampled (``taken``) and uncapped (``free``) words by group, gradient ``gap`` and ``slope``."""
    rates = F.transform(
        _exp_array(multipliers),
        lambda factor: F.least(factor * F.col("scale"), F.lit(float(max_copies))),
    )
    sampled = F.zip_with("group_sizes", rates, lambda size, rate: size * rate)
    uncapped = F.zip_with(
        "group_sizes",
        rates,
        lambda size, rate: F.when(rate < max_copies, size * rate).otherwise(0.0),
    )
    derivatives = {
        "gap": F.col("target") - _array_sum(F.col("taken")),
        "slope": _array_sum(F.col("free")),
    }
    return state.withColumns({"taken": sampled, "free": uncapped}).withColumns(
        derivatives
    )


def _build_reduced_system(
    terms: DataFrame, num_groups: int
) -> tuple[float, np.ndarray, np.ndarray, np.ndarray]:
    """Return the max relative source error, per-group sampled words and source-step corrections, and the Hessian."""
    exploded = terms.select("*", F.posexplode("free").alias("k", "own"))
    share = F.coalesce(F.try_divide("own", "slope"), F.lit(0.0))
    group_stats = exploded.groupBy("k").agg(
        F.max(F.abs("gap") / F.greatest("target", F.lit(1.0))),
        F.sum(F.col("taken")[F.col("k")]),
        F.sum(share * F.col("gap")),
        F.sum("own"),
        *(F.sum(share * F.col("free")[j]) for j in range(num_groups)),
    )
    stats = np.zeros((num_groups, 4 + num_groups))
    for k, *values in group_stats.collect():
        stats[k] = values
    return (
        stats[:, 0].max(),
        stats[:, 1],
        stats[:, 2],
        np.diag(stats[:, 3]) - stats[:, 4:],
    )


def _next_scale(step: np.ndarray, multipliers: np.ndarray, max_copies: int) -> Column:
    """Apply a source's Newton step given the group ``step``, clamped between its uncapped and fully capped scales."""
    group_effect = _array_sum(
        F.zip_with(
            "free", F.lit(step.tolist()), lambda uncapped, delta: uncapped * delta
        )
    )
    newton_scale = (
        F.col("scale")
        * (1 + F.try_divide("gap", "slope"))
        * F.exp(-F.try_divide(group_effect, "slope"))
    )
    weighted_size = _array_sum(
        F.zip_with(
            "group_sizes", _exp_array(multipliers), lambda size, factor: size * factor
        )
    )
    min_scale = F.try_divide("target", weighted_size)
    max_scale = F.lit(2.0 * max_copies * float(np.exp(-multipliers.min())))
    is_saturated = F.col("target") >= F.col("source_size") * max_copies
    return F.when(is_saturated, max_scale).otherwise(
        F.least(F.greatest(newton_scale, min_scale), max_scale)
    )


def _with_rounding_order(df: DataFrame) -> DataFrame:
    """Add a Pareto sampling (Rosen, 1997) sort key, so each document is rounded up with probability ``fraction``."""
    draw, fraction = F.col("draw"), F.col("fraction")
    position = draw * (1 - fraction) / (draw * (1 - fraction) + fraction * (1 - draw))
    return df.withColumn("fraction", F.col("rate") - F.floor("rate")).withColumn(
        "position", position
    )


def _exp_array(multipliers: np.ndarray) -> Column:
    return F.lit(np.exp(multipliers).tolist())


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the words each document contributes to a corpus-sized mix that preserves language proportions."""
    docs = read_corpus(spark, data_dir)
    doc_sizes = materialize(
        docs.select("doc_id", "source", "lang", word_count("text").alias("size"))
    )
    plan = plan_mix(
        doc_sizes,
        assign_round_robin_weights(doc_sizes),
        hold="lang",
        size=F.col("size"),
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )
