"""Mixing sources to target weights by entropy balancing (Hainmueller, 2012), using only DataFrame operations.

Among all sampling rates that meet each source's token target, entropy balancing selects those closest in relative
entropy to sampling every document once. The rates are ``min(max_copies, exp(tilt * size))``, with one tilt per source,
found by Newton's method on the convex dual. This affects as few documents as possible: a source is upsampled mostly
by repeating its long documents, and downsampled mostly by dropping them.

Rates are rounded by Pareto sampling. Each document gets ``floor(rate)`` copies and a pseudorandom priority that tends
to be lower for larger fractional parts. Documents get one extra copy in ascending priority order until the source's
target is met. The cutoff is found by radix selection on aggregated sums, so no source is ever sorted or shuffled into
a single task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadbeat.llm.columns import unique_column_name
from roadbeat.operators.iteration import iterate_until_converged
from roadbeat.sources.storage import stage

TOLERANCE = 1e-5
DIGIT_BITS = 12
PRIORITY_DIGITS = 3
# Large enough to saturate the rate of even a one-token document: the maximum rate if positive, zero if negative.
_MAX_ABS_TILT = 1000.0


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each distinct ``source`` a ``weight`` by cycling through ``pattern``, in code point order, nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.array(*(F.lit(float(value)) for value in pattern))[
        source_index % len(pattern)
    ]
    return docs.select("source").distinct().withColumn("weight", weight)


def plan_mix(
    docs: DataFrame,
    size: Column,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Add or replace the ``size``, ``source_size``, ``target``, ``rate`` and ``copies`` columns.

    The token budget, ``budget`` times the total size, is allocated according to ``weights``, a table of ``source`` and
    ``weight``. Each target is capped at ``max_copies`` times its source's size, and the excess is redistributed to the
    other sources by weight. A source's sampled token count differs from its target by at most half a document.

    Null is treated as a regular source. Sources without a positive weight and rows with a null or zero size get no
    copies. Sampling hashes ``doc_id`` and ``seed``, so reruns are deterministic. Rows with the same ID (including
    null), source and size get the same number of copies and count as one larger document.
    """
    planned_df, plan_col = _with_mix_plan(docs, size, weights, budget, max_copies, seed)
    fields = planned_df.schema[plan_col].dataType.names
    return planned_df.withColumns(
        {field: F.col(plan_col)[field] for field in fields}
    ).drop(plan_col)


def mix(
    docs: DataFrame,
    size: Column,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Replicate each row, unchanged, by the number of copies that :func:`plan_mix` assigns to it."""
    df, plan_col = _with_mix_plan(docs, size, weights, budget, max_copies, seed)
    return df.withColumn(
        plan_col, F.explode(F.array_repeat(F.lit(True), F.col(plan_col)["copies"]))
    ).drop(plan_col)


def _with_mix_plan(
    docs: DataFrame,
    size: Column,
    weights: DataFrame,
    budget: float,
    max_copies: int,
    seed: int,
) -> tuple[DataFrame, str]:
    """Add a struct column with each row's sampling plan, and return the DataFrame and that column's name."""
    if budget < 0 or max_copies < 1:
        raise ValueError(
            "The budget must not be negative, and at least one copy must be allowed."
        )
    # Wrap the source in a struct to get a null-safe join key.
    source_key = F.struct(F.col("source").cast("string").alias("name"))
    size = F.greatest(size.cast("bigint"), F.lit(0))
    uniform_hash = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 12) + 0.5
    ) / 2.0**52
    doc_sizes = stage(
        docs.select(
            source_key.alias("source"), size.alias("size"), uniform_hash.alias("draw")
        ),
        "sizes",
    )
    doc_sizes = doc_sizes.filter(F.col("size") > 0)
    cells = stage(
        doc_sizes.groupBy("source", "size").agg(F.sum("size").alias("tokens")),
        "size-cells",
    )

    weights = weights.groupBy(source_key.alias("source")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    tilts = iterate_until_converged(
        _initialize_tilts(
            _allocate_token_targets(cells, weights, budget, max_copies), max_copies
        ),
        partial(_newton_step, cells=cells, max_copies=max_copies),
    )
    plans = stage(
        tilts.join(
            _find_priority_cutoffs(doc_sizes, tilts, max_copies), "source", "left"
        ),
        "mix-plans",
    )

    plan_col = unique_column_name(docs, "plan")
    size_col = unique_column_name(docs, "plan_size")
    plan, tokens = F.col(plan_col), F.col(size_col)
    rate = F.when(
        tokens > 0, _sampling_rate(plan["tilt"], tokens, max_copies)
    ).otherwise(0.0)
    copies = F.floor(rate) + F.when(
        _sampling_priority(rate, uniform_hash) < plan["cutoff"], 1
    ).otherwise(0)
    row_plan = F.struct(
        tokens.alias("size"),
        F.coalesce(plan["source_size"], F.lit(0)).alias("source_size"),
        F.coalesce(plan["target"], F.lit(0.0)).alias("target"),
        rate.alias("rate"),
        copies.cast("int").alias("copies"),
    )
    plans = plans.select(
        F.struct("source", "source_size", "target", "tilt", "cutoff").alias(plan_col)
    )
    joined_df = docs.withColumn(size_col, size).join(
        plans, source_key == plan["source"], "left"
    )
    return joined_df.withColumn(plan_col, row_plan).drop(size_col), plan_col


def _allocate_token_targets(
    cells: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Allocate targets by water-filling: raise tokens per unit weight until uncapped sources absorb the excess."""
    totals = cells.groupBy("source").agg(
        F.sum("tokens").alias("source_size"), F.min("size").alias("smallest")
    )
    sources = stage(totals.join(weights, "source", "left"), "sources")
    weight = F.greatest(F.nanvl("weight", F.lit(0.0)), F.lit(0.0))
    capacity = max_copies * F.col("source_size")
    level = 0.0
    while True:
        is_capped = weight * level >= capacity
        remaining_budget = budget * F.sum("source_size") - F.sum(
            F.when(is_capped, capacity).otherwise(0)
        )
        next_level = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumn(
                "target", F.least(capacity, weight * level).cast("double")
            )
        level = next_level


def _initialize_tilts(sources: DataFrame, max_copies: int) -> DataFrame:
    """Initialize tilts to zero and bracket the solution. Capped and zero-target sources start at their final tilt."""
    ratio = F.col("target") / F.col("source_size")
    return sources.select(
        "source",
        "source_size",
        "target",
        F.when(ratio == 0, -_MAX_ABS_TILT)
        .when(ratio >= max_copies, _MAX_ABS_TILT)
        .otherwise(0.0)
        .alias("tilt"),
        (F.least(F.log(ratio), F.lit(0.0)) / F.col("smallest")).alias("low"),
        (math.log(max_copies) / F.col("smallest")).alias("high"),
    )


def _newton_step(tilts: DataFrame, cells: DataFrame, max_copies: int) -> DataFrame:
    """Take one Newton step per unconverged source, and compute ``owed``, the token deficit after flooring the rates.

    The dual's gradient is the expected token count minus the target, and its Hessian is diagonal. The step uses the
    log of the token count, which is nearly linear in the tilt, and falls back to bisection if it leaves the bracket.
    """
    tilt, target, size, tokens = (
        F.col(name) for name in ("tilt", "target", "size", "tokens")
    )
    rate = _sampling_rate(tilt, size, max_copies)
    source_stats = (
        cells.join(tilts, "source")
        .groupBy("source", "source_size", "target", "tilt", "low", "high")
        .agg(
            _exact_sum(tokens * rate).alias("expected"),
            _exact_sum(F.when(rate < max_copies, tokens * rate * size)).alias(
                "curvature"
            ),
            F.sum(tokens * F.floor(rate)).alias("whole"),
        )
    )
    expected = F.col("expected")
    low = F.when(expected < target, tilt).otherwise(F.col("low"))
    high = F.when(expected > target, tilt).otherwise(F.col("high"))
    newton_tilt = tilt - F.try_divide(
        expected * F.log(F.try_divide(expected, target)), F.col("curvature")
    )
    in_bracket = newton_tilt.between(low, high) & (
        F.abs(newton_tilt - tilt) < high - low
    )
    needs_update = F.abs(expected - target) > F.greatest(
        TOLERANCE * target, F.lit(0.01)
    )
    return source_stats.select(
        "source",
        "source_size",
        "target",
        F.when(~needs_update, tilt)
        .when(in_bracket, newton_tilt)
        .otherwise((low + high) / 2)
        .alias("tilt"),
        low.alias("low"),
        high.alias("high"),
        (target - F.col("whole")).alias("owed"),
        needs_update.alias("changed"),
    )


def _find_priority_cutoffs(
    doc_sizes: DataFrame, tilts: DataFrame, max_copies: int
) -> DataFrame:
    """Find each source's priority ``cutoff``, such that the documents below it best match the token deficit."""
    rate = _sampling_rate(F.col("tilt"), F.col("size"), max_copies)
    deficit = F.col("owed")
    tokens = F.col("tokens")
    preceding_tokens = (
        F.sum(tokens).over(Window.partitionBy("source").orderBy("digits")) - tokens
    )
    state = tilts.select("source", "tilt", "owed", F.lit(0).alias("prefix"))
    for digit_index in reversed(range(PRIORITY_DIGITS)):
        state = stage(
            doc_sizes.join(state, "source")
            .withColumn(
                "digits",
                F.shiftright(
                    _sampling_priority(rate, F.col("draw")), digit_index * DIGIT_BITS
                ),
            )
            .filter(F.shiftright("digits", DIGIT_BITS) == F.col("prefix"))
            .groupBy("source", "tilt", "owed", "digits")
            .agg(F.sum("size").alias("tokens"))
            .withColumn("owed", deficit - preceding_tokens)
            .filter(deficit > 0)
            .groupBy("source", "tilt")
            .agg(
                F.max("digits").alias("prefix"),
                F.min(deficit).alias("owed"),
                F.max_by(tokens, "digits").alias("last"),
            ),
            "cutoffs",
        )
    return state.select(
        "source",
        (F.col("prefix") + (2 * deficit >= F.col("last")).cast("int")).alias("cutoff"),
    )


def _sampling_rate(tilt: Column, size: Column, max_copies: int) -> Column:
    return F.least(F.exp(tilt * size), F.lit(float(max_copies)))


def _sampling_priority(rate: Column, u: Column) -> Column:
    """Return the integer Pareto sampling priority, or null if ``rate`` has no fractional part.

    The priority increases with the odds ratio of the uniform variate ``u`` to the rate's fractional part.
    """
    frac = rate - F.floor(rate)
    scale = 2 ** (DIGIT_BITS * PRIORITY_DIGITS)
    numerator = u * (1 - frac)
    return F.when(
        frac > 0,
        F.least(
            F.floor(scale * numerator / (numerator + frac * (1 - u))), F.lit(scale - 1)
        ),
    )


def _exact_sum(values: Column) -> Column:
    """Sum as decimals so that the result does not depend on row order."""
    return F.sum(values.cast("decimal(38, 9)")).cast("double")
