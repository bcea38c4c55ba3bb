"""Mix sources to target weights, fitting each source's word budget by subset sum.

Each source's target is split into full epochs and a remainder. Documents are counted by exact length,
a bounded knapsack over this histogram determines how many of each length fill the remainder, and seeded
sampling selects them. Only the histogram is collected per source, never the documents: a source of ``n``
words has fewer than ``sqrt(2 n)`` distinct lengths.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.tables import (
    seeded_uniform,
    null_safe_key,
    join_lookup,
    with_global_position,
    row_key,
    materialise,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Documents with the same source and length are split by random draw into this many slices, ranked separately.
DRAW_SLICES = 4096


def document_sizes(docs: DataFrame) -> DataFrame:
    """Materialise only the ``doc_id``, ``row_key``, ``source`` and ``size`` (word count) of each row.

    Null texts have size 0.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    return materialise(docs.select("doc_id", row_key(), "source", size.alias("size")))


def cyclic_weights(sizes: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to sources sorted in code point order, nulls last."""
    sources = with_global_position(
        sizes.select("source").distinct(), F.asc_nulls_last("source")
    )
    weight = F.get(
        F.lit([float(weight) for weight in cycle]),
        (F.col("position") % len(cycle)).cast("int"),
    )
    return sources.select("source", weight.alias("weight"))


def _source_targets(
    sizes: DataFrame, weights: DataFrame, budget_share: float, max_repeats: int
) -> DataFrame:
    """Allocate the budget by weight, redistributing any excess until no source exceeds its limit."""
    source_weights = weights.groupBy(null_safe_key("source").alias("source_key")).agg(
        F.sum("weight").alias("weight")
    )
    source_sizes = sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    sources = materialise(source_sizes.join(source_weights, "source_key", "left"))
    weight = F.greatest(F.nanvl(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    limit = F.col("source_size") * float(max_repeats)

    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= limit
        remaining_budget = F.sum("source_size") * budget_share - F.sum(
            F.when(is_capped, limit).otherwise(0.0)
        )
        (next_rate,) = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()
        if next_rate is None or next_rate <= words_per_weight:
            break
        words_per_weight = next_rate
    target = F.least(weight * words_per_weight, limit)
    return sources.select("source_key", "source_size", target.alias("target"))


def _total_words(lengths: Sequence[int], counts: Sequence[int]) -> int:
    return sum(length * count for length, count in zip(lengths, counts))


def proportional_counts(
    lengths: Sequence[int], counts: Sequence[int], budget: int
) -> list[int]:
    """Allocate counts proportionally across lengths, undershooting ``budget`` by less than the maximum length."""
    total = _total_words(lengths, counts)
    selected_counts = []
    cumulative_words = 0
    selected_words = 0
    for length, count in zip(lengths, counts):
        cumulative_words += length * count
        selected_counts.append(
            min(count, (cumulative_words * budget // total - selected_words) // length)
        )
        selected_words += selected_counts[-1] * length
    return selected_counts


def knapsack_counts(
    lengths: Sequence[int], counts: Sequence[int], budget: int, seed: int
) -> list[int]:
    """Return the per-length document counts whose word total is closest to ``budget``, the lower total on ties.

    Uses binary splitting: each count becomes bundles of 1, 2, 4, ... documents, which can sum to any smaller count.
    """
    limit = 2 * budget
    bundles = []
    for index in np.random.default_rng(seed).permutation(len(lengths)).tolist():
        remaining_docs = min(counts[index], limit // lengths[index])
        bundle_size = 1
        while remaining_docs > 0:
            bundles.append((index, min(bundle_size, remaining_docs)))
            remaining_docs = remaining_docs - bundle_size
            bundle_size = 2 * bundle_size

    reachable = np.arange(limit + 1) == 0
    last_bundle = np.zeros(limit + 1, np.int32)
    for bundle_id, (index, bundle_size) in enumerate(bundles):
        if reachable[budget]:
            break
        bundle_words = bundle_size * lengths[index]
        new_sums = (
            np.flatnonzero(reachable[:-bundle_words] & ~reachable[bundle_words:])
            + bundle_words
        )
        reachable[new_sums], last_bundle[new_sums] = True, bundle_id

    sums = np.flatnonzero(reachable)
    remaining_words = int(sums[np.abs(sums - budget).argmin()])
    selected_counts = [0] * len(lengths)
    while remaining_words:
        index, bundle_size = bundles[last_bundle[remaining_words]]
        selected_counts[index] += bundle_size
        remaining_words -= bundle_size * lengths[index]
    return selected_counts


def fit_budget(
    lengths: Sequence[int],
    counts: Sequence[int],
    budget: int,
    knapsack_words: int,
    seed: int,
) -> list[int]:
    """Allocate the budget proportionally, leaving the knapsack the smallest reserve that gives the closest fit.

    The reserve starts at zero and grows exponentially until the budget is met, preserving the length distribution
    as far as possible for any source size. ``knapsack_words`` caps the reserve, and thus the knapsack table size.
    """

    def score_fit(selected_counts: Sequence[int]) -> tuple[int, int]:
        return abs(_total_words(lengths, selected_counts) - budget), _total_words(
            lengths, selected_counts
        )

    max_reserve = min(budget, knapsack_words)
    candidates = []
    for shift in range(max_reserve.bit_length(), -1, -1):
        base_counts = proportional_counts(
            lengths, counts, budget - (max_reserve >> shift)
        )
        remaining_counts = [count - base for count, base in zip(counts, base_counts)]
        extra_counts = knapsack_counts(
            lengths, remaining_counts, budget - _total_words(lengths, base_counts), seed
        )
        candidates.append(
            [base + extra for base, extra in zip(base_counts, extra_counts)]
        )
        if _total_words(lengths, candidates[-1]) == budget:
            break
    return min(candidates, key=score_fit)


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_repeats: int = 3,
    knapsack_words: int = 1 << 16,
    seed: int = 0,
) -> DataFrame:
    """Compute how many ``copies`` of each ``document_sizes`` row to include in the mix.

    The budget is ``budget_share`` of the total word count, allocated by ``weights`` (``source``, ``weight``).
    Each document is sampled at most ``max_repeats`` times. Also adds each source's ``source_size`` and
    ``target``. The result does not depend on partitioning.

    Null is treated as a regular source. Sources without a positive weight and documents without words
    get zero copies. Duplicate rows are counted separately, and ties in the random draw are broken by
    ascending ``doc_id``. Documents are never truncated. Empty input produces an empty result.
    """
    with_draw = sizes.withColumns(
        {"source_key": null_safe_key("source"), "draw": seeded_uniform(seed, "row_key")}
    )
    with_draw = with_draw.withColumn("slice", F.floor(F.col("draw") * DRAW_SLICES))
    targets = _source_targets(with_draw, weights, budget_share, max_repeats)
    target_words = F.round("target").cast("long")
    length_keys = ["source_key", "size"]
    slice_keys = ["source_key", "size", "slice"]

    def allocate_counts(table: pa.Table) -> pa.Table:
        table = table.sort_by([("size", "descending")])
        lengths = table["size"].to_pylist()
        counts = table["count"].to_pylist()
        selected_counts = fit_budget(
            lengths, counts, table["rest"][0].as_py(), knapsack_words, seed
        )
        return table.select(length_keys).append_column(
            "chosen", pa.array(selected_counts, pa.int64())
        )

    slice_counts = materialise(
        with_draw.filter("size > 0").groupBy(*slice_keys).count()
    )
    histogram = (
        slice_counts.groupBy(*length_keys)
        .agg(F.sum("count").alias("count"))
        .join(targets, "source_key")
    )
    selected_counts = (
        histogram.select(
            *length_keys, "count", (target_words % F.col("source_size")).alias("rest")
        )
        .groupBy("source_key")
        .applyInArrow(allocate_counts, "source_key string, size long, chosen long")
    )
    slice_window = Window.partitionBy(*length_keys).orderBy("slice")
    preceding_count = F.sum("count").over(slice_window) - F.col("count")
    quotas = slice_counts.join(selected_counts, length_keys).select(
        *slice_keys, (F.col("chosen") - preceding_count).alias("quota")
    )

    rank = F.row_number().over(
        Window.partitionBy(*slice_keys).orderBy("draw", "doc_id")
    )
    full_epochs = F.call_function("div", target_words, F.col("source_size"))
    copies = F.when(
        F.col("size") > 0, full_epochs + (F.col("rank") <= F.col("quota")).cast("int")
    ).otherwise(0)
    return (
        join_lookup(with_draw, targets, ["source_key"], "draw")
        .join(quotas, slice_keys, "left")
        .withColumn("rank", rank)
        .select(
            *sizes.columns, "source_size", "target", copies.cast("int").alias("copies")
        )
    )


def mixed_documents(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document according to ``plan``, numbering its copies from 1 in ``copy_no``.

    Any existing ``copy_no`` column is replaced. Rows with the same ``doc_id``, ``text`` and ``source`` are
    deduplicated into one document, and their planned copy counts are summed.
    """
    # Use a single key column so the window and the join share one shuffle of the texts.
    join_key = F.concat_ws(" ", "row_key", "doc_id", null_safe_key("source")).alias(
        "identity"
    )
    copy_counts = (
        plan.filter("copies > 0")
        .groupBy(join_key)
        .agg(F.sum("copies").cast("int").alias("copies"))
    )
    keyed_docs = docs.drop("copy_no").select(
        "doc_id", row_key(), "source", F.struct("*").alias("row")
    )
    row_number = F.row_number().over(Window.partitionBy("identity").orderBy("identity"))
    return (
        keyed_docs.select(join_key, "row")
        .withColumn("repeat", row_number)
        .filter("repeat = 1")
        .join(copy_counts, "identity")
        .select("row.*", F.explode(F.sequence(F.lit(1), "copies")).alias("copy_no"))
    )
