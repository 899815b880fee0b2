"""Mix data sources according to target weights, with an exact budget per source."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.documents import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    clean_text,
    pack_row,
    unpack_row_with_results,
    word_count,
    extract_words,
)
from ledgerloom.operators.costly import spread
from ledgerloom.operators.grouped import (
    lookup,
    with_ordered_id,
    running_sum,
    with_running_aggregates,
)
from ledgerloom.session import rows_per_slice, get_shuffle_partitions
from ledgerloom.workspace import spooled


def plan_mix(
    sized_docs: DataFrame,
    weights: DataFrame,
    budget_ratio: float = 1.5,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Add ``source_size``, the source's ``target`` and the sampled amount ``taken`` to each row.

    ``sized_docs`` must have ``doc_id``, ``source`` and ``size`` (in words or tokens). The total
    budget, ``budget_ratio`` times the sum of all sizes, is allocated to sources by their ``weight``
    in ``weights``. Each target is capped at ``max_epochs`` times the source size, and the excess is
    redistributed by weight. A source is repeated for as many full epochs as fit, then sampled in a
    random order determined by ``seed`` until its rounded target is met exactly. ``taken`` is summed
    over all epochs.

    A null source is treated as a regular source, and a null size as 0. Sources without a positive
    weight get no budget, and duplicate weight entries are summed. Every row is counted regardless
    of its id. Other columns are preserved unless an output column has the same name. Empty input
    produces empty output.

    The random keys are range-partitioned and each range is summed in its own task, so no source has
    to fit in a single task.
    """
    spark = sized_docs.sparkSession
    n_ranges = max(
        get_shuffle_partitions(spark),
        math.ceil(sized_docs.count() / rows_per_slice(spark)),
    )
    random_key = F.shiftrightunsigned(F.xxhash64("doc_id", "size", F.lit(seed)), 1)
    keyed_docs = sized_docs.select(
        _source_key(),
        F.shiftright(F.shiftright(random_key, 31) * n_ranges, 32).alias("range"),
        random_key.alias("draw"),
        F.coalesce(F.col("size").cast("bigint"), F.lit(0)).alias("size"),
        pack_row(),
    )
    range_sizes = spooled(
        keyed_docs.groupBy("source_key", "range").agg(F.sum("size").alias("size"))
    )
    range_starts = range_sizes.withColumn(
        "range_start", _preceding_size_sum(["source_key"], ["range"])
    ).drop("size")
    budgets = lookup(
        range_starts,
        _compute_source_targets(range_sizes, weights, budget_ratio, max_epochs),
        ["source_key"],
    )

    offset_in_range = _preceding_size_sum(
        ["source_key", "range"], ["draw", "row.doc_id"]
    )
    docs_with_offsets = keyed_docs.join(budgets, ["source_key", "range"])
    docs_with_offsets = docs_with_offsets.withColumn(
        "start", F.col("range_start") + offset_in_range
    )
    budget = F.round("target").cast("bigint")
    epoch_size = F.greatest("source_size", F.lit(1))
    partial_epoch_taken = F.least(
        F.greatest(budget % epoch_size - F.col("start"), F.lit(0)), "size"
    )
    taken = (
        F.call_function("div", budget, epoch_size) * F.col("size") + partial_epoch_taken
    )
    results = {
        "source_size": F.col("source_size"),
        "target": F.col("target"),
        "taken": taken,
    }
    return unpack_row_with_results(docs_with_offsets, results)


def mix_documents(
    docs: DataFrame,
    weights: DataFrame,
    budget_ratio: float = 1.5,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Build the mixed corpus, with one row per document and zero-based ``epoch`` it is sampled in.

    Sizes are measured in words; see ``plan_mix`` for details. ``size`` is the word count of the
    output ``text``, which may be truncated for a source's last document. Texts with no words are
    never sampled.
    """
    n_words = word_count(clean_text()).alias("size")
    sized_docs = spread(docs).select("doc_id", "source", n_words, pack_row())
    plan = plan_mix(sized_docs, weights, budget_ratio, max_epochs, seed).where(
        F.col("taken") > 0
    )
    epochs = F.sequence(F.lit(0), F.ceil(F.col("taken") / F.col("size")) - 1)
    size = F.least("size", F.col("taken") - F.col("epoch") * F.col("size"))
    text = clean_text("row.text")
    truncated = F.array_join(
        F.slice(
            extract_words(
                text, f"{WHITESPACE_PATTERN}*+{WORD_PATTERN}|{WHITESPACE_PATTERN}+"
            ),
            1,
            size,
        ),
        "",
    )
    results = {
        "text": F.when(size < F.col("size"), truncated).otherwise(text),
        "epoch": F.col("epoch"),
        "size": size,
    }
    return unpack_row_with_results(plan.withColumn("epoch", F.explode(epochs)), results)


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``weights`` round-robin, ordered by name with nulls last."""
    sources = with_ordered_id(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], "place"
    )
    ranked = with_running_aggregates(
        sources, [], ["place"], {"rank": running_sum(F.lit(1))}
    )
    weight = F.get(F.lit(list(weights)), (F.col("rank") % len(weights)).cast("int"))
    return ranked.select("source", weight.alias("weight"))


def _source_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("name")).alias("source_key")


def _preceding_size_sum(
    partition_cols: Sequence[str], order_cols: Sequence[str]
) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum("size").over(window), F.lit(0))


def _compute_source_targets(
    range_sizes: DataFrame, weights: DataFrame, budget_ratio: float, max_epochs: int
) -> DataFrame:
    """Allocate by water-filling: raise the size per unit weight until uncapped sources absorb the remainder."""
    weights = weights.groupBy(_source_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = spooled(
        range_sizes.groupBy("source_key")
        .agg(F.sum("size").alias("source_size"))
        .join(weights, "source_key", "left")
    )
    weight = F.greatest("weight", F.lit(0.0))
    cap = F.col("source_size") * max_epochs
    level = 0.0
    while True:
        is_capped = cap <= weight * level
        remaining_budget = F.sum("source_size") * budget_ratio - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_level = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            target = F.least(weight * level, cap).alias("target")
            return sources.select("source_key", "source_size", target)
        level = next_level
