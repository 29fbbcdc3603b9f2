"""Resample sources to target mixture weights using Pareto order sampling (Rosén, 1997).

Each source's target word count is first filled with full copies of all its documents. For the remainder,
each document gets an inclusion probability proportional to its size. Documents whose probability reaches 1
always get an extra copy. The others are ranked by the ratio of random odds to inclusion odds, and the first
n are sampled, where n is the sum of their probabilities. Random numbers are derived from hashes of the
document IDs, so results are deterministic across reruns and task retries.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    regexp_count,
    row_number,
    sequence,
    struct,
    to_json,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from loadledger.llm.frames import (
    Workspace,
    join_lookup,
    deduplicate_by_key,
    unique_column_name,
)
from loadledger.llm.words import WORD_PATTERN
from loadledger.operators.joins import broadcast_if_small
from loadledger.operators.ordered import preceding_window, with_sums_before

# The sample cutoff lies near a log odds ratio of zero and gets closer as the source grows. Ranks are binned into
# bands that also narrow near zero, so the only band that needs sorting holds about sqrt(n) of the n documents.
_BAND = "floor(16 * asinh(rank * 1e6))"


def round_robin_weights(*weights: float) -> Column:
    """Assign weights round-robin to sources sorted in code point order, nulls last."""
    return lit([float(weight) for weight in weights])[
        col("sources_before") % len(weights)
    ]


def weights_by_source(weights: Mapping[str, float], default: float = 0.0) -> Column:
    """Look up weights by source name. Unlisted and null sources get `default`."""
    weight_map = map_from_arrays(
        lit(list(weights)), lit([float(weight) for weight in weights.values()])
    )
    return coalesce(try_element_at(weight_map, col("source")), lit(float(default)))


def plan_mix(
    documents: DataFrame,
    weight: Column,
    share: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
    draws: int = 8,
) -> DataFrame:
    """Return each `doc_id` with its `size` in words, `source_size`, `target` and number of `copies`.

    The word budget, `share` times the total word count, is split across sources by `weight`. Each target is
    capped at `max_copies` times the source size, and the excess is redistributed to the other sources. For each
    source, `draws` samples of the same fixed size are drawn and the one closest to the target word count is
    used. `probability` is the chance of one extra copy on top of the full copies. `weight` may reference
    `source`, `source_size` and `sources_before` (the source's index in code point order).

    Null or empty texts have size zero and get no copies; long texts are not truncated. A null source is treated
    as its own source. Identical texts are sampled independently, and rank ties are broken by ID. Rows with a
    null ID are dropped; for duplicate IDs, the text that sorts first is used. Other columns are ignored.
    Empty input returns an empty DataFrame.
    """
    size = (
        zeroifnull(regexp_count("text", lit(WORD_PATTERN))).cast("long").alias("size")
    )
    # JSON-encode the nullable source to get a non-null join key.
    join_key = to_json(array("source")).alias("key")
    documents = deduplicate_by_key(
        documents.select("doc_id", "text", "source"), "doc_id", "text", "source"
    )
    with Workspace(documents.sparkSession, "mix") as workspace:
        doc_sizes = workspace.keep(
            documents.select("doc_id", "source", join_key, size), "sizes"
        )
        histogram = workspace.keep(
            doc_sizes.groupBy("key", "source", "size").count(), "histogram"
        )
        targets = _compute_source_targets(
            _build_source_weights(workspace, histogram, weight, max_copies), share
        )
        sources = workspace.keep(_add_sampling_rates(targets, histogram), "sources")
        probabilities = join_lookup(
            doc_sizes.drop("source"), sources, ["key"]
        ).selectExpr("*", "least(rate * size, 1) AS probability")
        cutoffs = workspace.keep(
            _select_best_cutoffs(workspace, probabilities, seed, draws), "cuts"
        )
        is_sampled = struct(_sampling_rank(seed), "doc_id") <= col("last")
        extra_copy = when(
            (col("probability") == 1) | (col("last").isNotNull() & is_sampled), 1
        ).otherwise(0)
        copies = (
            when(col("size") > 0, col("whole_copies") + extra_copy)
            .otherwise(0)
            .alias("copies")
        )
        plan = join_lookup(probabilities, cutoffs, ["key"], "left")
        return workspace.result(
            plan.select(
                "doc_id", "size", "source_size", "target", "probability", copies
            )
        )


def mix(documents: DataFrame, weight: Column, **options) -> DataFrame:
    """Replicate each document by its copy count from `plan_mix`, preserving all columns."""
    documents = deduplicate_by_key(documents, "doc_id", "text", "source")
    copies_col = unique_column_name(documents, "copies")
    plan = (
        plan_mix(documents, weight, **options)
        .filter("copies > 0")
        .select("doc_id", col("copies").alias(copies_col))
    )
    sampled = documents.join(broadcast_if_small(plan), "doc_id")
    return sampled.withColumn(copies_col, explode(sequence(lit(1), copies_col))).drop(
        copies_col
    )


def _build_source_weights(
    workspace: Workspace, histogram: DataFrame, weight: Column, max_copies: int
) -> DataFrame:
    """Materialize each source's `weight` and word capacity (`room`). There may be as many sources as documents."""
    totals = histogram.groupBy("key", "source").agg(
        expr("sum(size * count) AS source_size")
    )
    ordered = totals.orderBy(asc_nulls_last("source")).withColumn(
        "order", monotonically_increasing_id()
    )
    indexed = with_sums_before(
        workspace.keep(ordered, "order").withColumn("sources", lit(1)),
        [],
        "order",
        ["sources"],
    )
    weight = greatest(weight, lit(0.0)).alias("weight")
    capacity = (max_copies * col("source_size")).alias("room")
    return workspace.keep(
        indexed.select("key", "source_size", weight, capacity), "weights"
    )


def _solve_water_level(sources: DataFrame, share: float) -> float:
    """Compute the words per unit weight for sources below capacity, using water-filling.

    Each iteration redistributes the excess from sources that have reached capacity.
    """
    level = 0.0
    while True:
        is_capped = col("room") <= level * col("weight")
        # Sum weights as decimals for determinism: floating-point sums depend on row order.
        total_words, capped_words, remaining_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, col("room")).otherwise(0)),
            F.sum(when(~is_capped, col("weight").cast("decimal(38, 18)"))).cast(
                "double"
            ),
        ).first()
        next_level = (
            (share * total_words - capped_words) / remaining_weight
            if remaining_weight
            else level
        )
        if next_level <= level:
            return level
        level = next_level


def _compute_source_targets(sources: DataFrame, share: float) -> DataFrame:
    """Compute each source's `target` and split it into `whole_copies` and a remainder in words (`rest`)."""
    return (
        sources.withColumn(
            "target", least("room", _solve_water_level(sources, share) * col("weight"))
        )
        .withColumn(
            "whole_copies", zeroifnull(floor(try_divide("target", "source_size")))
        )
        .selectExpr(
            "key",
            "source_size",
            "target",
            "whole_copies",
            "target - whole_copies * source_size AS rest",
        )
    )


def _add_sampling_rates(targets: DataFrame, histogram: DataFrame) -> DataFrame:
    """Add `rate`, the inclusion probability per word at which a source's expected word count equals `rest`.

    Uses water-filling over each source's distinct document sizes: documents above some size are always sampled.
    """
    cumulative_window = Window.partitionBy("key").orderBy("size")
    words_in_larger_docs = col("source_size") - F.sum(expr("size * count")).over(
        cumulative_window
    )
    rate = (col("rest") - words_in_larger_docs) / F.sum(
        expr("double(size) * size * count")
    ).over(cumulative_window)
    rates = (
        histogram.filter("size > 0")
        .join(targets, "key")
        .select("key", rate.alias("rate"))
    )
    return targets.join(
        rates.groupBy("key").agg(F.max("rate").alias("rate")), "key", "left"
    ).fillna(0.0, "rate")


def _sampling_rank(seed: int) -> Column:
    """Return the Pareto sampling rank: the log ratio of random odds to inclusion odds."""
    uniform = f"(shiftrightunsigned(xxhash64({int(seed)}L, draw, doc_id), 12) + 0.5D) / {2**52}"
    return expr(
        f"ln({uniform}) - ln(1 - {uniform}) - ln(probability) + ln(1 - probability)"
    ).alias("rank")


def _select_best_cutoffs(
    workspace: Workspace, probabilities: DataFrame, seed: int, draws: int
) -> DataFrame:
    """Return the best `draw` for each sampled source, with the rank and ID of its cutoff document (`last`)."""
    candidates = probabilities.filter("probability > 0 AND probability < 1")
    ranked = (
        candidates.withColumn("draw", explode(lit(list(range(draws)))))
        .select("key", "draw", "doc_id", "size", "rate", _sampling_rank(seed))
        .withColumn("band", expr(_BAND))
    )
    draw_window = Window.partitionBy("key", "draw")
    preceding_bands = preceding_window(["key", "draw"], "band")
    sample_size = F.round(col("rate") * F.sum("words").over(draw_window))
    expected_words = col("rate") * F.sum("squares").over(draw_window)
    cutoff_bands = (
        ranked.groupBy("key", "draw", "band", "rate")
        .agg(
            expr("count(*) AS n"),
            expr("sum(size) AS words"),
            expr("sum(decimal(size) * size) AS squares"),
        )
        .withColumn(
            "places_left", sample_size - zeroifnull(F.sum("n").over(preceding_bands))
        )
        .withColumn(
            "words_left",
            expected_words - zeroifnull(F.sum("words").over(preceding_bands)),
        )
        .filter("places_left BETWEEN 1 AND n")
        .select("key", "draw", "band", "places_left", "words_left")
    )
    rank_window = draw_window.orderBy("rank", "doc_id")
    return (
        join_lookup(
            ranked, workspace.keep(cutoff_bands, "bands"), ["key", "draw", "band"]
        )
        .withColumn("miss", F.abs(F.sum("size").over(rank_window) - col("words_left")))
        .withColumn("place", row_number().over(rank_window))
        .filter("place = places_left")
        .groupBy("key")
        .agg(expr("min(struct(miss, draw, struct(rank, doc_id) AS last)) AS best"))
        .select("key", "best.draw", "best.last")
    )
