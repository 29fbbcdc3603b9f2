"""Prefix filtering (Chaudhuri et al., 2006) for texts that are already grouped into duplicate classes.

With shingles ordered by global frequency, two similar texts must overlap in their prefixes (their rarest few
shingles). A shingle that occurs in only one class cannot link classes, so a text with many such shingles has
an empty prefix.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, row_number

from loadledger.llm.arrays import concat_ranges
from loadledger.llm.frames import Workspace
from loadledger.llm.order_minhash import OrderMinHash, label_occurrences
from loadledger.llm.tasks import Batches, map_batches, map_groups, slice_batches
from loadledger.operators.joins import broadcast_if_small

# Number of most frequent shingles sent to every task. The rest are ranked by a join, which gives the same result.
COMMONEST_SHINGLES = 50_000

SHINGLES_PER_TASK = 1_000_000

_SHINGLE_COUNT_COLUMNS = ["shingle", "frequency", "least_class", "greatest_class"]


def prefixes(
    workspace: Workspace, texts: DataFrame, minhash: OrderMinHash
) -> DataFrame:
    """Return one row per prefix `shingle` of each text, along with the text's `length`.

    `texts` must be materialized and have `doc_id`, `class_id` and `words`. `left` counts the text's shingles
    from the current one onward in frequency order, which is an upper bound on the remaining matches.
    """
    shared_shingles = workspace.keep(_find_shared_shingles(texts, minhash), "shingles")
    frequency_order = [desc("frequency"), "shingle"]
    top_shingles = (
        shared_shingles.orderBy(frequency_order)
        .limit(COMMONEST_SHINGLES)
        .toArrow()["shingle"]
        .combine_chunks()
    )
    rank = row_number().over(Window.partitionBy("doc_id").orderBy(frequency_order))
    ranked = _find_prefix_candidates(texts, minhash, top_shingles).join(
        broadcast_if_small(shared_shingles), "shingle"
    )
    ranked = ranked.withColumn("left", col("skipped") + rank).drop(
        "frequency", "skipped"
    )
    return workspace.keep(
        ranked.filter(minhash.can_reach(col("left"), col("length"))), "prefixes"
    )


def _extract_shingles(
    batch: pa.RecordBatch, minhash: OrderMinHash
) -> tuple[np.ndarray, np.ndarray]:
    """Return the batch's occurrence-labelled shingles as a flat array, and the shingle count of each text."""
    shingles_per_text = [
        label_occurrences(minhash.shingles(words))
        for words in batch["words"].to_pylist()
    ]
    return np.concatenate(shingles_per_text).view(np.int64), np.array(
        list(map(len, shingles_per_text))
    )


def _merge_shingle_counts(partial_counts: pa.Table) -> pa.Table:
    totals = partial_counts.group_by("shingle", use_threads=False).aggregate(
        list(zip(_SHINGLE_COUNT_COLUMNS[1:], ("sum", "min", "max")))
    )
    return totals.rename_columns(_SHINGLE_COUNT_COLUMNS)


def _find_shared_shingles(texts: DataFrame, minhash: OrderMinHash) -> DataFrame:
    """Return each `shingle` that occurs in multiple classes, with its `frequency`.

    Most shingles occur in only one class. Tasks pre-aggregate their counts and shuffle them as arrays, one set
    per hash partition.
    """
    num_partitions = (
        texts.selectExpr("sum(length(words) div 4)").first()[0] or 0
    ) // SHINGLES_PER_TASK + 1

    def count_shingles(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "words"):
            shingles, lengths = _extract_shingles(batch, minhash)
            class_ids = np.repeat(batch["class_id"].to_numpy(), lengths)
            totals = _merge_shingle_counts(
                pa.table(
                    [shingles, np.ones_like(shingles), class_ids, class_ids],
                    _SHINGLE_COUNT_COLUMNS,
                )
            )
            partitioned = totals.append_column(
                "share", [totals["shingle"].to_numpy() % num_partitions]
            )
            packed_counts = partitioned.group_by("share", use_threads=False).aggregate(
                [(name, "list") for name in _SHINGLE_COUNT_COLUMNS]
            )
            yield from packed_counts.rename_columns(
                ["share", *_SHINGLE_COUNT_COLUMNS]
            ).to_batches()

    def select_shared_shingles(packed_counts: pa.Table) -> dict:
        totals = _merge_shingle_counts(
            pa.table(
                {
                    name: pc.list_flatten(packed_counts[name])
                    for name in _SHINGLE_COUNT_COLUMNS
                }
            )
        )
        totals = totals.filter(pc.less(totals["least_class"], totals["greatest_class"]))
        return {"shingle": totals["shingle"], "frequency": totals["frequency"]}

    schema = ", ".join(
        ["share long", *(f"{name} array<long>" for name in _SHINGLE_COUNT_COLUMNS)]
    )
    return map_groups(
        map_batches(texts, count_shingles, schema),
        ["share"],
        select_shared_shingles,
        "shingle long, frequency long",
    )


def _find_prefix_candidates(
    texts: DataFrame, minhash: OrderMinHash, top_shingles: pa.Array
) -> DataFrame:
    """Return each text's candidate prefix shingles, pruned using the most frequent shared shingles.

    `top_shingles` are the hot keys. Those that fall outside the prefix are dropped and only counted in `skipped`.
    """
    may_be_truncated = len(top_shingles) == COMMONEST_SHINGLES

    def emit_candidates(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "words"):
            shingles, lengths = _extract_shingles(batch, minhash)
            row_indices = np.repeat(np.arange(len(batch)), lengths)
            ranks = (
                pc.index_in(shingles, top_shingles)
                .fill_null(len(top_shingles))
                .to_numpy()
            )
            is_frequent = ranks < len(top_shingles)
            skip_counts = np.minimum(
                np.bincount(row_indices[is_frequent], minlength=len(batch)),
                minhash.matches_needed(lengths) - 1,
            )
            candidate_indices = np.lexsort([ranks, row_indices])[
                concat_ranges(0, lengths) >= skip_counts[row_indices]
            ]
            candidate_indices = candidate_indices[
                is_frequent[candidate_indices] | may_be_truncated
            ]
            doc_columns = {
                "doc_id": batch["doc_id"],
                "class_id": batch["class_id"],
                "length": lengths,
                "skipped": skip_counts,
            }
            yield pa.record_batch(doc_columns).take(
                row_indices[candidate_indices]
            ).append_column("shingle", shingles[candidate_indices])

    return map_batches(
        texts,
        emit_candidates,
        "doc_id long, class_id long, length long, skipped long, shingle long",
    )
