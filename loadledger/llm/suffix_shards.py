"""Partition suffixes into shards and search each shard with its own log-structured suffix arrays.

Identical windows have identical anchors, so partitioning by anchor makes the shards independent. To avoid
skew, suffixes with a very frequent anchor are split into single windows and partitioned by all their bytes.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, percentile_approx

from loadledger.llm import suffix_levels
from loadledger.llm.arrays import counts_to_offsets, find_runs
from loadledger.llm.frames import Workspace
from loadledger.llm.suffix_levels import BatchRange
from loadledger.llm.suffixes import REPEAT, Suffixes, scan_texts
from loadledger.llm.tasks import Batches, map_batches, slice_batches

SUFFIXES_PER_SHARD = 300_000

# Sentinel `level` for search result rows that contain verdicts rather than suffixes.
VERDICT_SHARD = -1

SEARCH_RESULT_SCHEMA = "doc_id long, start int, count int, verdict int, places binary, text binary, level long"

# Approximate size of the runs in which suffixes are sorted, deduplicated and compressed before the shuffle.
_SUFFIXES_PER_RUN = 150_000

# If there are more shards than this, tasks search multiple shards sequentially.
_MAX_TASKS = 200_000

# Sample every Nth suffix to size the shards and batches. Their sizes do not affect the result.
_SAMPLE_STRIDE = 128

# Frequent anchors are flagged in a 2 MB bitmap. A collision is harmless: the other anchor is just split too.
_FLAG_WORDS = 1 << 18


@dataclass(frozen=True)
class _SuffixPartitioner:
    """Assigns suffixes to shards and batches. `batch_ends` holds the last doc_id of each new batch but the final one.

    Each shuffle includes only the shards where `shard % waves == wave`.
    """

    window: int
    shards: int
    frequent: Broadcast
    first_batch: int
    batch_ends: list[int]
    waves: int = 1
    wave: int = 0

    def is_frequent(self, suffixes: Suffixes) -> np.ndarray:
        bitmap_words = self.frequent.value[suffixes.anchors >> 6 & _FLAG_WORDS - 1]
        return (bitmap_words >> (suffixes.anchors & 63) & 1).astype(bool)

    def shards_of(self, suffixes: Suffixes) -> np.ndarray:
        hashes = suffixes.anchors.copy()
        frequent_indices = np.flatnonzero(self.is_frequent(suffixes))
        hashes[frequent_indices] = suffixes.take(frequent_indices).key_hashes()
        return ((hashes >> 24) % self.shards).astype(np.int64)

    def sorted_runs(self, blocks: Iterable[Suffixes]) -> Iterator[Suffixes]:
        buffer = []
        for block in blocks:
            is_frequent = self.is_frequent(block)
            if is_frequent.any():
                frequent_windows = block.single_windows(
                    block.places["count"] * is_frequent
                )
                block = Suffixes.joined(
                    [frequent_windows, block.take(np.flatnonzero(~is_frequent))]
                )
            buffer.append(
                block.take(
                    np.flatnonzero(self.shards_of(block) % self.waves == self.wave)
                )
            )
            if sum(map(len, buffer)) >= _SUFFIXES_PER_RUN:
                run = suffix_levels.sort_suffixes(Suffixes.joined(buffer))
                buffer = []
                yield run
        if sum(map(len, buffer)):
            yield suffix_levels.sort_suffixes(Suffixes.joined(buffer))

    def deal(self, level: BatchRange | None, batches: Batches) -> Batches:
        """Serialize the suffixes of new documents or a stored level, grouped by shard and batch.

        Duplicates within a run are resolved map-side and shuffled without their text. They are still routed to
        their own shard, so a retried task sends each shard equivalent output regardless of input row order.
        """
        for run in self.sorted_runs(
            _iter_suffix_blocks(self.window, level, 1, batches)
        ):
            suffix_levels.collapse_intra_document_duplicates(run)
            shard_ids = self.shards_of(run)
            new_batch_ids = self.first_batch + np.searchsorted(
                np.array(self.batch_ends, np.int64), run.places["doc_id"]
            )
            batch_ids = np.full(len(run), level.first) if level else new_batch_ids
            order = np.lexsort([batch_ids, shard_ids])
            group_starts, sizes = find_runs(shard_ids[order], batch_ids[order])
            locations, text = run.take(order).pack(counts_to_offsets(sizes))
            groups = {
                "shard": shard_ids[order[group_starts]],
                "batch": batch_ids[order[group_starts]],
                "size": sizes,
            }
            yield pa.record_batch(groups | {"places": locations, "text": text})


def _iter_suffix_blocks(
    window: int, level: BatchRange | None, stride: int, batches: Batches
) -> Iterator[Suffixes]:
    """Yield the suffixes of documents or a stored level in blocks of a few thousand."""
    for batch in slice_batches(batches, "text"):
        if level is None:
            yield from scan_texts(
                batch["doc_id"].to_numpy(), batch["text"], window, stride
            )
            continue
        suffixes, _ = Suffixes.unpack(
            window, list(zip(batch["places"].to_pylist(), batch["text"].to_pylist()))
        )
        yield from map(
            suffixes.take,
            np.array_split(
                np.arange(0, len(suffixes), stride), len(suffixes) // 4096 + 1
            ),
        )


def _sample_suffixes(
    window: int, level: BatchRange | None, batches: Batches
) -> Batches:
    for batch in batches:
        if blocks := list(
            _iter_suffix_blocks(window, level, _SAMPLE_STRIDE, iter([batch]))
        ):
            sample = Suffixes.joined(blocks)
            doc_ids = (
                pa.nulls(len(sample), pa.int64())
                if level
                else sample.places["doc_id"].copy()
            )
            yield pa.record_batch(
                {"anchor": sample.anchors.view(np.int64), "doc_id": doc_ids}
            )


def _build_partitioner(
    inputs: dict[BatchRange | None, DataFrame],
    window: int,
    batch_ids: range,
    shard_size: int,
) -> _SuffixPartitioner:
    spark = inputs[None].sparkSession
    schema = "anchor long, doc_id long"
    samples = [
        map_batches(df, partial(_sample_suffixes, window, level), schema)
        for level, df in inputs.items()
    ]
    with Workspace(spark, "census") as workspace:
        sample = workspace.keep(reduce(DataFrame.union, samples))
        quantiles = [(i + 1) / len(batch_ids) for i in range(len(batch_ids))]
        sample_size, batch_ends = sample.agg(
            count("*"), percentile_approx("doc_id", quantiles)
        ).first()
        bitmap_words = (
            sample.groupBy("anchor")
            .count()
            .filter(col("count") * _SAMPLE_STRIDE > shard_size // 4)
            .groupBy(expr(f"shiftright(anchor, 6) & {_FLAG_WORDS - 1} AS word"))
            .agg(expr("bit_or(shiftleft(1L, int(anchor & 63))) AS bits"))
            .toArrow()
        )
    frequent_bitmap = np.zeros(_FLAG_WORDS, np.uint64)
    frequent_bitmap[bitmap_words["word"].to_numpy()] = (
        bitmap_words["bits"].to_numpy().view(np.uint64)
    )
    num_shards = sample_size * _SAMPLE_STRIDE // shard_size + 1
    return _SuffixPartitioner(
        window,
        num_shards,
        spark.sparkContext.broadcast(frequent_bitmap),
        batch_ids.start,
        (batch_ends or [])[:-1],
    )


def _verdicts_to_batch(locations: np.ndarray) -> pa.RecordBatch:
    """Convert resolved locations to a record batch, merging adjacent repeats."""
    locations = locations.take(np.lexsort([locations["start"], locations["doc_id"]]))
    counts = locations["count"].astype(np.int32)
    merge_keys = np.where(locations["verdict"] == REPEAT, -1, np.arange(len(locations)))
    run_starts, _ = find_runs(
        locations["doc_id"],
        locations["start"] - counts_to_offsets(counts)[:-1],
        merge_keys,
    )
    columns = {name: locations[name][run_starts] for name in ("doc_id", "start")}
    columns |= {
        "count": np.add.reduceat(counts, run_starts, dtype=np.int32),
        "verdict": locations["verdict"][run_starts],
    }
    nulls = pa.nulls(len(run_starts), pa.binary())
    return pa.record_batch(
        columns
        | {
            "places": nulls,
            "text": nulls,
            "level": np.full(len(run_starts), VERDICT_SHARD),
        }
    )


def _level_to_batch(batch_range: BatchRange, level: Suffixes) -> pa.RecordBatch:
    locations, text = level.pack(np.array([0, len(level)]))
    columns = {"doc_id": pa.nulls(1, pa.int64())}
    columns |= dict.fromkeys(("start", "count", "verdict"), pa.nulls(1, pa.int32()))
    return pa.record_batch(
        columns | {"places": locations, "text": text, "level": [batch_range.first]}
    )


def _search_shard(
    window: int, batch_ids: range, keep_levels: bool, rows: Iterator[dict]
) -> Batches:
    stored_ranges = suffix_levels.get_level_ranges(batch_ids.start)
    levels = {}
    row = next(rows, None)
    for batch_range in [
        *stored_ranges,
        *(BatchRange(batch_id, 1) for batch_id in batch_ids),
    ]:
        suffixes, _ = Suffixes.unpack(window, [])
        while row and row["batch"] == batch_range.first:
            # Deduplicate incrementally so that memory usage scales with the number of distinct suffixes.
            groups, size = [], 0
            while (
                row and row["batch"] == batch_range.first and size < _SUFFIXES_PER_RUN
            ):
                groups.append((row["places"], row["text"]))
                size, row = size + row["size"], next(rows, None)
            incoming, resolved = Suffixes.unpack(window, groups)
            suffixes = suffix_levels.sort_suffixes(
                Suffixes.joined([suffixes, incoming])
            )
            suffixes, duplicates = suffix_levels.split_resolved_suffixes(suffixes)
            if batch_range not in stored_ranges:
                yield _verdicts_to_batch(np.concatenate([resolved, duplicates]))
        if batch_range in stored_ranges:
            levels[batch_range] = suffixes
        else:
            yield _verdicts_to_batch(
                suffix_levels.add_batch(levels, batch_range.first, suffixes)
            )
    if keep_levels:
        yield from (
            _level_to_batch(batch_range, level)
            for batch_range, level in levels.items()
            if batch_range not in stored_ranges and len(level)
        )


def _search_shards(
    window: int, batch_ids: range, keep_levels: bool, batches: Batches
) -> Batches:
    rows = (
        row for batch in slice_batches(batches, "text") for row in batch.to_pylist()
    )
    for _, shard_rows in groupby(rows, itemgetter("shard")):
        yield from _search_shard(window, batch_ids, keep_levels, shard_rows)


def find_repeated_windows(
    texts: DataFrame,
    levels: dict[BatchRange, DataFrame],
    window: int,
    shard_size: int,
    batches: int = 1,
    waves: int = 1,
    keep_levels: bool = False,
) -> Iterator[DataFrame]:
    """Add `texts` to the stored `levels` in `batches` batches by ascending doc_id, and yield each wave's results.

    Each wave reads all texts and shuffles a subset of the shards, so more `waves` take longer but use less disk.
    Rows whose `level` is `VERDICT_SHARD` identify repeated windows. With `keep_levels`, the remaining rows
    contain the new or merged levels, keyed by their first batch id.
    """
    first_batch = sum(batch_range.size for batch_range in levels)
    batch_ids = range(first_batch, first_batch + batches)
    inputs = {None: texts, **levels}
    partitioner = _build_partitioner(inputs, window, batch_ids, shard_size)
    schema = "shard long, batch long, size long, places binary, text binary"
    for wave in range(min(waves, partitioner.shards)):
        wave_partitioner, num_tasks = replace(partitioner, waves=waves, wave=wave), min(
            len(range(wave, partitioner.shards, waves)), _MAX_TASKS
        )
        packed_inputs = [
            map_batches(df, partial(wave_partitioner.deal, level), schema)
            for level, df in inputs.items()
        ]
        partitioned_df = reduce(DataFrame.union, packed_inputs).repartitionById(
            num_tasks, expr(f"int(shard div {waves})")
        )
        sorted_df = partitioned_df.sortWithinPartitions("shard", "batch")
        yield map_batches(
            sorted_df,
            partial(_search_shards, window, batch_ids, keep_levels),
            SEARCH_RESULT_SCHEMA,
        )
