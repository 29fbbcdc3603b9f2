"""Cross-document passage deduplication using log-structured suffix arrays.

`suffixes` selects the suffixes to index, `suffix_levels` matches and merges batches with the levels, and
`suffix_shards` distributes that work. Windows are compared byte for byte, so the result is exact.
"""

from itertools import pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, struct

from loadledger.llm.arrays import (
    to_binary_array,
    counts_to_offsets,
    concat_ranges,
    find_runs,
    get_text_buffers,
)
from loadledger.llm.frames import Workspace, deduplicate_by_key
from loadledger.llm.suffix_levels import get_level_ranges
from loadledger.llm.suffix_shards import (
    SEARCH_RESULT_SCHEMA,
    SUFFIXES_PER_SHARD,
    VERDICT_SHARD,
    find_repeated_windows,
)
from loadledger.llm.suffixes import ANCHOR_BYTES, REPEAT
from loadledger.llm.tasks import ColumnTransform, apply_transforms
from loadledger.operators.combine import union_by_name
from loadledger.sources.commits import CommitLog

MATCH_BYTES = 50

_MAX_MATCH_BYTES = 255


def remove_repeated_passages(
    documents: DataFrame,
    match_bytes: int = MATCH_BYTES,
    batches: int = 4,
    shard_size: int = SUFFIXES_PER_SHARD,
    waves: int = 2,
) -> DataFrame:
    """Remove from each `text` every substring of `match_bytes` bytes that also occurs under a smaller `doc_id`.

    Matching uses the UTF-8 bytes of the original input. Documents are indexed in `batches` batches by ascending
    id. A task indexes about `shard_size` suffixes at a time, and the suffixes are shuffled in `waves` passes,
    with only one pass on disk at a time. These three settings do not affect the result.

    Returns the input columns with the deduplicated `text`, plus `n_bytes`, `removed` (the removed spans,
    as `start` and `length` in bytes) and `kept_bytes`. The remainder of a partially removed character stays in
    `kept_bytes` but is dropped from `text`. Input columns with these names are replaced.

    Null, empty and short texts are unchanged, and long texts are searched in full. Repeats within the first
    document containing a passage are kept. Rows with a null id are dropped; for duplicate ids, the row with
    the minimum text is kept. Empty input produces empty output.
    """
    documents, texts = _validate_inputs(documents, match_bytes)
    workspace = Workspace(documents.sparkSession, "passages")
    wave_results = find_repeated_windows(
        texts, {}, match_bytes, shard_size, batches, waves
    )
    return _remove_matches(
        documents,
        union_by_name(
            workspace.keep(df, f"wave_{wave}") for wave, df in enumerate(wave_results)
        ),
        match_bytes,
    )


def deduplicate_passages(documents: DataFrame, **options) -> DataFrame:
    """Apply `remove_repeated_passages`, keeping only the input columns and dropping documents that it empties."""
    other_columns = struct("*").dropFields("text")
    deduplicated = remove_repeated_passages(
        documents.select("doc_id", "text", other_columns.alias("others")), **options
    )
    columns = (
        col("text") if name == "text" else col("others")[name].alias(name)
        for name in documents.columns
    )
    return deduplicated.filter("n_bytes = 0 OR text <> ''").select(*columns)


class SuffixIndex:
    """A suffix array index persisted in a folder, for deduplicating a corpus incrementally.

    Each batch reads all levels and writes only the one it is merged into. A batch takes effect once its commit
    record is written, so a failed batch can be retried safely. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, match_bytes: int = MATCH_BYTES):
        self.spark = spark
        self.path = path
        self.match_bytes = match_bytes
        self._log = CommitLog(spark, path)
        if (
            stored_match_bytes := self._log.newest()[1].get("match_bytes", match_bytes)
        ) != match_bytes:
            raise ValueError(
                f"{path} was built for matches of {stored_match_bytes} bytes"
            )

    def level_folders(self) -> list[str]:
        """Return the folders of the active levels, oldest first. Folders of superseded levels may be deleted."""
        return [
            f"{self.path}/{folder}"
            for folder in self._log.newest()[1].get("folders", [])
        ]

    def add(
        self, documents: DataFrame, shard_size: int = SUFFIXES_PER_SHARD
    ) -> DataFrame:
        """Index a batch and deduplicate it against itself and all earlier batches, like `remove_repeated_passages`.

        A passage is only removed if it occurs under a smaller `doc_id`, so ids should increase across batches.
        """
        batch_id, commit = self._log.newest()
        documents, texts = _validate_inputs(documents, self.match_bytes)
        levels = {
            batch_range: self._read(folder)
            .filter(col("level") == batch_range.first)
            .select("places", "text")
            for batch_range, folder in zip(
                get_level_ranges(batch_id), self.level_folders()
            )
        }
        folder = f"batch-{batch_id:08}-{uuid4().hex}"
        (search_results,) = find_repeated_windows(
            texts, levels, self.match_bytes, shard_size, keep_levels=True
        )
        search_results.write.partitionBy("level").parquet(f"{self.path}/{folder}")
        unmerged_folders = commit.get("folders", [])[
            : len(get_level_ranges(batch_id + 1)) - 1
        ]
        self._log.add(
            batch_id,
            {"match_bytes": self.match_bytes, "folders": [*unmerged_folders, folder]},
        )
        return _remove_matches(
            documents, self._read(f"{self.path}/{folder}"), self.match_bytes
        )

    def _read(self, folder: str) -> DataFrame:
        return self.spark.read.schema(SEARCH_RESULT_SCHEMA).parquet(folder)


def _validate_inputs(
    documents: DataFrame, match_bytes: int
) -> tuple[DataFrame, DataFrame]:
    if not ANCHOR_BYTES <= match_bytes <= _MAX_MATCH_BYTES:
        raise ValueError(
            f"match_bytes must be from {ANCHOR_BYTES} to {_MAX_MATCH_BYTES}"
        )
    documents = deduplicate_by_key(documents, "doc_id", "text")
    return documents, documents.selectExpr("bigint(doc_id) AS doc_id", "text")


def _remove_matches(
    documents: DataFrame, search_results: DataFrame, match_bytes: int
) -> DataFrame:
    verdicts = (
        search_results.filter(col("level") == VERDICT_SHARD)
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(collect_list(struct("start", "count", "verdict")).alias("removed"))
    )
    # Force a sort-merge join: verdicts grow with the corpus, but Spark underestimates their size
    # from the compact files and would broadcast them.
    joined = documents.drop("removed").join(verdicts.hint("merge"), "doc_id", "left")
    removal_transform = ColumnTransform(
        "text",
        "text string, n_bytes long, removed array<struct<start: long, length: long>>, kept_bytes binary",
        lambda texts: _remove_spans(
            texts.field("text"), texts.field("removed"), match_bytes
        ),
        lambda texts: pc.binary_length(texts.field("text")),
    )
    return apply_transforms(
        joined.withColumn("text", struct("text", "removed")).drop("removed"),
        removal_transform,
    )


def _build_removal_mask(
    offsets: np.ndarray, verdicts: pa.ListArray, match_bytes: int
) -> np.ndarray:
    doc_offsets = np.repeat(
        offsets[:-1], pc.list_value_length(verdicts).fill_null(0).to_numpy()
    )
    starts, counts, verdicts = (
        column.to_numpy() for column in verdicts.flatten().flatten()
    )
    is_repeat = verdicts == REPEAT
    is_reference = verdicts != REPEAT
    mask = np.zeros(offsets[-1], bool)
    mask[concat_ranges((doc_offsets + starts)[is_repeat], counts[is_repeat])] = True
    referenced_positions = concat_ranges(
        (doc_offsets + verdicts)[is_reference], counts[is_reference]
    )
    mask[concat_ranges((doc_offsets + starts)[is_reference], counts[is_reference])] = (
        mask[referenced_positions]
    )
    covered_bytes = 1
    while covered_bytes < match_bytes:
        step = min(covered_bytes, match_bytes - covered_bytes)
        mask[step:] |= mask[:-step].copy()
        covered_bytes += step
    return mask


def _remove_spans(texts: pa.Array, verdicts: pa.ListArray, match_bytes: int) -> list:
    data, offsets = get_text_buffers(texts)
    removal_mask = _build_removal_mask(offsets, verdicts, match_bytes)
    boundaries = np.union1d(find_runs(removal_mask)[0], offsets)
    starts = boundaries[:-1]
    lengths = np.diff(boundaries)
    segment_removed = removal_mask[boundaries[:-1]]
    segment_offsets = np.searchsorted(boundaries, offsets)

    relative_starts = starts - np.repeat(offsets[:-1], np.diff(segment_offsets))
    spans = pa.StructArray.from_arrays(
        [relative_starts[segment_removed], lengths[segment_removed]],
        ["start", "length"],
    )
    segments = [
        "" if is_removed else data[start:end].tobytes().decode(errors="ignore")
        for (start, end), is_removed in zip(pairwise(boundaries), segment_removed)
    ]
    deduplicated = [
        "".join(segments[start:end]) for start, end in pairwise(segment_offsets)
    ]
    return [
        pa.array(deduplicated, pa.string(), mask=np.asarray(texts.is_null())),
        np.diff(offsets),
        pa.ListArray.from_arrays(
            counts_to_offsets(segment_removed)[segment_offsets], spans
        ),
        to_binary_array(
            data[~removal_mask],
            counts_to_offsets(lengths * ~segment_removed)[segment_offsets],
        ),
    ]
