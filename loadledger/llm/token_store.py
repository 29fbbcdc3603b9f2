"""Store token ids in raw binary shards, indexed by a minimal perfect hash from doc_id to location.

`token_files` documents the format and lets a data loader fetch a single document without Spark.
"""

import os
from functools import lru_cache, partial
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, shiftright
from tokenizers import Tokenizer

from loadledger.llm.arrays import (
    to_binary_array,
    counts_to_offsets,
    concat_ranges,
    find_runs,
)
from loadledger.llm.frames import Workspace, deduplicate_by_key
from loadledger.llm.pieces import PieceEncoder, broadcast_tokenizer
from loadledger.llm.tasks import Batches, map_batches, map_groups, slice_batches
from loadledger.llm.token_files import KEY_DTYPE, MANIFEST, TokenFiles, part_column
from loadledger.sources import files

DEFAULT_TOKENIZER = "word_bpe_49k.json"
KEYS_PER_PART = 100_000

# Requested documents that start in the same 2**20-token block of a shard are fetched in a single read.
_READ_BITS = 20


def write_store(
    documents: DataFrame,
    path: str,
    end_id: int,
    tokenizer_path: str = DEFAULT_TOKENIZER,
    keys_per_part: int = KEYS_PER_PART,
) -> TokenFiles:
    """Tokenize each `text`, append `end_id`, and write the token ids to a new directory in ascending `doc_id` order.

    Each shuffle partition is streamed to one shard. The index is built in partitions of about
    `keys_per_part` keys, one per task. Token ids use two bytes if the vocabulary fits, otherwise four.

    Null or empty texts are stored as just `end_id`, and long texts are not truncated. Identical texts are
    stored once per `doc_id`. Rows with a null `doc_id` are dropped; for duplicate ids, the text that sorts
    first is kept. Other columns are ignored. Empty input produces an empty store.
    """
    spark = documents.sparkSession
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)
    max_token_id = max(
        end_id, *Tokenizer.from_str(tokenizer.value).get_vocab().values()
    )
    store = TokenFiles(
        _create_output_dir(spark, path), "<u2" if max_token_id < 2**16 else "<u4"
    )
    texts = deduplicate_by_key(
        documents.selectExpr("bigint(doc_id) AS doc_id", "text"), "doc_id", "text"
    )
    with Workspace(spark, "tokens") as workspace:
        locations = workspace.keep(
            map_batches(
                texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id"),
                partial(_write_shard, store, tokenizer, end_id),
                "doc_id long, offset long, n_tokens long, shard long, file string",
            )
        )
        shards = (
            locations.groupBy("shard", "file")
            .agg(count("*"), F.sum("n_tokens"))
            .collect()
        )
        store.part_count = (
            sum(num_keys for _, _, num_keys, _ in shards) // keys_per_part + 1
        )
        index_entries = locations.drop("file").withColumn(
            "part", part_column("doc_id", store.part_count)
        )
        partitions = map_groups(
            index_entries,
            ["part"],
            partial(_write_index_part, store),
            "part int, file string, keys long",
        ).collect()
    start = 0
    for shard, file, num_keys, num_tokens in sorted(shards):
        store.shards[str(shard)] = {
            "file": file,
            "keys": num_keys,
            "start": start,
            "tokens": num_tokens,
        }
        start += num_tokens
    store.parts = {
        str(partition_id): {"file": file, "keys": num_keys}
        for partition_id, file, num_keys in sorted(partitions)
    }
    files.write_text(spark, f"{path}/{MANIFEST}", store.manifest())
    return store


def lookup_documents(store: TokenFiles, wanted: DataFrame) -> DataFrame:
    """Look up the doc_ids in `wanted` using the index and return `doc_id`, `start`, `n_tokens` and `payload`.

    `start` is the document's global token offset, and `payload` holds its token ids as little-endian unsigned
    32-bit integers. Null and unknown doc_ids are skipped, and duplicates return a single row.
    """
    keys = wanted.selectExpr("bigint(doc_id) AS doc_id").dropna().distinct()
    keys = keys.withColumn("part", part_column("doc_id", store.part_count))
    locations = map_groups(
        keys,
        ["part"],
        partial(_locate_documents, store),
        "doc_id long, shard int, offset long, n_tokens long",
    )
    sorted_locations = locations.repartition(
        "shard", shiftright("offset", _READ_BITS)
    ).sortWithinPartitions("shard", "offset")
    return map_batches(
        sorted_locations,
        partial(_fetch_payloads, store),
        "doc_id long, start long, n_tokens long, payload binary",
    )


def read_store(spark: SparkSession, store: TokenFiles) -> DataFrame:
    """Read every document in a store, with the same schema as `lookup_documents`."""
    shards = list(store.shards.values())

    def read_keys(batches: Batches) -> Batches:
        for shard_index in chain.from_iterable(
            batch["id"].to_pylist() for batch in batches
        ):
            with store.reader(f"{shards[shard_index]['file']}.keys") as file:
                while key_bytes := file.read(KEYS_PER_PART * KEY_DTYPE.itemsize):
                    yield pa.record_batch(
                        {"doc_id": np.frombuffer(key_bytes, KEY_DTYPE)}
                    )

    return lookup_documents(
        store, map_batches(spark.range(len(shards)), read_keys, "doc_id long")
    )


def _create_output_dir(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = files.resolve(spark, path)
    if files.is_file(spark, f"{path}/{MANIFEST}"):
        raise FileExistsError(f"{path} already holds a token store")
    fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


@lru_cache(maxsize=1)
def _load_encoder(tokenizer_json: str) -> PieceEncoder:
    # Disable tokenizer parallelism, since Spark allocates one core per task.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return PieceEncoder(
        lambda pieces: [
            encoded.ids
            for encoded in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        ]
    )


def _write_shard(
    store: TokenFiles, tokenizer: Broadcast, end_id: int, batches: Batches
) -> Batches:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    shard = TaskContext.get().partitionId()
    tokens_written = 0
    name = f"shard-{shard:05}-{uuid4().hex}"
    with store.writer(f"{name}.ids") as id_file, store.writer(
        f"{name}.keys"
    ) as key_file:
        for batch in slice_batches(chain([first_batch], batches), "text"):
            token_ids = _load_encoder(tokenizer.value)(batch["text"])
            offsets = token_ids.offsets.to_numpy().astype(np.int64)
            id_file.write(
                np.insert(
                    token_ids.values.to_numpy().astype(store.id_type),
                    offsets[1:],
                    end_id,
                )
            )
            key_file.write(batch["doc_id"].to_numpy().astype(KEY_DTYPE))
            offsets += tokens_written + np.arange(len(offsets))
            tokens_written = offsets[-1]
            locations = {
                "doc_id": batch["doc_id"],
                "offset": offsets[:-1],
                "n_tokens": np.diff(offsets),
            }
            yield pa.record_batch(
                locations | {"shard": [shard] * len(batch), "file": [name] * len(batch)}
            )


def _write_index_part(store: TokenFiles, places: pa.Table) -> dict:
    partition_id = places["part"][0].as_py()
    return {
        "part": [partition_id],
        "file": [store.write_part(partition_id, places)],
        "keys": [len(places)],
    }


def _locate_documents(store: TokenFiles, wanted: pa.Table) -> dict:
    keys, slots = store.locate(wanted["part"][0].as_py(), wanted["doc_id"].to_numpy())
    return {
        "doc_id": keys,
        "shard": slots["shard"],
        "offset": slots["offset"],
        "n_tokens": slots["n_tokens"],
    }


def _fetch_payloads(store: TokenFiles, batches: Batches) -> Batches:
    for batch in batches:
        for run_start, run_length in zip(
            *find_runs(
                batch["shard"].to_numpy(), batch["offset"].to_numpy() >> _READ_BITS
            )
        ):
            locations = batch.slice(run_start, run_length)
            shard = locations["shard"][0].as_py()
            offsets = locations["offset"].to_numpy()
            lengths = locations["n_tokens"].to_numpy()
            token_ids = store.read_ids(
                shard, offsets[0], offsets[-1] + lengths[-1] - offsets[0]
            )
            if len(token_ids) > lengths.sum():
                token_ids = token_ids[concat_ranges(offsets - offsets[0], lengths)]
            payloads = to_binary_array(
                token_ids.astype("<u4").view(np.uint8), 4 * counts_to_offsets(lengths)
            ).cast(pa.binary())
            starts = offsets + store.shards[str(shard)]["start"]
            yield pa.record_batch(
                {
                    "doc_id": locations["doc_id"],
                    "start": starts,
                    "n_tokens": lengths,
                    "payload": payloads,
                }
            )
