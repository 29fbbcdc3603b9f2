"""Token store file format and I/O, shared by Spark tasks and data loaders. All numbers are little-endian.

    shard-*.ids     concatenated token ids for a range of documents, without any framing
    shard-*.keys    the corresponding doc_ids as 64-bit integers, in the same order
    index-*.mph     one hash partition of the index: the perfect hash pilots, then one slot per key
    manifest.json   the token id dtype, and the names and sizes of the other files

Each task attempt writes to a unique file name. The manifest is written last and lists only files from
the attempts that Spark accepted, so orphaned files from lost executors are never read.
"""

import json
import re
from dataclasses import asdict, dataclass, field
from functools import lru_cache
from typing import Self
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column
from pyspark.sql.functions import col, xxhash64
from xxhash import xxh64_intdigest

from loadledger.llm import perfect_hash
from loadledger.llm.arrays import mix64

MANIFEST = "manifest.json"
KEY_DTYPE = np.dtype("<i8")
SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("shard", "<i4"), ("n_tokens", "<i4")]
)

_SPARK_HASH_SEED = 42
_LOW_63_BITS_MASK = 2**63 - 1


def part_column(key: str, parts: int) -> Column:
    """Return the index partition of each key. `TokenFiles.get` computes the same value without Spark."""
    return (xxhash64(col(key).cast("long")).bitwiseAND(_LOW_63_BITS_MASK) % parts).cast(
        "int"
    )


@lru_cache(maxsize=16)
def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return a URI's filesystem and path, cached per process. Spark's `s3a` scheme maps to PyArrow's `s3`."""
    return FileSystem.from_uri(re.sub("^s3a://", "s3://", uri))


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    # mix64 is bijective, so a missing key can never produce a false positive.
    return mix64(~keys)


@dataclass
class TokenFiles:
    """A token store's location and manifest. `shards` and `parts` map file numbers, as strings, to metadata."""

    uri: str
    id_type: str
    part_count: int = 1
    shards: dict[str, dict] = field(default_factory=dict)
    parts: dict[str, dict] = field(default_factory=dict)

    @classmethod
    def open(cls, uri: str) -> Self:
        """Read the manifest of a completed store, given its URI or absolute path."""
        fs, base_dir = _resolve_filesystem(uri)
        with fs.open_input_stream(f"{base_dir}/{MANIFEST}") as manifest:
            return cls(uri, **json.loads(manifest.read()))

    def manifest(self) -> str:
        """Serialize the manifest to JSON, omitting the URI so that the store is relocatable."""
        return json.dumps(
            {name: value for name, value in asdict(self).items() if name != "uri"}
        )

    def reader(self, name: str) -> pa.NativeFile:
        """Open a file in the store for random-access reads."""
        fs, base_dir = _resolve_filesystem(self.uri)
        return fs.open_input_file(f"{base_dir}/{name}")

    def writer(self, name: str) -> pa.NativeFile:
        """Open a new file in the store for writing."""
        fs, base_dir = _resolve_filesystem(self.uri)
        return fs.open_output_stream(f"{base_dir}/{name}")

    def write_part(self, partition_id: int, places: pa.Table) -> str:
        """Write an index partition mapping `doc_id` to `shard`, `offset` and `n_tokens`, and return its file name."""
        keys = places["doc_id"].to_numpy()
        pilots = perfect_hash.find_pilots(keys)
        positions = perfect_hash.get_slots(
            keys, pilots[perfect_hash.get_buckets(keys, len(keys))], len(keys)
        )
        slots = np.zeros(len(keys), SLOT_DTYPE)
        slots["fingerprint"][positions] = _fingerprints(keys)
        for column in ("shard", "offset", "n_tokens"):
            slots[column][positions] = places[column].to_numpy()
        name = f"index-{partition_id:05}-{uuid4().hex}.mph"
        with self.writer(name) as file:
            file.write(pilots.tobytes() + slots.tobytes())
        return name

    def locate(
        self, partition_id: int, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up `keys` in one index partition and return the keys found and their slots.

        Reads only the ranges of pilots and slots that the keys span: 28 bytes for a single key.
        """
        partition = self.parts.get(str(partition_id))
        if not partition:
            return keys[:0], np.zeros(0, SLOT_DTYPE)
        num_keys = partition["keys"]
        with self.reader(partition["file"]) as file:
            pilots = _read_at_positions(
                file,
                0,
                perfect_hash.PILOT_DTYPE,
                perfect_hash.get_buckets(keys, num_keys),
            )
            slots_offset = (
                perfect_hash.bucket_count(num_keys) * perfect_hash.PILOT_DTYPE.itemsize
            )
            slots = _read_at_positions(
                file,
                slots_offset,
                SLOT_DTYPE,
                perfect_hash.get_slots(keys, pilots, num_keys),
            )
        is_found = slots["fingerprint"] == _fingerprints(keys)
        return keys[is_found], slots[is_found]

    def read_ids(self, shard: int, offset: int, count: int) -> np.ndarray:
        """Read `count` consecutive token ids from a shard, starting at token `offset`."""
        item_size = np.dtype(self.id_type).itemsize
        with self.reader(f"{self.shards[str(shard)]['file']}.ids") as file:
            return np.frombuffer(
                file.read_at(int(count) * item_size, int(offset) * item_size),
                self.id_type,
                count,
            )

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None if not found. Takes three small reads regardless of store size."""
        keys = np.array([doc_id], KEY_DTYPE)
        partition_id = (
            xxh64_intdigest(keys.tobytes(), _SPARK_HASH_SEED) & _LOW_63_BITS_MASK
        ) % self.part_count
        _, slots = self.locate(partition_id, keys)
        return (
            self.read_ids(slots["shard"][0], slots["offset"][0], slots["n_tokens"][0])
            if len(slots)
            else None
        )


def _read_at_positions(
    file: pa.NativeFile, base_offset: int, kind: np.dtype, positions: np.ndarray
) -> np.ndarray:
    first = int(positions.min())
    last = int(positions.max())
    buffer = file.read_at(
        (last - first + 1) * kind.itemsize, base_offset + first * kind.itemsize
    )
    return np.frombuffer(buffer, kind)[positions - first]
