"""Store token ids in raw binary shards, with constant-time lookup by document id.

A store is a directory containing:

- `shard-<n>.ids`: raw little-endian token ids, 16-bit if the vocabulary fits and 32-bit otherwise.
  Documents are sorted by ascending `doc_id` across shards.
- `index-<n>.mph`: a minimal perfect hash function for the document ids in hash partition n, plus
  one entry per id with its fingerprint, shard, offset and length. The fingerprint rejects unknown
  ids with a false positive rate of 1 in 2^32.
- `catalog`: a Parquet table of all documents and their locations.
- `manifest.json`: written last as the commit marker. A directory without it is not a valid store.

Tasks write to a temporary file and then rename it, and retries are idempotent. Writes go through
Arrow, so the file system must be one that Arrow supports.

Irregular rows are handled as described in `corpus`. Rows with a null id sort first, and rows with
the same id keep their input order. A lookup returns the first row for an id; use
`TokenStore.unkeyed` to locate the rest.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import lru_cache
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chaintrail.llm.arrays import lengths_to_bounds, chunks, mix64, find_run_bounds
from chaintrail.llm.corpus import (
    add_unique_key,
    compute_num_partitions,
    count_text_bytes,
    select_texts,
)
from chaintrail.llm.perfect_hash import PerfectHash
from chaintrail.llm.tasks import (
    MEGABYTE,
    Columns,
    split_batches_by_size,
    map_groups,
    map_partitions,
)
from chaintrail.llm.tokenizing import ENCODING_BATCH_BYTES, Encoder, pack_token_ids
from chaintrail.sources.files import Folder

MANIFEST, CATALOG = "manifest.json", "catalog"
LOCATION_SCHEMA = "doc_id long, shard long, offset long, n_tokens long"

_INDEX_ENTRY_DTYPE = np.dtype(
    [("fingerprint", "<u4"), ("shard", "<u4"), ("offset", "<i8"), ("n_tokens", "<i8")]
)
_HEADER_BYTES = 8
_TOKENS_PER_BATCH = 2**21


@dataclass(frozen=True)
class TokenStore:
    """Token store reader. `open` and `get` need no Spark session, so data loaders can use them."""

    uri: str
    # Unique version id. Prevents stale cache hits from an earlier store at the same URI.
    edition: str
    id_type: str
    index_parts: int = 0
    # Global token offset at which each shard starts.
    shard_starts: Sequence[int] = field(default=(), compare=False, repr=False)

    @classmethod
    def open(cls, uri: str) -> TokenStore:
        with _open_input_file(uri, MANIFEST) as file:
            return cls(uri, **json.loads(file.read()))

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None. Takes three reads with a cached hash function."""
        keys = np.array([doc_id])
        found_keys, entries = self._entries(int(self._parts(keys)[0]), keys)
        if not len(found_keys):
            return None
        return self._read(
            int(entries["shard"][0]), entries["offset"], entries["n_tokens"]
        )

    def catalog(self, spark: SparkSession) -> DataFrame:
        """Return the locations of all documents."""
        return spark.read.schema(LOCATION_SCHEMA).parquet(f"{self.uri}/{CATALOG}")

    def unkeyed(self, spark: SparkSession) -> DataFrame:
        """Return the locations of unindexed rows: null ids and duplicates after the first."""
        catalog_df = self.catalog(spark)
        unindexed_df = catalog_df.join(
            _deduplicate_catalog(catalog_df), ["shard", "offset"], "left_anti"
        )
        return unindexed_df.select(*catalog_df.columns)

    def locate(self, keys_df: DataFrame) -> DataFrame:
        """Look up each distinct `doc_id` in the index. Null and unknown ids are dropped."""

        def look_up_locations(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for part, batch in _split_batches_by_key(batches, "part"):
                found_keys, entries = self._entries(part, batch["doc_id"].to_numpy())
                yield {"doc_id": found_keys} | {
                    name: entries[name] for name in _INDEX_ENTRY_DTYPE.names
                }

        lookup_df = self._with_parts(
            keys_df.selectExpr("bigint(doc_id) AS doc_id").dropna().distinct()
        )
        partitioned_df = lookup_df.hint("rebalance", "part").sortWithinPartitions(
            "part"
        )
        return map_partitions(partitioned_df, look_up_locations, LOCATION_SCHEMA)

    def fetch(self, locations_df: DataFrame) -> DataFrame:
        """Read documents by location as `doc_id`, `start` (global offset), `n_tokens` and `ids`."""

        def read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for shard, batch in _split_batches_by_key(batches, "shard"):
                offsets = batch["offset"].to_numpy()
                lengths = batch["n_tokens"].to_numpy()
                for chunk in chunks(lengths, _TOKENS_PER_BATCH):
                    ids = self._read(shard, offsets[chunk], lengths[chunk])
                    yield {
                        "doc_id": batch["doc_id"][chunk],
                        "start": self.shard_starts[shard] + offsets[chunk],
                        "n_tokens": lengths[chunk],
                        "ids": pack_token_ids(ids, lengths_to_bounds(lengths[chunk])),
                    }

        # Set the partition count explicitly: location rows are far smaller than the data they read.
        offset_bucket = F.expr(f"offset DIV {_TOKENS_PER_BATCH // 64}")
        sorted_df = locations_df.repartition(
            len(self.shard_starts), "shard", offset_bucket
        )
        sorted_df = sorted_df.sortWithinPartitions("shard", "offset")
        return map_partitions(
            sorted_df,
            read_documents,
            "doc_id long, start long, n_tokens long, ids binary",
        )

    def _parts(self, keys: np.ndarray) -> np.ndarray:
        return (mix64(keys) & 0xFFFFFFFF) % self.index_parts

    def _with_parts(self, df: DataFrame) -> DataFrame:
        def add_part_column(batch: pa.RecordBatch) -> Columns:
            columns = dict(zip(batch.column_names, batch.columns, strict=True))
            return columns | {"part": self._parts(batch["doc_id"].to_numpy())}

        schema = f"{df.schema.toDDL()}, part long"
        return map_partitions(df, lambda batches: map(add_part_column, batches), schema)

    def _entries(self, part: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the keys found in an index partition, along with their entries."""
        with _open_input_file(self.uri, _index_name(part)) as file:
            size = int.from_bytes(file.read(_HEADER_BYTES), "little")
            slots = _read_perfect_hash(self, part, size).slots(keys)
            order = np.argsort(slots)[np.count_nonzero(slots < 0) :]
            offsets = _HEADER_BYTES + size + slots[order] * _INDEX_ENTRY_DTYPE.itemsize
            content = _read_ranges(
                file, offsets, np.full(len(order), _INDEX_ENTRY_DTYPE.itemsize)
            )
        keys = keys[order]
        entries = np.frombuffer(content, _INDEX_ENTRY_DTYPE)
        is_match = entries["fingerprint"] == _compute_fingerprints(keys)
        return keys[is_match], entries[is_match]

    def _read(self, shard: int, offsets: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        itemsize = np.dtype(self.id_type).itemsize
        with _open_input_file(self.uri, _shard_filename(shard)) as file:
            return np.frombuffer(
                _read_ranges(file, offsets * itemsize, lengths * itemsize), self.id_type
            )


def write_token_store(
    docs: DataFrame,
    path: str,
    encoder: Encoder,
    shard_bytes: int = 32 * MEGABYTE,
    keys_per_part: int = 100_000,
) -> TokenStore:
    """Tokenize documents into a new store, with about `shard_bytes` of input text per shard."""
    spark = docs.sparkSession
    folder = Folder(spark, path).create()
    parallelism = spark.sparkContext.defaultParallelism
    if folder.exists(CATALOG):
        raise FileExistsError(f"{path} already holds a token store, or a part of one")
    id_type = "<u2" if encoder.largest_id() < 2**16 else "<u4"
    store = TokenStore(folder.uri, uuid.uuid4().hex, id_type)

    texts_df = select_texts(add_unique_key(docs))
    num_shards = max(
        parallelism,
        compute_num_partitions(count_text_bytes(texts_df, per_row=8), shard_bytes),
    )
    sort_keys = ["doc_id", "key"]
    sorted_df = texts_df.repartitionByRange(
        num_shards, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    _write_shards(store, sorted_df, encoder).write.parquet(folder.path(CATALOG))

    catalog_df = store.catalog(spark)
    shard_stats = (
        catalog_df.groupBy("shard").agg(F.sum("n_tokens"), F.count("*")).toArrow()
    )
    shard_ids, token_counts, doc_counts = (
        column.to_numpy() for column in shard_stats.columns
    )
    shard_sizes = np.zeros(shard_ids.max(initial=0) + 1, np.int64)
    shard_sizes[shard_ids] = token_counts
    num_parts = max(
        parallelism, compute_num_partitions(doc_counts.sum(), keys_per_part)
    )
    store = replace(
        store,
        index_parts=num_parts,
        shard_starts=lengths_to_bounds(shard_sizes)[:-1].tolist(),
    )
    _write_index(store, _deduplicate_catalog(catalog_df))

    manifest = {name: value for name, value in asdict(store).items() if name != "uri"}
    folder.publish(MANIFEST, json.dumps(manifest))
    return store


def _write_shards(
    store: TokenStore, sorted_df: DataFrame, encoder: Encoder
) -> DataFrame:
    broadcast_encoder = sorted_df.sparkSession.sparkContext.broadcast(encoder)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        shard = TaskContext.get().partitionId()
        tokens_written = 0
        with _atomic_write(store.uri, _shard_filename(shard)) as file:
            for batch in split_batches_by_size(batches, ENCODING_BATCH_BYTES):
                ids, bounds = broadcast_encoder.value.encode(batch["text"])
                file.write(ids.astype(store.id_type).tobytes())
                yield {
                    "doc_id": batch["doc_id"],
                    "shard": np.full(len(batch), shard),
                    "offset": tokens_written + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                }
                tokens_written += len(ids)

    return map_partitions(sorted_df, write_shard, LOCATION_SCHEMA)


def _write_index(store: TokenStore, locations_df: DataFrame) -> None:
    def write_partition(group: pa.Table) -> Columns:
        part = group["part"][0].as_py()
        rows = group.drop_null()
        keys = rows["doc_id"].to_numpy()
        perfect_hash = PerfectHash.build(keys)
        entries = np.empty(len(keys), _INDEX_ENTRY_DTYPE)
        slots = perfect_hash.slots(keys)
        hash_bytes = perfect_hash.to_bytes()
        entries["fingerprint"][slots] = _compute_fingerprints(keys)
        for name in ("shard", "offset", "n_tokens"):
            entries[name][slots] = rows[name].to_numpy()
        with _atomic_write(store.uri, _index_name(part)) as file:
            file.write(
                len(hash_bytes).to_bytes(_HEADER_BYTES, "little")
                + hash_bytes
                + entries.tobytes()
            )
        return {"part": [part]}

    # Add a placeholder row per partition so that empty partitions also get an index file.
    all_parts_df = locations_df.sparkSession.range(store.index_parts).toDF("part")
    index_df = store._with_parts(locations_df).unionByName(
        all_parts_df, allowMissingColumns=True
    )
    map_groups(index_df, "part", write_partition, "part long").write.format(
        "noop"
    ).mode("append").save()


def _deduplicate_catalog(catalog_df: DataFrame) -> DataFrame:
    first_location = F.expr("min((shard, offset, n_tokens)) AS first")
    return (
        catalog_df.dropna()
        .groupBy("doc_id")
        .agg(first_location)
        .select("doc_id", "first.*")
    )


def _compute_fingerprints(keys: np.ndarray) -> np.ndarray:
    return mix64(keys) >> 32


@lru_cache(maxsize=1024)
def _read_perfect_hash(store: TokenStore, part: int, size: int) -> PerfectHash:
    with _open_input_file(store.uri, _index_name(part)) as file:
        return PerfectHash.from_bytes(file.read_at(size, _HEADER_BYTES))


def _split_batches_by_key(
    batches: Iterator[pa.RecordBatch], key_column: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        keys = batch[key_column].to_numpy()
        bounds = find_run_bounds(keys).tolist()
        for start, end in zip(bounds, bounds[1:]):
            yield int(keys[start]), batch[start:end]


def _read_ranges(file: pa.NativeFile, starts: np.ndarray, sizes: np.ndarray) -> bytes:
    """Read and concatenate sorted byte ranges, coalescing reads that start in the same megabyte."""
    segments = []
    ends = starts + sizes
    read_bounds = find_run_bounds(starts // MEGABYTE).tolist()
    for lo, hi in zip(read_bounds, read_bounds[1:]):
        base = int(starts[lo])
        block = file.read_at(int(ends[hi - 1]) - base, base)
        segments += [
            block[a - base : b - base] for a, b in zip(starts[lo:hi], ends[lo:])
        ]
    content = b"".join(segments)
    if len(content) != sizes.sum():
        raise OSError("a file of the token store is shorter than its index says")
    return content


def _shard_filename(shard: int) -> str:
    return f"shard-{shard:06d}.ids"


def _index_name(part: int) -> str:
    return f"index-{part:06d}.mph"


def _open_input_file(uri: str, name: str) -> pa.NativeFile:
    fs, folder = _resolve_file_system(uri)
    return fs.open_input_file(f"{folder}/{name}")


@contextmanager
def _atomic_write(uri: str, name: str) -> Iterator[pa.NativeFile]:
    fs, folder = _resolve_file_system(uri)
    temp_path = f"{folder}/_{name}.{uuid.uuid4().hex}.draft"
    with fs.open_output_stream(temp_path) as file:
        yield file
    fs.move(temp_path, f"{folder}/{name}")


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Return the file system and path for a URI. Unlike Spark, Arrow expects percent-encoding."""
    return FileSystem.from_uri(
        quote(uri, safe=":/@") if ":/" in uri else os.path.abspath(uri)
    )
