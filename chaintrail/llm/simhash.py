"""Near-duplicate clustering by exact, tiled comparison of SimHash fingerprints.

Distinct fingerprints are grouped into tiles by popcount. Hamming distances between two tiles are
computed with NumPy only if their popcounts differ by at most the maximum distance. Flipping one bit
changes the popcount by one, so this filter misses no matches. A single popcount over all 64 bits
would leave a third of all pairs as candidates. As the corpus grows, the fingerprint is therefore
split into more bit fields, whose popcount differences must sum to at most the maximum distance.
This keeps about one tile per combination of popcounts, and an equi-join pairs each tile with a
bounded number of others.

See `corpus` for how edge-case rows are handled. Texts with no words have fingerprint zero and are
matched like any other. Any number of exact duplicates collapses to a single fingerprint.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chaintrail.llm.arrays import lengths_to_bounds, reduce_segments, concat_ranges
from chaintrail.llm.corpus import add_unique_key, select_texts, exclude_keys
from chaintrail.llm.tasks import Columns, map_partitions, map_texts
from chaintrail.llm.words import LOWERCASE_TABLE, Words, encode_utf8
from chaintrail.operators.components import connected_components
from chaintrail.operators.joins import splittable_join
from chaintrail.sources.scratch import Scratch, materialize

FINGERPRINT_BITS = 64
# Caps the join fan-out: stop adding bit fields before a tile has more neighbours than this.
_MAX_NEIGHBOURS = 1_000


@dataclass(frozen=True)
class SimHashOptions:
    """SimHash settings. `tile_size` only affects cost: comparison memory is quadratic in it."""

    shingle_words: int = 3
    max_distance: int = 2
    seed: int = 42
    tile_size: int = 512


def group_near_duplicates(
    docs: DataFrame, options: SimHashOptions = SimHashOptions()
) -> DataFrame:
    """Return each document's `doc_id`, signed `fingerprint`, `component_id` and `kept` flag.

    `component_id` is the smallest id in the connected component, or null if all its ids are null.
    One row per component is kept: the one with the smallest id, or the first such row on a tie.
    """
    return _assign_components(add_unique_key(docs), options).drop("key")


def drop_near_duplicates(
    docs: DataFrame, options: SimHashOptions = SimHashOptions()
) -> DataFrame:
    """Keep one document from each near-duplicate cluster."""
    keyed_df = add_unique_key(docs)
    return exclude_keys(
        keyed_df,
        materialize(
            _assign_components(keyed_df, options).filter("NOT kept").select("key")
        ),
    )


def cluster_fingerprints(
    fingerprints_df: DataFrame, options: SimHashOptions = SimHashOptions()
) -> DataFrame:
    """Map each distinct `fingerprint` to `root`, the smallest in its cluster. Roots are omitted."""
    grid = _PopcountGrid.for_corpus(fingerprints_df.count(), options)
    with_cell_df = fingerprints_df.select(
        "fingerprint", grid.cell(F.col("fingerprint")).alias("cell")
    )
    with Scratch(fingerprints_df.sparkSession) as scratch:
        tile_count = F.ceil(F.count("*") / options.tile_size).alias("tiles")
        cells_df = scratch.save(with_cell_df.groupBy("cell").agg(tile_count))
        tiles_df = scratch.save(
            splittable_join(with_cell_df, cells_df, ["cell"])
            .groupBy("cell", F.expr("pmod(xxhash64(fingerprint), tiles) AS tile"))
            .agg(F.collect_list("fingerprint").alias("members"))
        )
        probes_df = (
            tiles_df.withColumn("step", F.explode(F.lit(grid.steps())))
            .selectExpr(
                "cell + step AS cell", "if(step = 0, tile, 0) AS first", "members"
            )
            .join(cells_df, "cell")
            .selectExpr(
                "cell",
                "explode(sequence(first, tiles - 1)) AS tile",
                "members AS guests",
            )
        )
        tile_pairs_df = probes_df.join(tiles_df, ["cell", "tile"]).select(
            "guests", "members"
        )
        edges_df = map_partitions(
            tile_pairs_df,
            lambda batches: _compare_tiles(batches, options.max_distance),
            "node long, root long",
        )
        return connected_components(edges_df).withColumnRenamed("node", "fingerprint")


def _assign_components(keyed_df: DataFrame, options: SimHashOptions) -> DataFrame:
    def fingerprint_batch(batch: pa.RecordBatch) -> Columns:
        fingerprints = _compute_fingerprints(encode_utf8(batch["text"]), options)
        return {
            "key": batch["key"],
            "doc_id": batch["doc_id"],
            "fingerprint": fingerprints,
        }

    schema = "key long, doc_id long, fingerprint long"
    documents_df = materialize(
        map_texts(select_texts(keyed_df), fingerprint_batch, schema)
    )
    first_doc = F.expr("min(struct(doc_id IS NULL AS unnamed, doc_id, key)) AS first")
    fingerprints_df = materialize(documents_df.groupBy("fingerprint").agg(first_doc))
    clustered_df = fingerprints_df.join(
        cluster_fingerprints(fingerprints_df, options), "fingerprint", "left"
    )
    clustered_df = clustered_df.withColumn("root", F.coalesce("root", "fingerprint"))
    representatives_df = clustered_df.groupBy("root").agg(
        F.min("first").alias("leader")
    )
    lookup_df = splittable_join(clustered_df, representatives_df, ["root"]).select(
        "fingerprint", "leader"
    )
    return splittable_join(documents_df, lookup_df, ["fingerprint"]).selectExpr(
        "key",
        "doc_id",
        "fingerprint",
        "leader.doc_id AS component_id",
        "key = leader.key AS kept",
    )


def _compute_fingerprints(texts: list[bytes], options: SimHashOptions) -> np.ndarray:
    """Return the bitwise majority of each text's shingle hashes.

    A text shorter than the shingle size is treated as a single shingle.
    """
    words = Words.split(texts, LOWERCASE_TABLE).single_spaced()
    widths = np.minimum(words.counts, options.shingle_words)
    shingle_counts = np.where(widths > 0, words.counts - widths + 1, 0)
    shingles = words.phrases(
        concat_ranges(words.bounds[:-1], shingle_counts),
        np.repeat(widths, shingle_counts),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(options.seed)), np.uint64
    )
    fingerprints = np.zeros(len(texts), np.uint64)
    bounds = lengths_to_bounds(shingle_counts)
    for bit in range(FINGERPRINT_BITS):
        votes = reduce_segments(np.add, (hashes >> bit) & 1, bounds, np.uint64)
        fingerprints |= (2 * votes > shingle_counts).astype(np.uint64) << bit
    return fingerprints.view(np.int64)


@dataclass(frozen=True)
class _PopcountGrid:
    """Groups fingerprints into cells by per-field popcount. A cell id has one digit per field."""

    fields: int
    radius: int

    @classmethod
    def for_corpus(
        cls, num_fingerprints: int, options: SimHashOptions
    ) -> _PopcountGrid:
        """Return the coarsest grid where a random fingerprint's expected cell size fits a tile."""
        grid = cls(1, options.max_distance)
        while num_fingerprints * grid.chance_of_same_cell() > options.tile_size:
            finer_grid = cls(grid.fields + 1, grid.radius)
            if (
                finer_grid.base**finer_grid.fields >= 2**62
                or len(finer_grid.steps()) > _MAX_NEIGHBOURS
            ):
                break
            grid = finer_grid
        return grid

    @property
    def base(self) -> int:
        """Cell id radix, large enough that an out-of-range popcount cannot alias another cell."""
        return math.ceil(FINGERPRINT_BITS / self.fields) + 2 * self.radius + 1

    @property
    def masks(self) -> list[int]:
        return [
            sum(1 << bit for bit in range(i, FINGERPRINT_BITS, self.fields))
            for i in range(self.fields)
        ]

    def chance_of_same_cell(self) -> float:
        widths = (mask.bit_count() for mask in self.masks)
        return math.prod(math.comb(2 * width, width) / 4**width for width in widths)

    def cell(self, fingerprint: Column) -> Column:
        signed_masks = np.array(self.masks, np.uint64).view(np.int64).tolist()
        popcounts = (
            F.bit_count(fingerprint.bitwiseAND(mask)).cast("long")
            for mask in signed_masks
        )
        return sum(
            popcount * self.base**digit for digit, popcount in enumerate(popcounts)
        )

    def steps(self) -> list[int]:
        """Return the non-negative id offsets to cells within the radius, including zero."""
        states = {(0, self.radius)}
        for digit in range(self.fields):
            states = {
                (offset + delta * self.base**digit, remaining - abs(delta))
                for offset, remaining in states
                for delta in range(-remaining, remaining + 1)
            }
        return sorted({offset for offset, _ in states if offset >= 0})


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[Columns]:
    for batch in batches:
        for pair in zip(batch["guests"], batch["members"], strict=True):
            left, right = (tile.values.to_numpy() for tile in pair)
            distances = np.bitwise_count(
                left.view(np.uint64)[:, None] ^ right.view(np.uint64)
            )
            left_indices, right_indices = np.divmod(
                np.flatnonzero(distances <= max_distance), len(right)
            )
            if len(left_indices):
                yield _build_spanning_forest(left[left_indices], right[right_indices])


def _build_spanning_forest(src: np.ndarray, dst: np.ndarray) -> Columns:
    """Reduce the edges to at most one per fingerprint, preserving the connected components."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = node_indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, node_indices, np.tile(roots[endpoints].min(axis=0), 2))
        roots = roots[roots]
    is_non_root = nodes != nodes[roots]
    return {"node": nodes[is_non_root], "root": nodes[roots][is_non_root]}
