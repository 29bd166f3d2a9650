"""Harmonic bin packing of tokenised documents into training sequences.

A piece is in size class k if k such pieces fit into a sequence and k + 1 do not. Each full sequence
of class k holds exactly k pieces (Lee and Lee, "A Simple On-Line Bin-Packing Algorithm", 1985). A
piece's rank within its class thus determines its sequence, so workers fill sequences independently.

Plain harmonic packing can leave half a sequence empty. To reduce padding, a document that would
underfill its slot (1/k of a sequence) is split at the next smaller slot size, and the final,
partial sequences of different classes are merged where they fit together.

Edge-case rows follow the conventions in `corpus`: an empty document yields one piece containing
only the end-of-document token.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chaintrail.llm.arrays import lengths_to_bounds
from chaintrail.llm.corpus import broadcast_if_small, compute_num_partitions
from chaintrail.llm.tasks import Columns, map_texts
from chaintrail.llm.tokenizing import (
    ENCODING_BATCH_BYTES,
    TOKEN_DTYPE,
    Encoder,
    pack_token_ids,
)
from chaintrail.sources.scratch import materialize


@dataclass(frozen=True)
class PackingOptions:
    capacity: int = 4096
    # Maximum fraction of its slot that a piece may leave unused. At 0.5 or above, only documents
    # longer than a sequence are split.
    max_waste: float = 0.05
    # Average number of pieces per lane, a hash bucket used to rank each size class in parallel.
    # Lanes grow for very large corpora, so the lane count never exceeds the pieces per lane.
    lane_pieces: int = 2_000


def pack_documents(
    docs: DataFrame, encoder: Encoder, options: PackingOptions = PackingOptions()
) -> DataFrame:
    """Split documents with `split_documents` and assign them to sequences with `place_pieces`."""
    return place_pieces(split_documents(docs, encoder, options), options)


def split_documents(
    docs: DataFrame, encoder: Encoder, options: PackingOptions = PackingOptions()
) -> DataFrame:
    """Tokenise documents and split them into pieces.

    Returns one row per piece with `doc_id`, `start` (token offset in the document), `length`,
    `doc_tokens` and `ids`.
    """
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)

    def split_batch(batch: pa.RecordBatch) -> Columns:
        token_ids, doc_bounds = broadcast_encoder.value.encode(batch["text"])
        doc_sizes = np.diff(doc_bounds)
        lengths = np.array(
            [
                n
                for size in doc_sizes.tolist()
                for n in iter_piece_lengths(size, options)
            ]
        )
        piece_bounds = lengths_to_bounds(lengths)
        doc_idx = np.searchsorted(doc_bounds, piece_bounds[:-1], "right") - 1
        return {
            "doc_id": batch["doc_id"].take(doc_idx),
            "start": piece_bounds[:-1] - doc_bounds[doc_idx],
            "length": lengths,
            "doc_tokens": doc_sizes[doc_idx],
            "ids": pack_token_ids(token_ids, piece_bounds),
        }

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return map_texts(
        docs.select("doc_id", "text"), split_batch, schema, ENCODING_BATCH_BYTES
    )


def iter_piece_lengths(num_tokens: int, options: PackingOptions) -> Iterator[int]:
    """Yield the piece lengths for a document of `num_tokens` tokens.

    Splits off the largest possible full slot until the remainder fits a slot within `max_waste`.
    """
    capacity = options.capacity
    while num_tokens:
        size_class = capacity // num_tokens
        within_max_waste = (
            size_class > 0
            and size_class * num_tokens >= (1 - options.max_waste) * capacity
        )
        length = num_tokens if within_max_waste else capacity // (size_class + 1)
        yield length
        num_tokens -= length


def place_pieces(
    pieces: DataFrame, options: PackingOptions = PackingOptions()
) -> DataFrame:
    """Add a contiguous `sequence_id` and an `offset` to rows with `doc_id`, `start` and `length`.

    The layout is computed from those three columns, so any others are shuffled at most once.
    """
    keyed = materialize(
        pieces.select(
            F.struct("*").alias("piece"), F.monotonically_increasing_id().alias("key")
        )
    )
    num_pieces = keyed.count()
    pieces_per_lane = max(options.lane_pieces, math.isqrt(num_pieces))
    num_lanes = compute_num_partitions(num_pieces, pieces_per_lane)
    classified = keyed.select(
        "key", "piece.doc_id", "piece.start", "piece.length"
    ).selectExpr(
        "*",
        f"{options.capacity} DIV length AS class",
        f"pmod(xxhash64(doc_id, start), {num_lanes}) AS lane",
    )
    ranked = materialize(
        _rank_within_size_class(
            _rebalance_skewed_lanes(classified, num_lanes, pieces_per_lane)
        )
    )

    binned = ranked.withColumn("bin", F.expr("rank DIV class"))
    running_length = F.sum("length").over(
        Window.partitionBy("class", "bin").orderBy("rank")
    )
    layout = (
        binned.withColumn("reach", running_length)
        .join(F.broadcast(_plan_size_class_bins(ranked, options.capacity)), "class")
        .selectExpr(
            "key",
            "if(bin < full_bins, first_sequence + bin, last_sequence) AS sequence_id",
            "if(bin < full_bins, 0, last_offset) + reach - length AS offset",
        )
    )
    return keyed.join(layout, "key").select("piece.*", "sequence_id", "offset")


def assemble_sequences(pieces: DataFrame, capacity: int, pad_id: int = 0) -> DataFrame:
    """Concatenate pieces into one row per `sequence_id`, with padded `ids` and piece `lengths`."""
    sorted_parts = F.expr("array_sort(collect_list((offset, length, ids))) AS parts")
    concatenated_ids = F.expr(
        "aggregate(parts.ids, X'', (head, ids) -> concat(head, ids))"
    )
    padding = F.lit(np.array(pad_id, TOKEN_DTYPE).tobytes())
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_parts)
        .select(
            "sequence_id",
            F.rpad(concatenated_ids, capacity * TOKEN_DTYPE.itemsize, padding).alias(
                "ids"
            ),
            F.col("parts.length").alias("lengths"),
        )
    )


def _rebalance_skewed_lanes(
    pieces: DataFrame, num_lanes: int, pieces_per_lane: int
) -> DataFrame:
    """Rehash by row key the lanes that are skewed by a heavily duplicated or null `doc_id`."""
    skewed_lanes = (
        pieces.groupBy("lane").count().filter(F.col("count") > 4 * pieces_per_lane)
    )
    new_lane = F.expr(f"if(count IS NULL, lane, pmod(xxhash64(key), {num_lanes}))")
    flagged = pieces.join(broadcast_if_small(skewed_lanes, num_lanes), "lane", "left")
    return flagged.withColumn("lane", new_lane).drop("count")


def _rank_within_size_class(pieces: DataFrame) -> DataFrame:
    """Rank pieces per size class and lane, offset by the class's piece count in earlier lanes."""
    running_count = F.sum("count").over(Window.partitionBy("class").orderBy("lane"))
    lane_offsets = (
        pieces.groupBy("class", "lane")
        .count()
        .withColumn("before", running_count - F.col("count"))
    )
    lane_window = Window.partitionBy("class", "lane").orderBy(
        "doc_id", "start", "length", "key"
    )
    rank = (F.col("before") + F.row_number().over(lane_window) - 1).alias("rank")
    return pieces.join(lane_offsets, ["class", "lane"]).select(
        "key", "class", "length", rank
    )


def _plan_size_class_bins(ranked: DataFrame, capacity: int) -> DataFrame:
    """Assign sequence ids to each class's full bins and pack partial bins by first-fit decreasing.

    Collecting is safe: there are at most 2 * sqrt(capacity) classes, regardless of the piece count.
    """
    bin_counts = ranked.groupBy("class").agg(F.expr("count(*) DIV class AS full_bins"))
    remainder = F.expr("sum(if(rank DIV class < full_bins, 0, length)) AS rest")
    classes = (
        ranked.join(F.broadcast(bin_counts), "class")
        .groupBy(bin_counts.columns)
        .agg(remainder)
        .collect()
    )

    total_full_bins = sum(row.full_bins for row in classes)
    first_sequence = 0
    bin_loads = [0] * len(classes)
    plans = []
    for size_class, full_bins, num_tokens in sorted(
        classes, key=lambda row: (-row.rest, row["class"])
    ):
        bin_idx = next(
            i for i, load in enumerate(bin_loads) if load + num_tokens <= capacity
        )
        plans.append(
            (
                size_class,
                full_bins,
                first_sequence,
                total_full_bins + bin_idx,
                bin_loads[bin_idx],
            )
        )
        first_sequence += full_bins
        bin_loads[bin_idx] += num_tokens
    schema = "class long, full_bins long, first_sequence long, last_sequence long, last_offset long"
    return ranked.sparkSession.createDataFrame(plans, schema)
