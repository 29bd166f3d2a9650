import zlib
from collections import defaultdict

import numpy as np
import pytest

from chaintrail.llm.packing import (
    PackingOptions,
    assemble_sequences,
    pack_documents,
    iter_piece_lengths,
    place_pieces,
)
from chaintrail.llm.queries import TOKENIZER, harmonic_packing
from chaintrail.llm.tokenizing import Encoder
from tests.llm.support import (
    LONG_DOCUMENT,
    EDGE_CASE_DOCUMENTS,
    documents,
    library_ids,
    read_sample_documents,
    unreliable,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows


def expected_pieces(rows, options):
    for doc_id, text in rows:
        ids = np.array(library_ids(text, 2), "<u4")
        start = 0
        for length in iter_piece_lengths(len(ids), options):
            piece = {
                "doc_id": doc_id,
                "start": start,
                "length": length,
                "doc_tokens": len(ids),
            }
            yield piece | {"ids": ids[start : start + length].tobytes()}
            start += length


def group_by_sequence(pieces, capacity):
    """Group pieces by sequence in offset order, asserting they are contiguous and fit capacity."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        placed = sequences[piece.pop("sequence_id")]
        assert (
            sum(p["length"] for p in placed)
            == piece.pop("offset")
            <= capacity - piece["length"]
        )
        placed.append(piece)
    assert sorted(sequences) == list(range(len(sequences)))
    return sequences


@pytest.mark.parametrize("max_waste", [0.0, 0.05, 0.5])
def test_piece_lengths_sum_to_token_count_and_respect_max_waste(max_waste):
    for num_tokens in range(1, 1_200):
        lengths = list(iter_piece_lengths(num_tokens, PackingOptions(512, max_waste)))
        assert sum(lengths) == num_tokens
        assert all(n >= (1 - max_waste) * (512 // (512 // n)) for n in lengths)
        assert max_waste < 0.5 or len(lengths) == -(-num_tokens // 512)


def test_size_classes_have_fixed_piece_count_regardless_of_partitioning_and_skew(spark):
    def collect_placements(num_partitions):
        pieces_df = spark.range(0, 3_000, 1, num_partitions).selectExpr(
            "if(id % 3 = 0, NULL, id) AS doc_id",
            "0L AS start",
            "1 + id * 7 % 64 AS length",
        )
        return collect_rows(place_pieces(pieces_df, PackingOptions(64, lane_pieces=50)))

    baseline, partitioned = (
        group_by_sequence(collect_placements(n), 64) for n in (1, 5)
    )
    mixed = [
        s
        for s in baseline.values()
        if {64 // piece["length"] for piece in s} != {len(s)}
    ]
    assert len(mixed) < len({64 // length for length in range(1, 65)})
    assert len(baseline) == len(partitioned)


def test_packing_and_assembly_handle_edge_cases_and_task_failures(spark):
    rows = [*EDGE_CASE_DOCUMENTS, LONG_DOCUMENT]
    options = PackingOptions(capacity=1_000)
    docs = with_conflicting_columns(unreliable(documents(spark, rows)))
    packed_df = pack_documents(docs, Encoder.from_file(TOKENIZER, 2), options)
    pieces = collect_rows(packed_df)
    sequences = group_by_sequence(pieces, 1_000)
    assert_same_rows(pieces, expected_pieces(rows, options))
    for row in collect_rows(assemble_sequences(packed_df, 1_000, pad_id=7)):
        token_bytes = b"".join(
            piece["ids"] for piece in sequences.pop(row["sequence_id"])
        )
        assert row["ids"] == token_bytes + b"\x07\0\0\0" * (1_000 - sum(row["lengths"]))
    assert not sequences


def test_harmonic_packing_places_each_token_once_with_low_padding(spark, small_dir):
    pieces = collect_rows(harmonic_packing(spark, small_dir))
    sequences = group_by_sequence(pieces, 4_096)
    expected = list(expected_pieces(read_sample_documents(small_dir), PackingOptions()))
    for piece in expected:
        piece["ids_crc32"] = zlib.crc32(piece.pop("ids"))
    assert_same_rows(pieces, expected)
    assert sum(piece["length"] for piece in pieces) > 0.96 * 4_096 * len(sequences)
