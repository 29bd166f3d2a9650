from random import Random

import numpy as np
import pytest
import xxhash

from chaintrail.llm.queries import simhash_dedup
from chaintrail.llm.simhash import (
    SimHashOptions,
    drop_near_duplicates,
    group_near_duplicates,
    cluster_fingerprints,
)
from tests.llm.support import (
    LONG_DOCUMENT,
    EDGE_CASE_DOCUMENTS,
    documents,
    lower_ascii,
    read_sample_documents,
    build_ngrams,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_rows, collect_sorted_values


def fingerprint(text):
    words = split_words(lower_ascii(text))
    shingles = build_ngrams(words, min(3, len(words))) if words else []
    hashes = np.array(
        [xxhash.xxh64(" ".join(s), seed=42).intdigest() for s in shingles], "u8"
    )
    bit_counts = {1 << bit: np.count_nonzero(hashes & 1 << bit) for bit in range(64)}
    return sum(bit for bit, count in bit_counts.items() if 2 * count > len(hashes))


def find_connected_components(fingerprints, max_distance):
    components = {}
    for value in set(fingerprints):
        adjacent = (
            components[other]
            for other in components
            if ((value ^ other) % 2**64).bit_count() <= max_distance
        )
        component = frozenset([value]).union(*adjacent)
        components.update(dict.fromkeys(component, component))
    return components


def brute_force_dedup(rows):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    components = find_connected_components((value for _, value in fingerprints), 2)
    for doc_id, value in fingerprints:
        member_ids = (
            other_id
            for other_id, other_value in fingerprints
            if other_value in components[value] and other_id is not None
        )
        component_id = min(member_ids, default=None)
        yield {
            "doc_id": doc_id,
            "fingerprint": f"{value:016x}",
            "component_id": component_id,
        }


@pytest.mark.parametrize("radius, tile_size", [(2, 512), (2, 2), (5, 30)])
def test_tiling_preserves_chained_and_dense_components(spark, radius, tile_size):
    rng = Random(radius)
    fingerprints = {0, 1, 2**64 - 1, 2**63 - 1}
    for _ in range(30):
        value = centre = rng.getrandbits(64)
        for _ in range(12):
            flipped_bits = rng.sample(range(64), rng.randint(1, radius + 1))
            value ^= sum(1 << bit for bit in flipped_bits)
            fingerprints |= {value, centre ^ 1 << rng.randrange(64)}
    signed = np.array(list(fingerprints), np.uint64).view(np.int64).tolist()
    components = find_connected_components(signed, radius)
    expected = sorted(
        (value, min(components[value]))
        for value in signed
        if value > min(components[value])
    )
    df = spark.createDataFrame(list(zip(signed)), "fingerprint long")
    clusters_df = cluster_fingerprints(
        df, SimHashOptions(max_distance=radius, tile_size=tile_size)
    )
    assert collect_sorted_values(clusters_df, "fingerprint", "root") == expected


def test_groups_edge_cases_and_near_duplicate_of_long_document(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        LONG_DOCUMENT,
        (11, LONG_DOCUMENT[1].upper() + " end"),
        (None, "alone"),
    ]
    actual = collect_rows(
        group_near_duplicates(with_conflicting_columns(documents(spark, rows)))
    )
    canonical_ids = [row["doc_id"] for row in actual if row.pop("kept")]
    assert sorted(canonical_ids, key=str) == sorted(
        {row["component_id"] for row in actual}, key=str
    )
    assert 11 not in canonical_ids
    actual = [
        row | {"fingerprint": f"{row['fingerprint'] % 2**64:016x}"} for row in actual
    ]
    assert_same_rows(actual, brute_force_dedup(rows))


def test_dedup_keeps_one_row_per_cluster_including_exact_duplicates(spark):
    rows = [(2, "a b c"), (2, "a b c"), (3, "A  b\nc"), (None, "a b c"), (2, "other")]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows))
    )
    assert_same_rows(
        deduplicated_df, with_conflicting_columns(documents(spark, [rows[0], rows[-1]]))
    )


def test_simhash_dedup_matches_brute_force(spark, small_dir):
    actual_df = simhash_dedup(spark, small_dir).drop("kept")
    assert_same_rows(actual_df, brute_force_dedup(read_sample_documents(small_dir)))
