import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq

from chaintrail.llm.queries import shuffled_shards
from chaintrail.llm.sharding import (
    ShuffleOptions,
    fisher_yates,
    shuffle_documents,
    write_shards,
)
from tests.llm.support import (
    LONG_DOCUMENT,
    EDGE_CASE_DOCUMENTS,
    documents,
    read_sample_documents,
    unreliable,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows, collect_sorted_values


def assert_balanced_and_contiguous(rows, num_shards):
    slots = [
        sorted(row["slot"] for row in rows if row["shard"] == n)
        for n in range(num_shards)
    ]
    sizes = [len(shard) for shard in slots]
    assert slots == [list(range(size)) for size in sizes]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1


def test_fisher_yates_permutations_are_uniformly_distributed():
    permutation_counts = Counter(
        tuple(fisher_yates([0, 1, 2, 3], n // 80, n % 80)) for n in range(4_800)
    )
    assert len(permutation_counts) == 24
    # 49.7 is the 99.9% quantile of the chi-square distribution with 23 degrees of freedom.
    assert sum((count - 200) ** 2 / 200 for count in permutation_counts.values()) < 49.7


def test_shuffle_is_random_seeded_and_independent_of_input_order(spark):
    def get_shuffled_ids(rows, num_partitions, seed):
        options = ShuffleOptions(shards=3, seed=seed, min_buckets=5)
        shuffled_df = shuffle_documents(documents(spark, rows, num_partitions), options)
        return [
            row[-1]
            for row in collect_sorted_values(shuffled_df, "shard", "slot", "row.doc_id")
        ]

    rows = [(n, "the same text") for n in range(2_000)]
    doc_ids = get_shuffled_ids(rows, 1, seed=1)
    assert (
        doc_ids
        == get_shuffled_ids(rows[::-1], 4, seed=1)
        != get_shuffled_ids(rows, 1, seed=2)
    )
    assert abs(np.corrcoef(doc_ids, range(2_000))[0, 1]) < 0.1
    assert 0.45 < np.mean(np.diff(doc_ids) > 0) < 0.55


def test_edge_case_rows_are_written_once_in_slot_order_despite_task_failures(
    spark, tmp_path
):
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_DOCUMENTS, LONG_DOCUMENT])
    )
    docs = docs.selectExpr("*", "map('a', array(1)) AS `odd name.`")
    output_rows = collect_rows(
        write_shards(docs.drop("odd name.").transform(unreliable), f"{tmp_path}/s")
    )
    assert_balanced_and_contiguous(output_rows, 8)
    assert_same_rows([row["row"] for row in output_rows], docs.drop("odd name."))
    for file in tmp_path.glob("s/shard=*/*.parquet"):
        slots = pq.ParquetFile(file).read()["slot"].to_pylist()
        assert slots == sorted(slots)
    assert shuffle_documents(docs).first()["row"]["odd name."] == {"a": [1]}


def test_shuffled_shards_include_every_document(spark, small_dir):
    shards_df = shuffled_shards(spark, small_dir)
    assert_balanced_and_contiguous(collect_rows(shards_df), 8)
    texts = [
        (doc_id, text.encode()) for doc_id, text in read_sample_documents(small_dir)
    ]
    expected = [(doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts]
    assert collect_sorted_values(shards_df, "doc_id", "size", "text_crc32") == sorted(
        expected
    )
