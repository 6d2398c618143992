"""Tests for the Feistel permutation and the shard assignment derived from it."""

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.support import to_multiset, documents, make_edge_case_rows
from tillcast.llm import queries
from tillcast.llm.corpus import DOCUMENTS
from tillcast.llm.numbering import assign_row_numbers
from tillcast.llm.sharding import Permutation, assign_shards, write_shards


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = Permutation(size)
    indices = np.arange(size)
    positions = permutation.forward(indices)
    assert sorted(positions) == list(indices) and list(
        permutation.backward(positions)
    ) == list(indices)


def test_permutation_supports_huge_domain_and_rejects_out_of_range_indices():
    permutation = Permutation(10**18, seed=-7)
    indices = np.array([0, 1, 10**18 - 1])
    assert list(permutation.backward(permutation.forward(indices))) == list(indices)
    for invalid_index in (-1, 10**18):
        with pytest.raises(ValueError, match="can be permuted"):
            permutation.forward([invalid_index])


def test_positions_are_uncorrelated_across_adjacent_indices_and_seeds():
    indices = np.arange(20_000)
    seed1_positions = Permutation(20_000, 1).forward(indices)
    seed2_positions = Permutation(20_000, 2).forward(indices)
    for x, y in (
        (indices, seed1_positions),
        (seed1_positions, seed2_positions),
        (seed1_positions[1:], seed1_positions[:-1]),
    ):
        assert abs(np.corrcoef(x, y)[0, 1]) < 0.03


def test_edge_case_rows_get_balanced_shards_and_contiguous_slots(odd_docs):
    sharded_df = assign_shards(odd_docs, shards=7)
    assert to_multiset(sharded_df.select("shard", "slot")) == to_multiset(
        (n % 7, n // 7) for n in range(len(make_edge_case_rows()))
    )
    assert to_multiset(sharded_df.drop("shard", "slot")) == to_multiset(
        odd_docs.drop("shard", "slot")
    )


def test_shard_assignment_follows_row_numbers_regardless_of_partitioning(cluster_like):
    docs = documents(
        cluster_like, [(n * n, "text", "en", "web") for n in range(300)]
    ).repartition(5)
    positions = Permutation(300, seed=3).forward(np.arange(300))
    expected = (
        (n * n, position % 8, position // 8) for n, position in enumerate(positions)
    )
    assert to_multiset(
        assign_shards(docs, seed=3).select("doc_id", "shard", "slot")
    ) == to_multiset(expected)


def test_row_numbering_spreads_skewed_key_across_tasks(cluster_like):
    skewed_df = cluster_like.range(8000, numPartitions=8).select(
        F.lit(1).alias("doc_id")
    )
    numbered_df, row_count = assign_row_numbers(skewed_df, [F.col("doc_id")])
    assert row_count == 8000 and sorted(
        row.number for row in numbered_df.collect()
    ) == list(range(8000))
    assert len(numbered_df.inputFiles()) >= 4


def test_shards_are_written_in_slot_order(cluster_like, tmp_path):
    write_shards(
        assign_shards(documents(cluster_like, ["text"] * 90), shards=3),
        f"{tmp_path}/shards",
    )
    for shard in range(3):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(30))


def test_empty_input_returns_no_rows(no_docs):
    assert assign_shards(no_docs).collect() == []


def test_shuffled_shards_query_reports_sizes_and_checksums(spark, small_dir):
    texts_by_id = {
        doc.doc_id: doc.text.encode()
        for doc in DOCUMENTS.load(spark, small_dir).collect()
    }
    rows = queries.shuffled_shards(spark, small_dir).collect()
    assert to_multiset(row[:4] for row in rows) == to_multiset(
        (doc_id, len(text) + 1, zlib.crc32(text), "rows")
        for doc_id, text in texts_by_id.items()
    )
    assert Counter(row.shard for row in rows) == dict.fromkeys(
        range(8), len(texts_by_id) // 8
    )
